"""Predict churn with logistic regression on binned engagement, satisfaction and payment features.

Members in the same bins have identical feature vectors, so training needs only the member and churn counts for each
combination of bins. Spark aggregates these in one pass. The number of groups is bounded by FEATURE_BIN_EDGES and
NUM_FOLDS (under 60,000) regardless of the number of members, and scoring is a column expression. Each member is
scored by the model trained without their fold, so all predictions are out-of-fold.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.functions.labels import bucket_by_upper_bound
from tallymart.operators.ranking import roc_auc
from tallymart.plans.gym.members import is_active, is_churned, read_enriched_members
from tallymart.sources.storage import new_scratch_path
from tallymart.sources.tables import Table

# Upper bin edges for each feature, including the risk score thresholds. Two extra bins hold values above the last
# edge and nulls. Tenure, churn date and churn reason are excluded to avoid target leakage.
FEATURE_BIN_EDGES = {
    "last_visit_days_ago": (3, 7, 14, 30, 60),
    "avg_monthly_visits": (0, 2, 4, 6, 8, 12, 16),
    "satisfaction_score": (1, 2, 3, 4),
    "nps_score": (-40, -1, 30, 60),
    "payment_failures": (0, 1, 2),
}
NUM_FOLDS = 5
L2_PENALTY = 2.0
MAX_NEWTON_STEPS = 50

CHURN_SCORES = Table(
    "churn_scores",
    "member_row bigint, member_id string, label int, rule_score int, churn_probability double",
)
CHURN_QUALITY = Table(
    "churn_score_quality",
    "score string, positives bigint, negatives bigint, auc double, mean_score double",
)


def _label() -> Column:
    return F.when(is_churned(), 1).when(is_active(), 0)


def _assign_fold() -> Column:
    """Assign folds by hashing member_id, so rows for duplicated or rejoined members cannot leak across folds."""
    return F.pmod(F.xxhash64("member_id"), F.lit(NUM_FOLDS)).cast("int")


def _bin_index(feature: str) -> Column:
    edges = FEATURE_BIN_EDGES[feature]
    non_null_bin = bucket_by_upper_bound(
        feature, {edge: index for index, edge in enumerate(edges)}, len(edges)
    )
    return F.when(F.col(feature).isNull(), len(edges) + 1).otherwise(non_null_bin)


def _bin_encoding_matrix(feature: str) -> np.ndarray:
    """Build a thermometer encoding with one row per bin: a +/-0.5 column per bin edge, plus a null indicator.

    The weights then represent differences between adjacent bins, so the L2 penalty smooths bins with few samples.
    """
    num_edges = len(FEATURE_BIN_EDGES[feature])
    encoding = np.zeros((num_edges + 2, num_edges + 1))
    encoding[:-1, :-1] = np.tri(num_edges + 1, num_edges, k=-1) - 0.5
    encoding[-1, -1] = 1.0
    return encoding


def _fit_logistic(
    features: np.ndarray, members: np.ndarray, churned: np.ndarray
) -> np.ndarray:
    """Fit ridge logistic regression to grouped counts using Newton's method. The first feature is the intercept."""
    penalty = np.full(features.shape[1], L2_PENALTY)
    penalty[0] = L2_PENALTY / 100
    weights = np.zeros(features.shape[1])
    for _ in range(MAX_NEWTON_STEPS):
        probs = 0.5 + 0.5 * np.tanh(features @ weights / 2)
        gradient = features.T @ (churned - members * probs) - penalty * weights
        neg_hessian = (
            features.T * (members * probs * (1 - probs))
        ) @ features + np.diag(penalty)
        step = np.linalg.solve(neg_hessian, gradient)
        weights += step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    return weights


@dataclass(frozen=True)
class ChurnModel:
    """Model parameters for each fold: an intercept and the log-odds contribution of every feature bin."""

    intercepts: np.ndarray
    band_effects: dict[str, np.ndarray]

    def probability(self) -> Column:
        log_odds = F.get(F.lit(self.intercepts.tolist()), _assign_fold())
        for feature, effects in self.band_effects.items():
            log_odds += F.get(
                F.lit(effects.ravel()),
                _assign_fold() * effects.shape[1] + _bin_index(feature),
            )
        return 1 / (1 + F.exp(-log_odds))


def train(members: DataFrame) -> ChurnModel:
    """Fit one model per fold, on the churned and active members of all other folds."""
    counts = (
        members.where(_label().isNotNull())
        .groupBy(
            _assign_fold().alias("fold"),
            *(_bin_index(feature).alias(feature) for feature in FEATURE_BIN_EDGES)
        )
        .agg(F.count("*").alias("members"), F.sum(_label()).alias("churned"))
        .toArrow()
        .sort_by([(name, "ascending") for name in ("fold", *FEATURE_BIN_EDGES)])
    )
    columns = {name: counts[name].to_numpy() for name in counts.column_names}
    encodings = {
        feature: _bin_encoding_matrix(feature) for feature in FEATURE_BIN_EDGES
    }
    blocks = [
        np.ones((len(counts), 1)),
        *(encoding[columns[feature]] for feature, encoding in encodings.items()),
    ]
    features = np.hstack(blocks)

    train_masks = (columns["fold"] != fold for fold in range(NUM_FOLDS))
    weights = np.array(
        [
            _fit_logistic(
                features[mask], columns["members"][mask], columns["churned"][mask]
            )
            for mask in train_masks
        ]
    )
    intercepts, *feature_coefs = np.hsplit(
        weights, np.cumsum([block.shape[1] for block in blocks[:-1]])
    )
    effects = {
        feature: coefs @ encoding.T
        for (feature, encoding), coefs in zip(encodings.items(), feature_coefs)
    }
    return ChurnModel(intercepts.ravel(), effects)


def score_members(
    spark: SparkSession, data_dir: str | None = None, output: str | None = None
) -> DataFrame:
    """Train the model and return each member's churn probability, label and rule-based risk score.

    Writes the results to `churn_scores` in `output`, and held-out metrics for both scores to `churn_score_quality`.
    If `output` is omitted, the tables are written to a new directory under spark.checkpoint.dir.
    """
    location = output or new_scratch_path(spark, "gym-churn-model")
    members = read_enriched_members(spark, data_dir)
    scored_members = members.withColumns(
        {
            "label": _label(),
            "rule_score": F.col("risk_score"),
            "churn_probability": train(members).probability(),
        }
    )
    CHURN_SCORES.replace(scored_members, location)
    scores = CHURN_SCORES.read(spark, location)
    CHURN_QUALITY.replace(
        roc_auc(scores, "label", ["churn_probability", "rule_score"]), location
    )
    return scores


def evaluate_scores(
    spark: SparkSession, data_dir: str | None = None, output: str | None = None
) -> DataFrame:
    """Train the model, score the members and return ROC AUC metrics for the model and the rule-based score."""
    location = output or new_scratch_path(spark, "gym-churn-model")
    score_members(spark, data_dir, location)
    return CHURN_QUALITY.read(spark, location)
