"""Document quality filtering using count-based heuristics and per-language perplexity thresholds.

Very high word or style perplexity indicates noise or garbled text. Very low style perplexity indicates a list, a menu,
spam, or text without the language's function words. Each language therefore gets an accepted range of style
perplexities around its median, and an upper bound on word perplexity. Word perplexity has no lower bound, because it
is low for any text that has a duplicate.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.llm.hashing import mix64
from tallymart.llm.kneser_ney import KneserNeyModel, fit_kneser_ney, language_key
from tallymart.llm.runtime import (
    Workspace,
    pack_input_columns,
    row_key,
    unpack_input_columns,
    to_utf8_bytes,
    workspace,
)
from tallymart.llm.words import TokenizedTexts, rolling_hashes

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Bin width for log perplexities, which bounds the size of the histogram used to compute the thresholds.
HISTOGRAM_STEP = 0.005
# Converts median absolute deviation (MAD) to standard deviation for a normal distribution.
MAD_TO_STDDEV = 1.4826

_NOT_WORD_CHARACTERS = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class QualityRules:
    """Settings for the base quality rules and the per-language perplexity thresholds.

    Thresholds lie `deviations` robust standard deviations of log perplexity on either side of a language's median,
    and differ from it by at least `min_factor_below` and `min_factor_above`. The upper factor is larger because a few
    rare words can double the perplexity of a short clean text. A language has no perplexity thresholds if fewer than
    `min_documents` of its documents pass the base rules.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    deviations: float = 4.0
    min_factor_below: float = 1.75
    min_factor_above: float = 3.0
    min_documents: int = 10


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    model: KneserNeyModel | None = None,
) -> DataFrame:
    """Return quality counts, perplexity and a `kept` flag for each document (doc_id, text, lang).

    The counts are n_words, word_chars (code points in words), n_symbols (of #*$%&|<>), n_dup_lines (non-blank lines
    that duplicate an earlier line) and n_repeat_words (words in trigrams that repeat within the text). Documents with
    too few words or too many repeated words are flagged `base_failed`. The rest are kept if `perplexity` is at most
    `max_perplexity` and `style_perplexity` is between `min_style_perplexity` and `max_style_perplexity`.
    If no model is provided, one is fitted on the input documents.

    Null or blank text has no words and fails the base rules. Long texts are not truncated. A null language forms its
    own group. Thresholds are inclusive. Every input row is counted and produces one output row, including duplicate
    rows and those with null or duplicate ids. Empty input returns an empty result. Other columns are ignored.
    """
    texts = docs.select(
        "doc_id", row_key(), language_key(), to_utf8_bytes("text").alias("data")
    )
    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )

    with workspace(docs.sparkSession, "quality") as ws:
        model = model or fit_kneser_ney(docs, leave_one_out=True, within=ws)
        metrics = ws.keep(
            _compute_metrics(texts, model, ws).withColumn("base_failed", base_failed)
        )
        language_stats = ws.keep(
            _compute_language_stats(metrics.where(~F.col("base_failed")), rules, ws)
        )
    with_thresholds = metrics.join(language_stats, "language", "left").select(
        *metrics.columns, *_build_threshold_columns(rules)
    )
    style_in_range = F.col("style_perplexity").between(
        F.col("min_style_perplexity"), F.col("max_style_perplexity")
    )
    return with_thresholds.withColumn(
        "kept",
        ~F.col("base_failed")
        & style_in_range
        & (F.col("perplexity") <= F.col("max_perplexity")),
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that pass `evaluate_quality`, preserving all input columns."""
    rejected_keys = (
        evaluate_quality(docs, rules)
        .where(~F.col("kept"))
        .select("row_key", "language")
        .distinct()
    )
    keyed_docs = docs.select(pack_input_columns(), row_key(), language_key())
    return unpack_input_columns(
        keyed_docs.join(rejected_keys, ["row_key", "language"], "left_anti"), ()
    )


def _compute_metrics(
    texts: DataFrame, model: KneserNeyModel, ws: Workspace
) -> DataFrame:
    key_schema = texts.drop("data").schema

    def compute_counts(
        batch: pa.RecordBatch,
        data: list[bytes],
        words: TokenizedTexts,
        hashes: np.ndarray,
    ) -> dict:
        return {
            **{name: batch[name] for name in key_schema.names},
            "n_words": words.counts,
            "word_chars": [
                len(text.translate(None, _NOT_WORD_CHARACTERS)) for text in data
            ],
            "n_symbols": [
                len(text) - len(text.translate(None, SYMBOLS)) for text in data
            ],
            "n_dup_lines": [_count_duplicate_lines(text) for text in data],
            "n_repeat_words": _count_repeated_words(words, hashes),
        }

    return model.score(
        texts,
        compute_counts,
        f"{key_schema.toDDL()}, {' long, '.join(COUNT_COLUMNS)} long",
        ws,
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return len(lines) - len(set(lines))


def _count_repeated_words(words: TokenizedTexts, hashes: np.ndarray) -> np.ndarray:
    text_indices = words.owners()
    window_hashes = rolling_hashes(hashes, REPEAT_WINDOW)
    starts = np.flatnonzero(
        text_indices[: len(window_hashes)] == text_indices[REPEAT_WINDOW - 1 :]
    )
    text_window_keys = mix64(window_hashes[starts]) + text_indices[starts].view(
        np.uint64
    )
    repeat_starts = starts[
        pd.Series(text_window_keys).duplicated(keep=False).to_numpy()
    ]
    is_repeated = np.zeros(len(hashes), bool)
    is_repeated[repeat_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return np.bincount(text_indices[is_repeated], minlength=len(words.counts))


def _compute_language_stats(
    metrics: DataFrame, rules: QualityRules, ws: Workspace
) -> DataFrame:
    """Compute geometric mean length and log perplexity median and MAD for each language with enough documents.

    Word statistics use unigram perplexity so that duplicated texts do not skew the baseline.
    """
    kinds = ("style", "unigram")

    def build_median_columns(value_template: str, suffix: str) -> list[Column]:
        median_sql = f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {value_template})"
        return [
            F.expr(median_sql.format(kind=kind)).alias(f"{kind}_{suffix}")
            for kind in kinds
        ]

    log_columns = (
        (F.round(F.log(f"{kind}_perplexity") / HISTOGRAM_STEP) * HISTOGRAM_STEP).alias(
            kind
        )
        for kind in kinds
    )
    binned = metrics.select("language", "n_words", *log_columns)
    medians = binned.groupBy("language").agg(
        F.count("*").alias("documents"), *build_median_columns("{kind}", "middle")
    )
    medians = ws.save(medians.where(F.col("documents") >= rules.min_documents))
    by_language = binned.join(medians, "language").groupBy(medians.columns)
    geomean_tokens = F.round(F.exp(F.avg(F.log1p("n_words")))).alias("usual_tokens")
    return by_language.agg(
        geomean_tokens, *build_median_columns("abs({kind} - {kind}_middle)", "spread")
    )


def _build_threshold_columns(rules: QualityRules) -> list[Column]:
    """Build each document's perplexity thresholds from its language's statistics, or unbounded if there are none."""

    def build_threshold(
        kind: str, sign: int, min_factor: float, scale: Column | int = 1
    ) -> Column:
        log_margin = rules.deviations * MAD_TO_STDDEV * F.col(f"{kind}_spread") * scale
        threshold = F.exp(f"{kind}_middle") * F.pow(
            F.greatest(F.exp(log_margin), F.lit(min_factor)), sign
        )
        return F.coalesce(threshold, F.lit(np.inf if sign > 0 else 0.0))

    # Widen the margin for short texts, where the share of rare words has higher sampling variance.
    length_scale = F.sqrt(
        F.greatest(F.col("usual_tokens") / (F.col("n_words") + 1), F.lit(1.0))
    )
    return [
        build_threshold("unigram", 1, rules.min_factor_above, length_scale).alias(
            "max_perplexity"
        ),
        build_threshold("style", -1, rules.min_factor_below).alias(
            "min_style_perplexity"
        ),
        build_threshold("style", 1, rules.min_factor_above).alias(
            "max_style_perplexity"
        ),
    ]
