"""Score documents with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

The root is a unigram model over the whole vocabulary, whose counts stay in a Spark table. Each state below it is a
context of one or more preceding words. Spark counts the contexts and their next words level by level over all training
texts, and a context is retained if its next-word distribution diverges from that of its suffix. Each word is scored
using the longest retained suffix of the preceding text.

The tree is also stored in tables, as each n-gram's score increment over its suffixes. A text's score is then a sum
over its n-grams.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.llm.batches import count_keys, count_tuples_per_partition
from tallymart.llm.hashing import chain_hash
from tallymart.llm.key_tables import BloomFilter, sum_weights, with_hash_key
from tallymart.llm.runtime import Workspace, to_utf8_bytes, workspace
from tallymart.llm.words import TokenizedTexts

# Sentinel hash for the end-of-text token. It is also the context of a text's first word.
END_TOKEN = 0
ROOT_PSEUDO_COUNT = 0.5
# Weight, in observations, of the suffix's prediction when smoothing a state's distribution.
SUFFIX_WEIGHT = 2.0


def score_documents(
    docs: DataFrame,
    held_out: Column | None = None,
    max_depth: int = 3,
    min_count: int = 3,
) -> DataFrame:
    """Train on the documents (doc_id, text) for which `held_out` is not true, then score all documents.

    A text is tokenized into words, with A-Z lowercased, plus one end token. Each document produces a row with doc_id,
    held_out, n_tokens, n_known (tokens seen in training), train_tokens, `base_score` (the text's log10 probability
    under the root alone, with a pseudocount of 0.5 for every word and for the unknown word), `score` (under the full
    tree) and `n_in_context` (tokens scored by a state below the root).

    A context has up to `max_depth` words. It is tested if the same word follows it at least `min_count` times,
    regardless of corpus size.

    A null or blank text has only the end token, and long texts are not truncated. With no training texts, every token
    is the unknown word and has probability 1. Each row is trained on and scored separately, including duplicate rows
    and rows with null or duplicate ids. Empty input produces an empty result. Other columns are ignored.
    """
    is_held_out = (
        F.lit(False) if held_out is None else F.coalesce(held_out, F.lit(False))
    )
    texts = docs.select(
        "doc_id", is_held_out.alias("held_out"), to_utf8_bytes("text").alias("data")
    )

    def extract_features(
        batch: pa.RecordBatch, data: list[bytes]
    ) -> tuple[dict, np.ndarray, np.ndarray]:
        ngram_keys, bounds = compute_ngram_keys(data, max_depth + 1)
        columns = {
            "doc_id": batch["doc_id"],
            "held_out": batch["held_out"],
            "n_tokens": np.diff(bounds),
        }
        return columns, np.column_stack(ngram_keys).ravel(), bounds * len(ngram_keys)

    with workspace(docs.sparkSession, "suffix-tree") as ws:
        tree = fit_suffix_tree(
            texts.where(~F.col("held_out")).select("data"), max_depth, min_count, ws
        )
        schema = f"{texts.drop('data').schema.toDDL()}, n_tokens long"
        scored = sum_weights(
            texts, ws.save(tree.weights()), extract_features, schema, ws
        )
        base_score = F.col("n_tokens") * math.log10(
            ROOT_PSEUDO_COUNT / tree.mass
        ) + F.col("above_unknown")
        return ws.keep(
            scored.select(
                "doc_id",
                "held_out",
                "n_tokens",
                F.col("known").cast("long").alias("n_known"),
                F.lit(tree.total).cast("long").alias("train_tokens"),
                base_score.alias("base_score"),
                (base_score + F.col("gain")).alias("score"),
                F.col("shortest").cast("long").alias("n_in_context"),
            )
        )


@dataclass(frozen=True)
class SuffixTree:
    """A fitted tree: the vocabulary (key, n) and two tables (key, n, gain) per depth, where `gain` is a log10 factor.

    `states` holds the retained contexts. Their gain applies to any next word, and `shortest` flags those with no
    retained suffix. `next_words` holds the n-grams whose last word has an explicit probability given its context.
    """

    total: int
    mass: float
    vocabulary: DataFrame
    states: list[DataFrame]
    next_words: list[DataFrame]

    def weights(self) -> DataFrame:
        """Return each n-gram's contribution to a text's metrics, summed over its word, context and next-word roles."""
        gain_over_unknown = F.log10(F.col("n") / ROOT_PSEUDO_COUNT + 1)
        contributions = self.vocabulary.withColumns(
            {
                "known": F.lit(1),
                "above_unknown": gain_over_unknown,
                "gain": F.lit(0.0),
                "shortest": F.lit(0),
            }
        )
        for table in (*self.states, *self.next_words):
            contributions = contributions.unionByName(table, allowMissingColumns=True)
        sums = (
            F.sum(name).alias(name) for name in contributions.drop("key", "n").columns
        )
        return contributions.fillna(0).groupBy("key").agg(F.max("n").alias("n"), *sums)


def fit_suffix_tree(
    train_df: DataFrame, max_depth: int, min_count: int, ws: Workspace
) -> SuffixTree:
    """Fit a tree to the texts in the binary column `data`. The tree is only valid while the workspace is open."""
    vocabulary = ws.save(
        count_keys(train_df, lambda _, data: compute_ngram_keys(data, 1)[0][0])
    )
    vocab_size, n_tokens = vocabulary.agg(
        F.count("*"), F.coalesce(F.sum("n"), F.lit(0))
    ).first()
    tree = SuffixTree(
        n_tokens, n_tokens + ROOT_PSEUDO_COUNT * (vocab_size + 1), vocabulary, [], []
    )
    n = F.col("n")
    suffix_prob = F.col("predicted")
    backoff_weight = F.col("rest")
    level = vocabulary.where(n >= min_count).withColumns(
        {"probability": (n + ROOT_PSEUDO_COUNT) / tree.mass, "in_context": F.lit(False)}
    )
    while len(tree.states) < max_depth and not level.isEmpty():
        extensions = _count_extensions(train_df, level, len(tree.states) + 1).where(
            n >= min_count
        )
        tested = ws.save(_test_word_significance(extensions, level, math.log(n_tokens)))
        states = ws.save(_select_contexts(tested, math.log(n_tokens)))

        has_explicit_prob = F.col("own") & backoff_weight.isNotNull()
        backoff_prob = F.coalesce(backoff_weight, F.lit(1.0)) * suffix_prob
        smoothed_prob = (n + SUFFIX_WEIGHT * suffix_prob) / (
            F.col("total") + SUFFIX_WEIGHT
        )
        next_level = tested.join(
            states.select("prefix", "rest"), "prefix", "left"
        ).select(
            "prefix",
            "suffix",
            "n",
            F.when(has_explicit_prob, smoothed_prob)
            .otherwise(backoff_prob)
            .alias("probability"),
            F.when(has_explicit_prob, F.log10(smoothed_prob / backoff_prob)).alias(
                "gain"
            ),
            (F.col("in_context") | backoff_weight.isNotNull()).alias("in_context"),
        )
        level = ws.save(
            with_hash_key(next_level, ["prefix", "suffix"]).drop("prefix", "suffix")
        )
        tree.states.append(
            states.selectExpr(
                "prefix AS key", "total AS n", "log10(rest) AS gain", "shortest"
            )
        )
        tree.next_words.append(level.select("key", "n", "gain").dropna())
    return tree


def compute_ngram_keys(
    texts: list[bytes], max_length: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the key of the n-gram ending at each token, for n from 1 to `max_length`, and each text's token bounds."""
    words = TokenizedTexts(texts, lower=True)
    ngram_keys = [np.insert(words.hashes(), words.bounds[1:], END_TOKEN).view(np.int64)]
    while len(ngram_keys) < max_length:
        ngram_keys.append(chain_hash([np.roll(ngram_keys[-1], 1), ngram_keys[-1]]))
    return ngram_keys, words.bounds + np.arange(len(words.bounds))


def _count_extensions(train_df: DataFrame, level: DataFrame, length: int) -> DataFrame:
    """Count the n-grams (prefix, suffix, n) with both prefix and suffix in `level`, plus Bloom filter false positives."""
    bloom_broadcast = train_df.sparkSession.sparkContext.broadcast(BloomFilter(level))

    def extract_extensions(_: pa.RecordBatch, data: list[bytes]) -> np.ndarray:
        (*_, ngram_keys), bounds = compute_ngram_keys(data, length)
        is_frequent = bloom_broadcast.value.passes(ngram_keys)
        # The context of a text's first word is a single end token.
        context_lengths = (
            np.arange(len(ngram_keys)) - np.repeat(bounds[:-1], np.diff(bounds)) + 1
        )
        positions = np.flatnonzero(
            is_frequent & np.roll(is_frequent, 1) & (context_lengths >= length)
        )
        return np.column_stack([ngram_keys[positions - 1], ngram_keys[positions]])

    key_columns = ["prefix", "suffix"]
    return (
        count_tuples_per_partition(train_df, extract_extensions, key_columns)
        .groupBy(key_columns)
        .agg(F.sum("n").alias("n"))
    )


def _test_word_significance(
    extensions: DataFrame, level: DataFrame, penalty: float
) -> DataFrame:
    """Set `own` for next words that need an explicit probability, by a likelihood-ratio test on their counts."""
    joined = extensions.join(level.selectExpr("key AS prefix", "n AS total"), "prefix")
    joined = joined.join(
        level.selectExpr("key AS suffix", "probability AS predicted", "in_context"),
        "suffix",
    )
    n = F.col("n")
    total = F.col("total")
    suffix_prob = F.col("predicted")
    log_likelihood_ratio = _log_likelihood_term(
        n, total * suffix_prob
    ) + _log_likelihood_term(total - n, total * (1 - suffix_prob))
    return joined.withColumn("own", log_likelihood_ratio > penalty)


def _select_contexts(tested: DataFrame, penalty: float) -> DataFrame:
    """Select the contexts to retain, with the backoff weight `rest` for words that have no explicit probability.

    A context is retained if its count times the Kullback-Leibler divergence from its suffix exceeds `penalty` per
    significant word. The divergence is computed over the significant words, with all other words pooled.
    """
    total = F.col("total")
    other_count = total - F.sum("n")
    other_prob = F.greatest(1 - F.sum("predicted"), F.lit(1e-15))
    divergence = F.sum(
        _log_likelihood_term(F.col("n"), total * F.col("predicted"))
    ) + _log_likelihood_term(other_count, total * other_prob)
    by_context = tested.where("own").groupBy(
        "prefix", "total", (~F.col("in_context")).cast("int").alias("shortest")
    )
    return by_context.agg(
        (divergence > penalty * F.count("*")).alias("retained"),
        ((other_count / other_prob + SUFFIX_WEIGHT) / (total + SUFFIX_WEIGHT)).alias(
            "rest"
        ),
    ).where("retained")


def _log_likelihood_term(observed: Column, expected: Column) -> Column:
    """Return one outcome's contribution to a log-likelihood ratio."""
    return observed * F.log(
        F.greatest(observed, F.lit(1)) / F.greatest(expected, F.lit(1e-15))
    )
