import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tallymart.llm import key_tables
from tallymart.llm.queries import language_model_scores
from tallymart.llm.runtime import workspace
from tallymart.llm.suffix_tree import (
    fit_suffix_tree,
    score_documents,
    compute_ngram_keys,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_sorted_by_id,
    make_documents,
    with_conflicting_columns,
    split_words,
)


def reference_unigram_scores(texts, held_out):
    tokens_by_text = [[*split_words(text, lower=True), None] for text in texts]
    counts = Counter(
        token
        for tokens, is_held_out in zip(tokens_by_text, held_out)
        if not is_held_out
        for token in tokens
    )
    total = counts.total()
    smoothed_total = total + 0.5 * (len(counts) + 1)
    return [
        (
            is_held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            pytest.approx(score),
        )
        for tokens, is_held_out in zip(tokens_by_text, held_out)
        for score in [
            sum(math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens)
        ]
    ]


def generate_phrases(rng, count):
    """Generate text in which the word after 'of' depends on the word before it."""
    return " ".join(
        rng.choice(["cup of tea", "piece of cake", "red", "green", "blue"])
        for _ in range(count)
    )


def build_tree_tables(spark, tokens, depth):
    """Fit a suffix tree and return it with its tables as dicts, plus its output vocabulary (0 is the unknown token)."""
    train_df = spark.createDataFrame(
        [(" ".join(map(str, tokens)).encode(),)], "data binary"
    )
    with workspace(spark, "test") as work:
        tree = fit_suffix_tree(train_df, depth, 1, work)
        states, next_words = (
            {row.key: row.gain for table in tables for row in table.collect()}
            for tables in (tree.states, tree.next_words)
        )
        counts = dict(tree.vocabulary.collect())
    return replace(tree, vocabulary=counts, states=states, next_words=next_words), {
        *tokens,
        0,
        "",
    }


def reference_prediction(tree, context, word):
    """Return P(word | context) and the depth of the state used to predict it. "" is the end token."""
    ngram_keys, _ = compute_ngram_keys(
        [" ".join(map(str, [*context, word])).encode()], 4
    )
    word_keys, context_keys = (
        [keys[position] for keys in ngram_keys]
        for position in (len(context), len(context) - 1)
    )
    gain = sum(tree.states.get(key, 0) for key in context_keys) + sum(
        tree.next_words.get(key, 0) for key in word_keys
    )
    depth = max(
        (length for length, key in enumerate(context_keys, 1) if key in tree.states),
        default=0,
    )
    return (tree.vocabulary.get(word_keys[0], 0) + 0.5) / tree.mass * 10**gain, depth


def test_only_informative_contexts_are_retained_and_every_state_sums_to_one(spark):
    rng = random.Random(1)
    tokens = [
        token
        for _ in range(3000)
        for token in rng.choice([(1, 2, 3), (4, 2, 5), (6,), (7,)])
    ]
    tree, vocabulary = build_tree_tables(spark, tokens, 3)
    assert reference_prediction(tree, (6, 1), 2) == (pytest.approx(1, abs=0.01), 1)
    assert reference_prediction(tree, (6, 2), 3) == (pytest.approx(0.5, abs=0.05), 1)
    assert reference_prediction(tree, (6, 1, 2), 3) == (pytest.approx(1, abs=0.01), 2)
    for context in [(), (1,), (1, 2), (7, 4, 2), (2, 3), (99,)]:
        assert sum(
            reference_prediction(tree, context, word)[0] for word in vocabulary
        ) == pytest.approx(1)


def test_independent_words_retain_no_context(spark):
    tree, _ = build_tree_tables(
        spark, random.Random(2).choices(range(1, 9), k=20_000), 2
    )
    assert not tree.states


def test_learns_rare_context_in_large_corpus(spark):
    filler_df = spark.range(10, 7010).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("a "), 1000).alias("text")
    )
    docs = (
        make_documents(spark, ["a rare pair"] * 4)
        .select("doc_id", "text")
        .union(filler_df)
    )
    held_out = (
        score_documents(docs, F.col("doc_id") == 0, max_depth=1)
        .where("held_out")
        .first()
    )
    assert held_out.train_tokens > 7_000_000
    assert held_out.score - held_out.base_score > 6


def test_scores_are_independent_of_broadcast_limits(spark, nothing_fits, monkeypatch):
    rng = random.Random(4)
    generator = TextGenerator(4)
    docs = make_documents(
        spark,
        [f"{generate_phrases(rng, 50)} {generator.text(30)}" for _ in range(30)]
        + [generator.text(40)] * 5,
    )
    expected = collect_sorted_by_id(score_documents(docs, F.col("doc_id") < 3))
    monkeypatch.setattr(key_tables, "BROADCAST_ENTRIES", 5)
    monkeypatch.setattr(key_tables, "ROWS_PER_PASS", 1)
    monkeypatch.setattr(key_tables, "MAX_PASSES", 2)
    monkeypatch.setattr(key_tables, "FILTER_WORDS", 2)
    assert collect_sorted_by_id(score_documents(docs, F.col("doc_id") < 3)) == [
        pytest.approx(tuple(row)) for row in expected
    ]


def test_held_out_log_likelihood_is_near_theoretical_optimum(spark):
    rng = random.Random(3)
    texts = [generate_phrases(rng, 200) for _ in range(40)]
    shuffled = " ".join(rng.sample(texts[0].split(), len(texts[0].split())))
    original_row, *_, shuffled_row = collect_sorted_by_id(
        score_documents(
            make_documents(spark, [*texts, shuffled]), F.col("doc_id").isin(0, 40)
        )
    )
    assert original_row.score == pytest.approx(200 * math.log10(1 / 5), rel=0.05)
    assert (
        shuffled_row.score
        < original_row.base_score
        == pytest.approx(shuffled_row.base_score)
    )


def test_sample_counts_are_exact_and_tree_beats_unigram_baseline_on_held_out_text(
    spark, sample
):
    docs = collect_sorted_by_id(spark.read.parquet(f"{sample}/documents.parquet"))
    scores = collect_sorted_by_id(language_model_scores(spark, sample))
    held_out = [zlib.crc32(str(doc.doc_id).encode()) % 5 == 1 for doc in docs]
    assert [row[1:6] for row in scores] == reference_unigram_scores(
        [doc.text for doc in docs], held_out
    )
    assert (
        sum(row.base_score for row in scores if row.held_out)
        < sum(row.score for row in scores if row.held_out)
        < 0
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark, nothing_fits):
    texts = [*EDGE_CASE_TEXTS, TextGenerator().text(100_000)]
    docs = with_conflicting_columns(
        make_documents(spark, texts).union(make_documents(spark, texts))
    )
    scores = collect_sorted_by_id(
        score_documents(docs, F.nullif(F.col("doc_id") == 6, F.lit(False)))
    )
    duplicated_rows = [
        (text, doc_id == 6) for doc_id, text in enumerate(texts) for _ in range(2)
    ]
    assert [row[1:6] for row in scores] == reference_unigram_scores(
        *zip(*duplicated_rows)
    )
    assert all(-math.inf < row.score < 0 for row in scores)


def test_handles_empty_training_set(spark):
    assert score_documents(make_documents(spark, [])).collect() == []
    assert score_documents(
        make_documents(spark, ["a b"], [None]), F.lit(True)
    ).collect() == [(None, True, 3, 0, 0, 0, 0, 0)]
