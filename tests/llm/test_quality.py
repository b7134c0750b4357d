import re
from collections import Counter
from functools import cache
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallymart.llm import gram_shards, key_tables, kneser_ney
from tallymart.llm.quality import COUNT_COLUMNS, drop_low_quality, evaluate_quality
from tallymart.llm.queries import quality_verdicts
from tallymart.llm.runtime import Workspace
from tallymart.llm.words import TokenizedTexts
from tests.llm.corpus import (
    DOCUMENT_COLUMNS,
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_sorted_by_id,
    make_documents,
    with_conflicting_columns,
    split_words,
)


def counted_by_hand(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def style_ngrams(model, language, text):
    tokenized = TokenizedTexts([text.encode()])
    _, *symbols = model.alphabet.grams(
        tokenized, tokenized.hashes(), np.array([language])
    )[0][-1]
    return list(zip(*(column.tolist() for column in reversed(symbols))))[1:]


def word_trigrams(text):
    tokens = [0, 0, *split_words(text), 1]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def count_ngrams(ngrams):
    counts = {3: Counter(ngrams)}
    for order in (2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])
    return counts


def reference_kneser_ney(ngram, counts, vocab_size, discount_counts=None):
    if not ngram:
        return 1 / vocab_size
    ngram_counts = counts[len(ngram)]
    lower_order_prob = reference_kneser_ney(
        ngram[1:], counts, vocab_size, discount_counts
    )
    count_of_counts = Counter((discount_counts or counts)[len(ngram)].values())
    discounts = (0, *kneser_ney.discounts(*(count_of_counts[n] for n in (1, 2, 3, 4))))
    if not (
        successor_counts := [
            count for other, count in ngram_counts.items() if other[:-1] == ngram[:-1]
        ]
    ):
        return lower_order_prob
    backoff_mass = sum(discounts[min(count, 3)] for count in successor_counts)
    return (
        ngram_counts[ngram]
        - discounts[min(ngram_counts[ngram], 3)]
        + backoff_mass * lower_order_prob
    ) / sum(successor_counts)


def approx_perplexity(probabilities):
    return pytest.approx(np.exp(-np.mean(np.log(list(probabilities)))))


def test_model_matches_reference_kneser_ney_and_sums_to_one(spark, monkeypatch):
    weight_tables = []
    original_weights = kneser_ney._weights

    def spy_weights(df, key_columns, length):
        weight_tables.append(
            {
                row[:-1]: row.weight
                for row in df.select(*key_columns, "weight").collect()
            }
        )
        return original_weights(df, key_columns, length)

    monkeypatch.setattr(kneser_ney, "_weights", spy_weights)
    generator = TextGenerator(3)
    texts = [generator.text(60) for _ in range(40)]
    model = kneser_ney.fit_kneser_ney(make_documents(spark, texts))
    eval_texts = [texts[0], generator.text(40) + " NEW $$$ 12"]
    # Score every prefix of each text so that each word's probability is checked.
    eval_texts = [
        " ".join(words[:end])
        for words in map(str.split, eval_texts)
        for end in range(len(words) + 1)
    ]
    results = collect_sorted_by_id(
        evaluate_quality(make_documents(spark, eval_texts), model=model)
    )
    language = results[0].language
    vocab_size = model.alphabet.small_end - 1
    style_counts = count_ngrams(
        ngram for text in texts for ngram in style_ngrams(model, language, text)
    )
    word_counts = count_ngrams(ngram for text in texts for ngram in word_trigrams(text))
    style_prob = cache(
        lambda ngram: reference_kneser_ney(ngram, style_counts, vocab_size)
    )
    word_prob = cache(lambda ngram: reference_kneser_ney(ngram, word_counts, 2**32))
    for row, text in zip(results, eval_texts, strict=True):
        assert row.style_perplexity == approx_perplexity(
            map(style_prob, style_ngrams(model, language, text))
        )
        assert row.perplexity == approx_perplexity(map(word_prob, word_trigrams(text)))

    def compute_model_prob(ngram):
        """Compute the model's probability from the stored weights of the n-gram's suffixes and their contexts."""
        keys = [
            (language + kneser_ney.STYLE, *ngram[::-1][start:end])
            for end in (1, 2, 3)
            for start in (1, 0)
        ]
        weight = sum(
            table.get(key, 0) for table, key in zip(weight_tables, keys, strict=True)
        )
        return np.exp(weight) / (kneser_ney.FIRST_WORD - 1)

    for *context, _ in style_ngrams(model, language, f"{texts[0]} {eval_texts[-1]}")[
        ::10
    ]:
        assert sum(
            compute_model_prob((*context, symbol))
            for symbol in range(1, vocab_size + 1)
        ) == pytest.approx(1)


def test_low_resource_language_scores_are_unaffected_by_dominant_language(spark):
    generator = TextGenerator(7)
    small_df = make_documents(spark, [generator.text(60) for _ in range(20)]).select(
        "doc_id", "text", "lang"
    )
    large_df = spark.range(100, 4600).select(
        "id", F.repeat(F.lit("a "), 1000), F.lit("large")
    )
    expected, actual = (
        collect_sorted_by_id(evaluate_quality(docs).where("doc_id < 100"))
        for docs in (small_df, small_df.union(large_df))
    )
    assert [row.perplexity for row in actual] == pytest.approx(
        [row.perplexity for row in expected]
    )
    assert [row.style_perplexity for row in actual] == pytest.approx(
        [row.style_perplexity for row in expected]
    )


def test_leave_one_out_scores_match_reference_with_join_lookups(
    spark, nothing_fits, monkeypatch
):
    monkeypatch.setattr(key_tables, "BROADCAST_ENTRIES", 5)
    monkeypatch.setattr(key_tables, "ROWS_PER_PASS", 1)
    monkeypatch.setattr(key_tables, "MAX_PASSES", 2)
    generator = TextGenerator(8)
    texts = [generator.text(40) for _ in range(6)]
    texts += [texts[0], texts[0][:70], "a b a b a b a b a", ""]
    ngrams = Counter(ngram for text in texts for ngram in word_trigrams(text))
    counts = count_ngrams(ngrams)
    assert [
        row.perplexity
        for row in collect_sorted_by_id(evaluate_quality(make_documents(spark, texts)))
    ] == [
        approx_perplexity(
            reference_kneser_ney(
                ngram, count_ngrams(ngrams - Counter([ngram])), 2**32, counts
            )
            for ngram in word_trigrams(text)
        )
        for text in texts
    ]


@pytest.mark.parametrize("order", [3, 4])
def test_sharded_scores_match_table_scores_with_fewer_rows(spark, monkeypatch, order):
    generator_a = TextGenerator(12)
    generator_b = TextGenerator(13, "ur ix ob el an ys ot ek")
    boilerplate = generator_a.text(60)
    texts = [(generator_a.text(80), "aa") for _ in range(30)] * 2 + [
        (generator_b.text(80), None) for _ in range(10)
    ]
    texts += [(f"{generator_a.text(40)} {boilerplate}", "aa") for _ in range(8)] + [
        (boilerplate, None),
        ("", "aa"),
        ("x y z", "bb"),
    ]
    docs = spark.createDataFrame(
        [(n, *row, None, None) for n, row in enumerate(texts)], DOCUMENT_COLUMNS
    )
    monkeypatch.setattr(gram_shards, "SHARD_GRAMS", 500)

    def fit_and_score(max_word_ngrams):
        monkeypatch.setattr(kneser_ney, "MAX_WORD_GRAMS", max_word_ngrams)
        model = kneser_ney.fit_kneser_ney(docs, order, leave_one_out=True)
        scores_df = evaluate_quality(docs, model=model).select(
            "doc_id", "perplexity", "unigram_perplexity"
        )
        return (
            collect_sorted_by_id(scores_df),
            model.weights.where("perplexity != unigram_perplexity").count(),
        )

    (expected, table_row_count), (actual, sharded_row_count) = fit_and_score(
        0
    ), fit_and_score(100)
    assert actual == [pytest.approx(tuple(row), rel=1e-9) for row in expected]
    assert 0 < sharded_row_count < table_row_count / 3


def test_gains_save_one_row_per_text_across_multiple_passes(spark, monkeypatch):
    saved_row_counts = []
    original_gains = gram_shards.NgramShards.gains
    num_passes = 3

    class RowCountingWorkspace(Workspace):
        def save(self, df):
            df = super().save(df)
            saved_row_counts.append(df.count())
            return df

    def spy_gains(shards, unigrams, requested, discounts, work):
        return original_gains(
            shards,
            unigrams,
            requested,
            discounts,
            RowCountingWorkspace(work.folder, work.purpose),
        )

    monkeypatch.setattr(gram_shards.NgramShards, "passes", num_passes)
    monkeypatch.setattr(gram_shards.NgramShards, "gains", spy_gains)
    generator = TextGenerator(14)
    texts = [generator.text(10) for _ in range(20)]
    results = collect_sorted_by_id(
        evaluate_quality(make_documents(spark, texts).coalesce(1))
    )
    assert sum(saved_row_counts) == len(texts) + num_passes
    ngrams = Counter(ngram for text in texts for ngram in word_trigrams(text))
    counts = count_ngrams(ngrams)
    assert [row.perplexity for row in results] == [
        approx_perplexity(
            reference_kneser_ney(
                ngram, count_ngrams(ngrams - Counter([ngram])), 2**32, counts
            )
            for ngram in word_trigrams(text)
        )
        for text in texts
    ]


def test_summaries_for_two_passes_share_one_token_scan(spark, monkeypatch):
    generator = TextGenerator(15)
    with_rows_flags = []
    original_bundles = gram_shards.NgramShards._bundles
    docs = make_documents(spark, [generator.text(30) for _ in range(10)] * 2)
    expected = [row.perplexity for row in collect_sorted_by_id(evaluate_quality(docs))]

    def spy_bundles(shards, passes, with_rows):
        with_rows_flags.append(with_rows)
        return original_bundles(shards, passes, with_rows)

    monkeypatch.setattr(key_tables, "BROADCAST_ENTRIES", 5)
    monkeypatch.setattr(gram_shards, "SHARD_GRAMS", 50)
    monkeypatch.setattr(gram_shards.NgramShards, "passes", 3)
    monkeypatch.setattr(gram_shards.NgramShards, "_bundles", spy_bundles)
    assert [
        row.perplexity for row in collect_sorted_by_id(evaluate_quality(docs))
    ] == pytest.approx(expected, rel=1e-9)
    assert with_rows_flags.count(False) == 2


def test_ngram_lookup_keys_are_deduplicated():
    symbols = np.tile([300, 301, -7], 1000)
    ngrams = [
        [np.full(len(symbols), model_id), *(np.roll(symbols, lag) for lag in range(3))]
        for model_id in (10, 11)
    ]
    key_sets = kneser_ney._build_ngram_key_sets(ngrams, None)
    assert len(key_sets.keys) == 2 * 3 * 4
    assert key_sets.by_place(np.ones(len(key_sets.keys))).tolist() == [4] * 2 * len(
        symbols
    )


def test_rejects_garbled_content_words_with_same_word_shape(spark):
    generator = TextGenerator(9)
    clean = [generator.text(150) for _ in range(300)]
    rng = generator.random
    # Synthetic corruptions: shuffled letters, random letters, and Cyrillic of about the same byte length.
    corruptions = [
        lambda word: rng.sample(word, len(word)),
        lambda word: rng.choices(ascii_lowercase, k=len(word)),
        lambda word: rng.choices("бвгджзклмн", k=len(word) // 2),
    ]
    garbled = [
        re.sub(
            "[a-z]+",
            lambda match: (
                match[0]
                if match[0] in generator.words[:200]
                else "".join(corrupt(match[0]))
            ),
            text,
        )
        for corrupt, text in zip(corruptions, clean)
    ]
    results = collect_sorted_by_id(
        evaluate_quality(make_documents(spark, clean + garbled))
    )
    assert [row.kept for row in results] == [True] * len(clean) + [False] * len(garbled)
    assert all(row.perplexity > row.max_perplexity for row in results[len(clean) :])


def test_models_and_thresholds_stay_separate_with_hundreds_of_languages(spark):
    generator_a = TextGenerator(10)
    generator_b = TextGenerator(11, "ur ix ob el an ys ot ek")
    null_lang_rows = [(generator_a.text(60), None) for _ in range(10)]
    other_lang_rows = [(generator_b.text(60), "rare") for _ in range(10)] + [
        ("a b", f"l{n % 300}") for n in range(3300)
    ]
    docs = spark.createDataFrame(
        [
            (n, *row, None, None)
            for n, row in enumerate(null_lang_rows + other_lang_rows)
        ],
        DOCUMENT_COLUMNS,
    )
    expected, actual = (
        collect_sorted_by_id(
            evaluate_quality(df)
            .where("doc_id < 20")
            .select("doc_id", "perplexity", "max_perplexity")
        )
        for df in (docs.where("doc_id < 20"), docs)
    )
    assert actual == [pytest.approx(tuple(row)) for row in expected]
    assert len({row.max_perplexity for row in actual}) == 2


def test_discounts():
    assert kneser_ney.discounts(100, 50, 20, 10) == pytest.approx((0.5, 1.4, 2.0))
    assert kneser_ney.discounts(3, 0, 0, 0) == kneser_ney.DEFAULT_DISCOUNTS


def test_rejects_text_outside_per_language_perplexity_thresholds(spark):
    generator_a = TextGenerator(4)
    generator_b = TextGenerator(5, "ur ix ob el an ys ot ek")
    clean = [
        (generator.text(60 + n), lang)
        for generator, lang in ((generator_a, "aa"), (generator_b, None))
        for n in range(150)
    ]
    # Synthetic low-quality text: word lists, uppercase text in the wrong language, and random noise.
    word_lists = [
        (" | ".join(generator_a.random.sample(generator_a.words[500:], 80)), "aa")
        for _ in range(8)
    ]
    noise = " ".join(
        "".join(
            generator_a.random.choices("aZ9$.,", k=generator_a.random.randint(1, 9))
        )
        for _ in range(80)
    )
    low_quality = [*word_lists, (generator_b.text(80).upper(), "aa"), (noise, None)]
    rows = [
        (doc_id, text, lang, None, None)
        for doc_id, (text, lang) in enumerate(clean + low_quality)
    ]
    docs = spark.createDataFrame(rows, DOCUMENT_COLUMNS)
    results = collect_sorted_by_id(evaluate_quality(docs))
    assert [row.kept for row in results] == [True] * len(clean) + [False] * len(
        low_quality
    )
    assert all(
        row.style_perplexity < row.min_style_perplexity
        for row in results[len(clean) : -2]
    )

    results = collect_sorted_by_id(
        evaluate_quality(
            docs, model=kneser_ney.fit_kneser_ney(docs.where(f"doc_id < {len(clean)}"))
        )
    )
    assert [row.perplexity > row.max_perplexity for row in results] == [False] * len(
        clean
    ) + [True] * len(low_quality)
    assert all(
        (row.style_perplexity > row.max_style_perplexity) == (row.doc_id >= len(clean))
        for row in results
    )


def test_keeps_heavily_duplicated_clean_text(spark):
    generator = TextGenerator(6)
    texts = [generator.text(150) for _ in range(400)]
    texts += [texts[0]] * 200 + [generator.edited(texts[1], 1) for _ in range(100)]
    assert all(
        row.kept for row in evaluate_quality(make_documents(spark, texts)).collect()
    )


def test_sample_counts_are_exact_and_verdicts_agree_with_unseen_labels(spark, sample):
    verdicts_df = quality_verdicts(spark, sample)
    expected = [
        counted_by_hand(doc.text)
        for doc in collect_sorted_by_id(
            spark.read.parquet(f"{sample}/documents.parquet")
        )
    ]
    assert [
        row[1:]
        for row in collect_sorted_by_id(
            verdicts_df.select("doc_id", *COUNT_COLUMNS, "base_failed")
        )
    ] == expected

    labelled = (
        verdicts_df.where("not base_failed")
        .join(spark.read.parquet(f"{sample}/labels.parquet"), "doc_id")
        .collect()
    )
    assert np.mean([row.kept for row in labelled if row.quality == 1]) > 0.98
    assert np.mean([row.kept for row in labelled if row.quality == 0]) < 0.2


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    half_repeated = " ".join([*(f"w{n}" for n in range(26)), *["x"] * 26])
    texts = [
        *EDGE_CASE_TEXTS,
        "a\na\n \n \na\r\nA",
        "a a a a",
        "#*$%&|<>!",
        half_repeated,
        f"{half_repeated} x",
        TextGenerator().text(100_000),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, texts * 2, [None, *range(len(texts) - 1)] * 2)
    )
    results = evaluate_quality(docs).collect()
    assert Counter(
        tuple(row[name] for name in (*COUNT_COLUMNS, "base_failed")) for row in results
    ) == Counter(map(counted_by_hand, texts * 2))
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert Counter(row.text for row in filtered_df.collect()) == {
        half_repeated: 2,
        texts[-1]: 2,
    }


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_input_and_empty_texts(spark, texts):
    assert [
        row.kept for row in evaluate_quality(make_documents(spark, texts)).collect()
    ] == [False] * len(texts)
