import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallymart.llm import key_tables, tallies
from tallymart.llm.batches import align_batches_to_groups
from tallymart.llm.components import find_roots, find_local_roots
from tallymart.llm.hashing import (
    KEYS_PER_BLOCK,
    FrequencyRankedKeys,
    SortedHashes,
    multiplicative_hash,
    mix64,
    factorize_keys,
)
from tallymart.llm.runtime import (
    WORKSPACE_SPARK_CONF,
    Workspace,
    bloom_prefilter,
    ship_package,
    workspace,
)
from tallymart.llm.tokens import PackedIntegers, isin_symbols, pack, unpack
from tallymart.llm.words import TokenizedTexts
from tallymart.sources.storage import exists
from tests.llm.corpus import max_operator_output_rows, reference_connected_components

PARTS = st.sampled_from(
    [b"a", b"A", b"\x00", b"\xc3\xa9", b"abcdefghijklmno", b" ", b"\n", b"\x0b"]
)
TEXTS = st.lists(PARTS).map(b"".join)
KEYS = st.integers(-(2**63), 2**63 - 1)


@given(st.lists(TEXTS, max_size=6))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    tokenized = TokenizedTexts(texts)
    expected = [word for text in texts for word in text.split()]
    assert tokenized.counts.tolist() == [len(text.split()) for text in texts]
    hashes = tokenized.hashes().tolist()
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )


@given(st.sets(KEYS), st.lists(KEYS))
def test_sorted_hashes_lookup_matches_only_stored_keys(stored_keys, extra_keys):
    keys = np.array(list(stored_keys), np.int64)
    lookup_keys = [*stored_keys, *extra_keys]
    table = SortedHashes(keys)
    actual = [
        keys[table.order[index]] if index >= 0 else None
        for index in table.find(np.array(lookup_keys, np.int64))
    ]
    assert actual == [key if key in stored_keys else None for key in lookup_keys]


@given(st.lists(st.integers(0, 5)).map(sorted), st.integers(1, 4))
def test_no_group_spans_two_batches(keys, batch_size):
    batches = (
        pa.record_batch({"key": keys[start : start + batch_size]})
        for start in range(0, len(keys), batch_size)
    )
    aligned = [
        batch["key"].to_pylist() for batch in align_batches_to_groups(batches, "key")
    ]
    assert sum(aligned, []) == keys
    assert sum(len(set(batch)) for batch in aligned) == len(set(keys))


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))))
def test_local_root_is_smallest_node_in_component(edges):
    roots = find_local_roots(20, *np.array(edges, int).reshape(-1, 2).T)
    assert dict(enumerate(roots)) == reference_connected_components(range(20), edges)


@pytest.mark.parametrize("links_per_task", [40, 10_000])
def test_finds_roots_of_chain_star_and_random_graphs(
    spark, nothing_fits, links_per_task
):
    rng = random.Random(1)
    chain = rng.sample(range(150), 150)
    edges = [*zip(chain, chain[1:]), *((399, leaf) for leaf in range(200, 400))]
    edges += [(rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(120)]
    with workspace(spark, "test") as ws:
        roots = dict(
            find_roots(
                spark.createDataFrame(edges, "node long, other long"),
                ws,
                links_per_task,
            ).collect()
        )
    assert roots == {
        node: root
        for node, root in reference_connected_components(range(700), edges).items()
        if node != root
    }


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidate_ids = {
        row.id
        for row in bloom_prefilter(
            spark.range(200_000), spark.range(0, 200_000, 10), "id"
        ).collect()
    }
    assert candidate_ids >= set(range(0, 200_000, 10))
    assert len(candidate_ids) < 21_000


def test_workspace_cleanup_preserves_results_and_restores_conf(spark):
    original_conf = {name: spark.conf.get(name) for name in WORKSPACE_SPARK_CONF}
    with workspace(spark, "test") as ws:
        result = ws.keep(ws.save(spark.range(5)))
    assert not exists(spark, ws.folder)
    assert result.count() == 5
    assert {
        name: spark.conf.get(name) for name in WORKSPACE_SPARK_CONF
    } == original_conf


def test_workspace_limits_buffer_sizes_for_long_texts(spark):
    def measure_batch_sizes(batches):
        yield pa.record_batch({"size": [batch.nbytes for batch in batches]})

    conf_keys = (
        "parquet.hadoop.vectored.io.enabled",
        "parquet.page.size.row.check.min",
    )
    with workspace(spark, "test") as ws:
        texts_df = ws.save(
            spark.range(0, 100, 1, 1).selectExpr(
                "repeat(md5(string(id)), 3000) AS text"
            )
        )
        assert (
            max(
                row.size
                for row in texts_df.mapInArrow(
                    measure_batch_sizes, "size long"
                ).collect()
            )
            < 2 << 20
        )
        assert [spark.conf.get(key) for key in conf_keys] == ["false", "2"]
    assert [spark.conf.get(key, None) for key in conf_keys] == [None, None]


def count_exploded_rows(plan):
    row_count = (
        plan.metrics().apply("numOutputRows").value()
        if plan.nodeName() == "Generate"
        else 0
    )
    return row_count + sum(
        count_exploded_rows(plan.children().apply(i))
        for i in range(plan.children().size())
    )


def test_multi_pass_lookup_explodes_each_key_once(
    spark, nothing_fits, settings, monkeypatch, tmp_path
):
    settings("spark.sql.adaptive.enabled", False)
    monkeypatch.setattr(key_tables, "BROADCAST_ENTRIES", 0)
    monkeypatch.setattr(key_tables, "ROWS_PER_PASS", 100)
    ship_package(spark)
    exploded_counts = []

    class SpyWorkspace(Workspace):
        def save(self, df):
            df.collect()
            exploded_counts.append(
                count_exploded_rows(df._jdf.queryExecution().executedPlan())
            )
            return super().save(df)

    def extract_features(batch, data):
        keys = np.frombuffer(b"".join(data), np.int8).astype(np.int64)
        return {"id": batch["id"]}, keys, np.cumsum([0, *map(len, data)])

    texts_df = spark.createDataFrame(
        [(0, bytes(range(128))), (1, bytes(range(128, 256)))], "id long, data binary"
    )
    weights_df = spark.range(-128, 128).selectExpr(
        "id AS key", "1L AS n", "double(id) AS weight"
    )
    sums_df = key_tables.sum_weights(
        texts_df,
        weights_df,
        extract_features,
        "id long",
        SpyWorkspace(str(tmp_path), "test"),
    )
    assert sorted(sums_df.collect()) == [(0, sum(range(128))), (1, sum(range(-128, 0)))]
    assert np.count_nonzero(exploded_counts) == 3
    assert sum(exploded_counts) == 256


@given(st.lists(KEYS | st.integers(-2, 2) | st.integers(2**24 - 3, 2**24 + 1)))
def test_pack_unpack_round_trip(values):
    assert unpack(pack(np.array(values, np.int64))).tolist() == values


@given(
    st.lists(
        st.lists(KEYS | st.integers(-2, 2) | st.integers(2**24 - 3, 2**24 + 1)),
        min_size=1,
        max_size=3,
    )
)
def test_packed_integers_support_random_access(chunks):
    packed = PackedIntegers([pack(np.array(chunk, np.int64)) for chunk in chunks])
    values = sum(chunks, [])
    assert packed.take(np.arange(len(values))[::-1]).tolist() == values[::-1]
    assert packed.whole().tolist() == values
    assert packed.low_bytes.tolist() == [value & 255 for value in values]
    assert packed.zeros.tolist() == [
        index for index, value in enumerate(values) if value == 0
    ]


@given(st.lists(KEYS | st.integers(-2, 2)), st.lists(KEYS | st.just(0)))
def test_key_factorization_and_rank_lookup_are_exact(values, extra_keys):
    keys = np.array(values, np.int64)
    codes, unique_indices = factorize_keys(keys)
    assert sorted(keys[unique_indices].tolist()) == sorted(set(values))
    assert keys[unique_indices][codes].tolist() == values
    ranks = dict(zip(values, codes.tolist()))
    lookup_keys = [*values, *extra_keys]
    actual = FrequencyRankedKeys(keys[unique_indices]).find(
        np.array(lookup_keys, np.int64)
    )
    assert actual.tolist() == [ranks.get(key, -1) for key in lookup_keys]


def test_packed_counts_are_exact_across_skewed_partitions(spark):
    rng = np.random.default_rng(1)
    chunks = [
        np.append(rng.zipf(1.3, size), [-1] * (size // 100))
        for size in (0, 100, 900, 4000, 5000)
    ]
    df = spark.createDataFrame(
        [(chunk.astype(np.int64).tobytes(),) for chunk in chunks], "data binary"
    ).repartition(4)
    counts = Counter(np.concatenate(chunks).astype(np.int64).tolist())

    def extract_keys(_, data):
        return np.frombuffer(b"".join(data), np.int64)

    with workspace(spark, "test") as ws:
        frequent_counts = dict(
            tallies.find_frequent_keys(df, extract_keys, 0.009, 5, ws).collect()
        )
        tuple_counts_df = tallies.count_marked_tuples(
            df,
            lambda *args: np.stack(np.divmod(extract_keys(*args), 2)).T,
            ["half"],
            10_000,
        )
        actual = sorted(tuple_counts_df.collect())
    assert frequent_counts == {
        key: n for key, n in counts.items() if n >= 0.009 * counts.total()
    }
    assert actual == sorted(
        {
            (key // 2, counts[key & -2] + counts[key | 1], counts[key | 1])
            for key in counts
        }
    )


def test_rare_keys_are_not_materialized_with_small_partitions(
    spark, settings, tmp_path
):
    settings("spark.sql.adaptive.enabled", False)
    ship_package(spark)
    peak_row_counts = []

    class SpyWorkspace(Workspace):
        def save(self, df):
            df.collect()
            peak_row_counts.append(
                max_operator_output_rows(df._jdf.queryExecution().executedPlan())
            )
            return super().save(df)

    def generate_keys(batch, _):
        (task_id,) = batch["id"].to_pylist()
        return np.array(
            [
                *range(1000 * task_id, 1000 * task_id + 998),
                -1,
                -2 if task_id < 9 else -3,
            ]
        )

    df = spark.range(0, 16, 1, 16).selectExpr("id", "binary('') AS data")
    frequent_df = tallies.find_frequent_keys(
        df, generate_keys, 0.0005, 5, SpyWorkspace(str(tmp_path), "test")
    )
    assert dict(frequent_df.collect()) == {-1: 16, -2: 9}
    assert 0 < max(peak_row_counts) <= 16 * spark.sparkContext.defaultParallelism


@given(st.lists(TEXTS, max_size=6))
def test_word_flags_are_bitwise_or_of_byte_flags(texts):
    byte_flags = bytes(1 << b"aA\x00\xc3ho ".find(byte) % 8 for byte in range(256))
    expected = [
        sum(set(word.translate(byte_flags))) for text in texts for word in text.split()
    ]
    assert TokenizedTexts(texts).flags(byte_flags).tolist() == expected


@given(
    st.lists(st.integers(-5, 20) | st.integers(-(2**63), 0)),
    st.lists(st.integers(-5, 10)),
)
def test_isin_symbols_matches_ids_and_hashes(symbols, target_symbols):
    mask = isin_symbols(np.array(symbols, np.int64), np.array(target_symbols, np.int64))
    assert mask.tolist() == [symbol in target_symbols for symbol in symbols]


def test_hash_is_independent_of_array_position():
    assert set(mix64(np.zeros(2 * KEYS_PER_BLOCK + 1, np.int64)).tolist()) == {
        0xE220A8397B1DCDAF
    }


def test_multiplicative_hash_has_no_collisions_for_small_integer_tuples():
    columns = np.indices((30,) * 4).reshape(4, -1)
    assert len(np.unique(multiplicative_hash(columns))) == 30**4
    assert columns.max() == 29
