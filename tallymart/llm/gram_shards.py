"""Score texts with a Kneser-Ney model trained on the same texts, without materialising an n-gram table.

That table would be several times the size of the texts. Instead, n-gram occurrences are shuffled by their
second-to-last word. Each shard then has all the data needed to count its n-grams, their suffixes and their contexts,
and lacks only the discounts and unigram probabilities. The first stage collects the counts for those. The second
scores each occurrence and aggregates the results by text.

Words too frequent for one shard are hot keys, listed in `tabled`. N-grams with a hot key in the second-to-last
position are scored from the model's tables instead.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.llm.batches import (
    Batches,
    iter_chunks,
    find_run_bounds,
    iter_text_batches,
)
from tallymart.llm.hashing import (
    HashLookupTable,
    SortedHashes,
    multiplicative_hash,
    factorize_keys,
)
from tallymart.llm.key_tables import get_pass_count
from tallymart.llm.runtime import Workspace
from tallymart.llm.tokens import (
    FIRST_WORD,
    TokenBatch,
    isin_symbols,
    get_ngrams_at,
    pack,
    assign_passes,
    unpack,
)
from tallymart.operators.frames import union_all

# Average number of occurrences per shard, and the maximum that a single word may contribute to its shard.
SHARD_GRAMS, MAX_WORD_GRAMS = 1 << 18, 1 << 20
# This many packed occurrences take less shuffle space than one row.
NGRAMS_PER_ROW = 2
# Summaries are computed while the fewest tables are on disk, so there is room to shuffle several passes at once.
PASSES_PER_SUMMARY = 2
TEXTS_PER_BLOCK = 1 << 12

SUMMARY_SCHEMA = """shard long, model long, times array<array<long>>,
    singles array<struct<symbol_0: long, n: long, adjusted: long>>, wanted array<long>"""
# Gains for a subset of a block's texts: offsets within the block as 16-bit integers, and one double per offset.
BLOCK_SCHEMA = "block long, places binary, gains binary"


class _OrderCounts(NamedTuple):
    """Per n-gram of one order: a representative occurrence (`witness`), context id, and adjusted and raw counts.

    `gram` maps each n-gram of the next order to its suffix's id, or at the highest order, each occurrence to its n-gram
    id. `seen` is the raw count, and `context_gram` holds one representative n-gram per context.
    """

    gram: np.ndarray
    witness: np.ndarray
    context: np.ndarray
    adjusted: np.ndarray
    seen: np.ndarray
    context_gram: np.ndarray


@dataclass(frozen=True)
class NgramShards:
    """N-gram shards over persisted `tokens`. `order` must be at least 3; `sizes` maps language to word count."""

    tokens: DataFrame
    order: int
    tabled: np.ndarray
    sizes: Mapping[int, int]

    @property
    def passes(self) -> int:
        return get_pass_count(sum(self.sizes.values()) // NGRAMS_PER_ROW)

    def summaries(self, work: Workspace) -> DataFrame:
        """Return one summary row per shard, with its pass index in `turn`.

        `times` holds the counts of counts (1 to 4) for each order from 2, `singles` the shard's contribution to the
        unigram counts, and `wanted` the symbols without a vocabulary id whose probabilities the shard needs.
        """
        order, hot_keys = self.order, self.tabled

        def summarise(packed: pa.Table) -> pa.Table:
            return _summarise_shard(packed, order, hot_keys)

        pass_dfs = (
            self._bundles(ids, with_rows=False)
            for ids in batched(range(self.passes), PASSES_PER_SUMMARY)
        )
        summary_dfs = [
            work.save(df.groupBy("shard").applyInArrow(summarise, SUMMARY_SCHEMA))
            for df in pass_dfs
        ]
        return union_all(summary_dfs).withColumn("turn", F.col("shard") % self.passes)

    def gains(
        self,
        unigrams: DataFrame,
        wanted: DataFrame,
        discounts: Sequence[Mapping],
        work: Workspace,
    ) -> DataFrame:
        """Compute the log-probability `gain` of the sharded n-grams over the unigram model for each `text_key`.

        `unigrams` holds each word's `full` and `used` probabilities, `wanted` the probabilities requested by each shard
        and pass, and `discounts` each model's discounts for every order from 2.
        """
        frequent = (
            unigrams.where(F.col("symbol_0") >= FIRST_WORD)
            .select("symbol_0", "full", "used")
            .toArrow()
        )
        word_ids, *probabilities = (column.to_numpy() for column in frequent.columns)
        probs_by_id = np.ones((word_ids.max(initial=0) + 2, 2))
        probs_by_id[word_ids] = np.column_stack(probabilities)
        model_broadcast = self.tokens.sparkSession.sparkContext.broadcast(
            (probs_by_id, discounts)
        )
        pass_results = []

        def score_shard(packed: pa.Table, rare_unigrams: pa.Table) -> pa.Table:
            return _pack_gains_by_block(
                *_compute_gains(packed, rare_unigrams, *model_broadcast.value)
            )

        for pass_id in range(self.passes):
            rare_unigrams = wanted.where(F.col("turn") == pass_id).groupBy("shard")
            shards = (
                self._bundles([pass_id], with_rows=True)
                .groupBy("shard")
                .cogroup(rare_unigrams)
            )
            blocks = shards.applyInArrow(score_shard, BLOCK_SCHEMA).groupBy("block")
            pass_results.append(
                work.save(blocks.applyInArrow(_merge_block_gains, BLOCK_SCHEMA))
            )
        sums = work.save(
            union_all(pass_results)
            .groupBy("block")
            .applyInArrow(_sum_gains_by_row, "row long, gain double")
        )
        texts = self.tokens.select(F.inline("texts")).join(sums, "row")
        # Duplicate texts have the same gain.
        return texts.groupBy("text_key").agg(F.max("gain").alias("gain"))

    def _bundles(self, pass_ids: Sequence[int], with_rows: bool) -> DataFrame:
        """Pack the given passes' occurrences by shard, as delta-encoded tags (row id and `in_stock` flag) and symbols.

        Shard ids are consecutive across languages, and a shard's pass is its id modulo the number of passes.
        """
        order, hot_keys, passes = self.order, self.tabled, self.passes
        languages, sizes = (
            np.fromiter(values, np.int64)
            for values in (self.sizes, self.sizes.values())
        )
        n_shards = sizes // (SHARD_GRAMS * passes) + 1
        offsets, models = np.cumsum(n_shards) - n_shards, np.repeat(
            languages, n_shards * passes
        )
        offsets, n_shards = HashLookupTable(languages, offsets, 0), HashLookupTable(
            languages, n_shards, 1
        )
        hot_keys = hot_keys[np.isin(assign_passes(hot_keys, passes), pass_ids)]

        def extract_ngrams(batch: pa.RecordBatch, data: list[bytes]) -> np.ndarray:
            tokens = TokenBatch(batch, data)
            idx = np.flatnonzero(
                np.isin(
                    assign_passes(tokens.symbols.low_bytes, passes),
                    np.uint8(pass_ids),
                    kind="sort",
                )
            )
            shard_keys = tokens.symbols.take(idx)
            sharded = np.flatnonzero(~isin_symbols(shard_keys, hot_keys))
            idx = idx.take(sharded) + 1
            shard_keys = shard_keys.take(sharded)
            langs = tokens.field("language")
            # The start-of-text symbol is a hot key, so each shard key is preceded by a symbol from the same text.
            symbols = [
                tokens.symbols.take(idx),
                shard_keys,
                *get_ngrams_at(tokens.symbols, idx - 2, order - 2),
            ]
            tags = tokens.in_stock.take(idx)
            if with_rows:
                tags = tokens.spread(tokens.field("row") << 1, idx) | tags
            buckets = tokens.spread(
                offsets[langs], idx
            ) + shard_keys // passes % tokens.spread(n_shards[langs], idx)
            return np.stack(
                [buckets * passes + assign_passes(shard_keys, passes), tags, *symbols]
            ).T

        def pack_batches(batches: Batches) -> Batches:
            for chunk in iter_chunks(
                (extract_ngrams(*item) for item in iter_text_batches(batches)),
                2 * SHARD_GRAMS,
            ):
                if len(chunk):
                    yield _pack_by_shard(models, *chunk.T)

        return self.tokens.select("texts", "data", "in_stock").mapInArrow(
            pack_batches, "shard long, model long, data binary"
        )


def _pack_by_shard(
    models: np.ndarray, shards: np.ndarray, *columns: np.ndarray
) -> pa.RecordBatch:
    """Pack occurrence tags and symbols into one row per shard. `models` maps each shard id to its model."""
    sort_idx = np.argsort(shards.astype(np.min_scalar_type(len(models))), kind="stable")
    sizes = np.bincount(shards)
    shards = np.flatnonzero(sizes)
    bounds = np.append(0, np.cumsum(sizes[shards]))
    tags, *symbols = (column.take(sort_idx) for column in columns)
    deltas = np.diff(tags, prepend=0)
    deltas[bounds[:-1]] = tags[bounds[:-1]]
    data = [
        pack(np.concatenate([col[start:end] for col in (deltas, *symbols)]))
        for start, end in pairwise(bounds)
    ]
    return pa.record_batch({"shard": shards, "model": models[shards], "data": data})


def _count_shard_ngrams(
    packed: pa.Table, order: int
) -> tuple[np.ndarray, np.ndarray, list[_OrderCounts]]:
    """Return the row id and symbols of each occurrence in a shard, and the counts for every order from 2."""
    parts = [unpack(data).reshape(order + 1, -1) for data in packed["data"].to_pylist()]
    tags = np.concatenate([np.cumsum(part[0]) for part in parts])
    symbols = np.hstack([part[1:] for part in parts])
    orders = []
    del parts

    for length in range(order, 1, -1):
        last, *history = (
            column.take(orders[0].witness) if orders else column
            for column in symbols[:length]
        )
        context_hashes = multiplicative_hash(history)
        ngram_ids, unique_idx = factorize_keys(context_hashes + last)
        context_ids, context_ngrams = factorize_keys(context_hashes.take(unique_idx))
        # Lower orders use continuation counts: the number of distinct symbols that precede the n-gram.
        adjusted = np.bincount(ngram_ids)
        if orders:
            raw_counts = np.bincount(ngram_ids, orders[0].seen)
            unique_idx = orders[0].witness.take(unique_idx)
        else:
            raw_counts = adjusted.astype(np.float64)
            in_stock_ids = ngram_ids[tags & 1 == 1]
            adjusted[in_stock_ids] -= np.bincount(in_stock_ids).take(in_stock_ids) - 1
        orders.insert(
            0,
            _OrderCounts(
                ngram_ids, unique_idx, context_ids, adjusted, raw_counts, context_ngrams
            ),
        )
    return tags >> 1, symbols, orders


def _summarise_shard(packed: pa.Table, order: int, hot_keys: np.ndarray) -> pa.Table:
    """Build a shard's summary row. Unigram counts are complete for its own shard keys and partial for hot keys."""
    _, (last, shard_keys, *_), orders = _count_shard_ngrams(packed, order)
    bigrams, trigrams = orders[:2]
    last = last.take(bigrams.witness)
    raw_counts = bigrams.seen
    hot_idx = np.flatnonzero(isin_symbols(last, hot_keys))
    codes, unique_idx = factorize_keys(last[hot_idx])
    continuations = bigrams.context.take(bigrams.gram.take(trigrams.context_gram))
    unigram_counts = {
        "symbol_0": np.append(
            shard_keys[bigrams.witness[bigrams.context_gram]], last[hot_idx[unique_idx]]
        ),
        "n": np.append(
            np.bincount(bigrams.context, raw_counts),
            np.bincount(codes, raw_counts[hot_idx]),
        ).astype(np.int64),
        "adjusted": np.append(np.bincount(continuations), np.bincount(codes)),
    }
    return pa.table(
        {
            "shard": packed["shard"][:1],
            "model": packed["model"][:1],
            "times": [
                [
                    np.bincount(counts.adjusted, minlength=5)[1:5].tolist()
                    for counts in orders
                ]
            ],
            "singles": _to_single_list_array(
                pa.record_batch(unigram_counts).to_struct_array()
            ),
            "wanted": _to_single_list_array(
                pa.array(np.unique(last[(raw_counts > 1) & (last < FIRST_WORD)]))
            ),
        }
    )


def _to_single_list_array(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _compute_gains(
    packed: pa.Table,
    rare_unigrams: pa.Table,
    probs_by_id: np.ndarray,
    discounts: Sequence[Mapping],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row id of each occurrence in a shard and its leave-one-out (LOO) gain over the unigram model.

    For a bigram that occurs once, the second word's unigram probability cancels out of the gain, so it is not needed.
    """
    rows, (last, *_), orders = _count_shard_ngrams(packed, len(discounts) + 1)
    model = packed["model"][0].as_py()
    repeated = np.flatnonzero(orders[0].seen > 1)
    p_full, p_loo = np.ones((2, len(orders[0].witness)))
    p_full[repeated], p_loo[repeated] = _lookup_unigram_probs(
        last[orders[0].witness[repeated]], rare_unigrams, probs_by_id
    ).T
    p_unigram = p_loo

    for lower, counts, discounts_by_model in zip([None, *orders], orders, discounts):
        if lower:
            p_full = p_full.take(lower.gram)
            p_loo = p_loo.take(lower.gram)
            p_unigram = p_unigram.take(lower.gram)
        n = counts.adjusted
        context = counts.context
        discount_by_count = np.array([0, *discounts_by_model[model]])
        discount = discount_by_count.take(n, mode="clip")
        total = np.bincount(context, n)
        backoff = np.bincount(context, discount)
        # When left out, an n-gram with a count of 1 gets probability only from its context's backoff mass.
        p_loo = p_loo * np.where(
            total > 1, (backoff - discount_by_count[1]) / np.maximum(total - 1, 1), 1
        ).take(context)
        idx = np.flatnonzero(n > 1)
        n_loo, ctx = n[idx] - 1, context[idx]
        d_loo = discount_by_count.take(n_loo, mode="clip")
        p_loo[idx] = (
            n_loo - d_loo + (backoff[ctx] - discount[idx] + d_loo) * p_full[idx]
        ) / (total[ctx] - 1)
        if counts is not orders[-1]:
            p_full = (n - discount + backoff.take(context) * p_full) / total.take(
                context
            )
    return rows, np.log(p_loo / p_unigram).take(orders[-1].gram)


def _lookup_unigram_probs(
    symbols: np.ndarray, rare_unigrams: pa.Table, probs_by_id: np.ndarray
) -> np.ndarray:
    """Look up each symbol's `full` and `used` unigram probabilities, defaulting to 1 if missing."""
    probs = probs_by_id.take(symbols, axis=0, mode="clip")
    rare_idx = np.flatnonzero(symbols < FIRST_WORD)
    hash_index = SortedHashes(rare_unigrams["symbol_0"].to_numpy())
    rare_probs = np.column_stack(
        [rare_unigrams[name].to_numpy() for name in ("full", "used")]
    )
    probs[rare_idx] = np.vstack([rare_probs[hash_index.order], np.ones(2)])[
        hash_index.find(symbols[rare_idx])
    ]
    return probs


def _pack_gains_by_block(rows: np.ndarray, gains: np.ndarray) -> pa.Table:
    """Sum the gains over each run of equal row ids and pack the sums by row block."""
    starts = find_run_bounds(rows)[:-1]
    blocks, offsets = np.divmod(rows[starts], TEXTS_PER_BLOCK)
    bounds = find_run_bounds(blocks).tolist()
    columns = {
        "places": offsets.astype("<i2"),
        "gains": np.add.reduceat(gains, starts).astype("<f8"),
    }
    packed = {
        name: [col[start:end].tobytes() for start, end in pairwise(bounds)]
        for name, col in columns.items()
    }
    return pa.table({"block": blocks[bounds[:-1]], **packed})


def _sum_gains_by_row(parts: pa.Table) -> pa.Table:
    """Sum one block's partial results into a total `gain` per `row`."""
    offsets, gains = (b"".join(parts[name].to_pylist()) for name in ("places", "gains"))
    sums = np.bincount(np.frombuffer(offsets, "<i2"), np.frombuffer(gains, "<f8"))
    return pa.table(
        {
            "row": parts["block"][0].as_py() * TEXTS_PER_BLOCK + np.arange(len(sums)),
            "gain": sums,
        }
    )


def _merge_block_gains(parts: pa.Table) -> pa.Table:
    return _pack_gains_by_block(
        *(column.to_numpy() for column in _sum_gains_by_row(parts).columns)
    )
