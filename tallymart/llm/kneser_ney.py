"""Per-language interpolated modified Kneser-Ney models (Chen and Goodman, 1998), trained with Spark.

Each language has two models. The word model treats every word as a symbol, however rare. The style model keeps only
function words and replaces every other word with its shape: its character classes and length bucket. The word model
detects garbled text. The style model detects lists and spam, even when they are so common that the word model has
learnt their vocabulary.

N-grams are counted over all documents without pruning. Each is stored in a table as its log-probability delta over the
lower orders, so a text's log probability is a sum over its n-grams. A model that only scores its own training documents
stores most of that sum per text instead, which takes far less space.

N-grams in boilerplate (passages that the corpus repeats many times) are counted only once. Otherwise the model would
memorise heavily duplicated texts and underestimate their perplexity.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.llm.batches import Batches, iter_text_batches
from tallymart.llm.gram_shards import MAX_WORD_GRAMS, NgramShards
from tallymart.llm.hashing import (
    FrequencyRankedKeys,
    SortedHashes,
    chain_hash,
    multiplicative_hash,
    factorize_keys,
)
from tallymart.llm.key_tables import (
    KeySets,
    run_in_passes,
    get_pass_count,
    split_by_frequency,
    sum_weights,
    with_hash_key,
)
from tallymart.llm.runtime import Workspace, to_utf8_bytes, workspace
from tallymart.llm.tallies import count_marked_tuples, find_frequent_keys
from tallymart.llm.tokens import (
    BEGIN,
    END,
    FIRST_SHAPE,
    FIRST_WORD,
    TOKEN_SCHEMA,
    TokenBatch,
    isin_symbols,
    get_ngrams_at,
    pack,
    build_token_row,
    assign_passes,
    unpack,
)
from tallymart.llm.words import TokenizedTexts, rolling_hashes
from tallymart.operators.frames import union_all
from tallymart.session import run_concurrently

MAX_ORDER = 4
# A model key is the language key (always even) plus one of these offsets.
WORDS, STYLE = 0, 1

# The word model spreads its out-of-vocabulary probability mass uniformly over this many spellings.
SPELLINGS = 1 << 32
# Minimum share of a language's words, and minimum count, for function words such as articles and prepositions.
SMALL_WORD_SHARE, SMALL_WORD_COUNT = 0.001, 10
# Boilerplate is detected by anchor phrases with at least STOCK_SHARE of all anchors, so there are at most 200,000.
PHRASE_WORDS = 6
PHRASES_PER_LANDMARK = 8
STOCK_REACH = 24
STOCK_SHARE, STOCK_COUNT = 5e-6, 5
# Fallback discounts for n-grams with counts of 1, 2 and 3+, used when there is too little data to estimate them.
DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)
# Each pass selects few of the stored tokens, so a task reads up to about this many to amortise its startup cost.
TOKENS_PER_TASK = 1 << 24
# Used to plan passes: style n-grams repeat so often that about this many aggregate into one table row.
STYLE_NGRAMS_PER_ROW = 24

# Character classes, one bit each. Non-ASCII bytes count as lower-case letters, and unlisted bytes as symbols.
CHARACTER_CLASSES = (
    bytes(range(ord("a"), ord("z") + 1)) + bytes(range(128, 256)),
    bytes(range(ord("A"), ord("Z") + 1)),
    b"0123456789",
    b".?!",
    b",;:'\"()-",
)
LENGTH_BUCKET_BOUNDS = (4, 8, 16)


def _build_char_class_bits() -> bytes:
    bits = np.full(256, 1 << len(CHARACTER_CLASSES), np.uint8)
    for class_index, characters in enumerate(CHARACTER_CLASSES):
        bits[list(characters)] = 1 << class_index
    return bits.tobytes()


_CHAR_CLASS_BITS = _build_char_class_bits()
_LENGTH_BUCKETS = np.searchsorted(
    LENGTH_BUCKET_BOUNDS, np.arange(LENGTH_BUCKET_BOUNDS[-1] + 1), side="right"
)


@dataclass(frozen=True)
class Alphabet:
    """Encodes texts as n-grams. Words in `numbered` get ids from FIRST_WORD, with function words below `small_end`.

    Other frequent words get ids only because ids are more compact than the hashes used for the remaining words.
    """

    order: int
    numbered: FrequencyRankedKeys
    small_end: int

    def symbols(self, keys: np.ndarray) -> np.ndarray:
        ranks = self.numbered.find(keys)
        return np.where(ranks >= 0, FIRST_WORD + ranks, keys | -(1 << 63))

    def spell(
        self, words: TokenizedTexts, hashes: np.ndarray, languages: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbols and shapes of each text's words, wrapped in BEGIN and END."""
        class_bits = words.flags(_CHAR_CLASS_BITS)
        length_buckets = _LENGTH_BUCKETS.take(words.ends - words.starts, mode="clip")
        shapes = FIRST_SHAPE + (
            length_buckets << len(CHARACTER_CLASSES) + 1 | class_bits
        )
        return _add_boundary_symbols(
            self.symbols(_word_keys(words, hashes, languages)), words
        ), _add_boundary_symbols(shapes, words)

    def grams(
        self, words: TokenizedTexts, hashes: np.ndarray, languages: np.ndarray
    ) -> tuple[list[list], np.ndarray]:
        """Return each model's n-grams ending at every position (including BEGIN and END), and each text's bounds.

        The n-grams are columnar: the model key, the last symbol, then the preceding symbols.
        """
        bounds = words.bounds + 2 * np.arange(len(words.bounds))
        ngrams = []
        for model, symbols in _symbols_by_model(
            *self.spell(words, hashes, languages), self.small_end
        ).items():
            columns = [np.repeat(languages + model, np.diff(bounds)), symbols]
            while len(columns) <= self.order:
                columns.append(np.roll(columns[-1], 1))
                columns[-1][bounds[:-1]] = BEGIN
            ngrams.append(columns)
        return ngrams, bounds


@dataclass(frozen=True)
class LookupCache:
    """Avoids most word lookups when a model scores its own training texts.

    Every multi-word sequence in the weights table has a `tabled` symbol in one of its last two positions. `by_number`
    holds the unigram weights indexed by word id.
    """

    tabled: np.ndarray
    by_number: np.ndarray


@dataclass(frozen=True)
class KneserNeyModel:
    """A fitted model. `weights` holds each symbol sequence's combined log-probability weight as n-gram and context.

    If set, `gains` holds the total contribution of all other sequences to each training text, excluding those
    in `shortcuts`.
    """

    alphabet: Alphabet
    weights: DataFrame
    gains: DataFrame | None = None
    shortcuts: LookupCache | None = None

    def score(
        self, texts: DataFrame, extract_features, schema: str, work: Workspace
    ) -> DataFrame:
        """Return perplexities per text (language, data), plus `extract_features(batch, texts, words, hashes)`.

        `schema` declares the extracted columns. `perplexity` uses the word model and `style_perplexity` the style
        model. `unigram_perplexity` uses the word model's lowest order, which duplicate texts do not affect as long as
        there is a higher order.
        """
        model_bc = texts.sparkSession.sparkContext.broadcast(
            (self.alphabet, self.shortcuts)
        )

        def extract_features_and_keys(
            batch: pa.RecordBatch, data: list[bytes]
        ) -> tuple[dict, KeySets, np.ndarray]:
            (alphabet, lookup_cache), words = model_bc.value, TokenizedTexts(data)
            hashes = words.hashes()
            features = extract_features(batch, data, words, hashes)
            features = {
                **features,
                "n_tokens": words.counts + 1,
                "text_key": batch["text_key"],
            }
            ngrams, bounds = alphabet.grams(words, hashes, batch["language"].to_numpy())
            weights_by_id = lookup_cache.by_number if lookup_cache else np.zeros(1)
            features["numbered"] = np.add.reduceat(
                weights_by_id.take(ngrams[WORDS][1], mode="clip"), bounds[:-1]
            )
            return (
                features,
                _build_ngram_key_sets(ngrams, lookup_cache),
                bounds * len(ngrams),
            )

        keyed = texts.select("*", _text_key())
        schema = f"{schema}, n_tokens long, text_key long, numbered double"
        sums = sum_weights(keyed, self.weights, extract_features_and_keys, schema, work)
        word_model_sums = {
            name: F.col(name) + F.col("numbered")
            for name in ("perplexity", "unigram_perplexity")
        }
        sums = sums.withColumns(word_model_sums).drop("numbered")
        if self.gains is not None:
            sum_with_gain = F.col("perplexity") + F.coalesce("gain", F.lit(0))
            sums = (
                sums.join(self.gains, "text_key", "left")
                .withColumn("perplexity", sum_with_gain)
                .drop("gain")
            )
        vocab_sizes = {
            "perplexity": SPELLINGS,
            "unigram_perplexity": SPELLINGS,
            "style_perplexity": FIRST_WORD - 1,
        }
        perplexities = {
            name: F.exp(math.log(size) - F.col(name) / F.col("n_tokens"))
            for name, size in vocab_sizes.items()
        }
        return sums.withColumns(perplexities).drop("n_tokens", "text_key")


def fit_kneser_ney(
    docs: DataFrame,
    order: int = 3,
    leave_one_out: bool = False,
    within: Workspace | None = None,
) -> KneserNeyModel:
    """Fit each language's models on all documents (text, lang). If `within` is given, they share its lifetime.

    With `leave_one_out`, the models are only valid for scoring the training documents: the word model predicts each
    word with that occurrence excluded from the counts, so a garbled text cannot lower its own perplexity.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 1 to {MAX_ORDER}.")
    texts = docs.select(language_key(), to_utf8_bytes("text").alias("data"))

    with workspace(docs.sparkSession, "kneser-ney") as work:
        alphabet, partial_weights, gains, lookup_cache = _train_model(
            texts, order, leave_one_out, work
        )
        aggs = [
            F.max("n").alias("n"),
            *(
                F.sum(name).alias(name)
                for name in partial_weights.drop("key", "n").columns
            ),
        ]
        weights = run_in_passes(
            lambda in_pass: partial_weights.where(in_pass).groupBy("key").agg(*aggs),
            partial_weights.count(),
            within or work,
        )
        if gains is not None:
            gains = within.save(gains) if within else work.keep(gains)
        return KneserNeyModel(
            alphabet, weights if within else work.keep(weights), gains, lookup_cache
        )


def language_key() -> Column:
    """Return an even 64-bit key for each value of `lang`, including null."""
    return F.shiftleft(F.xxhash64(F.col("lang").cast("string")), 1).alias("language")


def discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the numbers of n-grams seen one to four times."""
    if min(n1, n2, n3, n4) > 0:
        scale = n1 / (n1 + 2 * n2)
        estimated = (
            1 - 2 * scale * n2 / n1,
            2 - 3 * scale * n3 / n2,
            3 - 4 * scale * n4 / n3,
        )
        if min(estimated) > 0:
            return estimated
    return DEFAULT_DISCOUNTS


def _ngram_columns(length: int) -> list[str]:
    """Return an n-gram's key columns: the model, the last symbol, then the preceding symbols."""
    return ["model", *(f"symbol_{offset}" for offset in range(length))]


def _context_columns(length: int) -> list[str]:
    return ["model", *_ngram_columns(length)[2:]]


def _join_on_hash(rows: DataFrame, right: DataFrame, join_keys: list[str]) -> DataFrame:
    """Inner join on a 64-bit hash of the join keys, which Spark sorts much faster than the columns themselves."""
    left, right = (df.withColumn("key", F.xxhash64(*join_keys)) for df in (rows, right))
    return left.join(right.drop(*join_keys), "key").drop("key")


def _is_model(kind: int) -> Column:
    return F.col("model").bitwiseAND(1) == kind


def _text_key() -> Column:
    return F.xxhash64("language", "data").alias("text_key")


def _add_boundary_symbols(values: np.ndarray, words: TokenizedTexts) -> np.ndarray:
    """Insert BEGIN before and END after each text's per-word values."""
    return np.insert(
        values,
        np.repeat(words.bounds, 2)[1:-1],
        np.tile([BEGIN, END], len(words.counts)),
    )


def _symbols_by_model(
    symbols: np.ndarray, shapes: np.ndarray, function_word_end: int
) -> dict[int, np.ndarray]:
    return {
        WORDS: symbols,
        STYLE: shapes
        + (symbols - shapes) * (symbols.view(np.uint64) < function_word_end),
    }


def _build_ngram_key_sets(
    ngrams: list[list], lookup_cache: LookupCache | None
) -> KeySets:
    """Build both models' lookup keys for the symbol sequences that end at each position and may have a weight."""
    keys, sets, position_sets, n_sets = [], [], [], 0
    for kind, (model, last, *context) in enumerate(ngrams):
        if kind == WORDS and lookup_cache:
            needs_context = isin_symbols(last, lookup_cache.tabled)
            needs_context |= np.roll(needs_context, 1)
            needs_unigram = needs_context | (last < 0)
            ngram_hashes, positions = model + np.minimum(last, 0), np.flatnonzero(
                needs_context
            )
            ngram_hashes[positions] = multiplicative_hash(
                column.take(positions) for column in (model, last, *context)
            )
        else:
            needs_context = needs_unigram = np.ones(len(last), bool)
            ngram_hashes = multiplicative_hash((model, last, *context))
        codes, unique_indices = factorize_keys(ngram_hashes)
        set_ids = n_sets + np.arange(len(unique_indices))
        sequence_keys = chain_hash([model[unique_indices]])
        position_sets.append(n_sets + codes)
        n_sets += len(unique_indices)
        # BEGIN is used as context but is never predicted.
        is_predicted = last[unique_indices] != BEGIN
        keys.append(sequence_keys[is_predicted])
        sets.append(set_ids[is_predicted])
        for mask, columns in ((needs_unigram, [last]), (needs_context, context)):
            selected = np.flatnonzero(mask.take(unique_indices))
            set_ids = set_ids.take(selected)
            sequence_keys = sequence_keys.take(selected)
            unique_indices = unique_indices.take(selected)
            for column in columns:
                keys.append(
                    sequence_keys := chain_hash([column[unique_indices]], sequence_keys)
                )
                sets.append(set_ids)
    return KeySets(
        np.concatenate(keys),
        np.concatenate(sets),
        np.column_stack(position_sets).ravel(),
    )


def _word_keys(
    words: TokenizedTexts, hashes: np.ndarray, languages: np.ndarray
) -> np.ndarray:
    return hashes.view(np.int64) + np.repeat(languages, words.counts)


def _select_anchor_phrases(
    words: TokenizedTexts, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sample phrases by hash to represent their surrounding text, and return their start indices and hashes."""
    phrases = rolling_hashes(hashes, PHRASE_WORDS)
    starts = np.flatnonzero(phrases.astype(np.uint8) % PHRASES_PER_LANDMARK == 0)
    starts = starts[
        starts + PHRASE_WORDS
        <= words.bounds[np.searchsorted(words.bounds, starts, side="right")]
    ]
    return starts, phrases[starts]


def _mark_boilerplate_words(
    words: TokenizedTexts, hashes: np.ndarray, boilerplate: SortedHashes
) -> np.ndarray:
    """Return a mask of the words near a boilerplate phrase in the same text."""
    starts, phrases = _select_anchor_phrases(words, hashes)
    starts = starts[boilerplate.find(phrases) >= 0, None]
    next_text = np.searchsorted(words.bounds, starts, side="right")
    is_boilerplate = np.zeros(len(hashes), bool)
    windows = starts + np.arange(-STOCK_REACH, PHRASE_WORDS + STOCK_REACH)
    is_boilerplate[
        np.clip(windows, words.bounds[next_text - 1], words.bounds[next_text] - 1)
    ] = True
    return is_boilerplate


def _find_boilerplate_phrases(texts: DataFrame) -> tuple[SortedHashes, int]:
    """Return the boilerplate phrases and a word count. The count is for planning only, as task retries inflate it."""
    n_words = texts.sparkSession.sparkContext.accumulator(0)

    def extract_phrases(_: pa.RecordBatch, data: list[bytes]) -> np.ndarray:
        words = TokenizedTexts(data)
        n_words.add(len(words.starts))
        return _select_anchor_phrases(words, words.hashes())[1]

    with workspace(texts.sparkSession, "phrases") as work:
        boilerplate = find_frequent_keys(
            texts, extract_phrases, STOCK_SHARE, STOCK_COUNT, work
        )
        return SortedHashes(boilerplate.toArrow()["key"].to_numpy()), n_words.value


@dataclass(frozen=True)
class _NgramCounts:
    """The n-grams and contexts to store for one order, and each model's counts of counts from 1 to 4 (`times`)."""

    length: int
    grams: DataFrame
    contexts: DataFrame
    times: list


@dataclass(frozen=True)
class _CorpusStats:
    """Word counts per language, plus the hot symbols (too frequent for one shard) and their total count."""

    sizes: dict[int, int]
    crowded: np.ndarray
    n_crowded: int


def _train_model(
    texts: DataFrame, order: int, leave_one_out: bool, work: Workspace
) -> tuple[Alphabet, DataFrame, DataFrame | None, LookupCache | None]:
    """Return the alphabet, the table weights, the per-text gains from sharded n-grams, and the lookup cache.

    N-grams are partitioned into passes by their second-to-last symbol. This puts their contexts and suffixes in the
    same pass, so passes share only the discounts and the unigrams.
    """
    spark = texts.sparkSession
    held_out = (F.lit(leave_one_out) & _is_model(WORDS)).cast("int")
    phrases, n_words = _find_boilerplate_phrases(texts)
    boilerplate_bc = spark.sparkContext.broadcast(phrases)
    alphabet, stats = _build_alphabet(texts, boilerplate_bc, order, n_words)
    with workspace(spark, "counts") as counts_work:
        with workspace(spark, "tokens") as tokens_work:
            tokens = _store_tokens(texts, boilerplate_bc, alphabet, tokens_work)
            shards, table_symbols, n_rows, gains = (
                None,
                None,
                sum(stats.sizes.values()),
                None,
            )
            cores = spark.sparkContext.defaultParallelism
            tokens = tokens.coalesce(cores * (n_rows // (cores * TOKENS_PER_TASK) + 1))
            if leave_one_out and order > 2:
                table_symbols, n_rows = (
                    np.append([BEGIN, END], stats.crowded),
                    stats.n_crowded + n_rows // STYLE_NGRAMS_PER_ROW,
                )
                shards = NgramShards(tokens, order, table_symbols, stats.sizes)
            n_passes = get_pass_count(n_rows)
            pass_size = (n_words + (stats.n_crowded if shards else n_words)) // n_passes
            pass_counts = (
                _count_ngrams(
                    tokens, alphabet, table_symbols, pass_index, n_passes, pass_size
                )
                for pass_index in range(n_passes)
            )
            unigram_counts, higher_orders = zip(
                *(
                    _count_orders(ngrams, order, held_out, counts_work)
                    for ngrams in pass_counts
                )
            )
            unigram_counts = union_all(unigram_counts)
            counts_of_counts = [
                [row for counts in order_counts for row in counts.times]
                for order_counts in zip(*higher_orders)
            ]
            if shards:
                roots, unigrams, shard_unigrams, counts_of_counts = _merge_shard_counts(
                    shards, unigram_counts, counts_of_counts, held_out, counts_work
                )
            else:
                roots, unigrams = _estimate_unigrams(
                    unigram_counts, held_out, counts_work
                )
            discounts_by_order = [
                _discounts_by_model(order_counts) for order_counts in counts_of_counts
            ]
            if shards:
                gains = work.save(
                    shards.gains(
                        unigrams.where(_is_model(WORDS)),
                        shard_unigrams,
                        discounts_by_order,
                        tokens_work,
                    )
                )

        lookup_cache, uncached = (
            _build_lookup_cache(unigrams, table_symbols) if shards else (None, unigrams)
        )
        partial_weights = [
            work.save(
                _weights(roots, _context_columns(1), 1).union(
                    _weights(uncached, _ngram_columns(1), 1)
                )
            )
        ]
        for orders in filter(None, higher_orders):
            with workspace(spark, "estimates") as scratch:
                lower, weights = unigrams, []
                for counts, model_discounts in zip(orders, discounts_by_order):
                    contexts, length = (
                        _compute_context_stats(counts, model_discounts, held_out),
                        counts.length,
                    )
                    lower = _estimate_probabilities(
                        counts.grams, contexts, lower, length, held_out
                    )
                    lower = scratch.save(lower) if length < order else lower
                    weights += [
                        _weights(contexts, _context_columns(length), length),
                        _weights(lower, _ngram_columns(length), length),
                    ]
                partial_weights.append(work.save(union_all(weights)))
    return alphabet, union_all(partial_weights), gains, lookup_cache


def _build_lookup_cache(
    unigrams: DataFrame, table_symbols: np.ndarray
) -> tuple[LookupCache, DataFrame]:
    """Return the lookup cache and the unigram estimates that it does not cover."""
    has_id = _is_model(WORDS) & (F.col("symbol_0") >= FIRST_WORD)
    cache_entries = unigrams.where(has_id).select("symbol_0", "weight").toArrow()
    word_ids, weights = (column.to_numpy() for column in cache_entries.columns)
    weights_by_id = np.zeros(word_ids.max(initial=0) + 2)
    weights_by_id[word_ids] = weights
    return LookupCache(table_symbols, weights_by_id), unigrams.where(~has_id)


def _estimate_unigrams(
    singles: DataFrame, held_out: Column, work: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Aggregate partial unigram counts and return each model's empty-context statistics and unigram estimates."""
    singles = singles.groupBy(_ngram_columns(1)).agg(
        F.sum("n").alias("n"), F.sum("adjusted").alias("adjusted")
    )
    with workspace(singles.sparkSession, "singles") as scratch:
        counts = _summarise_order(scratch.save(singles), 1, held_out, scratch)
        roots = work.save(
            _compute_context_stats(counts, _discounts_by_model(counts.times), held_out)
        )
        return roots, work.save(
            _estimate_probabilities(counts.grams, roots, None, 1, held_out)
        )


def _merge_shard_counts(
    shards: NgramShards,
    singles: DataFrame,
    times: list[list],
    held_out: Column,
    work: Workspace,
) -> tuple[DataFrame, DataFrame, DataFrame, list[list]]:
    """Merge table and shard counts into empty contexts, unigrams, the unigrams shards need, and counts of counts."""
    with workspace(singles.sparkSession, "summaries") as scratch:
        summaries = shards.summaries(scratch)
        singles = singles.where(
            _is_model(STYLE) | F.col("symbol_0").isin(shards.tabled.tolist())
        )
        roots, unigrams = _estimate_unigrams(
            singles.union(summaries.select("model", F.inline("singles"))),
            held_out,
            work,
        )
        requested = summaries.select(
            "turn", "shard", "model", F.explode("wanted").alias("symbol_0")
        )
        matched = _join_on_hash(
            requested, unigrams.where(F.col("symbol_0") < FIRST_WORD), _ngram_columns(1)
        )
        shard_unigrams = work.save(
            matched.select("turn", "shard", "symbol_0", "full", "used")
        )

        by_order = summaries.select(
            "model", F.posexplode("times").alias("place", "times")
        ).groupBy("place", "model")
        shard_counts = by_order.agg(
            *(F.sum(F.col("times")[count]) for count in range(4))
        ).collect()
    times = [
        [*table_counts, *(row[1:] for row in shard_counts if row.place == index)]
        for index, table_counts in enumerate(times)
    ]
    return roots, unigrams, shard_unigrams, times


def _build_alphabet(
    texts: DataFrame, boilerplate_bc: Broadcast, order: int, n_words: int
) -> tuple[Alphabet, _CorpusStats]:
    def extract_words(batch: pa.RecordBatch, data: list[bytes]) -> np.ndarray:
        words = TokenizedTexts(data)
        languages = batch["language"].to_numpy()
        hashes = words.hashes()
        keys = _word_keys(words, hashes, languages)
        is_boilerplate = _mark_boilerplate_words(words, hashes, boilerplate_bc.value)
        return np.stack([np.repeat(languages, words.counts), keys, is_boilerplate]).T

    with workspace(texts.sparkSession, "words") as work:
        n, raw_count = F.col("n"), F.col("seen")
        counts = count_marked_tuples(texts, extract_words, ["language", "key"], n_words)
        counts = work.save(
            counts.select(
                "language", "key", (n - F.col("marked")).alias("n"), n.alias("seen")
            )
        )
        totals = work.save(
            counts.groupBy("language").agg(
                F.sum(n).alias("total"), F.sum(raw_count).alias("size")
            )
        )
        function_words = counts.join(totals, "language").where(
            (n >= SMALL_WORD_COUNT) & (n >= SMALL_WORD_SHARE * totals.total)
        )
        # Consecutive ids spread a language's most frequent words across different shards.
        function_words = function_words.select("language", "seen", "key").toArrow()
        keys = function_words.sort_by(
            [("language", "ascending"), ("seen", "descending")]
        )["key"].to_numpy()
        frequent = split_by_frequency(counts.select("key", raw_count.alias("n")))[0]
        frequent = frequent.sort_by([("n", "descending")])["key"].to_numpy()
        hot_key_counts = dict(
            counts.where(raw_count > MAX_WORD_GRAMS).select("key", "seen").collect()
        )
        sizes = dict(totals.select("language", "size").collect())
    vocab_keys = np.append(keys, frequent[~np.isin(frequent, keys)])
    alphabet = Alphabet(order, FrequencyRankedKeys(vocab_keys), FIRST_WORD + len(keys))
    return alphabet, _CorpusStats(
        sizes,
        alphabet.symbols(np.fromiter(hot_key_counts, np.int64)),
        sum(hot_key_counts.values()),
    )


def _store_tokens(
    texts: DataFrame, boilerplate_bc: Broadcast, alphabet: Alphabet, work: Workspace
) -> DataFrame:
    alphabet_bc = texts.sparkSession.sparkContext.broadcast(alphabet)

    def encode_batches(batches: Batches) -> Batches:
        for batch, data in iter_text_batches(batches):
            words = TokenizedTexts(data)
            hashes = words.hashes()
            symbols, shapes = alphabet_bc.value.spell(
                words, hashes, batch["language"].to_numpy()
            )
            is_boilerplate = _add_boundary_symbols(
                _mark_boilerplate_words(words, hashes, boilerplate_bc.value), words
            )
            ends = np.flatnonzero(symbols == END)
            is_boilerplate[ends] = is_boilerplate[ends - 1]
            yield pa.record_batch(
                {
                    **build_token_row(batch, symbols, is_boilerplate),
                    "shapes": [pack(shapes)],
                }
            )

    texts_with_ids = texts.select(
        "*", _text_key(), F.monotonically_increasing_id().alias("row")
    )
    tokens = work.save(
        texts_with_ids.mapInArrow(encode_batches, f"{TOKEN_SCHEMA}, shapes binary")
    )
    alphabet_bc.destroy()
    return tokens


def _count_ngrams(
    stored_tokens: DataFrame,
    alphabet: Alphabet,
    table_symbols: np.ndarray | None,
    pass_index: int,
    n_passes: int,
    size: int,
) -> DataFrame:
    """Count the n-grams of one pass. If `table_symbols` is given, other word n-grams are left to the shards."""
    order = alphabet.order
    function_word_end = alphabet.small_end
    offset = min(order - 1, 1)

    def extract_ngrams(batch: pa.RecordBatch, data: list[bytes]) -> np.ndarray:
        tokens, ngrams = TokenBatch(batch, data), []
        shapes = np.concatenate(
            [unpack(packed) for packed in batch["shapes"].to_pylist()]
        )
        for model, symbols in _symbols_by_model(
            tokens.symbols.whole(), shapes, function_word_end
        ).items():
            partition_keys = symbols[: len(symbols) - offset]
            positions = np.flatnonzero(
                (assign_passes(partition_keys, n_passes) == pass_index)
                & (symbols[offset:] != BEGIN)
            )
            if model == WORDS and table_symbols is not None:
                positions = positions.compress(
                    isin_symbols(partition_keys.take(positions), table_symbols)
                )
            positions += offset
            models = tokens.spread(tokens.field("language") + model, positions)
            ngrams.append(
                np.stack(
                    [
                        models,
                        *get_ngrams_at(symbols, positions, order),
                        tokens.in_stock.take(positions),
                    ]
                )
            )
        return np.hstack(ngrams).T

    deduplicated_count = F.col("n") - F.greatest(F.col("marked") - 1, F.lit(0))
    return count_marked_tuples(
        stored_tokens, extract_ngrams, _ngram_columns(order), size
    ).select(*_ngram_columns(order), deduplicated_count.alias("n"))


def _count_orders(
    ngrams: DataFrame, order: int, held_out: Column, work: Workspace
) -> tuple[DataFrame, list[_NgramCounts]]:
    """Roll n-grams up into partial unigram counts and the counts for each higher order."""
    ngrams = ngrams.withColumn("adjusted", F.col("n"))
    orders = []
    with workspace(ngrams.sparkSession, "grams") as scratch:
        for length in range(order, 1, -1):
            ngrams = scratch.save(ngrams)
            orders.insert(0, _summarise_order(ngrams, length, held_out, work))
            # Lower orders use continuation counts: the number of distinct symbols that precede the n-gram.
            ngrams = ngrams.groupBy(_ngram_columns(length - 1)).agg(
                F.sum("n").alias("n"), F.count("*").alias("adjusted")
            )
        return work.save(ngrams), orders


def _summarise_order(
    ngrams: DataFrame, length: int, held_out: Column, work: Workspace
) -> _NgramCounts:
    """Aggregate one order's counts. Rows with a count of at most `held_out` are dropped, as they score as unseen."""
    adjusted = F.col("adjusted")
    exceeds_held_out = F.col("n") > held_out
    counts_of_counts = [
        F.count_if(adjusted == count).alias(f"n{count}") for count in (1, 2, 3, 4)
    ]
    contexts = ngrams.groupBy(_context_columns(length)).agg(
        F.sum("n").alias("n"),
        F.sum(adjusted).alias("total"),
        *counts_of_counts[:2],
        F.count_if(adjusted > 2).alias("more"),
    )
    actions = [
        lambda: work.save(ngrams.where(exceeds_held_out)),
        lambda: work.save(contexts.where(exceeds_held_out)),
        ngrams.groupBy("model").agg(*counts_of_counts).collect,
    ]
    return _NgramCounts(length, *run_concurrently(ngrams.sparkSession, actions))


def _discounts_by_model(
    partial_counts: Iterable[Sequence[int]],
) -> dict[int, tuple[float, ...]]:
    """Sum one order's partial counts of counts and return each model's `discounts`."""
    totals = defaultdict(int)
    for model, *counts in partial_counts:
        totals[model] += np.array(counts)
    return {model: discounts(*counts) for model, counts in totals.items()}


def _compute_context_stats(
    counts: _NgramCounts,
    model_discounts: Mapping[int, tuple[float, ...]],
    held_out: Column,
) -> DataFrame:
    """Return one order's contexts with their `total` count, `discounts` and total discounted mass (`spare`).

    `back_off` scales the lower-order probability of an n-gram that has no count left after subtracting `held_out`.
    """
    total = F.col("total")
    discount_mass = F.col("spare")
    n_singletons = F.col("n1")
    values = pa.array(list(model_discounts.values()), pa.list_(pa.float64()))
    table = pa.table(
        {"model": pa.array(list(model_discounts), pa.int64()), "discounts": values}
    )
    contexts = counts.contexts.join(
        F.broadcast(counts.contexts.sparkSession.createDataFrame(table)), "model"
    )
    contexts = contexts.withColumn(
        "spare", F.expr("n1 * discounts[0] + n2 * discounts[1] + more * discounts[2]")
    )
    back_off = F.when(
        (held_out == 0) | (n_singletons == 0), discount_mass / total
    ).when(total == 1, 1.0)
    contexts = contexts.withColumn(
        "back_off",
        back_off.otherwise((discount_mass - F.col("discounts")[0]) / (total - 1)),
    )
    contexts = contexts.drop("n1", "n2", "more")
    if counts.length > 1:
        return contexts.withColumn("weight", F.log("back_off"))

    # Unigrams back off to a uniform distribution. The baseline score assumes a language with no function words.
    n_function_words = F.count_if(
        _is_model(STYLE) & (F.col("symbol_0") >= FIRST_WORD)
    ).alias("small_words")
    base_vocab_size = F.when(_is_model(WORDS), SPELLINGS).otherwise(FIRST_WORD - 1)
    uniform = 1 / (base_vocab_size + F.col("small_words"))
    contexts = contexts.join(
        counts.grams.groupBy("model").agg(n_function_words), "model"
    )
    return contexts.withColumns(
        {
            "uniform": uniform,
            "weight": F.log(F.col("back_off") * uniform * base_vocab_size),
        }
    )


def _estimate_probabilities(
    ngrams: DataFrame,
    contexts: DataFrame,
    lower: DataFrame | None,
    length: int,
    held_out: Column,
) -> DataFrame:
    """Estimate one order's n-gram probabilities from all counts (`full`) and with `held_out` subtracted (`used`)."""
    rows = _join_on_hash(ngrams, contexts.drop("n", "weight"), _context_columns(length))
    if lower is None:
        rows = rows.withColumns({"full": F.col("uniform"), "used": F.col("uniform")})
    else:
        rows = _join_on_hash(
            rows, lower.drop("n", "weight"), _ngram_columns(length - 1)
        )

    def get_discount(count: Column) -> Column:
        return F.get("discounts", (F.least(count, F.lit(3)) - 1).cast("int"))

    def compute_probability(n_excluded: Column | int) -> Column:
        count = F.col("adjusted") - n_excluded
        discount_mass = (
            F.col("spare") - get_discount(F.col("adjusted")) + get_discount(count)
        )
        return (count - get_discount(count) + discount_mass * F.col("full")) / (
            F.col("total") - n_excluded
        )

    back_off_prob = F.col("back_off") * F.col("used")
    scoring_prob = F.when(
        F.col("adjusted") > held_out, compute_probability(held_out)
    ).otherwise(back_off_prob)
    weight = F.log(scoring_prob / back_off_prob).alias("weight")
    return rows.select(
        *_ngram_columns(length),
        "n",
        compute_probability(0).alias("full"),
        scoring_prob.alias("used"),
        weight,
    )


def _weights(rows: DataFrame, parts: list[str], length: int) -> DataFrame:
    """Return one order's non-zero n-gram or context weights by hash key, with one column per perplexity metric."""
    metric_conditions = {
        "perplexity": _is_model(WORDS),
        "unigram_perplexity": _is_model(WORDS) & F.lit(length == 1),
        "style_perplexity": _is_model(STYLE),
    }
    weights = (
        F.when(condition, F.col("weight")).otherwise(0.0).alias(name)
        for name, condition in metric_conditions.items()
    )
    return with_hash_key(
        rows.where("weight != 0").select(*parts, "n", "weight"), parts
    ).select("key", "n", *weights)
