"""Jobs that run each operator on its full standard table with production parameters.

Every job takes a SparkSession and the directory containing documents.parquet, pages.parquet and embeddings.parquet.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.llm import bpe, warc
from tallymart.llm.curriculum import plan_curriculum, word_count
from tallymart.llm.html_extraction import extract_main_text
from tallymart.llm.near_duplicates import group_near_duplicates
from tallymart.llm.numbering import with_row_numbers
from tallymart.llm.quality import COUNT_COLUMNS, evaluate_quality
from tallymart.llm.repeated_spans import remove_repeats
from tallymart.llm.similar_vectors import group_similar_vectors
from tallymart.llm.suffix_tree import score_documents
from tallymart.llm.url_filter import ALLOW, BLOCK, evaluate_urls, create_rule_table
from tallymart.sources.storage import (
    child,
    materialize,
    new_scratch_path,
    scratch_folder,
)

URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)

# Weight schedules assigned to sources round-robin: decreasing, peaking halfway, and increasing.
# Their mean weights are 5, 2 and 1.
SCHEDULES = ((7.0, 5.0, 3.0), (1.0, 3.0, 1.0), (0.25, 0.75, 2.25))
MIX_BUDGET, MIX_MAX_EPOCHS = 1.5, 2


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page for use in a corpus."""
    return extract_main_text(_read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and positions in the training mix, ordered by first position."""
    sizes = _read_table(spark, data_dir, "documents").select(
        "doc_id", "source", word_count().alias("size")
    )
    sizes = materialize(sizes, new_scratch_path(spark, "sizes"))
    plan = plan_curriculum(
        sizes,
        assign_round_robin_schedules(sizes),
        MIX_BUDGET,
        MIX_MAX_EPOCHS,
        size=F.col("size"),
    )
    sampled_words = (F.col("size") * F.size("positions")).alias("taken")
    mix = plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "positions"
    )
    return mix.orderBy(F.get("positions", 0).asc_nulls_last(), "doc_id")


def assign_round_robin_schedules(docs: DataFrame) -> DataFrame:
    """Assign SCHEDULES round-robin to the distinct sources, sorted by code point with nulls last."""
    sources = with_row_numbers(
        docs.select("source").distinct().orderBy(F.asc_nulls_last("source")), "turn"
    )
    schedules = F.array(*(F.lit(list(schedule)) for schedule in SCHEDULES))
    return sources.select(
        "source", schedules[F.col("turn") % len(SCHEDULES)].alias("schedule")
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text, to audit a tokenizer."""
    ranks = bpe.read_ranks()
    encoded = bpe.encode(_read_table(spark, data_dir, "documents"), ranks, pack=True)
    with_digest = encoded.select(
        "doc_id", "n_tokens", "ids", F.sha2("ids", 256).alias("ids_sha256")
    )
    decoded_sha256 = F.sha2("decoded", 256).alias("decoded_sha256")
    return bpe.decode(with_digest, ranks).select(
        "doc_id", "n_tokens", "ids_sha256", decoded_sha256
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a similarity threshold of 0.85 and flag the one to keep per group."""
    return group_near_duplicates(
        _read_table(spark, data_dir, "documents"), threshold=0.85
    ).drop("row_key")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts and perplexity, and whether it passes the quality filter."""
    evaluated = evaluate_quality(_read_table(spark, data_dir, "documents"))
    return evaluated.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "perplexity"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether URL_RULES allows or blocks each page's URL, along with the matching rule."""
    evaluated = evaluate_urls(
        _read_table(spark, data_dir, "pages").select("page_id", "url"),
        create_rule_table(spark, URL_RULES),
    )
    return evaluated.drop("url")


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, normalise them and read back each page's record metadata."""
    with scratch_folder(spark) as scratch_dir:
        archives = warc.normalise_archives(
            warc.write_archives(_read_table(spark, data_dir, "pages"), scratch_dir)
        )
    return warc.read_records(archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated spans of at least 400 bytes and return per-document counts and a digest of the remaining bytes.

    A passage of just over 50 words usually falls below that threshold and is retained. To report these too,
    `n_repeated` counts the bytes in repeated spans of at least 200 bytes, whether or not they were removed.
    """
    docs = _read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs, min_bytes=400, report_bytes=200).select(
        "doc_id",
        "n_bytes",
        _sum_run_bytes("removed").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        _sum_run_bytes("repeated").alias("n_repeated"),
    )


def similar_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings at a cosine similarity threshold of 0.9 and flag the one to keep per group."""
    groups = group_similar_vectors(
        _read_table(spark, data_dir, "embeddings"), threshold=0.9
    )
    return groups.withColumn("component_id", F.col("component_id").cast("long"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a suffix tree model trained on 80% of the corpus."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return score_documents(_read_table(spark, data_dir, "documents"), is_held_out)


def _sum_run_bytes(runs_column: str) -> Column:
    return F.aggregate(
        runs_column, F.lit(0).cast("long"), lambda acc, run: acc + run.end - run.start
    )


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(child(data_dir, f"{name}.parquet"))
