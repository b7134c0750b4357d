"""Pipeline from raw documents to training tokens: filter, deduplicate, mix and tokenize.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last return
only the `documents` columns and drop any others, regardless of name. Every stage accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.llm import bpe
from tallymart.llm.curriculum import plan_curriculum, build_training_order
from tallymart.llm.near_duplicates import drop_near_duplicates
from tallymart.llm.numbering import with_row_numbers
from tallymart.llm.quality import drop_low_quality
from tallymart.llm.queries import (
    MIX_BUDGET,
    MIX_MAX_EPOCHS,
    assign_round_robin_schedules,
)
from tallymart.llm.repeated_spans import remove_repeats
from tallymart.llm.runtime import workspace
from tallymart.sources.storage import child

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Low enough to detect any repeated passage of more than 50 typical words.
MIN_REPEAT_BYTES = 200


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or outside their language's perplexity range.

    Null and empty texts are dropped. Nulls in other columns and duplicate rows do not cause a document to be dropped.
    """
    return drop_low_quality(docs.select(*COLUMNS))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (five-word shingle similarity of at least 0.8), keeping the smallest id in each group.

    Null and empty texts never match other documents. Rows with the same id and text are deduplicated.
    """
    return drop_near_duplicates(docs.select(*COLUMNS), threshold=0.8, shingle_words=5)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur more than once from the texts and recompute `n_chars`.

    All rows are kept. Text that was null or is removed entirely becomes an empty string.
    """
    cleaned = remove_repeats(docs.select(*COLUMNS), MIN_REPEAT_BYTES).withColumn(
        "text", F.col("kept_text")
    )
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights, and sort them into training order.

    A null source sorts last. Null and empty texts have zero weight, and duplicate rows count as separate documents.
    """
    docs = docs.select(*COLUMNS)
    return build_training_order(
        plan_curriculum(
            docs, assign_round_robin_schedules(docs), MIX_BUDGET, MIX_MAX_EPOCHS
        )
    ).select(*COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row's text as byte-level BPE ids and add its zero-based `position` in training order.

    Null and empty texts produce no ids. Duplicate rows get distinct positions.
    """
    ordered = with_row_numbers(docs.select(*COLUMNS), "position")
    return bpe.encode(ordered, bpe.read_ranks()).select(
        "doc_id", "lang", "source", "position", "n_tokens", "ids"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_copies),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("byte_pair_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result in the shared directory."""
    docs = spark.read.parquet(child(sf_dir, "documents.parquet"))
    with workspace(spark, "corpus") as ws:
        for _, stage in STAGES[:-1]:
            docs = ws.save(stage(spark, docs, sf_dir))
        return ws.keep(STAGES[-1][1](spark, docs, sf_dir))
