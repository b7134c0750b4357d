"""Helpers for building small synthetic test corpora from random syllables."""

import random
import re
from collections.abc import Hashable, Iterable
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "ONE",
    "a b c d",
    "naïve\xa0café \x1f 日本語 🙂",
    "\0 \0\0",
    "x" * 70,
]

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMN_NAMES = """given row_key data base size Target positions slice draw middle knots weight kept component_id node
    language n_words removed n_bytes kept_text ids n_tokens host path rule verdict best digest payload content
    fingerprint copy copies held_out score key n a.b""".split()

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


class TextGenerator:
    """Generates text from a synthetic vocabulary with Zipf-like word frequencies."""

    def __init__(
        self, seed: int = 0, syllables: str = "ka to mi ra su ne lo pi de vu sa ge"
    ):
        self.random = random.Random(seed)
        self.words = [
            "".join(self.random.choices(syllables.split(), k=2 + min(rank // 20, 2)))
            for rank in range(4000)
        ]
        self.weights = [1 / (rank + 2) for rank in range(len(self.words))]

    def text(self, num_words: int) -> str:
        words = self.random.choices(self.words, self.weights, k=num_words)
        return " ".join(
            word + self.random.choices(["", ",", "."], [17, 1, 2])[0] for word in words
        )

    def edited(self, text: str, num_edits: int) -> str:
        words = text.split(" ")
        for index in self.random.sample(range(len(words)), num_edits):
            words[index] = f"new{self.random.randrange(10**6)}"
        return " ".join(words)


def make_documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    texts = list(texts)
    rows = [
        (doc_id, text, "xx", "web", None)
        for doc_id, text in zip(ids or range(len(texts)), texts)
    ]
    return spark.createDataFrame(rows, DOCUMENT_COLUMNS)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: row[0])


def read_rows_in_file_order(table_path: Path) -> list[dict]:
    """Read a table's rows in part-file order, as a sequential data loader would."""
    return [
        row
        for file in sorted(table_path.glob("part-*"))
        for row in pq.ParquetFile(file).read().to_pylist()
    ]


def max_operator_output_rows(plan) -> int:
    """Return the largest output row count of any operator in an executed plan. AQE must be disabled."""
    metrics = (
        plan.metrics().get(name) for name in ("numOutputRows", "pythonNumRowsReceived")
    )
    row_counts = [metric.get().value() for metric in metrics if metric.isDefined()]
    return max(
        [
            0,
            *row_counts,
            *(
                max_operator_output_rows(plan.children().apply(i))
                for i in range(plan.children().size())
            ),
        ]
    )


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER if lower else {})
    )


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
