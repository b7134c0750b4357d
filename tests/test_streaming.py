"""Tests that streaming results match the reference SQL regardless of batching, arrival order or interruptions."""

import random
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallymart.plans.bank.sql import INGESTED_ACTUALS
from tallymart.sources import feeds
from tallymart.sources.tables import Table
from tallymart.streaming import bank, company, sql, upserts
from tallymart.streaming.batches import Pace
from tallymart.streaming.upserts import UpsertTable
from tests.cases import REFERENCE_QUERIES
from tests.compare import assert_tables_equal, collect_sorted_rows, run_sql
from tests.feedfiles import (
    read_landing_files,
    read_feed_rows,
    make_feed_table,
    write_files,
)

ONE_FILE_PER_BATCH = Pace(max_bytes_per_batch=1)


class IncrementalFeed:
    """A copy of a data directory in which one feed starts empty and is populated one file at a time."""

    def __init__(self, source_dir: str, feed: feeds.Feed, folder: Path):
        shutil.copytree(
            source_dir, folder, ignore=shutil.ignore_patterns(f"{feed.name}.parquet")
        )
        # copytree preserves the permissions of the source directory, which may be read-only.
        folder.chmod(0o755)
        self.location = str(folder)
        self.feed = feed
        self.numbers = count()
        Path(feed.path(folder)).mkdir()

    def deliver(self, rows: list[dict]) -> None:
        pq.write_table(
            make_feed_table(self.feed, rows),
            f"{self.feed.path(self.location)}/{next(self.numbers)}.parquet",
        )


def inject_failure(
    monkeypatch,
    target_class: type,
    method_name: str,
    should_skip=lambda instance: False,
) -> None:
    """Patch a method to raise OSError after it runs, or without running it if `should_skip(instance)` is true."""
    original_method = getattr(target_class, method_name)

    def call_and_fail(instance, *args):
        if not should_skip(instance):
            original_method(instance, *args)
        raise OSError("stopped by the test")

    monkeypatch.setattr(target_class, method_name, call_and_fail)


@pytest.mark.parametrize(
    "job, feed",
    [
        (bank.ingest_files, feeds.LANDING_LINES),
        (bank.track_budget, feeds.BANK_ACTUALS),
        (company.track_otif, feeds.SALES_ORDERS),
        (company.track_usage_risk, feeds.SAAS_USAGE),
    ],
    ids=["files", "budget", "orders", "usage"],
)
def test_stream_matches_reference_after_out_of_order_batches_and_partial_write(
    spark, awkward, tmp_path, monkeypatch, job, feed
):
    rows = read_feed_rows(awkward, feed.name)
    random.Random(1).shuffle(rows)
    source = IncrementalFeed(awkward, feed, tmp_path / "feeds")
    target = str(tmp_path / "target")

    source.deliver(rows[0::3])
    job(spark, source.location, target)
    source.deliver(rows[1::3])
    skipped_tables = (company.SUPPLIER_MONTHS, bank.FILE_LINE_COUNTS)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        inject_failure(
            patch, Table, "replace_partitions", lambda table: table in skipped_tables
        )
        inject_failure(
            patch, UpsertTable, "upsert", lambda table: table in skipped_tables
        )
        job(spark, source.location, target)
    source.deliver(rows[2::3])

    assert_tables_equal(
        job(spark, source.location, target), run_sql(REFERENCE_QUERIES[job], awkward)
    )


def order(
    arrival_no: int, so_key: int, order_date: str, supplier_key: int | None
) -> dict:
    defaults = {"quantity": 1, "unit_price": 5}
    return {
        "arrival_no": arrival_no,
        "so_key": so_key,
        "order_date": order_date,
        "supplier_key": supplier_key,
        **defaults,
    }


def test_lower_arrival_no_replaces_stored_order_exactly_once(
    spark, empty, tmp_path, monkeypatch
):
    source = IncrementalFeed(empty, feeds.SALES_ORDERS, tmp_path / "feeds")
    target = str(tmp_path / "target")
    source.deliver([order(5, 1, "2023-12-31", 7), order(6, 2, "2024-01-01", None)])
    company.track_otif(spark, source.location, target)
    source.deliver([order(1, 1, "2024-01-02", None), order(9, 2, "2025-01-01", 7)])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        inject_failure(patch, UpsertTable, "upsert")
        company.track_otif(spark, source.location, target)

    assert collect_sorted_rows(company.track_otif(spark, source.location, target)) == [
        (None, "2024-01", 2, 0, 0.0, 10)
    ]
    assert collect_sorted_rows(
        company.ORDERS.read(spark, target), "so_key", "arrival_no"
    ) == [(1, 1), (2, 6)]
    assert sorted(entry.name for entry in Path(target).iterdir()) == [
        "_checkpoints",
        "orders",
        "supplier_otif",
    ]


@pytest.mark.parametrize(
    "job, feed",
    [
        (bank.track_budget, feeds.BANK_ACTUALS),
        (company.track_otif, feeds.SALES_ORDERS),
        (company.track_usage_risk, feeds.SAAS_USAGE),
    ],
    ids=["budget", "orders", "usage"],
)
def test_small_batch_appends_changes_without_rewriting_existing_files(
    spark, sample, tmp_path, job, feed
):
    rows = read_feed_rows(sample, feed.name)
    source = IncrementalFeed(sample, feed, tmp_path / "feeds")
    target = tmp_path / "target"
    source.deliver(rows[:-20])
    job(spark, source.location, str(target))
    files_before = set(target.rglob("*.parquet"))
    source.deliver(rows[-20:])

    assert_tables_equal(
        job(spark, source.location, str(target)),
        run_sql(REFERENCE_QUERIES[job], sample),
    )
    files_after = set(target.rglob("*.parquet"))
    assert files_before < files_after
    assert (
        sum(pq.read_metadata(file).num_rows for file in files_after - files_before)
        <= 3 * 20
    )


@pytest.mark.parametrize(
    "owner, method",
    [(Table, "replace"), (UpsertTable, "upsert")],
    ids=["during", "after"],
)
def test_failure_during_or_after_compaction_causes_no_data_loss(
    spark, awkward, tmp_path, monkeypatch, owner, method
):
    monkeypatch.setattr(upserts, "FEW_CHANGE_BYTES", 0)
    monkeypatch.setattr(upserts, "COMPACTION_SHARE", 0)
    rows = sorted(
        read_feed_rows(awkward, "sales_orders"), key=lambda row: -row["arrival_no"]
    )
    source = IncrementalFeed(awkward, feeds.SALES_ORDERS, tmp_path / "feeds")
    target = str(tmp_path / "target")
    source.deliver(rows[0::3])
    company.track_otif(spark, source.location, target)
    source.deliver(rows[1::3])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        inject_failure(patch, owner, method)
        company.track_otif(spark, source.location, target)
    source.deliver(rows[2::3])

    assert_tables_equal(
        company.track_otif(spark, source.location, target),
        run_sql(sql.SUPPLIER_MONTHS, awkward),
    )
    assert company.ORDERS.read(spark, target).count() == len(
        {row["so_key"] for row in rows}
    )
    assert spark.read.parquet(f"{target}/orders/changes").isEmpty()


def test_landing_files_are_ingested_exactly_once(spark, awkward, tmp_path):
    first_file, *remaining_files = read_landing_files(awkward).items()
    landing_dir = write_files(tmp_path / "delivery", dict([first_file]))
    target = str(tmp_path / "target")
    bank.ingest_files(spark, landing_dir, target)
    write_files(tmp_path / "delivery", dict(remaining_files))
    line_counts_df = bank.ingest_files(spark, landing_dir, target, ONE_FILE_PER_BATCH)

    assert_tables_equal(line_counts_df, run_sql(sql.FILE_TALLIES, awkward))
    assert_tables_equal(
        bank.STREAMED_ACTUALS.read(spark, target).drop("load_batch"),
        run_sql(INGESTED_ACTUALS, awkward),
    )
    assert (
        bank.STREAMED_QUARANTINE.read(spark, target).count()
        == line_counts_df.groupBy().sum("rejected_lines").first()[0]
    )


def test_running_stream_ingests_new_files_until_stopped(spark, tmp_path):
    landing_dir = write_files(
        tmp_path / "delivery", {"actual_1.csv": ["2024-01-01,B1,1,5"]}
    )
    staged_file = Path(
        write_files(tmp_path / "upload", {"actual_2.csv": ["2024-01-02,B1,1,7"]}),
        "actual_2.csv",
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            bank.ingest_files,
            spark,
            landing_dir,
            str(tmp_path / "target"),
            Pace("1 second"),
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        for query in spark.streams.active:
            try:
                query.processAllAvailable()
                staged_file.rename(Path(landing_dir, staged_file.name))
                query.processAllAvailable()
            finally:
                query.stop()

    assert collect_sorted_rows(future.result(), "file_name", "total_amount") == [
        ("actual_1.csv", 5),
        ("actual_2.csv", 7),
    ]
