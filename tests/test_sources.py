import json
import shutil
from contextlib import ExitStack
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest

from tallymart.session import run_concurrently
from tallymart.sources import storage
from tallymart.sources.deliveries import FileLayout, read_fields
from tallymart.sources.documents import read_records, write_document
from tallymart.sources.exports import read_csv, write_csv
from tallymart.sources.tables import Table
from tests.compare import collect_sorted_rows

ITEMS = Table(
    "items",
    "id bigint NOT NULL, label string, year int",
    key=("id",),
    partition_by="year",
)


def items(spark, *rows):
    return spark.createDataFrame(rows, "id int, label string, year int")


def make_items_failing_if_buffered(spark, folder):
    """Build a single-partition DataFrame that fails unless writing starts for every year before its input ends."""

    def fail_if_buffered(batches):
        yield from batches
        if len(list(folder.rglob("year=*"))) < 3:
            raise RuntimeError("The task holds all its rows.")

    df = spark.range(0, 1_500_000, 1, 1).selectExpr(
        "id", "'label' AS label", "int(2022 + id % 3) AS year"
    )
    return df.mapInArrow(fail_if_buffered, df.schema)


def test_partitioned_export_writes_without_buffering_all_rows(spark, tmp_path):
    write_csv(
        make_items_failing_if_buffered(spark, tmp_path),
        str(tmp_path),
        partition_by=["year"],
    )
    counts_df = (
        read_csv(spark, str(tmp_path), "id bigint, label string, year int")
        .groupBy("year")
        .count()
    )
    assert dict(counts_df.collect()) == {2022: 500_000, 2023: 500_000, 2024: 500_000}


def test_unsorted_writes_resets_after_last_context_exits_and_respects_session_config(
    spark,
):
    first_context = storage.unsorted_writes(spark)
    second_context = storage.unsorted_writes(spark)
    with ExitStack() as stack:
        stack.enter_context(first_context)
        with second_context:
            stack.close()
            assert spark.conf.get(storage.OPEN_FILES_SETTING) == str(
                storage.MAX_OPEN_FILES_PER_TASK
            )
    assert spark.conf.get(storage.OPEN_FILES_SETTING) == "0"

    configured_session = spark.newSession()
    configured_session.conf.set(storage.OPEN_FILES_SETTING, 2)
    with storage.unsorted_writes(configured_session):
        assert configured_session.conf.get(storage.OPEN_FILES_SETTING) == "2"
    assert configured_session.conf.get(storage.OPEN_FILES_SETTING) == "2"


def test_data_dir_precedence_is_argument_then_env_var_then_default(
    spark, tmp_path, monkeypatch
):
    explicit_dir, env_dir, default_dir = (
        tmp_path / name for name in ("given", "configured", "default")
    )
    for folder in (explicit_dir, env_dir, default_dir):
        folder.mkdir()
    monkeypatch.setattr(storage, "DEFAULT_DATA_DIR", str(default_dir))
    monkeypatch.setenv(storage.DATA_DIR_ENV_VAR, str(env_dir))
    assert storage.resolve_data_dir(spark, str(explicit_dir)) == str(explicit_dir)
    assert storage.resolve_data_dir(spark) == str(env_dir)
    monkeypatch.delenv(storage.DATA_DIR_ENV_VAR)
    assert storage.resolve_data_dir(spark) == str(default_dir)
    with pytest.raises(FileNotFoundError, match="no data at .*missing"):
        storage.resolve_data_dir(spark, str(tmp_path / "missing"))


def test_cluster_session_requires_checkpoint_dir():
    def make_cluster_session(conf: dict):
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )

    assert (
        storage.get_checkpoint_dir(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_checkpoint_dir(make_cluster_session({}))


def test_local_session_creates_default_checkpoint_dir_once():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert storage.get_checkpoint_dir(session) == storage.get_checkpoint_dir(session)
    assert Path(checkpoint_dirs[-1]).is_dir()


def test_scratch_folder_is_removed_on_failure(spark):
    with pytest.raises(ZeroDivisionError), storage.scratch_folder(spark) as scratch_dir:
        storage.materialize(spark.range(3), scratch_dir)
        raise ZeroDivisionError
    assert scratch_dir.startswith(storage.get_checkpoint_dir(spark))
    assert not storage.exists(spark, scratch_dir)


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(3).count, spark.range(1).count]) == [
        3,
        1,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(3).count, lambda: 1 / 0])


def test_insert_or_ignore_does_not_update_existing_rows(spark, tmp_path):
    ITEMS.insert_or_ignore(items(spark, (1, "first", 2023)), tmp_path)
    ITEMS.insert_or_ignore(
        items(spark, (1, "second", 2024), (2, "new", None)), tmp_path
    )
    assert collect_sorted_rows(ITEMS.read(spark, tmp_path)) == [
        (1, "first", 2023),
        (2, "new", None),
    ]


def test_append_does_not_commit_stale_output_from_killed_job(spark, tmp_path):
    ITEMS.replace(items(spark, (1, "a", 2024)), tmp_path / "other")
    stale_task_dir = (
        Path(ITEMS.path(tmp_path))
        / "_temporary"
        / "0"
        / "task_202401010000_0001_m_000000"
    )
    shutil.copytree(
        Path(ITEMS.path(tmp_path / "other")) / "year=2024", stale_task_dir / "year=2024"
    )

    ITEMS.insert_or_ignore(items(spark, (1, "a", 2024)), tmp_path)
    assert collect_sorted_rows(ITEMS.read(spark, tmp_path)) == [(1, "a", 2024)]


def test_full_table_and_dynamic_partition_overwrite(spark, tmp_path, settings):
    settings("spark.sql.sources.partitionOverwriteMode", "dynamic")
    ITEMS.replace(items(spark, (1, "a", 2022)), tmp_path)
    ITEMS.replace(items(spark, (2, "b", 2023), (3, "c", 2024)), tmp_path)
    ITEMS.replace_partitions(items(spark, (4, "d", 2024)), tmp_path)
    assert collect_sorted_rows(ITEMS.read(spark, tmp_path), "id") == [(2,), (4,)]


def test_directory_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    unrelated_file = tmp_path / "items" / "notes.txt"
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        ITEMS.replace(items(spark), tmp_path)
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_csv(items(spark), str(unrelated_file.parent))
    assert unrelated_file.read_text() == "keep me"


def test_document_preserves_order_nulls_decimals_and_special_characters(
    spark, tmp_path, settings
):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    path = tmp_path / "new" / "folder" / "report.json"
    record = {"a": 'Zoë "確認"\n', "b": Decimal("1234567890123456.10"), "c": None}
    edge_case_df = spark.createDataFrame([record], "a string, b decimal(28,2), c int")
    sections = {
        "many": spark.range(100).orderBy("id", ascending=False),
        "none": spark.range(0),
        "one": edge_case_df,
    }

    write_document(spark, str(path), {"stale": spark.range(5)})
    write_document(spark, str(path), sections, single=["one"], fields={"title": "Ü"})

    assert json.loads(path.read_text(encoding="utf-8"), parse_float=Decimal) == {
        "title": "Ü",
        "many": [{"id": n} for n in reversed(range(100))],
        "none": [],
        "one": record,
    }
    assert storage.entries(spark, str(path.parent)) == ["report.json"]


def test_document_is_read_in_parallel(spark, tmp_path, settings):
    path = str(tmp_path / "report.json")
    edge_case_df = spark.createDataFrame([('"many":[\n{',)], "id string")
    sections = {"many": spark.range(500), "none": spark.range(0), "odd": edge_case_df}
    write_document(spark, path, sections, fields={"title": "{"})
    settings("spark.sql.files.maxPartitionBytes", 512)
    records_df = read_records(spark, path, str(tmp_path / "scratch"))
    assert len(records_df.inputFiles()) > 10
    expected = [*(("many", n) for n in range(500)), ("odd", '"many":[\n{')]
    assert (
        sorted(
            (row.section, json.loads(row.record)["id"]) for row in records_df.collect()
        )
        == expected
    )


def test_failed_write_preserves_existing_document(spark, tmp_path):
    path = tmp_path / "report.json"
    write_document(spark, str(path), {"rows": spark.range(1)})
    with pytest.raises(TypeError):
        write_document(
            spark, str(path), {"rows": spark.range(2)}, fields={"not_json": object()}
        )
    assert json.loads(path.read_text()) == {"rows": [{"id": 0}]}
    assert storage.entries(spark, str(tmp_path)) == ["report.json"]


def test_write_document_rejects_directory_path(spark, tmp_path):
    with pytest.raises(IsADirectoryError):
        write_document(spark, str(tmp_path), {"rows": spark.range(1)})


def test_csv_export_round_trips(spark, tmp_path):
    rows = [
        (1, " padded ", 2023),
        (2, 'say "hi", twice', 2024),
        (3, "two\nlines", 2024),
        (4, "back\\slash", 2024),
    ]
    write_csv(items(spark, *rows), str(tmp_path / "export"), partition_by=["year"])
    assert (
        collect_sorted_rows(
            read_csv(spark, str(tmp_path / "export"), "id int, label string, year int")
        )
        == rows
    )


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path, settings):
    settings("spark.sql.files.maxPartitionBytes", 256)
    settings("spark.sql.files.openCostInBytes", 1)
    landing_dir = tmp_path / "delivery"
    landing_dir.mkdir()
    (landing_dir / "n 1+%.csv").write_text(
        "\r\n".join(map(str, range(1, 501))), encoding="utf-8-sig", newline=""
    )
    (landing_dir / "n2.csv").write_text("1\n\n3\n")
    (landing_dir / "N3.csv").write_text("1\n2\n")

    fields_df = read_fields(
        spark,
        str(landing_dir),
        FileLayout("n", ",", "value int", heading_lines=1),
        str(tmp_path / "scratch"),
    )

    expected = [("n 1+%.csv", n, str(n)) for n in range(2, 501)] + [
        ("n2.csv", 2, None),
        ("n2.csv", 3, "3"),
    ]
    assert collect_sorted_rows(fields_df, "file_name", "line_no", "value") == expected


def test_partitioned_table_writes_without_buffering_all_rows(spark, tmp_path):
    ITEMS.replace(make_items_failing_if_buffered(spark, tmp_path), str(tmp_path))
    counts_df = ITEMS.read(spark, str(tmp_path)).groupBy("year").count()
    assert dict(counts_df.collect()) == {2022: 500_000, 2023: 500_000, 2024: 500_000}
