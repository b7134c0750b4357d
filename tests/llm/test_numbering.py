import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tallymart.llm.numbering import with_row_numbers
from tests.llm.corpus import with_conflicting_columns


def test_row_numbers_follow_file_order_regardless_of_input_splits(
    spark, tmp_path, settings
):
    ids_by_part = {
        "00002": range(3),
        "00010": range(3, 3),
        "99999": range(3, 50),
        "100000": range(50, 5000),
    }
    for part, ids in ids_by_part.items():
        table = pa.table({"id": pa.array(ids, pa.int64())})
        pq.write_table(table, tmp_path / f"part-{part}.parquet", row_group_size=500)
    settings("spark.sql.files.maxPartitionBytes", 10_000)
    table = with_conflicting_columns(spark.read.parquet(str(tmp_path)))
    table = table.withColumns(
        {name: F.lit("mine") for name in ("_metadata", "file", "row", "start", "place")}
    )

    numbered_df = with_row_numbers(table, "place")
    assert numbered_df.columns == table.columns
    assert sorted(numbered_df.inputFiles()) == sorted(table.inputFiles())
    assert sorted(numbered_df.select("place", "id", "row").collect()) == [
        (i, i, "mine") for i in range(5000)
    ]


def test_row_numbers_follow_current_order_for_in_memory_dataframe(spark, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    numbered_df = with_row_numbers(spark.range(100).orderBy(F.desc("id")), "place")
    assert sorted(numbered_df.collect()) == [(i, 99 - i) for i in range(100)]


def test_row_numbers_reflect_filtering_and_sorting(spark, tmp_path):
    pq.write_table(pa.table({"id": range(10)}), tmp_path / "part-0.parquet")
    df = spark.read.parquet(str(tmp_path))
    assert sorted(with_row_numbers(df.where("id > 7"), "place").collect()) == [
        (8, 0),
        (9, 1),
    ]
    assert dict(with_row_numbers(df.orderBy(F.desc("id")), "place").collect()) == {
        i: 9 - i for i in range(10)
    }


def test_handles_empty_input(spark):
    assert with_row_numbers(spark.range(0), "place").collect() == []
