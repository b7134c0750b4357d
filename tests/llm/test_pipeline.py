from collections import Counter

import corpus_pipeline
from tallymart.llm import bpe
from tallymart.llm.runtime import WORKSPACE_SPARK_CONF, Workspace
from tests.llm.corpus import (
    DOCUMENT_COLUMNS,
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_documents,
    max_operator_output_rows,
    read_rows_in_file_order,
    with_conflicting_columns,
)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    generator = TextGenerator(1)
    clean_texts = [generator.text(150) for _ in range(60)] + [generator.text(30_000)]
    passage = generator.text(51)
    texts_with_passage = [
        f"{generator.text(99)} {delimiter}{passage}{delimiter}" for delimiter in "<>"
    ]
    texts = [
        *clean_texts,
        *texts_with_passage,
        clean_texts[0],
        generator.edited(clean_texts[1], 2),
        "spam " * 100,
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        (doc_id, text, None, [None, "a", "b"][doc_id % 3], None)
        for doc_id, text in enumerate(texts)
    ]
    docs = spark.createDataFrame([*rows, rows[2]], DOCUMENT_COLUMNS)
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == list(corpus_pipeline.COLUMNS)
        stage(spark, with_conflicting_columns(docs), "").write.parquet(
            str(tmp_path / name)
        )
        docs = spark.read.parquet(str(tmp_path / name))
        results[name] = sorted(docs.collect())

    assert [row.doc_id for row in results["quality_rules"]] == sorted([2, *range(65)])
    assert [row.doc_id for row in results["near_duplicates"]] == list(range(63))
    expected_texts = [
        *clean_texts,
        *(text.replace(passage, "") for text in texts_with_passage),
    ]
    assert [(row.text, row.n_chars) for row in results["repeated_passages"]] == [
        (text, len(text)) for text in expected_texts
    ]
    assert set(Counter(row.doc_id for row in results["source_mix"]).values()) == {1, 2}
    decoded = sorted(
        bpe.decode(docs, bpe.read_ranks()).select("doc_id", "decoded").collect()
    )
    assert decoded == [
        (row.doc_id, expected_texts[row.doc_id].encode())
        for row in results["source_mix"]
    ]
    mixed_doc_ids = [
        row["doc_id"] for row in read_rows_in_file_order(tmp_path / "source_mix")
    ]
    assert sorted(
        (row.position, row.doc_id) for row in results["byte_pair_encoding"]
    ) == list(enumerate(mixed_doc_ids))


def test_duplicates_in_small_partitions_do_not_cause_phrase_row_explosion(
    spark, settings, monkeypatch
):
    settings("spark.sql.shuffle.partitions", 2)
    monkeypatch.setitem(WORKSPACE_SPARK_CONF, "spark.sql.adaptive.enabled", "false")
    peak_row_counts = []
    original_save = Workspace.save

    def spy_save(ws, df):
        if ws.purpose == "phrases":
            df.collect()
            peak_row_counts.append(
                max_operator_output_rows(df._jdf.queryExecution().executedPlan())
            )
        return original_save(ws, df)

    monkeypatch.setattr(Workspace, "save", spy_save)
    generator = TextGenerator(1)
    texts = [generator.text(300) for _ in range(100)] + [generator.text(60)] * 20
    filtered_df = corpus_pipeline.filter_quality(
        spark, make_documents(spark, texts).repartition(4), ""
    )
    assert {row.doc_id for row in filtered_df.collect()} >= set(range(100))
    # Expect at most one row per (task, group) pair or one row per input document.
    assert (
        0
        < max(peak_row_counts)
        <= max(4 * spark.sparkContext.defaultParallelism, len(texts))
    )


def test_handles_empty_input(spark, tmp_path):
    make_documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
