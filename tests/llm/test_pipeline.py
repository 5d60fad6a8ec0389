from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import mutate_text, generate_text, table

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
PASSAGE = generate_text("passage", 60)
ITEM = generate_text("item", 30)
# "grump" is a synthetic placeholder for toxic language.
TEXTS = {
    doc_id: generate_text(doc_id, 120) + " grump" * 4 * (doc_id < 30)
    for doc_id in range(150)
} | {
    200: mutate_text(generate_text(50, 120), 1, 1),
    201: generate_text(51, 120),
    210: f"{generate_text(210, 80)}\n{PASSAGE}",
    211: f"{PASSAGE}\n{generate_text(211, 80)}",
    212: PASSAGE,
    220: f"{generate_text(220, 80)} {mutate_text(ITEM, 2, 1)}",
    230: None,
    231: "",
    None: generate_text("no id", 70),
}


def write_corpus(spark, data_dir, texts):
    rows = [
        (doc_id, text, None, "web", len(text or "")) for doc_id, text in texts.items()
    ]
    labels = [(doc_id, int(doc_id < 30)) for doc_id in range(150) if doc_id in texts]
    table(spark, rows + rows[60:62], SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    spark.createDataFrame(labels, "doc_id BIGINT, toxic INT").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    spark.createDataFrame([(1, ITEM)], "item_id BIGINT, text STRING").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path, TEXTS)
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected_dtypes, removed_ids = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        input_rows = docs_df.collect()
        assert docs_df.dtypes == expected_dtypes
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        removed_ids[name] = sorted(
            Counter(row.doc_id for row in input_rows)
            - Counter(row.doc_id for row in docs_df.collect())
        )
    assert list(removed_ids.values()) == [
        list(range(30)),
        [60, 61, 200, 201],
        [212],
        [220],
        [],
    ]
    assert {
        row.doc_id: row.text for row in input_rows if row.text != TEXTS[row.doc_id]
    } == {211: generate_text(211, 80)}
    assert all(
        row.n_chars == len(row.text or "") and row.n_removed == "mine"
        for row in input_rows
    )
    assert {row.doc_id for row in docs_df.collect() if not row.ids} == {230, 231}


@pytest.mark.parametrize("texts", [{}, {1: None}], ids=["empty", "null"])
def test_pipeline_handles_empty_corpus_and_null_text(spark, tmp_path, texts):
    result_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, texts))
    assert [(row.doc_id, row.n_tokens) for row in result_df.collect()] == [
        (doc_id, 0) for doc_id in texts
    ]
