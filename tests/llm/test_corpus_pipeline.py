import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfmart.llm.byte_bpe import ByteVocabulary, decode_ids
from shelfmart.llm.inputs import tokenizer_path
from shelfmart.sources import files
from shelfmart.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    replace_words,
)


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_docs = {n: generate_text(n, 60) for n in range(400)}
    low_quality_docs = {
        400 + n: generate_text(-n - 0.5, 60).replace(" ", "### ") for n in range(20)
    }
    benchmark_item = generate_text("item", 30)
    # The password is a dummy test value.
    injected_docs = {
        500: "too short",
        501: clean_docs[7],
        502: replace_words(clean_docs[8], {30}),
        503: f"{generate_text(503, 40)} {benchmark_item}",
        504: f"{generate_text(504, 40)} password=hunter2hunter2",
    }
    labels = [(n, int(n in clean_docs), 0) for n in range(410)]
    tables = {
        "documents": make_documents_df(
            spark, list((clean_docs | low_quality_docs | injected_docs).items())
        ),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame(
            [(1, benchmark_item)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")

    vocabulary = ByteVocabulary(tokenizer_path("byte_bpe_50k.tiktoken"))
    encoded = corpus_pipeline.run(spark, str(tmp_path))
    decoded = encoded.select(
        "doc_id", decode_ids("ids", vocabulary).cast("string")
    ).collect()
    assert sorted(decoded) == [
        *clean_docs.items(),
        (504, f"{generate_text(504, 40)} password=[REDACTED]"),
    ]
    assert encoded.where(F.size("ids") != F.col("n_tokens")).isEmpty()


def test_stages_handle_edge_case_rows_and_empty_tables(
    spark, odd_docs, no_docs, small_dir
):
    total_rows = len(EDGE_CASE_ROWS)
    expected_counts = [7, total_rows - 3, total_rows, total_rows, total_rows]
    for (_, stage), expected in zip(
        corpus_pipeline.STAGES, expected_counts, strict=True
    ):
        result = stage(spark, odd_docs, small_dir)
        assert len(result.collect()) == expected
        assert stage is corpus_pipeline.encode or result.dtypes == odd_docs.dtypes
        assert stage(spark, no_docs, small_dir).collect() == []


def test_failed_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch, capsys
):
    calls, scratch_files = [], []

    def first_stage(spark, docs, input_dir):
        calls.append("first")
        filtered_docs = materialize(docs.where("doc_id > 0"))
        scratch_files.extend(filtered_docs.inputFiles())
        return filtered_docs

    def second_stage(spark, docs, input_dir):
        calls.append("second")
        should_fail = F.lit(len(calls) == 2) & (F.col("doc_id") == 4)
        return docs.where(
            F.when(should_fail, F.raise_error("stopped")).otherwise(
                F.expr("doc_id > 1")
            )
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    make_documents_df(spark, [(n, "text") for n in range(5)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    arguments = ["--input", str(tmp_path), "--output", f"{tmp_path}/corpus"]
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        corpus_pipeline.main(arguments)
    corpus_pipeline.main(arguments)

    assert calls == ["first", "second", "second"]
    report = [line.split("\t")[:2] for line in capsys.readouterr().out.splitlines()]
    assert report == [["first", "4"], ["second", "3"]]
    assert scratch_files and not any(
        files.exists(spark, path) for path in scratch_files
    )
    with pytest.raises(ValueError, match="new output folder"):
        corpus_pipeline.write_stages(spark, f"{tmp_path}/other", f"{tmp_path}/corpus")


def test_empty_corpus_returns_empty_table(spark, no_docs, odd_labels, tmp_path):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    odd_labels.write.parquet(f"{tmp_path}/labels.parquet")
    no_docs.selectExpr("doc_id AS item_id", "text").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    encoded = corpus_pipeline.run(spark, str(tmp_path))
    assert (encoded.columns, encoded.collect()) == (["doc_id", "ids", "n_tokens"], [])
