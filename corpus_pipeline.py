"""Convert raw documents to token ids: filter, deduplicate, decontaminate, redact and encode.

Each stage takes the session, the previous stage's output, and the directory containing
``labels`` and ``benchmark``. All stages except the last preserve their input columns, regardless
of column names, and every stage returns an empty DataFrame for empty input.
"""

import argparse
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.llm.byte_bpe import ByteVocabulary, encode_texts
from shelfmart.llm.decontamination import drop_contaminated
from shelfmart.llm.inputs import (
    read_benchmark,
    read_documents,
    read_labels,
    tokenizer_path,
)
from shelfmart.llm.jaccard_join import drop_near_duplicates
from shelfmart.llm.quality_rules import calibrate_cutoffs, drop_low_quality
from shelfmart.llm.secret_scan import learn_secret_model, redact_secrets
from shelfmart.session import build_session
from shelfmart.sources import files
from shelfmart.sources.scratch import create_scratch_folder, scratch_scope


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null, empty and very short texts."""
    stratum_col = "lang" if "lang" in docs.columns else None
    calibration = calibrate_cutoffs(docs, read_labels(spark, sf_dir), stratum_col)
    return drop_low_quality(docs, calibration, stratum_col)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping each group's lowest id and all null-id rows."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` if present. No documents are dropped."""
    redacted_df = redact_secrets(docs, learn_secret_model(docs))
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, token ``ids`` and ``n_tokens``. A null text has no ids."""
    vocabulary = ByteVocabulary(tokenizer_path("byte_bpe_50k.tiktoken"))
    return encode_texts(docs, vocabulary).withColumn(
        "n_tokens", F.size("ids").cast("long")
    )


STAGES = [
    ("quality_rules", filter_by_rules),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in scratch space and return the final stage's output."""
    *_, encoded_path = write_stages(
        spark, sf_dir, create_scratch_folder(spark, "corpus")
    ).values()
    return spark.read.parquet(encoded_path)


def write_stages(spark: SparkSession, sf_dir: str, output: str) -> dict[str, str]:
    """Checkpoint each stage as Parquet under ``output`` and return the paths by stage name.

    A stage is complete once its ``<stage>.done`` marker points to its directory, so an interrupted
    run resumes from there. The input must not change between attempts, and an ``output`` created
    from a different input path is rejected. A stage's scratch tables are freed once it is written.
    """
    _validate_output_source(spark, output, files.qualify_path(spark, sf_dir))
    docs = read_documents(spark, sf_dir)
    stage_paths = {}
    for name, stage in STAGES:
        marker_path = f"{output}/{name}.done"
        if not files.exists(spark, marker_path):
            attempt_dir = f"{name}-{uuid.uuid4().hex}"
            with scratch_scope():
                stage(spark, docs, sf_dir).write.parquet(f"{output}/{attempt_dir}")
            files.write_text_atomically(spark, output, f"{name}.done", attempt_dir)
        stage_paths[name] = f"{output}/{files.read_text(spark, marker_path)}"
        docs = spark.read.parquet(stage_paths[name])
    return stage_paths


def _validate_output_source(spark: SparkSession, output: str, source: str) -> None:
    if not files.exists(spark, f"{output}/input.txt"):
        files.write_text_atomically(spark, output, "input.txt", source)
    if (previous_source := files.read_text(spark, f"{output}/input.txt")) != source:
        raise ValueError(
            f"{output} holds a run over {previous_source}; choose a new output folder"
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, and print each stage's row count and output path."""
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument(
        "--input", required=True, help="holds documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder, or that of a stopped run"
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or build_session(args.master)
    for name, path in write_stages(spark, args.input, args.output).items():
        print(name, spark.read.parquet(path).count(), path, sep="\t")


if __name__ == "__main__":
    main()
