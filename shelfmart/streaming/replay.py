"""Replay stored tables through a streaming job to backfill it or compare it with a batch run."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.sources import archive, files
from shelfmart.sources.scratch import create_scratch_folder, scratch_scope
from shelfmart.sources.tables import read_table, repartition_small_input
from shelfmart.streaming.job import StreamJob
from shelfmart.streaming.pages import PageJob


def replay(job: StreamJob, input_dir: str, num_deliveries: int = 3) -> DataFrame:
    """Replay all of the job's input rows in their original order and return the final result.

    The job stops after each delivery and resumes from its checkpoint for the next.
    """
    spark = job.spark
    with scratch_scope():
        staging_dir = create_scratch_folder(spark, "waiting")
        landing_dir = create_scratch_folder(spark, "landing")
        for table in job.inputs:
            df = _assign_deliveries(
                read_table(spark, input_dir, table), table.columns[0], num_deliveries
            )
            df.write.partitionBy("delivery").parquet(f"{staging_dir}/{table.name}")
            files.make_folder(spark, f"{landing_dir}/{table.name}")

        for index in range(num_deliveries):
            for table in job.inputs:
                partition = f"{table.name}/delivery={index}"
                if files.exists(spark, f"{staging_dir}/{partition}"):
                    files.rename(
                        spark,
                        f"{staging_dir}/{partition}",
                        f"{landing_dir}/{partition}",
                    )
            job.start(landing_dir).awaitTermination()
    return job.result()


def replay_lines(job: PageJob, lines: DataFrame, num_deliveries: int = 3) -> DataFrame:
    """Replay raw lines into the job's gzip archive in order, one chunk of each file at a time."""
    seq_ranges = lines.groupBy("file_name").agg(
        F.min("line_seq").alias("first"), F.max("line_seq").alias("last")
    )
    relative_position = F.expr(
        "(double(line_seq) - first) / (double(last) - first + 1)"
    )
    delivery_index = F.least(
        F.floor(relative_position * num_deliveries), F.lit(num_deliveries - 1)
    )
    lines_with_ranges = lines.join(seq_ranges, "file_name")

    def write_delivery(index: int) -> None:
        archive.restore_files(
            lines_with_ranges.where(delivery_index == index), job.archive_root
        )

    return follow_archive(job, write_delivery, num_deliveries)


def follow_archive(
    job: PageJob, write_delivery: Callable[[int], None], num_deliveries: int
) -> DataFrame:
    """Process each delivery to the job's archive in turn and return the final result.

    The job is stopped before the last delivery and then resumes from its checkpoint.
    """
    write_delivery(0)
    if num_deliveries > 1:
        query = job.start(job.archive_root, "100 milliseconds")
        try:
            query.processAllAvailable()
            for index in range(1, num_deliveries - 1):
                write_delivery(index)
                query.processAllAvailable()
        finally:
            query.stop()
        write_delivery(num_deliveries - 1)
    job.start(job.archive_root).awaitTermination()
    return job.result()


def _assign_deliveries(
    df: DataFrame, sequence_column: str, num_deliveries: int
) -> DataFrame:
    """Add a ``delivery`` index that splits the rows into sequence ranges of roughly equal size."""
    probabilities = [index / num_deliveries for index in range(1, num_deliveries)]
    boundaries = df.approxQuantile(sequence_column, probabilities, relativeError=0.01)
    delivery_index = sum(
        ((F.col(sequence_column) > boundary).cast("int") for boundary in boundaries),
        F.lit(0),
    )
    return repartition_small_input(df).withColumn("delivery", delivery_index)
