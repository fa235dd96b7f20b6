"""Quarantine rejected rows so that they can be inspected and replayed."""

from pyspark.sql import Column, DataFrame

from shelfmart.sources import files


def quarantine(
    df: DataFrame, folder: str, predicate: Column | str = "true"
) -> DataFrame:
    """Append rows to a Parquet folder, skipping those already written by an earlier attempt.

    ``predicate`` limits which existing rows are compared, and must hold for every input row.
    Returns the full contents of the folder after the write.
    """
    spark = df.sparkSession
    reader = spark.read.schema(df.schema)
    if files.list_names(spark, folder):
        df = df.exceptAll(reader.parquet(folder).where(predicate))
    df.write.mode("append").parquet(folder)
    return reader.parquet(folder)
