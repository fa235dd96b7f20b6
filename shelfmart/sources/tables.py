"""Readers for a folder containing one ``<table>.parquet`` file or directory per table."""

from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.schemas import (
    DIM_CATEGORY,
    DIM_PRODUCT,
    FACT_PRICE_DAILY,
    OBSERVATIONS,
    Table,
)
from shelfmart.sources import files

SMALL_INPUT_BYTES_PER_CORE = 32 * 1024 * 1024


class StarSchema(NamedTuple):
    """The fact table and two dimensions used by the reports, in report argument order."""

    facts: DataFrame
    products: DataFrame
    categories: DataFrame


def table_path(folder: str, table: Table) -> str:
    """Return the table's path within ``folder``."""
    return f"{folder}/{table.name}.parquet"


def has_table(spark: SparkSession, folder: str, table: Table) -> bool:
    """Return whether the table exists in ``folder``."""
    return files.exists(spark, table_path(folder, table))


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(table.ddl).parquet(table_path(folder, table))


def read_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the daily price fact table."""
    return read_table(spark, folder, FACT_PRICE_DAILY)


def read_products(spark: SparkSession, folder: str) -> DataFrame:
    """Read the product dimension, including all versions."""
    return read_table(spark, folder, DIM_PRODUCT)


def read_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Read the category dimension."""
    return read_table(spark, folder, DIM_CATEGORY)


def read_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Read the collected items staged for loading."""
    return read_table(spark, folder, OBSERVATIONS)


def read_star(spark: SparkSession, folder: str) -> StarSchema:
    """Read the fact table and the product and category dimensions."""
    return StarSchema(
        *(read(spark, folder) for read in (read_facts, read_products, read_categories))
    )


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select the table's columns in schema order and cast them to their declared types."""
    return df.selectExpr(
        *(f"CAST({c} AS {dtype}) AS {c}" for c, dtype in table.types.items())
    )


def create_empty_df(spark: SparkSession, table: Table) -> DataFrame:
    """Create an empty DataFrame with the table's schema that the optimiser can prune from joins."""
    null_exprs = (
        f"CAST(NULL AS {dtype}) AS {column}" for column, dtype in table.types.items()
    )
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def create_single_row_df(spark: SparkSession, **values: Any) -> DataFrame:
    """Create a single-row DataFrame of literals without starting a Python worker."""
    literals = (F.lit(value).alias(column) for column, value in values.items())
    return spark.range(1, numPartitions=1).select(*literals)


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition an input of a few small files across all cores before expensive per-row work.

    Larger inputs are already scanned in parallel and are returned unchanged, without a shuffle.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    # Count in the JVM, because fetching a large table's file names into Python takes minutes.
    if not 0 < len(df._jdf.inputFiles()) < cores:
        return df
    total_bytes = sum(files.size(spark, unquote(path)) for path in df.inputFiles())
    return (
        df.repartition(cores)
        if total_bytes < cores * SMALL_INPUT_BYTES_PER_CORE
        else df
    )
