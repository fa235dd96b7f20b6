"""Data quality checks and audits for warehouse tables, staged data and load runs."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfmart.operators import constraints, gates, history, runs, series
from shelfmart.schemas import FACT_STAGING, RUN_LOG
from shelfmart.sources.tables import (
    read_categories,
    read_facts,
    read_products,
    read_star,
    read_table,
)


def quality_gates(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Evaluate the six quality gates for ``run_date``, defaulting to the latest date."""
    return gates.quality_gates(*read_star(spark, data_dir), run_date)


def staged_fact_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the four row-level quality gates for each date in the staged facts."""
    return gates.daily_faults(
        read_table(spark, data_dir, FACT_STAGING),
        read_products(spark, data_dir),
        read_categories(spark, data_dir),
    )


def row_count_drift_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check row count drift per date to detect incomplete, inflated and missed collections."""
    return gates.row_count_drift_history(read_facts(spark, data_dir))


def gate_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows that fail the price range or foreign key gates and need repair."""
    return gates.gate_offenders(*read_star(spark, data_dir))


def price_spikes(
    spark: SparkSession,
    data_dir: str,
    max_history: int = 14,
    min_history: int = 5,
    threshold: float = 0.30,
) -> DataFrame:
    """Detect outliers against each product's recent prices, which a fixed range check can miss."""
    return series.price_spikes(
        read_facts(spark, data_dir), max_history, min_history, threshold
    )


def collection_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each product's time series, where a day-over-day change spans several days."""
    return series.collection_gaps(read_facts(spark, data_dir))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged facts that violate a not-null, primary key or foreign key constraint."""
    table_reader = partial(read_table, spark, data_dir)
    return constraints.constraint_violations(table_reader(FACT_STAGING), table_reader)


def warehouse_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations per table and constraint in the stored star schema."""
    return constraints.integrity_report(partial(read_table, spark, data_dir))


def product_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product versions left inconsistent by backdated loads."""
    facts_df = read_facts(spark, data_dir)
    return history.product_history_audit(facts_df, read_products(spark, data_dir))


def product_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product title or category change with the prices before and after it."""
    return history.product_change_log(*read_star(spark, data_dir))


def relisted_product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group SKUs that represent the same product relisted under new codes."""
    return history.relisted_product_groups(read_products(spark, data_dir))


def run_log_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest run and the overall success rate for the dashboard's status tile."""
    return runs.run_log_status(read_table(spark, data_dir, RUN_LOG))


def run_reliability_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return load reliability metrics for each run date."""
    return runs.run_reliability_history(read_table(spark, data_dir, RUN_LOG))
