"""Queries that run warehouse loads on a scratch copy of the stored tables and return the result."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.functions.dates import is_in_dates
from shelfmart.operators import versions
from shelfmart.operators.detail import SKU_DAILY_METRICS
from shelfmart.operators.items import accepted_items
from shelfmart.operators.rows import (
    filter_to_date,
    collect_distinct_dates,
    get_default_run_date,
)
from shelfmart.operators.star import (
    described_facts,
    flag_missing_keys,
    filter_known_categories,
)
from shelfmart.operators.trail import FACT_TRAIL
from shelfmart.plans import corrections, loading, metrics_table, repair
from shelfmart.plans.daily_run import observations_of
from shelfmart.plans.warehouse import Warehouse
from shelfmart.schemas import (
    DIM_CATEGORY,
    DIM_DATE,
    DIM_PRODUCT,
    FACT_PRICE_DAILY,
    FACT_STAGING,
    MEASURES,
    SKU_DATE_KEY,
)
from shelfmart.sources.scratch import create_scratch_folder
from shelfmart.sources.tables import (
    read_categories,
    read_observations,
    read_products,
    read_table,
)


def upsert_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert observed categories and return the dimension, with existing keys in ``stored_key``."""
    warehouse = Warehouse.scratch_copy(spark, data_dir, [DIM_CATEGORY])
    existing_categories = warehouse.read(DIM_CATEGORY).withColumnRenamed(
        "category_key", "stored_key"
    )
    loading.add_categories(
        warehouse, accepted_items(read_observations(spark, data_dir))
    )
    return warehouse.read(DIM_CATEGORY).join(
        existing_categories, "category_name", "left"
    )


def upsert_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert observation dates and return the date dimension; ``is_new`` flags inserted rows."""
    warehouse = Warehouse.scratch_copy(spark, data_dir, [DIM_DATE])
    existing_dates = warehouse.read(DIM_DATE)
    loading.add_dates(
        warehouse, collect_distinct_dates(read_observations(spark, data_dir))
    )
    return flag_missing_keys(
        warehouse.read(DIM_DATE), "date_key", existing_dates, "date_key", "is_new"
    )


def merge_product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge title and category changes into the SCD Type 2 product dimension and return it."""
    warehouse = Warehouse.scratch_copy(spark, data_dir, [DIM_CATEGORY, DIM_PRODUCT])
    loading.merge_product_history(
        warehouse, loading.Batch(read_observations(spark, data_dir))
    )
    return _read_versions_with_category(warehouse).select(
        *versions.VERSION,
        "valid_to",
        "is_current",
        "product_key",
        "title",
        "category_name",
        "rating",
        "source_url",
    )


def resolve_keys_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each observation's category key and its product version as of the collection date."""
    return versions.resolve_keys_asof(
        read_observations(spark, data_dir),
        read_products(spark, data_dir),
        read_categories(spark, data_dir),
    )


def upsert_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staged facts and return all facts, marked ``inserted``, ``replaced`` or ``kept``."""
    warehouse = Warehouse.scratch_copy(spark, data_dir)
    existing_facts = warehouse.read(FACT_PRICE_DAILY)
    upserts = loading.validate_and_deduplicate_facts(
        warehouse, read_table(spark, data_dir, FACT_STAGING)
    )
    is_affected_date = is_in_dates(
        "collection_date", loading.write_facts(warehouse, upserts)
    )
    existing_keys = existing_facts.where(is_affected_date).selectExpr(
        *SKU_DATE_KEY, "'replaced' AS action"
    )
    actions = (
        upserts.select(*SKU_DATE_KEY)
        .join(existing_keys, SKU_DATE_KEY, "left")
        .fillna({"action": "inserted"})
    )
    merged = warehouse.read(FACT_PRICE_DAILY)
    return merged.join(actions, SKU_DATE_KEY, "left").fillna({"action": "kept"})


def correct_facts_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply staged facts in order (two halves, then the last row) and return the audit trail."""
    warehouse = Warehouse.scratch_copy(spark, data_dir)
    for table in (FACT_PRICE_DAILY, DIM_PRODUCT):
        warehouse.compact(table)
    staged = read_table(spark, data_dir, FACT_STAGING)
    batch_starts = staged.agg(
        F.percentile_approx("stage_seq", 0.5), F.max("stage_seq")
    ).first()
    corrections.correct_in_batches(
        warehouse, staged, [] if None in batch_starts else batch_starts
    )
    return warehouse.read(FACT_TRAIL)


def incremental_metrics_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the metrics table, refresh it incrementally for the staged facts and return it."""
    warehouse = Warehouse.scratch_copy(spark, data_dir)
    metrics_table.build_metrics(warehouse)
    loading.restate_facts(warehouse, read_table(spark, data_dir, FACT_STAGING))
    return warehouse.read(SKU_DAILY_METRICS)


def load_day(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Load observations for ``run_date`` (default: latest observed) and return its facts."""
    warehouse = Warehouse.scratch_copy(spark, data_dir)
    observations = read_observations(spark, data_dir)
    run_date = run_date or get_default_run_date(observations)
    loading.load_day(warehouse, observations_of(observations, run_date), run_date)
    loaded = filter_to_date(described_facts(*warehouse.star()), run_date)
    return loaded.select(
        *SKU_DATE_KEY, "title", "valid_from", "category_name", *MEASURES
    )


def bootstrap_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new warehouse from all observations and return its facts with product versions."""
    warehouse = Warehouse.set_up(spark, create_scratch_folder(spark, "warehouse"))
    loading.load_history(
        warehouse, loading.Batch(read_observations(spark, data_dir)), verify=True
    )
    return described_facts(*warehouse.star())


def backfill_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all observations, including backdated ones, and return the rebuilt product versions."""
    warehouse = Warehouse.scratch_copy(spark, data_dir)
    observations = read_observations(spark, data_dir)
    loading.load_history(warehouse, loading.Batch(observations))

    facts, _, categories = warehouse.star()
    version_stats = (
        filter_known_categories(facts, categories)
        .groupBy("sku", "product_key")
        .agg(
            F.count("*").alias("fact_count"),
            F.max_by("current_price", "collection_date").alias("last_price"),
        )
    )
    return (
        _read_versions_with_category(warehouse)
        .join(accepted_items(observations).select("sku").distinct(), "sku", "left_semi")
        .join(version_stats, ["sku", "product_key"])
        .select(
            *versions.VERSION,
            "valid_to",
            "is_current",
            "title",
            "category_name",
            "fact_count",
            "last_price",
        )
    )


def repair_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair orphaned foreign keys, rebuild product history and return facts with versions."""
    warehouse = Warehouse.scratch_copy(
        spark, data_dir, [FACT_PRICE_DAILY, DIM_PRODUCT, DIM_CATEGORY]
    )
    repair.repair_warehouse(warehouse)
    version_columns = ["valid_from", "valid_to", "is_current", "rating", "source_url"]
    return described_facts(*warehouse.star(), version_columns).drop(
        "currency", "available_count"
    )


def _read_versions_with_category(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(DIM_PRODUCT).join(
        warehouse.read(DIM_CATEGORY), "category_key", "left"
    )
