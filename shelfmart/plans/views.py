"""Metric definitions as named SQL views, and the dashboard CSV exports built from them."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.operators import detail, overview, peers, runs, series, shortlist
from shelfmart.operators.lanes import Lanes
from shelfmart.operators.ranking import ensure_group_size_metadata
from shelfmart.parallel import run_in_parallel
from shelfmart.plans.metrics_table import CATEGORY_STATS, ensure_metrics
from shelfmart.plans.warehouse import Warehouse
from shelfmart.schemas import (
    CATEGORY_DATE_KEY,
    DIM_CATEGORY,
    DIM_PRODUCT,
    FACT_PRICE_DAILY,
    RUN_LOG,
    WAREHOUSE_TABLES,
)
from shelfmart.sources.csv_files import (
    read_csv,
    refresh_csv,
    refresh_dated_csv,
    write_csv,
)
from shelfmart.sources.scratch import scratch_scope
from shelfmart.sources.tables import StarSchema

# Each view as a function of the star schema and the run log, basic metrics first.
VIEWS: dict[str, Callable[[StarSchema, DataFrame], DataFrame]] = {
    "v_price_moving_avg": lambda star, log: series.price_moving_avg(star.facts),
    "v_price_change": lambda star, log: series.price_change(star.facts),
    "v_category_rank": lambda star, log: peers.category_rank(
        star.facts, star.categories
    ),
    "v_discount_depth": lambda star, log: peers.discount_depth(
        star.facts, star.categories
    ),
    "v_price_volatility": lambda star, log: series.price_volatility(star.facts),
    "v_sku_daily_metrics": lambda star, log: detail.sku_daily_metrics(*star),
    "v_category_overview": lambda star, log: overview.category_overview(
        star.facts, star.categories
    ),
    "v_repricing_shortlist": lambda star, log: shortlist.repricing_shortlist(*star),
    "v_run_log_status": lambda star, log: runs.run_log_status(log),
}

DASHBOARD_VIEWS = (
    "v_sku_daily_metrics",
    "v_category_overview",
    "v_repricing_shortlist",
    "v_run_log_status",
)


def register_views(star: StarSchema, run_log: DataFrame) -> list[str]:
    """Create or replace all temp views in the session, and return their names.

    A view stores no data but is bound to the files it was defined over, so re-register the views
    after a load.
    """
    star = star._replace(
        facts=ensure_group_size_metadata(star.facts, CATEGORY_DATE_KEY)
    )
    builders = (partial(build_view, star, run_log) for build_view in VIEWS.values())
    for name, view in zip(VIEWS, run_in_parallel(run_log.sparkSession, *builders)):
        view.createOrReplaceTempView(name)
    return list(VIEWS)


def register_warehouse(warehouse: Warehouse) -> list[str]:
    """Register a warehouse's tables and views as temp views, as of the latest commit."""
    view_names = register_views(warehouse.star(), warehouse.read(RUN_LOG))
    for table in WAREHOUSE_TABLES:
        warehouse.read(table).createOrReplaceTempView(table.name)
    return [table.name for table in WAREHOUSE_TABLES] + view_names


def profile_views(spark: SparkSession, view_names: list[str]) -> DataFrame:
    """Return the column names, row count and null count of each named view."""
    queries = []
    for view_no, name in enumerate(view_names, start=1):
        columns = spark.table(name).columns
        null_count_expr = " + ".join(
            f"count_if({column} IS NULL)" for column in columns
        )
        queries.append(f"""SELECT '{name}' AS view_name, {view_no} AS view_no,
                       '{",".join(columns)}' AS column_names,
                       count(*) AS row_count, {null_count_expr} AS null_cells
                FROM {name}""")
    return spark.sql(" UNION ALL ".join(queries))


def export_dashboard(
    star: StarSchema, run_log: DataFrame, export_dir: str
) -> dict[str, list[str]]:
    """Fully overwrite the four dashboard CSV exports, and return the files for each view."""

    def build_metrics_with_lanes(star: StarSchema, log: DataFrame) -> DataFrame:
        star = star._replace(
            facts=ensure_group_size_metadata(star.facts, CATEGORY_DATE_KEY)
        )
        return detail.sku_daily_metrics(*star, lanes=Lanes.of(star.facts))

    def export_view(name: str) -> list[str]:
        build_view = (
            build_metrics_with_lanes if name == "v_sku_daily_metrics" else VIEWS[name]
        )
        return write_csv(build_view(star, run_log), f"{export_dir}/{name}")

    export_tasks = (partial(export_view, name) for name in DASHBOARD_VIEWS)
    with scratch_scope():
        return dict(
            zip(DASHBOARD_VIEWS, run_in_parallel(run_log.sparkSession, *export_tasks))
        )


def export_warehouse(warehouse: Warehouse, export_dir: str) -> dict[str, list[str]]:
    """Incrementally refresh the four CSV exports, and return the files for each view.

    Writes only the wide metrics dates and the other exports that may have changed, and reads
    facts only for the latest date. This relies on materialized metrics, so the first export
    builds them and counts as a write to the warehouse.
    """
    ensure_metrics(warehouse)
    spark = warehouse.spark
    read = warehouse.read
    metrics_table = detail.SKU_DAILY_METRICS
    star_fingerprint = warehouse.fingerprint(
        [FACT_PRICE_DAILY, DIM_PRODUCT, DIM_CATEGORY]
    )

    def build_category_overview() -> DataFrame:
        return overview.build_overview_from_stats(
            read(CATEGORY_STATS), read(DIM_CATEGORY)
        )

    def build_latest_shortlist() -> DataFrame:
        facts = read(FACT_PRICE_DAILY, warehouse.fact_dates()[-1:])
        return shortlist.repricing_shortlist(
            facts, read(DIM_PRODUCT), read(DIM_CATEGORY)
        )

    refresh_specs = (
        (
            refresh_dated_csv,
            warehouse.date_stamps(metrics_table),
            partial(read, metrics_table),
        ),
        (refresh_csv, star_fingerprint, build_category_overview),
        (refresh_csv, star_fingerprint, build_latest_shortlist),
        (
            refresh_csv,
            warehouse.fingerprint([RUN_LOG]),
            lambda: runs.run_log_status(read(RUN_LOG)),
        ),
    )
    export_tasks = (
        partial(refresh_fn, spark, f"{export_dir}/{name}", *refresh_args)
        for name, (refresh_fn, *refresh_args) in zip(DASHBOARD_VIEWS, refresh_specs)
    )
    with scratch_scope():
        return dict(zip(DASHBOARD_VIEWS, run_in_parallel(spark, *export_tasks)))


def read_export(spark: SparkSession, export_dir: str, view_name: str) -> DataFrame:
    """Read one view's CSV export, as consumed by the dashboard."""
    return read_csv(spark, f"{export_dir}/{view_name}")


def profile_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the header, row count and total title length of each CSV export."""

    def profile_view(name: str) -> DataFrame:
        records = read_export(spark, export_dir, name)
        title_chars = F.length("title") if "title" in records.columns else F.lit(0)
        return records.agg(
            F.lit(name).alias("view_name"),
            F.lit(",".join(records.columns)).alias("header"),
            F.count("*").alias("row_count"),
            F.coalesce(F.sum(title_chars), F.lit(0)).alias("title_chars"),
        )

    return reduce(DataFrame.unionByName, map(profile_view, DASHBOARD_VIEWS))
