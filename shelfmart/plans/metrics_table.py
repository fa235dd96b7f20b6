"""Materialized metrics that each load refreshes incrementally, in proportion to what it changed.

There are three tables: the wide metrics, daily statistics per category, and the tail of each
SKU's price series. Facts for the latest date only advance the tails, so a daily load reads no
older facts. Facts for earlier dates trigger a recompute of their SKUs' series.
"""

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmart.functions.dates import is_in_dates
from shelfmart.functions.money import discount_depth
from shelfmart.operators.detail import (
    SKU_DAILY_METRICS,
    rank_by_tile,
    sku_daily_metrics,
)
from shelfmart.operators.lanes import Lanes
from shelfmart.operators.overview import category_daily_stats
from shelfmart.operators.peers import with_peer_metrics
from shelfmart.operators.rows import filter_to_date, upsert
from shelfmart.operators.series import (
    MONTH_WINDOW_ROWS,
    cumulative_window,
    with_series_metrics,
)
from shelfmart.operators.star import star_join
from shelfmart.operators.tails import (
    SERIES_TAILS,
    update_series_tails,
    compute_latest_series_metrics,
    build_series_tails,
)
from shelfmart.operators.tiling import Tiling, should_use_tiling
from shelfmart.parallel import run_in_parallel
from shelfmart.plans.warehouse import Warehouse
from shelfmart.schemas import (
    DIM_CATEGORY,
    DIM_PRODUCT,
    FACT_PRICE_DAILY,
    SKU_DATE_KEY,
    Table,
)
from shelfmart.sources.keys import KeyFilter
from shelfmart.sources.scratch import materialize, materialize_with_dates, scratch_scope

CATEGORY_STATS = Table(
    "category_daily_stats",
    {
        "category_key": "bigint",
        "collection_date": "date",
        "sku_count": "bigint",
        "mean_price": "double",
        "lowest_price": "double",
        "highest_price": "double",
    },
)

METRICS_TABLES = (SKU_DAILY_METRICS, CATEGORY_STATS, SERIES_TAILS)

_SERIES_COLUMNS = [
    *SKU_DATE_KEY,
    "avg_price_7d",
    "avg_price_30d",
    "day_over_day_change",
    "day_over_day_change_pct",
    "week_over_week_change",
    "week_over_week_change_pct",
    "price_volatility_30d",
]


def build_metrics(warehouse: Warehouse) -> None:
    """Materialize metrics for the full history. Every subsequent load refreshes them."""
    with scratch_scope(), warehouse.transaction():
        star = warehouse.star()
        stale_dates = warehouse.written_dates(SKU_DAILY_METRICS)
        lanes = Lanes.of(star.facts)
        write_metrics = warehouse.replace_in_spans if lanes else warehouse.replace
        tails = lanes.tails() if lanes else build_series_tails(star.facts)
        run_in_parallel(
            warehouse.spark,
            lambda: write_metrics(
                SKU_DAILY_METRICS, sku_daily_metrics(*star, lanes=lanes), stale_dates
            ),
            lambda: warehouse.replace(CATEGORY_STATS, category_daily_stats(star.facts)),
            lambda: warehouse.replace(SERIES_TAILS, tails),
        )


def ensure_metrics(warehouse: Warehouse) -> None:
    """Build the metrics tables if any of them is missing."""
    warehouse.refresh()
    if not all(map(warehouse.has, METRICS_TABLES)):
        build_metrics(warehouse)


def refresh_metrics(
    warehouse: Warehouse, written: DataFrame, dates: Collection[date]
) -> None:
    """Refresh any materialized metrics for the facts the open transaction wrote for ``dates``."""
    if not warehouse.has(SKU_DAILY_METRICS):
        return
    with scratch_scope(), warehouse.transaction():
        ensure_metrics(warehouse)
        restated = written.select(*SKU_DATE_KEY)
        if (retitled := _find_retitled_sku_days(warehouse)) is not None:
            restated = restated.union(retitled).distinct()
            refresh_fn = partial(
                _recompute_restated_series, warehouse, *materialize_with_dates(restated)
            )
        elif not dates:
            return
        elif list(dates) == warehouse.fact_dates()[-1:]:
            refresh_fn = partial(_refresh_latest_date, warehouse, written, *dates)
        else:
            refresh_fn = partial(_recompute_restated_series, warehouse, restated, dates)
        run_in_parallel(
            warehouse.spark,
            refresh_fn,
            lambda: _refresh_category_stats(warehouse, dates),
        )


def _refresh_latest_date(
    warehouse: Warehouse, written: DataFrame, newest: date
) -> None:
    """Compute the latest date's metrics from that date's facts and the series tails."""
    if newest in warehouse.written_dates(SKU_DAILY_METRICS):
        tails = warehouse.read(SERIES_TAILS, keys=KeyFilter.of(written))
        warehouse.patch(SERIES_TAILS, update_series_tails(tails, written))
    else:
        # A new date updates nearly every tail, so a patch would be as large as the table.
        tails = warehouse.read(SERIES_TAILS)
        facts = warehouse.read(FACT_PRICE_DAILY, [newest])
        warehouse.replace(
            SERIES_TAILS, upsert(tails, update_series_tails(tails, facts), ["sku"])
        )
    series = filter_to_date(
        compute_latest_series_metrics(warehouse.read(SERIES_TAILS)), newest
    )
    _write_dates(warehouse, series, [newest])


def _recompute_restated_series(
    warehouse: Warehouse, restated: DataFrame, dates: Collection[date]
) -> None:
    """Recompute the series metrics for SKUs restated on the given dates.

    A fact affects the peer metrics for its date, so that partition is rewritten. It also affects
    the series metrics of its SKU's next 29 facts; on other dates only those rows are patched.
    """
    sku_filter = KeyFilter.of(restated)
    facts = warehouse.read(FACT_PRICE_DAILY, keys=sku_filter)
    last_restated = F.expr("max(if(restated, fact_no, NULL))").over(cumulative_window())
    restated_flags = restated.withColumn("restated", F.lit(True))
    updated_series, affected_dates = materialize_with_dates(
        with_series_metrics(facts.join(restated_flags, SKU_DATE_KEY, "left"))
        .withColumn("facts_since", F.col("fact_no") - last_restated)
        .where(F.col("facts_since") < MONTH_WINDOW_ROWS)
        .select(*_SERIES_COLUMNS)
    )
    write_tasks = [
        lambda: _rewrite_dates(warehouse, updated_series, dates),
        lambda: warehouse.patch(SERIES_TAILS, build_series_tails(facts)),
    ]
    if patch_dates := set(affected_dates).difference(dates):
        existing_metrics = warehouse.read(SKU_DAILY_METRICS, patch_dates, sku_filter)
        non_series_metrics = existing_metrics.drop(
            *set(_SERIES_COLUMNS).difference(SKU_DATE_KEY)
        )
        write_tasks.append(
            lambda: warehouse.patch(
                SKU_DAILY_METRICS, non_series_metrics.join(updated_series, SKU_DATE_KEY)
            )
        )
    run_in_parallel(warehouse.spark, *write_tasks)


def _rewrite_dates(
    warehouse: Warehouse, updated_series: DataFrame, dates: Collection[date]
) -> None:
    """Re-rank the given dates, upserting ``updated_series`` into the existing series metrics."""
    existing_series = warehouse.read(SKU_DAILY_METRICS, dates).select(*_SERIES_COLUMNS)
    star, tiling = warehouse.star(dates), None
    if len(dates) > 1 and should_use_tiling(star.facts):
        # Materialize so that the patches for these dates are applied only once.
        star = star._replace(
            facts=materialize(star.facts.drop("currency", "loaded_at"))
        )
        tiling = Tiling.of(star.facts)
    if not tiling:
        _write_dates(
            warehouse, upsert(existing_series, updated_series, SKU_DATE_KEY), dates
        )
        return
    versioned_series = existing_series.selectExpr("*", "0 AS edition").union(
        updated_series.selectExpr("*", "1")
    )
    series = (
        tiling.by_sku(versioned_series)
        .withColumn("newest", F.max("edition").over(Window.partitionBy(*SKU_DATE_KEY)))
        .where("edition = newest")
        .withColumnsRenamed({"sku": "series_sku", "collection_date": "series_date"})
    )
    # Use datediff: a date equality would become a join key and reshuffle both sides.
    join_condition = F.expr(
        "sku = series_sku AND datediff(collection_date, series_date) = 0"
    )
    facts_with_metrics = tiling.by_sku(star.facts).join(series, join_condition, "left")
    # A fact with an orphaned key has no stored series, but still counts in the peer ranking.
    metrics = rank_by_tile(facts_with_metrics, *star, tiling).where(
        "edition IS NOT NULL"
    )
    metrics = metrics.withColumn("discount_depth", discount_depth())
    warehouse.replace_unshuffled(SKU_DAILY_METRICS, metrics, dates)


def _write_dates(
    warehouse: Warehouse, series: DataFrame, dates: Collection[date]
) -> None:
    ranked_facts = with_peer_metrics(warehouse.read(FACT_PRICE_DAILY, dates))
    facts_with_metrics = ranked_facts.join(
        series.select(*_SERIES_COLUMNS), SKU_DATE_KEY
    )
    metrics = star_join(
        facts_with_metrics, warehouse.read(DIM_PRODUCT), warehouse.read(DIM_CATEGORY)
    )
    warehouse.replace(
        SKU_DAILY_METRICS, metrics.withColumn("discount_depth", discount_depth()), dates
    )


def _refresh_category_stats(warehouse: Warehouse, dates: Collection[date]) -> None:
    unchanged_stats = warehouse.read(CATEGORY_STATS).where(
        ~is_in_dates("collection_date", dates)
    )
    updated_stats = category_daily_stats(warehouse.read(FACT_PRICE_DAILY, dates))
    warehouse.replace(
        CATEGORY_STATS, unchanged_stats.unionByName(updated_stats).hint("rebalance")
    )


def _find_retitled_sku_days(warehouse: Warehouse) -> DataFrame | None:
    """Return the SKU-days whose version this load retitled or removed, or None if no version was."""
    committed = Warehouse(warehouse.spark, warehouse.root)
    if committed.fingerprint([DIM_PRODUCT]) == warehouse.fingerprint([DIM_PRODUCT]):
        return None
    sku_filter = warehouse.keys_patched_since(committed, DIM_PRODUCT)
    old_versions, new_versions = (
        store.read(DIM_PRODUCT, keys=sku_filter) for store in (committed, warehouse)
    )
    stale_keys = KeyFilter.of(
        old_versions.join(new_versions, ["product_key", "title"], "left_anti"),
        "product_key",
    )
    if not stale_keys.buckets:
        return None
    return warehouse.read(FACT_PRICE_DAILY, keys=stale_keys).select(*SKU_DATE_KEY)
