"""Gaps-and-islands analysis of SKU time series: markdowns, stockouts and persistent overpricing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.functions.money import both_prices_valid, discount_depth
from shelfmart.operators.peers import PREMIUM, with_premium
from shelfmart.operators.rows import latest_date_subquery
from shelfmart.operators.series import lead_by_sku, lag_by_sku, cumulative_window
from shelfmart.operators.shortlist import PREMIUM_THRESHOLD
from shelfmart.operators.star import flag_missing_keys


def find_episodes(
    facts: DataFrame, condition: Column, *aggregations: Column
) -> DataFrame:
    """Return one row per maximal run of a SKU's consecutive facts that meet the condition.

    Each row has ``sku``, ``first_date``, ``last_date``, ``collected_days`` and the given aggregates.
    A fact whose condition is false or null ends the run; a date with no fact does not.
    """
    return (
        facts.withColumn("inside", condition.eqNullSafe(True))
        .withColumn("breaks", F.expr("count_if(NOT inside)").over(cumulative_window()))
        .where("inside")
        .groupBy("sku", "breaks")
        .agg(
            F.min("collection_date").alias("first_date"),
            F.max("collection_date").alias("last_date"),
            F.count("*").alias("collected_days"),
            *aggregations,
        )
        .drop("breaks")
    )


def markdown_episodes(facts: DataFrame, min_depth: float = 0.10) -> DataFrame:
    """Find runs of valid prices at least ``min_depth`` below list price, with their discount depth."""
    return find_episodes(
        facts.withColumns(
            {"depth": discount_depth(), "next_date": lead_by_sku("collection_date")}
        ),
        both_prices_valid() & (F.col("depth") >= min_depth),
        _first_by_date("depth").alias("opening_depth"),
        F.max("depth").alias("max_depth"),
        F.min("current_price").alias("lowest_price"),
        _last_by_date("next_date").alias("ended_on"),
    )


def stockout_spells(facts: DataFrame) -> DataFrame:
    """Find out-of-stock runs, with the preceding price and the restock date, count and price."""
    restock_columns = {
        "restock_date": lead_by_sku("collection_date"),
        "restock_count": lead_by_sku("available_count"),
        "restock_price": lead_by_sku("current_price"),
    }
    return find_episodes(
        facts.withColumns(
            {"price_before": lag_by_sku("current_price"), **restock_columns}
        ),
        F.expr("coalesce(available_count, 0) <= 0"),
        _first_by_date("price_before").alias("price_before"),
        *(_last_by_date(column).alias(column) for column in restock_columns),
    )


def persistent_overpricing(
    facts: DataFrame,
    categories: DataFrame,
    min_days: int = 14,
    threshold: float = PREMIUM_THRESHOLD,
) -> DataFrame:
    """Find runs of at least ``min_days`` facts priced over ``threshold`` above the category median."""
    premiums = flag_missing_keys(
        with_premium(facts),
        "category_key",
        categories,
        "category_key",
        "missing_category",
    )
    episodes = find_episodes(
        premiums,
        (F.col(PREMIUM) > threshold) & ~F.col("missing_category"),
        F.min(PREMIUM).alias("min_premium"),
        F.max(PREMIUM).alias("max_premium"),
        F.avg(PREMIUM).alias("avg_premium"),
    )
    return episodes.where(F.col("collected_days") >= min_days).withColumn(
        "ongoing", F.col("last_date") == latest_date_subquery(facts)
    )


def _first_by_date(column: str) -> Column:
    return F.min_by(column, "collection_date")


def _last_by_date(column: str) -> Column:
    return F.max_by(column, "collection_date")
