"""Per-SKU price series tails, used to compute the next day's metrics incrementally.

A tail holds the SKU's ``last_date`` and its last 30 ``prices``, oldest first. The next fact's
lookback window needs 29, and the extra one allows the latest price to be corrected.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmart.operators.series import (
    MONTH_WINDOW_ROWS,
    WEEK_WINDOW_ROWS,
    with_derived_series_metrics,
)
from shelfmart.schemas import Table

SERIES_TAILS = Table(
    "series_tails",
    {"sku": "string", "last_date": "date", "prices": "array<double>"},
    patch_key=["sku"],
    lookup_keys=["sku"],
)

# Welford's online variance, in the same operation order as ``stddev_samp`` so rounding matches.
_STDDEV_EXPR = """aggregate(
    array_compact(prices), named_struct('n', 0d, 'mean', 0d, 'squares', 0d),
    (s, price) -> named_struct(
        'n', s.n + 1,
        'mean', s.mean + (price - s.mean) / (s.n + 1),
        'squares', s.squares + (price - s.mean) * (price - s.mean - (price - s.mean) / (s.n + 1))),
    s -> if(s.n > 1, sqrt(s.squares / (s.n - 1)), NULL))"""


def build_series_tails(facts: DataFrame) -> DataFrame:
    """Build each SKU's tail from its full fact history."""
    recency = F.row_number().over(
        Window.partitionBy("sku").orderBy(F.desc("collection_date"))
    )
    history = F.sort_array(F.collect_list(F.struct("collection_date", "current_price")))
    return (
        facts.withColumn("recency", recency)
        .where(F.col("recency") <= MONTH_WINDOW_ROWS)
        .groupBy("sku")
        .agg(
            F.max("collection_date").alias("last_date"),
            history["current_price"].alias("prices"),
        )
    )


def update_series_tails(tails: DataFrame, facts: DataFrame) -> DataFrame:
    """Return updated tails for the SKUs in ``facts``.

    Each SKU must have exactly one fact, dated on or after its tail's ``last_date``.
    """
    prior_prices = (
        "if(last_date = collection_date, slice(prices, 1, size(prices) - 1), prices)"
    )
    return (
        facts.join(tails, "sku", "left")
        .withColumn(
            "prices",
            F.expr(f"concat(coalesce({prior_prices}, array()), array(current_price))"),
        )
        .selectExpr(
            "sku",
            "collection_date AS last_date",
            f"{_last_prices_expr(MONTH_WINDOW_ROWS)} AS prices",
        )
    )


def compute_latest_series_metrics(tails: DataFrame) -> DataFrame:
    """Compute metrics for each SKU's latest fact, bit-identical to ``with_series_metrics``."""
    return with_derived_series_metrics(
        tails.selectExpr(
            "sku",
            "last_date AS collection_date",
            "element_at(prices, -1) AS current_price",
            f"{_moving_avg_expr(WEEK_WINDOW_ROWS)} AS avg_price_7d",
            f"{_moving_avg_expr(MONTH_WINDOW_ROWS)} AS avg_price_30d",
            f"{_STDDEV_EXPR} AS deviation_30d",
            "size(prices) AS fact_no",
            "try_element_at(prices, -2) AS prior_day_price",
            f"try_element_at(prices, -1 - {WEEK_WINDOW_ROWS}) AS prior_week_price",
        )
    )


def _last_prices_expr(window_size: int) -> str:
    return f"slice(prices, -least(size(prices), {window_size}), {window_size})"


def _moving_avg_expr(window_size: int) -> str:
    non_null = f"array_compact({_last_prices_expr(window_size)})"
    return f"try_divide(aggregate({non_null}, 0d, (total, price) -> total + price), size({non_null}))"
