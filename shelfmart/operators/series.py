"""Time series metrics over each SKU's price history.

A SKU has at most one fact per date, so every window is bounded by the number of calendar days.
All windows share one shuffle and one sort. Window sizes are in rows, not days, unless a name says
otherwise.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfmart.functions.evaluation import evaluate_once
from shelfmart.functions.money import (
    is_valid_price,
    percent_change,
    relative_change,
    round_half_away,
)
from shelfmart.operators.rows import collection_calendar
from shelfmart.schemas import SKU_DATE_KEY

WEEK_WINDOW_ROWS = 7
MONTH_WINDOW_ROWS = 30


def by_sku() -> WindowSpec:
    """Return a window partitioned by SKU and ordered by collection date."""
    return Window.partitionBy("sku").orderBy("collection_date")


def trailing_window(window_size: int) -> WindowSpec:
    """Return a per-SKU window of up to ``window_size`` rows, ending at the current row."""
    return by_sku().rowsBetween(1 - window_size, Window.currentRow)


def cumulative_window() -> WindowSpec:
    """Return a per-SKU window covering the current row and all preceding rows."""
    return by_sku().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def lag_by_sku(column: str | Column, offset: int = 1) -> Column:
    """Return the column's value ``offset`` rows earlier for the same SKU."""
    return F.lag(column, offset).over(by_sku())


def lead_by_sku(column: str | Column, offset: int = 1) -> Column:
    """Return the column's value ``offset`` rows later for the same SKU."""
    return F.lead(column, offset).over(by_sku())


def with_series_metrics(facts: DataFrame) -> DataFrame:
    """Add moving averages, price changes and volatility. Spark prunes any unused columns."""
    return with_derived_series_metrics(with_price_lookbacks(facts))


def with_price_lookbacks(facts: DataFrame) -> DataFrame:
    """Add the per-SKU window columns that the series metrics depend on."""
    month_window = trailing_window(MONTH_WINDOW_ROWS)
    return facts.withColumns(
        {
            "avg_price_7d": F.avg("current_price").over(
                trailing_window(WEEK_WINDOW_ROWS)
            ),
            "avg_price_30d": F.avg("current_price").over(month_window),
            "deviation_30d": F.stddev_samp("current_price").over(month_window),
            "fact_no": F.row_number().over(by_sku()),
            "prior_day_price": lag_by_sku("current_price"),
            "prior_week_price": lag_by_sku("current_price", WEEK_WINDOW_ROWS),
        }
    )


def with_derived_series_metrics(lookbacks: DataFrame) -> DataFrame:
    """Add the metrics derived from each fact's lagged prices and standard deviation."""
    return lookbacks.withColumns(
        {
            "days_in_30d_window": F.expr(
                f"CAST(least(fact_no, {MONTH_WINDOW_ROWS}) AS bigint)"
            ),
            "price_volatility_30d": round_half_away(F.col("deviation_30d"), 4),
            "day_over_day_change": F.expr("current_price - prior_day_price"),
            "day_over_day_change_pct": percent_change(
                "current_price", "prior_day_price"
            ),
            "week_over_week_change": F.expr("current_price - prior_week_price"),
            "week_over_week_change_pct": percent_change(
                "current_price", "prior_week_price"
            ),
        }
    )


def price_moving_avg(facts: DataFrame) -> DataFrame:
    """Return each fact's moving average price over the SKU's last 7 and last 30 facts."""
    return with_series_metrics(facts).select(
        *SKU_DATE_KEY,
        "current_price",
        "avg_price_7d",
        "avg_price_30d",
        "days_in_30d_window",
    )


def price_change(facts: DataFrame) -> DataFrame:
    """Return each fact's absolute and percentage price change from 1 and 7 facts earlier."""
    return with_series_metrics(facts).select(
        *SKU_DATE_KEY,
        "current_price",
        "prior_day_price",
        "day_over_day_change",
        "day_over_day_change_pct",
        "prior_week_price",
        "week_over_week_change",
        "week_over_week_change_pct",
    )


def price_volatility(facts: DataFrame) -> DataFrame:
    """Return each SKU's rolling 30-price sample standard deviation, null for a single price."""
    return with_series_metrics(facts).selectExpr(
        *SKU_DATE_KEY, "days_in_30d_window AS n_days", "price_volatility_30d"
    )


def price_spikes(
    facts: DataFrame,
    max_history: int = 14,
    min_history: int = 5,
    threshold: float = 0.30,
) -> DataFrame:
    """Return facts deviating by more than ``threshold`` from the SKU's median preceding price."""
    lags = F.array(
        *(lag_by_sku("current_price", offset + 1) for offset in range(max_history))
    )
    median_expr = "(get(earlier, (history_days - 1) div 2) + get(earlier, history_days div 2)) / 2"
    return (
        facts.select(
            *SKU_DATE_KEY,
            "current_price",
            lags.alias("lags"),
            F.least(F.row_number().over(by_sku()) - 1, F.lit(max_history)).alias(
                "history_days"
            ),
        )
        # Sort descending so that nulls from a short history come last.
        .withColumn("earlier", evaluate_once(F.sort_array("lags", asc=False)))
        .withColumn("baseline_price", F.expr(median_expr))
        .withColumn("deviation", relative_change("current_price", "baseline_price"))
        .where((F.col("history_days") >= min_history) & (F.col("baseline_price") > 0))
        .where(F.abs("deviation") > threshold)
        .withColumn("within_range", is_valid_price("current_price"))
        .drop("lags", "earlier")
    )


def collection_gaps(facts: DataFrame) -> DataFrame:
    """Return the date gaps in each SKU's history and the number of collections missed in each."""
    return (
        facts.join(collection_calendar(facts), "collection_date")
        .select(
            "sku",
            lag_by_sku("collection_date").alias("last_seen"),
            F.col("collection_date").alias("next_seen"),
            (F.datediff("collection_date", lag_by_sku("collection_date")) - 1).alias(
                "missing_days"
            ),
            (F.col("date_no") - lag_by_sku("date_no") - 1).alias("missed_collections"),
            lag_by_sku("current_price").alias("price_before"),
            F.col("current_price").alias("price_after"),
        )
        .where("missing_days > 0")
    )


def calendar_price_metrics(facts: DataFrame) -> DataFrame:
    """Forward-fill each SKU's price to every day and compute metrics over 7 calendar days."""
    days_to_next = F.datediff(lead_by_sku("collection_date"), "collection_date")
    filled = (
        facts.withColumn("days_in_force", F.coalesce(days_to_next, F.lit(1)))
        .withColumn("price_age_days", F.expr("explode(sequence(0, days_in_force - 1))"))
        .selectExpr(
            "sku",
            "date_add(collection_date, price_age_days) AS calendar_date",
            "current_price AS price",
            "price_age_days",
        )
    )
    calendar_window = Window.partitionBy("sku").orderBy("calendar_date")
    return filled.withColumns(
        {
            "avg_price_7_days": F.avg("price").over(
                calendar_window.rowsBetween(1 - WEEK_WINDOW_ROWS, 0)
            ),
            "price_week_ago": F.lag("price", WEEK_WINDOW_ROWS).over(calendar_window),
        }
    ).withColumn("week_change", F.expr("price - price_week_ago"))
