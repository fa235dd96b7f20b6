"""Price levels and indexes per category, for the market overview."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmart.functions.money import (
    is_valid_price,
    money_sum,
    percentage,
    round_half_away,
)
from shelfmart.operators.rows import latest_date_subquery
from shelfmart.operators.star import (
    filter_known_categories,
    star_join,
    with_category_name,
)
from shelfmart.schemas import CATEGORY_DATE_KEY

OVERVIEW_METRICS = [
    "sku_count",
    "avg_price",
    "min_price",
    "max_price",
    "price_spread",
    "price_index",
]


def category_daily_stats(
    prices: DataFrame, category_col: str = "category_key", weight: Column | int = 1
) -> DataFrame:
    """Compute ``sku_count`` and the unrounded mean, min and max price per category and date.

    ``weight`` is the number of SKUs that each row represents.
    """
    sku_count = F.sum(F.lit(weight))
    return prices.groupBy(category_col, "collection_date").agg(
        sku_count.alias("sku_count"),
        (money_sum("current_price", weight) / sku_count).alias("mean_price"),
        F.min("current_price").alias("lowest_price"),
        F.max("current_price").alias("highest_price"),
    )


def with_overview_metrics(
    stats: DataFrame, category_col: str = "category_key"
) -> DataFrame:
    """Add rounded daily statistics and a mean price index based on each category's first date."""
    base_price = F.first("mean_price").over(
        Window.partitionBy(category_col).orderBy("collection_date")
    )
    return stats.withColumn("base_price", base_price).withColumns(
        {
            "avg_price": round_half_away(F.col("mean_price"), 2),
            "min_price": round_half_away(F.col("lowest_price"), 2),
            "max_price": round_half_away(F.col("highest_price"), 2),
            "price_spread": round_half_away(F.expr("highest_price - lowest_price"), 2),
            "price_index": percentage(F.col("mean_price"), F.col("base_price")),
        }
    )


def category_overview(facts: DataFrame, categories: DataFrame) -> DataFrame:
    """Compute the SKU count, price level, spread and index per category and date.

    The basket is not fixed, so assortment changes also affect the index.
    """
    return build_overview_from_stats(category_daily_stats(facts), categories)


def build_overview_from_stats(stats: DataFrame, categories: DataFrame) -> DataFrame:
    """Build the category overview from ``category_daily_stats`` output covering all dates."""
    return with_category_name(with_overview_metrics(stats), categories).select(
        "category_key", "category_name", "collection_date", *OVERVIEW_METRICS
    )


def latest_category_snapshot(facts: DataFrame, categories: DataFrame) -> DataFrame:
    """Return the overview for the latest date that has facts in a known category."""
    return (
        category_overview(facts, categories)
        .where(
            F.col("collection_date")
            == latest_date_subquery(filter_known_categories(facts, categories))
        )
        .drop("category_key", "min_price", "max_price")
    )


def like_for_like_index(facts: DataFrame, categories: DataFrame) -> DataFrame:
    """Compute a chained geometric index over SKUs priced on both of two successive dates."""
    sku_window = Window.partitionBy("sku", "category_key").orderBy("collection_date")
    log_ratio = F.log(F.col("current_price") / F.lag("current_price").over(sku_window))
    # Pre-aggregate by date pair so the previous-date window runs over a small table.
    date_pair_stats = (
        facts.where(is_valid_price("current_price"))
        .withColumns(
            {
                "last_seen": F.lag("collection_date").over(sku_window),
                "log_ratio": log_ratio,
            }
        )
        .groupBy(*CATEGORY_DATE_KEY, "last_seen")
        .agg(F.count("*").alias("skus"), F.sum("log_ratio").alias("log_ratios"))
    )
    category_window = Window.partitionBy("category_key").orderBy(
        F.unix_date("collection_date")
    )
    previous_date = F.max("collection_date").over(
        category_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    index_df = (
        date_pair_stats.withColumn("matched", F.col("last_seen") == previous_date)
        .groupBy(*CATEGORY_DATE_KEY)
        .agg(
            F.expr("sum(skus) AS sku_count"),
            F.expr("sum(if(matched, skus, 0)) AS matched_skus"),
            F.expr("sum(if(matched, log_ratios / skus, 0)) AS log_link"),
        )
        .withColumn(
            "chained_index", F.exp(F.sum("log_link").over(category_window)) * 100
        )
    )
    return with_category_name(index_df, categories).selectExpr(
        "category_name",
        "collection_date",
        "sku_count",
        "matched_skus",
        "exp(log_link) AS daily_link",
        "chained_index",
    )


def weekly_category_rollup(
    facts: DataFrame, products: DataFrame, categories: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Aggregate weekly assortment, price, discount and rating metrics per category and overall."""
    week_cols = ["year", "week_of_year"]
    # Pre-aggregate by SKU and week before the grouping sets and distinct count expand the rows.
    weekly_sku_stats = (
        star_join(facts, products, categories)
        .join(
            calendar.withColumnRenamed("date_key", "collection_date"), "collection_date"
        )
        .groupBy(*week_cols, "category_name", "sku")
        .agg(
            F.expr("count(*) AS facts"),
            F.expr("sum(current_price) AS prices"),
            F.expr("count_if(is_weekend) AS weekend_facts"),
            F.expr("sum(current_price) FILTER (WHERE is_weekend) AS weekend_prices"),
            F.expr("count_if(current_price < list_price) AS discounted"),
            F.expr("count(rating) AS rated"),
            F.expr("sum(rating) AS ratings"),
        )
    )
    return (
        weekly_sku_stats.groupingSets(
            [[*week_cols, "category_name"], week_cols], "category_name", *week_cols
        )
        .agg(
            F.expr("if(grouping(category_name) = 1, 'all', 'category') AS scope"),
            F.expr("sum(facts) AS fact_count"),
            F.expr("count(DISTINCT sku) AS sku_count"),
            F.expr("sum(prices) / sum(facts) AS avg_price"),
            F.expr(
                "try_divide(sum(weekend_prices), sum(weekend_facts)) AS weekend_avg_price"
            ),
            F.expr("sum(discounted) / sum(facts) AS discounted_share"),
            F.expr("try_divide(sum(ratings), sum(rated)) AS avg_rating"),
        )
        .selectExpr(
            "scope",
            "coalesce(category_name, '') AS category_name",
            "* EXCEPT (scope, category_name)",
        )
    )
