"""Price metrics per product and per category."""

from pyspark.sql import DataFrame, SparkSession

from shelfmart.operators import (
    assortment,
    detail,
    episodes,
    overview,
    peers,
    series,
    sketches,
    star,
)
from shelfmart.schemas import DIM_DATE
from shelfmart.sources.tables import read_categories, read_facts, read_star, read_table


def price_moving_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each SKU's moving average price over its last 7 and 30 collection dates."""
    return series.price_moving_avg(read_facts(spark, data_dir))


def price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each SKU's price change at lags of 1 and 7 collection dates."""
    return series.price_change(read_facts(spark, data_dir))


def price_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each SKU's price volatility over its last 30 collection dates."""
    return series.price_volatility(read_facts(spark, data_dir))


def calendar_price_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill prices so weekly metrics span 7 calendar days despite collection gaps."""
    return series.calendar_price_metrics(read_facts(spark, data_dir))


def markdown_episodes(
    spark: SparkSession, data_dir: str, min_depth: float = 0.10
) -> DataFrame:
    """Return promotion and markdown periods with their duration and discount depth."""
    return episodes.markdown_episodes(read_facts(spark, data_dir), min_depth)


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's out-of-stock periods with restock details."""
    return episodes.stockout_spells(read_facts(spark, data_dir))


def category_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank prices within each category and date."""
    return peers.category_rank(
        read_facts(spark, data_dir), read_categories(spark, data_dir)
    )


def discount_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each price's discount from list price and premium to the category median."""
    return peers.discount_depth(
        read_facts(spark, data_dir), read_categories(spark, data_dir)
    )


def described_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the star schema, adding each fact's title and category as of its date."""
    return star.described_facts(*read_star(spark, data_dir))


def sku_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all metrics per SKU and date for the product detail page."""
    return detail.sku_daily_metrics(*read_star(spark, data_dir))


def latest_sku_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return key metrics for each SKU as of that SKU's latest collection date."""
    return detail.latest_sku_metrics(*read_star(spark, data_dir))


def title_price_history(
    spark: SparkSession, data_dir: str, title: str | None = None, sku: str | None = None
) -> DataFrame:
    """Return the price history of a title or SKU (default: the title shared by the most SKUs)."""
    return detail.price_history(*read_star(spark, data_dir), title, sku)


def category_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute SKU count, price level, spread and price index per category and date."""
    return overview.category_overview(
        read_facts(spark, data_dir), read_categories(spark, data_dir)
    )


def latest_category_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category overview for the latest date."""
    facts = read_facts(spark, data_dir)
    return overview.latest_category_snapshot(facts, read_categories(spark, data_dir))


def category_price_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact price medians and quartiles per category and date."""
    facts = read_facts(spark, data_dir)
    return peers.category_price_distribution(facts, read_categories(spark, data_dir))


def like_for_like_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chained price index that is unaffected by assortment changes."""
    facts = read_facts(spark, data_dir)
    return overview.like_for_like_index(facts, read_categories(spark, data_dir))


def weekly_category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly metrics per category and across all categories."""
    dim_date = read_table(spark, data_dir, DIM_DATE)
    return overview.weekly_category_rollup(*read_star(spark, data_dir), dim_date)


def assortment_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each category's SKU count change between consecutive collection dates."""
    facts = read_facts(spark, data_dir)
    return assortment.assortment_churn(facts, read_categories(spark, data_dir))


def approx_category_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles per category, by month and over all history."""
    facts = read_facts(spark, data_dir)
    return sketches.approx_category_quantiles(facts, read_categories(spark, data_dir))


def approx_assortment_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate recent and all-time distinct product counts per category."""
    facts = read_facts(spark, data_dir)
    return sketches.approx_assortment_size(facts, read_categories(spark, data_dir))
