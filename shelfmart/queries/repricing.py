"""Repricing queries: products overpriced for their category, with the cause and duration."""

from pyspark.sql import DataFrame, SparkSession

from shelfmart.operators import episodes, shortlist, sketches
from shelfmart.operators.shortlist import PREMIUM_THRESHOLD
from shelfmart.sources.tables import read_categories, read_facts, read_star


def repricing_shortlist(
    spark: SparkSession, data_dir: str, threshold: float = PREMIUM_THRESHOLD
) -> DataFrame:
    """Return products overpriced on the latest date.

    A product is overpriced when it exceeds its category's median price by more than
    ``threshold`` (15% by default).
    """
    return shortlist.repricing_shortlist(*read_star(spark, data_dir), threshold)


def top_overpriced(spark: SparkSession, data_dir: str, places: int = 20) -> DataFrame:
    """Return the most overpriced products overall and within each category."""
    return shortlist.top_overpriced(*read_star(spark, data_dir), places)


def shortlist_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortlist size and its share of all SKUs on the latest date."""
    return shortlist.shortlist_summary(*read_star(spark, data_dir))


def shortlist_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each shortlisted product's premium to its list price or its selling price."""
    return shortlist.shortlist_causes(*read_star(spark, data_dir))


def shortlist_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that entered or left the shortlist on each date."""
    return shortlist.shortlist_turnover(*read_star(spark, data_dir))


def get_persistently_overpriced_products(
    spark: SparkSession, data_dir: str, min_days: int = 14
) -> DataFrame:
    """Return products that stayed overpriced for at least ``min_days`` collection dates."""
    facts_df = read_facts(spark, data_dir)
    return episodes.persistent_overpricing(
        facts_df, read_categories(spark, data_dir), min_days
    )


def get_approx_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest date's shortlist using approximate medians to reduce compute cost."""
    return sketches.approx_shortlist(*read_star(spark, data_dir))
