"""Metrics that compare each price with others in the same category on the same date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.functions import money
from shelfmart.operators.ranking import group_quantiles, with_order_statistics
from shelfmart.operators.star import with_category_name
from shelfmart.schemas import CATEGORY_DATE_KEY, SKU_DATE_KEY

PREMIUM = "premium_to_category_median"

_MEDIAN = {"category_median_price": "current_price"}


def with_premium(facts: DataFrame) -> DataFrame:
    """Add the median price per category and date, and each fact's premium over it."""
    return with_order_statistics(facts, CATEGORY_DATE_KEY, medians=_MEDIAN).withColumns(
        premium()
    )


def with_peer_metrics(
    facts: DataFrame, group_cols: list[str] = CATEGORY_DATE_KEY
) -> DataFrame:
    """Add median, premium, rank, percentile and group size in one pass."""
    return with_derived_peer_metrics(
        with_order_statistics(facts, group_cols, "current_price", _MEDIAN)
    )


def with_derived_peer_metrics(ranked_df: DataFrame) -> DataFrame:
    """Derive the premium and rank metrics from existing order statistics and category medians."""
    return ranked_df.withColumns(premium() | _build_rank_columns())


def with_ranks(facts: DataFrame) -> DataFrame:
    """Add price rank (descending), price percentile (ascending) and group size."""
    return with_order_statistics(facts, CATEGORY_DATE_KEY, "current_price").withColumns(
        _build_rank_columns()
    )


def category_rank(facts: DataFrame, categories: DataFrame) -> DataFrame:
    """Rank each fact by price within its category and date. Ties share a rank."""
    return with_category_name(with_ranks(facts), categories).select(
        *SKU_DATE_KEY,
        "category_name",
        "current_price",
        "category_price_rank",
        "category_price_percentile",
        "category_sku_count",
    )


def discount_depth(facts: DataFrame, categories: DataFrame) -> DataFrame:
    """Return each fact's discount from its list price and premium over the category median."""
    return with_category_name(with_premium(facts), categories).select(
        *SKU_DATE_KEY,
        "category_name",
        "list_price",
        "current_price",
        money.discount_depth().alias("discount_depth"),
        "category_median_price",
        PREMIUM,
    )


def category_price_distribution(facts: DataFrame, categories: DataFrame) -> DataFrame:
    """Compute exact selling price quartiles and the median list price per category and date."""
    quartiles = {"lower_quartile": 0.25, "median_price": 0.5, "upper_quartile": 0.75}
    quantiles_by_column = {
        "current_price": quartiles,
        "list_price": {"median_list_price": 0.5},
    }
    return with_category_name(
        group_quantiles(facts, CATEGORY_DATE_KEY, quantiles_by_column), categories
    ).selectExpr(
        "category_name",
        "collection_date",
        "group_size AS sku_count",
        *quartiles,
        "median_list_price",
    )


def premium() -> dict[str, Column]:
    """Return the expression for the premium over ``category_median_price``, keyed by column name."""
    return {PREMIUM: money.relative_change("current_price", "category_median_price")}


def _build_rank_columns() -> dict[str, Column]:
    percent_rank = F.expr("rows_below / greatest(group_size - 1, 1)")
    return {
        "category_price_rank": F.expr("CAST(rows_above + 1 AS int)"),
        "category_price_percentile": money.round_half_away(percent_rank, 4),
        "category_sku_count": F.col("group_size"),
    }
