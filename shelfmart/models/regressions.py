"""Least-squares regressions computed with a single aggregation per category."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.functions.money import both_prices_valid, is_valid_price, round_half_away
from shelfmart.operators.rows import filter_to_date
from shelfmart.operators.series import lag_by_sku
from shelfmart.operators.star import star_join, with_category_name
from shelfmart.sources.scratch import materialize

# Below this variance the lagged gap is treated as constant and no regression is fitted.
MIN_VARIANCE = 1e-12


def estimate_fair_prices(
    facts: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Estimate each product's expected price on the latest date from its category and rating.

    Log price is regressed on rating with one intercept per category and a shared slope. The slope
    is the pooled within-category covariance divided by the pooled variance. A missing rating is
    imputed with the category mean, so it contributes to neither.
    """
    latest_facts = filter_to_date(facts).where(is_valid_price("current_price"))
    offers = star_join(latest_facts, products, categories)
    moments = offers.groupBy("category_key").agg(
        F.expr("avg(ln(current_price)) AS mean_log_price"),
        F.expr("coalesce(avg(rating), 0) AS mean_rating"),
        F.expr("regr_sxy(ln(current_price), rating) AS covariation"),
        F.expr("regr_sxx(ln(current_price), rating) AS variation"),
    )
    moments = materialize(moments)
    slope = moments.selectExpr(
        "coalesce(try_divide(sum(covariation), sum(variation)), 0)"
    ).scalar()
    fitted_log_price = F.col("mean_log_price") + slope * F.expr(
        "rating_used - mean_rating"
    )
    return (
        offers.join(moments, "category_key")
        .withColumn("rating_used", F.coalesce("rating", "mean_rating"))
        .withColumn("expected_price", F.exp(fitted_log_price))
        .selectExpr(
            "sku",
            "category_name",
            "current_price",
            "rating_used",
            "expected_price",
            "current_price / expected_price AS price_ratio",
        )
    )


def fit_mean_reversion(
    facts: DataFrame, categories: DataFrame, min_pairs: int = 30
) -> DataFrame:
    """Fit a daily AR(1) model of the gap between selling and list price for each category.

    Fits ``gap = intercept + slope * gap_before`` on log ratios of consecutive calendar days. A
    slope between 0 and 1 means that deviations decay, halving every ``half_life_days``.
    """
    gap = F.expr("ln(current_price / list_price)")
    is_next_day = F.datediff("collection_date", lag_by_sku("collection_date")) == 1
    is_same_category = lag_by_sku("category_key") == F.col("category_key")
    moments = (
        facts.where(both_prices_valid())
        .withColumns(
            {
                "gap": gap,
                "gap_before": F.when(is_next_day & is_same_category, lag_by_sku(gap)),
            }
        )
        .where("gap_before IS NOT NULL")
        .groupBy("category_key")
        .agg(
            F.count("*").alias("pairs"),
            F.avg("gap").alias("mean_gap"),
            F.avg("gap_before").alias("mean_before"),
            F.var_pop("gap_before").alias("variance"),
            F.covar_pop("gap_before", "gap").alias("covariance"),
        )
        .where(F.col("pairs") >= min_pairs)
        .withColumn(
            "fit", F.expr(f"if(variance < {MIN_VARIANCE}, NULL, covariance / variance)")
        )
    )
    half_life_sql = "CASE WHEN slope > 0 AND slope < 1 THEN ln(0.5D) / ln(slope) END"
    return (
        with_category_name(moments, categories)
        .select(
            "category_name",
            "pairs",
            round_half_away(F.expr("mean_gap - fit * mean_before"), 6).alias(
                "intercept"
            ),
            round_half_away(F.col("fit"), 6).alias("slope"),
        )
        .withColumn("half_life_days", F.expr(half_life_sql))
    )
