"""A week-ahead forecast of selling prices, backtested on the latest week of data.

The change in a SKU's log price is modelled as a linear function of its deviation from recent
moving averages and of the SKU's weekend effect. All SKUs share one set of coefficients per
horizon, fitted using every fact row as a forecast origin. Spark aggregates the normal equations,
so only a few hundred values are collected to the driver.
"""

from datetime import date, timedelta
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.functions.money import MAX_PRICE, MIN_PRICE, both_prices_valid
from shelfmart.operators.rows import get_default_run_date
from shelfmart.operators.series import (
    lead_by_sku,
    trailing_window,
    lag_by_sku,
    cumulative_window,
)
from shelfmart.sources.scratch import materialize

HORIZON_DAYS = 7

# Regressors computed from a SKU's time series features and the forecast date.
_FEATURE_EXPRS = [
    "month_level - level",
    "week_level - level",
    "(month_level - level) * has_risen",
    "(month_level - level) * change_share",
    "weekend_lift * (CAST(weekday(forecast_date) >= 5 AS int) - is_weekend)",
]

# Shrinks the coefficients towards 0 (the last-price baseline) when history is uninformative.
_RIDGE_PENALTY = 0.01


def price_forecast(facts: DataFrame, cutoff: date | None = None) -> DataFrame:
    """Return the last, actual and forecast price per SKU for the seven days after ``cutoff``.

    The cutoff defaults to a week before the latest date. Later data never leaks into a forecast.
    """
    cutoff = cutoff or get_default_run_date(facts) - timedelta(days=HORIZON_DAYS)
    valid_facts = facts.where(both_prices_valid())
    features = materialize(
        _build_series_features(valid_facts.where(F.col("collection_date") <= cutoff))
    )

    forecast_dates = F.sequence(
        F.date_add(F.lit(cutoff), 1), F.date_add(F.lit(cutoff), HORIZON_DAYS)
    )
    forecast = F.col("current_price") * F.exp(
        _predict_log_change(_fit_coefficients(features))
    )
    clamped_forecast = F.least(F.greatest(forecast, F.lit(MIN_PRICE)), F.lit(MAX_PRICE))
    actuals = valid_facts.selectExpr(
        "sku", "collection_date AS forecast_date", "current_price AS actual"
    )
    return (
        features.where("ahead[0] IS NULL")
        .withColumn("forecast_date", F.explode(forecast_dates))
        .join(
            actuals.where(F.col("forecast_date") > cutoff),
            ["sku", "forecast_date"],
            "left",
        )
        .select(
            "sku",
            "forecast_date",
            F.col("current_price").alias("last_price"),
            F.col("actual").alias("actual_price"),
            clamped_forecast.alias("forecast_price"),
        )
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return one row with the root mean squared log error of the model and last-price baseline."""
    return forecasts.selectExpr(
        "count(actual_price) AS tested",
        "sqrt(avg(pow(ln(forecast_price / actual_price), 2))) AS model_error",
        "sqrt(avg(pow(ln(last_price / actual_price), 2))) AS last_price_error",
    )


def _build_series_features(facts: DataFrame) -> DataFrame:
    """Build point-in-time features per fact row, with the SKU's next observations in ``ahead``."""
    target = F.expr("struct(collection_date AS forecast_date, level AS later_level)")
    month_window = trailing_window(28)
    return (
        facts.selectExpr(
            "sku",
            "collection_date",
            "current_price",
            "ln(current_price) AS level",
            "CAST(weekday(collection_date) >= 5 AS int) AS is_weekend",
        )
        .withColumns(
            {
                "move": F.col("level") - lag_by_sku("level"),
                "into_weekend": F.col("is_weekend") - lag_by_sku("is_weekend"),
            }
        )
        .withColumns(
            {
                "month_level": F.avg("level").over(month_window),
                "week_level": F.avg("level").over(trailing_window(7)),
                "has_risen": F.expr("max(CAST(move > 0 AS double))").over(month_window),
                "change_share": F.expr("avg(CAST(move != 0 AS double))").over(
                    month_window
                ),
                "weekend_lift": F.expr("avg(move * nullif(into_weekend, 0))").over(
                    cumulative_window()
                ),
                "ahead": F.array(
                    *(lead_by_sku(target, n + 1) for n in range(HORIZON_DAYS))
                ),
            }
        )
        .fillna(0.0, ["has_risen", "change_share", "weekend_lift"])
    )


def _fit_coefficients(features: DataFrame) -> np.ndarray:
    """Fit one ridge regression per horizon and return coefficients by horizon and feature."""
    variables = [*_FEATURE_EXPRS, "later_level - level"]
    index_pairs = list(combinations_with_replacement(range(len(variables)), 2))
    cross_products = (
        features.select("*", F.inline("ahead"))
        .selectExpr(
            "datediff(forecast_date, collection_date) AS horizon",
            *(f"{variable} AS x{i}" for i, variable in enumerate(variables)),
        )
        .where(F.col("horizon") <= HORIZON_DAYS)
        .groupBy("horizon")
        .agg(*(F.expr(f"sum(x{i} * x{j})") for i, j in index_pairs))
    )
    coefficients = np.zeros((HORIZON_DAYS, len(_FEATURE_EXPRS)))
    for horizon, *totals in cross_products.collect():
        gram = np.zeros((len(variables), len(variables)))
        for (i, j), total in zip(index_pairs, totals):
            gram[i, j] = gram[j, i] = total
        regularised_gram = gram[:-1, :-1] + _RIDGE_PENALTY * np.eye(len(_FEATURE_EXPRS))
        coefficients[horizon - 1] = np.linalg.solve(regularised_gram, gram[:-1, -1])
    # Floating-point sums depend on summation order, so round to keep reruns reproducible.
    return coefficients.round(6)


def _predict_log_change(coefficients: np.ndarray) -> Column:
    """Predict the change in log price. SKUs unobserved for over a week use the longest horizon."""
    horizon = F.least(
        F.datediff("forecast_date", "collection_date"), F.lit(HORIZON_DAYS)
    )
    return sum(
        F.expr(feature) * F.element_at(F.lit(coefficients_by_horizon.tolist()), horizon)
        for feature, coefficients_by_horizon in zip(_FEATURE_EXPRS, coefficients.T)
    )
