"""Queries that fit models to the stored tables. Evaluation metrics are printed to stderr."""

import sys

from pyspark.sql import DataFrame, SparkSession

from shelfmart.models import (
    forecast,
    price_gate,
    price_levels,
    regressions,
    segments,
    titles,
)
from shelfmart.sources.scratch import materialize
from shelfmart.sources.tables import (
    read_categories,
    read_facts,
    read_observations,
    read_products,
    read_star,
)


def fair_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's fair price from category and rating, and its deviation from it."""
    return regressions.estimate_fair_prices(*read_star(spark, data_dir))


def mean_reversion_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the mean reversion speed of the selling-to-list price ratio per category."""
    return regressions.fit_mean_reversion(
        read_facts(spark, data_dir), read_categories(spark, data_dir)
    )


def mix_adjusted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's price index over time, adjusted for product mix."""
    facts = read_facts(spark, data_dir)
    return price_levels.mix_adjusted_index(facts, read_categories(spark, data_dir))


def price_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual prices for the last stored week, held out from training."""
    forecasts = materialize(forecast.price_forecast(read_facts(spark, data_dir)))
    _print_summary("forecast errors", forecast.forecast_errors(forecasts))
    return forecasts


def category_from_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category from each product's title, to classify products labelled Unknown."""
    products = read_products(spark, data_dir)
    categories = read_categories(spark, data_dir)
    predictions = materialize(titles.category_from_title(products, categories))
    _print_summary("held-out titles", titles.accuracy(predictions))
    return predictions


def price_behaviour_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's price behaviour features and assign one of up to five segments."""
    segmented = segments.price_behaviour_segments(read_facts(spark, data_dir))
    _print_summary("segments", segments.summarise_segments(segmented))
    return segmented


def learned_price_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming prices for anomalies against the stored price history."""
    facts = read_facts(spark, data_dir)
    return price_gate.learned_price_gate(facts, read_observations(spark, data_dir))


def _print_summary(label: str, summary: DataFrame) -> None:
    """Collect a small summary (one row, or one per segment) and print it to stderr."""
    print(f"{label}:", *(row.asDict() for row in summary.collect()), file=sys.stderr)
