"""Price anomaly detection with thresholds learned from history instead of a fixed valid range.

The anomaly score is the distance between the observed and expected log price, divided by a robust
spread. A known SKU is compared with its own ``history``: all its past selling and list prices,
weighted by recency. For a new SKU, the expected price is its ``list_price`` times the market's
median selling-to-list ratio, and both prices are also checked against the ``market`` distribution.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmart.operators.rows import latest_date_subquery
from shelfmart.operators.tiling import get_task_count
from shelfmart.schemas import SKU_DATE_KEY
from shelfmart.sources.scratch import materialize

HALF_LIFE_DAYS = 14
CALIBRATION_DAYS = 7

# Lower bounds that prevent false positives on constant data: a change of a few percent in a price
# that never moved, or a product at four times the price of a market with a single price level.
MIN_SPREAD = 0.02
MIN_MARKET_SPREAD = 0.5
MIN_THRESHOLD = 3.0


class RobustStats(NamedTuple):
    """Median and half the interdecile range of a log-transformed value."""

    level: float
    spread: float


class MarketStats(NamedTuple):
    """Robust statistics of the selling-to-list ratio and the selling price across all SKUs."""

    gap: RobustStats
    price: RobustStats


def learned_price_gate(
    facts: DataFrame, observations: DataFrame, false_alarm_rate: float = 0.005
) -> DataFrame:
    """Score each distinct incoming item and flag it as ``suspect`` above a learned ``threshold``.

    Each ``basis`` has its own threshold: the ``1 - false_alarm_rate`` quantile of the last stored
    week's scores, measured against the preceding weeks. A new SKU gets the ``market`` basis when
    only the market score flags it. A null selling price or any non-positive price is always
    flagged.
    """
    valid_facts = facts.where("current_price > 0 AND list_price > 0")
    market = fit_market_stats(valid_facts)
    is_held_out = F.col("collection_date") > F.date_sub(
        latest_date_subquery(facts), CALIBRATION_DAYS
    )
    # Size by row count: facts compress so well that partitions sized by bytes are too large to sort.
    by_sku = valid_facts.repartition(
        get_task_count(facts.sparkSession, facts.count()), "sku"
    )
    # Materialize so both consumers share one shuffle of the facts and the later join can be split.
    baselines = materialize(
        fit_sku_baselines(by_sku.withColumn("held_out", is_held_out))
    )

    calibration_set = baselines.select(
        F.col("before_held_out").alias("own"), F.inline("held_out")
    )
    scores = _build_anomaly_scores(market)
    quantiles = (
        F.percentile_approx(score, 1 - false_alarm_rate) for score in scores.values()
    )
    cutoffs = calibration_set.select(*quantiles).first()
    thresholds = {
        basis: max(cutoff or 0.0, MIN_THRESHOLD)
        for basis, cutoff in zip(scores, cutoffs)
    }

    basis = (
        F.when(F.isnotnull("own"), "history")
        .when(scores["list_price"] > thresholds["list_price"], "list_price")
        .when(scores["market"] > thresholds["market"], "market")
        .when(F.col("list_price") > 0, "list_price")
    )
    expected_log_prices = {
        "history": F.col("own.level"),
        "list_price": F.log("list_price") + market.gap.level,
        "market": market.price.level,
    }
    items = observations.select(
        "ingest_seq", *SKU_DATE_KEY, "list_price", "current_price"
    ).distinct()
    is_invalid = "current_price IS NULL OR least(current_price, list_price) <= 0"
    return (
        items.join(baselines.select("sku", "own"), "sku", "left")
        .withColumn("basis", basis)
        .select(
            *items.columns,
            "basis",
            F.exp(_select_by_basis(expected_log_prices)).alias("expected_price"),
            _select_by_basis(scores).alias("score"),
            _select_by_basis(thresholds).alias("threshold"),
        )
        .withColumn(
            "suspect", F.expr(f"{is_invalid} OR coalesce(score > threshold, false)")
        )
    )


def fit_market_stats(facts: DataFrame) -> MarketStats:
    """Compute market-wide price statistics from medians and deciles, which are robust to outliers."""
    log_columns = F.expr("ln(current_price / list_price)"), F.log("current_price")
    quantiles = (
        F.percentile_approx(column, [0.1, 0.5, 0.9], 1_000) for column in log_columns
    )
    gaps, prices = facts.agg(*quantiles).first()
    if not prices:
        return MarketStats(RobustStats(0.0, MIN_SPREAD), RobustStats(0.0, float("inf")))
    return MarketStats(
        RobustStats(gaps[1], max((gaps[2] - gaps[0]) / 2, MIN_SPREAD)),
        RobustStats(prices[1], max((prices[2] - prices[0]) / 2, MIN_MARKET_SPREAD)),
    )


def fit_sku_baselines(facts: DataFrame) -> DataFrame:
    """Compute each SKU's price baselines and collect its ``held_out`` facts.

    ``own`` uses the full history and ``before_held_out`` excludes the holdout period. Both hold
    recency-weighted quantiles of log prices: the medians as ``level`` and ``list_level``, and half
    the interdecile range of the selling price as ``spread``.
    """
    sku_window = Window.partitionBy("sku")
    age_days = F.datediff(F.max("collection_date").over(sku_window), "collection_date")
    weighted = facts.withColumn("weight", F.pow(0.5, age_days / HALF_LIFE_DAYS))
    weights = {
        "own": F.col("weight"),
        "before_held_out": F.expr("if(held_out, NULL, weight)"),
    }
    cdfs = {
        f"{name}_{price_col}": F.try_divide(
            F.sum(weight).over(sku_window.orderBy(price_col)),
            F.sum(weight).over(sku_window),
        )
        for name, weight in weights.items()
        for price_col in ("current_price", "list_price")
    }

    def build_baseline(name: str) -> Column:
        def log_quantile(price_col: str, q: float) -> Column:
            return F.expr(
                f"ln(min({price_col}) FILTER (WHERE {name}_{price_col} >= {q}))"
            )

        return F.struct(
            log_quantile("current_price", 0.5).alias("level"),
            log_quantile("list_price", 0.5).alias("list_level"),
            (
                (
                    log_quantile("current_price", 0.9)
                    - log_quantile("current_price", 0.1)
                )
                / 2
            ).alias("spread"),
        ).alias(name)

    holdout_sql = "collect_list(struct(list_price, current_price)) FILTER (WHERE held_out) AS held_out"
    return (
        weighted.withColumns(cdfs)
        .groupBy("sku")
        .agg(*map(build_baseline, weights), F.expr(holdout_sql))
    )


def _build_anomaly_scores(market: MarketStats) -> dict[str, Column]:
    log_price = F.log("current_price")
    log_list = F.log("list_price")
    price, gap = market.price, market.gap
    # Include the market spread: a SKU with a recently stable price may still start a promotion.
    sku_spread = F.hypot("own.spread", gap.spread / 2)
    price_score = F.abs(log_price - F.col("own.level")) / sku_spread
    list_score = F.abs(log_list - F.col("own.list_level")) / price.spread
    market_deviation = F.greatest(
        F.abs(log_price - price.level), F.abs(log_list + gap.level - price.level)
    )
    return {
        "history": F.greatest(price_score, list_score),
        "list_price": F.abs(log_price - log_list - gap.level) / gap.spread,
        "market": market_deviation / price.spread,
    }


def _select_by_basis(values: dict[str, Column | float]) -> Column:
    return F.coalesce(
        *(F.when(F.col("basis") == basis, value) for basis, value in values.items())
    )
