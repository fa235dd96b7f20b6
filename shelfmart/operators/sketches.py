"""Approximate aggregations using mergeable sketches. Only sketches are shuffled, not facts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmart.functions.money import relative_change
from shelfmart.operators.rows import filter_to_date
from shelfmart.operators.shortlist import PREMIUM_THRESHOLD
from shelfmart.operators.star import star_join, with_category_name
from shelfmart.schemas import CATEGORY_DATE_KEY
from shelfmart.sources.scratch import materialize

PRICE_BANDS = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
# 2^14 registers give distinct counts with a standard error of 0.8%.
HLL_REGISTER_BITS = 14


def approx_category_quantiles(
    facts: DataFrame, categories: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Estimate price quantiles per category, for each month and over ``all`` history."""
    quantiles = (
        facts.withColumn("month", F.trunc("collection_date", "month"))
        .groupingSets(
            [["category_key", "month"], ["category_key"]], "category_key", "month"
        )
        .agg(
            F.count("*").alias("fact_count"),
            F.percentile_approx(
                "current_price", list(PRICE_BANDS.values()), accuracy
            ).alias("at"),
        )
    )
    return with_category_name(quantiles, categories).select(
        "category_name",
        F.expr("coalesce(substring(CAST(month AS string), 1, 7), 'all') AS period"),
        "fact_count",
        *(F.get("at", index).alias(name) for index, name in enumerate(PRICE_BANDS)),
    )


def approx_shortlist(
    facts: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    threshold: float = PREMIUM_THRESHOLD,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Return the latest date's products, ``flagged`` if overpriced against an estimated median."""
    latest_facts = filter_to_date(facts)
    # The estimate depends on merge order. Materialize it so that each category keeps a single
    # value even if part of the job is recomputed.
    medians = materialize(
        latest_facts.groupBy("category_key").agg(
            F.percentile_approx("current_price", 0.5, accuracy).alias("approx_median")
        )
    )
    return (
        star_join(latest_facts.join(medians, "category_key"), products, categories)
        .select("sku", "category_name", "current_price", "approx_median")
        .withColumn("premium", relative_change("current_price", "approx_median"))
        .withColumn("flagged", (F.col("premium") > threshold).eqNullSafe(True))
    )


def approx_assortment_size(
    facts: DataFrame, categories: DataFrame, register_bits: int = HLL_REGISTER_BITS
) -> DataFrame:
    """Estimate distinct SKU counts per category and date, over the last 30 days and to date."""
    # Hash the SKU first because the HLL sketch ignores empty strings.
    daily_sketches = facts.groupBy(*CATEGORY_DATE_KEY).agg(
        F.count("*").alias("sku_count"),
        F.hll_sketch_agg(F.xxhash64("sku"), register_bits).alias("sketch"),
    )
    date_window = Window.partitionBy("category_key").orderBy(
        F.unix_date("collection_date")
    )
    frame_starts = {"skus_30_days": -29, "skus_to_date": Window.unboundedPreceding}
    merged_sketch = F.hll_union_agg("sketch")
    return with_category_name(daily_sketches, categories).select(
        "category_name",
        "collection_date",
        "sku_count",
        *(
            F.hll_sketch_estimate(
                merged_sketch.over(date_window.rangeBetween(start, 0))
            ).alias(name)
            for name, start in frame_starts.items()
        ),
    )
