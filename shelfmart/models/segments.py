"""Product clustering by price behaviour, such as stable, drifting or frequently promoted."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.functions.money import both_prices_valid
from shelfmart.operators.series import lag_by_sku
from shelfmart.sources.scratch import materialize

FEATURES = ["median_ratio", "min_ratio", "change_share"]


def build_behaviour_features(facts: DataFrame, min_facts: int = 14) -> DataFrame:
    """Compute the median and minimum selling-to-list ratio and the fraction of collection days
    with a price change, for each SKU with enough valid facts."""
    return (
        facts.where(both_prices_valid())
        .withColumns(
            {
                "ratio": F.expr("current_price / list_price"),
                "changed": (F.col("current_price") != lag_by_sku("current_price")).cast(
                    "int"
                ),
            }
        )
        .groupBy("sku")
        .agg(
            F.median("ratio").alias("median_ratio"),
            F.min("ratio").alias("min_ratio"),
            F.avg("changed").alias("change_share"),
            F.count("*").alias("facts"),
        )
        .where(F.col("facts") >= max(min_facts, 2))
        .drop("facts")
    )


def price_behaviour_segments(
    facts: DataFrame, num_segments: int = 5, min_facts: int = 14, seed: int = 0
) -> DataFrame:
    """Assign each SKU a ``segment`` using k-means on its standardised behaviour features."""
    features = materialize(build_behaviour_features(facts, min_facts))
    if features.select(*FEATURES).distinct().count() < 2:
        return features.withColumn("segment", F.lit(0))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="unscaled"),
            StandardScaler(inputCol="unscaled", outputCol="features", withMean=True),
            KMeans(
                k=num_segments,
                seed=seed,
                maxIter=100,
                tol=1e-3,
                predictionCol="segment",
            ),
        ]
    )
    return (
        pipeline.fit(features).transform(features).select("sku", *FEATURES, "segment")
    )


def summarise_segments(segmented: DataFrame) -> DataFrame:
    """Return the SKU count and feature means for each segment."""
    means = (F.avg(feature).alias(feature) for feature in FEATURES)
    return (
        segmented.groupBy("segment")
        .agg(F.count("*").alias("skus"), *means)
        .orderBy("segment")
    )
