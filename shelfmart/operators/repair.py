"""Transformations that derive the correct values for corrupted facts and product versions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.operators.series import lag_by_sku
from shelfmart.operators.star import flag_missing_keys
from shelfmart.operators.versions import IN_FORCE, VERSION, last_opening
from shelfmart.schemas import SKU_DATE_KEY
from shelfmart.sources.scratch import materialize


def with_source_versions(
    facts: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Resolve each fact's source version and category, setting ``reason`` if either is missing.

    ``source_key`` is the fact's product key if it references a version of the same SKU, otherwise
    the key of the latest version in effect on that date. ``sound_category`` is the fact's category
    key if it exists in the dimension, otherwise the source version's. ``title_digest`` is a hash
    of the source version's title.
    """

    def flag_missing_category(df: DataFrame) -> DataFrame:
        return flag_missing_keys(df, "category_key", categories, "category_key", "lost")

    versions = flag_missing_category(products).selectExpr(
        *("sku", "product_key", "valid_from", "valid_to"),
        """struct(product_key AS source_key, unhex(sha2(title, 224)) AS title_digest,
                  if(lost, NULL, category_key) AS category_key) AS source""",
    )
    join_keys = ["sku", "product_key"]
    # Materialize so that all three downstream reads share one shuffle of the facts.
    joined = materialize(
        facts.join(versions.select(*join_keys, "source"), join_keys, "left")
    )
    unmatched = joined.where("source IS NULL").drop("source")
    fallback_versions = (
        unmatched.select(*SKU_DATE_KEY)
        .join(versions, "sku")
        .where(IN_FORCE)
        .groupBy(*SKU_DATE_KEY)
        .agg(F.expr("max_by(source, struct(valid_from, product_key)) AS source"))
    )
    matched = joined.where("source IS NOT NULL")
    with_fallback = unmatched.join(fallback_versions, SKU_DATE_KEY, "left")
    reason_expr = """CASE WHEN source_key IS NULL THEN 'no_version'
                     WHEN sound_category IS NULL THEN 'no_category' END"""
    return (
        flag_missing_category(matched.unionByName(with_fallback))
        .selectExpr(
            *facts.columns,
            *("source.source_key", "source.title_digest"),
            "if(lost, source.category_key, category_key) AS sound_category",
        )
        .withColumn("reason", F.expr(reason_expr))
    )


def assign_version_runs(resolved_facts: DataFrame) -> DataFrame:
    """Split each SKU's facts into runs of unchanged title and category, keyed by ``valid_from``."""
    tracked = F.struct("title_digest", "sound_category")
    flagged = resolved_facts.withColumn(
        "opens", ~tracked.eqNullSafe(lag_by_sku(tracked))
    )
    return flagged.withColumn("valid_from", last_opening())


def get_version_starts(runs: DataFrame, products: DataFrame) -> DataFrame:
    """Return the first fact of each version run, joined to its source version's attributes."""
    attributes = products.selectExpr(
        "product_key AS source_key", "title", "rating", "source_url"
    )
    run_starts = runs.where("opens").withColumn("category_key", F.col("sound_category"))
    return run_starts.join(attributes, "source_key")


def get_distinct_run_keys(runs: DataFrame) -> DataFrame:
    """Return each run's distinct combinations of the keys that ``relink_facts`` reads."""
    return runs.select(
        *VERSION, "product_key", "category_key", "sound_category"
    ).distinct()


def relink_facts(runs: DataFrame, rebuilt_versions: DataFrame) -> DataFrame:
    """Update each fact's foreign keys to its resolved category and version, flagging ``moved``."""
    is_unchanged = "product_key <=> sound_key AND category_key <=> sound_category"
    return (
        runs.join(
            rebuilt_versions.selectExpr(*VERSION, "product_key AS sound_key"), VERSION
        )
        .withColumn("moved", ~F.expr(is_unchanged))
        .withColumns(
            {"product_key": F.col("sound_key"), "category_key": F.col("sound_category")}
        )
    )
