"""Product version history reports: change log, integrity audit and relisted products."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmart.operators.graphs import connected_components
from shelfmart.operators.versions import next_valid_from
from shelfmart.sources.scratch import materialize

# Violation predicates, evaluated per version with the next start date and mismatched fact count.
_AUDIT_RULES = {
    "reversed": "valid_to <= valid_from",
    "overlap": "next_from IS NOT NULL AND (valid_to IS NULL OR valid_to > next_from)",
    "gap": "valid_to < next_from",
    "wrong_flag": "if(is_current, coalesce(next_from, valid_to) IS NOT NULL, next_from IS NULL)",
    "stray_facts": "stray_facts > 0",
}


def product_change_log(
    facts: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return each title or category change, with the SKU's price immediately before and after."""
    version_window = Window.partitionBy("sku").orderBy("valid_from")
    changes = products.select(
        "sku",
        F.col("valid_from").alias("day"),
        F.lag("title").over(version_window).alias("old_title"),
        F.col("title").alias("new_title"),
        F.lag("category_key").over(version_window).alias("old_key"),
        F.col("category_key").alias("new_key"),
    ).where("old_title != new_title OR old_key != new_key")

    # Implement the as-of join with a union and a window to avoid join fan-out. Each change sorts
    # just before that day's price and takes the nearest non-null price on either side.
    prices = facts.join(changes, "sku", "left_semi").selectExpr(
        "sku", "collection_date AS day", "current_price"
    )
    as_of_window = Window.partitionBy("sku").orderBy(
        "day", F.asc_nulls_first("current_price")
    )
    changes_with_prices = (
        changes.unionByName(prices, allowMissingColumns=True)
        .withColumns(
            {
                "price_before": F.expr("lag(current_price) IGNORE NULLS").over(
                    as_of_window
                ),
                "price_after": F.expr("lead(current_price) IGNORE NULLS").over(
                    as_of_window
                ),
            }
        )
        .where("new_key IS NOT NULL")
    )
    category_names = categories.select("category_key", "category_name")
    return (
        changes_with_prices.join(
            category_names.toDF("old_key", "old_category"), "old_key", "left"
        )
        .join(category_names.toDF("new_key", "new_category"), "new_key", "left")
        .selectExpr(
            "sku",
            "day AS changed_on",
            """CASE WHEN old_key = new_key THEN 'title'
                    WHEN old_title = new_title THEN 'category'
                    ELSE 'both' END AS change_kind""",
            "old_title",
            "new_title",
            "old_category",
            "new_category",
            "price_before",
            "price_after",
        )
    )


def product_history_audit(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per version and violation in its interval, current flag or linked facts."""
    # Materialize so the join and the count don't share a partitioning skewed by hot product keys.
    mismatched_facts = materialize(
        facts.withColumnRenamed("sku", "fact_sku")
        .join(products, "product_key")
        .where(
            "fact_sku != sku OR collection_date < valid_from OR collection_date >= valid_to"
        )
        .select("product_key")
    )
    mismatch_counts = mismatched_facts.groupBy("product_key").agg(
        F.count("*").alias("stray_facts")
    )
    violations = F.array(
        *(F.when(F.expr(predicate), name) for name, predicate in _AUDIT_RULES.items())
    )
    return (
        products.withColumn("next_from", next_valid_from())
        .join(mismatch_counts, "product_key", "left")
        .fillna({"stray_facts": 0})
        .withColumn("problem", F.explode(F.array_compact(violations)))
        .select(
            "product_key", "problem", "sku", "valid_from", "valid_to", "stray_facts"
        )
    )


def relisted_product_groups(products: DataFrame) -> DataFrame:
    """Group SKUs as one product when shared source URLs link them directly or transitively."""
    sku_urls = products.where("source_url != ''").selectExpr("source_url", "sku AS a")
    # Linking each SKU to one anchor SKU per URL gives the same components as linking all pairs.
    anchor_skus = materialize(
        products.groupBy("source_url").agg(F.min("sku").alias("b"))
    )
    edges = sku_urls.join(anchor_skus, "source_url").where("a != b").select("a", "b")
    members = materialize(
        products.groupBy("sku")
        .agg(F.min("valid_from").alias("first_listed"))
        .join(
            connected_components(edges).withColumnRenamed("node", "sku"), "sku", "left"
        )
        .withColumn("label", F.coalesce("label", "sku"))
    )
    groups = members.groupBy("label").agg(
        F.expr("min_by(sku, struct(first_listed, sku)) AS root_sku"),
        F.count("*").alias("group_size"),
    )
    return members.join(materialize(groups), "label").drop("label")
