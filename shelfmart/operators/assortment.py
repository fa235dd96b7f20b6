"""Assortment churn per category between consecutive collection dates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.operators.rows import collection_calendar
from shelfmart.operators.series import lead_by_sku, lag_by_sku
from shelfmart.operators.star import filter_known_categories, with_category_name
from shelfmart.schemas import CATEGORY_DATE_KEY

_COUNT_COLUMNS = [
    "sku_count",
    "previous_count",
    "new_skus",
    "returned_skus",
    "moved_in",
    "moved_out",
    "dropped_skus",
]


def assortment_churn(facts: DataFrame, categories: DataFrame) -> DataFrame:
    """Break down each category's change in SKU count into new, returning, moved and dropped SKUs."""
    matched_facts = filter_known_categories(facts, categories)
    flows = (
        matched_facts.withColumns(
            {
                "last_seen": lag_by_sku("collection_date"),
                "next_seen": lead_by_sku("collection_date"),
                "came_over": lag_by_sku("category_key") != F.col("category_key"),
                "goes_over": lead_by_sku("category_key") != F.col("category_key"),
            }
        )
        .join(collection_calendar(matched_facts), "collection_date")
        .groupBy(*CATEGORY_DATE_KEY, "previous_date", "next_date")
        .agg(
            F.expr("count(*) AS skus"),
            F.expr("count_if(last_seen IS NULL) AS new_skus"),
            F.expr("count_if(last_seen < previous_date) AS returned_skus"),
            F.expr("count_if(last_seen = previous_date AND came_over) AS moved_in"),
            F.expr("count_if(next_seen = next_date AND goes_over) AS moved_out"),
            F.expr("count_if(next_seen IS DISTINCT FROM next_date) AS dropped_skus"),
        )
    )
    # Attribute inflows to their own date (skipping the first date) and outflows to the next date.
    dated_flows = flows.selectExpr(
        "category_key",
        f"""stack(
            2,
            if(previous_date IS NULL, NULL, collection_date),
            skus, 0L, new_skus, returned_skus, moved_in, 0L, 0L,
            next_date,
            0L, skus, 0L, 0L, 0L, moved_out, dropped_skus
        ) AS (collection_date, {", ".join(_COUNT_COLUMNS)})""",
    )
    churn = (
        dated_flows.where("collection_date IS NOT NULL")
        .groupBy(*CATEGORY_DATE_KEY)
        .agg(*(F.sum(column).alias(column) for column in _COUNT_COLUMNS))
    )
    return with_category_name(churn, categories).select(
        "category_name", "collection_date", *_COUNT_COLUMNS
    )
