"""Validate collected items and deduplicate them by SKU and date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.operators.rows import get_latest_by_key
from shelfmart.schemas import DEFAULT_CURRENCY, SKU_DATE_KEY

REQUIRED_FIELDS = ["sku", "title", "category", "list_price", "current_price"]
LOADED_FIELDS = [
    *REQUIRED_FIELDS,
    "currency",
    "available_count",
    "rating",
    "source_url",
]
INGEST_ORDER = ("ingest_seq",)


def with_rejection_reason(items: DataFrame) -> DataFrame:
    """Set ``reason`` from the first null required field, preserving any existing reason."""
    null_checks = [
        f"if({field} IS NULL, 'null_{field}', NULL)" for field in REQUIRED_FIELDS
    ]
    existing_reason = ["reason"] if "reason" in items.columns else []
    return items.withColumn(
        "reason", F.expr(f"coalesce({', '.join(existing_reason + null_checks)})")
    )


def rejected_items(items: DataFrame) -> DataFrame:
    """Return the items that fail validation, with their rejection ``reason``."""
    return with_rejection_reason(items).where("reason IS NOT NULL")


def accepted_items(items: DataFrame) -> DataFrame:
    """Return the items that pass validation. Quality gates check price plausibility separately."""
    return with_rejection_reason(items).where("reason IS NULL").drop("reason")


def deduplicate_items(
    items: DataFrame, order_cols: Sequence[str] = INGEST_ORDER, counted: bool = False
) -> DataFrame:
    """Return the latest valid item per SKU and date, filling null currencies with the default."""
    valid_df = accepted_items(items).select(
        *order_cols, "collection_date", *LOADED_FIELDS
    )
    latest_df = get_latest_by_key(valid_df, SKU_DATE_KEY, *order_cols, counted=counted)
    return latest_df.fillna({"currency": DEFAULT_CURRENCY})
