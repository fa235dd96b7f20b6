"""Single-product warehouse lookups that read only the row groups that may contain the product."""

from pyspark.sql import DataFrame

from shelfmart.operators.detail import (
    SKU_DAILY_METRICS,
    format_price_history,
    price_history,
)
from shelfmart.operators.trail import FACT_TRAIL
from shelfmart.operators.versions import current_versions
from shelfmart.plans.warehouse import Warehouse
from shelfmart.schemas import DIM_CATEGORY, DIM_PRODUCT, FACT_PRICE_DAILY
from shelfmart.sources.keys import KeyFilter


def sku_facts(warehouse: Warehouse, sku: str) -> DataFrame:
    """Return a SKU's facts with corrections applied, joined to its current version, oldest first.

    Version columns are prefixed with ``version_`` and are null if the SKU has no current version.
    A SKU with a version but no facts returns one row with null fact columns.
    """
    warehouse.refresh()
    sku_filter = KeyFilter.listed("sku", [sku])
    version_columns = ("product_key", "title", "category_name", "valid_from")
    current_version = (
        current_versions(warehouse.read(DIM_PRODUCT, keys=sku_filter))
        .join(warehouse.read(DIM_CATEGORY), "category_key", "left")
        .selectExpr(
            "sku", *(f"{column} AS version_{column}" for column in version_columns)
        )
    )
    facts = warehouse.read(FACT_PRICE_DAILY, keys=sku_filter)
    return facts.join(current_version, "sku", "full").orderBy("collection_date")


def sku_trail(warehouse: Warehouse, sku: str) -> DataFrame:
    """Return the audit trail of a SKU's fact corrections, in the order they were applied."""
    warehouse.refresh()
    return warehouse.read(FACT_TRAIL, keys=KeyFilter.listed("sku", [sku])).orderBy(
        "stage_seq"
    )


def get_product_history(
    warehouse: Warehouse, title: str | None = None, sku: str | None = None
) -> DataFrame:
    """Return the ``price_history`` for one title or one SKU.

    With materialized metrics, only its own rows are read. Otherwise its categories are ranked too.
    """
    if (title is None) == (sku is None):
        raise ValueError("pick a product either by title or by sku")
    warehouse.refresh()
    if not warehouse.has(SKU_DAILY_METRICS):
        return price_history(*warehouse.star(), title, sku)
    key_filter = (
        KeyFilter.listed("title", [title])
        if sku is None
        else KeyFilter.listed("sku", [sku])
    )
    return format_price_history(warehouse.read(SKU_DAILY_METRICS, keys=key_filter))
