"""Explicit schemas for the raw inputs and warehouse tables. Readers never infer a schema."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column


@dataclass(frozen=True, eq=False)
class Table:
    """Table definition: name, SQL column types and optional date partition column.

    ``patch_key`` is the upsert key. ``lookup_keys`` lists the columns used for row lookups; files
    are sorted by the first one, and lookups read them in pages of ``page_rows`` rows. ``derived``
    returns expressions for columns computed from other columns in the same row.
    """

    name: str
    types: Mapping[str, str]
    date_column: str | None = None
    patch_key: Sequence[str] = ()
    lookup_keys: Sequence[str] = ()
    page_rows: int = 1_024
    derived: Callable[[], dict[str, Column]] = dict

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.types.items()
        )


DEFAULT_CURRENCY = "GBP"
UNKNOWN_CATEGORY = "Unknown"

SKU_DATE_KEY = ["sku", "collection_date"]
CATEGORY_DATE_KEY = ["category_key", "collection_date"]
URL_DATE_KEY = ["collection_date", "url"]
MEASURES = ["list_price", "current_price", "currency", "available_count"]

# Raw inputs

CRAWL_STARTS = Table(
    "crawl_starts", {"start_id": "bigint", "base_url": "string", "slug": "string"}
)

PAGE_ARCHIVE = Table(
    "page_archive",
    {
        "page_seq": "bigint",
        "collection_date": "date",
        "url": "string",
        "status_code": "int",
        "fetched_at": "timestamp",
        "html": "string",
    },
)

ARCHIVE_LINES = Table(
    "archive_lines", {"line_seq": "bigint", "file_name": "string", "line": "string"}
)

PRICE_FEED = Table(
    "price_feed",
    {
        "feed_seq": "bigint",
        "sku": "string",
        "collection_date": "date",
        "current_price": "double",
        "received_at": "timestamp",
    },
)

OBSERVATIONS = Table(
    "observations",
    {
        "ingest_seq": "bigint",
        "collection_date": "date",
        "sku": "string",
        "title": "string",
        "category": "string",
        "price_excl_tax": "double",
        "price_incl_tax": "double",
        "tax": "double",
        "availability_text": "string",
        "available_count": "int",
        "rating": "int",
        "num_reviews": "int",
        "source_url": "string",
        "list_price": "double",
        "current_price": "double",
        "currency": "string",
        "received_at": "timestamp",
    },
)

# Warehouse tables: star schema and audit log

DIM_CATEGORY = Table(
    "dim_category", {"category_key": "bigint", "category_name": "string"}
)

DIM_DATE = Table(
    "dim_date",
    {
        "date_key": "date",
        "year": "int",
        "month": "int",
        "day": "int",
        "day_of_week": "int",
        "week_of_year": "int",
        "is_weekend": "boolean",
    },
)

DIM_PRODUCT = Table(
    "dim_product",
    {
        "product_key": "bigint",
        "sku": "string",
        "title": "string",
        "category_key": "bigint",
        "rating": "int",
        "source_url": "string",
        "valid_from": "date",
        "valid_to": "date",
        "is_current": "boolean",
    },
    patch_key=["sku"],
    lookup_keys=["sku", "product_key", "title"],
)

FACT_PRICE_DAILY = Table(
    "fact_price_daily",
    {
        "sku": "string",
        "collection_date": "date",
        "product_key": "bigint",
        "category_key": "bigint",
        "list_price": "double",
        "current_price": "double",
        "currency": "string",
        "available_count": "int",
        "loaded_at": "timestamp",
    },
    date_column="collection_date",
    patch_key=SKU_DATE_KEY,
    lookup_keys=["sku", "product_key"],
)

FACT_STAGING = Table("fact_staging", {"stage_seq": "bigint", **FACT_PRICE_DAILY.types})

RUN_LOG = Table(
    "run_log",
    {
        "run_id": "bigint",
        "run_date": "date",
        "started_at": "timestamp",
        "finished_at": "timestamp",
        "rows_in": "bigint",
        "rows_loaded": "bigint",
        "rows_rejected": "bigint",
        "checks_passed": "int",
        "checks_failed": "int",
        "failed_check_names": "array<string>",
        "status": "string",
        "duration_seconds": "double",
    },
    date_column="run_date",
)

WAREHOUSE_TABLES = (DIM_CATEGORY, DIM_DATE, DIM_PRODUCT, FACT_PRICE_DAILY, RUN_LOG)
