"""Builders for small test tables. All shops, products and pages are synthetic."""

from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from shelfmart import schemas
from shelfmart.sources.tables import StarSchema

TABLES = [value for value in vars(schemas).values() if isinstance(value, schemas.Table)]
NOON = datetime(2026, 3, 1, 12, tzinfo=UTC)
SHOP_URL = "https://shop.example"

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def day(day_number):
    """Convert a day number to a date, where day 1 is Sunday, 1 March 2026."""
    return date(2026, 3, 1) + timedelta(days=day_number - 1)


def to_arrow(table, rows):
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in table.types.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark, table, rows):
    return spark.createDataFrame(to_arrow(table, rows))


def write_tables(folder, **rows_by_table):
    """Write every table to the folder as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for table in TABLES:
        rows = rows_by_table.get(table.name, [])
        pq.write_table(to_arrow(table, rows), folder / f"{table.name}.parquet")
    return str(folder)


def read_rows(folder, table_name):
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def item(seq, sku="sku-1", on=1, price=9.0, **overrides):
    return {
        "ingest_seq": seq,
        "collection_date": day(on),
        "sku": sku,
        "title": "Harbour Tales",
        "category": "Fiction",
        "available_count": 5,
        "rating": 3,
        "source_url": f"{SHOP_URL}/{sku}",
        "list_price": 10.0,
        "current_price": price,
        "currency": "GBP",
        "received_at": NOON,
    } | overrides


def make_fact(sku="sku-1", on=1, price=9.0, **overrides):
    return {
        "sku": sku,
        "collection_date": day(on),
        "product_key": 1,
        "category_key": 1,
        "list_price": 20.0,
        "current_price": price,
        "currency": "GBP",
        "available_count": 5,
        "loaded_at": NOON,
    } | overrides


def version(key=1, sku="sku-1", since=1, until=None, **overrides):
    return {
        "product_key": key,
        "sku": sku,
        "title": "Harbour Tales",
        "category_key": 1,
        "rating": 3,
        "valid_from": day(since),
        "valid_to": None if until is None else day(until),
        "is_current": until is None,
    } | overrides


def categories(*names):
    return [
        {"category_key": key, "category_name": name}
        for key, name in enumerate(names, 1)
    ]


def calendar_row(when):
    return {
        "date_key": when,
        "year": when.year,
        "month": when.month,
        "day": when.day,
        "day_of_week": when.isoweekday() % 7,
        "week_of_year": int(f"{when:%W}"),
        "is_weekend": when.isoweekday() > 5,
    }


def star(spark, facts):
    """Build a star schema from the facts, product 1 and categories Fiction (1) and Nonfiction (2)."""
    return StarSchema(
        make_df(spark, schemas.FACT_PRICE_DAILY, facts),
        make_df(spark, schemas.DIM_PRODUCT, [version()]),
        make_df(spark, schemas.DIM_CATEGORY, categories("Fiction", "Nonfiction")),
    )


def make_page(seq, url, html, on=1, **overrides):
    return {
        "page_seq": seq,
        "collection_date": day(on),
        "url": url,
        "status_code": 200,
        "fetched_at": NOON,
        "html": html,
    } | overrides


def listing_url(slug, page_name="index.html", base_url=SHOP_URL):
    return f"{base_url}/catalogue/category/books/{slug}/{page_name}"


def listing_html(hrefs=(), next_href=None):
    cards = "".join(
        f'<article class="product_pod"><h3><a href="{href}">More</a></h3></article>'
        for href in hrefs
    )
    pager = (
        ""
        if next_href is None
        else f'<li class="next"><a href="{next_href}">Next</a></li>'
    )
    return f"<html><body>{cards}<ul>{pager}</ul></body></html>"


def product_html(
    sku="sku-1", title="Harbour Tales", price="£10.00", category="Fiction", **overrides
):
    labels = {
        "UPC": sku,
        "Price (excl. tax)": price,
        "Price (incl. tax)": price,
        "Tax": "£0.00",
        "Availability": "In stock (5 available)",
        "Number of reviews": "0",
    } | overrides.get("labels", {})
    rows = "".join(
        f"<tr><th>{label}</th><td>{value}</td></tr>"
        for label, value in labels.items()
        if value is not None
    )
    breadcrumb = (
        ""
        if category is None
        else f'<li><a href="/">Home</a></li><li><a>{category}</a></li>'
    )
    return (
        f'<html><body><ul class="breadcrumb">{breadcrumb}<li>{title}</li></ul>'
        f'<div class="product_main"><h1>{title}</h1>'
        f'<p class="{overrides.get("rating", "star-rating Three")}"></p></div>'
        f'<table class="table table-striped">{rows}</table></body></html>'
    )
