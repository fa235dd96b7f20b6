"""Streaming jobs that parse archived pages as they arrive in a table or in the gzip archive.

Each batch only appends its own rows to a log. Pages are deduplicated when the log is read, and
superseded rows are dropped whenever a date's folders are compacted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from shelfmart.functions import urls
from shelfmart.operators.crawl import filter_valid_feed_prices
from shelfmart.operators.extraction import with_links, with_product_fields
from shelfmart.operators.page_order import build_page_index
from shelfmart.operators.rows import get_latest_by_key
from shelfmart.parallel import run_in_parallel
from shelfmart.schemas import (
    PAGE_ARCHIVE,
    PRICE_FEED,
    SKU_DATE_KEY,
    URL_DATE_KEY,
    Table,
)
from shelfmart.sources import archive
from shelfmart.sources.scratch import materialize
from shelfmart.streaming.growing_archive import stream_lines
from shelfmart.streaming.job import StreamJob

# Pages from a table are ordered by sequence number, and gzip archive pages by part and position.
_ORDER_FIELDS = {"page_seq": "bigint", "part": "string", "position": "bigint"}

_RECORD_FIELDS = {
    "sku": "string",
    "title": "string",
    "category": "string",
    "rating": "int",
    "available_count": "int",
    "list_price": "double",
}

PAGE_RECORDS = Table(
    "page_records",
    {
        "collection_date": "date",
        "url": "string",
        **_ORDER_FIELDS,
        "parsed": "boolean",
        **_RECORD_FIELDS,
    },
    date_column="collection_date",
)

# Each batch's latest page and latest price per SKU and date; either side may still be missing.
PAGES_AND_PRICES = Table(
    "pages_and_prices",
    {
        "sku": "string",
        "collection_date": "date",
        **_ORDER_FIELDS,
        "title": "string",
        "list_price": "double",
        "feed_seq": "bigint",
        "feed_price": "double",
    },
    date_column="collection_date",
)

# Each batch's latest copy of every page, including listings, with its copy count in that batch.
COLLECTED_PAGES = Table(
    "collected_pages",
    {**PAGE_RECORDS.types, "product_hrefs": "array<string>", "copies": "bigint"},
    date_column="collection_date",
)

ARCHIVED_PAGES = Table(
    "archived_pages", PAGE_ARCHIVE.types, date_column="collection_date"
)


class PageJob(StreamJob):
    """Base job that reads pages from ``<landing>/page_archive`` or from a gzip archive folder.

    Archive files may still be growing, so a batch reads only up to the last complete gzip member.
    Corrupt lines and truncated members are quarantined, and entries without a date are ignored.
    """

    inputs = (PAGE_ARCHIVE,)

    def __init__(self, spark: SparkSession, root: str, archive_root: str | None = None):
        super().__init__(spark, root)
        self.archive_root = archive_root
        if archive_root:
            self.inputs = tuple(
                table for table in self.inputs if table is not PAGE_ARCHIVE
            )

    def arrivals(self, reader: DataStreamReader, landing_dir: str) -> DataFrame:
        if not self.archive_root:
            return super().arrivals(reader, landing_dir)
        lines = stream_lines(self.spark, self.archive_root, self.progress_folder)
        if not self.inputs:
            return lines
        return lines.unionByName(
            super().arrivals(reader, landing_dir), allowMissingColumns=True
        )

    def pages_of(self, batch: DataFrame) -> DataFrame:
        """Return the date, URL, ordering columns and HTML of each page in the batch."""
        if self.archive_root:
            member_sort_key = F.format_string("%s %019d", "path", "offset")
            pages = self.good_lines(batch).withColumn("part", member_sort_key)
        else:
            pages = batch.where("page_seq IS NOT NULL")
        missing_cols = {
            c: F.lit(None).cast(dtype)
            for c, dtype in _ORDER_FIELDS.items()
            if c not in pages.columns
        }
        return pages.withColumns(missing_cols).select(
            *URL_DATE_KEY, *_ORDER_FIELDS, "html"
        )

    def good_lines(self, batch: DataFrame) -> DataFrame:
        """Parse the batch's archive lines once, quarantine invalid ones and return dated pages."""
        lines = archive.parse_lines(
            batch.where("path IS NOT NULL").drop("collection_date")
        )
        valid_lines, _ = archive.filter_valid_lines(
            lines, self.store.quarantine_folder("archive_lines")
        )
        return valid_lines.where("collection_date IS NOT NULL")


class PageLog(PageJob):
    """Appends every incoming page, including its HTML, to the ``archived_pages`` table.

    That table can be replayed like ``page_archive``. The result lists its pages in order.
    """

    def apply(self, batch: DataFrame) -> None:
        if self.archive_root:
            start_seq = self.store.properties.get("next_page_seq", 0)
            batch = self.good_lines(batch).withColumn(
                "page_seq", F.col("line_seq") + start_seq
            )
            next_seq = batch.agg(F.max("page_seq") + 1).first()[0]
            self.store.properties["next_page_seq"] = next_seq or start_seq
        # Compacting a date's folders would rewrite the HTML of all its pages.
        self.store.append(ARCHIVED_PAGES, batch, merge=False)

    def result(self) -> DataFrame:
        return build_page_index(self.store.read(ARCHIVED_PAGES))


class PageExtraction(PageJob):
    """Extracts a record from the latest copy of each product page per date.

    The record's fields are null if that copy fails to parse. Pages that fail to parse are
    quarantined with their HTML and the failure reason.
    """

    ignores_repeats = True

    def apply(self, batch: DataFrame) -> None:
        pages = self.pages_of(batch).where(~urls.is_listing("url"))
        parse_results = materialize(
            _parse_with_status(pages).select(*PAGE_RECORDS.columns, "html", "reason")
        )
        failures = parse_results.where("NOT parsed").select(
            "page_seq", *URL_DATE_KEY, "html", "reason"
        )
        records = _get_latest_records(parse_results.select(*PAGE_RECORDS.columns))
        run_in_parallel(
            self.spark,
            lambda: self.store.quarantine("pages", failures),
            lambda: self.store.append(PAGE_RECORDS, records, _get_latest_records),
        )

    def result(self) -> DataFrame:
        return _get_latest_records(self.store.read(PAGE_RECORDS)).drop(
            "part", "position"
        )


class PricedItems(PageJob):
    """Joins product pages with selling prices by SKU and date, whichever side arrives first.

    The current price defaults to the list price until a feed price arrives. A feed price is
    stored but excluded from the result until its page arrives.
    """

    inputs = (PAGE_ARCHIVE, PRICE_FEED)
    ignores_repeats = True

    def apply(self, batch: DataFrame) -> None:
        updates = (
            _parse(self.pages_of(batch))
            .where("reason IS NULL")
            .select(*SKU_DATE_KEY, *_ORDER_FIELDS, "title", "list_price")
            .unionByName(filter_valid_feed_prices(batch), allowMissingColumns=True)
        )
        self.store.append(
            PAGES_AND_PRICES,
            _get_latest_page_and_price(updates),
            _get_latest_page_and_price,
        )

    def result(self) -> DataFrame:
        items = _get_latest_page_and_price(self.store.read(PAGES_AND_PRICES)).where(
            "list_price IS NOT NULL"
        )
        price_expr = "coalesce(feed_price, list_price) AS current_price"
        return items.selectExpr(
            *SKU_DATE_KEY, "title", "list_price", price_expr, "feed_seq"
        )


class CollectionProgress(PageJob):
    """Tracks each product in a running collection as ``parsed``, ``rejected`` or ``pending``.

    The result has one row per URL linked from that date's listings, and one per archived
    non-listing page. Only the latest copy of each page is used, including for listings.
    """

    def apply(self, batch: DataFrame) -> None:
        pages = materialize(self.pages_of(batch))
        listings = with_links(pages.where(urls.is_listing("url")))
        non_listings = pages.where(~urls.is_listing("url"))
        parse_results = _parse_with_status(
            listings.unionByName(non_listings, allowMissingColumns=True)
        )
        deduplicated = _deduplicate_with_counts(
            parse_results.withColumn("copies", F.lit(1))
        )
        self.store.append(COLLECTED_PAGES, deduplicated, _deduplicate_with_counts)

    def result(self) -> DataFrame:
        pages = _deduplicate_with_counts(self.store.read(COLLECTED_PAGES))
        is_listing = urls.is_listing("url")
        links = (
            pages.where(is_listing)
            .select(*URL_DATE_KEY, F.explode("product_hrefs").alias("href"))
            .select("collection_date", urls.resolve_url("url", "href").alias("url"))
            .distinct()
        )
        return (
            pages.join(links.withColumn("linked", F.lit(True)), URL_DATE_KEY, "full")
            .fillna({"linked": False, "copies": 0})
            .where(F.col("linked") | ~is_listing)
            .selectExpr(
                *(*URL_DATE_KEY, "linked", "copies"),
                "if(copies = 0, 'pending', if(parsed, 'parsed', 'rejected')) AS state",
                *("sku", "title", "list_price", "available_count"),
            )
        )


def _get_latest_records(records: DataFrame) -> DataFrame:
    return get_latest_by_key(records, URL_DATE_KEY, *_ORDER_FIELDS)


def _deduplicate_with_counts(pages: DataFrame) -> DataFrame:
    value_cols = [
        c for c in COLLECTED_PAGES.columns if c not in (*URL_DATE_KEY, "copies")
    ]
    latest = F.max_by(F.struct(*value_cols), F.struct(*_ORDER_FIELDS)).alias("last")
    aggregated = pages.groupBy(*URL_DATE_KEY).agg(
        latest, F.sum("copies").alias("copies")
    )
    return aggregated.select(*URL_DATE_KEY, "last.*", "copies")


def _get_latest_page_and_price(rows: DataFrame) -> DataFrame:
    # Nulls sort first, so max() prefers any row with a page or price over a row without one.
    latest_page = F.max(F.struct(*_ORDER_FIELDS, "title", "list_price")).alias("page")
    latest_price = F.max(F.struct("feed_seq", "feed_price")).alias("price")
    return (
        rows.groupBy(*SKU_DATE_KEY)
        .agg(latest_page, latest_price)
        .select(*SKU_DATE_KEY, "page.*", "price.*")
    )


def _parse_with_status(pages: DataFrame) -> DataFrame:
    """Parse pages and add a ``parsed`` flag; keep record fields on success and HTML on failure."""
    record_cols = {
        field: F.expr(f"if(reason IS NULL, {field}, NULL)") for field in _RECORD_FIELDS
    }
    failed_html = F.expr("if(reason IS NULL, NULL, html)")
    return _parse(pages).withColumns(
        record_cols | {"parsed": F.isnull("reason"), "html": failed_html}
    )


def _parse(pages: DataFrame) -> DataFrame:
    return with_product_fields(pages).withColumnRenamed("price_incl_tax", "list_price")
