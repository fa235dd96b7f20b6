"""Queries for storing, parsing and replaying archived shop pages."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.functions.dates import SECONDS_PER_DAY
from shelfmart.operators import crawl, extraction
from shelfmart.operators.rows import collect_distinct_dates
from shelfmart.operators.shortlist import format_shortlist, build_shortlist_from_items
from shelfmart.operators.star import described_facts
from shelfmart.plans.collection import (
    Crawl,
    read_archived_pages,
    collect_items,
    rebuild_warehouse,
    write_corrections,
    write_fetch_list,
)
from shelfmart.plans.warehouse import Warehouse
from shelfmart.schemas import ARCHIVE_LINES, CRAWL_STARTS, PAGE_ARCHIVE, SKU_DATE_KEY
from shelfmart.sources import archive
from shelfmart.sources.quarantine import quarantine
from shelfmart.sources.scratch import materialize, create_scratch_folder
from shelfmart.sources.store import TableStore
from shelfmart.sources.tables import read_facts, read_table


def read_archive_files(
    spark: SparkSession, data_dir: str, day: date | None = None, strict: bool = False
) -> DataFrame:
    """Restore the raw lines as gzip files and read their pages, quarantining malformed lines."""
    root = create_scratch_folder(spark, "archive")
    archive.restore_files(read_table(spark, data_dir, ARCHIVE_LINES), root)
    quarantine_folder = _create_output_store(spark).quarantine_folder("archive_lines")
    pages = archive.read_pages(
        spark, root, day, strict=strict, quarantine_folder=quarantine_folder
    )
    return pages.withColumn("html_chars", F.length("html").cast("bigint")).drop("html")


def append_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive pages in two batches, split at noon UTC, and summarize the archive by date."""
    root = create_scratch_folder(spark, "archive")
    pages = _read_pages(spark, data_dir)
    before_noon = (
        F.pmod(F.unix_seconds("fetched_at"), SECONDS_PER_DAY) < SECONDS_PER_DAY // 2
    )
    archive.append_pages(pages.where(before_noon), root)
    archive.append_pages(pages.where(~before_noon), root)
    return archive.summarize_archive(archive.read_pages(spark, root, strict=True))


def latest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest fetch per URL and date, with counts of fetches and distinct bodies."""
    return extraction.latest_pages(_read_pages(spark, data_dir))


def fetched_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct URLs already fetched on each collection date."""
    return extraction.fetched_urls(_read_pages(spark, data_dir))


def listing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract product and next-page links from each page as absolute URLs."""
    return extraction.listing_links(_read_pages(spark, data_dir))


def page_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract label-value pairs from each page's information table."""
    return extraction.page_attributes(_read_pages(spark, data_dir))


def product_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid product page into a typed record."""
    return extraction.product_records(_read_pages(spark, data_dir))


def rejected_pages(
    spark: SparkSession, data_dir: str, quarantine_folder: str | None = None
) -> DataFrame:
    """Quarantine product pages that fail to parse and return them with the rejection reason."""
    failures = extraction.rejected_pages(_read_pages(spark, data_dir))
    quarantined = quarantine(
        failures, quarantine_folder or create_scratch_folder(spark, "quarantine")
    )
    return quarantined.select("page_seq", "collection_date", "url", "reason")


def discover_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product URLs reachable from each category's seed URL, in crawl order."""
    return crawl.discover_products(
        _read_crawl_starts(spark, data_dir), _read_pages(spark, data_dir)
    )


def pagination_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report crawl completeness for each category listing and date."""
    return crawl.pagination_audit(
        _read_crawl_starts(spark, data_dir), _read_pages(spark, data_dir)
    )


def resume_collection(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Return the URLs that an interrupted crawl still needs to fetch."""
    source = Crawl.read(spark, data_dir)
    return write_fetch_list(source, _create_output_store(spark), day)


def collect_from_archive(
    spark: SparkSession, data_dir: str, day: date | None = None, strict: bool = False
) -> DataFrame:
    """Build loadable items from the archive and price feed, one per usable product link."""
    return collect_items(
        Crawl.read(spark, data_dir), _create_output_store(spark), day, strict
    ).select(
        "collection_date",
        *crawl.CRAWL_ORDER,
        "source_url",
        "sku",
        "title",
        "category",
        "rating",
        "available_count",
        "list_price",
        "current_price",
        "currency",
    )


def replay_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts that replaying the archive would insert or update."""
    source = Crawl.read(spark, data_dir)
    facts = read_facts(spark, data_dir)
    corrections = write_corrections(source, facts, _create_output_store(spark))
    value_columns = crawl.CORRECTED_COLUMNS
    return corrections.select(
        *SKU_DATE_KEY,
        "action",
        *value_columns,
        *(f"old_{column}" for column in value_columns),
    )


def shortlist_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the repricing shortlist from the latest date's pages, bypassing the warehouse."""
    source = Crawl.read(spark, data_dir)
    latest_source = source.on(collect_distinct_dates(source.pages)[-1:])
    items = crawl.get_latest_items(
        crawl.replay_links(
            latest_source.starts, latest_source.pages, latest_source.feed
        )
    )
    return format_shortlist(build_shortlist_from_items(materialize(items)))


def rebuild_from_raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the pages as gzip files in two appends, and build a warehouse from those files."""
    root = create_scratch_folder(spark, "archive")
    pages = _read_pages(spark, data_dir)
    median_seq = pages.agg(F.percentile_approx("page_seq", 0.5)).first()[0]
    archive.append_pages(pages.where(F.col("page_seq") <= median_seq), root)
    archive.append_pages(pages.where(F.col("page_seq") > median_seq), root)

    warehouse = Warehouse.set_up(spark, create_scratch_folder(spark, "warehouse"))
    rebuild_warehouse(
        Crawl.read(spark, data_dir, read_archived_pages(root, warehouse)), warehouse
    )
    return described_facts(
        *warehouse.star(), ["valid_from", "valid_to", "rating", "source_url"]
    )


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PAGE_ARCHIVE)


def _read_crawl_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CRAWL_STARTS)


def _create_output_store(spark: SparkSession) -> TableStore:
    return TableStore(spark, create_scratch_folder(spark, "collection"))
