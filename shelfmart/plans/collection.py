"""Jobs that turn the page archive into loadable items, fetch lists and corrections."""

from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import date
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.functions.dates import is_in_dates
from shelfmart.operators import crawl
from shelfmart.operators.rows import collect_distinct_dates
from shelfmart.parallel import run_in_parallel
from shelfmart.plans.loading import Batch, LoadCounts, load_history
from shelfmart.plans.warehouse import Warehouse
from shelfmart.schemas import (
    CRAWL_STARTS,
    OBSERVATIONS,
    PAGE_ARCHIVE,
    PRICE_FEED,
    Table,
)
from shelfmart.sources.archive import read_pages
from shelfmart.sources.scratch import materialize, scratch_scope
from shelfmart.sources.store import TableStore
from shelfmart.sources.tables import create_empty_df, has_table, read_table

COLLECTED_ITEMS = Table(
    "collected_items",
    {"start_id": "bigint", "page_no": "int", "link_no": "int"}
    | {
        c: dtype
        for c, dtype in OBSERVATIONS.types.items()
        if c not in ("ingest_seq", "received_at")
    },
    date_column="collection_date",
)

FETCH_LIST = Table(
    "fetch_list",
    {
        "collection_date": "date",
        "url": "string",
        "kind": "string",
        "first_start_id": "bigint",
    },
    date_column="collection_date",
)

CORRECTIONS = Table(
    "corrections",
    {
        **COLLECTED_ITEMS.types,
        "action": "string",
        "old_list_price": "double",
        "old_current_price": "double",
        "old_available_count": "int",
    },
    date_column="collection_date",
)

LINK_QUARANTINE = "product_links"


class UnparsablePage(Exception):
    """Raised in strict mode when a linked product page is archived but cannot be parsed."""


@dataclass(frozen=True)
class Crawl:
    """The raw data from a crawl: its start URLs, archived pages and selling price feed."""

    starts: DataFrame
    pages: DataFrame
    feed: DataFrame

    @classmethod
    def read(
        cls, spark: SparkSession, folder: str, pages: DataFrame | None = None
    ) -> Self:
        """Read crawl tables from ``folder``, using ``pages`` if given. The feed is optional."""
        has_feed = has_table(spark, folder, PRICE_FEED)
        return cls(
            read_table(spark, folder, CRAWL_STARTS),
            read_table(spark, folder, PAGE_ARCHIVE) if pages is None else pages,
            (
                read_table(spark, folder, PRICE_FEED)
                if has_feed
                else create_empty_df(spark, PRICE_FEED)
            ),
        )

    def on(self, dates: Collection[date]) -> Self:
        """Return a copy with the pages and feed filtered to the given dates."""
        date_filter = is_in_dates("collection_date", dates)
        return replace(
            self, pages=self.pages.where(date_filter), feed=self.feed.where(date_filter)
        )

    def replay(self, strict: bool = False) -> DataFrame:
        """Return each product link with its item or rejection ``reason``, parsing only once."""
        links = materialize(crawl.replay_links(self.starts, self.pages, self.feed))
        if strict and (
            failure := links.where(F.col("reason") != crawl.NOT_ARCHIVED).first()
        ):
            raise UnparsablePage(
                f"{failure.source_url} of {failure.collection_date}: {failure.reason}"
            )
        return links

    def batch_of(self, run_date: date, strict: bool = False) -> Batch:
        """Build a daily run's batch from one date's links. Links without an item are rejected."""
        return Batch(
            self.on([run_date]).replay(strict), crawl.CRAWL_ORDER, LINK_QUARANTINE
        )


def read_archived_pages(
    root: str, store: TableStore, day: date | None = None, strict: bool = False
) -> DataFrame:
    """Read the dated pages from a gzip archive, numbered in order, and quarantine corrupt lines."""
    quarantine_folder = store.quarantine_folder("archive_lines")
    pages = read_pages(
        store.spark,
        root,
        day,
        strict=strict,
        quarantine_folder=quarantine_folder,
        numbered=True,
    )
    return pages.where("collection_date IS NOT NULL")


def rebuild_warehouse(
    source: Crawl, warehouse: Warehouse, strict: bool = False
) -> LoadCounts:
    """Backfill every date of a crawl, including product history, e.g. after a parser fix.

    Start from an empty warehouse, because existing facts missing from the crawl are not deleted.
    Links without an item are quarantined. The rebuild is idempotent.
    """
    with scratch_scope():
        batch = Batch(source.replay(strict), crawl.CRAWL_ORDER, LINK_QUARANTINE)
        return load_history(warehouse, batch, verify=True)


def collect_items(
    source: Crawl, store: TableStore, day: date | None = None, strict: bool = False
) -> DataFrame:
    """Write the items for one date or all dates, and quarantine links without an item."""
    dates = [day] if day else collect_distinct_dates(source.pages)
    with scratch_scope():
        links = source.on(dates).replay(strict)
        run_in_parallel(
            store.spark,
            lambda: store.quarantine(
                LINK_QUARANTINE, links.where("reason IS NOT NULL")
            ),
            lambda: store.replace(
                COLLECTED_ITEMS, links.where("reason IS NULL"), dates
            ),
        )
    return store.read(COLLECTED_ITEMS, dates)


def write_fetch_list(
    source: Crawl, store: TableStore, day: date | None = None
) -> DataFrame:
    """Write the URLs still pending from an interrupted crawl, for one date or all dates."""
    dates = [day] if day else collect_distinct_dates(source.pages)
    with scratch_scope():
        store.replace(
            FETCH_LIST,
            crawl.find_pending_urls(source.starts, source.on(dates).pages),
            dates,
        )
    return store.read(FETCH_LIST, dates)


def write_corrections(source: Crawl, facts: DataFrame, store: TableStore) -> DataFrame:
    """Replay the archived dates that are already loaded, and write the items that would change
    a fact. The output rows are complete items, ready to be loaded in crawl order."""
    is_archived_date = is_in_dates(
        "collection_date", collect_distinct_dates(source.pages)
    )
    loaded_facts = facts.where(is_archived_date)
    dates = collect_distinct_dates(loaded_facts)
    with scratch_scope():
        items = crawl.get_latest_items(source.on(dates).replay())
        store.replace(CORRECTIONS, crawl.find_corrections(items, loaded_facts), dates)
    return store.read(CORRECTIONS, dates)
