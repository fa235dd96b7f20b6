"""Replay stored rows through each streaming job in micro-batches and return the final output."""

from pyspark.sql import DataFrame, SparkSession

from shelfmart.schemas import ARCHIVE_LINES
from shelfmart.sources.scratch import create_scratch_folder
from shelfmart.sources.tables import read_categories, read_table
from shelfmart.streaming.items import (
    CategoryOverview,
    LiveShortlist,
    PriceMoves,
    WarehouseIngest,
)
from shelfmart.streaming.monitors import FetchMonitor, QualityMonitor
from shelfmart.streaming.pages import CollectionProgress, PageExtraction, PricedItems
from shelfmart.streaming.replay import replay, replay_lines


def stream_warehouse_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream items into a warehouse and return its facts with their product versions."""
    return replay(
        WarehouseIngest(spark, create_scratch_folder(spark, "stream")), data_dir
    )


def stream_category_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category overview, updated incrementally from new items and corrections."""
    return replay(
        CategoryOverview(spark, create_scratch_folder(spark, "stream")), data_dir
    )


def stream_price_moves(
    spark: SparkSession, data_dir: str, min_change_pct: float = 10.0
) -> DataFrame:
    """Return alerts for large price changes that remain valid after late data and corrections."""
    return replay(
        PriceMoves(spark, create_scratch_folder(spark, "stream"), min_change_pct),
        data_dir,
    )


def stream_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repricing shortlist, refreshed for each new date as its items arrive."""
    return replay(
        LiveShortlist(spark, create_scratch_folder(spark, "stream")), data_dir
    )


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, incomplete, out-of-range, unknown-category and late items per hour."""
    job = QualityMonitor(
        spark, create_scratch_folder(spark, "stream"), read_categories(spark, data_dir)
    )
    return replay(job, data_dir)


def stream_fetch_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize fetches by host and count violations of the one-request-per-second rate limit."""
    return replay(FetchMonitor(spark, create_scratch_folder(spark, "stream")), data_dir)


def stream_page_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse product pages as they arrive and return the latest record per page and date."""
    return replay(
        PageExtraction(spark, create_scratch_folder(spark, "stream")), data_dir
    )


def stream_price_feed_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the page stream with the selling price stream to produce priced items."""
    return replay(PricedItems(spark, create_scratch_folder(spark, "stream")), data_dir)


def stream_collection_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track which linked products are parsed, rejected or pending as gzip files arrive."""
    job = CollectionProgress(
        spark,
        create_scratch_folder(spark, "stream"),
        create_scratch_folder(spark, "archive"),
    )
    return replay_lines(job, read_table(spark, data_dir, ARCHIVE_LINES))
