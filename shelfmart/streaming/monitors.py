"""Streaming jobs that monitor item data quality and crawler fetch rates."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmart.functions import urls
from shelfmart.functions.dates import utc_date, utc_hour
from shelfmart.functions.money import both_prices_valid
from shelfmart.operators.items import with_rejection_reason
from shelfmart.operators.rows import collect_distinct_dates
from shelfmart.operators.star import flag_missing_keys
from shelfmart.parallel import run_in_parallel
from shelfmart.schemas import OBSERVATIONS, PAGE_ARCHIVE, Table
from shelfmart.sources.scratch import materialize
from shelfmart.streaming.job import StreamJob

MICROS_PER_SECOND = 1_000_000

_ITEM_ERROR_COUNTS = [
    "incomplete_items",
    "out_of_range_items",
    "unseen_category_items",
    "late_items",
]
_HOURLY_COUNTS = ["delivered", "distinct_items", *_ITEM_ERROR_COUNTS]

HOURLY_QUALITY = Table(
    "hourly_quality",
    {"hour_start": "timestamp", **dict.fromkeys(_HOURLY_COUNTS, "bigint")},
)
SEEN_ITEMS = Table(
    "seen_items",
    {"ingest_seq": "bigint", "received_on": "date"},
    date_column="received_on",
)

_FETCH_INTERVAL_TYPES = {
    "host": "string",
    "first_fetched_at": "timestamp",
    "last_fetched_at": "timestamp",
    "pages": "bigint",
    "empty_pages": "bigint",
}
FETCH_SECONDS = Table(
    "fetch_seconds",
    {**_FETCH_INTERVAL_TYPES, "fetched_on": "date"},
    date_column="fetched_on",
)
FETCH_SESSIONS = Table(
    "fetch_sessions", {**_FETCH_INTERVAL_TYPES, "too_fast": "bigint"}
)
DAILY_SESSIONS = Table(
    "daily_sessions",
    {**FETCH_SESSIONS.types, "fetched_on": "date"},
    date_column="fetched_on",
)


class QualityMonitor(StreamJob):
    """Counts delivered rows, distinct items and items failing each check per UTC arrival hour."""

    inputs = (OBSERVATIONS,)

    def __init__(self, spark: SparkSession, root: str, categories: DataFrame):
        super().__init__(spark, root)
        self.categories = categories

    def apply(self, batch: DataFrame) -> None:
        observations = batch.withColumn("received_on", utc_date("received_at"))
        # Redelivered rows are exact duplicates, so deduplication only needs the same arrival dates.
        seen_items = self.store.read(
            SEEN_ITEMS, collect_distinct_dates(observations, "received_on")
        )
        items = materialize(
            flag_missing_keys(
                self._checked_items(observations),
                "ingest_seq",
                seen_items,
                "ingest_seq",
                "is_new",
            )
        )
        increments = items.selectExpr(
            "hour_start",
            "delivered",
            "CAST(is_new AS bigint) AS distinct_items",
            *(
                f"CAST(is_new AND {column} AS bigint) AS {column}"
                for column in _ITEM_ERROR_COUNTS
            ),
        )
        hourly_counts = (
            self.store.read(HOURLY_QUALITY)
            .unionByName(increments)
            .groupBy("hour_start")
            .agg(*(F.sum(column).alias(column) for column in _HOURLY_COUNTS))
        )
        run_in_parallel(
            self.spark,
            lambda: self.store.append(SEEN_ITEMS, items.where("is_new")),
            lambda: self.store.replace(HOURLY_QUALITY, hourly_counts),
        )

    def result(self) -> DataFrame:
        return self.store.read(HOURLY_QUALITY)

    def _checked_items(self, observations: DataFrame) -> DataFrame:
        """Return one row per item with its data quality flags and ``delivered`` count."""
        known_categories = self.categories.select("category_name").distinct()
        flagged = flag_missing_keys(
            observations, "category", known_categories, "category_name", "unmatched"
        )
        return (
            with_rejection_reason(flagged)
            .withColumns(
                {
                    "hour_start": utc_hour("received_at"),
                    "incomplete_items": F.isnotnull("reason"),
                    "out_of_range_items": both_prices_valid().eqNullSafe(False),
                    "unseen_category_items": F.expr(
                        "unmatched AND category IS NOT NULL"
                    ),
                    "late_items": F.expr("received_on > collection_date"),
                }
            )
            .groupBy("ingest_seq", "received_on", "hour_start", *_ITEM_ERROR_COUNTS)
            .agg(F.count("*").alias("delivered"))
        )


class FetchMonitor(StreamJob):
    """Sessionizes fetches per host and counts those less than a second after the previous fetch.

    Fetches can be heavily skewed toward one host, so a host's pages are never sorted together.
    They are pre-aggregated per second and sessionized within each day, and the daily sessions are
    then merged across midnight. A late-arriving page recomputes only its own day.
    """

    inputs = (PAGE_ARCHIVE,)

    def __init__(self, spark: SparkSession, root: str, max_pause_seconds: int = 300):
        super().__init__(spark, root)
        self.max_pause_seconds = max_pause_seconds

    def apply(self, batch: DataFrame) -> None:
        fetches = batch.select(
            urls.host("url").alias("host"),
            utc_date("fetched_at").alias("fetched_on"),
            F.col("fetched_at").alias("first_fetched_at"),
            F.col("fetched_at").alias("last_fetched_at"),
            F.lit(1).alias("pages"),
            F.expr("CAST(html = '' AS int) AS empty_pages"),
        )
        affected_dates = self.store.append(FETCH_SECONDS, _aggregate_by_second(fetches))
        # Every fetch after the first within a clock second counts as too fast.
        per_second = _aggregate_by_second(
            self.store.read(FETCH_SECONDS, affected_dates)
        ).withColumn("too_fast", F.col("pages") - 1)
        self.store.replace(
            DAILY_SESSIONS, self._join_spans(per_second, ["host", "fetched_on"])
        )
        sessions = self._join_spans(self.store.read(DAILY_SESSIONS), ["host"])
        self.store.replace(FETCH_SESSIONS, sessions)

    def result(self) -> DataFrame:
        return self.store.read(FETCH_SESSIONS)

    def _join_spans(
        self, intervals: DataFrame, partition_columns: list[str]
    ) -> DataFrame:
        """Merge non-overlapping intervals at most ``max_pause_seconds`` apart into sessions."""
        window = Window.partitionBy(*partition_columns).orderBy("first_fetched_at")
        previous_end = F.lag(F.unix_micros("last_fetched_at")).over(window)
        is_new_session = F.col("pause") > self.max_pause_seconds * MICROS_PER_SECOND
        too_fast_count = F.sum("too_fast") + F.count_if(
            F.col("pause") < MICROS_PER_SECOND
        )
        return (
            intervals.withColumn(
                "pause", F.unix_micros("first_fetched_at") - previous_end
            )
            .withColumn("session", F.count_if(is_new_session).over(window))
            .groupBy(*partition_columns, "session")
            .agg(*_build_interval_aggregates(), too_fast_count.alias("too_fast"))
        )


def _aggregate_by_second(intervals: DataFrame) -> DataFrame:
    second = F.unix_seconds("first_fetched_at").alias("second")
    return intervals.groupBy("host", "fetched_on", second).agg(
        *_build_interval_aggregates()
    )


def _build_interval_aggregates() -> list[Column]:
    return [
        F.min("first_fetched_at").alias("first_fetched_at"),
        F.max("last_fetched_at").alias("last_fetched_at"),
        F.sum("pages").alias("pages"),
        F.sum("empty_pages").alias("empty_pages"),
    ]
