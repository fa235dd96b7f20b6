"""Streaming jobs for collected items, keeping the latest item per SKU and date across batches."""

from abc import abstractmethod
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.functions.dates import is_in_dates
from shelfmart.functions.money import percent_change
from shelfmart.operators.items import (
    LOADED_FIELDS,
    accepted_items,
    rejected_items,
    deduplicate_items,
)
from shelfmart.operators.overview import category_daily_stats, with_overview_metrics
from shelfmart.operators.rows import collect_distinct_dates, get_latest_by_key, upsert
from shelfmart.operators.series import lead_by_sku, lag_by_sku
from shelfmart.operators.shortlist import (
    PREMIUM_THRESHOLD,
    SHORTLIST_TYPES,
    build_shortlist_from_items,
)
from shelfmart.operators.star import described_facts
from shelfmart.parallel import run_in_parallel
from shelfmart.plans.loading import load_increment
from shelfmart.plans.warehouse import Warehouse
from shelfmart.schemas import OBSERVATIONS, SKU_DATE_KEY, Table
from shelfmart.sources.keys import KeyFilter
from shelfmart.sources.scratch import materialize
from shelfmart.streaming.job import StreamJob

# Every item that was the latest for its SKU and date on arrival, with the values it superseded.
# The changelog is append-only, so a batch writes only its own rows, however many dates they span.
OBSERVATION_CHANGELOG = Table(
    "winner_log",
    {
        **{
            c: OBSERVATIONS.types[c]
            for c in ("ingest_seq", "collection_date", *LOADED_FIELDS)
        },
        "displaced_category": "string",
        "displaced_price": "double",
    },
    date_column="collection_date",
    lookup_keys=["sku"],
)

# Unrounded values are stored because a change on a category's first date rebases its index.
OVERVIEW = Table(
    "category_overview",
    {
        "category_name": "string",
        "collection_date": "date",
        "sku_count": "bigint",
        "avg_price": "double",
        "min_price": "double",
        "max_price": "double",
        "price_spread": "double",
        "price_index": "double",
        "mean_price": "double",
        "lowest_price": "double",
        "highest_price": "double",
    },
)

# ``stands`` is false for alerts retracted by a late-arriving or corrected price.
PRICE_ALERTS = Table(
    "price_alerts",
    {
        "sku": "string",
        "collection_date": "date",
        "current_price": "double",
        "prior_date": "date",
        "prior_price": "double",
        "change_pct": "double",
        "stands": "boolean",
    },
    date_column="collection_date",
    patch_key=SKU_DATE_KEY,
    lookup_keys=["sku"],
)

# The two latest prices per SKU: enough to process a newer price or a correction to the latest.
LAST_PRICES = Table(
    "last_prices",
    {"sku": "string", "collection_date": "date", "current_price": "double"},
    patch_key=["sku"],
    lookup_keys=["sku"],
)

SHORTLIST = Table("repricing_shortlist", SHORTLIST_TYPES)


class DeduplicatingJob(StreamJob):
    """Quarantines incomplete items and emits only those that become the latest per SKU and date."""

    inputs = (OBSERVATIONS,)
    ignores_repeats = True

    @abstractmethod
    def update(self, changes_df: DataFrame, dates: list[date], skus: KeyFilter) -> None:
        """Update the job's tables with changes that have already been appended to the changelog."""

    def relevant_dates(self, dates: list[date]) -> list[date]:
        """Filter a batch's dates, sorted oldest first, to those that can affect the result."""
        return dates

    def apply(self, batch_df: DataFrame) -> None:
        skus = KeyFilter.of(batch_df)
        _, changes_df = run_in_parallel(
            self.spark,
            lambda: self.store.quarantine(OBSERVATIONS.name, rejected_items(batch_df)),
            lambda: self._find_winners(batch_df, skus),
        )
        if dates := self.store.append(OBSERVATION_CHANGELOG, changes_df):
            self.update(changes_df, dates, skus)

    def winners_of(
        self, skus: KeyFilter, dates: Collection[date] | None = None
    ) -> DataFrame:
        """Return the latest item per SKU and date for ``skus``, optionally limited to ``dates``."""
        return get_latest_by_key(
            self.store.read(OBSERVATION_CHANGELOG, dates, skus),
            SKU_DATE_KEY,
            "ingest_seq",
        )

    def _find_winners(self, batch_df: DataFrame, skus: KeyFilter) -> DataFrame:
        dates = self.relevant_dates(collect_distinct_dates(accepted_items(batch_df)))
        existing_df = self.store.read(OBSERVATION_CHANGELOG, dates, skus).selectExpr(
            *SKU_DATE_KEY,
            "ingest_seq AS displaced_seq",
            "category AS displaced_category",
            "current_price AS displaced_price",
        )
        return materialize(
            deduplicate_items(batch_df.where(is_in_dates("collection_date", dates)))
            .join(
                get_latest_by_key(existing_df, SKU_DATE_KEY, "displaced_seq"),
                SKU_DATE_KEY,
                "left",
            )
            .where("displaced_seq IS NULL OR displaced_seq < ingest_seq")
            .drop("displaced_seq")
        )


class WarehouseIngest(DeduplicatingJob):
    """Incrementally loads items into the star schema, writing only each batch's changes."""

    store_type = Warehouse

    def update(self, changes_df: DataFrame, dates: list[date], skus: KeyFilter) -> None:
        load_increment(self.store, changes_df, dates, skus, self.winners_of)

    def result(self) -> DataFrame:
        return described_facts(*self.store.star())


class CategoryOverview(DeduplicatingJob):
    """Maintains the SKU count, price level, spread and index per category name and date."""

    def update(self, changes_df: DataFrame, dates: list[date], skus: KeyFilter) -> None:
        # Each changelog row adds its own price (+1) and retracts the one it superseded (-1).
        # Summing the signs gives the current prices without sorting the changelog by SKU.
        deltas_df = self.store.read(OBSERVATION_CHANGELOG, dates).selectExpr(
            "collection_date",
            """stack(2, category, current_price, 1, displaced_category, displaced_price, -1)
               AS (category_name, current_price, sign)""",
        )
        price_counts_df = (
            deltas_df.groupBy("category_name", "collection_date", "current_price")
            .agg(F.sum("sign").alias("skus"))
            .where("skus > 0")
        )
        updated_df = category_daily_stats(
            price_counts_df, "category_name", F.col("skus")
        )
        unchanged_df = self.store.read(OVERVIEW).where(
            ~is_in_dates("collection_date", dates)
        )
        stats_df = updated_df.unionByName(unchanged_df.select(*updated_df.columns))
        self.store.replace(OVERVIEW, with_overview_metrics(stats_df, "category_name"))

    def result(self) -> DataFrame:
        return self.store.read(OVERVIEW).drop(
            "mean_price", "lowest_price", "highest_price"
        )


class PriceMoves(DeduplicatingJob):
    """Alerts on price changes of at least ``min_change_pct`` from a SKU's prior collection date."""

    def __init__(self, spark: SparkSession, root: str, min_change_pct: float = 10.0):
        super().__init__(spark, root)
        self.min_change_pct = min_change_pct

    def update(self, changes_df: DataFrame, dates: list[date], skus: KeyFilter) -> None:
        # A new item affects the price change on its own date and on the SKU's next collection date.
        new_prices_df = changes_df.select(
            *LAST_PRICES.columns, F.lit(True).alias("is_fresh")
        )
        history_df = self._prices_around(new_prices_df, skus).withColumn(
            "is_fresh", F.lit(False)
        )
        series_df = materialize(
            upsert(history_df, new_prices_df, SKU_DATE_KEY)
            .withColumns(
                {
                    "prior_date": lag_by_sku("collection_date"),
                    "prior_price": lag_by_sku("current_price"),
                    "is_revised": F.col("is_fresh") | lag_by_sku("is_fresh"),
                    "is_recent": F.isnull(lead_by_sku("collection_date", 2)),
                }
            )
            .where("is_revised OR is_recent")
            .withColumn("change_pct", percent_change("current_price", "prior_price"))
            .withColumn(
                "stands", (F.abs("change_pct") >= self.min_change_pct).eqNullSafe(True)
            )
        )
        revised_df = series_df.where("is_revised")
        revised_dates = collect_distinct_dates(revised_df)
        active_df = self.store.read(PRICE_ALERTS, revised_dates, skus).where("stands")
        retracted_df = revised_df.where("NOT stands").join(
            active_df, SKU_DATE_KEY, "left_semi"
        )
        alerts_df = revised_df.where("stands").unionByName(retracted_df)
        run_in_parallel(
            self.spark,
            lambda: self.store.upsert(PRICE_ALERTS, alerts_df, revised_dates, skus),
            lambda: self.store.upsert(LAST_PRICES, series_df.where("is_recent")),
        )

    def result(self) -> DataFrame:
        return self.store.read(PRICE_ALERTS).where("stands").drop("stands")

    def _prices_around(self, new_prices_df: DataFrame, skus: KeyFilter) -> DataFrame:
        """Return each SKU's two latest prices, or its full history if late data requires it."""
        min_dates_df = new_prices_df.groupBy("sku").agg(
            F.min("collection_date").alias("first_fresh")
        )
        recent_df = materialize(
            self.store.read(LAST_PRICES, keys=skus).join(min_dates_df, "sku")
        )
        overlapping_df = recent_df.where("collection_date >= first_fresh")
        late_skus_df = overlapping_df.groupBy("sku").count().where("count = 2")
        if late_skus_df.isEmpty():
            return recent_df.select(*LAST_PRICES.columns)
        return upsert(
            recent_df.select(*LAST_PRICES.columns),
            self.winners_of(KeyFilter.of(late_skus_df)),
            ["sku"],
        )


class LiveShortlist(DeduplicatingJob):
    """Maintains the repricing shortlist for the latest date, ignoring items for earlier dates."""

    def __init__(
        self, spark: SparkSession, root: str, threshold: float = PREMIUM_THRESHOLD
    ):
        super().__init__(spark, root)
        self.threshold = threshold

    def relevant_dates(self, dates: list[date]) -> list[date]:
        latest_date = max(
            self.store.written_dates(OBSERVATION_CHANGELOG), default=date.min
        )
        return [day for day in dates[-1:] if day >= latest_date]

    def update(self, changes_df: DataFrame, dates: list[date], skus: KeyFilter) -> None:
        latest_df = get_latest_by_key(
            self.store.read(OBSERVATION_CHANGELOG, dates), SKU_DATE_KEY, "ingest_seq"
        )
        self.store.replace(
            SHORTLIST,
            build_shortlist_from_items(materialize(latest_df), self.threshold),
        )

    def result(self) -> DataFrame:
        return self.store.read(SHORTLIST)
