"""Storage for the star schema and its audit log."""

from collections.abc import Collection, Iterable
from datetime import date
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.operators.ranking import with_group_size_metadata
from shelfmart.schemas import (
    CATEGORY_DATE_KEY,
    DIM_CATEGORY,
    DIM_PRODUCT,
    FACT_PRICE_DAILY,
    WAREHOUSE_TABLES,
    Table,
)
from shelfmart.sources.keys import KeyFilter
from shelfmart.sources.scratch import create_scratch_folder
from shelfmart.sources.store import ADOPTED, TableStore
from shelfmart.sources.tables import StarSchema

_ADOPTED_FACTS = "adopted_facts"
_HIGHEST_PRODUCT_KEY = "highest_product_key"
# Category count and largest category size, per fact folder and date.
_GROUP_SIZES = "group_sizes"
# Row count per fact folder and date.
_DAY_SIZES = "day_sizes"


class Warehouse(TableStore):
    """The five warehouse tables in one folder. Facts and the run log are partitioned by date."""

    @classmethod
    def set_up(cls, spark: SparkSession, root: str) -> Self:
        """Open a warehouse, creating any missing tables. Idempotent."""
        warehouse = cls(spark, root)
        warehouse.create(WAREHOUSE_TABLES)
        return warehouse

    @classmethod
    def scratch_copy(
        cls,
        spark: SparkSession,
        folder: str,
        tables: Iterable[Table] = WAREHOUSE_TABLES,
    ) -> Self:
        """Create a temporary warehouse from a folder's tables without modifying the originals."""
        warehouse = cls(spark, create_scratch_folder(spark, "warehouse"))
        warehouse.adopt(folder, tables)
        return warehouse

    def adopt(self, folder: str, tables: Iterable[Table]) -> None:
        with self.transaction():
            super().adopt(folder, tables := list(tables))
            self.properties.pop(_HIGHEST_PRODUCT_KEY, None)
            if FACT_PRICE_DAILY in tables:
                self._measure_adopted_facts()

    def read(
        self,
        table: Table,
        dates: Collection[date] | None = None,
        keys: KeyFilter | None = None,
    ) -> DataFrame:
        """Read a table, attaching category size metadata to facts to avoid a later count."""
        df = super().read(table, dates, keys)
        if (
            table is not FACT_PRICE_DAILY
            or (group_sizes := self._group_sizes(dates)) is None
        ):
            return df
        return with_group_size_metadata(df, CATEGORY_DATE_KEY, *group_sizes)

    def star(self, dates: Collection[date] | None = None) -> StarSchema:
        """Return the star schema as of the latest commit, optionally filtering facts by date."""
        self.refresh()
        tables = (FACT_PRICE_DAILY, DIM_PRODUCT, DIM_CATEGORY)
        return StarSchema(*(self.read(table, dates) for table in tables))

    def dates_around(self, day: date, lookback: int) -> set[date]:
        """Return ``day``, up to ``lookback`` preceding fact dates, and the latest fact date."""
        dates = self.fact_dates()
        preceding_dates = [
            fact_date for fact_date in reversed(dates) if fact_date < day
        ][:lookback]
        return {day, *preceding_dates, *dates[-1:]}

    def recorded_day_sizes(self, dates: Iterable[date]) -> dict[date, int]:
        """Return the fact row count for each given date where it is known without a scan.

        Patches do not record how many rows they supersede, so patched dates are omitted.
        """
        folder_stats = self.properties.get(_DAY_SIZES, {})
        folders = self._folders(FACT_PRICE_DAILY)
        row_counts = {}
        for partition in map(str, dates):
            folder_counts = [
                folder_stats.get(name, {}).get(partition)
                for name in folders.get(partition, [ADOPTED])
            ]
            if (
                folder_counts
                and all(folder_counts)
                and not self._paths(FACT_PRICE_DAILY, [partition], patches=True)
            ):
                row_counts[date.fromisoformat(partition)] = sum(folder_counts)
        return row_counts

    def fact_dates(self) -> list[date]:
        """Return the dates that have facts, oldest first."""
        adopted_only_dates = set(self._adopted_facts()["dates"]) - set(
            self._folders(FACT_PRICE_DAILY)
        )
        return sorted(
            [
                *map(date.fromisoformat, adopted_only_dates),
                *self.written_dates(FACT_PRICE_DAILY),
            ]
        )

    def key_floor(self) -> int:
        """Return an upper bound on orphaned fact keys, so new surrogate keys match no old fact."""
        return self._adopted_facts()["highest_key"]

    def highest_product_key(self) -> int:
        """Return the product key high-water mark. After the first call, each write maintains it."""
        if _HIGHEST_PRODUCT_KEY not in self.properties:
            self._note_product_keys(self.read(DIM_PRODUCT))
        return self.properties[_HIGHEST_PRODUCT_KEY]

    def _adopted_facts(self) -> dict:
        """Return the dates and max key of adopted facts, which the folder layout does not record."""
        self.refresh()
        is_adopted = FACT_PRICE_DAILY.name in self._manifest["adopted"]
        if is_adopted and _ADOPTED_FACTS not in self.properties:
            self._measure_adopted_facts()
        return self.properties.get(_ADOPTED_FACTS, {"highest_key": 0, "dates": []})

    def _measure_adopted_facts(self) -> None:
        highest_key = self._note_group_sizes(
            ADOPTED, self._adopted_rows(FACT_PRICE_DAILY)
        )
        dates = sorted(self.properties[_GROUP_SIZES][ADOPTED])
        self.properties[_ADOPTED_FACTS] = {"highest_key": highest_key, "dates": dates}

    def _may_be_adopted(self, table: Table, partition: str) -> bool:
        is_outside_adopted_dates = (
            table is FACT_PRICE_DAILY
            and partition not in self._adopted_facts()["dates"]
        )
        return (
            super()._may_be_adopted(table, partition) and not is_outside_adopted_dates
        )

    def _write(
        self, table: Table, df: DataFrame, suffix: str = "", gather: bool = True
    ) -> tuple[str, list[str]]:
        folder, partitions = super()._write(table, df, suffix, gather)
        paths = (f"{self.root}/{table.name}/{folder}",)
        if table is FACT_PRICE_DAILY and partitions:
            self._note_group_sizes(folder, self._scan(table, paths))
        elif table is DIM_PRODUCT and _HIGHEST_PRODUCT_KEY in self.properties:
            self._note_product_keys(self._scan(table, paths))
        return folder, partitions

    def _note_product_keys(self, versions: DataFrame) -> None:
        highest_key = versions.agg(F.max("product_key")).first()[0] or 0
        previous_highest_key = self.properties.get(_HIGHEST_PRODUCT_KEY, 0)
        self.properties[_HIGHEST_PRODUCT_KEY] = max(highest_key, previous_highest_key)

    def _note_group_sizes(self, folder: str, facts: DataFrame) -> int:
        """Record size statistics for a folder's facts in the manifest, and return their max key."""
        highest_key = F.max(F.greatest("product_key", "category_key")).alias("key")
        group_stats = facts.groupBy(*CATEGORY_DATE_KEY).agg(
            F.count("*").alias("size"), highest_key
        )
        aggregations = F.count("*"), F.max("size"), F.sum("size"), F.max("key")
        daily_stats = (
            group_stats.groupBy("collection_date").agg(*aggregations).collect()
        )
        active_folders = {ADOPTED}.union(*self._folders(FACT_PRICE_DAILY).values())
        new_stats = {
            _GROUP_SIZES: {
                str(day): [count, max_size]
                for day, count, max_size, *_ in daily_stats
                if day
            },
            _DAY_SIZES: {str(day): size for day, *_, size, _ in daily_stats if day},
        }
        for property_name, stats_by_date in new_stats.items():
            folder_stats = self.properties.get(property_name, {})
            active_stats = {
                name: folder_stats[name]
                for name in folder_stats
                if name in active_folders
            }
            self.properties[property_name] = active_stats | {folder: stats_by_date}
        return max((key or 0 for *_, key in daily_stats), default=0)

    def _group_sizes(self, dates: Collection[date] | None) -> tuple[int, int] | None:
        """Return upper bounds on category-day group count and size, or None if stats are missing."""
        folder_stats, folders = self.properties.get(_GROUP_SIZES, {}), self._folders(
            FACT_PRICE_DAILY
        )
        try:
            if FACT_PRICE_DAILY.name in self._manifest["adopted"]:
                folders = dict.fromkeys(folder_stats[ADOPTED], [ADOPTED]) | folders
            partitions = folders if dates is None else map(str, dates)
            stats_by_date = [
                [folder_stats[name][partition] for name in folders.get(partition, [])]
                for partition in partitions
            ]
        except KeyError:
            return None
        group_count = sum(count for stats in stats_by_date for count, _ in stats)
        return group_count, max(
            (sum(max_size for _, max_size in stats) for stats in stats_by_date),
            default=0,
        )
