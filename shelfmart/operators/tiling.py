"""Partitioning of multi-day facts into bounded-size tasks, with shuffles that compress well.

Series metrics need facts co-located by SKU, ranks by category and date, and output files by date.
A *tile* satisfies the last two at once: it holds complete category-date groups for a few adjacent
dates. A SKU's rows therefore arrive in contiguous runs, so its repeated code and title compress
well, and the task that ranks a tile writes only a few files.
"""

import math
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmart.operators import ranking
from shelfmart.schemas import CATEGORY_DATE_KEY, SKU_DATE_KEY
from shelfmart.sources.scratch import materialize_with_metrics

TASK_ROWS_SETTING = "spark.shelfmart.taskRows"
# Sorting this many wide metrics rows takes about 150 MB.
DEFAULT_TASK_ROWS = 500_000

TILE = "tile"
TILE_DAYS = 8
# Tiles are hash partitioned, so extra partitions make collisions less likely.
PARTITIONS_PER_TILE = 3


def get_task_count(spark: SparkSession, row_count: int) -> int:
    """Return a task count that uses every core and keeps rows per task bounded as a table grows."""
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(row_count / _get_rows_per_task(spark)),
    )


def may_need_multiple_tasks(facts: DataFrame) -> bool:
    """Return whether the facts may exceed the row limit for one task."""
    group_count, max_group_size = ranking.get_group_sizes(facts, CATEGORY_DATE_KEY)
    return group_count * max_group_size > _get_rows_per_task(facts.sparkSession)


def should_use_tiling(facts: DataFrame) -> bool:
    """Return whether the facts may span several tiles and each category-date group fits a task."""
    facts = ranking.ensure_group_size_metadata(facts, CATEGORY_DATE_KEY)
    _, max_group_size = ranking.get_group_sizes(facts, CATEGORY_DATE_KEY)
    return may_need_multiple_tasks(
        facts
    ) and max_group_size <= ranking.get_max_group_rows(facts.sparkSession)


class Tiling(NamedTuple):
    """A mapping of category-date groups to tiles, with the number of tasks the facts require."""

    tiles: DataFrame
    tasks: int
    groups: int
    largest: int

    @classmethod
    def of(cls, facts: DataFrame) -> Self | None:
        """Build a tiling, or return None if it is unsuitable or a SKU, date or category is null."""
        facts = ranking.ensure_group_size_metadata(facts, CATEGORY_DATE_KEY)
        if not should_use_tiling(facts):
            return None
        spark = facts.sparkSession
        rows_per_task = _get_rows_per_task(facts.sparkSession)
        group_count, max_group_size = ranking.get_group_sizes(facts, CATEGORY_DATE_KEY)
        date_bucket = F.floor(F.unix_date("collection_date") / TILE_DAYS)
        cumulative_rows = F.sum("size").over(
            Window.partitionBy(date_bucket).orderBy(*CATEGORY_DATE_KEY)
        )
        tiles, metrics = materialize_with_metrics(
            facts.groupBy(*CATEGORY_DATE_KEY)
            .agg(F.expr("count(*) AS size"), F.expr("count(sku) AS skus"))
            .withColumn(
                TILE, F.hash(date_bucket, F.floor(cumulative_rows / rows_per_task))
            ),
            facts="sum(size)",
            keyed="sum(if(category_key IS NULL OR collection_date IS NULL, 0, skus))",
        )
        if not metrics["facts"] or metrics["keyed"] < metrics["facts"]:
            return None
        tiles = tiles.select(*CATEGORY_DATE_KEY, TILE)
        if group_count <= ranking.MAX_BROADCAST_GROUPS:
            tiles = F.broadcast(tiles)
        return cls(
            tiles, get_task_count(spark, metrics["facts"]), group_count, max_group_size
        )

    def by_sku(self, df: DataFrame) -> DataFrame:
        """Repartition by SKU, sorting first so that repeated values compress in the shuffle."""
        return df.sortWithinPartitions(*SKU_DATE_KEY).repartition(self.tasks, "sku")

    def by_tile(self, facts: DataFrame) -> DataFrame:
        """Add each fact's ``tile`` and repartition by it."""
        tiled = facts.join(self.tiles, CATEGORY_DATE_KEY, "left")
        tiled = ranking.with_group_size_metadata(
            tiled, [TILE, *CATEGORY_DATE_KEY], self.groups, self.largest
        )
        return tiled.repartition(self.tasks * PARTITIONS_PER_TILE, TILE)


def _get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
