"""Key lookups on stored tables using Parquet data skipping.

A table's files are sorted by a hash *bucket* of its first lookup key and have Bloom filters on all
lookup keys. Filtering on buckets lets Parquet skip row groups and pages using their statistics, and
filtering on the keys themselves skips row groups that do not contain them.
"""

import zlib
from collections.abc import Collection
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.schemas import Table
from shelfmart.sources.scratch import materialize_with_metrics

BUCKET = "key_bucket"
BUCKETS = 4_096

# Key count limits for an IN filter and for a broadcast join. Larger key sets use a shuffle join.
MAX_LISTED_KEYS = 100
MAX_BROADCAST_KEYS = 500_000

ROW_GROUP_ROWS_SETTING = "spark.shelfmart.rowGroupRows"
# A few megabytes of fact rows: small enough for lookups, and large enough for scans.
DEFAULT_ROW_GROUP_ROWS = 131_072
BLOOM_BYTES_PER_ROW = 2


@dataclass(frozen=True, eq=False)
class KeyFilter:
    """The key values to filter a column by, as a list or DataFrame, and their hash buckets."""

    column: str
    values: list | DataFrame
    buckets: Collection[int]

    @classmethod
    def listed(cls, column: str, values: Collection[str | int]) -> Self:
        return cls(
            column,
            list(values),
            {zlib.crc32(str(v).encode()) % BUCKETS for v in values},
        )

    @classmethod
    def of(cls, rows: DataFrame, column: str = "sku") -> Self:
        """Build a filter from a column's distinct non-null values, for a DataFrame of any size."""
        values = rows.select(column).dropna().distinct()
        if len(first_rows := values.take(MAX_LISTED_KEYS + 1)) <= MAX_LISTED_KEYS:
            return cls.listed(column, [value for (value,) in first_rows])
        values, metrics = materialize_with_metrics(
            values.withColumn(BUCKET, compute_bucket(column)),
            count="count(*)",
            buckets=f"array_join(collect_set(string({BUCKET})), ' ')",
        )
        if metrics["count"] <= MAX_BROADCAST_KEYS:
            values = F.broadcast(values)
        return cls(column, values, set(map(int, metrics["buckets"].split())))

    def narrow(self, rows: DataFrame) -> DataFrame:
        """Return the rows that match a key. Only very large key sets require a shuffle."""
        if isinstance(self.values, DataFrame):
            return rows.join(self.values, self.column, "left_semi").select(
                *rows.columns
            )
        return rows.where(F.col(self.column).isin(self.values))

    def in_buckets(self) -> Column:
        """Return a predicate for the keys' buckets. Rows from files without ``BUCKET`` all pass."""
        if not 0 < len(self.buckets) <= BUCKETS // 4:
            return F.lit(True)
        in_list = ", ".join(map(str, sorted(self.buckets)))
        return F.expr(f"{BUCKET} IN ({in_list}) OR {BUCKET} IS NULL")


def compute_bucket(column: str) -> Column:
    """Compute a key's hash bucket, using CRC32 so that Python can reproduce it."""
    return (F.crc32(F.col(column).cast("string")) % BUCKETS).cast("int")


def get_lookup_write_options(spark: SparkSession, table: Table) -> dict[str, object]:
    """Return the Parquet write options that enable efficient key lookups on a table."""
    if not table.lookup_keys:
        return {}
    rows_per_group = int(
        spark.conf.get(ROW_GROUP_ROWS_SETTING, str(DEFAULT_ROW_GROUP_ROWS))
    )
    options = {
        "parquet.block.row.count.limit": rows_per_group,
        "parquet.page.row.count.limit": table.page_rows,
        # The writer picks the smallest candidate Bloom filter that fits each row group.
        "parquet.bloom.filter.adaptive.enabled": True,
        "parquet.bloom.filter.max.bytes": rows_per_group * BLOOM_BYTES_PER_ROW,
    }
    for key in table.lookup_keys:
        options[f"parquet.bloom.filter.enabled#{key}"] = True
        options[f"parquet.bloom.filter.candidates.number#{key}"] = 8
    return options
