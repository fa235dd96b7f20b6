"""Shared row-level helpers: last-write-wins deduplication, upserts and date filters."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_latest_by_key(
    df: DataFrame, keys: Sequence[str], *order_by: str, counted: bool = False
) -> DataFrame:
    """Return the latest row per key by ``order_by``, with a ``copies`` row count if ``counted``.

    Uses an aggregate instead of a window so that hot keys are partially aggregated in each task
    before the shuffle.
    """
    value_columns = [column for column in df.columns if column not in keys]
    latest = F.expr(
        f"max_by(struct({', '.join(value_columns)}), struct({', '.join(order_by)})) AS latest"
    )
    output_columns = [
        column if column in keys else f"latest.{column}" for column in df.columns
    ]
    grouped = df.groupBy(*keys).agg(latest, F.count("*").alias("copies"))
    return grouped.selectExpr(*output_columns, *(["copies"] if counted else []))


def upsert(existing: DataFrame, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """Upsert ``incoming``, which must have one row per key, keeping unmatched existing rows."""
    return existing.join(incoming, keys, "left_anti").unionByName(
        incoming.select(*existing.columns)
    )


def latest_date_subquery(df: DataFrame) -> Column:
    """The table's latest ``collection_date`` as a scalar subquery."""
    return df.select(F.max("collection_date")).scalar()


def filter_to_date(df: DataFrame, day: date | None = None) -> DataFrame:
    """Filter to one collection date, defaulting to the latest in the whole table."""
    return df.where(
        F.col("collection_date") == (latest_date_subquery(df) if day is None else day)
    )


def collect_distinct_dates(
    df: DataFrame, column: str = "collection_date"
) -> list[date]:
    """Collect distinct non-null dates, oldest first. One entry per day keeps the result small."""
    return sorted(day for (day,) in df.select(column).dropna().distinct().collect())


def get_default_run_date(df: DataFrame) -> date:
    """The default date of a job: the latest ``collection_date``, or today if there are no rows."""
    return df.select(F.max("collection_date")).first()[0] or date.today()


def collection_calendar(df: DataFrame) -> DataFrame:
    """Return each collection date with its ``date_no``, ``previous_date`` and ``next_date``.

    There is at most one row per calendar day, so the result has a broadcast hint.
    """
    return F.broadcast(
        df.select("collection_date")
        .distinct()
        .selectExpr("sort_array(collect_list(collection_date)) AS dates")
        .selectExpr("dates", "posexplode(dates) AS (date_no, collection_date)")
        .selectExpr(
            "collection_date",
            "date_no",
            "get(dates, date_no - 1) AS previous_date",
            "get(dates, date_no + 1) AS next_date",
        )
    )
