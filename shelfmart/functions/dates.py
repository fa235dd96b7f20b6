"""Date expressions. Timestamps are interpreted in UTC, regardless of the session time zone."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# JSON and CSV writer options that format timestamps as 2026-01-02T06:41:33.250000+00:00.
ISO_UTC_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
}


def calendar_fields(date_col: str) -> dict[str, Column]:
    """Return the calendar dimension attributes for a date column.

    Sunday is day 0. Weeks start on Monday, and the days before a year's first Monday are week 0,
    so unlike an ISO week a week never spans two years.
    """
    return {
        "year": F.year(date_col),
        "month": F.month(date_col),
        "day": F.dayofmonth(date_col),
        "day_of_week": F.dayofweek(date_col) - 1,
        "week_of_year": F.floor(
            (F.dayofyear(date_col) + 6 - F.weekday(date_col)) / 7
        ).cast("int"),
        "is_weekend": F.weekday(date_col) >= 5,
    }


def is_in_dates(date_col: str, dates: Iterable[date]) -> Column:
    """Build an IN predicate on the given dates that allows partition pruning."""
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(dates))
    return F.expr(f"{date_col} IN ({literals})") if literals else F.lit(False)


def is_on_or_after(start_date: str | None) -> Column:
    """Whether ``collection_date`` is not known to lie before a day, given in ISO form."""
    return F.coalesce(
        F.col("collection_date") >= F.lit(start_date).cast("date"), F.lit(True)
    )


def utc_date(ts_col: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(ts_col) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(ts_col: str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    epoch_hours = F.floor(F.unix_seconds(ts_col) / SECONDS_PER_HOUR)
    return F.timestamp_seconds(epoch_hours * SECONDS_PER_HOUR)
