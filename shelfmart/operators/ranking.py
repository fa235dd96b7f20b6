"""Exact ranks, medians and quantiles within groups of any size.

A window processes a whole group in one task, and adaptive query execution cannot split it. Groups
are therefore counted first, unless their sizes are known. If all are small, a single window or
aggregation is used. Otherwise, the rows are reduced to a cumulative count table that holds each
distinct value and the number of rows below it. The running sums are computed within narrow value
bands and joined back, so no task processes a whole group and duplicate values cost no more than a
single row.
"""

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from shelfmart.sources.scratch import materialize

MAX_GROUP_ROWS_SETTING = "spark.shelfmart.maxGroupRows"
# Roughly the row count of a typical shuffle partition.
DEFAULT_MAX_GROUP_ROWS = 1_000_000

# Broadcast the medians for up to this many groups; above that, use a shuffle join.
MAX_BROADCAST_GROUPS = 500_000

# Bands are log-scaled: each spans about 6% of its values' magnitude at any price level.
BANDS_PER_LOG_UNIT = 16


def with_order_statistics(
    df: DataFrame,
    group_cols: list[str],
    rank_col: str | None = None,
    medians: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add per-group rank statistics and medians to each row.

    ``rank_col`` is the column to rank by when adding ``rows_below``, ``rows_above`` and
    ``group_size``. ``medians`` maps each output median column to its source column. Null group
    keys form their own group. Null values rank lowest and are excluded from medians.
    """
    medians = medians or {}
    num_groups, all_groups_small = _count_groups(df, group_cols)
    if all_groups_small:
        return df.withColumns(_window_statistics(group_cols, rank_col, medians))

    value_cols = {rank_col, *medians.values()} - {None}
    cumulative_counts = {
        column: _build_cumulative_counts(df, group_cols, column)
        for column in value_cols
    }
    if rank_col in medians.values():
        cumulative_counts[rank_col] = materialize(cumulative_counts[rank_col])
    result = df
    if rank_col:
        join_keys = [*group_cols, rank_col]
        ranks_df = cumulative_counts[rank_col].select(
            *join_keys, "rows_below", "rows_above", "group_size"
        )
        result = _null_safe_join(result, ranks_df, join_keys)
    for name, column in medians.items():
        median_df = _interpolate_quantiles(
            cumulative_counts[column], group_cols, column, {name: 0.5}
        ).drop("group_size")
        if num_groups <= MAX_BROADCAST_GROUPS:
            median_df = F.broadcast(median_df)
        result = _null_safe_join(result, median_df, group_cols)
    return result


def group_quantiles(
    df: DataFrame, group_cols: list[str], quantiles: Mapping[str, Mapping[str, float]]
) -> DataFrame:
    """Return one row per group with ``group_size`` and exact, linearly interpolated quantiles.

    ``quantiles`` maps each value column to a mapping of output name to quantile fraction.
    """
    _, all_groups_small = _count_groups(df, group_cols)
    if not all_groups_small:
        quantile_dfs = (
            _interpolate_quantiles(
                _build_cumulative_counts(df, group_cols, c), group_cols, c, quantiles[c]
            )
            for c in quantiles
        )
        return reduce(
            lambda left, right: _null_safe_join(
                left, right.drop("group_size"), group_cols
            ),
            quantile_dfs,
        )

    percentile_aggs = (
        F.percentile(c, list(fractions.values())).alias(c)
        for c, fractions in quantiles.items()
    )
    select_exprs = (
        f"{column}[{index}] AS {name}"
        for column, fractions in quantiles.items()
        for index, name in enumerate(fractions)
    )
    return (
        df.groupBy(*group_cols)
        .agg(F.count("*").alias("group_size"), *percentile_aggs)
        .selectExpr(*group_cols, "group_size", *select_exprs)
    )


def with_group_size_metadata(
    df: DataFrame, group_cols: list[str], num_groups: int, max_group_size: int
) -> DataFrame:
    """Attach upper bounds on group count and size so that ranking can skip counting.

    The bounds are stored as metadata on the first grouping column, so they survive filters and
    joins. They only select between two equivalent plans and never affect the result.
    """
    return df.withMetadata(
        group_cols[0], {",".join(group_cols): [num_groups, max_group_size]}
    )


def ensure_group_size_metadata(df: DataFrame, group_cols: list[str]) -> DataFrame:
    """Eagerly compute group size metadata if it is missing, so repeated rankings can reuse it."""
    return with_group_size_metadata(df, group_cols, *get_group_sizes(df, group_cols))


def get_group_sizes(df: DataFrame, group_cols: list[str]) -> Sequence[int]:
    """Return the group count and maximum group size from metadata, or compute them if absent."""
    if cached_sizes := df.schema[group_cols[0]].metadata.get(",".join(group_cols)):
        return cached_sizes
    return (
        df.groupBy(*group_cols)
        .count()
        .selectExpr("count(*)", "coalesce(max(count), 0)")
        .first()
    )


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum group size to rank in a single task."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


def _count_groups(df: DataFrame, group_cols: list[str]) -> tuple[int, bool]:
    """Return the group count and whether every group fits in a single task."""
    num_groups, max_group_size = get_group_sizes(df, group_cols)
    return num_groups, max_group_size <= get_max_group_rows(df.sparkSession)


def _window_statistics(
    group_cols: list[str], rank_col: str | None, medians: Mapping[str, str]
) -> dict[str, Column]:
    group_window = Window.partitionBy(*group_cols)
    rank_exprs = {}
    if rank_col:
        rank_window = group_window.orderBy(rank_col)
        group_window = rank_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        group_size = F.count("*").over(group_window)
        rank_exprs = {
            "rows_below": F.rank().over(rank_window).cast("bigint") - 1,
            "rows_above": group_size - F.count("*").over(rank_window),
            "group_size": group_size,
        }
    return rank_exprs | {
        name: F.percentile(column, 0.5).over(group_window)
        for name, column in medians.items()
    }


def _build_cumulative_counts(
    df: DataFrame, group_cols: list[str], column: str
) -> DataFrame:
    """Count the rows equal to (``ties``), below and above each distinct value in each group."""
    signed_log = F.nanvl(F.signum(column) * F.log1p(F.abs(column)), F.lit(math.inf))
    band = F.floor(F.coalesce(signed_log * BANDS_PER_LOG_UNIT, F.lit(-math.inf)))
    value_counts = (
        df.groupBy(*group_cols, column)
        .agg(F.count("*").alias("ties"))
        .withColumn("band", band)
    )

    group_window = Window.partitionBy(*group_cols)
    band_stats = (
        value_counts.groupBy(*group_cols, "band")
        .agg(
            F.sum("ties").alias("band_size"),
            F.sum(F.when(F.isnull(column), F.col("ties")).otherwise(0)).alias(
                "band_nulls"
            ),
        )
        .select(
            *group_cols,
            "band",
            _exclusive_running_sum("band_size", group_window.orderBy("band")).alias(
                "below_band"
            ),
            F.sum("band_size").over(group_window).alias("group_size"),
            F.sum("band_nulls").over(group_window).alias("nulls"),
        )
    )
    band_window = Window.partitionBy(*group_cols, "band").orderBy(column)
    return (
        _null_safe_join(value_counts, band_stats, [*group_cols, "band"])
        .withColumn(
            "rows_below",
            F.col("below_band") + _exclusive_running_sum("ties", band_window),
        )
        .withColumn("rows_above", F.expr("group_size - rows_below - ties"))
    )


def _null_safe_join(
    left: DataFrame, right: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Inner join on ``join_keys`` using null-safe equality."""
    key_aliases = {column: f"matched_{column}" for column in join_keys}
    conditions = [
        F.col(column).eqNullSafe(F.col(alias)) for column, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), conditions).drop(
        *key_aliases.values()
    )


def _exclusive_running_sum(column: str, window: WindowSpec) -> Column:
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(column).over(cumulative_window) - F.col(column)


def _interpolate_quantiles(
    cumulative_counts: DataFrame,
    group_cols: list[str],
    column: str,
    fractions: Mapping[str, float],
) -> DataFrame:
    def quantile(fraction: float) -> Column:
        position = F.expr("group_size - nulls - 1") * fraction
        lower, upper = (
            F.max(F.when(F.expr("rows_below - nulls") <= index, F.col(column)))
            for index in (F.floor(position), F.ceil(position))
        )
        weight = position - F.floor(position)
        return F.when(lower == upper, lower).otherwise(
            (1 - weight) * lower + weight * upper
        )

    return (
        cumulative_counts.groupBy(*group_cols, "group_size", "nulls")
        .agg(*(quantile(fraction).alias(name) for name, fraction in fractions.items()))
        .drop("nulls")
    )
