"""Category price index adjusted for product mix.

Within a category, ``ln(price) = SKU effect + date effect`` is fitted by least squares (the time
product dummy method). There may be billions of SKU effects, but each is the mean of its SKU's
residuals and can be eliminated from the normal equations. The reduced system has one equation per
date and is a sum over SKUs, so tasks compute partial sums. Only the aggregated system, bounded in
size by the number of dates, is solved in a single task. The result is exact and requires one
shuffle of the facts.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.functions.money import is_valid_price
from shelfmart.operators.star import with_category_name

_EQUATION_SCHEMA = "category_key bigint, day int, other_day int, weight double, residual double, facts bigint"
_INDEX_SCHEMA = "category_key bigint, day int, sku_count bigint, adjusted_index double"

# Pickle the two pandas functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def mix_adjusted_index(facts: DataFrame, categories: DataFrame) -> DataFrame:
    """Compute the price index per category and date, with each category's first date as base 100.

    The index is null for dates not connected to the base date by a chain of shared SKUs.
    """
    sku_series = (
        facts.where(is_valid_price("current_price"))
        .selectExpr(
            "category_key",
            "sku",
            "unix_date(collection_date) AS day",
            "ln(current_price) AS level",
        )
        .repartition("category_key", "sku")
        .groupBy("category_key", "sku")
        .agg(F.expr("collect_list(struct(day, level)) AS points"))
        .selectExpr("category_key", "points.day AS days", "points.level AS levels")
        .sortWithinPartitions("category_key")
    )
    price_index = (
        sku_series.mapInPandas(_build_normal_equations, _EQUATION_SCHEMA)
        .groupBy("category_key", "day", "other_day")
        .agg(
            *(F.sum(column).alias(column) for column in ("weight", "residual", "facts"))
        )
        .groupBy("category_key")
        .applyInPandas(_solve_category_index, _INDEX_SCHEMA)
    )
    return with_category_name(price_index, categories).selectExpr(
        "category_name",
        "date_from_unix_date(day) AS collection_date",
        "sku_count",
        "adjusted_index",
    )


def _build_normal_equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield the upper triangle of the partial date-by-date normal equations per batch and category.

    ``weight`` links two dates through their shared SKUs. Diagonal entries also hold the date's
    fact count and the sum of those facts' deviations from their SKU means.
    """
    for batch in batches:
        for category_key, skus in batch.groupby("category_key"):
            lengths = skus["days"].map(len).to_numpy()
            sku_idx = np.repeat(np.arange(len(skus)), lengths)
            days, day_idx = np.unique(
                np.concatenate(skus["days"].tolist()), return_inverse=True
            )
            log_prices = np.concatenate(skus["levels"].tolist())
            deviations = (
                log_prices - (np.bincount(sku_idx, log_prices) / lengths)[sku_idx]
            )

            incidence = np.zeros((len(skus), len(days)))
            incidence[sku_idx, day_idx] = lengths[sku_idx] ** -0.5
            weights = np.triu(incidence.T @ incidence)
            row, column = weights.nonzero()
            yield pd.DataFrame(
                {
                    "category_key": category_key,
                    "day": days[row],
                    "other_day": days[column],
                    "weight": weights[row, column],
                    "residual": np.bincount(day_idx, deviations)[row] * (row == column),
                    "facts": np.bincount(day_idx)[row] * (row == column),
                }
            )


def _solve_category_index(cells: pd.DataFrame) -> pd.DataFrame:
    """Solve one category's normal equations with the effect of its first date fixed at 0."""
    dates = cells[cells["day"] == cells["other_day"]].sort_values("day")
    row, column = (
        np.searchsorted(dates["day"], cells[day_col])
        for day_col in ("day", "other_day")
    )
    weights = np.zeros((len(dates), len(dates)))
    weights[row, column] = weights[column, row] = cells["weight"]

    connected = frontier = np.arange(len(dates)) == 0
    while frontier.any():
        frontier = weights[frontier].any(axis=0) & ~connected
        connected = connected | frontier
    free_idx = np.flatnonzero(connected)[1:]

    equations = np.diag(dates["facts"]) - weights
    effects = np.where(connected, 0.0, np.nan)
    effects[free_idx] = np.linalg.solve(
        equations[np.ix_(free_idx, free_idx)], dates["residual"].iloc[free_idx]
    )
    return dates[["category_key", "day"]].assign(
        sku_count=dates["facts"], adjusted_index=100 * np.exp(effects)
    )
