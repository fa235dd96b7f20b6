"""Compute time series metrics and ranks over the full history without shuffling wide rows.

A *lane* is a hash bucket holding all facts for a subset of SKUs, sized for one task. Ranking needs
all prices for a category and date, so only the prices are shuffled out and their ranks are sent
back to the lane. Titles are sent once per product version. Facts are therefore enriched only in
the task that writes them, regardless of category size.
"""

import sys
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from shelfmart.operators import ranking
from shelfmart.operators.packs import LANE, PACK_SCHEMA, pack, packed, unpack
from shelfmart.operators.series import MONTH_WINDOW_ROWS, WEEK_WINDOW_ROWS
from shelfmart.operators.tails import SERIES_TAILS
from shelfmart.operators.tiling import may_need_multiple_tasks, get_task_count
from shelfmart.schemas import CATEGORY_DATE_KEY, SKU_DATE_KEY
from shelfmart.sources.scratch import materialize

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PRICE = "current_price"
_FACT_COLUMNS = [
    *SKU_DATE_KEY,
    "product_key",
    "category_key",
    "list_price",
    _PRICE,
    "available_count",
]
_INPUT_NAMES = ("facts", "ranks", "titles", "categories")
_BATCH_ROWS = 32_768


class Lanes(NamedTuple):
    """Facts stored as one pack per lane, sorted by SKU and date, with category-date group sizes."""

    packs: DataFrame
    tasks: int
    groups: int
    largest: int

    @classmethod
    def of(cls, facts: DataFrame) -> Self | None:
        """Hash-partition facts into lanes by SKU.

        Returns None if the input is small or any fact has a null SKU, date or category.
        """
        facts = ranking.ensure_group_size_metadata(facts, CATEGORY_DATE_KEY)
        if not may_need_multiple_tasks(facts):
            return None
        row_count, non_null_count = facts.selectExpr(
            "count(*)", f"count(sku, {', '.join(CATEGORY_DATE_KEY)})"
        ).first()
        if not row_count or non_null_count < row_count:
            return None
        num_tasks = get_task_count(facts.sparkSession, row_count)
        bucketed_df = facts.select(
            F.pmod(F.hash("sku"), F.lit(num_tasks)).alias(LANE), *_FACT_COLUMNS
        )
        packs = packed(bucketed_df, ["product_key", "collection_date"], ["product_key"])
        merged_packs = materialize(
            _group_by_lane(packs, num_tasks).applyInArrow(_merged, PACK_SCHEMA)
        )
        return cls(
            merged_packs, num_tasks, *ranking.get_group_sizes(facts, CATEGORY_DATE_KEY)
        )

    def measured(self, products: DataFrame, categories: DataFrame) -> DataFrame:
        """Enrich the facts with price lookbacks, order statistics, title and category name.

        Facts with no matching dimension row are dropped, but still contribute to the metrics of
        other facts.
        """
        inputs = (
            self.packs,
            self._ranks(),
            self._named(products, "product_key", "title"),
            self._named(categories, "category_key", "category_name"),
        )
        tagged_inputs = (
            packs.withColumn("part", F.lit(name))
            for name, packs in zip(_INPUT_NAMES, inputs)
        )
        return _group_by_lane(
            reduce(DataFrame.union, tagged_inputs), self.tasks
        ).applyInArrow(
            _compute_metric_batches,
            """sku string, collection_date date, product_key bigint, category_key bigint,
            list_price double, current_price double, available_count int, avg_price_7d double,
            avg_price_30d double, deviation_30d double, fact_no bigint, prior_day_price double,
            prior_week_price double, rows_below bigint, rows_above bigint, group_size bigint,
            category_median_price double, title string, category_name string""",
        )

    def tails(self) -> DataFrame:
        """Return the same result as ``build_series_tails``, without a shuffle."""
        return self._from_each(
            [*SKU_DATE_KEY, _PRICE], _compute_series_tails, SERIES_TAILS.ddl
        ).drop(LANE)

    def _ranks(self) -> DataFrame:
        price_lists = self._from_each(
            [*CATEGORY_DATE_KEY, _PRICE],
            _collect_price_lists,
            "category_key bigint, collection_date date, prices array<double>",
        )
        price_lists = ranking.with_group_size_metadata(
            price_lists, CATEGORY_DATE_KEY, self.groups, self.largest
        )
        if self.largest <= ranking.get_max_group_rows(price_lists.sparkSession):
            price_lists = price_lists.repartition(self.tasks, *CATEGORY_DATE_KEY)
        prices = price_lists.select(
            LANE, *CATEGORY_DATE_KEY, F.explode("prices").alias(_PRICE)
        )
        medians = {"category_median_price": _PRICE}
        ranks = ranking.with_order_statistics(
            prices, CATEGORY_DATE_KEY, _PRICE, medians
        ).drop(_PRICE)
        return packed(
            ranks, [*CATEGORY_DATE_KEY, "rows_below"], ["rows_below", "rows_above"]
        )

    def _named(self, dimension: DataFrame, join_key: str, name_col: str) -> DataFrame:
        """Return a packed key-to-name lookup of the dimension rows that each lane references."""
        lane_keys = self._from_each(
            [join_key],
            lambda t: pa.table({join_key: t[join_key].unique()}),
            f"{join_key} bigint",
        )
        return packed(
            lane_keys.join(dimension.select(join_key, name_col), join_key),
            [join_key],
            [join_key],
        )

    def _from_each(
        self, columns: list[str], transform: Callable[[pa.Table], pa.Table], ddl: str
    ) -> DataFrame:
        """Apply ``transform`` to the given columns of each lane and append the ``lane`` column."""

        def transform_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for lane, payload in zip(batch[LANE], batch["pack"]):
                    table = transform(unpack([payload], columns))
                    table = table.append_column(LANE, pa.repeat(lane, table.num_rows))
                    yield from table.to_batches(_BATCH_ROWS)

        return self.packs.mapInArrow(transform_batches, f"{ddl}, {LANE} int")


def _group_by_lane(packs: DataFrame, num_partitions: int) -> GroupedData:
    return packs.repartitionById(num_partitions, LANE).groupBy(LANE)


def _merged(packs: pa.Table) -> pa.Table:
    facts = unpack(packs["pack"]).sort_by(
        [(name, "ascending") for name in SKU_DATE_KEY]
    )
    return pa.table(pack(packs[LANE][0].as_py(), facts))


def _compute_metric_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    packs = pa.Table.from_batches(batches)
    inputs = [
        packs.filter(pc.equal(packs["part"], input_name)) for input_name in _INPUT_NAMES
    ]
    if not all(table.num_rows for table in inputs):
        return
    facts, ranks, titles, categories = (unpack(table["pack"]) for table in inputs)
    # Each fact has one rank row and equal prices rank equally, so the two sort orders align.
    rank_indices = np.empty(facts.num_rows, np.int64)
    rank_indices[_argsort_by_category_day(facts, _PRICE)] = _argsort_by_category_day(
        ranks, "rows_below"
    )
    for name, values in _compute_price_lookbacks(facts).items():
        facts = facts.append_column(name, values)
    for name in ("rows_below", "rows_above", "group_size", "category_median_price"):
        facts = facts.append_column(name, ranks[name].take(rank_indices))
    for start in range(0, facts.num_rows, _BATCH_ROWS):
        chunk = facts.slice(start, _BATCH_ROWS)
        for lookup, join_key in ((titles, "product_key"), (categories, "category_key")):
            chunk = chunk.join(lookup, join_key, join_type="inner", use_threads=False)
        yield from chunk.to_batches()


def _argsort_by_category_day(table: pa.Table, column: str) -> np.ndarray:
    """Return indices that sort by category, date and ``column`` (nulls first, NaN last)."""
    category, day = (table[name] for name in CATEGORY_DATE_KEY)
    sort_keys = (
        table[column].fill_null(0),
        table[column].is_valid(),
        day.cast(pa.int32()),
        category,
    )
    return np.lexsort([key.to_numpy() for key in sort_keys])


def _collect_price_lists(facts: pa.Table) -> pa.Table:
    grouped = facts.sort_by(_PRICE).group_by(CATEGORY_DATE_KEY, use_threads=False)
    price_lists = grouped.aggregate([(_PRICE, "list")])
    return price_lists.select([*CATEGORY_DATE_KEY, f"{_PRICE}_list"]).rename_columns(
        [*CATEGORY_DATE_KEY, "prices"]
    )


def _series_bounds(facts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the start (inclusive) and end (exclusive) offsets of each SKU's rows."""
    ends = pc.run_end_encode(facts["sku"].combine_chunks()).run_ends.to_numpy()
    return np.append(0, ends[:-1]), ends


def _compute_series_tails(facts: pa.Table) -> pa.Table:
    starts, ends = _series_bounds(facts)
    is_recent = (
        np.repeat(ends, ends - starts) - np.arange(facts.num_rows) <= MONTH_WINDOW_ROWS
    )
    offsets = np.append(0, np.minimum(ends - starts, MONTH_WINDOW_ROWS).cumsum())
    prices = pa.ListArray.from_arrays(
        offsets, facts[_PRICE].filter(is_recent).combine_chunks()
    )
    latest = facts.take(ends - 1)
    return pa.table(
        {"sku": latest["sku"], "last_date": latest["collection_date"], "prices": prices}
    )


def _compute_price_lookbacks(facts: pa.Table) -> dict[str, pa.Array]:
    """Compute the ``with_price_lookbacks`` columns in NumPy.

    Uses the same order of operations so that floating-point rounding matches.
    """
    starts, ends = _series_bounds(facts)
    fact_no = np.arange(facts.num_rows) - np.repeat(starts, ends - starts) + 1
    prices = facts[_PRICE].fill_null(0).to_numpy()
    has_price = facts[_PRICE].is_valid().to_numpy()

    def shift_prices(offset: int) -> tuple[np.ndarray, np.ndarray]:
        return np.roll(prices, offset), np.roll(has_price, offset) & (fact_no > offset)

    def lag_price(offset: int) -> pa.Array:
        price, is_valid = shift_prices(offset)
        return pa.array(price, mask=~is_valid)

    def rolling_mean(window_size: int) -> pa.Array:
        n, total = np.zeros((2, facts.num_rows))
        for price, is_valid in map(shift_prices, reversed(range(window_size))):
            n += is_valid
            total += np.where(is_valid, price, 0)
        return pa.array(total / n, mask=n == 0)

    def rolling_stddev(window_size: int) -> pa.Array:
        n, mean, m2 = np.zeros((3, facts.num_rows))
        for price, is_valid in map(shift_prices, reversed(range(window_size))):
            n += is_valid
            delta = np.where(is_valid, price - mean, 0)
            delta_n = delta / np.maximum(n, 1)
            mean += delta_n
            m2 += delta * (delta - delta_n)
        return pa.array(np.sqrt(m2 / (n - 1)), mask=n < 2)

    with np.errstate(all="ignore"):
        return {
            "avg_price_7d": rolling_mean(WEEK_WINDOW_ROWS),
            "avg_price_30d": rolling_mean(MONTH_WINDOW_ROWS),
            "deviation_30d": rolling_stddev(MONTH_WINDOW_ROWS),
            "fact_no": pa.array(fact_no),
            "prior_day_price": lag_price(1),
            "prior_week_price": lag_price(WEEK_WINDOW_ROWS),
        }
