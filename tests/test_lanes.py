"""Tests that wide metrics stay identical when `Lanes` and date-span storage reduce data volume."""

import math
import os
import random
import subprocess
import sys
from functools import partial
from pathlib import Path

import pytest

import shelfmart
from shelfmart.operators import packs
from shelfmart.operators.detail import SKU_DAILY_METRICS, sku_daily_metrics
from shelfmart.operators.lanes import Lanes
from shelfmart.operators.tails import build_series_tails
from shelfmart.operators.tiling import TASK_ROWS_SETTING
from shelfmart.schemas import DIM_PRODUCT
from shelfmart.sources.keys import KeyFilter
from shelfmart.sources.store import TableStore
from tests.support import rows
from tests.support.compare import tuples
from tests.support.rows import day, make_fact, make_df, version
from tests.support.shop import FACT_COUNT, write_shop

SCRIPT = """
import sys

sys.path.insert(0, sys.argv[1])
from shelfmart.operators.detail import SKU_DAILY_METRICS
from shelfmart.plans.metrics_table import build_metrics
from shelfmart.plans.warehouse import Warehouse
from shelfmart.session import build_session

spark = build_session("local[2]", {"spark.shelfmart.taskRows": "5000"})
build_metrics(warehouse := Warehouse.scratch_copy(spark, sys.argv[2]))
assert warehouse.read(SKU_DAILY_METRICS).count() == int(sys.argv[3])
"""


def serialize_rows(df):
    """Return sorted row reprs, which preserve full precision and make NaN values compare equal."""
    return sorted(map(repr, df.collect()))


def test_lanes_match_window_results_exactly(
    spark, setting, either_ranking, monkeypatch
):
    setting(TASK_ROWS_SETTING, "200")
    monkeypatch.setattr(packs, "MAX_WAITING_ROWS", 50)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "30")
    rng = random.Random(1)
    facts = [
        make_fact(
            f"é-{n}",
            day_no,
            rng.randint(1, 60) / 10,
            product_key=key,
            category_key=category,
        )
        for n, key in enumerate([1, 1, 2, 3, 4, None] * 5)
        for day_no in range(1, 3 * n + 2, 1 + n % 2)
        for category in [(1, 2, 99)[(n + day_no // 9) % 3]]
    ]
    for fact, price in zip(
        rng.sample(facts, 30), [None, 0.0, -1.5, math.nan, math.inf] * 6
    ):
        fact["current_price"] = price
    products = [
        version(1),
        version(2, title=None),
        version(3, title="a"),
        version(3, title="b"),
    ]
    star = rows.star(spark, facts + facts[::40])
    star = star._replace(products=make_df(spark, DIM_PRODUCT, products))
    lanes = Lanes.of(star.facts)
    assert serialize_rows(lanes.tails()) == serialize_rows(
        build_series_tails(star.facts)
    )
    assert serialize_rows(sku_daily_metrics(*star, lanes=lanes)) == serialize_rows(
        sku_daily_metrics(*star)
    )


@pytest.mark.parametrize("missing", ["sku", "collection_date", "category_key"])
def test_lanes_are_not_built_for_facts_with_null_keys(spark, setting, missing):
    setting(TASK_ROWS_SETTING, "1")
    assert (
        Lanes.of(
            rows.star(spark, [make_fact(), make_fact(on=2) | {missing: None}]).facts
        )
        is None
    )


def test_dates_within_a_span_can_be_updated_independently(spark, tmp_path):
    def make_metrics_df(days, title, skus="ab"):
        base_row = dict.fromkeys(SKU_DAILY_METRICS.columns) | {"title": title}
        records = [
            base_row | {"sku": sku, "collection_date": day(n)}
            for n in days
            for sku in skus
        ]
        return make_df(spark, SKU_DAILY_METRICS, records).coalesce(2)

    store = TableStore(spark, str(tmp_path))
    read_metrics = partial(store.read, SKU_DAILY_METRICS)
    store.replace_in_spans(
        SKU_DAILY_METRICS, make_metrics_df(range(1, 51), "first"), []
    )
    assert store.unused_folders() == []
    store.replace(
        SKU_DAILY_METRICS,
        make_metrics_df([2], "second"),
        [day(n) for n in range(5, 51)],
    )
    store.patch(SKU_DAILY_METRICS, make_metrics_df([3], "patched", "a"))

    third_day_df = make_metrics_df([3], "patched", "a").union(
        make_metrics_df([3], "first", "b")
    )
    expected_df = (
        make_metrics_df([1, 4], "first")
        .union(make_metrics_df([2], "second"))
        .union(third_day_df)
    )
    assert store.written_dates(SKU_DAILY_METRICS) == [day(n) for n in range(1, 5)]
    assert tuples(read_metrics()) == tuples(expected_df)
    assert tuples(read_metrics([day(3)])) == tuples(third_day_df)
    assert tuples(read_metrics(keys=KeyFilter.listed("sku", ["b"]))) == tuples(
        expected_df.where("sku = 'b'")
    )
    all_spans = {path.name for path in tmp_path.rglob("span=*")}
    active_spans = {Path(path).parent.name for path in read_metrics().inputFiles()}
    assert (
        {Path(path).name for path in store.unused_folders()}
        == all_spans - active_spans
        != set()
    )
    store.compact(SKU_DAILY_METRICS)
    assert tuples(read_metrics()) == tuples(expected_df)

    store.replace_in_spans(
        SKU_DAILY_METRICS, make_metrics_df([], ""), [day(n) for n in range(1, 5)]
    )
    assert tuples(read_metrics()) == []


def test_lanes_run_without_package_installed_on_executors(tmp_path):
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    root = Path(shelfmart.__file__).parents[1]
    data_dir = write_shop(tmp_path / "stored")
    command = [sys.executable, "-c", SCRIPT, str(root), data_dir, str(FACT_COUNT - 1)]
    result = subprocess.run(
        command, cwd=tmp_path, env=env, capture_output=True, text=True
    )
    assert result.returncode == 0, result.stderr[-3_000:]
