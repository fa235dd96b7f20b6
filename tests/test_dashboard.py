"""Tests that daily loads refresh stored metrics and CSV exports incrementally."""

import csv
import random

import pytest

from shelfmart.operators.detail import SKU_DAILY_METRICS
from shelfmart.operators.series import with_series_metrics
from shelfmart.operators.tails import (
    update_series_tails,
    compute_latest_series_metrics,
    build_series_tails,
)
from shelfmart.plans import loading, views
from shelfmart.plans.warehouse import Warehouse
from shelfmart.schemas import FACT_PRICE_DAILY, FACT_STAGING, OBSERVATIONS, RUN_LOG
from tests.support import rows
from tests.support.compare import tuples
from tests.support.rows import day, make_fact, make_df, item

WIDE_METRICS_VIEW = "v_sku_daily_metrics"


def price(*seed):
    return random.Random(repr(seed)).randint(1, 9_999) / 100


def read_exports(export_dir):
    """Return the sorted records of each dashboard view, reading its CSV files recursively."""
    records_by_view = {name: [] for name in views.DASHBOARD_VIEWS}
    for name, records in records_by_view.items():
        for path in (export_dir / name).rglob("*.csv"):
            with path.open(newline="", encoding="utf-8") as file:
                records += list(csv.reader(file))[1:]
        records.sort()
    return records_by_view


def test_incremental_series_metrics_match_window_metrics(spark):
    lengths = (1, 2, 7, 8, 9, 29, 30, 31, 45)
    days_by_sku = {
        f"sku-{number}": length for number, length in enumerate(lengths * 30)
    }
    facts = [
        make_fact(sku, 50 - lag, price(sku, lag))
        for sku in days_by_sku
        for lag in range(days_by_sku[sku])
    ]
    facts_df = make_df(spark, FACT_PRICE_DAILY, facts)
    history_df, latest_df = (
        facts_df.where(f"collection_date {op} '{day(50)}'") for op in "<="
    )
    incorrect_df = latest_df.withColumn("current_price", latest_df["list_price"])
    tails_df = update_series_tails(
        update_series_tails(build_series_tails(history_df), incorrect_df), latest_df
    )
    incremental_df = compute_latest_series_metrics(tails_df).drop("fact_no")
    windowed_df = with_series_metrics(facts_df).where(f"collection_date = '{day(50)}'")
    assert tuples(incremental_df) == tuples(windowed_df, *incremental_df.columns)


@pytest.fixture
def warehouse(spark, tmp_path):
    """Return a warehouse with 35 days of facts for one SKU and only the first four for another."""
    days_by_sku = {"steady": range(1, 36), "away": range(1, 5)}
    data_dir = rows.write_tables(
        tmp_path / "stored",
        dim_category=rows.categories("Fiction", "Travel"),
        dim_date=[rows.calendar_row(day(n)) for n in days_by_sku["steady"]],
        dim_product=[rows.version(key, sku) for key, sku in enumerate(days_by_sku)],
        fact_price_daily=[
            make_fact(sku, n, price(sku, n), product_key=key)
            for key, sku in enumerate(days_by_sku)
            for n in days_by_sku[sku]
        ],
    )
    return Warehouse.scratch_copy(spark, data_dir)


def test_incremental_export_rewrites_only_changed_dates_and_matches_full_export(
    spark, warehouse, tmp_path, monkeypatch
):
    export_dir = tmp_path / "live"
    mtimes = {}
    dates_read = set()
    original_read = warehouse.read

    def spy_read(table, dates=None, keys=None):
        if table in (FACT_PRICE_DAILY, SKU_DAILY_METRICS):
            dates_read.update(["all"] if dates is None else dates)
        return original_read(table, dates, keys)

    def export_and_get_rewritten_dates():
        views.export_warehouse(warehouse, str(export_dir))
        previous_mtimes = dict(mtimes)
        mtimes.update(
            {
                path.name: path.stat().st_mtime_ns
                for path in (export_dir / WIDE_METRICS_VIEW).glob("*.csv")
            }
        )
        return sorted(
            name[:10] for name in mtimes if mtimes[name] != previous_mtimes.get(name)
        )

    def assert_matches_full_export():
        views.export_dashboard(
            warehouse.star(), warehouse.read(RUN_LOG), str(tmp_path / "full")
        )
        assert read_exports(export_dir) == read_exports(tmp_path / "full")

    def load_items(day_number, *items):
        loading.load_day(
            warehouse,
            loading.Batch(make_df(spark, OBSERVATIONS, items)),
            day(day_number),
        )

    assert len(export_and_get_rewritten_dates()) == 35
    restated_fact = make_fact("away", 3, 77.7, category_key=2, stage_seq=1)
    loading.restate_facts(warehouse, make_df(spark, FACT_STAGING, [restated_fact]))
    assert export_and_get_rewritten_dates() == [str(day(3)), str(day(4))]
    assert_matches_full_export()

    monkeypatch.setattr(warehouse, "read", spy_read)
    load_items(
        36,
        item(1, "steady", title='New, "title"'),
        item(2, "away"),
        item(3, "new", category=""),
    )
    assert export_and_get_rewritten_dates() == [str(day(36))]
    load_items(36, item(4, "away", price=99))
    assert export_and_get_rewritten_dates() == [str(day(36))]
    assert export_and_get_rewritten_dates() == []
    assert dates_read == {day(36)}
    assert_matches_full_export()
    assert (
        spark.read.csv(
            str(export_dir / WIDE_METRICS_VIEW), header=True, recursiveFileLookup=True
        ).count()
        == 42
    )
