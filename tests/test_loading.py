"""Tests for warehouse loads and audited runs: idempotency, history, quarantine and recovery."""

from datetime import date, timedelta
from functools import partial
from pathlib import Path

import pytest

from shelfmart.operators.detail import SKU_DAILY_METRICS, sku_daily_metrics
from shelfmart.operators.star import described_facts
from shelfmart.plans import loading, metrics_table, repair, views
from shelfmart.plans.drill import SimulatedOutageError, OutageWarehouse
from shelfmart.plans.warehouse import Warehouse
from shelfmart.schemas import (
    DIM_DATE,
    DIM_PRODUCT,
    FACT_PRICE_DAILY,
    FACT_STAGING,
    OBSERVATIONS,
    WAREHOUSE_TABLES,
)
from shelfmart.sources.scratch import get_shared_folder
from shelfmart.sources.tables import read_observations, read_table
from tests.support import rows
from tests.support.compare import assert_same_rows, collect_rows, rows_written, tuples
from tests.support.rows import day, make_fact, make_df, item


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse.set_up(spark, str(tmp_path / "warehouse"))


def make_batch(spark, *items):
    return loading.Batch(make_df(spark, OBSERVATIONS, items))


def read_product_versions(warehouse):
    return tuples(
        warehouse.read(DIM_PRODUCT), "valid_from", "valid_to", "title", "rating"
    )


def content(warehouse):
    return [tuples(warehouse.read(table)) for table in WAREHOUSE_TABLES]


def test_set_up_creates_empty_tables_and_is_idempotent(spark, warehouse):
    for table in WAREHOUSE_TABLES:
        assert warehouse.read(table).dtypes == list(table.types.items())
    assert content(warehouse) == [[]] * 5
    assert Warehouse.set_up(spark, warehouse.root).version == warehouse.version == 1


def test_daily_loads_keep_product_history(spark, warehouse):
    batch = make_batch(
        spark, item(2, price=8.5), item(1), item(3, title=None), item(4, sku=None)
    )
    assert loading.load_day(warehouse, batch, day(1)) == loading.LoadCounts(4, 2)
    loading.load_day(warehouse, make_batch(spark, item(1, rating=5)), day(2))
    loading.load_day(warehouse, make_batch(spark, item(1, title="Typo")), day(3))
    loading.load_day(
        warehouse, make_batch(spark, item(1, title="Revised", rating=1)), day(3)
    )

    assert read_product_versions(warehouse) == [
        (day(1), day(3), "Harbour Tales", 3),
        (day(3), None, "Revised", 1),
    ]
    facts = described_facts(*warehouse.star())
    assert tuples(facts, "collection_date", "title", "current_price") == [
        (day(1), "Harbour Tales", 8.5),
        (day(2), "Harbour Tales", 9.0),
        (day(3), "Revised", 9.0),
    ]
    quarantined = spark.read.parquet(warehouse.quarantine_folder("observations"))
    assert tuples(quarantined, "ingest_seq", "reason") == [
        (3, "null_title"),
        (4, "null_sku"),
    ]


def test_empty_batch_adds_date_dimension_row(spark, warehouse):
    assert loading.load_day(warehouse, make_batch(spark), day(1)) == loading.LoadCounts(
        0, 0
    )
    assert tuples(warehouse.read(DIM_DATE), "day_of_week", "is_weekend") == [(0, True)]


def test_date_dimension_across_year_boundaries(warehouse):
    dates = [date(2016, 12, 1) + timedelta(days=offset) for offset in range(4_000)]
    loading.add_dates(warehouse, dates)
    assert_same_rows(warehouse.read(DIM_DATE), list(map(rows.calendar_row, dates)))


def test_backdated_item_splits_version_and_correction_merges_it(spark, warehouse):
    loading.load_history(
        warehouse, make_batch(spark, *(item(n, on=n) for n in (1, 2, 4)))
    )
    loading.load_history(
        warehouse, make_batch(spark, item(5, on=2, title="Other", rating=0))
    )
    assert read_product_versions(warehouse) == [
        (day(1), day(2), "Harbour Tales", 3),
        (day(2), day(4), "Other", 0),
        (day(4), None, "Harbour Tales", 3),
    ]
    loading.load_history(warehouse, make_batch(spark, item(6, on=2)), verify=True)
    assert read_product_versions(warehouse) == [(day(1), None, "Harbour Tales", 3)]
    assert tuples(described_facts(*warehouse.star()), "valid_from") == [(day(1),)] * 3


@pytest.mark.parametrize(
    "load",
    [
        partial(loading.load_day, run_date=day(45)),
        loading.load_history,
        loading.merge_product_history,
    ],
    ids=["day", "history", "products"],
)
def test_load_is_idempotent(spark, awkward_dir, load):
    warehouse = Warehouse.scratch_copy(spark, awkward_dir)
    batch = loading.Batch(read_observations(spark, awkward_dir))
    counts = load(warehouse, batch)
    after_first_load = content(warehouse)
    assert load(warehouse, batch) == counts
    assert content(warehouse) == after_first_load
    quarantined = spark.read.parquet(warehouse.quarantine_folder("observations"))
    assert quarantined.count() == counts.rows_rejected > 0


def test_verified_load_rolls_back_on_orphaned_facts(spark, tmp_path):
    folder = rows.write_tables(tmp_path, fact_price_daily=[make_fact("orphan")])
    warehouse = Warehouse.scratch_copy(spark, folder)
    with pytest.raises(loading.IntegrityError, match="unknown_product"):
        loading.load_history(warehouse, make_batch(spark, item(1)), verify=True)
    assert read_product_versions(Warehouse(spark, warehouse.root)) == []


def test_outage_during_restatement_leaves_tables_unchanged(spark, awkward_dir):
    warehouse = OutageWarehouse.scratch_copy(spark, awkward_dir)
    before = content(warehouse)
    with pytest.raises(SimulatedOutageError):
        loading.restate_facts(warehouse, read_table(spark, awkward_dir, FACT_STAGING))
    assert content(Warehouse(spark, warehouse.root)) == before


def test_metrics_refresh_rewrites_only_partitions_affected_by_restatement(
    spark, tmp_path
):
    days = range(1, 37)
    folder = rows.write_tables(
        tmp_path,
        dim_category=rows.categories("Fiction", "Travel"),
        dim_date=[rows.calendar_row(day(n)) for n in days],
        dim_product=[rows.version()],
        fact_price_daily=[make_fact(sku, n, 10 + n % 4) for sku in "ab" for n in days],
    )
    warehouse = Warehouse.scratch_copy(spark, folder)
    metrics_table.build_metrics(warehouse)
    before = warehouse.date_stamps(SKU_DAILY_METRICS)
    staged = make_df(
        spark, FACT_STAGING, [make_fact("a", 3, 99, category_key=2, stage_seq=1)]
    )
    for _ in range(2):
        loading.restate_facts(warehouse, staged)
        stored_metrics = warehouse.read(SKU_DAILY_METRICS)
        assert_same_rows(
            stored_metrics, collect_rows(sku_daily_metrics(*warehouse.star()))
        )
    unchanged = before.items() & warehouse.date_stamps(SKU_DAILY_METRICS).items()
    assert sorted(dt for dt, _ in unchanged) == [day(n) for n in (1, 2, 33, 34, 35, 36)]
    assert rows_written(f"{warehouse.root}/{SKU_DAILY_METRICS.name}") == 72 + 2 * (
        2 + 29
    )
    assert warehouse.written_dates(FACT_PRICE_DAILY) == [day(3)]


def test_daily_and_history_loads_keep_stored_metrics_in_sync(spark, warehouse):
    metrics_table.build_metrics(warehouse)
    loads = [
        (
            loading.load_history,
            [item(1), item(2, on=2, price=7), item(3, "sku-2", on=2)],
        ),
        (
            loading.load_history,
            [item(4, title="Renamed"), item(5, on=2, price=7, title="Renamed")],
        ),
        (partial(loading.load_day, run_date=day(1)), [item(6, title="Renamed again")]),
    ]
    for load, items in loads:
        load(warehouse, make_batch(spark, *items))
        expected = collect_rows(sku_daily_metrics(*warehouse.star()))
        assert_same_rows(warehouse.read(SKU_DAILY_METRICS), expected)


def test_backfill_over_corrupt_history_keeps_stored_metrics_in_sync(spark, awkward_dir):
    warehouse = Warehouse.scratch_copy(spark, awkward_dir)
    metrics_table.build_metrics(warehouse)
    loading.load_history(
        warehouse, loading.Batch(read_observations(spark, awkward_dir))
    )
    expected = collect_rows(sku_daily_metrics(*warehouse.star()))
    assert_same_rows(warehouse.read(SKU_DAILY_METRICS), expected)


def test_load_writes_only_changed_versions_and_partitions(spark, warehouse, caplog):
    def count_written_rows():
        return [
            rows_written(f"{warehouse.root}/{t.name}")
            for t in (DIM_PRODUCT, FACT_PRICE_DAILY)
        ]

    stable = [item(n, f"sku-{n}") for n in range(1, 100)]
    loading.load_day(warehouse, make_batch(spark, item(0, "sku-0"), *stable), day(1))
    for _ in range(2):
        loading.load_day(
            warehouse, make_batch(spark, item(0, "sku-0", title="New"), *stable), day(2)
        )
        assert count_written_rows() == [102, 200]
    assert "backfill" not in caplog.text
    loading.load_day(warehouse, make_batch(spark, item(1, title="Late")), day(0))
    assert "backfill" in caplog.text


def test_rejected_facts_and_backdated_items_are_quarantined(spark, warehouse):
    loading.load_day(warehouse, make_batch(spark, item(1)), day(2))
    scratch_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    before = set(scratch_dir.iterdir())
    [fact] = collect_rows(warehouse.read(FACT_PRICE_DAILY))
    staged = [fact | {"stage_seq": 1}, fact | {"stage_seq": 2, "product_key": -1}]
    assert loading.restate_facts(warehouse, make_df(spark, FACT_STAGING, staged)) == [
        day(2)
    ]
    assert set(scratch_dir.iterdir()) == before
    rejected = spark.read.parquet(warehouse.quarantine_folder("fact_staging"))
    assert tuples(rejected, "stage_seq", "broken_rules") == [(2, ["unknown_product"])]

    loading.merge_product_history(
        warehouse, make_batch(spark, item(7, title="Old"), item(8, on=3))
    )
    backdated = spark.read.parquet(warehouse.quarantine_folder("backdated"))
    assert tuples(backdated, "ingest_seq", "title") == [(7, "Old")]


def test_export_reuses_stored_metrics_and_skips_unchanged_datasets(
    spark, warehouse, tmp_path, monkeypatch
):
    loading.load_day(warehouse, make_batch(spark, item(1)), day(1))
    metrics_table.build_metrics(warehouse)
    monkeypatch.setitem(views.VIEWS, "v_sku_daily_metrics", None)
    export = partial(views.export_warehouse, warehouse, str(tmp_path / "export"))
    first_export = export()
    mtimes = {
        path: path.stat().st_mtime_ns for path in (tmp_path / "export").rglob("*")
    }
    assert export() == first_export
    assert {
        path: path.stat().st_mtime_ns for path in (tmp_path / "export").rglob("*")
    } == mtimes

    loading.load_day(warehouse, make_batch(spark, item(1, price=7)), day(2))
    export()
    metrics = views.read_export(spark, str(tmp_path / "export"), "v_sku_daily_metrics")
    assert metrics.columns == SKU_DAILY_METRICS.columns
    assert tuples(metrics, "avg_price_7d") == [("8.0",), ("9.0",)]


def test_repair_changes_only_foreign_keys_and_is_idempotent(spark, awkward_dir):
    warehouse = Warehouse.scratch_copy(spark, awkward_dir)
    original = warehouse.read(FACT_PRICE_DAILY)
    assert repair.repair_warehouse(warehouse)
    after_first_repair = content(warehouse)
    assert repair.repair_warehouse(warehouse) == []
    assert content(warehouse) == after_first_repair

    rejected = spark.read.parquet(
        warehouse.quarantine_folder(repair.REPAIR_QUARANTINE)
    ).drop("reason")
    assert rejected.count() > 0 and rejected.subtract(original).isEmpty()
    foreign_keys = ("product_key", "category_key")
    all_facts = warehouse.read(FACT_PRICE_DAILY).unionByName(rejected)
    assert tuples(all_facts.drop(*foreign_keys)) == tuples(original.drop(*foreign_keys))


def test_repair_rolls_back_on_duplicate_facts(spark, tmp_path):
    dims = {"dim_category": rows.categories("Fiction"), "dim_product": [rows.version()]}
    folder = rows.write_tables(
        tmp_path, fact_price_daily=[make_fact(product_key=9)] * 2, **dims
    )
    warehouse = Warehouse.scratch_copy(spark, folder)
    with pytest.raises(loading.IntegrityError, match="duplicate_sku_collection_date"):
        repair.repair_warehouse(warehouse)
    assert tuples(warehouse.star().facts, "product_key") == [(9,), (9,)]
