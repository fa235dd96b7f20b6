"""Tests for corrections and lookups by key, and how their cost scales with warehouse size."""

import pytest

from shelfmart.operators.detail import (
    SKU_DAILY_METRICS,
    price_history,
    sku_daily_metrics,
)
from shelfmart.operators.ranking import MAX_GROUP_ROWS_SETTING
from shelfmart.operators.trail import FACT_TRAIL
from shelfmart.plans import loading, lookup, metrics_table, repair, views
from shelfmart.plans.corrections import correct_facts, correct_in_batches
from shelfmart.plans.warehouse import Warehouse
from shelfmart.queries import loads_sql
from shelfmart.schemas import DIM_CATEGORY, DIM_PRODUCT, FACT_STAGING, OBSERVATIONS
from shelfmart.schemas import FACT_PRICE_DAILY as FACTS
from shelfmart.sources import keys
from shelfmart.sources.keys import ROW_GROUP_ROWS_SETTING, KeyFilter
from shelfmart.sources.tables import read_table
from shelfmart.streaming.corrections import FactCorrections
from shelfmart.streaming.items import WarehouseIngest
from tests.support import rows
from tests.support.compare import (
    assert_same_rows,
    collect_rows,
    rows_written,
    run_sql,
    tuples,
)
from tests.support.event_log import measured
from tests.support.rows import day, make_fact, make_df, item

DAYS, SMALL, LARGE = 3, 20_000, 200_000


@pytest.fixture(scope="module")
def stocked(spark, tmp_path_factory):
    """Return two warehouses of synthetic products, keyed by SKU count."""

    def build_warehouse(sku_count):
        warehouse = Warehouse.set_up(spark, str(tmp_path_factory.mktemp("stocked")))
        source_df = spark.range(sku_count * DAYS).selectExpr(
            f"concat('sku-', id div {DAYS}) AS sku",
            f"id div {DAYS} AS product_key",
            f"date_add('{day(1)}', int(id % {DAYS})) AS collection_date",
            *(
                "1 AS category_key",
                "20 AS list_price",
                "9 AS current_price",
                "'GBP' AS currency",
            ),
            *("5 AS available_count", "now() AS loaded_at", "'Harbour Tales' AS title"),
            *(
                "3 AS rating",
                "NULL AS source_url",
                "NULL AS valid_to",
                "true AS is_current",
            ),
        )
        first_day_df = source_df.where(f"collection_date = '{day(1)}'").coalesce(1)
        warehouse.replace(FACTS, source_df)
        warehouse.replace(
            DIM_PRODUCT, first_day_df.withColumnRenamed("collection_date", "valid_from")
        )
        warehouse.replace(
            DIM_CATEGORY, make_df(spark, DIM_CATEGORY, rows.categories("Fiction"))
        )
        with warehouse.transaction():
            loading.add_dates(warehouse, warehouse.fact_dates())
            assert warehouse.highest_product_key() == sku_count - 1
        return warehouse

    spark.conf.set(ROW_GROUP_ROWS_SETTING, 5_000)
    try:
        return {sku_count: build_warehouse(sku_count) for sku_count in (SMALL, LARGE)}
    finally:
        spark.conf.unset(ROW_GROUP_ROWS_SETTING)


def correct_one(spark, warehouse):
    staged_rows = [make_fact("sku-7", 2, 11, product_key=7, stage_seq=1)]
    correct_facts(warehouse, make_df(spark, FACT_STAGING, staged_rows))


def ingest_one(spark, warehouse):
    batch_df = make_df(spark, OBSERVATIONS, [item(1, "sku-8", on=2, title="Backdated")])
    WarehouseIngest(spark, warehouse.root).process(batch_df, 0)


def backfill_one(spark, warehouse):
    late_df = make_df(spark, OBSERVATIONS, [item(1, "sku-9", on=3, title="Backdated")])
    loading.load_history(warehouse, loading.Batch(late_df))


@pytest.mark.parametrize("write", [correct_one, ingest_one, backfill_one])
def test_single_row_write_cost_does_not_grow_with_warehouse_size(spark, stocked, write):
    stats = {}
    for sku_count, warehouse in stocked.items():
        with measured(spark) as stats[sku_count]:
            write(spark, warehouse)
    assert 0 < stats[LARGE].bytes_shuffled <= 1.1 * stats[SMALL].bytes_shuffled < 50_000
    assert stats[LARGE].rows_written == stats[SMALL].rows_written < 30
    assert stats[LARGE].rows_read < 0.1 * LARGE * DAYS


def test_point_lookup_scans_small_fraction_of_rows(spark, stocked):
    with measured(spark) as sku_stats:
        facts_df = lookup.sku_facts(stocked[LARGE], "sku-12345")
        assert (
            tuples(facts_df, "product_key", "version_title")
            == [(12345, "Harbour Tales")] * DAYS
        )
    assert 0 < sku_stats.rows_read < 0.02 * LARGE * DAYS

    # The files are not sorted by product_key, so only their Bloom filters can prune row groups.
    with measured(spark) as product_key_stats:
        assert (
            stocked[LARGE]
            .read(FACTS, keys=KeyFilter.listed("product_key", [12345]))
            .count()
            == DAYS
        )
    assert product_key_stats.rows_read < 0.06 * LARGE * DAYS
    assert lookup.sku_facts(stocked[LARGE], "unknown").isEmpty()


def test_view_registration_runs_no_jobs_for_small_groups(spark, stocked, setting):
    with measured(spark) as stats:
        views.register_warehouse(Warehouse.open(spark, stocked[SMALL].root))
    assert stats.jobs == 0
    assert "band" not in spark.sql("EXPLAIN SELECT * FROM v_category_rank").first()[0]
    setting(MAX_GROUP_ROWS_SETTING, SMALL - 1)
    views.register_warehouse(stocked[SMALL])
    assert "band" in spark.sql("EXPLAIN SELECT * FROM v_category_rank").first()[0]


@pytest.mark.parametrize(("listed", "broadcast"), [(100, 100), (1, 100), (1, 1)])
def test_key_filter_strategies_select_same_rows(
    spark, tmp_path, monkeypatch, listed, broadcast
):
    monkeypatch.setattr(keys, "MAX_LISTED_KEYS", listed)
    monkeypatch.setattr(keys, "MAX_BROADCAST_KEYS", broadcast)
    products = [
        rows.version(key, sku) for key, sku in enumerate(["é😀'", "", "c", "d"])
    ]
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.adopt(rows.write_tables(tmp_path, dim_product=products), [DIM_PRODUCT])
    warehouse.patch(DIM_PRODUCT, make_df(spark, DIM_PRODUCT, [rows.version(9, "é😀'")]))

    keys_df = make_df(spark, DIM_PRODUCT, [*products[:2], rows.version(None, None)])
    for column, expected in [("sku", [(1,), (9,)]), ("product_key", [(1,)])]:
        matched_df = warehouse.read(DIM_PRODUCT, keys=KeyFilter.of(keys_df, column))
        assert tuples(matched_df, "product_key") == expected


def test_corrections_are_idempotent_and_independent_of_batch_boundaries(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr("shelfmart.operators.trail.STRETCH_BITS", 4)
    warehouse = Warehouse.scratch_copy(spark, awkward_dir)
    staged_df = read_table(spark, awkward_dir, FACT_STAGING)
    stage_seqs = [seq for (seq,) in tuples(staged_df, "stage_seq")]
    correct_in_batches(warehouse, staged_df, [stage_seqs[len(stage_seqs) // 5]])
    committed_version = warehouse.version
    quarantined_count = spark.read.parquet(
        warehouse.quarantine_folder(FACT_STAGING.name)
    ).count()
    correct_facts(warehouse, staged_df)

    assert warehouse.version == committed_version
    assert (
        spark.read.parquet(warehouse.quarantine_folder(FACT_STAGING.name)).count()
        == quarantined_count
        > 0
    )
    expected_trail = run_sql(awkward_dir, loads_sql.CORRECT_FACTS_BY_KEY)
    assert_same_rows(warehouse.read(FACT_TRAIL), expected_trail)
    expected_facts = run_sql(
        awkward_dir, f"SELECT * EXCLUDE (action) FROM ({loads_sql.UPSERT_FACTS})"
    )
    assert_same_rows(warehouse.read(FACTS), expected_facts)


def test_audit_trail_records_prior_state_for_each_write(spark, tmp_path):
    data_dir = rows.write_tables(
        tmp_path,
        dim_category=rows.categories("Fiction"),
        dim_date=[rows.calendar_row(day(n)) for n in (1, 2, 3)],
        dim_product=[rows.version()],
        fact_price_daily=[make_fact(on=1, price=1), make_fact(on=3, price=3)],
    )
    warehouse = Warehouse.scratch_copy(spark, data_dir)
    metrics_table.build_metrics(warehouse)
    corrections = [
        make_fact(on=3, price=3),
        make_fact(on=2, price=2),
        make_fact(on=3, price=4, available_count=None),
    ]
    staged_rows = [
        correction | {"stage_seq": 10 * n} for n, correction in enumerate(corrections)
    ]
    correct_facts(warehouse, make_df(spark, FACT_STAGING, staged_rows * 2))
    late_df = make_df(spark, FACT_STAGING, [make_fact(on=3, price=5, stage_seq=15)])
    FactCorrections(spark, warehouse.root).process(late_df, 0)

    assert [
        tuple(row)[3:] for row in lookup.sku_trail(warehouse, "sku-1").collect()
    ] == [
        ("unchanged", "", 3, 3, day(1), 1),
        ("inserted", "", 2, None, day(1), 1),
        ("updated", "current_price,available_count", 4, 3, day(2), 2),
    ]
    quarantined_df = spark.read.parquet(warehouse.quarantine_folder(FACT_STAGING.name))
    assert tuples(quarantined_df, "stage_seq", "broken_rules") == [(15, ["overtaken"])]
    expected = collect_rows(price_history(*warehouse.star(), sku="sku-1"))
    assert [row["current_price"] for row in expected] == [4, 2, 1]
    assert collect_rows(lookup.get_product_history(warehouse, sku="sku-1")) == expected
    assert (
        collect_rows(lookup.get_product_history(warehouse, "Harbour Tales")) == expected
    )


def test_restatement_and_backfill_write_only_changed_rows(spark, stocked):
    warehouse = stocked[SMALL]

    def count_rows_written():
        return [
            rows_written(f"{warehouse.root}/{table.name}")
            for table in (DIM_PRODUCT, FACTS)
        ]

    version_count, fact_count = count_rows_written()
    restated_fact = make_fact("sku-20", 1, 12, product_key=20, stage_seq=5)
    loading.restate_facts(warehouse, make_df(spark, FACT_STAGING, [restated_fact]))
    assert count_rows_written() == [version_count, fact_count + 1]
    items = [
        item(1, "sku-21", on=2, title="Other"),
        item(2, "sku-22", on=2, list_price=20.0),
    ]
    loading.load_history(warehouse, loading.Batch(make_df(spark, OBSERVATIONS, items)))
    assert count_rows_written() == [version_count + 3, fact_count + 3]


def test_patched_keys_are_tracked_until_compaction(spark, tmp_path):
    products = [rows.version(key, sku) for key, sku in enumerate("abc")]
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.adopt(rows.write_tables(tmp_path, dim_product=products), [DIM_PRODUCT])
    snapshots = []
    for sku in "ad":
        snapshots.append(Warehouse(spark, warehouse.root))
        warehouse.patch(
            DIM_PRODUCT, make_df(spark, DIM_PRODUCT, [rows.version(9, sku)])
        )

    patched_keys = [
        sorted(warehouse.keys_patched_since(snapshot, DIM_PRODUCT).values)
        for snapshot in snapshots
    ]
    assert patched_keys == [["a", "d"], ["d"]]
    warehouse.compact(DIM_PRODUCT)
    assert [
        warehouse.keys_patched_since(snapshot, DIM_PRODUCT) for snapshot in snapshots
    ] == [None, None]


def test_repair_rewrites_only_invalid_rows_and_keeps_metrics_consistent(
    spark, tmp_path
):
    valid_facts = [
        make_fact(f"sku-{n}", day_no, n + day_no, product_key=n)
        for n in range(1, 6)
        for day_no in (1, 3)
    ]
    products = [rows.version(n, f"sku-{n}") for n in range(1, 5)]
    data_dir = rows.write_tables(
        tmp_path,
        dim_category=rows.categories("Fiction"),
        dim_product=[*products, rows.version(5, "sku-5", until=0)],
        fact_price_daily=[*valid_facts, make_fact("sku-1", 2, product_key=99)],
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.adopt(data_dir, [DIM_CATEGORY, DIM_PRODUCT, FACTS])
    metrics_table.build_metrics(warehouse)

    assert repair.repair_warehouse(warehouse) == [day(2)]
    assert [
        rows_written(f"{warehouse.root}/{table.name}") for table in (DIM_PRODUCT, FACTS)
    ] == [1, 1]
    expected = tuples(sku_daily_metrics(*warehouse.star()))
    assert tuples(warehouse.read(SKU_DAILY_METRICS)) == expected and len(expected) == 11
    committed_version = warehouse.version
    assert (
        repair.repair_warehouse(warehouse) == []
        and warehouse.version == committed_version
    )
