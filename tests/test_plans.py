"""Tests for physical plan properties that determine query scalability."""

import re

import pytest

from shelfmart.models.price_gate import learned_price_gate
from shelfmart.operators.ranking import MAX_GROUP_ROWS_SETTING
from shelfmart.operators.shortlist import repricing_shortlist
from shelfmart.plans.warehouse import Warehouse
from shelfmart.queries.catalogue import QUERIES
from shelfmart.schemas import FACT_PRICE_DAILY
from shelfmart.sources.tables import read_facts


@pytest.fixture
def plan_of(capsys, setting):
    setting("spark.sql.maxMetadataStringLength", "1000")

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("price_moving_avg", 1),
        ("calendar_price_metrics", 1),
        ("markdown_episodes", 1),
        ("stockout_spells", 1),
        ("price_spikes", 1),
        ("category_rank", 1),
        ("sku_daily_metrics", 2),
        ("gate_offenders", 0),
    ],
)
def test_metrics_scan_facts_once_without_python_udfs(
    spark, small_dir, plan_of, name, shuffles
):
    plan = plan_of(QUERIES[name](spark, small_dir))
    assert plan.count("Exchange hashpartitioning") == shuffles
    assert plan.count("fact_price_daily.parquet") == 1
    assert "Python" not in plan and "loaded_at" not in plan


def test_shortlist_reads_only_latest_partition(spark, awkward_dir, plan_of):
    warehouse = Warehouse.scratch_copy(spark, awkward_dir)
    warehouse.replace(FACT_PRICE_DAILY, warehouse.read(FACT_PRICE_DAILY))
    plan = plan_of(repricing_shortlist(*warehouse.star()))
    assert re.search(
        r"PartitionFilters: \[[^\]]*collection_date#\d+ = (Reused)?Subquery", plan
    )


def test_large_category_windows_run_only_on_aggregated_rows(
    spark, small_dir, plan_of, setting
):
    setting(MAX_GROUP_ROWS_SETTING, "1")
    plan = plan_of(QUERIES["category_rank"](spark, small_dir))
    windows = re.findall(r"Window \[(\w+)\((\w+)#", plan)
    assert windows and set(windows) <= {("sum", "ties"), ("sum", "band_size")}


@pytest.mark.parametrize(
    "name", ["product_records", "listing_links", "page_attributes"]
)
def test_each_page_is_parsed_once(spark, small_dir, plan_of, name):
    assert plan_of(QUERIES[name](spark, small_dir)).count("read_pages(") == 1


def test_large_category_ranking_plan_scans_facts_once(
    spark, small_dir, plan_of, setting
):
    setting(MAX_GROUP_ROWS_SETTING, "1")
    plan = plan_of(QUERIES["sku_daily_metrics"](spark, small_dir))
    assert plan.count("fact_price_daily.parquet") == 1


def test_latest_metrics_semi_join_on_category_and_date_before_ranking(
    spark, small_dir, plan_of
):
    rank_subplan = plan_of(QUERIES["latest_sku_metrics"](spark, small_dir)).partition(
        "[rank("
    )[2]
    first_join = re.search(
        r"Join \[category_key#\d+L, collection_date#.*", rank_subplan
    )
    assert "LeftSemi" in first_join[0]


def test_price_gate_uses_skew_join_for_null_skus(spark, small_dir, plan_of, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "4k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    skewed_items = spark.range(20_000).selectExpr(
        "id AS ingest_seq",
        "if(id % 5 = 0, string(id), NULL) AS sku",
        "current_date() AS collection_date",
        "10d AS list_price",
        "9d AS current_price",
    )
    scored = learned_price_gate(read_facts(spark, small_dir), skewed_items)
    assert len(scored.collect()) == 20_000
    assert "skew=true" in plan_of(scored)
