"""Tests for the shuffle volume of a metrics refresh when facts are restated on many dates."""

from shelfmart.operators.detail import SKU_DAILY_METRICS, sku_daily_metrics
from shelfmart.operators.tiling import TASK_ROWS_SETTING
from shelfmart.plans import loading, metrics_table
from shelfmart.plans.warehouse import Warehouse
from shelfmart.schemas import FACT_STAGING
from tests.support.compare import tuples
from tests.support.event_log import measured
from tests.support.rows import make_fact, make_df
from tests.support.shop import SKUS, write_shop


def test_restated_dates_with_orphaned_facts_refresh_with_bounded_shuffle(
    spark, setting, tmp_path
):
    warehouse = Warehouse.scratch_copy(spark, write_shop(tmp_path))
    metrics_table.build_metrics(warehouse)
    setting(TASK_ROWS_SETTING, "5000")
    setting("spark.sql.autoBroadcastJoinThreshold", "2k")
    staged = [
        make_fact(f"sku-{n}", n, 3.33, product_key=n, stage_seq=n) for n in range(1, 31)
    ]
    with measured(spark) as task_metrics:
        dates = loading.restate_facts(warehouse, make_df(spark, FACT_STAGING, staged))
    assert tuples(warehouse.read(SKU_DAILY_METRICS)) == tuples(
        sku_daily_metrics(*warehouse.star())
    )
    assert task_metrics.rows_shuffled < 6 * SKUS * len(dates)
