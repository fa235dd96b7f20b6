"""Tests for repair shuffle volume when the product dimension is too large to broadcast."""

from shelfmart.plans.repair import repair_warehouse
from shelfmart.plans.warehouse import Warehouse
from shelfmart.schemas import FACT_PRICE_DAILY
from tests.support.event_log import measured
from tests.support.rows import day
from tests.support.shop import FACT_COUNT, write_shop


def test_valid_facts_are_not_shuffled_for_rekeying(spark, setting, tmp_path):
    setting("spark.sql.autoBroadcastJoinThreshold", "2k")
    warehouse = Warehouse.scratch_copy(spark, write_shop(tmp_path))
    with measured(spark) as task_metrics:
        assert repair_warehouse(warehouse) == [day(1)]
    # Allow shuffles for sources, runs, and the referential integrity and uniqueness checks.
    assert task_metrics.rows_shuffled < 5 * FACT_COUNT
    facts = warehouse.read(FACT_PRICE_DAILY)
    assert (
        facts.count()
        == facts.where("sku = concat('sku-', product_key)").count()
        == FACT_COUNT
    )
