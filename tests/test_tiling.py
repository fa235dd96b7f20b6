"""Tests that tiled wide metrics match the untiled output with fewer and smaller shuffles."""

import pytest

from shelfmart.operators.detail import SKU_DAILY_METRICS, sku_daily_metrics
from shelfmart.operators.ranking import MAX_GROUP_ROWS_SETTING
from shelfmart.operators.tiling import TASK_ROWS_SETTING, Tiling
from shelfmart.plans import metrics_table
from shelfmart.plans.warehouse import Warehouse
from shelfmart.schemas import DIM_PRODUCT
from tests.support import rows
from tests.support.compare import tuples
from tests.support.event_log import measured
from tests.support.rows import make_fact, make_df, version
from tests.support.shop import FACT_COUNT, write_shop


def test_tiling_preserves_orphaned_mismatched_and_duplicate_keys(spark, setting):
    setting(TASK_ROWS_SETTING, "20")
    facts = [
        make_fact(
            f"sku-{n}",
            day_no,
            n * day_no % 17 + 0.1,
            product_key=key,
            category_key=1 + (n + day_no // 9) % 3,
        )
        for n, key in enumerate([1, 1, 2, 3, 4, None] * 2)
        for day_no in range(1, 70, 1 + n % 2)
    ]
    products = [
        version(1),
        version(2, title=None),
        version(3, title="a"),
        version(3, title="b"),
    ]
    star = rows.star(spark, facts)._replace(
        products=make_df(spark, DIM_PRODUCT, products)
    )
    tiling = Tiling.of(star.facts)
    assert tiling and tuples(sku_daily_metrics(*star, tiling)) == tuples(
        sku_daily_metrics(*star)
    )


@pytest.mark.parametrize("missing", ["sku", "collection_date", "category_key"])
def test_tiling_is_skipped_when_facts_have_null_keys(spark, setting, missing):
    setting(TASK_ROWS_SETTING, "1")
    assert (
        Tiling.of(
            rows.star(spark, [make_fact(), make_fact(on=2) | {missing: None}]).facts
        )
        is None
    )


def test_tiling_is_skipped_when_category_exceeds_max_group_rows(spark, setting):
    setting(TASK_ROWS_SETTING, "1")
    setting(MAX_GROUP_ROWS_SETTING, "1")
    assert Tiling.of(rows.star(spark, [make_fact("a"), make_fact("b")]).facts) is None


def test_build_metrics_does_not_shuffle_output_rows(spark, setting, tmp_path):
    setting(TASK_ROWS_SETTING, "5000")
    setting("spark.sql.autoBroadcastJoinThreshold", "2k")
    warehouse = Warehouse.scratch_copy(spark, write_shop(tmp_path))
    with measured(spark) as task_metrics:
        metrics_table.build_metrics(warehouse)
    # Facts are shuffled by SKU and by tile, plus the last 30 of 40 days for the lookback state.
    assert task_metrics.rows_shuffled < 3 * FACT_COUNT
    assert tuples(warehouse.read(SKU_DAILY_METRICS)) == tuples(
        sku_daily_metrics(*warehouse.star())
    )
