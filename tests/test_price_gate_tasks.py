"""Tests for how the learned price gate partitions a long history across tasks."""

from shelfmart.models.price_gate import learned_price_gate
from shelfmart.operators.tiling import TASK_ROWS_SETTING
from shelfmart.schemas import OBSERVATIONS
from shelfmart.sources.tables import read_facts
from tests.support.compare import tuples
from tests.support.event_log import measured
from tests.support.rows import make_df, item
from tests.support.shop import write_shop


def test_training_rows_per_task_are_bounded(spark, setting, tmp_path):
    facts = read_facts(spark, write_shop(tmp_path))
    items = make_df(
        spark, OBSERVATIONS, [item(1), item(2, price=400.0), item(3, "new")]
    )
    expected = tuples(learned_price_gate(facts, items))
    setting(TASK_ROWS_SETTING, "1000")
    with measured(spark) as task_metrics:
        assert tuples(learned_price_gate(facts, items)) == expected
    assert task_metrics.most_rows_received < 2_000
