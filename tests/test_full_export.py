"""Tests for shuffle volume in a full export when the product dimension is too large to broadcast."""

from shelfmart.operators.tiling import TASK_ROWS_SETTING
from shelfmart.plans import views
from shelfmart.schemas import RUN_LOG
from shelfmart.sources.tables import read_star, read_table
from tests.support.compare import tuples
from tests.support.event_log import measured
from tests.support.shop import FACT_COUNT, write_shop


def test_title_join_does_not_shuffle_wide_rows(spark, setting, tmp_path):
    data_dir = write_shop(tmp_path / "stored")

    def export_and_read_metrics(export_dir):
        star = read_star(spark, data_dir)
        run_log_df = read_table(spark, data_dir, RUN_LOG)
        views.export_dashboard(star, run_log_df, export_dir)
        return tuples(views.read_export(spark, export_dir, "v_sku_daily_metrics"))

    expected = export_and_read_metrics(str(tmp_path / "plain"))
    setting(TASK_ROWS_SETTING, "5000")
    setting("spark.sql.autoBroadcastJoinThreshold", "2k")
    with measured(spark) as stats:
        assert export_and_read_metrics(str(tmp_path / "tiled")) == expected
    assert stats.rows_shuffled < 2.5 * FACT_COUNT
