"""End-to-end CLI tests, from the initial load to querying the results."""

import gzip
import os

import pyarrow.parquet as pq

from shelfmart.cli import main
from shelfmart.plans.warehouse import Warehouse
from shelfmart.schemas import OBSERVATIONS
from shelfmart.sources.archive import append_pages
from tests.support import rows
from tests.support.compare import tuples
from tests.support.rows import SHOP_URL, item, make_page


def shelfmart(*words, **options):
    flags = [f"--{name.replace('_', '-')}={value}" for name, value in options.items()]
    return main([*words, *flags])


def test_no_corrections_remain_after_apply(spark, awkward_dir, tmp_path, capsys):
    paths = {"warehouse": tmp_path / "warehouse", "input": awkward_dir}
    assert shelfmart("init", **paths) == 0
    assert shelfmart("corrections", "--apply", output=tmp_path / "found", **paths) == 0
    assert shelfmart("corrections", output=tmp_path / "found", **paths) == 0
    before, after = capsys.readouterr().out.splitlines()
    assert before != after == "0 corrections"


def test_streamed_warehouse_passes_quality_gates_and_exports(spark, tmp_path, capsys):
    (tmp_path / "observations").mkdir()
    pq.write_table(
        rows.to_arrow(OBSERVATIONS, [item(1)]), tmp_path / "observations/1.parquet"
    )
    assert shelfmart("stream", "warehouse", input=tmp_path, output=tmp_path / "w") == 0
    assert shelfmart("gates", warehouse=tmp_path / "w") == 0
    assert (
        shelfmart("export", warehouse=tmp_path / "w", export_dir=tmp_path / "export")
        == 0
    )
    assert "v_category_overview/part-000000.csv" in capsys.readouterr().out


def test_initializes_and_updates_warehouse_from_stored_tables(spark, tmp_path, capsys):
    paths = {
        "warehouse": os.path.relpath(tmp_path / "warehouse"),
        "input": os.path.relpath(tmp_path / "input"),
    }
    rows.write_tables(
        tmp_path / "input",
        dim_category=rows.categories("Fiction"),
        dim_date=[rows.calendar_row(rows.day(1))],
        dim_product=[rows.version()],
        fact_price_daily=[rows.make_fact(price=5)],
        fact_staging=[rows.make_fact(price=6, stage_seq=1)],
        observations=[item(1, on=2, price=7)],
    )
    for command in ("init", "restate", "catch-up"):
        assert shelfmart(command, **paths) == 0
    facts_df = Warehouse.open(spark, str(tmp_path / "warehouse")).star().facts
    assert tuples(facts_df, "product_key", "current_price") == [(1, 6), (1, 7)]
    assert shelfmart("unused", warehouse=paths["warehouse"]) == 0
    assert "run_log/load=" in capsys.readouterr().out


def test_product_lookup_shows_corrected_price(spark, tmp_path, capsys):
    warehouse_dir = tmp_path / "warehouse"
    input_dir = rows.write_tables(
        tmp_path / "input",
        dim_category=rows.categories("Fiction"),
        dim_date=[rows.calendar_row(rows.day(1))],
        dim_product=[rows.version()],
        fact_price_daily=[rows.make_fact(price=5.25)],
        fact_staging=[rows.make_fact(price=6.75, stage_seq=1)],
    )
    for command in ("init", "correct"):
        assert shelfmart(command, warehouse=warehouse_dir, input=input_dir) == 0
    for args in (["product"], ["history"], ["product", "--trail"]):
        assert shelfmart(*args, warehouse=warehouse_dir, sku="sku-1") == 0
        stdout = capsys.readouterr().out
        assert "6.75" in stdout and ("5.25" in stdout) == ("--trail" in args)


def test_truncated_archive_is_salvaged_unless_strict(spark, tmp_path, capsys):
    (tmp_path / "raw").mkdir()
    # Deliberately truncate the gzip member.
    (tmp_path / "raw/2026-03-01.jsonl.gz").write_bytes(gzip.compress(b"{}\n")[:-3])
    paths = {"archive": tmp_path / "raw", "output": tmp_path / "sound"}
    assert shelfmart("salvage", "--strict", **paths) == 1
    assert shelfmart("salvage", **paths) == 0
    assert "torn_stretches=1" in capsys.readouterr().out


def test_export_reports_missing_warehouse(spark, tmp_path, caplog):
    assert (
        shelfmart("export", warehouse=tmp_path / "typo", export_dir=tmp_path / "export")
        == 1
    )
    assert "no tables have been published" in caplog.text
    assert not (tmp_path / "export").exists()
