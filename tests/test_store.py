"""Tests for atomic multi-table commits and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from shelfmart.parallel import run_in_parallel
from shelfmart.schemas import DIM_CATEGORY, DIM_PRODUCT
from shelfmart.schemas import FACT_PRICE_DAILY as FACTS
from shelfmart.sources import scratch
from shelfmart.sources import store as store_module
from shelfmart.sources.store import TableStore
from tests.support.compare import tuples
from tests.support.rows import (
    categories,
    day,
    make_fact,
    make_df,
    version,
    write_tables,
)


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


def keys(store, dates=None):
    return [
        (sku, dt.day)
        for sku, dt in tuples(store.read(FACTS, dates), "sku", "collection_date")
    ]


def test_replace_overwrites_only_written_and_specified_partitions(spark, store):
    store.replace(
        FACTS,
        make_df(
            spark, FACTS, [make_fact("a", 1), make_fact("a", 2), make_fact("a", 3)]
        ),
    )
    snapshot = store.read(FACTS)
    store.replace(FACTS, make_df(spark, FACTS, [make_fact("b", 2)]), [day(3)])
    assert keys(store) == [("a", 1), ("b", 2)]
    assert keys(store, [day(2), day(9)]) == [("b", 2)]
    assert tuples(snapshot, "sku") == [("a",)] * 3
    assert [path[-10:] for path in store.unused_folders()] == [
        "2026-03-02",
        "2026-03-03",
    ]


def test_writing_to_adopted_table_leaves_source_files_unchanged(spark, store, tmp_path):
    folder = write_tables(
        tmp_path / "plain", fact_price_daily=[make_fact("a", 1), make_fact("a", 2)]
    )
    original = {path: path.read_bytes() for path in Path(folder).iterdir()}
    store.adopt(folder, [FACTS])
    store.replace(FACTS, make_df(spark, FACTS, [make_fact("b", 2), make_fact("b", 3)]))
    assert keys(TableStore(spark, store.root)) == [("a", 1), ("b", 2), ("b", 3)]
    assert keys(store, [day(1), day(2)]) == [("a", 1), ("b", 2)]
    assert {path: path.read_bytes() for path in Path(folder).iterdir()} == original
    with pytest.raises(ValueError):
        store.adopt(write_tables(tmp_path / "other"), [FACTS])


def test_transaction_is_atomic(spark, store):
    with pytest.raises(ZeroDivisionError), store.transaction():
        store.replace(DIM_CATEGORY, make_df(spark, DIM_CATEGORY, categories("Fiction")))
        store.replace(FACTS, make_df(spark, FACTS, [make_fact("a")]))
        assert keys(store) == [("a", 1)]
        assert keys(TableStore(spark, store.root)) == []
        raise ZeroDivisionError
    for handle in (store, TableStore(spark, store.root)):
        assert keys(handle) == tuples(handle.read(DIM_CATEGORY)) == []


def test_commit_fails_after_concurrent_write(spark, store):
    with pytest.raises(FileExistsError), store.transaction():
        store.replace(FACTS, make_df(spark, FACTS, [make_fact("slow")]))
        TableStore(spark, store.root).replace(
            FACTS, make_df(spark, FACTS, [make_fact("quick")])
        )
    store.refresh()
    assert keys(store) == [("quick", 1)]


def test_repeated_appends_to_partition_trigger_compaction(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_FOLDERS_PER_DATE", 2)
    for sku in "abc":
        assert store.append(FACTS, make_df(spark, FACTS, [make_fact(sku)])) == [day(1)]
    assert keys(store) == [("a", 1), ("b", 1), ("c", 1)]
    assert len(store.read(FACTS).inputFiles()) == 1
    assert len(store.unused_folders()) == 3


def test_read_returns_latest_upsert_before_and_after_compaction(spark, store, tmp_path):
    tables = {"fact_price_daily": [make_fact("a"), make_fact("b"), make_fact("a", 2)]}
    tables["dim_product"] = [version(1, "a"), version(2, "a", since=2), version(3, "b")]
    store.adopt(write_tables(tmp_path / "plain", **tables), [FACTS, DIM_PRODUCT])
    with store.transaction():
        for price in (1, 2, 3):
            store.upsert(
                FACTS,
                make_df(
                    spark, FACTS, [make_fact("a", 1, price), make_fact("c", 1, price)]
                ),
            )
            store.upsert(
                DIM_PRODUCT, make_df(spark, DIM_PRODUCT, [version(10 + price, "a")])
            )

    for _ in range(2):
        reopened = TableStore(spark, store.root)
        prices = tuples(reopened.read(FACTS), "sku", "current_price")
        assert prices == [("a", 3), ("a", 9), ("b", 9), ("c", 3)]
        assert keys(reopened, [day(1)]) == [("a", 1), ("b", 1), ("c", 1)]
        assert tuples(reopened.read(DIM_PRODUCT), "sku", "product_key") == [
            ("a", 13),
            ("b", 3),
        ]
        store.compact(FACTS)
        store.compact(DIM_PRODUCT)
    assert len(store.read(FACTS, [day(1)]).inputFiles()) == 1


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    unscoped_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope():
        [scoped_df] = run_in_parallel(
            spark, lambda: scratch.materialize(spark.range(3))
        )
        path = Path(scoped_df.inputFiles()[0].removeprefix("file:"))
        assert path.exists()
        assert path.is_relative_to(
            scratch.get_shared_folder(spark).removeprefix("file:")
        )
    assert not path.parent.exists()
    assert unscoped_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def mock_spark(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        scratch.get_shared_folder(mock_spark({"spark.checkpoint.dir": "hdfs:/tmp/"}))
        == "hdfs:/tmp"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(mock_spark({}))
