"""Tests for streaming jobs with out-of-order batches, duplicate delivery and crash recovery."""

import gzip
import shutil
from datetime import timedelta
from itertools import count, pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfmart.queries import streams_sql
from shelfmart.schemas import FACT_PRICE_DAILY, OBSERVATIONS, PAGE_ARCHIVE, PRICE_FEED
from shelfmart.sources.archive import append_pages
from shelfmart.sources.tables import read_categories, read_table
from shelfmart.streaming import items, monitors, pages
from shelfmart.streaming.job import ProgressMismatch
from tests.support.brute_force import Archive
from tests.support.compare import assert_same_rows, rows_written, run_sql, tuples
from tests.support.rows import (
    NOON,
    SHOP_URL,
    day,
    make_df,
    item,
    make_page,
    product_html,
    read_rows,
    to_arrow,
)


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def deliver(tmp_path):
    """Write rows to the landing directory, run a job until caught up, and return its result."""
    file_numbers = count()

    def write_and_run(job, rows, table=None):
        for source in job.inputs:
            (tmp_path / "landing" / source.name).mkdir(parents=True, exist_ok=True)
        table = table or job.inputs[0]
        path = tmp_path / "landing" / table.name / f"{next(file_numbers)}.parquet"
        pq.write_table(to_arrow(table, rows), path)
        job.start(str(tmp_path / "landing")).awaitTermination()
        return job.result()

    return write_and_run


@pytest.mark.parametrize(
    ("job_type", "statement"),
    [
        (items.WarehouseIngest, streams_sql.STREAM_WAREHOUSE_INGEST),
        (items.CategoryOverview, streams_sql.STREAM_CATEGORY_OVERVIEW),
        (items.PriceMoves, streams_sql.STREAM_PRICE_MOVES),
        (items.LiveShortlist, streams_sql.STREAM_SHORTLIST),
    ],
    ids=["warehouse", "overview", "moves", "shortlist"],
)
def test_out_of_order_overlapping_batches_match_sql(
    spark, awkward_dir, root, deliver, job_type, statement
):
    shuffled_rows = read_rows(awkward_dir, OBSERVATIONS.name)
    for batch in (shuffled_rows[:90], shuffled_rows[60:-12], shuffled_rows[-30:]):
        result_df = deliver(job_type(spark, root), batch)
    assert_same_rows(result_df, run_sql(awkward_dir, statement))


def test_warehouse_ingest_is_idempotent_on_duplicate_delivery(spark, root, deliver):
    job = items.WarehouseIngest(spark, root)
    rows = [item(1), item(2, on=2, title="Revised"), item(3, sku=None)]
    deliver(job, rows)
    initial_snapshot = list(map(tuples, job.store.star()))
    deliver(job, rows)
    assert list(map(tuples, job.store.star())) == initial_snapshot
    assert spark.read.parquet(job.store.quarantine_folder("observations")).count() == 1


@pytest.mark.parametrize("crashing_step", ["apply", "process"])
def test_crash_before_or_after_commit_counts_rows_exactly_once(
    spark, awkward_dir, root, deliver, monkeypatch, crashing_step
):
    categories = read_categories(spark, awkward_dir)
    rows = read_rows(awkward_dir, OBSERVATIONS.name)
    job = monitors.QualityMonitor(spark, root, categories)
    original_step = getattr(job, crashing_step)

    def run_step_and_crash(*args):
        original_step(*args)
        raise ConnectionError

    monkeypatch.setattr(job, crashing_step, run_step_and_crash)
    with pytest.raises(StreamingQueryException):
        deliver(job, rows[:120])
    result_df = deliver(monitors.QualityMonitor(spark, root, categories), rows[120:])
    assert_same_rows(
        result_df, run_sql(awkward_dir, streams_sql.STREAM_QUALITY_MONITOR)
    )


def test_category_correction_removes_empty_category(spark, root, deliver):
    job = items.CategoryOverview(spark, root)
    assert tuples(deliver(job, [item(1)]), "category_name") == [("Fiction",)]
    assert tuples(deliver(job, [item(2, category="Travel")]), "category_name") == [
        ("Travel",)
    ]


def test_late_arriving_price_retracts_alert(spark, root, deliver):
    job = items.PriceMoves(spark, root)
    alerts_df = deliver(job, [item(1, price=10), item(2, on=3, price=11)])
    assert tuples(alerts_df, "collection_date", "change_pct") == [(day(3), 10.0)]
    assert deliver(job, [item(3, on=2, price=10.5)]).isEmpty()


def test_late_arriving_page_merges_sessions_across_midnight(spark, root, deliver):
    def make_page_at(seconds, html="x"):
        return make_page(
            0,
            f"{SHOP_URL}/x",
            html,
            fetched_at=NOON + timedelta(hours=12, seconds=seconds),
        )

    job = monitors.FetchMonitor(spark, root)
    metric_columns = ["pages", "empty_pages", "too_fast"]
    sessions_df = deliver(
        job,
        [make_page_at(-300), make_page_at(-299), make_page_at(300), make_page_at(300)],
    )
    assert tuples(sessions_df, *metric_columns) == [(2, 0, 0), (2, 0, 1)]
    assert tuples(
        deliver(job, [make_page_at(-0.5, ""), make_page_at(0)]), *metric_columns
    ) == [(6, 1, 2)]


def test_page_extraction_keeps_latest_version_when_out_of_order(spark, root, deliver):
    job = pages.PageExtraction(spark, root)
    deliver(job, [make_page(2, SHOP_URL, "back soon")])
    records_df = deliver(job, [make_page(1, SHOP_URL, product_html())])
    assert tuples(records_df, "page_seq", "parsed", "sku") == [(2, False, None)]
    quarantined_df = spark.read.parquet(job.store.quarantine_folder("pages"))
    assert tuples(quarantined_df, "html", "reason") == [("back soon", "no_title")]


def test_unmatched_price_is_joined_when_page_arrives(spark, root, deliver):
    job = pages.PricedItems(spark, root)
    price = {
        "feed_seq": 4,
        "sku": "sku-1",
        "collection_date": day(1),
        "current_price": 7.5,
    }
    assert deliver(job, [price], PRICE_FEED).isEmpty()
    priced_df = deliver(job, [make_page(1, SHOP_URL, product_html())], PAGE_ARCHIVE)
    assert tuples(priced_df, "list_price", "current_price", "feed_seq") == [
        (10, 7.5, 4)
    ]


@pytest.mark.parametrize(
    "job_type",
    [items.WarehouseIngest, items.PriceMoves, pages.PageExtraction, pages.PricedItems],
)
def test_rows_written_per_batch_stay_constant_as_state_grows(spark, root, job_type):
    job, totals = job_type(spark, root), []
    for batch_id in range(10):
        skus = {n: f"sku-{n}" for n in range(20 * batch_id, 20 * batch_id + 20)}
        if OBSERVATIONS in job.inputs:
            rows = [
                item(n, sku, day_no, price=day_no)
                for n, sku in skus.items()
                for day_no in (1, 2)
            ]
            batch_df = make_df(spark, OBSERVATIONS, rows)
        else:
            rows = [
                make_page(n, f"{SHOP_URL}/{sku}", product_html(sku))
                for n, sku in skus.items()
            ]
            empty_prices_df = make_df(spark, PRICE_FEED, [])
            batch_df = make_df(spark, PAGE_ARCHIVE, rows).unionByName(
                empty_prices_df, allowMissingColumns=True
            )
        job.process(batch_df, batch_id)
        totals.append(rows_written(root))
    [rows_per_batch] = {after - before for before, after in pairwise(totals)}
    assert rows_per_batch <= totals[0]
    assert job.result().select("sku").distinct().count() == 200


@pytest.mark.parametrize("job_type", [items.WarehouseIngest, items.PriceMoves])
def test_in_order_batches_skip_earlier_date_partitions(
    spark, root, job_type, monkeypatch
):
    job, dates_read = job_type(spark, root), set()
    job.process(make_df(spark, OBSERVATIONS, [item(n, on=n) for n in (1, 2, 3)]), 0)
    original_read = job.store.read

    def spy_read(table, dates=None, keys=None):
        if table in (FACT_PRICE_DAILY, items.OBSERVATION_CHANGELOG):
            dates_read.update(["all"] if dates is None else dates)
        return original_read(table, dates, keys)

    monkeypatch.setattr(job.store, "read", spy_read)
    for seq, title in [(4, "Renamed"), (6, "Corrected")]:
        rows = [item(seq, on=4, title=title, price=seq), item(seq + 1, "new", on=4)]
        job.process(make_df(spark, OBSERVATIONS, rows), seq)
    assert dates_read == {day(4)}
    assert ("sku-1", day(4), 6) in tuples(
        job.result(), "sku", "collection_date", "current_price"
    )


def test_checkpoint_loss_does_not_drop_or_double_count_rows(
    spark, awkward_dir, tmp_path, deliver
):
    ingest = items.WarehouseIngest(spark, str(tmp_path / "ingest"))
    monitor = monitors.QualityMonitor(
        spark, str(tmp_path / "watch"), read_categories(spark, awkward_dir)
    )
    for job in (ingest, monitor):
        deliver(job, [item(1)])
        shutil.rmtree(f"{job.store.root}/progress")
    assert tuples(deliver(ingest, [item(2, "sku-2")]), "sku") == [
        ("sku-1",),
        ("sku-2",),
    ]
    with pytest.raises(StreamingQueryException, match=ProgressMismatch.__name__):
        deliver(monitor, [item(3)])


def unnumbered_records(archive):
    return [record | {"page_seq": None} for record in archive.stream_page_extraction()]


@pytest.mark.parametrize(
    ("job_type", "expected"),
    [
        (pages.PageExtraction, unnumbered_records),
        (pages.PricedItems, Archive.stream_price_feed_join),
        (pages.CollectionProgress, lambda archive: archive.progress(archive.pages)),
    ],
    ids=["pages", "prices", "progress"],
)
def test_page_streams_read_gzip_archive_incrementally(
    spark, awkward_dir, root, tmp_path, job_type, expected
):
    raw_dir = tmp_path / "raw"
    pages_df = read_table(spark, awkward_dir, PAGE_ARCHIVE)
    for folder in (raw_dir, tmp_path / PRICE_FEED.name):
        folder.mkdir()
    shutil.copy(f"{awkward_dir}/{PRICE_FEED.name}.parquet", tmp_path / PRICE_FEED.name)
    # Inject a synthetic malformed line.
    (raw_dir / "2026-03-01.jsonl.gz").write_bytes(gzip.compress(b"cut off\n"))
    for predicate in ("page_seq < 500", "page_seq >= 500"):
        append_pages(pages_df.where(predicate), str(raw_dir))
        job = job_type(spark, root, str(raw_dir))
        job.start(str(tmp_path)).awaitTermination()
    assert_same_rows(job.result(), expected(Archive(awkward_dir)))
    quarantined_df = spark.read.parquet(job.store.quarantine_folder("archive_lines"))
    assert tuples(quarantined_df, "file_name", "line") == [
        ("2026-03-01.jsonl.gz", "cut off")
    ]
