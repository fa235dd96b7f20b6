"""Tests for the page archive and CSV exports. The malformed lines are synthetic."""

import csv
import gzip
import json
from datetime import UTC, datetime, timedelta
from itertools import count

import pytest
from pyspark.errors import PySparkException

from shelfmart.operators.rows import get_latest_by_key
from shelfmart.schemas import PAGE_ARCHIVE, URL_DATE_KEY
from shelfmart.sources import archive
from shelfmart.sources.tables import read_table
from tests.support.compare import tuples
from tests.support.rows import NOON, SHOP_URL, day, make_df, make_page

TEXTS = [
    "a\nb",
    "a\r\nb",
    "a\rb",
    " x ",
    'a "b"',
    "a,b",
    "back\\",
    '\\"',
    "#x",
    "é😀",
    "\t",
    "\n",
]


def make_archive_line(**overrides):
    fields = {
        "url": SHOP_URL,
        "status_code": 200,
        "fetched_at": NOON.isoformat(),
        "html": "<p>",
    }
    return json.dumps(fields | overrides)


def write_members(path, lines):
    path.write_bytes(b"".join(gzip.compress(f"{line}\n".encode()) for line in lines))


def read_csv_records(path):
    with open(path, newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


def test_appended_pages_round_trip_unchanged(spark, tmp_path):
    fetched_at = NOON + timedelta(hours=13, microseconds=7)
    pages = [
        make_page(n, SHOP_URL, html, 1 + n % 2, fetched_at=fetched_at)
        for n, html in enumerate(["", *TEXTS])
    ]
    archive.append_pages(make_df(spark, PAGE_ARCHIVE, pages[:5]), str(tmp_path))
    existing_files = {path: path.read_bytes() for path in tmp_path.rglob("*.json.gz")}
    archive.append_pages(make_df(spark, PAGE_ARCHIVE, pages[5:]), str(tmp_path))

    assert existing_files and all(
        path.read_bytes() == content for path, content in existing_files.items()
    )
    columns = ["collection_date", *archive.PAGE_FIELDS]
    expected = sorted(tuple(row[column] for column in columns) for row in pages)
    assert tuples(archive.read_pages(spark, str(tmp_path), strict=True)) == expected
    next(tmp_path.glob(f"*{day(1)}/*/*.json.gz")).write_bytes(b"not read")
    second_day_df = archive.read_pages(spark, str(tmp_path), day(2), strict=True)
    assert tuples(second_day_df) == [row for row in expected if row[0] == day(2)]


def test_read_pages_returns_empty_for_missing_date_or_archive(spark, tmp_path):
    write_members(tmp_path / "2026-03-01.jsonl.gz", [make_archive_line()])
    assert archive.read_pages(spark, str(tmp_path), day(2)).isEmpty()
    assert archive.read_pages(spark, str(tmp_path / "missing")).isEmpty()


def test_malformed_lines_are_quarantined_or_raise_in_strict_mode(spark, tmp_path):
    valid_lines = [
        make_archive_line(),
        f" \t{make_archive_line(extra=[1])} \r",
        make_archive_line(fetched_at="2026-03-01T13:30:00.0+01:30"),
    ]
    valid_lines += [
        make_archive_line(fetched_at="2026-03-01T12:00+00:00"),
        make_archive_line(fetched_at="20260301T13+01"),
    ]
    malformed_lines = [
        make_archive_line()[:-4],
        make_archive_line() + " x",
        make_archive_line() * 2,
        f"{make_archive_line()},{make_archive_line()}",
        f"{make_archive_line()}]",
        make_archive_line() + "] junk {}",
        make_archive_line() + ', {"url": "x"}] junk {}',
        make_archive_line(html=True),
        f"[{make_archive_line()}]",
        make_archive_line().replace('"', "'"),
        make_archive_line(url=5),
        make_archive_line(html=None),
        make_archive_line(html={"a": 1}),
        make_archive_line(status_code="200"),
        make_archive_line(status_code=200.5),
        make_archive_line(fetched_at="2026-03-01T12:00:00"),
        make_archive_line(fetched_at="2026-02-30T12:00:00Z"),
        make_archive_line(fetched_at=1772366400),
        "not json",
    ]
    root = tmp_path / "raw"
    quarantine_dir = str(tmp_path / "quarantine")
    root.mkdir()
    write_members(
        root / "2026-03-01.jsonl.gz",
        [*malformed_lines[:3], "", *valid_lines, " \t", *malformed_lines[3:]],
    )

    pages_df = archive.read_pages(
        spark, str(root), day(1), quarantine_folder=quarantine_dir
    )
    assert tuples(pages_df) == [(day(1), SHOP_URL, 200, NOON, "<p>")] * 5
    expected = sorted(("2026-03-01.jsonl.gz", line) for line in malformed_lines)
    assert tuples(spark.read.parquet(quarantine_dir), "file_name", "line") == expected
    with pytest.raises(
        PySparkException, match="damaged line in archive file 2026-03-01"
    ):
        archive.read_pages(spark, str(root), strict=True).collect()


def test_reads_fractional_seconds_and_json_like_bodies(spark, tmp_path):
    bodies = ["-5", "[1]", "true", '{"a": 1}']
    lines = [
        make_archive_line(html=html, fetched_at="2026-03-01T12:00:00,5+00:00")
        for html in bodies
    ]
    write_members(tmp_path / "2026-03-01.jsonl.gz", lines)
    pages_df = archive.read_pages(spark, str(tmp_path), strict=True)
    assert tuples(pages_df, "html", "fetched_at") == [
        (body, NOON + timedelta(seconds=0.5)) for body in bodies
    ]


def test_large_page_round_trips_without_truncation(spark, tmp_path):
    metadata_df = make_df(spark, PAGE_ARCHIVE, [make_page(1, SHOP_URL, "")]).drop(
        "html"
    )
    archive.append_pages(
        metadata_df.selectExpr("*", "repeat('<p>x ', 5000000) AS html"), str(tmp_path)
    )
    pages_df = archive.read_pages(spark, str(tmp_path), strict=True)
    assert tuples(pages_df.selectExpr("length(html)")) == [(25_000_000,)]


def test_missing_fetched_at_defaults_to_current_timestamp(spark, tmp_path):
    null_timestamp_df = make_df(
        spark, PAGE_ARCHIVE, [make_page(1, SHOP_URL, "", fetched_at=None)]
    )
    start_time = datetime.now(UTC)
    for pages_df in (
        null_timestamp_df,
        null_timestamp_df.drop("fetched_at", "page_seq"),
    ):
        archive.append_pages(pages_df, str(tmp_path))
    timestamps = tuples(archive.read_pages(spark, str(tmp_path)), "fetched_at")
    assert len(timestamps) == 2 and all(
        start_time <= ts <= datetime.now(UTC) for (ts,) in timestamps
    )


def test_page_seq_follows_line_and_append_order(spark, tmp_path):
    fetched_last = make_archive_line(html="0", fetched_at="2026-03-01T12:00:01Z")
    write_members(
        tmp_path / "2026-03-01.jsonl.gz", [fetched_last, make_archive_line(html="1")]
    )
    for batch in (
        [make_page(9, SHOP_URL, "3"), make_page(8, SHOP_URL, "2")],
        [make_page(1, SHOP_URL, "4")],
    ):
        archive.append_pages(make_df(spark, PAGE_ARCHIVE, batch), str(tmp_path))
    numbered_df = archive.read_pages(spark, str(tmp_path), numbered=True)
    assert [html for _, html in tuples(numbered_df, "page_seq", "html")] == list(
        "01234"
    )


def test_round_trip_preserves_latest_page_per_url_and_date(
    spark, medium_dir, tmp_path, setting
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    pages_df = read_table(spark, medium_dir, PAGE_ARCHIVE)
    archive.append_pages(pages_df, str(tmp_path))
    before, after = (
        tuples(
            get_latest_by_key(df, URL_DATE_KEY, "page_seq").selectExpr(
                *URL_DATE_KEY, "fetched_at", "md5(html)"
            )
        )
        for df in (pages_df, archive.read_pages(spark, str(tmp_path), numbered=True))
    )
    assert before == after
