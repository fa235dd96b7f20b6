"""Tests for corrupt, large and growing gzip archives. All pages and corruption are synthetic."""

import gzip
import io
import json
import random
from itertools import accumulate, chain, pairwise

import pytest
from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql import functions as F

from shelfmart.operators import page_order
from shelfmart.operators.page_order import build_page_index
from shelfmart.plans.salvage import (
    TornArchive,
    salvage_archive,
    get_salvage_quarantine_path,
)
from shelfmart.schemas import PAGE_ARCHIVE
from shelfmart.sources import archive, gzip_members
from shelfmart.sources.archive_ranges import ArchiveFolder, plan_tasks
from shelfmart.sources.gzip_members import GzipMembers
from shelfmart.streaming.growing_archive import MemberReader
from shelfmart.streaming.pages import ARCHIVED_PAGES, CollectionProgress, PageLog
from tests.support.compare import tuples
from tests.support.rows import NOON, SHOP_URL, day, make_df, make_page

FIRST = "2026-03-01.jsonl.gz"
SECOND = "2026-03-02.jsonl.gz"


def member(content, name="2026-03-01.jsonl", level=9):
    buffer = io.BytesIO()
    with gzip.GzipFile(name, "wb", level, buffer, mtime=1_772_366_401) as file:
        file.write(content)
    return buffer.getvalue()


def make_page_member(html, url=SHOP_URL):
    fields = {
        "url": url,
        "status_code": 200,
        "fetched_at": NOON.isoformat(),
        "html": html,
    }
    return member(json.dumps(fields).encode() + b"\n")


def append(path, *chunks):
    path.parent.mkdir(exist_ok=True)
    with path.open("ab") as file:
        file.writelines(chunks)


def read_in_ranges(content, range_size, rescue=False):
    boundaries = [*range(0, len(content), range_size), len(content)]
    members = GzipMembers(io.BytesIO(content), len(content), rescue)
    return [
        entry
        for start, end in pairwise(boundaries)
        for entry in members.entries(start, end, start == 0)
    ]


@pytest.mark.parametrize(
    ("name", "level"), [("", 9), ("pages.jsonl", 9), ("pages.jsonl", 0)]
)
def test_member_truncated_at_any_byte_loses_only_its_own_line(name, level):
    first, middle, last = (
        member(b"%d is the page's number\n" % n, name, level) for n in range(3)
    )
    for prefix_len in range(1, len(middle)):
        entries = read_in_ranges(
            first + middle[:prefix_len] + last + middle[:prefix_len],
            10_000,
            rescue=True,
        )
        assert [
            (entry.offset, entry.torn_bytes, entry.content[:1]) for entry in entries
        ] == [
            (0, 0, b"0"),
            (len(first), prefix_len, b"\x1f"),
            (len(first) + prefix_len, 0, b"2"),
            (len(first) + prefix_len + len(last), prefix_len, b"\x1f"),
        ]


@pytest.mark.parametrize("held_bytes", [50, gzip_members.MAX_HELD_BYTES])
@pytest.mark.parametrize("step", [1, 2, 37, 300, 100_000])
def test_any_range_size_yields_each_line_and_corrupt_range_once(
    monkeypatch, step, held_bytes
):
    monkeypatch.setattr(gzip_members, "WINDOW_BYTES", 71)
    monkeypatch.setattr(gzip_members, "BLOCK_BYTES", 29)
    monkeypatch.setattr(gzip_members, "MAX_HELD_BYTES", held_bytes)
    rng = random.Random(5)
    content = b""
    valid_segments = [b""]
    corrupt_ranges = {}
    for index in range(60):
        text = bytes(rng.choices(b"abcdefgh\n", k=rng.choice([0, 3, 40, 200])))
        compressed = member(text, "")
        if index % 7 == 0:
            compressed = rng.choice(
                [compressed[: len(compressed) // 2] * 2, compressed[5:], bytes(40)]
            )
            corrupt_ranges[len(content)] = len(compressed)
            valid_segments.append(b"")
        else:
            valid_segments[-1] += text
        content += compressed

    entries = read_in_ranges(content, step)
    expected_lines = [line for text in valid_segments for line in text.splitlines()]
    assert [
        entry.content for entry in entries if not entry.torn_bytes
    ] == expected_lines
    assert [(e.offset, e.torn_bytes) for e in entries if e.torn_bytes] == list(
        corrupt_ranges.items()
    )
    assert all(a[:2] < b[:2] for a, b in pairwise(entries))


def test_checksum_detects_bit_flip():
    content = bytearray(
        member(b"stored without\ncompression\n", level=0) + member(b"next\n")
    )
    content[content.index(b"without")] ^= 1
    entries = read_in_ranges(bytes(content), 9, rescue=True)
    assert [entry.content for entry in entries if not entry.torn_bytes] == [b"next"]


@pytest.mark.parametrize("rescue", [False, True])
def test_truncated_member_yields_complete_lines_only_with_rescue(monkeypatch, rescue):
    monkeypatch.setattr(gzip_members, "BLOCK_BYTES", 7)
    lines = [b"line %d" % line_no for line_no in range(12)]
    compressed = member(b"\n".join([*lines, b""]), level=0)
    for prefix_len in range(1, compressed.rindex(b"\n", 0, -8)):
        entries = read_in_ranges(
            compressed[:prefix_len] + compressed[:20] + member(b"next\n"), 31, rescue
        )
        complete_lines = [
            line
            for line in lines
            if rescue and line + b"\nl" in compressed[:prefix_len]
        ]
        assert [entry.content for entry in entries if not entry.torn_bytes] == [
            *complete_lines,
            b"next",
        ]


def test_truncated_part_file_is_read_up_to_truncation_point(spark, tmp_path):
    bodies = [random.Random(seed).randbytes(400).hex() for seed in range(10)]
    pages_df = make_df(
        spark,
        PAGE_ARCHIVE,
        [make_page(n, SHOP_URL, body) for n, body in enumerate(bodies)],
    )
    archive.append_pages(pages_df, str(tmp_path / "raw"))
    [part_file] = (tmp_path / "raw").rglob("part-*.gz")
    part_file.write_bytes(part_file.read_bytes()[:-100])

    quarantine_dir = str(tmp_path / "damaged")
    recovered_df = archive.read_pages(
        spark, str(tmp_path / "raw"), quarantine_folder=quarantine_dir
    )
    assert tuples(recovered_df, "html") == sorted((body,) for body in bodies[:-1])
    corrupt_ranges_df = spark.read.parquet(
        archive.get_corrupt_ranges_folder(quarantine_dir)
    )
    assert tuples(corrupt_ranges_df, "offset", "length") == [
        (0, part_file.stat().st_size)
    ]


def test_plan_tasks_splits_large_files_and_combines_small_files():
    byte_ranges = {"large": (50, 900_050), "read": (7, 7)} | {
        f"small-{n}": (0, 999) for n in range(100)
    }
    tasks = plan_tasks(byte_ranges, 4, 100_000)
    task_sizes = [sum(split.end - split.start for split in task) for task in tasks]
    assert task_sizes == [100_000] * 9 + [99_900]
    assert [split.number for task in tasks for split in task] == list(range(109))


def test_single_file_read_uses_all_cores_and_preserves_line_order(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(page_order, "STRETCH_BITS", 4)
    cores = spark.sparkContext.defaultParallelism
    rng = random.Random(1)
    page_count = 100 * cores
    bodies = [rng.randbytes(200 + page_no).hex() for page_no in range(page_count)]
    append(
        tmp_path / FIRST,
        *(make_page_member(b, f"{SHOP_URL}/{n % 3}") for n, b in enumerate(bodies)),
    )

    pages_df = archive.read_pages(spark, str(tmp_path), strict=True, numbered=True)
    assert pages_df.select(F.spark_partition_id()).distinct().count() == cores
    assert tuples(build_page_index(pages_df), "page_no", "html_chars", "is_latest") == [
        (page_no, len(body), page_no > page_count - 3)
        for page_no, body in enumerate(bodies, 1)
    ]


def test_salvage_writes_valid_archive_and_quarantines_corrupt_data(spark, tmp_path):
    corrupt_dir, salvaged_dir, rerun_dir = (
        str(tmp_path / name) for name in ("torn", "sound", "again")
    )
    truncated = make_page_member("lost")[:40]
    chunks = [
        make_page_member("é\n😀"),
        truncated,
        member(b"no json\n \n"),
        make_page_member("later"),
        truncated,
    ]
    append(tmp_path / "torn" / FIRST, *chunks)
    append(tmp_path / "torn" / SECOND, make_page_member(""))
    append(tmp_path / "torn" / "undated.gz", make_page_member("ignored"))
    offsets = [0, *accumulate(map(len, chunks))]

    with pytest.raises(
        PySparkException, match=f"torn gzip member in archive file {FIRST}"
    ):
        archive.read_pages(spark, corrupt_dir, strict=True).collect()
    with pytest.raises(TornArchive):
        salvage_archive(spark, corrupt_dir, salvaged_dir, strict=True)
    assert salvage_archive(spark, corrupt_dir, salvaged_dir) == (3, 1, 2, 80)
    assert salvage_archive(spark, salvaged_dir, rerun_dir, strict=True) == (3, 0, 0, 0)
    with pytest.raises(FileExistsError):
        salvage_archive(spark, corrupt_dir, salvaged_dir)

    for root in (salvaged_dir, rerun_dir):
        pages_df = archive.read_pages(spark, root, strict=True, numbered=True)
        ordered_rows = [
            row[1:] for row in tuples(pages_df, "page_seq", "collection_date", "html")
        ]
        assert ordered_rows == [(day(1), "é\n😀"), (day(1), "later"), (day(2), "")]
    assert (tmp_path / "torn" / FIRST).read_bytes() == b"".join(chunks)
    quarantined_df = spark.read.parquet(get_salvage_quarantine_path(salvaged_dir))
    assert tuples(quarantined_df, "file_name", "offset", "line") == [
        (FIRST, offsets[2], "no json")
    ]
    corrupt_ranges_df = spark.read.parquet(
        archive.get_corrupt_ranges_folder(get_salvage_quarantine_path(salvaged_dir))
    )
    assert tuples(corrupt_ranges_df, "file_name", "offset", "length", "content") == [
        (FIRST, offsets[n], 40, truncated) for n in (1, 4)
    ]


def test_offsets_align_to_member_ends_and_consumed_members_are_not_reread(
    tmp_path, monkeypatch
):
    options = {"root": f"file:{tmp_path}/raw", "notes": f"file:{tmp_path}"}
    options |= {"cores": "2", "max_task_bytes": "64"}
    member1, member2, member3 = (
        member(text) for text in (b"one\n", b"two\n", b"three\n")
    )
    append(tmp_path / "raw" / FIRST, member1, member2[:30])
    start_offset = MemberReader(options).latestOffset()
    assert start_offset == {
        "whole_until": {FIRST: len(member1)},
        "trailers": {FIRST: member1[-8:].hex()},
    }

    read_positions = []
    original_unpack = GzipMembers._unpack
    monkeypatch.setattr(
        GzipMembers,
        "_unpack",
        lambda gz, pos: read_positions.append(pos) or original_unpack(gz, pos),
    )
    restarted_reader = MemberReader(options)
    assert restarted_reader.latestOffset() == start_offset and not read_positions
    append(tmp_path / "raw" / FIRST, member2[30:], member3)
    end_offset = restarted_reader.latestOffset()
    append(tmp_path / "raw" / FIRST, member1)
    batches = chain(
        *map(
            restarted_reader.read, restarted_reader.partitions(start_offset, end_offset)
        )
    )
    assert [line for batch in batches for line in batch["line"].to_pylist()] == [
        b"two",
        b"three",
    ]
    assert min(read_positions) == len(member1)

    (tmp_path / "raw" / FIRST).write_bytes(member1)
    with pytest.raises(OSError, match="shrunk"):
        restarted_reader.latestOffset()


@pytest.mark.parametrize("loses_notes", [False, True])
@pytest.mark.parametrize(
    "new_lines", [[b"1\n"], [b"uno\n", b"dos\n", b"tres\n"], [b"1\n"] * 9]
)
def test_reader_distinguishes_file_replacement_from_append(
    tmp_path, new_lines, loses_notes
):
    options = {"root": f"file:{tmp_path}/raw", "notes": f"file:{tmp_path}"}
    reader = MemberReader(options | {"cores": "2", "max_task_bytes": "64"})
    path = tmp_path / "raw" / FIRST
    original = member(b"one\n") + member(b"two\n")
    append(path, original)
    start_offset = reader.latestOffset()

    def overwrite_and_read_new_lines(content):
        path.write_bytes(content)
        if loses_notes:
            (tmp_path / "archive_sizes.json").write_text("")
        batches = chain(
            *map(reader.read, reader.partitions(start_offset, reader.latestOffset()))
        )
        return [line for batch in batches for line in batch["line"].to_pylist()]

    with pytest.raises(OSError, match="replaced|shrunk"):
        overwrite_and_read_new_lines(b"".join(map(member, new_lines)))
    assert overwrite_and_read_new_lines(original + member(b"three\n")) == [b"three"]


def test_appended_pages_are_ingested_exactly_once_after_crash_and_restart(
    spark, tmp_path, monkeypatch
):
    raw_dir = tmp_path / "raw"
    split_member = make_page_member("bb")

    def make_job():
        return PageLog(spark, str(tmp_path / "log"), str(raw_dir))

    append(
        raw_dir / FIRST, make_page_member("a"), member(b"no json\n"), split_member[:50]
    )
    crashing_job = make_job()
    original_process = crashing_job.process

    def commit_and_crash(*args):
        original_process(*args)
        raise ConnectionError

    monkeypatch.setattr(crashing_job, "process", commit_and_crash)
    with pytest.raises(StreamingQueryException):
        crashing_job.start(str(raw_dir)).awaitTermination()
    assert tuples(make_job().result(), "page_no", "is_latest") == [(1, True)]

    append(
        raw_dir / FIRST,
        split_member[50:],
        member(b"no json\n"),
        split_member[:50],
        make_page_member("ccc"),
    )
    append(raw_dir / SECOND, make_page_member("dddd"), split_member[:50])
    make_job().start(str(raw_dir)).awaitTermination()
    store = make_job().store
    assert tuples(
        make_job().result(), "collection_date", "page_no", "html_chars", "is_latest"
    ) == [
        *((day(1), page_no, page_no, page_no == 3) for page_no in (1, 2, 3)),
        (day(2), 1, 4, True),
    ]
    assert tuples(store.read(ARCHIVED_PAGES), "html") == [
        ("a",),
        ("bb",),
        ("ccc",),
        ("dddd",),
    ]
    quarantine_dir = store.quarantine_folder("archive_lines")
    assert (
        tuples(spark.read.parquet(quarantine_dir), "file_name", "line")
        == [(FIRST, "no json")] * 2
    )
    assert tuples(
        spark.read.parquet(archive.get_corrupt_ranges_folder(quarantine_dir)), "length"
    ) == [(50,)]


def test_collection_progress_reads_lines_appended_to_processed_file(spark, tmp_path):
    for page_ids in (range(5), range(4, 10)):
        append(
            tmp_path / "raw" / FIRST,
            *(make_page_member("", f"{SHOP_URL}/{n}") for n in page_ids),
        )
        job = CollectionProgress(
            spark, str(tmp_path / "progress"), str(tmp_path / "raw")
        )
        job.start(str(tmp_path)).awaitTermination()
    expected = [(f"{SHOP_URL}/{n}", 2 if n == 4 else 1) for n in range(10)]
    assert tuples(job.result(), "url", "copies") == expected


def test_written_file_is_splittable_and_corruption_loses_one_member(spark, tmp_path):
    bodies = [random.Random(seed).randbytes(5_000).hex() for seed in range(200)]
    pages_df = make_df(
        spark,
        PAGE_ARCHIVE,
        [make_page(n, SHOP_URL, body) for n, body in enumerate(bodies)],
    )
    raw_dir = str(tmp_path / "raw")
    salvaged_dir = str(tmp_path / "sound")
    archive.append_pages(pages_df.drop("page_seq").coalesce(1), raw_dir)
    [part_file] = (tmp_path / "raw").rglob("*.gz")
    content = part_file.read_bytes()
    assert [
        json.loads(line)["html"] for line in gzip.decompress(content).splitlines()
    ] == bodies
    assert spark.read.text(str(part_file)).count() == len(bodies)
    nonempty_partitions = (
        archive.read_lines(spark, raw_dir)
        .select(F.spark_partition_id())
        .distinct()
        .count()
    )
    assert nonempty_partitions >= min(spark.sparkContext.defaultParallelism, 4)

    corrupt_offset = len(content) // 3
    part_file.write_bytes(content[:corrupt_offset] + content[corrupt_offset + 50 :])
    assert salvage_archive(spark, raw_dir, salvaged_dir).torn_stretches == 1
    salvaged_df = archive.read_pages(spark, salvaged_dir, strict=True, numbered=True)
    recovered_bodies = [html for _, html in tuples(salvaged_df, "page_seq", "html")]
    assert recovered_bodies == [body for body in bodies if body in recovered_bodies]
    assert (
        0
        < len(bodies) - len(recovered_bodies)
        <= gzip_members.MEMBER_BYTES // len(bodies[0]) + 1
    )


def test_part_file_write_is_atomic_and_idempotent(tmp_path):
    def yield_line_then_fail():
        yield b"x" * gzip_members.MEMBER_BYTES
        raise ConnectionError

    folder = ArchiveFolder(f"file:{tmp_path}")
    with pytest.raises(ConnectionError):
        folder.write("entry/part.gz", yield_line_then_fail())
    assert folder.file_sizes() == {}
    for _ in range(2):
        folder.write("entry/part.gz", [b"first", b"", b"last"])
    assert list(folder.file_sizes()) == ["entry/part.gz"]
    assert (
        gzip.decompress((tmp_path / "entry/part.gz").read_bytes()) == b"first\n\nlast\n"
    )
