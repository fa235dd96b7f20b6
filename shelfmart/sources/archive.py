"""The raw page archive: append-only gzip JSON lines, partitioned by collection date.

An archive is a folder of *entries*. An entry is a file such as ``2026-01-02.jsonl.gz`` or a
folder of part files such as ``collection_date=2026-01-02``. Its name, after any ``label=``,
starts with the collection date. Each append adds a numbered subfolder to the affected entries, so
sorting lines by file path and then by position in the file gives the append order.

Files are read in byte ranges (``archive_ranges``), so a large multi-member gzip file can be split
across tasks, and a member corrupted by an interrupted write loses only its own lines. For that
reason, this module writes files as a series of small members.
"""

import uuid
from collections.abc import Iterator, Sequence
from datetime import UTC, date, datetime
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.functions.dates import ISO_UTC_OPTIONS, is_on_or_after
from shelfmart.functions.evaluation import evaluate_once
from shelfmart.schemas import PAGE_ARCHIVE
from shelfmart.sources import files
from shelfmart.sources.archive_ranges import (
    APPEND_PREFIX,
    LINE_SCHEMA,
    ArchiveFolder,
    plan_tasks,
)
from shelfmart.sources.quarantine import quarantine
from shelfmart.sources.scratch import materialize_with_metrics

PAGE_FIELDS = ["url", "status_code", "fetched_at", "html"]

MAX_TASK_BYTES_SETTING = "spark.shelfmart.archiveTaskBytes"
# Pages decompress to several times their stored size.
DEFAULT_MAX_TASK_BYTES = 32 * 1024 * 1024

_JSON_SCHEMA = (
    "array<struct<url: string, status_code: int, fetched_at: string, html: string>>"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}
# ISO 8601 in extended or basic format. Minutes, seconds and fractional seconds are optional.
_ISO_TIMESTAMP_PATTERN = (
    r"\A(\d{4})-?(\d\d)-?(\d\d)T(\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?"
    r"(Z|[+-]\d\d(?::?\d\d)?)\z"
)
# All Unicode whitespace. The ideographic space U+3000 has the highest code point.
_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
_LOCATION_COLUMNS = ["collection_date", "file_name", "path", "offset"]


class LineCounts(NamedTuple):
    """Data quality metrics from an archive scan. Blank lines are not counted."""

    good_lines: int
    damaged_lines: int
    torn_stretches: int
    torn_bytes: int


def append_pages(pages: DataFrame, root: str) -> None:
    """Append pages to the archive as new files, partitioned by collection date.

    Pages are written in ``page_seq`` order, or in row order if that column is absent. A missing
    ``fetched_at`` defaults to the current time.
    """
    now = F.lit(datetime.now(UTC))
    fetched_at = F.coalesce("fetched_at", now) if "fetched_at" in pages.columns else now
    sorted_df = _sort_for_write(
        pages.withColumn("fetched_at", fetched_at), "collection_date", "page_seq"
    )
    _append(
        sorted_df,
        "collection_date",
        F.to_json(F.struct(*PAGE_FIELDS), ISO_UTC_OPTIONS),
        root,
    )


def restore_files(lines: DataFrame, root: str) -> None:
    """Append raw lines unchanged in ``line_seq`` order, one entry per ``file_name``."""
    _append(
        _sort_for_write(lines, "file_name", "line_seq"),
        "file_name",
        F.col("line"),
        root,
    )


def read_pages(
    spark: SparkSession,
    root: str,
    day: date | None = None,
    *,
    strict: bool = False,
    quarantine_folder: str | None = None,
    numbered: bool = False,
) -> DataFrame:
    """Read pages of any length for one date or all dates. A date with no entry returns no rows.

    Blank lines are skipped. A line is malformed unless it is a single JSON object with all four
    fields correctly typed, and bytes outside any valid gzip member are corrupt. Both are dropped,
    or fail the scan if ``strict`` is set. With a ``quarantine_folder``, they are first quarantined
    as in ``filter_valid_lines``, and the pages are read back from scratch space.

    ``numbered`` adds a ``page_seq`` that increases in append order, regardless of fetch time.
    """
    lines = parse_lines(read_lines(spark, root, day))
    if quarantine_folder:
        lines, _ = _quarantine_invalid_lines(lines, quarantine_folder, PAGE_FIELDS)
    reason_expr = "if(torn_bytes > 0, 'torn gzip member', 'damaged line')"
    error_expr = f"raise_error(concat({reason_expr}, ' in archive file ', file_name, ' at byte ', offset))"
    pages = lines.where(f"if(is_good, true, {error_expr})" if strict else "is_good")
    columns = PAGE_ARCHIVE.columns if numbered else ["collection_date", *PAGE_FIELDS]
    return pages.withColumnRenamed("line_seq", "page_seq").select(*columns)


def read_lines(
    spark: SparkSession, root: str, day: date | None = None, rescue: bool = True
) -> DataFrame:
    """Read raw lines and corrupt ranges for one date or all dates, up to the current file sizes.

    ``line_seq`` increases in append order. ``file_name`` identifies the entry, and ``path``,
    ``offset`` and ``position`` identify the file, the gzip member and the line within that member.

    A corrupt single-page member loses its page. A truncated multi-line member, such as a part
    file, still yields the lines before the truncation point, unless ``rescue`` is disabled.
    """
    folder = ArchiveFolder(files.qualify_path(spark, root))
    spans = {
        path: (0, size) for path, size in folder.file_sizes(str(day or "")).items()
    }
    tasks = plan_tasks(
        spans, spark.sparkContext.defaultParallelism, max_task_bytes(spark)
    )

    def read_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for task_id in batch["id"].to_pylist():
                yield from folder.read(tasks[task_id], rescue)

    task_ids = spark.range(len(tasks), numPartitions=max(len(tasks), 1))
    return task_ids.mapInArrow(read_tasks, LINE_SCHEMA)


def max_task_bytes(spark: SparkSession) -> int:
    """Return the maximum number of compressed bytes assigned to one read task."""
    return int(spark.conf.get(MAX_TASK_BYTES_SETTING, str(DEFAULT_MAX_TASK_BYTES)))


def filter_valid_lines(
    lines: DataFrame, quarantine_folder: str, columns: Sequence[str] = PAGE_FIELDS
) -> tuple[DataFrame, LineCounts]:
    """Return the valid parsed lines with their locations and ``columns``, plus the line counts.

    A single pass decompresses, parses and counts the lines and writes them to scratch space.
    Malformed lines are then written idempotently to ``quarantine_folder``, and corrupt ranges to
    the folder given by ``get_corrupt_ranges_folder``.
    """
    validated_df, counts = _quarantine_invalid_lines(lines, quarantine_folder, columns)
    return (
        validated_df.where("is_good").select(
            *_LOCATION_COLUMNS, "position", "line_seq", *columns
        ),
        counts,
    )


def get_corrupt_ranges_folder(quarantine_folder: str) -> str:
    """Return the sibling folder for corrupt ranges (file, ``offset``, ``length`` and bytes)."""
    return f"{quarantine_folder.rstrip('/')}_torn"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the collection date, page fields and ``is_good`` to raw lines, dropping blank lines."""
    is_trimmed = F.expr("startswith(line, '{') AND endswith(line, '}')")
    content = F.when(is_trimmed, F.col("line")).otherwise(
        F.btrim("line", F.lit(_WHITE_SPACE))
    )
    # Parse as [line, random sentinel]: the line is one complete object only if the sentinel is second.
    sentinel = uuid.uuid4().hex
    json_array = F.concat(F.lit("["), "content", F.lit(f', {{"url": "{sentinel}"}}]'))
    page = F.when(
        F.expr(f"size(objects) = 2 AND get(objects, 1).url = '{sentinel}'"),
        F.struct(
            _extract_string_field("url").alias("url"),
            F.expr("objects[0].status_code AS status_code"),
            _parse_timestamp(F.expr("objects[0].fetched_at")).alias("fetched_at"),
            _extract_string_field("html").alias("html"),
        ),
    )
    file_date = F.regexp_extract("file_name", r"\A\d{4}-\d\d-\d\d", 0).try_cast("date")
    return (
        lines.withColumn("torn", F.expr("if(torn_bytes > 0, line, NULL)"))
        .withColumn("line", F.expr("if(torn_bytes > 0, NULL, CAST(line AS string))"))
        .withColumn("content", content)
        .where("content IS DISTINCT FROM ''")
        .withColumn(
            "objects",
            evaluate_once(F.from_json(json_array, _JSON_SCHEMA, _STRICT_JSON_OPTIONS)),
        )
        .withColumn("page", evaluate_once(page))
        .select(*lines.columns, "torn", file_date.alias("collection_date"), "page.*")
        .withColumn(
            "is_good", F.expr(" AND ".join(f"{c} IS NOT NULL" for c in PAGE_FIELDS))
        )
    )


def summarize_archive(pages: DataFrame) -> DataFrame:
    """Aggregate page, URL and character counts and the fetch time range per collection date."""
    return pages.groupBy("collection_date").agg(
        F.count("*").alias("pages"),
        F.count_distinct("url").alias("distinct_urls"),
        F.sum(F.length("html")).alias("html_chars"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


def _quarantine_invalid_lines(
    lines: DataFrame, folder: str, columns: Sequence[str]
) -> tuple[DataFrame, LineCounts]:
    validated_df, metrics = materialize_with_metrics(
        lines.selectExpr(
            *(
                *_LOCATION_COLUMNS,
                "position",
                "line_seq",
                "is_good",
                "torn_bytes",
                "torn",
                *columns,
            ),
            "if(is_good, NULL, line) AS damaged",
        ),
        good_lines="count_if(is_good)",
        damaged_lines="count(damaged)",
        torn_stretches="count(torn)",
        torn_bytes="coalesce(sum(torn_bytes), 0)",
        since="string(min(collection_date))",
    )
    date_filter = is_on_or_after(metrics.pop("since"))
    counts = LineCounts(**metrics)
    if counts.damaged_lines:
        malformed_df = validated_df.selectExpr(
            *_LOCATION_COLUMNS, "position", "damaged AS line"
        )
        quarantine(malformed_df.where("line IS NOT NULL"), folder, date_filter)
    if counts.torn_stretches:
        corrupt_df = validated_df.selectExpr(
            *_LOCATION_COLUMNS, "torn_bytes AS length", "torn AS content"
        )
        quarantine(
            corrupt_df.where("length > 0"),
            get_corrupt_ranges_folder(folder),
            date_filter,
        )
    return validated_df, counts


def _sort_for_write(df: DataFrame, partition_col: str, sequence_col: str) -> DataFrame:
    """Sort rows so that reading an entry's part files in name order preserves the sequence."""
    if sequence_col in df.columns:
        df = df.repartitionByRange(partition_col, sequence_col)
    else:
        df = df.withColumn(sequence_col, F.monotonically_increasing_id())
    return df.sortWithinPartitions(partition_col, sequence_col)


def _append(sorted_df: DataFrame, partition_col: str, line: Column, root: str) -> None:
    """Write one line per row to a hidden staging folder, then commit each entry atomically.

    Part files are named by Spark partition ID, so task retries do not duplicate lines.
    """
    spark = sorted_df.sparkSession
    lines = sorted_df.select(
        F.coalesce(F.col(partition_col).cast("string"), F.lit("")).alias("name"),
        F.coalesce(line, F.lit("")).cast("binary").alias("line"),
    )
    with files.TemporaryFolder(spark, root, "_staging") as staging:
        target = ArchiveFolder(files.qualify_path(spark, staging))

        def write_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            part_name = f"part-{TaskContext.get().partitionId():09d}.json.gz"
            rows = (row for batch in batches for row in batch.to_pylist())
            for entry_name, entry_rows in groupby(rows, itemgetter("name")):
                path = f"{partition_col}={quote(entry_name, ' ')}/{part_name}"
                target.write(path, map(itemgetter("line"), entry_rows))
                yield pa.record_batch({"path": [path]})

        lines.mapInArrow(write_parts, "path string").write.save(
            format="noop", mode="append"
        )
        for entry in files.list_names(spark, staging):
            folder = f"{root}/{entry}"
            existing_appends = (
                n
                for n in files.list_names(spark, folder)
                if n.startswith(APPEND_PREFIX)
            )
            next_seq = (
                int(max(existing_appends, default="0").removeprefix(APPEND_PREFIX)) + 1
            )
            files.make_folder(spark, folder)
            files.rename(
                spark, f"{staging}/{entry}", f"{folder}/{APPEND_PREFIX}{next_seq:09d}"
            )


def _parse_timestamp(text: Column) -> Column:
    # Prefix minutes and seconds with a zero so missing values parse, then trim it where redundant.
    padded = F.regexp_replace(
        text, _ISO_TIMESTAMP_PATTERN, "$1-$2-$3T$4:0$5:0$6.$7\\0$8"
    )
    trimmed = F.regexp_replace(padded, r":0(\d\d)", ":$1")
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), trimmed.try_cast("timestamp"))


def _extract_string_field(field: str) -> Column:
    """Extract a field, or null if it is not a JSON string.

    Spark coerces other JSON types to strings, so ambiguous values are reparsed to check their type.
    """
    value = F.expr(f"objects[0].{field}")
    variant = F.from_json("content", f"{field} variant", _STRICT_JSON_OPTIONS)[field]
    is_ambiguous = value.rlike(r"\A([-\[{\d]|true\z|false\z)")
    return F.when(
        is_ambiguous & (F.schema_of_variant(variant) != "STRING"), None
    ).otherwise(value)
