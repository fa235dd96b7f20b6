"""Recover an archive corrupted by interrupted writes into a copy that passes a strict read."""

from pyspark.sql import SparkSession

from shelfmart.sources import archive, files
from shelfmart.sources.scratch import scratch_scope


class TornArchive(Exception):
    """Raised in strict mode when an archive has bytes outside any complete gzip member."""


def salvage_archive(
    spark: SparkSession,
    archive_dir: str,
    output_dir: str,
    strict: bool = False,
    rescue: bool = False,
) -> archive.LineCounts:
    """Copy the valid lines of each complete gzip member to a new archive, unchanged and in order.

    Files under ``archive_dir`` are never modified, and each is split across tasks by size. Entries
    without a date are ignored. Malformed lines go to ``get_salvage_quarantine_path(output_dir)``,
    and corrupt byte ranges to the ``archive.get_corrupt_ranges_folder`` of that path. With
    ``strict``, any corrupt range raises an error and no lines are written. ``rescue`` also copies
    the unverified lines described in ``read_lines``.
    """
    if not files.exists(spark, archive_dir):
        raise FileNotFoundError(f"there is no archive in {archive_dir}")
    if files.list_names(spark, output_dir):
        raise FileExistsError(
            f"{output_dir} is not empty, and its pages would be archived twice"
        )
    with scratch_scope():
        lines = archive.parse_lines(
            archive.read_lines(spark, archive_dir, rescue=rescue)
        )
        valid_lines, counts = archive.filter_valid_lines(
            lines.where("collection_date IS NOT NULL"),
            get_salvage_quarantine_path(output_dir),
            ["line"],
        )
        if strict and counts.torn_stretches:
            raise TornArchive(
                f"{archive_dir} has {counts.torn_stretches} stretches of torn bytes"
            )
        file_name_expr = "concat(collection_date, '.jsonl.gz') AS file_name"
        archive.restore_files(
            valid_lines.selectExpr(file_name_expr, "line_seq", "line"), output_dir
        )
    return counts


def get_salvage_quarantine_path(output_dir: str) -> str:
    """Return the quarantine path for malformed lines. Readers of the new archive skip it."""
    return f"{output_dir}/_quarantine/archive_lines"
