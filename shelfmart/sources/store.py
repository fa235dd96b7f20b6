"""Parquet table store with atomic multi-table transactions.

Plain Parquet has no ``MERGE``, and overwriting a folder in place loses rows if the job fails
midway. Every write therefore goes to a new folder, and a small versioned manifest lists the
folders that make up each table::

    <root>/manifests/000000042.json
    <root>/dim_product/load=<id>/part-*.parquet
    <root>/fact_price_daily/load=<id>/collection_date=2026-01-08/part-*.parquet
    <root>/sku_daily_metrics/load=<id>_spans/span=1278/part-*.parquet

Writing the next manifest commits a change. Nothing is overwritten or deleted, so concurrent
readers are unaffected and a failed job needs no cleanup. Only one writer may run at a time.

A small change to a large table is written as a *patch*, a folder whose rows supersede earlier rows
with the same key at read time. Folders are compacted when there are too many, or by ``compact``.
The file layout supports data skipping for key lookups (``keys``). A full history may be written
in *spans* of consecutive dates, from which reads return only the dates listed in the manifest.
"""

import hashlib
import json
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator
from contextlib import contextmanager
from copy import deepcopy
from datetime import date
from functools import lru_cache, reduce
from itertools import count
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.functions.dates import is_in_dates, is_on_or_after
from shelfmart.schemas import Table
from shelfmart.sources import files
from shelfmart.sources.keys import (
    BUCKET,
    KeyFilter,
    compute_bucket,
    get_lookup_write_options,
)
from shelfmart.sources.quarantine import quarantine
from shelfmart.sources.scratch import (
    COMPRESSION,
    materialize_with_metrics,
    scratch_scope,
)
from shelfmart.sources.tables import conform_to_schema, create_empty_df, table_path

# The manifest groups a table's folders by *slot*: the partition date, or this if unpartitioned.
_UNPARTITIONED_SLOT = "all"

# Placeholder folder name for adopted rows. They are the oldest, so it sorts before all others.
ADOPTED = ""
_PATCH = "_patch"
_SPANS = "_spans"
_SPAN = "span"
# Part of the storage format: a date's span is its days since the Unix epoch divided by this.
_SPAN_DAYS = 16
# History is written once and retained, which justifies a higher zstd level than the default of 3.
_SPAN_COMPRESSION_LEVEL = 6

# A date partition or unpartitioned table with more folders than this is compacted into one.
MAX_FOLDERS_PER_DATE = 32

Compactor = Callable[[DataFrame], DataFrame] | None


class TableStore:
    """A snapshot of a folder of tables, taken on open, on ``refresh`` and on each transaction."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.version = 0
        self._manifest: dict[str, dict] = {
            "adopted": {},
            "folders": {},
            "properties": {},
        }
        self._in_transaction = False
        self._writes = count()
        # Folders are immutable, so cache scans to avoid listing their files again.
        self._scan = lru_cache(maxsize=32)(self._scan)
        self.refresh()

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> Self:
        """Open an existing store or raise, so that a mistyped path is not read as empty."""
        store = cls(spark, root)
        if not store.version:
            raise FileNotFoundError(f"no tables have been published in {root}")
        return store

    @property
    def properties(self) -> dict[str, Any]:
        """Small metadata values committed with the tables. Set them inside a transaction."""
        return self._manifest["properties"]

    def refresh(self) -> None:
        """Load the latest committed manifest, unless a transaction is open."""
        if self._in_transaction:
            return
        if self.version and not files.exists(
            self.spark, f"{self._manifests}/{self._next_name}"
        ):
            return
        if names := files.list_names(self.spark, self._manifests):
            text = files.read_text(self.spark, f"{self._manifests}/{names[-1]}")
            self.version, self._manifest = int(
                names[-1].removesuffix(".json")
            ), json.loads(text)

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit the block's writes on exit, or roll them all back if it raises.

        Reads inside the block see its writes. A nested transaction joins the outer one.
        """
        if self._in_transaction:
            yield
            return
        self.refresh()
        previous_manifest = deepcopy(self._manifest)
        self._in_transaction = True
        try:
            yield
            if self._manifest != previous_manifest:
                text = json.dumps(self._manifest)
                files.write_text_atomically(
                    self.spark, self._manifests, self._next_name, text
                )
                self.version += 1
        except BaseException:
            self._manifest = previous_manifest
            raise
        finally:
            self._in_transaction = False

    def create(self, tables: Iterable[Table]) -> None:
        """Register empty tables, leaving existing ones unchanged."""
        with self.transaction():
            for table in tables:
                self._manifest["folders"].setdefault(table.name, {})

    def adopt(self, folder: str, tables: Iterable[Table]) -> None:
        """Initialise tables as shallow clones of those in a plain folder, without copying data.

        The source files are never modified and must remain in place.
        """
        with self.transaction():
            for table in tables:
                path = files.qualify_path(self.spark, table_path(folder, table))
                adopted_path = self._manifest["adopted"].get(table.name)
                if adopted_path != path and (adopted_path or self._folders(table)):
                    raise ValueError(f"{table.name} already has content in {self.root}")
                self._manifest["adopted"][table.name] = path

    def has(self, table: Table) -> bool:
        """Return whether the table has been created, adopted or written."""
        return any(
            table.name in self._manifest[section] for section in ("adopted", "folders")
        )

    def read(
        self,
        table: Table,
        dates: Collection[date] | None = None,
        keys: KeyFilter | None = None,
    ) -> DataFrame:
        """Read a table, optionally filtered by dates and keys. An unwritten table is empty."""
        folders = self._folders(table)
        slots = (
            set(folders)
            if dates is None or not table.date_column
            else set(map(str, dates))
        )
        patched_slots = {
            slot for slot in slots if self._paths(table, [slot], patches=True)
        }
        dfs = [
            *self._untouched_rows(table, dates),
            *self._scans(table, slots - patched_slots),
        ]
        dfs = [_filter_by_keys(df, table, keys) for df in dfs]
        if patched_slots:
            dfs.append(self._patched_rows(table, patched_slots, keys))
        if not dfs:
            return create_empty_df(self.spark, table)
        return reduce(DataFrame.unionByName, dfs).selectExpr(*table.columns)

    def written_dates(self, table: Table) -> list[date]:
        """Return the dates for which this store has written rows to a table, oldest first."""
        return sorted(
            date.fromisoformat(day)
            for day, folders in self._folders(table).items()
            if folders
        )

    def date_stamps(self, table: Table) -> dict[date, str]:
        """Return a fingerprint per written date that changes whenever its rows may have changed."""
        return {
            day: " ".join(self._folders(table)[str(day)])
            for day in self.written_dates(table)
        }

    def replace(
        self, table: Table, rows: DataFrame, dates: Collection[date] = ()
    ) -> None:
        """Overwrite a table or, if it is partitioned by date, the partitions present in ``rows``.

        Any of ``dates`` missing from ``rows`` is truncated. Other partitions are unchanged.
        """
        self._replace(table, rows, dates, gather=True)

    def replace_unshuffled(
        self, table: Table, rows: DataFrame, dates: Collection[date]
    ) -> None:
        """Like ``replace`` without the shuffle, for input with few dates per Spark partition."""
        self._replace(table, rows, dates, gather=False)

    def replace_in_spans(
        self, table: Table, rows: DataFrame, dates: Collection[date]
    ) -> None:
        """Like ``replace``, for input where all dates of a key are in the same Spark partition.

        Rows are not shuffled. A key's consecutive dates share a file, so repeated values are
        stored roughly once per span. The table's ``derived`` columns are computed at read time.
        """
        self._replace(table, rows, dates, gather=False, suffix=_SPANS)

    def append(
        self,
        table: Table,
        rows: DataFrame,
        compactor: Compactor = None,
        merge: bool = True,
    ) -> list[date]:
        """Append rows to a date-partitioned table without rewriting it, and return their dates.

        When a partition is compacted, ``compactor`` may drop rows that are no longer needed.
        If ``merge`` is false, folders accumulate without limit until ``compact`` is called.
        """
        if table.date_column is None:
            raise ValueError(f"{table.name} has no dates to append to")
        return list(
            map(date.fromisoformat, self._add(table, rows, "", merge, compactor))
        )

    def patch(self, table: Table, rows: DataFrame, merge: bool = True) -> None:
        """Supersede all stored rows that match ``rows`` on ``patch_key``, without reading them."""
        if not table.patch_key:
            raise ValueError(f"{table.name} has no key to patch by")
        self._add(table, rows, _PATCH, merge)

    def upsert(
        self,
        table: Table,
        rows: DataFrame,
        dates: Collection[date] | None = None,
        keys: KeyFilter | None = None,
    ) -> None:
        """Like ``patch``, for insert-heavy input. Pass its dates and keys to prune the read.

        New rows are appended, which keeps the patches applied by every later read small.
        """
        with self.transaction():
            if table.date_column and (join_keys := list(table.patch_key)):
                existing_df = self.read(
                    table, dates, keys or KeyFilter.of(rows, join_keys[0])
                )
                self.append(table, rows.join(existing_df, join_keys, "left_anti"))
                rows = rows.join(existing_df, join_keys, "left_semi")
            self.patch(table, rows)

    def compact(self, table: Table) -> None:
        """Compact each partition that has multiple folders, and copy adopted rows into the store.

        Afterwards reads have no patches to apply, and all files are optimised for key lookups.
        """
        with self.transaction():
            slots = [
                slot
                for slot, folders in self._folders(table).items()
                if len(folders) > 1
            ]
            for adopted_df in self._untouched_rows(table, None):
                self.replace(table, adopted_df)
            self._merge(table, slots)
            self._manifest["adopted"].pop(table.name, None)

    def fingerprint(self, tables: Iterable[Table]) -> str:
        """Return a hash that changes whenever the data in any of the tables may have changed."""
        state = [
            (self._manifest["adopted"].get(t.name), self._folders(t)) for t in tables
        ]
        return hashlib.sha256(
            json.dumps([self.root, state], sort_keys=True).encode()
        ).hexdigest()

    def keys_patched_since(self, snapshot: Self, table: Table) -> KeyFilter | None:
        """Return the keys of an unpartitioned table that may have changed since ``snapshot``.

        ``None`` means all keys: the table was changed by something other than patches.
        """
        base_folders = (
            [ADOPTED] if snapshot._may_be_adopted(table, _UNPARTITIONED_SLOT) else []
        )
        previous, current = (
            store._folders(table).get(_UNPARTITIONED_SLOT, base_folders)
            for store in (snapshot, self)
        )
        prefix = current[: len(previous)]
        added = current[len(previous) :]
        if (
            prefix != previous
            or not added
            or not all(folder.endswith(_PATCH) for folder in added)
        ):
            return None
        patch_paths = tuple(f"{self.root}/{table.name}/{folder}" for folder in added)
        return KeyFilter.of(self._scan(table, patch_paths), table.patch_key[0])

    def quarantine(self, name: str, rows: DataFrame) -> int:
        """Set rows with a ``collection_date`` aside, computing them once, and return their number.

        They stay even if a transaction fails.
        """
        with scratch_scope():
            rows, metrics = materialize_with_metrics(
                rows, count="count(*)", since="string(min(collection_date))"
            )
            if metrics["count"]:
                quarantine(
                    rows, self.quarantine_folder(name), is_on_or_after(metrics["since"])
                )
        return metrics["count"]

    def quarantine_folder(self, name: str) -> str:
        """Return the path of the plain Parquet folder for rows quarantined under ``name``."""
        return f"{self.root}/quarantine/{name}"

    def unused_folders(self) -> list[str]:
        """List the folders no longer referenced by any table, for a retention job to delete."""
        unused_paths = []
        for name, folders_by_slot in self._manifest["folders"].items():
            for folder in files.list_names(self.spark, f"{self.root}/{name}"):
                path = f"{self.root}/{name}/{folder}"
                used_slots = {
                    slot
                    for slot, folders in folders_by_slot.items()
                    if folder in folders
                }
                if not used_slots:
                    unused_paths.append(path)
                elif folder.endswith(_SPANS):
                    unused_spans = set(files.list_names(self.spark, path)) - set(
                        map(_get_span_folder, used_slots)
                    )
                    unused_paths += [f"{path}/{span}" for span in sorted(unused_spans)]
                elif _UNPARTITIONED_SLOT not in used_slots:
                    partitions = files.list_names(self.spark, path)
                    unused_paths += [
                        f"{path}/{part}"
                        for part in partitions
                        if _get_partition_value(part) not in used_slots
                    ]
        return unused_paths

    @property
    def _manifests(self) -> str:
        return f"{self.root}/manifests"

    @property
    def _next_name(self) -> str:
        return f"{self.version + 1:09d}.json"

    def _folders(self, table: Table) -> dict[str, list[str]]:
        return self._manifest["folders"].get(table.name, {})

    def _paths(
        self, table: Table, slots: Iterable[str], patches: bool = False
    ) -> tuple[str, ...]:
        """Return the slots' paths or, with ``patches``, only patches that follow another folder."""
        return tuple(
            f"{self.root}/{table.name}/{folder}"
            + (f"/{table.date_column}={slot}" if table.date_column else "")
            for slot in sorted(slots)
            for folder in self._folders(table).get(slot, [])[patches:]
            if folder != ADOPTED and not folder.endswith(_SPANS)
            if folder.endswith(_PATCH) or not patches
        )

    def _may_be_adopted(self, table: Table, slot: str) -> bool:
        return table.name in self._manifest["adopted"]

    def _adopted_rows(
        self, table: Table, slots: Iterable[str] | None = None
    ) -> DataFrame:
        df = self.spark.read.schema(table.ddl).parquet(
            self._manifest["adopted"][table.name]
        )
        if table.date_column and slots is not None:
            df = df.where(
                is_in_dates(table.date_column, map(date.fromisoformat, slots))
            )
        return df.selectExpr(
            "*", f"CAST(NULL AS int) AS {BUCKET}", f"'{ADOPTED}' AS load"
        )

    def _untouched_rows(
        self, table: Table, dates: Collection[date] | None
    ) -> list[DataFrame]:
        """Return the adopted rows, if any, for partitions this store has not written to."""
        written_slots = self._folders(table)
        if (
            table.name not in self._manifest["adopted"]
            or _UNPARTITIONED_SLOT in written_slots
        ):
            return []
        if dates is not None:
            return [
                self._adopted_rows(table, set(map(str, dates)) - set(written_slots))
            ]
        is_written = is_in_dates(
            table.date_column, map(date.fromisoformat, written_slots)
        )
        return [self._adopted_rows(table).where(~is_written)]

    def _scans(
        self, table: Table, slots: Collection[str], skipped: Collection[str] = ()
    ) -> list[DataFrame]:
        """Scan the given slots, including superseded rows but excluding ``skipped`` paths."""
        paths = tuple(path for path in self._paths(table, slots) if path not in skipped)
        scans = [self._scan(table, paths)] if paths else []
        if adopted_slots := [
            slot for slot in slots if ADOPTED in self._folders(table).get(slot, [])
        ]:
            scans.append(self._adopted_rows(table, adopted_slots))
        return [*scans, *self._span_scans(table, slots)]

    def _span_scans(self, table: Table, slots: Collection[str]) -> Iterator[DataFrame]:
        folders_by_slot = {
            slot: self._folders(table).get(slot, []) for slot in sorted(slots)
        }
        for folder in sorted(set().union(*folders_by_slot.values())):
            if folder.endswith(_SPANS):
                used_slots = [
                    slot for slot in folders_by_slot if folder in folders_by_slot[slot]
                ]
                paths = {
                    f"{self.root}/{table.name}/{folder}/{_get_span_folder(slot)}"
                    for slot in used_slots
                }
                df = self._scan(table, tuple(sorted(paths))).drop(_SPAN)
                df = df.where(
                    is_in_dates(table.date_column, map(date.fromisoformat, used_slots))
                )
                yield df.withColumns(table.derived())

    def _scan(self, table: Table, paths: tuple[str, ...]) -> DataFrame:
        """Scan paths, exposing the folder name as a ``load`` column that sorts in write order."""
        reader = self.spark.read.schema(f"{table.ddl}, {BUCKET} int, load string")
        return reader.option("basePath", f"{self.root}/{table.name}").parquet(*paths)

    def _patched_rows(
        self, table: Table, slots: Collection[str], keys: KeyFilter | None
    ) -> DataFrame:
        key_conditions = (
            f"stored.{column} <=> patch.{column}" for column in table.patch_key
        )
        is_superseded = F.expr(
            " AND ".join([*key_conditions, "stored.load < patch.load"])
        )
        patch_paths = self._paths(table, slots, patches=True)
        # Rows in a table's latest patch cannot be superseded, so they bypass the anti join.
        latest_patch = () if table.date_column else patch_paths[-1:]
        scans = self._scans(table, slots, skipped=latest_patch)
        stored_df = _filter_by_keys(reduce(DataFrame.unionByName, scans), table, keys)
        patches_df = self._scan(table, patch_paths)
        if keys and keys.column in table.patch_key:
            patches_df = _filter_by_keys(patches_df, table, keys)
        current_df = stored_df.alias("stored").join(
            patches_df.alias("patch"), is_superseded, "left_anti"
        )
        if not latest_patch:
            return current_df
        return current_df.unionByName(
            _filter_by_keys(self._scan(table, latest_patch), table, keys)
        )

    def _replace(
        self,
        table: Table,
        rows: DataFrame,
        dates: Collection[date],
        gather: bool,
        suffix: str = "",
    ) -> None:
        with self.transaction():
            folder, slots = self._write(table, rows, suffix, gather)
            folders_by_slot = {str(day): [] for day in dates} | {
                slot: [folder] for slot in slots
            }
            self._manifest["folders"].setdefault(table.name, {}).update(folders_by_slot)

    def _add(
        self,
        table: Table,
        rows: DataFrame,
        suffix: str,
        merge: bool,
        compactor: Compactor = None,
    ) -> list[str]:
        with self.transaction():
            folders = self._manifest["folders"].setdefault(table.name, {})
            folder, slots = self._write(table, rows, suffix)
            for slot in slots:
                base_folders = [ADOPTED] if self._may_be_adopted(table, slot) else []
                folders[slot] = [*folders.get(slot, base_folders), folder]
            if merge:
                fragmented_slots = [
                    slot for slot in slots if len(folders[slot]) > MAX_FOLDERS_PER_DATE
                ]
                self._merge(table, fragmented_slots, compactor)
        return slots

    def _merge(
        self, table: Table, slots: list[str], compactor: Compactor = None
    ) -> None:
        if slots:
            dates = list(map(date.fromisoformat, slots)) if table.date_column else None
            df = self.read(table, dates)
            self.replace(table, compactor(df) if compactor else df)

    def _write(
        self, table: Table, rows: DataFrame, suffix: str = "", gather: bool = True
    ) -> tuple[str, list[str]]:
        """Write rows to a new folder, and return its name and the slots written."""
        write_id = f"{self.version + 1:09d}_{next(self._writes):09d}"
        folder = f"load={write_id}_{uuid.uuid4().hex[:12]}{suffix}"
        path = f"{self.root}/{table.name}/{folder}"
        rows = conform_to_schema(rows, table)
        date_cols = [table.date_column] if table.date_column else []
        if date_cols and gather:
            # Rebalancing writes a small partition as one file and splits a large one across tasks.
            rows = rows.hint("rebalance", *date_cols)
        partition_cols = date_cols
        extra_sort_cols = []
        options = get_lookup_write_options(self.spark, table)
        if suffix == _SPANS:
            rows = rows.withColumn(
                _SPAN, F.floor(F.unix_date(table.date_column) / _SPAN_DAYS)
            )
            rows = rows.drop(*table.derived())
            partition_cols = [_SPAN]
            extra_sort_cols = date_cols
            options["parquet.compression.codec.zstd.level"] = _SPAN_COMPRESSION_LEVEL
        if table.lookup_keys:
            lookup_key = table.lookup_keys[0]
            rows = rows.withColumn(BUCKET, compute_bucket(lookup_key))
            rows = rows.sortWithinPartitions(
                *partition_cols, BUCKET, lookup_key, *extra_sort_cols
            )
        rows.write.options(**options).partitionBy(partition_cols).parquet(
            path, compression=COMPRESSION
        )
        if not date_cols:
            return folder, [_UNPARTITIONED_SLOT]
        if suffix == _SPANS:
            date_rows = (
                self._scan(table, (path,)).select(*date_cols).distinct().collect()
            )
            return folder, sorted(str(day) for (day,) in date_rows)
        return folder, [
            _get_partition_value(name) for name in files.list_names(self.spark, path)
        ]


def _filter_by_keys(df: DataFrame, table: Table, keys: KeyFilter | None) -> DataFrame:
    if keys is None:
        return df
    is_sort_key = keys.column in table.lookup_keys[:1]
    return keys.narrow(df.where(keys.in_buckets()) if is_sort_key else df)


def _get_span_folder(slot: str) -> str:
    return f"{_SPAN}={(date.fromisoformat(slot) - date(1970, 1, 1)).days // _SPAN_DAYS}"


def _get_partition_value(partition_folder: str) -> str:
    return partition_folder.partition("=")[2]
