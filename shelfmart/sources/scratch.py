"""Materialize intermediate tables in the cluster's shared folder, so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfmart.sources.files import TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Codes and computed prices rarely repeat, so Snappy, which relies on repeats, compresses them poorly.
COMPRESSION = "zstd"

_local_folders: dict[str, str] = {}
_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder all executors can reach"
        )
    if (app_id := sc.applicationId) not in _local_folders:
        temp_folder = TemporaryFolder(
            spark, f"file:{tempfile.gettempdir()}", "shelfmart"
        )
        _local_folders.setdefault(app_id, temp_folder.path)
    return _local_folders[app_id]


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder that lasts until the enclosing ``scratch_scope`` or the application ends."""
    folder = TemporaryFolder(spark, get_shared_folder(spark), f"shelfmart-{purpose}")
    if (scope := _scope.get()) is not None:
        scope.push(folder)
    return folder.path


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch space and read it back.

    This truncates the lineage like a checkpoint, but computes the rows only once, gives the
    optimizer accurate size statistics and allows column pruning. It also lets adaptive query
    execution split a skewed key in a downstream join, which it cannot do when the input comes
    directly from an aggregation on that key.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(spark, "rows")
    df.write.mode("append").parquet(folder, compression=COMPRESSION)
    return spark.read.schema(df.schema).parquet(folder)


def materialize_with_metrics(
    df: DataFrame, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and compute SQL aggregate metrics in the same pass.

    Metrics are observed in the final stage, where task retries are not double-counted.
    """
    observation = Observation()
    aggregates = (F.expr(aggregate).alias(name) for name, aggregate in metrics.items())
    return materialize(df.observe(observation, *aggregates)), observation.get


def materialize_with_dates(
    df: DataFrame, condition: str = "true"
) -> tuple[DataFrame, list[date]]:
    """Materialize a DataFrame and collect the sorted collection dates of matching rows."""
    dates_expr = (
        f"array_join(collect_set(if({condition}, string(collection_date), NULL)), ' ')"
    )
    df, metrics = materialize_with_metrics(df, days=dates_expr)
    return df, sorted(map(date.fromisoformat, metrics["days"].split()))


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the block when it exits.

    Intended for jobs that write their results: DataFrames backed by these folders must not be used
    outside the block.
    """
    with ExitStack() as scope:
        token = _scope.set(scope)
        try:
            yield
        finally:
            _scope.reset(token)
