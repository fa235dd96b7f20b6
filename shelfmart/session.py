"""SparkSession setup for the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a UTC SparkSession, leaving master and resources to ``spark-submit`` unless provided.

    The library itself works in any session: no result depends on these settings.
    """
    builder = (
        SparkSession.builder.appName("shelfmart")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        .config("spark.ui.enabled", "false")
        # Recording the Python call site of each column costs more than planning a small query.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # One load overflows the default 100-entry codegen cache, limiting reuse by the next load.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        # By default, listing more than 32 date partitions launches a separate Spark job.
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "512")
        .config(map=dict(extra_conf or {}))
    )
    return (builder.master(master) if master else builder).getOrCreate()
