"""Base class for streaming jobs: file sources, checkpointing and exactly-once micro-batches.

A correction may arrive weeks late, so no watermark could safely evict state. The jobs therefore
keep their state in date-partitioned tables instead of on the executors, and each batch writes
only its changes.
"""

from abc import ABC, abstractmethod
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from shelfmart.schemas import Table
from shelfmart.sources.scratch import scratch_scope
from shelfmart.sources.store import TableStore


class ProgressMismatch(Exception):
    """The checkpoint does not match the committed tables, so rows could be double-counted."""


class StreamJob(ABC):
    """Incrementally updates tables under ``root`` from Parquet files.

    Files in ``<landing_dir>/<input name>`` must appear atomically and never be modified afterwards.
    """

    inputs: tuple[Table, ...]
    store_type: type[TableStore] = TableStore
    # Whether the job is idempotent: reapplying rows does not change the result.
    ignores_repeats = False

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = self.store_type(spark, root)
        self.progress_folder = f"{self.store.root}/progress"

    @abstractmethod
    def apply(self, batch_df: DataFrame) -> None:
        """Update the tables with a micro-batch of rows from any of the inputs."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result committed so far."""

    def start(
        self,
        landing_dir: str,
        interval: str | None = None,
        max_files: int | None = None,
    ) -> StreamingQuery:
        """Start the query from its checkpoint, reading up to ``max_files`` per table and batch.

        With a trigger ``interval`` such as ``"5 minutes"`` the query keeps running. Without one it
        stops once all available files have been processed.
        """
        # By default Spark would skip a new file whose modification time is more than a week old.
        reader = self.spark.readStream.options(
            recursiveFileLookup=True, maxFileAge="36500d"
        )
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        source_df = self.arrivals(reader, landing_dir)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            source_df.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", self.progress_folder)
            .trigger(**trigger)
            .start()
        )

    def arrivals(self, reader: DataStreamReader, landing_dir: str) -> DataFrame:
        """Union all inputs into a single streaming DataFrame."""
        streams = (
            reader.schema(t.ddl).parquet(f"{landing_dir}/{t.name}") for t in self.inputs
        )
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), streams)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a batch with exactly-once semantics, even if Spark replays it after a restart.

        An idempotent job (``ignores_repeats``) applies every batch, so it also tolerates losing its
        checkpoint. Other jobs commit the query ID and batch ID atomically with their writes, skip
        a replay of that batch, and reject any other batch except the next in sequence.
        """
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch_scope(), self.store.transaction():
            properties = self.store.properties
            if not self.ignores_repeats and "last_batch_id" in properties:
                batch_id_delta = batch_id - properties["last_batch_id"]
                if properties.get(
                    "query_id", query_id
                ) != query_id or batch_id_delta not in (0, 1):
                    raise ProgressMismatch(
                        f"batch {batch_id} does not follow the last one applied to "
                        f"{self.store.root}; restore its progress folder or start in a new folder"
                    )
                if batch_id_delta == 0:
                    return
            self.apply(batch_df)
            properties.update(query_id=query_id, last_batch_id=batch_id)
