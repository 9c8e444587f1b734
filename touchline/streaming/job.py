"""Base class for streaming jobs with an input directory, a checkpoint and an output table."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from touchline.schemas import TABLE_SCHEMAS
from touchline.session import is_local
from touchline.settings import DEFAULTS, Settings
from touchline.sources.files import HadoopFileSystem
from touchline.sources.scratch import scratch_scope

# State never expires, so store it on disk rather than on the executor heap.
_ROCKSDB_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """Processes new files under ``inbox`` exactly once, storing its checkpoint and tables under ``root``.

    A new job with the same ``root`` resumes from the checkpoint, regardless of why the previous run stopped.
    """

    def __init__(
        self, spark: SparkSession, inbox: str, root: str, settings: Settings = DEFAULTS
    ) -> None:
        self.spark = spark
        self.inbox = inbox
        self.root = root
        self.settings = settings

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Build the stream writer, including its sink."""

    @abstractmethod
    def result(self) -> DataFrame | None:
        """Return the output table, or None before the first micro-batch."""

    def start(self, **trigger_options: object) -> StreamingQuery:
        """Start the streaming query with optional trigger options, e.g. ``processingTime="1 minute"``."""
        writer = self.writer().option("checkpointLocation", f"{self.root}/checkpoint")
        defaults = dict(_ROCKSDB_STATE_STORE_CONFIG)
        if is_local(self.spark):
            # Each shuffle partition has its own state store, and Spark's default of 200 is sized for a cluster.
            defaults["spark.sql.shuffle.partitions"] = str(
                self.spark.sparkContext.defaultParallelism
            )
        with _apply_config_defaults(self.spark, defaults):
            return (
                writer.trigger(**trigger_options) if trigger_options else writer
            ).start()

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()

    def each_batch(
        self, stream_df: DataFrame, sink: Callable[[int, DataFrame], None]
    ) -> DataStreamWriter:
        """Pass each micro-batch's ID and DataFrame to ``sink``, which must be idempotent as batches can be replayed."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                sink(batch_id, batch_df)

        return stream_df.writeStream.foreachBatch(process_batch)

    def arrivals(self, table_name: str) -> DataFrame:
        """Stream Parquet files from ``<inbox>/<table_name>`` using the table's declared schema."""
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[table_name]).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(self.watched(table_name))

    def watched(self, *path_parts: str) -> str:
        """Return a directory under ``inbox``, creating it if needed so the stream can start before any file arrives."""
        input_dir = "/".join([self.inbox, *path_parts])
        HadoopFileSystem(self.spark, input_dir).make_folder(input_dir)
        return input_dir


@contextmanager
def _apply_config_defaults(
    spark: SparkSession, defaults: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A streaming query copies the config when it starts."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
