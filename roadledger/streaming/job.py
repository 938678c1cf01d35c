"""Base classes for streaming jobs, with checkpointing and exactly-once micro-batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from roadledger.sinks.journal import TableSet
from roadledger.sinks.parquet import write_table
from roadledger.workspace import cached, scratch_scope


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and all its output in `folder`.

    When restarted with the same folder, the job resumes from its checkpoint. Spark replays at most one
    micro-batch on restart, so applying a batch must be idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan, before `foreachBatch`."""
        return stream_df

    @abstractmethod
    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the stored results with one micro-batch of the prepared stream."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""

    def _quarantine(self, df: DataFrame, batch_id: int) -> None:
        write_table(df, f"{self._folder}/quarantine/batch={batch_id}")

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self._apply(batch_df, batch_id)

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every `interval`. With no interval, process the available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self._prepare(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._on_batch)
            .trigger(**trigger)
        )
        return writer.option("checkpointLocation", f"{self._folder}/checkpoint").start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start(stream_df).awaitTermination()
        return self.read()


class MergeSpec(NamedTuple):
    """A table's schema and the `combine` function that merges rows across batches into one row per key."""

    schema: StructType
    combine: Callable[[DataFrame], DataFrame]


class IncrementalMergeJob(StreamJob):
    """A streaming job that maintains merge-on-read tables from per-batch deltas.

    Each micro-batch appends only its delta instead of rewriting the whole table. The parts are merged
    on read and compacted every `max_parts` batches.
    """

    folds: dict[str, MergeSpec]

    def __init__(self, spark: SparkSession, folder: str, max_parts: int = 32):
        super().__init__(spark, folder)
        self._tables = TableSet(
            spark, folder, {name: spec.schema for name, spec in self.folds.items()}
        )
        self._max_parts = max_parts

    @abstractmethod
    def _contribution(self, batch_df: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        """Return the rows that a micro-batch adds to each table, keyed by table name."""

    def _table(self, name: str) -> DataFrame:
        df = self._tables.read(name)
        return (
            self.folds[name].combine(df) if len(self._tables.folders(name)) > 1 else df
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            if batch_id <= self._tables.note("batch", -1):
                # Stateful operators commit their state only when the batch is consumed, even on a replay.
                batch_df.count()
                return
            overwrites, appends = {}, {}
            for name, delta_df in self._contribution(batch_df, batch_id).items():
                schema, combine = self.folds[name]
                delta_df = delta_df.select(*schema.names)
                if len(self._tables.folders(name)) < self._max_parts:
                    appends[name] = combine(delta_df)
                else:
                    overwrites[name] = combine(delta_df.union(self._tables.read(name)))
            self._tables.commit(overwrites, appends, batch=batch_id)
