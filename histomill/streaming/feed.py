"""Shared streaming utilities: a Parquet file source with append and upsert sinks."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from histomill.sources import schemas
from histomill.sources.upsert_table import UpsertTable
from histomill.workspace import SHUFFLE_PARTITIONS, task_slots

# Takes a micro-batch and the table state before that batch, and returns the rows to upsert.
BatchFinaliser = Callable[[DataFrame, DataFrame], DataFrame]

_START_LOCK = Lock()


@dataclass(frozen=True)
class LiveTable:
    """An output table and the streaming queries that update it."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def wait(self) -> DataFrame:
        """Block until the queries terminate and return the table. If one fails, all are stopped."""
        try:
            running = self.queries
            while running:
                running = [
                    query for query in running if not query.awaitTermination(timeout=1)
                ]
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        """Stop all queries. Restarting with the same output folder resumes from the checkpoint."""
        for query in self.queries:
            query.stop()


@dataclass(frozen=True)
class Feed:
    """Streams Parquet files from `inbox`, writing results and checkpoints to `output_folder`.

    Without an `interval`, a stream processes all available data and stops, which suits scheduled
    jobs. There are no watermarks, so late data is never dropped. `state_partitions` cannot be
    changed after the first start; its default depends on the cluster size.
    """

    spark: SparkSession
    inbox: str
    output_folder: str
    files_per_batch: int | None = None
    interval: str | None = None
    state_partitions: int | None = None

    def read(self, table: str) -> DataFrame:
        """Read the input files as a stream, using the declared schema of a study table."""
        reader = self.spark.readStream.schema(schemas.TABLES[table])
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.inbox, recursiveFileLookup=True)

    def append(self, df: DataFrame, name: str) -> LiveTable:
        """Append to a Parquet table. The file sink's metadata log ensures exactly-once writes."""
        path = f"{self.output_folder}/{name}"
        query = self._start(df.writeStream.format("parquet").option("path", path), name)
        return LiveTable(
            [query], lambda: self.spark.read.schema(df.schema).parquet(path)
        )

    def upsert(
        self,
        df: DataFrame,
        name: str,
        keys: Sequence[str],
        finish: BatchFinaliser | None = None,
        schema: str | None = None,
    ) -> LiveTable:
        """Upsert each micro-batch, first transforming it with `finish` if given.

        Each batch is committed under its batch ID and only reads earlier versions, so replays
        after a restart are idempotent. `schema` is the output schema of `finish`.
        """
        path = f"{self.output_folder}/{name}"
        table = UpsertTable(self.spark, path, schema or df.schema.toDDL(), keys)

        def upsert_batch(batch: DataFrame, batch_id: int) -> None:
            table.upsert(
                finish(batch, table.read(before=batch_id)) if finish else batch,
                batch_id,
            )

        query = self._start(
            df.writeStream.outputMode("update").foreachBatch(upsert_batch), name
        )
        return LiveTable([query], table.read)

    def _start(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint = f"{self.output_folder}/checkpoints/{name}"
        # A query copies the session config on start, so the setting can be restored immediately.
        with _START_LOCK:
            original_partitions = self.spark.conf.get(SHUFFLE_PARTITIONS)
            self.spark.conf.set(
                SHUFFLE_PARTITIONS, self.state_partitions or task_slots(self.spark)
            )
            try:
                return (
                    writer.option("checkpointLocation", checkpoint)
                    .trigger(**trigger)
                    .start()
                )
            finally:
                self.spark.conf.set(SHUFFLE_PARTITIONS, original_partitions)


def deduplicate_stream(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row seen for each key. Only the keys are held in the state store.

    Unlike in batch mode, streaming ``dropDuplicates`` has no map-side aggregation, so a heavily
    duplicated key would skew one task. Each Arrow batch is therefore deduplicated first.
    """
    keys = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "_row", [np.arange(len(batch))]
            )
            first_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].to_numpy())

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(keys)
