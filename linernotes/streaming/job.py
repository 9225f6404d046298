"""Shared components of the streaming jobs: the file source, deduplication and the sink.

Each micro-batch appends its changes to a ``TableStore``, and changes are merged on read, so a
batch's cost depends on its own size rather than the table's. Pages can arrive days late and must
still be processed, so no job sets a watermark.
"""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from linernotes.sources.filesystem import SharedPath
from linernotes.sources.scratch import scratch_scope
from linernotes.sources.store import Draft, Snapshot, TableStore

BATCH_LIMIT_OPTIONS = {"maxBytesPerTrigger": str(64 * 2**30)}


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    options: Mapping[str, str] = BATCH_LIMIT_OPTIONS,
) -> DataFrame:
    """Read a directory of Parquet files, or a single Parquet file, as a stream."""
    if SharedPath(spark, path).is_file():
        # The file source only accepts directories and globs, so convert the file path to a glob.
        directory, _, filename = path.rpartition("/")
        path = f"{directory or '.'}/{{{re.escape(filename)}}}"
    return spark.readStream.schema(schema).options(**options).parquet(path)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch in which it first arrives.

    ``dropDuplicates`` would shuffle every duplicate of a row to the task that holds its state,
    whereas an aggregation combines duplicates before the shuffle. In a streaming query,
    ``current_timestamp`` is the micro-batch timestamp, even on replay, so a row is new when its
    minimum and maximum timestamps are equal.
    """
    return (
        stream_df.withColumn("_batch", current_timestamp())
        .groupBy(*stream_df.columns)
        .agg((F.min("_batch") == F.max("_batch")).alias("_new"))
        .filter("_new")
        .drop("_new")
    )


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that writes each micro-batch to a ``TableStore`` exactly once.

    ``add_batch`` appends a batch's changes to a draft. ``merge`` reduces the changes of the main
    ``table`` to rows of the same schema, which can be merged again with other changes.
    ``present`` transforms the merged rows into the result. Tables are compacted to keep at most
    ``compact_after`` directories each. The checkpoint is stored under the store's root.
    """

    rows: DataFrame
    store: TableStore
    add_batch: Callable[[DataFrame, Draft], None]
    table: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    present: Callable[[DataFrame], DataFrame] | None = None
    compact_after: int = 32

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint. Without an ``interval``, process available input and stop."""
        snapshot, checkpoint_path = (
            self.store.current(),
            f"{self.store.root}/_checkpoint",
        )
        if (
            snapshot.version
            and not SharedPath(self.store.spark, checkpoint_path).exists()
        ):
            raise FileNotFoundError(
                f"{checkpoint_path} is gone, so the stored output cannot be resumed"
            )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            nonlocal snapshot
            snapshot = self._store_batch(snapshot, batch_df, batch_id)

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.rows.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .foreachBatch(process_batch)
            .start()
        )

    def run(self, interval: str | None = None) -> DataFrame:
        """Start the query, wait for it to terminate, and return the result."""
        self.start(interval).awaitTermination()
        return self.result()

    def merged(self) -> DataFrame:
        """Return the current merged rows of the job's main table."""
        changes_df = self.store.current().read(self.table)
        return self.merge(changes_df) if self.merge else changes_df

    def result(self) -> DataFrame:
        """Return the result as of the last committed micro-batch. Safe to read while the job runs."""
        return self.present(self.merged()) if self.present else self.merged()

    def _store_batch(
        self, snapshot: Snapshot, batch_df: DataFrame, batch_id: int
    ) -> Snapshot:
        if batch_id <= snapshot.last_batch:
            # This replayed batch is already committed, but must still run to rebuild its state.
            batch_df.write.format("noop").mode("append").save()
            return snapshot
        with scratch_scope(), self.store.publish(snapshot) as draft:
            self.add_batch(batch_df, draft)
            for table_name in self.store.schemas:
                if len(draft.paths(table_name)) > self.compact_after:
                    draft.compact(
                        table_name, self.merge if table_name == self.table else None
                    )
            draft.last_batch = batch_id
        return draft
