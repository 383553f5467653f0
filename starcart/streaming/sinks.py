"""Streaming sources and sinks.

Every stream checkpoints its progress to shared storage. When restarted with the same directories,
it resumes where it stopped without losing or duplicating rows.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from starcart.session import off_heap_state
from starcart.sources import files
from starcart.sources.keyed_table import KeyedTable
from starcart.streaming.period_log import BATCH_NO, PeriodLog


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive in ``folder``, using an explicit schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


@dataclass(frozen=True)
class Sink:
    """The output location, checkpoint location and trigger of a streaming job.

    Attributes:
        table_dir: directory of the job's output table.
        checkpoint_dir: directory for the job's progress and state.
        every: processing-time trigger interval, such as ``"1 minute"``. If unset, the job
            processes all available data and then stops.
    """

    table_dir: str
    checkpoint_dir: str
    every: str | None = None

    def beside(self, suffix: str) -> "Sink":
        """Return a sink for a secondary output table of the same job."""
        return replace(
            self,
            table_dir=f"{self.table_dir.rstrip('/')}_{suffix}",
            checkpoint_dir=files.join(self.checkpoint_dir, suffix),
        )

    def append(self, df: DataFrame) -> StreamingQuery:
        """Append a stream to a Parquet table. Spark's metadata log hides uncommitted batches."""
        return self._writer(df).format("parquet").start(self.table_dir)

    def upsert(
        self, changes: DataFrame, open_table: Callable[[SparkSession, str], KeyedTable]
    ) -> StreamingQuery:
        """Upsert each batch's changed rows into a keyed table. Replaying a batch is idempotent."""
        table = open_table(changes.sparkSession, self.table_dir)
        return self._start(changes, lambda batch_df, _: table.merge(batch_df))

    def append_once(self, df: DataFrame, batch_no: int) -> None:
        """Write a batch as one partition of the table, unless an earlier attempt already did."""
        partition_dir = files.join(self.table_dir, f"{BATCH_NO}={batch_no}")
        if not files.exists(df.sparkSession, partition_dir):
            with files.staged(
                df.sparkSession, partition_dir, replace=False
            ) as staging_dir:
                df.write.parquet(staging_dir)

    def log(self, name: str, template_df: DataFrame) -> PeriodLog:
        """Return a state log in the checkpoint directory, with the schema of ``template_df``."""
        return PeriodLog(
            template_df.sparkSession,
            files.join(self.checkpoint_dir, name),
            template_df.schema,
        )

    def for_each_batch(
        self, changes: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Call ``process_batch`` with each batch and its number. A failure may cause a replay.

        The batch is cached, so it is computed once however often ``process_batch`` reads it.
        """

        def process_cached_batch(batch_df: DataFrame, batch_no: int) -> None:
            try:
                process_batch(batch_df.persist(), batch_no)
            finally:
                batch_df.unpersist()

        return self._start(changes, process_cached_batch)

    def _start(
        self, changes: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        with off_heap_state(changes.sparkSession):
            return (
                self._writer(changes)
                .outputMode("update")
                .foreachBatch(process_batch)
                .start()
            )

    def _writer(self, df: DataFrame) -> DataStreamWriter:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        checkpoint_location = files.join(self.checkpoint_dir, "progress")
        return df.writeStream.option("checkpointLocation", checkpoint_location).trigger(
            **trigger
        )
