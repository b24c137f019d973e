"""File stream sources and helpers for starting streaming queries."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from tabflow.execution import session_settings
from tabflow.schema import require_columns
from tabflow.sources.lines import read_lines
from tabflow.sources.scratch import scratch_scope

# Rows can arrive arbitrarily late, so state never expires and must be kept on disk, not on the heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint and trigger configuration for a streaming query.

    Without an ``interval`` (such as ``"5 minutes"``) the query processes all available data and
    stops, which suits scheduled runs. The checkpoint must be on shared storage. It permanently fixes
    the number of state ``partitions``, which defaults to the session's shuffle partition count.
    """

    checkpoint_path: str
    interval: str | None = None
    partitions: int | None = None

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        """Start the query, or resume it if the checkpoint exists."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.option("checkpointLocation", f"{self.checkpoint_path}/query")
        settings = {
            key: spark.conf.get(key, default)
            for key, default in _ROCKSDB_STATE_CONF.items()
        }
        if self.partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.partitions)
        # A query copies the session's settings on start, so it is safe to restore them afterwards.
        with session_settings(spark, settings):
            return writer.trigger(**trigger).start()

    def for_each_batch(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a ``foreachBatch`` query that cleans up scratch tables after each micro-batch.

        The last batch is replayed after a failure, so ``process_batch`` must be idempotent.
        """

        def process_in_scope(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(batch_df.sparkSession):
                process_batch(batch_df, batch_id)

        writer = stream_df.writeStream.outputMode(mode).foreachBatch(process_in_scope)
        return self.start(stream_df.sparkSession, writer)


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory.

    Fails fast if existing files lack a declared column, which would otherwise be read as all nulls.
    """
    stream_df = (
        _stream_reader(spark, files_per_batch)
        .schema(schema)
        .parquet(folder, recursiveFileLookup=True)
    )
    try:
        require_columns(
            spark.read.parquet(folder, recursiveFileLookup=True),
            stream_df.columns,
            folder,
        )
    except AnalysisException as error:
        is_source_empty = error.getCondition() == "UNABLE_TO_INFER_SCHEMA"
        if not is_source_empty:
            raise
    return stream_df


def read_csv_line_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw lines from CSV files arriving in a directory. Files are never split across batches."""
    return read_lines(_stream_reader(spark, files_per_batch), folder)


def deduplicate_stream(stream_df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Drop duplicates by key, however late they arrive. Only the keys are kept in state.

    Streaming deduplication shuffles all duplicates of a row to one task. Each Arrow batch is
    deduplicated before the shuffle, so a hot key cannot stall a micro-batch.
    """
    keys = list(key_columns)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_row", [np.arange(len(batch))]
            )
            first_rows = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].combine_chunks())

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        keys
    )


def _stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # By default Spark skips files over a week older than the newest one, which could drop late files.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
