"""Stream plumbing: file-stream sources, idempotent batch sinks and running to completion."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnsheet.sources.fs import committed, is_dir, list_names

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

FILES_PER_BATCH = 1000


def landing_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """A parquet landing table (a file or a folder of files) read as a stream, newest files last.

    A backlog is worked off in batches of ``files_per_batch`` files, 1000 unless given.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch or FILES_PER_BATCH)
    if not is_dir(spark, path):
        # a single-file table: stream its folder, filtered to that file name
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def batch_path(sink: str, batch_id: int) -> str:
    return os.path.join(sink, f"batch_id={batch_id}")


def write_batch(df: DataFrame, sink: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's rows into its own folder, replacing an earlier attempt."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(batch_path(sink, batch_id))


def committed_batches(spark: SparkSession, sink: str, before: int | None = None) -> list[int]:
    ids = []
    for name in list_names(spark, sink):
        if name.startswith("batch_id=") and name[9:].isdigit():
            i = int(name[9:])
            if (before is None or i < before) and committed(spark, batch_path(sink, i)):
                ids.append(i)
    return sorted(ids)


def read_sink(spark: SparkSession, sink: str, schema, before: int | None = None) -> DataFrame:
    """Rows of the committed batches (those before ``before`` when given), with their batch_id.

    The sink is read as one dataset partitioned by batch_id, so ``before`` prunes partitions. A
    batch starts only after the one before it is committed, so at most the newest folder is left
    out as unfinished.
    """
    from pyspark.sql import types as T
    base = spark.createDataFrame([], schema).schema if isinstance(schema, str) else schema
    full = T.StructType(base.fields + [T.StructField("batch_id", T.IntegerType())])
    done = committed_batches(spark, sink, before)
    if not done:
        return spark.createDataFrame([], full)
    return spark.read.schema(full).option("basePath", sink).parquet(sink).where(F.col("batch_id") <= done[-1])


def run_to_completion(stream: DataFrame, on_batch: Callable[[DataFrame, int], None], checkpoint: str,
                      output_mode: str = "append", max_batches: int | None = None) -> None:
    """Process everything available, then stop; with ``max_batches`` stop early (a simulated stop)."""
    spark = stream.sparkSession
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) != STATE_STORE:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if max_batches is None:
        query = writer.foreachBatch(on_batch).trigger(availableNow=True).start()
        query.awaitTermination()
        return
    seen = []

    def limited(df: DataFrame, batch_id: int) -> None:
        if len(seen) < max_batches:
            on_batch(df, batch_id)
        seen.append(batch_id)
        if len(seen) >= max_batches:
            raise StopStream()

    query = writer.foreachBatch(limited).trigger(processingTime="0 seconds").start()
    try:
        query.awaitTermination()
    except Exception as error:
        if "StopStream" not in str(error):
            raise
    finally:
        query.stop()


class StopStream(Exception):
    """Raised inside a batch to stop a stream on purpose (used to test restarts)."""
