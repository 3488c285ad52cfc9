"""Shared streaming plumbing: file sources, run-to-completion triggers, replay-safe writes.

Micro-batch outputs written from ``foreachBatch`` are keyed by the batch id
(a partition ``batch_id=N`` overwritten as a whole), so a batch replayed after
a restart rewrites its own output instead of adding to it.  Readers combine the
parts, so no batch rewrites what earlier ones wrote.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clickcredit.session import exists


#: State grows with all that has arrived, so it is kept on disk, with a bounded part of it in memory.
STATE = {"spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
         "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true"}


def read_stream(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """A Parquet file stream with a fixed schema; ``max_files`` may bound the new files of a micro-batch."""
    reader = spark.readStream.schema(schema)
    return (reader.option("maxFilesPerTrigger", max_files) if max_files else reader).parquet(path)


def run_to_completion(writer, checkpoint: str) -> None:
    """Start a stream writer that processes everything available now, and wait for it.

    A stream takes its settings from the session when it starts; the session has its own back after that.
    """
    conf = SparkSession.active().conf
    before = {key: conf.get(key, None) for key in STATE}
    for key, value in STATE.items():
        conf.set(key, value)
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)
    query.awaitTermination()


def run_batches(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Run ``handle(batch, batch_id)`` on every micro-batch available now."""
    run_to_completion(stream.writeStream.foreachBatch(handle), checkpoint)


def write_batch_part(df: DataFrame, path: str, batch_id: int, *by: str) -> None:
    """Write one micro-batch's output as partition ``batch_id``, replacing a replayed copy.

    Partitioned further ``by`` columns, later batches read only the parts that they touch.
    """
    df.write.mode("overwrite").partitionBy(*by).parquet(f"{path}/batch_id={batch_id}")


def read_parts(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All micro-batch outputs written under ``path`` (empty before the first batch)."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
