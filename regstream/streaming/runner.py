"""Starting, bounding and reading back streaming queries."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from regstream.session import path_exists
from regstream.sources.tables import table_path


def table_stream(spark: SparkSession, data_dir: str, name: str, schema, **options: str) -> DataFrame:
    """Stream one table of a data folder, stored as a file or as a folder of part files.

    New part files are picked up as they land.
    """
    # Spark takes a plain stream path for a folder; a pattern may match a file or a folder.
    path = table_path(data_dir, name)
    return spark.readStream.schema(schema).options(**options).parquet(f"{path[:-1]}[{path[-1]}]")


def run(writer: DataStreamWriter, path: str | None = None, bounded: bool = True) -> StreamingQuery:
    """Start a query; a bounded run processes everything available, then stops.

    A failed batch raises here instead of being lost in a background thread.
    """
    if bounded:
        writer = writer.trigger(availableNow=True)
    query = writer.start(path) if path is not None else writer.start()
    if bounded:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def batch_log_writer(path: str):
    """foreachBatch function that appends each batch's rows to a log with their batch id.

    With update output mode the log holds every emitted version of each result
    row; ``latest_versions`` reads back the final state.  A batch delivered
    twice writes the same rows under the same id, which the read collapses.
    Batches of a later start win over all earlier ones: after a new checkpoint
    their ids begin at 0 again.
    """
    started = time.time_ns()

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.struct(F.lit(started).alias("started"), F.lit(batch_id).cast("long").alias("id"))) \
             .write.mode("append").parquet(path)
    return write


def latest_versions(spark: SparkSession, path: str, key: list[str], schema=None) -> DataFrame:
    """Latest emitted version of each key from a batch log."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    log = reader.parquet(path)
    cols = [c for c in log.columns if c not in key and c != "_batch"]
    return (log.groupBy(*key)
            .agg(F.max_by(F.struct(*cols), F.col("_batch")).alias("_v"))
            .select(*key, "_v.*"))


def batch_rows(spark: SparkSession, path: str, schema) -> DataFrame:
    """All rows of a batch log, those of a repeated batch once; no rows without a log."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    log = spark.read.parquet(path)
    # One row per micro-batch.
    last = log.groupBy("_batch.id").agg(F.max("_batch.started").alias("started"))
    return (log.join(F.broadcast(last), (F.col("_batch.id") == last["id"]) & (F.col("_batch.started") == last["started"]))
            .drop("_batch", "id", "started"))
