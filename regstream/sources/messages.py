"""Message-topic sources, batch and streaming.

With ``fmt='kafka'`` the options go straight to Spark's Kafka source
(``kafka.bootstrap.servers``, ``subscribe``, ``startingOffsets`` ...).  With a
file format the topic's stand-in is a folder of files holding the same envelope
columns; a stream over it picks up new files as they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regstream.schemas import DEFAULT_TOPIC, MESSAGE_ENVELOPE


def read_messages(spark: SparkSession, path: str | None = None, fmt: str = "parquet",
                  topic: str | None = DEFAULT_TOPIC, **options: str) -> DataFrame:
    """Batch read of a topic from its earliest message; ``topic=None`` keeps every topic."""
    reader = spark.read.format(fmt).options(**options)
    if fmt != "kafka":
        reader = reader.schema(MESSAGE_ENVELOPE)
    df = reader.load(path) if path is not None else reader.load()
    return df.where(F.col("topic") == topic) if topic is not None else df


def read_message_stream(spark: SparkSession, path: str | None = None, fmt: str = "parquet",
                        topic: str | None = DEFAULT_TOPIC, **options: str) -> DataFrame:
    """Subscribe to a topic from its earliest message and yield raw messages as a stream.

    For Kafka pass ``subscribe`` and ``startingOffsets='earliest'`` in options.
    For a file stand-in pass the folder as ``path`` (and ``pathGlobFilter`` to
    pick the message files among others).  Failing to create the source raises.
    """
    reader = spark.readStream.format(fmt).options(**options)
    if fmt != "kafka":
        reader = reader.schema(MESSAGE_ENVELOPE)
    df = reader.load(path) if path is not None else reader.load()
    return df.where(F.col("topic") == topic) if topic is not None else df


def peek_messages(messages: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` messages as a console consumer reading from the beginning shows them.

    Ordered by (timestamp, partition, offset); the value is shown as UTF-8 text
    with invalid bytes replaced.
    """
    first = messages.orderBy("timestamp", "partition", "offset").limit(n)
    return first.select(
        F.row_number().over(_rank_window()).cast("int").alias("rank"),
        "partition", "offset", "timestamp",
        F.make_valid_utf8(F.col("value").cast("string")).alias("value"),
    )


def _rank_window():
    from pyspark.sql import Window
    return Window.orderBy("timestamp", "partition", "offset")
