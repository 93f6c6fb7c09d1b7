"""Batch reads of the service's tables from a data folder, with fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regstream.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of ``data_dir`` with its declared schema (when it has one)."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def scan_table(spark: SparkSession, path: str, schema=None, fmt: str = "parquet",
               view: str | None = None, **options: str) -> DataFrame:
    """Expose a stored table to analytical queries, optionally as a temporary view.

    The format is a parameter so that other table formats or connectors can be
    selected by name and options.
    """
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(path)
    if view:
        df.createOrReplaceTempView(view)
    return df


def register_views(spark: SparkSession, data_dir: str, names: list[str]) -> dict[str, DataFrame]:
    """Register each named input table as a temporary view of the same name."""
    frames = {}
    for name in names:
        frames[name] = read_table(spark, data_dir, name)
        frames[name].createOrReplaceTempView(name)
    return frames
