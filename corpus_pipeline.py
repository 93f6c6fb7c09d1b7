"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it left and returns documents
with the same columns; the last returns where their tokens lie in the sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regstream.llm.common import stored
from regstream.llm.fertility import score_quality
from regstream.llm.mixing import cycled_weights, mix_sources, taken_texts
from regstream.llm.packing import pack_documents
from regstream.llm.secret_scan import scan_secrets
from regstream.llm.simhash import near_duplicates
from regstream.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return score_quality(docs, docs.columns).where("kept").select("doc.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and of repeated rows.

    Groups are found on ids; the texts cross the network once, by their own key, where
    the documents to keep are picked.
    """
    keyed = docs.withColumn("copy", F.concat_ws(":", "doc_id", F.xxhash64("text")))
    kept = near_duplicates(keyed, ["copy"]).where("kept").select("doc.copy")
    return keyed.join(kept, "copy", "left_semi").dropDuplicates(["copy"]).select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by their kind."""
    scanned = scan_secrets(docs, docs.columns)
    return with_text(scanned, F.col("redacted"), docs.columns)


def mix_by_weight(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat, cut or leave out documents so that the sources meet their target weights."""
    mixed = mix_sources(docs, cycled_weights([5, 2, 1]), carry=docs.columns)
    return with_text(taken_texts(mixed, "text"), F.col("taken_text"), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place all tokens in sequences of 2048."""
    return pack_documents(docs)


def with_text(rows: DataFrame, text: F.Column, columns: list[str]) -> DataFrame:
    """The documents in ``doc`` with a new text and its length."""
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return rows.select(*[(new[c] if c in new else F.col("doc")[c]).alias(c) for c in columns])


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("secrets", hide_secrets),
    ("mixing", mix_by_weight),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each to what the one before it wrote."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
