"""Corpus jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regstream.llm.chat import rotate_perspectives
from regstream.llm.clustering import cluster_vectors
from regstream.llm.fertility import score_quality
from regstream.llm.hard_negatives import mine_hard_negatives
from regstream.llm.html_text import extract_text
from regstream.llm.languages import identify_languages, train
from regstream.llm.mixing import cycled_weights, mix_sources
from regstream.llm.packing import pack_documents
from regstream.llm.secret_scan import scan_secrets
from regstream.llm.sharding import even_tree, shard_documents, with_new_region
from regstream.llm.simhash import near_duplicates
from regstream.llm.vector_join import near_vectors
from regstream.sources.tables import read_table

#: Every fifth document by this remainder is held out when languages are learned.
FOLDS = 5


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base counts, tokenizer fertility and verdict of every document."""
    scored = score_quality(read_table(spark, data_dir, "documents"), ["doc_id"])
    return scored.select("doc.doc_id", *[c for c in scored.columns if c != "doc"])


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every page."""
    return extract_text(read_table(spark, data_dir, "pages"), ["page_id", "url"]).select("doc.*", "text")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from those not held out."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0)
    model = train(docs.where(~F.col("held_out")))
    return identify_languages(docs, ["doc_id", "held_out"], model).select("doc.*", "lang_pred", "score", "spans")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embeddings with equal labels and a cosine of at least 0.98."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of the sources by weights 5, 2, 1 takes of every document."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"), cycled_weights([5, 2, 1]))
    return mixed.select("doc.doc_id", "size", "source_size", "target", "taken")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document."""
    found = scan_secrets(read_table(spark, data_dir, "documents"), ["doc_id"])
    return found.select("doc.doc_id", *[c for c in found.columns if c not in ("doc", "redacted")])


def conversation_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation as training text for each of its speakers."""
    return rotate_perspectives(read_table(spark, data_dir, "conversations"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in three bits or fewer."""
    return near_duplicates(read_table(spark, data_dir, "documents"), ["doc_id"]) \
        .select("doc.doc_id", "fingerprint", "component_id")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placement of every document's tokens in sequences of 2048."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth embedding, with the label of every seventh changed to the next.

    Changed labels put close vectors under different labels, as mistakes in real labels do.
    """
    rows = read_table(spark, data_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(rows.withColumn("label", label), F.col("vec_id") % 50 == 0)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place among 16 shards in two regions, and its shard once there is one more."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    tree = even_tree(regions=2, racks=2, shards=4)
    placed = shard_documents(docs, docs.columns, tree, with_new_region(tree))
    return placed.select("doc.*", F.lit("key").alias("law"), "shard", "slot", "grown_shard", "region", "rack")


def clustered_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest of 16 centroids of every embedding of 64 components."""
    return cluster_vectors(read_table(spark, data_dir, "embeddings"))
