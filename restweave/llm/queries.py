"""The operators applied to a folder of tables.

Each function takes ``(spark, folder)``; ``folder`` holds ``documents``,
``pages``, ``embeddings``, ``benchmark`` and ``labels`` as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from restweave.llm import (
    centroids,
    decontaminate,
    fingerprint,
    html_text,
    packing,
    quality,
    sharding,
    simhash,
    token_count,
    toxicity,
    url_filter,
    vector_codes,
    warc,
)
from restweave.llm.tables import read
from restweave.session import scratch_path

#: Host, path and verdict.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
PIECE_MODEL, BYTE_MODEL = "piece_bpe_32k.model", "byte_bpe_50k.json"
TOKEN_LIMIT, SEQUENCE_LENGTH = 4096, 1024
SHARDS, ROW_OVERHEAD = 40, 16
TOXIC_FROM = 0.7
GOOD_FROM = 0.3
DIMENSIONS = 64
CLUSTERS, CLUSTER_ROUNDS = 16, 3
CODE_PARTS, CODE_ENTRIES, CODE_ROUNDS = 4, 256, 4


def model_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by the rules for its host and path."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(read(spark, folder, "pages"), rules)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds the context."""
    text = F.coalesce("text", F.lit(""))
    tokens = token_count.token_count(spark, F.col("text"), model_file(PIECE_MODEL))
    counted = read(spark, folder, "documents").select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), tokens.alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that stand in documents, with the share found there."""
    return decontaminate.benchmark_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    pieces = packing.packed(read(spark, folder, "documents"), model_file(BYTE_MODEL), SEQUENCE_LENGTH)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A shard and a place in it for each document; shards have equally many."""
    text = F.coalesce("text", F.lit(""))
    rows = read(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text).cast("long") + ROW_OVERHEAD).alias("size"), F.crc32(text).alias("text_crc32")
    )
    none = F.lit(None).cast("int")
    return sharding.sharded(rows, "doc_id", SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", none.alias("grown_shard")
    )


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are kept for judging, never for learning."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def toxicity_lexicon(spark: SparkSession, docs: DataFrame, folder: str) -> toxicity.Lexicon:
    labels = read(spark, folder, "labels").filter(~held_out(F.col("doc_id")))
    return toxicity.learned(docs, labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document."""
    docs = read(spark, folder, "documents")
    score = toxicity.toxicity(docs, F.col("text"), toxicity_lexicon(spark, docs, folder))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC_FROM).cast("int")
    )


def text_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of each document before and after an edit."""
    return fingerprint.compared_fingerprints(read(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each page."""
    return html_text.main_texts(read(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What the web archives of all pages hold, read back from them."""
    pages, archives = read(spark, folder, "pages"), scratch_path(spark, "archives")
    records = warc.read_archives(spark, warc.write_archives(pages, archives), archives)
    kind = pages.schema["page_id"].dataType
    return records.select(
        F.col("page_id").cast(kind), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind).alias("refers_to")
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return simhash.near_duplicates(read(spark, folder, "documents"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of each vector and how tight the clusters are."""
    return centroids.clustered(read(spark, folder, "embeddings"), CLUSTERS, CLUSTER_ROUNDS, DIMENSIONS)


def short_codes(spark: SparkSession, folder: str) -> DataFrame:
    """A code of four bytes for each vector and what it loses."""
    return vector_codes.coded(read(spark, folder, "embeddings"), DIMENSIONS, CODE_PARTS, CODE_ENTRIES, CODE_ROUNDS)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document.  Labels of one document in five are kept for
    judging, never for learning."""
    docs, doc_id = read(spark, folder, "documents"), F.col("doc_id")
    apart = F.crc32(doc_id.cast("string")) % 5 == 0
    classifier = quality.learned(docs, read(spark, folder, "labels").filter(~apart))
    scored = docs.select("doc_id", apart.alias("held_out"), quality.quality(docs, F.col("text"), classifier).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))
