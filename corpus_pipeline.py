"""From raw documents to training sequences, in four stages.

Each stage takes ``(spark, docs, folder)`` and works on all documents that
the one before it kept; ``folder`` holds the labels and the benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restweave.llm import decontaminate, queries, simhash, toxicity
from restweave.llm.packing import packed
from restweave.llm.tables import read, written


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score below the toxicity threshold."""
    lexicon = queries.toxicity_lexicon(spark, docs, folder)
    return docs.filter(toxicity.toxicity(docs, F.col("text"), lexicon) < queries.TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest
    id.  Of equal rows one stays; different texts under one id all stay."""
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text"))
    rows = docs.withColumn("_row", row)
    groups = simhash.near_duplicates(rows, doc_id="_row")
    kept = groups.filter(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias("_row")).distinct()
    return rows.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item.  Texts that share an id, or have
    none, are judged each on its own."""
    rows = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    leaks = decontaminate.benchmark_leaks(rows, read(spark, folder, "benchmark"), doc_id="_row")
    return rows.join(leaks.select(F.col("doc_id").alias("_row")).distinct(), "_row", "left_anti").drop("_row")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the documents in sequences of equal length."""
    return packed(docs, queries.model_file(queries.BYTE_MODEL), queries.SEQUENCE_LENGTH)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on the documents in ``folder``, each written before the next."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name)
    return docs
