"""Readers for the landing tables of a REST ingestion service.

The landing folder holds one Parquet table per name:

* ``api_responses`` -- one row per HTTP attempt of a scan run, possibly
  landed more than once (copies are equal in every column);
* ``job_specs`` / ``schema_docs`` -- job specifications and declared schemas;
* ``fetch_keys`` -- raw key-list entries for keyed scans;
* ``log_lines`` -- raw lines of the per-task log files.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from restweave.session import checkpointed, prepare


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landing table from ``folder``."""
    prepare(spark)
    return spark.read.parquet(table_path(folder, name))


def attempts(spark: SparkSession, folder: str, where: Column | None = None, bodies: bool = True) -> DataFrame:
    """Distinct attempts, those that satisfy ``where``: landed copies of one
    ``response_id`` count once.

    Copies are equal in every column, so keeping any one is exact and
    filtering first changes nothing; given here, a filter reaches the Parquet
    scan.  Without ``bodies`` what is left of an attempt is small, and copies are
    dropped by a plain shuffle.  So they are where the files are too few to keep
    all cores busy, or where one scan task would get too many responses: their
    rows have to be spread anyway."""
    landed = _filtered(spark, folder, where)
    if not bodies:
        return landed.drop("body").dropDuplicates(["response_id"])
    cores = spark.sparkContext.defaultParallelism
    per_task = landed.groupBy(F.spark_partition_id()).count().agg(F.max("count").alias("most"), F.sum("count").alias("all")).first()
    if (per_task["most"] or 0) > RESPONSES_PER_TASK:
        # A number that is asked for is kept; Spark would merge the parts by size.
        parts = max(cores, -(-per_task["all"] // RESPONSES_PER_TASK))
        return landed.repartition(parts, "response_id").dropDuplicates(["response_id"])
    if landed.rdd.getNumPartitions() >= cores:
        return without_copies(landed)
    return landed.dropDuplicates(["response_id"])


#: Responses whose bodies one task shapes.  Reading a body is cheap and shaping it
#: is not, so tasks cut by the size of compressed files would run for very long.
RESPONSES_PER_TASK = 4_000


#: Copied ids that are broadcast at a time, about 50 bytes each.
BROADCAST_IDS = 1_000_000


def without_copies(landed: DataFrame, key: str = "response_id") -> DataFrame:
    """Rows of Parquet files, those with the same ``key`` once.

    Few rows are copies, so whole rows are never shuffled to find them.  The keys
    that occur more than once are found by the addresses of their rows (file and
    row number) and broadcast; the scan then drops all copies but the first.  If
    there are too many, the files are dealt into groups, each of which gets the
    keys that occur in it."""
    path = F.col("_metadata.file_path")
    address = F.struct(F.xxhash64(path).alias("file"), F.col("_metadata.row_index").alias("row"))
    rows = landed.select(F.col(key), address.alias("_at"))
    first = rows.groupBy(key).agg(F.min("_at").alias("_first"), F.count("*").alias("_n")).where("_n > 1").drop("_n")
    first = checkpointed(first)
    groups = -(-first.count() // BROADCAST_IDS)
    if not groups:
        return landed

    def kept(part: DataFrame, copied: DataFrame) -> DataFrame:
        found = part.select("*", address.alias("_at")).join(F.broadcast(copied), key, "left")
        return found.where(F.col("_first").isNull() | (F.col("_at") == F.col("_first"))).select(*landed.columns)

    if groups == 1:
        return kept(landed, first)
    group = F.pmod(F.xxhash64(path), F.lit(groups))
    placed = checkpointed(landed.select(F.col(key), group.alias("_group")).distinct().join(first, key))
    return reduce(DataFrame.unionByName, [kept(landed.where(group == i), placed.where(F.col("_group") == i).drop("_group")) for i in range(groups)])


def judged_attempts(spark: SparkSession, folder: str, where: Column | None = None) -> DataFrame:
    """:func:`attempts` with ``good`` (a good response) instead of ``body``:
    bodies are judged at the scan and never shuffled."""
    from restweave.operators.requests import with_good

    return with_good(_filtered(spark, folder, where)).drop("body").dropDuplicates(["response_id"])


def _filtered(spark: SparkSession, folder: str, where: Column | None) -> DataFrame:
    landed = read_table(spark, folder, "api_responses")
    return landed if where is None else landed.where(where)


def read_if_there(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The Parquet table at ``path`` (a glob is allowed), or None if nothing
    has been written there yet.  Any other failure is raised."""
    from pyspark.errors import AnalysisException

    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def raw_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """Attempts as landed, copies included."""
    return read_table(spark, folder, "api_responses")

