"""Reading input tables and keeping intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from restweave.session import scratch_path

BATCH_ROWS = 256


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the shared checkpoint folder and
    read back.  Later stages then agree on its rows even if an executor is
    lost, and costly columns are computed once."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_batches(spark: SparkSession) -> None:
    """Hand Python workers at most ``BATCH_ROWS`` rows at a time: a batch is
    held in memory whole, and one text may be megabytes long."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= BATCH_ROWS:
        spark.conf.set(key, str(BATCH_ROWS))
