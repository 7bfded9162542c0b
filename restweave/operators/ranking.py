"""Ranking and order statistics that stay distributed.

A window ``row_number() OVER (PARTITION BY g ORDER BY ...)`` puts a whole
group in one task.  When a group can hold a large share of all rows, the
helpers here rank with a global range-partitioned sort instead: each
partition is numbered locally and offset by the sizes of the partitions
before it, so no task ever sees more than its own slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from restweave.session import checkpointed


def _sorted_once(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """``df`` in the global ``order``, each row with its partition ``_pid`` and a
    number ``_mid`` that grows along it.

    The rows are checkpointed to the shared checkpoint folder, so all that is
    computed from them sees the same partitions and a lost executor does not
    sort again."""
    return checkpointed(df.orderBy(*order).select("*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid")))


def _offsets(tagged: DataFrame, amount: Column) -> DataFrame:
    """``_off`` for each ``_pid``: the summed ``amount`` of all partitions before
    it.  One row per partition."""
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    sizes = tagged.groupBy("_pid").agg(amount.alias("_n"))
    return sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))


def global_row_number(df: DataFrame, order: Sequence[Column], out: str = "_row") -> DataFrame:
    """Adds ``out``: 1-based position of each row in the global ``order``
    (which must be total for the numbering to be repeatable)."""
    tagged = _sorted_once(df, order)
    # monotonically_increasing_id is the partition id in the upper 31 bits
    # and the row's place in the partition in the lower 33.
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return tagged.join(F.broadcast(_offsets(tagged, F.count(F.lit(1)))), "_pid").select(
        *[F.col(f"`{n}`") for n in df.columns], (F.col("_off") + local + 1).alias(out)
    )


def running_total(df: DataFrame, order: Sequence[Column], value: str, out: str) -> DataFrame:
    """Adds ``out``: ``value`` summed over all rows up to and including this one
    in the global ``order`` (which must be total).

    Each partition of the sorted table is summed on its own, on top of the sums
    of the partitions before it."""
    tagged = _sorted_once(df, order)
    within = Window.partitionBy("_pid").orderBy("_mid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = tagged.select("*", F.sum(F.col(f"`{value}`")).over(within).alias("_local"))
    return summed.join(F.broadcast(_offsets(tagged, F.sum(F.col(f"`{value}`")))), "_pid").select(
        *[F.col(f"`{n}`") for n in df.columns], (F.col("_off") + F.col("_local")).alias(out)
    )


def neighbour_within(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    cols: Sequence[str],
    offset: int,
    prefix: str,
) -> DataFrame:
    """Adds ``prefix + c`` for each ``c`` in ``cols``: the value of the row
    ``offset`` places away in its group's ``order`` (-1 the previous row,
    1 the next), and ``prefix + "present"``, whether that row exists.

    The same result as ``lag``/``lead`` over a window partitioned by
    ``group``, without putting a group in one task: rows are numbered in
    the global order (group, then ``order``) and each row is joined to the
    row ``offset`` numbers away, an equi-join on unique numbers."""
    numbered = global_row_number(df, [*[F.col(f"`{g}`") for g in group], *order], "_row")
    other = numbered.select(
        (F.col("_row") - F.lit(offset)).alias("_row"),
        F.lit(True).alias("_hit"),
        *[F.col(f"`{g}`").alias(f"_g{i}") for i, g in enumerate(group)],
        *[F.col(f"`{c}`").alias(f"{prefix}{c}") for c in cols],
    )
    same = F.coalesce(F.col("_hit"), F.lit(False))
    for i, g in enumerate(group):
        same = same & F.col(f"`{g}`").eqNullSafe(F.col(f"_g{i}"))
    joined = numbered.join(other, "_row", "left")
    present = same
    return joined.select(
        *[F.col(f"`{n}`") for n in df.columns],
        *[F.when(present, F.col(f"`{prefix}{c}`")).alias(f"{prefix}{c}") for c in cols],
        present.alias(f"{prefix}present"),
    )


def rank_within(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    out: str = "rank",
) -> DataFrame:
    """Adds ``out``: unique 1-based rank of each row within its group by
    ``order`` (which must break ties).  Safe for very large groups."""
    numbered = global_row_number(df, [*[F.col(g) for g in group], *order], "_global")
    starts = numbered.groupBy(*group).agg(F.min("_global").alias("_start"))
    return (
        numbered.join(starts, on=list(group), how="inner")
        .withColumn(out, (F.col("_global") - F.col("_start") + 1).cast("int"))
        .drop("_global", "_start")
    )


def max_before(df: DataFrame, order_col: str, value_col: str, out: str, rows_per_bucket: int = 1_000_000) -> DataFrame:
    """Adds ``out``: the largest ``value_col`` among rows whose ``order_col``
    is strictly smaller (NULL when there is none).

    A distributed prefix maximum: rows are cut into ordered buckets at
    approximate quantiles of ``order_col`` (a deterministic expression, so a
    recomputed task sees the same buckets); each bucket takes the maximum of
    all earlier buckets from a table with one row per bucket, then finishes
    with a window inside the bucket.  Rows with equal ``order_col`` share a
    bucket and do not see each other."""
    from pyspark.sql.types import TimestampType

    per_key = df.groupBy(order_col).agg(F.max(value_col).alias("_key_max"))
    is_ts = isinstance(df.schema[order_col].dataType, TimestampType)
    numeric = F.unix_micros(F.col(order_col)) if is_ts else F.col(order_col).cast("double")
    per_key = per_key.withColumn("_num", numeric)
    n = per_key.count()
    buckets = max(1, -(-n // rows_per_bucket))
    bounds = []
    if buckets > 1:
        probs = [i / buckets for i in range(1, buckets)]
        bounds = sorted(set(per_key.approxQuantile("_num", probs, 0.001)))
    # Bucket = number of bounds strictly below the key: equal keys share one.
    bound_array = F.array(*[F.lit(float(b)) for b in bounds]) if bounds else F.array().cast("array<double>")
    bucket = F.size(F.filter(bound_array, lambda b: b < F.col("_num").cast("double")))
    keyed = per_key.withColumn("_bucket", bucket).drop("_num")
    bucket_max = keyed.groupBy("_bucket").agg(F.max("_key_max").alias("_bmax"))
    w_b = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    earlier = bucket_max.withColumn("_earlier", F.max("_bmax").over(w_b)).select("_bucket", "_earlier")
    w = Window.partitionBy("_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    prior = (
        keyed.withColumn("_in_bucket", F.max("_key_max").over(w))
        .join(earlier, "_bucket")
        .select(order_col, F.greatest("_in_bucket", "_earlier").alias(out))
    )
    return df.join(prior, order_col)
