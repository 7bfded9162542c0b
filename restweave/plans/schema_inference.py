"""Schema discovery from landed responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restweave.operators import records as R
from restweave.operators import specs as S
from restweave.sources.landing import attempts


def all_spec_records(spark: SparkSession, folder: str, spec_ids=None) -> DataFrame:
    """Flattened records of good responses of every spec (or ``spec_ids``)
    at each spec's own path."""
    paths = S.spec_paths(spark, folder)
    if spec_ids is not None:
        paths = {k: v for k, v in paths.items() if k in spec_ids}
    base = attempts(spark, folder, F.col("spec_id").isin(list(paths)))
    good = R.good_responses(base)
    recs = R.explode_records(good, paths).drop("body", R.DOC)
    return R.flatten_records(recs)


def infer_field_names(spark: SparkSession, folder: str, spec_ids=None) -> DataFrame:
    """Per spec, the all-text schema one probe would infer: the flattened
    keys of the first record of the earliest good response holding a record
    (earliest by ``requested_at``, ties by smaller ``response_id``)."""
    recs = all_spec_records(spark, folder, spec_ids).where(F.col("position") == 1)
    first = recs.groupBy("spec_id").agg(
        F.min_by(F.col("leaves"), F.struct("requested_at", "response_id")).alias("leaves")
    )
    return first.select(
        "spec_id",
        F.posexplode(F.transform("leaves", lambda leaf: leaf["key"])).alias("_i", "name"),
    ).select(
        "spec_id",
        (F.col("_i") + 1).cast("int").alias("ordinal"),
        "name",
        F.lit("string").alias("type"),
    )


def probe_field_names(spark: SparkSession, folder: str, *spec_ids: int) -> dict[int, list[str]]:
    """Field names inferred for each of the specs: one record's keys a spec."""
    names: dict[int, list[str]] = {i: [] for i in spec_ids}
    if spec_ids:
        for r in infer_field_names(spark, folder, spec_ids).orderBy("ordinal").collect():
            names[r.spec_id].append(r.name)
    return names


SAMPLE_SIZE = 100


def sample_schema_inference(spark: SparkSession, folder: str, sample_size: int = SAMPLE_SIZE) -> DataFrame:
    """Field names inferred from each spec's first ``sample_size`` records
    (by requested_at, response_id, position) instead of one, so keys that
    appear only later still get a column.

    The sample lies in the first ``sample_size`` responses that hold a record.
    Those are found first, by their ids, so that no task sorts the records of all
    responses.  Both selections are row-number filters, which Spark evaluates as
    a per-partition top-N before the shuffle; only the sample is flattened."""
    from pyspark.sql import Window

    paths = S.spec_paths(spark, folder)
    of_specs = F.col("spec_id").isin(list(paths))
    held = R.count_records(R.good_responses(attempts(spark, folder, of_specs)), paths).where("records > 0")
    earliest = Window.partitionBy("spec_id").orderBy("requested_at", "response_id")
    ranked = held.select("response_id", F.row_number().over(earliest).alias("_rank"))
    ids = [r.response_id for r in ranked.where(F.col("_rank") <= sample_size).collect()]
    good = R.good_responses(attempts(spark, folder, of_specs & F.col("response_id").isin(ids)))
    recs = R.explode_records(good, paths).drop("body", R.DOC)
    # Later records of one response can't be in the sample: they need no sorting.
    recs = recs.where(F.col("position") <= sample_size)
    w = Window.partitionBy("spec_id").orderBy("requested_at", "response_id", "position")
    sample = recs.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= sample_size)
    flat = R.flatten_records(sample)
    keys = flat.select("spec_id", "_rank", F.posexplode("leaves").alias("_i", "leaf")).select(
        "spec_id", "_rank", "_i", F.col("leaf.key").alias("name")
    )
    sizes = sample.groupBy("spec_id").agg(F.count(F.lit(1)).alias("sample_size"))
    per_key = keys.groupBy("spec_id", "name").agg(
        F.min(F.struct("_rank", "_i")).alias("_first"),
        F.count_distinct("_rank").alias("records_with_key"),
    )
    order = Window.partitionBy("spec_id").orderBy("_first")
    return per_key.join(sizes, "spec_id").select(
        "spec_id",
        "name",
        F.row_number().over(order).cast("int").alias("first_seen"),
        "records_with_key",
        "sample_size",
    )


# Decided by the spelling: 5.0 is not an integer, though VARIANT drops the zero.
INTEGER = "^-?[0-9]+$"


def value_class(leaf) -> F.Column:
    """JSON class of a non-null flattened value: boolean, integer, float,
    timestamp (ISO 8601 text) or string (other text and arrays)."""
    from restweave.functions.coerce import to_timestamp

    integer = leaf["text"].rlike(INTEGER)
    return (
        F.when(leaf["kind"] == "boolean", F.lit("boolean"))
        .when((leaf["kind"] == "number") & integer, F.lit("integer"))
        .when(leaf["kind"] == "number", F.lit("float"))
        .when(to_timestamp(leaf).isNotNull(), F.lit("timestamp"))
        .otherwise(F.lit("string"))
    )


_CLASS_TYPE = {"boolean": "boolean", "integer": "long", "float": "double", "timestamp": "timestamp", "string": "string"}


def profile_field_types(spark: SparkSession, folder: str) -> DataFrame:
    """Per spec and flattened key: non-null and null counts, the JSON classes
    its values take and a proposed column type."""
    recs = all_spec_records(spark, folder)
    leaves = recs.select("spec_id", F.explode("leaves").alias("leaf"))
    classed = leaves.select(
        "spec_id",
        F.col("leaf.key").alias("key"),
        (F.col("leaf.kind") == "null").alias("_null"),
        F.when(F.col("leaf.kind") != "null", value_class(F.col("leaf"))).alias("_class"),
    )
    agg = classed.groupBy("spec_id", "key").agg(
        F.count(F.when(~F.col("_null"), 1)).alias("values"),
        F.count(F.when(F.col("_null"), 1)).alias("nulls"),
        F.array_sort(F.collect_set("_class")).alias("kinds"),
    )
    mapping = F.create_map(*[F.lit(x) for kv in _CLASS_TYPE.items() for x in kv])
    proposed = (
        F.when(F.size("kinds") == 1, mapping[F.col("kinds")[0]])
        .when(F.array_sort("kinds") == F.array(F.lit("float"), F.lit("integer")), F.lit("double"))
        .otherwise(F.lit("string"))
    )
    return agg.withColumn("proposed", proposed)


def schema_drift_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per spec, UTC day and key: records carrying the key, all records of
    the spec that day, their ratio, and whether the key is new that day."""
    from pyspark.sql import Window

    recs = all_spec_records(spark, folder).withColumn("day", F.to_date("requested_at"))
    # Each record counts once for itself (key NULL) and once for each key.
    itself = F.array(F.lit(None).cast("string"))
    keys = recs.select("spec_id", "day", F.explode_outer(F.array_distinct(F.concat(itself, F.transform("leaves", lambda l: l["key"])))).alias("key"))
    per_day = keys.groupBy("spec_id", "day", "key").agg(F.count(F.lit(1)).alias("records_with_key"))
    records = F.max(F.when(F.col("key").isNull(), F.col("records_with_key"))).over(Window.partitionBy("spec_id", "day"))
    first_day = F.min("day").over(Window.partitionBy("spec_id", "key"))
    return per_day.withColumn("records", records).where(F.col("key").isNotNull() & F.col("day").isNotNull()).select(
        "spec_id", "day", "key", "records_with_key", "records",
        (F.col("records_with_key") / F.col("records")).alias("share"),
        (F.col("day") == first_day).alias("new_key"),
    )
