"""End-to-end ingestion of landed responses into typed tables.

For a job spec: take the distinct attempts of the spec, keep good
responses, find records at the spec's path, flatten each record, bind the
declared schema's fields by normalised name and convert values to the
declared types.  Every step is a row-wise expression; the only shuffle is the
de-duplication of landed copies.  The typed table is written, with the requests
that failed in a table beside it.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restweave.functions import coerce
from restweave.functions import json as J
from restweave.operators import records as R
from restweave.operators import specs as S
from restweave.plans.requests import failed_requests_of
from restweave.session import scratch_path
from restweave.sources.landing import attempts

RESPONSE_COLS = ["response_id", "spec_id", "run_id", "request_key", "page", "requested_at", "landed_at"]


def spec_records(spark: SparkSession, folder: str, spec_id: int, source: DataFrame | None = None) -> DataFrame:
    """Records of every good response of one spec, flattened.

    Columns: the response columns, ``position``, ``record`` and ``leaves``
    (with normalised keys)."""
    spec = S.resolve_spec(spark, folder, spec_id)
    base = source if source is not None else attempts(spark, folder, F.col("spec_id") == spec_id)
    good = R.good_responses(base.where(F.col("spec_id") == spec_id).select(*RESPONSE_COLS, "status", "body"))
    recs = R.explode_records(good, spec.json_path).drop("body", R.DOC, "status")
    return R.with_normalized_keys(R.flatten_records(recs))


def typed_records(
    spark: SparkSession,
    folder: str,
    spec_id: int,
    source: DataFrame | None = None,
    check_nullable: bool = True,
) -> tuple[DataFrame, list[S.Field]]:
    """Typed rows of one spec under its declared schema, bound by name.

    Returns the DataFrame (response columns, ``position``, then the schema
    fields in order) and the field list."""
    spec = S.resolve_spec(spark, folder, spec_id)
    if spec.schema_id is None:
        raise ValueError(f"job spec {spec_id} declares no schema")
    fields = S.load_schema(spark, folder, spec.schema_id)
    recs = spec_records(spark, folder, spec_id, source)
    leaves = F.col("leaves")
    bound = [(f.name, f.type, f.nullable, R.leaf_by_name(leaves, f.name)) for f in fields]
    typed = R.typed_select(recs, [*RESPONSE_COLS, "position"], bound, check_nullable)
    return typed, fields


def typed_table(spark: SparkSession, folder: str, spec_id: int, keys: list[str], source: DataFrame | None = None) -> DataFrame:
    """The columns ``keys`` and the declared fields of one spec's records."""
    typed, fields = typed_records(spark, folder, spec_id, source)
    return typed.select(*keys, *[F.col(f"`{f.name}`") for f in fields])


SHIPMENT_KEYS = ["run_id", "page", "position"]


def kept(spark: SparkSession, folder: str, spec_id: int, typed: DataFrame, out: str | None) -> DataFrame:
    """``typed`` as written to ``out/typed``, beside the spec's failed requests
    in ``out/failures``.

    ``out`` must be new, so no run can damage the tables of another; by
    default it is a new folder under the checkpoint folder."""
    out = out or scratch_path(spark, f"spec-{spec_id}")
    typed.write.parquet(os.path.join(out, "typed"))
    failed_requests_of(spark, folder, spec_id).write.parquet(os.path.join(out, "failures"))
    return spark.read.schema(typed.schema).parquet(os.path.join(out, "typed"))


def ingest_shipments(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Shipments (spec 2): one typed row per record at ``results`` of every
    good page response of every run."""
    return kept(spark, folder, 2, typed_table(spark, folder, 2, SHIPMENT_KEYS), out)


def ingest_accounts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Accounts (spec 3): one typed row per record at ``data`` of every
    good keyed response; ``data`` may be an object or an array."""
    return kept(spark, folder, 3, typed_table(spark, folder, 3, ["run_id", "request_key", "position"]), out)


def ingest_account_orders(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Account orders (spec 4): one typed row per record at ``data.orders``
    of every good response, for every key and page."""
    return kept(spark, folder, 4, typed_table(spark, folder, 4, ["run_id", "request_key", "page", "position"]), out)


def ingest_sensor_readings(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Sensor readings (spec 5): one typed row per record at
    ``payload.readings``; bare numbers land in ``value``."""
    return kept(spark, folder, 5, typed_table(spark, folder, 5, ["run_id", "page", "position"]), out)


def ingest_invoices(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Invoices (spec 7): typed rows at ``items``.  When every request is
    rejected the table is empty and the failures table lists them."""
    return kept(spark, folder, 7, typed_table(spark, folder, 7, ["run_id", "request_key", "position"]), out)


def ingest_service_status(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Service status (spec 6): one all-text row per good response, with
    columns inferred from the flattened keys of the earliest good response."""
    from restweave.plans.schema_inference import probe_field_names

    names = probe_field_names(spark, folder, 6)[6]
    recs = spec_records(spark, folder, 6)
    bound = [(n, "string", True, R.leaf_by_key(F.col("leaves"), n)) for n in names]
    return kept(spark, folder, 6, R.typed_select(recs, ["run_id", "requested_at"], bound), out)


def ingest_spec(spark: SparkSession, folder: str, spec_id: int) -> DataFrame:
    """Run any valid spec: declared schema when it has one, else the schema
    inferred from its earliest good response (all text)."""
    spec = S.resolve_spec(spark, folder, spec_id)
    keys = ["run_id", "request_key", "page", "position"]
    if spec.schema_id is not None and not spec.infer_schema:
        return typed_table(spark, folder, spec_id, keys)
    from restweave.plans.schema_inference import probe_field_names

    names = probe_field_names(spark, folder, spec_id)[spec_id]
    recs = spec_records(spark, folder, spec_id)
    bound = [(n, "string", True, R.leaf_by_key(F.col("leaves"), n)) for n in names]
    return R.typed_select(recs, keys, bound)


def ingest_from_spec(spark: SparkSession, folder: str, spec_id: int = 2) -> DataFrame:
    """Generic entry point: the typed table of one spec of ``job_specs``
    (by default the shipments spec), with its path and schema source."""
    return ingest_spec(spark, folder, spec_id)


def _checked_records(spark: SparkSession, folder: str, spec_id: int) -> tuple[DataFrame, list[S.Field]]:
    """Records of one spec with ``_typed``, their converted fields, and the
    names of fields that typing damages: ``lost`` (a value that converts to
    NULL) and ``missing`` (NULL though declared not nullable)."""
    fields = S.load_schema(spark, folder, spec_id)
    leaves = F.struct(*[R.leaf_by_name(F.col("leaves"), f.name).alias(f"f{i}") for i, f in enumerate(fields)])
    bound = R.computed_once(spec_records(spark, folder, spec_id), "_bound", leaves)
    typed = F.struct(*[coerce.convert(F.col(f"_bound.f{i}"), f.type).alias(f.name) for i, f in enumerate(fields)])
    rows = R.computed_once(bound, "_typed", typed)

    def names(damaged):
        return F.array_compact(F.array(F.lit(None).cast("string"), *[F.when(damaged(i, f), F.lit(f.name)) for i, f in enumerate(fields)]))

    def lost(i, f):
        converted = F.col("_typed").getField(f.name).isNull()
        return F.lit(f.type in ("long", "double", "timestamp")) & (F.col(f"_bound.f{i}.kind") != "null") & converted

    def missing(i, f):
        return F.lit(not f.nullable) & F.col("_typed").getField(f.name).isNull()

    return rows.select("*", names(lost).alias("lost"), names(missing).alias("missing")), fields


def write_checked(spark: SparkSession, folder: str, spec_id: int, out: str) -> None:
    """Writes one spec's records to ``out``, which must be new: undamaged typed
    rows to ``damaged=false``, the others to ``damaged=true`` with the names of
    the damaged fields and the whole ``record`` as JSON.  One pass over the
    responses gives both."""
    rows, fields = _checked_records(spark, folder, spec_id)
    damaged = (F.size("lost") > 0) | (F.size("missing") > 0)
    typed = [F.col("_typed").getField(f.name).alias(f.name) for f in fields]
    record = F.when(damaged, J.node_json("record")).alias("record")
    rows.select(*RESPONSE_COLS, "position", *typed, "lost", "missing", record, damaged.alias("damaged")).write.partitionBy("damaged").parquet(out)


QUARANTINE = "response_id long, position int, spec_id long, lost array<string>, missing array<string>, record string"


def quarantine_records(spark: SparkSession, folder: str, spec_ids: tuple[int, ...] = (2, 3, 4, 5, 7), out: str | None = None) -> DataFrame:
    """Records that typing would damage, with the names of the damaged fields,
    instead of NULLs in the typed tables.

    Each spec's records are written to ``out/spec-<id>`` by :func:`write_checked`;
    ``out`` is by default a new folder under the checkpoint folder."""
    out = out or scratch_path(spark, "checked")
    tables = [os.path.join(out, f"spec-{i}") for i in spec_ids]
    for spec_id, table in zip(spec_ids, tables):
        write_checked(spark, folder, spec_id, table)
    found = [spark.read.schema(f"{QUARANTINE}, damaged boolean").parquet(table).where("damaged").drop("damaged") for table in tables]
    return reduce(DataFrame.unionByName, found)
