"""Job specifications and declared schema documents.

Both are small configuration tables.  They are parsed with Spark; only the
handful of option values a job needs (one spec's path, one schema's field
list) are brought to the driver to build the job's expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restweave.functions import coerce
from restweave.functions.json import parse_document
from restweave.sources.landing import read_table

CONFIG_KEY = "ingest-source-config"
STRATEGIES = ("", "page", "param")
DEFAULT_CHUNK_SIZE = 10


def _get(v, path: str, type_name: str = "string"):
    return F.try_variant_get(v, path, type_name)


def parse_job_specs(specs: DataFrame) -> DataFrame:
    """Validate job spec documents and flatten them into typed reader options.

    ``valid`` needs one JSON document holding an ``ingest-source-config``
    object, a strategy of ``""``, ``page`` or ``param`` (exact case) and, for
    ``param``, a ``param_key``.  ``reason`` names the first failed check
    (``bad_json``, ``bad_strategy``, ``missing_param_key``).
    """
    cfg = F.try_variant_get(parse_document("spec_json"), f"$['{CONFIG_KEY}']", "variant")
    is_obj = F.coalesce(F.schema_of_variant(F.col("_cfg")).startswith("OBJECT"), F.lit(False))
    parsed = specs.withColumn("_cfg", cfg)
    c = F.col("_cfg")
    base = F.regexp_replace(_get(c, "$['base-url']"), "/+$", "")
    endpoint = F.regexp_replace(_get(c, "$.endpoint['endpoint-name']"), "^/+", "")
    url = F.regexp_replace(F.concat_ws("/", base, endpoint), "/+$", "")
    strategy = F.coalesce(_get(c, "$.partitioning_strategy"), F.lit(""))
    param_key = _get(c, "$.param_key")
    chunk_text = _get(c, "$.chunk_size")
    reason = (
        F.when(~is_obj, F.lit("bad_json"))
        .when(~strategy.isin(*STRATEGIES), F.lit("bad_strategy"))
        .when((strategy == "param") & param_key.isNull(), F.lit("missing_param_key"))
    )

    def only_valid_json(col):
        return F.when(is_obj, col)

    return parsed.select(
        "spec_id",
        F.trim(F.col("spec_name")).alias("spec_name"),
        reason.isNull().alias("valid"),
        reason.alias("reason"),
        only_valid_json(url).alias("url"),
        only_valid_json(strategy).alias("strategy"),
        only_valid_json(
            F.coalesce(F.lower(_get(c, "$.endpoint.pagination.enabled")) == "true", F.lit(False))
        ).alias("pagination"),
        only_valid_json(_get(c, "$.json_path")).alias("json_path"),
        only_valid_json(param_key).alias("param_key"),
        only_valid_json(
            F.when(chunk_text.isNull(), F.lit(DEFAULT_CHUNK_SIZE)).otherwise((chunk_text).try_cast("int"))
        ).alias("chunk_size"),
        only_valid_json(F.regexp_extract(_get(c, "$.schema_path"), r"(\d+)", 1).try_cast("bigint")).alias(
            "schema_id"
        ),
        only_valid_json(F.coalesce(F.lower(_get(c, "$.infer_schema")) == "true", F.lit(False))).alias(
            "infer_schema"
        ),
        only_valid_json(_get(c, "$.task_name")).alias("task_name"),
        only_valid_json(_get(c, "$.volume_path")).alias("volume_path"),
        only_valid_json(F.to_json(_get(c, "$.endpoint.params", "variant"))).alias("params_json"),
    )


def parse_schema_docs(docs: DataFrame) -> DataFrame:
    """One row per declared field, in order: ``schema_id, ordinal, name,
    declared, type, nullable``.  Type names are matched case-insensitively;
    unknown names mean string; a missing ``nullable`` means true."""
    fields = F.try_variant_get(parse_document("schema_json"), "$.fields", "array<variant>")
    exploded = docs.select("schema_id", F.posexplode(fields).alias("_i", "_f"))
    f = F.col("_f")
    declared = _get(f, "$.type")
    return exploded.select(
        "schema_id",
        (F.col("_i") + 1).cast("int").alias("ordinal"),
        _get(f, "$.name").alias("name"),
        declared.alias("declared"),
        coerce.declared_type(declared).alias("type"),
        F.coalesce(_get(f, "$.nullable", "boolean"), F.lit(True)).alias("nullable"),
    )


@dataclass(frozen=True)
class Field:
    name: str
    type: str
    nullable: bool


@dataclass(frozen=True)
class Spec:
    spec_id: int
    spec_name: str
    valid: bool
    url: str | None
    strategy: str | None
    pagination: bool
    json_path: str | None
    param_key: str | None
    chunk_size: int
    schema_id: int | None
    infer_schema: bool
    task_name: str | None


_CACHE: dict = {}


def _parsed(spark: SparkSession, folder: str, table: str, parse):
    """What ``parse`` makes of a configuration table.  The few documents are
    read each time, so a changed one is seen; only parsing is remembered."""
    docs = read_table(spark, folder, table)
    rows = sorted(map(tuple, docs.collect()), key=repr)
    if _CACHE.get(table, (None,))[0] != rows:
        _CACHE[table] = rows, parse(docs)
    return _CACHE[table][1]


def load_specs(spark: SparkSession, folder: str) -> dict[int, Spec]:
    """All job specs by id (a small configuration table)."""
    return _parsed(spark, folder, "job_specs", _specs)


def _specs(docs: DataFrame) -> dict[int, Spec]:
    rows = parse_job_specs(docs).collect()
    out = {}
    for r in rows:
        out[int(r.spec_id)] = Spec(
            spec_id=int(r.spec_id),
            spec_name=r.spec_name,
            valid=bool(r.valid),
            url=r.url,
            strategy=r.strategy,
            pagination=bool(r.pagination),
            json_path=r.json_path,
            param_key=r.param_key,
            chunk_size=int(r.chunk_size) if r.chunk_size is not None else DEFAULT_CHUNK_SIZE,
            schema_id=int(r.schema_id) if r.schema_id is not None else None,
            infer_schema=bool(r.infer_schema),
            task_name=r.task_name,
        )
    return out


def resolve_spec(spark: SparkSession, folder: str, spec_id: int) -> Spec:
    """One valid spec by id; raises when it is missing or invalid."""
    specs = load_specs(spark, folder)
    spec = specs.get(spec_id)
    if spec is None:
        raise ValueError(f"no job spec {spec_id}")
    if not spec.valid:
        raise ValueError(f"job spec {spec_id} is invalid")
    return spec


def spec_paths(spark: SparkSession, folder: str) -> dict[int, str | None]:
    """Record path of every spec that parses (``None`` = no path)."""
    return {k: s.json_path for k, s in load_specs(spark, folder).items() if s.url is not None}


def load_schema(spark: SparkSession, folder: str, schema_id: int) -> list[Field]:
    """Declared fields of one schema document, in order."""
    fields = load_all_schemas(spark, folder).get(schema_id)
    if not fields:
        raise ValueError(f"no schema document {schema_id}")
    return fields


def load_all_schemas(spark: SparkSession, folder: str) -> dict[int, list[Field]]:
    """Declared fields of every schema document (a small configuration table)."""

    def build(docs: DataFrame) -> dict[int, list[Field]]:
        rows = parse_schema_docs(docs).collect()
        out: dict[int, list[Field]] = {}
        for r in sorted(rows, key=lambda r: (r.schema_id, r.ordinal)):
            out.setdefault(int(r.schema_id), []).append(Field(r.name, r.type, bool(r.nullable)))
        return out

    return _parsed(spark, folder, "schema_docs", build)


def parse_job_specs_table(spark: SparkSession, folder: str) -> DataFrame:
    """Job specs validated and flattened into typed reader options."""
    out = parse_job_specs(read_table(spark, folder, "job_specs"))
    return out.select(
        "spec_id", "spec_name", "valid", "reason", "url", "strategy", "pagination", "json_path", "param_key",
        "chunk_size", "schema_id", "infer_schema",
    )


def parse_schema_docs_table(spark: SparkSession, folder: str) -> DataFrame:
    """Declared schema documents as typed field lists."""
    return parse_schema_docs(read_table(spark, folder, "schema_docs"))
