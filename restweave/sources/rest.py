"""The ``rest`` data source: an endpoint read as a table of responses.

``spark.read.format("rest").options(...).load()`` returns the *response
table*: one row per request with ``key, page, status, body, error,
partition_id, attempts``.  :func:`read_rest` shapes it into records and
typed columns with the same operators used on landed responses.

Options (all strings): ``base_url``, ``endpoint``, ``params`` (JSON object),
``headers`` (JSON object), ``auth_token`` or ``username``/``password``,
``pagination`` (``true`` in any case), ``page_param`` (``page``),
``start_page`` (1), ``max_pages``, ``partitioning_strategy`` (``""``,
``page`` or ``param``), ``chunk_size`` (10), ``param_key``, ``param_list``
(comma list), ``json_path``, ``throttle`` (1), ``retries`` (2),
``backoff_factor`` (2), ``timeout`` (10), ``on_error`` (``fail`` or
``skip``), ``max_partitions`` (no bound; with it at most so many tasks
send requests, so the whole read stays below ``max_partitions / throttle``
requests a second).

Strategies: none -- one task reads every page in order (or one request);
``page`` -- pages ``start_page..last`` cut into ranges of ``chunk_size``,
one task each, the last page found by probing or given by ``max_pages``;
``param`` -- one request (or page loop) per key of ``param_list``, keys
chunked ``chunk_size`` per task.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from restweave.sources.fetch import EMPTY_STATUSES, answers, find_last_page
from restweave.sources.http import Pacer, Policy, RequestsTransport, send

RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("page", T.LongType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("partition_id", T.IntegerType()),
        T.StructField(
            "attempts",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("attempt", T.IntegerType()),
                        T.StructField("requested_at", T.TimestampType()),
                        T.StructField("status", T.IntegerType()),
                        T.StructField("error", T.StringType()),
                        T.StructField("elapsed_ms", T.LongType()),
                        T.StructField("wait_s", T.DoubleType()),
                    ]
                )
            ),
        ),
    ]
)

STRATEGIES = ("", "page", "param")


@dataclass
class ScanOptions:
    policy: Policy
    paged: bool
    start_page: int
    max_pages: int | None
    strategy: str
    chunk_size: int
    max_partitions: int | None
    keys: list[str] | None
    json_path: str | None
    on_error: str

    @classmethod
    def parse(cls, options: dict) -> ScanOptions:
        o = {k.lower(): v for k, v in options.items()}
        base = (o.get("base_url") or "").rstrip("/")
        endpoint = (o.get("endpoint") or "").lstrip("/")
        if not base:
            raise ValueError("option base_url is required")
        url = f"{base}/{endpoint}".rstrip("/") if endpoint else base
        strategy = o.get("partitioning_strategy", "")
        if strategy not in STRATEGIES:
            raise ValueError(f"unknown partitioning_strategy {strategy!r}; use '', 'page' or 'param'")
        paged = (o.get("pagination") or "false").lower() == "true"
        if strategy == "page" and not paged:
            raise ValueError("partitioning_strategy 'page' needs pagination=true")
        keys = None
        if strategy == "param" or o.get("param_list") is not None:
            if not o.get("param_key"):
                raise ValueError("a key list needs param_key")
            keys = [k.strip() for k in (o.get("param_list") or "").split(",") if k.strip()]
        on_error = o.get("on_error", "fail")
        if on_error not in ("fail", "skip"):
            raise ValueError("on_error is 'fail' or 'skip'")
        policy = Policy(
            url=url,
            params=json.loads(o["params"]) if o.get("params") else {},
            headers=json.loads(o["headers"]) if o.get("headers") else {"Accept": "application/json"},
            auth_token=o.get("auth_token") or None,
            username=o.get("username") or None,
            password=o.get("password") or None,
            timeout=float(o.get("timeout", 10)),
            retries=int(o.get("retries", 2)),
            backoff_factor=float(o.get("backoff_factor", 2)),
            throttle=float(o.get("throttle", 1)),
            page_param=o.get("page_param", "page"),
            key_param=o.get("param_key"),
        )
        return cls(
            policy=policy,
            paged=paged,
            start_page=int(o.get("start_page", 1)),
            max_pages=int(o["max_pages"]) if o.get("max_pages") else None,
            strategy=strategy,
            chunk_size=max(1, int(o.get("chunk_size", 10))),
            max_partitions=int(o["max_partitions"]) if o.get("max_partitions") else None,
            keys=keys,
            json_path=o.get("json_path") or None,
            on_error=on_error,
        )


class RangePartition(InputPartition):
    def __init__(self, keys, first_page, last_page):
        super().__init__((keys, first_page, last_page))
        self.keys, self.first_page, self.last_page = keys, first_page, last_page


def _chunks(items, size, most=None):
    """Runs of ``size`` items, or longer ones if there would be over ``most``."""
    if most:
        size = max(size, -(-len(items) // most))
    return [items[i : i + size] for i in range(0, len(items), size)]


class RestReader(DataSourceReader):
    transport_factory = None

    def __init__(self, options: dict):
        self.scan = ScanOptions.parse(options)

    def _transport(self):
        factory = type(self).transport_factory
        return factory() if factory is not None else RequestsTransport()

    def partitions(self):
        s = self.scan
        if s.keys is not None:
            chunks = _chunks(s.keys, s.chunk_size, s.max_partitions)
            return [RangePartition(chunk, None, None) for chunk in chunks] or [RangePartition([], None, None)]
        if s.strategy == "page":
            last, failed = (s.start_page + s.max_pages - 1, []) if s.max_pages is not None else self._find_pages()
            ranges = _chunks(range(s.start_page, last + 1), s.chunk_size, s.max_partitions)
            # Failed pages are asked again, by tasks that report them.  An empty
            # listing is a range without pages: no partition at all would make
            # Spark read the source once without one.
            ranges += [range(page, page + 1) for page in failed]
            return [RangePartition(None, r[0], r[-1]) for r in ranges] or [RangePartition(None, 1, 0)]
        return [RangePartition(None, None, None)]

    def _find_pages(self) -> tuple[int, list[int]]:
        """Last page with records, and failed pages beyond it; the same search as
        in a scan by one task."""
        s, transport, pacer = self.scan, self._transport(), Pacer(self.scan.policy.throttle)
        return find_last_page(lambda page: send(transport, s.policy, pacer, None, page), s.start_page, s.json_path)

    def read(self, partition):
        import datetime as dt

        from pyspark import TaskContext

        s = self.scan
        if partition is None:
            partition = RangePartition([] if s.keys is not None else None, None, None)
        ctx = TaskContext.get()
        pid = ctx.partitionId() if ctx else 0
        transport, pacer = self._transport(), Pacer(s.policy.throttle)
        keys = [None] if partition.keys is None else partition.keys
        for key in keys:
            if s.paged:
                pages = None if partition.first_page is None else range(partition.first_page, partition.last_page + 1)
                found = answers(transport, s.policy, pacer, key, pages, s.start_page, s.max_pages, s.json_path)
            else:
                found = iter([(None, *send(transport, s.policy, pacer, key, None))])
            for page, answer, attempts in found:
                good = answer.status == 200 and attempts[-1]["error"] is None
                if not good and s.on_error == "fail" and answer.status not in EMPTY_STATUSES:
                    raise RuntimeError(
                        f"request failed after {len(attempts)} attempts: status {answer.status}, "
                        f"error {attempts[-1]['error']} (key={key!r}, page={page})"
                    )
                yield (
                    key,
                    page,
                    answer.status,
                    answer.text,
                    attempts[-1]["error"],
                    pid,
                    [
                        (
                            a["attempt"],
                            dt.datetime.fromtimestamp(a["requested_at"], tz=dt.timezone.utc),
                            a["status"],
                            a["error"],
                            a["elapsed_ms"],
                            a["wait_s"],
                        )
                        for a in attempts
                    ],
                )


class RestDataSource(DataSource):
    """Python data source ``rest`` returning the response table."""

    transport_factory = None

    @classmethod
    def name(cls):
        return "rest"

    def schema(self):
        return RESPONSE_SCHEMA

    def reader(self, schema):
        reader_cls = type("BoundRestReader", (RestReader,), {"transport_factory": type(self).transport_factory})
        return reader_cls(self.options)


def register(spark: SparkSession, transport_factory=None) -> None:
    """Register the ``rest`` format; ``transport_factory()`` replaces real
    HTTP (for stand-in endpoints)."""
    from restweave.sources.fetch import ship_code

    ship_code(transport_factory, RestDataSource)
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    source = type("RestSource", (RestDataSource,), {"transport_factory": staticmethod(transport_factory)
                                                    if transport_factory else None})
    spark.dataSource.register(source)


def read_rest(spark: SparkSession, schema: T.StructType | None = None, bind: str = "name", **options) -> DataFrame:
    """Read an endpoint into a typed flat table.

    Fetches the response table, keeps good responses (failed requests fail
    the read unless ``on_error='skip'``), finds records at ``json_path``
    (a root array gives its elements), flattens them and binds ``schema``'s
    fields by normalised name (``bind='position'`` binds by place, as a
    plain row loop does).  Without a schema every flattened key of the first
    record becomes a text column; one request, sent beforehand, finds them."""
    from restweave.functions import coerce
    from restweave.operators import records as R

    def flat(options: dict) -> DataFrame:
        responses = spark.read.format("rest").options(**{k: str(v) for k, v in options.items()}).load()
        good = responses.where((F.col("status") == 200) & F.col("error").isNull())
        return R.with_normalized_keys(R.flatten_records(R.explode_records(good, options.get("json_path"))))

    recs = flat(options)
    if schema is None:
        first = flat(_probe(options)).orderBy("position").select("leaves").first()
        names = [leaf["key"] for leaf in first["leaves"]] if first else []
        fields = [(n, "string", True) for n in names]
    else:
        fields = [(f.name, f.dataType.typeName(), f.nullable) for f in schema.fields]
    leaves = F.col("leaves")
    if schema is None:  # inferred columns are exact keys: a.b and ab differ
        bound = [(n, t, nl, R.leaf_by_key(leaves, n)) for n, t, nl in fields]
    elif bind == "position":
        bound = [(n, t, nl, R.leaf_by_position(leaves, i)) for i, (n, t, nl) in enumerate(fields)]
    else:
        bound = [(n, t, nl, R.leaf_by_name(leaves, n)) for n, t, nl in fields]
    return R.typed_select(recs, [], [(n, coerce.declared_type_py(t), nl, leaf) for n, t, nl, leaf in bound])


def _probe(options: dict) -> dict:
    """Options that send only the first request of a read."""
    first = {k: v for k, v in options.items() if k != "partitioning_strategy"} | {"max_pages": 1}
    if options.get("param_list"):
        first["param_list"] = next((k for k in str(options["param_list"]).split(",") if k.strip()), "")
    return first


def declared_schema(spark: SparkSession, path: str) -> T.StructType:
    """The schema that a document of declared fields describes."""
    from restweave.operators.specs import parse_schema_docs

    docs = spark.read.text(path, wholetext=True).selectExpr("0L AS schema_id", "value AS schema_json")
    fields = parse_schema_docs(docs).orderBy("ordinal").collect()
    return T.StructType([T.StructField(f.name, T.StructType.fromDDL(f"x {f.type}")[0].dataType, f.nullable) for f in fields])


def read_from_config(
    spark: SparkSession,
    spec_json: str,
    schema: T.StructType | None = None,
    schema_root: str = "",
    secret: Callable[[str], str] | None = None,
    **overrides,
) -> DataFrame:
    """Run a read from a job spec document (``ingest-source-config``).

    Without a ``schema``, the spec decides: ``infer_schema`` infers one, else
    the document at ``schema_path``, relative to ``schema_root``, declares it.
    ``secret`` turns the ``secret_ref`` of the spec's ``auth`` into the token
    or password; ``overrides`` replace single options."""
    cfg = json.loads(spec_json)["ingest-source-config"]
    ep = cfg.get("endpoint", {})
    options = {
        "base_url": cfg.get("base-url", ""),
        "endpoint": ep.get("endpoint-name", ""),
        "params": json.dumps(ep.get("params", {})),
        "headers": json.dumps(ep.get("headers", {"Accept": "application/json"})),
        "pagination": str(ep.get("pagination", {}).get("enabled", "false")),
        "partitioning_strategy": cfg.get("partitioning_strategy", ""),
        "chunk_size": str(cfg.get("chunk_size", 10)),
    }
    for opt in ("json_path", "param_key"):
        if cfg.get(opt):
            options[opt] = cfg[opt]
    auth = cfg.get("auth")
    if auth and not {"auth_token", "password"} & set(overrides):
        if secret is None:
            raise ValueError("the spec needs credentials: give secret, auth_token or username and password")
        found = secret(auth["secret_ref"])
        options |= {"username": auth["username"], "password": found} if auth["kind"] == "basic" else {"auth_token": found}
    options.update({k: str(v) for k, v in overrides.items()})
    if schema is None and str(cfg.get("infer_schema", "")).lower() != "true" and cfg.get("schema_path"):
        schema = declared_schema(spark, schema_root.rstrip("/") + "/" + cfg["schema_path"] if schema_root else cfg["schema_path"])
    return read_rest(spark, schema=schema, **options)
