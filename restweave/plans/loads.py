"""One batch that loads every job spec, each on its own.

A spec that cannot be loaded leaves no table and changes nothing for the
others.  What a load delivered is counted while its table is written, so no
table is read again for the report.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor, wait
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from restweave.operators import records as R
from restweave.operators import specs as S
from restweave.plans.ingest import RESPONSE_COLS, spec_records
from restweave.plans.requests import failed_requests_of
from restweave.plans.schema_inference import probe_field_names
from restweave.session import scratch_path

#: Loads that run at the same time; small ones fill the gaps of large ones.
AT_ONCE = 4
OUTCOMES = "spec_id long, outcome string, fields array<string>, rows long, filled array<long>, failed_requests long"


@dataclass(frozen=True)
class Load:
    """What became of one spec; ``filled`` counts the values of each field."""

    outcome: str
    fields: list[str] | None = None
    rows: int = 0
    filled: list[int] | None = None


def unique_names(names: Sequence[str]) -> list[str]:
    """Column names that differ in more than case: a later ``ID`` beside ``id``
    becomes ``ID_2``."""
    taken: set[str] = set()
    found = []
    for name in names:
        new, n = name, 1
        while new.lower() in taken:
            n += 1
            new = f"{name}_{n}"
        taken.add(new.lower())
        found.append(new)
    return found


def load_spec(spark: SparkSession, folder: str, spec: S.Spec, inferred: Sequence[str], path: str) -> Load:
    """Writes the typed table of one valid spec to ``path``.

    The write fails as a whole, and leaves no rows, when a record lacks a value
    that its schema requires."""
    leaves = F.col("leaves")
    if spec.infer_schema:
        bound = [(name, "string", True, R.leaf_by_key(leaves, name)) for name in inferred]
    else:
        declared = S.load_all_schemas(spark, folder).get(spec.schema_id, [])
        bound = [(f.name, f.type, f.nullable, R.leaf_by_name(leaves, f.name)) for f in declared]
    if not bound:
        return Load("no_schema")
    keys, fields = [*RESPONSE_COLS, "position"], [name for name, *_ in bound]
    columns = unique_names([*keys, *fields])
    typed = R.typed_select(spec_records(spark, folder, spec.spec_id), keys, bound).toDF(*columns)
    seen = Observation(f"load of spec {spec.spec_id}")
    filled = [F.count(F.col(f"`{c}`")).alias(f"filled_{i}") for i, c in enumerate(columns[len(keys) :])]
    try:
        typed.observe(seen, F.count(F.lit(1)).alias("rows"), *filled).write.parquet(path)
    except Exception as error:
        if R.MISSING_VALUE in str(error):
            return Load("null_in_required")
        raise
    # Spark may find out that there are no rows and skip the count.
    counts = seen.get
    return Load("loaded", fields, counts.get("rows", 0), [counts.get(f"filled_{i}", 0) for i in range(len(fields))])


def ingest_all_specs(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Loads every spec of ``job_specs`` into a typed table of its own,
    ``out/spec-<id>``, and writes all failed requests to ``out/failures``.

    Returns what each load delivered: ``spec_id``; ``outcome``
    (``invalid_spec``, ``no_schema``, ``null_in_required`` or ``loaded``);
    ``fields`` and, in the same order, how many rows have a value in them
    (``filled``); ``rows``; and ``failed_requests``, whatever the outcome.
    An error that is no property of a spec, such as a full disk, is raised once
    all other specs have been loaded.

    ``out`` must be new; by default it is a new folder under the checkpoint
    folder."""
    out = out or scratch_path(spark, "all-specs")
    specs = S.load_specs(spark, folder)
    valid = [s for s in specs.values() if s.valid]
    names = probe_field_names(spark, folder, *[s.spec_id for s in valid if s.infer_schema])
    with ThreadPoolExecutor(AT_ONCE) as pool:
        failures = pool.submit(failed_requests_of(spark, folder).write.parquet, os.path.join(out, "failures"))
        running = {
            s.spec_id: pool.submit(load_spec, spark, folder, s, names.get(s.spec_id, []), os.path.join(out, f"spec-{s.spec_id}")) for s in valid
        }
        wait([failures, *running.values()])
    failures.result()
    failed = dict(spark.read.parquet(os.path.join(out, "failures")).groupBy("spec_id").count().collect())
    loads = {i: running[i].result() if i in running else Load("invalid_spec") for i in specs}
    rows = [(i, x.outcome, x.fields, x.rows, x.filled, failed.get(i, 0)) for i, x in loads.items()]
    return spark.createDataFrame(rows, OUTCOMES)
