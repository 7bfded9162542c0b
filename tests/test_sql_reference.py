"""Spark jobs against their reference SQL, run by DuckDB on the same files."""

import datetime as dt
import math

import duckdb
import pytest
from landed import data_dir

from restweave.operators import specs
from restweave.plans import keys, requests, sql

TABLES = ["api_responses", "job_specs", "schema_docs", "fetch_keys", "log_lines"]

CASES = {
    "land_responses": (requests.land_responses, sql.LAND_RESPONSES),
    "duplicate_landings": (requests.duplicate_landings, sql.DUPLICATE_LANDINGS),
    "late_landings": (requests.late_landings, sql.LATE_LANDINGS),
    "failed_requests": (requests.failed_requests, sql.FAILED_REQUESTS),
    "retry_outcomes": (requests.retry_outcomes, sql.RETRY_OUTCOMES),
    "auth_failures": (requests.auth_failures, sql.AUTH_FAILURES),
    "error_breakdown": (requests.error_breakdown, sql.ERROR_BREAKDOWN),
    "throttle_check": (requests.throttle_check, sql.THROTTLE_CHECK),
    "backoff_check": (requests.backoff_check, sql.BACKOFF_CHECK),
    "key_skew_report": (requests.key_skew_report, sql.KEY_SKEW_REPORT),
    "straggler_partitions": (requests.straggler_partitions, sql.STRAGGLER_PARTITIONS),
    "resume_after_stop": (requests.resume_after_stop, sql.RESUME_AFTER_STOP),
    "endpoint_health_daily": (requests.endpoint_health_daily, sql.ENDPOINT_HEALTH_DAILY),
    "key_list_clean": (keys.key_list_clean, sql.KEY_LIST_CLEAN),
    "parse_schema_docs": (specs.parse_schema_docs_table, sql.PARSE_SCHEMA_DOCS),
}


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def rows_of(records, columns):
    return sorted((tuple(norm(r[c]) for c in columns) for r in records), key=repr)


@pytest.fixture(scope="module")
def duck():
    def run(folder, query):
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
        cur = con.execute(query)
        cols = [d[0] for d in cur.description]
        return [dict(zip(cols, r)) for r in cur.fetchall()], cols

    return run


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, duck, scale, name):
    fn, query = CASES[name]
    folder = data_dir(scale)
    got_df = fn(spark, folder)
    want, cols = duck(folder, query)
    assert [c.lower() for c in got_df.columns] == [c.lower() for c in cols]
    got = [r.asDict() for r in got_df.collect()]
    assert rows_of(got, got_df.columns) == rows_of(want, cols)
