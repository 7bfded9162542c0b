"""Audit-log parsing, redaction, key lists and job specs on built rows."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from restweave.operators import specs
from restweave.plans import keys

LOG = "/logs/job_x/job_a_task_1.log"


def lines_df(spark, lines):
    rows = [(LOG, i + 1, text) for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, "log_file string, line_no long, line string")


def test_key_list_clean_rules(spark):
    # Account codes below are made up for the test.
    df = spark.createDataFrame([(" AC-1 ,ac-2,, AC- 3 ,null,N/A,AC-1, AC-4 ",)], "raw string")
    got = [tuple(r) for r in df.select(F.inline(keys.clean_keys(F.col("raw")))).collect()]
    assert got == [(1, "AC-1"), (2, "ac-2"), (4, "AC- 3"), (5, "null"), (6, "N/A"), (7, "AC-1"), (8, "AC-4")]


def test_job_spec_validation(spark):
    docs = [
        (1, "a", json.dumps({"ingest-source-config": {"base-url": "https://h/v2/", "endpoint": {
            "endpoint-name": "/x/", "pagination": {"enabled": "TRUE"}}, "partitioning_strategy": "page",
            "schema_path": "schemas/12.json", "chunk_size": "5"}})),
        (2, "b", '{"ingest-source-config": {"base-url": "h"'),
        (3, " C ", json.dumps({"ingest-source-config": {"base-url": "h", "partitioning_strategy": "Page"}})),
        (4, "d", json.dumps({"ingest-source-config": {"base-url": "h", "partitioning_strategy": "param"}})),
        (5, "e", json.dumps({"other": {}})),
    ]
    df = spark.createDataFrame(docs, "spec_id long, spec_name string, spec_json string")
    got = {r.spec_id: r for r in specs.parse_job_specs(df).collect()}
    assert got[1].valid and got[1].url == "https://h/v2/x" and got[1].pagination and got[1].chunk_size == 5
    assert got[1].schema_id == 12
    assert (got[2].valid, got[2].reason, got[2].url) == (False, "bad_json", None)
    assert (got[3].reason, got[3].spec_name) == ("bad_strategy", "C")
    assert got[4].reason == "missing_param_key"
    assert got[5].reason == "bad_json"


def test_schema_docs_mapping(spark):
    doc = json.dumps({"fields": [{"name": "a", "type": "Long"}, {"name": "b", "type": "decimal", "nullable": False}]})
    df = spark.createDataFrame([(9, doc)], "schema_id long, schema_json string")
    got = [tuple(r) for r in specs.parse_schema_docs(df).collect()]
    assert got == [(9, 1, "a", "Long", "long", True), (9, 2, "b", "decimal", "string", False)]


def test_max_before_matches_plain_scan_for_any_bucketing(spark):
    from restweave.operators.ranking import max_before

    rows = [(i % 37, (i * 7919) % 101) for i in range(300)]
    df = spark.createDataFrame(rows, "k long, v long")
    want = {}
    for k in sorted({k for k, _ in rows}):
        earlier = [v for kk, v in rows if kk < k]
        want[k] = max(earlier) if earlier else None
    for per_bucket in (1_000_000, 5):
        got = {r.k: r.m for r in max_before(df, "k", "v", "m", rows_per_bucket=per_bucket).collect()}
        assert got == want
