"""Shaping does no work per field or line that one pass over a record can do."""

import json

import pytest
from landed import data_dir
from pyspark.sql import functions as F

from restweave.operators import records as R
from restweave.plans import  ingest, schema_inference
from restweave.plans.schema_inference import value_class
from restweave.session import prepare
from restweave.sources import landing


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        lambda spark, folder: ingest.typed_table(spark, folder, 2, ingest.SHIPMENT_KEYS),
        lambda spark, folder: ingest.typed_table(spark, folder, 4, ["run_id"]),
    ],
)
def test_fields_are_found_without_a_lambda_per_leaf(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    assert "array_position(leaves" in plan and "filter(leaves" not in plan


def test_common_timestamps_are_classed_by_a_cast(spark):
    prepare(spark)
    texts = ["2024-02-29T23:59:58", "2020-W53-7", "20240630T081500Z", "2025-02-29", "2024", "depot"]
    df = spark.createDataFrame([(1, json.dumps(texts))], "id long, body string")
    classed = R.explode_records(df, None).orderBy("position").select(value_class(F.col("record")).alias("class"))
    assert [r[0] for r in classed.collect()] == ["timestamp"] * 3 + ["string"] * 3
    assert "try_cast" in str(value_class(F.col("record"))).lower()


def test_records_behind_the_sample_are_not_sorted(spark):
    plan = _plan(schema_inference.sample_schema_inference(spark, data_dir("sf0.001"), 7))
    assert "<= 7)" in plan.split("WindowGroupLimit")[-1]


def test_repeated_member_of_a_record_keeps_first_place_and_last_value(spark):
    prepare(spark)
    df = spark.createDataFrame([(1, '{"a":{"x":1,"y":2,"x":"3"},"b":0,"a.y":4,"b":null}')], "id long, body string")
    leaves = R.flatten_records(R.explode_records(df, None)).select(F.inline("leaves"))
    assert [(r.key, r.kind, r.text) for r in leaves.collect()] == [("a.x", "string", "3"), ("a.y", "number", "4"), ("b", "null", None)]


def test_only_the_first_responses_with_records_are_searched_for_the_sample(spark, tmp_path, monkeypatch):
    # Made-up responses: the earliest has no record, later ones have two each.
    rows = [(i, 1, 200, 100 - i, json.dumps({"r": [] if i == 9 else [{f"k{i}": 1}, {"z": 2}]})) for i in range(10)]
    landed = spark.createDataFrame(rows, "response_id long, spec_id long, status int, at long, body string")
    landed.selectExpr("* except (at)", "timestamp_seconds(at) AS requested_at").write.parquet(str(tmp_path / "api_responses.parquet"))
    read = []

    def noted(*args):
        read.append(landing.attempts(*args))
        return read[-1]

    monkeypatch.setattr(schema_inference, "attempts", noted)
    monkeypatch.setattr(schema_inference.S, "spec_paths", lambda spark, folder: {1: "r"})
    found = schema_inference.sample_schema_inference(spark, str(tmp_path), 3).orderBy("first_seen").collect()
    assert [(r.name, r.records_with_key, r.sample_size) for r in found] == [("k8", 1, 3), ("z", 1, 3), ("k7", 1, 3)]
    assert sorted(r.response_id for r in read[-1].collect()) == [6, 7, 8]
