"""Tasks that shape response bodies get a bounded number of responses."""

import pytest
from landed import data_dir

from restweave.plans import  ingest, schema_inference
from restweave.sources import landing


def test_responses_of_one_file_are_spread(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(landing, "RESPONSES_PER_TASK", 10)
    rows = [(i % 400, f"body {i % 400}") for i in range(500)]
    spark.createDataFrame(rows, "response_id long, body string").coalesce(1).write.parquet(str(tmp_path / "api_responses.parquet"))
    found = landing.attempts(spark, str(tmp_path))
    parts = found.rdd.glom().map(len).collect()
    assert len(parts) == 50 and max(parts) <= 30
    assert sorted(map(tuple, found.collect())) == sorted(set(rows))


@pytest.mark.parametrize(
    "job",
    [
        lambda spark, folder: ingest._checked_records(spark, folder, 2)[0],
        lambda spark, folder: ingest.spec_records(spark, folder, 4),
        schema_inference.profile_field_types,
        schema_inference.sample_schema_inference,
        lambda spark, folder: ingest.typed_table(spark, folder, 2, ingest.SHIPMENT_KEYS),
    ],
)
def test_job_shapes_spread_responses(spark, monkeypatch, job):
    monkeypatch.setattr(landing, "RESPONSES_PER_TASK", 10)
    assert "REPARTITION_BY_NUM" in job(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
