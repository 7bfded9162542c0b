"""What landed attempts cost: filters reach the scan, bodies stay there."""

import re

import pytest
from landed import data_dir

from restweave.operators import requests as Q
from restweave.plans import ingest, requests
from restweave.sources import landing


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_ingest_filters_at_the_scan(spark):
    shown = plan(ingest.spec_records(spark, data_dir("sf0.001"), 6))
    assert re.search(r"PushedFilters: \[[^]]*EqualTo\(spec_id,6\)", shown)


def test_failed_requests_shuffle_no_bodies(spark):
    lines = plan(requests.failed_requests(spark, data_dir("sf0.001"))).splitlines()
    above = lines[: max(i for i, line in enumerate(lines) if "Exchange" in line)]
    assert above and not [line for line in above if "body#" in line]
    assert "good" in Q.with_good(spark.createDataFrame([(200, "{}")], "status int, body string")).columns


@pytest.mark.parametrize("most", [landing.BROADCAST_IDS, 7])
def test_copies_are_dropped_at_the_scan(spark, tmp_path, monkeypatch, most):
    """Copies in one file and in several; one response has a third of all rows."""
    monkeypatch.setattr(landing, "BROADCAST_IDS", most)
    rows = [(i % 60 if i % 3 else 1000, f"body {i % 60 if i % 3 else 1000}") for i in range(300)] + [(2000 + i, "once") for i in range(50)]
    spark.createDataFrame(rows, "response_id long, body string").repartition(4).write.parquet(str(tmp_path / "api_responses.parquet"))
    landed = landing.raw_attempts(spark, str(tmp_path))
    found = landing.without_copies(landed)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, landing.attempts(spark, str(tmp_path)).collect())) == sorted(set(rows))
    assert sorted(map(tuple, landing.without_copies(landed.where("response_id > 1999")).collect())) == sorted(set(rows[300:]))
    # Nothing but keys and addresses is shuffled.
    shown = found._jdf.queryExecution().executedPlan().toString()
    assert "body" in shown and not [line for line in shown.splitlines() if " Exchange" in line and "body" in line]
