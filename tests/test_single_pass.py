"""Reports read and shape the response bodies once, however many figures they give."""

import pytest
from landed import data_dir

from restweave.plans import  schema_inference


def _body_scans(df):
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum("body#" in leaves.apply(i).output().mkString(",") for i in range(leaves.size()))


@pytest.mark.parametrize(
    ("report", "scans"),
    [
        (schema_inference.schema_drift_by_day, 1),
    ],
)
def test_bodies_are_shaped_once(spark, report, scans):
    assert _body_scans(report(spark, data_dir("sf0.001"))) == scans
