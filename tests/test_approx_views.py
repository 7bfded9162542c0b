"""Approximate views checked against plain computations over the landing
tables: exact counts where the view promises them, error bounds where it
uses a sketch."""

import math
import os

import pandas as pd
import pytest
from landed import data_dir

from restweave.plans import requests


def distinct_attempts(folder):
    return pd.read_parquet(os.path.join(folder, "api_responses.parquet")).drop_duplicates("response_id")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_keys_are_exact(spark, scale):
    folder = data_dir(scale)
    a = distinct_attempts(folder)
    a = a[a.request_key.notna()]
    per_key = a.groupby(["spec_id", "request_key"]).size()
    totals = per_key.groupby(level=0).sum()
    want = sorted(
        (int(s), k, int(n)) for (s, k), n in per_key.items() if n >= requests.HEAVY_SHARE * totals[s]
    )
    got = sorted(tuple(r) for r in requests.approx_heavy_keys(spark, folder).collect())
    assert got and got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_latency_quantiles_within_rank_error(spark, scale):
    folder = data_dir(scale)
    a = distinct_attempts(folder)
    a = a[a.elapsed_ms.notna()]
    got = {r.spec_id: r for r in requests.approx_latency_quantiles(spark, folder).collect()}
    assert set(got) == set(a.spec_id.unique())
    for spec_id, values in a.groupby("spec_id").elapsed_ms:
        ordered = sorted(values)
        n = len(ordered)
        assert got[spec_id].n == n
        slack = max(1, math.ceil(n / 10000))
        for q, value in ((0.5, got[spec_id].p50_ms), (0.9, got[spec_id].p90_ms), (0.99, got[spec_id].p99_ms)):
            # The answer is an observed value whose rank is within the
            # sketch's error of q * n.
            assert value in set(int(v) for v in ordered)
            rank = math.ceil(q * n)
            lo = ordered[max(0, rank - 1 - slack)]
            hi = ordered[min(n - 1, rank - 1 + slack)]
            assert lo <= value <= hi
