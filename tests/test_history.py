"""Neighbour rows and global numbering, and the history jobs built on them.

Each distributed result is compared with the plain window version, which
keeps a whole group in one task but states the intended answer directly.
"""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from restweave.operators.ranking import global_row_number, neighbour_within


def skewed_frame(spark):
    # Made-up rows: group 1 holds more than a third of them, some groups are
    # NULL, and values repeat so only the order key is unique.
    rows = []
    for i in range(600):
        g = 1 if i % 3 == 0 or i % 7 == 0 else (None if i % 11 == 0 else i % 13)
        rows.append((g, (i * 7919) % 1009, i, None if i % 5 == 0 else f"v{i % 4}"))
    return spark.createDataFrame(rows, "g int, t long, seq long, v string").repartition(5)


def test_global_row_number_is_dense_in_order(spark):
    df = skewed_frame(spark)
    got = global_row_number(df, [F.col("t"), F.col("seq")], "n").orderBy("n").collect()
    assert [r.n for r in got] == list(range(1, 601))
    keys = [(r.t, r.seq) for r in got]
    assert keys == sorted(keys)


@pytest.mark.parametrize("offset", [-1, 1])
def test_neighbour_matches_window_lag_and_lead(spark, offset):
    df = skewed_frame(spark)
    order = [F.col("t"), F.col("seq")]
    got = {
        r.seq: (r.n_v, r.n_t, r.n_present)
        for r in neighbour_within(df, ["g"], order, ["v", "t"], offset, "n_").collect()
    }
    w = Window.partitionBy("g").orderBy("t", "seq")
    shift = F.lag if offset < 0 else F.lead
    want = {
        r.seq: (r.v2, r.t2, r.present)
        for r in df.select(
            "seq",
            shift("v").over(w).alias("v2"),
            shift("t").over(w).alias("t2"),
            shift("seq").over(w).isNotNull().alias("present"),
        ).collect()
    }
    assert got == want


def _window_history(obs):
    w = Window.partitionBy("id").orderBy("requested_at", "response_id", "page", "position")
    starts = obs.withColumn("_prev", F.lag("status").over(w)).where(
        F.col("_prev").isNull() | (F.col("_prev") != F.col("status"))
    )
    return starts.select(
        "id", "status", F.col("requested_at").alias("valid_from"), F.lead("requested_at").over(w).alias("valid_to")
    )
