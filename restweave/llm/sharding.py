"""Sharding by a consistent-hash ring with bounded loads.

Each shard stands at many places of a ring.  A row belongs to the first shard
at or after its own place.  Shards have a capacity; the rows that overflow a
full one continue clockwise to the next shard with room.  So shards are
balanced by construction, and a changed shard count moves few rows besides
those that its share demands.

Only counts per arc of the ring reach the driver, as many as the ring has
places.  Rows are numbered inside each arc by prefix sums over tasks, so
neither a hot arc nor a repeated key is ever gathered in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from restweave.llm.tables import written

PLACES = 64


def ring(shards: int, places: int = PLACES) -> list[tuple[int, int]]:
    """(place, shard) in ring order; places are signed 64-bit numbers."""
    from xxhash import xxh64_intdigest

    return sorted((xxh64_intdigest(f"{s}/{i}") - (1 << 63), s) for s in range(shards) for i in range(places))


def placed(counts: list[int], owners: list[int], shards: int, slack: float = 0.0) -> list[tuple[int, int, int, int, int]]:
    """Which rows of each arc go where: (arc, first, behind, shard, slot) for
    rows ``first`` to ``behind - 1`` of the arc, which take the shard's slots
    from ``slot`` on.  ``slack`` is the share by which a shard may exceed the
    mean; with 0, shards differ by one row at most."""
    total, loads, out = sum(counts), [0] * shards, []
    room = [total // shards + (s < total % shards) for s in range(shards)]
    if slack:
        room = [max(r, int(total * (1 + slack) / shards)) for r in room]

    def put(arc: int, first: int, shard: int) -> int:
        n = min(counts[arc] - first, room[shard] - loads[shard])
        if n > 0:
            out.append((arc, first, first + n, shard, loads[shard]))
            loads[shard] += n
        return first + max(n, 0)

    rest = [(arc, put(arc, 0, owner)) for arc, owner in enumerate(owners)]
    for arc, first in rest:
        step = arc
        while first < counts[arc]:
            step = (step + 1) % len(owners)
            first = put(arc, first, owners[step])
    return out


def sharded(rows: DataFrame, key: str, shards: int, places: int = PLACES, slack: float = 0.0) -> DataFrame:
    """``rows`` with two more columns: ``shard`` (0 to ``shards - 1``) and
    ``slot`` (the row's number in its shard, gapless from 0).

    ``rows`` must be narrow: it is written once and read back.  Rows with a
    null key share a place, as rows with equal keys do; overflow spreads them.
    Columns named ``shard`` or ``slot`` are replaced."""
    rows = rows.drop("shard", "slot")
    spots = ring(shards, places)
    at = np.array([p for p, _ in spots])

    def numbered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, seen = TaskContext.get().partitionId(), np.zeros(len(at), "int64")
        for batch in batches:
            arc = np.searchsorted(at, batch.pop("_place").to_numpy()) % len(at)
            nth = seen[arc] + pd.Series(arc).groupby(arc).cumcount().to_numpy()
            seen += np.bincount(arc, minlength=len(at))
            yield batch.assign(_arc=arc.astype("int32"), _task=np.int32(task), _nth=nth)

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    stamped = written(
        rows.withColumn("_place", F.xxhash64(F.col(f"`{key}`"))).mapInPandas(numbered, f"{kept}, _arc int, _task int, _nth long"),
        "shards",
    )
    each = stamped.groupBy("_arc", "_task").agg(F.count(F.lit(1)).alias("_n"))
    counts = dict(each.groupBy("_arc").agg(F.sum("_n")).collect())
    moves = placed([counts.get(a, 0) for a in range(len(at))], [s for _, s in spots], shards, slack)
    # At most one row per place and shard besides: small on every executor.
    plan = rows.sparkSession.createDataFrame(moves, "_arc int, _first long, _behind long, shard int, _slot long")
    earlier = Window.partitionBy("_arc").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    skip = each.select("_arc", "_task", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_skip"))
    return (
        stamped.join(skip, ["_arc", "_task"])
        .withColumn("_nth", F.col("_nth") + F.col("_skip"))
        .join(F.broadcast(plan), "_arc")
        .filter((F.col("_nth") >= F.col("_first")) & (F.col("_nth") < F.col("_behind")))
        .select(*[F.col(f"`{c}`") for c in rows.columns], "shard", (F.col("_slot") + F.col("_nth") - F.col("_first")).alias("slot"))
    )
