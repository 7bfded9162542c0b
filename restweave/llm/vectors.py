"""Vectors of whole numbers, whose distances and means are exact.

Float sums depend on their order, so results would change with the
partitioning.  Here components are scaled and rounded down once; everything
after that is integer arithmetic.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Scaled components are held within this distance of zero, so that squared
#: distances of 64 components are exact in floats and in 64-bit integers.
SPAN = 1 << 22


def usable(vector: Column, dims: int) -> Column:
    """Whether ``vector`` has ``dims`` components, none null, NaN or infinite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce((F.size(vector) == dims) & finite, F.lit(False))


def whole(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of each component ``x``, held within ``SPAN``."""

    def held(x: Column) -> Column:
        return F.least(F.greatest(F.floor(x.cast("double") * scale), F.lit(-SPAN)), F.lit(SPAN)).cast("int")

    return F.transform(vector, held)


def matrix(column: pa.Array, kind: str = "int64") -> np.ndarray:
    """A column of equally long lists, one list a row."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def lists(rows: np.ndarray) -> pa.Array:
    """The reverse of :func:`matrix`."""
    ends = np.arange(len(rows) + 1, dtype="int32") * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel()))


def floor_means(rows: DataFrame, members: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]], old: np.ndarray) -> np.ndarray:
    """``old``, each row replaced by the mean of its members, rounded down.

    ``members`` gives, for a batch of ``rows``, the row of ``old`` that each
    value belongs to, and the values.  Rows without members stay.  Each task
    adds up its own members, so only one row a group and task is shuffled,
    however many members a group has, and one a group reaches the driver."""
    size, width = old.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, width + 1), "int64")
        for batch in batches:
            group, values = members(batch)
            total[:, 0] += np.bincount(group, minlength=size)
            for i in range(width):
                total[:, i + 1] += np.bincount(group, values[:, i], size).astype("int64")
        used = np.flatnonzero(total[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(used), lists(total[used])], ["group", "sums"])

    cells = rows.mapInArrow(sums, "group long, sums array<long>").select("group", F.posexplode("sums").alias("place", "value"))
    found = np.zeros((size, width + 1), "int64")
    for group, place, value in cells.groupBy("group", "place").agg(F.sum("value")).collect():
        found[group, place] = value
    return np.where(found[:, :1] > 0, found[:, 1:] // np.maximum(found[:, :1], 1), old)
