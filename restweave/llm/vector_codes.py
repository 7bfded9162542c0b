"""Short codes for vectors: each part of a vector becomes the number of the
nearest entry in a codebook that is learned for that part.

Learning assigns all parts again in every round, although few of them change
their entry.  So each part remembers how near any other entry was when it last
looked, one lower bound for each group of entries, with the round of that look.
The codebooks of all rounds are retained.  They give the distance between where
an entry stood then and where it stands now: the norm of the sum of its moves,
which is never more than the sum of their norms.  A group whose bound, less the
farthest such move, still exceeds the distance to the part's own entry cannot
hold a nearer one and isn't scanned.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from restweave.llm.tables import written
from restweave.llm.vectors import floor_means, lists, matrix, usable, whole

#: Groups of entries in a codebook, each with a bound of its own.
GROUPS = 16
#: Bounds are rounded down to whole numbers that fit into a short.
MOST_BOUND = 32_767
#: Labels whose sums are broadcast, at most.
FEW_LABELS = 50_000
#: Beyond the rounding errors of square roots.
SLACK = 1e-3


@dataclass
class Sought:
    """What the parts at one position know: the number of the nearest entry,
    and for each group a lower bound of the distance to its other entries with
    the round in which it was measured."""

    code: np.ndarray
    bound: np.ndarray
    stamp: np.ndarray


def groups_of(codebook: np.ndarray) -> list[np.ndarray]:
    """Numbers of the entries that are nearest to each of the first ``GROUPS``
    ones: entries that lie together are ruled out together."""
    heads = codebook[:GROUPS]
    near = ((codebook[:, None] - heads[None]) ** 2).sum(axis=2).argmin(axis=1)
    return [np.flatnonzero(near == g) for g in range(GROUPS)]


class Codebook:
    """One position's codebook in the present round, and how far its groups
    have moved since each earlier one."""

    def __init__(self, history: list[np.ndarray], groups: list[np.ndarray]):
        self.entries, self.round, self.groups = history[-1].astype("float64"), len(history) - 1, groups
        net = [np.sqrt(((history[-1] - then) ** 2).sum(axis=1)) for then in history]
        self.moved = np.array([[m[g].max(initial=0) for g in groups] for m in net])
        self.group_of = np.zeros(len(self.entries), "int64")
        for number, members in enumerate(groups):
            self.group_of[members] = number

    def seek(self, parts: np.ndarray, known: Sought) -> tuple[Sought, np.ndarray, int]:
        """The nearest entry of each part (of equally near ones the first), with
        its squared distance, and how many distances were measured."""
        rows, squares = np.arange(len(parts)), (parts**2).sum(axis=1)
        code = known.code.copy()
        own = ((parts - self.entries[code]) ** 2).sum(axis=1)
        best, measured = own.copy(), len(parts)
        stale = known.bound - self.moved[known.stamp, np.arange(len(self.groups))]
        first, second = np.full(stale.shape, np.inf), np.full(stale.shape, np.inf)
        scanned = np.zeros(stale.shape, bool)
        for g, members in enumerate(self.groups):
            again = np.flatnonzero(stale[:, g] <= np.sqrt(best) + SLACK)
            if not len(members) or not len(again):
                continue
            entries = self.entries[members]
            # Whole numbers below 2^53: floats hold them exactly.
            far = squares[again, None] - 2 * parts[again] @ entries.T + (entries**2).sum(axis=1)
            at = far.argmin(axis=1)
            least = far[np.arange(len(again)), at]
            far[np.arange(len(again)), at] = np.inf
            first[again, g], second[again, g], scanned[again, g] = least, far.min(axis=1), True
            measured += far.size
            found = members[at]
            wins = (least < best[again]) | (least == best[again]) & (found < code[again])
            best[again[wins]], code[again[wins]] = least[wins], found[wins]
        # A bound speaks of all entries of the group but the part's own.
        first[rows, self.group_of[code]] = second[rows, self.group_of[code]]
        left = np.flatnonzero((code != known.code) & ~scanned[rows, self.group_of[known.code]])
        old = self.group_of[known.code[left]]
        first[left, old] = np.maximum(np.minimum(stale[left, old], np.sqrt(own[left])), 0) ** 2
        scanned[left, old] = True
        bound = np.where(scanned, np.minimum(np.floor(np.sqrt(first)), MOST_BOUND), known.bound)
        return Sought(code, bound, np.where(scanned, self.round, known.stamp)), best, measured


def coded(
    vectors: DataFrame,
    dims: int,
    parts: int = 4,
    entries: int = 256,
    rounds: int = 4,
    scale: int = 1024,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """A code for each vector, two hexadecimal digits for each of its ``parts``.

    Returns ``vec_id``, ``code``, ``error`` (squared distance between the vector
    and what its code stands for), ``label_error`` (errors summed over vectors
    with the same label; null is one too) and ``codebooks_sha256``.

    Components are rounded down to multiples of 1 / ``scale``.  A codebook starts
    as the parts of the vectors with the smallest ids (null is the greatest), in
    that order, and has at most 256 entries; with fewer vectors it is smaller.
    Entries that no part uses stay.  Vectors that are null, not ``dims`` long or
    hold a null, NaN or infinite component are left out.  Rows with the same id
    stay apart.  An empty table gives an empty result.

    Each round reads the table that the last one wrote to the shared folder."""
    if dims % parts or not 0 < entries <= 256:
        raise ValueError("parts must be equally long, and entries are numbered by one byte")
    spark, width = vectors.sparkSession, dims // parts
    source = F.col(f"`{vector}`")
    state = vectors.filter(usable(source, dims)).select(
        F.col(f"`{vec_id}`").alias("vec_id"),
        F.col(f"`{label}`").alias("label"),
        whole(source, scale).alias("vector"),
        F.array_repeat(F.lit(0).cast("short"), parts).alias("code"),
        F.array_repeat(F.lit(0).cast("short"), parts * GROUPS).alias("bound"),
        F.array_repeat(F.lit(0).cast("short"), parts * GROUPS).alias("stamp"),
    )
    result = StructType([state.schema["vec_id"], state.schema["label"]]).add("code", "string").add("error", "long")
    first = state.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).select("vector").collect()
    if not first:
        return spark.createDataFrame([], result.add("label_error", "long").add("codebooks_sha256", "string")).drop("label")
    start = np.array([r.vector for r in first], "int64")
    history = [[start[:, p * width : (p + 1) * width]] for p in range(parts)]
    groups = [groups_of(h[0]) for h in history]

    def sought(books: list[Codebook], final: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not batch.num_rows:
                    continue
                values = matrix(batch.column("vector"), "float64")
                code, bound, stamp = (matrix(batch.column(c)) for c in ("code", "bound", "stamp"))
                error = np.zeros(len(values), "int64")
                for p, book in enumerate(books):
                    part, own = slice(p * width, (p + 1) * width), slice(p * GROUPS, (p + 1) * GROUPS)
                    new, far, _ = book.seek(values[:, part], Sought(code[:, p], bound[:, own], stamp[:, own]))
                    code[:, p], bound[:, own], stamp[:, own] = new.code, new.bound, new.stamp
                    error += far.astype("int64")
                about = [batch.column("vec_id"), batch.column("label")]
                if final:
                    digits = [bytes(c).hex() for c in code.astype("uint8")]
                    yield pa.RecordBatch.from_arrays([*about, pa.array(digits), pa.array(error)], ["vec_id", "label", "code", "error"])
                else:
                    kept = [lists(x.astype("int16")) for x in (code, bound, stamp)]
                    yield pa.RecordBatch.from_arrays([*about, batch.column("vector"), *kept], ["vec_id", "label", "vector", "code", "bound", "stamp"])

        return run

    for _ in range(rounds):
        state = written(state.mapInArrow(sought([Codebook(h, g) for h, g in zip(history, groups)], False), state.schema), "codes")

        def members(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
            code, values = matrix(batch.column("code")), matrix(batch.column("vector"))
            return (code + np.arange(parts) * len(start)).ravel(), values.reshape(-1, width)

        means = floor_means(state, members, np.concatenate([h[-1] for h in history]))
        for p, h in enumerate(history):
            h.append(means[p * len(start) : (p + 1) * len(start)])

    last = sought([Codebook(h, g) for h, g in zip(history, groups)], True)
    found = written(state.mapInArrow(last, result), "coded")
    numbers = ",".join(str(x) for h in history for x in h[-1].ravel().tolist())
    return found.join(label_errors(found), F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256")
    )


def label_errors(found: DataFrame) -> DataFrame:
    """Errors summed over each label.  Few labels are broadcast; many are joined
    by a shuffle, in which Spark splits the rows of a frequent one."""
    sums = written(found.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")), "labels")
    return F.broadcast(sums) if sums.count() <= FEW_LABELS else sums
