"""Clusters of vectors around centroids, found by tournaments.

The points that are equally far from two centroids lie on a plane.  Its normal
and threshold are computed once for each pair of centroids; then one linear
test tells which of the two is nearer to a vector.  A vector finds the nearest
of k centroids by k - 1 such tests, each of which eliminates one of them, and
only the distance to the winner is ever computed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from restweave.llm.tables import written
from restweave.llm.vectors import floor_means, matrix, usable, whole


class Tournament:
    """Finds the nearest centroid; of equally near ones that with the smaller number."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        squares = (centroids**2).sum(axis=1)
        # A vector x is nearer to j than to i if normals[i, j] . x > thresholds[i, j].
        self.normals = 2 * (centroids[None, :] - centroids[:, None])
        self.thresholds = squares[None, :] - squares[:, None]

    def winners(self, vectors: np.ndarray) -> np.ndarray:
        best = np.zeros(len(vectors), "int64")
        for rival in range(1, len(self.centroids)):
            side = np.einsum("nd,nd->n", vectors, self.normals[best, rival]) - self.thresholds[best, rival]
            best[side > 0] = rival  # on the plane, at zero, the smaller number stays
        return best

    def distances(self, vectors: np.ndarray, winners: np.ndarray) -> np.ndarray:
        return ((vectors - self.centroids[winners]) ** 2).sum(axis=1)


def seeds(vectors: DataFrame, count: int, salt: int) -> np.ndarray:
    """The ``count`` vectors whose salted ids have the smallest hashes: a choice
    that neither the order of the rows nor their partitions change."""
    order = F.sha2(F.concat(F.lit(f"{salt}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    return np.array([r.vector for r in vectors.orderBy(order, "vector").limit(count).collect()], "int64")


def clustered(
    vectors: DataFrame,
    clusters: int,
    rounds: int,
    dims: int,
    scale: int = 64,
    salt: int = 1,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """The cluster of each vector after ``rounds`` of moving every centroid to
    the mean of its vectors.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared, to the centroid),
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and
    over all), and ``centroid_sha256`` (of the centroid's components).

    Components are rounded down to multiples of 1 / ``scale``.  Vectors that are
    null, not ``dims`` long or hold a null, NaN or infinite component are left
    out.  Rows with the same id, or a null one, stay apart and count each.  With
    fewer than ``clusters`` vectors each starts a cluster; a cluster that loses
    all its vectors keeps its centroid.  An empty table gives an empty result.

    Every round is one pass over a table written to the shared folder, and sends
    one sum a cluster and task."""
    spark = vectors.sparkSession
    source = F.col(f"`{vector}`")
    kept = vectors.filter(usable(source, dims)).select(F.col(f"`{vec_id}`").alias("vec_id"), whole(source, scale).alias("vector"))
    kept = written(kept, "vectors")
    centroids = seeds(kept, clusters, salt).reshape(-1, dims)

    for _ in range(rounds if len(centroids) else 0):
        tournament = Tournament(centroids)

        def members(batch: pa.RecordBatch, tournament: Tournament = tournament) -> tuple[np.ndarray, np.ndarray]:
            values = matrix(batch.column("vector"))
            return tournament.winners(values), values

        centroids = floor_means(kept, members, centroids)

    final = Tournament(centroids)
    schema = StructType([kept.schema["vec_id"]]).add("cluster", "integer").add("distance", "long")

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = matrix(batch.column("vector"))
                won = final.winners(values)
                columns = [batch.column("vec_id"), pa.array(won, pa.int32()), pa.array(final.distances(values, won))]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    found = written(kept.mapInArrow(assigned, schema), "clusters")
    inertia = {r.cluster: r.total for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    about = [(c, total, sum(inertia.values()), names[c]) for c, total in inertia.items()]
    table = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(table), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
