"""Clusters and codes of vectors against a plain search of every centroid."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from restweave.llm import centroids, vector_codes
from restweave.llm.vectors import SPAN

NAN, INF = float("nan"), float("inf")
SCHEMA = "vec_id long, embedding array<float>, label int, cluster string, code int, vector string"


def made_up(count=700, dims=8, seed=3):
    """Clustered vectors on a coarse grid, so that ties are common; with copies,
    repeated and null ids, and vectors that can't be used."""
    rng = np.random.default_rng(seed)
    middles = rng.integers(-4, 5, (6, dims)) / 4
    rows = [(i, (middles[i % 6] + rng.integers(-2, 3, dims) / 16).tolist(), i % 3 if i % 7 else None) for i in range(count)]
    rows += [rows[5]] * 200 + [(5, rows[9][1], 1), (None, rows[1][1], None), (None, rows[2][1], 2)]
    odd = [None, [], [0.5], [0.5] * (dims + 1), [None] + [0.0] * (dims - 1), [NAN] * dims, [INF] + [0.0] * (dims - 1)]
    return rows, rows + [(10_000 + i, v, 0) for i, v in enumerate(odd)]


def frame(spark, rows):
    return spark.createDataFrame([(*r, "a", 1, "b") for r in rows], SCHEMA).repartition(5)


def scaled(vector, scale):
    return [int(np.floor(x * scale)) for x in np.array(vector, "float32").astype("float64")]


def nearest(vector, entries):
    far = [sum((a - b) ** 2 for a, b in zip(vector, e)) for e in entries]
    return far.index(min(far)), min(far)


def moved(entries, vectors, found):
    """Entries at the mean of their vectors, rounded down."""
    members = defaultdict(list)
    for v, f in zip(vectors, found):
        members[f].append(v)
    return [[sum(c) // len(members[i]) for c in zip(*members[i])] if i in members else e for i, e in enumerate(entries)]


def test_clusters_equal_a_search_of_all_centroids(spark):
    good, rows = made_up()
    vectors = [(i, scaled(v, 64)) for i, v, _ in good]
    digest = lambda i: hashlib.sha256(f"1:{'' if i is None else i}".encode()).hexdigest()
    middles = [v for i, v in sorted(vectors, key=lambda r: (digest(r[0]), r[1]))[:7]]
    for _ in range(3):
        middles = moved(middles, [v for _, v in vectors], [nearest(v, middles)[0] for _, v in vectors])
    expected = [(i, *nearest(v, middles)) for i, v in vectors]
    inertia = defaultdict(int)
    for _, c, d in expected:
        inertia[c] += d
    names = [hashlib.sha256(",".join(map(str, m)).encode()).hexdigest() for m in middles]
    expected = [(i, c, d, inertia[c], sum(inertia.values()), names[c]) for i, c, d in expected]
    found = centroids.clustered(frame(spark, rows), 7, 3, 8)
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, expected))


def test_a_tie_goes_to_the_smaller_number():
    tournament = centroids.Tournament(np.array([[2, 0], [0, 0], [2, 0], [0, 2]]))
    assert tournament.winners(np.array([[1, 0], [2, 0], [0, 1], [1, 1], [0, 2]])).tolist() == [0, 0, 1, 0, 3]


@pytest.mark.parametrize("entries", [5, 90])
def test_codes_equal_a_search_of_all_entries(spark, entries):
    good, rows = made_up()
    vectors = [(i, scaled(v, 1024), label) for i, v, label in good]
    first = sorted(vectors, key=lambda r: (r[0] is None, r[0] or 0, r[1]))[:entries]
    codes, errors, numbers = [""] * len(vectors), [0] * len(vectors), []
    for part in (slice(0, 4), slice(4, 8)):
        book, own = [v[part] for _, v, _ in first], [v[part] for _, v, _ in vectors]
        for _ in range(4):
            book = moved(book, own, [nearest(v, book)[0] for v in own])
        for i, v in enumerate(own):
            entry, far = nearest(v, book)
            codes[i], errors[i] = codes[i] + f"{entry:02x}", errors[i] + far
        numbers += [str(x) for entry in book for x in entry]
    totals = defaultdict(int)
    for (*_, label), error in zip(vectors, errors):
        totals[label] += error
    digest = hashlib.sha256(",".join(numbers).encode()).hexdigest()
    expected = [(i, c, e, totals[label], digest) for (i, _, label), c, e in zip(vectors, codes, errors)]
    found = vector_codes.coded(frame(spark, rows), 8, parts=2, entries=entries)
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, expected))


def test_bounds_spare_most_distances():
    """Entries that hardly move are ruled out without a look at them."""
    rng = np.random.default_rng(5)
    middles = rng.integers(-2000, 2000, (256, 16))
    parts = (middles[rng.integers(0, 256, 5000)] + rng.integers(-40, 40, (5000, 16))).astype("float64")
    history, groups, measured = [middles], vector_codes.groups_of(middles), []
    known = vector_codes.Sought(np.zeros(5000, int), np.zeros((5000, vector_codes.GROUPS), int), np.zeros((5000, vector_codes.GROUPS), int))
    for _ in range(4):
        known, far, count = vector_codes.Codebook(history, groups).seek(parts, known)
        assert (far == ((parts[:, None] - history[-1][None]) ** 2).sum(axis=2).min(axis=1)).all()
        measured.append(count)
        history.append(history[-1] + rng.integers(-5, 6, middles.shape))
    assert measured[0] > 5000 * 256 and max(measured[1:]) < measured[0] / 10


def test_huge_components_are_held_and_few_vectors_make_few_clusters(spark):
    rows = [(1, [1e30, -1e30], 0), (2, [0.0, 0.5], 0)]
    clusters = {r.vec_id: r for r in centroids.clustered(frame(spark, rows), 16, 3, 2).collect()}
    assert {r.distance for r in clusters.values()} == {0} and clusters[1].cluster != clusters[2].cluster
    name = hashlib.sha256(f"{SPAN},{-SPAN}".encode()).hexdigest()
    assert clusters[1].centroid_sha256 == name
    codes = vector_codes.coded(frame(spark, rows), 2, parts=1).collect()
    assert sorted((r.vec_id, r.code, r.error) for r in codes) == [(1, "00", 0), (2, "01", 0)]


def test_empty_tables_give_empty_results(spark):
    for rows in ([], [(1, None, 2)]):
        found = centroids.clustered(frame(spark, rows), 4, 3, 8)
        assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"] and not found.count()
        found = vector_codes.coded(frame(spark, rows), 8)
        assert found.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"] and not found.count()
