"""Quality scores: features against plain n-grams, the fit against its own
optimality conditions, and accuracy on held-out documents."""

import numpy as np
import pytest
from landed import data_dir
from rows import TEXTS, documents

from restweave.llm import quality, queries
from restweave.llm.tables import read


def plain(text):
    """N-grams of a text, told apart exactly."""
    words, found = text.split(), set()
    back = [next((b for b in (1, 2, 3) if i >= b and words[i - b] == w), 0) for i, w in enumerate(words)]
    for kind, symbols, sizes in (("c", list(text), quality.CHARACTERS), ("r", back, quality.REPETITIONS)):
        found |= {(kind, *symbols[i : i + n]) for n in sizes for i in range(len(symbols) - n + 1)}
    return found


def test_marks_are_the_ngrams_of_a_text():
    texts = [t for _, t in TEXTS if t is not None and len(t) < 1000] + ["a a b a b b", "ß\U0001f600"]
    for text in texts:
        expected, marks = plain(text), quality.held_by(text).sum()
        assert len(expected) - 5 <= marks <= len(expected)  # a few may share a hash
    for a in texts:
        for b in texts:
            assert (plain(a) == plain(b)) == bool((quality.held_by(a) == quality.held_by(b)).all())


def test_the_hinge_model_is_optimal(monkeypatch):
    """No small change of the weights lowers regularised hinge loss."""
    monkeypatch.setattr(quality, "PASSES", 400)
    rng = np.random.default_rng(1)
    texts = ["".join(rng.choice(list("abcdefgh" if i % 2 else "efghijkl"), 12)) for i in range(40)]
    good = np.array([i % 2 if i % 11 else 1 - i % 2 for i in range(40)])
    packed = [np.packbits(quality.held_by(t)).tobytes() for t in texts]
    ratios = quality.log_count_ratios(packed, good)
    weights, bias = quality.hinge_model(packed, good, ratios)
    rows = np.zeros((40, 1 << quality.BITS))
    for row, text in zip(rows, texts):
        scaled, places = quality._scaled(quality.held_by(text), ratios)
        row[places] = scaled

    def loss(w, b):
        return (w @ w + b * b) / 2 + quality.COST * np.maximum(0, 1 - np.where(good == 1, 1, -1) * (rows @ w + b)).sum()

    least = loss(weights, bias)
    for _ in range(200):
        step = rng.normal(size=40) @ rows * 1e-3
        assert loss(weights + step, bias + rng.normal() * 1e-3) >= least - 1e-6


def test_held_out_documents(spark):
    folder = data_dir("sf0.01")
    found = queries.quality_scores(spark, folder).join(read(spark, folder, "labels"), "doc_id").filter("held_out").collect()
    bad, good = ([r for r in found if r.quality == q] for q in (0, 1))
    assert len(bad) >= 5 and sum(r.predicted == 0 for r in bad) >= 0.8 * len(bad)
    assert sum(r.predicted == 1 for r in good) >= 0.97 * len(good)


@pytest.mark.parametrize("labels", [[], [(9, 1)], [(9, None), (None, 0)], [(9, 1), (12, 0)], [(9, 1), (9, 0), (12, 0)] * 3])
def test_odd_rows_and_few_labels(spark, labels):
    docs = documents(spark)
    classifier = quality.learned(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
    scores = docs.select("text", quality.quality(docs, docs.text, classifier).alias("score")).collect()
    assert len(scores) == len(TEXTS) and all(0 <= r.score <= 1 for r in scores)
    assert len({r.score for r in scores if not r.text}) == 1


def test_an_empty_table(spark):
    docs = documents(spark, [])
    classifier = quality.learned(docs, spark.createDataFrame([(1, 1)], "doc_id long, quality int"))
    assert classifier.score("") == 0.5 and not docs.select(quality.quality(docs, docs.text, classifier)).count()
