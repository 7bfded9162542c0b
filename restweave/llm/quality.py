"""Quality scores from a support vector machine over naive Bayes features.

A text is described by which n-grams it holds, not by how often: n-grams of
characters, as they stand, and n-grams of repetitions, in which a word is
written as the distance to its last occurrence.  Each n-gram is scaled by how
much more of the good than of the bad labelled texts hold it, as naive Bayes
would weigh it.  A linear model with hinge loss is then fitted to the scaled
features by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restweave.llm.tables import small_batches

#: Labelled documents that the model is fitted to, at most.
SAMPLE = 5_000
#: N-grams are told apart by this many bits of their hashes, so a document of
#: the sample takes 8 KB however long it is.
BITS = 16
CHARACTERS, REPETITIONS = (1, 2, 3), (1, 2, 3, 4)
#: A word repeats another one if that stands at most so many words before it.
REACH = 3
#: Dual coordinate descent: the largest dual variable, and passes over the sample.
COST, PASSES = 1.0, 10
#: Of so many documents of the sample one only serves to turn margins into probabilities.
CALIBRATING = 5
#: Odd multipliers for hashing.
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], "uint64")


def _mark(held: np.ndarray, symbols: np.ndarray, size: int, kind: int) -> None:
    """Marks the n-grams of ``size`` ``symbols`` in ``held``."""
    count = len(symbols) - size + 1
    if count > 0:
        hashes = np.full(count, 2 * size + kind, "uint64")
        for i in range(size):
            hashes = (hashes ^ symbols[i : i + count]) * FACTORS[i]
            hashes ^= hashes >> np.uint64(29)
        held[hashes >> np.uint64(64 - BITS)] = True


def repetitions(text: str) -> np.ndarray:
    """For each word how many words before it the same one stands, 0 if none
    does within ``REACH``."""
    numbers: dict[str, int] = {}
    words = np.array([numbers.setdefault(w, len(numbers)) for w in text.split()], "int64")
    found = np.zeros(len(words), "uint64")
    for back in range(REACH, 0, -1):
        found[back:][words[back:] == words[:-back]] = back
    return found


def held_by(text: str) -> np.ndarray:
    """Which n-grams ``text`` holds."""
    held = np.zeros(1 << BITS, bool)
    characters = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "uint32").astype("uint64")
    for size in CHARACTERS:
        _mark(held, characters, size, 0)
    repeated = repetitions(text)
    for size in REPETITIONS:
        _mark(held, repeated, size, 1)
    return held


@dataclass(frozen=True)
class Classifier:
    """``ratios`` of each n-gram, ``weights`` of the scaled features with their
    ``bias``, and the line that turns a margin into log odds."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def margin(self, held: np.ndarray) -> float:
        scaled, places = _scaled(held, self.ratios)
        return float(self.weights[places] @ scaled) + self.bias

    def score(self, text: str) -> float:
        """Probability that ``text`` is good."""
        return 1 / (1 + float(np.exp(-np.clip(self.slope * self.margin(held_by(text)) + self.offset, -500, 500))))


def _scaled(held: np.ndarray, ratios: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of a text, scaled to length 1, and their places."""
    places = np.flatnonzero(held)
    scaled = ratios[places]
    return scaled / max(float(np.sqrt(scaled @ scaled)), 1e-9), places


def _unpacked(packed: bytes) -> np.ndarray:
    return np.unpackbits(np.frombuffer(packed, "uint8")).view(bool)


def log_count_ratios(texts: list[bytes], good: np.ndarray) -> np.ndarray:
    """For each n-gram the log of how much likelier a good text holds it."""
    counts = np.ones((2, 1 << BITS))
    for packed, label in zip(texts, good):
        counts[int(label)] += _unpacked(packed)
    rates = counts / (np.bincount(good, minlength=2)[:, None] + 2)
    return np.log(rates[1] / rates[0])


def hinge_model(texts: list[bytes], good: np.ndarray, ratios: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and bias of the linear model with the least hinge loss.

    Each step solves for the dual variable of one text, with all others held."""
    weights, bias, dual = np.zeros(1 << BITS), 0.0, np.zeros(len(texts))
    order = np.random.default_rng(0)
    for _ in range(PASSES):
        for i in order.permutation(len(texts)):
            sign = 1 if good[i] else -1
            scaled, places = _scaled(_unpacked(texts[i]), ratios)
            loss = 1 - sign * (weights[places] @ scaled + bias)
            # A text and the constant feature have squared length 1 each.
            new = min(max(dual[i] + loss / 2, 0.0), COST)
            step, dual[i] = (new - dual[i]) * sign, new
            weights[places] += step * scaled
            bias += step
    return weights, bias


def calibration(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the log odds of being good over the margin, fitted
    by Newton's method to labels that are smoothed by one text of each kind."""
    positive = int(good.sum())
    aims = np.where(good == 1, (positive + 1) / (positive + 2), 1 / (len(good) - positive + 2))
    features, line = np.column_stack([margins, np.ones(len(margins))]), np.array([1.0, 0.0])
    for _ in range(50):
        odds = 1 / (1 + np.exp(-np.clip(features @ line, -30, 30)))
        bend = features.T @ (features * (odds * (1 - odds))[:, None]) + 1e-3 * np.eye(2)
        line = line + np.clip(np.linalg.solve(bend, features.T @ (aims - odds)), -2, 2)
    return float(line[0]), float(line[1])


def fitted(texts: list[bytes], good: np.ndarray) -> Classifier:
    """The classifier for texts given by their packed n-grams.  Without texts of
    both kinds it gives every text the share of good ones, or one half."""
    nothing = np.zeros(1 << BITS)
    if len(set(good.tolist())) < 2:
        return Classifier(nothing, nothing, 0.0, 0.0, float(np.log((good.sum() + 1) / (len(good) - good.sum() + 1))))
    apart = np.arange(len(texts)) % CALIBRATING == 0
    if len(set(good[apart].tolist())) < 2 or len(set(good[~apart].tolist())) < 2:
        apart[:] = False  # too few texts to set some apart
    taught = [t for t, a in zip(texts, apart) if not a]
    ratios = log_count_ratios(taught, good[~apart])
    model = Classifier(ratios, *hinge_model(taught, good[~apart], ratios), 1.0, 0.0)
    judged = apart if apart.any() else ~apart
    margins = np.array([model.margin(_unpacked(t)) for t, j in zip(texts, judged) if j])
    return Classifier(ratios, model.weights, model.bias, *calibration(margins, good[judged]))


def learned(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality", sample: int = SAMPLE) -> Classifier:
    """The classifier that ``labels`` (``doc_id`` and 0 or 1 in ``label``)
    teach.  Null labels teach nothing; a null text counts as empty.  Of several
    texts with one id one teaches.

    Executors turn the texts of at most ``sample`` labelled documents into
    n-grams; only these reach the driver, 8 KB a document."""
    chosen = (
        labels.select(F.col(f"`{doc_id}`").alias("_id"), F.col(f"`{label}`").cast("int").alias("good"))
        .dropna()
        .orderBy(F.xxhash64("_id"), "_id", "good")
        .limit(sample)
    )
    small_batches(docs.sparkSession)

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: np.packbits(held_by(t)).tobytes())

    texts = docs.select(F.col(f"`{doc_id}`").alias("_id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("_text"))
    held = texts.join(F.broadcast(chosen), "_id").select("_id", "good", packed("_text").alias("held"))
    rows = held.groupBy("_id", "good").agg(F.min("held").alias("held")).select("*", F.xxhash64("_id").alias("place")).collect()
    rows.sort(key=lambda r: (r.place, r.good, bytes(r.held)))
    return fitted([bytes(r.held) for r in rows], np.array([min(max(r.good, 0), 1) for r in rows], "int64"))


def quality(docs: DataFrame, text: Column, classifier: Classifier) -> Column:
    """Score of ``text`` from 0 to 1; null counts as empty.  ``docs`` is the
    table that it belongs to."""
    small_batches(docs.sparkSession)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([classifier.score(t) for t in texts], dtype="float64")

    return scored(F.coalesce(text, F.lit("")))
