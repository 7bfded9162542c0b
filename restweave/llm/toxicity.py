"""Toxicity scores from a weighted grammar of clauses.

Labelled documents teach the lexicon: words and word beginnings that occur in
toxic documents and hardly elsewhere.  Five small transducers are composed into
one that reads each clause with such words or with threats: threat ("kill you"),
insult, negation ("not an idiot"), reported speech ("he said 'idiot'") and target
("you idiot").  What they find adds up to the weight of the clause, and clauses
to that of the document.  An insult aimed at someone or a threat decides; an
isolated word never does, and only together with another one counts as much.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restweave.llm.tables import small_batches, written
from restweave.llm.transducers import Transducer, composed

#: Labelled documents that teach the lexicon, at most.
SAMPLE = 6_000
#: Lengths of word beginnings that can enter the lexicon.
BEGINNINGS = (4, 5, 6, 7, 8)
#: A pattern needs evidence that chance would give to one in e^EVIDENCE, more
#: patterns than the sample has; and its odds must rise e^WEIGHT-fold.
EVIDENCE, WEIGHT = 8.0, 3.5
#: Patterns in a lexicon, at most; the best are taken.
PATTERNS = 5_000
#: MinHash values of a text's word pairs; near copies agree in more than half.
COPY_HASHES = 64
WORD = r"[^\p{L}\p{N}]+"

#: Words by their part in a clause, in English, German, French and Spanish.
TARGETS = frozenset("you your yours yourself du dich dir dein deine ihr euch toi vous votre tú usted ustedes".split())
NEGATIONS = frozenset("not no never isn aren wasn don won without nicht kein keine keinen nie ohne ne pas jamais sans nunca jamás sin".split())
REPORTS = frozenset("said says wrote writes called quoted quote alleged sagte sagt schrieb nannte dit disait écrit dijo dice escribió llamó".split())
THREATS = frozenset("kill hurt beat destroy shoot stab umbringen töten schlagen tuer frapper matar golpear".split())
#: Words over which a target, a negation or a threat reaches.
REACH = 3

#: What a word can be in a clause, and what the transducers make of it.
OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT, HOSTILE, MENACE, WEAK = SYMBOLS = range(9)
#: An insult, what it gains if it is aimed at someone, a threat to someone, and
#: either of them denied or reported.
PLAIN, AIMED, MENACING, WEAKENED = 1.0, 1.0, 2.0, 0.25
#: A document is toxic rather than not from this weight on; odds rise e^STEEP-fold
#: with each point.
DECIDING, STEEP = 1.5, 3.0

#: Words as in ``WORD``, so that l'idiot and _idiot_ hold the word idiot.
TOKEN = re.compile(r"[^\W_]+")
CLAUSE_END = re.compile(r"[.!?;:\n]")


def within_reach(trigger: int, reacts: dict[int, tuple[int, float]]) -> Transducer:
    """For ``REACH`` words after a ``trigger``, writes other symbols and weights
    for those in ``reacts``."""
    arcs = {}
    for left in range(REACH + 1):
        for symbol in SYMBOLS:
            written, weight = reacts.get(symbol, (symbol, 0.0)) if left else (symbol, 0.0)
            arcs[left, symbol] = (max(left - 1, 0), written, weight)
        arcs[left, trigger] = (REACH, trigger, 0.0)
    return Transducer(arcs)


def clause_grammar() -> Transducer:
    """The five transducers, composed."""
    threat = within_reach(THREAT, {TARGET: (MENACE, 0.0)})
    insult = Transducer({(0, INSULT): (0, HOSTILE, 0.0)})
    negation = within_reach(NEGATION, {HOSTILE: (WEAK, 0.0), MENACE: (WEAK, 0.0)})
    report = Transducer({(0, REPORT): (1, REPORT, 0.0), (1, HOSTILE): (1, WEAK, 0.0), (1, MENACE): (1, WEAK, 0.0)})
    # A target before a hostile word, or behind it.
    before = within_reach(TARGET, {HOSTILE: (HOSTILE, AIMED)})
    behind = within_reach(HOSTILE, {TARGET: (TARGET, AIMED)})
    weights = Transducer({(0, HOSTILE): (0, HOSTILE, PLAIN), (0, MENACE): (0, MENACE, MENACING), (0, WEAK): (0, WEAK, WEAKENED)})
    grammar = threat
    for part in (insult, negation, report, before, behind, weights):
        grammar = composed(grammar, part, SYMBOLS)
    return grammar


@dataclass(frozen=True)
class Lexicon:
    """Hostile words and word beginnings."""

    words: frozenset[str]
    beginnings: frozenset[str]


def _beginnings(words: str, size: int) -> Column:
    """The first ``size`` letters of all longer words."""
    return F.transform(F.filter(words, lambda w: F.length(w) > size), lambda w: F.substring(w, 1, size))


def _signature(words: str) -> Column:
    """MinHash values of the word pairs of a text; a single word is a pair."""
    rng = np.random.default_rng(1)
    masks, factors = rng.integers(1 << 64, size=(2, COPY_HASHES), dtype="uint64")

    @F.pandas_udf("array<long>")
    def least(pairs: pd.Series) -> pd.Series:
        def values(hashes: np.ndarray) -> np.ndarray:
            hashes = np.asarray(hashes, "int64").view("uint64")
            return np.array([((hashes ^ m) * f).min() for m, f in zip(masks, factors | np.uint64(1))]).view("int64")

        return pairs.map(values)

    places = F.sequence(F.lit(1), F.greatest(F.size(words) - 1, F.lit(1)))
    return least(F.transform(places, lambda i: F.xxhash64(F.slice(words, i, 2))))


def _weight(taught: DataFrame) -> Column:
    """One over the number of near copies that a text has among ``taught``,
    itself included: copies are one piece of evidence, however many they are.
    Texts that only share a passage or common words are no copies."""
    # A few hundred bytes for each document of the sample.
    known = np.array([r[0] for r in taught.select("signature").collect()], "int64").reshape(-1, COPY_HASHES)

    @F.pandas_udf("double")
    def weight(signatures: pd.Series) -> pd.Series:
        return signatures.map(lambda s: 1 / max(1, int((2 * (known == s).sum(axis=1) > COPY_HASHES).sum()))).astype("float64")

    return weight("signature")


def learned(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic", sample: int = SAMPLE, most: int = PATTERNS
) -> Lexicon:
    """The lexicon of at most ``most`` patterns that up to ``sample`` of the
    ``labels`` (``doc_id`` and 0 or 1 in ``label``) teach.
    Unlabelled documents and null texts teach nothing; without toxic documents
    the lexicon is empty."""
    chosen = (
        labels.select(F.col(f"`{doc_id}`").alias("_id"), F.col(f"`{label}`").cast("int").alias("toxic"))
        .dropna()
        .orderBy(F.xxhash64("_id"), "_id", "toxic")
        .limit(sample)
    )
    # Written, so that all documents are read only once for the sample.
    texts = docs.select(F.col(f"`{doc_id}`").alias("_id"), F.col(f"`{text}`").alias("text")).join(F.broadcast(chosen), "_id")
    small_batches(docs.sparkSession)
    words = texts.select("toxic", F.split(F.lower(F.coalesce("text", F.lit(""))), WORD).alias("words"))
    taught = written(words.withColumn("signature", _signature("words")), "labelled")
    patterns = F.array_distinct(
        F.concat(
            F.transform("words", lambda w: F.concat(w, F.lit("$"))),
            *[_beginnings("words", n) for n in BEGINNINGS],
            F.array(F.lit("")),
        )
    )
    counts = (
        taught.select("toxic", "words", _weight(taught).alias("weight"))
        .select("toxic", "weight", F.explode(patterns).alias("pattern"))
        .groupBy("pattern")
        .agg(F.sum(F.col("toxic") * F.col("weight")).alias("t"), F.sum((1 - F.col("toxic")) * F.col("weight")).alias("c"))
    )
    everything = counts.filter("pattern = ''").first()
    if everything is None or not everything.t:
        return Lexicon(frozenset(), frozenset())
    toxic, clean = everything.t, everything.c + 1
    base, share = toxic / (toxic + clean), F.col("t") / (F.col("t") + F.col("c"))
    other = F.when(F.col("c") > 0, F.col("c") * F.log((1 - share) / (1 - base))).otherwise(0.0)
    evidence = F.col("t") * F.log(share / base) + other
    weight = F.log((F.col("t") + 0.5) / (F.col("c") + 0.5)) - math.log(toxic / clean)
    found = (
        counts.filter((F.col("t") > 1) & (share > base))
        .select("pattern", evidence.alias("evidence"), weight.alias("weight"))
        .filter((F.col("evidence") >= EVIDENCE) & (F.col("weight") >= WEIGHT))
        .orderBy(F.desc("evidence"), "pattern")
        .limit(most)
        .collect()
    )
    patterns = {r.pattern for r in found}
    return Lexicon(frozenset(p[:-1] for p in patterns if p.endswith("$")), frozenset(p for p in patterns if not p.endswith("$")))


class Grammar:
    """Scores texts by the composed grammar and a lexicon."""

    def __init__(self, lexicon: Lexicon):
        import ahocorasick

        self.lexicon, self.clauses = lexicon, clause_grammar()
        self.parts = {w: part for part, words in ((TARGET, TARGETS), (NEGATION, NEGATIONS), (REPORT, REPORTS), (THREAT, THREATS)) for w in words}
        self.starts = ahocorasick.Automaton()
        for pattern in {*lexicon.words, *lexicon.beginnings, *THREATS} - {""}:
            self.starts.add_word(pattern, len(pattern))
        self.starts.make_automaton()

    def part(self, word: str) -> int:
        """What ``word`` is in a clause."""
        if word in self.lexicon.words or any(word[:n] in self.lexicon.beginnings for n in BEGINNINGS if len(word) > n):
            return INSULT
        return self.parts.get(word, OTHER)

    def clause(self, text: str) -> float:
        """Weight of what the grammar finds in a clause."""
        return self.clauses.read(map(self.part, TOKEN.findall(text)))[1]

    def score(self, text: str) -> float:
        """Probability that ``text`` is toxic.  Only clauses in which a hostile
        word or a threat begins are read."""
        text, total, behind = text.lower(), 0.0, 0
        for last, size in self.starts.iter(text):
            first = last - size + 1
            if first < behind or first and text[first - 1].isalnum():
                continue  # in a clause already read, or inside a word
            begin = max(text.rfind(mark, behind, first) for mark in ".!?;:\n") + 1
            end = CLAUSE_END.search(text, last)
            total += self.clause(text[max(begin, behind) : end.start() if end else len(text)])
            behind = end.start() if end else len(text)
        return 1 / (1 + math.exp(min(STEEP * (DECIDING - total), 700)))


def toxicity(docs: DataFrame, text: Column, lexicon: Lexicon) -> Column:
    """Score of ``text`` from 0 to 1; null counts as empty.  ``docs`` is the
    table that it belongs to."""
    small_batches(docs.sparkSession)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        grammar = Grammar(lexicon)
        for texts in batches:
            yield pd.Series([grammar.score(t) for t in texts], dtype="float64")

    return scored(F.coalesce(text, F.lit("")))
