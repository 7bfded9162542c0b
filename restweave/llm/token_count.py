"""Token counts by byte-pair merging, without producing token ids.

A text starts as one symbol per character.  The adjacent pair whose joined
text ranks lowest in the vocabulary is merged, again and again, until no pair
is in the vocabulary; every merge makes the text one token shorter.  Pairs
wait in a heap and symbols in a linked list, so a text of n characters takes
n log n steps.  Characters outside the vocabulary count as their UTF-8 bytes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
UNITS = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
#: Words whose counts a worker remembers (about 150 bytes each), and the
#: longest that it does.
REMEMBERED, LONGEST = 1_000_000, 64

_counters: dict[int, "MergeCounter"] = {}


class MergeCounter:
    """Counts the tokens of a SentencePiece BPE model given as bytes."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_proto=model)
        self.normalize = pieces.normalize
        self.ranks = {
            pieces.id_to_piece(i): -pieces.get_score(i)
            for i in range(pieces.get_piece_size())
            if not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i) or pieces.is_unused(i))
        }
        # Merges stay inside a word only if no piece has a space behind text.
        self.by_word = not any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.ranks)
        self.known: dict[str, int] = {}

    def merged(self, text: str) -> int:
        """Symbols left when no adjacent pair can be merged any more."""
        rank, n = self.ranks.get, len(text)
        symbols: list[str | None] = list(text)
        left = n + sum(len(c.encode()) - 1 for c in text if c not in self.ranks)
        heap = [(r, i) for i in range(n - 1) if (r := rank(text[i : i + 2])) is not None]
        heapify(heap)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while heap:
            r, i = heappop(heap)
            if symbols[i] is None or (j := after[i]) >= n or rank(pair := symbols[i] + symbols[j]) != r:
                continue  # one of the two has been merged since
            symbols[i], symbols[j] = pair, None
            left -= 1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (q := rank(pair + symbols[k])) is not None:
                    heappush(heap, (q, i))
            if (p := before[i]) >= 0 and (q := rank(symbols[p] + pair)) is not None:
                heappush(heap, (q, p))
        return left

    def count(self, text: str) -> int:
        text = self.normalize(text)
        if not self.by_word:
            return self.merged(text)
        if SPACE * 2 in text or not text.startswith(SPACE):
            return sum(map(self.merged, UNITS.findall(text)))
        words, known = text.split(SPACE)[1:], self.known
        extra = 0
        for word in set(words).difference(known):
            n = self.merged(SPACE + word)
            if len(word) <= LONGEST:
                known[word] = n
            else:
                extra += n * words.count(word)
        total = extra + sum(known.get(w, 0) for w in words) if extra else sum(map(known.__getitem__, words))
        if len(known) > REMEMBERED:
            known.clear()
        return total


def token_count(spark: SparkSession, text: Column, model_file: str) -> Column:
    """Tokens of ``text`` under the SentencePiece BPE model in ``model_file``,
    without begin and end tokens; null counts as empty, which has none.  The
    driver reads the file and sends it to the workers."""
    with open(model_file, "rb") as f:
        model = spark.sparkContext.broadcast(f.read())

    @F.pandas_udf("long")
    def counted(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counters.get(key := hash(model.value))
        if counter is None:
            counter = _counters[key] = MergeCounter(model.value)
        for batch in texts:
            yield pd.Series([counter.count(t) for t in batch], dtype="int64")

    return counted(F.coalesce(text, F.lit("")))
