"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; each is the majority of that bit over the hashes of
a text's word shingles.  Texts are linked if their fingerprints differ in few
bits.  Fingerprints are split into ``BLOCKS`` blocks.  Two of them that differ
in at most d bits agree in all but d blocks, so they meet in a join on every
choice of the remaining blocks, and the distance is then verified.

Only distinct fingerprints are joined, so exact copies cost nothing.  If very
many different fingerprints share a key, their pairs would grow with the
square of their number; those fingerprints are linked through common centres
instead: two of them are within d bits exactly if some value is within half of
d of both, and each names its centres on its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from restweave.llm.components import connected_components
from restweave.llm.tables import small_batches, written

WORDS, BITS = 4, 4
BLOCKS = 6
CROWDED = 5_000
SEED = 42

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Shingles whose bits are counted at once: 64 bytes each.
AT_ONCE = 100_000


def fingerprint(text: str, size: int = WORDS) -> int:
    """Fingerprint of a text as an unsigned number; zero without words."""
    words = WORD.findall(text.encode().translate(LOWER))
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends[min(size, len(words)) - 1 :].tolist()
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends)), ">u8", len(ends))
    ones = np.zeros(64, "int64")
    for i in range(0, len(hashes), AT_ONCE):
        ones += np.unpackbits(hashes[i : i + AT_ONCE].view("u1").reshape(-1, 8), axis=1).sum(axis=0, dtype="int64")
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, doc_id: str, text: str, size: int) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed number."""
    small_batches(docs.sparkSession)

    @F.pandas_udf("long")
    def signed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, size) for t in texts], "uint64").view("int64"))

    return docs.select(F.col(f"`{doc_id}`").alias("doc_id"), signed(F.coalesce(F.col(f"`{text}`"), F.lit(""))).alias("bits"))


def _distance(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def close_pairs(bits: DataFrame, distance: int = BITS, crowded: int = CROWDED) -> DataFrame:
    """Links ``a``, ``b`` that connect whatever values of ``bits`` (distinct)
    are within ``distance`` of each other."""
    blocks = max(BLOCKS, distance + 1)
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum((1 << cuts[b + 1]) - (1 << cuts[b]) for b in chosen) for chosen in combinations(range(blocks), blocks - distance)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = bits.select("bits", F.posexplode(F.transform(F.array(*map(F.lit, signed)), lambda m: m.bitwiseAND(F.col("bits")))).alias("choice", "key"))
    full = keyed.groupBy("choice", "key").count().filter(F.col("count") > crowded).select("choice", "key")
    sparse = keyed.join(full, ["choice", "key"], "left_anti")
    pairs = (
        sparse.withColumnRenamed("bits", "a")
        .join(sparse.withColumnRenamed("bits", "b"), ["choice", "key"])
        .filter((F.col("a") < F.col("b")) & (_distance("a", "b") <= distance))
        .select("a", "b")
    )
    near = [sum(1 << i for i in flipped) for n in range(distance // 2 + 1) for flipped in combinations(range(64), n)]
    near = [m - (1 << 64) if m >> 63 else m for m in near]
    crowd = keyed.join(full, ["choice", "key"], "left_semi").select("bits").distinct()
    named = crowd.select("bits", F.explode(F.transform(F.array(*map(F.lit, near)), lambda m: m.bitwiseXOR(F.col("bits")))).alias("centre"))
    least = named.groupBy("centre").agg(F.min("bits").alias("a"), F.max("bits").alias("_most")).filter("a < _most")
    through = named.join(least, "centre").filter(F.col("a") < F.col("bits")).select("a", F.col("bits").alias("b"))
    return pairs.unionByName(through).distinct()


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = WORDS, distance: int = BITS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hexadecimal
    digits) and ``component_id``, the smallest id that can be reached over
    links, its own included.

    ``distance`` must be even.  Null and empty texts have the fingerprint
    zero and are linked like any other.  Null ids never name a component that
    has another id."""
    if distance % 2:
        raise ValueError("distance must be even")
    prints = written(fingerprints(docs, doc_id, text, size), "fingerprints")
    groups = prints.groupBy("bits").agg(F.min("doc_id").alias("least"))
    roots = connected_components(close_pairs(groups.select("bits"), distance))
    rooted = groups.join(roots.withColumnRenamed("node", "bits"), "bits", "left").select(
        "bits", "least", F.coalesce("root", "bits").alias("root")
    )
    names = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(names, "root").select("bits", "component_id")
    return prints.join(named, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
