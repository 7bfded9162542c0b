"""Benchmark decontamination: test items that stand inside documents.

Items and documents are compared by their shingles of five words.  An item
leaks if a document holds at least ``CONTAINED`` of its distinct shingles.  An
item of fewer words is a single shingle of its own length.

Items are partitioned by size.  Each partition has its own MinHash sketch
length: the smallest shingle hashes of an item, one more than a document may
lack.  So a document that holds enough of an item always holds one of its
sketch, however long the document is, and no leak is missed.  Candidates are
then verified by exact containment of the shingles themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restweave.llm.tables import written

WORDS = 5
CONTAINED = 0.8
#: Sketch hashes and candidates up to which they are broadcast (about 32 bytes
#: each); beyond, they are joined by shuffles.
BROADCAST_ROWS = 1_000_000


def words(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _shingles(tokens: Column, size: int, of) -> Column:
    """``of`` each run of ``size`` tokens; null if there are fewer tokens."""
    places = F.when(F.size(tokens) >= size, F.sequence(F.lit(1), F.size(tokens) - (size - 1)))
    return F.transform(places, lambda i: of(F.slice(tokens, i, size)))


def _all_shingles(tokens: Column, sizes: list[int], of) -> Column:
    """``of`` each run of tokens of any of the ``sizes``."""
    found = [_shingles(tokens, size, of) for size in sizes]
    return found[0] if len(found) == 1 else F.flatten(F.array_compact(F.array(*found)))


def benchmark_leaks(
    docs: DataFrame,
    items: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    contained: float = CONTAINED,
    size: int = WORDS,
) -> DataFrame:
    """One row per document and item that leaked into it: ``doc_id``,
    ``item_id``, ``containment`` (share of the item's distinct shingles that
    the document holds).

    Items without words, empty and null ones included, match nothing.  Rows that share an id count as one, with the
    highest containment; null is an id like any other."""
    read = items.select(F.col(f"`{item_id}`").alias("item_id"), words(F.col(f"`{item_text}`")).alias("w")).filter(F.size("w") > 0)
    # Documents are only cut into short shingles if an item needs them.
    short = [r.n for r in read.select(F.size("w").alias("n")).filter(F.col("n") < size).distinct().collect()]
    sizes = [size, *sorted(short)]
    whole = F.when(F.size("w") < size, F.array(F.array_join("w", " ")))
    shingles = F.coalesce(whole, F.array_distinct(_shingles(F.col("w"), size, lambda s: F.array_join(s, " "))))
    tested = read.select("item_id", shingles.alias("shingles")).distinct()
    # Partition k has the items of 2^(k-1) to 2^k - 1 shingles.
    most = F.pow(F.lit(2.0), F.ceil(F.log2(F.size("shingles") + 1))) - 1
    lacking = F.floor(most * (1 - contained) + 1e-9)
    hashes = F.array_sort(F.transform("shingles", lambda s: F.xxhash64(F.split(s, " "))))
    sketches = tested.select("item_id", F.explode(F.slice(hashes, 1, (lacking + 1).cast("int"))).alias("hash"))
    if sketches.count() <= BROADCAST_ROWS:
        sketches = F.broadcast(sketches)

    source = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    tokens = source.select("doc_id", words(F.col("text")).alias("w"))
    candidates = tokens.select("doc_id", F.explode(_all_shingles(F.col("w"), sizes, F.xxhash64)).alias("hash")).join(sketches, "hash")
    found = written(candidates.select(F.col("doc_id").alias("found_in"), F.col("item_id").alias("found")).distinct(), "candidates")
    if found.count() <= BROADCAST_ROWS:  # then no text is shuffled
        found = F.broadcast(found)
    held = F.array_intersect("shingles", _all_shingles(F.col("w"), sizes, lambda s: F.array_join(s, " ")))
    return (
        source.join(found, F.col("doc_id").eqNullSafe(F.col("found_in")))
        .select("doc_id", "found", words(F.col("text")).alias("w"))
        .join(tested, F.col("found").eqNullSafe(F.col("item_id")))
        .select("doc_id", "item_id", (F.size(held) / F.size("shingles")).alias("containment"))
        .groupBy("doc_id", "item_id")
        .agg(F.max("containment").alias("containment"))
        .filter(F.col("containment") >= contained - 1e-9)
    )
