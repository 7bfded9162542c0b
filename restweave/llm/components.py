"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restweave.llm.tables import written


def _stars(links: DataFrame, toward_smaller: bool) -> DataFrame:
    """Moves links to the least neighbour of each node: those to greater
    neighbours (the large star), or to smaller ones (the small star)."""
    both = links if toward_smaller else links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    # In ``links`` a is the greater end.
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = both.join(least, "a")
    if toward_smaller:
        moved = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.select("a", F.col("m").alias("b")))
    else:
        moved = moved.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.filter("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the least node of its component) for each node
    that has a link in ``links`` (columns ``a`` and ``b``).

    Alternates large and small stars until each component is one star around
    its least node, which takes about log(n) rounds for any shape.  Every round
    is written to the shared folder; a node with many links is only ever
    aggregated and joined, never gathered."""
    links = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct(), "links")
    state = None
    while True:
        sums = links.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.pmod(F.xxhash64("b", "a"), F.lit(1 << 20)))).first()
        if sums == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        state = sums
        links = written(_stars(_stars(links, False), True), "links")
