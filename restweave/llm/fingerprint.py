"""Document fingerprints: a homomorphic hash of a text's lines.

Every line is hashed to a wide vector, and the vectors of a text are summed
modulo 2^16 in each lane.  The sum does not depend on the order of lines, and a
line is inserted or deleted by adding or subtracting its vector.  A line fills
all of the first ``FULL`` lanes, which decide equality.  The others tell how
much two texts share: a line is cut into pieces of a few words, and each piece
fills one lane, on level 0 with probability 1/2, on level 1 with 1/4 and so on.
Pieces that only one text has spoil the lanes that they fill; the more there
are, the thinner the levels that they reach.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from restweave.operators.ranking import global_row_number

FULL = 16
#: Lanes that one 64-bit hash fills.  The others come from hashes of their own,
#: so lines are told apart by 256 bits.
EACH = 4
#: Lanes on each level, and levels: enough for more pieces than a string holds.
SLOTS, LEVELS = 16, 24
MOD = (1 << 16) - 1
#: Pieces end behind words that end so, wherever they stand in the line, so an
#: edit changes only the pieces around it.  Where no word does, 64 characters
#: are a piece.
PIECE = r"(?s).{0,62}?[st.!?;:,]\s+|.{1,64}"


def line_hashes(text: Column) -> Column:
    """For each line that is not empty, its hashes as ``line`` and those of its
    pieces as ``pieces``."""

    def hashed(line: Column) -> Column:
        pieces = F.transform(F.regexp_extract_all(line, F.lit(PIECE), F.lit(0)), lambda p: F.xxhash64(p))
        return F.struct(F.array(*[F.xxhash64(F.lit(i), line) for i in range(FULL // EACH)]).alias("line"), pieces.alias("pieces"))

    return F.transform(F.array_remove(F.split(F.coalesce(text, F.lit("")), "\n"), ""), hashed)


def n_pieces(hashes: Column) -> Column:
    """Number of different pieces."""
    return F.size(F.array_distinct(F.flatten(hashes["pieces"])))


def _lane_and_value(piece: Column) -> Column:
    """The lane that a piece fills, times 2^16, plus what it adds there."""
    low = piece.bitwiseAND(F.lit((1 << LEVELS - 1) - 1)).bitwiseOR(F.lit(1 << LEVELS - 1))
    level = F.bit_count(F.bitwise_not(low).bitwiseAND(low - 1)).cast("long")
    slot = F.shiftrightunsigned(piece, 32).bitwiseAND(F.lit(SLOTS - 1))
    return (level * SLOTS + slot) * (MOD + 1) + F.shiftrightunsigned(piece, 48)


def _summed(values: Column) -> Column:
    """Sums of the values of each lane, as a map; one pass in order of lanes."""
    none = F.struct(F.array().cast("array<bigint>").alias("done"), F.lit(-1).cast("long").alias("last"))

    def lane(value: Column) -> Column:
        return F.shiftright(value, 16)

    def added(sums: Column, value: Column) -> Column:
        same = lane(sums["last"]) == lane(value)
        total = lane(value) * (MOD + 1) + (sums["last"] + value).bitwiseAND(F.lit(MOD))
        return F.struct(
            F.when(same, sums["done"]).otherwise(F.array_append(sums["done"], sums["last"])).alias("done"),
            F.when(same, total).otherwise(value).alias("last"),
        )

    sums = F.aggregate(F.sort_array(values), none, added, lambda s: F.array_append(s["done"], s["last"]))
    # The first entry stands for no lane; it is there once, or alone.
    sums = F.array_distinct(sums)
    return F.map_from_arrays(F.transform(sums, lambda s: lane(s).cast("int")), F.transform(sums, lambda s: s.bitwiseAND(F.lit(MOD)).cast("int")))


def _from_bit(value: Column, bit: Column) -> Column:
    """``value`` without its lowest bits; their number is a column."""
    return F.call_function("shiftrightunsigned", value, bit)


def lanes(hashes: Column) -> Column:
    """The summed vectors of the lines with these hashes."""

    def full(i: Column) -> Column:
        which, bits = (i / EACH).cast("int"), (i % EACH * 16).cast("int")
        total = F.aggregate(hashes["line"], F.lit(0).cast("long"), lambda s, line: s + _from_bit(F.get(line, which), bits).bitwiseAND(F.lit(MOD)))
        return total.bitwiseAND(F.lit(MOD)).cast("int")

    pieces = F.transform(F.flatten(hashes["pieces"]), _lane_and_value)
    # In an array of one, so that the sums are made once and not for each lane.
    thin = F.transform(
        F.array(_summed(pieces)),
        lambda sums: F.transform(F.sequence(F.lit(0), F.lit(SLOTS * LEVELS - 1)), lambda i: F.coalesce(F.try_element_at(sums, i), F.lit(0))),
    )
    return F.concat(F.transform(F.sequence(F.lit(0), F.lit(FULL - 1)), full), thin[0])


def as_text(vector: Column) -> Column:
    """Four hexadecimal digits per lane."""
    return F.lower(F.array_join(F.transform(vector, lambda v: F.lpad(F.hex(v), 4, "0")), ""))


def _pieces_apart() -> list[float]:
    """How many different pieces spoil 0, 1, 2 ... lanes on average."""

    def spoilt(n: float) -> float:
        return sum(-SLOTS * math.expm1(-n / SLOTS / 2 ** min(level + 1, LEVELS - 1)) for level in range(LEVELS))

    found = [0.0]
    for lanes_spoilt in range(1, SLOTS * LEVELS + 1):
        low, high = found[-1], 2.0 ** (LEVELS + 8)
        for _ in range(60):
            middle = (low + high) / 2
            low, high = (middle, high) if spoilt(middle) < lanes_spoilt else (low, middle)
        found.append(high)
    return found


APART = _pieces_apart()


def likeness(a: Column, b: Column, pieces_a: Column, pieces_b: Column) -> Column:
    """Estimated share of both texts' pieces that are common, 0 to 1 (1 only
    for equal vectors): 0.5 if half of each text stands in the other.

    The number of lanes in which the vectors differ tells how many pieces only
    one text has."""
    spoilt = F.aggregate(F.zip_with(a, b, lambda x, y: (x != y).cast("int")), F.lit(0), lambda s, x: s + x)
    full = F.aggregate(F.zip_with(F.slice(a, 1, FULL), F.slice(b, 1, FULL), lambda x, y: (x != y).cast("int")), F.lit(0), lambda s, x: s + x)
    apart = F.greatest(F.element_at(F.array(*map(F.lit, APART)), spoilt - full + 1), F.lit(1.0))
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), 1 - apart / F.greatest(pieces_a + pieces_b, F.lit(1))))


def next_of(docs: DataFrame) -> DataFrame:
    """``key`` of each document and ``receiver``, the key of the document it
    follows in descending order of ``doc_id``; the greatest follows the
    smallest.  ``receiver_id`` and ``wanted`` are the id of the receiver and
    half its length."""
    ids = docs.groupBy("doc_id", "key").agg(F.max(F.floor(F.length("text") / 2)).alias("wanted"))
    row = global_row_number(ids, [F.col("doc_id").desc_nulls_last(), F.col("key")], "row")
    last = row.agg(F.max("row")).first()[0] or 0
    receiver = row.select(F.col("key").alias("receiver"), F.col("doc_id").alias("receiver_id"), "wanted", (F.col("row") % F.lit(max(last, 1)) + 1).alias("row"))
    return row.select("key", "row").join(receiver, "row").select("key", "receiver", "receiver_id", "wanted")


def compared_fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of each text, of its edited text and their likeness.

    The edited text has its last half replaced by as many characters from the
    start of the next document (all, if that is shorter).  One row per row of
    ``docs``: ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited``, ``near_next``.

    Null texts count as empty; an empty text has the zero fingerprint.  Rows
    that share an id are each compared with the same next document; where
    that one's id is shared, one of its texts, fixed by its hash, is taken.
    Null is an id like any other, the smallest one."""
    source = docs.select(
        F.col(f"`{doc_id}`").alias("doc_id"),
        F.coalesce(F.concat(F.lit("="), F.col(f"`{doc_id}`").cast("string")), F.lit("")).alias("key"),
        F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"),
    )
    # Both joins shuffle the same two columns, so Spark writes the texts once;
    # the wide vectors are made behind the shuffle.
    texts = source.select("key", "text")
    heads = (
        texts.join(next_of(source), "key")
        .select("receiver", "receiver_id", "wanted", "text", line_hashes(F.col("text")).alias("hashes"))
        .select(
            "receiver",
            F.col("receiver_id").alias("doc_id"),
            F.col("text").substr(F.lit(1), F.col("wanted").cast("int")).alias("head"),
            n_pieces(F.col("hashes")).alias("next_pieces"),
            lanes(F.col("hashes")).alias("next_vector"),
            F.xxhash64("text").alias("_pick"),
        )
    )
    first = Window.partitionBy("receiver").orderBy("_pick")
    heads = heads.withColumn("_n", F.row_number().over(first)).filter("_n = 1").drop("_n", "_pick")
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.col("text").substr(F.lit(1), F.length("text") - half), F.col("head").substr(F.lit(1), half))
    return (
        texts.join(heads, F.col("key") == F.col("receiver"))
        .select("doc_id", "next_vector", "next_pieces", F.length("text").cast("long").alias("n_chars"), edited.alias("edited"), line_hashes(F.col("text")).alias("own"))
        .select("*", n_pieces(F.col("own")).alias("pieces"), lanes(F.col("own")).alias("vector"))
        .select("*", F.sha2("edited", 256).alias("edited_sha256"), line_hashes(F.col("edited")).alias("hashes"))
        .select("*", n_pieces(F.col("hashes")).alias("edited_pieces"), lanes(F.col("hashes")).alias("edited_vector"))
        .select(
            "doc_id",
            "n_chars",
            "edited_sha256",
            as_text(F.col("vector")).alias("fingerprint"),
            as_text(F.col("edited_vector")).alias("edited_fingerprint"),
            likeness(F.col("vector"), F.col("edited_vector"), F.col("pieces"), F.col("edited_pieces")).alias("near_edited"),
            likeness(F.col("vector"), F.col("next_vector"), F.col("pieces"), F.col("next_pieces")).alias("near_next"),
        )
    )
