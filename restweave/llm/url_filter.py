"""URL rules: allow or block whole hosts and path prefixes.

A rule is a host and the start of a path.  It fits a URL if the URL's host is
the rule's host or a subdomain of it and the URL's path starts with the
rule's path; the longest fitting rule decides, and a URL without one gets the
default verdict.

Every URL is turned into the few keys under which a rule could be listed: the
last labels of its host with the first characters of its path, in the shapes
that occur among the rules.  A blocked Bloom filter (one 64-bit block per key,
``BITS`` bits set in it) drops nearly all keys that are not listed; the rest
meet the rules in an exact hash join, which removes the false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 4
KEYS_PER_BLOCK = 4
#: Blocks at most, 16 bytes each: the bound of what is broadcast.  A longer
#: rule list gives more false positives, never another verdict.
MOST_BLOCKS = 1 << 20

#: Rules up to which the exact join broadcasts them.
BROADCAST_RULES = 200_000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """From behind the first ``://`` to ``/``, ``?``, ``#`` or the end, with
    A-Z lower-cased.  Empty for null and for text without ``://``."""
    host = F.regexp_extract(_behind_scheme(url), r"^([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """From the end of the host to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(_behind_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def _behind_scheme(url: Column) -> Column:
    at = F.locate("://", url)
    return F.when(at > 0, url.substr(at + 3, F.length(url)))


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def _mask(key: Column) -> Column:
    """``BITS`` bits of a block, each place taken from six bits of a hash."""
    bits = F.xxhash64(key, F.lit("bits"))
    mask = F.lit(0).cast("long")
    for i in range(BITS):
        place = F.shiftrightunsigned(bits, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return mask


def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    key: str = "page_id",
    url: str = "url",
    default: str = "allow",
) -> DataFrame:
    """One row per row of ``pages``: ``key``, ``host``, ``path``, ``rule``
    (host and path of the deciding rule, else null) and ``verdict``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``; rules with a
    null in one of them are ignored, and of equal rules with different
    verdicts the greatest verdict (``block``) holds.  Repeated rows each get
    their verdict; null and malformed URLs have an empty host and path, which
    no rule fits."""
    listed = (
        rules.select(F.translate("host", UPPER, LOWER).alias("host"), "path", "verdict")
        .dropna()
        .filter(F.length("host") > 0)
        .groupBy("host", "path")
        .agg(F.max("verdict").alias("verdict"))
        .select(F.concat("host", "path").alias("rule"), "host", "path", "verdict")
    )
    shapes = listed.groupBy(F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("chars")).count().collect()
    parts = pages.select(F.col(f"`{key}`").alias(key), url_host(F.col(f"`{url}`")).alias("host"), url_path(F.col(f"`{url}`")).alias("path"))
    if not shapes:
        return parts.select(key, "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    total = sum(s["count"] for s in shapes)
    wanted = -(-total // KEYS_PER_BLOCK)
    blocks = min(MOST_BLOCKS, 1 << max(6, wanted.bit_length()))
    bloom = listed.groupBy(_block(F.col("rule"), blocks).alias("block")).agg(F.bit_or(_mask(F.col("rule"))).alias("filled"))

    shape = F.array(*[F.struct(F.lit(s["labels"]).alias("labels"), F.lit(s["chars"]).alias("chars")) for s in shapes])
    labels = F.length("host") - F.length(F.replace(F.col("host"), F.lit("."))) + 1
    fits = F.filter(shape, lambda s: (s["labels"] <= labels) & (s["chars"] <= F.length("path")))
    keys = F.transform(
        fits,
        lambda s: F.concat(
            F.call_function("substring_index", F.col("host"), F.lit("."), -s["labels"]),
            F.col("path").substr(F.lit(1), s["chars"]),
        ),
    )
    possible = (
        parts.filter(F.length("host") > 0)
        .select("host", "path", F.explode(keys).alias("rule"))
        .withColumn("block", _block(F.col("rule"), blocks))
        .join(F.broadcast(bloom), "block")
        .filter(F.col("filled").bitwiseAND(_mask(F.col("rule"))) == _mask(F.col("rule")))
        .select("host", "path", "rule")
    )
    exact = listed.select("rule", "verdict")
    decided = (
        possible.join(F.broadcast(exact) if total <= BROADCAST_RULES else exact, "rule")
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length("rule").alias("chars"), "rule", "verdict")).alias("best"))
        .select("host", "path", "best.rule", "best.verdict")
    )
    return parts.join(decided, ["host", "path"], "left").select(
        key, "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")
    )
