"""Key lists of keyed scans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from restweave.operators import records as R
from restweave.operators import specs as S
from restweave.sources.fetch import request_tasks
from restweave.sources.landing import judged_attempts, raw_attempts, read_table

# Leading/trailing white space, Unicode included (what str.strip removes).
_EDGE_SPACE = r"^[\s\p{Z}\x{85}\x{1C}-\x{1F}]+|[\s\p{Z}\x{85}\x{1C}-\x{1F}]+$"


def clean_keys(raw: Column) -> Column:
    """The keys a keyed scan sends for one raw list entry, as an array of
    ``(ordinal, key)``: split on commas, trimmed, empty pieces dropped (the
    ordinal still counts them), case, inner spaces and repeats kept."""
    pieces = F.split(raw, ",", -1)
    numbered = F.transform(
        pieces, lambda p, i: F.struct((i + 1).alias("ordinal"), F.regexp_replace(p, _EDGE_SPACE, "").alias("key"))
    )
    return F.filter(numbered, lambda x: x["key"] != "")


def key_list_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Raw key-list entries turned into the keys a keyed scan sends."""
    k = read_table(spark, folder, "fetch_keys")
    return k.select("key_id", "spec_id", "list_name", F.explode(clean_keys(F.col("raw_value"))).alias("k")).select(
        "key_id", "spec_id", "list_name", F.col("k.ordinal").cast("int").alias("ordinal"), F.col("k.key").alias("key_value")
    )


def keys_without_data(spark: SparkSession, folder: str) -> DataFrame:
    """Listed keys that no run ever fetched successfully, per keyed spec,
    and whether any request used them at all."""
    listed = key_list_clean(spark, folder).groupBy("spec_id", "key_value").agg(F.count(F.lit(1)).alias("list_rows"))
    a = judged_attempts(spark, folder, F.col("request_key").isNotNull())
    used = a.groupBy("spec_id", F.col("request_key").alias("key_value")).agg(F.max("good").alias("_served"))
    return (
        listed.join(used, ["spec_id", "key_value"], "left")
        .where(~F.coalesce(F.col("_served"), F.lit(False)))
        .select("spec_id", "key_value", "list_rows", F.col("_served").isNotNull().alias("requested"))
    )


def last_filled_pages(spark: SparkSession, folder: str, paths: dict[int, str | None]) -> DataFrame:
    """Per spec and key, the highest page on which any run found a record.

    Landed copies cannot change a maximum, so bodies are counted at the scan
    and never shuffled."""
    landed = raw_attempts(spark, folder).where(F.col("spec_id").isin([*paths]) & F.col("page").isNotNull() & F.col("request_key").isNotNull())
    good = R.good_responses(landed.select("spec_id", "request_key", "page", "status", "body"))
    filled = R.count_records(good, paths).where(F.col("records") > 0)
    return filled.groupBy("spec_id", F.col("request_key").alias("key_value")).agg(F.max("page").alias("last_page"))


def plan_keyed_scans(spark: SparkSession, folder: str, max_partitions: int = 8) -> DataFrame:
    """The tasks of the next scan of each keyed spec: which pages of which keys
    each of them requests.

    A spec's requests are spread evenly over at most ``max_partitions`` tasks,
    so a hot account's pages are split and the request rate stays bounded.  As
    many pages are planned for a key as earlier scans found filled, one for a
    new key; keys of specs without pages are one request each.
    :func:`~restweave.sources.fetch.fetch_planned` sends what is planned."""
    keyed = {i: s for i, s in S.load_specs(spark, folder).items() if s.valid and s.strategy == "param"}
    paged = {i: s.json_path for i, s in keyed.items() if s.pagination}
    keys = key_list_clean(spark, folder).where(F.col("spec_id").isin([*keyed]))
    last = F.when(F.col("spec_id").isin([*paged]), F.coalesce("last_page", F.lit(1)))
    sizes = F.create_map(*[F.lit(x) for i, s in keyed.items() for x in (i, s.chunk_size)]) if keyed else F.create_map().cast("map<int,int>")
    units = keys.join(last_filled_pages(spark, folder, paged), ["spec_id", "key_value"], "left").select(
        "spec_id", "key_id", "ordinal", "key_value", last.alias("last_page"), F.try_element_at(sizes, F.col("spec_id").cast("int")).alias("chunk_size")
    )
    plan = request_tasks(units, "last_page", "chunk_size", ["key_id", "ordinal", "key_value"], max_partitions, "spec_id")
    return plan.select("spec_id", "task_no", "key_id", "ordinal", "key_value", "first_page", "last_page")
