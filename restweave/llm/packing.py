"""Packing token streams into sequences of equal length: concatenate and cut.

Documents are tokenized once, each partition numbering its own tokens from
zero.  Prefix sums over the partition totals turn these numbers into places in
one stream over all documents, which is cut every ``length`` tokens.  A
document that crosses a cut gives one piece on each side of it.  Only the last
sequence can have room left.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from restweave.llm.tables import small_batches, written

END = 0
#: Pre-tokens of byte-level BPE vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_encoders: dict[int, object] = {}


def byte_encoder(tokenizer: str):
    """An encoder with the vocabulary and special tokens of a byte-level BPE
    ``tokenizer.json``, whose ids also give the order of merges."""
    import tiktoken

    spec = json.loads(tokenizer)
    # Vocabularies write a byte as itself if it is printable, else as the
    # next free character from 256 on.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte[c] for c in piece): i for piece, i in spec["model"]["vocab"].items() if piece not in special}
    return tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


def tokenized(docs: DataFrame, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text", end: int = END) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``part`` (the task that
    tokenized it), ``before`` (tokens of that task before it), ``tokens`` and
    ``ids`` (little-endian unsigned 32-bit numbers, ending with ``end``)."""
    spark = docs.sparkSession
    small_batches(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = spark.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoders.get(key := hash(tokenizer.value))
        if encoder is None:
            encoder = _encoders[key] = byte_encoder(tokenizer.value)
        part, before, last = TaskContext.get().partitionId(), 0, end.to_bytes(4, "little")
        for batch in batches:
            ids = [encoder.encode_to_numpy(t, allowed_special="all").astype("<u4").tobytes() + last for t in batch.column(1).to_pylist()]
            sizes = [len(i) // 4 for i in ids]
            starts = [before := before + n for n in [0, *sizes]]
            before = starts.pop()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([part] * len(ids), pa.int32()), pa.array(starts, pa.int64()), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary())],
                ["doc_id", "part", "before", "tokens", "ids"],
            )

    source = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(encode, f"doc_id {kind}, part int, before long, tokens long, ids binary")


def packed(docs: DataFrame, tokenizer_file: str, length: int = 1024, doc_id: str = "doc_id", text: str = "text", end: int = END) -> DataFrame:
    """One row per piece: ``doc_id``, ``doc_tokens``, ``start`` (the
    document's tokens before the piece), ``length``, ``sequence_id``,
    ``offset`` (place in the sequence) and ``ids``.

    Null and empty texts consist of the end token alone.  Every row is packed,
    repeated ones too; an empty table gives no sequence."""
    stream = written(tokenized(docs, tokenizer_file, doc_id, text, end), "tokens")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = stream.groupBy("part").agg(F.sum("tokens").alias("total"))
    # One row per task that tokenized: small enough for one window and for
    # every executor.
    offsets = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("skip"))
    first, cut = F.col("skip") + F.col("before"), F.col("sequence_id") * length
    start = F.greatest(F.lit(0), cut - F.col("first"))
    return (
        stream.join(F.broadcast(offsets), "part")
        .select("doc_id", "tokens", "ids", first.alias("first"))
        .withColumn("sequence_id", F.explode(F.expr(f"sequence(first div {length}, (first + tokens - 1) div {length})")))
        .select("*", start.alias("start"))
        .select("*", F.least(F.col("tokens") - F.col("start"), cut + length - F.col("first") - F.col("start")).alias("length"))
        .select(
            "doc_id",
            F.col("tokens").alias("doc_tokens"),
            "start",
            "length",
            "sequence_id",
            (F.col("first") + F.col("start") - cut).alias("offset"),
            F.substring("ids", (F.col("start") * 4 + 1).cast("int"), (F.col("length") * 4).cast("int")).alias("ids"),
        )
    )
