"""Whole-document checks that walk every object and array of a body."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restweave.functions import json as J
from restweave.operators.records import DOC, computed_once


def _children_sql(c: str) -> str:
    kids = (
        f"CASE WHEN {c}.kind = 'object' THEN {J.object_entries_sql(c + '.text')} "
        f"ELSE {J.array_elements_sql(c + '.text')} END"
    )
    return f"filter({kids}, k -> k.kind IN ('object', 'array'))"


def _has_repeat_sql(c: str) -> str:
    def check(keys):
        return f"size(array_distinct({keys})) < size({keys})"

    return f"({c}.kind = 'object' AND {J.let_sql(f'map_keys(from_json({c}.text, ' + chr(39) + 'map<string,string>' + chr(39) + '))', check)})"


def _no_repeat_sql(text: str, parsed: str) -> str:
    """True only if no object repeats a key.  A parsed document has lost the
    earlier values of repeated keys, and a colon with each; only an escaped colon
    could make up for it."""
    escaped = J.sql_literal("\\u003")
    return f"{J.count_sql(text, ':')} = {J.count_sql(f'to_json({parsed})', ':')} AND NOT contains({text}, {escaped})"


def with_repeated_keys(df: DataFrame, body: str, out: str) -> DataFrame:
    """Adds ``out``: true when any object in the document repeats a key
    (NULL when the body does not parse).

    Most documents are settled by a count.  In the others, containers are walked
    level by level until one repeats a key or none is left; a document has no
    more levels than opening braces and brackets."""
    if DOC not in df.columns:
        return with_repeated_keys(computed_once(df, DOC, J.parse_document(body)), body, out).drop(DOC)

    def walk(root):
        start = f"CASE WHEN {root}.kind IN ('object', 'array') THEN array({root}) ELSE {J.EMPTY} END"
        deeper = f"flatten(transform(s.level, c -> {_children_sql('c')}))"
        return (
            f"aggregate(sequence(0, {J.count_sql(body, '{')} + {J.count_sql(body, '[')}), "
            f"named_struct('dup', false, 'level', {start}), "
            f"(s, i) -> CASE WHEN s.dup OR size(s.level) = 0 THEN s "
            f"ELSE named_struct('dup', exists(s.level, c -> {_has_repeat_sql('c')}), 'level', {deeper}) END, s -> s.dup)"
        )

    walked = J.let_sql(J.root_node_sql(body, DOC), walk)
    return df.withColumn(out, F.expr(f"CASE WHEN {DOC} IS NULL THEN NULL WHEN {_no_repeat_sql(body, DOC)} THEN false ELSE {walked} END"))
