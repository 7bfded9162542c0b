"""DataFrame operators of the shape layer.

They take a DataFrame holding a JSON text column and add columns; none of
them shuffles, so they pipeline with the scan in one stage.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restweave.functions import coerce
from restweave.functions import json as J
from restweave.functions.memo import built

DOC = "_doc"
ROOT = "_root"
#: Begins the error of a typed table whose record lacks a required value.
MISSING_VALUE = "NULL in non-nullable field"


def computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add ``name`` = ``expr`` as the output of a one-row generator.

    The optimizer pushes filters through projections by substituting the
    projected expression, which would re-run an expensive JSON expression
    once per predicate.  A generator's output cannot be substituted, so the
    expression is evaluated exactly once per row."""
    rest = [F.col(f"`{c}`") for c in df.columns if c != name]
    return df.select(*rest, F.explode(F.array(expr)).alias(name))


def good_responses(attempts: DataFrame, body: str = "body") -> DataFrame:
    """Attempts with status 200 whose body is one JSON document.

    Adds the parsed document as ``_doc`` so later steps parse it once."""
    ok = attempts.where(F.col("status") == 200)
    return computed_once(ok, DOC, J.parse_document(body)).where(F.col(DOC).isNotNull())


def _records_for(paths: str | None | Mapping[int, str | None], spec_col: str, body: str) -> Column:
    key = ("records", spec_col, body, paths if paths is None or isinstance(paths, str) else tuple(sorted(paths.items())))
    return built(key, lambda: _build_records_for(paths, spec_col, body))


def _build_records_for(paths, spec_col: str, body: str) -> Column:
    if paths is None or isinstance(paths, str):
        return J.document_records(body, DOC, paths)
    expr = None
    # Specs with the same path share a branch: fewer expressions to plan.
    for path in dict.fromkeys(paths.values()):
        branch = J.document_records(body, DOC, path)
        cond = F.col(spec_col).isin([spec_id for spec_id, p in paths.items() if p == path])
        expr = F.when(cond, branch) if expr is None else expr.when(cond, branch)
    if expr is None:
        return J.empty_nodes()
    return expr.otherwise(F.array().cast(f"array<{J.NODE_DDL}>"))


def explode_records(
    docs: DataFrame,
    paths: str | None | Mapping[int, str | None],
    body: str = "body",
    spec_col: str = "spec_id",
    outer: bool = False,
) -> DataFrame:
    """One row per record found at the path, with ``position`` (1-based
    discovery order) and ``record`` (a node).

    ``paths`` is one dot path for all rows, or a mapping from the value of
    ``spec_col`` to that spec's path (``None`` = no path).  With ``outer``
    a document without records keeps one row with NULL position and record.
    """
    if DOC not in docs.columns:
        docs = computed_once(docs, DOC, J.parse_document(body))
    found = docs.withColumn("_records", _records_for(paths, spec_col, body))
    rest = [c for c in found.columns if c != "_records"]
    # posexplode_outer: a plain posexplode makes the optimizer add a
    # size(_records) > 0 filter below the generator, re-running the walk.
    out = found.select(*rest, F.posexplode_outer("_records").alias("_pos", "record"))
    if not outer:
        out = out.where(F.col("_pos").isNotNull())
    return out.withColumn("position", (F.col("_pos") + 1).cast("int")).drop("_pos")


def count_records(
    docs: DataFrame,
    paths: str | None | Mapping[int, str | None],
    body: str = "body",
    spec_col: str = "spec_id",
) -> DataFrame:
    """Adds ``records``: the number of records each document holds."""
    if DOC not in docs.columns:
        docs = computed_once(docs, DOC, J.parse_document(body))
    return computed_once(docs, "records", F.size(_records_for(paths, spec_col, body)).cast("int"))


def flatten_records(df: DataFrame, record: str = "record", out: str = "leaves") -> DataFrame:
    """Adds ``leaves``: the record flattened to ordered dotted keys.

    Nested objects give ``parent.child`` keys depth first in document order,
    to any depth; an empty object gives nothing; arrays stay whole as JSON
    text; a record that is not an object becomes the single key ``value``; a
    key produced twice keeps its first place and takes the later value."""
    return computed_once(df, out, built(("flattened", record), lambda: J.flattened(record)))


def with_normalized_keys(df: DataFrame, leaves: str = "leaves") -> DataFrame:
    """Adds ``norm`` to every leaf: its key's normalised name."""
    return df.withColumn(leaves, built(("normalized", leaves), lambda: _normalized(leaves)))


def _normalized(leaves: str) -> Column:
    return F.transform(
        F.col(leaves),
        lambda leaf: F.struct(
            leaf["key"].alias("key"),
            leaf["text"].alias("text"),
            leaf["kind"].alias("kind"),
            leaf["v"].alias("v"),
            J.normalized_name(leaf["key"]).alias("norm"),
        ),
    )


def leaf_by_name(leaves: Column, field: str) -> Column:
    """The first leaf (in record order) whose normalised key equals the
    field's normalised name, or NULL.  Needs :func:`with_normalized_keys`."""
    target = J.normalize_name_py(field)
    return built(
        ("by_name", str(leaves), target),
        lambda: first_named(leaves, F.lit(target)),
    )


def first_named(leaves: Column, norm: Column) -> Column:
    """The first leaf with this normalised key, or NULL.  The names are searched as
    one array: a lambda called for each leaf and field would take far longer."""
    place = F.nullif(F.array_position(leaves["norm"], norm), F.lit(0)).cast("int")
    return F.try_element_at(leaves, place)


def leaf_by_key(leaves: Column, key: str) -> Column:
    """The leaf with exactly this key, or NULL: ``a.b`` and ``ab`` differ."""
    return F.try_element_at(F.filter(leaves, lambda leaf: leaf["key"] == F.lit(key)), F.lit(1))


def leaf_by_position(leaves: Column, index: int) -> Column:
    """The ``index``-th leaf (0-based), or NULL for short records."""
    return F.try_element_at(leaves, F.lit(index + 1))


def typed_fields(
    bound: Sequence[tuple[str, str, bool, Column]],
    check_nullable: bool = True,
) -> list[Column]:
    """Typed columns for ``(name, type, nullable, leaf)`` bindings.

    A NULL in a field declared not nullable fails the job with the field
    name, rather than producing a row that breaks the declared schema."""
    cols = []
    for name, type_name, nullable, leaf in bound:
        strict = check_nullable and not nullable

        def build(name=name, type_name=type_name, leaf=leaf, strict=strict):
            value = coerce.convert(leaf, type_name)
            if strict:
                value = F.when(
                    value.isNull(), F.raise_error(F.lit(f"{MISSING_VALUE} {name}"))
                ).otherwise(value)
            return value.alias(name)

        cols.append(built(("typed", name, coerce.declared_type_py(type_name), strict, str(leaf)), build))
    return cols


def typed_select(
    df: DataFrame,
    keep: Sequence[str],
    bound: Sequence[tuple[str, str, bool, Column]],
    check_nullable: bool = True,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Select ``keep`` columns, then the typed fields of ``bound``.

    Each field's leaf is looked up once, in one generator output, and the
    conversions read that struct: a conversion refers to its input many
    times, and would otherwise repeat the lookup for every reference."""
    names = [f"_b{i}" for i in range(len(bound))]
    packed = F.struct(*[leaf.alias(n) for n, (_, _, _, leaf) in zip(names, bound)]) if bound else F.struct(F.lit(0))
    staged = computed_once(df, "_bound", packed)
    fields = [(name, t, nullable, F.col("_bound")[n]) for n, (name, t, nullable, _) in zip(names, bound)]
    return staged.select(*keep, *extra, *typed_fields(fields, check_nullable))
