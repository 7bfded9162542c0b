"""Reuse of built expressions within one Spark context.

Building a large expression from Python costs one JVM call per node; the
shaping expressions are the same for every job that uses the same path,
field or type, so each is built once per context and reused.  Columns are
unresolved until used, so one Column serves any DataFrame with the named
input columns."""

from __future__ import annotations

from collections.abc import Callable, Hashable

from pyspark.sql import Column

_BUILT: dict = {}


def _context_id():
    from pyspark import SparkContext

    sc = SparkContext._active_spark_context
    return id(sc._jsc) if sc is not None else None


def built(key: Hashable, build: Callable[[], Column]) -> Column:
    """The Column for ``key``, built by ``build()`` on first use."""
    k = (_context_id(), key)
    col = _BUILT.get(k)
    if col is None:
        col = build()
        _BUILT[k] = col
    return col
