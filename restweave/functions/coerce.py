"""Lenient conversion of JSON leaves to declared column types.

Each function takes a leaf node (see :mod:`restweave.functions.json`) and
returns a typed column.  JSON null always gives SQL NULL.  The rules follow
what a Python ingestion loop does with ``int()``, ``float()``,
``datetime.fromisoformat`` and ``str()``, expressed with built-in Spark
functions so conversion stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower-cased spellings that mean true for a boolean field.  Every other
# non-null value is false.
TRUE_SPELLINGS = ("true", "1", "yes", "t")

# Declared type names that are understood; any other name means string.
KNOWN_TYPES = ("string", "long", "double", "boolean", "timestamp")

_WS = r"[\s\p{Z}]"
_DIGITS = r"[0-9](?:_?[0-9])*"
_INT_TEXT = rf"^[+-]?{_DIGITS}$"
_FLOAT_TEXT = rf"^[+-]?(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?$"
_SPECIAL_FLOAT = r"^[+-]?(?:nan|inf|infinity)$"


def _trimmed(text: Column) -> Column:
    return F.regexp_replace(text, rf"^{_WS}+|{_WS}+$", "")


def to_long(leaf: Column) -> Column:
    """64-bit integer: booleans give 1/0, numbers truncate toward zero, text
    must be an optional sign and ASCII digits (single underscores between
    digits allowed); out-of-range results and everything else are NULL."""
    kind, text, v = leaf["kind"], leaf["text"], leaf["v"]
    t = _trimmed(text)
    number = F.coalesce(
        F.try_variant_get(v, "$", "bigint"),
        (F.try_variant_get(v, "$", "decimal(38,0)")).try_cast("bigint"),
    )
    return (
        F.when(kind == "boolean", F.when(text == "true", F.lit(1)).otherwise(F.lit(0)).cast("bigint"))
        .when(kind == "number", number)
        .when(
            (kind == "string") & t.rlike(_INT_TEXT),
            (F.regexp_replace(t, "_", "")).try_cast("bigint"),
        )
        .otherwise(F.lit(None).cast("bigint"))
    )


def to_double(leaf: Column) -> Column:
    """Double: booleans give 1.0/0.0, numbers their value, text a decimal
    number (sign, fraction, exponent, underscores between digits) or
    ``nan``/``inf``/``infinity`` in any case; everything else is NULL."""
    kind, text, v = leaf["kind"], leaf["text"], leaf["v"]
    t = _trimmed(text)
    lower = F.lower(t)
    special = (
        F.when(lower.contains("nan"), F.lit(float("nan")))
        .when(lower.startswith("-"), F.lit(float("-inf")))
        .otherwise(F.lit(float("inf")))
    )
    return (
        F.when(kind == "boolean", F.when(text == "true", F.lit(1.0)).otherwise(F.lit(0.0)))
        .when(kind == "number", F.try_variant_get(v, "$", "double"))
        .when((kind == "string") & t.rlike(_FLOAT_TEXT), (F.regexp_replace(t, "_", "")).try_cast("double"))
        .when((kind == "string") & lower.rlike(_SPECIAL_FLOAT), special)
        .otherwise(F.lit(None).cast("double"))
    )


def to_boolean(leaf: Column) -> Column:
    """Boolean: JSON booleans give themselves; any other non-null value is
    true exactly when its text, lower-cased but not trimmed, is one of
    :data:`TRUE_SPELLINGS` (numbers use their JSON spelling)."""
    kind, text = leaf["kind"], leaf["text"]
    return (
        F.when(kind.isNull() | (kind == "null"), F.lit(None).cast("boolean"))
        .when(kind == "boolean", text == "true")
        .otherwise(F.coalesce(F.lower(text).isin(*TRUE_SPELLINGS), F.lit(False)))
    )


# ISO 8601 date or date-time: calendar (YYYY-MM-DD / YYYYMMDD) or week
# (YYYY-Www-D / YYYYWwwD) date, optional 'T' or space and a time with optional
# fraction, optional 'Z' or numeric offset.
_ISO = (
    r"^(\d{4})(?:-(\d{2})-(\d{2})|(\d{2})(\d{2})|-?W(\d{2})-?([1-7]))"
    r"(?:[T ](\d{2})(?::?(\d{2})(?::?(\d{2})(?:[.,](\d{1,9}))?)?)?"
    r"(Z|[+-]\d{2}(?::?\d{2}(?::?\d{2}(?:\.\d{1,6})?)?)?)?)?\z"
)


def _group(text: Column, i: int) -> Column:
    g = F.regexp_extract(text, _ISO, i)
    return F.when(g == "", F.lit(None)).otherwise(g)


def iso_instant(text: Column) -> Column:
    """Instant denoted by ISO 8601 text; no offset means UTC; NULL otherwise."""
    ok = text.rlike(_ISO)
    year = _group(text, 1)
    month = F.coalesce(_group(text, 2), _group(text, 4))
    day = F.coalesce(_group(text, 3), _group(text, 5))
    week, weekday = _group(text, 6), _group(text, 7)
    calendar = F.try_to_date(F.concat_ws("-", year, month, day), "yyyy-MM-dd")
    jan4 = F.try_to_date(F.concat(year, F.lit("-01-04")), "yyyy-MM-dd")
    # Monday of ISO week 1 is the Monday on or before 4 January.
    week1 = F.date_sub(jan4, (F.dayofweek(jan4) + 5) % 7)
    in_week = F.date_add(week1, (week.cast("int") - 1) * 7 + weekday.cast("int") - 1)
    # A week that the year does not have falls into the next year's first.
    week_date = F.when(F.weekofyear(in_week) == week.cast("int"), in_week)
    date = F.when(week.isNull(), calendar).otherwise(week_date)
    hour = F.coalesce(_group(text, 8), F.lit("00"))
    minute = F.coalesce(_group(text, 9), F.lit("00"))
    second = F.coalesce(_group(text, 10), F.lit("00"))
    fraction = F.rpad(F.coalesce(_group(text, 11), F.lit("")), 6, "0").substr(1, 6)
    zone = _group(text, 12)
    offset = F.when(zone.isNull() | (zone == "Z"), F.lit("+00:00")).otherwise(
        F.regexp_replace(
            F.regexp_extract(zone, r"^([+-]\d{2}):?(\d{2})?", 0), r"^([+-]\d{2}):?(\d{2})?$", "$1:$2"
        )
    )
    offset = F.when(F.length(offset) == 4, F.concat(offset, F.lit("00"))).otherwise(offset)
    stamp = F.concat(
        F.date_format(date, "yyyy-MM-dd"), F.lit(" "), hour, F.lit(":"), minute, F.lit(":"),
        second, F.lit("."), fraction, offset,
    )
    return F.when(ok & date.isNotNull(), F.try_to_timestamp(stamp, F.lit("yyyy-MM-dd HH:mm:ss.SSSSSSXXX")))


# The common extended form, which Spark's own cast reads exactly (a missing
# offset means the session zone, UTC).
_ISO_EXTENDED = r"^\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d{1,6})?)?(?:Z|[+-]\d{2}:\d{2})?)?\z"


def to_timestamp(leaf: Column) -> Column:
    """Timestamp from ISO 8601 text; numbers (epoch seconds too), booleans,
    arrays and other text are NULL.  The common extended form is cast
    directly; other ISO forms (week dates, basic form) are parsed field by
    field."""
    kind, text = leaf["kind"], leaf["text"]
    return (
        F.when(kind != "string", F.lit(None).cast("timestamp"))
        .when(text.rlike(_ISO_EXTENDED), text.try_cast("timestamp"))
        # As a lambda it is interpreted: the rare forms would otherwise make the
        # generated code of wide schemas too long to compile.
        .otherwise(F.element_at(F.transform(F.array(text), lambda t: iso_instant(t)), 1))
    )


def to_text(leaf: Column) -> Column:
    """Text of any leaf: strings unchanged, numbers and booleans in their
    JSON spelling, arrays as JSON text, JSON null as NULL."""
    kind, text = leaf["kind"], leaf["text"]
    return F.when(kind.isNull() | (kind == "null"), F.lit(None).cast("string")).otherwise(text)


def declared_type(name) -> Column:
    """Column type for a declared type name: known names lower-cased, any
    other name ``string``."""
    lowered = F.lower(name if isinstance(name, Column) else F.col(name))
    return F.when(lowered.isin(*KNOWN_TYPES), lowered).otherwise(F.lit("string"))


def declared_type_py(name: str) -> str:
    """Driver-side twin of :func:`declared_type`."""
    lowered = (name or "").lower()
    return lowered if lowered in KNOWN_TYPES else "string"


def convert(leaf: Column, type_name: str) -> Column:
    """Convert a leaf to the Spark type of a (normalised) declared type."""
    fn = {
        "long": to_long,
        "double": to_double,
        "boolean": to_boolean,
        "timestamp": to_timestamp,
    }.get(declared_type_py(type_name), to_text)
    return fn(leaf)
