"""JSON shaping expressions over text columns.

Every function here returns a :class:`~pyspark.sql.Column` built from
built-in Spark expressions, so shaping runs inside the JVM next to the scan
and adds no shuffle.

A JSON value is carried as a *node*: ``struct<key, text, kind, v>``

* ``text`` -- for objects and arrays their JSON text in document order (Spark
  re-serialises them with ``from_json`` to ``string``, which keeps key order
  and repeated keys); for strings the unquoted string; for numbers and
  booleans their JSON spelling; SQL NULL for JSON null.
* ``kind`` -- ``object``, ``array``, ``string``, ``number``, ``boolean`` or
  ``null``.
* ``v`` -- the same value as VARIANT, used for numeric conversion.
* ``key`` -- the (dotted) key of the node inside its record, or NULL.

VARIANT alone cannot carry the nodes because it sorts object keys, and the
record rules depend on document order.
"""

from __future__ import annotations

import itertools
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

NODE_DDL = "struct<key:string,text:string,kind:string,v:variant>"
# Follows a document while it is parsed.
END_MARK = "end of the document"
EMPTY = f"CAST(array() AS array<{NODE_DDL}>)"

# The builders below compose SQL text: a whole shaping stage is then one
# expression parsed by the JVM, instead of one Python-to-JVM call per
# expression node.  Inputs are SQL expressions (column names, struct fields,
# lambda variables).

_counter = itertools.count()


def _fresh() -> str:
    """A lambda variable name not used elsewhere in the expression."""
    return f"x{next(_counter)}"


def sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def let_sql(value: str, body) -> str:
    """Evaluate ``value`` once and give it to ``body`` as a lambda variable;
    an expression referenced several times inside a higher-order function
    would otherwise be evaluated once per reference.

    It is the start of an aggregation over nothing: ``transform`` would copy the
    result, with all texts in it."""
    a, e, x = _fresh(), _fresh(), _fresh()
    return f"aggregate(CAST(array() AS array<int>), {value}, ({a}, {e}) -> {a}, {x} -> {body(x)})"


def value_kind_sql(text: str, v: str) -> str:
    """JSON kind of a value given as node text and VARIANT.

    The text nearly decides it; the VARIANT tells a value from a string that
    merely looks like it.  The casts that recognise containers copy nothing of
    what is in them."""
    is_string = f"schema_of_variant({v}) = 'STRING'"
    return (
        f"CASE WHEN {v} IS NULL THEN CAST(NULL AS STRING) "
        f"WHEN ({text} IS NULL OR {text} = 'null') AND is_variant_null({v}) THEN 'null' "
        f"WHEN startswith({text}, '{{') AND try_variant_get({v}, '$', 'struct<>') IS NOT NULL THEN 'object' "
        f"WHEN startswith({text}, '[') AND try_variant_get({v}, '$', 'array<array<struct<>>>') IS NOT NULL THEN 'array' "
        # Numbers begin with a minus or a digit.
        f"WHEN {text} >= '-' AND {text} < ':' AND NOT {is_string} THEN 'number' "
        f"WHEN {text} IN ('true', 'false') AND NOT {is_string} THEN 'boolean' "
        f"ELSE 'string' END"
    )


def node_sql(key: str, text: str, v: str) -> str:
    return (
        f"named_struct('key', CAST({key} AS STRING), 'text', {text}, "
        f"'kind', {value_kind_sql(text, v)}, 'v', {v})"
    )


def root_node_sql(text: str, parsed: str | None = None) -> str:
    """Node for a whole document; NULL when it does not parse.  ``parsed``
    names a column already holding the parsed VARIANT."""
    v = parsed or f"try_parse_json({text})"
    trimmed = f"trim(BOTH ' \\t\\r\\n' FROM {text})"

    def build(n):
        node_text = (
            f"CASE WHEN {n}.kind IN ('object', 'array', 'number', 'boolean') THEN {n}.text "
            f"WHEN {n}.kind = 'string' THEN variant_get({n}.v, '$', 'string') ELSE CAST(NULL AS STRING) END"
        )
        return f"named_struct('key', {n}.key, 'text', {node_text}, 'kind', {n}.kind, 'v', {n}.v)"

    return f"CASE WHEN {v} IS NULL THEN CAST(NULL AS {NODE_DDL}) ELSE {let_sql(let_sql(trimmed, lambda t: node_sql('NULL', t, v)), build)} END"


def object_entries_sql(text: str, prefix: str | None = None) -> str:
    """Members of an object's text in document order, repeated keys
    included, as nodes keyed ``prefix.key`` (or ``key``)."""
    e, w = _fresh(), _fresh()
    key = f"concat({prefix}, '.', {e}.key)" if prefix else f"{e}.key"
    return (
        f"coalesce(zip_with(map_entries(from_json({text}, 'map<string,string>')), "
        f"map_values(from_json({text}, 'map<string,variant>')), ({e}, {w}) -> {node_sql(key, e + '.value', w)}), "
        f"{EMPTY})"
    )


def members_sql(node: str, prefix: str | None = None) -> str:
    """Members of an object node, in document order and each key once, keyed
    ``prefix.key`` (or ``key``).  Their VARIANTs are taken from the node's, so
    its text is parsed once."""

    def build(values):
        def with_nodes(ns):
            # The VARIANT holds each key once.
            return f"CASE WHEN size({ns}) = size({values}) THEN {ns} ELSE {dedupe_keys_sql(ns)} END"

        e = _fresh()
        key = f"concat({prefix}, '.', {e}.key)" if prefix else f"{e}.key"
        entries = f"map_entries(from_json({node}.text, 'map<string,string>'))"
        return let_sql(f"coalesce(transform({entries}, {e} -> {node_sql(key, e + '.value', f'try_element_at({values}, {e}.key)')}), {EMPTY})", with_nodes)

    return let_sql(f"try_variant_get({node}.v, '$', 'map<string,variant>')", build)


def array_elements_sql(text: str) -> str:
    """Elements of an array's text, in order, as unkeyed nodes."""
    t, w = _fresh(), _fresh()
    return (
        f"coalesce(zip_with(from_json({text}, 'array<string>'), from_json({text}, 'array<variant>'), "
        f"({t}, {w}) -> {node_sql('NULL', t, w)}), {EMPTY})"
    )


def dedupe_keys_sql(nodes: str) -> str:
    """Collapse repeated keys: the first place is kept, with the last value."""

    def with_nodes(ns):
        def with_keys(ks):
            n, i, n2, m = _fresh(), _fresh(), _fresh(), _fresh()
            firsts = f"filter({ns}, ({n}, {i}) -> array_position({ks}, {n}.key) = {i} + 1)"
            last_of = f"transform({firsts}, {n2} -> element_at(filter({ns}, {m} -> {m}.key = {n2}.key), -1))"
            return f"CASE WHEN size(array_distinct({ks})) = size({ks}) THEN {ns} ELSE {last_of} END"

        return let_sql(f"{ns}.key", with_keys)

    return let_sql(nodes, with_nodes)


def _variant_path(token: str) -> str:
    escaped = token.replace("\\", "\\\\").replace('"', '\\"')
    return f'$["{escaped}"]'


def member_sql(node: str, token: str) -> str:
    """``[node[token]]`` for an object node holding ``token``, else ``[]``.
    The value is found through the node's VARIANT (a repeated key yields its
    last value); only its text comes from the ordered parse."""
    lit = sql_literal(token)

    def with_value(v):
        e = _fresh()
        text = (
            f"try_element_at(filter(map_entries(from_json({node}.text, 'map<string,string>')), "
            f"{e} -> {e}.key = {lit}), -1).value"
        )
        return f"CASE WHEN {v} IS NOT NULL THEN array({node_sql(lit, text, v)}) ELSE {EMPTY} END"

    value = f"try_variant_get({node}.v, {sql_literal(_variant_path(token))}, 'variant')"
    return f"CASE WHEN {node}.kind = 'object' THEN {let_sql(value, with_value)} ELSE {EMPTY} END"


def _step_sql(nodes: str, token: str) -> str:
    """One path token: objects give the member; arrays are looked through at
    most two levels deep, taking the member from objects found there."""

    def inner(el):
        sub = _fresh()
        deeper = f"flatten(transform({array_elements_sql(el + '.text')}, {sub} -> {member_sql(sub, token)}))"
        return (
            f"CASE WHEN {el}.kind = 'object' THEN {member_sql(el, token)} "
            f"WHEN {el}.kind = 'array' THEN {deeper} ELSE {EMPTY} END"
        )

    n, el = _fresh(), _fresh()
    through = f"flatten(transform({array_elements_sql(n + '.text')}, {el} -> {inner(el)}))"
    visit = (
        f"CASE WHEN {n}.kind = 'object' THEN {member_sql(n, token)} "
        f"WHEN {n}.kind = 'array' THEN {through} ELSE {EMPTY} END"
    )
    return f"flatten(transform({nodes}, {n} -> {visit}))"


def path_tokens(path: str | None) -> list[str]:
    """Tokens of a dot path; empty tokens are ignored."""
    return [t for t in (path or "").split(".") if t]


def records_sql(root: str, path: str | None) -> str:
    """Records of a document node at a dot path, in discovery order.

    With a path: follow each token through objects (case-sensitive keys) and
    arrays (at most two levels), then expand a final array by exactly one
    level; a final JSON null is a record and a missing key gives nothing.
    Without a path: a root array gives its elements, anything else is one
    record."""
    tokens = path_tokens(path)
    if not tokens:
        return (
            f"CASE WHEN {root} IS NULL THEN {EMPTY} "
            f"WHEN {root}.kind = 'array' THEN {array_elements_sql(root + '.text')} ELSE array({root}) END"
        )
    nodes = f"CASE WHEN {root} IS NULL THEN {EMPTY} ELSE array({root}) END"
    for token in tokens:
        nodes = _step_sql(nodes, token)
    n = _fresh()
    expand = f"CASE WHEN {n}.kind = 'array' THEN {array_elements_sql(n + '.text')} ELSE array({n}) END"
    return f"flatten(transform({nodes}, {n} -> {expand}))"


def document_records_sql(text: str, parsed: str, path: str | None) -> str:
    """:func:`records_sql` for a document given as text and parsed VARIANT.

    Most paths lead through objects to one array of objects.  Its elements are
    then read straight from the document; all others are looked for step by step."""
    root = let_sql(root_node_sql(text, parsed), lambda r: records_sql(r, path))
    tokens = path_tokens(path)
    if not tokens:
        return root
    kind, place = "array<string>", "$"
    for token in reversed(tokens):
        kind = f"struct<`{token.replace('`', '``')}`:{kind}>"
    for token in tokens:
        place += _variant_path(token)[1:]
    found = f"from_json({text}, {sql_literal(kind)})" + "".join(f".`{t.replace('`', '``')}`" for t in tokens)

    def either(pair):
        t, w = _fresh(), _fresh()
        elements = f"zip_with({pair}.texts, {pair}.vs, ({t}, {w}) -> {node_sql('NULL', t, w)})"
        o = _fresh()
        objects = f"forall({pair}.texts, {o} -> startswith({o}, '{{'))"
        return f"CASE WHEN size({pair}.texts) = size({pair}.vs) AND {pair}.vs IS NOT NULL AND {objects} THEN {elements} ELSE {root} END"

    return let_sql(f"named_struct('texts', {found}, 'vs', try_variant_get({parsed}, {sql_literal(place)}, 'array<variant>'))", either)


def node_json_sql(node: str) -> str:
    """JSON text of a node: objects and arrays keep their document order."""
    return f"CASE WHEN {node}.kind IN ('object', 'array') THEN {node}.text ELSE to_json({node}.v) END"


def flatten_start_sql(node: str) -> str:
    """First flattening level: an object's members, or ``value`` for a
    record that is not an object."""
    wrapped = f"array(named_struct('key', 'value', 'text', {node}.text, 'kind', {node}.kind, 'v', {node}.v))"
    return (
        f"CASE WHEN {node} IS NULL THEN {EMPTY} "
        f"WHEN {node}.kind = 'object' THEN {members_sql(node)} "
        f"ELSE {wrapped} END"
    )


def flatten_round_sql(leaves: str) -> str:
    """One more level: each object leaf becomes its members keyed
    ``parent.child``; a no-op once no object is left.  ``leaves`` is a lambda
    variable."""
    e, o = _fresh(), _fresh()
    members = members_sql(e, f"{e}.key")
    expanded = f"flatten(transform({leaves}, {e} -> CASE WHEN {e}.kind = 'object' THEN {members} ELSE array({e}) END))"
    return f"CASE WHEN exists({leaves}, {o} -> {o}.kind = 'object') THEN {expanded} ELSE {leaves} END"


def count_sql(text: str, mark: str) -> str:
    """How often a character occurs in a text; 0 for NULL."""
    return f"coalesce(length({text}) - length(replace({text}, '{mark}', '')), 0)"


def flatten_sql(node: str) -> str:
    """A record as leaves with dotted keys, whatever its depth.

    Few records nest deeper than two levels, so more rounds are only made where an
    object is left.  An object is never nested deeper than its text has opening
    braces, so that many rounds always reach the bottom; rounds beyond it change
    nothing.  A key produced twice keeps its first place."""

    def deeper(leaves):
        ls, i, o = _fresh(), _fresh(), _fresh()
        rounds = f"sequence(1, {count_sql(node + '.text', '{')})"
        rest = f"aggregate({rounds}, {leaves}, ({ls}, {i}) -> {flatten_round_sql(ls)})"
        return f"CASE WHEN exists({leaves}, {o} -> {o}.kind = 'object') THEN {rest} ELSE {leaves} END"

    return dedupe_keys_sql(let_sql(let_sql(flatten_start_sql(node), flatten_round_sql), deeper))


def document_records(text: str, parsed: str, path: str | None) -> Column:
    """Column of :func:`document_records_sql`."""
    return F.expr(document_records_sql(text, parsed, path))


def records(root: str, path: str | None) -> Column:
    """Column of :func:`records_sql`."""
    return F.expr(records_sql(root, path))


def root_node(text: str, parsed: str | None = None) -> Column:
    """Column of :func:`root_node_sql`."""
    return F.expr(root_node_sql(text, parsed))


def object_entries(text: str, prefix: str | None = None) -> Column:
    return F.expr(object_entries_sql(text, prefix))


def array_elements(text: str) -> Column:
    return F.expr(array_elements_sql(text))


def node_json(node: str) -> Column:
    return F.expr(node_json_sql(node))


def flattened(node: str) -> Column:
    return F.expr(flatten_sql(node))


def empty_nodes() -> Column:
    return F.expr(EMPTY)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_document(text) -> Column:
    """Parse one JSON document; NULL when the text is not exactly one document.

    Leading and trailing white space is allowed, and an object key that occurs
    twice keeps its last value (requires :func:`restweave.session.prepare`).
    """
    # The parser stops behind the first value.  As the first of two array
    # elements, a text with anything behind its value moves or loses the second.
    pair = F.try_parse_json(F.concat(F.lit("["), _col(text), F.lit(f', "{END_MARK}"]')))
    whole = F.transform(
        F.array(pair),
        lambda p: F.when(F.try_variant_get(p, "$[1]", "string") == END_MARK, F.try_variant_get(p, "$[0]", "variant")),
    )
    return F.element_at(whole, 1)


def document_kind(text, parsed=None) -> Column:
    """``null``/``empty``/``invalid`` for unusable text, else the root JSON kind
    (``object``, ``array``, ``string``, ``number``, ``boolean``, ``json_null``).
    ``parsed`` may give the text's :func:`parse_document`."""
    t = _col(text)
    document = parse_document(t) if parsed is None else _col(parsed)
    # The first character of a valid document tells its kind.
    first = F.substring(F.ltrim(t, F.lit(" \t\r\n")), 1, 1)
    return (
        F.when(t.isNull(), F.lit("null"))
        .when(t == "", F.lit("empty"))
        .when(document.isNull(), F.lit("invalid"))
        .when(first == "{", F.lit("object"))
        .when(first == "[", F.lit("array"))
        .when(first == '"', F.lit("string"))
        .when(first.isin("t", "f"), F.lit("boolean"))
        .when(first == "n", F.lit("json_null"))
        .otherwise(F.lit("number"))
    )


def normalized_name(name) -> Column:
    """Lower case with every character that is not a letter or digit removed,
    so ``LocationName`` and ``location.name`` both give ``locationname``."""
    return F.regexp_replace(F.lower(_col(name)), r"[^\p{L}\p{N}]", "")


def normalize_name_py(name: str) -> str:
    """Driver-side twin of :func:`normalized_name` for schema field names."""
    return re.sub(r"[\W_]", "", name.lower())
