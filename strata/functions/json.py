"""JSON documents as Spark Variants.

Text is parsed with ``try_parse_json``, which rejects malformed JSON and
objects with a repeated key but accepts trailing text after the first value
(``{} {}``). :func:`parse_strict` adds the missing check without leaving the
JVM: string literals are blanked out, and for a container root the bracket
sequence must close for the first time at its very end; a scalar root must be
a single token.

Values render as text the way reports show them: strings bare, everything
else as compact JSON (``to_json`` of the Variant, keys in sorted order).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A JSON string literal, written with possessive loops so long strings do not
# recurse in the regex engine.
_STRING_LITERAL = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_JSON_WS_EDGES = r"^[ \t\r\n]+|[ \t\r\n]+$"
_SCALAR_TOKEN = r'^(""|-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?|true|false|null)$'

OBJECT, ARRAY, STRING, NUMBER, BOOLEAN, NULL = "object", "array", "string", "number", "boolean", "null"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _skeleton(text: Column) -> Column:
    """The text with string contents removed and JSON white space trimmed."""
    return F.regexp_replace(F.regexp_replace(text, _STRING_LITERAL, '""'), _JSON_WS_EDGES, "")


def _brackets(skeleton: Column) -> Column:
    return F.regexp_replace(skeleton, r"[^\[\]{}]", "")


def _bracket_walk(brackets: Column) -> Column:
    """``struct(depth, max_depth, closed_at)`` after scanning a bracket string.

    ``closed_at`` is the 1-based position where the depth first returns to
    zero (0 if never).
    """
    chars = F.split(brackets, "")
    init = F.struct(F.lit(0).alias("d"), F.lit(0).alias("m"), F.lit(0).alias("c"), F.lit(0).alias("i"))

    def step(acc, ch):
        opening = ch.isin("[", "{")
        d = F.when(opening, acc["d"] + 1).otherwise(acc["d"] - 1)
        i = acc["i"] + 1
        closed = F.when((acc["c"] == 0) & (d == 0) & (ch != ""), i).otherwise(acc["c"])
        return F.struct(d.alias("d"), F.greatest(acc["m"], d).alias("m"), closed.alias("c"), i.alias("i"))

    return F.aggregate(chars, init, step)


def nesting_depth(text) -> Column:
    """Deepest bracket nesting of a JSON text (0 for a scalar), outside strings."""
    walk = _bracket_walk(_brackets(_skeleton(_c(text))))
    return walk["m"]


def parse_strict(text) -> Column:
    """Variant of a text that is exactly one JSON value (RFC 8259, no repeated
    key in any object, surrounding white space allowed); NULL otherwise."""
    text = _c(text)
    parsed = F.try_parse_json(text)
    skel = _skeleton(text)
    first = F.substring(skel, 1, 1)
    brackets = _brackets(skel)
    walk = _bracket_walk(brackets)
    last = F.substring(skel, -1, 1)
    container_ok = last.isin("]", "}") & (walk["c"] == F.length(brackets))
    whole = F.when(first.isin("[", "{"), container_ok).otherwise(skel.rlike(_SCALAR_TOKEN))
    return F.when(parsed.isNotNull() & whole, parsed)


def body_outcome(text) -> Column:
    """``missing``, ``empty``, ``malformed`` or ``valid`` for a stored body."""
    text = _c(text)
    return (F.when(text.isNull(), F.lit("missing"))
            .when(text.rlike(r"^\s*$"), F.lit("empty"))
            .when(parse_strict(text).isNull(), F.lit("malformed"))
            .otherwise(F.lit("valid")))


# Leading word of schema_of_variant for each JSON kind; anything else is a number.
_KIND_OF_TYPE = {"OBJECT": OBJECT, "ARRAY": ARRAY, "STRING": STRING, "BOOLEAN": BOOLEAN, "VOID": NULL}


def kind(v) -> Column:
    """JSON kind of a Variant: object, array, string, number, boolean or null.

    ``schema_of_variant`` is evaluated once and its leading word looked up,
    so the kind costs one pass over the value.
    """
    v = _c(v)
    kinds = F.create_map(*[F.lit(x) for kv in _KIND_OF_TYPE.items() for x in kv])
    head = F.regexp_extract(F.schema_of_variant(v), r"^([A-Z]+)", 1)
    return F.when(v.isNotNull(), F.coalesce(F.element_at(kinds, head), F.lit(NUMBER)))


def let(values: dict, body) -> Column:
    """Evaluate each of ``values`` once and pass them to ``body`` as fields of one struct.

    Spark does not share common sub-expressions inside lambda functions, so
    an expression used several times is bound here through a one-element
    ``transform``.
    """
    bound = F.array(record(**values))
    return F.transform(bound, body)[0]


def record(**fields: Column) -> Column:
    """A struct with the given field names.

    ``named_struct`` keeps the names however deeply the struct is nested,
    where aliases inside a ``struct`` can be dropped.
    """
    parts = []
    for name, c in fields.items():
        parts += [F.lit(name), c]
    return F.named_struct(*parts)


def as_map(v) -> Column:
    return F.try_variant_get(_c(v), "$", "map<string,variant>")


def as_array(v) -> Column:
    return F.try_variant_get(_c(v), "$", "array<variant>")


def child(v, key, is_object) -> Column:
    """The member ``key`` of an object, or the item at that position of an array; NULL if there is none.

    A Variant keeps an object's keys sorted and finds one without reading the
    others. Keys that hold both kinds of quotes cannot be written as a path
    and are looked up in the object as a map.
    """
    v, key = _c(v), _c(key)
    path = (F.when(~is_object, F.concat(F.lit("$["), key, F.lit("]")))
            .when(~F.contains(key, F.lit('"')), F.concat(F.lit('$["'), key, F.lit('"]')))
            .when(~F.contains(key, F.lit("'")), F.concat(F.lit("$['"), key, F.lit("']"))))
    return (F.when(path.isNotNull(), F.try_variant_get(v, F.coalesce(path, F.lit("$")), "variant"))
            .otherwise(F.try_element_at(as_map(v), key)))


def as_string(v) -> Column:
    return F.try_variant_get(_c(v), "$", "string")


def render(v, k: Column | None = None) -> Column:
    """Strings bare, other values as compact JSON, SQL NULL for a missing value.

    ``k`` is the value's kind when already known.
    """
    v = _c(v)
    k = kind(v) if k is None else k
    return F.when(k == STRING, as_string(v)).otherwise(F.to_json(v))


def _digits(number) -> Column:
    """A printed number as sign, digits without outer zeros, and the exponent of the last digit."""
    def part(group):
        return F.regexp_extract(number, r"^(-?)([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?$", group)
    digits = F.regexp_replace(F.concat(part(2), part(3)), "^0+", "")
    short = F.regexp_replace(digits, "0+$", "")
    exponent = F.coalesce(part(4).try_cast("int"), F.lit(0)) - F.length(part(3)) + F.length(digits) - F.length(short)
    return F.when(short == "", F.struct(F.lit("").alias("s"), F.lit("").alias("d"), F.lit(0).alias("e"))).otherwise(
        F.struct(part(1).alias("s"), short.alias("d"), exponent.alias("e")))


def number_equal(a, b) -> Column:
    """Numeric equality by value (``1 = 1.0``), with all the digits that a Variant keeps."""
    a, b = F.to_json(_c(a)), F.to_json(_c(b))
    return (a == b) | (_digits(a) == _digits(b))


def scalar_equal(a, b, ka: Column | None = None, kb: Column | None = None) -> Column:
    """Equality of two values where at least one is not a container.

    Numbers compare by value, strings exactly, booleans only with booleans,
    null only with null; containers never equal scalars.
    """
    a, b = _c(a), _c(b)
    ka = kind(a) if ka is None else ka
    kb = kind(b) if kb is None else kb
    return (F.when(ka != kb, F.lit(False))
            .when(ka == NUMBER, number_equal(a, b))
            .when(ka == STRING, as_string(a) == as_string(b))
            .when(ka == BOOLEAN, F.try_variant_get(a, "$", "boolean") == F.try_variant_get(b, "$", "boolean"))
            .when(ka == NULL, F.lit(True))
            .otherwise(F.to_json(a) == F.to_json(b)))


def json_attribute(v, dotted: str) -> Column:
    """Look up a dotted key path through objects only.

    Returns ``struct(present, is_null, value)``: ``present`` is false when a
    key is missing or a value along the way is not an object, ``is_null``
    tells a JSON null, and ``value`` is the rendered value (NULL for null).
    """
    v = _c(v)
    cur = v
    ok = kind(v) == OBJECT
    keys = dotted.split(".")
    for i, k in enumerate(keys):
        child = F.try_element_at(as_map(cur), F.lit(k))
        if i < len(keys) - 1:
            ok = ok & (kind(child) == OBJECT)
        else:
            ok = ok & child.isNotNull()
        cur = child
    present = F.coalesce(ok, F.lit(False))
    is_null = F.when(present, F.is_variant_null(cur)).otherwise(F.lit(False))
    value = F.when(present & ~is_null, render(cur))
    return record(present=present, is_null=is_null, value=value)


def json_pluck(v, array_key: str, item_key: str) -> Column:
    """Values of ``item_key`` from each object element of the array at ``array_key``.

    NULL when the root is not an object or ``array_key`` does not hold an
    array. Elements that are not objects or lack the key are skipped; a JSON
    null gives a NULL element.
    """
    v = _c(v)
    arr = F.when(kind(v) == OBJECT, as_array(F.try_element_at(as_map(v), F.lit(array_key))))
    picked = F.transform(arr, lambda x: F.struct(
        ((kind(x) == OBJECT) & F.map_contains_key(as_map(x), F.lit(item_key))).alias("has"),
        F.try_element_at(as_map(x), F.lit(item_key)).alias("val")))
    kept = F.filter(picked, lambda s: F.coalesce(s["has"], F.lit(False)))
    return F.transform(kept, lambda s: F.when(~F.is_variant_null(s["val"]), render(s["val"])))


def format_difference(priority, detail, path) -> Column:
    """``{priority}: {detail} at '{path}'``."""
    return F.format_string("%s: %s at '%s'", _c(priority), _c(detail), _c(path))
