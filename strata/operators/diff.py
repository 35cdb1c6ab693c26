"""Difference of two JSON documents, walking the expected one only.

Rules, applied from the root down:

* both objects: an expected key absent from actual is one ``missing_key`` for
  its whole subtree (a JSON null counts as present); present keys descend to
  ``parent.key`` (the bare key at the root);
* both arrays: each position past the end of actual is one
  ``missing_index``; other positions descend to ``path[i]``, from 0;
* anything else gives one ``value_mismatch`` if unequal, without descending:
  numbers by value, strings exactly, booleans only with booleans, null only
  with null, objects never with arrays.

Extra keys and items of actual are ignored, so a document never differs from
itself.

The walk is one chain of projections and ``explode``s, one per nesting level,
with no shuffle: every row carries the items still to compare, and finished
differences ride along as single items. The number of levels is the deepest
nesting of the expected documents, found with one aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions import json as J

MISSING_KEY = "missing_key"
MISSING_INDEX = "missing_index"
VALUE_MISMATCH = "value_mismatch"
MISSING_DOCUMENT = "missing_document"
MALFORMED = "malformed"
TOO_DEEP = "too_deep"

def max_depth(df: DataFrame, text_col: str) -> int:
    """Deepest nesting of the valid JSON texts in ``text_col`` (one small aggregate)."""
    valid = J.parse_strict(F.col(text_col)).isNotNull()
    value = df.select(F.max(F.when(valid, J.nesting_depth(text_col)))).first()[0]
    return int(value or 0)


_DROP = "_equal"
_CHILD = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.VariantType())])


class _Walk:
    """The three projections of one level of the walk, built once and reused
    for every level (the levels are identical, only their input differs)."""

    def __init__(self):
        pending = F.col("kind").isNull()
        both_obj = pending & (F.col("ke") == J.OBJECT) & (F.col("ka") == J.OBJECT)
        both_arr = pending & (F.col("ke") == J.ARRAY) & (F.col("ka") == J.ARRAY)
        self.staged = [
            "path", "e", "a", "kind", "leaf", "ke", "ka",
            F.when(both_obj, J.as_map("e")).alias("_emap"), F.when(both_arr, J.as_array("e")).alias("_earr"),
            F.when(pending & ~both_obj & ~both_arr,
                   J.scalar_equal(F.col("e"), F.col("a"), F.col("ke"), F.col("ka"))).alias("_same")]
        positions = F.sequence(F.lit(0), F.size("_earr") - 1).cast("array<string>")
        children = (F.when(F.col("_emap").isNotNull(), F.map_entries("_emap").cast(T.ArrayType(_CHILD)))
                    .when(F.col("_earr").isNotNull() & (F.size("_earr") > 0),
                          F.arrays_zip(positions, F.col("_earr")).cast(T.ArrayType(_CHILD))))
        self.explode = F.explode_outer(children).alias("_c")
        is_obj = F.col("_emap").isNotNull()
        is_arr = F.col("_earr").isNotNull()
        container = is_obj | is_arr
        k = F.col("_c.k")
        into = container & F.col("_c").isNotNull()
        self.child = F.when(into, J.child("a", k, is_obj)).alias("_ca")
        child_path = (F.when(is_obj, F.when(F.col("path") == "", k)
                             .otherwise(F.concat(F.col("path"), F.lit("."), k)))
                      .otherwise(F.concat(F.col("path"), F.lit("["), k, F.lit("]"))))
        child_a = F.col("_ca")
        child_kind = F.when(child_a.isNull(), F.when(is_obj, F.lit(MISSING_KEY)).otherwise(F.lit(MISSING_INDEX)))
        e = F.when(into, F.col("_c.v")).otherwise(F.col("e"))
        a = F.when(into, child_a).otherwise(F.col("a"))
        self.out = [
            F.when(into, child_path).otherwise(F.col("path")).alias("path"), e.alias("e"), a.alias("a"),
            F.when(~pending, F.col("kind"))
             .when(container, F.when(into, child_kind).otherwise(F.lit(_DROP)))
             .when(F.col("_same"), F.lit(_DROP)).otherwise(F.lit(VALUE_MISMATCH)).alias("kind"),
            F.when(into, k).otherwise(F.col("leaf")).alias("leaf"),
            F.when(into, J.kind(F.col("_c.v"))).otherwise(F.col("ke")).alias("ke"),
            F.when(into, J.kind(child_a)).otherwise(F.col("ka")).alias("ka")]

    def level(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Pending containers become one row per child, pending scalars a
        mismatch or a row marked equal; finished rows stay as they are."""
        staged = df.select(*keys, *self.staged)
        exploded = staged.select(*keys, *self.staged_names, self.explode)
        return exploded.select("*", self.child).select(*keys, *self.out)

    @property
    def staged_names(self):
        return ["path", "e", "a", "kind", "leaf", "ke", "ka", "_emap", "_earr", "_same"]


def diff_variants(pairs: DataFrame, keys: Sequence[str], expected: str, actual: str,
                  levels: int, kind: Column | None = None) -> DataFrame:
    """Differences between two Variant columns, walked ``levels + 1`` levels deep.

    ``levels`` must be at least the nesting depth of every expected document
    (see :func:`max_depth`). ``kind``, when given, marks rows that are
    already a finished difference (for example a missing document). Returns
    ``keys`` plus ``path, kind, expected, actual, leaf`` where ``leaf`` is the
    last key or index of the path.

    Each level is two projections around one ``explode_outer``, all of it
    plain expressions inside whole-stage code generation, with no shuffle.
    """
    frontier = pairs.select(*keys, F.lit("").alias("path"), F.col(expected).alias("e"),
                            F.col(actual).alias("a"),
                            (kind if kind is not None else F.lit(None).cast("string")).alias("kind"),
                            F.lit(None).cast("string").alias("leaf"),
                            J.kind(F.col(expected)).alias("ke"), J.kind(F.col(actual)).alias("ka"))
    walk = _Walk()
    for _ in range(levels + 1):
        frontier = walk.level(frontier, keys)
    # With enough levels nothing is left pending; name it rather than drop it.
    done = frontier.where(F.coalesce(F.col("kind"), F.lit("")) != F.lit(_DROP))
    return done.select(*keys, "path", F.coalesce(F.col("kind"), F.lit(TOO_DEEP)).alias("kind"),
                       J.render(F.col("e"), F.col("ke")).alias("expected"),
                       J.render(F.col("a"), F.col("ka")).alias("actual"), "leaf")


def json_diff(pairs: DataFrame, keys: Sequence[str], expected_text: str, actual_text: str,
              has_actual: str | None = None, levels: int | None = None) -> DataFrame:
    """Differences between expected and actual JSON texts per row of ``pairs``.

    A row without an actual document (``has_actual`` false) gives one
    ``missing_document``; a side that is not valid JSON gives one
    ``malformed``; both at path ``''``. Otherwise the documents are walked.
    Everything happens in one pass over ``pairs``.
    """
    if levels is None:
        levels = max_depth(pairs, expected_text)
    present = F.col(has_actual) if has_actual else F.lit(True)
    staged = pairs.select(*keys, J.parse_strict(F.col(expected_text)).alias("_e"),
                          J.parse_strict(F.col(actual_text)).alias("_a"), present.alias("_has"))
    whole = (F.when(~F.col("_has"), F.lit(MISSING_DOCUMENT))
             .when(F.col("_e").isNull() | F.col("_a").isNull(), F.lit(MALFORMED)))
    # A missing actual document shows no actual value.
    staged = staged.withColumn("_a", F.when(F.col("_has"), F.col("_a")))
    return diff_variants(staged, keys, "_e", "_a", levels, kind=whole)


def difference_detail(kind: Column, leaf: Column, expected: Column, actual: Column) -> Column:
    """Plain wording of one difference, without priority or path."""
    return (F.when(kind == MISSING_KEY, F.format_string("Key '%s' is missing in actual data", leaf))
            .when(kind == MISSING_INDEX, F.format_string("Index %s is missing in actual data", leaf))
            .when(kind == VALUE_MISMATCH,
                  F.format_string("expected %s, got %s", F.coalesce(expected, F.lit("null")),
                                  F.coalesce(actual, F.lit("null"))))
            .when(kind == MISSING_DOCUMENT, F.lit("Document is missing"))
            .when(kind == MALFORMED, F.lit("Document is malformed")))
