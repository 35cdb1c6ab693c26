"""Reconciling expected values with observed ones, field by field and list
against list.

Results are check rows ``(keys..., field, status, expected, actual)`` with
status ``passed``, ``failed`` or ``broken`` (the check could not be
evaluated), rather than exceptions, so every field of every key is checked
in one job.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.dates import parse_page_date


def is_date_field(name: str, date_fields: Iterable[str] | None = None) -> bool:
    """A field is compared as a date when listed in ``date_fields`` or, by
    default, when its name contains ``date``."""
    if date_fields is not None:
        return name in set(date_fields)
    return "date" in name.lower()


def date_aware_status(name: str, expected: Column, actual: Column,
                      date_fields: Iterable[str] | None = None) -> Column:
    """``passed``/``failed``/``broken`` for one field.

    Date fields pass when both sides parse to the same day (``8/1/2021``
    equals ``08/01/2021``; text that does not parse fails, even ``–`` against
    ``–``); other fields need exactly equal text. A NULL expected value is
    ``broken``.
    """
    if is_date_field(name, date_fields):
        same = parse_page_date(actual) == parse_page_date(expected)
    else:
        same = actual == expected
    return (F.when(expected.isNull(), F.lit("broken"))
            .when(F.coalesce(same, F.lit(False)), F.lit("passed")).otherwise(F.lit("failed")))


def reconcile_fields(expected: DataFrame, actual: DataFrame, on: Sequence[str], fields: Sequence[str],
                     date_fields: Iterable[str] | None = None) -> DataFrame:
    """One check row per key and field of a full outer join of the two sides.

    A key present on one side only gives ``broken`` rows for all its fields.
    """
    e = expected.select(*on, *[F.col(f).cast("string").alias("_e_" + f) for f in fields],
                        F.lit(True).alias("_e"))
    a = actual.select(*on, *[F.col(f).cast("string").alias("_a_" + f) for f in fields],
                      F.lit(True).alias("_a"))
    joined = e.join(a, list(on), "full_outer")
    both = F.col("_e").isNotNull() & F.col("_a").isNotNull()
    rows = []
    for f in fields:
        exp, act = F.col("_e_" + f), F.col("_a_" + f)
        status = F.when(~both, F.lit("broken")).otherwise(date_aware_status(f, exp, act, date_fields))
        rows.append(F.struct(F.lit(f).alias("field"), status.alias("status"), exp.alias("expected"),
                             act.alias("actual")))
    return joined.select(*on, F.inline(F.array(*rows)))


def reconcile_lists(expected: DataFrame, actual: DataFrame, on: Sequence[str], items: str) -> DataFrame:
    """Compare two ordered lists per key: same length and equal items at every
    position (NULL equals only NULL).

    Both sides hold ``on`` and an array column ``items`` (arrays of structs
    compare field by field). Returns ``on, status, expected_count,
    actual_count, first_difference`` with ``broken`` when a side is missing.
    """
    e = expected.select(*on, F.col(items).alias("_e"))
    a = actual.select(*on, F.col(items).alias("_a"))
    x = e.join(a, list(on), "full_outer")
    n = F.greatest(F.size("_e"), F.size("_a"))
    same_at = F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.when(
        (i < F.size("_e")) & (i < F.size("_a")), F.col("_e")[i].eqNullSafe(F.col("_a")[i]))
        .otherwise(F.lit(False)))
    first = F.when(n > 0, F.array_position(same_at, F.lit(False)) - 1)
    broken = F.col("_e").isNull() | F.col("_a").isNull()
    failed = ~broken & (first >= 0)
    return x.select(*on, F.when(broken, "broken").when(failed, "failed").otherwise("passed").alias("status"),
                    F.when(~broken, F.size("_e")).cast("int").alias("expected_count"),
                    F.when(~broken, F.size("_a")).cast("int").alias("actual_count"),
                    F.when(failed, first).cast("int").alias("first_difference"))
