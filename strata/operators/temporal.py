"""Point-in-time reads of system-versioned tables.

A versioned table is a pair: the current table, whose rows are the recorded
truth from ``sys_from`` on, and its history twin, whose rows were the truth
from ``sys_from`` to ``sys_to``. A history row is visible at ``t`` when
``sys_from <= t <= sys_to`` - both ends inclusive, so at a changeover the old
and the new row are both visible - and never when ``sys_to`` is NULL.
``closed="left"`` gives the half-open alternative ``sys_from <= t < sys_to``.

Keep ``sys_from`` and ``sys_to`` as flat columns: the predicates then reach
the parquet scan as pushed filters.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.segments import aggregate_at
from strata.operators.skew import salted_join

CURRENT = "current"
HISTORY = "history"


def as_instant(t) -> Column:
    """A timestamp literal from a datetime or text; naive values are UTC."""
    if isinstance(t, Column):
        return t
    if isinstance(t, str):
        t = _dt.datetime.fromisoformat(t.replace("Z", "+00:00"))
    if isinstance(t, _dt.date) and not isinstance(t, _dt.datetime):
        t = _dt.datetime(t.year, t.month, t.day)
    if t.tzinfo is None:
        t = t.replace(tzinfo=_dt.timezone.utc)
    return F.lit(t)


def visible_current(at, sys_from: str = "sys_from") -> Column:
    """A current row is visible from its start on."""
    return F.col(sys_from) <= as_instant(at)


def visible_history(at, closed: str = "both", sys_from: str = "sys_from",
                    sys_to: str = "sys_to") -> Column:
    """A history row is visible inside its period; an open end is never visible."""
    at = as_instant(at)
    upper = F.col(sys_to) >= at if closed == "both" else F.col(sys_to) > at
    return (F.col(sys_from) <= at) & F.col(sys_to).isNotNull() & upper


def snapshot_as_of(current: DataFrame, history: DataFrame, at, closed: str = "both",
                   source_col: str | None = "source") -> DataFrame:
    """The table as recorded at ``at``: visible current rows plus visible history rows.

    Repeated rows stay repeated. ``source_col`` tags each row ``current`` or
    ``history``; the current side gets a NULL ``sys_to`` if it lacks one.
    """
    cur = current.where(visible_current(at))
    if "sys_to" not in cur.columns:
        cur = cur.withColumn("sys_to", F.lit(None).cast("timestamp"))
    hist = history.where(visible_history(at, closed))
    if source_col:
        cur = cur.select(F.lit(CURRENT).alias(source_col), *cur.columns)
        hist = hist.select(F.lit(HISTORY).alias(source_col), *hist.columns)
    return cur.unionByName(hist.select(*cur.columns))


def revisions(current: DataFrame, history: DataFrame, source_col: str = "source") -> DataFrame:
    """Every recorded revision of both tables, tagged by source, in one frame."""
    cur = current
    if "sys_to" not in cur.columns:
        cur = cur.withColumn("sys_to", F.lit(None).cast("timestamp"))
    cur = cur.select(F.lit(CURRENT).alias(source_col), *cur.columns)
    hist = history.select(F.lit(HISTORY).alias(source_col), *[c for c in cur.columns if c != source_col])
    return cur.unionByName(hist)


def revision_rank(source_col: str = "source") -> list[Column]:
    """Order of revisions of one record, latest first as a ``max`` over a struct.

    Greatest ``sys_from`` wins; ties go to the current row, then to the
    greatest ``sys_to`` with NULL lowest.
    """
    return [F.col("sys_from"),
            (F.col(source_col) == F.lit(CURRENT)).cast("int"),
            F.coalesce(F.col("sys_to"), F.lit(_dt.datetime(1, 1, 1, tzinfo=_dt.timezone.utc)))]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                   keep: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    A ``max`` over a struct is a partial aggregate, so each task reduces its
    rows before the shuffle and a hot key never gathers its rows in one place.
    """
    keep = list(keep) if keep is not None else [c for c in df.columns if c not in keys]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                      *[F.col(c).alias(c) for c in keep])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col("_best")[c].alias(c) for c in keep])


def earliest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                     keep: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the smallest ``order`` tuple (see :func:`latest_per_key`)."""
    keep = list(keep) if keep is not None else [c for c in df.columns if c not in keys]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                      *[F.col(c).alias(c) for c in keep])
    best = df.groupBy(*keys).agg(F.min(packed).alias("_best"))
    return best.select(*keys, *[F.col("_best")[c].alias(c) for c in keep])


def key_filter(df: DataFrame, key: str, keys=None) -> DataFrame:
    """Rows whose ``key`` is one of ``keys``; every row when ``keys`` is None.

    A small list becomes an ``IN`` filter that reaches the scan; a DataFrame
    of keys becomes a semi-join.
    """
    if keys is None:
        return df
    if isinstance(keys, DataFrame):
        return df.join(keys.select(F.col(keys.columns[0]).alias(key)).distinct(), key, "left_semi")
    return df.where(F.col(key).isin(list(keys)))


# A range written as text: an opening bracket, two quoted or bare bounds and
# a closing bracket, an empty bound meaning unbounded.
_RANGE = r'^\s*[\[(]\s*("?)([^",]*)\1\s*,\s*("?)([^",\])]*)\3\s*[\])]\s*$'


def read_period(text) -> Column:
    """``struct(sys_from, sys_to, is_range)`` of an exported range such as
    ``["2024-12-06 00:10:57.634736+00","2024-12-08 07:42:28.497023+00")``.

    An absent or infinite bound is NULL, and so are both bounds of ``empty``.
    A bound may have any UTC offset; without one it is in UTC. ``is_range`` is
    false, and both bounds are NULL, for other text and for a range that ends
    before it starts. Either kind of bracket gives the same bounds.
    """
    t = F.col(text) if isinstance(text, str) else text

    def bound(group: int) -> tuple[Column, Column]:
        s = F.trim(F.regexp_extract(t, _RANGE, group))
        absent = F.lower(s).isin("", "infinity", "-infinity")
        s = F.regexp_replace(s, r"([+-]\d\d)$", "$1:00")
        # A date's last digits look like an offset: only a time can have one.
        s = F.when(F.contains(s, F.lit(":")), F.when(s.rlike(r"[+-]\d\d:\d\d$"), s).otherwise(F.concat(s, F.lit("+00:00"))))
        at = F.when(~absent, F.try_to_timestamp(s))
        return at, absent | at.isNotNull()

    (start, start_ok), (end, end_ok) = bound(2), bound(4)
    empty = F.lower(F.trim(t)) == "empty"
    ok = F.coalesce(empty | (t.rlike(_RANGE) & start_ok & end_ok & F.coalesce(start <= end, F.lit(True))), F.lit(False))
    return F.struct(F.when(ok & ~empty, start).alias("sys_from"), F.when(ok & ~empty, end).alias("sys_to"), ok.alias("is_range"))


def period_bounds(text) -> Column:
    """``struct(sys_from, sys_to)`` of a range written as text, both NULL if it is none (see :func:`read_period`)."""
    period = read_period(text)
    return F.struct(period["sys_from"].alias("sys_from"), period["sys_to"].alias("sys_to"))


def as_of_join(probes: DataFrame, current: DataFrame, history: DataFrame, on: str, fact_key: str,
               at: str, closed: str = "both", **salt_options) -> DataFrame:
    """Each probe row with every fact row visible at the probe's time ``at``.

    ``probes`` carries the entity key ``on`` and the time column ``at``;
    facts match on ``fact_key`` and are visible as in :func:`snapshot_as_of`.
    Probes without a visible fact keep one row with NULL fact columns. The
    pairing is a salted equi-join on the key with the period as a residual
    condition, so a hot entity is spread over many tasks. Which probes have no
    visible fact is found without pairing again (see
    :mod:`strata.operators.segments`). Repeated probe rows repeat their matches.
    """
    facts = revisions(current, history).withColumnRenamed(fact_key, on)
    is_open = F.col("source") == F.lit(CURRENT)
    upper = (lambda f, p: f["sys_to"] >= p[at]) if closed == "both" else (lambda f, p: f["sys_to"] > p[at])

    def visible(f, p):
        return (f["sys_from"] <= p[at]) & ((f["source"] == F.lit(CURRENT))
                                          | (f["sys_to"].isNotNull() & upper(f, p)))

    paired = salted_join(facts, probes, [on], visible, **salt_options)
    fact_cols = [c for c in facts.columns if c != on]
    periods = facts.select(on, "sys_from", "sys_to", is_open.alias("is_open"), F.lit(1).alias("_fact"))
    answered = aggregate_at(probes, periods, on, at, {"_facts": ("max", "_fact")}, closed, **salt_options)
    empty = probes.join(answered, [on, at], "left_anti")
    for c in fact_cols:
        empty = empty.withColumn(c, F.lit(None).cast(facts.schema[c].dataType))
    return paired.select(*probes.columns, *fact_cols).unionByName(empty.select(*probes.columns, *fact_cols))
