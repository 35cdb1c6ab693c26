"""Joins that stay balanced when one key holds a large share of the rows.

A sort-merge join sends every row of a key to one task, so a key holding a
third of a table makes one task do a third of the work. :func:`salted_join`
finds such hot keys with one partially aggregated pass, spreads the big
side's hot rows over ``buckets`` salt values and replicates only the hot keys'
rows of the small side. Keys that are not hot keep salt 0 and are not
replicated, so the small side grows by at most ``buckets`` times the rows of a
bounded number of hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SALT = "_salt"
_HOT = "_hot"


def hot_keys(df: DataFrame, keys: Sequence[str], hot_fraction: float = 0.001,
             min_rows: int = 100_000, sample: float = 0.01, seed: int = 17) -> DataFrame:
    """Keys holding at least ``hot_fraction`` of the rows (and ``min_rows``).

    Counted on a ``sample`` of the key columns only, so finding them costs a
    pruned scan and a small aggregate; which keys are salted never changes a
    join's result, only its balance. At most ``1 / hot_fraction`` keys can
    qualify, so the result has a proven size bound and is safe to broadcast.
    """
    picked = df.select(*keys).sample(fraction=sample, seed=seed)
    counts = picked.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    total = picked.select(F.count(F.lit(1))).scalar()
    threshold = F.greatest(total * F.lit(hot_fraction), F.lit(min_rows * sample))
    return counts.where(F.col("_rows") >= threshold).select(*keys, F.lit(True).alias(_HOT))


def _known_hot_keys(df: DataFrame, *options) -> DataFrame | None:
    """:func:`hot_keys` read once, so that every use in a plan sees the same keys; None without any.

    A sample taken again may pick other rows, and a key near the limit would
    then be hot in one part of a plan and not in another.
    """
    return _read_once(hot_keys(df, *options))


def _read_once(few: DataFrame) -> DataFrame | None:
    """A result of bounded size as fixed rows; None without any."""
    rows = few.collect()
    return few.sparkSession.createDataFrame(rows, few.schema) if rows else None


def salted_join(big: DataFrame, small: DataFrame, keys: Sequence[str], condition=None,
                how: str = "inner", buckets: int = 32, hot_fraction: float = 0.001,
                min_rows: int = 100_000, salt_of: Column | None = None) -> DataFrame:
    """Equi-join ``big`` and ``small`` on ``keys`` (plus ``condition``) with hot keys salted.

    Whether any key is hot is decided first, with one small job over a
    sample of the key column; without hot keys this is a plain join.

    ``condition`` is a function ``(big, small) -> Column`` for extra, non-equi
    predicates such as a time range. ``how`` is ``inner`` or ``left_semi`` /
    ``left_anti`` from the big side. The key columns appear once in the output,
    as with ``join(on=[...])``. ``salt_of`` spreads a hot key's big-side rows;
    by default a hash of all its columns.
    """
    found = _known_hot_keys(big, keys, hot_fraction, min_rows)
    if found is None:
        return _plain_join(big, small, keys, condition, how)
    hot = F.broadcast(found)
    spread = salt_of if salt_of is not None else F.xxhash64(*[F.col(c) for c in big.columns])
    b = (big.join(hot, list(keys), "left")
         .withColumn(SALT, F.when(F.col(_HOT), F.pmod(spread, F.lit(buckets))).otherwise(F.lit(0)))
         .drop(_HOT))
    s = (small.join(hot, list(keys), "left")
         .withColumn(SALT, F.explode(F.when(F.col(_HOT), F.sequence(F.lit(0), F.lit(buckets - 1)))
                                     .otherwise(F.array(F.lit(0)))))
         .drop(_HOT))
    b_alias, s_alias = b.alias("_big"), s.alias("_small")
    cond = [F.col(f"_big.{k}") == F.col(f"_small.{k}") for k in list(keys) + [SALT]]
    if condition is not None:
        cond.append(condition(b_alias, s_alias))
    joined_cond = cond[0]
    for c in cond[1:]:
        joined_cond = joined_cond & c
    out = b_alias.join(s_alias, joined_cond, how)
    if how in ("left_semi", "left_anti"):
        return out.drop(SALT)
    small_cols = [c for c in s.columns if c not in set(keys) | {SALT}]
    big_cols = [c for c in b.columns if c != SALT]
    return out.select(*[F.col(f"_big.{c}") for c in big_cols],
                      *[F.col(f"_small.{c}") for c in small_cols])


def _plain_join(big: DataFrame, small: DataFrame, keys: Sequence[str], condition, how: str) -> DataFrame:
    """The same join without salting, for inputs with no hot key."""
    b_alias, s_alias = big.alias("_big"), small.alias("_small")
    cond = F.lit(True)
    for k in keys:
        cond = cond & (F.col(f"_big.{k}") == F.col(f"_small.{k}"))
    if condition is not None:
        cond = cond & condition(b_alias, s_alias)
    out = b_alias.join(s_alias, cond, how)
    if how in ("left_semi", "left_anti"):
        return out
    small_cols = [c for c in small.columns if c not in set(keys)]
    return out.select(*[F.col(f"_big.{c}") for c in big.columns], *[F.col(f"_small.{c}") for c in small_cols])


def salted_left_join(small: DataFrame, big: DataFrame, keys: Sequence[str], condition=None,
                     small_id: Sequence[str] | None = None, **options) -> DataFrame:
    """``small LEFT JOIN big`` that stays balanced when ``big`` has hot keys.

    A left outer join can only split its preserved side, here the small one,
    so it is written as a salted inner join plus the small rows without a
    match. Without ``condition`` the unmatched rows are found against the
    distinct keys of ``big`` (partially aggregated, so a hot key shrinks to one
    row per task); with one, against the distinct ``small_id`` columns of the
    matched rows, which must identify a small row.
    """
    inner = salted_join(big, small, keys, (lambda b, s: condition(s, b)) if condition else None,
                        **options)
    if condition is None:
        unmatched = small.join(big.select(*keys).distinct(), list(keys), "left_anti")
    else:
        ids = list(small_id or small.columns)
        matched = inner.select(*ids).distinct().alias("_m")
        same = F.lit(True)
        for c in ids:
            same = same & F.col(f"_s.{c}").eqNullSafe(F.col(f"_m.{c}"))
        unmatched = small.alias("_s").join(matched, same, "left_anti").select(
            *[F.col(f"_s.{c}").alias(c) for c in small.columns])
    extra = [c for c in big.columns if c not in keys]
    for c in extra:
        unmatched = unmatched.withColumn(c, F.lit(None).cast(big.schema[c].dataType))
    return inner.select(*small.columns, *extra).unionByName(unmatched.select(*small.columns, *extra))


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows.

    The count reads at most ``max_rows + 1`` rows, so checking is cheap; a
    larger table is returned unmarked and joins the ordinary (shuffled) way.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def row_numbers(df: DataFrame, keys: Sequence[str], order: Sequence[Column], sort_value: Column,
                out: str = "pos", buckets: int = 64, hot_fraction: float = 0.001,
                min_rows: int = 100_000, sample: float = 0.01) -> DataFrame:
    """``row_number() over (partition by keys order by order)``, without
    putting a hot key's rows in one task.

    Keys that are not hot are numbered with an ordinary window. A hot key's
    rows are cut into up to ``buckets`` ranges of ``sort_value`` - a number
    that orders like the first element of ``order`` (NULLs mapped to a
    value) - using approximate quantiles; each range is numbered on its own
    and shifted by the sizes of the ranges before it. Equal sort values fall
    in the same range, so the numbering is a valid row_number of the full
    order; ties in ``order`` may take either position, as with a window.
    """
    found = _known_hot_keys(df, keys, hot_fraction, min_rows, sample)
    if found is None:
        return df.withColumn(out, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("int"))
    hot = F.broadcast(found)
    tagged = df.join(hot, list(keys), "left")
    cold = tagged.where(F.col(_HOT).isNull()).drop(_HOT)
    cold = cold.withColumn(out, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    warm = tagged.where(F.col(_HOT)).drop(_HOT).withColumn("_v", sort_value.cast("double"))
    qs = [i / buckets for i in range(1, buckets)]
    # One row per hot key: at most 1 / hot_fraction rows. Read once, as approximate quantiles can differ next time.
    bounds = _read_once(warm.groupBy(*keys).agg(F.percentile_approx("_v", qs, 10_000).alias("_b")))
    warm = (warm.join(F.broadcast(bounds), list(keys))
            .withColumn("_bucket", F.size(F.filter("_b", lambda x: x < F.col("_v")))).drop("_b"))
    local = warm.withColumn("_local", F.row_number().over(
        Window.partitionBy(*keys, "_bucket").orderBy(*order)))
    # One row per hot key and bucket: at most buckets / hot_fraction rows.
    sizes = warm.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    numbered = (local.join(F.broadcast(offsets), [*keys, "_bucket"])
                .withColumn(out, (F.col("_local") + F.col("_offset")).cast("int"))
                .drop("_v", "_bucket", "_local", "_offset"))
    return cold.withColumn(out, F.col(out).cast("int")).unionByName(numbered.select(*cold.columns))
