"""Display formatting of well attributes, dates and system-time periods."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The mark pages show in place of a missing value: EN DASH, U+2013.
MISSING_MARK = "–"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def display_name(name, number) -> Column:
    """``name #number``; NULL when either part is NULL (``concat``, not ``concat_ws``)."""
    return F.concat(_col(name), F.lit(" #"), _col(number))


def title_case(text) -> Column:
    """Capitalise each maximal run of letters and digits, keep other characters.

    ``'SHUT-IN'`` gives ``'Shut-In'`` and ``' PRODUCING '`` gives ``' Producing '``.
    Spark's ``initcap`` only splits on spaces, so the text is cut into runs of
    alphanumerics and of everything else, and each run is re-cased.
    """
    runs = F.regexp_extract_all(_col(text), F.lit(r"([\p{L}\p{N}]+|[^\p{L}\p{N}]+)"), 1)
    recased = F.transform(runs, lambda r: F.concat(F.upper(F.substring(r, 1, 1)),
                                                   F.lower(F.substring(r, 2, 1 << 30))))
    return F.when(_col(text).isNull(), F.lit(None).cast("string")).otherwise(F.array_join(recased, ""))


def format_date(d) -> Column:
    """Zero-padded US date ``MM/dd/yyyy``; NULL stays NULL."""
    return F.date_format(_col(d), "MM/dd/yyyy")


def null_placeholder(c) -> Column:
    """The missing-value mark for NULL, the value otherwise."""
    return F.coalesce(_col(c), F.lit(MISSING_MARK))


def empty_placeholder(c, kind: str = "string") -> Column:
    """The missing-value mark for an empty value, the value (as text) otherwise.

    What counts as empty depends on the column's kind: NULL always; ``""``
    for text (text of spaces stays); 0 for numbers; false for booleans; no
    elements for arrays and maps.
    """
    c = _col(c)
    if kind == "string":
        empty = c == F.lit("")
    elif kind == "number":
        empty = c == F.lit(0)
    elif kind == "boolean":
        empty = ~c
    elif kind in ("array", "map"):
        empty = F.size(c) == 0
    else:
        raise ValueError(f"unknown kind {kind!r}")
    text = c if kind == "string" else (F.to_json(c) if kind in ("array", "map") else c.cast("string"))
    return F.when(c.isNull() | empty, F.lit(MISSING_MARK)).otherwise(text)


def as_utc(ts) -> Column:
    """A timestamp's UTC wall time, without a zone: no session zone can move it or skip it."""
    seconds = (F.unix_micros(_col(ts)) / F.lit(1_000_000)).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def format_utc_minutes(ts) -> Column:
    """``MM/dd/yyyy hh:mm AM`` in UTC, 12-hour clock, seconds dropped."""
    at = as_utc(ts)
    text, hour = at.cast("string"), F.hour(at)
    clock = F.lpad(((hour + 11) % 12 + 1).cast("string"), 2, "0")
    return F.concat(F.substring(text, 6, 2), F.lit("/"), F.substring(text, 9, 2), F.lit("/"), F.substring(text, 1, 4), F.lit(" "),
                    clock, F.substring(text, 14, 3), F.when(hour < 12, " AM").otherwise(" PM"))


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp."""
    return F.to_date(as_utc(ts))


def period_label(start, end, is_current) -> Column:
    """Label of a version period as the page lists it.

    The current version shows its start alone; a past one ``start - end`` with
    the missing-value mark for an open end.
    """
    start_txt = format_utc_minutes(start)
    end_txt = F.coalesce(format_utc_minutes(end), F.lit(MISSING_MARK))
    return F.when(_col(is_current), start_txt).otherwise(F.concat(start_txt, F.lit(" - "), end_txt))


def collapse_ws(c) -> Column:
    """Trim white space (spaces, tabs, newlines) and fold inner runs to one space."""
    return F.regexp_replace(F.regexp_replace(_col(c), r"\s+", " "), r"^ | $", "")


def trim_ws(c) -> Column:
    """Trim all surrounding white space; ``trim`` alone leaves tabs and newlines."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")
