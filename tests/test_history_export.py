"""Range text of exported periods, with the odd spellings that exports have. The rows are made up for the test."""

from strata.operators.temporal import read_period
from strata.sources.history_export import load_exported_history, loaded_history, quarantined_history

A, B = "2024-12-06 00:10:57.634736", "2024-12-08 07:42:28"
TEXTS = {
    f'["{A}+00","{B}+00")': (A, B, True), f"({A}+00,{B}+00]": (A, B, True),
    '["2024-12-06 05:40:57.634736+05:30","2024-12-08 02:42:28-05")': (A, B, True),
    f'["{A}+00",)': (A, None, True), f'(,"{B}+00"]': (None, B, True), "(,)": (None, None, True), "empty": (None, None, True),
    f'["{A}+00",infinity)': (A, None, True), f"[{A},{B})": (A, B, True), f'["{B}+00","{B}+00"]': (B, B, True),
    f'["{B}+00","{A}+00")': (None, None, False), "": (None, None, False), "soon": (None, None, False),
    f'["{A}+00"': (None, None, False), '["2024-13-40 00:00:00+00",)': (None, None, False), '["x",)': (None, None, False), None: (None, None, False),
}


def _seen(time):
    return None if time is None else time.rstrip("0").rstrip(".") if "." in time else time


def test_range_text(spark):
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            rows = spark.createDataFrame([(text,) for text in TEXTS], "t string").select("t", read_period("t").alias("p")).selectExpr(
                "t", "cast(to_utc_timestamp(p.sys_from, current_timezone()) as string) a", "cast(to_utc_timestamp(p.sys_to, current_timezone()) as string) b", "p.is_range").collect()
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert {r.t: (_seen(r.a), _seen(r.b), r.is_range) for r in rows} == {t: (_seen(a), _seen(b), ok) for t, (a, b, ok) in TEXTS.items()}


def test_rows_are_loaded_or_put_in_quarantine(spark, tmp_path):
    rows = [(n, f"well {n}", text) for n, text in enumerate(TEXTS)] + [(0, "well 0", next(iter(TEXTS)))]
    exports = {"wells": spark.createDataFrame(rows, "id long, name string, sys_period string"), "none": spark.createDataFrame([], "id long, name string, sys_period string")}
    for _ in range(2):
        told = load_exported_history(exports, str(tmp_path))
        assert sorted((r.table_name, r.row_id, r.sys_period or "", r.outcome) for r in told.collect()) == sorted(
            ("wells", n, text or "", "loaded" if TEXTS[text][2] else "quarantined") for n, _, text in rows)
    loaded, kept = loaded_history(spark, str(tmp_path), "wells"), quarantined_history(spark, str(tmp_path), "wells")
    assert loaded.columns == ["id", "name", "sys_from", "sys_to"] and loaded.count() == 11
    assert {r.sys_period for r in kept.collect()} == {text for text in TEXTS if not TEXTS[text][2]}
