"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

from strata.sources.tables import SCHEMAS


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_query(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in SCHEMAS:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v, kind=None):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if kind == "date" and isinstance(v, (pd.Timestamp, dt.datetime)):
        return v.date().isoformat()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime().isoformat(sep=" ")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(pdf: pd.DataFrame, columns, kinds=None) -> list[tuple]:
    kinds = kinds or [None] * len(columns)
    out = []
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(x, k) for x, k in zip(rec, kinds)))
    return sorted(out, key=repr)


def spark_rows(df) -> list[tuple]:
    cols = df.columns
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=repr)


def assert_same(spark_df, duck_df: pd.DataFrame, label: str = "") -> None:
    cols = spark_df.columns
    assert [c.lower() for c in cols] == [c.lower() for c in duck_df.columns], \
        f"{label}: columns {cols} vs {list(duck_df.columns)}"
    duck_df.columns = cols
    left = spark_rows(spark_df)
    kinds = [f.dataType.typeName() for f in spark_df.schema.fields]
    right = rows_of(duck_df, cols, kinds)
    if left != right:
        ls, rs = set(left), set(right)
        only_l = [r for r in left if r not in rs][:5]
        only_r = [r for r in right if r not in ls][:5]
        raise AssertionError(f"{label}: {len(left)} vs {len(right)} rows\n spark only: {only_l}\n"
                             f" sql only: {only_r}")
