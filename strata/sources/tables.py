"""Declared schemas of the verification tables and a typed reader.

Tables are stored as one parquet dataset each under a root folder
(``{root}/{name}.parquet``). Reading with the declared schema keeps column
types stable whatever the files carry, lets Spark prune columns and push
filters into the scan, and lets :func:`read_table` reject a file whose columns
do not match.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_WELL_COLUMNS = [
    T.StructField("id", T.LongType()),
    T.StructField("uwi", T.StringType()),
    T.StructField("lease_name", T.StringType()),
    T.StructField("well_number", T.StringType()),
    T.StructField("current_operator", T.StringType()),
    T.StructField("hole_direction", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("permit_date", T.DateType()),
    T.StructField("spud_date", T.DateType()),
    T.StructField("rig_release_date", T.DateType()),
    T.StructField("completion_date", T.DateType()),
    T.StructField("sys_from", T.TimestampType()),
]

_PRODUCTION_COLUMNS = [
    T.StructField("record_id", T.LongType()),
    T.StructField("well_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("liquid", T.DoubleType()),
    T.StructField("water", T.DoubleType()),
    T.StructField("gas", T.DoubleType()),
    T.StructField("sys_from", T.TimestampType()),
    T.StructField("sys_to", T.TimestampType()),
]

SCHEMAS: dict[str, T.StructType] = {
    "wells": T.StructType(_WELL_COLUMNS),
    "wells_history": T.StructType(_WELL_COLUMNS + [T.StructField("sys_to", T.TimestampType())]),
    "well_production_records": T.StructType(_PRODUCTION_COLUMNS),
    "well_production_records_history": T.StructType(_PRODUCTION_COLUMNS),
    "api_requests": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("base_url", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("params", T.ArrayType(T.StructType([
            T.StructField("name", T.StringType()),
            T.StructField("value", T.StringType()),
        ]))),
        T.StructField("expected_status", T.IntegerType()),
        T.StructField("expected_body", T.StringType()),
        T.StructField("schema_name", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]),
    "api_responses": T.StructType([
        T.StructField("response_id", T.LongType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("elapsed_ms", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]),
    "priority_rules": T.StructType([
        T.StructField("scope", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("priority", T.StringType()),
    ]),
    "json_schemas": T.StructType([
        T.StructField("schema_name", T.StringType()),
        T.StructField("schema_json", T.StringType()),
    ]),
    "page_snapshots": T.StructType([
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("uwi", T.StringType()),
        T.StructField("requested_version", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("captured_at", T.TimestampType()),
        T.StructField("html", T.StringType()),
    ]),
    "version_panels": T.StructType([
        T.StructField("panel_id", T.LongType()),
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("version_label", T.StringType()),
        T.StructField("captured_at", T.TimestampType()),
        T.StructField("html", T.StringType()),
    ]),
    "check_results": T.StructType([
        T.StructField("run_id", T.StringType()),
        T.StructField("check_id", T.StringType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("epic", T.StringType()),
        T.StructField("feature", T.StringType()),
        T.StructField("story", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("start_ms", T.LongType()),
        T.StructField("stop_ms", T.LongType()),
    ]),
}


class SchemaMismatch(ValueError):
    """A stored table does not carry the declared columns and types."""


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str, strict: bool = False) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema.

    With ``strict=True`` the file's own schema is compared first (names and
    types, order ignored) and a mismatch raises :class:`SchemaMismatch`; this
    reads only the parquet footers.
    """
    schema = SCHEMAS[name]
    path = table_path(root, name)
    if strict:
        check_schema(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


def check_schema(spark: SparkSession, path: str, schema: T.StructType) -> None:
    found = spark.read.parquet(path).schema
    want = {f.name: f.dataType for f in schema.fields}
    have = {f.name: f.dataType for f in found.fields}
    if have != want:
        missing = sorted(set(want) - set(have))
        extra = sorted(set(have) - set(want))
        changed = sorted(k for k in set(want) & set(have) if want[k] != have[k])
        raise SchemaMismatch(
            f"{path}: missing {missing}, unexpected {extra}, type changed {changed}")


class Tables:
    """Lazy accessor for the tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            if name not in self._frames:
                self._frames[name] = read_table(self.spark, self.root, name)
            return self._frames[name]
        raise AttributeError(name)
