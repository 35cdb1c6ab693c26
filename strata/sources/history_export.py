"""Loading history tables from an export in which each row's recorded period is range text."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.temporal import read_period


def load_exported_history(exports: Mapping[str, DataFrame], out_dir: str, period: str = "sys_period") -> DataFrame:
    """Writes each exported table to ``out_dir`` with ``sys_from`` and ``sys_to`` in place of its range text.

    Rows whose text is no range, or one that ends before it starts, are put in
    quarantine with their text. Both come from one write, partitioned by
    ``outcome``, so a load that stops leaves neither; read them with
    :func:`loaded_history` and :func:`quarantined_history`. Returns
    one row for each exported row: ``table_name``, ``row_id`` (the first
    column), the text, both bounds and the ``outcome``.
    """
    told = None
    for name, rows in exports.items():
        read = rows.withColumn("_period", read_period(period)).select(
            *rows.columns, F.col("_period.sys_from").alias("sys_from"), F.col("_period.sys_to").alias("sys_to"),
            F.when(F.col("_period.is_range"), "loaded").otherwise("quarantined").alias("outcome"))
        path = os.path.join(out_dir, name)
        read.write.mode("overwrite").partitionBy("outcome").parquet(path)
        stored = rows.sparkSession.read.schema(read.schema).parquet(path).select(
            F.lit(name).alias("table_name"), F.col(rows.columns[0]).cast("bigint").alias("row_id"), F.col(period).alias("sys_period"),
            F.col("sys_from").alias("start_period"), F.col("sys_to").alias("end_period"), "outcome")
        told = stored if told is None else told.unionByName(stored)
    return told


def loaded_history(spark: SparkSession, out_dir: str, name: str, period: str = "sys_period") -> DataFrame:
    """An exported table's loaded rows, ready to be used as a history table."""
    return spark.read.parquet(os.path.join(out_dir, name)).where("outcome = 'loaded'").drop("outcome", period)


def quarantined_history(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """An exported table's rows that could not be loaded, with their range text."""
    return spark.read.parquet(os.path.join(out_dir, name)).where("outcome = 'quarantined'").drop("outcome", "sys_from", "sys_to")
