"""Checking API responses as they are logged.

Each batch is joined to the request table (read whole per batch), every
response is classified once, and the responses of the touched requests are
merged by ``response_id`` in a bucketed store. ``final`` is recomputed for
those requests, so it moves to a later attempt when one arrives, however
late or repeated the rows are.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.json import body_outcome
from strata.streaming.sources import run_available, table_stream
from strata.streaming.store import read_live, replace_buckets


def classify(responses: DataFrame, requests: DataFrame) -> DataFrame:
    # Copies are exact: classify first, then drop copies of the narrow rows.
    r = responses.select("response_id", "request_id", "attempt", "status_code",
                         body_outcome("body").alias("outcome")).dropDuplicates(["response_id"])
    joined = r.join(requests.select("request_id", "expected_status"), "request_id", "inner")
    return joined.select("response_id", "request_id", "attempt", "outcome",
                         F.coalesce(F.col("status_code") == F.col("expected_status"), F.lit(False))
                         .alias("status_ok"), F.lit(False).alias("final"))


def _merge(rows: DataFrame) -> DataFrame:
    one = rows.dropDuplicates(["response_id"])
    latest = one.groupBy("request_id").agg(F.max(F.struct("attempt", "response_id")).alias("_latest"))
    return (one.join(latest, "request_id")
            .withColumn("final", F.struct("attempt", "response_id") == F.col("_latest")).drop("_latest"))


def process_batch(spark: SparkSession, batch: DataFrame, requests: DataFrame, out_dir: str) -> None:
    replace_buckets(spark, os.path.join(out_dir, "responses"), classify(batch, requests), ["request_id"], _merge)


def run(spark: SparkSession, source_dir: str, requests: DataFrame, out_dir: str, checkpoint: str,
        max_files_per_trigger: int | None = None, pattern: str | None = None) -> None:
    stream = table_stream(spark, source_dir, "api_responses", max_files_per_trigger, pattern)
    writer = stream.writeStream.foreachBatch(lambda df, epoch: process_batch(spark, df, requests, out_dir))
    run_available(writer, checkpoint)


def read_checked(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_live(spark, os.path.join(out_dir, "responses")).select(
        "response_id", "request_id", "attempt", "outcome", "status_ok", "final")
