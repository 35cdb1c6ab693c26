"""Turns raw documents into packed training sequences, one stage after the other.

Each stage is a function of (spark, docs, tables) that returns a DataFrame; it
is written as Parquet and read again as the next stage's ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.llm import exact_dedup, jaccard_join, language_id, packing, secret_scan
from strata.llm.storage import stored

STAGES = [
    ("language identification", language_id.keep_known_languages),
    ("exact deduplication", exact_dedup.drop_copies),
    ("near copies", jaccard_join.drop_near_copies),
    ("secret scan", secret_scan.redact_documents),
    ("packing", packing.pack_documents),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents table; the result is that of the last one."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
