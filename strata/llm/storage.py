"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

from uuid import uuid4

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import scratch_path


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Writes ``rows`` below the checkpoint folder and reads them back: lineage ends here, and lost executors cost nothing."""
    path = scratch_path(rows.sparkSession, f"{name}-{uuid4().hex}")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


SLOTS = 1 << 23
_SLOTS_A_MAP = 32768


def id_slot() -> Column:
    """Which bit of an ``id_filter`` stands for a row's doc_id."""
    return F.expr(f"pmod(xxhash64(doc_id), {SLOTS})")


def id_filter(rows: DataFrame) -> np.ndarray:
    """A bit map of 1 MB, whatever the number of rows, that tells which ids are not among those of ``rows``.

    It keeps most unneeded texts out of a shuffle. What it lets through by
    chance must be harmless.
    """
    slots = rows.select((id_slot() + 1).alias("slot"))
    maps = slots.groupBy(F.expr("bitmap_bucket_number(slot)")).agg(F.expr("bitmap_construct_agg(bitmap_bit_position(slot))")).collect()
    found = np.zeros(SLOTS // 8, np.uint8)
    for number, bits in maps:
        found[(number - 1) * _SLOTS_A_MAP // 8 : number * _SLOTS_A_MAP // 8] = np.frombuffer(bits, np.uint8)
    return found


def in_filter(found: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Whether each slot is set in an ``id_filter``."""
    return (found[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1
