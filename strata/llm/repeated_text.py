"""Removes long byte strings that the corpus has already had, wherever they start.

The texts are parsed at content-defined triggers: the smallest hash of a
32-byte string in every stretch of 100 bytes. Equal stretches have the same
trigger in the same place, so whatever repeats meets at its triggers. Around
each trigger lies a phrase, all the bytes that a 100-byte string through it can
reach. Sorting the dictionary of phrases by trigger, phrase and place in the
corpus puts repeats behind their first occurrence: a phrase seen before is
removed whole. Where one trigger has several phrases, a repeat begins or ends
inside them; only there the strings themselves are sorted, in the same way.

Only hashes and places are sorted, by Spark, and rows are compared with the one
before. No task holds a group, and exact and near copies cost one row for each
trigger.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.storage import id_filter, id_slot, in_filter, stored
from strata.llm.text_arrays import gram_hashes, mix, prefix_hashes, range_hashes, text_slices

LENGTH = 100
TRIGGER = 32
REACH = LENGTH - TRIGGER


def _smallest(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The smallest (or largest) of every ``width`` values in a row, by doubling."""
    step = 1
    while 2 * step <= width:
        values, step = pick(values[:-step], values[step:]), 2 * step
    return pick(values[: len(values) - (width - step)], values[width - step :]) if width > step else values


def triggers(hashes: np.ndarray) -> np.ndarray:
    """Places of the trigger hashes: the smallest of every ``REACH + 1`` in a row, all of them if several are equal."""
    least = _smallest(hashes, REACH + 1, np.minimum)
    zeros = np.zeros(REACH, np.uint64)
    return np.flatnonzero(hashes == _smallest(np.concatenate((zeros, least, zeros)), REACH + 1, np.maximum))


def _phrases(docs: DataFrame) -> DataFrame:
    """(trigger, phrase, doc_id, at): every trigger's hash, its phrase's and its place."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, starts in text_slices(batch, "text"):
                if len(data) < LENGTH:
                    continue
                sums, found = prefix_hashes(data), []
                hashes = gram_hashes(sums, TRIGGER)
                for doc in np.flatnonzero(np.diff(starts) >= LENGTH).tolist():
                    first, end = int(starts[doc]), int(starts[doc + 1])
                    at = triggers(hashes[first : end - TRIGGER + 1]) + first
                    low, high = np.maximum(at - REACH, first), np.minimum(at + LENGTH, end)
                    phrase = mix(range_hashes(sums, low, high) + ((at - low) * 256 + high - at).astype(np.uint64))
                    found.append((hashes[at], phrase, np.full(len(at), doc), at - first))
                if found:
                    trigger, phrase, doc, at = map(np.concatenate, zip(*found, strict=True))
                    yield pa.RecordBatch.from_arrays([pa.array(trigger.view(np.int64)), pa.array(phrase.view(np.int64)), rows.column("doc_id").take(pa.array(doc)), pa.array(at.astype(np.int32))], ["trigger", "phrase", "doc_id", "at"])

    return docs.select("doc_id", "text").mapInArrow(parse, "trigger bigint, phrase bigint, doc_id bigint, at int")


def _repeats(phrases: DataFrame) -> DataFrame:
    """(doc_id, at, whole) of phrases that have been seen before, and of the first ones of triggers with several (``whole`` false)."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, known = None, False  # the last first phrase, and whether the one before has its trigger
        for batch in batches:
            if not batch.num_rows:
                continue
            before = held.column("trigger").to_numpy()[0] if held else None, held.column("phrase").to_numpy()[0] if held else None
            trigger, phrase = (batch.column(c).to_numpy() for c in ("trigger", "phrase"))
            new = np.ones(len(trigger), bool)
            new[1:] = (trigger[1:] != trigger[:-1]) | (phrase[1:] != phrase[:-1])
            new[0] = held is None or (trigger[0], phrase[0]) != before
            yield marked(batch.filter(pa.array(~new)), True)
            firsts = batch.filter(pa.array(new))
            if firsts.num_rows:
                rows = pa.Table.from_batches([held, firsts] if held else [firsts]).combine_chunks().to_batches()[0]
                trigger = rows.column("trigger").to_numpy()
                same = np.concatenate(([known], trigger[1:] == trigger[:-1]))
                yield marked(rows.slice(0, rows.num_rows - 1).filter(pa.array(same[:-1] | same[1:])), False)
                held, known = rows.slice(rows.num_rows - 1), bool(same[-1])
        if held and known:
            yield marked(held, False)

    def marked(rows: pa.RecordBatch, whole: bool) -> pa.RecordBatch:
        return rows.select(["doc_id", "at"]).append_column("whole", pa.array(np.full(rows.num_rows, whole)))

    order = ["trigger", "phrase", F.asc_nulls_last("doc_id"), "at"]
    return phrases.repartition("trigger").sortWithinPartitions(*order).mapInArrow(compare, "doc_id bigint, at int, whole boolean")


def _chosen(docs: DataFrame, found: np.ndarray, inside: bool = True) -> DataFrame:
    """The rows of ``docs`` (doc_id, text) that an ``id_filter`` lets through, or the others."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(in_filter(found, batch.column("slot").to_numpy()) == inside)).select(["doc_id", "text"])

    return docs.select("doc_id", "text", id_slot().alias("slot")).mapInArrow(choose, "doc_id bigint, text string")


def _repeated_strings(docs: DataFrame, repeats: DataFrame) -> DataFrame:
    """(doc_id, at): starts of strings that have been seen before, but not in a phrase that has been seen whole.

    A string's own trigger is the smallest it holds. Its first occurrence and
    its repeats all have that one, so only strings that it leads are sorted.
    """

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = batch.column("places")
            offset = 0
            for rows, data, starts in text_slices(batch, "text"):
                sums = prefix_hashes(data)
                hashes = gram_hashes(sums, TRIGGER)
                for doc in range(rows.num_rows):
                    first, end, found = int(starts[doc]), int(starts[doc + 1]), places[offset + doc].values
                    if end - first < LENGTH:
                        continue
                    at, whole = (found.field(k).to_numpy(zero_copy_only=False) for k in (0, 1))
                    own = hashes[first : end - TRIGGER + 1]
                    partly = np.full(len(own), np.iinfo(np.uint64).max)
                    partly[at[~whole]] = own[at[~whole]]
                    gone = np.zeros(len(own) + 1, np.int64)
                    np.add.at(gone, np.maximum(at[whole] - REACH, 0), 1)
                    np.add.at(gone, at[whole] + 1, -1)
                    leads = _smallest(partly, REACH + 1, np.minimum) == _smallest(own, REACH + 1, np.minimum)
                    begins = np.flatnonzero(leads & (np.cumsum(gone)[: len(leads)] == 0))
                    found = range_hashes(sums, begins + starts[doc], begins + starts[doc] + LENGTH)
                    yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.repeat(rows.column("doc_id")[doc], len(begins)), pa.array(begins.astype(np.int32))], ["string", "doc_id", "at"])
                offset += rows.num_rows

    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            if batch.num_rows:
                string = batch.column("string").to_numpy()
                again = np.concatenate(([string[0] == last], string[1:] == string[:-1]))
                last = string[-1]
                yield batch.filter(pa.array(again)).select(["doc_id", "at"])

    partly = repeats.where("not whole")
    places = repeats.groupBy("doc_id").agg(F.collect_list(F.struct("at", "whole")).alias("places"), F.bool_and("whole").alias("all")).where("not all").drop("all")
    found = _chosen(docs, id_filter(partly)).dropDuplicates(["doc_id"]).join(places, "doc_id").mapInArrow(strings, "string bigint, doc_id bigint, at int")
    return found.repartition("string").sortWithinPartitions("string", "doc_id", "at").mapInArrow(seen, "doc_id bigint, at int")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_spans, kept) for every row of ``docs``: ``kept`` holds the bytes that no earlier 100-byte string covers.

    Earlier means in a smaller doc_id, or further ahead in the same text. Null
    texts are empty. Rows without an id keep their text and count for nobody.
    Rows that repeat an id are taken to repeat its text and lose the same bytes.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    repeats = stored(_repeats(_phrases(docs.where("doc_id is not null"))), "repeated-phrases")
    strings = _repeated_strings(docs, repeats)
    begins = repeats.where("whole").select("doc_id", F.greatest(F.col("at") - REACH, F.lit(0)).alias("low"), F.col("at").alias("high")).union(strings.select("doc_id", "at", "at"))
    ranges = stored(begins.groupBy("doc_id").agg(F.collect_list(F.struct("low", "high")).alias("ranges")).select("doc_id", "ranges.low", "ranges.high"), "repeated-ranges")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset, lows, highs = 0, batch.column("low"), batch.column("high")
            for rows, data, starts in text_slices(batch, "text"):
                sizes, spans, kept = np.diff(starts), [], []
                for doc, size in enumerate(sizes.tolist()):
                    text, low = data[starts[doc] : starts[doc + 1]], lows[offset + doc]
                    if not low.is_valid or size < LENGTH:
                        spans.append(0)
                        kept.append(text.tobytes())
                        continue
                    cover = np.zeros(size + 1, np.int64)
                    np.add.at(cover, np.minimum(low.values.to_numpy(), size), 1)
                    np.add.at(cover, np.minimum(highs[offset + doc].values.to_numpy() + LENGTH, size), -1)
                    gone = np.cumsum(cover)[:size] > 0
                    spans.append(int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1])))
                    kept.append(text[~gone].tobytes())
                offset += rows.num_rows
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(sizes), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_spans", "kept"])

    touched = id_filter(ranges)
    without = _chosen(docs, touched, inside=False).select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("bigint").alias("n_bytes"), F.lit(0).cast("bigint").alias("n_spans"), F.coalesce("text", F.lit("")).cast("binary").alias("kept"))
    return _chosen(docs, touched).join(ranges, "doc_id", "left").mapInArrow(cut, "doc_id bigint, n_bytes bigint, n_spans bigint, kept binary").unionByName(without)


def document_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of the rest."""
    found = remove_repeats(spark.read.parquet(f"{tables}/documents.parquet"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
