"""Exact deduplication by sorting documents by content.

Texts are equal when they hold the same bytes apart from ASCII white space.
Rows are range-partitioned by the leading characters of the normalised text,
then its digest, then the order in which copies are preferred; Spark samples
the splitters, and the key is short however long the texts are. Sorting a
partition puts equal texts next to each other, and each text is compared in
full with its neighbour: a run of equal texts is a group, its first row stays.

As the preference is part of the key, a large group spreads over partitions.
It is then the first or last run of each, so at most two runs of every
partition are matched with each other to complete such groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.storage import stored

HEAD_CHARS = 24
_WHITE_SPACE = b" \t\n\x0b\x0c\r"


def _by_content(rows: DataFrame) -> DataFrame:
    """(row, doc_id, digest, n_chars), sorted by content over all partitions, the preferred copy first."""
    plain = F.translate(F.coalesce("text", F.lit("")), _WHITE_SPACE.decode(), "")
    keyed = rows.select(
        F.struct("*").alias("row"), "doc_id", F.sha2(plain, 256).alias("digest"),
        F.coalesce(F.length("text"), F.lit(0)).alias("n_chars"), F.substring(plain, 1, HEAD_CHARS).alias("head"),
    )
    order = ["head", "digest", F.desc("n_chars"), F.asc_nulls_last("doc_id")]
    return keyed.repartitionByRange(*order).sortWithinPartitions(*order).drop("head")


def _new_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Sorted batches, each with a mask of the rows whose text differs from that of the row before."""

    def plain(text: pa.Scalar) -> bytes:
        return (text.as_py() or "").encode().translate(None, _WHITE_SPACE)

    digest = text = None
    for batch in batches:
        texts, new = batch.column("row").field("text"), np.ones(batch.num_rows, bool)
        for i, own in enumerate(batch.column("digest").to_pylist()):
            new[i] = own != digest or plain(texts[i]) != plain(text)
            digest, text = own, texts[i]
        if batch.num_rows:
            yield batch, new


def _best(rows: DataFrame) -> DataFrame:
    """For each group with runs in several partitions: its best row and its size. ``rows`` are the runs at the partitions' edges."""
    order = F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), F.col("doc_id").alias("id"))
    best = rows.groupBy("digest").agg(F.min(order).alias("best"), F.sum("size").alias("total"), F.count("*").alias("runs"))
    return F.broadcast(best.where("runs > 1").select("digest", F.col("best.id").alias("best_id"), "total"))


def copy_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of ``docs``.

    Of equal texts the row with the most characters stays, then the smallest
    doc_id, null last. A null text counts as empty. Of repeated rows one stays.
    """

    def sized(parts: list[pa.Table], edge: bool) -> list[pa.RecordBatch]:
        rows = pa.concat_tables(parts).combine_chunks()
        starts = np.flatnonzero(rows["new"])
        sizes = np.diff(starts, append=len(rows))
        rows = rows.append_column("keep_id", rows["doc_id"].take(pa.array(np.repeat(starts, sizes))))
        rows = rows.append_column("size", pa.array(np.repeat(sizes, sizes)))
        return rows.append_column("edge", pa.array(np.full(len(rows), edge))).to_batches()

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []  # the run that may go on in the next batch
        edge = True
        for batch, new in _new_texts(batches):
            rows = pa.table({c: batch.column(c) for c in ("doc_id", "digest", "n_chars")} | {"new": new})
            starts = np.flatnonzero(new)
            if held and len(starts):
                yield from sized([*held, rows.slice(0, starts[0])], edge)
                held, edge = [], False
            if len(starts) > 1:
                first = starts[1] if edge else starts[0]
                if edge:
                    yield from sized([rows.slice(starts[0], first - starts[0])], True)
                    edge = False
                if first < starts[-1]:
                    yield from sized([rows.slice(first, starts[-1] - first)], False)
            held.append(rows.slice(starts[-1]) if len(starts) else rows)
        if held:
            yield from sized(held, True)

    rows = _by_content(docs.select("doc_id", "text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    found = stored(rows.mapInArrow(groups, f"doc_id {kind}, digest string, n_chars int, new boolean, keep_id {kind}, size bigint, edge boolean"), "copy-groups")
    best = _best(found.where("edge and new"))
    return found.join(best, "digest", "left").select(
        "doc_id", F.when(F.col("total").isNull(), F.col("keep_id")).otherwise(F.col("best_id")).alias("keep_id"),
        F.coalesce("total", "size").alias("group_size"),
        F.expr("new and (total is null or doc_id <=> best_id)").alias("kept"), F.col("digest").alias("text_sha256"),
    )


def first_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without further copies: of equal texts the row that ``copy_groups`` keeps, all columns unchanged."""

    def firsts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, edge = None, True
        for batch, new in _new_texts(batches):
            part = batch.filter(pa.array(new))
            if not part.num_rows:
                continue
            ready = [held] if held is not None else []
            for rows in [*ready, part.slice(0, part.num_rows - 1)]:
                if rows.num_rows:
                    yield rows.append_column("edge", pa.array([edge] + [False] * (rows.num_rows - 1)))
                    edge = False
            held = part.slice(part.num_rows - 1)
        if held is not None:
            yield held.append_column("edge", pa.array([True]))

    rows = _by_content(docs)
    found = stored(rows.mapInArrow(firsts, rows.withColumn("edge", F.lit(True)).schema), "first-copies")
    best = _best(found.where("edge").withColumn("size", F.lit(1)))
    return found.join(best, "digest", "left").where("total is null or doc_id <=> best_id").select("row.*")


def document_copies(spark: SparkSession, tables: str) -> DataFrame:
    """The group of equal texts of every document, and which document of it stays."""
    return copy_groups(spark.read.parquet(f"{tables}/documents.parquet"))


def drop_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of equal texts."""
    return first_copies(docs)
