"""Byte-level BPE encoding and decoding of texts of any length.

A long text is cut into overlapping chunks, which become rows of their own and
are pre-tokenised in parallel. Pre-tokens depend on little context, so two
neighbouring chunks soon find the same boundaries in the text they share. The
text is cut at the first of them in each overlap, and the pieces are encoded in
parallel; their ids in order are those of the whole text. An overlap without a
common boundary, as within one very long word, gives no cut. Decoding
concatenates the bytes behind the ids.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.text_arrays import text_slices

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 1 << 10


def read_ranks(folder: str | None = None) -> bytes:
    """The rank file's content, by default from the folder that TOKENIZER_DIR names. It travels to the tasks with the code."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tuple[tiktoken.Encoding, list[bytes]]:
    order = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    tokens = [b""] * (max(order.values()) + 1)
    for token, rank in order.items():
        tokens[rank] = token
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=order, special_tokens={}), tokens


def _encode(rows: DataFrame, ranks: bytes) -> DataFrame:
    """``rows`` with the text column replaced by ``ids``, each text encoded by itself."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, _ = _encoding(ranks)
        for batch in batches:
            for part, _, _ in text_slices(batch, "text"):
                ids = [encoding.encode_ordinary(text or "") for text in part.column("text").to_pylist()]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                flat = pa.array(np.fromiter((i for each in ids for i in each), np.int32, ends[-1]))
                columns = {c: part.column(c) for c in part.schema.names if c != "text"}
                yield pa.RecordBatch.from_pydict(columns | {"ids": pa.ListArray.from_arrays(pa.array(ends), flat)})

    schema = rows.drop("text").withColumn("ids", F.array().cast("array<int>")).schema
    return rows.mapInArrow(encode, schema)


def boundaries(text: str, first: int, last: int) -> list[int]:
    """Ends of pre-tokens between two offsets that white space follows: further context cannot move these."""
    ends = (match.end() for match in regex.finditer(PATTERN, text))
    return [end for end in ends if first <= end < min(last, len(text)) and text[end].isspace()]


def _cuts(texts: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """(text_hash, cuts): offsets at which each long text can be cut."""
    step = chunk - overlap
    starts = F.sequence(F.lit(0), F.length("text") - 1, F.lit(step))
    chunks = texts.select("text_hash", "text", F.explode(starts).alias("start")).select("text_hash", "start", F.expr(f"substring(text, start + 1, {chunk})").alias("text"))

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_hash, start, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                found = boundaries(text, 1, len(text))
                head, tail = [start + e for e in found if e < overlap], [start + e for e in found if e >= step]
                both = [(start, tail)] + ([(start - step, head)] if start else [])
                yield pa.RecordBatch.from_pydict({"text_hash": [text_hash] * len(both), "overlap": [k for k, _ in both], "ends": [ends for _, ends in both]}, schema)

    schema = pa.schema({"text_hash": pa.string(), "overlap": pa.int32(), "ends": pa.list_(pa.int32())})
    found = chunks.repartition("text_hash", "start").mapInArrow(shared, "text_hash string, overlap int, ends array<int>")
    agreed = found.select("text_hash", "overlap", F.explode("ends").alias("cut")).groupBy("text_hash", "overlap", "cut").count().where("count = 2")
    return agreed.groupBy("text_hash", "overlap").agg(F.min("cut").alias("cut")).groupBy("text_hash").agg(F.array_sort(F.collect_list("cut")).alias("cuts"))


def encode_texts(docs: DataFrame, ranks: bytes, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> DataFrame:
    """(doc_id, ids) for every row of ``docs``: its whole text's token ids, without special tokens. A null text has none.

    Texts of up to ``chunk`` characters are encoded where they are; only longer
    ones move. Repeated long texts are encoded once.
    """
    rows = docs.select("doc_id", "text")
    long = rows.where(F.length("text") > chunk).withColumn("text_hash", F.sha2("text", 256))
    texts = long.groupBy("text_hash").agg(F.first("text").alias("text"))
    ends = F.concat(F.coalesce("cuts", F.array().cast("array<int>")), F.array(F.length("text")))
    pieces = texts.join(_cuts(texts, chunk, overlap), "text_hash", "left").select("text_hash", "text", F.concat(F.array(F.lit(0)), ends).alias("starts"), F.posexplode(ends).alias("k", "end"))
    pieces = pieces.select("text_hash", "k", F.expr("substring(text, starts[k] + 1, end - starts[k])").alias("text")).repartition("text_hash", "k")
    whole = _encode(pieces, ranks).groupBy("text_hash").agg(F.array_sort(F.collect_list(F.struct("k", "ids"))).alias("parts")).select("text_hash", F.flatten("parts.ids").alias("ids"))
    short = _encode(rows.where(F.coalesce(F.length("text"), F.lit(0)) <= chunk), ranks)
    return short.unionByName(long.select("doc_id", "text_hash").join(whole, "text_hash").select("doc_id", "ids"))


def decode_ids(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """``encoded`` with a binary column ``decoded``: the bytes behind each row's ``ids``."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, tokens = _encoding(ranks)
        for batch in batches:
            texts = [b"".join(map(tokens.__getitem__, ids.values.to_pylist())) if ids.is_valid else None for ids in batch.column("ids")]
            yield batch.append_column("decoded", pa.array(texts, pa.binary()))

    return encoded.mapInArrow(decode, encoded.withColumn("decoded", F.lit(b"")).schema)


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's number of tokens, with digests of its ids and of the text they decode to."""
    ranks = read_ranks()
    coded = decode_ids(encode_texts(spark.read.parquet(f"{tables}/documents.parquet"), ranks), ranks)
    return coded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
