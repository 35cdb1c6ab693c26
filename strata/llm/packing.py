"""Packs documents into training sequences whose parts belong together.

Texts are tokenised once; what moves afterwards is each document's terms (its
distinct token ids) and a checksum at every 16th token. Documents are sorted
by the term that marks them most, so related ones come together, and each run
of ``SHARD_DOCS`` documents is one shard with a BM25 index of its own. Term
weights count all documents. In a shard the first unused document seeds a
sequence and the index returns its unused neighbours, best first, which fill
the window. The last of them is cut where the window ends; its rest stays
available. A document longer than a window fills whole windows by itself first.
"""

from __future__ import annotations

import gc
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from string import punctuation
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm.storage import stored
from strata.llm.text_arrays import text_slices

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
WINDOW = 2048
GRID = 16
SHARD_DOCS = 512
K1, B = 1.2, 0.75
_MARKS = punctuation.replace("'", "")
_KNOWN_WORDS = 500_000
_PIECES = "start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"


def read_tokenizer(folder: str | None = None) -> str:
    """The tokenizer file's content, by default from the folder that TOKENIZER_DIR names. It travels to the tasks with the code."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if printable, else the next one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    return [chr(byte if byte in printable else 256 + others.index(byte)) for byte in range(256)]


class WordEncoder(dict):
    """The ids of words between white space, each distinct word encoded once.

    Right for lower-casing tokenizers that never join text across white space.
    A word of letters alone is one pre-token, so only its merges are left to
    do; others take the tokenizer's whole way. Ids are little-endian unsigned
    32-bit numbers.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.merges = self.tokenizer.model
        self.byte_letters = _byte_letters()
        self.id_bytes = [id.to_bytes(4, "little") for id in range(self.tokenizer.get_vocab_size())]

    def __missing__(self, raw: bytes) -> bytes:
        word = raw.decode()
        letters = word.rstrip(_MARKS)
        if letters.isalpha() and letters.islower() and (letters.isascii() or is_normalized("NFC", letters)):
            if len(letters) < len(word):
                ids = self[letters.encode()] + self[word[len(letters) :].encode()]
            else:
                mapped = word if word.isascii() else "".join([self.byte_letters[byte] for byte in raw])
                ids = b"".join([self.id_bytes[token.id] for token in self.merges.tokenize(mapped)])
        else:
            ids = b"".join([self.id_bytes[id] for id in self.tokenizer.encode(word, add_special_tokens=False).ids])
        self[raw] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        if len(self) > _KNOWN_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, text.lower().split()))


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    encoder = WordEncoder(definition)
    gc.freeze()  # the search for reference cycles, which every new word's tokens bring closer, leaves out what was there before
    return encoder


def checksums(ids: bytes) -> np.ndarray:
    """CRC-32 of the ids before every 16th one, and of all."""
    found, view = [0], memoryview(ids)
    for at in range(0, len(ids), 4 * GRID):
        found.append(zlib.crc32(view[at : at + 4 * GRID], found[-1]))
    return np.array(found, "<u4")


def piece_checksum(sums: np.ndarray, start: int, length: int) -> int:
    """CRC-32 of a piece that starts at a multiple of 16 and ends at one or with the document."""
    before, upto = int(sums[start // GRID]), int(sums[-(-(start + length) // GRID)])
    if not start:
        return upto
    zeros = bytes(4 * length)
    return upto ^ zlib.crc32(zeros, before) ^ zlib.crc32(zeros)


def tokenise(docs: DataFrame, definition: str) -> DataFrame:
    """(doc_id, n_tokens, sums, terms, counts) for every row: token count with the end id, checksums, distinct ids and how often each occurs."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _encoder(definition), np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            for rows, data, starts in text_slices(batch, "text"):
                raw = data.tobytes()
                coded = [ids + end for ids in (encoder.encode(raw[a:b]) for a, b in zip(starts[:-1], starts[1:], strict=True))]
                terms = [np.unique(np.frombuffer(ids, "<u4"), return_counts=True) for ids in coded]
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("doc_id"), pa.array([len(ids) // 4 for ids in coded], pa.int64()), pa.array([checksums(ids).tobytes() for ids in coded], pa.binary()),
                        pa.array([ids.astype("<u2").tobytes() for ids, _ in terms], pa.binary()), pa.array([counts.clip(0, 65535).astype("<u2").tobytes() for _, counts in terms], pa.binary()),
                    ],
                    ["doc_id", "n_tokens", "sums", "terms", "counts"],
                )

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_tokens bigint, sums binary, terms binary, counts binary")


def _term_weights(tokenised: DataFrame) -> tuple[np.ndarray, float]:
    """Each term's inverse document frequency, and the mean length, over all documents. As large as the tokenizer's vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(1 << 16, np.int64)
        for batch in batches:
            for terms in batch.column("terms"):
                found[np.frombuffer(terms.as_buffer(), "<u2")] += 1
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(found[used])], ["term", "docs"])

    docs, mean = tokenised.agg(F.count("*"), F.avg("n_tokens")).first()
    used = tokenised.select("terms").mapInArrow(count, "term int, docs bigint").groupBy("term").agg(F.sum("docs")).collect()
    weights = np.zeros(1 << 16)
    for term, found in used:
        weights[term] = np.log(1 + (docs - found + 0.5) / (found + 0.5))
    return weights, float(mean or 1)


class Shard:
    """A BM25 index of some documents, and how much of each is still unused."""

    def __init__(self, rows: list[dict], weights: np.ndarray, mean: float) -> None:
        self.rows = rows
        self.start = np.array([row["n_tokens"] // WINDOW * WINDOW for row in rows])
        self.left = np.array([row["n_tokens"] for row in rows]) - self.start
        self.terms = [np.frombuffer(row["terms"], "<u2") for row in rows]
        counts = np.concatenate([np.frombuffer(row["counts"], "<u2") for row in rows]).astype(np.float64)
        terms, sizes = np.concatenate(self.terms), [len(terms) for terms in self.terms]
        norms = K1 * (1 - B + B * np.array([row["n_tokens"] for row in rows]) / mean)
        order = np.argsort(terms, kind="stable")
        self.docs = np.repeat(np.arange(len(rows)), sizes)[order]
        self.scores = (weights[terms] * counts * (K1 + 1) / (counts + np.repeat(norms, sizes)))[order]
        self.first = np.searchsorted(terms[order], np.arange((1 << 16) + 1))

    def neighbours(self, seed: int) -> np.ndarray:
        """Unused documents by falling score for the seed's terms, then by place."""
        begins, sizes = self.first[self.terms[seed]], np.diff(self.first)[self.terms[seed]]
        postings = np.arange(sizes.sum()) + np.repeat(begins - np.cumsum(sizes) + sizes, sizes)
        scores = np.bincount(self.docs[postings], self.scores[postings], len(self.rows))
        unused = np.flatnonzero(self.left)
        return unused[np.argsort(-scores[unused], kind="stable")]

    def sequences(self) -> Iterator[list[tuple[int, int, int]]]:
        """Pieces (document, start, length) of each sequence, until everything is used."""
        for doc, row in enumerate(self.rows):
            yield from ([(doc, start, WINDOW)] for start in range(0, row["n_tokens"] // WINDOW * WINDOW, WINDOW))
        for seed in range(len(self.rows)):
            while self.left[seed]:
                room, pieces = WINDOW, []
                for doc in [seed, *self.neighbours(seed).tolist()]:
                    take = int(self.left[doc]) if self.left[doc] <= room else room // GRID * GRID
                    if take:
                        pieces.append((doc, int(self.start[doc]), take))
                        self.start[doc] += take
                        self.left[doc] -= take
                        room -= take
                    if room < GRID:
                        break
                yield pieces


def pack(tokenised: DataFrame) -> DataFrame:
    """One row for each piece of a document: where it starts there, its length and checksum, its sequence and its place in it.

    Every token of every row lies in one piece, and a sequence has 2048 at
    most. Only the last sequence of a shard can be much shorter.
    """
    weights, mean = _term_weights(tokenised)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = []
            for terms, counts in zip(batch.column("terms"), batch.column("counts"), strict=True):
                terms, counts = np.frombuffer(terms.as_buffer(), "<u2"), np.frombuffer(counts.as_buffer(), "<u2")
                marks.append(int(terms[(weights[terms] * counts / (counts + K1)).argmax()]))
            yield batch.append_column("mark", pa.array(marks, pa.int32()))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 40
        for batch in batches:
            for at in range(0, batch.num_rows, SHARD_DOCS):
                shard, out = Shard(batch.slice(at, SHARD_DOCS).to_pylist(), weights, mean), []
                sums = [np.frombuffer(row["sums"], "<u4") for row in shard.rows]
                for pieces in shard.sequences():
                    offset = 0
                    for doc, start, length in pieces:
                        out.append((shard.rows[doc]["doc_id"], start, length, piece_checksum(sums[doc], start, length), shard.rows[doc]["n_tokens"], sequence, offset))
                        offset += length
                    sequence += 1
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*out, strict=True), [batch.schema.field("doc_id").type] + [pa.int64()] * 6, strict=True)], names)

    marked = tokenised.mapInArrow(mark, tokenised.withColumn("mark", F.lit(0)).schema)
    sorted_rows = marked.repartitionByRange("mark", "doc_id").sortWithinPartitions("mark", "doc_id")
    schema = f"doc_id {tokenised.schema['doc_id'].dataType.simpleString()}, {_PIECES}"
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    return sorted_rows.mapInArrow(fill, schema)


def pack_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The pieces of all documents in their sequences."""
    return pack(stored(tokenise(docs, read_tokenizer()), "tokenised"))


def document_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Every document packed into training sequences."""
    return pack_documents(spark, spark.read.parquet(f"{tables}/documents.parquet"), tables)
