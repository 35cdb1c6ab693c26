"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. The vector of a letter n-gram
binds its letters' vectors: each is rotated by its distance from the n-gram's
end, then they are multiplied. A text's vector bundles (sums) its n-grams, a
language's prototype bundles the texts known to be in it, each at unit length.
A text gets the language whose prototype has the highest cosine with it.

Every run of other characters counts as one word boundary, and so do a text's
start and end: a single letter has an n-gram too. Letters outside a-z share 37
further symbols.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.text_arrays import text_slices

DIMENSIONS = 1024
UNKNOWN = "und"
_SYMBOLS = 64
_letters = np.where(np.random.default_rng(8).random((_SYMBOLS, DIMENSIONS)) < 0.5, -1, 1).astype(np.int8)
_pairs = (np.roll(_letters, 2, axis=1)[:, None, :] * np.roll(_letters, 1, axis=1)[None, :, :]).reshape(-1, DIMENSIONS)
_table: list[np.ndarray] = []


def _symbol_table() -> np.ndarray:
    if not _table:
        table = np.zeros(0x110000, np.uint8)
        letters = np.array([c for c in range(0x110000) if chr(c).isalpha()])
        table[letters] = 27 + letters % 37
        for c in range(26):
            table[[65 + c, 97 + c]] = 1 + c
        for c in letters[letters < 0x2000].tolist():
            lower = chr(c).lower()
            if c > 127 and len(lower) == 1:
                table[c] = table[ord(lower)]
        _table.append(table)
    return _table[0]


def text_vectors(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of the batch with the unit vector of each text; zero for a text without letters."""
    place = np.zeros(_SYMBOLS**3, np.int64)
    for rows, data, starts in text_slices(batch, column):
        points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        heads = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
        at = heads[starts]
        own = np.repeat(np.arange(len(rows)), np.diff(at))
        text = np.repeat(np.arange(len(rows)), np.diff(at) + 2)
        symbols = np.zeros(len(text), np.uint8)
        symbols[np.arange(len(points)) + 2 * own + 1] = _symbol_table()[points]
        keep = symbols > 0
        keep[1:] |= (symbols[:-1] > 0) | (text[1:] != text[:-1])
        keep[:1] = True
        symbols, text = symbols[keep].astype(np.int64), text[keep]
        whole = text[2:] == text[:-2]
        grams = (symbols[:-2] * _SYMBOLS + symbols[1:-1]) * _SYMBOLS + symbols[2:]
        grams, text = grams[whole], text[2:][whole]
        named = grams > 0
        grams, text = grams[named], text[named]
        known = np.flatnonzero(np.bincount(grams, minlength=_SYMBOLS**3))
        place[known] = np.arange(len(known))
        counts = np.bincount(text * len(known) + place[grams], minlength=len(rows) * len(known)).reshape(len(rows), -1)
        bound = _pairs[known // _SYMBOLS] * _letters[known % _SYMBOLS]
        vectors = counts.astype(np.float32) @ bound.astype(np.float32)
        yield rows, vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def language_prototypes(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages in order, and their unit prototypes, from all rows of (text, lang) that have a language.

    Tasks send one vector for each language, so what reaches the driver is
    bounded by the number of languages. Without labelled rows both are empty.
    """

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for rows, vectors in text_vectors(batch):
                langs = np.array(rows.column("lang").to_pylist(), object)
                for lang in set(langs):
                    sums[lang] = sums.get(lang, 0) + vectors[langs == lang].sum(axis=0, dtype=np.float64)
        for lang, total in sums.items():
            yield pa.RecordBatch.from_pydict({"lang": [lang] * DIMENSIONS, "k": np.arange(DIMENSIONS, dtype=np.int32), "v": total})

    rows = (
        labelled.select("text", "lang").where("lang is not null and text is not null")
        .mapInArrow(bundle, "lang string, k int, v double")
        .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("k", "v"))).alias("parts"))
        .select("lang", "parts.k", "parts.v").orderBy("lang").collect()
    )
    profiles = np.zeros((len(rows), DIMENSIONS))
    for i, row in enumerate(rows):
        np.add.at(profiles[i], row["k"], row["v"])
    return [row["lang"] for row in rows], (profiles / np.maximum(np.linalg.norm(profiles, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def identify(vectors: np.ndarray, languages: list[str], prototypes: np.ndarray) -> tuple[list[str], np.ndarray]:
    """The language and cosine (0 at least) of each vector; ``und`` and 0 for a zero vector or without prototypes. Ties go to the first language."""
    if not languages:
        return [UNKNOWN] * len(vectors), np.zeros(len(vectors))
    cosines = vectors @ prototypes.T
    best, known = cosines.argmax(axis=1), vectors.any(axis=1)
    return [languages[i] if k else UNKNOWN for i, k in zip(best, known, strict=True)], np.where(known, cosines.max(axis=1).clip(0, 1), 0).astype(np.float64)


def detect_languages(docs: DataFrame, languages: list[str], prototypes: np.ndarray) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``docs``, read from its whole text.

    A null text, or one without a letter, gets ``und`` and 0.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, vectors in text_vectors(batch):
                names, scores = identify(vectors, languages, prototypes)
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    ids = docs.select("doc_id", "text")
    return ids.mapInArrow(predict, f"doc_id {ids.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")


def _held_out() -> F.Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, by prototypes of the four fifths of documents that are not held out."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    found = detect_languages(docs, *language_prototypes(docs.where(~_held_out())))
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents in which a language is recognised; texts that are null or hold no letter go.

    Where no document names its language there is none to recognise, and every text with a letter stays.
    """
    languages, prototypes = language_prototypes(docs.where(~_held_out()))

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, vectors in text_vectors(batch):
                if languages:
                    names, _ = identify(vectors, languages, prototypes)
                    yield rows.filter(pc.not_equal(pa.array(names, pa.string()), UNKNOWN))
                else:
                    yield rows.filter(pa.array(vectors.any(axis=1)))

    return docs.mapInArrow(known, docs.schema)
