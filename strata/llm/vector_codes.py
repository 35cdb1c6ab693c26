"""Compresses vectors to a few bytes: each part becomes the number of its nearest codebook entry.

Codebooks are trained in whole numbers by exact k-means, so results do not
depend on how Spark deals out the rows. Every vector carries, for each part, a
lower bound on the distance to all entries but its own, and the round in which
that bound was measured. All rounds' codebooks are kept. In a later round the
bound shrinks by the largest net displacement of an entry since then, the norm
of the sum of its moves, which is at most the sum of their norms. While the
part's own entry is nearer than that, it is the nearest; only other parts are
compared with all entries again.

A round is one pass over the vectors. Each task adds one row with its sums,
from which the next codebooks are made. Codebooks are as large as ``entries``
vectors, whatever the number of rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.storage import stored
from strata.operators.skew import broadcast_if_small

SCALE = 256
PARTS = 16
ENTRIES = 64
ROUNDS = 2
_SLICE = 4096
_SLACK = 1e-5
_STATE = "codes binary, bounds binary, stamps binary, error bigint, sums array<bigint>"


def whole_vectors(rows: DataFrame, vector: Column) -> DataFrame:
    """``rows`` with ``vector`` as whole numbers floor(256 * x), without vectors that are null or hold a null or non-finite component."""
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return rows.where(vector.isNotNull() & usable).withColumn("vector", F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE)))


def _parts(vectors: pa.Array, dims: int) -> np.ndarray:
    """Vectors as (row, part, component), filled up with zeros where parts would not be equal."""
    found = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), dims)
    return np.pad(found, ((0, 0), (0, -dims % PARTS))).reshape(len(vectors), PARTS, -(-dims // PARTS))


def displacements(history: list[np.ndarray]) -> np.ndarray:
    """By round, part and entry: how far any other entry of the part has come from there to the last codebooks."""
    moved = np.sqrt(((np.stack(history) - history[-1]) ** 2).sum(-1, dtype=np.float64))
    if moved.shape[-1] == 1:
        return np.zeros_like(moved)
    order = np.sort(moved, axis=-1)
    largest, second = order[..., -1:], order[..., -2:-1]
    return np.where(moved == largest, np.where((moved == largest).sum(-1, keepdims=True) > 1, largest, second), largest)


class Codes:
    """Nearest entries of some vectors' parts, with bounds on the distance to all other entries and the rounds these are from."""

    def __init__(self, codes: np.ndarray, bounds: np.ndarray, stamps: np.ndarray) -> None:
        self.codes, self.bounds, self.stamps = codes, bounds, stamps

    @classmethod
    def unknown(cls, rows: int) -> Codes:
        return cls(np.zeros((rows, PARTS), np.uint8), np.full((rows, PARTS), -np.inf, np.float32), np.zeros((rows, PARTS), np.uint8))

    def distances(self, points: np.ndarray, books: np.ndarray) -> np.ndarray:
        """Squared distance of each part to its entry."""
        return ((points - books[np.arange(PARTS), self.codes]) ** 2).sum(-1)

    def assign(self, points: np.ndarray, history: list[np.ndarray], moved: np.ndarray) -> int:
        """Moves every part to its nearest entry in the last codebooks, ties to the lower number; returns how many it compared with all entries."""
        books, compared = history[-1], 0
        bounds = (self.bounds - moved[self.stamps, np.arange(PARTS), self.codes]) * (1 - _SLACK) - _SLACK
        sure = (bounds > 0) & (self.distances(points, books) < np.maximum(bounds, 0) ** 2)
        for part in range(PARTS):
            rows = np.flatnonzero(~sure[:, part])
            if len(rows):
                own, entries = points[rows, part], books[part]
                squares = (own**2).sum(-1)[:, None] - 2 * own @ entries.T + (entries**2).sum(-1)
                nearest = squares.argmin(1)
                squares[np.arange(len(rows)), nearest] = np.iinfo(np.int64).max
                self.codes[rows, part] = nearest
                self.bounds[rows, part] = np.sqrt(squares.min(1))
                self.stamps[rows, part] = len(history) - 1
                compared += len(rows)
        return compared


def _binary(values: np.ndarray) -> pa.Array:
    """One binary value for each row of a matrix."""
    width = values.shape[1] * values.itemsize
    return pa.Array.from_buffers(pa.binary(), len(values), [None, pa.py_buffer(np.arange(0, len(values) * width + 1, width or 1, dtype=np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), PARTS).copy()


def _round(vectors: DataFrame, history: list[np.ndarray], dims: int) -> DataFrame:
    """``vectors`` assigned to the last codebooks, and one row for each task that only holds its sums and counts by part and entry."""
    moved = displacements(history)
    known = "codes" in vectors.columns
    schema = vectors.schema.simpleString()[7:-1] if known else f"{vectors.schema.simpleString()[7:-1]},{_STATE}"

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((*history[-1].shape[:2], history[-1].shape[2] + 1), np.int64)
        fields = None
        for whole in batches:
            for at in range(0, whole.num_rows, _SLICE):
                batch = whole.slice(at, _SLICE)
                points = _parts(batch.column("vector"), dims)
                state = Codes(*(_matrix(batch.column(name), kind) for name, kind in (("codes", np.uint8), ("bounds", np.float32), ("stamps", np.uint8)))) if known else Codes.unknown(len(points))
                state.assign(points, history, moved)
                np.add.at(sums, (np.arange(PARTS), state.codes), np.pad(points, ((0, 0), (0, 0), (0, 1)), constant_values=1))
                columns = {name: batch.column(name) for name in batch.schema.names}
                columns |= {"codes": _binary(state.codes), "bounds": _binary(state.bounds), "stamps": _binary(state.stamps), "error": pa.array(state.distances(points, history[-1]).sum(1))}
                columns["sums"] = pa.nulls(len(points), pa.list_(pa.int64()))
                found = pa.RecordBatch.from_pydict(columns)
                fields = found.schema
                yield found
        if fields:
            yield pa.RecordBatch.from_arrays([pa.array([sums.ravel()]) if field.name == "sums" else pa.nulls(1, field.type) for field in fields], fields.names)

    return vectors.mapInArrow(assign, schema)


def _next_books(assigned: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry as the mean of its parts, rounded down; entries without parts stay."""
    totals = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
    sums = assigned.where("sums is not null").select(F.posexplode("sums").alias("place", "total"))
    for place, total in sums.groupBy("place").agg(F.sum("total")).collect():
        totals.flat[place] = total
    counts = totals[..., -1:]
    return np.where(counts > 0, totals[..., :-1] // np.maximum(counts, 1), books)


def vector_codes(vectors: DataFrame, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """(codes, codebooks): the columns of ``vectors`` with ``codes`` (one byte for each part) and ``error`` (squared distances, summed), and the codebooks by part and entry.

    ``vectors`` comes from ``whole_vectors`` and has vec_id and vector. The
    codebooks start as the 64 vectors with the smallest ids, or all if there
    are fewer; rows with equal ids are ordered by their components, and rows
    without an id come last. Repeated rows count each. Vectors with another
    number of components than the first take no part. Distances and sums are
    exact while they fit 64 bits.
    """
    first = [row["vector"] for row in vectors.select("vec_id", "vector").orderBy(F.asc_nulls_last("vec_id"), "vector").limit(ENTRIES).collect()]
    dims = len(first[0]) if first else 0
    first = [vector for vector in first if len(vector) == dims]
    if not first:
        return vectors.withColumns({"codes": F.lit(b""), "error": F.lit(0).cast("bigint")}), np.zeros((PARTS, 0, 0), np.int64)
    history = [_parts(pa.array(first, pa.list_(pa.int64())), dims).swapaxes(0, 1)]
    state = vectors.where(F.size("vector") == dims)
    for _ in range(rounds):
        assigned = stored(_round(state, history, dims), "vector-codes")
        history.append(_next_books(assigned, history[-1]))
        state = assigned.where("sums is null")
    return _round(state, history, dims).where("sums is null").drop("bounds", "stamps", "sums"), history[-1]


def embedding_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Every usable embedding as 16 codes in hexadecimal, its error, that of its label, and a digest of the codebooks."""
    embeddings = spark.read.parquet(f"{tables}/embeddings.parquet")
    vectors = whole_vectors(embeddings.select("vec_id", "label", "embedding"), F.col("embedding")).select("vec_id", "label", "vector")
    found, books = vector_codes(vectors)
    found = stored(found.select("vec_id", "label", F.lower(F.hex("codes")).alias("code"), "error"), "embedding-codes")
    totals = found.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    found = found.join(broadcast_if_small(totals), F.col("label").eqNullSafe(F.col("of_label")))
    return found.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
