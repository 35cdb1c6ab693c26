"""Exact top-k search by inner product, with vectors grouped by length.

A product is at most the product of both lengths, so a query whose k-th best
score so far is known can leave out every group of too short vectors. In the
groups that remain, that score divided by both lengths is the cosine a
candidate must reach at least. Where it is high, a candidate's largest
coordinate of the query must lie in a narrow range (coordinate pruning);
elsewhere only shorter vectors are left out (length pruning). What is left is
multiplied in whole numbers, so results are exact.

Groups are cut into parts of about ``PART_ROWS`` vectors and queries into
blocks as large, whatever their number; one task compares a part with a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.storage import stored

SCALE = 1024
PART_ROWS = 4096
LONGEST_ROWS = 2048
COORDINATE_COSINE = 0.6
_GROWTH = 1.05
_RESULT = "query_id bigint, vec_id bigint, score bigint"
_SLACK = 1e-9


def whole_vectors(rows: DataFrame, vector: Column) -> DataFrame:
    """(vec_id, vector, length, dims, class): components x as floor(1024 * x), and the class of vectors of about the same length.

    Rows without an id take no part, nor do vectors that are null or hold a
    null or non-finite component.
    """
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    numbers = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))
    rows = rows.where(F.col("vec_id").isNotNull() & vector.isNotNull() & usable).select(F.col("vec_id").cast("bigint").alias("vec_id"), numbers.alias("vector"))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    rows = rows.withColumn("length", length).withColumn("dims", F.size("vector"))
    return rows.withColumn("class", F.when(F.col("length") > 0, F.floor(F.log("length") / np.log(_GROWTH))).otherwise(-1).cast("int"))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1) if len(lists) else np.empty((0, 0), np.int64)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to the smaller id."""
    if len(scores) > k:
        near = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
        return near[np.lexsort((ids[near], -scores[near]))[:k]]
    return np.lexsort((ids, -scores))


def _with_floor(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """``queries`` with a score that their k-th best reaches at least, from the longest vectors, ``LONGEST_ROWS`` of them."""
    longest: dict[int, tuple[list[int], list[list[int]]]] = {}
    for row in vectors.orderBy(F.desc("length"), "vec_id").limit(LONGEST_ROWS).select("vec_id", "vector").collect():
        ids, found = longest.setdefault(len(row["vector"]), ([], []))
        ids.append(row["vec_id"])
        found.append(row["vector"])
    arrays = {dims: (np.array(ids), np.array(found, np.int64).reshape(len(ids), dims)) for dims, (ids, found) in longest.items()}

    def floors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            least = []
            for query, vector in zip(batch.column("vec_id").to_pylist(), batch.column("vector"), strict=True):
                ids, found = arrays.get(len(vector), (np.empty(0), None))
                scores = (found @ np.array(vector.as_py(), np.int64))[ids != query] if len(ids) else ids
                least.append(float(np.partition(scores, len(scores) - k)[len(scores) - k]) if len(scores) >= k else None)
            yield batch.append_column("floor", pa.array(least, pa.float64()))

    return queries.mapInArrow(floors, queries.withColumn("floor", F.lit(None).cast("double")).schema)


def top_products(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the k vectors with the highest inner product, all if there are fewer.

    Both tables come from ``whole_vectors``. Ties go to the smaller vec_id. A
    query is not compared with its own id, nor with vectors of another number
    of dimensions. An id that asks several times asks once, with its smallest
    vector; repeated candidates count each. Scores are exact while they fit
    64 bits.
    """
    once = queries.groupBy("vec_id").agg(F.min(F.struct("vector", "length", "dims")).alias("q")).select("vec_id", "q.*")
    asked = stored(_with_floor(once, vectors, k), "product-queries")
    blocks = max(1, -(-asked.count() // PART_ROWS))
    classes = vectors.groupBy("dims", "class").agg(F.max("length").alias("longest"), F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts"))

    parted = vectors.join(F.broadcast(classes), ["dims", "class"]).withColumn("part", F.expr("pmod(xxhash64(vec_id), parts)").cast("int"))
    parted = parted.select("dims", "class", "part", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "vec_id", "vector", "length")
    reaches = F.expr(f"floor is null or length * longest * {1 + _SLACK} >= floor")
    wanted = asked.join(F.broadcast(classes), "dims").where(reaches).select(
        "dims", "class", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
        F.expr(f"pmod(xxhash64(vec_id), {blocks})").cast("int").alias("block"), "vec_id", "vector", "length", "floor",
    )

    def compare(candidates: pa.Table, block: pa.Table) -> pa.Table:
        out = [[], [], []]
        if len(candidates) and len(block):
            candidates = candidates.sort_by([("length", "descending")])
            ids, lengths, found = candidates["vec_id"].to_numpy(), candidates["length"].to_numpy(), _matrix(candidates["vector"])
            units = found / np.maximum(lengths, 1e-300)[:, None]
            for query, own, least, vector in zip(block["vec_id"].to_pylist(), block["length"].to_pylist(), block["floor"].to_pylist(), _matrix(block["vector"]), strict=True):
                places = np.arange(len(ids))
                cosine = -1.0 if least is None or not own or not lengths[0] else least / (own * lengths[0])
                if cosine >= COORDINATE_COSINE:
                    axis = np.abs(vector).argmax()
                    own_angle, spread = np.arccos(np.clip([vector[axis] / own, cosine], -1, 1))
                    low, high = np.cos(min(np.pi, own_angle + spread)) - 1e-6, np.cos(max(0.0, own_angle - spread)) + 1e-6
                    places = np.flatnonzero((units[:, axis] >= low) & (units[:, axis] <= high))
                elif least is not None and least > 0:
                    places = places[: np.searchsorted(-lengths, -least * (1 - _SLACK) / own, "right")]
                places = places[ids[places] != query]
                scores = found[places] @ vector
                best = _best(scores, ids[places], k)
                out[0].append(np.full(len(best), query))
                out[1].append(ids[places][best])
                out[2].append(scores[best])
        return pa.table({name: np.concatenate(part).astype(np.int64) if part else np.empty(0, np.int64) for name, part in zip(("query_id", "vec_id", "score"), out, strict=True)})

    keys = ["dims", "class", "part", "block"]
    wanted = wanted.withColumnsRenamed({key: f"of_{key}" for key in keys})
    found = parted.groupBy(*keys).cogroup(wanted.groupBy(*(f"of_{key}" for key in keys))).applyInArrow(compare, _RESULT)
    found = found.withColumn("rank", F.expr("row_number() over (partition by query_id order by score desc, vec_id)"))
    return found.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 10 highest inner products of every hundredth embedding with all others."""
    vectors = whole_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"), F.col("embedding"))
    return top_products(vectors.where("vec_id % 100 = 0"), vectors, 10)
