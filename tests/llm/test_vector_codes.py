"""Codes of vectors against k-means that compares every part with every entry."""

import numpy as np
from pyspark.sql import functions as F

from strata.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, codes string"


def plain_codes(vectors, rounds):
    """(vec_id, codes, error) of whole vectors given as (vec_id, components), and the codebooks."""
    parts = np.array([v for _, v in vectors]).reshape(len(vectors), 16, -1)
    books = np.array([v for _, v in sorted(vectors)[:64]]).reshape(-1, *parts.shape[1:]).swapaxes(0, 1).copy()
    for step in range(rounds + 1):
        distances = ((parts[:, :, None] - books) ** 2).sum(-1)
        codes = distances.argmin(-1)
        for part in range(16) if step < rounds else ():
            for entry in set(codes[:, part]):
                own = parts[codes[:, part] == entry, part]
                books[part, entry] = own.sum(0) // len(own)
    return sorted((v[0], bytes(c.tolist()), int(e)) for v, c, e in zip(vectors, codes, distances.min(-1).sum(-1), strict=True)), books


def test_codes_equal_plain_k_means(spark):
    numbers = np.random.default_rng(4)
    near = numbers.normal(size=(12, 32))[numbers.integers(0, 12, 700)] + numbers.normal(size=(700, 32)) * 0.05
    rows = [(1000 - k, v.tolist(), k % 3 or None, "x") for k, v in enumerate(near)]
    rows += [rows[5], (7, rows[9][1], 1, None), (7, rows[8][1], 1, None)]
    unusable = [(1, None, 1, "x"), (2, [None] + [0.5] * 31, 1, "x"), (3, [float("nan")] * 32, 1, "x"), (4, [float("-inf")] * 32, 1, "x")]
    docs = spark.createDataFrame(rows + unusable, SCHEMA).repartition(5)
    whole = vector_codes.whole_vectors(docs, F.col("embedding")).select("vec_id", "label", "vector")
    for rounds in (0, 2, 6):
        found, books = vector_codes.vector_codes(whole, rounds)
        expected, plain_books = plain_codes([(r[0], np.floor(256 * np.array(r[1], np.float32).astype(float)).astype(int).tolist()) for r in rows], rounds)
        assert sorted((r.vec_id, bytes(r.codes), r.error) for r in found.collect()) == expected
        assert (books == plain_books).all()


def test_bounds_spare_comparisons_without_changing_codes():
    numbers = np.random.default_rng(5)
    points = numbers.integers(-200, 200, (500, 16, 4))
    state, history = vector_codes.Codes.unknown(500), [points[:40].swapaxes(0, 1)]
    compared = []
    for _ in range(8):
        compared.append(state.assign(points, history, vector_codes.displacements(history)))
        assert (state.codes == ((points[:, :, None] - history[-1]) ** 2).sum(-1).argmin(-1)).all()
        history.append(history[-1] + numbers.integers(-2, 3, history[-1].shape) * (numbers.random((16, 40, 1)) < 0.2))
    assert compared[0] == 8000 and max(compared[1:]) < 6000


def test_few_short_and_no_vectors(spark):
    rows = [(5, [0.5] * 20, 1, "x"), (None, [0.25] * 20, None, None), (9, [1.0] * 3, 1, "x")]
    for kept, expected in ((rows, 2), (rows[2:], 1), ([], 0)):
        whole = vector_codes.whole_vectors(spark.createDataFrame(kept, SCHEMA), F.col("embedding")).select("vec_id", "vector")
        found = vector_codes.vector_codes(whole)[0].collect()
        assert len(found) == expected and not any(r.error for r in found)
