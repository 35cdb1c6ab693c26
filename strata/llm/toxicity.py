"""Toxicity of texts from subword embeddings.

Every character n-gram within a word has a vector; a text is the mean of its
n-grams' vectors, and a linear softmax tells toxic from other texts. Vectors
and softmax are trained together, in numpy, on a bounded sample of labelled
texts. A misspelt or inflected word that no labelled text has still shares most
n-grams, and so most of its vector, with those that were seen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.text_arrays import gram_hashes, prefix_hashes, text_slices

LENGTHS = (4, 5, 6, 7)
BUCKET_BITS = 18
DIMENSIONS = 2
SCALE = 100.0
LEAST_TEXTS = 8
PRIOR_TEXTS = 10
LEAST_SURPRISE = 4.0
SOFTMAX_STEPS = 200
TRAIN_TOXIC = 2_500
TRAIN_CLEAN = 6_000
_PLAIN = np.full(256, 32, np.uint8)
_PLAIN[97:123] = _PLAIN[65:91] = np.arange(97, 123)
_PLAIN[128:] = np.arange(128, 256)


def grams(data: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, the start and bucket of all n-grams of letters; a word's edges count as letters."""
    plain = np.concatenate((_PLAIN[data], [32]))
    inner = starts[1:-1][starts[1:-1] < len(data)]
    space = plain == 32
    spaces = np.concatenate(([0], np.cumsum(space)))
    sums = prefix_hashes(plain)
    for n in LENGTHS:
        if len(plain) < n:
            continue
        whole = spaces[n - 1 : len(plain)] == spaces[1 : len(plain) - n + 2]
        crosses = np.zeros(len(plain) + 1, np.int64)
        np.add.at(crosses, np.maximum(inner - n + 1, 0), 1)
        np.add.at(crosses, inner, -1)
        at = np.flatnonzero(whole & (np.cumsum(crosses)[: len(whole)] <= 0))
        yield at, (gram_hashes(sums, n)[at] >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


class Model:
    """The weight of each n-gram bucket, which is its vector times the softmax's direction, and the bias."""

    def __init__(self, weights: np.ndarray, bias: float) -> None:
        self.weights, self.bias = weights.astype(np.float32), bias

    def scores(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Probability that each text is toxic."""
        total, count = np.zeros(len(starts) - 1), np.zeros(len(starts) - 1)
        for at, buckets in grams(data, starts):
            text = np.searchsorted(at, starts)
            total += np.diff(np.concatenate(([0.0], np.cumsum(self.weights[buckets], dtype=np.float64)))[text])
            count += np.diff(text)
        return 1 / (1 + np.exp(-np.clip(self.bias + SCALE * total / np.maximum(count, 1), -50, 50)))


def fit(texts: pa.Array, toxic: np.ndarray, rounds: int = 8, rate: float = 0.5, vector_rate: float = 0.02, seed: int = 6) -> Model:
    """Trains vectors and softmax on all the given texts by gradient descent. Without two classes every text gets the share of toxic ones."""
    share = (toxic.sum() + 0.5) / (len(toxic) + 1)
    bias = float(np.log(share / (1 - share)))
    if not 0 < toxic.sum() < len(toxic):
        return Model(np.zeros(1 << BUCKET_BITS), bias)
    # Texts stay in slices, so that temporary arrays are as small as one.
    parts, first = [], 0
    used, bad = np.zeros(1 << BUCKET_BITS), np.zeros(1 << BUCKET_BITS)
    for rows, data, starts in text_slices(pa.record_batch({"text": texts}), "text"):
        found = list(grams(data, starts))
        keys = np.concatenate([((np.searchsorted(starts, at, "right") - 1) << BUCKET_BITS) + bucket for at, bucket in found] or [np.empty(0, np.int64)])
        keys, counts = np.unique(keys, return_counts=True)
        docs, buckets = keys >> BUCKET_BITS, keys & ((1 << BUCKET_BITS) - 1)
        values = SCALE * counts / np.bincount(docs, counts, rows.num_rows)[docs]
        span = slice(first, first + rows.num_rows)
        used += np.bincount(buckets, minlength=1 << BUCKET_BITS)
        bad += np.bincount(buckets, toxic[span][docs], 1 << BUCKET_BITS)
        parts.append((span, docs.astype(np.int16), buckets.astype(np.int32), values.astype(np.float32)))
        first = span.stop
    common = used >= LEAST_TEXTS
    used, bad = used * common, bad * common
    for k, (span, *columns) in enumerate(parts):
        keep = common[columns[1]]
        parts[k] = (span, *(column[keep] for column in columns))
    # Vectors start from how far each n-gram's texts are from the usual share of toxic ones, where that is no chance.
    surprise = (bad - used * share) / np.sqrt(used * share * (1 - share) + 1)
    known = np.log((bad + PRIOR_TEXTS * share) / (used + PRIOR_TEXTS) / share) * (np.abs(surprise) > LEAST_SURPRISE)
    random = np.random.default_rng(seed)
    vectors = np.column_stack((known, random.normal(0, 0.01, (1 << BUCKET_BITS, DIMENSIONS - 1)))).astype(np.float32)
    softmax = np.array([[-0.5, 0.5]] * DIMENSIONS)
    biases = np.array([-bias / 2, bias / 2])
    target = np.eye(2)[toxic]
    for _ in range(rounds):
        means = np.concatenate([np.stack([np.bincount(docs, values * vectors[buckets, d], span.stop - span.start) for d in range(DIMENSIONS)], 1) for span, docs, buckets, values in parts])
        for _ in range(SOFTMAX_STEPS):
            logits = means @ softmax + biases
            chances = np.exp(logits - logits.max(1, keepdims=True))
            error = (chances / chances.sum(1, keepdims=True) - target) / len(toxic)
            softmax -= rate * means.T @ error
            biases -= rate * error.sum(0)
        back = (error @ softmax.T).astype(np.float32)
        slopes = np.zeros((1 << BUCKET_BITS, DIMENSIONS))
        for span, docs, buckets, values in parts:
            for d in range(DIMENSIONS):
                slopes[:, d] += np.bincount(buckets, values * back[span][docs, d], 1 << BUCKET_BITS)
        vectors -= (vector_rate * slopes / max(np.abs(slopes).max(), 1e-12)).astype(np.float32)
    return Model(vectors @ (softmax[:, 1] - softmax[:, 0]), float(biases[1] - biases[0]))


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """A model of a sample of the labelled texts: ``TRAIN_TOXIC`` toxic and ``TRAIN_CLEAN`` other ones at most, chosen by a hash of their id.

    ``labels`` has doc_id and toxic; null labels don't count, and an id with
    both labels is toxic.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = [known.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for toxic, most in ((1, TRAIN_TOXIC), (0, TRAIN_CLEAN))]
    sample = F.broadcast(chosen[0].unionByName(chosen[1]))
    rows = docs.select("doc_id", "text").join(sample, "doc_id").select("doc_id", "text", "toxic").toArrow().sort_by("doc_id").combine_chunks()
    texts = rows["text"].combine_chunks()
    return fit(texts.cast(pa.string()) if isinstance(texts, pa.Array) else pa.array([], pa.string()), rows["toxic"].to_numpy().astype(np.int64))


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) for every row of ``docs``: how likely its whole text is toxic. Null and empty texts get the model's bias."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, starts in text_slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(model.scores(data, starts))], ["doc_id", "score"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(score, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """How toxic every document is, by a model that has seen no label of the held-out third."""
    docs, labels = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    scored = score_texts(docs, train(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
