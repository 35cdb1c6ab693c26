"""Periodic runs against a search that tries every period at every word."""

import random

import numpy as np

from strata.llm import periodic_runs


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(12, 2 * period):
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def repeating_texts(count, seed):
    chance, texts = random.Random(seed), []
    for _ in range(count):
        text = [str(chance.randrange(chance.choice([1, 2, 3, 9]))) for _ in range(chance.randint(0, 70))]
        if text and chance.random() < 0.6:
            period = chance.randint(1, len(text))
            text = (text[:period] * 20)[: chance.randint(0, 150)] + text
        texts.append(text)
    return texts


def test_runs_equal_those_of_a_plain_search():
    for seed in range(60):
        texts = repeating_texts(5, seed)
        words = np.array([int(word) for text in texts for word in text], np.int64)
        found = periodic_runs.runs(words, np.array([len(text) for text in texts]))
        assert [tuple(run) for run in found.T.tolist()] == [(k, *run) for k, text in enumerate(texts) for run in plain_runs(text)]


def test_common_lengths_both_ways():
    symbols = np.array([-1, *([1, 2] * 9), 3, *([1, 2] * 9), 4, *[5] * 20, -2])
    right, left = periodic_runs.recompress(symbols)
    a, b = (pair.ravel() for pair in np.meshgrid(np.arange(1, 58), np.arange(1, 58)))
    a, b = a[a != b], b[a != b]

    def agree(a, b, step):
        n = 0
        while symbols[a + n * step] == symbols[b + n * step]:
            n += 1
        return n

    assert periodic_runs.common_lengths(right, a, b).tolist() == [agree(x, y, 1) for x, y in zip(a, b, strict=True)]
    last = len(symbols) - 1
    assert periodic_runs.common_lengths(left, last - a, last - b).tolist() == [agree(x, y, -1) for x, y in zip(a, b, strict=True)]


def test_texts_keep_one_period_of_each_run(spark):
    texts = [" ".join(text) for text in repeating_texts(40, 99)] + ["a  b\n" * 9 + "c", "é" * 30, "A a " * 3 + "A a", "", None, " ".join(["x"] * 5000)]
    rows = [(k, text, "kept") for k, text in enumerate([*texts, texts[0]])]
    docs = spark.createDataFrame([*rows, (None, "a b " * 8, None)], "doc_id long, text string, runs string").repartition(3)
    expected = {}
    for key, text, _ in [*rows, (None, "a b " * 8, None)]:
        words = (text or "").split()
        found = plain_runs(words) if len(words) < 5000 else [(0, 5000, 1)]
        gone = {place for start, length, period in found for place in range(start + period, start + length)}
        expected[key] = found, " ".join(word for place, word in enumerate(words) if place not in gone)
    found = periodic_runs.periodic_runs(docs).collect()
    assert len(found) == len(rows) + 1
    assert {r.doc_id: ([tuple(run) for run in r.runs], r.collapsed) for r in found} == expected


def test_digests(spark):
    docs = spark.createDataFrame([(1, "a b " * 7 + "c " * 14), (2, None)], "doc_id long, text string")
    first, second = periodic_runs.run_digests(periodic_runs.periodic_runs(docs)).orderBy("doc_id").collect()
    assert first[:6] == (1, 2, 0, 14, 2, 7000) and second[:6] == (2, 0, None, None, None, None)
    assert spark.sql("select sha2('0,14,2\n14,14,1\n', 256), sha2('a b c', 256)").first() == first[6:]
    assert second[6] == second[7] == spark.sql("select sha2('', 256)").first()[0]
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0
