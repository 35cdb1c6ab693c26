"""Groups of near copies against a comparison of all pairs, and which documents stay. The texts are made up for the test."""

import random

from strata.llm import jaccard_join


def shingles(text):
    words = ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in word) for word in (text or "").encode().decode().split()]
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def changed(words, share, chance):
    return [word if chance.random() > share else f"x{chance.random()}" for word in words]


def corpus():
    chance, texts = random.Random(8), []
    passage = [f"p{k}" for k in range(60)]
    for length in (3, 8, 30, 70, 150, 600):
        base = [f"w{length}.{chance.randrange(5000)}" for _ in range(length)]
        texts += [base, base, *(changed(base, share, chance) for share in (0.005, 0.01, 0.02, 0.03, 0.04) for _ in range(4))]
    texts += [[*passage, *(f"own{n}.{k}" for k in range(n % 30))] for n in range(40)]
    return [" ".join(text) for text in texts] + [None, "", " \n", "A b", "a  B"]


def test_groups_equal_those_of_all_pairs(spark):
    texts = corpus()
    sets, group = [shingles(text) for text in texts], list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if own == high else own for own in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_copies(docs).collect()}
    assert found == {k: (len(sets[k]), group[k]) for k in range(len(texts))}


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{k}" for k in range(80))
    rows = [(1, text, "a", 1), (1, text, "a", 1), (2, text + " more", "b", 2), (3, "other words", None, 3), (None, "no id", None, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept_id string, count int")
    kept = jaccard_join.drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted([rows[0], rows[3], rows[4]], key=repr)
