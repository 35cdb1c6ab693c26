"""Packing of whole documents: nothing is lost or cut without need, and few windows are used."""

import random
import zlib

import numpy as np
import pytest

from strata.llm import best_fit_packing, packing

WINDOW = best_fit_packing.WINDOW


def lengths(*pairs):
    found = np.zeros(WINDOW + 1, np.int64)
    for length, number in pairs:
        found[length] += number
    return found


def windows_one_by_one(pieces):
    """How many windows best fit takes when the longest piece comes first."""
    rooms = []
    for length in sorted(pieces, reverse=True):
        fitting = [room for room in rooms if room >= length]
        if fitting:
            rooms.remove(min(fitting))
        rooms.append(min(fitting, default=WINDOW) - length)
    return len(rooms)


@pytest.mark.parametrize(("pieces", "fewest"), [
    (lengths(), 0),
    (lengths((WINDOW, 7)), 7),
    (lengths((1, 5000)), 3),
    (lengths((600, 1000), (700, 1000), (748, 1000)), 1000),
    (lengths((1025, 10)), 10),
    (lengths(*((n, 3) for n in range(300, 900))), 533),
])
def test_few_windows(pieces, fewest):
    plan = best_fit_packing.plan_windows(pieces)
    assert (sum((windows * lengths(*content) for windows, content in plan), lengths()) == pieces).all()
    assert all(sum(length * each for length, each in content) <= WINDOW for _, content in plan)
    assert fewest <= sum(windows for windows, _ in plan) <= 1.01 * fewest


def test_configurations_are_optimal():
    found = best_fit_packing.configurations(np.array([1024, 512]), np.array([10.0, 20.0]))
    assert sum(windows for windows, _ in found) == 10


def test_documents_are_packed_whole(spark):
    chance = random.Random(6)
    texts = [" ".join(chance.choices(["ale", "iro", "Usk!", "énd", "12", "can't"], k=chance.choice([0, 3, 40, 300, 900, 5000]))) for _ in range(120)]
    rows = [(k, text, 7) for k, text in enumerate([*texts, None, "", "  "])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, piece int").repartition(4)
    tokenizer = packing._encoder(packing.read_tokenizer()).tokenizer
    ids = {k: np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4") for k, text, _ in rows}
    pieces = best_fit_packing.pack_whole(best_fit_packing.stored(best_fit_packing.cut_documents(docs, packing.read_tokenizer()), "pieces")).collect()
    assert sorted((r.doc_id, r.piece, r.start, r.length) for r in pieces) == [(k, n, n * WINDOW, min(WINDOW, len(own) - n * WINDOW)) for k, own in ids.items() for n in range(-(-len(own) // WINDOW))]
    ends = {}
    for row in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert row.ids_crc32 == zlib.crc32(ids[row.doc_id][row.start : row.start + row.length].tobytes())
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values()) <= WINDOW and len(ends) <= windows_one_by_one(r.length for r in pieces)


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c")], "doc_id long, text string")
    for table, expected in ((docs, [(0, 3), (3, 3), (6, 2)]), (docs.limit(0), [])):
        pieces = best_fit_packing.stored(best_fit_packing.cut_documents(table, packing.read_tokenizer()), "pieces")
        assert sorted((r.offset, r.length) for r in best_fit_packing.pack_whole(pieces).collect()) == expected
