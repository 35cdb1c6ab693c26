"""Packs whole documents into as few training sequences as possible.

Only how many pieces there are of each length decides how to pack them, at most
2048 numbers whatever the size of the corpus. The plan is made from those
numbers by linear grouping. Pieces longer than an eighth of a window are sorted
and cut into groups of equally many, and lengths are rounded up to their
group's longest. For so few sizes, the best mix of configurations (how many
pieces of which size share a window) is a small linear program. Actual lengths
then take the place of rounded ones, and what is left, short pieces above all,
goes where it fits best, longest first. Windows that rounding leaves too empty
are taken apart for that as well.

Windows filled alike are planned together, so the plan is small too. Pieces of
one length are numbered across the corpus; a piece finds its window by its
number alone, without another shuffle of the documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.packing import _encoder, read_tokenizer
from strata.llm.storage import stored
from strata.llm.text_arrays import text_slices

END_ID = 0
WINDOW = 2048
GROUPS = 48
SHORT = WINDOW // 8
SLACKS = (WINDOW, 128, 32, 8, 2, 0)
_LEAST_GAIN = 1e-7
_PIVOTS = 2000
_PIECES = "piece int, start bigint, length bigint, ids_crc32 bigint"


def cut_documents(docs: DataFrame, definition: str) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, task, nth): every document's token ids with the end id, cut only where they exceed a window.

    ``nth`` numbers the pieces of one length within a task.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end, task = _encoder(definition), END_ID.to_bytes(4, "little"), TaskContext.get().partitionId()
        seen = [0] * (WINDOW + 1)
        for batch in batches:
            for rows, data, starts in text_slices(batch, "text"):
                raw, out = data.tobytes(), []
                for row, (a, b) in enumerate(zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True)):
                    ids = memoryview(encoder.encode(raw[a:b]) + end)
                    for piece, at in enumerate(range(0, len(ids), 4 * WINDOW)):
                        own = ids[at : at + 4 * WINDOW]
                        length = len(own) // 4
                        out.append((row, piece, piece * WINDOW, length, zlib.crc32(own), task, seen[length]))
                        seen[length] += 1
                row, piece, *numbers = zip(*out, strict=True)
                yield pa.RecordBatch.from_arrays([rows.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), *(pa.array(n, pa.int64()) for n in numbers)], ["doc_id", *names])

    names = ["piece", "start", "length", "ids_crc32", "task", "nth"]
    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(cut, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {_PIECES}, task bigint, nth bigint")


def _best_configuration(sizes: np.ndarray, worth: np.ndarray) -> tuple[float, np.ndarray]:
    """The most valuable set of pieces that fits a window, as how many of each size."""
    best, chosen = np.zeros(WINDOW + 1), []
    for size, value in zip(sizes.tolist(), worth.tolist(), strict=True):
        with_size, copies = best.copy(), np.zeros(WINDOW + 1, np.int64)
        for number in range(1, WINDOW // size + 1 if value > 0 else 0):
            total = best[: WINDOW + 1 - number * size] + number * value
            better = np.flatnonzero(total > with_size[number * size :]) + number * size
            with_size[better], copies[better] = total[better - number * size], number
        chosen.append(copies)
        best = with_size
    room, counts = WINDOW, np.zeros(len(sizes), np.int64)
    for k in range(len(sizes) - 1, -1, -1):
        counts[k] = chosen[k][room]
        room -= counts[k] * sizes[k]
    return float(best[WINDOW]), counts


def configurations(sizes: np.ndarray, demand: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """(windows, how many pieces of each size) by the linear program with the fewest windows, rounded down."""
    basis = np.diag(WINDOW // sizes).astype(float)
    for _ in range(_PIVOTS):
        value, counts = _best_configuration(sizes, np.linalg.solve(basis.T, np.ones(len(sizes))))
        if value <= 1 + _LEAST_GAIN:
            break
        used, change = np.linalg.solve(basis, demand), np.linalg.solve(basis, counts)
        limits = np.where(change > 1e-9, used / np.where(change > 1e-9, change, 1), np.inf)
        basis[:, limits.argmin()] = counts
    windows = np.floor(np.linalg.solve(basis, demand) + 1e-6).astype(np.int64)
    return [(int(n), basis[:, k].astype(np.int64)) for k, n in enumerate(windows) if n > 0]


def _take(left: np.ndarray, longest: int, number: int) -> list[tuple[int, int]]:
    """The ``number`` longest pieces up to ``longest`` as (length, how many), taken out of ``left``."""
    taken, length = [], longest
    while number:
        some = min(number, int(left[length]))
        if some:
            taken.append((length, some))
            left[length] -= some
            number -= some
        length -= 1
    return taken


def _grouped_windows(left: np.ndarray) -> Iterator[tuple[int, list[int]]]:
    """Windows for the long pieces in ``left``, which are taken out: (how many windows, the lengths in each)."""
    long = np.arange(WINDOW, SHORT, -1)
    upto = np.cumsum(left[long])
    if not upto[-1]:
        return
    firsts = np.unique(np.searchsorted(upto, np.arange(GROUPS) * upto[-1] // GROUPS, "right"))
    sizes = long[firsts]
    demand = np.diff(np.concatenate(([0], upto))[firsts], append=upto[-1])
    for windows, counts in configurations(sizes, demand):
        slots = [_take(left, int(size), windows) for size, count in zip(sizes, counts, strict=True) for _ in range(count)]
        ends = sorted({int(end) for slot in slots for end in np.cumsum([n for _, n in slot])})
        for start, end in zip([0, *ends[:-1]], ends, strict=True):
            yield end - start, [slot[int(np.searchsorted(np.cumsum([n for _, n in slot]), start, "right"))][0] for slot in slots]


def _filled(left: np.ndarray, grouped: list[tuple[int, list[int]]], slack: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """``grouped`` windows with at most ``slack`` tokens free, filled up with all other pieces by best fit, longest first."""
    left, rooms = left.copy(), [[] for _ in range(WINDOW + 1)]
    for windows, found in grouped:
        if WINDOW - sum(found) <= slack:
            rooms[WINDOW - sum(found)].append((windows, [(length, 1) for length in found]))
            np.subtract.at(left, found, windows)
    free = np.array([len(room) > 0 for room in rooms])
    free[WINDOW] = True
    for length in range(WINDOW, 0, -1):
        number = int(left[length])
        while number:
            room = length + int(free[length:].argmax())
            windows, content = rooms[room].pop() if rooms[room] else (number, [])
            each = min(room // length, number)
            filled = min(windows, number // each)
            if windows > filled and content:
                rooms[room].append((windows - filled, content))
            free[room] = room == WINDOW or len(rooms[room]) > 0
            rooms[room - each * length].append((filled, [*content, (length, each)]))
            free[room - each * length] = True
            number -= filled * each
    return [windows for room in rooms for windows in room]


def plan_windows(lengths: np.ndarray) -> list[tuple[int, list[tuple[int, int]]]]:
    """How to fill windows with ``lengths[n]`` pieces of n tokens: (how many windows, [(length, how many in each)]).

    Rounding leaves some windows with room that no piece fits. They are taken
    apart again where that saves windows.
    """
    grouped = list(_grouped_windows(lengths.copy()))
    return min((_filled(lengths, grouped, slack) for slack in SLACKS), key=lambda plan: sum(windows for windows, _ in plan))


def _places(plan: list[tuple[int, list[tuple[int, int]]]]) -> np.ndarray:
    """Where pieces go, by length and number: (length, first number, pieces in each window, first window, offset), sorted."""
    seen, rows, window = np.zeros(WINDOW + 1, np.int64), [], 0
    for windows, content in plan:
        offset = 0
        for length, each in content:
            rows.append((length, seen[length], each, window, offset))
            seen[length] += windows * each
            offset += length * each
        window += windows
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack_whole(pieces: DataFrame) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, sequence_id, offset) for every row of ``pieces``, which comes from ``cut_documents`` and is stored.

    Sequences hold 2048 tokens at most. Null texts count as empty and have the
    end id alone; repeated rows are packed each.
    """
    tasks = pieces.groupBy("task", "length").agg(F.count("*").alias("pieces"))
    before = tasks.selectExpr("task", "length", "sum(pieces) over (partition by length order by task) - pieces as before")
    lengths = np.zeros(WINDOW + 1, np.int64)
    for length, number in pieces.groupBy("length").count().collect():
        lengths[length] = number
    places = _places(plan_windows(lengths))
    keys = (places[:, 0] << 48) + places[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = batch.column("length").to_numpy(), batch.column("number").to_numpy()
            _, first, each, window, offset = places[np.searchsorted(keys, (length << 48) + number, "right") - 1].T
            window, offset = window + (number - first) // each, offset + (number - first) % each * length
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(window), pa.array(offset)], [*batch.schema.names[:-1], "sequence_id", "offset"])

    numbered = pieces.join(before, ["task", "length"]).selectExpr("doc_id", "piece", "start", "length", "ids_crc32", "before + nth as number")
    return numbered.mapInArrow(place, f"doc_id {pieces.schema['doc_id'].dataType.simpleString()}, {_PIECES}, sequence_id bigint, offset bigint")


def document_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Every document in a training sequence of 2048 tokens, whole if it fits one."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return pack_whole(stored(cut_documents(docs, read_tokenizer()), "document-pieces"))
