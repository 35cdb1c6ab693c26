"""Finds stretches of text that repeat themselves, whatever the length of what is repeated.

A run is a stretch of words with a smallest period, at least twice as long as
that, which no neighbouring word extends. The words of a slice of texts are
recompressed: by turns, blocks of one symbol and pairs of a left and a right
symbol become new symbols, until no symbol repeats. Equal stretches are cut
alike but for their ends, so how far two places agree is found by climbing
these levels and coming down again, in as many steps as there are levels.

A run with period q holds q neighbouring words or more that equal the word q
places on, and so one at a multiple of q. Only those places are tried, for all
periods about n log n in a text of n words. Symbols stand for exact words and
exact pairs, so nothing rests on hashes. A task holds one slice of texts at a
time, or one text if that is longer.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.text_arrays import text_slices

LEAST_WORDS = 12
_TRIED_AT_ONCE = 1 << 20


class Level(NamedTuple):
    """One step of the grammar: symbols, and how they become those of the next level."""

    symbols: np.ndarray
    above: np.ndarray  # the next level's symbol that each belongs to
    starts: np.ndarray  # where each of the next level's symbols starts
    skip: np.ndarray  # symbols to compare before both places surely start a symbol of the next level
    block: np.ndarray  # symbols to pass where two places agree here but not above

    def mirrored(self, skip: np.ndarray, block: np.ndarray) -> Level:
        """The same step read from right to left."""
        ends = np.append(self.starts[1:], len(self.symbols)) - 1
        return Level(self.symbols[::-1], (len(self.starts) - 1 - self.above)[::-1], (len(self.symbols) - 1 - ends)[::-1], skip[::-1], block[::-1])


def _named(keys: np.ndarray) -> tuple[np.ndarray, int]:
    """Keys as numbers from 0, equal for equal keys, and how many there are."""
    found = pa.array(keys).dictionary_encode()
    return found.indices.to_numpy().astype(np.int64), len(found.dictionary)


def recompress(symbols: np.ndarray) -> tuple[list[Level], list[Level]]:
    """The levels of the grammar, for reading to the right and to the left. Both ends of ``symbols`` must be unique."""
    right, left = [], []
    symbols, distinct = _named(symbols)
    dealt = np.random.default_rng(12)
    while distinct < len(symbols):
        places = np.arange(len(symbols))
        new = np.concatenate(([True], symbols[1:] != symbols[:-1]))
        if not new.all():
            starts = np.flatnonzero(new)
            lengths = np.diff(starts, append=len(symbols))
            above = np.cumsum(new) - 1
            behind = places - starts[above] + 1
            ahead = lengths[above] - behind + 1
            level = Level(symbols, above, starts, ahead, ahead)
            names, distinct = _named(symbols[starts] * (lengths.max() + 1) + lengths)
        else:
            first = dealt.random(distinct) < 0.5
            opens = first[symbols]
            paired = np.concatenate(([False], opens[:-1] & ~opens[1:]))
            starts, above = np.flatnonzero(~paired), np.cumsum(~paired) - 1
            one = np.ones(len(symbols), np.int64)
            level, behind = Level(symbols, above, starts, (~opens).astype(np.int64), one), one
            second = np.append(symbols[1:] + 1, 0)[starts] * np.append(paired[1:], False)[starts]
            names, distinct = _named(symbols[starts] * (distinct + 1) + second)
        right.append(level)
        left.append(level.mirrored(behind if level.skip is level.block else opens.astype(np.int64), behind))
        symbols = names
    nothing = np.empty(0, np.int64)
    right.append(Level(symbols, symbols, nothing, np.zeros_like(symbols), nothing))
    left.append(Level(symbols[::-1], symbols, nothing, np.zeros_like(symbols), nothing))
    return right, left


def common_lengths(levels: list[Level], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols agree from places ``a`` and ``b`` on, for each pair of different places."""
    end_a, end_b, height = a.copy(), b.copy(), np.zeros(len(a), np.int64)
    climbing, at_a, at_b = np.arange(len(a)), a, b
    for number, level in enumerate(levels):
        step = np.where(level.symbols[at_a] == level.symbols[at_b], np.minimum(level.skip[at_a], level.skip[at_b]), 0)
        at_a, at_b = at_a + step, at_b + step
        equal = level.symbols[at_a] == level.symbols[at_b]
        done = climbing[~equal]
        end_a[done], end_b[done], height[done] = at_a[~equal], at_b[~equal], number
        climbing, at_a, at_b = climbing[equal], level.above[at_a[equal]], level.above[at_b[equal]]
        if not len(climbing):
            break
    for number in range(int(height.max(initial=0)), 0, -1):
        level, coming = levels[number - 1], np.flatnonzero(height >= number)
        at_a, at_b = level.starts[end_a[coming]], level.starts[end_b[coming]]
        step = np.where(level.symbols[at_a] == level.symbols[at_b], np.minimum(level.block[at_a], level.block[at_b]), 0)
        end_a[coming], end_b[coming] = at_a + step, at_b + step
    return end_a - a


def _tried_places(sizes: np.ndarray, begins: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(place, period) for each period of each text and every place where a run with that period must show."""
    periods = np.where(sizes >= LEAST_WORDS, sizes // 2, 0)
    text = np.repeat(np.arange(len(sizes)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    grid = np.maximum(period, LEAST_WORDS - period)
    tried = (sizes[text] - 1 - period) // grid + 1
    upto = np.cumsum(tried)
    first = 0
    while first < len(text):
        last = max(first + 1, int(np.searchsorted(upto, (upto[first - 1] if first else 0) + _TRIED_AT_ONCE, "right")))
        some = slice(first, last)
        number = np.arange(tried[some].sum()) - np.repeat(np.cumsum(tried[some]) - tried[some], tried[some])
        yield np.repeat(begins[text[some]], tried[some]) + number * np.repeat(grid[some], tried[some]), np.repeat(period[some], tried[some])
        first = last


def runs(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """(text, start, length, period) of every run, by text, start and period. ``words`` has a number for each word, ``sizes`` the texts' lengths."""
    texts = len(sizes)
    ends = np.cumsum(sizes)
    begins = ends - sizes + np.arange(texts) + 1
    symbols = np.insert(words + texts + 1, np.concatenate(([0], ends)), np.arange(texts + 1))  # a symbol of its own on both sides of each text
    right, left = recompress(symbols)
    found = [np.empty((3, 0), np.int64)]
    for places, periods in _tried_places(sizes, begins):
        equal = symbols[places] == symbols[places + periods]
        places, periods = places[equal], periods[equal]
        ahead = common_lengths(right, places, places + periods)
        behind = common_lengths(left, len(symbols) - places, len(symbols) - places - periods)
        lengths = ahead + behind + periods
        long = lengths >= np.maximum(LEAST_WORDS, 2 * periods)
        found.append(np.stack([(places - behind)[long], lengths[long], periods[long]]))
    starts, lengths, periods = np.concatenate(found, axis=1)
    order = np.lexsort((periods, lengths, starts))
    starts, lengths, periods = starts[order], lengths[order], periods[order]
    smallest = np.concatenate(([True], (starts[1:] != starts[:-1]) | (lengths[1:] != lengths[:-1])))[: len(starts)]
    starts, lengths, periods = starts[smallest], lengths[smallest], periods[smallest]
    text = np.searchsorted(begins, starts, "right") - 1
    order = np.lexsort((periods, starts))
    return np.stack([text, starts - begins[text], lengths, periods])[:, order]


def periodic_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, runs, collapsed) for every row: the runs of its text in words, and the text with one period left of each.

    Words lie between ASCII white space; a run has 12 of them at least. Runs
    have start (from 0), length and period, and are sorted by start, then
    period. ``collapsed`` joins the words left by one space. Null and empty
    texts have no runs and an empty text; repeated rows are treated each.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, starts in text_slices(batch, "text"):
                raw = data.tobytes()
                texts = [raw[a:b].split() for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True)]
                sizes = np.array([len(text) for text in texts])
                words, _ = _named([word for text in texts for word in text]) if sizes.any() else (np.empty(0, np.int64), 0)
                of, begins, lengths, periods = runs(words, sizes)
                firsts = (np.cumsum(sizes) - sizes)[of] + begins
                cut = np.zeros(len(words) + 1, np.int64)
                np.add.at(cut, firsts + periods, 1)
                np.add.at(cut, firsts + lengths, -1)
                kept, at, collapsed = np.cumsum(cut) == 0, 0, []
                shortened = np.bincount(of, minlength=len(texts)) > 0
                for text, has_runs in zip(texts, shortened.tolist(), strict=True):
                    collapsed.append(b" ".join(compress(text, kept[at : at + len(text)].tolist()) if has_runs else text).decode())
                    at += len(text)
                offsets = np.concatenate(([0], np.cumsum(np.bincount(of, minlength=len(texts))))).astype(np.int32)
                found = pa.StructArray.from_arrays([pa.array(begins), pa.array(lengths), pa.array(periods)], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets), found), pa.array(collapsed, pa.string())], ["doc_id", "runs", "collapsed"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(find, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, runs array<struct<start bigint, length bigint, period bigint>>, collapsed string")


def run_digests(found: DataFrame) -> DataFrame:
    """One row for each of ``periodic_runs``: how many runs, the longest one, and digests of all runs and of the text left."""
    longest = F.expr("array_max(transform(runs, run -> struct(run.length as length, -run.start as start, -run.period as period)))")
    lines = F.expr("array_join(transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || '\n'), '')")
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("longest.start")).alias("start"), F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
