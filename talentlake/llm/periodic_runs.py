"""Stretches of a text that repeat themselves, such as a phrase said over and over.

A run is a longest stretch of words in which each word equals the one
``period`` words before. A run holds a block of words at a multiple of its
length, for a length that is a power of two, and the same block again one
period later. So each such block is searched for in a window after it: its
occurrences are an interval of the suffix array, and a wavelet tree over that
array gives the next occurrence from a place on. Three occurrences or more in
a window form an arithmetic progression, of which only the ends, and the
members that fit, can be periods. Every candidate is then extended to both
sides as far as the words agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import BASE, Words, gram_hashes, mixed, slices, split, word_hashes

LEAST_WORDS = 12
NOWHERE = 1 << 60


class RepeatedBlocks:
    """Equal stretches of a row of symbols.

    ``levels[k][i]`` is equal for places ``i`` that start the same ``2 ** k``
    symbols: the first index, in the suffix array, of the suffixes that start
    so. The last level tells all places apart. ``keys`` are the symbols of all
    rows, none of them in two rows, and ``first`` each row's first one and the
    end. Each row ends with one more symbol of its own, so nothing crosses it.
    """

    def __init__(self, keys: np.ndarray, first: np.ndarray):
        rows = len(first) - 1
        row = np.repeat(np.arange(rows), np.diff(first))
        self.size = len(keys) + rows
        self.row_ends = first[1:] + np.arange(rows)
        self.row_starts = np.concatenate([[0], self.row_ends[:-1] + 1])[:rows]
        order = np.argsort(keys)
        level = np.empty(self.size, np.int64)
        level[order + row[order]] = run_heads(keys[order])
        level[self.row_ends] = len(keys) + np.arange(rows)
        self.levels = [level]
        length, active = 1, np.flatnonzero(self.sizes(0)[level] > 1)
        while len(active):
            key = level[active] * self.size + level[active + length]
            order = np.argsort(key)
            key, active = key[order], active[order]
            heads = run_heads(key)
            level = level.copy()
            level[active] += heads - run_heads(key // self.size)
            self.levels.append(level)
            active = active[np.bincount(heads, minlength=len(heads))[heads] > 1]
            length *= 2

    def sizes(self, k: int) -> np.ndarray:
        """Number of places of each class of a level, at the class's value."""
        return np.bincount(self.levels[k], minlength=self.size)

    def suffix_array(self) -> np.ndarray:
        places = np.empty(self.size, np.int64)
        places[self.levels[-1]] = np.arange(self.size)
        return places

    def forward(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols agree from ``a`` and from ``b`` on (``a`` < ``b``)."""
        far = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.levels))):
            far += (self.levels[k][a + far] == self.levels[k][b + far]).astype(np.int64) << k
        return far

    def backward(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols agree before ``a`` and before ``b`` (``a`` < ``b``)."""
        far = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.levels))):
            x, y = a - far - (1 << k), b - far - (1 << k)
            far += ((x >= 0) & (self.levels[k][np.maximum(x, 0)] == self.levels[k][np.maximum(y, 0)])).astype(np.int64) << k
        return far


def run_heads(values: np.ndarray) -> np.ndarray:
    """For each of the sorted ``values`` the index of the first equal one."""
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    return np.maximum.accumulate(np.where(new, np.arange(len(values)), 0))


class WaveletTree:
    """Finds the smallest value from a bound on, in any part of a row of distinct numbers."""

    def __init__(self, values: np.ndarray):
        self.size = len(values)
        self.bits = max(1, (self.size - 1).bit_length())
        self.zeros = []
        for bit in reversed(range(self.bits)):
            one = (values >> bit & 1).astype(bool)
            zeros = np.zeros(self.size + 1, np.int32)
            np.cumsum(~one, out=zeros[1:])
            self.zeros.append(zeros)
            values = np.concatenate([values[~one], values[one]])

    def successor(self, low: np.ndarray, high: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The smallest of ``values[low:high]`` that is at least ``least``, or ``NOWHERE``."""
        rank, a, b = np.zeros(len(low), np.int64), low, high
        for bit, zeros in zip(reversed(range(self.bits)), self.zeros):
            one, x, y = least >> bit & 1 == 1, zeros[a], zeros[b]
            rank += np.where(one, y - x, 0)
            a, b = np.where(one, zeros[-1] + a - x, x), np.where(one, zeros[-1] + b - y, y)
        found = (rank < high - low) & (least < self.size)
        value, a, b = np.zeros(len(low), np.int64), low, high
        for bit, zeros in zip(reversed(range(self.bits)), self.zeros):
            x, y = zeros[a], zeros[b]
            one = rank >= y - x
            rank = rank - np.where(one, y - x, 0)
            value |= one.astype(np.int64) << bit
            a, b = np.where(one, zeros[-1] + a - x, x), np.where(one, zeros[-1] + b - y, y)
        return np.where(found, value, NOWHERE)


def period_windows(least: int, longest: int) -> Iterator[tuple[int, int, int]]:
    """(k, first, last): a run of ``least`` words or more with a period from ``first`` to
    ``last`` repeats one of the blocks of ``2 ** k`` words. No window is longer than its blocks."""
    first = 1
    while first <= longest:
        # So many places of the run have their word again one period on; half of them hold a block.
        k = (max(least - first, first) + 1).bit_length() - 2
        last = first
        while last < longest and last - first < (1 << k) - 1 and (max(least - last - 1, last + 1) + 1).bit_length() - 2 == k:
            last += 1
        yield k, first, last
        first = last + 1


def candidate_periods(blocks: RepeatedBlocks, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods, among them for every run its period at a place inside its first period or later."""
    found = [(np.zeros(0, np.int64),) * 2]
    tree = None
    for k, first, last in period_windows(least, int((blocks.row_ends - blocks.row_starts).max(initial=0)) // 2):
        if k >= len(blocks.levels):
            break
        place = np.arange(0, blocks.size, 1 << k)
        low = blocks.levels[k][place]
        count = blocks.sizes(k)[low]
        place, low, high = place[count > 1], low[count > 1], (low + count)[count > 1]
        if not len(place):
            continue
        tree = tree or WaveletTree(blocks.suffix_array())
        one = tree.successor(low, high, place + first)
        near = one <= place + last
        place, low, high, one = place[near], low[near], high[near], one[near]
        two = tree.successor(low, high, one + 1)
        three = tree.successor(low, high, two + 1)
        many = three <= place + last
        found.append((place[~many], (one - place)[~many]))
        pair = ~many & (two <= place + last)
        found.append((place[pair], (two - place)[pair]))

        place, one, step = place[many], one[many], (two - one)[many]
        # The stretches in which the block and its first occurrence go on with the block's own period.
        begin, end = place - blocks.backward(place, place + step), place + step + blocks.forward(place, place + step)
        begin_, end_ = one - blocks.backward(one, one + step), one + step + blocks.forward(one, one + step)
        apart = begin != begin_
        # Only periods shorter than a block can be the block's own.
        own = (step >= first) & (step <= last)
        found.append((place[own], step[own]))
        for period in (begin_ - begin, end_ - end):
            fits = apart & (period >= first) & (period <= last)
            found.append((place[fits], period[fits]))
        # Stretches that touch: every member of the progression that both of them hold whole.
        most = np.minimum.reduce([np.full(len(place), last), end - begin, end_ - begin_, (end_ - begin) // 2])
        members = np.where(apart & (end >= begin_), np.maximum((most - (one - place)) // np.maximum(step, 1) + 1, 0), 0)
        number = np.arange(members.sum()) - np.repeat(np.cumsum(members) - members, members)
        found.append((np.repeat(place, members), np.repeat(one - place, members) + number * np.repeat(step, members)))
    return tuple(map(np.concatenate, zip(*found)))


def runs_of(words: Words, least: int = LEAST_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, first word in the row, length and smallest period of all runs of at least ``least`` words and two periods."""
    own = words.rows()
    keys = mixed(word_hashes(words) + (own.astype(np.uint64) + np.uint64(1)) * BASE)
    # In a run, half of ``least`` words at least stand again one period on: most texts have no such words.
    grams = gram_hashes(keys, (least + 1) // 2)
    order = np.argsort(grams)
    again = order[1:][grams[order[1:]] == grams[order[:-1]]]
    rows = np.unique(own[again])
    inside = np.zeros(len(words.first) - 1, bool)
    inside[rows] = True
    blocks = RepeatedBlocks(keys[inside[own]], np.concatenate([[0], np.cumsum(np.diff(words.first)[rows])]))
    place, period = candidate_periods(blocks, least)
    if len(place):
        # One place in so many words stands for all that would be extended to the same run.
        place, period = np.unique(np.stack([place, period]), axis=1)
    begin = place - blocks.backward(place, place + period)
    end = place + period + blocks.forward(place, place + period)
    long = end - begin >= np.maximum(least, 2 * period)
    begin, end, period = begin[long], end[long], period[long]
    order = np.lexsort((period, end, begin))
    begin, end, period = begin[order], end[order], period[order]
    new = np.ones(len(begin), bool)
    new[1:] = (begin[1:] != begin[:-1]) | (end[1:] != end[:-1])
    begin, end, period = begin[new], end[new], period[new]
    order = np.lexsort((period, begin))
    begin, end, period = begin[order], end[order], period[order]
    row = np.searchsorted(blocks.row_ends, begin)
    return rows[row], begin - blocks.row_starts[row], end - begin, period


def kept_text(words: Words, offsets: np.ndarray, keep: np.ndarray) -> pa.Array:
    """Each row's kept words, joined by one space."""
    row = words.rows()
    kept = np.flatnonzero(keep)
    more = np.zeros(len(kept), bool)
    more[:-1] = row[kept[1:]] == row[kept[:-1]]
    change = np.zeros(len(words.data) + 2, np.int32)
    np.add.at(change, words.starts[kept], 1)
    # The white space after a word stays if another kept word follows.
    np.add.at(change, words.ends[kept] + more, -1)
    inside = np.cumsum(change[:-2]) > 0
    data = words.data.copy()
    data[words.ends[kept[more]]] = 32
    lengths = np.concatenate([[0], np.cumsum(inside)])[offsets]
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(lengths.astype(np.int64).tobytes()),
                                            pa.py_buffer(data[inside].tobytes())).cast(pa.string())


RUNS = "array<struct<start:long,length:long,period:long>>"


def find_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` and ``collapsed`` for each row of ``docs`` (``doc_id``, ``text``).

    Words are what stands between white space. ``runs`` lists every longest
    stretch of at least ``least`` words and two periods with its first word
    (from 0), length and smallest period, by start and period. ``collapsed`` is
    the text with only the first period of each run: words joined by one space.
    NULL and empty texts have no words and no runs; repeated rows each give a
    row; other columns are ignored. A text is handled whole, in memory that
    grows with its own length.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in slices(batch.column("text")):
                words = split(data, offsets)
                row, start, length, period = runs_of(words, least)
                change = np.zeros(len(words.starts) + 1, np.int64)
                first = words.first[row] + start
                np.add.at(change, first + period, 1)
                np.add.at(change, first + length, -1)
                listed = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(row, np.arange(b - a + 1)), pa.int32()),
                    pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (start, length, period)], ["start", "length", "period"]))
                yield pa.record_batch([batch.column("doc_id").slice(a, b - a), pa.array(np.diff(words.first), pa.int64()), listed,
                                       kept_text(words, offsets, np.cumsum(change[:-1]) == 0)],
                                      names=["doc_id", "n_words", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_words long, runs {RUNS}, collapsed string")


def run_report(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """Per row of ``docs`` the number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one of the smallest
    period; without runs its four columns are NULL. ``runs_sha256`` is taken of
    a line ``start,length,period`` for each run.
    """
    found = find_runs(docs, least)
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n"))), "")
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"), F.col("best.length").alias("length"),
        (-F.col("best.period")).alias("period"), F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
