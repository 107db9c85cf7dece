"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

A word is a maximal run of bytes other than space and ``\\t \\n \\v \\f \\r``.
UTF-8 never uses these bytes inside a longer character, so splitting bytes
equals splitting characters. Texts are handled in slices of bounded size;
only a single longer text makes a longer slice.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\v\f\r"
SLICE_BYTES = 2 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Words:
    """``data``: the texts' bytes, one after the other. ``starts``, ``ends``:
    each word's bytes. ``first``: each row's first word, and the end."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def rows(self) -> np.ndarray:
        """Row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def row_text(self, row: int, begin: int, end: int) -> bytes:
        """Bytes from word ``begin`` to before word ``end`` of a row, as they stand."""
        a = self.first[row]
        return self.data[self.starts[a + begin]:self.ends[a + end - 1]].tobytes() if end > begin else b""


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, byte offsets) of runs of rows; NULL counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def split(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Words of the rows that ``offsets`` cuts out of ``data``."""
    table = np.ones(256, bool)
    table[list(SPACES)] = False
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = table[data]
    step = np.diff(inside)
    begins, stops = step == 1, step == -1
    # A row's end also ends its last word when the next row goes on without a space.
    cuts = offsets[1:-1]
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(data))])
    joined = cuts[(inside[cuts] == 1) & (inside[cuts + 1] == 1)]
    begins[joined] = stops[joined] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z in lower case; every other byte stays."""
    return np.where((data >= 65) & (data <= 90), data | 32, data)


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit values spread over all bits, so that near inputs end far apart."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes, the same wherever the word stands."""
    size = len(words.data)
    if not len(words.starts):
        return np.zeros(0, np.uint64)
    inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
    power = np.full(size, BASE, np.uint64)
    back = np.full(size, inverse, np.uint64)
    power[0] = back[0] = 1
    np.multiply.accumulate(power, out=power)
    np.multiply.accumulate(back, out=back)
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum((words.data.astype(np.uint64) + np.uint64(1)) * power, out=sums[1:])
    lengths = (words.ends - words.starts).astype(np.uint64)
    return mixed((sums[words.ends] - sums[words.starts]) * back[words.starts] + lengths * np.uint64(0xD6E8FEB86659FD93))


def gram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of ``n`` consecutive words; the last ``n - 1`` places are cut."""
    size = max(0, len(hashes) - n + 1)
    out = np.zeros(size, np.uint64)
    for k in range(n):
        out = mixed(out * BASE + hashes[k:k + size] + np.uint64(k + 1)) if k % 4 == 3 or k == n - 1 \
            else out * BASE + hashes[k:k + size]
    return out


def whole_grams(words: Words, n: int) -> np.ndarray:
    """First words of the runs of ``n`` words that lie inside one row."""
    counts = np.diff(words.first)
    left = np.repeat(words.first[1:], counts) - np.arange(len(words.starts))
    return np.flatnonzero(left >= n)
