"""Documents that hold benchmark questions, also with other numbers, names or units.

Words are reduced to a template: case and outer punctuation go, numbers,
units and names become typed slots. A document holds an item if it has at
least 80% of the item's template windows of five words, and if its slots
take the item's values consistently: equal values stay equal, and different
names stay different.

Every capital inside a sentence looks like a name, and a window of slots says
nothing. So texts are also compared with fewer kinds of slots: without names,
which finds items in capitals or title case, and without any, which finds
items that consist of numbers and names.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import Words, gram_hashes, lower_ascii, slices, split, whole_grams, word_hashes

WINDOW = 5
SHARE = 0.8
# Words of a window that must not be slots; windows with fewer say too little.
LITERALS = 2
BLOCK_BYTES = 16 << 20
NUMBER, UNIT, NAME = 1, 2, 3
# Kinds of slots of each form in which texts are compared.
FORMS = ((NUMBER, UNIT, NAME), (NUMBER, UNIT), ())
UNITS = ("mm cm m km inch inches foot feet ft yard yards mile miles mg g kg gram grams kilogram kilograms lb lbs pound pounds oz "
         "ml l liter liters litre litres second seconds minute minutes hour hours day days week weeks month months year years "
         "dollar dollars euro euros cent cents usd eur percent degree degrees meter meters metre metres kilometer kilometers")


def template(data: np.ndarray, offsets: np.ndarray) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words without outer punctuation, their hashes in lower case, and each word's kind of slot (0: none)."""
    words = split(data, offsets)
    if not len(words.starts):
        return words, np.zeros(0, np.uint64), np.zeros(0, np.int8)
    plain = np.ones(256, bool)
    plain[[c for c in range(33, 127) if not chr(c).isalnum()]] = False
    starts, ends = words.starts.copy(), words.ends.copy()
    # The nearest letter or digit from each end; a word of punctuation only stays.
    at = np.arange(len(data))
    after = np.minimum.accumulate(np.where(plain[data], at, len(data))[::-1])[::-1]
    before = np.maximum.accumulate(np.where(plain[data], at, -1))
    has = after[starts] < ends
    starts[has], ends[has] = after[starts[has]], before[ends[has] - 1] + 1

    core = Words(lower_ascii(data), starts, ends, words.first)
    hashes = word_hashes(core)
    first, second = data[starts], data[np.minimum(starts + 1, ends - 1)]
    capital = ((first >= 65) & (first <= 90)) | ((first == 0xC3) & (second >= 0x80) & (second <= 0x9E))
    # A capital after a full stop or at a line's start need not be a name.
    opens = np.ones(len(starts), bool)
    opens[1:] = np.isin(data[words.ends[:-1] - 1], list(b".!?:;\"")) | np.isin(data[words.ends[:-1]], list(b"\n"))
    opens[words.first[:-1][np.diff(words.first) > 0]] = True
    units = np.array([word_hashes(split(d, np.array([0, len(d)])))[0]
                      for d in (np.frombuffer(u.encode(), np.uint8) for u in UNITS.split())], np.uint64)
    kind = np.where((first >= 48) & (first <= 57), NUMBER, np.where(np.isin(hashes, units), UNIT,
                    np.where(capital & ~opens, NAME, 0))).astype(np.int8)
    return core, hashes, kind


def windows(words: Words, hashes: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of the windows that have enough wording. Slots count by their kind, not by their word."""
    at = whole_grams(words, WINDOW)
    hashes = np.where(kind > 0, kind.astype(np.uint64), hashes)
    slots = np.zeros(len(kind) + 1, np.int64)
    np.cumsum(kind > 0, out=slots[1:])
    at = at[slots[at + WINDOW] - slots[at] <= WINDOW - LITERALS]
    return at, gram_hashes(hashes, WINDOW)[at]


class Items:
    """Benchmark items of one block in one form, ready to be looked up.

    An item counts as found from ``need`` of its distinct windows on, so any
    ``size - need + 1`` of them include a found one. Only that many, the
    rarest, are searched for at first: wording that many items share then
    brings up no candidates.
    """

    def __init__(self, rows: list[tuple[int, str]], form: tuple[int, ...]):
        self.form = form
        texts = pa.array([text for _, text in rows], pa.large_string())
        self.ids, self.grams, self.values = [], [], []
        for begin, end, data, offsets in slices(texts):
            words, hashes, kind = template(data, offsets)
            kind = np.where(np.isin(kind, form), kind, 0)
            at, grams = windows(words, hashes, kind)
            row = np.searchsorted(words.first, at, "right") - 1
            for k in range(end - begin):
                own = row == k
                self.ids.append(rows[begin + k][0])
                self.grams.append(dict(zip(grams[own].tolist(), (at[own] - words.first[k]).tolist())))
                self.values.append([(int(c), words.data[a:b].tobytes()) for c, a, b in zip(
                    *(x[words.first[k]:words.first[k + 1]] for x in (kind, words.starts, words.ends)))])
        often: dict[int, int] = defaultdict(int)
        for grams in self.grams:
            for g in grams:
                often[g] += 1
        self.need = [ceil(SHARE * len(grams)) for grams in self.grams]
        found = sorted((g, k) for k, grams in enumerate(self.grams)
                       for g in sorted(grams, key=lambda g: (often[g], g))[:len(grams) - self.need[k] + 1 if grams else 0])
        self.keys = np.array([g for g, _ in found], np.uint64)
        self.items = np.array([k for _, k in found], np.int64)


def consistent(item: list[tuple[int, bytes]], places: dict[int, int], text: Words, kind: np.ndarray) -> bool:
    """Whether equal slot values of the item are equal in the text, and different names differ. ``places``: item word to text word."""
    there: dict[tuple[int, bytes], bytes] = {}
    back: dict[bytes, bytes] = {}
    for a, b in places.items():
        slot, value = item[a]
        if slot and kind[b] == slot:
            other = text.data[text.starts[b]:text.ends[b]].tobytes()
            if there.setdefault((slot, value), other) != other or slot == NAME and back.setdefault(other, value) != value:
                return False
    return True


def search_form(words: Words, hashes: np.ndarray, kind: np.ndarray, items: Items) -> Iterator[tuple[int, int, float, int, int]]:
    """(row, item, share of its windows, first word, end word) for each item that a row holds in the form of ``items``."""
    kind = np.where(np.isin(kind, items.form), kind, 0)
    at, grams = windows(words, hashes, kind)
    low, high = np.searchsorted(items.keys, grams), np.searchsorted(items.keys, grams, "right")
    hits = np.flatnonzero(high > low)
    row = np.searchsorted(words.first, at[hits], "right") - 1
    pairs = {(r, k) for r, a, b in zip(row.tolist(), low[hits], high[hits]) for k in items.items[a:b].tolist()}
    for r, k in sorted(pairs):
        a, b = np.searchsorted(at, words.first[r:r + 2])
        places = defaultdict(list)
        wanted = items.grams[k]
        for p, g in zip(at[a:b].tolist(), grams[a:b].tolist()):
            if g in wanted:
                places[g].append(p)
        if len(places) < items.need[k]:
            continue
        # Where a window occurs more than once, the one in line with the others counts.
        shift = int(np.median([p[0] - wanted[g] for g, p in places.items()]))
        near = {wanted[g]: min(p, key=lambda x: abs(x - wanted[g] - shift)) for g, p in places.items()}
        if consistent(items.values[k], {a + i: b + i for a, b in near.items() for i in range(WINDOW)}, words, kind):
            own = words.first[r]
            yield r, items.ids[k], len(places) / len(wanted), min(near.values()) - own, max(near.values()) + WINDOW - own


def search(texts: pa.Array, forms: list[Items]) -> Iterator[tuple[int, int, float, int, int]]:
    """As ``search_form`` for whole texts; of an item found in several forms, the first form counts."""
    for begin, _, data, offsets in slices(texts):
        words, hashes, kind = template(data, offsets)
        found: dict[tuple[int, int], tuple] = {}
        for items in forms:
            for r, *rest in search_form(words, hashes, kind, items):
                found.setdefault((r, rest[0]), (begin + r, *rest))
        yield from found.values()


FOUND = "doc_id long, item_id long, share double, first_word long, end_word long"


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """A row for each document of ``docs`` and item of ``benchmark`` that it holds: ``FOUND``.

    Needs ``doc_id``, ``text`` and ``item_id``, ``text``; other columns are
    ignored. NULL, empty and shorter texts than a window hold nothing and are
    found nowhere. Repeated documents each give their rows, repeated items one. The benchmark is searched for
    in blocks of ``BLOCK_BYTES``, each against all documents.
    """
    rows = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null").distinct()
    blocks = ceil((rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / BLOCK_BYTES)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def searched(forms: list[Items]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = list(search(batch.column("text"), forms))
                ids = batch.column("doc_id").take(pa.array([f[0] for f in found], pa.int64()))
                yield pa.record_batch(
                    [ids, *(pa.array([f[k] for f in found], pa.float64() if k == 2 else pa.int64()) for k in range(1, 5))],
                    names=["doc_id", "item_id", "share", "first_word", "end_word"])

        return run

    out = docs.sparkSession.createDataFrame([], FOUND)
    for k in range(blocks):
        block = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).orderBy("item_id", "text").collect()
        forms = [Items([tuple(r) for r in block], form) for form in FORMS]
        out = out.unionByName(docs.mapInArrow(searched(forms), FOUND))
    return out


def document_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items found in all documents."""
    return find_leaks(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
