"""Removal of passages that occur earlier in a corpus, by partitioned suffix trees.

A window is ``WINDOW`` consecutive words of one document. Its suffix goes
into the tree of its prefix group. Groups start from the window's anchor: of
its runs of ``ANCHOR`` words, the one with the smallest hash. Neighbouring
windows mostly share it and travel as one stretch of text. Where an anchor is
so frequent that its group would not fit into memory, the prefix is extended:
each window is then grouped by its first ``LONG_PREFIX`` words. Within a group
a suffix that reaches a node at depth ``WINDOW`` again is a repeat. Anchors
that occur once in the whole corpus need no tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .scratch import Scratch
from .words import Words, gram_hashes, mixed, slices, split, word_hashes

WINDOW, ANCHOR, LONG_PREFIX = 20, 6, 12
# Occurrences from which on an anchor's group is split by longer prefixes.
HEAVY = 20_000


def anchor_runs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of consecutive windows with one anchor: row, first window, end window (as words) and the anchor's hash."""
    grams = gram_hashes(word_hashes(words), ANCHOR)
    steps = WINDOW - ANCHOR + 1
    size = max(0, len(grams) - steps + 1)
    low = grams[:size].copy()
    for k in range(1, steps):
        np.minimum(low, grams[k:k + size], out=low)
    at = np.zeros(size, np.int64)
    for k in reversed(range(steps)):
        at[grams[k:k + size] == low] = k
    at += np.arange(size)
    row = np.searchsorted(words.first, np.arange(size), "right") - 1
    inside = np.arange(size) + WINDOW <= words.first[row + 1]
    new = np.ones(size, bool)
    new[1:] = (at[1:] != at[:-1]) | (row[1:] != row[:-1]) | ~inside[:-1]
    begins = np.flatnonzero(new & inside)
    # Within a row, the windows that fit come first: a run ends where the next begins or the row's last window was.
    ends = np.minimum(np.append(begins[1:], size), words.first[row[begins] + 1] - WINDOW + 1) if len(begins) else begins
    return row[begins], begins, ends, low[begins].view(np.int64)


def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, text) to the anchors of each document. ``n``: how often the batch has it; ``lead``: once for each anchor."""
    for batch in batches:
        doc = batch.column("doc_id").to_numpy()
        found = [(doc[begin + row], anchor) for begin, _, data, offsets in slices(batch.column("text"))
                 for row, _, _, anchor in [anchor_runs(split(data, offsets))]]
        docs, keys = (np.concatenate([f[k] for f in found]) for k in (0, 1)) if found else (np.zeros(0, np.int64),) * 2
        order = np.lexsort((docs, keys))
        docs, keys = docs[order], keys[order]
        _, first, n = np.unique(keys, return_index=True, return_counts=True)
        lead = np.zeros(len(keys), bool)
        lead[first] = True
        other = np.ones(len(keys), bool)
        other[1:] = lead[1:] | (docs[1:] != docs[:-1])
        yield pa.record_batch([pa.array(x[other]) for x in (docs, keys, np.repeat(n, n), lead)], names=["doc_id", "anchor", "n", "lead"])


def repeated_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows in order of ``anchor`` to those that have company, and a row without ``doc_id`` for each heavy anchor."""
    last, total, held = None, 0, None

    def rows(docs, keys):
        return pa.record_batch([pa.array(docs, pa.int64()), pa.array(keys, pa.int64())], names=["doc_id", "anchor"])

    for batch in batches:
        out: tuple[list, list] = ([], [])
        for doc, key, n in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "anchor", "n"))):
            if key != last:
                last, total, held = key, n, (doc if n == 1 else None)
            else:
                if held is not None:
                    out[0].append(held)
                    out[1].append(key)
                    held = None
                total += n
                if n == 1:
                    out[0].append(doc)
                    out[1].append(key)
            if total >= HEAVY > total - n:
                out[0].append(None)
                out[1].append(key)
        yield rows(*out)


class SuffixTree:
    """Suffixes of ``WINDOW`` words. An edge to a leaf holds the rest of its suffix until another one shares its start."""

    def __init__(self):
        self.root: dict = {}

    def add(self, words: list[bytes], at: int) -> bool:
        """Insert the suffix that begins at word ``at``; true if it was there."""
        node = self.root
        for depth in range(WINDOW):
            child = node.get(words[at + depth])
            if child is None:
                node[words[at + depth]] = (words, at)
                return False
            if type(child) is tuple:
                other, start = child
                if other[start + depth:start + WINDOW] == words[at + depth:at + WINDOW]:
                    return True
                grown = {other[start + depth + 1]: child} if depth + 1 < WINDOW else {}
                node[words[at + depth]] = child = grown
            node = child
        return True


STRETCH = "prefix long, doc_id long, first int, text binary"


def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, text, anchors, heavy) to the stretches of text whose windows have a repeated anchor.

    Stretches that repeat within the batch are marked at once: they have no text, and ``prefix`` holds their number of windows.
    """
    for batch in batches:
        batch = batch.take(pa.array(np.argsort(batch.column("doc_id").to_numpy(), kind="stable")))
        doc, seen, out = batch.column("doc_id").to_numpy(), set(), []
        known, heavy = batch.column("anchors"), batch.column("heavy")
        for begin, end, data, offsets in slices(batch.column("text")):
            words = split(data, offsets)
            row, first, stop, anchor = anchor_runs(words)
            mark = np.uint64(0x9E3779B97F4A7C15)

            def listed(column):
                part = column.slice(begin, end - begin)
                owner = np.repeat(np.arange(len(part)), np.diff(part.offsets.to_numpy()))
                keys = part.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
                return np.isin(mixed(anchor.view(np.uint64) + row.astype(np.uint64) * mark), mixed(keys + owner.astype(np.uint64) * mark))

            wide = listed(heavy)
            for k in np.flatnonzero(listed(known)):
                r, a, b = row[k], int(first[k]), int(stop[k])
                own = words.first[r]
                content = words.row_text(r, a - own, b - own + WINDOW - 1).split()
                parts = [(p, p + 1) for p in range(b - a)] if wide[k] else [(0, b - a)]
                for p, q in parts:
                    text = b" ".join(content[p:q + WINDOW - 1])
                    if text in seen:
                        out.append((q - p, int(doc[begin + r]), int(a - own + p), None))
                        continue
                    seen.add(text)
                    key = int.from_bytes(sha256(b" ".join(content[p:p + LONG_PREFIX])).digest()[:8], "big", signed=True) \
                        if wide[k] else int(anchor[k])
                    out.append((key, int(doc[begin + r]), int(a - own + p), text))
        yield pa.record_batch([pa.array(x, t) for x, t in zip(
            zip(*out) if out else ([],) * 4, (pa.int64(), pa.int64(), pa.int32(), pa.binary()))], names=["prefix", "doc_id", "first", "text"])


def repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches in order of prefix and place to the windows that repeat: ``doc_id``, ``first``, ``n`` windows."""
    last, tree = None, SuffixTree()
    for batch in batches:
        out = []
        for prefix, doc, first, text in zip(*(c.to_pylist() for c in batch.columns)):
            if prefix != last:
                last, tree = prefix, SuffixTree()
            words = text.split(b" ")
            found = [k for k in range(len(words) - WINDOW + 1) if tree.add(words, k)]
            if found and found[-1] - found[0] + 1 == len(found):
                out.append((doc, first + found[0], len(found)))
            else:
                out += [(doc, first + k, 1) for k in found]
        yield pa.record_batch([pa.array(x, t) for x, t in zip(
            zip(*out) if out else ([],) * 3, (pa.int64(), pa.int32(), pa.int64()))], names=["doc_id", "first", "n"])


def kept_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, text, repeats) to the text without the words that repeated windows cover."""
    for batch in batches:
        rows = []
        for text, marks in zip(batch.column("text"), batch.column("repeats")):
            words = (text.as_py() or "").encode().split()
            gone = np.zeros(len(words) + 1, np.int64)
            for mark in marks.as_py() or ():
                gone[mark["first"]] += 1
                gone[mark["first"] + mark["n"] + WINDOW - 1] -= 1
            left = gone.cumsum()[:-1] == 0
            rows.append((len(words), len(words) - int(left.sum()), b" ".join(w for w, k in zip(words, left) if k) if marks.as_py() else b" ".join(words)))
        yield pa.record_batch([batch.column("doc_id"), *(pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.binary())))],
                              names=["doc_id", "n_words", "n_removed", "kept"])


def remove_repeats(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept`` (the words left, joined by spaces, UTF-8) for each row of ``docs``.

    Removed is each word that is covered by a window whose words also stand
    together earlier: in a document with a smaller ``doc_id``, or before in the
    same one. Needs ``doc_id`` and ``text``; other columns are ignored. A NULL
    text has no words. Rows that repeat a ``doc_id`` with the same text are
    one document, and rows without ``doc_id`` keep all words.
    """
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    named = ids.where("doc_id is not null")
    if named.groupBy("doc_id").count().where("count > 1").head(1):
        named = named.dropDuplicates(["doc_id"])
    found = scratch.keep("anchors", named.mapInArrow(anchors, "doc_id long, anchor long, n long, lead boolean"))
    company = scratch.keep("company", found.where("lead").select("doc_id", "anchor", "n").repartition("anchor")
                           .sortWithinPartitions("anchor").mapInArrow(repeated_anchors, "doc_id long, anchor long"))
    heavy = company.where("doc_id is null").select("anchor", F.col("anchor").alias("heavy"))
    live = found.where("n > 1").select("doc_id", "anchor").unionByName(company.where("doc_id is not null")).distinct()
    lists = live.join(heavy, "anchor", "left").groupBy("doc_id").agg(
        F.collect_list("anchor").alias("anchors"), F.collect_list("heavy").alias("heavy"))
    parts = scratch.keep("stretches", named.join(lists, "doc_id").mapInArrow(stretches, STRETCH))
    again = (parts.where("text is not null").repartition("prefix").sortWithinPartitions("prefix", "doc_id", "first")
             .mapInArrow(repeats, "doc_id long, first int, n long"))
    marks = again.unionByName(parts.where("text is null").select("doc_id", "first", F.col("prefix").alias("n")))
    marks = scratch.keep("marks", marks.groupBy("doc_id").agg(F.collect_list(F.struct("first", "n")).alias("repeats")))
    return ids.join(marks, "doc_id", "left").select("doc_id", "text", "repeats").mapInArrow(
        kept_words, "doc_id long, n_words long, n_removed long, kept binary")


def document_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, how many words repeated passages cover, and a digest of the words left."""
    kept = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"), Scratch(spark, "substring-dedup"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
