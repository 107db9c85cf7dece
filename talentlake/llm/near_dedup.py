"""Near-duplicate documents by a forest of sorted MinHash signatures.

Each tree sorts the documents by their signature, read from another place on.
Neighbours in a sorted order have the longest common prefix, so crowded
regions are told apart by deeper values and sparse ones by a few. Neighbours
whose signatures agree well enough are compared on their full shingle sets.

This joins most of each group at little cost. An exact search then finds the
links between documents that are still apart: similar sets share one of their
rarest shingles, however many documents have most of their text in common.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components
from .scratch import Scratch
from .words import Words, gram_hashes, lower_ascii, slices, split, word_hashes

# A signature: so many 16-bit values; tree t reads it from value t * VALUES / TREES on.
VALUES, TREES = 64, 12
# Rows before each one in a sorted order that are looked at, and the best of them that are compared in full:
# for all documents, then for those with near ones, among documents that no link connects with them yet.
FIRST_LOOK, NEXT_LOOK = (12, 2), (150, 3)
# Documents of similarity 0.8 agree in fewer than this share of values with a chance under 1 in 10,000.
AGREE = 0.6
# For pairs that share a rare shingle: the chance is under 1 in 10 billion.
AGREE_LEAST = 0.4
# Shingles are called frequent by a sample of one document in so many, and up to so many of them are known.
# This orders them for the exact search; it changes the work, not the result.
SAMPLE, FREQUENT = 16, 1 << 18


def shingle_sets(words: Words, n: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each row's runs of ``n`` words; a shorter text is one run."""
    hashes = word_hashes(words)
    grams = gram_hashes(hashes, n)
    for a, b in zip(words.first[:-1], words.first[1:]):
        yield np.unique(grams[a:b - n + 1] if b - a >= n else gram_hashes(hashes[a:b], b - a) if b > a else hashes[:0])


def frequent_shingles(docs: DataFrame, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of shingles that many documents have, and how many of the sampled ones do."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in slices(batch.column("text")):
                found, count = np.unique(np.concatenate([np.zeros(0, np.uint64), *shingle_sets(split(lower_ascii(data), offsets), n)]),
                                         return_counts=True)
                yield pa.record_batch([pa.array(found.view(np.int64)), pa.array(count.astype(np.int64))], names=["shingle", "n"])

    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE)) == 0).select("text")
    counts = sample.mapInArrow(run, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")).where("n > 1")
    found = counts.orderBy(F.desc("n"), "shingle").limit(FREQUENT).toArrow()
    shingles = found.column("shingle").to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], found.column("n").to_numpy()[order]


def rarest(shingles: np.ndarray, frequent: tuple[np.ndarray, np.ndarray], percent: int) -> np.ndarray:
    """The first of the sorted ``shingles``, rare ones before frequent ones: any set similar to ``percent`` has one of them."""
    known, count = frequent
    rank = np.zeros(len(shingles), np.int64)
    if len(known):
        at = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
        rank = np.where(known[at] == shingles, count[at], 0)
    return shingles[np.argsort(rank, kind="stable")[:len(shingles) + 1 + -percent * len(shingles) // 100]].view(np.int64)


def sketcher(n: int, frequent: tuple[np.ndarray, np.ndarray], percent: int):
    """A ``mapInArrow`` function: (doc_id, text) to the set's size, digest, signature and ``rarest`` shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = np.random.RandomState(7).randint(1, 1 << 62, VALUES).astype(np.uint64) * np.uint64(2) + np.uint64(1)
        for batch in batches:
            sizes, digests, signatures, rare = [], [], [], []
            for _, _, data, offsets in slices(batch.column("text")):
                sets = list(shingle_sets(split(lower_ascii(data), offsets), n))
                sizes += [len(s) for s in sets]
                digests += [blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
                rare += [rarest(s, frequent, percent) if len(s) else None for s in sets]
                full = [s for s in sets if len(s)]
                joined = np.concatenate(full) if full else np.zeros(0, np.uint64)
                first = np.cumsum([0, *map(len, full)])[:-1]
                low = np.stack([np.minimum.reduceat(joined * f, first) for f in factors], 1) if full else np.zeros((0, VALUES), np.uint64)
                # Minima are small numbers: their bits are spread before some are kept.
                kept = iter(((low * factors[0]) >> np.uint64(48)).astype(">u2"))
                signatures += [next(kept).tobytes() if len(s) else None for s in sets]
            yield pa.record_batch([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                                   pa.array(signatures, pa.binary()), pa.array(rare, pa.list_(pa.int64()))],
                                  names=["doc_id", "n_shingles", "digest", "signature", "rarest"])

    return run


def neighbours(near: int, best: int, edges: bool):
    """A ``mapInArrow`` function over rows sorted by tree and key: pairs of near rows of different parts.

    With ``edges`` it also gives the first and last ``near`` rows, whose
    neighbours may lie in another partition, as rows with a ``key``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pairs(a, b, agree):
            none = [None] * len(a)
            return pa.record_batch([pa.array(a), pa.array(b), pa.array(agree), pa.array(none, pa.int32()), pa.array(none, pa.binary())],
                                   names=["a", "b", "agree", "tree", "key"])

        def edge(tree, doc, part, value):
            return pa.record_batch([pa.array(doc), pa.array(part), pa.array([None] * len(doc), pa.float32()), pa.array(tree),
                                    pa.array([v.tobytes() for v in value], pa.binary())], names=["a", "b", "agree", "tree", "key"])

        tail = None
        for batch in batches:
            if not len(batch):
                continue
            value = np.frombuffer(b"".join(batch.column("key").to_pylist()), ">u2").reshape(-1, VALUES)
            rows = *(batch.column(c).to_numpy() for c in ("tree", "doc_id", "part")), value
            if tail is None and edges:
                yield edge(*(x[:near] for x in rows))
            old = len(tail[0]) if tail else 0
            tree, doc, part, value = rows = [np.concatenate(x) for x in zip(tail, rows)] if tail else rows
            score, other = np.zeros((best, len(doc)), np.float32), np.zeros((best, len(doc)), np.int64)
            for back in range(1, min(near, len(doc) - 1) + 1):
                # Neighbours share a value at least: others meet in another tree.
                row = back + np.flatnonzero((tree[back:] == tree[:-back]) & (value[back:, 0] == value[:-back, 0]) & (part[back:] != part[:-back]))
                row = row[row >= old]
                agree, before = (value[row] == value[row - back]).mean(1, dtype=np.float32), doc[row - back]
                for k in range(best):
                    better = agree > score[k, row]
                    score[k, row], agree = np.where(better, agree, score[k, row]), np.where(better, score[k, row], agree)
                    other[k, row], before = np.where(better, before, other[k, row]), np.where(better, other[k, row], before)
            for k in range(best):
                row = np.flatnonzero(score[k] >= AGREE)
                yield pairs(np.minimum(doc[row], other[k, row]), np.maximum(doc[row], other[k, row]), score[k, row])
            tail = [x[-near:] for x in rows]
        if tail and edges:
            yield edge(*tail)

    return run


PAIRS = "a long, b long, agree float, tree int, key binary"


def candidates(sketches: DataFrame, scratch: Scratch, name: str, near: int, best: int) -> DataFrame:
    """Pairs ``a`` < ``b`` of near rows in the trees, with the share of values in which they ``agree``.

    ``sketches``: ``doc_id``, ``signature`` and ``part``; rows of one part need no pair.
    """
    at = F.col("tree") * (2 * (VALUES // TREES))
    key = F.concat(F.substring("signature", at + 1, F.lit(2 * VALUES)), F.substring("signature", F.lit(1), at))
    trees = sketches.select("doc_id", "part", "signature", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")) \
        .select("tree", key.alias("key"), "doc_id", "part")
    # Ranges hold equally many rows, also where thousands of signatures agree.
    ordered = trees.repartitionByRange("tree", "key", "doc_id").sortWithinPartitions("tree", "key", "doc_id")
    found = scratch.keep(f"{name}-neighbours", ordered.mapInArrow(neighbours(near, best, True), PAIRS))
    # Rows at the edges of partitions, a few from each, once more in order.
    edges = found.where("key is not null").select("tree", "key", F.col("a").alias("doc_id"), F.col("b").alias("part")).distinct()
    across = edges.repartition("tree").sortWithinPartitions("tree", "key", "doc_id").mapInArrow(neighbours(near, best, False), PAIRS)
    return scratch.keep(f"{name}-pairs", found.where("key is null").unionByName(across).groupBy("a", "b").agg(F.max("agree").alias("agree")))


def still_apart(docs: DataFrame, scratch: Scratch, percent: int) -> DataFrame:
    """All pairs ``a`` < ``b`` of different parts that can be similar to ``percent``.

    ``docs``: ``doc_id``, ``part``, ``n_shingles``, ``signature`` and
    ``rarest``. Up to the first shingle that two sets share, in the order of
    ``rarest``, each has only shingles that the other lacks; what is left of
    both must suffice.
    """
    rows = docs.select("doc_id", "part", "n_shingles", F.posexplode("rarest").alias("place", "shingle")) \
        .select("shingle", "doc_id", "part", "n_shingles", (F.col("n_shingles") - F.col("place")).alias("rest"))
    shared = rows.groupBy("shingle").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high").select("shingle")
    rows = scratch.keep("shared-shingles", rows.join(shared, "shingle"))
    # One of each pair is outside the shingle's largest part, whose members so never meet each other.
    largest = rows.groupBy("shingle", "part").count().groupBy("shingle").agg(F.max_by("part", F.struct("count", "part")).alias("largest"))
    few = rows.join(largest, "shingle").where("part <> largest").select(
        "shingle", *[F.col(c).alias(f"{c}_") for c in ("doc_id", "part", "n_shingles", "rest")])
    enough = (100 + percent) * F.least("rest", "rest_") >= percent * (F.col("n_shingles") + F.col("n_shingles_"))
    pairs = few.join(rows, "shingle").where((F.col("part") != F.col("part_")) & enough) \
        .select(F.least("doc_id", "doc_id_").alias("a"), F.greatest("doc_id", "doc_id_").alias("b")).distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, VALUES) for c in ("x", "y"))
            yield batch.select(["a", "b"]).filter(pa.array((x == y).mean(1) >= AGREE_LEAST))

    both = (pairs.join(docs.select(F.col("doc_id").alias("a"), F.col("signature").alias("x")), "a")
            .join(docs.select(F.col("doc_id").alias("b"), F.col("signature").alias("y")), "b"))
    return scratch.keep("apart-pairs", both.mapInArrow(run, "a long, b long"))


def linked(pairs: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """The ``pairs`` whose full shingle sets have a similarity of ``percent`` or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sets(column):
            for _, _, data, offsets in slices(column):
                yield from shingle_sets(split(lower_ascii(data), offsets), n)

        for batch in batches:
            keep = []
            for x, y in zip(sets(batch.column("text_a")), sets(batch.column("text_b"))):
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(common > 0 and 100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    both = (pairs.select("a", "b").join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b"))
    return both.mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, scratch: Scratch, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs`` (``doc_id``, ``text``).

    Documents are linked if their sets of ``shingle_words`` lower-case words in
    a row have a Jaccard similarity of ``percent`` or more. ``component_id`` is
    the smallest ``doc_id`` that links lead to, and ``kept`` marks that
    document. NULL and empty texts are linked with nothing. Rows that repeat a
    ``doc_id`` count as copies of one document; rows without one are kept, in
    components of their own.
    """
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = scratch.keep("sketches", ids.mapInArrow(
        sketcher(shingle_words, frequent_shingles(ids, shingle_words), percent),
        "doc_id long, n_shingles long, digest binary, signature binary, rarest array<long>"))
    # Equal sets are one node from here on, however many documents have them.
    full = sketches.where("n_shingles > 0 and doc_id is not null")
    nodes = scratch.keep("nodes", full.groupBy("digest").agg(F.min("doc_id").alias("node")))
    chosen = scratch.keep("chosen", full.join(
        nodes.select(F.col("node").alias("doc_id"), "digest"), ["doc_id", "digest"], "left_semi").dropDuplicates(["doc_id"]))
    pairs = candidates(chosen.withColumn("part", F.col("doc_id")), scratch, "first", *FIRST_LOOK)

    involved = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = scratch.keep("texts", ids.join(involved, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
    # First each document's nearest one; later, only pairs that are still apart need a look.
    nearest = pairs.groupBy("b").agg(F.max_by("a", F.struct("agree", -F.col("a"))).alias("a"))
    links = scratch.keep("first-links", linked(nearest, texts, shingle_words, percent))
    parts = connected_components(links, scratch, "first")
    near = chosen.join(involved, "doc_id", "left_semi").join(parts, F.col("doc_id") == F.col("node"), "left") \
        .select("doc_id", "signature", F.coalesce("component", "doc_id").alias("part"))
    links = links.unionByName(scratch.keep("next-links", linked(
        candidates(near, scratch, "next", *NEXT_LOOK), texts, shingle_words, percent)))
    parts = connected_components(links, scratch, "near")
    # What is left out by then is found exactly.
    apart = still_apart(chosen.join(parts, F.col("doc_id") == F.col("node"), "left")
                        .withColumn("part", F.coalesce("component", "doc_id")), scratch, percent)
    wanted = apart.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = scratch.keep("apart-texts", ids.join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
    links = links.unionByName(linked(apart, texts, shingle_words, percent))
    parts = connected_components(links, scratch, "all")

    component = nodes.join(parts, "node", "left").select("digest", F.coalesce("component", "node").alias("component_id"))
    found = sketches.join(component, "digest", "left")
    own = F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "doc_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), own).alias("component_id")) \
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to 85%."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), Scratch(spark, "near-dedup"), 3, 85)
