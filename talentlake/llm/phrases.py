"""Phrases whose words stand together more often than chance would have it.

Phrases of up to five words are counted per language. A phrase is frequent
only if all its words and shorter phrases are, so words are counted first, then
pairs of frequent words, then triples of frequent pairs, then all phrases made
of frequent triples. What is frequent reaches the next pass as a bitmap of hashes: it has a fixed size, and
lets too much through rather than too little.

The counts are then kept as two sorted streams, one by the words from the
first on and one by the words from the last on. Merging the cuts of each phrase
with them in step gives the counts of its left and right parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .scratch import Scratch
from .words import BASE, Words, gram_hashes, lower_ascii, mixed, slices, split, word_hashes

# 16 MB of bits, at every corpus size. Where they fill up, more phrases than needed are counted; results stay.
FILTER_BITS = 27
# One piece of an aggregated bitmap has so many bits.
PIECE_BITS = 1 << 15
# Pairs and triples are told apart by so many bits of their hashes. Where two are taken for one, both are counted again.
KEY_BITS = 40
# Pairs or triples held in a task before their counts are handed on.
HELD = 1 << 21


def pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[Words, np.ndarray]:
    """Lower-case words of texts, and for each the number of the piece between punctuation marks or lines that holds it."""
    table = np.zeros(256, bool)
    table[list(b".,;:!?\n\x0b\x0c\r")] = True
    breaks = table[data]
    words = split(np.where(breaks, np.uint8(10), lower_ascii(data)), offsets)
    return words, np.cumsum(breaks)[words.starts] + words.rows() if len(words.starts) else words.starts


def language_keys(langs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each row a number of its language, and for each number a hash of the language."""
    coded = langs.dictionary_encode()
    names = [int.from_bytes(blake2b(x.encode(), digest_size=8).digest(), "little") for x in coded.dictionary.to_pylist()]
    return coded.indices.to_numpy(), np.array(names, np.uint64)


def read_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(languages' names, each word's language, words, pieces, hashes by language) of texts, a few MB at a time."""
    for batch in batches:
        langs = batch.column("lang").dictionary_encode().dictionary
        code, names = language_keys(batch.column("lang"))
        for a, b, data, offsets in slices(batch.column("text")):
            words, piece = pieces(data, offsets)
            lang = code[a:b][words.rows()]
            yield langs, lang, words, piece, mixed(word_hashes(words) + names[lang] * BASE)


def passes(frequent: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the bitmap has the bit of each key."""
    bit = keys & np.uint64((1 << FILTER_BITS) - 1)
    return (frequent[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def inside(piece: np.ndarray, n: int) -> np.ndarray:
    """Whether the ``n`` words from each place on lie in one piece; the last ``n - 1`` places are cut."""
    size = max(0, len(piece) - n + 1)
    return piece[:size] == piece[n - 1:n - 1 + size]


def word_tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, text) to counts of words by language and hash."""
    for langs, lang, _, _, keys in read_slices(batches):
        found, first, count = np.unique(keys, return_index=True, return_counts=True)
        yield pa.record_batch([pa.DictionaryArray.from_arrays(pa.array(lang[first], pa.int32()), langs).cast(pa.string()),
                               pa.array(found.view(np.int64)), pa.array(count)], names=["lang", "key", "n"])


def frequent_places(keys: np.ndarray, piece: np.ndarray, frequent: list) -> Iterator[np.ndarray]:
    """For one word, two words and so on: whether all words and shorter phrases from each place on pass the bitmaps ``frequent``.

    The last bitmap also holds for longer phrases, whose parts of its length must pass.
    """
    good = np.ones(len(keys), bool)
    for n in range(1, len(keys) + 1):
        if n > 1:
            good = good[:-1] & good[1:] & inside(piece, n)
        if n <= len(frequent):
            good &= passes(frequent[n - 1].value, gram_hashes(keys, n) if n > 1 else keys)
        yield good


def next_tally(n: int, frequent: list):
    """A ``mapInArrow`` function: (lang, text) to counts of ``n`` words in a row whose parts are ``frequent``, by hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def tallied():
            found, count = np.unique(np.concatenate(held), return_counts=True)
            return pa.record_batch([pa.array(found.view(np.int64)), pa.array(count)], names=["key", "n"])

        held, size = [np.zeros(0, np.uint64)], 0
        for _, _, _, piece, keys in read_slices(batches):
            if len(keys) < n:
                continue
            *_, shorter = islice(frequent_places(keys, piece, frequent), n - 1)
            found = gram_hashes(keys, n)[shorter[:-1] & shorter[1:] & inside(piece, n)] & np.uint64((1 << KEY_BITS) - 1)
            held.append(found)
            size += len(found)
            if size >= HELD:
                yield tallied()
                held, size = [np.zeros(0, np.uint64)], 0
        yield tallied()

    return run


def texts_of(words: Words, first: np.ndarray, n: int) -> pa.Array:
    """The ``n`` words from each of ``first`` on, with one space between them."""
    at = (first[:, None] + np.arange(n)).ravel()
    size = words.ends[at] - words.starts[at] + 1
    end = np.cumsum(size)
    source = np.repeat(words.starts[at] - (end - size), size) + np.arange(size.sum())
    data = words.data[np.minimum(source, len(words.data) - 1)]
    data[end - 1] = 32
    keep = np.ones(len(data), bool)
    last = end[n - 1::n] - 1
    keep[last] = False
    offsets = np.concatenate([[0], last - np.arange(len(last))]).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets.tobytes()), pa.py_buffer(data[keep].tobytes())).cast(pa.string())


def phrase_tally(frequent: list, most_words: int):
    """A ``mapInArrow`` function: (lang, text) to counts of the words and phrases whose parts are all ``frequent``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for langs, lang, words, piece, keys in read_slices(batches):
            for n, good in enumerate(islice(frequent_places(keys, piece, frequent), most_words), 1):
                place = np.flatnonzero(good)
                if not len(place):
                    break
                _, first, count = np.unique(gram_hashes(keys, n)[place], return_index=True, return_counts=True)
                first = place[first]
                yield pa.record_batch([pa.DictionaryArray.from_arrays(pa.array(lang[first], pa.int32()), langs).cast(pa.string()),
                                       texts_of(words, first, n), pa.array(count)], names=["lang", "phrase", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The same phrases come up in every few texts: their counts are added up before they leave the task.
        held, size = [], 0
        for batch in counted(batches):
            held.append(batch)
            size += len(batch)
            if size >= HELD // 4:
                held = added_up(held)
                size = sum(map(len, held))
                if size >= HELD // 8:
                    yield from held
                    held, size = [], 0
        yield from added_up(held)

    return run


def added_up(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    """Counts (``lang``, ``phrase``, ``n``) with one row for each phrase."""
    if not batches:
        return []
    return pa.Table.from_batches(batches).group_by(["lang", "phrase"], use_threads=False).aggregate([("n", "sum")]) \
        .rename_columns(["lang", "phrase", "n"]).combine_chunks().to_batches()


def bitmap(spark: SparkSession, counts: DataFrame, least: int):
    """The keys of ``counts`` (``key``, ``n``) that occur ``least`` times, as a bitmap that all tasks can read."""
    bit = F.col("key").bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    parts = (counts.where(F.col("n") >= least).select(F.shiftright(bit, 15).cast("int").alias("part"), (bit % PIECE_BITS).alias("bit"))
             .groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")))
    bits = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    # At most 4,096 parts of 4 KB, whatever the size of the corpus.
    for row in parts.toLocalIterator():
        begin = row.part * PIECE_BITS // 8
        bits[begin:begin + PIECE_BITS // 8] = np.frombuffer(row.bits, np.uint8)
    return spark.sparkContext.broadcast(bits)


def count_phrases(docs: DataFrame, scratch: Scratch, least: int, most_words: int) -> tuple[DataFrame, DataFrame]:
    """Counts of the words and phrases that occur ``least`` times (``lang``, ``phrase``, ``n``), and each language's number of words."""
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    words = scratch.keep("words", texts.mapInArrow(word_tally, "lang string, key long, n long").groupBy("lang", "key").agg(F.sum("n").alias("n")))
    frequent = [bitmap(spark, words, least)]
    for n in range(2, min(most_words, 3) + 1):
        # Tasks hand on sorted counts; dealt out as they are, these need less room than after another aggregation.
        counts = texts.mapInArrow(next_tally(n, list(frequent)), "key long, n long").repartition("key")
        frequent.append(bitmap(spark, counts.groupBy("key").agg(F.sum("n").alias("n")), least))
    counted = texts.mapInArrow(phrase_tally(frequent, most_words), "lang string, phrase string, n long")
    phrases = scratch.keep("phrases", counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least))
    return phrases, words.groupBy("lang").agg(F.sum("n").alias("n"))


def cut_scores(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """Every cut of each phrase of two words or more in two: place ``k``, counts ``l`` and ``r`` of the parts, and ``score``."""
    words = F.split("phrase", " ")
    backwards = F.array_join(F.reverse(words), " ")
    cuts = (phrases.where(F.size(words) > 1)
            .select("lang", "phrase", F.col("n").alias("a"), words.alias("w"), F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("k"))
            .select("lang", "phrase", "a", "k", F.size("w").alias("n_words"), F.array_join(F.slice("w", F.lit(1), F.col("k")), " ").alias("first"),
                    F.array_join(F.reverse(F.slice("w", F.col("k") + 1, F.size("w"))), " ").alias("rest")))
    by_first_word = phrases.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    by_last_word = phrases.select("lang", backwards.alias("rest"), F.col("n").alias("r"))
    merged = cuts.join(by_first_word.hint("merge"), ["lang", "first"]).join(by_last_word.hint("merge"), ["lang", "rest"]).join(totals, "lang")
    # Products pass 64 bits.
    big = {c: f"cast({c} as decimal(17,0))" for c in "anlr"}
    return merged.withColumn("score", F.expr("(1000BD * {a} * {n}) div ({l} * {r})".format(**big)))


def mine_phrases(docs: DataFrame, scratch: Scratch, least: int = 100, most_words: int = 5, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language, by how much more often they occur than their parts would by chance.

    ``docs`` needs ``lang`` (NULL: ``und``) and ``text`` (NULL and empty texts
    have no words); other columns are ignored and repeated rows count again.
    Words are lower-case A-Z and stand between blanks; phrases have two to
    ``most_words`` words, cross no punctuation mark or line end and occur
    ``least`` times. ``score`` is 1000 times the count ``a`` times the
    language's number of words ``n``, divided by the counts ``l`` and ``r`` of
    the phrase's parts, at the cut where this is lowest. A phrase that only
    occurs inside one longer phrase is left out. An empty table gives no rows.
    """
    phrases, totals = count_phrases(docs, scratch, least, most_words)
    cuts = scratch.keep("cuts", cut_scores(phrases, totals))
    lowest = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    # A part that lacks one word of a phrase and is as frequent occurs nowhere else.
    covered = (cuts.where("k = n_words - 1 and l = a").select("lang", F.col("first").alias("phrase"))
               .unionByName(cuts.where("k = 1 and r = a").select("lang", F.array_join(F.reverse(F.split("rest", " ")), " ").alias("phrase"))))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (lowest.join(covered.distinct(), ["lang", "phrase"], "left_anti")
            .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def corpus_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of the documents."""
    return mine_phrases(spark.read.parquet(f"{sf_dir}/documents.parquet"), Scratch(spark, "phrases"))
