"""Quality scores from statistics of a text, by boosted trees fitted on labelled documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .boosted_trees import Forest, fit
from .words import Words, slices, split, word_hashes

# Rows that the trees are fitted on, at most: a fixed sample of the labelled ones.
SAMPLE_ROWS = 20_000
THRESHOLD = 0.3

# Byte classes whose share of a text is a feature.
CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"()-", b"!?", b"#*$%&|<>@^~_=+\\/{}[]", b"\n", b" \t\v\f\r",
    bytes(range(128, 256)),
)


def per_row(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive places in ``first``."""
    sums = np.zeros(len(values) + 1)
    np.cumsum(values, out=sums[1:])
    return np.diff(sums[first])


def statistics(texts: pa.Array) -> np.ndarray:
    """A row of numbers for each text; NULL counts as an empty text."""
    return np.concatenate([_statistics(split(data, offsets), offsets) for _, _, data, offsets in slices(texts)]
                          or [np.zeros((0, len(CLASSES) + 8))])


def _statistics(words: Words, offsets: np.ndarray) -> np.ndarray:
    n, size = np.diff(words.first), np.maximum(1, np.diff(offsets))
    count = np.maximum(1, n)
    kinds = np.zeros(256, np.uint8)
    for k, members in enumerate(CLASSES):
        kinds[list(members)] = k + 1
    kind = kinds[words.data]
    shares = [per_row(kind == k + 1, offsets) / size for k in range(len(CLASSES))]

    lengths = (words.ends - words.starts).astype(float)
    mean = per_row(lengths, words.first) / count
    spread = np.sqrt(np.maximum(0, per_row(lengths**2, words.first) / count - mean**2))
    hashes, row = word_hashes(words), words.rows()
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])
    # Sorted by row and word, the first of equal neighbours is a distinct word.
    key = np.sort((row.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24)))
    new = np.ones(len(key), bool)
    new[1:] = key[1:] != key[:-1]
    distinct = per_row(new, words.first)
    symbol = np.isin(kind[words.ends - 1], [4, 5]) if len(hashes) else np.zeros(0, bool)
    capital = kind[words.starts] == 1 if len(hashes) else np.zeros(0, bool)
    return np.stack([*shares, np.log1p(n), mean, spread, per_row(again, words.first) / count, distinct / count,
                     distinct / np.sqrt(count), per_row(symbol, words.first) / count,
                     per_row(capital, words.first) / count], axis=1)


def statistics_of(docs: DataFrame) -> DataFrame:
    """``label`` and the list of statistics of each row's ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = statistics(batch.column("text"))
            yield pa.record_batch([batch.column("label"), pa.array(list(x), pa.list_(pa.float64()))], names=["label", "x"])

    return docs.select(F.col("label").cast("int").alias("label"), "text").mapInArrow(run, "label int, x array<double>")


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Forest:
    """Fit on the texts of ``docs`` that ``labels`` (``doc_id``, ``label`` 0 or 1) names.

    Takes up to ``sample_rows`` labels, in the order of a hash of their id, so
    that reruns fit the same trees. NULL labels are left out. Without any
    label every text scores 0.5.
    """
    sample = labels.where("label in (0, 1) and doc_id is not null").select("doc_id", "label").distinct() \
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample_rows)
    rows = statistics_of(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")).toPandas()
    x = np.array(rows["x"].tolist(), float).reshape(len(rows), -1 if len(rows) else 0)
    order = np.lexsort([*x.T, rows["label"]]) if len(rows) else []
    return fit(x[order], rows["label"].to_numpy(float)[order])


def score_quality(docs: DataFrame, forest: Forest, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``threshold`` on) for each row.

    Only ``text`` is read for a score. NULL and empty texts get the score of
    an empty text; repeated rows each give a row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = forest.probability(statistics(batch.column("text")))
            yield pa.record_batch([batch.column("doc_id"), pa.array(score), pa.array((score >= threshold).astype(np.int32))],
                                  names=["doc_id", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text") \
        .mapInArrow(run, "doc_id long, score double, predicted int")


def held_out(doc_id):
    """True for the fifth of documents whose labels are never learnt from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality scores of all documents, learnt from four fifths of the labels."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    forest = fit_quality(docs, labels.where(~held_out(F.col("doc_id"))))
    return score_quality(docs, forest).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
