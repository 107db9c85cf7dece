"""Token counts with a cache of digests.

A text's count depends only on its content and on the tokenizer, so counts
are stored under both digests. A run encodes each distinct text that the
cache lacks once and appends its count.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .scratch import Scratch

CACHE_SCHEMA = "digest string, n_tokens long, tokenizer string"
TOKEN_LIMIT = 2048
# Words whose counts a task remembers, by the memory they take: their bytes and about 100 more each.
MEMO_BYTES = 64 << 20


def normalised(text):
    """``text`` with runs of ASCII white space as one space, and none at its ends.

    Tokenizers that drop white space give the same tokens for both forms.
    """
    return F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t\n\x0B\f\r]+", " "))


def word_counter(tokenizer_json: str):
    """A ``mapInArrow`` function: (digest, text) to (digest, n_tokens), for texts that have the digest.

    Words between spaces are encoded apart and their counts remembered, in
    ``MEMO_BYTES`` at most. This equals encoding whole texts for
    tokenizers that split at white space and drop it.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import os

        # Threads beside Spark's tasks would each keep memory of their own.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        memo: dict[bytes, int] = {}
        held = 0
        for batch in batches:
            digests, totals = [], []
            for digest, text in zip(batch.column("digest").to_pylist(), batch.column("text")):
                words = text.as_py().encode().split()
                if hashlib.sha256(b" ".join(words)).hexdigest() != digest:
                    continue
                new = [w for w in dict.fromkeys(words) if w not in memo]
                if new:
                    if held > MEMO_BYTES:
                        memo, held = {}, 0
                        new = list(dict.fromkeys(words))
                    held += sum(map(len, new)) + 100 * len(new)
                    encoded = tokenizer.encode_batch_fast([w.decode() for w in new], add_special_tokens=False)
                    memo.update(zip(new, map(len, encoded)))
                digests.append(digest)
                totals.append(sum(map(memo.__getitem__, words)))
            yield pa.record_batch([pa.array(digests, pa.string()), pa.array(totals, pa.int64())],
                                  names=["digest", "n_tokens"])

    return count


def read_cache(spark: SparkSession, cache_dir: str, tokenizer: str) -> DataFrame:
    """Stored counts of one tokenizer, one row per digest; empty if nothing is stored."""
    path = spark._jvm.org.apache.hadoop.fs.Path(cache_dir)
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], "digest string, n_tokens long")
    rows = spark.read.schema(CACHE_SCHEMA).parquet(cache_dir).where(F.col("tokenizer") == tokenizer)
    return rows.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, tokenizer_file: str, cache_dir: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` for each row of ``docs``.

    Needs ``doc_id`` and ``text``; other columns are ignored. NULL and empty
    texts have 0 bytes and 0 tokens. Repeated rows each give a row. Begin, end
    and other added tokens are not counted; special strings inside a text are
    treated as the tokenizer does by default. ``tokenizer_file`` is a JSON file
    whose tokenizer drops white space; the folder ``cache_dir`` is shared and
    grows by the texts that it lacked.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    version = hashlib.sha256(tokenizer_json.encode()).hexdigest()

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # Digests are taken once; texts are read again only to encode the missing ones.
    keyed = Scratch(spark, "token-counts").keep("digests", texts.select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
        F.sha2(normalised(F.col("text")).cast("binary"), 256).alias("digest")))
    known = read_cache(spark, cache_dir, version)
    missing = keyed.groupBy("digest").agg(F.min("doc_id").alias("chosen")).join(known, "digest", "left_anti")
    chosen = texts.join(missing, texts.doc_id.eqNullSafe(missing.chosen))
    fresh = chosen.select("digest", "text").mapInArrow(word_counter(tokenizer_json), "digest string, n_tokens long")
    fresh.withColumn("tokenizer", F.lit(version)).write.mode("append").parquet(cache_dir)

    counts = read_cache(spark, cache_dir, version)
    return keyed.join(counts, "digest", "left").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def document_tokens(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents with a word-level tokenizer and a cache of this run's own."""
    import os

    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), f"{folder}/word_bpe_49k.json",
                        Scratch(spark, "token-counts").path("cache"))
