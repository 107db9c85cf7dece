"""Quality rules, and a likelihood ratio between trusted texts and the whole corpus.

Texts are cut at white space and before each of ``SYMBOLS`` and ``!``. The 1- and
2-grams of these tokens, hashed into ``BUCKETS``, are counted in trusted texts and in
all texts. A text's ratio is the mean over its n-grams of
``ln(share among trusted / share in the corpus)``; texts far below zero
consist of what trusted texts lack. All work is done by built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .scratch import Scratch
from .text_columns import paired, replaced, words

BUCKETS = 1 << 14
# Trusted counts are smoothed as if this many more n-grams, spread as in the corpus, had been seen.
PRIOR = 1000.0
MIN_RATIO = -0.5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW = 5

SYMBOLS = "#*$%&|<>"
# Places in a text are packed beside hashes, in so many bits.
PLACE_BITS = 26


def spaced(text: Column) -> Column:
    """``text`` with a space before each symbol, so that it is a token of its own."""
    return replaced(F.coalesce(text, F.lit("")), SYMBOLS, " {}")


def with_grams(df: DataFrame) -> DataFrame:
    """Adds ``grams``, hashes of the 1- and 2-grams of the text in ``_spaced``."""
    tokens = F.transform(words(replaced(F.col("_spaced"), "!", " {}")), lambda t: F.xxhash64(t))
    return df.withColumn("_tokens", tokens).withColumn(
        "grams", F.concat("_tokens", paired(F.col("_tokens"), F.col("_tokens"), 1))).drop("_tokens")


def bucket(gram: Column) -> Column:
    return F.pmod(gram, F.lit(BUCKETS)).cast("int")


def log_ratios(docs: DataFrame, trusted: DataFrame, scratch: Scratch) -> Column:
    """For each bucket, ln(share in trusted texts / share in ``docs``), as one list.

    ``trusted`` names their ``doc_id``. All texts are counted, whole. Without
    trusted texts every ratio is 0.
    """
    good = trusted.select("doc_id").distinct().withColumn("good", F.lit(1))
    marked = docs.select("doc_id", "text").join(good.hint("shuffle_hash"), "doc_id", "left")
    # The outer form keeps Spark from computing the list once more, to test it for being empty.
    grams = with_grams(marked.select("good", spaced(F.col("text")).alias("_spaced"))).select("good", F.explode_outer("grams").alias("gram"))
    found = grams.groupBy(bucket(F.col("gram")).alias("bucket")).agg(F.count("*").alias("n"), F.count("good").alias("t"))
    every = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    counts = scratch.keep("gram-counts", every.join(found, "bucket", "left").fillna(0))
    share = F.greatest(F.col("n"), F.lit(1)) / F.greatest(counts.agg(F.sum("n")).scalar(), F.lit(1))
    ratio = F.log((F.col("t") + PRIOR * share) / (counts.agg(F.sum("t")).scalar() + PRIOR) / share)
    # BUCKETS numbers, as one constant of the plan.
    rows = counts.select("bucket", ratio.alias("ratio")).orderBy("bucket").collect()
    return F.split(F.lit(",".join(f"{r['ratio']:.4f}" for r in rows)), ",").cast("array<double>")


def with_repeats(df: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``: words covered by windows that occur at least twice in ``_windows``, their hashes by first word.

    Each step is a column of its own, which Spark evaluates once.
    """
    low = (1 << PLACE_BITS) - 1
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    placed = F.transform("_windows", lambda h, i: h.bitwiseAND(F.lit(~low)).bitwiseOR(i.cast("long")))

    def twin(a: Column, b: Column) -> Column:
        """``a``'s place if ``b`` is the same window elsewhere."""
        place = a.bitwiseAND(F.lit(low)).cast("int")
        return F.when((a.bitwiseXOR(b).between(0, low)) & (
            F.element_at("_windows", place + 1) == F.element_at("_windows", b.bitwiseAND(F.lit(low)).cast("int") + 1)), place)

    # Sorted by hash, each repeated window has an equal neighbour.
    twins = F.concat(F.zip_with("_placed", "_after", twin), F.zip_with("_after", "_placed", twin))
    steps = F.zip_with("_places", F.slice("_places", 2, 1 << 30), lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
    return (df.withColumn("_placed", F.when(repeats, F.sort_array(placed)))
            .withColumn("_after", F.slice("_placed", 2, 1 << 30))
            .withColumn("_places", F.sort_array(F.array_distinct(F.array_compact(twins))))
            .withColumn("n_repeat_words", F.coalesce(F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step), F.lit(0)))
            .drop("_placed", "_after", "_places"))


def rule_figures(docs: DataFrame) -> DataFrame:
    """Adds the figures that the rules judge to each row of ``docs``, and its text as ``_spaced``."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    df = (docs.withColumn("_spaced", spaced(text)).withColumn("_text_words", words(text)).withColumn("_lines", lines)
          .withColumn("_words", F.transform("_text_words", lambda w: F.xxhash64(w)))
          .withColumn("_pairs", paired(F.col("_words"), F.col("_words"), 1))
          .withColumn("_fours", paired(F.col("_pairs"), F.col("_pairs"), 2))
          .withColumn("_windows", paired(F.col("_fours"), F.col("_words"), 4)))
    return (with_repeats(df).withColumn("n_words", F.size("_words").cast("long"))
            .withColumn("word_chars", F.length(F.array_join("_text_words", "")).cast("long"))
            .withColumn("n_symbols", (F.octet_length("_spaced") - F.octet_length(text)).cast("long"))
            .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
            .drop("_text_words", "_words", "_lines", "_pairs", "_fours", "_windows"))


def judge(docs: DataFrame, trusted: DataFrame, scratch: Scratch, min_ratio: float = MIN_RATIO) -> DataFrame:
    """Adds the rules' figures, ``base_failed``, ``ratio`` and ``kept`` to each row of ``docs``.

    Needs ``doc_id`` and ``text``; ``trusted`` has the ``doc_id`` of texts to resemble.
    ``base_failed``: fewer than ``MIN_WORDS`` words, or more than
    ``MAX_REPEAT_PERCENT`` of them in repeated windows of five. ``ratio`` is
    the mean over a text's n-grams, 0 without any. Kept are texts that pass
    the base rules and have a ratio of ``min_ratio`` or more. A NULL text
    counts as empty; repeated rows are judged alike.
    """
    ratios = log_ratios(docs, trusted, scratch)
    total = F.aggregate("grams", F.lit(0.0), lambda total, g: total + F.element_at(ratios, bucket(g) + 1))
    ratio = F.when(F.size("grams") > 0, total / F.size("grams")).otherwise(F.lit(0.0))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (with_grams(rule_figures(docs)).withColumn("ratio", ratio).drop("grams", "_spaced")
            .withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= min_ratio)))


def document_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rule figures and verdicts for all documents; those labelled as good are the trusted texts."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    trusted = spark.read.parquet(f"{sf_dir}/labels.parquet").where("quality = 1")
    return judge(docs, trusted, Scratch(spark, "quality-rules")).drop("text")
