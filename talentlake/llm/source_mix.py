"""Mixing sources to target weights by a low-discrepancy schedule.

Each source's documents, in a shuffled order that reruns repeat, form one
stream of words, cut into blocks of equal size. Slot ``i`` of the mix takes
the ``i``-th van der Corput point; the source whose share of the cumulative
targets holds this point fills the slot with its next block, starting anew
when its blocks are used up. Any stretch of the mix so has each source close
to its share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .scratch import Scratch
from .words import slices, split

BLOCK_WORDS = 1024
MAX_EPOCHS = 3
WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)

# Long running sums are taken in two levels: within ranges, and over the ranges' totals.
STREAM_PARTS = 4096
SLOT_PART = 1 << 16
BINS = 1024


def source_targets(sizes: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``target`` words for each row of ``sizes`` (``source_no``, ``source_size``, ``weight``).

    All words are shared by weight; a source's target stops at ``max_epochs``
    times its size, and what it leaves is shared among the others by weight.
    The table has one row per source.
    """
    cap = F.col("source_size") * float(max_epochs)
    by_room = Window.orderBy("room", "source_no")
    before, after = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(0, Window.unboundedFollowing)
    everything = by_room.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    total = F.sum("source_size").over(everything)
    # In order of the room per weight, full sources come first.
    level = (total - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    marked = (sizes.withColumn("cap", cap).withColumn("room", F.col("cap") / F.col("weight"))
              .withColumn("total", total).withColumn("full", F.col("room") <= level))
    left = F.col("total") - F.coalesce(F.sum(F.when(F.col("full"), F.col("cap"))).over(everything), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    return marked.withColumn("target", F.when(F.col("full"), F.col("cap")).otherwise(left * F.col("weight") / open_weight)) \
        .select(*sizes.columns, "target")


def running_sum(df: DataFrame, group: str, part: str, order: list[str], value: str, name: str) -> DataFrame:
    """Adds the sum of ``value`` over the rows before, within ``group``, by ``part`` and then ``order``."""
    parts = df.groupBy(group, part).agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_before", F.coalesce(F.sum("_sum").over(earlier), F.lit(0))).drop("_sum")
    within = Window.partitionBy(group, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (df.withColumn("_within", F.coalesce(F.sum(value).over(within), F.lit(0))).join(parts, [group, part])
            .withColumn(name, F.col("_before") + F.col("_within")).drop("_before", "_within"))


def slots(sources: DataFrame, count: int, block_words: int) -> DataFrame:
    """The schedule: ``slot``, ``source_no``, ``block`` and the ``limit`` of words to take from the block.

    ``sources`` has ``source_no``, ``source_size``, ``taken_words`` (a whole
    number) for each source.
    """
    spark = sources.sparkSession
    size, take = F.col("source_size"), F.col("taken_words")
    rest = take % size
    plan = (sources.where("taken_words > 0")
            .withColumn("blocks", F.ceil(size / block_words))
            .withColumn("quota", F.floor(take / size) * F.col("blocks") + F.ceil(rest / block_words))
            .withColumn("last_limit", F.when(rest > 0, rest - (F.ceil(rest / block_words) - 1) * block_words)))
    order = Window.orderBy("source_no")
    total = F.sum("taken_words").over(Window.partitionBy())
    upto = F.sum("taken_words").over(order.rowsBetween(Window.unboundedPreceding, 0))
    plan = plan.withColumn("low", (upto - take) / total).withColumn("high", upto / total)

    point = F.conv(F.reverse(F.lpad(F.bin("slot"), 52, "0")), 2, 10).cast("double") / float(1 << 52)
    points = spark.range(count).withColumnRenamed("id", "slot").withColumn("point", point) \
        .withColumn("bin", F.floor(F.col("point") * BINS))
    shares = plan.select("source_no", "low", "high", F.explode(F.sequence(
        F.floor(F.col("low") * BINS), F.least(F.floor(F.col("high") * BINS), F.lit(BINS - 1)))).alias("bin"))
    given = (points.join(shares, "bin").where("point >= low and point < high")
             .select("slot", "source_no", F.floor(F.col("slot") / SLOT_PART).alias("part"), F.lit(1).alias("one")))
    ranked = running_sum(given, "source_no", "part", ["slot"], "one", "rank").select("slot", "source_no", "rank")
    # The points give a source a few slots more or less than its quota: the first are dropped, the others added at the end.
    got = given.groupBy("source_no").count()
    added = (plan.join(got, "source_no", "left").withColumn("count", F.coalesce("count", F.lit(0))).where("count < quota")
             .select("source_no", F.explode(F.sequence("count", F.col("quota") - 1)).alias("rank"))
             .select((F.lit(count) + F.col("rank")).alias("slot"), "source_no", "rank"))
    last = (F.col("rank") == F.col("quota") - 1) & F.col("last_limit").isNotNull()
    return (ranked.unionByName(added).join(plan, "source_no").where("rank < quota")
            .select("slot", "source_no", (F.col("rank") % F.col("blocks")).alias("block"),
                    F.when(last, F.col("last_limit")).otherwise(F.lit(block_words)).alias("limit")))


def mix_sources(docs: DataFrame, scratch: Scratch, weights: tuple[float, ...] = WEIGHTS,
                max_epochs: int = MAX_EPOCHS, block_words: int = BLOCK_WORDS, seed: int = 17,
                carried: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Mix the sources of ``docs`` (``doc_id``, ``text``, ``source``; other columns are ignored).

    Sources in order of their names, NULL last, take ``weights`` in turn. The
    first result has a row per document: ``doc_id``, ``size`` in words,
    ``source_size``, ``target``, ``row`` (its place in the shuffled stream)
    and the columns ``carried`` from ``docs``. The second is the mix: ``slot``, ``row``, ``source_no``, and the
    words ``begin`` to before ``end`` of the document to take there. Documents
    without words have no part in it. An empty table gives empty results.
    Repeated rows count as documents of their own.
    """
    sized = scratch.keep("sizes", docs.select(
        "doc_id", "source", *carried, F.regexp_count("text", F.lit(WORD)).cast("long").alias("size"))
        .withColumn("size", F.coalesce("size", F.lit(0).cast("long"))))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    share = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("source_no") % len(weights) + 1).cast("int"))
    sources = scratch.keep("sources", source_targets(sources.withColumn("weight", share), max_epochs)
                           .withColumn("taken_words", F.round("target").cast("long")))

    named = sources.withColumnRenamed("source", "name")
    place = F.xxhash64(F.lit(seed), "doc_id", "size")
    streams = (sized.join(named, sized.source.eqNullSafe(named.name)).drop("name")
               .withColumn("place", place).withColumn("part", F.pmod("place", F.lit(STREAM_PARTS))))
    streams = scratch.keep("streams", running_sum(streams, "source_no", "part", ["place", "doc_id"], "size", "begin"))

    pieces = (streams.where("size > 0").withColumn("block", F.explode(F.sequence(
        F.floor(F.col("begin") / block_words), F.floor((F.col("begin") + F.col("size") - 1) / block_words))))
        .withColumn("from", F.greatest(F.col("begin"), F.col("block") * block_words))
        .withColumn("to", F.least(F.col("begin") + F.col("size"), (F.col("block") + 1) * block_words)))
    count = -(-(sources.agg(F.sum("taken_words")).first()[0] or 0) // block_words)
    # A block's pieces stand one after the other; a slot may end within the block.
    end = F.least(F.col("to"), F.col("block") * block_words + F.col("limit"))
    mix = (pieces.join(slots(sources, count, block_words), ["source_no", "block"]).withColumn("stop", end)
           .where(F.col("stop") > F.col("from"))
           .select("slot", "source_no", F.col("begin").alias("row"), "doc_id",
                   (F.col("from") - F.col("begin")).alias("begin"), (F.col("stop") - F.col("begin")).alias("end")))
    return streams.select("doc_id", "source_no", "size", "source_size", "target", F.col("begin").alias("row"), *carried), mix


def taken_words(docs: DataFrame, scratch: Scratch, **settings) -> DataFrame:
    """Per document: ``doc_id``, ``size``, ``source_size``, ``target`` and the words ``taken`` by the mix."""
    rows, mix = mix_sources(docs, scratch, **settings)
    taken = mix.groupBy("source_no", "row").agg(F.sum(F.col("end") - F.col("begin")).alias("taken"))
    # Documents without words share their place with the next one.
    found = rows.where("size > 0").join(taken, ["source_no", "row"], "left")
    return (found.unionByName(rows.where("size = 0"), allowMissingColumns=True)
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0).cast("long")).alias("taken")))


def mixed_texts(docs: DataFrame, scratch: Scratch, **settings) -> DataFrame:
    """The mix itself: a row for each slot and piece of a document in it.

    ``slot``, ``source_no``, ``row``, ``begin`` and ``end`` are as in the mix;
    the columns of ``docs`` follow, with only these words in ``text``. In order
    of ``slot``, then ``row`` and ``begin``, the texts have each source at its
    share all along.
    """
    # A number of its own tells each row from others with the same doc_id or none.
    numbered = scratch.keep("numbered", docs.withColumn("_id", F.monotonically_increasing_id()))
    rows, mix = mix_sources(numbered, scratch, carried=("_id",), **settings)
    places = ["slot", "source_no", "row", "begin", "end"]
    # A document's pieces are cut together, so that its text is sent and split once.
    pieces = (mix.join(rows.where("size > 0").select("source_no", "row", "_id"), ["source_no", "row"])
              .groupBy("_id").agg(F.collect_list(F.struct(*[F.col(c).cast("long") for c in places])).alias("_pieces")))
    others = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in slices(batch.column("text")):
                words, own = split(data, offsets), batch.column("_pieces").slice(first, end - first)
                row = np.repeat(np.arange(end - first), pc.list_value_length(own).to_numpy(zero_copy_only=False))
                at = own.flatten().flatten()
                texts = [words.row_text(r, a, b).decode() for r, a, b in zip(row.tolist(), at[3].to_pylist(), at[4].to_pylist())]
                yield pa.record_batch([*at, *(batch.column(c).take(pa.array(row + first)) for c in others), pa.array(texts, pa.string())],
                                      names=[*places, *others, "text"])

    schema = StructType.fromDDL(", ".join(f"{c} long" for c in places))
    schema = StructType([*schema.fields, *docs.select(*others, "text").schema.fields])
    return numbered.join(pieces, "_id").select(*docs.columns, "_pieces").mapInArrow(run, schema).select(*places, *docs.columns)


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a 5 : 2 : 1 mix of all sources takes from each document."""
    return taken_words(spark.read.parquet(f"{sf_dir}/documents.parquet"), Scratch(spark, "source-mix"))
