"""Groups of documents whose sets of word n-grams overlap, by an exact similarity join.

Sets are only compared inside tiles: documents that may be similar, of about
the same size. Three steps find these documents without losing a pair:

- Of each set the rarest shingles are looked up. Two similar sets share
  several of them, so a document that shares fewer with all others together
  has no partner.
- Documents that are left and share one of their rarest shingles form a group.
- Groups are cut into tiles of bounded size, by set size where they are large.

In a tile every set has a bitmap of hashed shingles. Bits that one set lacks
stand for shingles that it lacks, which bounds the overlap from above; only
pairs that can still be similar have their sorted sets intersected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .components import connected_components
from .near_dedup import frequent_shingles, shingle_sets
from .scratch import Scratch
from .words import lower_ascii, slices, split

# Shingles in the sets of one tile: 8 MB. A longer set has tiles of its own.
TILE = 1 << 20
# A similar pair shares one looked-up shingle and one more for so many shingles of the smaller set.
SPARE = 20
# Documents of each part that stand for it when the tiles of a large group are first brought together.
DELEGATES = 16


def looked_up(shingles: np.ndarray, frequent: tuple[np.ndarray, np.ndarray], percent: int) -> np.ndarray:
    """The rarest of the sorted ``shingles``: as many as a similar set may lack, and 1 + size / ``SPARE`` more."""
    known, count = frequent
    rank = np.zeros(len(shingles), np.int64)
    if len(known):
        at = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
        rank = np.where(known[at] == shingles, count[at], 0)
    size = len(shingles)
    return shingles[np.argsort(rank, kind="stable")[:size + -percent * size // 100 + 1 + size // SPARE]].view(np.int64)


def sketcher(n: int, frequent: tuple[np.ndarray, np.ndarray], percent: int):
    """A ``mapInArrow`` function: (doc_id, text) to the set's size, digest and looked-up shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in slices(batch.column("text")):
                sets = list(shingle_sets(split(lower_ascii(data), offsets), n))
                yield pa.record_batch([
                    batch.column("doc_id").slice(a, b - a), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    pa.array([looked_up(s, frequent, percent) if len(s) else None for s in sets], pa.list_(pa.int64()))],
                    names=["doc_id", "n_shingles", "digest", "rare"])

    return run


def set_reader(n: int):
    """A ``mapInArrow`` function: adds the sorted set to documents whose text has the ``digest``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in slices(batch.column("text")):
                raw = [s.tobytes() for s in shingle_sets(split(lower_ascii(data), offsets), n)]
                right = [blake2b(s, digest_size=16).digest() == d for s, d in zip(raw, batch.column("digest").slice(a, b - a).to_pylist())]
                rows = batch.select(["doc_id", "group", "n_shingles"]).slice(a, b - a)
                yield pa.record_batch([*rows.columns, pa.array(raw, pa.binary())],
                                      names=["doc_id", "group", "n_shingles", "shingles"]).filter(pa.array(right, pa.bool_()))

    return run


def bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """A row of bits for each set, about four for each shingle of a usual one."""
    words = 1 << min(6, max(2, (sum(map(len, sets)) // max(1, len(sets)) // 16).bit_length()))
    bits = np.zeros((len(sets), words), np.uint64)
    for row, shingles in zip(bits, sets):
        place = shingles >> np.uint64(64 - 6 - words.bit_length() + 1)
        np.bitwise_or.at(row, (place >> np.uint64(6)).astype(np.int64), np.uint64(1) << (place & np.uint64(63)))
    return bits


def tile_links(percent: int):
    """An ``applyInArrow`` function: links ``a``, ``b`` that join all parts of a tile which similar pairs connect.

    Pairs of one part need no link, nor do pairs of which neither is marked ``open``.
    """

    def run(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("n_shingles", "ascending"), ("doc_id", "ascending")])
        doc, size, mark = (tile.column(c).to_numpy() for c in ("doc_id", "n_shingles", "open"))
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in tile.column("shingles").combine_chunks()]
        part = np.unique(tile.column("part").to_numpy(), return_inverse=True)[1]
        bits = bitmaps(sets)
        absent = ~bits
        # Sets from here on are too large for each one.
        end = np.searchsorted(percent * size, 100 * size, "right")
        links = []
        for i in range(len(doc)):
            j = np.arange(i + 1, end[i])
            j = j[(part[j] != part[i]) & (mark[j] | mark[i])]
            if not len(j):
                continue
            common = np.minimum(size[i] - np.bitwise_count(bits[i] & absent[j]).sum(1, dtype=np.int64),
                                size[j] - np.bitwise_count(bits[j] & absent[i]).sum(1, dtype=np.int64))
            can = (100 + percent) * common >= percent * (size[i] + size[j])
            j = j[can][np.argsort(-common[can] / size[j[can]], kind="stable")]
            while len(j):
                other = sets[j[0]]
                at = np.minimum(np.searchsorted(sets[i], other), size[i] - 1)
                common = np.count_nonzero(sets[i][at] == other)
                if (100 + percent) * common >= percent * (size[i] + size[j[0]]):
                    links.append((doc[i], doc[j[0]]))
                    part[part == part[j[0]]] = part[i]
                    j = j[part[j] != part[i]]
                else:
                    j = j[1:]
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def possible_groups(chosen: DataFrame, scratch: Scratch, percent: int) -> DataFrame:
    """``doc_id`` and ``group`` of documents that can have a similar one; similar documents are in one group.

    ``chosen``: ``doc_id``, ``n_shingles`` and ``rare``, without equal sets.
    """
    rows = chosen.select("doc_id", "n_shingles", F.explode("rare").alias("shingle"))
    shared = scratch.keep("shared", rows.withColumn("n", F.count("*").over(Window.partitionBy("shingle"))).where("n > 1"))
    least_partner = F.ceil(F.col("n_shingles") * percent / 100)
    # Equal for both of a pair, or lower: what the smaller one's partner could be short of.
    need = (1 + F.floor(least_partner / SPARE)).alias("need")
    able = shared.groupBy("doc_id", need).agg(F.count("*").alias("held")).where("held >= need")
    # Of so many shared shingles in one order for all documents, the first ones hold one that the partner's first ones hold.
    order = F.row_number().over(Window.partitionBy("doc_id").orderBy("n", "shingle"))
    first = shared.join(able, "doc_id").withColumn("place", order).where("place <= held - need + 1").select("doc_id", "shingle")
    first = scratch.keep("first-shared", first)
    least = first.groupBy("shingle").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least < most")
    edges = first.join(least, "shingle").where("doc_id <> least").select(F.col("doc_id").alias("a"), F.col("least").alias("b")).distinct()
    return connected_components(edges, scratch, "groups").select(F.col("node").alias("doc_id"), F.col("component").alias("group"))


def tiles_of(weight: Column) -> Column:
    return F.ceil(weight / TILE).cast("int")


def joined_parts(members: DataFrame, links: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """``members`` with ``part``: the smallest document that ``links`` lead to."""
    parts = connected_components(links, scratch, name)
    return members.drop("part").join(parts.withColumnRenamed("node", "doc_id"), "doc_id", "left") \
        .withColumn("part", F.coalesce("component", "doc_id")).drop("component")


def links_within(members: DataFrame, scratch: Scratch, percent: int) -> DataFrame:
    """Links that connect all similar documents of each group.

    ``members``: ``doc_id``, ``group``, ``n_shingles`` and ``shingles``. Groups
    that fill more than a tile are first joined inside their tiles, then by a
    few documents of each part; what lies outside a group's largest part then
    meets all tiles with sets of its size.
    """
    schema, compare = "a long, b long", tile_links(percent)
    # A set's bitmap and its row count as some shingles.
    weight = F.col("n_shingles") + 64
    band = F.floor(F.log("n_shingles") / -math.log(percent / 100)).cast("int")
    spread = F.xxhash64("doc_id")
    loads = members.groupBy("group", band.alias("band")).agg(F.sum(weight).alias("load"))
    loads = loads.join(loads.groupBy("group").agg(F.sum("load").alias("whole")), "group") \
        .withColumn("large", F.col("whole") > TILE).withColumn("tiles", F.when(F.col("large"), tiles_of(F.col("load"))).otherwise(1))
    placed = members.withColumn("band", band).join(loads.select("group", "band", "large", "tiles"), ["group", "band"]) \
        .withColumn("tile", F.pmod(spread, F.col("tiles")).cast("int")).withColumn("band", F.when(F.col("large"), F.col("band")).otherwise(-1))
    fields = ["doc_id", "n_shingles", "shingles", "part", "open"]
    alone = placed.withColumn("part", F.col("doc_id")).withColumn("open", F.lit(True))
    links = scratch.keep("tile-links", alone.select("group", "band", "tile", *fields).groupBy("group", "band", "tile").applyInArrow(compare, schema))

    large = scratch.keep("large-groups", placed.where("large").select("group", "band", "tile", "doc_id", "n_shingles", "shingles"))
    if large.isEmpty():
        return links
    parts = joined_parts(large, links, scratch, "tile-parts").withColumn("open", F.lit(True))
    few = parts.withColumn("place", F.row_number().over(Window.partitionBy("part").orderBy(spread))).where(F.col("place") <= DELEGATES)
    few = few.join(few.groupBy("group").agg(tiles_of(F.sum(weight)).alias("tiles")), "group")
    met = few.withColumn("tile", F.pmod(F.xxhash64("part"), F.col("tiles"))).select("group", "tile", *fields)
    links = links.unionByName(scratch.keep("delegate-links", met.groupBy("group", "tile").applyInArrow(compare, schema)))

    parts = scratch.keep("large-parts", joined_parts(large, links, scratch, "delegate-parts"))
    largest = parts.groupBy("group", "part").count().groupBy("group").agg(F.max_by("part", F.struct("count", "part")).alias("largest"))
    parts = parts.join(largest, "group").withColumn("open", F.col("part") != F.col("largest"))
    blocks = parts.groupBy("group", "band", "tile").agg(F.bool_or("open").alias("open"))
    left = blocks.where("open").select("group", F.col("band").alias("band_"), F.col("tile").alias("tile_"))
    both = scratch.keep("tile-pairs", left.join(blocks, "group").where("abs(band - band_) <= 1").select("group", "band_", "tile_", "band", "tile"))
    key = ["group", "band_", "tile_", "band", "tile"]
    # Of the first tile only its open documents come, unless it meets itself.
    mine = parts.where("open").withColumnsRenamed({"band": "band_", "tile": "tile_"}).join(both, ["group", "band_", "tile_"]) \
        .where("band <> band_ or tile <> tile_")
    crossed = parts.join(both, ["group", "band", "tile"]).select(*key, *fields).unionByName(mine.select(*key, *fields))
    return links.unionByName(scratch.keep("cross-links", crossed.groupBy(*key).applyInArrow(compare, schema)))


def similar_documents(docs: DataFrame, scratch: Scratch, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs`` (``doc_id``, ``text``).

    Documents are linked if their sets of ``shingle_words`` lower-case words in
    a row have a Jaccard similarity of ``percent`` or more; a shorter text is
    one shingle. ``component_id`` is the smallest ``doc_id`` that links lead
    to. NULL and empty texts are linked with nothing, rows without a ``doc_id``
    have no component, and rows that repeat one count as one document. Other
    columns are ignored.
    """
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = scratch.keep("sketches", ids.mapInArrow(
        sketcher(shingle_words, frequent_shingles(ids, shingle_words), percent), "doc_id long, n_shingles long, digest binary, rare array<long>"))
    # Equal sets are one node, however many documents have them.
    full = sketches.where("n_shingles > 0 and doc_id is not null")
    nodes = scratch.keep("nodes", full.groupBy("digest").agg(F.min("doc_id").alias("node")))
    chosen = full.join(nodes.select(F.col("node").alias("doc_id"), "digest"), ["doc_id", "digest"], "left_semi").dropDuplicates(["doc_id", "digest"])
    groups = possible_groups(chosen, scratch, percent)
    wanted = groups.join(nodes.withColumnRenamed("node", "doc_id"), "doc_id").join(full.select("digest", "n_shingles").distinct(), "digest")
    members = scratch.keep("members", ids.join(wanted, "doc_id").select("doc_id", "group", "n_shingles", "digest", "text")
                           .mapInArrow(set_reader(shingle_words), "doc_id long, group long, n_shingles long, shingles binary"))
    parts = connected_components(links_within(members, scratch, percent), scratch, "all")
    component = nodes.join(parts, "node").select("digest", "component")
    return sketches.select("doc_id", "n_shingles", "digest").join(
        nodes.join(component, "digest", "left").select("digest", F.coalesce("component", "node").alias("component_id")), "digest", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def document_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classes of documents whose four-word shingles agree to 85%."""
    return similar_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), Scratch(spark, "jaccard-join"), 4, 85)
