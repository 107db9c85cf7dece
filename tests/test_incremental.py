"""Streams and merges: results equal the batch definitions whatever the
batch boundaries, replays and restarts."""

import os
import uuid
from collections import Counter
from datetime import datetime

from pyspark.sql import functions as F

from talentlake.context import shared_root
from talentlake.operators.funnel import opening_funnel
from talentlake.operators.stage_log import fact_candidate_log
from talentlake.operators.usage import query_usage_hourly
from talentlake.streaming.merges import (APPLYFOR_COLUMNS, current_stage_view, keyed_table_view,
                                         merge_by_key, merge_current_stage, scd2_history,
                                         snapshot_diff)
from talentlake.streaming.stage_stream import (stream_candidate_log, stream_opening_funnel,
                                               stream_query_usage)
from tests.oracle import row_multiset


def fresh(spark, name):
    return f"{shared_root(spark)}/talentlake-tests/{name}-{uuid.uuid4().hex[:8]}"


def split(df, parts):
    """Consecutive chunks of a small test table (random split keeps this simple)."""
    return df.randomSplit([1.0] * parts, seed=7)


def same(a, b):
    assert row_multiset(a.toPandas()) == row_multiset(b.toPandas())


def feed(chunks, inbox):
    for chunk in chunks:
        chunk.coalesce(1).write.mode("append").parquet(inbox)


def test_stream_candidate_log_with_restart(spark, small_dir):
    source = spark.read.parquet(os.path.join(small_dir, "applyfor.parquet"))
    root = fresh(spark, "log")
    chunks = split(source, 4)
    feed(chunks[:2], f"{root}/inbox")
    stream_candidate_log(spark, f"{root}/inbox", f"{root}/job", source.schema)
    feed(chunks[2:], f"{root}/inbox")
    out = stream_candidate_log(spark, f"{root}/inbox", f"{root}/job", source.schema)
    same(out.select(*fact_candidate_log(source).columns), fact_candidate_log(source))
    # a restart with nothing new changes nothing
    again = stream_candidate_log(spark, f"{root}/inbox", f"{root}/job", source.schema)
    same(again, out)


def test_stream_opening_funnel(spark, small_dir):
    source = spark.read.parquet(os.path.join(small_dir, "applyfor.parquet"))
    root = fresh(spark, "funnel")
    feed(split(source, 3), f"{root}/inbox")
    out = stream_opening_funnel(spark, f"{root}/inbox", f"{root}/job", source.schema)
    same(out.select(*opening_funnel(source).columns), opening_funnel(source))


def test_stream_query_usage_counts_late_rows(spark, small_dir):
    source = spark.read.parquet(os.path.join(small_dir, "query_log.parquet"))
    root = fresh(spark, "usage")
    feed(split(source, 3), f"{root}/inbox")
    out = stream_query_usage(spark, f"{root}/inbox", f"{root}/job", source.schema)
    same(out.select(*query_usage_hourly(source).columns), query_usage_hourly(source))


def brute_current_stage(rows):
    best, seen = {}, {}
    for r in rows:
        if r["candidate_id"] is None or r["stage_in_time"] is None:
            continue
        key = (r["candidate_id"], r["opening_id"])
        seen.setdefault(key, set()).add(tuple(r[c] for c in APPLYFOR_COLUMNS))
        order = tuple((r[c] is not None, r[c] if r[c] is not None else "") for c in
                      ("stage_in_time", "stage_in_name", "note"))
        if key not in best or order > best[key][0]:
            best[key] = (order, r)
    return {k: (v[1]["stage_in_name"], v[1]["stage_in_time"], v[1]["note"], len(seen[k]))
            for k, v in best.items()}


def test_current_stage_is_order_independent(spark, odd_dir):
    source = spark.read.parquet(os.path.join(odd_dir, "applyfor.parquet"))
    expected = brute_current_stage([r.asDict() for r in source.collect()])
    chunks = split(source, 3)
    for order in ([0, 1, 2], [2, 0, 1, 1]):
        view = current_stage_view(spark, fresh(spark, "current"), buckets=8)
        for i in order:
            merge_current_stage(view, chunks[i], i)
        got = {(r.candidate_id, r.opening_id): (r.stage_in_name, r.stage_in_time, r.note, r.versions)
               for r in view.view().collect()}
        assert got == expected


def test_merge_by_key_replaces_inserts_and_keeps(spark):
    cols = ["k", "v"]
    view = keyed_table_view(spark, fresh(spark, "upsert"), "k", cols, buckets=4)
    merge_by_key(view, spark.createDataFrame([(1, "a"), (3, "c")], "k long, v string"), 0)
    batch = spark.createDataFrame([(3, "C"), (6, "F")], "k long, v string")
    merge_by_key(view, batch, 1)
    merge_by_key(view, batch, 1)
    assert sorted(tuple(r) for r in view.view().collect()) == [(1, "a"), (3, "C"), (6, "F")]


def test_scd2_history_against_brute_force(spark):
    # made-up snapshots for the test: key 1 changes, key 2 disappears and returns, key 3 is new
    rows = [(1, "a", 1), (2, "x", 1), (1, "b", 2), (1, "b", 3), (2, "x", 3), (3, "z", 3)]
    snaps = spark.createDataFrame(rows, "k long, v string, day int")
    got = sorted(tuple(r) for r in scd2_history(snaps, "k", "day", ["v"]).collect())
    assert got == [(1, "a", 1, 2, False), (1, "b", 2, None, True),
                   (2, "x", 1, 2, False), (2, "x", 3, None, True), (3, "z", 3, None, True)]


def test_snapshot_diff_against_counter(spark):
    old_rows = [(1, "a"), (1, "a"), (2, None), (3, "c")]
    new_rows = [(1, "a"), (2, None), (2, None), (4, "d")]
    schema = "k long, v string"
    got = {(r.k, r.v): (r.change, r.copies) for r in
           snapshot_diff(spark.createDataFrame(old_rows, schema),
                         spark.createDataFrame(new_rows, schema), ["k", "v"]).collect()}
    delta = Counter(new_rows)
    delta.subtract(Counter(old_rows))
    expected = {k: ("added" if n > 0 else "removed", abs(n)) for k, n in delta.items() if n}
    assert got == expected


def test_a_hot_bucket_is_written_by_several_tasks(spark):
    view = keyed_table_view(spark, fresh(spark, "hot"), "k", ["k", "v"], buckets=4)
    rows = spark.range(200_000).select(F.lit(1).cast("long").alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("v"))
    settings = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m", "spark.sql.shuffle.partitions": "8"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        merge_by_key(view, rows, 0)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(spark.read.parquet(view.store_path).inputFiles()) > 3
    assert [r.v for r in view.view().collect()] == [rows.agg(F.max("v")).first()[0]]
