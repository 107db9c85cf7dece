"""Stage log, opening funnel and query usage kept current while their
source rows stream in, in batches of any size and with late rows.

Each job reads its source folder as a file stream (files in arrival order),
and maintains a ``BucketedView`` keyed so that every row that can change a
result row lands in the same bucket:

* stage log: by application (candidate, opening); the store holds the raw
  rows and each touched application is re-derived whole, so a row whose
  following stage arrives later is corrected, never duplicated;
* opening funnel: by opening; the store holds per-batch candidate flags,
  already reduced to one row per (opening, candidate) within the batch;
* query usage: by (username, hour); the store holds per-batch counts per
  query text, so a late query lands in its own hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.funnel import candidate_flags, count_candidates
from ..operators.stage_log import APPLICATION_KEYS, fact_candidate_log
from ..functions.times import parse_timestamp, truncate_to_hour
from .incremental import BATCH, BucketedView, run_stream


def _file_stream(spark: SparkSession, source_dir: str, schema, files_per_batch: int) -> DataFrame:
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source_dir))


def stage_log_view(spark: SparkSession, root: str, buckets: int = 32) -> BucketedView:
    return BucketedView(spark, root, list(APPLICATION_KEYS),
                        lambda rows: fact_candidate_log(rows.drop(BATCH)), buckets)


def stream_candidate_log(spark: SparkSession, source_dir: str, root: str, schema,
                         files_per_batch: int = 1, buckets: int = 32) -> DataFrame:
    view = stage_log_view(spark, root, buckets)
    run_stream(spark, _file_stream(spark, source_dir, schema, files_per_batch), view,
               f"{root}/checkpoint")
    return view.view()


def _funnel_from_flags(flags: DataFrame) -> DataFrame:
    merged = (flags.groupBy("opening_id", "candidate_id")
              .agg(F.bool_or("hired").alias("hired"), F.bool_or("offered").alias("offered"),
                   F.bool_or("on_time").alias("on_time")))
    return count_candidates(merged, "opening_id")


def opening_funnel_view(spark: SparkSession, root: str, buckets: int = 32) -> BucketedView:
    return BucketedView(spark, root, ["opening_id"], _funnel_from_flags, buckets)


def stream_opening_funnel(spark: SparkSession, source_dir: str, root: str, schema,
                          files_per_batch: int = 1, buckets: int = 32) -> DataFrame:
    view = opening_funnel_view(spark, root, buckets)
    run_stream(spark, _file_stream(spark, source_dir, schema, files_per_batch), view,
               f"{root}/checkpoint", prepare=candidate_flags)
    return view.view()


def _texts_per_hour(query_log: DataFrame) -> DataFrame:
    t = parse_timestamp("query_time", "query_time")
    return (query_log.select("username", t.alias("t"), "query_text")
            .where(F.col("t").isNotNull())
            .groupBy("username", truncate_to_hour("t").alias("hour"), "query_text")
            .agg(F.count(F.lit(1)).alias("n")))


def _usage_from_counts(counts: DataFrame) -> DataFrame:
    per_text = counts.groupBy("username", "hour", "query_text").agg(F.sum("n").alias("n"))
    return per_text.groupBy("username", "hour").agg(
        F.sum("n").alias("queries"), F.count(F.lit(1)).alias("distinct_texts"))


def query_usage_view(spark: SparkSession, root: str, buckets: int = 32) -> BucketedView:
    return BucketedView(spark, root, ["username", "hour"], _usage_from_counts, buckets)


def stream_query_usage(spark: SparkSession, source_dir: str, root: str, schema,
                       files_per_batch: int = 1, buckets: int = 32) -> DataFrame:
    view = query_usage_view(spark, root, buckets)
    run_stream(spark, _file_stream(spark, source_dir, schema, files_per_batch), view,
               f"{root}/checkpoint", prepare=_texts_per_hour)
    return view.view()
