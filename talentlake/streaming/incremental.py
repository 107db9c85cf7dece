"""Keyed, bucketed incremental maintenance of a derived table.

``BucketedView`` keeps two folders, both partitioned by a hash bucket of the
key:

* the *store*: every input batch, written under ``(bucket, batch)``. Writing
  a batch again replaces its own folder, so a replayed batch never adds rows.
* the *view*: ``derive(rows)`` of all stored rows, per bucket.

Applying a batch stores it, derives the view rows of the keys the batch
holds from all rows stored for those keys, keeps the current view rows of
the other keys in the touched buckets, writes the new bucket contents to a
staging folder, and swaps those buckets into the view with a dynamic
partition overwrite. The swap reads only the staging folder, so no job
overwrites a path it reads. Any order of batches gives the same view,
because each key is always derived from all rows stored for it.

Work per batch grows with the rows stored for the batch's keys plus the
size of the touched buckets; choose ``buckets`` so that a bucket stays a
small share of the view (about one bucket per gigabyte of view).
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKET = "tl_bucket"
BATCH = "tl_batch"


def bucket_of(keys: list[str], buckets: int):
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def by_bucket(df: DataFrame) -> DataFrame:
    """``df`` with each bucket's rows together, so that few files are written.
    Adaptive execution deals a bucket that holds much more than the others,
    such as that of a hot opening, out to several tasks."""
    return df.hint("rebalance", F.col(BUCKET))


class BucketedView:
    def __init__(self, spark: SparkSession, root: str, keys: list[str],
                 derive: Callable[[DataFrame], DataFrame], buckets: int = 32):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.derive = derive
        self.buckets = buckets

    @property
    def store_path(self) -> str:
        return f"{self.root}/store"

    @property
    def view_path(self) -> str:
        return f"{self.root}/view"

    def _staging_path(self, batch_id) -> str:
        return f"{self.root}/incoming/batch={batch_id}"

    def _stored_rows(self) -> DataFrame:
        return self.spark.read.parquet(self.store_path).withColumn(BATCH, F.col(BATCH).cast("string"))

    def _current_view(self) -> DataFrame | None:
        from pyspark.errors import AnalysisException
        try:
            return self.spark.read.parquet(self.view_path)
        except AnalysisException:
            return None

    def _key_match(self, left: DataFrame, keys: DataFrame):
        return [left[k].eqNullSafe(keys[f"_touched_{k}"]) for k in self.keys]

    def apply(self, batch: DataFrame, batch_id) -> None:
        """Merge one batch; replaying a batch id leaves the view unchanged.

        Only the keys present in the batch are derived again, from all rows
        stored for them; the other keys of the touched buckets keep their
        current view rows. The new bucket contents are staged on shared
        storage and then swapped in.
        """
        tagged = (batch.withColumn(BUCKET, bucket_of(self.keys, self.buckets))
                  .withColumn(BATCH, F.lit(str(batch_id))))
        (by_bucket(tagged).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(BUCKET, BATCH).parquet(self.store_path))
        store = self._stored_rows()
        this_batch = store.where(F.col(BATCH) == str(batch_id))
        # the touched buckets are at most ``buckets`` small integers
        touched = [r[0] for r in this_batch.select(BUCKET).distinct().collect()]
        if not touched:
            return
        touched_keys = this_batch.select(*[F.col(k).alias(f"_touched_{k}") for k in self.keys]) \
            .distinct()
        rows = store.where(F.col(BUCKET).isin(touched))
        rows = rows.join(touched_keys, self._key_match(rows, touched_keys), "left_semi")
        fresh = self.derive(rows).withColumn(BUCKET, bucket_of(self.keys, self.buckets))
        current = self._current_view()
        if current is not None:
            kept = current.where(F.col(BUCKET).isin(touched))
            kept = kept.join(touched_keys, self._key_match(kept, touched_keys), "left_anti")
            fresh = kept.unionByName(fresh)
        staging = self._staging_path(batch_id)
        fresh.write.mode("overwrite").parquet(staging)
        (by_bucket(self.spark.read.parquet(staging)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(self.view_path))

    def stored(self) -> DataFrame:
        return self._stored_rows().drop(BUCKET)

    def view(self) -> DataFrame:
        return self.spark.read.parquet(self.view_path).drop(BUCKET)


def run_stream(spark: SparkSession, stream: DataFrame, view: BucketedView, checkpoint: str,
               prepare: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Drive ``view`` from a streaming DataFrame until the input available now
    is consumed. Progress is kept in ``checkpoint``: a restart resumes after
    the last committed micro-batch, and a micro-batch retried after a
    failure is replayed under the same id."""
    def each(batch: DataFrame, batch_id: int) -> None:
        view.apply(prepare(batch) if prepare else batch, batch_id)

    query = (stream.writeStream.foreachBatch(each)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
