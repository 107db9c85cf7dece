"""The recurring append: each newly completed daily snapshot is appended
exactly once, in day order, surviving stops and restarts.

Completion markers (the manifests that ``stage_schema`` writes after all of
a day's tables) are read as a file stream, so a half-written snapshot is
never seen. Each micro-batch holds a handful of manifest rows; every day in
it is appended with the replay-safe append keyed by the day, so a batch
replayed after a failure rewrites the same partitions. The stream's
checkpoint records which manifests were consumed: a restart continues after
them, and a restart with no new manifest appends nothing.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from ..plans.loads import APPEND_TARGETS, append_snapshot_replay_safe
from ..sinks.lake import Lake
from ..sources.snapshots import MANIFEST_SCHEMA

DAY_REPORT = StructType([
    StructField("snapshot_day", IntegerType(), False),
    StructField("table_name", StringType(), False),
    StructField("row_count", LongType(), False),
])


def append_new_snapshots(spark: SparkSession, lake: Lake, checkpoint: str, as_of: datetime) -> None:
    """Append every completed snapshot not appended before, then stop."""
    manifests = spark.readStream.schema(MANIFEST_SCHEMA).json(lake.manifest_dir)

    def each(batch: DataFrame, batch_id: int) -> None:
        # one small row per completed day
        days = sorted({r.snapshot_day for r in batch.select("snapshot_day").collect()})
        for day in days:
            append_snapshot_replay_safe(spark, lake, day, as_of, batch_id=day)

    query = (manifests.writeStream.foreachBatch(each)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def appended_batches(spark: SparkSession, lake: Lake) -> DataFrame:
    """Rows per (day, target table) that completed snapshots brought to the
    append targets; rows of a full refresh or a plain append belong to no day."""
    frames = []
    for name in APPEND_TARGETS:
        if spark.catalog.tableExists(f"{lake.dwh_db}.{name}"):
            frames.append(spark.table(f"`{lake.dwh_db}`.`{name}`")
                          .where(F.col("batch_id").rlike(r"^\d{8}$"))
                          .groupBy(F.col("batch_id").cast("int").alias("snapshot_day"))
                          .agg(F.count(F.lit(1)).alias("row_count"))
                          .select("snapshot_day", F.lit(name).alias("table_name"), "row_count"))
    if not frames:
        return spark.createDataFrame([], DAY_REPORT)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
