"""Cleaning up after the recurring appends: one complete batch a day stays, in few files."""

from __future__ import annotations

import re
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from ..sinks.lake import Lake
from ..sinks.writers import overwrite_partition, path_exists
from .loads import APPEND_TARGETS, BATCH, parallel

# Batches named by day and hour. Others, such as a full refresh, are left alone.
HOURLY = re.compile(r"\d{10}")
FILE_BYTES = 256 << 20

COMPACTION_REPORT = StructType([
    StructField("table_name", StringType(), False),
    StructField("batch_id", StringType(), False),
    StructField("kept", BooleanType(), False),
    StructField("rows_before", LongType(), False),
    StructField("rows_after", LongType(), False),
])


def found_paths(spark: SparkSession, pattern: str) -> list:
    """Status of each file that ``pattern`` matches."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    return list(path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or [])


def hourly_batches(spark: SparkSession, database: str, table: str) -> set[str]:
    """Batches that finished writing ``table``, also those that added no rows."""
    partitions = [r.partition.split("=", 1)[1] for r in spark.sql(f"SHOW PARTITIONS `{database}`.`{table}`").collect()]
    return {b for b in partitions if HOURLY.fullmatch(b)}


def batches_to_keep(written: dict[str, set[str]]) -> dict[str, bool]:
    """For each batch, whether it stays: the day's latest that all tables have, or all of a day without one."""
    batches = sorted(set().union(*written.values()))
    latest = {b[:8]: b for b in batches if all(b in of_table for of_table in written.values())}
    return {b: latest.get(b[:8], b) == b for b in batches}


def batch_rows(spark: SparkSession, lake: Lake) -> dict[tuple[str, str], int]:
    """Rows per table and batch: one number for each append, however large it was."""
    counts = [spark.table(f"`{lake.dwh_db}`.`{name}`").groupBy(BATCH).agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("name"), BATCH, "n")
              for name in APPEND_TARGETS]
    return {(r["name"], r[BATCH]): r.n for r in reduce(DataFrame.unionByName, counts).collect()}


def replace_batch(spark: SparkSession, lake: Lake, table: str, batch: str, rows: DataFrame) -> None:
    overwrite_partition(spark, rows, lake.dwh_db, table, lake.table_dir(lake.dwh_db, table), BATCH, batch)


def finish_earlier_run(spark: SparkSession, lake: Lake) -> None:
    """Put back batches whose replacement broke off.

    Such a batch has a whole second copy, and its own folder was not marked as
    complete since. A batch that was written again meanwhile is complete.
    """
    for status in found_paths(spark, f"{lake.root}/compaction/*/*/_SUCCESS"):
        copy = status.getPath().getParent()
        table, batch = copy.getName().split(".")
        if not path_exists(spark, f"{lake.table_dir(lake.dwh_db, table)}/{BATCH}={batch}/_SUCCESS"):
            replace_batch(spark, lake, table, batch, spark.read.parquet(copy.toString()))


def compact_warehouse(spark: SparkSession, lake: Lake, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Keep each day's last complete append, the same in all tables, and empty the day's others.

    An append is complete when every table has its partition. A day without a
    complete one stays as it is. Kept batches in more files than their size
    calls for are written anew in files of about ``file_bytes``: first whole to
    a folder of their own, then in place, so that a run that breaks off can be
    repeated. Returns the rows per table and batch before and after.
    """
    finish_earlier_run(spark, lake)
    run = f"{lake.root}/compaction/{uuid.uuid4().hex[:12]}"
    keep = batches_to_keep({name: hourly_batches(spark, lake.dwh_db, name) for name in APPEND_TARGETS})
    before = batch_rows(spark, lake)

    def clean(item: tuple[str, str]) -> None:
        table, batch = item
        stored = spark.table(f"`{lake.dwh_db}`.`{table}`").where(F.col(BATCH) == batch).drop(BATCH)
        if not keep[batch]:
            replace_batch(spark, lake, table, batch, spark.createDataFrame([], stored.schema))
            return
        files = found_paths(spark, f"{lake.table_dir(lake.dwh_db, table)}/{BATCH}={batch}/part-*")
        wanted = 1 + sum(f.getLen() for f in files) // file_bytes
        if len(files) > wanted:
            copy = f"{run}/{table}.{batch}"
            stored.coalesce(wanted).write.parquet(copy)
            replace_batch(spark, lake, table, batch, spark.read.schema(stored.schema).parquet(copy))

    parallel([(table, batch) for table in APPEND_TARGETS for batch in keep if before.get((table, batch))], clean)
    after = batch_rows(spark, lake)
    # The second copies have served; a run that breaks off leaves its own.
    made = spark._jvm.org.apache.hadoop.fs.Path(run)
    made.getFileSystem(spark._jsc.hadoopConfiguration()).delete(made, True)
    report = [(table, batch, kept, before.get((table, batch), 0), after.get((table, batch), 0)) for table in APPEND_TARGETS for batch, kept in keep.items()]
    return spark.createDataFrame(report, COMPACTION_REPORT)
