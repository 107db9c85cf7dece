"""Erasing people from every stored copy of the data.

A copy is never rewritten in place: the rows that stay are first written
whole to a folder of their own, then take the copy's place. If a run breaks
off in between, the next one finds that folder and finishes the replacement
before it does anything else, so no other rows are lost.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ..session import AVRO
from ..sinks.lake import Lake
from ..sinks.writers import path_exists, replace_table, write_snapshot
from ..sources.catalog import list_tables
from ..sources.snapshots import read_snapshot, snapshot_days
from .loads import BATCH

KEY = "candidate_id"
# Tables that name people, in the source and in the warehouse.
SOURCE_COPIES = ("candidates", "applyfor")
WAREHOUSE_COPIES = ("dim_candidate", "fact_candidate_log")

ERASURE_REPORT = StructType([
    StructField("layer", StringType(), False),
    StructField("table_name", StringType(), False),
    StructField("removed", LongType(), False),
    StructField("remaining", LongType(), False),
])


@dataclass(frozen=True)
class Copy:
    """One stored copy of a table: a dated snapshot (``day``) or a catalog table (``database``)."""

    layer: str
    table: str
    day: str | None = None
    database: str | None = None

    @property
    def label(self) -> str:
        return f"{self.layer}.{self.table}.{self.day or 'table'}"


def stored_copies(spark: SparkSession, lake: Lake) -> list[Copy]:
    """All copies of tables that name people, as they are found now."""
    copies = []
    for layer, root, names in (("staging", lake.staging_root, SOURCE_COPIES), ("export", f"{lake.root}/dwh", WAREHOUSE_COPIES)):
        if path_exists(spark, root):
            copies += [Copy(layer, r.table_name, day=str(r.snapshot_day)) for r in snapshot_days(spark, root).collect() if r.table_name in names]
    for layer, database, names in (("ods", lake.ods_db, SOURCE_COPIES), ("dwh", lake.dwh_db, WAREHOUSE_COPIES)):
        if spark.catalog.databaseExists(database):
            copies += [Copy(layer, n, database=database) for n in list_tables(spark, database) if n in names]
    return sorted(copies, key=lambda c: c.label)


def folder_of(lake: Lake, copy: Copy) -> str:
    if copy.database:
        return lake.table_dir(copy.database, copy.table)
    return (lake.snapshot_dir if copy.layer == "staging" else lake.export_dir)(copy.table, copy.day)


def read_copy(spark: SparkSession, lake: Lake, copy: Copy) -> DataFrame:
    return spark.table(f"`{copy.database}`.`{copy.table}`") if copy.database else read_snapshot(spark, folder_of(lake, copy))


def replace_copy(spark: SparkSession, lake: Lake, copy: Copy, kept: str) -> None:
    """Put the rows in the folder ``kept`` in the copy's place and mark that as done."""
    rows = spark.read.format("parquet" if copy.database else AVRO).load(kept)
    if copy.database:
        replace_table(rows, copy.database, copy.table, folder_of(lake, copy), [BATCH] if BATCH in rows.columns else None)
    else:
        write_snapshot(rows, folder_of(lake, copy))
    spark.range(1).coalesce(1).write.mode("overwrite").parquet(f"{kept}.done")


def finish_earlier_run(spark: SparkSession, lake: Lake) -> None:
    """Replacements that an earlier run had written whole but not put in place."""
    root = spark._jvm.org.apache.hadoop.fs.Path(f"{lake.root}/erasure/*/*/_SUCCESS")
    found = root.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(root)
    for status in found or []:
        kept = status.getPath().getParent()
        layer, *rest = kept.getName().split(".")
        if len(rest) != 2 or path_exists(spark, f"{kept}.done"):
            continue
        table, day = rest
        database = {"ods": lake.ods_db, "dwh": lake.dwh_db}.get(layer)
        replace_copy(spark, lake, Copy(layer, table, None if database else day, database), kept.toString())


def erase_candidates(spark: SparkSession, lake: Lake, people: DataFrame) -> DataFrame:
    """Remove every row of the candidates in ``people`` (``candidate_id``) from all layers.

    Covers all days of staged snapshots and exports, the raw copies and the
    warehouse tables. Rows without a candidate stay. Returns the rows removed
    and left per layer and table; a repeated run removes none. Counts that no
    longer name anyone, such as the recruiter snapshot, are not touched.
    """
    finish_earlier_run(spark, lake)
    run = f"{lake.root}/erasure/{uuid.uuid4().hex[:12]}"
    # Written down first: the list may itself come from a copy that is about to change.
    people.select(KEY).where(F.col(KEY).isNotNull()).distinct().write.parquet(f"{run}/people")
    people = spark.read.parquet(f"{run}/people")
    totals: dict[tuple[str, str], list[int]] = {}
    for copy in stored_copies(spark, lake):
        rows = read_copy(spark, lake, copy)
        before, removed = rows.count(), rows.join(people, KEY, "left_semi").count()
        if removed:
            # Rows without a candidate match no one; they needn't be shuffled for the join.
            left = rows.where(F.col(KEY).isNotNull()).join(people, KEY, "left_anti").select(*rows.columns).unionByName(rows.where(F.col(KEY).isNull()))
            kept = f"{run}/{copy.label}"
            left.write.format("parquet" if copy.database else AVRO).save(kept)
            replace_copy(spark, lake, copy, kept)
            now = read_copy(spark, lake, copy)
            if now.count() != before - removed or not now.join(people, KEY, "left_semi").isEmpty():
                raise RuntimeError(f"{copy.label} still names erased people or lost other rows; they are whole in {kept}")
        total = totals.setdefault((copy.layer, copy.table), [0, 0])
        total[0] += removed
        total[1] += before - removed
    # The list of people and the second copies have served; a run that breaks off leaves its own.
    made = spark._jvm.org.apache.hadoop.fs.Path(run)
    made.getFileSystem(spark._jsc.hadoopConfiguration()).delete(made, True)
    return spark.createDataFrame([(*key, *counts) for key, counts in totals.items()], ERASURE_REPORT)
