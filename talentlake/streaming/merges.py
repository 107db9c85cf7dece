"""Keyed merges and change capture: the current stage of each application,
a keyed upsert of the candidate dimension, its type-2 history across daily
snapshots, and the multiset difference of two snapshots of the stage log.

Merges use ``BucketedView``: every merged batch is stored once under its own
id and the affected key buckets are re-derived, so merging a batch again
changes nothing and arrival order never matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.stage_log import APPLICATION_KEYS
from .incremental import BATCH, BucketedView

APPLYFOR_COLUMNS = ("candidate_id", "opening_id", "stage_in_name", "stage_in_time",
                    "next_stage_name", "next_stage_time", "note")


def _nulls_lowest(*cols: str):
    """Sort key in which NULL is the lowest value of each column."""
    parts = []
    for c in cols:
        parts += [F.col(c).isNotNull().alias(f"{c}_set"), F.col(c).alias(c)]
    return F.struct(*parts)


def _current_stage(rows: DataFrame) -> DataFrame:
    """Greatest row per application by (time, name, note), NULL lowest, and
    the number of distinct rows merged for it."""
    # Dealt out by application, repeated rows meet as well: one shuffle serves both steps.
    distinct_rows = rows.select(*APPLYFOR_COLUMNS).repartition(*APPLICATION_KEYS).distinct()
    order = _nulls_lowest("stage_in_time", "stage_in_name", "note")
    latest = F.struct("stage_in_name", "stage_in_time", "note")
    return (distinct_rows.groupBy(*APPLICATION_KEYS)
            .agg(F.max_by(latest, order).alias("cur"), F.count(F.lit(1)).alias("versions"))
            .select(*APPLICATION_KEYS, "cur.stage_in_name", "cur.stage_in_time", "cur.note",
                    "versions"))


def current_stage_view(spark: SparkSession, root: str, buckets: int = 32) -> BucketedView:
    return BucketedView(spark, root, list(APPLICATION_KEYS), _current_stage, buckets)


def merge_current_stage(view: BucketedView, batch: DataFrame, batch_id) -> None:
    """Merge stage rows into the keyed current-stage table. Rows without a
    candidate or an entry time are skipped; an older row never replaces a
    newer one, whatever order the batches arrive in."""
    rows = batch.where(F.col("candidate_id").isNotNull() & F.col("stage_in_time").isNotNull())
    view.apply(rows.select(*APPLYFOR_COLUMNS), batch_id)


def _latest_version(key: str, columns: list[str]):
    def derive(rows: DataFrame) -> DataFrame:
        order = F.struct(F.col(BATCH).cast("long").alias("b"), F.struct(*columns).alias("r"))
        return (rows.groupBy(key).agg(F.max_by(F.struct(*columns), order).alias("row"))
                .select("row.*"))
    return derive


def keyed_table_view(spark: SparkSession, root: str, key: str, columns: list[str],
                     buckets: int = 32) -> BucketedView:
    """A table keyed by ``key`` whose row is the one of the latest merged batch
    (batch ids are increasing integers)."""
    return BucketedView(spark, root, [key], _latest_version(key, columns), buckets)


def merge_by_key(view: BucketedView, batch: DataFrame, batch_id: int) -> None:
    """Upsert: batch rows replace the rows with the same key or are inserted;
    other keys keep their rows. Merging the same batch id again is harmless."""
    view.apply(batch, batch_id)


def scd2_history(snapshots: DataFrame, key: str, day_col: str, tracked: list[str]) -> DataFrame:
    """Type-2 history from dated full snapshots of a keyed table.

    For each key, a run of consecutive snapshots with equal tracked values is
    one version. ``valid_from`` is the run's first day; ``valid_to`` is the
    snapshot day after the run's last day (the day the value changed or the
    key disappeared), NULL while the version is still current. A key that a
    snapshot repeats counts once, with its greatest row. Windows are
    per key and ordered by day, so work grows with keys times snapshots; the
    only unpartitioned window runs over the distinct snapshot days.
    """
    days = snapshots.select(day_col).distinct()
    next_day = days.select(day_col, F.lead(day_col).over(Window.orderBy(day_col))
                           .alias("_next_snapshot"))
    once = snapshots.groupBy(key, day_col).agg(F.max(F.struct(*tracked)).alias("_sig"))
    rows = once.select(key, day_col, "_sig.*", "_sig").join(next_day, day_col)
    w = Window.partitionBy(key).orderBy(day_col)
    starts = rows.select(
        "*",
        (~F.lag("_sig").over(w).eqNullSafe(F.col("_sig"))
         | (F.lag("_next_snapshot").over(w) != F.col(day_col))).cast("int").alias("_start"))
    versions = starts.withColumn(
        "_version", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    runs = (versions.groupBy(key, "_version")
            .agg(F.min(day_col).alias("valid_from"), F.max(day_col).alias("_last_day"),
                 F.max_by(F.struct(*tracked), F.col(day_col)).alias("_row")))
    ends = next_day.select(F.col(day_col).alias("_last_day"), F.col("_next_snapshot").alias("valid_to"))
    return (runs.join(ends, "_last_day", "left")
            .select(key, *[F.col(f"_row.{c}").alias(c) for c in tracked], "valid_from", "valid_to",
                    F.col("valid_to").isNull().alias("is_current")))


def snapshot_diff(old: DataFrame, new: DataFrame, columns: list[str]) -> DataFrame:
    """Multiset difference of two snapshots on ``columns`` (NULL equal to NULL).

    One shuffle: both sides are tagged -1/+1, grouped by the full row value
    (partial aggregation first), and values whose counts differ are kept.
    """
    tagged = (old.select(*columns, F.lit(-1).alias("_d"))
              .unionByName(new.select(*columns, F.lit(1).alias("_d"))))
    diff = tagged.groupBy(*columns).agg(F.sum("_d").alias("_d")).where(F.col("_d") != 0)
    return diff.select(*columns,
                       F.when(F.col("_d") > 0, "added").otherwise("removed").alias("change"),
                       F.abs(F.col("_d")).cast("long").alias("copies"))
