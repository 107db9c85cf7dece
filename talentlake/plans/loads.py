"""Batch loads: staging snapshots of the source, the raw-copy layer (ODS),
the full warehouse refresh, the temp copy for the hourly append, the append
itself and its replay-safe form, and the dated warehouse export.

Each table is written by its own Spark job; independent tables are written
concurrently from a small thread pool, which lets small tables share the
cluster instead of queueing behind the large one. Every load reports the
rows it wrote, counted during the write.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, IntegerType, LongType, StringType, StructField,
                               StructType)

from ..context import RunContext
from ..functions.cleaning import normalize_nulls
from ..operators.schema import require_valid_sources
from ..operators.stage_log import fact_candidate_log
from ..plans.models import build_models
from ..sinks.lake import Lake
from ..sinks.writers import (PARQUET_CODEC, align_by_name, ensure_database, ensure_partitioned_table, export_encoding,
                             insert_partition, overwrite_partition, replace_by_partition, replace_table,
                             staging_encoding, write_snapshot)
from ..sources.catalog import list_tables, read_catalog_table
from ..sources.jdbc import INFORMATION_SCHEMA_TABLES_SQL, jdbc_source_tables
from ..sources.snapshots import MANIFEST_SCHEMA, days_of, latest_days, read_snapshot
from ..sources.tables import APPEND_TABLES, SOURCE_TABLES, read_source_schema, read_table, read_tables

STAGE_REPORT = StructType([
    StructField("table_name", StringType(), False),
    StructField("snapshot_day", IntegerType(), False),
    StructField("row_count", LongType(), False),
    StructField("skipped", BooleanType(), False),
])
LOAD_REPORT = StructType([
    StructField("table_name", StringType(), False),
    StructField("snapshot_day", IntegerType(), False),
    StructField("row_count", LongType(), False),
])
COUNT_REPORT = StructType([
    StructField("table_name", StringType(), False),
    StructField("row_count", LongType(), False),
])
APPEND_REPORT = StructType([
    StructField("table_name", StringType(), False),
    StructField("rows_appended", LongType(), False),
])
BATCH_REPORT = StructType([
    StructField("table_name", StringType(), False),
    StructField("batch_id", StringType(), False),
    StructField("row_count", LongType(), False),
])

# Warehouse tables the hourly append writes (the query log is full-refresh only).
APPEND_TARGETS = ("dim_job", "dim_employee", "dim_department", "dim_candidate",
                  "fact_candidate_log", "fact_pic_tracking")

# Partition column of these tables: the batch that wrote a row, NULL for plain appends.
BATCH = "batch_id"

MAX_CONCURRENT_WRITES = 4


def parallel(items, fn):
    """Run ``fn`` over ``items`` as concurrent Spark jobs; results in order."""
    items = list(items)
    if len(items) <= 1:
        return [fn(i) for i in items]
    with ThreadPoolExecutor(max_workers=min(MAX_CONCURRENT_WRITES, len(items))) as pool:
        return list(pool.map(fn, items))


# ---- staging ----------------------------------------------------------------------------------

def stage_schema(spark: SparkSession, tables: dict[str, DataFrame], lake: Lake, day: str,
                 skip_empty: bool = True) -> DataFrame:
    """Snapshot every non-empty source table for ``day``.

    Text null tokens become NULL and times lose their fraction of a second.
    An empty table is skipped (its older snapshot stays current) and reported;
    with ``skip_empty=False`` it is staged as an empty snapshot instead.
    Each day's folder is overwritten, so a rerun replaces that day. A manifest
    naming the day's tables is written last, marking the snapshot complete.
    Required columns are checked before anything is written.
    """
    require_valid_sources(tables, tuple(tables))

    def stage(name: str):
        df = tables[name]
        if skip_empty and df.isEmpty():
            return (name, int(day), 0, True)
        rows = write_snapshot(staging_encoding(df), lake.snapshot_dir(name, day))
        return (name, int(day), rows, False)

    report = parallel(tables, stage)
    manifest = {"snapshot_day": day,
                "tables": json.dumps({n: c for n, _, c, s in report if not s}, sort_keys=True)}
    (spark.createDataFrame([manifest], MANIFEST_SCHEMA).coalesce(1)
     .write.mode("append").json(lake.manifest_dir))
    return spark.createDataFrame(report, STAGE_REPORT)


def stage_database_schema(spark: SparkSession, url: str, schema: str, lake: Lake, day: str,
                          options: dict[str, str] | None = None,
                          catalog_sql: str = INFORMATION_SCHEMA_TABLES_SQL) -> DataFrame:
    """``stage_schema`` for every base table of a live database, with the number of NULLs staged.

    Tables are found in the database's catalog and read in parallel ranges.
    Each is read once: the report's NULLs are counted in the staged files.
    """
    tables = {name.lower(): df for name, df in jdbc_source_tables(spark, url, schema, None, options, catalog_sql).items()}
    report = stage_schema(spark, tables, lake, day)

    def nulls(name: str) -> tuple[str, int]:
        staged = read_snapshot(spark, lake.snapshot_dir(name, day))
        missing = reduce(Column.__add__, [F.col(f"`{c}`").isNull().cast("long") for c in staged.columns])
        return name, staged.agg(F.sum(missing)).first()[0]

    counted = parallel([r.table_name for r in report.collect() if not r.skipped], nulls)
    return (report.join(spark.createDataFrame(counted, "table_name string, null_values long"), "table_name", "left")
            .select(*report.columns, F.coalesce("null_values", F.lit(0)).alias("null_values")))


def load_ods(spark: SparkSession, lake: Lake, day: str,
             tables: tuple[str, ...] = SOURCE_TABLES) -> DataFrame:
    """Replace ``ods.<table>`` with each table's latest snapshot not after ``day``.

    Snapshots are listed now, when the load runs. Older days stay readable
    under their own ``snapshot=`` folders (see ``read_history``); a table
    skipped on ``day`` keeps the contents of its previous snapshot.
    """
    ensure_database(spark, lake.ods_db)
    latest = latest_days(spark, lake.staging_root, day)
    names = [t for t in tables if t in latest]

    def load(name: str):
        snap = read_snapshot(spark, lake.snapshot_dir(name, str(latest[name])))
        rows = replace_table(snap, lake.ods_db, name, lake.table_dir(lake.ods_db, name))
        return (name, latest[name], rows)

    return spark.createDataFrame(parallel(names, load), LOAD_REPORT)


def snapshot_to_temp(spark: SparkSession, lake: Lake, day: str,
                     required: tuple[str, ...] = APPEND_TABLES) -> DataFrame:
    """Copy the snapshots of exactly ``day`` to ``tmp.temp_<table>``.

    Fails before copying anything when a required table has no snapshot for
    that day.
    """
    present = days_of(spark, lake.staging_root, day)
    missing = [t for t in required if t not in present]
    if missing:
        raise FileNotFoundError(f"no snapshot for {day} of: {', '.join(missing)}")
    ensure_database(spark, lake.tmp_db)

    def copy(name: str):
        target = f"temp_{name}"
        rows = replace_table(read_snapshot(spark, lake.snapshot_dir(name, day)), lake.tmp_db,
                             target, lake.table_dir(lake.tmp_db, target))
        return (target, rows)

    return spark.createDataFrame(parallel(present, copy), COUNT_REPORT)


# ---- warehouse --------------------------------------------------------------------------------

def export_table(spark: SparkSession, df: DataFrame, lake: Lake, name: str, day: str) -> int:
    """Dated interchange export: null tokens removed, times as epoch
    microseconds. Replaces only that day's folder."""
    return write_snapshot(export_encoding(df), lake.export_dir(name, day))


def raw_snapshot(spark: SparkSession, sources: dict[str, DataFrame], lake: Lake,
                 day: str) -> dict[str, DataFrame]:
    """Write each source once, unchanged, under ``raw/<table>/snapshot=<day>``
    and return readers of those copies. Models built from them all see the
    same state of a source that keeps changing (a live database)."""
    def copy(name: str):
        path = f"{lake.root}/raw/{name}/snapshot={day}"
        sources[name].write.mode("overwrite").parquet(path, compression=PARQUET_CODEC)
        return name, path

    return {name: spark.read.parquet(path) for name, path in parallel(sources, copy)}


def full_refresh(spark: SparkSession, sources: dict[str, DataFrame], lake: Lake,
                 ctx: RunContext, snapshot_first: bool = True, batch_id: str | None = None) -> DataFrame:
    """Rebuild the seven warehouse tables from one read of the sources.

    The sources are first copied once to the lake, so that all models see the
    same rows and a source is read once; ``snapshot_first=False`` lets each
    model scan the sources itself, which suits files that never change. Null tokens are removed from every text column after the models
    are built. Each table is replaced whole, then exported for ``ctx.day``
    from the table just written, so no model is computed twice. Tables that
    the appends extend are partitioned by ``batch_id``; the rows of the
    refresh are batch ``batch_id``, or ``refresh-<day>``. Exports leave that
    column out.
    """
    require_valid_sources(sources)
    if snapshot_first:
        sources = raw_snapshot(spark, sources, lake, ctx.day)
    ensure_database(spark, lake.dwh_db)
    models = {name: normalize_nulls(df) for name, df in build_models(sources, ctx.as_of).items()}

    def refresh(name: str):
        df, path = models[name], lake.table_dir(lake.dwh_db, name)
        if name in APPEND_TARGETS:
            rows = replace_by_partition(spark, df, lake.dwh_db, name, path, BATCH, batch_id or f"refresh-{ctx.day}")
        else:
            rows = replace_table(df, lake.dwh_db, name, path)
        written = spark.read.schema(df.schema).parquet(path).select(*df.columns)
        export_table(spark, written, lake, name, ctx.day)
        return (name, rows)

    return spark.createDataFrame(parallel(models, refresh), COUNT_REPORT)


def load_warehouse_exports(spark: SparkSession, lake: Lake, day: str,
                           tables: tuple[str, ...] | None = None) -> DataFrame:
    """Replace ``dwh.<table>`` from its dated exports: the latest export day
    not after ``day`` wins, listed when the load runs."""
    ensure_database(spark, lake.dwh_db)
    latest = latest_days(spark, f"{lake.root}/dwh", day)
    names = [t for t in (tables or tuple(sorted(latest))) if t in latest]

    def load(name: str):
        export = read_snapshot(spark, lake.export_dir(name, str(latest[name])))
        rows = replace_table(export, lake.dwh_db, name, lake.table_dir(lake.dwh_db, name))
        return (name, latest[name], rows)

    return spark.createDataFrame(parallel(names, load), LOAD_REPORT)


def staged_sources(spark: SparkSession, lake: Lake, day: str,
                   names: tuple[str, ...] = APPEND_TABLES) -> dict[str, DataFrame]:
    """The day's staged copies (null tokens already NULL, whole-second times)."""
    present = set(days_of(spark, lake.staging_root, day))
    missing = [n for n in names if n not in present]
    if missing:
        raise FileNotFoundError(f"no snapshot for {day} of: {', '.join(missing)}")
    return {n: read_snapshot(spark, lake.snapshot_dir(n, day)) for n in names}


def append_models(sources: dict[str, DataFrame], as_of: datetime) -> dict[str, DataFrame]:
    models = build_models(sources, as_of, whole_day_log=True)
    return {name: models[name] for name in APPEND_TARGETS}


def temp_sources(spark: SparkSession, lake: Lake,
                 names: tuple[str, ...] = APPEND_TABLES) -> dict[str, DataFrame]:
    """The temp layer's copies of the source tables, as ``snapshot_to_temp`` left them."""
    present = list_tables(spark, lake.tmp_db)
    missing = [n for n in names if f"temp_{n}" not in present]
    if missing:
        raise FileNotFoundError(f"not in the temp layer: {', '.join(missing)}")
    return {n: read_catalog_table(spark, lake.tmp_db, f"temp_{n}") for n in names}


def models_to_append(spark: SparkSession, sources: dict[str, DataFrame], lake: Lake, as_of: datetime,
                     database: str) -> dict[str, DataFrame]:
    """The append-path models of staged or temp tables, with their targets in place.

    Missing targets are created. All models are matched with their targets
    here, so a column that a target lacks fails the run before any write.
    """
    ensure_database(spark, database)
    require_valid_sources(sources, tuple(sources))
    models = append_models(sources, as_of)

    def prepare(name: str):
        ensure_partitioned_table(spark, models[name].schema, database, name, lake.table_dir(database, name), BATCH)
        target = spark.table(f"`{database}`.`{name}`")
        if BATCH not in target.columns:
            raise ValueError(f"{database}.{name} has no column {BATCH}; a full refresh creates it")
        align_by_name(models[name], target.schema)

    parallel(models, prepare)
    return models


def append_snapshot(spark: SparkSession, lake: Lake, day: str, as_of: datetime) -> DataFrame:
    """Append the six append-path models of one staged day, matched by name.

    No de-duplication: each run adds all rows again, without a ``batch_id``.
    Missing targets are created; the query log is not touched.
    """
    models = models_to_append(spark, staged_sources(spark, lake, day), lake, as_of, lake.dwh_db)

    def append(name: str):
        target = spark.table(f"`{lake.dwh_db}`.`{name}`").drop(BATCH).schema
        return (name, insert_partition(spark, align_by_name(models[name], target), lake.dwh_db, name, BATCH, None))

    return spark.createDataFrame(parallel(models, append), APPEND_REPORT)


def append_batch(spark: SparkSession, sources: dict[str, DataFrame], lake: Lake, as_of: datetime,
                 batch_id: str, database: str | None = None) -> DataFrame:
    """Append the models of ``sources`` as batch ``batch_id``.

    Each target is partitioned by the batch and only that partition is
    overwritten, so a retried or repeated batch replaces its own rows, also by
    none, and leaves other batches alone.
    """
    database = database or lake.dwh_db
    models = models_to_append(spark, sources, lake, as_of, database)

    def write(name: str):
        rows = overwrite_partition(spark, models[name], database, name, lake.table_dir(database, name),
                                   BATCH, batch_id)
        return (name, batch_id, rows)

    return spark.createDataFrame(parallel(models, write), BATCH_REPORT)


def append_snapshot_replay_safe(spark: SparkSession, lake: Lake, day: str, as_of: datetime,
                                batch_id: str, database: str | None = None) -> DataFrame:
    """``append_batch`` from the snapshots of one staged day."""
    return append_batch(spark, staged_sources(spark, lake, day), lake, as_of, batch_id, database)


def append_from_temp(spark: SparkSession, lake: Lake, as_of: datetime, batch_id: str) -> DataFrame:
    """``append_batch`` from the temp layer alone, whatever is staged meanwhile."""
    return append_batch(spark, temp_sources(spark, lake), lake, as_of, batch_id)


def batch_counts(spark: SparkSession, lake: Lake, refresh_id: str, batch_ids: tuple[str, ...]) -> DataFrame:
    """Rows that each batch has in each warehouse table now, 0 where none are left.

    The refresh wrote all tables, the query log among them; the other batches
    wrote the tables that appends extend.
    """
    expected = [(name, batch) for name in APPEND_TARGETS for batch in (refresh_id, *batch_ids)]
    found = [spark.table(f"`{lake.dwh_db}`.`{name}`").groupBy(BATCH).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), BATCH, "row_count") for name in APPEND_TARGETS]
    found.append(spark.table(f"`{lake.dwh_db}`.`query_log`").agg(F.count(F.lit(1)).alias("row_count"))
                 .select(F.lit("query_log").alias("table_name"), F.lit(refresh_id).alias(BATCH), "row_count"))
    batches = spark.createDataFrame([*expected, ("query_log", refresh_id)], f"table_name string, {BATCH} string")
    return (batches.join(reduce(DataFrame.unionByName, found), ["table_name", BATCH], "left")
            .select("table_name", BATCH, F.coalesce("row_count", F.lit(0)).alias("row_count")))


def export_warehouse_snapshot(spark: SparkSession, applyfor: DataFrame, lake: Lake,
                              day: str) -> DataFrame:
    """Export the stage log for ``day`` and return the exported rows."""
    export_table(spark, fact_candidate_log(applyfor), lake, "fact_candidate_log", day)
    return read_snapshot(spark, lake.export_dir("fact_candidate_log", day))


# ---- jobs over a folder of source tables ------------------------------------------------------

def stage_schema_job(spark: SparkSession, source_dir: str) -> DataFrame:
    ctx = RunContext.report()
    return stage_schema(spark, read_source_schema(spark, source_dir), Lake.for_run(spark, "stage"), ctx.day)


def load_ods_job(spark: SparkSession, source_dir: str) -> DataFrame:
    ctx = RunContext.report()
    lake = Lake.for_run(spark, "ods")
    stage_schema(spark, read_tables(spark, source_dir), lake, ctx.day)
    return load_ods(spark, lake, ctx.day)


def full_refresh_job(spark: SparkSession, source_dir: str) -> DataFrame:
    ctx = RunContext.report()
    return full_refresh(spark, read_tables(spark, source_dir), Lake.for_run(spark, "refresh"), ctx)


def snapshot_to_temp_job(spark: SparkSession, source_dir: str) -> DataFrame:
    ctx = RunContext.report()
    lake = Lake.for_run(spark, "temp")
    stage_schema(spark, read_tables(spark, source_dir), lake, ctx.day)
    return snapshot_to_temp(spark, lake, ctx.day)


def append_snapshot_job(spark: SparkSession, source_dir: str) -> DataFrame:
    ctx = RunContext.report()
    lake = Lake.for_run(spark, "append")
    tables = {n: read_table(spark, source_dir, n) for n in APPEND_TABLES}
    stage_schema(spark, tables, lake, ctx.day)
    return append_snapshot(spark, lake, ctx.day, ctx.as_of)


def append_snapshot_replay_safe_job(spark: SparkSession, source_dir: str) -> DataFrame:
    ctx = RunContext.report()
    lake = Lake.for_run(spark, "replay")
    tables = {n: read_table(spark, source_dir, n) for n in APPEND_TABLES}
    stage_schema(spark, tables, lake, ctx.day)
    return append_snapshot_replay_safe(spark, lake, ctx.day, ctx.as_of, batch_id=ctx.day)


def export_warehouse_snapshot_job(spark: SparkSession, source_dir: str) -> DataFrame:
    ctx = RunContext.report()
    return export_warehouse_snapshot(spark, read_table(spark, source_dir, "applyfor"),
                                     Lake.for_run(spark, "export"), ctx.day)


# ---- reference SQL (DuckDB) -------------------------------------------------------------------

def _count_rows(label: str, source: str, extra: str = "") -> str:
    return f"SELECT '{label}' AS table_name{extra}, COUNT(*) AS row_count FROM {source}"


STAGE_SCHEMA_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, 20250101 AS snapshot_day, COUNT(*) AS row_count, "
    f"COUNT(*) = 0 AS skipped FROM {t}" for t in SOURCE_TABLES)

LOAD_ODS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, 20250101 AS snapshot_day, COUNT(*) AS row_count FROM {t} "
    f"HAVING COUNT(*) > 0" for t in SOURCE_TABLES)

SNAPSHOT_TO_TEMP_SQL = "\nUNION ALL\n".join(
    f"SELECT 'temp_{t}' AS table_name, COUNT(*) AS row_count FROM {t} HAVING COUNT(*) > 0"
    for t in SOURCE_TABLES)

_PIC_ROWS = ("person_in_charge p LEFT JOIN job_description j ON p.opening_id = j.opening_id")

_MODEL_ROWS = {
    "dim_job": "job_description", "dim_employee": "employee", "dim_department": "department",
    "dim_candidate": "candidates", "fact_candidate_log": "applyfor", "fact_pic_tracking": _PIC_ROWS,
}

FULL_REFRESH_SQL = "\nUNION ALL\n".join(
    [_count_rows(n, s) for n, s in _MODEL_ROWS.items()] + [_count_rows("query_log", "query_log")])

APPEND_SNAPSHOT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, COUNT(*) AS rows_appended FROM {s}" for n, s in _MODEL_ROWS.items())

APPEND_SNAPSHOT_REPLAY_SAFE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, '20250101' AS batch_id, COUNT(*) AS row_count FROM {s}"
    for n, s in _MODEL_ROWS.items())


def _clean(c: str) -> str:
    return f"CASE WHEN {c} IN ('', 'nan', 'None') THEN NULL ELSE {c} END AS {c}"


def _export_sql() -> str:
    from ..plans.models import FACT_CANDIDATE_LOG_SQL
    return f"""
SELECT candidate_id, opening_id, {_clean('stage_in_name')}, epoch_us(stage_in_time) AS stage_in_time,
       {_clean('stage_out_name')}, epoch_us(stage_out_time) AS stage_out_time, {_clean('note')},
       time_to_respond_minutes, check_sla_on_time
FROM ({FACT_CANDIDATE_LOG_SQL}) log
"""


EXPORT_WAREHOUSE_SNAPSHOT_SQL = _export_sql()
