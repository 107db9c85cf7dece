"""Staging, ODS, full refresh, temp copy and appends on fresh folders."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from talentlake.context import RunContext
from talentlake.plans import loads
from talentlake.sinks.lake import Lake
from talentlake.sources.tables import APPEND_TABLES, SOURCE_TABLES, read_table

AS_OF = datetime(2024, 3, 1, 8, 0)


def sources(spark, folder, names=SOURCE_TABLES):
    return {n: read_table(spark, folder, n) for n in names}


def test_temp_copy_requires_all_tables(spark, small_dir):
    lake = Lake.for_run(spark, "t-temp")
    loads.stage_schema(spark, sources(spark, small_dir, ("department", "employee")), lake, "20240101")
    with pytest.raises(FileNotFoundError):
        loads.snapshot_to_temp(spark, lake, "20240101")


def test_append_twice_doubles_and_replay_safe_does_not(spark, small_dir):
    lake = Lake.for_run(spark, "t-append")
    loads.stage_schema(spark, sources(spark, small_dir, APPEND_TABLES), lake, "20240101")
    first = {r.table_name: r.rows_appended for r in loads.append_snapshot(spark, lake, "20240101", AS_OF).collect()}
    loads.append_snapshot(spark, lake, "20240101", AS_OF).collect()
    for name, n in first.items():
        assert spark.table(f"{lake.dwh_db}.{name}").count() == 2 * n

    safe_db = f"{lake.dwh_db}_safe"
    for _ in range(2):
        loads.append_snapshot_replay_safe(spark, lake, "20240101", AS_OF, "b1", database=safe_db).collect()
    loads.append_snapshot_replay_safe(spark, lake, "20240101", AS_OF, "b2", database=safe_db).collect()
    for name, n in first.items():
        counts = {r.batch_id: r["count"] for r in
                  spark.table(f"{safe_db}.{name}").groupBy("batch_id").count().collect()}
        assert counts == {"b1": n, "b2": n}


def test_append_rejects_unknown_columns(spark, small_dir):
    from talentlake.sinks.writers import append_by_name, ensure_database
    lake = Lake.for_run(spark, "t-align")
    ensure_database(spark, lake.dwh_db)
    dept = read_table(spark, small_dir, "department")
    append_by_name(spark, dept, lake.dwh_db, "d", lake.table_dir(lake.dwh_db, "d"))
    with pytest.raises(ValueError):
        append_by_name(spark, dept.withColumn("extra", F.lit(1)), lake.dwh_db, "d",
                       lake.table_dir(lake.dwh_db, "d"))
    # a missing column becomes NULL
    append_by_name(spark, dept.drop("location"), lake.dwh_db, "d", lake.table_dir(lake.dwh_db, "d"))
    assert spark.table(f"{lake.dwh_db}.d").where(F.col("location").isNull()).count() == dept.count()


def test_recurring_append_resumes_without_repeats(spark, small_dir):
    from talentlake.streaming.snapshots import append_new_snapshots, appended_batches
    lake = Lake.for_run(spark, "t-recurring")
    tables = sources(spark, small_dir, APPEND_TABLES)
    checkpoint = f"{lake.root}/checkpoints/append"
    loads.stage_schema(spark, tables, lake, "20240101")
    append_new_snapshots(spark, lake, checkpoint, AS_OF)
    loads.stage_schema(spark, tables, lake, "20240102")
    append_new_snapshots(spark, lake, checkpoint, AS_OF)
    append_new_snapshots(spark, lake, checkpoint, AS_OF)      # nothing new
    counts = {(r.snapshot_day, r.table_name): r.row_count for r in appended_batches(spark, lake).collect()}
    jobs = tables["job_description"].count()
    assert counts[(20240101, "dim_job")] == jobs and counts[(20240102, "dim_job")] == jobs
    assert {d for d, _ in counts} == {20240101, 20240102}


def test_full_refresh_from_raw_snapshot_matches(spark, small_dir):
    ctx = RunContext(as_of=AS_OF, day="20240302")
    direct = loads.full_refresh(spark, sources(spark, small_dir), Lake.for_run(spark, "t-r1"), ctx)
    copied = loads.full_refresh(spark, sources(spark, small_dir), Lake.for_run(spark, "t-r2"), ctx,
                                snapshot_first=True)
    assert sorted(map(tuple, direct.collect())) == sorted(map(tuple, copied.collect()))


def test_copy_and_positional_append(spark, small_dir):
    from talentlake.sinks.writers import append_by_position, copy_table, ensure_database, replace_table
    lake = Lake.for_run(spark, "t-copy")
    ensure_database(spark, lake.tmp_db)
    dept = read_table(spark, small_dir, "department")
    replace_table(dept, lake.tmp_db, "src", lake.table_dir(lake.tmp_db, "src"))
    n = copy_table(spark, f"{lake.tmp_db}.src", lake.tmp_db, "dst", lake.table_dir(lake.tmp_db, "dst"))
    assert n == dept.count()
    # names are ignored: the first column lands in the first column
    renamed = dept.toDF(*[f"c{i}" for i in range(len(dept.columns))])
    append_by_position(spark, renamed, lake.tmp_db, "dst")
    assert spark.table(f"{lake.tmp_db}.dst").count() == 2 * n


def test_warehouse_load_takes_the_latest_export(spark, small_dir):
    lake = Lake.for_run(spark, "t-exports")
    applyfor = read_table(spark, small_dir, "applyfor")
    loads.export_table(spark, applyfor.limit(5), lake, "fact_candidate_log", "20240101")
    loads.export_table(spark, applyfor.limit(7), lake, "fact_candidate_log", "20240102")
    report = loads.load_warehouse_exports(spark, lake, "20240103").collect()
    assert [(r.table_name, r.snapshot_day, r.row_count) for r in report] == [
        ("fact_candidate_log", 20240102, 7)]
    assert spark.table(f"{lake.dwh_db}.fact_candidate_log").count() == 7
    report = loads.load_warehouse_exports(spark, lake, "20240101").collect()
    assert report[0].row_count == 5


def test_staging_can_keep_empty_tables(spark, small_dir):
    lake = Lake.for_run(spark, "t-keep-empty")
    empty = {"department": read_table(spark, small_dir, "department").limit(0)}
    report = loads.stage_schema(spark, empty, lake, "20240101", skip_empty=False).collect()
    assert report[0].skipped is False and report[0].row_count == 0


def test_append_checks_all_targets_before_it_writes(spark, small_dir):
    from talentlake.sinks.writers import ensure_database, replace_table
    lake = Lake.for_run(spark, "t-check-first")
    loads.stage_schema(spark, sources(spark, small_dir, APPEND_TABLES), lake, "20240101")
    ensure_database(spark, lake.dwh_db)
    narrow = spark.createDataFrame([(1, "x")], "opening_id long, batch_id string")
    replace_table(narrow, lake.dwh_db, "fact_pic_tracking", lake.table_dir(lake.dwh_db, "fact_pic_tracking"), ["batch_id"])
    with pytest.raises(ValueError):
        loads.append_snapshot(spark, lake, "20240101", AS_OF)
    assert spark.table(f"{lake.dwh_db}.dim_job").isEmpty()


def test_rows_are_added_to_a_named_partition(spark):
    from talentlake.sinks.writers import ensure_database, insert_partition, replace_by_partition
    lake = Lake.for_run(spark, "t-partition")
    ensure_database(spark, lake.dwh_db)
    rows = spark.range(5).withColumn("name", F.lit("a"))
    path = lake.table_dir(lake.dwh_db, "t")
    assert replace_by_partition(spark, rows, lake.dwh_db, "t", path, "batch_id", "old") == 5
    assert replace_by_partition(spark, rows, lake.dwh_db, "t", path, "batch_id", r"it's \ 1") == 5
    assert insert_partition(spark, rows.limit(2), lake.dwh_db, "t", "batch_id", None) == 2
    assert insert_partition(spark, rows.limit(3), lake.dwh_db, "t", "batch_id", None) == 3
    table = spark.table(f"{lake.dwh_db}.t")
    assert table.columns == ["id", "name", "batch_id"]
    assert {r.batch_id: r["count"] for r in table.groupBy("batch_id").count().collect()} == {r"it's \ 1": 5, None: 5}
