"""Cleaning up after appends, also after a run that broke off, and copies whose columns changed."""

import pytest

from talentlake.context import REPORT_AS_OF
from talentlake.plans import compaction, loads
from talentlake.session import AVRO
from talentlake.sinks.lake import Lake
from talentlake.sources import drift
from talentlake.sources.tables import APPEND_TABLES, read_table


def contents(spark, lake, batch):
    return {n: sorted(map(repr, spark.table(f"`{lake.dwh_db}`.`{n}`").where(f"batch_id = '{batch}'").collect())) for n in loads.APPEND_TARGETS}


def test_one_whole_batch_a_day_stays_in_few_files(spark, small_dir, monkeypatch):
    lake = Lake.for_run(spark, "t-compaction")
    # Many small files, as many small tasks leave them.
    sources = {n: read_table(spark, small_dir, n).repartition(5) for n in APPEND_TABLES}
    for batch in ("2024010100", "2024010101", "refresh"):
        loads.append_batch(spark, sources, lake, REPORT_AS_OF, batch)
    kept, refresh = contents(spark, lake, "2024010101"), contents(spark, lake, "refresh")
    replace = compaction.replace_batch

    def broken(spark, lake, table, batch, rows):
        if batch == "2024010101":
            folder = f"{lake.table_dir(lake.dwh_db, table)}/batch_id={batch}"
            rows.limit(1).write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(folder)
            raise OSError("made up: storage went away while a batch was being replaced")
        replace(spark, lake, table, batch, rows)

    monkeypatch.setattr(compaction, "replace_batch", broken)
    with pytest.raises(OSError):
        compaction.compact_warehouse(spark, lake)
    monkeypatch.setattr(compaction, "replace_batch", replace)
    compaction.compact_warehouse(spark, lake)
    assert contents(spark, lake, "2024010101") == kept and contents(spark, lake, "refresh") == refresh
    assert not any(contents(spark, lake, "2024010100").values())
    for name in loads.APPEND_TARGETS:
        assert len(compaction.found_paths(spark, f"{lake.table_dir(lake.dwh_db, name)}/batch_id=2024010101/part-*")) == 1
    again = compaction.compact_warehouse(spark, lake).collect()
    assert len(again) == 12 and all(r.rows_before == r.rows_after for r in again)


def test_which_batches_stay():
    written = {"a": {"2024010100", "2024010101", "2024010200", "2024010300", "2024010301"}, "b": {"2024010100", "2024010300", "2024010301"}}
    assert compaction.batches_to_keep(written) == {
        "2024010100": True, "2024010101": False, "2024010200": True, "2024010300": False, "2024010301": True}


@pytest.fixture
def drifted(spark):
    folder = Lake.for_run(spark, "t-drift").staging_dir("t")

    def stage(day, rows, schema):
        spark.createDataFrame(rows, schema).write.format(AVRO).save(f"{folder}/snapshot={day}")

    stage(20240101, [("a", "7.0"), (None, None)], "b string, n string")
    stage(20240102, [(8, 1.5, "x")], "n int, gone double, b string")
    stage(20240103, [(9, "nan", True)], "n long, b string, new boolean")
    return folder, stage


def test_copies_with_other_columns_are_one_history(spark, drifted):
    folder, _ = drifted
    got = drift.read_drifted_copies(spark, folder)
    assert got.dtypes == [("snapshot_date", "date"), ("n", "bigint"), ("gone", "double"), ("b", "string"), ("new", "boolean")]
    assert sorted([(r[0].day, *r[1:]) for r in got.collect()], key=repr) == [
        (1, 7, None, "a", None), (1, None, None, None, None), (2, 8, 1.5, "x", None), (3, 9, None, "nan", True)]
    changes = {tuple(r) for r in drift.schema_changes(spark, drift.copy_schemas(spark, folder)).collect()}
    assert changes == {(20240102, "n", "type", "string", "int"), (20240102, "gone", "added", None, "double"), (20240103, "n", "type", "int", "bigint"),
                       (20240103, "gone", "dropped", "double", None), (20240103, "new", "added", None, "boolean")}


@pytest.mark.parametrize("value,schema", [("7.5", "n string"), ("seven", "n string"), (7.5, "n double")])
def test_a_value_that_does_not_fit_fails(spark, drifted, value, schema):
    folder, stage = drifted
    stage(20231231, [(value,)], schema)
    with pytest.raises(Exception, match="not a value of type bigint"):
        drift.read_drifted_copies(spark, folder).collect()
