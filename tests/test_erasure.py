"""Erasing people from all layers, also after a run that broke off."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from talentlake.context import RunContext
from talentlake.plans import erasure, loads
from talentlake.sinks.lake import Lake
from talentlake.sources.tables import read_source_schema

DAY = "20240101"


@pytest.fixture
def lake(spark, small_dir):
    lake = Lake.for_run(spark, "t-erasure")
    tables = read_source_schema(spark, small_dir)
    loads.stage_schema(spark, tables, lake, DAY)
    loads.load_ods(spark, lake, DAY)
    loads.full_refresh(spark, tables, lake, RunContext(datetime(2024, 1, 1), DAY), snapshot_first=False)
    return lake


def contents(spark, lake):
    return {c.label: sorted(map(repr, erasure.read_copy(spark, lake, c).collect())) for c in erasure.stored_copies(spark, lake)}


def test_erased_people_are_gone_and_all_other_rows_stay(spark, small_dir, lake):
    people = spark.table(f"{lake.ods_db}.candidates").where(F.col("candidate_id") % 3 == 0).select("candidate_id")
    gone = {r.candidate_id for r in people.collect()}
    expected = {label: [r for r in rows if not any(f"candidate_id={i}," in r or f"candidate_id={i})" in r for i in gone)]
                for label, rows in contents(spark, lake).items()}
    before = {c.label: erasure.read_copy(spark, lake, c).count() for c in erasure.stored_copies(spark, lake)}
    report = {(r.layer, r.table_name): r for r in erasure.erase_candidates(spark, lake, people).collect()}
    assert contents(spark, lake) == expected and len(report) == len(before) == 8
    for label, n in before.items():
        row = report[tuple(label.split(".")[:2])]
        assert row.removed > 0 and row.removed + row.remaining == n
    again = erasure.erase_candidates(spark, lake, spark.createDataFrame([(i,) for i in gone], "candidate_id long")).collect()
    assert {r.removed for r in again} == {0}


def test_a_run_that_broke_off_can_be_repeated(spark, lake, monkeypatch):
    people = spark.createDataFrame([(r.candidate_id,) for r in spark.table(f"{lake.ods_db}.candidates").limit(40).collect()], "candidate_id long")
    whole = {c.label: erasure.read_copy(spark, lake, c) for c in erasure.stored_copies(spark, lake)}
    expected = {label: rows.join(people, "candidate_id", "left_anti").count() for label, rows in whole.items()}
    write = erasure.write_snapshot

    def broken(df, path):
        write(df.limit(3), path)
        raise OSError("made up: storage went away while a snapshot was being replaced")

    monkeypatch.setattr(erasure, "write_snapshot", broken)
    with pytest.raises(OSError):
        erasure.erase_candidates(spark, lake, people)
    monkeypatch.setattr(erasure, "write_snapshot", write)
    erasure.erase_candidates(spark, lake, people)
    assert {c.label: erasure.read_copy(spark, lake, c).count() for c in erasure.stored_copies(spark, lake)} == expected
