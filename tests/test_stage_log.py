"""Pinned rows of the stage log, both variants."""

from datetime import datetime

import pytest

from talentlake.operators.stage_log import (fact_candidate_log, fact_candidate_log_whole_days,
                                            last_stage_per_application)

SCHEMA = ("candidate_id long, opening_id long, stage_in_name string, stage_in_time timestamp_ntz, "
          "next_stage_name string, next_stage_time timestamp_ntz, note string")


def jan(day, h=0, m=0, s=0, us=0):
    return datetime(2024, 1, day, h, m, s, us)


ROWS = [
    (1, 100, "Applied", jan(1), "Interview", jan(6), "r1"),
    (1, 100, "Interview", jan(6), "Offered", jan(11, us=500000), "r2"),
    (1, 100, "Offered", jan(11, us=500000), "Hired", jan(12, 12, us=500000), "r3"),
    (1, 100, "Hired", jan(12, 12, us=500000), None, None, "r4"),
    (2, 100, None, jan(1, 23), "Offered", jan(20), "r5"),
    (2, 100, "Interview", jan(2, 1), "Offered", None, "r6"),
    (2, 100, "Rejected", None, None, None, "r7"),
    (3, 200, "Applied", jan(10), "Interview", jan(9), "r8"),
    (None, 200, "Applied", jan(10), "Hired", jan(11), "r9"),
]


@pytest.fixture(scope="module")
def applyfor(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def by_note(df):
    return {r.note: r for r in df.collect()}


def test_exact_days_and_flags(applyfor):
    got = by_note(fact_candidate_log(applyfor))
    assert len(got) == 9
    assert got["r1"].stage_out_name == "Interview"
    assert got["r1"].time_to_respond_minutes == 5.0 and got["r1"].check_sla_on_time is True
    assert got["r2"].time_to_respond_minutes == pytest.approx(5.000005787037037, abs=1e-15)
    assert got["r2"].check_sla_on_time is False          # half a second over the limit
    assert got["r3"].time_to_respond_minutes == 1.5 and got["r3"].check_sla_on_time is True
    assert got["r4"].stage_out_name is None and got["r4"].check_sla_on_time is False
    assert got["r5"].stage_out_name == "Interview"
    assert got["r5"].time_to_respond_minutes is None     # name guard
    assert got["r5"].check_sla_on_time is True           # time guard only
    assert got["r6"].stage_out_name == "Rejected" and got["r6"].time_to_respond_minutes is None
    assert got["r6"].check_sla_on_time is False          # NULL time sorts last
    for note in ("r7", "r8", "r9"):
        assert got[note].stage_out_name is None and got[note].check_sla_on_time is False


def test_whole_days_variant(applyfor):
    got = by_note(fact_candidate_log_whole_days(applyfor))
    assert got["r1"].time_to_respond_minutes == 5.0
    assert got["r2"].time_to_respond_minutes == 5.0 and got["r2"].check_sla_on_time is True
    assert got["r3"].time_to_respond_minutes == 1.0
    # NULL times first: r7 leads the application and is followed by r5
    assert got["r7"].stage_out_name is None and got["r7"].stage_out_time == jan(1, 23)
    assert got["r6"].stage_out_name is None and got["r6"].check_sla_on_time is False


def test_negative_whole_days_truncate_toward_zero(spark):
    rows = [(1, 1, "A", datetime(2024, 1, 3, 12), None, None, None),
            (1, 1, "B", datetime(2024, 1, 3, 12), None, None, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    out = fact_candidate_log_whole_days(df).collect()
    assert sorted(r.time_to_respond_minutes for r in out if r.time_to_respond_minutes is not None) == [0.0]


def test_ties_resolve_by_name_at_any_partitioning(spark):
    rows = [(7, 9, "Offered", jan(5), None, None, None), (7, 9, "Interview", jan(5), None, None, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    for parts in (1, 3, 8):
        got = {r.stage_in_name: r.stage_out_name
               for r in fact_candidate_log(df.repartition(parts)).collect()}
        assert got == {"Interview": "Offered", "Offered": None}


def test_row_count_is_kept_with_repeats(spark, applyfor):
    doubled = applyfor.unionByName(applyfor)
    assert fact_candidate_log(doubled).count() == 18


def test_last_stage_per_application(applyfor):
    got = {(r.candidate_id, r.opening_id): r.note for r in last_stage_per_application(applyfor).collect()}
    assert got[(1, 100)] == "r4"
    assert got[(2, 100)] == "r7"     # NULL time is last
    assert got[(None, 200)] == "r9"


def test_hot_application_split_by_day_is_exact(spark):
    from pyspark.sql import functions as F
    from talentlake.operators.stage_log import add_durations, with_next_stage, with_next_stage_single_window
    from tests.oracle import row_multiset
    # one application (no candidate id) with many rows over many days, ties and NULL times,
    # next to small ones
    hot = (spark.range(3000)
           .select(F.lit(None).cast("long").alias("candidate_id"), F.lit(5).cast("long").alias("opening_id"),
                   F.element_at(F.array(F.lit("Applied"), F.lit("Test"), F.lit(None)),
                                (F.col("id") % 3 + 1).cast("int")).alias("stage_in_name"),
                   F.when(F.col("id") % 97 == 0, F.lit(None))
                   .otherwise(F.timestamp_add("HOUR", (F.col("id") % 700).cast("int"),
                                              F.lit("2024-01-01 00:00:00").cast("timestamp_ntz")))
                   .alias("stage_in_time"),
                   F.lit(None).cast("string").alias("next_stage_name"),
                   F.lit(None).cast("timestamp_ntz").alias("next_stage_time"),
                   (F.col("id") % 5).cast("string").alias("note")))
    small = spark.createDataFrame(ROWS, SCHEMA)
    df = hot.unionByName(small)
    for first in (False, True):
        expected = row_multiset(add_durations(with_next_stage_single_window(df, first)).toPandas())
        assert row_multiset(add_durations(with_next_stage(df, first)).toPandas()) == expected


def test_stage_log_keeps_rows_in_any_input_order_without_reused_exchanges(spark, applyfor):
    from pyspark.sql import functions as F
    from talentlake.operators.stage_log import fact_candidate_log
    from tests.oracle import row_multiset
    expected = row_multiset(fact_candidate_log(applyfor).toPandas())
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        for seed in range(3):
            shuffled = fact_candidate_log(applyfor.orderBy(F.rand(seed)))
            assert row_multiset(shuffled.toPandas()) == expected
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_tie_breakers_and_carried_columns_on_both_paths(spark, odd_dir):
    from talentlake.operators.stage_log import with_next_stage, with_next_stage_single_window
    from tests.oracle import row_multiset
    df = spark.read.parquet(f"{odd_dir}/applyfor.parquet")
    stored = ("next_stage_name", "next_stage_time")
    expected = row_multiset(with_next_stage_single_window(df, False, stored, stored).toPandas())
    split = with_next_stage(df, tie_breakers=stored, carry=stored)
    assert row_multiset(split.toPandas()) == expected
