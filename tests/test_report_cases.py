"""Small hand-written cases of reports whose results are easy to get subtly wrong."""

from datetime import date, datetime

import pytest

from talentlake.functions.times import parse_timestamp
from talentlake.operators.applications import stage_conversion
from talentlake.operators.funnel import alike_candidates, candidate_flags
from talentlake.operators.funnel_reports import funnel_rollup, recruiter_rollup
from talentlake.operators.quality import next_stage_consistency
from talentlake.streaming.merges import scd2_history

APPLYFOR = ("candidate_id long, opening_id long, stage_in_name string, stage_in_time timestamp_ntz, "
            "next_stage_name string, next_stage_time timestamp_ntz, note string")


def day(n):
    return datetime(2024, 1, n)


def test_only_last_rows_lack_a_following_stage(spark):
    rows = [(1, 1, "Applied", day(1), "Test", day(2), None),   # followed by a row without a name
            (1, 1, None, day(2), "Hired", day(3), None)]       # the last row, with a stored next stage
    got = next_stage_consistency(spark.createDataFrame(rows, APPLYFOR)).first()
    assert (got["rows"], got.stored_without_following, got.name_match) == (2, 1, 0)


def test_repeats_of_a_stage_do_not_move_on(spark):
    rows = [(1, 1, "Hired", day(1), None, None, None), (1, 1, "Hired", day(2), None, None, None),
            (2, 1, "Hired", day(1), None, None, None), (2, 1, None, day(2), None, None, None)]
    got = stage_conversion(spark.createDataFrame(rows, APPLYFOR)).first()
    assert (got.entries, got.moved_on, got.candidates) == (3, 1, 2)


def test_history_tells_which_column_is_null(spark):
    rows = [(1, date(2024, 1, 1), "x", None), (1, date(2024, 2, 1), None, "x"), (1, date(2024, 3, 1), None, "x")]
    table = spark.createDataFrame(rows, "id long, day date, a string, b string")
    got = scd2_history(table, "id", "day", ["a", "b"]).orderBy("valid_from").collect()
    assert [(r.a, r.b, r.valid_from.month, r.is_current) for r in got] == [("x", None, 1, False), (None, "x", 2, True)]


@pytest.mark.parametrize("text", ["2024", "2024-01-02T03:04:05+07:00", "2024-1-2", "02/01/2024"])
def test_other_date_forms_fail(spark, text):
    with pytest.raises(Exception, match="unparsable timestamp"):
        spark.createDataFrame([(text,)], "t string").select(parse_timestamp("t", "t")).collect()


def applications(spark, rows):
    """(candidate_id, opening_id, next_stage_name) as stage rows."""
    return spark.createDataFrame([(c, o, "Applied", day(1), n, day(2), None) for c, o, n in rows], APPLYFOR)


def test_recruiters_count_each_candidate_once(spark):
    rows = applications(spark, [(1, 10, "Hired"), (1, 20, None), (2, 10, None), (3, 10, None), (3, 10, "Offered"),
                                (4, 20, None), (None, 10, "Hired"), (5, None, "Hired")])
    links = spark.createDataFrame([("a", 10), ("a", 20), ("a", 20), ("b", 20), ("c", 30), ("d", None)],
                                  "employee_code string, opening_id long")
    got = {r.employee_code: tuple(r)[1:] for r in recruiter_rollup(links, rows).collect()}
    assert got == {"a": (2, 4, 1, 1), "b": (1, 2, 0, 0), "c": (1, 0, 0, 0)}


def test_job_families_count_each_candidate_once(spark):
    rows = applications(spark, [(1, 10, "Hired"), (1, 20, None), (2, 10, None), (3, 20, None), (None, 10, "Hired")])
    jobs = spark.createDataFrame([(10, "x", "1"), (20, "x", "1"), (20, "y", "1"), (30, "z", "1")],
                                 "opening_id long, job_family string, status string")
    got = {(r.level, r.job_family): (r.applicants, r.hired) for r in funnel_rollup(rows, jobs).collect()}
    assert got == {(level, family): n for level in ("detail", "family")
                   for family, n in {"x": (3, 1), "y": (2, 0), "z": (0, 0)}.items()} | {("total", None): (3, 1)}


def test_candidates_of_one_opening_are_joined_by_kind(spark):
    rows = applications(spark, [(c, 10, "Hired" if c % 10 == 0 else None) for c in range(200)])
    kinds = alike_candidates(candidate_flags(rows), "hired", "offered").collect()
    assert sorted((r.n, r.hired) for r in kinds) == [(20, True), (180, False)]


def test_funnel_rollup_of_empty_tables_has_a_total(spark, small_dir):
    from talentlake.operators.funnel_reports import funnel_rollup
    from talentlake.sources.tables import read_table
    rows = funnel_rollup(*[read_table(spark, small_dir, n).limit(0) for n in ("applyfor", "job_description")]).collect()
    assert [tuple(r) for r in rows] == [("total", None, None, 0, 0)]
