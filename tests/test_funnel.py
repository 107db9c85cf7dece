"""Pinned rows of the opening funnel and the recruiter snapshot."""

from datetime import date, datetime

import pytest

from talentlake.operators.funnel import fact_pic_tracking, opening_funnel
from talentlake.operators.funnel_reports import _distinct_over_links
from tests.test_stage_log import ROWS, SCHEMA

AS_OF = datetime(2024, 2, 1, 9, 30)


@pytest.fixture(scope="module")
def applyfor(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def pic(spark):
    rows = [("E1", 100), ("E1", 100), ("E2", 100), ("E1", 200), ("E3", 300), ("E4", None)]
    return spark.createDataFrame(rows, "employee_code string, opening_id long")


@pytest.fixture(scope="module")
def jobs(spark):
    rows = [(100, 10, 2), (300, -1, 1), (400, 7, 1), (500, 3, 1)]
    return spark.createDataFrame(rows, "opening_id long, status long, num_positions long")


def test_funnel_counts(applyfor):
    got = {r.opening_id: r for r in opening_funnel(applyfor).collect()}
    assert (got[100].total_uv, got[100].total_hired, got[100].total_offered,
            got[100].total_sla_on_time) == (2, 1, 2, 1)
    # the NULL candidate is not counted; a negative stored gap passes
    assert (got[200].total_uv, got[200].total_hired, got[200].total_offered,
            got[200].total_sla_on_time) == (1, 0, 0, 1)


def test_recruiter_snapshot(applyfor, pic, jobs):
    out = fact_pic_tracking(pic, applyfor, jobs, AS_OF).collect()
    assert len(out) == 6
    rows = sorted((r.employee_code, r.opening_id, r.status, r.num_positions, r.total_uv, r.total_hired,
                   r.total_offered, r.total_sla_on_time) for r in out)
    assert rows.count(("E1", 100, 10, 2, 2, 1, 2, 1)) == 2
    assert ("E2", 100, 10, 2, 2, 1, 2, 1) in rows
    assert ("E1", 200, None, None, 1, 0, 0, 1) in rows
    assert ("E3", 300, -1, 1, None, None, None, None) in rows
    assert ("E4", None, None, None, None, None, None, None) in rows
    assert {r.snapshot_date for r in out} == {date(2024, 2, 1)}
    assert {r.created_dt for r in out} == {AS_OF} == {r.updated_dt for r in out}


def test_sorted_by_opening_nulls_last(applyfor, pic, jobs):
    ids = [r.opening_id for r in fact_pic_tracking(pic, applyfor, jobs, AS_OF, sort=True).collect()]
    assert ids[-1] is None and ids[:-1] == sorted(ids[:-1])


def test_conditional_counts_never_exceed_applicants(spark, small_dir):
    df = opening_funnel(spark.read.parquet(f"{small_dir}/applyfor.parquet"))
    bad = df.where("total_hired > total_uv OR total_offered > total_uv OR total_sla_on_time > total_uv")
    assert bad.count() == 0


@pytest.mark.parametrize("shared_by", [0, 1, 3, 100])
def test_recruiters_who_share_openings_count_each_candidate_once(spark, shared_by):
    flags = [(o, c, (o + c) % 3 == 0, (o * c) % 4 == 0) for o in range(8) for c in range(30) if (o * 7 + c * 5) % 4 < 2 or o == 0]
    links = [(f"E{e}", o) for e in range(12) for o in range(9) if o == 0 and e % 4 or (e + o) % 5 == 0]
    got = _distinct_over_links(spark.createDataFrame(flags, "opening_id long, candidate_id long, hired boolean, offered boolean"),
                               spark.createDataFrame(links, "employee_code string, opening_id long"), "employee_code", shared_by)
    want = {}
    for e in {e for e, _ in links}:
        held = {o for x, o in links if x == e}
        met = [f for f in flags if f[0] in held]
        want[e] = (len(held), len({f[1] for f in met}), len({f[1] for f in met if f[2]}), len({f[1] for f in met if f[3]}))
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == want
