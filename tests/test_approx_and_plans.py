"""Approximate reports within their error bounds, and physical plans."""

import math
import os

import pytest
from pyspark.sql import functions as F

from talentlake.operators.funnel import opening_funnel
from talentlake.operators.funnel_reports import approx_opening_applicants
from talentlake.operators.sla import approx_stage_duration_quantiles
from talentlake.operators.stage_log import fact_candidate_log


@pytest.fixture(scope="module")
def applyfor(spark, sf_dir):
    return spark.read.parquet(os.path.join(sf_dir, "applyfor.parquet"))


def test_approx_applicants_within_bounds(applyfor):
    exact = {r.opening_id: r.total_uv for r in opening_funnel(applyfor).collect()}
    approx = {r.opening_id: r.approx_uv for r in approx_opening_applicants(applyfor).collect()}
    assert approx.keys() == exact.keys()
    errors = [abs(approx[k] - exact[k]) / exact[k] for k in exact if exact[k]]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.99 * len(errors)
    doubled = {r.opening_id: r.approx_uv
               for r in approx_opening_applicants(applyfor.unionByName(applyfor)).collect()}
    assert doubled == approx


def test_approx_quantiles_rank_within_one_percent(applyfor):
    log = fact_candidate_log(applyfor).where(F.col("time_to_respond_minutes").isNotNull()
                                             & F.col("stage_in_name").isNotNull())
    values = {}
    for r in log.select("stage_in_name", "time_to_respond_minutes").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in approx_stage_duration_quantiles(applyfor).collect():
        group = sorted(values[r.stage_in_name])
        n = len(group)
        assert r.timed == n and r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(group) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_stage_log_plans(applyfor):
    from talentlake.operators.stage_log import add_durations, with_next_stage_single_window
    single = plan(add_durations(with_next_stage_single_window(applyfor)))
    assert single.count("Exchange hashpartitioning") == 1 and "Python" not in single
    hybrid = plan(fact_candidate_log(applyfor))
    assert "Python" not in hybrid and "ArrowEval" not in hybrid
    assert "BroadcastExchange" in hybrid and "Cartesian" not in hybrid


def test_funnel_plan_has_no_expand(applyfor):
    text = plan(opening_funnel(applyfor))
    assert "Expand" not in text and "Python" not in text


def test_scan_reads_only_needed_columns(applyfor):
    text = plan(opening_funnel(applyfor))
    assert "note" not in text.split("ReadSchema")[-1].split("\n")[0]


def test_repartitioning_changes_nothing(spark, small_dir):
    src = spark.read.parquet(os.path.join(small_dir, "applyfor.parquet"))
    a = sorted(map(tuple, opening_funnel(src).collect()), key=str)
    b = sorted(map(tuple, opening_funnel(src.repartition(7)).collect()), key=str)
    assert a == b
