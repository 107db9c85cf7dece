"""Handing over candidates, the published log and shapes of SQL text, against plain re-computations."""

import hashlib
import hmac
import heapq
import random
from collections import Counter

import pytest

from talentlake.operators import planning
from talentlake.operators.stage_log import fact_candidate_log
from talentlake.operators.usage import query_pattern
from talentlake.plans import publish
from talentlake.sources.tables import read_table


@pytest.mark.parametrize("seed,left", [(1, 400), (2, 7), (3, 0)])
def test_candidates_of_leavers_even_out_the_work(spark, seed, left):
    rng = random.Random(seed)
    # Made-up recruiters: gone1 and gone2 have left, idle holds no one, stranger is no employee.
    staff = [("gone1", "2020-01-01", "2021-01-01"), ("gone2", "2020-01-01", "2022-01-01"), ("idle", "2020-01-01", None)]
    staff += [(f"user{k}", "2020-01-01", None) for k in range(9)] + [("user1", "2020-01-01", "2021-01-01")]
    held = [f"user{k}" for k in range(9) for _ in range(rng.randrange(1, 60))] + ["stranger"] * 5 + [None] * 4
    owners = held + [rng.choice(["gone1", "gone2"]) for _ in range(left)]
    rows = [(k, " Active " if k % 2 else "active", name) for k, name in enumerate(owners)] + [(10_000 + k, "rejected", "gone1") for k in range(20)]
    candidates = spark.createDataFrame(rows, "candidate_id long, status string, assign_username string")
    employee = spark.createDataFrame(staff, "username string, onboard_date string, quit_date string")
    moves = planning.reassign_candidates(candidates, employee)
    got = moves.collect()
    assert {(r.candidate_id, r.from_username) for r in got} == {(i, n) for i, n in enumerate(owners) if n in ("gone1", "gone2")} and len(got) == left
    loads = [(n, name) for name, n in Counter(n for n in held if n and n.startswith("user")).items()]
    heapq.heapify(loads)
    for _ in range(left):
        n, name = heapq.heappop(loads)
        heapq.heappush(loads, (n + 1, name))
    after = Counter(n for n in held if n and n.startswith("user")) + Counter(r.to_username for r in got)
    assert sorted(after.values()) == sorted(n for n, _ in loads)
    to = {r.candidate_id: r.to_username for r in got}
    assert {tuple(r) for r in planning.with_new_recruiters(candidates, moves).collect()} == {(i, s, to.get(i, n)) for i, s, n in rows}


def test_without_receivers_no_one_takes_over(spark):
    candidates = spark.createDataFrame([(1, "active", "gone")], "candidate_id long, status string, assign_username string")
    employee = spark.createDataFrame([("gone", "2020-01-01", "2021-01-01")], "username string, onboard_date string, quit_date string")
    assert [tuple(r) for r in planning.reassign_candidates(candidates, employee).collect()] == [(1, "gone", None)]


def test_published_log_names_no_one(spark, odd_dir):
    applyfor, candidates = (read_table(spark, odd_dir, n) for n in ("applyfor", "candidates"))
    got = publish.deidentified_log(applyfor, candidates, "made-up secret").collect()
    traits = {}
    for c in candidates.collect():
        source = None if c.source in ("", "nan", "None") else c.source
        month = None if c.apply_date in (None, "", "nan", "None") else c.apply_date[:7]
        traits[c.candidate_id] = max(traits.get(c.candidate_id, (None, None)), (source, month), key=lambda p: [(v is not None, v or "") for v in p])
    log = fact_candidate_log(applyfor).collect()
    shared = Counter(traits[i] for i in {r.candidate_id for r in log} if i in traits)

    def key(i):
        return None if i is None else hmac.new(b"made-up secret", str(i).encode(), hashlib.sha256).hexdigest()

    def seen(i):
        return traits[i] if i in traits and shared[traits[i]] >= 10 else (None, None)

    expected = Counter((key(r.candidate_id), r.opening_id, r.stage_in_name, r.stage_in_time and r.stage_in_time.date(), r.stage_out_name,
                        r.time_to_respond_minutes, r.check_sla_on_time, *seen(r.candidate_id)) for r in log)
    assert Counter((*r[:8], r.apply_month and str(r.apply_month)[:7]) for r in got) == expected
    assert any(n < 10 for n in shared.values()) and any(r.source for r in got)


def test_shapes_of_sql_text(spark):
    cases = {
        "SELECT a1, 12.5 FROM t -- it's 5\nWHERE x IN (1, 'it''s', 3) ;;": "select a1,? from t where x in(?)",
        "select '-- no comment', 7 /* ' */ from T2 ; ": "select ? from t2",
        "SELECT 1.5x, _3, 4_ , 5": "select 1.5x,_3,4_,?",
        "select 'open ; ": "select ?",
        " \t;": "",
        "ÀB 1": "Àb ?",
    }
    rows = spark.createDataFrame([(t,) for t in cases], "t string").select("t", query_pattern("t").alias("p")).collect()
    assert {r.t: r.p for r in rows} == cases
