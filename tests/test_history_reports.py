"""Reports on earlier states, departments and logged SQL against plain re-computations on made-up rows."""

import calendar
import random
import re
from collections import defaultdict
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from talentlake.operators.departments import department_trees
from talentlake.operators.funnel import FUNNEL_COLUMNS, opening_funnel
from talentlake.operators.funnel_reports import stage_conversion_by_opening
from talentlake.operators.history import candidate_log_point_in_time, opening_funnel_monthly
from talentlake.operators.usage import tables_read
from talentlake.streaming.merges import scd2_history

APPLYFOR = ("candidate_id long, opening_id long, stage_in_name string, stage_in_time timestamp_ntz, "
            "next_stage_name string, next_stage_time timestamp_ntz, note string")


def stage_rows(seed, n=400):
    rnd = random.Random(seed)
    stages = ["Applied", "Interview", "Offered", "Hired", "hired", None]

    def time():
        # Few different times, so that many are equal.
        return rnd.choice([None, *[datetime(2024, 1, 1) + timedelta(days=rnd.randrange(150)) for _ in range(12)]])

    rows = [(rnd.choice([None, *range(12)]), rnd.randrange(4), rnd.choice(stages), time(), rnd.choice(stages), time(), None) for _ in range(n)]
    return rows + rows[:30]


def test_monthly_funnel_equals_the_funnel_of_what_was_known(spark):
    applyfor = spark.createDataFrame(stage_rows(1), APPLYFOR)
    got = {(r.opening_id, r.snapshot_date): tuple(r)[2:] for r in opening_funnel_monthly(applyfor).collect()}
    timed = applyfor.where("stage_in_time is not null")
    months = sorted({(r.t.year, r.t.month) for r in timed.select(F.col("stage_in_time").alias("t")).collect()})
    expected = {}
    for year, month in months:
        end = date(year, month, calendar.monthrange(year, month)[1])
        after = F.lit(datetime(end.year, end.month, end.day) + timedelta(days=1)).cast("timestamp_ntz")
        known = timed.where(F.col("stage_in_time") < after).withColumn(
            "next_stage_name", F.when(F.col("next_stage_time").isNull() | (F.col("next_stage_time") < after), F.col("next_stage_name")))
        expected |= {(r.opening_id, end): tuple(r[c] for c in FUNNEL_COLUMNS[1:]) for r in opening_funnel(known).collect()}
    assert got == expected


def test_conversion_counts_later_entries_only(spark):
    rows = stage_rows(2)
    times = defaultdict(set)
    for candidate, opening, stage, at, *_ in rows:
        if None not in (candidate, stage, at):
            times[opening, candidate, stage].add(at)
    entered, moved = defaultdict(set), defaultdict(set)
    for (opening, candidate, stage), at in times.items():
        entered[opening, stage].add(candidate)
        for (other_opening, other, later), then in times.items():
            if (other_opening, other) == (opening, candidate) and later != stage and max(then) > min(at):
                moved[opening, stage, later].add(candidate)
    expected = {(*k, len(entered[k[:2]]), len(v), len(v) / len(entered[k[:2]])) for k, v in moved.items()}
    expected |= {(*k, None, len(v), 0, 0.0) for k, v in entered.items() if not any(m[:2] == k for m in moved)}
    got = stage_conversion_by_opening(spark.createDataFrame(rows, APPLYFOR)).collect()
    assert set(map(tuple, got)) == expected and len(got) == len(expected)


def test_point_in_time_equals_a_search_of_all_versions(spark):
    rnd = random.Random(3)
    days = [date(2024, m, 1) for m in (2, 3, 4, 5)]
    copies = [(c, d, rnd.choice(["active", "rejected", None]), "s", "r") for c in range(25) for d in days if rnd.random() < 0.8]
    history = scd2_history(spark.createDataFrame(copies + copies[:20], "candidate_id long, day date, status string, source string, assign_username string"),
                           "candidate_id", "day", ["status", "source", "assign_username"])
    versions = history.collect()
    log = [(rnd.choice([None, *range(30)]), 1, "Applied", rnd.choice([None, datetime(2024, 1, 15) + timedelta(hours=rnd.randrange(4000))]), True)
           for _ in range(300)]
    log += [(3, 1, "Applied", datetime(2024, 3, 1), False)] * 2
    expected = []
    for row in log:
        fits = [v for v in versions if None not in (row[0], row[3]) and v.candidate_id == row[0] and v.valid_from <= row[3].date()
                and (v.valid_to is None or row[3].date() < v.valid_to)]
        assert len(fits) < 2
        expected.append((*row, *((fits[0].valid_from, fits[0].status, fits[0].source, fits[0].assign_username) if fits else [None] * 4)))
    frame = spark.createDataFrame(log, "candidate_id long, opening_id long, stage_in_name string, stage_in_time timestamp_ntz, check_sla_on_time boolean")
    assert sorted(map(repr, map(tuple, candidate_log_point_in_time(frame, history).collect()))) == sorted(map(repr, expected))


def test_department_trees_with_a_loop_and_unknown_parents(spark):
    parents = {1: None, 2: 1, 3: 2, 4: 99, 5: 6, 6: 7, 7: 5, 8: 6, 9: 9}
    got = defaultdict(set)
    rows = department_trees(spark.createDataFrame(list(parents.items()), "department_id long, parent_department_id long")).collect()
    for r in rows:
        got[r.department_id].add(r.above)
    assert {k: v & set(parents) for k, v in got.items()} == {
        1: {1}, 2: {1, 2}, 3: {1, 2, 3}, 4: {4}, 5: {5, 6, 7}, 6: {5, 6, 7}, 7: {5, 6, 7}, 8: {5, 6, 7, 8}, 9: {9}}
    assert len(rows) == len(set(rows))


def plain_tables(text):
    """Reads the text character by character."""
    code, i = "", 0
    while i < len(text):
        if text[i] == "'":
            end = text.find("'", i + 1)
            code, i = code + "'", len(text) if end < 0 else end + 1
        elif text.startswith("--", i):
            end = text.find("\n", i)
            code, i = code + " ", len(text) if end < 0 else end
        elif text.startswith("/*", i):
            end = text.find("*/", i + 2)
            code, i = code + " ", len(text) if end < 0 else end + 2
        else:
            code, i = code + text[i], i + 1
    return {m.lower() for m in re.findall(r"(?i)(?<!\w)(?:from|join)\s+([a-z0-9_]+\.[a-z0-9_]+)(?!\w)", code)}


def test_tables_in_quotes_and_comments_do_not_count(spark):
    rnd = random.Random(4)
    pieces = ["FROM ", "join\n", "from", "dwh.A", "ods.b ", "x_from dwh.c ", "'", "''", "--", "\n", "/*", "*/", " ", "WITH t ", "từ ", "éfrom dwh.d ", "(", ")"]
    texts = ["".join(rnd.choice(pieces) for _ in range(rnd.randrange(25))) for _ in range(3000)]
    texts += ["select 'a' || '" + "it''s " * 5000 + "' FROM dwh.a", "/*" + "* " * 20000 + "*/ JOIN ods.b", "FROM 'x' dwh.a"]
    got = spark.createDataFrame([(t,) for t in texts], "q string").select(tables_read("q").alias("t"), "q").collect()
    for r in got:
        assert sorted(r.t) == sorted(plain_tables(r.q)), r.q[:200]
