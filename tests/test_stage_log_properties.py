"""Property test: the stage log equals a brute-force lead over the stated
row order, on random rows with NULL ids, NULL times, ties and repeats."""

from collections import Counter
from datetime import datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st

from talentlake.operators.stage_log import (_next_stage_split_by_day, add_durations, with_next_stage,
                                            with_next_stage_single_window)

SCHEMA = ("candidate_id long, opening_id long, stage_in_name string, stage_in_time timestamp_ntz, "
          "next_stage_name string, next_stage_time timestamp_ntz, note string")
BASE = datetime(2024, 1, 1)

rows_strategy = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(1, 3)),
        st.integers(1, 2),
        st.one_of(st.none(), st.sampled_from(["Applied", "Test", "Hired", "hired"])),
        st.one_of(st.none(), st.integers(0, 20).map(lambda h: BASE + timedelta(hours=h * 7))),
        st.one_of(st.none(), st.sampled_from(["a", "b", ""])),
    ),
    max_size=25,
)


def brute(rows, null_times_first):
    def key(r):
        t, name, note = r[3], r[2], r[4]
        t_rank = (0 if null_times_first else 1) if t is None else (1 if null_times_first else 0)
        return (t_rank, t or BASE, name is None, name or "", note is None, note or "")
    out = Counter()
    groups = {}
    for r in rows:
        groups.setdefault((r[0], r[1]), []).append(r)
    for items in groups.values():
        items.sort(key=key)
        for i, r in enumerate(items):
            nxt = items[i + 1] if i + 1 < len(items) else None
            out[(r[0], r[1], r[2], r[3], nxt[2] if nxt else None, nxt[3] if nxt else None, r[4])] += 1
    return out


@settings(max_examples=20, deadline=None)
@given(rows_strategy, st.booleans())
def test_stage_log_matches_brute_force(spark, rows, null_times_first):
    full = [(c, o, n, t, None, None, x) for c, o, n, t, x in rows]
    df = spark.createDataFrame(full, SCHEMA)
    expected = brute([(c, o, n, t, x) for c, o, n, t, x in rows], null_times_first)
    for way in (with_next_stage, with_next_stage_single_window, _next_stage_split_by_day):
        log = add_durations(way(df, null_times_first)).collect()
        got = Counter((r.candidate_id, r.opening_id, r.stage_in_name, r.stage_in_time, r.stage_out_name,
                       r.stage_out_time, r.note) for r in log)
        assert got == expected
        for r in log:
            assert r.check_sla_on_time is not None
            if r.stage_in_name is None or r.stage_out_name is None:
                assert r.time_to_respond_minutes is None


def brute_funnel(rows):
    out = {}
    for c, o, n, t, nn, nt in rows:
        e = out.setdefault(o, [set(), set(), set(), set()])
        if c is None:
            continue
        e[0].add(c)
        if nn == "Hired":
            e[1].add(c)
        if nn == "Offered":
            e[2].add(c)
        if nn is not None and t is not None and nt is not None and (nt - t).total_seconds() <= 432_000:
            e[3].add(c)
    return {o: tuple(len(s) for s in sets) for o, sets in out.items()}


funnel_rows = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(1, 4)),
        st.one_of(st.none(), st.integers(1, 3)),
        st.just("Applied"),
        st.one_of(st.none(), st.just(BASE)),
        st.one_of(st.none(), st.sampled_from(["Hired", "Offered", "hired", "Offered "])),
        st.one_of(st.none(), st.sampled_from([BASE - timedelta(days=1), BASE + timedelta(seconds=432_000),
                                               BASE + timedelta(seconds=432_000, microseconds=1)])),
    ),
    max_size=25,
)


@settings(max_examples=20, deadline=None)
@given(funnel_rows)
def test_opening_funnel_matches_brute_force(spark, rows):
    from talentlake.operators.funnel import opening_funnel
    df = spark.createDataFrame([(c, o, n, t, nn, nt, None) for c, o, n, t, nn, nt in rows], SCHEMA)
    got = {r.opening_id: (r.total_uv, r.total_hired, r.total_offered, r.total_sla_on_time)
           for r in opening_funnel(df).collect()}
    assert got == brute_funnel(rows)
