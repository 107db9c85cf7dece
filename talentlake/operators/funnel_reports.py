"""Funnel reports: stage reach per opening, per-recruiter and per-department
rollups, job-family rollup with subtotals, source channel effectiveness,
fill rate, offer-to-hire conversion and approximate applicant counts.

Distinct-candidate counts over several openings are computed from one row
per opening and kind of candidate (those who reached the same in the same
openings): linking that table to recruiters or departments, reducing again
to one row per (group, kind) and adding up the kinds' sizes keeps every count
exact without shipping candidates through a join. An opening that many
recruiters share is met once for all recruiters who share the same ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.cleaning import null_token_to_null
from ..functions.codes import decode_status
from ..operators.funnel import alike_candidates, candidate_flags
from ..operators.links import department_links, recruiter_links, with_department_name
from ..sources.tables import read_table

# Openings linked with more recruiters or departments than this are counted by sets of openings.
SHARED_BY = 16


def stage_reach_funnel(applyfor: DataFrame) -> DataFrame:
    """Per (opening, stage): distinct candidates who entered it, and entries."""
    per_candidate = (applyfor.where(F.col("stage_in_name").isNotNull())
                     .groupBy("opening_id", "stage_in_name", "candidate_id")
                     .agg(F.count(F.lit(1)).alias("n")))
    return per_candidate.groupBy("opening_id", "stage_in_name").agg(
        F.count("candidate_id").alias("candidates"),
        F.sum("n").alias("entries"))


def _reached(links: DataFrame, kinds: DataFrame, key: str) -> DataFrame:
    """Per ``key`` and kind of candidate: what the kind reached in any linked opening."""
    return (links.join(kinds, "opening_id").groupBy(key, "candidate_id", "n")
            .agg(F.bool_or("hired").alias("hired"), F.bool_or("offered").alias("offered")))


def _distinct_over_links(flags: DataFrame, links: DataFrame, key: str, shared_by: int = SHARED_BY) -> DataFrame:
    """Per group: distinct linked openings and distinct candidates over them.

    Every link row survives (left join), so a group whose openings have no
    applications still appears with zero counts.

    An opening with very many applicants may have very many groups as well,
    and a join of the two grows with their product. So openings of more than
    ``shared_by`` groups are counted once for each set of them that a group
    holds; a group then adds what its other openings have beyond its set.
    """
    openings = links.groupBy(key).agg(F.count(F.lit(1)).alias("openings"))
    kinds = alike_candidates(flags, "hired", "offered")
    shared = links.groupBy("opening_id").agg(F.count(F.lit(1)).alias("groups")).where(F.col("groups") > shared_by).select("opening_id")
    sets = (links.join(shared, "opening_id", "left_semi").groupBy(key)
            .agg(F.sort_array(F.collect_list("opening_id")).alias("held"))
            .select(key, "held", F.sha2(F.array_join("held", ","), 256).alias("held_set")))
    by_set = _reached(sets.groupBy("held_set").agg(F.first("held").alias("held")).select("held_set", F.explode("held").alias("opening_id")),
                      kinds, "held_set")
    own = _reached(links.join(shared, "opening_id", "left_anti"), kinds, key).join(sets.select(key, "held_set"), key, "left")
    known = by_set.select("held_set", "candidate_id", F.col("hired").alias("was_hired"), F.col("offered").alias("was_offered"))
    beyond = own.join(known, ["held_set", "candidate_id"], "left")

    def new(mark: str) -> Column:
        return F.col(mark) & ~F.coalesce(F.col(f"was_{mark}"), F.lit(False))

    def totals(rows: DataFrame, by: str, applied: Column, hired: Column, offered: Column) -> DataFrame:
        return rows.groupBy(by).agg(*[F.sum(F.when(met, F.col("n"))).alias(c) for c, met in
                                      (("applicants", applied), ("hired", hired), ("offered", offered))])

    of_sets = totals(by_set, "held_set", F.lit(True), F.col("hired"), F.col("offered"))
    parts = (totals(beyond, key, F.col("was_hired").isNull(), new("hired"), new("offered"))
             .unionByName(sets.select(key, "held_set").join(of_sets, "held_set").drop("held_set")))
    counts = parts.groupBy(key).agg(*[F.sum(c).alias(c) for c in ("applicants", "hired", "offered")])
    return (openings.join(counts, key, "left")
            .select(key, "openings",
                    *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c)
                      for c in ("applicants", "hired", "offered")]))


def recruiter_rollup(person_in_charge: DataFrame, applyfor: DataFrame) -> DataFrame:
    links = recruiter_links(person_in_charge).select("employee_code", "opening_id")
    return _distinct_over_links(candidate_flags(applyfor), links, "employee_code")


def department_funnel(applyfor: DataFrame, job_description: DataFrame,
                      department: DataFrame) -> DataFrame:
    links = department_links(job_description)
    per_dept = _distinct_over_links(candidate_flags(applyfor), links, "department_id")
    return with_department_name(per_dept, department)


def funnel_rollup(applyfor: DataFrame, job_description: DataFrame) -> DataFrame:
    """Applicants and hires per (job family, decoded status), per family and
    in total, each counted as distinct candidates within its group.

    The grouping sets run over one row per (family, status, kind of
    candidate), so the ``Expand`` copies only that reduced table, three times.
    """
    status_type = job_description.schema["status"].dataType
    pairs = (job_description
             .select("opening_id", "job_family",
                     decode_status("status", status_type).alias("status"))
             .distinct())
    per_kind = (pairs.join(alike_candidates(candidate_flags(applyfor), "hired"), "opening_id", "left")
                .groupBy("job_family", "status", "candidate_id", "n")
                .agg(F.bool_or("hired").alias("hired")))
    grouped = per_kind.groupingSets(
        [["job_family", "status", "candidate_id"], ["job_family", "candidate_id"], ["candidate_id"]],
        "job_family", "status", "candidate_id",
    ).agg(F.bool_or("hired").alias("hired"), F.max("n").alias("n"),
          F.grouping_id("job_family", "status", "candidate_id").alias("gid"))
    level = (F.when(F.col("gid") == 0, "detail").when(F.col("gid") == 2, "family")
             .otherwise("total"))
    none = F.lit(0).cast("long")
    rows = grouped.select(level.alias("level"), "job_family", "status", "hired", "n")
    # Empty tables have a total as well.
    total = applyfor.sparkSession.range(1).select(
        F.lit("total").alias("level"), *[F.lit(None).cast("string").alias(c) for c in ("job_family", "status")],
        F.lit(False).alias("hired"), none.alias("n"))
    return (rows.unionByName(total).groupBy("level", "job_family", "status")
            .agg(F.coalesce(F.sum("n"), none).alias("applicants"),
                 F.coalesce(F.sum(F.when(F.col("hired"), F.col("n"))), none).alias("hired")))


def source_effectiveness(candidates: DataFrame, applyfor: DataFrame) -> DataFrame:
    """Per cleaned source channel: candidate rows, those who applied and those
    who entered a 'Hired' stage."""
    activity = (applyfor.where(F.col("candidate_id").isNotNull())
                .groupBy("candidate_id")
                .agg(F.bool_or(F.coalesce(F.col("stage_in_name") == "Hired", F.lit(False)))
                     .alias("hired")))
    rows = (candidates.select("candidate_id", null_token_to_null("source").alias("source"))
            .join(activity, "candidate_id", "left"))
    return (rows.groupBy("source")
            .agg(F.count(F.lit(1)).alias("candidates"),
                 F.count("hired").alias("applied"),
                 F.count_if(F.coalesce(F.col("hired"), F.lit(False))).alias("hired"))
            .select("source", "candidates", "applied", "hired",
                    (F.col("hired") / F.col("candidates")).alias("hire_rate")))


def hires_per_opening(applyfor: DataFrame) -> DataFrame:
    """Distinct candidates with a stage entry exactly 'Hired', per opening."""
    return (applyfor.where((F.col("stage_in_name") == "Hired") & F.col("candidate_id").isNotNull())
            .select("opening_id", "candidate_id").distinct()
            .groupBy("opening_id").agg(F.count(F.lit(1)).alias("hires")))


def opening_fill_rate(job_description: DataFrame, applyfor: DataFrame) -> DataFrame:
    wanted = job_description.groupBy("opening_id").agg(F.max("num_positions").alias("num_positions"))
    out = wanted.join(hires_per_opening(applyfor), "opening_id", "left")
    hires = F.coalesce(F.col("hires"), F.lit(0).cast("long"))
    positions = F.col("num_positions")
    return out.select("opening_id", "num_positions", hires.alias("hires"),
                      F.when(positions.isNotNull() & (positions != 0), hires / positions)
                      .alias("fill_rate"))


def stage_conversion_by_opening(applyfor: DataFrame) -> DataFrame:
    """Per opening and stage: distinct candidates who entered it, and the share who later entered each other stage.

    A candidate's rows of one opening shrink to the first and last entry of
    each stage; pairs of stages come from that short list, so the log is never
    joined with itself.
    """
    known = applyfor.where("candidate_id is not null and stage_in_name is not null and stage_in_time is not null")
    spans = (known.groupBy("opening_id", "candidate_id", "stage_in_name")
             .agg(F.min("stage_in_time").alias("first"), F.max("stage_in_time").alias("last"))
             .groupBy("opening_id", "candidate_id").agg(F.collect_list(F.struct("stage_in_name", "first", "last")).alias("stages")))
    entered = spans.select("opening_id", "stages", F.explode("stages").alias("s"))
    later = F.filter("stages", lambda x: (x.last > F.col("s.first")) & (x.stage_in_name != F.col("s.stage_in_name")))
    # The NULL entry counts those who entered the stage at all.
    moves = entered.select("opening_id", F.col("s.stage_in_name").alias("stage_in_name"), F.explode(F.array_append(
        F.transform(later, lambda x: x.stage_in_name), F.lit(None).cast("string"))).alias("later_stage_name"))
    counts = moves.groupBy("opening_id", "stage_in_name", "later_stage_name").agg(F.count(F.lit(1)).alias("n"))
    stage = Window.partitionBy("opening_id", "stage_in_name")
    all_of = F.max(F.when(F.col("later_stage_name").isNull(), F.col("n"))).over(stage)
    rows = counts.select("*", all_of.alias("entered"), F.count(F.lit(1)).over(stage).alias("rows"))
    moved = F.when(F.col("later_stage_name").isNull(), F.lit(0)).otherwise(F.col("n"))
    return (rows.where(F.col("later_stage_name").isNotNull() | (F.col("rows") == 1))
            .select("opening_id", "stage_in_name", "later_stage_name", "entered", moved.alias("moved_on"), (moved / F.col("entered")).alias("share")))


def offer_to_hire(applyfor: DataFrame) -> DataFrame:
    """Per opening: candidates with an 'Offered' entry and how many of them
    have a 'Hired' entry at or after their earliest offer."""
    t = F.col("stage_in_time")
    name = F.col("stage_in_name")
    per_candidate = (applyfor.where(F.col("candidate_id").isNotNull() & t.isNotNull())
                     .groupBy("opening_id", "candidate_id")
                     .agg(F.min(F.when(name == "Offered", t)).alias("first_offer"),
                          F.max(F.when(name == "Hired", t)).alias("last_hire"))
                     .where(F.col("first_offer").isNotNull()))
    return (per_candidate.groupBy("opening_id")
            .agg(F.count(F.lit(1)).alias("offered"),
                 F.count_if(F.col("last_hire") >= F.col("first_offer")).alias("hired_after_offer"))
            .select("opening_id", "offered", "hired_after_offer",
                    (F.col("hired_after_offer") / F.col("offered")).alias("rate")))


def approx_opening_applicants(applyfor: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct applicants per opening.

    One pass with partial aggregation and fixed-size sketches, so its cost
    does not depend on how candidates spread over openings. ``rsd`` 0.01
    keeps the estimate within a few percent even for the largest opening;
    repeated rows never change a sketch.
    """
    return applyfor.groupBy("opening_id").agg(
        F.approx_count_distinct("candidate_id", rsd).cast("long").alias("approx_uv"))


# ---- jobs -----------------------------------------------------------------------------------

def stage_reach_funnel_job(spark, source_dir):
    return stage_reach_funnel(read_table(spark, source_dir, "applyfor"))


def recruiter_rollup_job(spark, source_dir):
    return recruiter_rollup(read_table(spark, source_dir, "person_in_charge"),
                            read_table(spark, source_dir, "applyfor"))


def department_funnel_job(spark, source_dir):
    return department_funnel(read_table(spark, source_dir, "applyfor"),
                             read_table(spark, source_dir, "job_description"),
                             read_table(spark, source_dir, "department"))


def funnel_rollup_job(spark, source_dir):
    return funnel_rollup(read_table(spark, source_dir, "applyfor"),
                         read_table(spark, source_dir, "job_description"))


def source_effectiveness_job(spark, source_dir):
    return source_effectiveness(read_table(spark, source_dir, "candidates"),
                                read_table(spark, source_dir, "applyfor"))


def opening_fill_rate_job(spark, source_dir):
    return opening_fill_rate(read_table(spark, source_dir, "job_description"),
                             read_table(spark, source_dir, "applyfor"))


def stage_conversion_by_opening_job(spark, source_dir):
    return stage_conversion_by_opening(read_table(spark, source_dir, "applyfor"))


def offer_to_hire_job(spark, source_dir):
    return offer_to_hire(read_table(spark, source_dir, "applyfor"))


def approx_opening_applicants_job(spark, source_dir):
    return approx_opening_applicants(read_table(spark, source_dir, "applyfor"))


# ---- reference SQL (DuckDB) -----------------------------------------------------------------

STAGE_REACH_FUNNEL_SQL = """
SELECT opening_id, stage_in_name, COUNT(DISTINCT candidate_id) AS candidates, COUNT(*) AS entries
FROM applyfor WHERE stage_in_name IS NOT NULL
GROUP BY opening_id, stage_in_name
"""

_FLAGS = """
flags AS (
    SELECT opening_id, candidate_id,
           BOOL_OR(COALESCE(next_stage_name = 'Hired', FALSE)) AS hired,
           BOOL_OR(COALESCE(next_stage_name = 'Offered', FALSE)) AS offered
    FROM applyfor WHERE candidate_id IS NOT NULL
    GROUP BY opening_id, candidate_id)
"""

RECRUITER_ROLLUP_SQL = f"""
WITH {_FLAGS},
links AS (SELECT DISTINCT employee_code, opening_id FROM person_in_charge WHERE opening_id IS NOT NULL)
SELECT l.employee_code,
       COUNT(DISTINCT l.opening_id) AS openings,
       COUNT(DISTINCT f.candidate_id) AS applicants,
       COUNT(DISTINCT CASE WHEN f.hired THEN f.candidate_id END) AS hired,
       COUNT(DISTINCT CASE WHEN f.offered THEN f.candidate_id END) AS offered
FROM links l LEFT JOIN flags f ON l.opening_id = f.opening_id
GROUP BY l.employee_code
"""

DEPARTMENT_FUNNEL_SQL = f"""
WITH {_FLAGS},
links AS (SELECT DISTINCT opening_id, department_id FROM job_description
          WHERE department_id IS NOT NULL AND opening_id IS NOT NULL),
per_dept AS (
    SELECT l.department_id,
           COUNT(DISTINCT l.opening_id) AS openings,
           COUNT(DISTINCT f.candidate_id) AS applicants,
           COUNT(DISTINCT CASE WHEN f.hired THEN f.candidate_id END) AS hired,
           COUNT(DISTINCT CASE WHEN f.offered THEN f.candidate_id END) AS offered
    FROM links l LEFT JOIN flags f ON l.opening_id = f.opening_id
    GROUP BY l.department_id)
SELECT p.department_id, d.department_name, p.openings, p.applicants, p.hired, p.offered
FROM per_dept p LEFT JOIN department d ON p.department_id = d.department_id
"""

FUNNEL_ROLLUP_SQL = f"""
WITH {_FLAGS},
pairs AS (
    SELECT DISTINCT opening_id, job_family,
           CASE WHEN status IN (10, 7) THEN 'Open' WHEN status = -1 THEN 'Closed' END AS status
    FROM job_description),
j AS (SELECT p.job_family, p.status, f.candidate_id, f.hired
      FROM pairs p LEFT JOIN flags f ON p.opening_id = f.opening_id)
SELECT CASE GROUPING(job_family, status) WHEN 0 THEN 'detail' WHEN 1 THEN 'family' ELSE 'total' END
           AS level,
       job_family, status,
       COUNT(DISTINCT candidate_id) AS applicants,
       COUNT(DISTINCT CASE WHEN hired THEN candidate_id END) AS hired
FROM j
GROUP BY GROUPING SETS ((job_family, status), (job_family), ())
"""

SOURCE_EFFECTIVENESS_SQL = """
WITH activity AS (
    SELECT candidate_id, BOOL_OR(COALESCE(stage_in_name = 'Hired', FALSE)) AS hired
    FROM applyfor WHERE candidate_id IS NOT NULL GROUP BY candidate_id),
rows AS (
    SELECT CASE WHEN c.source IN ('', 'nan', 'None') THEN NULL ELSE c.source END AS source, a.hired
    FROM candidates c LEFT JOIN activity a ON c.candidate_id = a.candidate_id)
SELECT source, COUNT(*) AS candidates, COUNT(hired) AS applied,
       COUNT(*) FILTER (WHERE hired) AS hired,
       CAST(COUNT(*) FILTER (WHERE hired) AS DOUBLE) / COUNT(*) AS hire_rate
FROM rows GROUP BY source
"""

OPENING_FILL_RATE_SQL = """
WITH wanted AS (SELECT opening_id, MAX(num_positions) AS num_positions
                FROM job_description GROUP BY opening_id),
hires AS (SELECT opening_id, COUNT(DISTINCT candidate_id) AS hires FROM applyfor
          WHERE stage_in_name = 'Hired' AND candidate_id IS NOT NULL GROUP BY opening_id)
SELECT w.opening_id, w.num_positions, COALESCE(h.hires, 0) AS hires,
       CASE WHEN w.num_positions IS NOT NULL AND w.num_positions <> 0
            THEN CAST(COALESCE(h.hires, 0) AS DOUBLE) / w.num_positions END AS fill_rate
FROM wanted w LEFT JOIN hires h ON w.opening_id = h.opening_id
"""

OFFER_TO_HIRE_SQL = """
WITH per_candidate AS (
    SELECT opening_id, candidate_id,
           MIN(CASE WHEN stage_in_name = 'Offered' THEN stage_in_time END) AS first_offer,
           MAX(CASE WHEN stage_in_name = 'Hired' THEN stage_in_time END) AS last_hire
    FROM applyfor WHERE candidate_id IS NOT NULL AND stage_in_time IS NOT NULL
    GROUP BY opening_id, candidate_id)
SELECT opening_id, COUNT(*) AS offered,
       COUNT(*) FILTER (WHERE last_hire >= first_offer) AS hired_after_offer,
       CAST(COUNT(*) FILTER (WHERE last_hire >= first_offer) AS DOUBLE) / COUNT(*) AS rate
FROM per_candidate WHERE first_offer IS NOT NULL
GROUP BY opening_id
"""

STAGE_CONVERSION_BY_OPENING_SQL = """
WITH known AS (
    SELECT DISTINCT opening_id, candidate_id, stage_in_name, stage_in_time FROM applyfor
    WHERE candidate_id IS NOT NULL AND stage_in_name IS NOT NULL AND stage_in_time IS NOT NULL),
firsts AS (SELECT opening_id, candidate_id, stage_in_name, min(stage_in_time) AS first FROM known GROUP BY ALL),
entries AS (SELECT opening_id, stage_in_name, count(*) AS entered FROM firsts GROUP BY ALL),
moves AS (
    SELECT f.opening_id, f.stage_in_name, k.stage_in_name AS later_stage_name, count(DISTINCT candidate_id) AS moved_on
    FROM firsts f JOIN known k USING (opening_id, candidate_id)
    WHERE k.stage_in_time > f.first AND k.stage_in_name <> f.stage_in_name GROUP BY ALL)
SELECT opening_id, stage_in_name, later_stage_name, entered, coalesce(moved_on, 0) AS moved_on, coalesce(moved_on, 0) / entered AS share
FROM entries LEFT JOIN moves USING (opening_id, stage_in_name)
"""
