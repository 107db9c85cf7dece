"""Application-level reports: activity per candidate, hires per month, new
applications per week, time to hire, stage timelines, waiting applications
and daily stage occupancy.

An application is all ``applyfor`` rows of one (candidate_id, opening_id).
Per-application facts come from grouped aggregates (partial aggregation on
the map side), not from windows, except where the row order itself is the
result.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..context import REPORT_AS_OF, SLA_SECONDS
from ..functions.times import MICROS_PER_DAY, elapsed_micros
from ..operators.stage_log import APPLICATION_KEYS, fact_candidate_log, last_stage_per_application, with_next_stage
from ..plans.models import FACT_CANDIDATE_LOG_SQL
from ..sources.tables import read_table

# Stages after which an application no longer waits.
FINAL_STAGES = ("Hired", "Rejected", "Withdrawn")


def _ts(value: datetime):
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def candidate_application_count(applyfor: DataFrame) -> DataFrame:
    per_application = (applyfor.where(F.col("candidate_id").isNotNull())
                       .groupBy("candidate_id", "opening_id")
                       .agg(F.count(F.lit(1)).alias("n"),
                            F.min("stage_in_time").alias("first_time"),
                            F.max("stage_in_time").alias("last_time")))
    return per_application.groupBy("candidate_id").agg(
        F.count("opening_id").alias("openings"),
        F.sum("n").alias("entries"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"))


def monthly_hires(applyfor: DataFrame) -> DataFrame:
    hires = applyfor.where((F.col("stage_in_name") == "Hired") & F.col("stage_in_time").isNotNull()
                           & F.col("candidate_id").isNotNull())
    month = F.trunc(F.col("stage_in_time").cast("date"), "month")
    per_candidate = (hires.select(month.alias("month"), "candidate_id", "opening_id").distinct()
                     .groupBy("month", "candidate_id").agg(F.count(F.lit(1)).alias("apps")))
    return per_candidate.groupBy("month").agg(
        F.sum("apps").alias("hires"), F.count(F.lit(1)).alias("candidates"))


def monday_of(day) -> "F.Column":
    """The Monday on or before a date."""
    return F.date_sub(day, (F.dayofweek(day) + 5) % 7)


def weekly_new_applications(applyfor: DataFrame) -> DataFrame:
    starts = (applyfor.where(F.col("candidate_id").isNotNull() & F.col("stage_in_time").isNotNull())
              .groupBy(*APPLICATION_KEYS).agg(F.min("stage_in_time").alias("start")))
    week = monday_of(F.col("start").cast("date"))
    per_candidate = (starts.select(week.alias("week"), "candidate_id")
                     .groupBy("week", "candidate_id").agg(F.count(F.lit(1)).alias("apps")))
    return per_candidate.groupBy("week").agg(
        F.sum("apps").alias("applications"), F.count(F.lit(1)).alias("candidates"))


def time_to_hire(applyfor: DataFrame) -> DataFrame:
    t = F.col("stage_in_time")
    per_application = (applyfor.where(F.col("candidate_id").isNotNull())
                       .groupBy(*APPLICATION_KEYS)
                       .agg(F.min(t).alias("first_time"),
                            F.min(F.when(F.col("stage_in_name") == "Hired", t)).alias("hired_time"))
                       .where(F.col("hired_time").isNotNull()))
    days = elapsed_micros("first_time", "hired_time") / F.lit(float(MICROS_PER_DAY))
    return per_application.select(*APPLICATION_KEYS, "first_time", "hired_time",
                                  days.alias("days_to_hire"))


def time_to_hire_by_opening(applyfor: DataFrame) -> DataFrame:
    d = F.col("days_to_hire")
    return time_to_hire(applyfor).groupBy("opening_id").agg(
        F.count(F.lit(1)).alias("hires"), F.avg(d).alias("avg_days"),
        F.min(d).alias("min_days"), F.max(d).alias("max_days"))


def candidate_timeline(applyfor: DataFrame) -> DataFrame:
    """Stage names of each application as a list in the stage log's order.

    The list is the result, so each application is gathered in one place;
    ordering uses a sort key with explicit NULL ranks (times last, then
    name) so the list is identical at any partitioning. The note, last in
    the stage log's order, only orders rows with equal time and name, whose
    list elements are equal, so it is left out of the gathered elements.
    """
    t = F.col("stage_in_time")
    key = F.struct(
        t.isNull().alias("t0"), t.alias("t"),
        F.col("stage_in_name").isNull().alias("n0"), F.col("stage_in_name").alias("n"))
    grouped = applyfor.groupBy(*APPLICATION_KEYS).agg(
        F.sort_array(F.collect_list(key)).alias("rows"),
        F.min(t).alias("first_time"), F.max(t).alias("last_time"))
    stages = F.transform("rows", lambda r: r["n"])
    return grouped.select(*APPLICATION_KEYS, stages.alias("stages"),
                          F.size("rows").cast("long").alias("entries"), "first_time", "last_time")


def stage_aging(applyfor: DataFrame, as_of: datetime = REPORT_AS_OF,
                sla_seconds: int = SLA_SECONDS) -> DataFrame:
    """Applications whose last entry is a non-final stage entered by ``as_of``."""
    last = last_stage_per_application(applyfor)
    as_of_ts = _ts(as_of)
    kept = last.where(F.col("stage_in_name").isNotNull() & F.col("stage_in_time").isNotNull()
                      & (F.col("stage_in_time") <= as_of_ts)
                      & ~F.col("stage_in_name").isin(*FINAL_STAGES))
    days_open = elapsed_micros(F.col("stage_in_time"), as_of_ts) / F.lit(float(MICROS_PER_DAY))
    return kept.select(*APPLICATION_KEYS, "stage_in_name", "stage_in_time",
                       days_open.alias("days_open"),
                       (days_open > F.lit(sla_seconds / 86_400)).alias("breach"))


def open_sla_breaches(applyfor: DataFrame, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    return stage_aging(applyfor, as_of).groupBy("opening_id").agg(
        F.count(F.lit(1)).alias("waiting"),
        F.count_if("breach").alias("breached"),
        F.max("days_open").alias("oldest_days"))


def stale_openings(job_description: DataFrame, applyfor: DataFrame,
                   as_of: datetime = REPORT_AS_OF, quiet_days: int = 30) -> DataFrame:
    """Open openings with no stage entry in the ``quiet_days`` before ``as_of``."""
    as_of_ts = _ts(as_of)
    open_ids = job_description.where(F.col("status").isin(10, 7)).select("opening_id").distinct()
    last = (applyfor.where(F.col("stage_in_time") <= as_of_ts)
            .groupBy("opening_id").agg(F.max("stage_in_time").alias("last_activity")))
    cutoff = _ts(as_of - timedelta(days=quiet_days))
    return (open_ids.join(last, "opening_id", "left")
            .where(F.col("last_activity").isNull() | (F.col("last_activity") < cutoff))
            .select("opening_id", "last_activity"))


def stage_occupancy_daily(applyfor: DataFrame) -> DataFrame:
    """Entries still in their stage at the end of each day, per stage.

    Each entry adds +1 on the day it starts and -1 on the day after the last
    day it is still in its stage (the day before its following stage, or the
    last day of the data). Deltas are summed per (stage, day), a running sum
    per stage gives the level at each change, and each level is expanded to
    the days until the next change. Work grows with the input rows and the
    size of the answer, never with rows times days.
    """
    log = fact_candidate_log(applyfor).where(
        F.col("stage_in_time").isNotNull() & F.col("stage_in_name").isNotNull())
    # the last day of the data, planned as a scalar subquery (one value)
    last_day = applyfor.select(F.max(F.col("stage_in_time").cast("date"))).scalar()
    start = F.col("stage_in_time").cast("date")
    end = F.when(F.col("stage_out_time").isNull(), last_day).otherwise(
        F.least(F.date_sub(F.col("stage_out_time").cast("date"), 1), last_day))
    spans = (log.select("stage_in_name", start.alias("start"), end.alias("end"))
             .where(F.col("start") <= F.col("end")))
    # +1 on the first day, -1 on the day after the last one (none when the
    # entry lasts to the end), both from one pass over the spans
    change = F.array(
        F.struct(F.col("start").alias("day"), F.lit(1).alias("d")),
        F.when(F.col("end") < last_day,
               F.struct(F.date_add("end", 1).alias("day"), F.lit(-1).alias("d"))))
    deltas = (spans.select("stage_in_name", F.explode(change).alias("c"))
              .where(F.col("c").isNotNull())
              .groupBy("stage_in_name", F.col("c.day").alias("day"))
              .agg(F.sum("c.d").alias("d")))
    w = Window.partitionBy("stage_in_name").orderBy("day")
    levels = deltas.select(
        "stage_in_name", "day",
        F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("occupied"),
        F.lead("day").over(w).alias("next_day"))
    segment_end = F.coalesce(F.date_sub("next_day", 1), last_day)
    return (levels.where(F.col("occupied") > 0)
            .select(F.explode(F.sequence("day", segment_end)).alias("day"), "stage_in_name",
                    F.col("occupied").cast("long").alias("occupied")))


# ---- jobs -----------------------------------------------------------------------------------

def candidate_application_count_job(spark, source_dir):
    return candidate_application_count(read_table(spark, source_dir, "applyfor"))


def monthly_hires_job(spark, source_dir):
    return monthly_hires(read_table(spark, source_dir, "applyfor"))


def weekly_new_applications_job(spark, source_dir):
    return weekly_new_applications(read_table(spark, source_dir, "applyfor"))


def time_to_hire_job(spark, source_dir):
    return time_to_hire(read_table(spark, source_dir, "applyfor"))


def time_to_hire_by_opening_job(spark, source_dir):
    return time_to_hire_by_opening(read_table(spark, source_dir, "applyfor"))


def candidate_timeline_job(spark, source_dir):
    return candidate_timeline(read_table(spark, source_dir, "applyfor"))


def stage_aging_job(spark, source_dir):
    return stage_aging(read_table(spark, source_dir, "applyfor"))


def open_sla_breaches_job(spark, source_dir):
    return open_sla_breaches(read_table(spark, source_dir, "applyfor"))


def stale_openings_job(spark, source_dir):
    return stale_openings(read_table(spark, source_dir, "job_description"),
                          read_table(spark, source_dir, "applyfor"))


def stage_occupancy_daily_job(spark, source_dir):
    return stage_occupancy_daily(read_table(spark, source_dir, "applyfor"))


# ---- reference SQL (DuckDB) -----------------------------------------------------------------

CANDIDATE_APPLICATION_COUNT_SQL = """
SELECT candidate_id, COUNT(DISTINCT opening_id) AS openings, COUNT(*) AS entries,
       MIN(stage_in_time) AS first_time, MAX(stage_in_time) AS last_time
FROM applyfor WHERE candidate_id IS NOT NULL GROUP BY candidate_id
"""

MONTHLY_HIRES_SQL = """
SELECT CAST(date_trunc('month', stage_in_time) AS DATE) AS month,
       COUNT(DISTINCT (candidate_id, opening_id)) AS hires,
       COUNT(DISTINCT candidate_id) AS candidates
FROM applyfor
WHERE stage_in_name = 'Hired' AND stage_in_time IS NOT NULL AND candidate_id IS NOT NULL
GROUP BY 1
"""

WEEKLY_NEW_APPLICATIONS_SQL = """
WITH starts AS (
    SELECT candidate_id, opening_id, MIN(stage_in_time) AS start FROM applyfor
    WHERE candidate_id IS NOT NULL AND stage_in_time IS NOT NULL
    GROUP BY candidate_id, opening_id)
SELECT CAST(date_trunc('week', start) AS DATE) AS week, COUNT(*) AS applications,
       COUNT(DISTINCT candidate_id) AS candidates
FROM starts GROUP BY 1
"""

TIME_TO_HIRE_SQL = """
WITH a AS (
    SELECT candidate_id, opening_id, MIN(stage_in_time) AS first_time,
           MIN(CASE WHEN stage_in_name = 'Hired' THEN stage_in_time END) AS hired_time
    FROM applyfor WHERE candidate_id IS NOT NULL GROUP BY candidate_id, opening_id)
SELECT candidate_id, opening_id, first_time, hired_time,
       (epoch_us(hired_time) - epoch_us(first_time)) / CAST(86400000000 AS DOUBLE) AS days_to_hire
FROM a WHERE hired_time IS NOT NULL
"""

TIME_TO_HIRE_BY_OPENING_SQL = f"""
SELECT opening_id, COUNT(*) AS hires, AVG(days_to_hire) AS avg_days,
       MIN(days_to_hire) AS min_days, MAX(days_to_hire) AS max_days
FROM ({TIME_TO_HIRE_SQL}) t GROUP BY opening_id
"""

CANDIDATE_TIMELINE_SQL = """
SELECT candidate_id, opening_id,
       list(stage_in_name ORDER BY stage_in_time ASC NULLS LAST, stage_in_name ASC NULLS LAST,
            note ASC NULLS LAST) AS stages,
       COUNT(*) AS entries, MIN(stage_in_time) AS first_time, MAX(stage_in_time) AS last_time
FROM applyfor GROUP BY candidate_id, opening_id
"""

STAGE_AGING_SQL = f"""
WITH log AS ({FACT_CANDIDATE_LOG_SQL})
SELECT candidate_id, opening_id, stage_in_name, stage_in_time,
       (epoch_us(TIMESTAMP '2025-01-01 00:00:00') - epoch_us(stage_in_time))
           / CAST(86400000000 AS DOUBLE) AS days_open,
       (epoch_us(TIMESTAMP '2025-01-01 00:00:00') - epoch_us(stage_in_time))
           / CAST(86400000000 AS DOUBLE) > 5 AS breach
FROM log
WHERE stage_out_name IS NULL AND stage_out_time IS NULL
  AND stage_in_name IS NOT NULL AND stage_in_time IS NOT NULL
  AND stage_in_time <= TIMESTAMP '2025-01-01 00:00:00'
  AND stage_in_name NOT IN ('Hired', 'Rejected', 'Withdrawn')
  AND NOT EXISTS (
      SELECT 1 FROM applyfor b
      WHERE b.candidate_id IS NOT DISTINCT FROM log.candidate_id
        AND b.opening_id IS NOT DISTINCT FROM log.opening_id
        AND (b.stage_in_time IS NULL OR b.stage_in_time > log.stage_in_time
             OR (b.stage_in_time = log.stage_in_time AND (b.stage_in_name IS NULL
                 OR b.stage_in_name > log.stage_in_name
                 OR (b.stage_in_name = log.stage_in_name
                     AND (b.note IS NULL AND log.note IS NOT NULL OR b.note > log.note))))))
"""

OPEN_SLA_BREACHES_SQL = f"""
SELECT opening_id, COUNT(*) AS waiting, COUNT(*) FILTER (WHERE breach) AS breached,
       MAX(days_open) AS oldest_days
FROM ({STAGE_AGING_SQL}) s GROUP BY opening_id
"""

STALE_OPENINGS_SQL = """
WITH open_ids AS (SELECT DISTINCT opening_id FROM job_description WHERE status IN (10, 7)),
last AS (SELECT opening_id, MAX(stage_in_time) AS last_activity FROM applyfor
         WHERE stage_in_time <= TIMESTAMP '2025-01-01 00:00:00' GROUP BY opening_id)
SELECT o.opening_id, l.last_activity
FROM open_ids o LEFT JOIN last l ON o.opening_id = l.opening_id
WHERE l.last_activity IS NULL
   OR l.last_activity < TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 2592000 SECOND
"""

STAGE_OCCUPANCY_DAILY_SQL = f"""
WITH log AS ({FACT_CANDIDATE_LOG_SQL}),
bounds AS (SELECT CAST(MIN(stage_in_time) AS DATE) AS first_day,
                  CAST(MAX(stage_in_time) AS DATE) AS last_day
           FROM applyfor WHERE stage_in_time IS NOT NULL),
days AS (SELECT CAST(d AS DATE) AS day
         FROM bounds, generate_series(CAST(first_day AS TIMESTAMP), CAST(last_day AS TIMESTAMP),
                                      INTERVAL 1 DAY) g(d))
SELECT days.day, log.stage_in_name, COUNT(*) AS occupied
FROM days JOIN log
  ON log.stage_in_time < CAST(days.day + INTERVAL 1 DAY AS TIMESTAMP)
 AND (log.stage_out_time IS NULL OR log.stage_out_time >= CAST(days.day + INTERVAL 1 DAY AS TIMESTAMP))
WHERE log.stage_in_time IS NOT NULL AND log.stage_in_name IS NOT NULL
GROUP BY days.day, log.stage_in_name
"""


# ---- added reports ----------------------------------------------------------------------------

def _hire_stats_per_opening(applyfor: DataFrame) -> DataFrame:
    d = F.col("days_to_hire")
    return time_to_hire(applyfor).groupBy("opening_id").agg(
        F.count(F.lit(1)).alias("hires"), F.sum(d).alias("sum_days"),
        F.min(d).alias("min_days"), F.max(d).alias("max_days"))


def recruiter_time_to_hire(applyfor: DataFrame, person_in_charge: DataFrame) -> DataFrame:
    """Per recruiter: hired applications on their openings and the mean,
    least and greatest days from first stage entry to first 'Hired' entry.

    Hire times are summarised per opening before meeting the recruiter
    links, so the join sees one row per opening; the mean is rebuilt from
    sums and counts. A hire counts once for each recruiter of its opening.
    """
    from .links import recruiter_links
    per_opening = _hire_stats_per_opening(applyfor)
    return (recruiter_links(person_in_charge).join(per_opening, "opening_id")
            .groupBy("employee_code")
            .agg(F.sum("hires").alias("hires"), F.sum("sum_days").alias("sum_days"),
                 F.min("min_days").alias("min_days"), F.max("max_days").alias("max_days"))
            .select("employee_code", "hires", (F.col("sum_days") / F.col("hires")).alias("avg_days"),
                    "min_days", "max_days"))


def source_time_to_hire(candidates: DataFrame, applyfor: DataFrame) -> DataFrame:
    """Per candidate source channel (null tokens as NULL): hired applications
    and the mean, least and greatest days to hire."""
    from ..functions.cleaning import null_token_to_null
    per_candidate = (time_to_hire(applyfor).groupBy("candidate_id")
                     .agg(F.count(F.lit(1)).alias("hires"), F.sum("days_to_hire").alias("sum_days"),
                          F.min("days_to_hire").alias("min_days"),
                          F.max("days_to_hire").alias("max_days")))
    sources = candidates.select("candidate_id", null_token_to_null("source").alias("source"))
    return (sources.join(per_candidate, "candidate_id")
            .groupBy("source")
            .agg(F.sum("hires").alias("hires"), F.sum("sum_days").alias("sum_days"),
                 F.min("min_days").alias("min_days"), F.max("max_days").alias("max_days"))
            .select("source", "hires", (F.col("sum_days") / F.col("hires")).alias("avg_days"),
                    "min_days", "max_days"))


def stage_conversion(applyfor: DataFrame) -> DataFrame:
    """Per entered stage (exact name): stage entries, entries directly followed
    by a row of another stage (or of an unnamed one), distinct candidates
    entering it and the share of entries that moved on."""
    log = with_next_stage(applyfor).where(F.col("stage_in_name").isNotNull())
    moved = F.col("followed") & ~F.col("stage_out_name").eqNullSafe(F.col("stage_in_name"))
    per_candidate = (log.groupBy("stage_in_name", "candidate_id")
                     .agg(F.count(F.lit(1)).alias("n"), F.count_if(moved).alias("moved")))
    return (per_candidate.groupBy("stage_in_name")
            .agg(F.sum("n").alias("entries"), F.sum("moved").alias("moved_on"),
                 F.count("candidate_id").alias("candidates"))
            .select("stage_in_name", "entries", "moved_on", "candidates",
                    (F.col("moved_on") / F.col("entries")).alias("conversion")))


def recruiter_time_to_hire_job(spark, source_dir):
    return recruiter_time_to_hire(read_table(spark, source_dir, "applyfor"),
                                  read_table(spark, source_dir, "person_in_charge"))


def source_time_to_hire_job(spark, source_dir):
    return source_time_to_hire(read_table(spark, source_dir, "candidates"),
                               read_table(spark, source_dir, "applyfor"))


def stage_conversion_job(spark, source_dir):
    return stage_conversion(read_table(spark, source_dir, "applyfor"))


RECRUITER_TIME_TO_HIRE_SQL = f"""
WITH t AS ({TIME_TO_HIRE_SQL}),
links AS (SELECT DISTINCT employee_code, opening_id FROM person_in_charge WHERE opening_id IS NOT NULL)
SELECT l.employee_code, COUNT(*) AS hires, AVG(t.days_to_hire) AS avg_days,
       MIN(t.days_to_hire) AS min_days, MAX(t.days_to_hire) AS max_days
FROM links l JOIN t ON l.opening_id = t.opening_id
GROUP BY l.employee_code
"""

SOURCE_TIME_TO_HIRE_SQL = f"""
WITH t AS ({TIME_TO_HIRE_SQL})
SELECT CASE WHEN c.source IN ('', 'nan', 'None') THEN NULL ELSE c.source END AS source,
       COUNT(*) AS hires, AVG(t.days_to_hire) AS avg_days, MIN(t.days_to_hire) AS min_days,
       MAX(t.days_to_hire) AS max_days
FROM candidates c JOIN t ON c.candidate_id = t.candidate_id
GROUP BY 1
"""

STAGE_CONVERSION_SQL = """
WITH log AS (
    SELECT candidate_id, stage_in_name, LEAD(stage_in_name) OVER w AS following, LEAD(1) OVER w AS followed
    FROM applyfor
    WINDOW w AS (PARTITION BY candidate_id, opening_id
                 ORDER BY stage_in_time NULLS LAST, stage_in_name NULLS LAST, note NULLS LAST))
SELECT stage_in_name, COUNT(*) AS entries,
       COUNT(*) FILTER (WHERE followed = 1 AND following IS DISTINCT FROM stage_in_name) AS moved_on,
       COUNT(DISTINCT candidate_id) AS candidates,
       CAST(COUNT(*) FILTER (WHERE followed = 1 AND following IS DISTINCT FROM stage_in_name) AS DOUBLE)
           / COUNT(*) AS conversion
FROM log WHERE stage_in_name IS NOT NULL GROUP BY stage_in_name
"""
