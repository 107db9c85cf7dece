"""SLA reports over the stage log: on-time share per opening, recruiter and
department, per-stage duration statistics and transition counts.

Counts are aggregated per opening first; only that per-opening summary is
joined to recruiters or departments, so an opening holding a large share of
all stage rows contributes a single row to each join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.links import department_links, recruiter_links, with_department_name
from ..operators.stage_log import fact_candidate_log, timed_transitions
from ..plans.models import FACT_CANDIDATE_LOG_SQL
from ..sources.tables import read_table


def _share(on_time: str = "on_time", total: str = "transitions"):
    return (F.col(on_time) / F.col(total)).alias("on_time_share")


def transitions_per_opening(log: DataFrame) -> DataFrame:
    return (timed_transitions(log).groupBy("opening_id")
            .agg(F.count(F.lit(1)).alias("transitions"),
                 F.count_if("check_sla_on_time").alias("on_time")))


def sla_by_opening(applyfor: DataFrame) -> DataFrame:
    per_opening = transitions_per_opening(fact_candidate_log(applyfor))
    return per_opening.select("opening_id", "transitions", "on_time", _share())


def _sum_over_links(per_opening: DataFrame, links: DataFrame, key: str) -> DataFrame:
    return (links.join(per_opening, "opening_id")
            .groupBy(key)
            .agg(F.sum("transitions").alias("transitions"), F.sum("on_time").alias("on_time"))
            .select(key, "transitions", "on_time", _share()))


def sla_by_recruiter(applyfor: DataFrame, person_in_charge: DataFrame) -> DataFrame:
    """A transition counts once for each recruiter linked to its opening."""
    per_opening = transitions_per_opening(fact_candidate_log(applyfor))
    return _sum_over_links(per_opening, recruiter_links(person_in_charge), "employee_code")


def sla_by_department(applyfor: DataFrame, job_description: DataFrame,
                      department: DataFrame) -> DataFrame:
    per_opening = transitions_per_opening(fact_candidate_log(applyfor))
    per_dept = _sum_over_links(per_opening, department_links(job_description), "department_id")
    return with_department_name(per_dept, department)


# The stages that wait for a recruiter.
RECRUITER_STAGES = ("Applied", "Screening")


def recruiter_response_sla(applyfor: DataFrame, person_in_charge: DataFrame) -> DataFrame:
    """Per recruiter: transitions out of the stages a recruiter acts on, and how many were on time."""
    responses = fact_candidate_log(applyfor).where(F.col("stage_in_name").isin(*RECRUITER_STAGES))
    per_recruiter = _sum_over_links(transitions_per_opening(responses), recruiter_links(person_in_charge), "employee_code")
    return per_recruiter.withColumnRenamed("transitions", "responses")


def top_ranked(df: DataFrame, order, n: int, columns: list[str]) -> DataFrame:
    """First ``n`` rows by ``order`` with a 1-based ``rank``.

    The limit is the report itself; Spark keeps a running top-n per task
    (TakeOrderedAndProject), so only ``n`` rows per task reach the final sort.
    """
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *columns)


def recruiter_sla_rank(applyfor: DataFrame, person_in_charge: DataFrame, n: int = 10) -> DataFrame:
    per_recruiter = sla_by_recruiter(applyfor, person_in_charge)
    order = [F.col("on_time").desc(), F.col("employee_code").asc()]
    return top_ranked(per_recruiter, order, n, ["employee_code", "transitions", "on_time"])


def stage_duration_stats(applyfor: DataFrame) -> DataFrame:
    log = fact_candidate_log(applyfor)
    days = F.col("time_to_respond_minutes")
    return log.groupBy("stage_in_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(days).alias("timed"),
        F.count_if("check_sla_on_time").alias("on_time"),
        F.avg(days).alias("avg_days"),
        F.min(days).alias("min_days"),
        F.max(days).alias("max_days"),
    )


def stage_transition_counts(applyfor: DataFrame) -> DataFrame:
    log = fact_candidate_log(applyfor)
    return log.groupBy("stage_in_name", "stage_out_name").agg(
        F.count(F.lit(1)).alias("transitions"),
        F.count_if("check_sla_on_time").alias("on_time"),
    )


def approx_stage_duration_quantiles(applyfor: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of days per stage.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across tasks; with ``accuracy`` 10,000 the rank error is at most 0.01% of
    the group size, and every answer is a value of the group.
    """
    log = fact_candidate_log(applyfor)
    days = F.col("time_to_respond_minutes")
    q = F.percentile_approx(days, [0.5, 0.9, 0.99], accuracy)
    return (log.where(days.isNotNull() & F.col("stage_in_name").isNotNull())
            .groupBy("stage_in_name")
            .agg(F.count(F.lit(1)).alias("timed"), q.alias("q"))
            .select("stage_in_name", "timed",
                    F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


# ---- jobs -----------------------------------------------------------------------------------

def sla_by_opening_job(spark, source_dir):
    return sla_by_opening(read_table(spark, source_dir, "applyfor"))


def sla_by_recruiter_job(spark, source_dir):
    return sla_by_recruiter(read_table(spark, source_dir, "applyfor"),
                            read_table(spark, source_dir, "person_in_charge"))


def recruiter_response_sla_job(spark, source_dir):
    return recruiter_response_sla(read_table(spark, source_dir, "applyfor"),
                                  read_table(spark, source_dir, "person_in_charge"))


def sla_by_department_job(spark, source_dir):
    return sla_by_department(read_table(spark, source_dir, "applyfor"),
                             read_table(spark, source_dir, "job_description"),
                             read_table(spark, source_dir, "department"))


def recruiter_sla_rank_job(spark, source_dir):
    return recruiter_sla_rank(read_table(spark, source_dir, "applyfor"),
                              read_table(spark, source_dir, "person_in_charge"))


def stage_duration_stats_job(spark, source_dir):
    return stage_duration_stats(read_table(spark, source_dir, "applyfor"))


def stage_transition_counts_job(spark, source_dir):
    return stage_transition_counts(read_table(spark, source_dir, "applyfor"))


def approx_stage_duration_quantiles_job(spark, source_dir):
    return approx_stage_duration_quantiles(read_table(spark, source_dir, "applyfor"))


# ---- reference SQL (DuckDB) -----------------------------------------------------------------

_TIMED = f"""
WITH log AS ({FACT_CANDIDATE_LOG_SQL}),
timed AS (SELECT * FROM log WHERE stage_in_time IS NOT NULL AND stage_out_time IS NOT NULL),
per_opening AS (
    SELECT opening_id, COUNT(*) AS transitions,
           COUNT(*) FILTER (WHERE check_sla_on_time) AS on_time
    FROM timed GROUP BY opening_id)
"""

SLA_BY_OPENING_SQL = _TIMED + """
SELECT opening_id, transitions, on_time, CAST(on_time AS DOUBLE) / transitions AS on_time_share
FROM per_opening
"""

SLA_BY_RECRUITER_SQL = _TIMED + """
, links AS (SELECT DISTINCT employee_code, opening_id FROM person_in_charge WHERE opening_id IS NOT NULL),
per_recruiter AS (
    SELECT l.employee_code, CAST(SUM(p.transitions) AS BIGINT) AS transitions,
           CAST(SUM(p.on_time) AS BIGINT) AS on_time
    FROM links l JOIN per_opening p ON l.opening_id = p.opening_id
    GROUP BY l.employee_code)
SELECT employee_code, transitions, on_time, CAST(on_time AS DOUBLE) / transitions AS on_time_share
FROM per_recruiter
"""

SLA_BY_DEPARTMENT_SQL = _TIMED + """
, links AS (SELECT DISTINCT opening_id, department_id FROM job_description
            WHERE department_id IS NOT NULL AND opening_id IS NOT NULL),
per_dept AS (
    SELECT l.department_id, CAST(SUM(p.transitions) AS BIGINT) AS transitions,
           CAST(SUM(p.on_time) AS BIGINT) AS on_time
    FROM links l JOIN per_opening p ON l.opening_id = p.opening_id
    GROUP BY l.department_id)
SELECT d.department_id, dep.department_name, d.transitions, d.on_time,
       CAST(d.on_time AS DOUBLE) / d.transitions AS on_time_share
FROM per_dept d LEFT JOIN department dep ON d.department_id = dep.department_id
"""

RECRUITER_SLA_RANK_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY on_time DESC, employee_code ASC) AS INTEGER) AS rank,
       employee_code, transitions, on_time
FROM ({SLA_BY_RECRUITER_SQL}) r
ORDER BY on_time DESC, employee_code ASC
LIMIT 10
"""

STAGE_DURATION_STATS_SQL = f"""
WITH log AS ({FACT_CANDIDATE_LOG_SQL})
SELECT stage_in_name, COUNT(*) AS rows, COUNT(time_to_respond_minutes) AS timed,
       COUNT(*) FILTER (WHERE check_sla_on_time) AS on_time,
       AVG(time_to_respond_minutes) AS avg_days, MIN(time_to_respond_minutes) AS min_days,
       MAX(time_to_respond_minutes) AS max_days
FROM log GROUP BY stage_in_name
"""

STAGE_TRANSITION_COUNTS_SQL = f"""
WITH log AS ({FACT_CANDIDATE_LOG_SQL})
SELECT stage_in_name, stage_out_name, COUNT(*) AS transitions,
       COUNT(*) FILTER (WHERE check_sla_on_time) AS on_time
FROM log GROUP BY stage_in_name, stage_out_name
"""

RECRUITER_RESPONSE_SLA_SQL = f"""
WITH answered AS (
    SELECT * FROM ({FACT_CANDIDATE_LOG_SQL})
    WHERE stage_in_name IN ('Applied', 'Screening') AND stage_in_time IS NOT NULL AND stage_out_time IS NOT NULL)
SELECT employee_code, count(*) AS responses, count(*) FILTER (WHERE check_sla_on_time) AS on_time,
       count(*) FILTER (WHERE check_sla_on_time) / count(*) AS on_time_share
FROM (SELECT DISTINCT employee_code, opening_id FROM person_in_charge) JOIN answered USING (opening_id)
GROUP BY employee_code
"""
