"""The seven warehouse models: four dimensions, the stage log, the recruiter
snapshot and the typed query log.

Models take DataFrames, so the full refresh, the hourly append and the
streaming jobs share one definition. ``MODELS`` maps each warehouse table to
its builder. The ``*_SQL`` constants state each model's result in SQL over
the source tables (DuckDB dialect) and serve as test oracles.
"""

from __future__ import annotations

from datetime import datetime
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..context import REPORT_AS_OF
from ..functions.codes import decode_status
from ..functions.times import date_to_timestamp, parse_timestamp
from ..operators.funnel import fact_pic_tracking, opening_funnel
from ..operators.stage_log import fact_candidate_log, fact_candidate_log_whole_days
from ..sources.tables import read_table

DIM_JOB_COLUMNS = ("opening_id", "position_name", "status", "num_positions", "start_date", "end_date")
DIM_CANDIDATE_COLUMNS = ("candidate_id", "candidate_name", "status", "last_time_stage", "source",
                         "assign_username", "reason", "apply_date")


def dim_job(job_description: DataFrame) -> DataFrame:
    """Six job columns; status decoded to Open/Closed; dates at midnight."""
    status_type = job_description.schema["status"].dataType
    return job_description.select(
        "opening_id", "position_name",
        decode_status("status", status_type).alias("status"),
        "num_positions",
        date_to_timestamp("start_date").alias("start_date"),
        date_to_timestamp("end_date").alias("end_date"),
    )


def dim_employee(employee: DataFrame) -> DataFrame:
    """Every employee column; onboard and quit dates parsed strictly."""
    parsed = {"onboard_date", "quit_date"}
    return employee.select(*[
        parse_timestamp(c, c).alias(c) if c in parsed else F.col(c) for c in employee.columns
    ])


def dim_department(department: DataFrame) -> DataFrame:
    """Unchanged copy of the department table."""
    return department.select("*")


def dim_candidate(candidates: DataFrame) -> DataFrame:
    """Eight candidate columns; apply_date parsed strictly; status left raw."""
    return candidates.select(*[
        parse_timestamp(c, c).alias(c) if c == "apply_date" else F.col(c)
        for c in DIM_CANDIDATE_COLUMNS
    ])


def query_log_typed(query_log: DataFrame) -> DataFrame:
    """Every query-log column; query_time parsed strictly to the microsecond."""
    return query_log.select(*[
        parse_timestamp(c, c).alias(c) if c == "query_time" else F.col(c)
        for c in query_log.columns
    ])


def build_models(sources: dict[str, DataFrame], as_of: datetime,
                 whole_day_log: bool = False) -> dict[str, DataFrame]:
    """All warehouse models from one set of source DataFrames.

    ``whole_day_log`` selects the append path's stage log. The query log is
    built only when the sources include it.
    """
    log = fact_candidate_log_whole_days if whole_day_log else fact_candidate_log
    models = {
        "dim_job": dim_job(sources["job_description"]),
        "dim_employee": dim_employee(sources["employee"]),
        "dim_department": dim_department(sources["department"]),
        "dim_candidate": dim_candidate(sources["candidates"]),
        "fact_candidate_log": log(sources["applyfor"]),
        "fact_pic_tracking": fact_pic_tracking(sources["person_in_charge"], sources["applyfor"],
                                               sources["job_description"], as_of),
    }
    if "query_log" in sources:
        models["query_log"] = query_log_typed(sources["query_log"])
    return models


MODELS: dict[str, Callable[..., DataFrame]] = {
    "dim_job": dim_job,
    "dim_employee": dim_employee,
    "dim_department": dim_department,
    "dim_candidate": dim_candidate,
    "fact_candidate_log": fact_candidate_log,
    "fact_pic_tracking": fact_pic_tracking,
    "query_log": query_log_typed,
}


# ---- jobs over a folder of source tables -------------------------------------------------------

def dim_job_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return dim_job(read_table(spark, source_dir, "job_description"))


def dim_employee_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return dim_employee(read_table(spark, source_dir, "employee"))


def dim_department_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return dim_department(read_table(spark, source_dir, "department"))


def dim_candidate_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return dim_candidate(read_table(spark, source_dir, "candidates"))


def query_log_typed_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return query_log_typed(read_table(spark, source_dir, "query_log"))


def fact_candidate_log_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return fact_candidate_log(read_table(spark, source_dir, "applyfor"))


def fact_candidate_log_whole_days_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return fact_candidate_log_whole_days(read_table(spark, source_dir, "applyfor"))


def opening_funnel_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return opening_funnel(read_table(spark, source_dir, "applyfor"))


def fact_pic_tracking_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recruiter snapshot at the report time, sorted by opening as the full
    refresh returns it."""
    return fact_pic_tracking(read_table(spark, source_dir, "person_in_charge"),
                             read_table(spark, source_dir, "applyfor"),
                             read_table(spark, source_dir, "job_description"),
                             REPORT_AS_OF, sort=True)


# ---- reference SQL (DuckDB) ---------------------------------------------------------------------

DIM_JOB_SQL = """
SELECT opening_id, position_name,
       CASE WHEN status IN (10, 7) THEN 'Open' WHEN status = -1 THEN 'Closed' END AS status,
       num_positions,
       CAST(start_date AS TIMESTAMP) AS start_date,
       CAST(end_date AS TIMESTAMP) AS end_date
FROM job_description
"""

DIM_EMPLOYEE_SQL = """
SELECT employee_code, employee_name, username, department_id, position_title,
       CAST(CASE WHEN onboard_date IN ('', 'nan', 'None') THEN NULL ELSE onboard_date END AS TIMESTAMP)
           AS onboard_date,
       CAST(CASE WHEN quit_date IN ('', 'nan', 'None') THEN NULL ELSE quit_date END AS TIMESTAMP)
           AS quit_date
FROM employee
"""

DIM_DEPARTMENT_SQL = "SELECT * FROM department"

DIM_CANDIDATE_SQL = """
SELECT candidate_id, candidate_name, status, last_time_stage, source, assign_username, reason,
       CAST(CASE WHEN apply_date IN ('', 'nan', 'None') THEN NULL ELSE apply_date END AS TIMESTAMP)
           AS apply_date
FROM candidates
"""

QUERY_LOG_TYPED_SQL = """
SELECT query_id, username, query_text,
       CAST(CASE WHEN query_time IN ('', 'nan', 'None') THEN NULL ELSE query_time END AS TIMESTAMP)
           AS query_time
FROM query_log
"""



def _stage_log_sql(missing_times: str, days: str, on_time: str) -> str:
    """Each application's rows get their place in order; every row meets the one in the next place."""
    return f"""
WITH placed AS (
    SELECT *, ROW_NUMBER() OVER (
        PARTITION BY opening_id, candidate_id
        ORDER BY stage_in_time NULLS {missing_times}, stage_in_name NULLS LAST, note NULLS LAST) AS place
    FROM applyfor),
met AS (
    SELECT entry.*, following.stage_in_name AS stage_out_name, following.stage_in_time AS stage_out_time,
           epoch_us(following.stage_in_time) - epoch_us(entry.stage_in_time) AS gap
    FROM placed AS entry LEFT JOIN placed AS following
      ON following.place = entry.place + 1
     AND following.opening_id IS NOT DISTINCT FROM entry.opening_id
     AND following.candidate_id IS NOT DISTINCT FROM entry.candidate_id)
SELECT candidate_id, opening_id, stage_in_name, stage_in_time, stage_out_name, stage_out_time, note,
       IF(stage_in_name IS NULL OR stage_out_name IS NULL, NULL, {days}) AS time_to_respond_minutes,
       IFNULL({on_time}, FALSE) AS check_sla_on_time
FROM met
"""


FACT_CANDIDATE_LOG_SQL = _stage_log_sql("LAST", "gap / 86400e6", "gap <= 432000e6")

FACT_CANDIDATE_LOG_WHOLE_DAYS_SQL = _stage_log_sql("FIRST", "trunc(gap / 86400e6)", "trunc(gap / 1e6) <= 432000")

OPENING_FUNNEL_SQL = """
WITH people AS (
    SELECT opening_id, candidate_id, BOOL_OR(next_stage_name = 'Hired') AS hired,
           BOOL_OR(next_stage_name = 'Offered') AS offered,
           BOOL_OR(next_stage_name IS NOT NULL AND next_stage_time - stage_in_time <= INTERVAL 120 HOUR) AS on_time
    FROM applyfor GROUP BY ALL)
SELECT opening_id, COUNT(candidate_id) AS total_uv,
       COUNT(candidate_id) FILTER (WHERE hired) AS total_hired,
       COUNT(candidate_id) FILTER (WHERE offered) AS total_offered,
       COUNT(candidate_id) FILTER (WHERE on_time) AS total_sla_on_time
FROM people GROUP BY opening_id
"""

FACT_PIC_TRACKING_SQL = f"""
WITH funnel AS ({OPENING_FUNNEL_SQL}),
openings AS (SELECT opening_id, status, num_positions FROM job_description),
run AS (SELECT TIMESTAMP '2025-01-01 00:00:00' AS stamp)
SELECT employee_code, person_in_charge.opening_id, status, num_positions, CAST(stamp AS DATE) AS snapshot_date,
       total_uv, total_hired, total_offered, total_sla_on_time, stamp AS created_dt, stamp AS updated_dt
FROM person_in_charge
LEFT JOIN openings USING (opening_id)
LEFT JOIN funnel USING (opening_id)
CROSS JOIN run
"""
