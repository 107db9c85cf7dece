"""Departments with their openings: staffing up the organisation tree, and time to fill."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..context import REPORT_AS_OF
from ..functions.times import MICROS_PER_DAY, date_to_timestamp, elapsed_micros
from ..sources.tables import read_table
from .funnel_reports import opening_fill_rate
from .links import department_links, with_department_name
from .people import department_headcount

# Departments are climbed upwards: everyone has one parent, so a chain is as long as the tree is deep.
ANCESTORS = """
WITH RECURSIVE up (department_id, above, passed) AS (
    SELECT department_id, department_id, array(department_id) FROM {department}
    UNION ALL
    SELECT up.department_id, parent_department_id, array_append(passed, parent_department_id)
    FROM up JOIN {department} d ON d.department_id = up.above
    WHERE parent_department_id IS NOT NULL AND NOT array_contains(passed, parent_department_id))
SELECT department_id, above FROM up
"""


def department_trees(department: DataFrame) -> DataFrame:
    """``department_id`` and ``above``: each department with itself and all departments above it, once each.

    A chain ends where it meets a department again, so parents may form a loop.
    """
    links = department.select("department_id", "parent_department_id").distinct()
    return department.sparkSession.sql(ANCESTORS, department=links).distinct()


def department_staffing_gap(department: DataFrame, employee: DataFrame, job_description: DataFrame, applyfor: DataFrame,
                            as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Per department with all those below it: active employees, open openings and positions still to fill.

    Employees are counted per department before the tree is joined. An opening
    that several departments of a tree name counts once in it.
    """
    trees = department_trees(department)
    people = department_headcount(employee, department, as_of).select("department_id", "headcount")
    size = trees.join(people, "department_id", "left").groupBy("above").agg(
        F.count(F.lit(1)).alias("departments"), F.coalesce(F.sum("headcount"), F.lit(0)).alias("headcount"))
    wanted = F.greatest(F.coalesce("num_positions", F.lit(0)) - F.col("hires"), F.lit(0))
    is_open = job_description.groupBy("opening_id").agg(F.max(F.col("status").isin(10, 7)).alias("open")).where("open")
    gaps = opening_fill_rate(job_description, applyfor).join(is_open, "opening_id", "left_semi").select("opening_id", wanted.alias("gap"))
    openings = (department_links(job_description).join(trees, "department_id").select("above", "opening_id").distinct()
                .join(gaps, "opening_id").groupBy("above").agg(F.count(F.lit(1)).alias("openings"), F.sum("gap").alias("gap")))
    found = size.join(openings, "above", "left").withColumnRenamed("above", "department_id")
    return department.select("department_id", "department_name").join(found, "department_id", "left").select(
        "department_id", "department_name", "departments", "headcount", F.coalesce("openings", F.lit(0)).alias("open_openings"),
        F.coalesce("gap", F.lit(0)).alias("positions_to_fill"))


def department_time_to_fill(job_description: DataFrame, applyfor: DataFrame, department: DataFrame) -> DataFrame:
    """Per department: its openings, how many have a hire, and the days from start date to first hire."""
    start = job_description.groupBy("opening_id").agg(F.min("start_date").alias("start"))
    hired = (applyfor.where((F.col("stage_in_name") == "Hired") & F.col("candidate_id").isNotNull())
             .groupBy("opening_id").agg(F.min("stage_in_time").alias("hired")))
    days = elapsed_micros(date_to_timestamp("start"), "hired") / F.lit(float(MICROS_PER_DAY))
    filled = start.join(hired, "opening_id", "left").select("opening_id", "hired", days.alias("days"))
    per_department = department_links(job_description).join(filled, "opening_id").groupBy("department_id").agg(
        F.count(F.lit(1)).alias("openings"), F.count("hired").alias("filled"), F.avg("days").alias("avg_days"),
        F.min("days").alias("min_days"), F.max("days").alias("max_days"))
    return with_department_name(per_department, department)


def department_staffing_gap_job(spark, source_dir):
    return department_staffing_gap(*[read_table(spark, source_dir, n) for n in ("department", "employee", "job_description", "applyfor")])


def department_time_to_fill_job(spark, source_dir):
    return department_time_to_fill(*[read_table(spark, source_dir, n) for n in ("job_description", "applyfor", "department")])


# ---- reference SQL (DuckDB) -------------------------------------------------------------------

DEPARTMENT_STAFFING_GAP_SQL = """
WITH RECURSIVE below AS (
    SELECT department_id AS top, department_id FROM department
    UNION
    SELECT top, d.department_id FROM below b JOIN department d ON d.parent_department_id = b.department_id),
dated AS (
    SELECT department_id, CAST(CASE WHEN onboard_date NOT IN ('', 'nan', 'None') THEN onboard_date END AS TIMESTAMP) AS onboard,
           CAST(CASE WHEN quit_date NOT IN ('', 'nan', 'None') THEN quit_date END AS TIMESTAMP) AS quit
    FROM employee),
active AS (SELECT department_id FROM dated WHERE onboard <= TIMESTAMP '2025-01-01' AND (quit IS NULL OR quit > TIMESTAMP '2025-01-01')),
gaps AS (
    SELECT opening_id, greatest(0, coalesce(max(num_positions), 0)
               - (SELECT count(DISTINCT candidate_id) FROM applyfor a WHERE a.opening_id = j.opening_id AND stage_in_name = 'Hired')) AS gap
    FROM job_description j GROUP BY opening_id HAVING bool_or(status IN (10, 7)))
SELECT department_id, department_name, (SELECT count(*) FROM below WHERE top = t.department_id) AS departments,
       (SELECT count(*) FROM active JOIN below USING (department_id) WHERE top = t.department_id) AS headcount,
       (SELECT count(*) FROM gaps WHERE opening_id IN (
           SELECT opening_id FROM job_description JOIN below USING (department_id) WHERE top = t.department_id)) AS open_openings,
       (SELECT CAST(coalesce(sum(gap), 0) AS BIGINT) FROM gaps WHERE opening_id IN (
           SELECT opening_id FROM job_description JOIN below USING (department_id) WHERE top = t.department_id)) AS positions_to_fill
FROM department t
"""

DEPARTMENT_TIME_TO_FILL_SQL = """
WITH owners AS (SELECT DISTINCT department_id, opening_id FROM job_description WHERE department_id IS NOT NULL),
days AS (
    SELECT opening_id, epoch_us(hired - CAST(start AS TIMESTAMP)) / 86400e6 AS days
    FROM (SELECT opening_id, min(start_date) AS start FROM job_description GROUP BY opening_id)
    JOIN (SELECT opening_id, min(stage_in_time) AS hired FROM applyfor
          WHERE stage_in_name = 'Hired' AND candidate_id IS NOT NULL GROUP BY opening_id) USING (opening_id))
SELECT department_id, any_value(department_name) AS department_name, count(*) AS openings, count(days) AS filled,
       avg(days) AS avg_days, min(days) AS min_days, max(days) AS max_days
FROM owners LEFT JOIN days USING (opening_id) LEFT JOIN department USING (department_id)
GROUP BY department_id
"""
