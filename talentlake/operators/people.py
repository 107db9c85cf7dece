"""Reports on recruiters, employees, departments, jobs and candidates."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..context import REPORT_AS_OF
from ..functions.cleaning import null_token_to_null
from ..functions.codes import decode_status
from ..functions.text import name_key
from ..functions.times import MICROS_PER_DAY, elapsed_micros, parse_timestamp, whole_units
from ..operators.links import with_department_name
from ..sources.tables import read_table


def _ts(value: datetime):
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def _status_is(value: str):
    return F.coalesce(F.lower(F.trim(F.col("status"))) == value, F.lit(False))


def applied_candidates(applyfor: DataFrame) -> DataFrame:
    """Distinct candidate ids with at least one stage entry, flagged."""
    return (applyfor.where(F.col("candidate_id").isNotNull())
            .groupBy("candidate_id").agg(F.lit(True).alias("applied")))


def recruiter_workload(candidates: DataFrame, applyfor: DataFrame, employee: DataFrame) -> DataFrame:
    """Per assigned username: candidates, active ones, those who applied and
    whether the username belongs to an employee.

    Candidate rows are joined to one row per applying candidate (a key
    lookup), grouped per username, and only then matched with employee
    usernames, so a recruiter holding many candidates is one row in that join.
    """
    rows = (candidates.select("candidate_id", "status",
                              null_token_to_null("assign_username").alias("assign_username"))
            .join(applied_candidates(applyfor), "candidate_id", "left"))
    per_user = rows.groupBy("assign_username").agg(
        F.count(F.lit(1)).alias("candidates"),
        F.count_if(_status_is("active")).alias("active"),
        F.count("applied").alias("applied"))
    usernames = employee.select(F.col("username").alias("assign_username")).distinct() \
        .withColumn("known", F.lit(True))
    return (per_user.join(usernames, "assign_username", "left")
            .select("assign_username", "candidates", "active", "applied",
                    F.coalesce(F.col("known"), F.lit(False)).alias("known")))


def job_status_summary(job_description: DataFrame) -> DataFrame:
    status = decode_status("status", job_description.schema["status"].dataType)
    per_opening = (job_description.groupBy(status.alias("status"), "opening_id")
                   .agg(F.count(F.lit(1)).alias("n"), F.sum("num_positions").alias("p")))
    return per_opening.groupBy("status").agg(
        F.sum("n").alias("job_rows"),
        F.count("opening_id").alias("openings"),
        F.coalesce(F.sum("p"), F.lit(0).cast("long")).alias("positions"))


def _tenure(employee: DataFrame, as_of: datetime, *keep: str) -> DataFrame:
    as_of_ts = _ts(as_of)
    onboard = parse_timestamp("onboard_date", "onboard_date")
    quit_ = parse_timestamp("quit_date", "quit_date")
    parsed = employee.select(*keep, onboard.alias("onboard"), quit_.alias("quit"))
    still = F.col("quit").isNull() | (F.col("quit") > as_of_ts)
    end = F.when(still, as_of_ts).otherwise(F.col("quit"))
    tenure = whole_units(elapsed_micros(F.col("onboard"), end), MICROS_PER_DAY)
    active = F.col("onboard").isNotNull() & (F.col("onboard") <= as_of_ts) & still
    return parsed.select(*keep, "onboard", "quit",
                         F.when(F.col("onboard").isNotNull(), tenure).alias("tenure_days"),
                         active.alias("active"))


def employee_tenure(employee: DataFrame, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Parsed start and leave times, whole days employed up to leaving or
    ``as_of``, and whether the employee is active at ``as_of``."""
    return _tenure(employee, as_of, "employee_code")


def department_headcount(employee: DataFrame, department: DataFrame,
                         as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Employees and active headcount per department id (NULL and unknown ids
    included), with the department's name where the id exists."""
    per_dept = _tenure(employee, as_of, "department_id").groupBy("department_id").agg(
        F.count(F.lit(1)).alias("employees"), F.count_if("active").alias("headcount"))
    return with_department_name(per_dept, department)


def rejection_reasons(candidates: DataFrame) -> DataFrame:
    return (candidates.groupBy(null_token_to_null("reason").alias("reason"))
            .agg(F.count(F.lit(1)).alias("candidates"),
                 F.count_if(_status_is("rejected")).alias("rejected")))


def candidate_duplicate_groups(candidates: DataFrame) -> DataFrame:
    """Candidates whose names agree after Unicode (NFC), case and white-space
    normalisation. The key is computed once per row on Arrow batches; grouping
    and counting stay in Spark."""
    keyed = (candidates.select(name_key("candidate_name").alias("name_key"), "candidate_id")
             .where(F.col("name_key").isNotNull() & F.col("candidate_id").isNotNull())
             .distinct())
    return (keyed.groupBy("name_key")
            .agg(F.count(F.lit(1)).alias("candidates"), F.min("candidate_id").alias("min_candidate_id"))
            .where(F.col("candidates") >= 2))


# ---- jobs -----------------------------------------------------------------------------------

def recruiter_workload_job(spark, source_dir):
    return recruiter_workload(read_table(spark, source_dir, "candidates"),
                              read_table(spark, source_dir, "applyfor"),
                              read_table(spark, source_dir, "employee"))


def job_status_summary_job(spark, source_dir):
    return job_status_summary(read_table(spark, source_dir, "job_description"))


def employee_tenure_job(spark, source_dir):
    return employee_tenure(read_table(spark, source_dir, "employee"))


def department_headcount_job(spark, source_dir):
    return department_headcount(read_table(spark, source_dir, "employee"),
                                read_table(spark, source_dir, "department"))


def rejection_reasons_job(spark, source_dir):
    return rejection_reasons(read_table(spark, source_dir, "candidates"))


def candidate_duplicate_groups_job(spark, source_dir):
    return candidate_duplicate_groups(read_table(spark, source_dir, "candidates"))


# ---- reference SQL (DuckDB) -----------------------------------------------------------------

RECRUITER_WORKLOAD_SQL = """
WITH applied AS (SELECT DISTINCT candidate_id FROM applyfor WHERE candidate_id IS NOT NULL),
rows AS (
    SELECT CASE WHEN c.assign_username IN ('', 'nan', 'None') THEN NULL ELSE c.assign_username END
               AS assign_username,
           c.status, a.candidate_id AS applied_id
    FROM candidates c LEFT JOIN applied a ON c.candidate_id = a.candidate_id)
SELECT assign_username, COUNT(*) AS candidates,
       COUNT(*) FILTER (WHERE lower(trim(status)) = 'active') AS active,
       COUNT(applied_id) AS applied,
       COALESCE(assign_username IN (SELECT username FROM employee), FALSE) AS known
FROM rows GROUP BY assign_username
"""

JOB_STATUS_SUMMARY_SQL = """
SELECT CASE WHEN status IN (10, 7) THEN 'Open' WHEN status = -1 THEN 'Closed' END AS status,
       COUNT(*) AS job_rows, COUNT(DISTINCT opening_id) AS openings,
       CAST(COALESCE(SUM(num_positions), 0) AS BIGINT) AS positions
FROM job_description GROUP BY 1
"""

_EMPLOYEE_DATES = """
parsed AS (
    SELECT employee_code, department_id,
           CAST(CASE WHEN onboard_date IN ('', 'nan', 'None') THEN NULL ELSE onboard_date END
                AS TIMESTAMP) AS onboard,
           CAST(CASE WHEN quit_date IN ('', 'nan', 'None') THEN NULL ELSE quit_date END
                AS TIMESTAMP) AS quit
    FROM employee),
tenure AS (
    SELECT employee_code, department_id, onboard, quit,
           CASE WHEN onboard IS NOT NULL THEN CAST(trunc(
               (epoch_us(CASE WHEN quit IS NULL OR quit > TIMESTAMP '2025-01-01 00:00:00'
                              THEN TIMESTAMP '2025-01-01 00:00:00' ELSE quit END) - epoch_us(onboard))
               / CAST(86400000000 AS DOUBLE)) AS BIGINT) END AS tenure_days,
           onboard IS NOT NULL AND onboard <= TIMESTAMP '2025-01-01 00:00:00'
               AND (quit IS NULL OR quit > TIMESTAMP '2025-01-01 00:00:00') AS active
    FROM parsed)
"""

EMPLOYEE_TENURE_SQL = f"""
WITH {_EMPLOYEE_DATES}
SELECT employee_code, onboard, quit, tenure_days, active FROM tenure
"""

DEPARTMENT_HEADCOUNT_SQL = f"""
WITH {_EMPLOYEE_DATES},
per_dept AS (SELECT department_id, COUNT(*) AS employees,
                    COUNT(*) FILTER (WHERE active) AS headcount
             FROM tenure GROUP BY department_id)
SELECT p.department_id, d.department_name, p.employees, p.headcount
FROM per_dept p LEFT JOIN department d ON p.department_id = d.department_id
"""

REJECTION_REASONS_SQL = """
SELECT CASE WHEN reason IN ('', 'nan', 'None') THEN NULL ELSE reason END AS reason,
       COUNT(*) AS candidates,
       COUNT(*) FILTER (WHERE lower(trim(status)) = 'rejected') AS rejected
FROM candidates GROUP BY 1
"""

CANDIDATE_DUPLICATE_GROUPS_SQL = """
WITH keyed AS (
    SELECT DISTINCT lower(regexp_replace(trim(nfc_normalize(candidate_name)), '\\s+', ' ', 'g'))
               AS name_key, candidate_id
    FROM candidates WHERE candidate_name IS NOT NULL)
SELECT name_key, COUNT(*) AS candidates, MIN(candidate_id) AS min_candidate_id
FROM keyed GROUP BY name_key HAVING COUNT(*) >= 2
"""
