"""Links from openings to recruiters and to departments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def recruiter_links(person_in_charge: DataFrame) -> DataFrame:
    """Distinct (employee_code, opening_id) assignments with a known opening;
    repeated assignment rows count once."""
    return (person_in_charge.where(F.col("opening_id").isNotNull())
            .select("employee_code", "opening_id").distinct())


def department_links(job_description: DataFrame) -> DataFrame:
    """Distinct (opening_id, department_id) pairs named by job rows."""
    return (job_description.where(F.col("department_id").isNotNull() & F.col("opening_id").isNotNull())
            .select("opening_id", "department_id").distinct())


def with_department_name(df: DataFrame, department: DataFrame) -> DataFrame:
    """Attach ``department_name`` by id (NULL for an unknown id) as the second column."""
    names = department.select("department_id", "department_name")
    cols = [c for c in df.columns if c != "department_id"]
    return df.join(names, "department_id", "left").select("department_id", "department_name", *cols)
