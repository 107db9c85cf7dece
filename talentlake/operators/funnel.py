"""Hiring funnel per opening and the recruiter snapshot built from it.

The funnel reads the *stored* next stage of each ``applyfor`` row (not the
derived one of the stage log). Four distinct counts per opening are computed
in two levels: first one row per (opening, candidate) with boolean flags,
then plain counts per opening. Both levels aggregate partially on the map
side, so an opening holding a large share of all rows never sends more than
one row per map task for it; Spark plans no ``Expand`` as it would for four
``COUNT(DISTINCT ...)``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..context import SLA_SECONDS
from ..functions.times import MICROS_PER_SECOND, elapsed_micros
from .joins import left_join_spreading_nulls

FUNNEL_COLUMNS = ("opening_id", "total_uv", "total_hired", "total_offered", "total_sla_on_time")


def candidate_flags(applyfor: DataFrame, sla_seconds: int = SLA_SECONDS) -> DataFrame:
    """One row per (opening, candidate) with what the candidate ever reached.

    ``hired``/``offered``: some row's stored next stage is exactly 'Hired' /
    'Offered'. ``on_time``: some row has a stored next stage and both times,
    with at most ``sla_seconds`` between them (negative gaps pass).
    """
    nxt = F.col("next_stage_name")
    gap = elapsed_micros("stage_in_time", "next_stage_time")
    return (applyfor
            .select("opening_id", "candidate_id",
                    F.coalesce(nxt == "Hired", F.lit(False)).alias("hired"),
                    F.coalesce(nxt == "Offered", F.lit(False)).alias("offered"),
                    F.coalesce(nxt.isNotNull() & (gap <= F.lit(sla_seconds * MICROS_PER_SECOND)),
                               F.lit(False)).alias("on_time"))
            .groupBy("opening_id", "candidate_id")
            .agg(F.bool_or("hired").alias("hired"),
                 F.bool_or("offered").alias("offered"),
                 F.bool_or("on_time").alias("on_time")))


def alike_candidates(flags: DataFrame, *marks: str) -> DataFrame:
    """``flags`` with candidates of the same openings and ``marks`` taken together.

    The smallest ``candidate_id`` stands for each such group and ``n`` is its
    size, so joins of openings with their recruiters or departments meet each
    kind of candidate once, not every candidate. NULL ids are left out.
    """
    seen = (flags.where(F.col("candidate_id").isNotNull() & F.col("opening_id").isNotNull())
            .groupBy("candidate_id")
            .agg(F.sort_array(F.collect_list(F.struct("opening_id", *marks))).alias("seen")))
    return (seen.groupBy("seen").agg(F.min("candidate_id").alias("candidate_id"), F.count(F.lit(1)).alias("n"))
            .select("candidate_id", "n", F.inline("seen")))


def count_candidates(flags: DataFrame, *keys: str) -> DataFrame:
    """Distinct non-NULL candidates per group and how many carry each flag.

    ``flags`` holds one row per (group, candidate); the NULL candidate's row
    keeps its group present but counts nowhere.
    """
    known = F.col("candidate_id").isNotNull()
    return flags.groupBy(*keys).agg(
        F.count("candidate_id").alias("total_uv"),
        F.count_if(known & F.col("hired")).alias("total_hired"),
        F.count_if(known & F.col("offered")).alias("total_offered"),
        F.count_if(known & F.col("on_time")).alias("total_sla_on_time"),
    )


def opening_funnel(applyfor: DataFrame, sla_seconds: int = SLA_SECONDS) -> DataFrame:
    """Per opening (NULL opening is one group): distinct applicants, hired,
    offered and on-time candidates from the stored next stage."""
    return count_candidates(candidate_flags(applyfor, sla_seconds), "opening_id")


def audit_columns(as_of: datetime):
    """``snapshot_date``, ``created_dt`` and ``updated_dt`` from one run time."""
    ts = F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    return ts.cast("date"), ts


def fact_pic_tracking(person_in_charge: DataFrame, applyfor: DataFrame,
                      job_description: DataFrame, as_of: datetime,
                      sla_seconds: int = SLA_SECONDS, sort: bool = False) -> DataFrame:
    """Every recruiter assignment (repeats kept) with its opening's raw job
    status and headcount and the opening's funnel counts.

    The funnel is aggregated before the join (one row per opening), so the
    join sees at most one funnel row per assignment. Counts are NULL for an
    opening without applications and repeat for each recruiter. Repeated job
    rows multiply assignments, as a plain left join does. Spark picks the
    join strategy from measured sizes; no side is forced to broadcast.
    """
    funnel = opening_funnel(applyfor, sla_seconds)
    jobs = job_description.select("opening_id", "status", "num_positions")
    snapshot_date, stamp = audit_columns(as_of)
    assignments = person_in_charge.select("employee_code", "opening_id")
    out = (left_join_spreading_nulls(left_join_spreading_nulls(assignments, funnel, "opening_id"),
                                     jobs, "opening_id")
           .select("employee_code", "opening_id", "status", "num_positions",
                   snapshot_date.alias("snapshot_date"),
                   "total_uv", "total_hired", "total_offered", "total_sla_on_time",
                   stamp.alias("created_dt"), stamp.alias("updated_dt")))
    if sort:
        out = out.orderBy(F.col("opening_id").asc_nulls_last())
    return out
