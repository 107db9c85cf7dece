"""The stage log and the opening funnel as they stood at earlier times."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..context import SLA_SECONDS
from ..functions.times import MICROS_PER_SECOND, elapsed_micros
from ..plans.models import DIM_CANDIDATE_COLUMNS, FACT_CANDIDATE_LOG_SQL, dim_candidate
from ..sources.tables import read_table
from ..streaming.merges import scd2_history
from .funnel import FUNNEL_COLUMNS
from .stage_log import fact_candidate_log

VERSION_COLUMNS = ("valid_from", "status", "source", "assign_username")


def candidate_history(candidate_snapshots: DataFrame) -> DataFrame:
    """Versions of each candidate across dated copies of the candidate table."""
    day = candidate_snapshots.schema["snapshot_date"]
    dated = dim_candidate(candidate_snapshots.withColumn("candidate_id", F.struct("candidate_id", day.name)))
    tracked = [c for c in DIM_CANDIDATE_COLUMNS if c != "candidate_id"]
    return scd2_history(dated.select("candidate_id.*", *tracked), "candidate_id", day.name, tracked)


def candidate_log_point_in_time(log: DataFrame, history: DataFrame) -> DataFrame:
    """Each row of the stage log with the candidate's version valid on the day of the stage entry.

    Versions and log rows are merged in one order per candidate, by day, and
    the last version before a row is carried forward to it: one shuffle, and
    no comparison of each row with each version. Where the candidate was in no
    snapshot that day, the version's columns are NULL.
    """
    kept = ["candidate_id", "opening_id", "stage_in_name", "stage_in_time", "check_sla_on_time"]
    version = F.struct(*VERSION_COLUMNS, "valid_to")
    none = F.lit(None).cast(history.select(version.alias("v")).schema["v"].dataType)
    rows = log.select(*kept, F.col("stage_in_time").cast("date").alias("_day"), none.alias("_version"), F.lit(True).alias("_log"))
    dated = F.col("candidate_id").isNotNull() & F.col("_day").isNotNull()
    versions = history.select("candidate_id", *[F.lit(None).cast(log.schema[c].dataType).alias(c) for c in kept[1:]],
                              F.col("valid_from").alias("_day"), version.alias("_version"), F.lit(False).alias("_log"))
    order = Window.partitionBy("candidate_id").orderBy("_day", "_log").rowsBetween(Window.unboundedPreceding, 0)
    carried = (rows.where(dated).unionByName(versions)
               .withColumn("_version", F.last("_version", ignorenulls=True).over(order)).where("_log"))
    ended = F.col("_version.valid_to") <= F.col("_day")
    # Rows without a candidate or a time can have no version and stay out of the shuffle.
    return carried.unionByName(rows.where(~dated)).select(
        *kept, *[F.when(~F.coalesce(ended, F.lit(False)), F.col(f"_version.{c}")).alias(c) for c in VERSION_COLUMNS])


def opening_funnel_monthly(applyfor: DataFrame, sla_seconds: int = SLA_SECONDS) -> DataFrame:
    """Each opening's funnel counts as known at every month end, from its first month to the table's last.

    A candidate is reduced to the first month in which each count would hold
    them; the counts are running sums over a calendar without gaps. Rows
    without an entry time are left out.
    """
    rows = applyfor.where(F.col("stage_in_time").isNotNull())

    def month(c):
        return F.trunc(F.col(c).cast("date"), "month")

    last_month = rows.select(F.max(month("stage_in_time"))).scalar()
    name = F.col("next_stage_name")
    on_time = name.isNotNull() & (elapsed_micros("stage_in_time", "next_stage_time") <= F.lit(sla_seconds * MICROS_PER_SECOND))
    # A stored next stage is known from its own month on.
    known = F.greatest(month("stage_in_time"), month("next_stage_time"))
    candidates = (rows.groupBy("opening_id", "candidate_id").agg(
        F.min(month("stage_in_time")).alias("total_uv"),
        F.min(F.when(name == "Hired", known)).alias("total_hired"),
        F.min(F.when(name == "Offered", known)).alias("total_offered"),
        F.min(F.when(on_time, known)).alias("total_sla_on_time")))
    counts = FUNNEL_COLUMNS[1:]
    # One entry for each count's first month; the row of an unknown candidate counts nowhere.
    firsts = F.array(*[F.struct(F.col(c).alias("month"), *[F.lit(int(c == d)).alias(d) for d in counts]) for c in counts])
    steps = candidates.where(F.col("candidate_id").isNotNull()).select("opening_id", F.inline(firsts))
    calendar = (candidates.groupBy("opening_id").agg(F.min("total_uv").alias("first"))
                .select("opening_id", F.explode(F.sequence("first", last_month, F.expr("interval 1 month"))).alias("month"),
                        *[F.lit(0).alias(c) for c in counts]))
    monthly = (steps.where(F.col("month") <= last_month).unionByName(calendar)
               .groupBy("opening_id", "month").agg(*[F.sum(c).alias(c) for c in counts]))
    so_far = Window.partitionBy("opening_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select("opening_id", F.last_day("month").alias("snapshot_date"), *[F.sum(c).over(so_far).alias(c) for c in counts])


def candidate_log_point_in_time_job(spark, source_dir):
    return candidate_log_point_in_time(fact_candidate_log(read_table(spark, source_dir, "applyfor")),
                                       candidate_history(read_table(spark, source_dir, "candidate_snapshots")))


def opening_funnel_monthly_job(spark, source_dir):
    return opening_funnel_monthly(read_table(spark, source_dir, "applyfor"))


# ---- reference SQL (DuckDB) -------------------------------------------------------------------

CANDIDATE_LOG_POINT_IN_TIME_SQL = f"""
WITH parsed AS (
    SELECT * REPLACE (CAST(CASE WHEN apply_date NOT IN ('', 'nan', 'None') THEN apply_date END AS TIMESTAMP) AS apply_date)
    FROM candidate_snapshots),
copies AS (
    SELECT *, (candidate_name, status, last_time_stage, source, assign_username, reason, apply_date) AS seen
    FROM parsed
    -- One row of a candidate that a copy repeats.
    QUALIFY row_number() OVER (
        PARTITION BY candidate_id, snapshot_date
        ORDER BY candidate_name DESC NULLS LAST, status DESC NULLS LAST, last_time_stage DESC NULLS LAST, source DESC NULLS LAST,
                 assign_username DESC NULLS LAST, reason DESC NULLS LAST, apply_date DESC NULLS LAST) = 1),
dates AS (SELECT snapshot_date, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS following
          FROM (SELECT DISTINCT snapshot_date FROM candidate_snapshots)),
log AS (SELECT row_number() OVER () AS n, * FROM ({FACT_CANDIDATE_LOG_SQL})),
-- The copy in force on the day, and the first copy of the unbroken series of equal ones that it ends.
current_copy AS (
    SELECT n, c.* FROM log JOIN copies c ON c.candidate_id = log.candidate_id JOIN dates USING (snapshot_date)
    WHERE CAST(stage_in_time AS DATE) >= snapshot_date AND (following IS NULL OR CAST(stage_in_time AS DATE) < following)),
series AS (
    SELECT n, (SELECT min(s.snapshot_date) FROM copies s
               WHERE s.candidate_id = k.candidate_id AND s.snapshot_date <= k.snapshot_date
                 AND (SELECT count(*) FROM copies b WHERE b.candidate_id = k.candidate_id AND b.seen IS NOT DISTINCT FROM k.seen
                        AND b.snapshot_date BETWEEN s.snapshot_date AND k.snapshot_date)
                   = (SELECT count(*) FROM dates d WHERE d.snapshot_date BETWEEN s.snapshot_date AND k.snapshot_date)) AS valid_from,
           k.status, k.source, k.assign_username
    FROM current_copy k)
SELECT candidate_id, opening_id, stage_in_name, stage_in_time, check_sla_on_time, valid_from, status, source, assign_username
FROM log LEFT JOIN series USING (n)
"""

OPENING_FUNNEL_MONTHLY_SQL = """
WITH timed AS (SELECT * FROM applyfor WHERE stage_in_time IS NOT NULL),
openings AS (SELECT opening_id, date_trunc('month', min(stage_in_time)) AS first FROM timed GROUP BY opening_id),
calendar AS (
    SELECT opening_id, CAST(unnest(generate_series(first, (SELECT max(stage_in_time) FROM timed), INTERVAL 1 MONTH)) AS TIMESTAMP) AS month
    FROM openings),
known AS (
    SELECT opening_id, month, candidate_id, stage_in_time, next_stage_time,
           CASE WHEN next_stage_time IS NULL OR next_stage_time < month + INTERVAL 1 MONTH THEN next_stage_name END AS next_stage
    FROM calendar JOIN timed USING (opening_id) WHERE stage_in_time < month + INTERVAL 1 MONTH)
SELECT opening_id, CAST(last_day(month) AS DATE) AS snapshot_date, count(DISTINCT candidate_id) AS total_uv,
       count(DISTINCT candidate_id) FILTER (WHERE next_stage = 'Hired') AS total_hired,
       count(DISTINCT candidate_id) FILTER (WHERE next_stage = 'Offered') AS total_offered,
       count(DISTINCT candidate_id) FILTER (
           WHERE next_stage IS NOT NULL AND next_stage_time - stage_in_time <= INTERVAL 120 HOUR) AS total_sla_on_time
FROM known GROUP BY opening_id, month
"""
