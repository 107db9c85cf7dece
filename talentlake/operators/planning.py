"""Recruiting plans: hires to expect, whom to call, what a position pays, and who takes over a leaver's candidates."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..context import REPORT_AS_OF
from ..functions.cleaning import null_token_to_null
from ..functions.text import name_key
from ..sinks.lake import Lake
from ..sinks.writers import replace_table
from ..sources.tables import read_table
from .people import _status_is, _tenure, _ts

FORECAST_AS_OF = datetime(2024, 7, 1)
POOL_SIZE = 20
# Long sequences are unfolded in blocks, so that no row ever holds a whole one.
BLOCK = 1000
# Rows are numbered in so many groups side by side.
GROUPS = 256


def open_openings(job_description: DataFrame) -> DataFrame:
    return job_description.where(F.col("status").isin(10, 7)).select("opening_id").distinct()


def unfolded(df: DataFrame, start: Column, end: Column, name: str) -> DataFrame:
    """Each row once per whole number from ``start`` to before ``end``, which stands in column ``name``."""
    blocks = df.withColumn("_start", start.cast("long")).withColumn("_end", end.cast("long")).where("_start < _end").withColumn(
        "_block", F.explode(F.sequence("_start", F.col("_end") - 1, F.lit(BLOCK).cast("long"))))
    last = F.least(F.col("_block") + BLOCK, F.col("_end")) - 1
    return blocks.withColumn(name, F.explode(F.sequence("_block", last))).drop("_start", "_end", "_block")


def running_total(df: DataFrame, key: str, value: Column, name: str) -> DataFrame:
    """Adds the sum of ``value`` over all rows before each one, in an order fixed by ``key``.

    Sums run inside ``GROUPS`` groups of keys side by side; only the groups' totals meet in one task.
    """
    grouped = df.withColumn("_value", value.cast("long")).withColumn("_group", F.pmod(F.xxhash64(key), F.lit(GROUPS)))
    before = Window.orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = grouped.groupBy("_group").agg(F.sum("_value").alias("_total")).select(
        "_group", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_group").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    return (grouped.withColumn("_before", F.coalesce(F.sum("_value").over(within), F.lit(0))).join(offsets, "_group")
            .withColumn(name, F.col("_offset") + F.col("_before")).drop("_value", "_group", "_before", "_offset"))


# ---- hires to expect ---------------------------------------------------------------------------

def applications_at(applyfor: DataFrame, as_of: datetime) -> DataFrame:
    """One row per application as known at ``as_of``: its latest stage, all its stages and its outcome."""
    known = applyfor.where(F.col("candidate_id").isNotNull() & F.col("stage_in_name").isNotNull() & (F.col("stage_in_time") <= _ts(as_of)))
    latest = F.max(F.struct("stage_in_time", "stage_in_name"))["stage_in_name"]
    found = known.groupBy("candidate_id", "opening_id").agg(latest.alias("latest"), F.collect_set("stage_in_name").alias("stages"))
    outcome = (F.when(F.array_contains("stages", "Hired"), "hired").when(F.col("latest").isin("Rejected", "Withdrawn"), "lost").otherwise("waiting"))
    return found.withColumn("outcome", outcome)


def forecast_opening_hires(applyfor: DataFrame, job_description: DataFrame, as_of: datetime = FORECAST_AS_OF) -> DataFrame:
    """Per open opening: positions still to fill, applications under way, and the hires to expect from them.

    An application under way counts with the chance of its latest stage: of all
    decided applications that ever entered that stage, the share hired.
    """
    applications = applications_at(applyfor, as_of)
    chances = (applications.where("outcome <> 'waiting'").select(F.explode("stages").alias("latest"), (F.col("outcome") == "hired").cast("int").alias("hired"))
               .groupBy("latest").agg(F.avg("hired").alias("chance")))
    per_stage = applications.groupBy("opening_id", "latest").agg(F.count_if(F.col("outcome") == "hired").alias("hired"), F.count_if(F.col("outcome") == "waiting").alias("waiting"))
    counts = per_stage.join(chances, "latest", "left").groupBy("opening_id").agg(
        F.sum("hired").alias("hired"), F.sum("waiting").alias("waiting"), F.sum(F.col("waiting") * F.coalesce("chance", F.lit(0.0))).alias("expected_hires"))
    wanted = (job_description.groupBy("opening_id").agg(F.max("num_positions").alias("positions"), F.max(F.col("status").isin(10, 7)).alias("open")).where("open"))
    to_fill = F.greatest(F.coalesce("positions", F.lit(0)) - F.coalesce("hired", F.lit(0)), F.lit(0)).cast("long")
    return wanted.join(counts, "opening_id", "left").select(
        "opening_id", to_fill.alias("to_fill"), F.coalesce("waiting", F.lit(0)).alias("waiting"), F.coalesce("expected_hires", F.lit(0.0)).alias("expected_hires"))


# ---- whom to call ------------------------------------------------------------------------------

def finalists_by_family(offers: DataFrame, families: DataFrame) -> DataFrame:
    """Per job family, its finalists in order of their last offer: ``place`` 0 is the latest, ties by candidate.

    Places are counted per day of the offer and added up over the days, so a
    family with very many finalists is sorted by several tasks.
    """
    last = offers.join(families, "opening_id").groupBy("job_family", "candidate_id").agg(F.max("offered").alias("offered")).withColumn("day", F.to_date("offered"))
    later_days = Window.partitionBy("job_family").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = last.groupBy("job_family", "day").agg(F.count(F.lit(1)).alias("n")).select(
        "job_family", "day", F.coalesce(F.sum("n").over(later_days), F.lit(0)).alias("later"))
    on_day = F.row_number().over(Window.partitionBy("job_family", "day").orderBy(F.desc("offered"), "candidate_id"))
    return last.withColumn("on_day", on_day).join(days, ["job_family", "day"]).select(
        "job_family", "candidate_id", "offered", (F.col("later") + F.col("on_day") - 1).alias("place"))


def talent_pool_by_opening(applyfor: DataFrame, job_description: DataFrame, size: int = POOL_SIZE) -> DataFrame:
    """Per open opening, the ``size`` latest finalists of its job families who haven't applied to it.

    A finalist was offered a job and never hired. Openings are not paired with
    all finalists: of a family's ordered list, an opening needs the first
    ``size`` places and one more for each finalist who has applied to it.
    """
    families = job_description.select("opening_id", null_token_to_null("job_family").alias("job_family")).where(F.col("job_family").isNotNull()).distinct()
    known = applyfor.where(F.col("candidate_id").isNotNull())
    hired = known.where(F.col("stage_in_name") == "Hired").select("candidate_id").distinct()
    offers = (known.where((F.col("stage_in_name") == "Offered") & F.col("stage_in_time").isNotNull())
              .groupBy("candidate_id", "opening_id").agg(F.max("stage_in_time").alias("offered")).join(hired, "candidate_id", "left_anti"))
    applied = known.select("opening_id", "candidate_id").distinct().join(offers.select("candidate_id").distinct(), "candidate_id", "left_semi")
    passed = applied.groupBy("opening_id").agg(F.count(F.lit(1)).alias("passed"))
    wanted = families.join(open_openings(job_description), "opening_id", "left_semi").join(passed, "opening_id", "left")
    places = unfolded(wanted, F.lit(0), F.coalesce("passed", F.lit(0)) + size, "place").select("opening_id", "job_family", "place")
    pool = (places.join(finalists_by_family(offers, families), ["job_family", "place"]).groupBy("opening_id", "candidate_id")
            .agg(F.max("offered").alias("last_offer")).join(applied, ["opening_id", "candidate_id"], "left_anti"))
    position = F.row_number().over(Window.partitionBy("opening_id").orderBy(F.desc("last_offer"), "candidate_id"))
    return pool.withColumn("position", position).where(F.col("position") <= size).select("opening_id", "position", "candidate_id", "last_offer")


# ---- what a position pays ----------------------------------------------------------------------

def salary_benchmark(applyfor: DataFrame, job_description: DataFrame, candidates: DataFrame) -> DataFrame:
    """Per position: quartiles of what its applicants expect to earn, and the median of those hired.

    Names that differ only in case, spacing or form of accents are one
    position. Exact quantiles are taken from counts per salary, so a position
    with very many applicants is small before it reaches one task. Of a
    candidate recorded twice, the greater salary counts.
    """
    positions = job_description.select("opening_id", "position_name").distinct().select("opening_id", name_key("position_name").alias("position")).where(
        F.col("position").isNotNull()).distinct()
    per_opening = applyfor.where(F.col("candidate_id").isNotNull()).groupBy("opening_id", "candidate_id").agg(
        F.coalesce(F.max(F.col("stage_in_name") == "Hired"), F.lit(False)).alias("hired"))
    applicants = per_opening.join(positions, "opening_id").groupBy("position", "candidate_id").agg(F.max("hired").alias("hired"))
    salaries = candidates.groupBy("candidate_id").agg(F.max("expected_salary").alias("salary")).where(F.col("salary").isNotNull())
    counts = applicants.join(salaries, "candidate_id").groupBy("position", "salary").agg(F.count(F.lit(1)).alias("n"), F.count_if("hired").alias("h"))
    quartiles = F.percentile("salary", [0.25, 0.5, 0.75], F.col("n"))
    return counts.groupBy("position").agg(F.sum("n").alias("applicants"), quartiles.alias("q"), F.sum("h").alias("hired"), F.percentile("salary", 0.5, F.col("h")).alias("hired_median")).select(
        "position", "applicants", F.col("q")[0].alias("p25"), F.col("q")[1].alias("median"), F.col("q")[2].alias("p75"), "hired", "hired_median")


# ---- who takes over ----------------------------------------------------------------------------

def shares(receivers: DataFrame, waiting: DataFrame) -> DataFrame:
    """How many of the ``waiting`` rows each receiver takes (``takes``), so that those who hold least are filled up first.

    All are raised to one level, and the rest go one each to receivers at that
    level. The level is found among the distinct loads, of which there are few:
    k different ones need k * k / 2 candidates.
    """
    total = waiting.agg(F.count(F.lit(1))).scalar()
    upto = Window.orderBy("load").rowsBetween(Window.unboundedPreceding, 0)
    # With all receivers of a load or less raised to the next load, so many candidates are placed.
    levels = receivers.groupBy("load").agg(F.count(F.lit(1)).alias("n")).select(
        "load", F.sum("n").over(upto).alias("people"), F.sum(F.col("n") * F.col("load")).over(upto).alias("held"))
    reached = levels.where(F.col("people") * F.col("load") - F.col("held") <= total).agg(F.max(F.struct("load", "people", "held")).alias("top"))
    level = reached.select(F.floor((total + F.col("top.held")) / F.col("top.people")).alias("level"), F.pmod(total + F.col("top.held"), F.col("top.people")).alias("rest")).first()
    if level is None or level["level"] is None:
        return receivers.withColumn("takes", F.lit(0).cast("long"))
    low = F.col("load") <= level["level"]
    ranked = running_total(receivers, "to_username", low.cast("int"), "_rank")
    extra = (low & (F.col("_rank") < level["rest"])).cast("long")
    return ranked.withColumn("takes", F.greatest(F.lit(level["level"]) - F.col("load"), F.lit(0)) + extra).drop("_rank")


def reassign_candidates(candidates: DataFrame, employee: DataFrame, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """New recruiters for the active candidates of recruiters who have left by ``as_of``.

    They go to employed recruiters who hold active candidates already; no one
    who is given any ends with over one more than another. Without such
    recruiters ``to_username`` is NULL.
    """
    staff = _tenure(employee, as_of, "username").groupBy(F.col("username").alias("from_username")).agg(F.max("active").alias("employed"))
    held = candidates.where(_status_is("active")).select("candidate_id", F.col("assign_username").alias("from_username")).distinct()
    loads = held.groupBy("from_username").agg(F.count(F.lit(1)).alias("load")).join(staff.where("employed"), "from_username").select(
        F.col("from_username").alias("to_username"), "load")
    waiting = held.join(staff.where("not employed"), "from_username", "left_semi")
    numbered = running_total(waiting.withColumn("_key", F.struct("candidate_id", "from_username")), "_key", F.lit(1), "slot").drop("_key")
    taken = running_total(shares(loads, waiting), "to_username", F.col("takes"), "first")
    slots = unfolded(taken, F.col("first"), F.col("first") + F.col("takes"), "slot").select("slot", "to_username")
    return numbered.join(slots, "slot", "left").select("candidate_id", "from_username", "to_username")


def with_new_recruiters(candidates: DataFrame, moves: DataFrame) -> DataFrame:
    """``candidates`` with the recruiters that ``moves`` names; all else stays, also the recruiters of other candidates."""
    new = moves.where(F.col("to_username").isNotNull()).select("candidate_id", F.col("from_username").alias("assign_username"), "to_username", F.lit(True).alias("_active"))
    keyed = candidates.withColumn("_active", _status_is("active")).join(new, ["candidate_id", "assign_username", "_active"], "left")
    return keyed.select(*[F.coalesce("to_username", c).alias(c) if c == "assign_username" else F.col(c) for c in candidates.columns])


# ---- jobs --------------------------------------------------------------------------------------

def forecast_opening_hires_job(spark, source_dir):
    return forecast_opening_hires(*[read_table(spark, source_dir, n) for n in ("applyfor", "job_description")])


def talent_pool_by_opening_job(spark, source_dir):
    return talent_pool_by_opening(*[read_table(spark, source_dir, n) for n in ("applyfor", "job_description")])


def salary_benchmark_job(spark, source_dir):
    return salary_benchmark(*[read_table(spark, source_dir, n) for n in ("applyfor", "job_description", "candidates")])


def reassign_candidates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the moves, then the candidates with their new recruiters as a table; returns the moves."""
    lake = Lake.for_run(spark, "reassign")
    candidates = read_table(spark, source_dir, "candidates")
    path = f"{lake.root}/moves"
    reassign_candidates(candidates, read_table(spark, source_dir, "employee")).write.parquet(path)
    moves = spark.read.parquet(path)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{lake.ods_db}`")
    replace_table(with_new_recruiters(candidates, moves), lake.ods_db, "candidates", lake.table_dir(lake.ods_db, "candidates"))
    return moves


# ---- reference SQL (DuckDB) --------------------------------------------------------------------

FORECAST_OPENING_HIRES_SQL = """
WITH known AS (
    SELECT * FROM applyfor WHERE candidate_id IS NOT NULL AND stage_in_name IS NOT NULL AND stage_in_time <= TIMESTAMP '2024-07-01'),
latest AS (
    SELECT candidate_id, opening_id, stage_in_name AS stage FROM known
    QUALIFY row_number() OVER (PARTITION BY candidate_id, opening_id ORDER BY stage_in_time DESC, stage_in_name DESC) = 1),
hired AS (SELECT DISTINCT candidate_id, opening_id, 1 AS hired FROM known WHERE stage_in_name = 'Hired'),
apps AS (
    SELECT candidate_id, opening_id, stage, coalesce(hired, 0) AS hired, hired IS NULL AND stage NOT IN ('Rejected', 'Withdrawn') AS waiting
    FROM latest LEFT JOIN hired USING (candidate_id, opening_id)),
chances AS (
    SELECT stage_in_name AS stage, avg(hired) AS chance
    FROM (SELECT DISTINCT candidate_id, opening_id, stage_in_name FROM known) JOIN apps USING (candidate_id, opening_id)
    WHERE NOT waiting GROUP BY stage_in_name)
SELECT opening_id, CAST(greatest(0, coalesce(max(num_positions), 0) - (SELECT count(*) FROM apps a WHERE a.opening_id = j.opening_id AND hired = 1)) AS BIGINT) AS to_fill,
       (SELECT count(*) FROM apps a WHERE a.opening_id = j.opening_id AND waiting) AS waiting,
       (SELECT coalesce(sum(chance), 0.0) FROM apps a LEFT JOIN chances USING (stage) WHERE a.opening_id = j.opening_id AND waiting) AS expected_hires
FROM job_description j GROUP BY opening_id HAVING bool_or(status IN (10, 7))
"""

TALENT_POOL_BY_OPENING_SQL = """
WITH families AS (SELECT DISTINCT opening_id, job_family FROM job_description WHERE job_family NOT IN ('', 'nan', 'None')),
finalists AS (
    SELECT candidate_id, job_family, stage_in_time FROM applyfor JOIN families USING (opening_id)
    WHERE stage_in_name = 'Offered' AND stage_in_time IS NOT NULL
      AND candidate_id NOT IN (SELECT candidate_id FROM applyfor WHERE stage_in_name = 'Hired' AND candidate_id IS NOT NULL)),
pool AS (
    SELECT f.opening_id, candidate_id, max(stage_in_time) AS last_offer FROM families f JOIN finalists USING (job_family)
    WHERE f.opening_id IN (SELECT opening_id FROM job_description WHERE status IN (10, 7)) GROUP BY ALL)
SELECT opening_id, CAST(row_number() OVER (PARTITION BY opening_id ORDER BY last_offer DESC, candidate_id) AS INTEGER) AS position, candidate_id, last_offer
FROM pool ANTI JOIN applyfor USING (opening_id, candidate_id) QUALIFY position <= 20
"""

SALARY_BENCHMARK_SQL = r"""
WITH people AS (
    SELECT lower(regexp_replace(trim(nfc_normalize(position_name)), '\s+', ' ', 'g')) AS position, candidate_id, bool_or(stage_in_name = 'Hired') AS hired
    FROM job_description JOIN applyfor USING (opening_id) GROUP BY ALL),
salaries AS (SELECT candidate_id, max(expected_salary) AS salary FROM candidates GROUP BY candidate_id HAVING salary IS NOT NULL)
SELECT position, count(*) AS applicants, quantile_cont(salary::DOUBLE, 0.25) AS p25, quantile_cont(salary::DOUBLE, 0.5) AS median, quantile_cont(salary::DOUBLE, 0.75) AS p75,
       count(*) FILTER (hired) AS hired, quantile_cont(salary::DOUBLE, 0.5) FILTER (hired) AS hired_median
FROM people JOIN salaries USING (candidate_id) GROUP BY position
"""
