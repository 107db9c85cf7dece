"""Data-quality checks on the source tables: rule violations in the stage
log, a clean/quarantine split, null-token profiling, agreement of stored and
derived next stages, repeated rows and broken references.

Reference checks aggregate the large table per key before comparing with
the key set of the other table, so an anti-join sees one row per key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..functions.cleaning import NULL_TOKENS, is_near_null_token
from ..operators.stage_log import with_next_stage
from ..operators.joins import left_join_spreading_nulls
from ..operators.schema import SOURCE_COLUMNS
from ..sources.tables import SOURCE_TABLES, read_table, read_tables

# Stage names the stage log may carry, matched exactly.
STAGE_NAMES = ("Applied", "Screening", "Interview", "Test", "Offered", "Hired", "Rejected",
               "Withdrawn")

APPLYFOR_COLUMNS = ("candidate_id", "opening_id", "stage_in_name", "stage_in_time",
                    "next_stage_name", "next_stage_time", "note")

QUALITY_RULES = ("null_candidate_id", "unknown_candidate", "null_opening_id", "unknown_opening",
                 "null_stage_in_name", "unlisted_stage_name", "null_stage_in_time",
                 "next_before_in", "repeated_row")

# Rules that send a row to quarantine, in the order they are checked.
QUARANTINE_RULES = QUALITY_RULES[:7]


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _rule_rows(pairs: list[tuple[str, F.Column]], source: DataFrame) -> DataFrame:
    """One aggregate row unpivoted to (rule, violations)."""
    one = source.agg(*[F.coalesce(expr, F.lit(0)).cast("long").alias(rule) for rule, expr in pairs])
    return one.select(F.explode(F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.col(rule).alias("violations")) for rule, _ in pairs
    ])).alias("r")).select("r.rule", "r.violations")


def _unknown_key_rows(applyfor: DataFrame, key: str, reference: DataFrame, ref_key: str) -> DataFrame:
    """Rows of ``applyfor`` whose non-NULL ``key`` is absent from ``reference``,
    counted per key before the anti-join."""
    per_key = (applyfor.where(F.col(key).isNotNull()).groupBy(key)
               .agg(F.count(F.lit(1)).alias("n")))
    known = reference.select(F.col(ref_key).alias(key)).where(F.col(key).isNotNull()).distinct()
    return per_key.join(known, key, "left_anti")


def applyfor_quality_report(applyfor: DataFrame, candidates: DataFrame,
                            job_description: DataFrame,
                            stage_names: tuple[str, ...] = STAGE_NAMES) -> DataFrame:
    """Violations per rule, always all nine rules; rules are independent."""
    c = F.col
    row_rules = _rule_rows([
        ("null_candidate_id", F.count_if(c("candidate_id").isNull())),
        ("null_opening_id", F.count_if(c("opening_id").isNull())),
        ("null_stage_in_name", F.count_if(c("stage_in_name").isNull())),
        ("unlisted_stage_name", F.count_if(c("stage_in_name").isNotNull()
                                           & ~c("stage_in_name").isin(*stage_names))),
        ("null_stage_in_time", F.count_if(c("stage_in_time").isNull())),
        ("next_before_in", F.count_if(c("next_stage_time") < c("stage_in_time"))),
    ], applyfor)
    unknown_candidate = _rule_rows([("unknown_candidate", F.sum("n"))],
                                   _unknown_key_rows(applyfor, "candidate_id", candidates,
                                                     "candidate_id"))
    unknown_opening = _rule_rows([("unknown_opening", F.sum("n"))],
                                 _unknown_key_rows(applyfor, "opening_id", job_description,
                                                   "opening_id"))
    repeated = _rule_rows([("repeated_row", F.sum(c("n") - 1))],
                          applyfor.groupBy(*APPLYFOR_COLUMNS).agg(F.count(F.lit(1)).alias("n")))
    return _union_all([row_rules, unknown_candidate, unknown_opening, repeated])


def _lookup_flag(rows: DataFrame, keys: DataFrame, key: str, flag: str) -> DataFrame:
    """Add ``flag`` (true when the non-NULL ``key`` occurs in ``keys``);
    rows with a NULL key are spread over many shuffle partitions."""
    known = keys.select(key).where(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))
    return left_join_spreading_nulls(rows, known, key)


def classify_applyfor(applyfor: DataFrame, candidates: DataFrame, job_description: DataFrame,
                      stage_names: tuple[str, ...] = STAGE_NAMES) -> DataFrame:
    """Every ``applyfor`` row (repeats kept) with ``reason``: the first rule it
    breaks, NULL for a loadable row.

    Key membership comes from left joins with the distinct key sets. The
    large side is the preserved side, so adaptive execution can split a
    partition made hot by one opening, and broadcasts a key set once its
    measured size allows; NULL keys are salted (see ``_lookup_flag``).
    """
    rows = _lookup_flag(applyfor.select(*APPLYFOR_COLUMNS), candidates, "candidate_id",
                        "_known_candidate")
    rows = _lookup_flag(rows, job_description, "opening_id", "_known_opening")
    c = F.col
    reason = (F.when(c("candidate_id").isNull(), "null_candidate_id")
              .when(c("_known_candidate").isNull(), "unknown_candidate")
              .when(c("opening_id").isNull(), "null_opening_id")
              .when(c("_known_opening").isNull(), "unknown_opening")
              .when(c("stage_in_name").isNull(), "null_stage_in_name")
              .when(~c("stage_in_name").isin(*stage_names), "unlisted_stage_name")
              .when(c("stage_in_time").isNull(), "null_stage_in_time"))
    return rows.select(*APPLYFOR_COLUMNS, reason.alias("reason"))


def quarantine_applyfor(spark, applyfor: DataFrame, candidates: DataFrame,
                        job_description: DataFrame, lake,
                        stage_names: tuple[str, ...] = STAGE_NAMES) -> DataFrame:
    """Split ``applyfor`` into ``<quality>.applyfor_clean`` (rows unchanged)
    and ``<quality>.applyfor_quarantine`` (rows plus the first broken rule).

    The classification (two key lookups) runs once and is written to a
    staging folder on shared storage; both tables are then plain scans of
    it, and clean plus quarantined rows are exactly the input rows. The rows
    per reason go to ``<quality>.applyfor_quarantine_counts``. Returns the
    quarantined rows as written.
    """
    from ..sinks.writers import ensure_database, replace_table
    db = lake.quality_db
    ensure_database(spark, db)
    staged = lake.table_dir(db, "_applyfor_classified")
    classify_applyfor(applyfor, candidates, job_description, stage_names) \
        .write.mode("overwrite").parquet(staged)
    classified = spark.read.parquet(staged)
    replace_table(classified.where(F.col("reason").isNull()).select(*APPLYFOR_COLUMNS),
                  db, "applyfor_clean", lake.table_dir(db, "applyfor_clean"))
    replace_table(classified.where(F.col("reason").isNotNull()),
                  db, "applyfor_quarantine", lake.table_dir(db, "applyfor_quarantine"))
    replace_table(quarantine_counts(spark, lake), db, "applyfor_quarantine_counts",
                  lake.table_dir(db, "applyfor_quarantine_counts"))
    return spark.table(f"`{db}`.`applyfor_quarantine`")


def quarantine_counts(spark, lake) -> DataFrame:
    """Quarantined rows per reason."""
    return (spark.table(f"`{lake.quality_db}`.`applyfor_quarantine`")
            .groupBy("reason").agg(F.count(F.lit(1)).alias("rows")))


def null_token_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per text column: rows, real NULLs, exact null tokens and look-alikes."""
    frames = []
    for name, df in tables.items():
        text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
        if not text_cols:
            continue
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, col in enumerate(text_cols):
            c = F.col(col)
            aggs += [F.count_if(c.isNull()).alias(f"n{i}"),
                     F.count_if(c.isin(*NULL_TOKENS)).alias(f"t{i}"),
                     F.count_if(is_near_null_token(c)).alias(f"k{i}")]
        one = df.agg(*aggs)
        frames.append(one.select(F.explode(F.array(*[
            F.struct(F.lit(name).alias("table_name"), F.lit(col).alias("column_name"),
                     F.col("_rows").alias("rows"), F.col(f"n{i}").alias("nulls"),
                     F.col(f"t{i}").alias("tokens"), F.col(f"k{i}").alias("near_tokens"))
            for i, col in enumerate(text_cols)])).alias("r")).select("r.*"))
    return _union_all(frames)


def next_stage_consistency(applyfor: DataFrame) -> DataFrame:
    """How often the stored next stage equals the one derived from the
    application's own rows in the stage log's order.

    Rows that tie on (time, name, note) are further ordered by their stored
    next stage name and time, so the comparison is deterministic when tied
    rows store different next stages. The derivation is the stage log's
    skew-safe ``lead``.
    """
    stored = ("next_stage_name", "next_stage_time")
    log = with_next_stage(applyfor, tie_breakers=stored, carry=stored)
    name_eq = F.col("next_stage_name").eqNullSafe(F.col("stage_out_name"))
    time_eq = F.col("next_stage_time").eqNullSafe(F.col("stage_out_time"))
    return log.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(name_eq).alias("name_match"),
        F.count_if(time_eq).alias("time_match"),
        F.count_if(name_eq & time_eq).alias("both_match"),
        F.count_if(F.col("next_stage_name").isNotNull() & ~F.col("followed"))
        .alias("stored_without_following"))


def duplicate_applyfor_rows(applyfor: DataFrame) -> DataFrame:
    return (applyfor.groupBy(*APPLYFOR_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def orphan_applications(applyfor: DataFrame, job_description: DataFrame) -> DataFrame:
    per_candidate = (applyfor.where(F.col("opening_id").isNotNull())
                     .groupBy("opening_id", "candidate_id")
                     .agg(F.count(F.lit(1)).alias("n"), F.min("stage_in_time").alias("lo"),
                          F.max("stage_in_time").alias("hi")))
    per_opening = per_candidate.groupBy("opening_id").agg(
        F.sum("n").alias("rows"), F.count("candidate_id").alias("candidates"),
        F.min("lo").alias("first_time"), F.max("hi").alias("last_time"))
    known = job_description.select("opening_id").distinct()
    return per_opening.join(known, "opening_id", "left_anti")


def applicants_per_opening(applyfor: DataFrame) -> DataFrame:
    return (applyfor.where(F.col("candidate_id").isNotNull())
            .select("opening_id", "candidate_id").distinct()
            .groupBy("opening_id").agg(F.count(F.lit(1)).alias("applicants")))


def unassigned_openings(job_description: DataFrame, person_in_charge: DataFrame,
                        applyfor: DataFrame) -> DataFrame:
    openings = job_description.select("opening_id").distinct()
    assigned = person_in_charge.select("opening_id").where(F.col("opening_id").isNotNull()).distinct()
    return (openings.join(assigned, "opening_id", "left_anti")
            .join(applicants_per_opening(applyfor), "opening_id", "left")
            .select("opening_id", F.coalesce(F.col("applicants"), F.lit(0).cast("long"))
                    .alias("applicants")))


def pic_coverage(person_in_charge: DataFrame, employee: DataFrame,
                 job_description: DataFrame) -> DataFrame:
    per_code = (person_in_charge.where(F.col("opening_id").isNotNull())
                .groupBy("opening_id", "employee_code").agg(F.count(F.lit(1)).alias("n")))
    codes = employee.select("employee_code").distinct().withColumn("_known", F.lit(True))
    per_opening = (per_code.join(codes, "employee_code", "left")
                   .groupBy("opening_id")
                   .agg(F.sum("n").alias("assignment_rows"),
                        F.count("employee_code").alias("recruiters"),
                        F.count("_known").alias("known_recruiters")))
    jobs = job_description.select("opening_id").distinct().withColumn("has_job", F.lit(True))
    return (per_opening.join(jobs, "opening_id", "left")
            .select("opening_id", "assignment_rows", "recruiters", "known_recruiters",
                    F.coalesce(F.col("has_job"), F.lit(False)).alias("has_job")))


def job_key_conflicts(job_description: DataFrame) -> DataFrame:
    versions = job_description.groupBy(*job_description.columns).agg(F.count(F.lit(1)).alias("n"))
    return (versions.groupBy("opening_id")
            .agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("versions"),
                 F.count_distinct("status").alias("statuses"))
            .where(F.col("copies") >= 2))


# ---- jobs -----------------------------------------------------------------------------------

def applyfor_quality_report_job(spark, source_dir):
    return applyfor_quality_report(read_table(spark, source_dir, "applyfor"),
                                   read_table(spark, source_dir, "candidates"),
                                   read_table(spark, source_dir, "job_description"))


def quarantine_applyfor_job(spark, source_dir):
    from ..sinks.lake import Lake
    return quarantine_applyfor(spark, read_table(spark, source_dir, "applyfor"),
                               read_table(spark, source_dir, "candidates"),
                               read_table(spark, source_dir, "job_description"),
                               Lake.for_run(spark, "quarantine"))


def null_token_report_job(spark, source_dir):
    return null_token_report(read_tables(spark, source_dir, SOURCE_TABLES))


def next_stage_consistency_job(spark, source_dir):
    return next_stage_consistency(read_table(spark, source_dir, "applyfor"))


def duplicate_applyfor_rows_job(spark, source_dir):
    return duplicate_applyfor_rows(read_table(spark, source_dir, "applyfor"))


def orphan_applications_job(spark, source_dir):
    return orphan_applications(read_table(spark, source_dir, "applyfor"),
                               read_table(spark, source_dir, "job_description"))


def unassigned_openings_job(spark, source_dir):
    return unassigned_openings(read_table(spark, source_dir, "job_description"),
                               read_table(spark, source_dir, "person_in_charge"),
                               read_table(spark, source_dir, "applyfor"))


def pic_coverage_job(spark, source_dir):
    return pic_coverage(read_table(spark, source_dir, "person_in_charge"),
                        read_table(spark, source_dir, "employee"),
                        read_table(spark, source_dir, "job_description"))


def job_key_conflicts_job(spark, source_dir):
    return job_key_conflicts(read_table(spark, source_dir, "job_description"))


# ---- reference SQL (DuckDB) -----------------------------------------------------------------

APPLYFOR_QUALITY_REPORT_SQL = """
SELECT 'null_candidate_id' AS rule, COUNT(*) FILTER (WHERE candidate_id IS NULL) AS violations FROM applyfor
UNION ALL SELECT 'null_opening_id', COUNT(*) FILTER (WHERE opening_id IS NULL) FROM applyfor
UNION ALL SELECT 'null_stage_in_name', COUNT(*) FILTER (WHERE stage_in_name IS NULL) FROM applyfor
UNION ALL SELECT 'unlisted_stage_name', COUNT(*) FILTER (WHERE stage_in_name IS NOT NULL AND stage_in_name
    NOT IN ('Applied', 'Screening', 'Interview', 'Test', 'Offered', 'Hired', 'Rejected', 'Withdrawn'))
    FROM applyfor
UNION ALL SELECT 'null_stage_in_time', COUNT(*) FILTER (WHERE stage_in_time IS NULL) FROM applyfor
UNION ALL SELECT 'next_before_in', COUNT(*) FILTER (WHERE next_stage_time < stage_in_time) FROM applyfor
UNION ALL SELECT 'unknown_candidate', COUNT(*) FROM applyfor a
    WHERE a.candidate_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM candidates c WHERE c.candidate_id = a.candidate_id)
UNION ALL SELECT 'unknown_opening', COUNT(*) FROM applyfor a
    WHERE a.opening_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM job_description j WHERE j.opening_id = a.opening_id)
UNION ALL SELECT 'repeated_row', (SELECT COUNT(*) FROM applyfor)
    - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM applyfor) d)
"""

QUARANTINE_APPLYFOR_SQL = """
SELECT * FROM (
    SELECT a.*,
           CASE WHEN a.candidate_id IS NULL THEN 'null_candidate_id'
                WHEN NOT EXISTS (SELECT 1 FROM candidates c WHERE c.candidate_id = a.candidate_id)
                    THEN 'unknown_candidate'
                WHEN a.opening_id IS NULL THEN 'null_opening_id'
                WHEN NOT EXISTS (SELECT 1 FROM job_description j WHERE j.opening_id = a.opening_id)
                    THEN 'unknown_opening'
                WHEN a.stage_in_name IS NULL THEN 'null_stage_in_name'
                WHEN a.stage_in_name NOT IN ('Applied', 'Screening', 'Interview', 'Test', 'Offered',
                                             'Hired', 'Rejected', 'Withdrawn')
                    THEN 'unlisted_stage_name'
                WHEN a.stage_in_time IS NULL THEN 'null_stage_in_time'
           END AS reason
    FROM applyfor a) q
WHERE reason IS NOT NULL
"""

NEXT_STAGE_CONSISTENCY_SQL = """
WITH d AS (
    SELECT next_stage_name, next_stage_time,
           LEAD(stage_in_name) OVER w AS stage_out_name,
           LEAD(stage_in_time) OVER w AS stage_out_time,
           LEAD(1) OVER w AS followed
    FROM applyfor
    WINDOW w AS (PARTITION BY candidate_id, opening_id
                 ORDER BY stage_in_time ASC NULLS LAST, stage_in_name ASC NULLS LAST,
                          note ASC NULLS LAST, next_stage_name ASC NULLS LAST,
                          next_stage_time ASC NULLS LAST))
SELECT COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE next_stage_name IS NOT DISTINCT FROM stage_out_name) AS name_match,
       COUNT(*) FILTER (WHERE next_stage_time IS NOT DISTINCT FROM stage_out_time) AS time_match,
       COUNT(*) FILTER (WHERE next_stage_name IS NOT DISTINCT FROM stage_out_name
                          AND next_stage_time IS NOT DISTINCT FROM stage_out_time) AS both_match,
       COUNT(*) FILTER (WHERE next_stage_name IS NOT NULL AND followed IS NULL)
           AS stored_without_following
FROM d
"""

DUPLICATE_APPLYFOR_ROWS_SQL = """
SELECT candidate_id, opening_id, stage_in_name, stage_in_time, next_stage_name, next_stage_time, note,
       COUNT(*) AS copies
FROM applyfor
GROUP BY candidate_id, opening_id, stage_in_name, stage_in_time, next_stage_name, next_stage_time, note
HAVING COUNT(*) >= 2
"""

ORPHAN_APPLICATIONS_SQL = """
SELECT opening_id, COUNT(*) AS rows, COUNT(DISTINCT candidate_id) AS candidates,
       MIN(stage_in_time) AS first_time, MAX(stage_in_time) AS last_time
FROM applyfor a
WHERE opening_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM job_description j WHERE j.opening_id = a.opening_id)
GROUP BY opening_id
"""

UNASSIGNED_OPENINGS_SQL = """
WITH openings AS (SELECT DISTINCT opening_id FROM job_description),
applicants AS (SELECT opening_id, COUNT(DISTINCT candidate_id) AS applicants FROM applyfor
               GROUP BY opening_id)
SELECT o.opening_id, COALESCE(a.applicants, 0) AS applicants
FROM openings o LEFT JOIN applicants a ON o.opening_id = a.opening_id
WHERE NOT EXISTS (SELECT 1 FROM person_in_charge p WHERE p.opening_id = o.opening_id)
"""

PIC_COVERAGE_SQL = """
SELECT p.opening_id, COUNT(*) AS assignment_rows, COUNT(DISTINCT p.employee_code) AS recruiters,
       COUNT(DISTINCT CASE WHEN p.employee_code IN (SELECT employee_code FROM employee)
                           THEN p.employee_code END) AS known_recruiters,
       p.opening_id IN (SELECT opening_id FROM job_description WHERE opening_id IS NOT NULL) AS has_job
FROM person_in_charge p WHERE p.opening_id IS NOT NULL
GROUP BY p.opening_id
"""

JOB_KEY_CONFLICTS_SQL = """
SELECT opening_id, COUNT(*) AS copies,
       COUNT(DISTINCT (opening_id, position_name, status, num_positions, start_date, end_date,
                       job_family, department_id)) AS versions,
       COUNT(DISTINCT status) AS statuses
FROM job_description GROUP BY opening_id HAVING COUNT(*) >= 2
"""


def _token_select(table: str, column: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, COUNT(*) AS rows, "
            f"COUNT(*) FILTER (WHERE {column} IS NULL) AS nulls, "
            f"COUNT(*) FILTER (WHERE {column} IN ('', 'nan', 'None')) AS tokens, "
            f"COUNT(*) FILTER (WHERE lower(regexp_replace({column}, '^\\s+|\\s+$', '', 'g')) "
            f"IN ('', 'nan', 'none') AND {column} NOT IN ('', 'nan', 'None')) AS near_tokens "
            f"FROM {table}")


NULL_TOKEN_REPORT_SQL = "\nUNION ALL\n".join(
    _token_select(t, c) for t, cols in SOURCE_COLUMNS.items() for c, k in cols if k == "string")
