"""The stage log for analysts: lasting pseudonyms instead of people, and no rare traits."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.cleaning import null_token_to_null
from ..functions.times import parse_timestamp
from ..operators.joins import left_join_spreading_nulls
from ..operators.stage_log import fact_candidate_log
from ..sinks.lake import Lake
from ..sinks.writers import ensure_database, replace_table
from ..sources.tables import read_table

MIN_PEOPLE = 10
TRAITS = ("source", "apply_month")


def pseudonym(value: Column, secret: str) -> Column:
    """HMAC-SHA256 of ``value`` as text, in hexadecimal; NULL stays NULL."""
    key = secret.encode()
    if not key:
        raise ValueError("pseudonyms need a secret")
    # Keys of over 64 bytes are outside this use; two different ones must not become equal.
    if len(key) > 64 or key.endswith(b"\0"):
        raise ValueError("the secret must have at most 64 bytes and not end in a zero byte")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key.ljust(64, b"\0"))) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(value.cast("string"), "UTF-8")), 256))), 256)


def common_traits(applyfor: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """``source`` and ``apply_month`` of the log's candidates, where at least ``k`` of them share the pair.

    Of a candidate recorded twice, the greatest pair counts.
    """
    month = F.trunc(parse_timestamp("apply_date", "apply_date"), "month")
    pair = F.max(F.struct(null_token_to_null("source").alias("source"), month.alias("apply_month")))
    logged = applyfor.where(F.col("candidate_id").isNotNull()).select("candidate_id").distinct()
    people = candidates.groupBy("candidate_id").agg(pair.alias("pair")).join(logged, "candidate_id", "left_semi").select("candidate_id", "pair.*")
    common = people.groupBy(*TRAITS).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= k)
    same = [people[c].eqNullSafe(common[c]) for c in TRAITS]
    return people.join(common, same, "left_semi")


def deidentified_log(applyfor: DataFrame, candidates: DataFrame, secret: str, k: int = MIN_PEOPLE) -> DataFrame:
    """The stage log with a pseudonym for each candidate, days instead of times, and neither names nor notes.

    Pseudonyms stay the same as long as the secret does. A candidate's traits
    are hidden if fewer than ``k`` candidates of the log share them.
    """
    log = left_join_spreading_nulls(fact_candidate_log(applyfor), common_traits(applyfor, candidates, k), "candidate_id")
    return log.select(pseudonym(F.col("candidate_id"), secret).alias("person_key"), "opening_id", "stage_in_name", F.to_date("stage_in_time").alias("stage_in_date"),
                      "stage_out_name", "time_to_respond_minutes", "check_sla_on_time", *TRAITS)


def publish_deidentified_log(spark: SparkSession, applyfor: DataFrame, candidates: DataFrame, secret: str, database: str, path: str) -> DataFrame:
    """Writes the log as ``stage_log`` to a database of its own, apart from the warehouse, and returns that table."""
    ensure_database(spark, database)
    replace_table(deidentified_log(applyfor, candidates, secret), database, "stage_log", path)
    return spark.table(f"`{database}`.`stage_log`")


def publish_deidentified_log_job(spark: SparkSession, source_dir: str, secret: str | None = None) -> DataFrame:
    """Without a ``secret`` the job draws one, and its pseudonyms match no other run's."""
    lake = Lake.for_run(spark, "publish")
    database = lake.dwh_db.replace("dwh", "analysts")
    return publish_deidentified_log(spark, read_table(spark, source_dir, "applyfor"), read_table(spark, source_dir, "candidates"),
                                    secret or secrets.token_hex(16), database, lake.table_dir(database, "stage_log"))
