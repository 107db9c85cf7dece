"""Warehouse usage from the query log: queries per user and hour, the heaviest
users, the tables read and the shapes of the queries."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.times import parse_timestamp, truncate_to_hour
from ..operators.sla import top_ranked
from ..sources.tables import read_table

def query_usage_hourly(query_log: DataFrame) -> DataFrame:
    """Queries and distinct query texts per (username, hour).

    Distinct texts are counted in two levels: (user, hour, text) first, which
    collapses a repeated text on the map side before anything is shuffled.
    """
    t = parse_timestamp("query_time", "query_time")
    per_text = (query_log.select("username", t.alias("t"), "query_text")
                .where(F.col("t").isNotNull())
                .groupBy("username", truncate_to_hour("t").alias("hour"), "query_text")
                .agg(F.count(F.lit(1)).alias("n")))
    return per_text.groupBy("username", "hour").agg(
        F.sum("n").alias("queries"), F.count(F.lit(1)).alias("distinct_texts"))


def top_query_users(query_log: DataFrame, n: int = 10) -> DataFrame:
    per_user = query_log.groupBy("username").agg(F.count(F.lit(1)).alias("queries"))
    order = [F.col("queries").desc(), F.col("username").asc()]
    return top_ranked(per_user, order, n, ["username", "queries"])


# Quoted text or a comment, whichever opens first; one that never closes goes on to the end.
QUOTES_AND_COMMENTS = r"(')[^']*+(?:'|\z)|--[^\n]*+|/\*(?s:.*?)(?:\*/|\z)"
# Words may hold letters of any script; names of tables don't.
TABLE_READ = r"(?i)(?<![\p{L}\p{N}_])(?:from|join)\s++([a-z0-9_]++\.[a-z0-9_]++)(?![\p{L}\p{N}])"


def tables_read(query_text: str):
    """Distinct ``schema.table`` names that follow FROM or JOIN in SQL text, in lower case.

    Comments become a blank. Of quoted text the opening quote stays, so that
    no name after it seems to follow the word before it.
    """
    code = F.regexp_replace(query_text, QUOTES_AND_COMMENTS, "$1 ")
    return F.array_distinct(F.transform(F.regexp_extract_all(code, F.lit(TABLE_READ), 1), F.lower))


def warehouse_table_usage(query_log: DataFrame) -> DataFrame:
    """Per table that logged SQL reads: queries, distinct users and the latest time.

    Rows are reduced per table and user before anything is shuffled.
    """
    reads = query_log.select("username", parse_timestamp("query_time", "query_time").alias("t"),
                             F.explode(tables_read("query_text")).alias("table_name"))
    per_user = reads.groupBy("table_name", "username").agg(F.count(F.lit(1)).alias("n"), F.max("t").alias("t"))
    return per_user.groupBy("table_name").agg(
        F.sum("n").alias("queries"), F.count("username").alias("users"), F.max("t").alias("last_used"))


# Quoted text, in which two quotes stand for one, or a comment, whichever opens first.
LITERALS_AND_COMMENTS = r"(')[^']*+(?:''[^']*+)*+(?:'|\z)|--[^\n]*+|/\*(?s:.*?)(?:\*/|\z)"
NUMBER = r"(?<![0-9.\p{L}_])[0-9][0-9.]*+(?![\p{L}_])"


def query_pattern(query_text: str):
    """SQL text without its values, comments and spacing: each literal, and each list of literals, is one ``?``."""
    # Every quote that is left marks a literal and has the blank behind it.
    text = F.regexp_replace(F.regexp_replace(query_text, LITERALS_AND_COMMENTS, "$1 "), "' ", "?")
    text = F.translate(F.regexp_replace(text, NUMBER, "?"), ascii_uppercase, ascii_lowercase)
    text = F.regexp_replace(F.regexp_replace(text, r"[ \t\r\n]++", " "), r" ?([(),;]) ?", "$1")
    text = F.regexp_replace(F.trim(text), r";++$", "")
    return F.regexp_replace(text, r"\?(?:,\?)++", "?")


def query_patterns(query_log: DataFrame) -> DataFrame:
    """Per shape of logged SQL: queries, distinct texts, distinct users and the latest time.

    Equal texts of a user are one row before shapes are taken and texts are shuffled.
    """
    t = parse_timestamp("query_time", "query_time")
    rows = query_log.groupBy("query_text", "username").agg(F.count(F.lit(1)).alias("n"), F.max(t).alias("t"))
    return rows.groupBy(query_pattern("query_text").alias("pattern")).agg(
        F.sum("n").alias("queries"), F.count_distinct("query_text").alias("texts"), F.count_distinct("username").alias("users"), F.max("t").alias("last_used"))


def query_patterns_job(spark, source_dir):
    return query_patterns(read_table(spark, source_dir, "query_log"))


def warehouse_table_usage_job(spark, source_dir):
    return warehouse_table_usage(read_table(spark, source_dir, "query_log"))


def query_usage_hourly_job(spark, source_dir):
    return query_usage_hourly(read_table(spark, source_dir, "query_log"))


def top_query_users_job(spark, source_dir):
    return top_query_users(read_table(spark, source_dir, "query_log"))


QUERY_USAGE_HOURLY_SQL = """
WITH q AS (
    SELECT username, query_text,
           CAST(CASE WHEN query_time IN ('', 'nan', 'None') THEN NULL ELSE query_time END
                AS TIMESTAMP) AS t
    FROM query_log)
SELECT username, date_trunc('hour', t) AS hour, COUNT(*) AS queries,
       COUNT(DISTINCT query_text) AS distinct_texts
FROM q WHERE t IS NOT NULL GROUP BY username, date_trunc('hour', t)
"""

TOP_QUERY_USERS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, username ASC) AS INTEGER) AS rank,
       username, COUNT(*) AS queries
FROM query_log GROUP BY username
ORDER BY queries DESC, username ASC
LIMIT 10
"""

WAREHOUSE_TABLE_USAGE_SQL = r"""
WITH code AS (
    SELECT query_id, username, CASE WHEN query_time NOT IN ('', 'nan', 'None') THEN CAST(query_time AS TIMESTAMP) END AS t,
           regexp_replace(query_text, '('')[^'']*(''|$)|--[^\n]*|/\*.*?(\*/|$)', '\1 ', 'gs') AS text
    FROM query_log),
reads AS (
    SELECT query_id, username, t, lower(unnest(regexp_extract_all(text, '(?i)\b(from|join)\s+(\w+\.\w+)', 2))) AS table_name
    FROM code)
SELECT table_name, count(DISTINCT query_id) AS queries, count(DISTINCT username) AS users, max(t) AS last_used
FROM reads GROUP BY table_name
"""

QUERY_PATTERNS_SQL = r"""
WITH bare AS (
    SELECT *, replace(regexp_replace(query_text, '('')([^'']|'''')*(''|$)|--[^\n]*|/\*.*?(\*/|$)', '\1 ', 'gs'), ''' ', '?') AS a FROM query_log),
-- Twice, since a number may share the character before it with the number ahead.
numbers AS (SELECT *, regexp_replace(a, '(^|[^0-9.\pL_])[0-9][0-9.]*($|[^0-9.\pL_])', '\1?\2', 'g') AS b FROM bare),
others AS (SELECT *, regexp_replace(b, '(^|[^0-9.\pL_])[0-9][0-9.]*($|[^0-9.\pL_])', '\1?\2', 'g') AS c FROM numbers),
plain AS (SELECT *, translate(c, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS d FROM others),
tight AS (SELECT *, regexp_replace(trim(regexp_replace(d, '[ \t\r\n]+', ' ', 'g')), ' *([(),;]) *', '\1', 'g') AS e FROM plain)
SELECT regexp_replace(rtrim(e, ';'), '\?(,\?)+', '?', 'g') AS pattern, count(*) AS queries, count(DISTINCT query_text) AS texts, count(DISTINCT username) AS users,
       max(CASE WHEN query_time NOT IN ('', 'nan', 'None') THEN CAST(query_time AS TIMESTAMP) END) AS last_used
FROM tight GROUP BY pattern
"""
