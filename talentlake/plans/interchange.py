"""Dated interchange files of the source tables, whose declared schema follows the data.

The profile of a table says which type each column has in the files and
whether it holds a missing value; the files declare exactly that.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, TimestampNTZType, TimestampType

from ..context import RunContext
from ..functions.cleaning import null_token_to_null, stringify
from ..functions.times import format_iso
from ..operators.schema import interchange_type, profile_schema
from ..sinks.lake import Lake
from ..sinks.writers import write_snapshot
from ..sources.snapshots import list_snapshot_files, read_snapshot
from ..sources.tables import read_source_schema
from .loads import parallel


def interchange_value(field: StructField) -> Column:
    """A column as the files hold it: numbers and booleans as they are, all else as text."""
    if interchange_type(field.dataType) != "string":
        return F.col(field.name)
    if isinstance(field.dataType, StringType):
        return null_token_to_null(field.name)
    if isinstance(field.dataType, (TimestampType, TimestampNTZType)):
        return format_iso(field.name)
    return stringify(field.name, field.dataType)


def declared_schema(table: str, columns: list[tuple[str, str, bool]]) -> str:
    """Avro schema of a table from the name, type and nullability of each column."""
    return json.dumps({"type": "record", "name": table, "fields": [
        {"name": name, "type": ["null", kind] if nullable else kind} for name, kind, nullable in columns]})


def write_interchange_files(spark: SparkSession, tables: dict[str, DataFrame], lake: Lake, day: str) -> list[str]:
    """Write each table's files for ``day`` and return the names of those that have rows.

    An empty table writes nothing. The same day's files are replaced.
    """
    def write(name: str) -> bool:
        df = tables[name]
        if df.isEmpty():
            return False
        # One small row per column.
        profile = sorted(profile_schema({name: df}).collect(), key=lambda r: r.position)
        schema = declared_schema(name, [(r.column_name, r.interchange_type, r.nullable) for r in profile])
        encoded = df.select(*[interchange_value(f).alias(f.name) for f in df.schema.fields])
        write_snapshot(encoded, lake.interchange_dir(name, day), avroSchema=schema)
        return True

    return [name for name, written in zip(tables, parallel(tables, write)) if written]


def schema_of_files(spark: SparkSession, folder: str) -> list[tuple[str, str, bool]]:
    """Name, type and nullability that the Avro files in ``folder`` declare for each column, read from one file's header."""
    avro, path = spark._jvm.org.apache.avro, spark._jvm.org.apache.hadoop.fs.Path(list_snapshot_files(spark, folder).first().path)
    reader = avro.file.DataFileReader.openReader(avro.mapred.FsInput(path, spark._jsc.hadoopConfiguration()), avro.generic.GenericDatumReader())
    try:
        fields = json.loads(reader.getSchema().toString())["fields"]
    finally:
        reader.close()
    kinds = [(f["name"], f["type"] if isinstance(f["type"], list) else [f["type"]]) for f in fields]
    return [(name, next(k for k in kind if k != "null"), "null" in kind) for name, kind in kinds]


def describe_interchange_files(spark: SparkSession, names: list[str], lake: Lake, day: str) -> DataFrame:
    """Per column of each written table, from the files: its declared type and nullability, and the values it holds."""
    def describe(name: str) -> DataFrame:
        folder = lake.interchange_dir(name, day)
        rows, fields = read_snapshot(spark, folder), schema_of_files(spark, folder)
        found = rows.agg(F.count(F.lit(1)).alias("rows"), *[f(F.col(c)).alias(f"{label}{i}") for i, (c, _, _) in enumerate(fields)
                                                            for label, f in (("n", F.count), ("low", F.min), ("high", F.max))])
        return found.select(F.inline(F.array(*[F.struct(
            F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"), F.lit(kind).alias("file_type"),
            F.lit(nullable).alias("nullable"), F.col("rows"), F.col(f"n{i}").alias("non_null"),
            F.col(f"low{i}").cast("string").alias("least"), F.col(f"high{i}").cast("string").alias("greatest"))
            for i, (c, kind, nullable) in enumerate(fields)])))

    return reduce(DataFrame.unionByName, map(describe, names))


def stage_interchange_files_job(spark: SparkSession, source_dir: str) -> DataFrame:
    lake, day = Lake.for_run(spark, "interchange"), RunContext.report().day
    return describe_interchange_files(spark, write_interchange_files(spark, read_source_schema(spark, source_dir), lake, day), lake, day)


# ---- reference SQL (DuckDB) -------------------------------------------------------------------

def _column_sql(table: str, position: int, column: str, kind: str) -> str:
    value = {"string": f"CASE WHEN {column} NOT IN ('', 'nan', 'None') THEN {column} END", "bigint": column,
             "timestamp": f"strftime({column}, '%Y-%m-%dT%H:%M:%S')"}.get(kind, f"CAST({column} AS VARCHAR)")
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, {position} AS position, "
            f"'{'long' if kind == 'bigint' else 'string'}' AS file_type, count(v) < count(*) AS nullable, count(*) AS rows, "
            f"count(v) AS non_null, CAST(min(v) AS VARCHAR) AS least, CAST(max(v) AS VARCHAR) AS greatest "
            f"FROM (SELECT {value} AS v FROM {table}) HAVING count(*) > 0")


def _interchange_sql() -> str:
    from ..operators.schema import SOURCE_COLUMNS
    return "\nUNION ALL\n".join(_column_sql(table, i + 1, column, kind) for table, columns in SOURCE_COLUMNS.items()
                                for i, (column, kind) in enumerate(columns))


STAGE_INTERCHANGE_FILES_SQL = _interchange_sql()
