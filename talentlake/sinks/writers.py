"""Table and file writers used by the loads.

Row counts of a write come from an ``Observation`` on the written
DataFrame: they are gathered while the write runs, so counting never
evaluates the plan a second time.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType, TimestampNTZType, TimestampType

from ..functions.cleaning import normalize_nulls
from ..functions.times import epoch_micros, format_iso, truncate_to_second
from ..session import AVRO


# Every load writes whole copies of the tables; these codecs take about a third less room than the default ones.
PARQUET_CODEC = "zstd"
AVRO_CODEC = "zstandard"


def ensure_database(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")


def table_exists(spark: SparkSession, database: str, table: str) -> bool:
    return spark.catalog.tableExists(f"{database}.{table}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on any storage that Spark reads."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).exists(found)


def observed(df: DataFrame, name: str = "rows") -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def observed_rows(obs: Observation) -> int:
    return int(obs.get["rows"])


def _timestamp_fields(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, (TimestampType, TimestampNTZType))]


def staging_encoding(df: DataFrame, iso_text: bool = False) -> DataFrame:
    """Null tokens removed from text, times truncated to whole seconds.

    Times keep their type; ``iso_text`` writes them instead as ISO text with
    whole seconds and no offset (``2024-01-01T01:02:03``), for consumers that
    read snapshots as text.
    """
    clean = normalize_nulls(df)
    ts = set(_timestamp_fields(df.schema))
    encode = (lambda c: format_iso(c)) if iso_text else truncate_to_second
    return clean.select(*[encode(c).alias(c) if c in ts else F.col(c) for c in clean.columns])


def export_encoding(df: DataFrame) -> DataFrame:
    """Null tokens removed from text, times as epoch microseconds (UTC)."""
    clean = normalize_nulls(df)
    types = {f.name: f.dataType for f in df.schema.fields}
    ts = set(_timestamp_fields(df.schema))
    return clean.select(*[epoch_micros(c, types[c]).alias(c) if c in ts else F.col(c)
                          for c in clean.columns])


def write_snapshot(df: DataFrame, path: str, fmt: str = AVRO, **options: str) -> int:
    """Replace one dated snapshot folder; returns rows written. ``options`` go to the file format."""
    counted, obs = observed(df)
    if fmt == AVRO:
        options = {"compression": AVRO_CODEC, **options}
    counted.write.mode("overwrite").format(fmt).options(**options).save(path)
    return observed_rows(obs)


def replace_table(df: DataFrame, database: str, table: str, path: str,
                  partition_by: list[str] | None = None) -> int:
    """Replace a catalog table whole (created if absent); returns rows written.

    The table is external at ``path``: dropping or replacing its catalog
    entry never depends on the warehouse folder. Partitions of earlier
    contents go as well, whatever the session's overwrite mode.
    """
    counted, obs = observed(df)
    writer = (counted.write.mode("overwrite").format("parquet").option("path", path)
              .option("partitionOverwriteMode", "static").option("compression", PARQUET_CODEC))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(f"`{database}`.`{table}`")
    return observed_rows(obs)


def copy_table(spark: SparkSession, source: str, database: str, table: str, path: str) -> int:
    """Materialise an exact copy of ``source`` as ``database.table``."""
    return replace_table(spark.table(source), database, table, path)


def align_by_name(df: DataFrame, target: StructType) -> DataFrame:
    """Columns of ``df`` in the target's order and types; target columns the
    source lacks become NULL; a source column unknown to the target fails."""
    target_names = [f.name for f in target.fields]
    unknown = [c for c in df.columns if c not in target_names]
    if unknown:
        raise ValueError(f"columns not in the target table: {unknown}")
    return df.select(*[
        (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in target.fields
    ])


def append_by_name(spark: SparkSession, df: DataFrame, database: str, table: str, path: str,
                   partition_by: list[str] | None = None) -> int:
    """Append rows matched to the target's columns by name; create the table
    when missing. Returns rows appended."""
    if not table_exists(spark, database, table):
        return replace_table(df, database, table, path, partition_by)
    return append_by_position(spark, align_by_name(df, spark.table(f"`{database}`.`{table}`").schema), database, table)


def append_by_position(spark: SparkSession, df: DataFrame, database: str, table: str) -> int:
    """Append rows by column position (names are ignored), as ``INSERT INTO t SELECT``."""
    counted, obs = observed(df)
    counted.write.insertInto(f"`{database}`.`{table}`")
    return observed_rows(obs)


def insert_partition(spark: SparkSession, df: DataFrame, database: str, table: str, column: str, value: str | None) -> int:
    """Add ``df``, which lacks the partition ``column``, to the partition ``value``; returns rows written.

    Columns go by position. As the partition is named beforehand, rows needn't
    be sorted by it: that would hold a whole task's rows in memory.
    """
    counted, obs = observed(df)
    text = "NULL" if value is None else "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    spark.sql(f"INSERT INTO `{database}`.`{table}` PARTITION ({quoted(column)} = {text}) SELECT * FROM {{rows}}", rows=counted)
    return observed_rows(obs)


def replace_by_partition(spark: SparkSession, df: DataFrame, database: str, table: str, path: str, column: str, value: str) -> int:
    """``replace_table`` for rows that all belong to the partition ``value`` of ``column``, which ``df`` lacks."""
    replace_table(spark.createDataFrame([], df.schema).withColumn(column, F.lit(value)), database, table, path, [column])
    return insert_partition(spark, df, database, table, column, value)


def ensure_partitioned_table(spark: SparkSession, schema: StructType, database: str, table: str,
                             path: str, partition_column: str) -> None:
    """Create ``database.table`` at ``path`` with a text partition column after
    the columns of ``schema``, unless it exists. Data found at ``path`` is kept."""
    if table_exists(spark, database, table):
        return
    columns = ", ".join(f"{quoted(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE `{database}`.`{table}` ({columns}, {quoted(partition_column)} string) "
              f"USING parquet OPTIONS (compression '{PARQUET_CODEC}') PARTITIONED BY ({quoted(partition_column)}) LOCATION '{location}'")
    if path_exists(spark, path):
        spark.sql(f"ALTER TABLE `{database}`.`{table}` RECOVER PARTITIONS")


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def overwrite_partition(spark: SparkSession, df: DataFrame, database: str, table: str, path: str,
                        partition_column: str, value: str) -> int:
    """Replace the rows of one partition of an existing table by ``df``, which
    lacks the partition column; returns rows written.

    The rows go straight to the partition's folder, so an empty ``df`` empties
    the partition. ``value`` may hold letters, digits, ``_``, ``.`` and ``-``,
    which folder names keep as they are.
    """
    if not re.fullmatch(r"[A-Za-z0-9_.-]+", value):
        raise ValueError(f"not usable as a partition folder: {value!r}")
    target = spark.table(f"`{database}`.`{table}`").schema
    counted, obs = observed(align_by_name(df, StructType([f for f in target.fields if f.name != partition_column])))
    counted.write.mode("overwrite").parquet(f"{path}/{partition_column}={value}", compression=PARQUET_CODEC)
    spark.sql(f"ALTER TABLE `{database}`.`{table}` ADD IF NOT EXISTS "
              f"PARTITION ({quoted(partition_column)} = '{value}')")
    spark.catalog.refreshTable(f"`{database}`.`{table}`")
    return observed_rows(obs)


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
