"""Source tables of the recruitment database, read from a folder of Parquet
files (one ``<table>.parquet`` per table) or from any other DataFrame source."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# The seven base tables of the recruitment source schema, in load order.
SOURCE_TABLES = (
    "department",
    "employee",
    "job_description",
    "candidates",
    "applyfor",
    "person_in_charge",
    "query_log",
)

# Tables the hourly append needs for every snapshot day (the query log is
# loaded by the full refresh only).
APPEND_TABLES = (
    "job_description",
    "employee",
    "department",
    "candidates",
    "applyfor",
    "person_in_charge",
)


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Lazy scan of one source table; filters and projections reach the file."""
    return spark.read.parquet(table_path(source_dir, name))


def read_tables(spark: SparkSession, source_dir: str,
                names: tuple[str, ...] = SOURCE_TABLES) -> dict[str, DataFrame]:
    return {name: read_table(spark, source_dir, name) for name in names}


def discover_tables(spark: SparkSession, source_dir: str,
                    names: tuple[str, ...] = SOURCE_TABLES) -> list[str]:
    """Names of the source tables present under ``source_dir`` (a single Parquet
    file or a folder of part files each). A table that is there but cannot be
    opened raises its error. Only footers are read."""
    present = []
    for name in names:
        try:
            read_table(spark, source_dir, name)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
        else:
            present.append(name)
    return present


def read_source_schema(spark: SparkSession, source_dir: str,
                       required: tuple[str, ...] = SOURCE_TABLES) -> dict[str, DataFrame]:
    """The source tables found under ``source_dir``; a required one that is missing raises Spark's error."""
    present = discover_tables(spark, source_dir, tuple(dict.fromkeys((*SOURCE_TABLES, *required))))
    return read_tables(spark, source_dir, tuple(dict.fromkeys((*present, *required))))
