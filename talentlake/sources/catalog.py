"""Tables of a catalog database: listing them and picking those of one
snapshot day by their ``<table>_<yyyyMMdd>`` names."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_DATED = re.compile(r"^(.+)_(\d{8})$")


def list_tables(spark: SparkSession, database: str) -> list[str]:
    """Names of the tables (not views) in ``database``."""
    return sorted(t.name for t in spark.catalog.listTables(database) if t.tableType != "VIEW")


def dated_tables(spark: SparkSession, database: str, day: str) -> dict[str, str]:
    """Base table name -> catalog name for tables named ``<table>_<day>``."""
    out = {}
    for name in list_tables(spark, database):
        m = _DATED.match(name)
        if m and m.group(2) == day:
            out[m.group(1)] = name
    return out


def read_catalog_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    return spark.table(f"`{database}`.`{table}`")
