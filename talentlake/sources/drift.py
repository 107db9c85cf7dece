"""Dated copies of one table as one history, although its columns changed between days."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StringType, StructField, StructType

from ..session import AVRO
from .snapshots import list_snapshot_files, parse_snapshot_path, read_snapshot

CHANGES = "snapshot_day int, column_name string, change string, type_before string, type_after string"


def copy_schemas(spark: SparkSession, staging_dir: str) -> dict[int, StructType]:
    """Schema of each dated copy under ``staging_dir``, by day, from the files' headers."""
    days = list_snapshot_files(spark, staging_dir).select(parse_snapshot_path()[1].alias("day")).distinct().orderBy("day").collect()
    return {r.day: read_snapshot(spark, f"{staging_dir}/snapshot={r.day}").schema for r in days}


def merged_schema(schemas: dict[int, StructType]) -> StructType:
    """All columns that any copy has, each with the type of the latest copy that has it.

    They stand as in the latest copy; a column that it lacks follows the one before it in the last copy that had it.
    """
    types = {f.name: f.dataType for day in sorted(schemas) for f in schemas[day]}
    order: list[str] = []
    for day in sorted(schemas, reverse=True):
        place = 0
        for name in schemas[day].names:
            if name not in order:
                order.insert(place, name)
            place = order.index(name) + 1
    return StructType([StructField(name, types[name]) for name in order])


def schema_changes(spark: SparkSession, schemas: dict[int, StructType]) -> DataFrame:
    """Columns added, dropped or stored with another type, per day on which a copy differs from the one before."""
    rows, days = [], sorted(schemas)
    for last, day in zip(days, days[1:]):
        old, new = ({f.name: f.dataType.simpleString() for f in schemas[d]} for d in (last, day))
        for name in sorted(old.keys() | new.keys()):
            if old.get(name) != new.get(name):
                rows.append((day, name, "added" if name not in old else "dropped" if name not in new else "type", old.get(name), new.get(name)))
    return spark.createDataFrame(rows, CHANGES)


def fitted(name: str, found: DataType, wanted: DataType) -> Column:
    """Column ``name`` as another type; a value that has no equal there fails the run."""
    column = F.col(f"`{name}`")
    if found == wanted:
        return column
    if isinstance(found, StringType):
        # Whole numbers may have been written as text with an empty fraction.
        text = F.regexp_extract(column, r"^([+-]?[0-9]+)(?:\.0*)?$", 1) if isinstance(wanted, IntegralType) else column
        value = text.try_cast(wanted)
        fits = value.isNotNull()
    else:
        value = column.try_cast(wanted)
        fits = value.try_cast(found).eqNullSafe(column) if not isinstance(wanted, StringType) else value.isNotNull()
    message = F.concat(F.lit(f"{name}: not a value of type {wanted.simpleString()}: "), column.cast("string"))
    return F.when(column.isNull() | fits, value).otherwise(F.raise_error(message).cast(wanted))


def read_drifted_copies(spark: SparkSession, staging_dir: str, schemas: dict[int, StructType] | None = None) -> DataFrame:
    """All rows of all dated copies, with the day of their copy as ``snapshot_date``.

    Columns are matched by name and take their latest type; a column that a
    copy lacks is NULL there. Copies with equal columns are read by one scan,
    however many days there are.
    """
    schemas = schemas or copy_schemas(spark, staging_dir)
    target = merged_schema(schemas)
    alike: dict[str, list[int]] = {}
    for day, schema in schemas.items():
        alike.setdefault(schema.simpleString(), []).append(day)

    def read(days: list[int]) -> DataFrame:
        found = {f.name: f.dataType for f in schemas[days[0]]}
        rows = spark.read.format(AVRO).option("basePath", staging_dir).load([f"{staging_dir}/snapshot={day}" for day in days])
        return rows.select(F.to_date(F.col("snapshot").cast("string"), "yyyyMMdd").alias("snapshot_date"), *[
            (fitted(f.name, found[f.name], f.dataType) if f.name in found else F.lit(None).cast(f.dataType)).alias(f.name) for f in target])

    return reduce(DataFrame.unionAll, map(read, alike.values()))
