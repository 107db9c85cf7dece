"""Source readers: table discovery, schema checks and the JDBC pushdown."""

import os
import uuid

import pytest
from talentlake.sources.tables import SOURCE_TABLES, discover_tables


def test_discover_tables(spark, small_dir):
    assert discover_tables(spark, small_dir) == list(SOURCE_TABLES)


def test_catalog_listing_and_dated_names(spark, small_dir):
    from talentlake.sinks.lake import Lake
    from talentlake.sinks.writers import ensure_database, replace_table
    from talentlake.sources.catalog import dated_tables, list_tables
    lake = Lake.for_run(spark, "t-catalog")
    ensure_database(spark, lake.ods_db)
    dept = spark.read.parquet(os.path.join(small_dir, "department.parquet"))
    for name in ("query_log_20240102", "query_log_20240101", "person_in_charge_20240102"):
        replace_table(dept, lake.ods_db, name, lake.table_dir(lake.ods_db, name))
    assert len(list_tables(spark, lake.ods_db)) == 3
    assert dated_tables(spark, lake.ods_db, "20240102") == {
        "query_log": "query_log_20240102", "person_in_charge": "person_in_charge_20240102"}


def test_iso_text_staging_option(spark, small_dir):
    from talentlake.sinks.writers import staging_encoding
    df = spark.read.parquet(os.path.join(small_dir, "applyfor.parquet"))
    out = staging_encoding(df, iso_text=True)
    assert dict(out.dtypes)["stage_in_time"] == "string"
    value = out.where("stage_in_time IS NOT NULL").first().stage_in_time
    assert len(value) == 19 and value[10] == "T"


def test_a_missing_table_is_not_passed_over(spark, scratch, small_dir):
    from pyspark.errors import AnalysisException
    from talentlake.plans.loads import stage_schema_job
    from talentlake.sources.tables import discover_tables
    folder = os.path.join(scratch, f"partial-{uuid.uuid4().hex[:8]}")
    spark.read.parquet(os.path.join(small_dir, "department.parquet")).write.parquet(f"{folder}/department.parquet")
    assert discover_tables(spark, folder) == ["department"]
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        stage_schema_job(spark, folder)
