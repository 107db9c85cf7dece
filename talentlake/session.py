"""Session construction with the settings the warehouse jobs rely on."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job assumes. UTC makes epoch encodings independent of where
# the driver runs; ANSI mode makes strict casts fail loudly; adaptive
# execution sizes shuffles at run time, converts joins to broadcast only after
# measuring the smaller side, and splits skewed join partitions.
WAREHOUSE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}

AVRO = "org.apache.spark.sql.avro.AvroFileFormat"


def build_session(app_name: str = "talentlake", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**WAREHOUSE_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_warehouse_conf(spark: SparkSession) -> None:
    """Apply the runtime-changeable settings to an existing session."""
    for key, value in WAREHOUSE_CONF.items():
        if key == "spark.ui.enabled":
            continue
        spark.conf.set(key, value)
