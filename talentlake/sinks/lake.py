"""Layout of everything the loads write under one root folder.

::

    <root>/staging/<table>/snapshot=<yyyyMMdd>/   staged copy of a source table (Avro)
    <root>/staging/_manifests/                     one JSON manifest per completed day
    <root>/dwh/<table>/snapshot=<yyyyMMdd>/        dated warehouse export (Avro)
    <root>/interchange/<table>/snapshot=<yyyyMMdd>/ source tables for other systems (Avro)
    <root>/tables/<database>/<table>/              Parquet data of catalog tables

The root must be shared storage on a cluster (every executor writes there).
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

from ..context import shared_root


@dataclass(frozen=True)
class Lake:
    root: str
    ods_db: str = "ods"
    dwh_db: str = "dwh"
    tmp_db: str = "tmp"
    quality_db: str = "quality"

    @classmethod
    def for_run(cls, spark: SparkSession, job: str) -> "Lake":
        """A fresh lake for one run of ``job`` under the session's shared folder,
        with databases of its own so that runs never see each other's tables."""
        run = uuid.uuid4().hex[:10]
        root = f"{shared_root(spark)}/talentlake-runs/{job}-{run}"
        return cls(root=root, ods_db=f"ods_{run}", dwh_db=f"dwh_{run}", tmp_db=f"tmp_{run}",
                   quality_db=f"quality_{run}")

    def staging_dir(self, table: str) -> str:
        return f"{self.root}/staging/{table}"

    def snapshot_dir(self, table: str, day: str) -> str:
        return f"{self.staging_dir(table)}/snapshot={day}"

    @property
    def staging_root(self) -> str:
        return f"{self.root}/staging"

    @property
    def manifest_dir(self) -> str:
        return f"{self.root}/staging/_manifests"

    def export_dir(self, table: str, day: str) -> str:
        return f"{self.root}/dwh/{table}/snapshot={day}"

    def interchange_dir(self, table: str, day: str) -> str:
        return f"{self.root}/interchange/{table}/snapshot={day}"

    def table_dir(self, database: str, table: str) -> str:
        return f"{self.root}/tables/{database}/{table}"

    def state_dir(self, name: str) -> str:
        return f"{self.root}/state/{name}"
