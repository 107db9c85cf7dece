"""Run settings shared by the jobs: the report time, the snapshot day and
the folder that holds everything a run writes."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import SparkSession

# Fixed report time used by the registered jobs, so that reruns over the same
# tables give the same rows: the end of the period the source data covers.
REPORT_AS_OF = datetime(2025, 1, 1, 0, 0, 0)
REPORT_DAY = "20250101"

# Service-level limit between two stage entries: five days, in seconds.
SLA_SECONDS = 432_000


def format_day(ts: datetime) -> str:
    return ts.strftime("%Y%m%d")


def shared_root(spark: SparkSession) -> str:
    """Folder on shared storage for files a job writes: the cluster's ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set: jobs need a folder that all executors share")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``SparkContext`` checkpoints at ``spark.checkpoint.dir``.

    The setting is read from the session; callers that run without one (tests)
    set it on the builder before calling this.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root is None:
        raise RuntimeError("spark.checkpoint.dir is not set on this session")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


@dataclass(frozen=True)
class RunContext:
    """One run's parameters, resolved once (a run never reads the clock twice)."""

    as_of: datetime
    day: str
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex[:12])

    @classmethod
    def now(cls) -> "RunContext":
        ts = datetime.now().replace(microsecond=0)
        return cls(as_of=ts, day=format_day(ts))

    @classmethod
    def report(cls) -> "RunContext":
        return cls(as_of=REPORT_AS_OF, day=REPORT_DAY)

    @property
    def as_of_text(self) -> str:
        return self.as_of.strftime("%Y-%m-%d %H:%M:%S.%f")
