"""The clean/quarantine split keeps every input row exactly once."""

import os

from talentlake.operators.quality import APPLYFOR_COLUMNS, quarantine_applyfor
from talentlake.sinks.lake import Lake
from tests.oracle import row_multiset


def test_clean_plus_quarantined_equals_input(spark, odd_dir):
    read = lambda n: spark.read.parquet(os.path.join(odd_dir, f"{n}.parquet"))
    lake = Lake.for_run(spark, "t-quarantine")
    quarantined = quarantine_applyfor(spark, read("applyfor"), read("candidates"),
                                      read("job_description"), lake)
    clean = spark.table(f"{lake.quality_db}.applyfor_clean")
    both = clean.unionByName(quarantined.select(*APPLYFOR_COLUMNS))
    assert row_multiset(both.toPandas()) == row_multiset(read("applyfor").toPandas())
    reasons = {r.reason for r in quarantined.select("reason").distinct().collect()}
    assert None not in reasons and "null_candidate_id" in reasons
    counts = {r.reason: r["rows"] for r in spark.table(f"{lake.quality_db}.applyfor_quarantine_counts").collect()}
    assert counts == {r.reason: r["count"] for r in quarantined.groupBy("reason").count().collect()}
