"""talentlake: a recruitment (HR) warehouse built on Spark DataFrames.

The library turns the operational tables of a recruitment database
(departments, employees, job openings, candidates, the stage-entry log
``applyfor``, recruiter assignments and the warehouse query log) into a
star-schema warehouse: dimensions, a stage-duration fact with a five-day
SLA flag, a per-recruiter hiring funnel snapshot, plus staging, raw-copy
(ODS), full-refresh and replay-safe append loads and the analytics that a
recruiting team runs on top of them.

Every transformation is a ``DataFrame -> DataFrame`` function so that one
definition serves the batch loads, the recurring append and the streaming
jobs alike; the ``*_job(spark, source_dir)`` functions bind them to a
folder of source tables.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
