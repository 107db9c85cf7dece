"""Incremental jobs: stage log, funnel and query usage kept current as rows
stream in, keyed merges, and the recurring append of completed snapshots."""
