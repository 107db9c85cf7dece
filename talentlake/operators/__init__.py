"""Warehouse operators: the stage log, the hiring funnel and the analytics
built on them. Each takes and returns DataFrames."""
