"""Left joins whose large side may hold many rows with a NULL key.

A NULL key never matches, but hash partitioning sends every NULL-key row to
the same shuffle partition. These rows get a salt from their position in
the input (``monotonically_increasing_id``: stable when a task is retried,
and different even for identical repeated rows), so they spread over
``salts`` partitions; every non-NULL row and every row of the other side
carries salt 0, so matches are unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NULL_KEY_SALTS = 64


def left_join_spreading_nulls(left: DataFrame, right: DataFrame, key: str,
                              salts: int = NULL_KEY_SALTS) -> DataFrame:
    """``left`` LEFT JOIN ``right`` USING (``key``): the left columns, then
    the right side's other columns."""
    salt = F.when(F.col(key).isNull(), F.pmod(F.monotonically_increasing_id(), F.lit(salts)))
    salted = left.withColumn("_salt", F.coalesce(salt, F.lit(0).cast("long")))
    others = [c for c in right.columns if c != key]
    keyed = right.select(F.col(key).alias("_right_key"), F.lit(0).cast("long").alias("_right_salt"),
                         *others)
    cond = (salted[key] == keyed["_right_key"]) & (salted["_salt"] == keyed["_right_salt"])
    return salted.join(keyed, cond, "left").select(*left.columns, *others)
