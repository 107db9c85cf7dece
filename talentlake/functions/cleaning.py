"""Null-token clean-up of text columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

# Text values that the source writes for a missing value. Matched exactly:
# case-sensitive and untrimmed, so 'NaN', 'none' and ' ' are kept.
NULL_TOKENS = ("", "nan", "None")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_token_to_null(c: str | Column, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """The value, or NULL when it is exactly one of ``tokens``."""
    c = _col(c)
    return F.when(~c.isin(*tokens), c)


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def normalize_nulls(df: DataFrame, tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """Turn the null tokens into NULL in every text column, in one projection."""
    text = set(string_columns(df))
    return df.select(*[
        null_token_to_null(f.name, tokens).alias(f.name) if f.name in text else F.col(f.name)
        for f in df.schema.fields
    ])


def is_near_null_token(c: str | Column) -> Column:
    """True for values that look like a null token after trimming white space
    and lower-casing (for example 'NaN', 'none', ' ', 'None ') but are not one
    of the exact tokens the clean-up removes."""
    c = _col(c)
    folded = F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))
    return folded.isin("", "nan", "none") & ~c.isin(*NULL_TOKENS)


def stringify(c: str | Column, data_type=None) -> Column:
    """Text form of a value: nested values (arrays, maps, structs) as JSON,
    everything else by cast."""
    c = _col(c)
    if isinstance(data_type, (ArrayType, MapType, StructType)):
        return F.to_json(c)
    return c.cast("string")
