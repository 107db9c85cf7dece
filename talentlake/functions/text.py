"""Text normalisation for matching names across records."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _make_name_key():
    """The key function and its vectorised form, defined locally so that the
    UDF is shipped to Python workers by value and needs no installed package
    there."""
    import unicodedata

    def key_of(name):
        """NFC form, trimmed, white-space runs collapsed to one space, lower-cased."""
        if name is None:
            return None
        return " ".join(unicodedata.normalize("NFC", name).split()).lower()

    def keys(names: pd.Series) -> pd.Series:
        return names.map(key_of, na_action="ignore")

    return key_of, keys


name_key_value, _name_keys = _make_name_key()

# Spark has no Unicode normalisation built in, so this one small step runs in
# Python over Arrow batches; grouping and counting stay in Spark.
name_key = F.pandas_udf(_name_keys, StringType())
