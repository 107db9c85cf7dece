"""Lookup of the job status code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

# Job status codes and their labels: 10 and 7 are open, -1 is closed; any
# other code has no label.
STATUS_LABELS = {"10": "Open", "7": "Open", "-1": "Closed"}


def decode_status(c: str | Column, data_type=None) -> Column:
    """'Open' for codes 10 and 7, 'Closed' for -1, NULL otherwise.

    Codes are matched as text; a trailing ``.0`` (a code that went through a
    floating-point column) is dropped first, so ``10.0`` decodes like ``10``.
    """
    c = F.col(c) if isinstance(c, str) else c
    if isinstance(data_type, NumericType) and data_type.typeName() in ("long", "integer", "short", "byte"):
        text = c.cast("string")
    else:
        text = F.regexp_replace(F.trim(c.cast("string")), r"\.0+$", "")
    expr = None
    for code, label in STATUS_LABELS.items():
        expr = F.when(text == code, label) if expr is None else expr.when(text == code, label)
    return expr
