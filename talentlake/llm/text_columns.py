"""Words and n-grams of a text column by built-in functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = "\t\n\x0b\f\r"


def replaced(text: Column, characters: str, by: str) -> Column:
    """``text`` with each of ``characters`` replaced; ``by`` may hold the character as ``{}``."""
    for c in characters:
        text = F.replace(text, F.lit(c), F.lit(by.format(c)))
    return text


def words(text: Column) -> Column:
    """Runs of characters between white space."""
    return F.array_remove(F.split(replaced(text, SPACES, " "), " "), "")


def paired(values: Column, other: Column, gap: int) -> Column:
    """A hash of each element of ``values`` and the element ``gap`` places on in ``other``."""
    size = F.greatest(F.size(other) - gap, F.lit(0))
    return F.zip_with(F.slice(values, F.lit(1), size), F.slice(other, F.lit(gap + 1), size), lambda a, b: F.xxhash64(a, b))
