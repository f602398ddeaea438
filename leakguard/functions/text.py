"""Text normalisation used to compare dirty category values."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Leading or trailing Unicode white space ((?U) makes \s Unicode-aware in Java regex).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_space(col: Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def normalized(col: Column) -> Column:
    """Trimmed, lower-cased value: the key under which spelling variants are compared."""
    return F.lower(strip_space(col))


def fold_text(value: str | None) -> str | None:
    """Lower case, canonical decomposition, combining marks dropped ('Émail' -> 'email')."""
    if value is None:
        return None
    decomposed = unicodedata.normalize("NFD", value.lower())
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


def folded(col: Column) -> Column:
    """Case- and accent-insensitive folding of a text column (see ``fold_text``).

    Spark has no accent-stripping function, so this is an Arrow-batched pandas UDF.
    Callers apply it after an aggregation has reduced the column to its distinct
    values, so only a handful of strings ever reach Python. The UDF is built here
    as a closure so that it ships to the Python workers by value.
    """

    @F.pandas_udf(StringType())
    def fold_series(values: pd.Series) -> pd.Series:
        def fold(value):
            decomposed = unicodedata.normalize("NFD", value.lower())
            return "".join(ch for ch in decomposed if not unicodedata.combining(ch))

        return values.map(fold, na_action="ignore")

    return fold_series(col)
