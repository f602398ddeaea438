"""Helpers for columns of vectors: which are usable, and as matrices inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from leakguard.llm.batches import ragged


def all_finite(vector: Column) -> Column:
    """Vectors that are not null and hold neither nulls nor infinite or undefined components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of doubles; shorter ones are filled up with zeros."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    if len(values) == len(column) * width:
        return values.reshape(len(column), width)
    out = np.zeros((len(column), width))
    out[ragged(sizes)] = values
    return out
