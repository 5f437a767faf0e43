"""Vectors as rows of Spark tables and as numpy matrices inside tasks."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector is there, not empty, and has only finite components."""
    return F.coalesce((F.size(vector) > 0) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def matrix(column: pd.Series, dtype: str = "float64") -> np.ndarray:
    """The arrays of a column as the rows of a matrix."""
    return np.array(column.tolist(), dtype)
