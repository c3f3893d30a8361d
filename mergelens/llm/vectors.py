"""Vectors as whole numbers, so that scores and distances are exact and don't depend on the order of summation."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Components count in steps of 1 / SCALE.
SCALE = 256
#: Sums of products below this are exact in double precision.
EXACT = 2**53


def finite_vectors(rows: DataFrame, vector_col: str) -> DataFrame:
    """The rows whose vector has components, all of them finite numbers."""
    def finite(x: Column) -> Column:
        return x.isNotNull() & (F.abs(x.cast("double")) < F.lit(float("inf")))  # NaN counts as the largest number

    vector = F.col(f"`{vector_col}`")
    return rows.where(F.coalesce((F.size(vector) > 0) & F.forall(vector, finite), F.lit(False)))


def whole_components(vector_col: str) -> Column:
    """Each component x as the integer floor(256 * x). A component outside the range of an int ends the job."""
    return F.transform(F.col(f"`{vector_col}`"), lambda x: F.floor(x.cast("double") * SCALE).cast("int"))


def matrix(column: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Arrays of equal length as the rows of a matrix of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    found = column.flatten().to_numpy().reshape(-1, dimensions).astype(float)
    if len(found) and 4 * dimensions * np.abs(found).max() ** 2 >= EXACT:
        raise ValueError("the vectors' components are too large for exact distances")
    return found
