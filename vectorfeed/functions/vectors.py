"""Vector expressions over ``ARRAY<FLOAT|DOUBLE>`` columns, evaluated in the JVM.

These are the per-pair forms.  Bulk scoring (many questions against many
stored vectors) uses the blocked NumPy kernel in ``operators.search``, which
multiplies whole blocks at once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(a: Column, b: Column) -> Column:
    """Dot product in double precision; NULL when the widths differ."""
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    total = F.aggregate(products, F.lit(0.0).cast("double"), lambda acc, p: acc + p)
    return F.when(F.size(a) == F.size(b), total)


def norm(a: Column) -> Column:
    """Euclidean length in double precision."""
    return F.sqrt(F.aggregate(a, F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double") * x.cast("double")))


def cosine_similarity(a: Column, b: Column) -> Column:
    """Dot product over the product of lengths; NULL for a zero vector or unequal widths."""
    return F.try_divide(dot(a, b), norm(a) * norm(b))


def has_bad_element(a: Column) -> Column:
    """True when an element is NULL, NaN or infinite."""
    return F.exists(a, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))


def is_all_zero(a: Column) -> Column:
    """True when every element is zero."""
    return F.forall(a, lambda x: x == 0)


def vector_problem(a: Column, dim: int) -> Column:
    """'bad_dimension', 'bad_vector' or NULL for a usable vector of width ``dim``."""
    return (
        F.when(a.isNull() | (F.size(a) != dim), F.lit("bad_dimension"))
        .when(has_bad_element(a) | is_all_zero(a), F.lit("bad_vector"))
    )


def _batched_cosine(a, b):
    import numpy as np
    import pandas as pd

    out = np.full(len(a), np.nan)
    widths_a = a.map(lambda v: -1 if v is None else len(v)).to_numpy()
    widths_b = b.map(lambda v: -1 if v is None else len(v)).to_numpy()
    for width in np.unique(widths_a[(widths_a == widths_b) & (widths_a > 0)]):
        rows = np.nonzero((widths_a == width) & (widths_b == width))[0]
        left = np.stack(a.iloc[rows].to_numpy()).astype(np.float64)
        right = np.stack(b.iloc[rows].to_numpy()).astype(np.float64)
        norms = np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1)
        dots = np.einsum("ij,ij->i", left, right)
        with np.errstate(divide="ignore", invalid="ignore"):
            out[rows] = np.where(norms > 0, dots / norms, np.nan)
    return pd.Series(out).where(~np.isnan(out), None)


def cosine_similarity_batched(a: Column, b: Column) -> Column:
    """``cosine_similarity`` computed on Arrow batches with NumPy.

    Same result as the expression (NULL for a zero vector or unequal
    widths), much faster for wide vectors: the expression runs its lambdas
    interpreted, one element at a time.
    """
    from pyspark.sql import types as T

    udf = F.pandas_udf(_batched_cosine, T.DoubleType())
    return udf(a, b)
