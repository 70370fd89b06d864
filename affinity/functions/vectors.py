"""Vector math as native column expressions over ``array<double>`` columns.

Spark has no built-in dot product or cosine, so they are written with higher-order array functions.
Every function here is a Column expression evaluated in the JVM; there is no Python in the row path.
Float arrays are widened to double before any product so that scores are computed in double precision.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_double_array(v: Column | str) -> Column:
    """Widen an array of floats (or any numbers) to ``array<double>``."""
    return _col(v).cast("array<double>")


def dot(a: Column | str, b: Column | str) -> Column:
    """Dot product of two numeric arrays; arrays of unequal length raise an error."""
    a, b = as_double_array(a), as_double_array(b)
    checked = F.when(
        F.size(a) == F.size(b), F.zip_with(a, b, lambda x, y: x * y)
    ).otherwise(F.raise_error(F.lit("dot product of vectors with different lengths")))
    return F.aggregate(checked, F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def l2_norm(v: Column | str) -> Column:
    """Euclidean length of a numeric array, in double precision."""
    v = as_double_array(v)
    return F.sqrt(F.aggregate(v, F.lit(0.0).cast("double"), lambda acc, x: acc + x * x))


def is_zero_vector(v: Column | str) -> Column:
    """True when every element is zero (the cosine of such a vector is undefined)."""
    return F.coalesce(F.forall(as_double_array(v), lambda x: x == 0.0), F.lit(True))


def cosine(a: Column | str, b: Column | str) -> Column:
    """Cosine similarity; NULL when either vector has zero length (instead of NaN or an error)."""
    denom = l2_norm(a) * l2_norm(b)
    return F.try_divide(dot(a, b), F.when(denom > 0, denom))


def round_score(score: Column | str, decimals: int | None = 4) -> Column:
    """Round half up (away from zero) to ``decimals`` places; ``-0.0`` becomes ``0.0``."""
    s = _col(score)
    if decimals is None:
        return s
    # Adding 0.0 turns a negative zero into a positive one.
    return F.round(s, decimals) + F.lit(0.0)
