"""Coefficient of determination, weighted and unweighted, as DataFrame aggregates.

The weighted score is ``1 - sum(w (y - p)^2) / sum(w (y - ybar_w)^2)`` with
``ybar_w = sum(w y) / sum(w)``. Spark's ``RegressionEvaluator`` scales the
weighted denominator differently, so the score is written out here. When every
label is equal the score is 1.0 for a perfect fit and 0.0 otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def r2_frame(
    df: DataFrame,
    label: str | Column,
    prediction: str | Column,
    weight: str | Column | None = None,
) -> DataFrame:
    """One row: ``n``, ``total_weight`` and ``r2`` over the rows of ``df``.

    The weighted mean is a scalar subquery, so the centred sum is taken around
    the exact mean (two passes, no cancellation) without a join.
    """
    y = _col(label).cast("double")
    p = _col(prediction).cast("double")
    w = F.lit(1.0) if weight is None else _col(weight).cast("double")
    ybar = df.agg((F.sum(w * y) / F.sum(w)).alias("ybar")).scalar()
    stats = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(w).alias("total_weight"),
        F.sum(w * (y - p) * (y - p)).alias("sse"),
        F.sum(w * (y - ybar) * (y - ybar)).alias("sst"),
        F.min(y).alias("y_min"),
        F.max(y).alias("y_max"),
        F.max(F.abs(y - p)).alias("max_abs_err"),
    )
    return stats.select(
        F.col("n").cast("bigint").alias("n"),
        F.col("total_weight"),
        r2_from_sums("n", "sse", "sst", "y_min", "y_max", "max_abs_err").alias("r2"),
    )


def r2_from_sums(n: str, sse: str, sst: str, y_min: str, y_max: str, max_abs_err: str) -> Column:
    """R^2 from the sufficient sums, with the constant-label rule."""
    return (
        F.when(F.col(n) == 0, F.lit(None).cast("double"))
        .when(
            F.col(y_min) == F.col(y_max),
            F.when(F.col(max_abs_err) == 0, F.lit(1.0)).otherwise(F.lit(0.0)),
        )
        .otherwise(F.lit(1.0) - F.col(sse) / F.col(sst))
    )
