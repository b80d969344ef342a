"""Portfolio summaries: totals, per-level and per-cell claim frequencies, set sizes.

Each is an aggregate that combines map-side; cells and levels are grouped
with NULL as a value of its own and strings compared exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimrate.config import CANDIDATE_FEATURES, DEFAULT_COLUMNS, PolicyColumns
from claimrate.functions.expressions import claim_frequency


def _rate_aggs(cols: PolicyColumns):
    return [
        F.count(F.lit(1)).cast("bigint").alias("n_policies"),
        F.sum(cols.claims).cast("bigint").alias("claims"),
        F.sum(F.col(cols.exposure).cast("double")).alias("exposure"),
    ]


def _with_rate(df: DataFrame) -> DataFrame:
    return df.withColumn("rate", claim_frequency("claims", "exposure"))


def portfolio_totals(eligible: DataFrame, cols: PolicyColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Policies, claims, years at risk and overall claims per year."""
    return eligible.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_policies"),
        F.coalesce(F.sum(cols.claims), F.lit(0)).cast("bigint").alias("total_claims"),
        F.coalesce(F.sum(F.col(cols.exposure).cast("double")), F.lit(0.0)).alias("total_exposure"),
        claim_frequency(F.sum(cols.claims), F.sum(cols.exposure)).alias("claim_frequency"),
    )


def level_profile(eligible: DataFrame, cols: PolicyColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Observed frequency for each level of each categorical input."""
    feats = cols.categoricals
    stack = ", ".join(f"'{f}', cast(`{f}` as string)" for f in feats)
    long = eligible.selectExpr(
        f"stack({len(feats)}, {stack}) as (feature, level)", f"`{cols.claims}`", f"`{cols.exposure}`"
    )
    return _with_rate(long.groupBy("feature", "level").agg(*_rate_aggs(cols)))


def exposure_cells(eligible: DataFrame, cols: PolicyColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Claims and exposure per cell of equal model inputs."""
    return _with_rate(eligible.groupBy(*cols.categoricals).agg(*_rate_aggs(cols)))


def split_summary(split: DataFrame, cols: PolicyColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Size, claims and exposure of the training and test sets."""
    tagged = split.withColumn("split", F.when(F.col("is_test"), F.lit("test")).otherwise(F.lit("train")))
    return _with_rate(tagged.groupBy("split").agg(*_rate_aggs(cols)))


def fold_summary(split: DataFrame, cols: PolicyColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Size, claims and exposure of each cross-validation fold."""
    return _with_rate(split.where(~F.col("is_test")).groupBy("fold").agg(*_rate_aggs(cols)))


def with_label(df: DataFrame, cols: PolicyColumns = DEFAULT_COLUMNS) -> DataFrame:
    """``df`` with the label: claims per year at risk."""
    return df.withColumn(cols.label, claim_frequency(cols.claims, cols.exposure))


def features_and_target(
    eligible: DataFrame,
    cols: PolicyColumns = DEFAULT_COLUMNS,
    features: tuple[str, ...] = CANDIDATE_FEATURES,
) -> DataFrame:
    """The key, the candidate model columns and the label."""
    return with_label(eligible, cols).select(cols.key, *features, cols.label)


def extract_weight(
    eligible: DataFrame,
    cols: PolicyColumns = DEFAULT_COLUMNS,
    features: tuple[str, ...] = CANDIDATE_FEATURES,
) -> DataFrame:
    """Exposure becomes the row weight and leaves the candidate features."""
    rest = [f for f in features if f != cols.exposure]
    return with_label(eligible, cols).select(
        cols.key, *rest, F.col(cols.exposure).alias(cols.weight), cols.label
    )
