"""Jobs over the stored policy table: label, eligibility, split and summaries.

Each job takes a Spark session and the folder holding the stored tables, and
returns a lazy DataFrame. See :mod:`claimrate.sources.tables` for the layout.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrate.config import DEFAULT_COLUMNS, POLICY_COLUMN_NAMES
from claimrate.operators import eligibility, profiles
from claimrate.operators.split import assign_parts, rank_split
from claimrate.sources import tables
from claimrate.sources.policy_table import project_schema
from claimrate.sources.storage import join_path, scratch_root

COLS = DEFAULT_COLUMNS


def policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored policy table with its 12 declared columns."""
    return project_schema(tables.policy_records(spark, data_dir))


def eligible(spark: SparkSession, data_dir: str) -> DataFrame:
    return eligibility.eligible_policies(policies(spark, data_dir))


def split_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible rows with ``is_test`` and ``fold``, stored."""
    return assign_parts(eligible(spark, data_dir))


def claim_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every policy row with its claims per year at risk (NULL for zero or NULL exposure)."""
    return profiles.with_label(policies(spark, data_dir)).select(COLS.key, COLS.claims, COLS.exposure, COLS.label)


def select_features_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """The key, the ten candidate model columns and the label of each eligible row."""
    return profiles.features_and_target(eligible(spark, data_dir))


def extract_exposure_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible rows with exposure moved from the features to the row weight."""
    return profiles.extract_weight(eligible(spark, data_dir))


def duplicate_policy_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policy numbers on two or more rows, and whether their rows disagree."""
    return eligibility.duplicate_keys(policies(spark, data_dir))


def training_row_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows break each training precondition."""
    return eligibility.row_checks(policies(spark, data_dir))


def quarantine_policy_rows(
    spark: SparkSession,
    data_dir: str,
    clean_path: str | None = None,
    set_aside_path: str | None = None,
) -> DataFrame:
    """Write the eligible rows and the set-aside rows (with reasons); return the latter.

    Rows are classified once and persisted, then both tables are written from
    that one classification, so every input row lands in exactly one of them.
    Without paths, both go to a new folder under the session's checkpoint folder.
    """
    if clean_path is None or set_aside_path is None:
        run = join_path(scratch_root(spark), "quarantine", uuid.uuid4().hex)
        clean_path = clean_path or join_path(run, "eligible")
        set_aside_path = set_aside_path or join_path(run, "set_aside")
    classified = eligibility.classify_rows(policies(spark, data_dir)).checkpoint(eager=True)
    classified.where(F.col("reason").isNull()).select(*POLICY_COLUMN_NAMES).write.mode("errorifexists").parquet(
        clean_path
    )
    classified.where(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(set_aside_path)
    return spark.read.parquet(set_aside_path)


def portfolio_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policies, claims, years at risk and claim frequency of the eligible portfolio."""
    return profiles.portfolio_totals(eligible(spark, data_dir))


def level_exposure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed claims per year for each level of each model input."""
    return profiles.level_profile(eligible(spark, data_dir))


def exposure_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible policies aggregated into cells of equal model inputs."""
    return profiles.exposure_cells(eligible(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each eligible policy's rank and whether it is held out for testing."""
    return rank_split(eligible(spark, data_dir).select(COLS.key)).select(COLS.key, "split_rank", "is_test")


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training policy's cross-validation fold (1 to 5)."""
    return split_policies(spark, data_dir).where(~F.col("is_test")).select(COLS.key, "fold")


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, claims and exposure of the training and test sets."""
    return profiles.split_summary(split_policies(spark, data_dir))


def fold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, claims and exposure of each cross-validation fold."""
    return profiles.fold_summary(split_policies(spark, data_dir))
