"""Locations of the stored tables inside a data folder.

A data folder holds one Parquet table per name: ``policy_records`` (the stored
policy table), ``policy_csv_lines`` (raw delivered CSV files, one row per
physical line) and ``score_requests`` (logged scoring requests).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimrate.sources.storage import join_path


def table_path(data_dir: str, name: str) -> str:
    return join_path(data_dir, f"{name}.parquet")


def policy_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "policy_records"))


def policy_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "policy_csv_lines"))


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "score_requests"))
