"""A table that grows by whole loads, each of them complete or absent.

A load writes its rows to a folder of its own, then one ledger file that names
the folder and the delivered files it came from. The ledger file appears at
once, so readers see a load whole or not at all, and a load that was stopped
leaves nothing but a folder that no reader opens. The ledger also tells which
files were loaded before.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrate.sources.storage import join_path, path_exists

LEDGER = "load_no int, folder string, file_name string"


def ledger(spark: SparkSession, table: str) -> DataFrame:
    """Every loaded file: load_no, folder, file_name. Empty for a table without loads."""
    path = join_path(table, "ledger")
    return spark.read.schema(LEDGER).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], LEDGER)


def loads(spark: SparkSession, table: str) -> list[tuple[int, str]]:
    """Number and folder of every finished load, in order."""
    rows = ledger(spark, table).select("load_no", "folder").distinct().collect()
    return sorted((row.load_no, join_path(table, row.folder)) for row in rows)


def not_loaded(spark: SparkSession, table: str, names: list[str]) -> list[str]:
    """Those of the delivered file names that no load has taken yet."""
    offered = spark.createDataFrame([(name,) for name in sorted(set(names))], "file_name string")
    return sorted(row.file_name for row in offered.join(ledger(spark, table), "file_name", "left_anti").collect())


def add_load(spark: SparkSession, table: str, names: list[str], tables: dict[str, DataFrame]) -> int:
    """Write ``tables`` as one load of the named files; returns the load's number."""
    number = max((n for n, _ in loads(spark, table)), default=0) + 1
    folder = join_path("loads", uuid.uuid4().hex)
    for name, rows in tables.items():
        rows.write.parquet(join_path(table, folder, name))
    entries = spark.createDataFrame([(number, folder, name) for name in names], LEDGER)
    entries.coalesce(1).write.mode("append").parquet(join_path(table, "ledger"))
    return number
