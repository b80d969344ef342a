"""The stored policy table: scan, projection to the declared schema, guarded writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimrate.config import POLICY_SCHEMA
from claimrate.sources.storage import is_committed, path_exists


class MissingColumnError(ValueError):
    """A declared column is absent from the input."""


class TableExistsError(RuntimeError):
    """The target table already exists and must not be replaced."""


def project_schema(df: DataFrame, schema: T.StructType = POLICY_SCHEMA) -> DataFrame:
    """Keep exactly the declared columns, in declared order, cast to declared types.

    Extra columns are ignored; a missing declared column is an error. Integer
    columns read from text go through a decimal first, so ``3.0`` gives 3 and
    ``6.00000006008e+11`` gives 600000006008.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingColumnError(f"missing declared column(s): {', '.join(missing)}")
    return df.select(*[_cast_field(df, f) for f in schema.fields])


def _cast_field(df: DataFrame, field: T.StructField):
    source_type = df.schema[field.name].dataType
    c = F.col(field.name)
    if isinstance(source_type, T.StringType) and isinstance(field.dataType, T.IntegralType):
        c = c.cast("decimal(38,10)")
    return c.cast(field.dataType).alias(field.name)


def scan_policy_table(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    """Every row of the stored policy table with its 12 declared columns.

    ``source`` is a catalog table name or a path in format ``fmt``.
    """
    if fmt == "table" or (fmt != "parquet" and spark.catalog.tableExists(source)):
        df = spark.table(source)
    else:
        df = spark.read.format(fmt).load(source)
    return project_schema(df)


def write_new_table(df: DataFrame, target: str, as_catalog_table: bool = False) -> None:
    """Store ``df`` as a new table; refuse when it already exists.

    A path target counts as existing when anything is there, committed or not,
    so a half-written earlier attempt is never silently replaced.
    """
    spark = df.sparkSession
    if as_catalog_table:
        if spark.catalog.tableExists(target):
            raise TableExistsError(f"table already exists: {target}")
        df.write.mode("errorifexists").saveAsTable(target)
        return
    if path_exists(spark, target):
        raise TableExistsError(f"table already exists: {target}")
    df.write.mode("errorifexists").parquet(target)


def write_table_once(df: DataFrame, target: str) -> bool:
    """Write ``df`` to ``target`` unless a committed table is already there.

    Returns True when this call wrote the table. A folder left by a stopped
    earlier attempt has no commit marker; it is replaced by a full load, so a
    restart never doubles rows.
    """
    spark = df.sparkSession
    if is_committed(spark, target):
        return False
    df.write.mode("overwrite").parquet(target)
    return True
