"""Jobs that bring policies in: CSV deliveries, the policy store, scoring requests."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimrate.config import DEFAULT_COLUMNS, POLICY_COLUMN_NAMES, POLICY_SCHEMA
from claimrate.operators.eligibility import good_label_and_weight
from claimrate.sources import tables
from claimrate.sources.loads import add_load, ledger, loads, not_loaded
from claimrate.sources.policy_csv import (
    file_headers,
    header_report,
    parse_policy_lines,
    project_policy_records,
    read_csv_files_as_lines,
    require_declared_columns,
    typed_records,
)
from claimrate.sources.policy_table import MissingColumnError, project_schema, write_new_table, write_table_once
from claimrate.sources.requests import duplicate_deliveries, request_frame
from claimrate.sources.storage import cut_lineage, is_committed, join_path, list_files, scratch_root


def policy_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered CSV record, fields bound by header name, values as text."""
    return parse_policy_lines(tables.policy_csv_lines(spark, data_dir))


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivered file's header compared with the 12 declared policy columns."""
    return header_report(tables.policy_csv_lines(spark, data_dir))


def policy_schema_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parsed CSV records reduced to the 12 declared columns and types.

    A file whose header lacks a declared column fails the job, naming the
    file and the column, before any row is produced.
    """
    lines = tables.policy_csv_lines(spark, data_dir)
    headers = file_headers(lines)
    require_declared_columns(lines, headers=headers)
    return project_policy_records(parse_policy_lines(lines, headers=headers))


def ingest_csv_lines(spark: SparkSession, lines: DataFrame, target: str) -> DataFrame:
    """Load all delivered files into ``target`` once; later runs leave it untouched.

    Headers are checked first, so a bad file fails the run before anything is
    written. The write commits atomically (Spark's ``_SUCCESS`` marker); a run
    stopped before its commit leaves no committed table and the next run
    loads everything again, so no row appears twice.
    """
    if not is_committed(spark, target):
        headers = file_headers(lines)
        require_declared_columns(lines, headers=headers)
        write_table_once(project_policy_records(parse_policy_lines(lines, headers=headers)), target)
    return spark.read.parquet(target)


def ingest_policy_csv_if_absent(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The policy store after a load-once ingest of ``data_dir``'s delivered files.

    Without a target, the store is a table under the session's checkpoint
    folder named for the data folder, so reruns over the same folder find it.
    """
    if target is None:
        tag = hashlib.sha256(data_dir.encode()).hexdigest()[:12]
        target = join_path(scratch_root(spark), "tables", f"policies_{tag}")
    return ingest_csv_lines(spark, tables.policy_csv_lines(spark, data_dir), target)


def load_new_csv_files(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Append the records of all CSV files in ``folder`` that ``table`` doesn't hold yet, and return the table.

    All new files are loaded together or none: a file that lacks a declared
    column, or holds text where a number belongs, fails the run with its name,
    and a run that was stopped can be repeated. Files are known by their names.
    Returns file_name, load_no (which run brought the record) and the 12 policy
    columns; a record sent again in a later file is a row again.
    """
    files = {path.rsplit("/", 1)[-1]: path for path in list_files(spark, folder)}
    names = not_loaded(spark, table, list(files))
    if names:
        lines = read_csv_files_as_lines(spark, [files[name] for name in names])
        headers = file_headers(lines)
        require_declared_columns(lines, headers=headers)
        empty = set(names) - {row.file_name for row in headers.select("file_name").collect()}
        if empty:
            raise MissingColumnError(f"CSV file without a header: {', '.join(sorted(empty))}")
        records = parse_policy_lines(lines, POLICY_COLUMN_NAMES, headers)
        add_load(spark, table, names, {"records": typed_records(records)})
    parts = [join_path(path, "records") for _, path in loads(spark, table)]
    schema = T.StructType([T.StructField("file_name", T.StringType()), *POLICY_SCHEMA.fields])
    rows = spark.read.schema(schema).parquet(*parts) if parts else spark.createDataFrame([], schema)
    return rows.join(ledger(spark, table), "file_name").select("file_name", "load_no", *POLICY_COLUMN_NAMES)


def merge_versions(records: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """The policy table after merging delivered files into it by policy number, in order of their names.

    ``records`` has file_name, line_no and the 12 policy columns. Of a policy's
    records in one file the last line counts; it replaces the policy's whole row.
    ``current`` is the table before, from earlier files. Returns one row per
    policy: the 12 columns, first_file, last_file and n_changes (how often a
    merge changed the row). Records without a policy number are left out.
    """
    key = DEFAULT_COLUMNS.key
    others = F.struct(*[c for c in POLICY_COLUMN_NAMES if c != key])
    sent = records.where(F.col(key).isNotNull()).groupBy(key, "file_name").agg(F.max_by(others, "line_no").alias("_row"))
    versions = sent.select(key, F.lit(1).alias("_turn"), F.col("file_name").alias("_first"), F.col("file_name").alias("_last"), F.lit(0).cast("long").alias("_before"), "_row")
    if current is not None:
        before = current.select(key, F.lit(0).alias("_turn"), F.col("first_file").alias("_first"), F.col("last_file").alias("_last"), F.col("n_changes").alias("_before"), others.alias("_row"))
        versions = versions.unionByName(before)
    order = F.struct("_turn", "_last")
    previous = F.lag("_row").over(Window.partitionBy(key).orderBy("_turn", "_last"))
    changed = (previous.isNotNull() & ~previous.eqNullSafe(F.col("_row"))).cast("long")
    merged = versions.withColumn("_changed", changed).groupBy(key).agg(
        F.max_by("_row", order).alias("_row"), F.min_by("_first", order).alias("first_file"), F.max_by("_last", order).alias("last_file"),
        (F.sum("_before") + F.sum("_changed")).alias("n_changes"),
    )
    return merged.select(key, "_row.*", "first_file", "last_file", "n_changes").select(*POLICY_COLUMN_NAMES, "first_file", "last_file", "n_changes")


def merge_deliveries(spark: SparkSession, lines: DataFrame, table: str) -> DataFrame:
    """Merge all delivered files that ``table`` hasn't taken yet, and return the table.

    Each run writes the table anew beside the earlier version, which stays what
    readers see until the new one is complete; so every file is applied in full
    or not at all, and none twice. Records without a policy number are kept
    apart, in the load's folder ``set_aside``.
    """
    headers = file_headers(lines)
    names = not_loaded(spark, table, [row.file_name for row in headers.select("file_name").collect()])
    versions = loads(spark, table)
    current = spark.read.parquet(join_path(versions[-1][1], "policies")) if versions else None
    if versions and not names:
        return current
    headers = headers.join(spark.createDataFrame([(name,) for name in names], "file_name string"), "file_name")
    require_declared_columns(lines, headers=headers)
    place = [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
    records = cut_lineage(project_schema(parse_policy_lines(lines, headers=headers), T.StructType(place + POLICY_SCHEMA.fields)))
    merged = merge_versions(records, current)
    if not names:
        return merged
    nameless = records.where(F.col(DEFAULT_COLUMNS.key).isNull())
    add_load(spark, table, names, {"policies": merged, "set_aside": nameless})
    return spark.read.parquet(join_path(loads(spark, table)[-1][1], "policies"))


def merge_policy_deliveries(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Every delivered policy once, with its latest row; without a table to keep current, a new one is made."""
    table = table or join_path(scratch_root(spark), "tables", f"current_policies_{uuid.uuid4().hex}")
    return merge_deliveries(spark, tables.policy_csv_lines(spark, data_dir), table)


def reconcile_deliveries(lines: DataFrame) -> DataFrame:
    """Per delivered file: records, records of policies sent before, and records that may not train.

    Files count as delivered in code-point order of their names. The records of
    all files together are checked as one policy table: of exact repeats only
    the earliest may train, and of a policy with differing records none. A
    record without a policy number is never sent before nor in conflict.
    """
    key = DEFAULT_COLUMNS.key
    place = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())])
    headers = file_headers(lines)
    records = cut_lineage(project_schema(parse_policy_lines(lines, headers=headers), T.StructType(place.fields + POLICY_SCHEMA.fields)))

    sent = records.where(F.col(key).isNotNull()).groupBy(key, "file_name").agg(F.count(F.lit(1)).alias("n"))
    earliest = sent.groupBy(key).agg(F.min("file_name").alias("_earliest"))
    again = sent.join(earliest, key).where(F.col("file_name") > F.col("_earliest"))

    versions = records.groupBy(*POLICY_COLUMN_NAMES).agg(F.min(F.struct("file_name", "line_no")).alias("_at"))
    versions = versions.select(key, "_at.file_name", good_label_and_weight().alias("_good"))
    single = versions.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.min("file_name").alias("file_name"), (F.min("_good") & (F.count(F.lit(1)) == 1)).alias("_good")
    )
    fit = single.unionByName(versions.where(F.col(key).isNull())).where("_good")

    def per_file(rows: DataFrame, count: F.Column, name: str) -> DataFrame:
        return rows.groupBy("file_name").agg(count.alias(name))

    counted = headers.select("file_name")
    counted = counted.join(per_file(records, F.count(F.lit(1)), "_records"), "file_name", "left")
    counted = counted.join(per_file(again, F.sum("n"), "_again"), "file_name", "left")
    counted = counted.join(per_file(fit, F.count(F.lit(1)), "_fit"), "file_name", "left").na.fill(0)
    return counted.select(
        "file_name",
        F.col("_records").alias("n_records"),
        F.col("_again").alias("n_already_sent"),
        (F.col("_records") - F.col("_fit")).alias("n_set_aside"),
    )


def csv_delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each delivered CSV file brought: new records, repeats and records set aside."""
    return reconcile_deliveries(tables.policy_csv_lines(spark, data_dir))


def policy_table_write(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Store the policy table as a new table and read it back; an existing table is an error."""
    target = target or join_path(scratch_root(spark), "tables", f"policy_copy_{uuid.uuid4().hex}")
    write_new_table(project_schema(tables.policy_records(spark, data_dir)), target)
    return spark.read.parquet(target)


def policy_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of the stored policy table with its 12 declared columns."""
    return project_schema(tables.policy_records(spark, data_dir))


def request_records_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged scoring requests as a scoring frame: one row per request, nine attributes."""
    return request_frame(tables.score_requests(spark, data_dir))


def request_duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests received more than once and how far apart their receipts were."""
    return duplicate_deliveries(tables.score_requests(spark, data_dir))
