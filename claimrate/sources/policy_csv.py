"""Delivered policy CSV files, held as one row per physical line.

A lines table has ``file_name``, ``line_no`` (1-based within the file) and
``line`` (the text without its line break). Each file's first line is its
header; fields bind to columns by header name, so files with different column
orders, or with a leading unnamed index column, parse alike. Parsing uses
Spark's own CSV reader (``from_csv``) line by line: comma separated, ``"``
quotes, ``""`` for a quote inside quotes. No field spans lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimrate.config import POLICY_COLUMN_NAMES, POLICY_SCHEMA
from claimrate.sources.policy_table import MissingColumnError, project_schema
from claimrate.sources.storage import cut_lineage

# Field texts that mean "missing", as the common CSV readers treat them.
NULL_TOKENS = (
    "",
    "NA",
    "NaN",
    "NULL",
    "n/a",
    "N/A",
    "nan",
    "null",
    "None",
    "#N/A",
    "<NA>",
    "-nan",
    "-NaN",
    "#NA",
)

_CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}

EXTRA_CSV_COLUMNS = ("Notes",)


def _fields_schema(width: int) -> str:
    return T.StructType([T.StructField(f"f{i}", T.StringType()) for i in range(width)]).simpleString()


def split_fields(line: Column, width: int) -> Column:
    """The line's fields as an array of unquoted texts (NULL past the last field)."""
    parsed = F.from_csv(line, _fields_schema(width), _CSV_OPTIONS)
    return F.array(*[parsed[f"f{i}"] for i in range(width)])


def _is_blank(line: Column) -> Column:
    return F.trim(line) == ""


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: ``file_name``, ``header_line_no`` and ``header`` names.

    The header is the file's line with the smallest ``line_no``. Names keep
    case and white space; an empty name (the unnamed index column) is "". The
    table is computed at once, so that it always shows the files of this call.
    """
    first = cut_lineage(lines.groupBy("file_name").agg(F.min(F.struct("line_no", "line")).alias("h")))
    # No header has more fields than commas and one.
    width = first.agg(F.max(F.size(F.split("h.line", ",")))).collect()[0][0] or 1
    parsed = split_fields(F.col("h.line"), width)
    # The parser returns a fixed-width array; the header ends at its last named field.
    n_fields = F.array_max(F.transform(parsed, lambda x, i: F.when(x.isNotNull(), i + 1)))
    names = F.transform(parsed, lambda x: F.coalesce(x, F.lit("")))
    return first.select(
        "file_name",
        F.col("h.line_no").alias("header_line_no"),
        F.slice(names, 1, F.coalesce(n_fields, F.lit(0))).alias("header"),
    )


def parse_policy_lines(
    lines: DataFrame,
    columns: tuple[str, ...] = POLICY_COLUMN_NAMES + EXTRA_CSV_COLUMNS,
    headers: DataFrame | None = None,
) -> DataFrame:
    """One row per record line: ``file_name``, ``line_no`` and ``columns`` as text.

    Blank lines are skipped; missing values (empty or a null token) are NULL;
    a column the file's header lacks is NULL. Other values are kept byte for
    byte. Records sent again in a later file stay separate rows.
    """
    headers = file_headers(lines) if headers is None else headers
    # Names are looked up once per file; a record only picks fields by position.
    positions = F.array(*[F.array_position("header", F.lit(name)).cast("int") for name in columns])
    bound = cut_lineage(headers.select("file_name", "header_line_no", positions.alias("_at"), F.size("header").alias("_n")))
    width = bound.agg(F.max("_n")).collect()[0][0] or 1
    records = lines.join(bound, "file_name").where(
        (F.col("line_no") > F.col("header_line_no")) & ~_is_blank(F.col("line"))
    )
    fields = F.transform(split_fields(F.col("line"), width), lambda x: F.when(~x.isin(*NULL_TOKENS), x))
    parsed = records.select("file_name", "line_no", "_at", fields.alias("_fields"))
    out = [F.col("file_name"), F.col("line_no").cast("bigint").alias("line_no")]
    # Position 0 means that the file lacks the column; looking up field -1 there finds nothing.
    out += [F.get("_fields", F.get("_at", F.lit(i)) - 1).alias(name) for i, name in enumerate(columns)]
    return parsed.select(*out)


def header_report(
    lines: DataFrame,
    declared: tuple[str, ...] = POLICY_COLUMN_NAMES,
    headers: DataFrame | None = None,
) -> DataFrame:
    """One row per file: record count and how its header compares with ``declared``."""
    headers = file_headers(lines) if headers is None else headers
    counts = (
        lines.join(headers.select("file_name", "header_line_no"), "file_name")
        .groupBy("file_name")
        .agg(
            F.sum(
                F.when((F.col("line_no") > F.col("header_line_no")) & ~_is_blank(F.col("line")), 1).otherwise(0)
            ).alias("n_records")
        )
    )
    declared_arr = F.array(*[F.lit(c) for c in declared])
    header = F.col("header")
    positions = F.filter(
        F.transform(declared_arr, lambda c: F.array_position(header, c)),
        lambda p: p > 0,
    )
    return headers.join(counts, "file_name").select(
        "file_name",
        F.col("n_records").cast("bigint").alias("n_records"),
        (F.element_at(header, 1) == "").alias("has_index_column"),
        F.filter(declared_arr, lambda c: ~F.array_contains(header, c)).alias("missing_columns"),
        F.filter(header, lambda h: (h != "") & ~F.array_contains(declared_arr, h)).alias("extra_columns"),
        (F.array_sort(positions) == positions).alias("column_order_matches"),
    )


def require_declared_columns(
    lines: DataFrame,
    declared: tuple[str, ...] = POLICY_COLUMN_NAMES,
    headers: DataFrame | None = None,
) -> None:
    """Raise, naming the file and the columns, if any header lacks a declared column."""
    headers = file_headers(lines) if headers is None else headers
    declared_arr = F.array(*[F.lit(c) for c in declared])
    bad = (
        headers.select(
            "file_name", F.filter(declared_arr, lambda c: ~F.array_contains(F.col("header"), c)).alias("missing_columns")
        )
        .where(F.size("missing_columns") > 0)
        .select("file_name", "missing_columns")
        .orderBy("file_name")
        .collect()
    )
    if bad:
        detail = "; ".join(f"{r.file_name}: {', '.join(r.missing_columns)}" for r in bad)
        raise MissingColumnError(f"CSV header lacks declared column(s): {detail}")


def project_policy_records(records: DataFrame) -> DataFrame:
    """The 12 declared columns, typed, from parsed text records."""
    return project_schema(records)


def typed_records(records: DataFrame) -> DataFrame:
    """``file_name`` and the 12 declared columns, typed; text where a number belongs fails the job, naming the file."""

    def typed(field: T.StructField) -> Column:
        text = F.col(field.name)
        number = text.try_cast("decimal(38,10)") if isinstance(field.dataType, T.IntegralType) else text
        value = number.try_cast(field.dataType)
        wrong = F.concat(F.lit("not a number in "), F.col("file_name"), F.lit(f", {field.name}: "), text)
        return F.when(text.isNotNull() & value.isNull(), F.raise_error(wrong)).otherwise(value).alias(field.name)

    return records.select("file_name", *[typed(field) for field in POLICY_SCHEMA.fields])


def read_csv_files_as_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read delivered CSV files, of any size, into the lines layout used by the parser.

    Spark cuts large files into blocks for many tasks. A line's number is its
    place in its block after the lines of the blocks before. Blocks are cut anew
    whenever files are read, so the lines are kept in the shared checkpoint folder.
    """
    blocks = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_at"),
        F.regexp_replace("value", "\r$", "").alias("line"),
    )
    lines = cut_lineage(blocks)
    sizes = lines.groupBy("_path", "_block").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_path", "_block", (F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    # one row for each block of the input, which is a hundred megabytes or so
    numbered = lines.join(F.broadcast(offsets), ["_path", "_block"])
    return numbered.select("file_name", (F.col("_at") + F.col("_shift")).cast("bigint").alias("line_no"), "line")
