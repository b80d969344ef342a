"""Which policy rows may train a model, and why the others are set aside.

A row is eligible when, after exact repeats (NULLs equal) are kept once, its
key has a single remaining version, its claim count is non-negative and its
exposure is positive. The stored table is delivered uncleaned, so these rules
run before every training step; nothing is dropped without a record.

Only keys are shuffled to find those that occur more than once. The rows of
the other keys are judged where they are, and a key or a group of copies that
holds a large share of the rows is reduced before any shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimrate.config import DEFAULT_COLUMNS, POLICY_COLUMN_NAMES, PolicyColumns
from claimrate.sources.storage import cut_lineage, stored

CHECKS = (
    "null_claimnb",
    "negative_claimnb",
    "null_exposure",
    "zero_exposure",
    "negative_exposure",
    "repeated_row",
    "conflicting_idpol",
    "null_category",
    "eligible",
)


def good_label_and_weight(cols: PolicyColumns = DEFAULT_COLUMNS) -> Column:
    """True when the claim count is non-negative and the exposure positive (NULL fails)."""
    return F.coalesce((F.col(cols.claims) >= 0) & (F.col(cols.exposure) > 0), F.lit(False))


# Hash ranges of keys whose rows are counted before they move, and how far above the mean a crowded one is.
KEY_RANGES = 4096
CROWDED = 8
# Rows in one task while the versions of their keys are counted.
ROWS_PER_TASK = 500_000
# Most repeated keys that are sent to every task; with more of them, all rows move to their keys.
SENT_KEYS = 1_000_000


def key_versions(df: DataFrame, key: str, columns: tuple[str, ...]) -> DataFrame:
    """The distinct rows with ``_copies`` and ``_versions``, the number of distinct rows of their key.

    Rows move once, to the task of their key. Where a key has so many rows that
    its hash range stands out, the rows of that range are combined before they
    move instead, and find their versions by a join.
    """
    spark, names = df.sparkSession, list(columns)
    place = F.pmod(F.xxhash64(key), F.lit(KEY_RANGES))
    sizes = {r["_range"]: r["count"] for r in df.groupBy(place.alias("_range")).count().collect()}
    total = sum(sizes.values())
    crowded = [at for at, n in sizes.items() if n > max(ROWS_PER_TASK, CROWDED * total / KEY_RANGES)]
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // ROWS_PER_TASK))
    rows = df.select(*names)
    dealt = (rows.where(~place.isin(crowded)) if crowded else rows).repartition(tasks, key)
    counted = _distinct_rows(dealt, columns).withColumn("_versions", F.count(F.lit(1)).over(Window.partitionBy(key)))
    if not crowded:
        return counted
    distinct = cut_lineage(_distinct_rows(rows.where(place.isin(crowded)), columns))
    several = distinct.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_versions")).where("_versions >= 2")
    joined = distinct.join(several, F.col(key).eqNullSafe(F.col("_key")), "left")
    return counted.unionByName(joined.select(*names, "_copies", F.coalesce("_versions", F.lit(1)).alias("_versions")))


def repeated_apart(df: DataFrame, key: str, columns: tuple[str, ...]) -> tuple[DataFrame | None, DataFrame | None]:
    """The rows whose key occurs once, and the others; None where there are no such rows to tell apart.

    Most tables repeat few keys. Then the rows of all others need not move.
    """
    rows = df.select(*columns)
    repeated = stored(rows.groupBy(F.col(key).alias("_key")).count().where("count >= 2").select("_key"))
    n = repeated.count()
    if n > SENT_KEYS:
        return None, rows
    if not n:
        return rows, None
    same = F.col(key).eqNullSafe(F.col("_key"))
    return rows.join(F.broadcast(repeated), same, "left_anti"), rows.join(F.broadcast(repeated), same, "left_semi")


def eligible_policies(
    df: DataFrame,
    cols: PolicyColumns = DEFAULT_COLUMNS,
    columns: tuple[str, ...] = POLICY_COLUMN_NAMES,
) -> DataFrame:
    """The eligible rows, one per key, in the declared column order."""
    once, several = repeated_apart(df, cols.key, columns)
    parts = [] if once is None else [once]
    if several is not None:
        parts.append(key_versions(several, cols.key, columns).where("_versions = 1").select(*columns))
    return reduce(DataFrame.unionByName, parts).where(good_label_and_weight(cols))


# Extra copies of one row regenerated by one task; more copies are split into chunks.
COPIES_PER_CHUNK = 100_000


def classify_rows(
    df: DataFrame,
    cols: PolicyColumns = DEFAULT_COLUMNS,
    columns: tuple[str, ...] = POLICY_COLUMN_NAMES,
) -> DataFrame:
    """Every input row with a ``reason`` column: NULL for an eligible row.

    Reasons are tested in order and the first that applies wins:
    ``repeated_row`` for each exact copy beyond the first, ``conflicting_idpol``
    for the remaining rows of a key with two or more distinct rows,
    ``bad_claimnb`` for a NULL or negative claim count, else ``bad_exposure``
    for a NULL, zero or negative exposure. Rows without a key are no versions of
    one another.

    Rows whose key occurs once are classified where they are. Of the others,
    distinct rows are counted once and kept (:func:`key_versions`); the first copy of each distinct row is
    classified, and the extra copies are regenerated from their count in
    chunks of at most ``COPIES_PER_CHUNK``, spread over the cluster, so even a
    group of copies holding a third of the table is rebuilt in parallel. The
    result depends only on the rows, not on their order or partitioning.
    """
    claims, exposure = F.col(cols.claims), F.col(cols.exposure)
    bad_value = F.when(claims.isNull() | (claims < 0), F.lit("bad_claimnb")).when(
        exposure.isNull() | (exposure <= 0), F.lit("bad_exposure")
    )
    once, several = repeated_apart(df, cols.key, columns)
    judged = None if once is None else once.select(*columns, bad_value.alias("reason"))
    if several is None:
        return judged
    flagged = stored(key_versions(several, cols.key, columns))
    conflicting = F.col(cols.key).isNotNull() & (F.col("_versions") >= 2)
    firsts = flagged.select(*columns, F.when(conflicting, F.lit("conflicting_idpol")).otherwise(bad_value).alias("reason"))
    extra = F.col("_copies") - 1
    chunks = flagged.where(F.col("_copies") > 1).select(
        *columns,
        extra.alias("_extra"),
        F.explode(F.sequence(F.lit(0), F.floor((extra - 1) / F.lit(COPIES_PER_CHUNK)).cast("long"))).alias("_chunk"),
    )
    sized = chunks.select(
        *columns,
        "_chunk",
        F.least(F.lit(COPIES_PER_CHUNK), F.col("_extra") - F.col("_chunk") * F.lit(COPIES_PER_CHUNK)).alias("_n"),
    )
    spread = sized.repartition(_spread_partitions(df), cols.key, "_chunk")
    repeats = spread.select(
        *columns, F.explode(F.array_repeat(F.lit(True), F.col("_n").cast("int"))).alias("_copy")
    ).select(*columns, F.lit("repeated_row").alias("reason"))
    found = firsts.unionByName(repeats)
    return found if judged is None else judged.unionByName(found)


def _spread_partitions(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)


def set_aside_rows(df: DataFrame, cols: PolicyColumns = DEFAULT_COLUMNS) -> DataFrame:
    """The rows that may not train, each with its reason."""
    return classify_rows(df, cols).where(F.col("reason").isNotNull())


def _distinct_rows(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))


def duplicate_keys(
    df: DataFrame,
    cols: PolicyColumns = DEFAULT_COLUMNS,
    columns: tuple[str, ...] = POLICY_COLUMN_NAMES,
) -> DataFrame:
    """Keys that occur in two or more rows, with their row and version counts."""
    per_key = _distinct_rows(df, columns).groupBy(cols.key).agg(
        F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_versions")
    )
    return per_key.where(F.col("n_rows") >= 2).select(
        F.col(cols.key),
        F.col("n_rows").cast("bigint"),
        F.col("n_versions").cast("bigint"),
        (F.col("n_versions") >= 2).alias("is_conflict"),
    )


def row_checks(
    df: DataFrame,
    cols: PolicyColumns = DEFAULT_COLUMNS,
    columns: tuple[str, ...] = POLICY_COLUMN_NAMES,
) -> DataFrame:
    """How many rows break each training precondition: ``(check, n_rows)``.

    Row-level checks count every row (a row may fail several). ``repeated_row``
    is rows minus distinct rows; ``conflicting_idpol`` counts distinct rows of
    keys with two or more of them; ``null_category`` (a NULL model input) is
    informative; ``eligible`` is the number of eligible rows. Two aggregates:
    distinct rows with their copy counts, then per key.
    """
    claims, exposure = F.col(cols.claims), F.col(cols.exposure)
    null_cat = F.lit(False)
    for c in cols.categoricals:
        null_cat = null_cat | F.col(c).isNull()

    def copies_where(cond: Column) -> Column:
        return F.sum(F.when(cond, F.col("_copies")).otherwise(0))

    per_key = (
        _distinct_rows(df, columns)
        .groupBy(cols.key)
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.sum("_copies").alias("rows"),
            F.max(good_label_and_weight(cols)).alias("good"),
            copies_where(claims.isNull()).alias("null_claimnb"),
            copies_where(claims < 0).alias("negative_claimnb"),
            copies_where(exposure.isNull()).alias("null_exposure"),
            copies_where(exposure == 0).alias("zero_exposure"),
            copies_where(exposure < 0).alias("negative_exposure"),
            copies_where(null_cat).alias("null_category"),
        )
    )
    totals = per_key.agg(
        F.sum("null_claimnb").alias("null_claimnb"),
        F.sum("negative_claimnb").alias("negative_claimnb"),
        F.sum("null_exposure").alias("null_exposure"),
        F.sum("zero_exposure").alias("zero_exposure"),
        F.sum("negative_exposure").alias("negative_exposure"),
        (F.sum("rows") - F.sum("versions")).alias("repeated_row"),
        F.sum(F.when(F.col("versions") >= 2, F.col("versions")).otherwise(0)).alias("conflicting_idpol"),
        F.sum("null_category").alias("null_category"),
        F.sum(F.when((F.col("versions") == 1) & F.col("good"), 1).otherwise(0)).alias("eligible"),
    )
    stacked = ", ".join(f"'{c}', coalesce(cast({c} as bigint), 0L)" for c in CHECKS)
    return totals.selectExpr(f"stack({len(CHECKS)}, {stacked}) as (check, n_rows)")
