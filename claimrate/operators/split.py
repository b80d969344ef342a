"""Exact, repeatable train/test split and cross-validation folds.

Rows are ranked by ``(md5(salt || key), key)``. The first ``ceil(f n)`` ranks
are the test set; the training rows, in rank order, are cut into consecutive
folds whose sizes differ by at most one (the first ``m mod k`` folds take the
extra row). The ranking depends only on the keys, never on partitioning, row
order or the number of machines.

A global ``row_number`` would put every row in one task. Instead rows go to
buckets by the leading hex digits of their hash (uniform, so no bucket is
hot); bucket sizes give running offsets (a table of at most 16^4 rows,
broadcast), and a row's rank is its bucket offset plus its row number within
the bucket. Jobs that need the parts but no ranks look up the first row of each
part alone, and no row moves.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from fractions import Fraction
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimrate.config import (
    DEFAULT_COLUMNS,
    DEFAULT_NUM_FOLDS,
    DEFAULT_SPLIT_SALT,
    DEFAULT_TEST_FRACTION,
    PolicyColumns,
)
from claimrate.functions.expressions import split_hash
from claimrate.sources.storage import cut_lineage, stored

# Hex digits of the hash that name a ranking bucket: at most 16^4 buckets, so their sizes
# are few beside the rows, and the table of offsets can be broadcast at any input size.
BUCKET_DIGITS = 4


def holdout_count(n: int, test_fraction: float = DEFAULT_TEST_FRACTION) -> int:
    """``ceil(test_fraction * n)`` in exact arithmetic (0.2 * 15 is 3, not 4)."""
    return math.ceil(Fraction(str(test_fraction)) * n)


def _holdout_count_col(n: Column, test_fraction: float) -> Column:
    frac = Fraction(str(test_fraction))
    # ceil(n * p / q) with integers only.
    return F.floor((n * F.lit(frac.numerator) + F.lit(frac.denominator - 1)) / F.lit(frac.denominator)).cast("long")


def fold_of(train_pos: Column, m, num_folds: int) -> Column:
    """Fold (1-based) of the ``train_pos``-th training row (1-based) of ``m`` (an int or a Column)."""
    m = F.lit(m) if isinstance(m, int) else m
    q = F.floor(m / F.lit(num_folds)).cast("long")
    r = (m - q * F.lit(num_folds)).cast("long")
    big = r * (q + 1)
    return (
        F.when(train_pos <= big, F.floor((train_pos - 1) / (q + 1)) + 1)
        .otherwise(r + F.floor((train_pos - big - 1) / F.greatest(q, F.lit(1))) + 1)
        .cast("int")
    )


def rank_split(
    df: DataFrame,
    cols: PolicyColumns = DEFAULT_COLUMNS,
    test_fraction: float = DEFAULT_TEST_FRACTION,
    num_folds: int = DEFAULT_NUM_FOLDS,
    salt: str = DEFAULT_SPLIT_SALT,
) -> DataFrame:
    """``df`` with ``split_rank``, ``is_test`` and ``fold`` (NULL for test rows).

    Fails when the key is not unique among the input rows. The rows are stored
    first, as both the bucket sizes and the ranks need them; only the columns
    of ``df`` move, not the hashes.
    """
    key, rows = F.col(cols.key), stored(df)
    bucket = F.substring(split_hash(cols.key, salt), 1, BUCKET_DIGITS)
    hashed = rows.repartition(bucket).withColumn("_b", bucket).withColumn("_h", split_hash(cols.key, salt))
    counts = rows.groupBy(bucket.alias("_b")).agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select(
        "_b",
        F.coalesce(
            F.sum("_cnt").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_off"),
    )
    n = counts.agg(F.coalesce(F.sum("_cnt"), F.lit(0)).alias("n")).scalar()
    n_test = _holdout_count_col(n, test_fraction)
    within = Window.partitionBy("_b").orderBy("_h", cols.key)
    ranked = hashed.join(F.broadcast(offsets), "_b").select(
        *[F.col(c) for c in df.columns],
        (F.col("_off") + F.row_number().over(within)).cast("bigint").alias("split_rank"),
        F.lag(key).over(within).alias("_prev"),
    )
    ranked = ranked.withColumn(
        "split_rank",
        F.when(
            F.col("_prev").isNotNull() & (F.col("_prev") == key),
            F.raise_error(F.concat(F.lit(f"{cols.key} is not unique: "), key.cast("string"))),
        )
        .otherwise(F.col("split_rank"))
        .cast("bigint"),
    ).drop("_prev")
    is_test = F.col("split_rank") <= n_test
    fold = F.when(~is_test, fold_of(F.col("split_rank") - n_test, n - n_test, num_folds))
    return ranked.withColumn("is_test", is_test).withColumn("fold", fold)


def part_starts(n: int, test_fraction: float, num_folds: int) -> list[int]:
    """Rank of the first training row, then of the first row of each later fold, as far as there are rows."""
    n_test = holdout_count(n, test_fraction)
    q, r = divmod(n - n_test, num_folds)
    return [at for k in range(num_folds) if (at := n_test + 1 + k * q + min(k, r)) <= n and (q or k < r)]


def assign_parts(
    df: DataFrame,
    cols: PolicyColumns = DEFAULT_COLUMNS,
    test_fraction: float = DEFAULT_TEST_FRACTION,
    num_folds: int = DEFAULT_NUM_FOLDS,
    salt: str = DEFAULT_SPLIT_SALT,
) -> DataFrame:
    """``df``, stored, with the ``is_test`` and ``fold`` that :func:`rank_split` gives, but without ranks.

    Each part is a range of the order by hash and key. Bucket sizes tell in
    which bucket a part starts, and only those few buckets are ranked. The key
    must be unique; rows without one are left out.
    """
    digest, key = split_hash(cols.key, salt), F.col(cols.key)
    # the first 32 bits of the hash, kept with the rows, order almost all of them; the whole hash decides where they are equal
    first_bits = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") - F.lit(2**31)
    rows = stored(df.where(key.isNotNull()).withColumn("_h", first_bits.cast("int")))
    bucket = F.shiftright("_h", 16)
    sizes = {r["_b"]: r["count"] for r in rows.groupBy(bucket.alias("_b")).count().collect()}
    ends = list(accumulate(sizes[b] for b in sorted(sizes)))
    wanted = []
    for part, rank in enumerate(part_starts(sum(sizes.values()), test_fraction, num_folds), 1):
        at = bisect_left(ends, rank)
        wanted.append((part, sorted(sizes)[at], rank - (ends[at - 1] if at else 0)))
    is_start = reduce(lambda a, b: a | b, [(F.col("_b") == b) & (F.col("_at") == at) for _, b, at in wanted], F.lit(False))
    order = Window.partitionBy("_b").orderBy("_h", "_d", cols.key)
    near = rows.where(bucket.isin([b for _, b, _ in wanted])).select(bucket.alias("_b"), "_h", digest.alias("_d"), cols.key)
    firsts = near.withColumn("_at", F.row_number().over(order)).where(is_start).orderBy("_h", "_d", cols.key).collect()
    ties = near.where(F.col("_h").isin([first["_h"] for first in firsts])).collect()
    fold = F.lit(None).cast("int")
    for part, first in enumerate(firsts, 1):
        begun = F.col("_h") >= first["_h"]
        place = (first["_h"], first["_d"], first[cols.key])
        earlier = [r[cols.key] for r in ties if r["_h"] == first["_h"] and (r["_h"], r["_d"], r[cols.key]) < place]
        fold = F.when(begun & ~key.isin(earlier) if earlier else begun, F.lit(part)).otherwise(fold)
    return rows.withColumn("fold", fold).select(*df.columns, F.col("fold").isNull().alias("is_test"), "fold")


def ranked(df: DataFrame, order: tuple[str, ...], rank_col: str) -> tuple[DataFrame, Column]:
    """``df`` with ``rank_col``, each row's place in ascending ``order`` from 1, and the number of rows.

    ``order`` must tell all rows apart. Rows are sorted by ranges over the
    cluster, and each range's size gives the next one's offset, so no task sees
    all rows.
    """
    width = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(df.repartitionByRange(width, *order).withColumn("_range", F.spark_partition_id()))
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_range", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    n = counts.agg(F.coalesce(F.sum("_cnt"), F.lit(0)).alias("n")).scalar()
    rank = F.col("_off") + F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return ranged.join(F.broadcast(offsets), "_range").select(*df.columns, rank.alias(rank_col)), n


def ordered_runs(df: DataFrame, order: tuple[str, ...], runs: int, run_col: str) -> DataFrame:
    """``df`` with ``run_col``: its rows in ascending ``order``, cut into consecutive runs numbered from 1.

    Run sizes differ by at most one, the first ones being larger. ``order`` must
    tell all rows apart.
    """
    placed, n = ranked(df, order, "_rank")
    return placed.select(*df.columns, fold_of(F.col("_rank"), n, runs).alias(run_col))
