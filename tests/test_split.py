import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from claimrate.operators.split import assign_parts, fold_of, holdout_count, rank_split


def _keys(spark, keys, partitions=3):
    return spark.createDataFrame([(k, 1, 1.0) for k in keys], "IDpol long, ClaimNb long, Exposure double").repartition(
        partitions
    )


def test_eleven_rows_give_three_test_and_folds_of_two_two_two_one_one(spark):
    out = rank_split(_keys(spark, range(100, 111))).collect()
    assert sum(r.is_test for r in out) == 3
    sizes = sorted((r.fold for r in out if not r.is_test))
    assert [sizes.count(f) for f in range(1, 6)] == [2, 2, 2, 1, 1]


def test_rank_follows_md5_then_key(spark):
    keys = list(range(1, 60))
    out = {r.IDpol: r.split_rank for r in rank_split(_keys(spark, keys)).collect()}
    want = sorted(keys, key=lambda k: (hashlib.md5(f"split:{k}".encode()).hexdigest(), k))
    assert [k for k, _ in sorted(out.items(), key=lambda kv: kv[1])] == want


def test_split_does_not_depend_on_partitioning(spark):
    keys = list(range(1000, 1400))
    a = {r.IDpol: (r.split_rank, r.fold) for r in rank_split(_keys(spark, keys, 1)).collect()}
    b = {r.IDpol: (r.split_rank, r.fold) for r in rank_split(_keys(spark, keys, 7)).collect()}
    assert a == b


def test_duplicate_key_fails(spark):
    with pytest.raises(Exception, match="not unique"):
        rank_split(_keys(spark, [1, 2, 3, 3, 4])).collect()


def test_exact_test_count():
    assert holdout_count(15) == 3 and holdout_count(11) == 3 and holdout_count(10) == 2 and holdout_count(0) == 0


@settings(max_examples=25, deadline=None)
@given(st.integers(min_value=0, max_value=60), st.integers(min_value=1, max_value=7))
def test_fold_sizes_differ_by_at_most_one_and_larger_folds_come_first(spark, m, k):
    if m == 0:
        return
    df = spark.range(1, m + 1).select(fold_of(F.col("id"), m, k).alias("f"))
    folds = [r.f for r in df.collect()]
    sizes = [folds.count(f) for f in range(1, k + 1)]
    assert sum(sizes) == m
    assert sizes == sorted(sizes, reverse=True) and max(sizes) - min(sizes) <= 1
    assert folds == sorted(folds)


@pytest.mark.parametrize("n", [0, 1, 2, 4, 11, 300])
def test_parts_without_ranks_are_those_of_the_ranks_and_no_row_moves(spark, n):
    keys = _keys(spark, range(500, 500 + n))
    parts = assign_parts(keys)
    want = {r.IDpol: (r.is_test, r.fold) for r in rank_split(keys).collect()}
    assert {r.IDpol: (r.is_test, r.fold) for r in parts.collect()} == want and len(want) == n
    assert "Exchange" not in parts._jdf.queryExecution().executedPlan().toString()
