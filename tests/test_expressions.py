import numpy as np
from pyspark.sql import functions as F

from claimrate.functions.expressions import claim_frequency, split_hash
from claimrate.operators.forest import bootstrap_counts


def test_claim_frequency_edge_cases(spark):
    df = spark.createDataFrame(
        [(1, 0.5), (0, 1.0), (1, 0.0), (1, None), (None, 1.0), (2, -0.5)], "c long, e double"
    )
    got = [r[0] for r in df.select(claim_frequency("c", "e")).collect()]
    assert got == [2.0, 0.0, None, None, None, -4.0]


def test_split_hash_is_md5_of_salted_decimal_key(spark):
    import hashlib

    got = spark.range(1).select(split_hash(F.lit(1000002).cast("long"), "split:")).collect()[0][0]
    assert got == hashlib.md5(b"split:1000002").hexdigest()


def test_bootstrap_counts_repeat_and_follow_poisson_one():
    keys = np.arange(-50_000, 150_000, dtype=np.int64)
    m = bootstrap_counts(keys, 3, seed=7)
    assert np.array_equal(m, bootstrap_counts(keys, 3, seed=7))
    assert np.array_equal(m[:, :2], bootstrap_counts(keys, 2, seed=7))
    assert not np.array_equal(m, bootstrap_counts(keys, 3, seed=8))
    for t in range(3):
        col = m[:, t]
        assert abs(col.mean() - 1.0) < 0.01 and abs(col.var() - 1.0) < 0.02
        assert abs((col == 0).mean() - np.exp(-1)) < 0.005
