import pytest
from pyspark.sql import functions as F

from claimrate.config import PolicyColumns
from claimrate.operators.vocabulary import UNSEEN, learn_vocabulary

ONE = PolicyColumns(categoricals=("VehBrand",))


def test_levels_sort_by_code_point_with_null_last(spark):
    df = spark.createDataFrame([("B2",), ("B10",), ("B1",), (None,), ("B12 ",), ("B12",)], "VehBrand string")
    vocab = learn_vocabulary(df, ONE)
    assert vocab.levels == (("B1", "B10", "B12", "B12 ", "B2", None),)
    rows = vocab.to_frame(spark).collect()
    assert [(r.level, r.level_index, r.position) for r in rows][-1] == (None, 5, 5)


def test_lenient_and_strict_encoding(spark):
    train = spark.createDataFrame([("A",), ("B",)], "Area string")
    vocab = learn_vocabulary(train, PolicyColumns(categoricals=("Area",)))
    test = spark.createDataFrame([("A",), ("Z",), (None,), ("b",)], "Area string")
    got = [r[0] for r in test.select(vocab.position("Area")).collect()]
    assert got == [0, UNSEEN, UNSEEN, UNSEEN]
    with pytest.raises(Exception, match="not in the vocabulary"):
        test.select(vocab.position("Area", strict=True)).collect()


def test_single_level_always_set(spark):
    train = spark.createDataFrame([("Regular",), ("Regular",)], "VehGas string")
    vocab = learn_vocabulary(train, PolicyColumns(categoricals=("VehGas",)))
    assert vocab.size == 1
    assert [r[0] for r in train.select(vocab.position("VehGas", strict=True)).collect()] == [0, 0]


def test_null_level_is_a_level_when_seen_in_training(spark):
    train = spark.createDataFrame([("A",), (None,)], "Area string")
    vocab = learn_vocabulary(train, PolicyColumns(categoricals=("Area",)))
    got = train.select(vocab.position("Area", strict=True).alias("p")).orderBy(F.col("p")).collect()
    assert [r.p for r in got] == [0, 1]
