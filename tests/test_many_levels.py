"""Inputs with many levels: encoding by joins, trees grown over the cluster, forests scored in blocks."""

import numpy as np
import pytest
from helpers import policy, policy_frame
from pyspark.sql import functions as F

from claimrate.config import PolicyColumns
from claimrate.operators import forest
from claimrate.operators.levels import learn_levels
from claimrate.operators.vocabulary import UNSEEN, learn_vocabulary


def test_two_hundred_thousand_levels_are_encoded(spark):
    codes = spark.range(200_000).select(F.lpad(F.col("id").cast("string"), 6, "0").alias("Postcode"), F.lit("A").alias("Area"))
    levels = learn_levels(codes.repartition(5), PolicyColumns(categoricals=("Area", "Postcode")))
    assert levels.sizes == (1, 200_000)
    encoded = levels.encode(codes, strict=True)
    assert encoded.where((F.col("_p0") != 0) | (F.col("_p1") != F.col("Postcode").cast("int") + 1)).isEmpty()


def test_stored_levels_equal_the_vocabulary(spark):
    columns = PolicyColumns(categoricals=("Area", "VehBrand"))
    train = spark.createDataFrame([("b", None), ("B", "é"), (None, "z"), ("", "z"), ("b", "𝒳"), ("b", "￿")], "Area string, VehBrand string")
    levels, vocabulary = learn_levels(train, columns), learn_vocabulary(train, columns)
    assert sorted(map(tuple, levels.to_frame(spark).collect()), key=lambda r: r[3]) == vocabulary.rows()
    asked = spark.createDataFrame([("b", "nowhere"), (None, None)], train.schema)
    assert [tuple(r) for r in levels.encode(asked, strict=False).select("_p0", "_p1").collect()] == [
        (vocabulary.levels[0].index("b"), UNSEEN), (3, vocabulary.size - 1)
    ]
    with pytest.raises(Exception, match="not in the vocabulary of VehBrand: nowhere"):
        levels.encode(asked, strict=True).collect()


def test_levels_of_no_rows(spark):
    levels = learn_levels(spark.createDataFrame([], "Area string"), PolicyColumns(categoricals=("Area",)))
    assert levels.size == 0 and levels.to_frame(spark).isEmpty()
    asked = spark.createDataFrame([("A",)], "Area string")
    assert levels.encode(asked, strict=False).first()["_p0"] == UNSEEN


@pytest.fixture(scope="module")
def policies(spark):
    rng = np.random.default_rng(4)
    rows = [
        policy(i, int(rng.poisson(0.2 + 0.3 * (i % 3))), float(rng.integers(1, 65) / 64), area="ABC"[i % 3],
               brand=f"B{rng.integers(9)}", gas=["Diesel", "Regular", None][rng.integers(3)], region=f"R{rng.integers(30)}")
        for i in range(600)
    ]
    return policy_frame(spark, rows)


def test_trees_grown_over_the_cluster_are_the_same(policies, monkeypatch):
    vocabulary = learn_vocabulary(policies)
    expected = forest.fit_forest(policies, vocabulary, 3, 3, seed=8)
    monkeypatch.setattr(forest, "MAX_TASK_POSITIONS", 1)
    monkeypatch.setattr(forest, "PLAN_LEVELS", 1)
    model = forest.fit_forest(policies, vocabulary, 3, 3, seed=8)
    shape = ["tree", "node", "depth", "split_position"]
    assert model.nodes[shape].equals(expected.nodes[shape])
    assert np.allclose(model.nodes[["prediction", "claims", "exposure", "rows"]], expected.nodes[["prediction", "claims", "exposure", "rows"]])


def test_blocks_of_trees_predict_what_the_forest_does(policies, monkeypatch):
    model = forest.fit_forest(policies, learn_vocabulary(policies), 7, 3, seed=1)
    whole = {r.IDpol: r.prediction for r in model.transform(policies).collect()}
    monkeypatch.setattr(forest, "NODES_PER_BLOCK", 30)
    assert len(model.tree_blocks()) > 2
    parts = {r.IDpol: r.prediction for r in model.transform(policies).collect()}
    assert parts.keys() == whole.keys() and all(np.isclose(parts[i], whole[i]) for i in whole)
