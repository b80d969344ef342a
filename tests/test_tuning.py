import numpy as np
import pytest
from pyspark.sql import functions as F

from claimrate.functions.metrics import r2_frame
from claimrate.operators.forest import fit_forest
from claimrate.operators.tuning import cross_validate, param_grid, summarize_candidates
from claimrate.operators.vocabulary import learn_vocabulary
from claimrate.plans.portfolio import split_policies


def test_grid_order_is_depth_then_trees():
    grid = param_grid((100, 200, 300), (3, 6, 9, 12))
    assert [(c["candidate"], c["max_depth"], c["num_trees"]) for c in grid[:4]] == [
        (1, 3, 100),
        (2, 3, 200),
        (3, 3, 300),
        (4, 6, 100),
    ]
    assert len(grid) == 12


@pytest.fixture(scope="module")
def train_vocab(spark, small_dir):
    train = split_policies(spark, small_dir).where(~F.col("is_test")).persist()
    return train, learn_vocabulary(train)


@pytest.mark.parametrize("bootstrap,trees,depths", [(False, (1,), (1, 2)), (True, (2, 4), (1, 3))])
def test_cross_validation_equals_separate_fits(spark, train_vocab, bootstrap, trees, depths):
    train, vocab = train_vocab
    grid = param_grid(trees, depths)
    got = {(r.num_trees, r.max_depth, r.fold): r.r2 for r in cross_validate(train, vocab, grid, 9, bootstrap).collect()}
    for c in grid:
        for k in range(1, 6):
            model = fit_forest(train.where(F.col("fold") != k), vocab, c["num_trees"], c["max_depth"], 9, bootstrap)
            scored = model.transform(train.where(F.col("fold") == k)).withColumn(
                "y", F.col("ClaimNb") / F.col("Exposure")
            )
            want = r2_frame(scored, "y", "prediction").collect()[0].r2
            assert np.isclose(got[(c["num_trees"], c["max_depth"], k)], want, rtol=1e-9, atol=1e-9)


def test_summary_marks_one_best(spark, train_vocab):
    train, vocab = train_vocab
    scores = cross_validate(train, vocab, param_grid((1,), (1, 2)), 0, bootstrap=False)
    rows = summarize_candidates(scores).collect()
    assert sum(r.is_best for r in rows) == 1
    best = max(rows, key=lambda r: (r.mean_r2, -r.candidate))
    assert best.is_best and len(best.fold_r2) == 5
    assert np.isclose(np.mean(best.fold_r2), best.mean_r2)
