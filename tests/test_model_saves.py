"""Saving a model again, and a save that stops halfway."""

import pytest

from claimrate.operators.forest import ForestModel, fit_forest
from claimrate.operators.vocabulary import learn_vocabulary
from helpers import policy, policy_frame


def fitted(spark, seed):
    rows = [policy(i, claims=i % 3, exposure=0.5, area="ABC"[i % 3]) for i in range(60)]
    train = policy_frame(spark, rows)
    return fit_forest(train, learn_vocabulary(train), num_trees=3, max_depth=2, seed=seed)


def test_a_stopped_save_leaves_the_earlier_model(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "model")
    first, second = fitted(spark, 1), fitted(spark, 2)
    first.save(spark, path)
    with monkeypatch.context() as patch:
        patch.setattr("claimrate.operators.forest._saves", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            second.save(spark, path)
    assert ForestModel.load(spark, path).nodes.equals(first.nodes)
    second.save(spark, path)
    assert ForestModel.load(spark, path).seed == 2


def test_a_few_rows_train_many_trees(spark):
    train = policy_frame(spark, [policy(i, claims=i % 2, area="AB"[i % 2]) for i in range(4)])
    model = fit_forest(train, learn_vocabulary(train), num_trees=100, max_depth=2, seed=3)
    assert model.nodes["tree"].nunique() == 100
