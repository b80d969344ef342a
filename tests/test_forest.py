import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from claimrate.operators.forest import ForestModel, _bootstrap_partition, bootstrap_counts, fit_forest, grow_tree, route
from claimrate.operators.vocabulary import learn_vocabulary
from claimrate.plans.portfolio import split_policies


def _brute_tree(cells, S, W, N, depth, n_pos, node=1, out=None):
    """Plain recursive statement of the split rule, the brute-force check of ``grow_tree``."""
    out = {} if out is None else out
    s, w, n = S.sum(), W.sum(), N.sum()
    out[node] = (s / w, None)
    if depth == 0:
        return out
    best, best_pos = -np.inf, None
    for p in range(n_pos):
        one = (cells == p).any(axis=1)
        if N[one].sum() < 0.5 or N[~one].sum() < 0.5:
            continue
        score = S[one].sum() ** 2 / W[one].sum() + S[~one].sum() ** 2 / W[~one].sum()
        if score > best * (1 + 1e-12) if best > 0 else score > best:
            best, best_pos = score, p
    if best_pos is None or not best > s * s / w * (1 + 1e-12):
        return out
    out[node] = (s / w, best_pos)
    one = (cells == best_pos).any(axis=1)
    _brute_tree(cells[~one], S[~one], W[~one], N[~one], depth - 1, n_pos, 2 * node, out)
    _brute_tree(cells[one], S[one], W[one], N[one], depth - 1, n_pos, 2 * node + 1, out)
    return out


@pytest.mark.parametrize("seed", range(6))
def test_growth_matches_the_plain_split_rule(seed):
    rng = np.random.default_rng(seed)
    sizes = [3, 4, 2]
    offsets = np.cumsum([0] + sizes[:-1])
    m = 40
    cells = np.stack([offsets[b] + rng.integers(0, sizes[b], m) for b in range(3)], axis=1)
    W = rng.integers(1, 64, m) / 64.0
    S = rng.poisson(2.0 * W * (1 + cells[:, 0] % 3)).astype(float)
    N = np.ones(m)
    nodes = grow_tree(cells, S, W, N, 3, sum(sizes))
    want = _brute_tree(cells, S, W, N, 3, sum(sizes))
    got = {int(i): (p, int(sp) if sp >= 0 else None) for i, p, sp in zip(nodes["node"], nodes["prediction"], nodes["split_position"])}
    assert set(got) == set(want)
    for k in want:
        assert np.isclose(got[k][0], want[k][0]) and got[k][1] == want[k][1]


def test_routing_cuts_trees_at_any_depth():
    cells = np.array([[0, 2], [0, 3], [1, 2], [1, 3]])
    S, W, N = np.array([1.0, 2.0, 5.0, 9.0]), np.ones(4), np.ones(4)
    nodes = grow_tree(cells, S, W, N, 2, 4)
    preds = route(nodes["node"], nodes["split_position"], nodes["prediction"], cells, [0, 1, 2])
    assert np.allclose(preds[:, 0], S.sum() / 4)
    assert np.allclose(preds[:, 2], S)
    unseen = route(nodes["node"], nodes["split_position"], nodes["prediction"], np.array([[-1, -1]]), [2])
    assert unseen.shape == (1, 1)


@pytest.fixture(scope="module")
def training(spark, small_dir):
    split = split_policies(spark, small_dir).persist()
    train = split.where(~F.col("is_test"))
    return split, train, learn_vocabulary(train)


def test_forest_laws(spark, training):
    split, train, vocab = training
    model = fit_forest(train, vocab, num_trees=8, max_depth=3, seed=5)
    labelled = train.withColumn("y", F.col("ClaimNb") / F.col("Exposure"))
    scored = model.transform(labelled)
    top = labelled.agg(F.max("y")).collect()[0][0]
    bounds = scored.agg(F.min("prediction"), F.max("prediction")).collect()[0]
    assert bounds[0] >= 0 and bounds[1] <= top + 1e-9
    per_cell = scored.groupBy(*vocab.features).agg(F.countDistinct("prediction").alias("n"))
    assert per_cell.where("n > 1").count() == 0
    changed = model.transform(
        labelled.withColumn("Density", F.lit(1.0)).withColumn("VehAge", F.lit(99)).withColumn("Exposure", F.lit(0.5))
    )
    a = {r.IDpol: r.prediction for r in scored.select("IDpol", "prediction").collect()}
    b = {r.IDpol: r.prediction for r in changed.select("IDpol", "prediction").collect()}
    assert a == b


def test_same_seed_same_forest_whatever_the_partitioning(spark, training):
    _, train, vocab = training
    a = fit_forest(train.repartition(1), vocab, 6, 3, seed=11).nodes
    b = fit_forest(train.repartition(5, "Region"), vocab, 6, 3, seed=11).nodes
    assert a[["tree", "node", "split_position"]].equals(b[["tree", "node", "split_position"]])
    assert np.allclose(a["prediction"], b["prediction"])


def test_a_cut_forest_is_the_smaller_fit(spark, training):
    _, train, vocab = training
    big = fit_forest(train, vocab, 6, 4, seed=3)
    small = fit_forest(train, vocab, 3, 2, seed=3)
    cut = big.truncated(3, 2)
    cols = ["tree", "node", "split_position"]
    assert cut.nodes[cols].reset_index(drop=True).equals(small.nodes[cols].reset_index(drop=True))
    assert np.allclose(cut.nodes["prediction"], small.nodes["prediction"])


def test_one_unresampled_tree_is_calibrated_on_its_rows(spark, training):
    _, train, vocab = training
    model = fit_forest(train, vocab, 1, 3, seed=0, bootstrap=False)
    row = model.transform(train).agg(F.sum("ClaimNb"), F.sum(F.col("prediction") * F.col("Exposure"))).collect()[0]
    assert np.isclose(row[0], row[1])


def test_save_and_load_keep_predictions(spark, training, tmp_path):
    split, train, vocab = training
    model = fit_forest(train, vocab, 4, 3, seed=2)
    path = str(tmp_path / "m")
    model.save(spark, path)
    model.save(spark, path)
    loaded = ForestModel.load(spark, path)
    test = split.where(F.col("is_test"))
    both = loaded.transform(model.transform(test, prediction_col="before"), prediction_col="after")
    assert both.where(F.col("before") != F.col("after")).count() == 0
    with pytest.raises(FileNotFoundError):
        ForestModel.load(spark, str(tmp_path / "missing"))


def test_training_refuses_bad_weights(spark, training):
    _, train, vocab = training
    bad = train.withColumn("Exposure", F.when(F.col("IDpol") % 7 == 0, F.lit(0.0)).otherwise(F.col("Exposure")))
    with pytest.raises(ValueError, match="training rows"):
        fit_forest(bad, vocab, 2, 2)


@pytest.mark.parametrize("rows_per_cell", [1, 2, 50, 3000])
def test_resampled_sums_are_those_of_the_drawn_rows(rows_per_cell):
    rng = np.random.default_rng(4)
    n, trees = 6000, 7
    rows = pd.DataFrame({"cell": np.arange(n) // rows_per_cell, "key": rng.permutation(n), "s": rng.poisson(0.3, n), "w": rng.random(n)})
    batches = [rows[:2500], rows[2500:2501], rows[2501:]]
    (sums,) = _bootstrap_partition(batches, ["cell"], "key", "s", "w", trees, seed=9)
    drawn = bootstrap_counts(rows["key"].to_numpy(), trees, 9)
    for tree in range(trees):
        m = drawn[:, tree]
        want = pd.DataFrame({"cell": rows["cell"], "S": m * rows["s"], "W": m * rows["w"], "N": m}).groupby("cell").sum().query("N > 0")
        got = sums[sums["tree"] == tree].set_index("cell")[["S", "W", "N"]].sort_index()
        assert list(got.index) == list(want.index) and np.allclose(got, want, rtol=1e-12)
