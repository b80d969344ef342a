"""The multiplicative tariff and what the forest makes of its inputs, on made-up policies."""

import random

import numpy as np
import pytest
from helpers import policy, policy_frame

from claimrate.operators.forest import ForestModel, fit_forest
from claimrate.operators.models import load_model
from claimrate.operators.tariff import TariffModel, fit_tariff
from claimrate.operators.vocabulary import learn_vocabulary
from claimrate.plans import modelling, scoring, training


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    made = []
    for i in range(1500):
        area, brand = rng.choices("ABC", [5, 3, 1])[0], rng.choice(["B1", "B2", None])
        rate = 0.3 * {"A": 1, "B": 2, "C": 0}[area] * (1.5 if brand == "B2" else 1)
        made.append(policy(i, claims=int(np.random.RandomState(i).poisson(rate)), exposure=rng.choice([0.25, 0.5, 1.0]), area=area, brand=brand, power=i % 9))
    return made


@pytest.fixture(scope="module")
def tariff(spark, rows):
    train = policy_frame(spark, rows)
    return fit_tariff(train, learn_vocabulary(train))


def test_fitted_claims_equal_observed_ones_for_every_level(spark, rows, tariff):
    scored = tariff.transform(policy_frame(spark, rows)).toPandas()
    scored["fitted"] = scored.prediction * scored.Exposure
    for feature in tariff.vocabulary.features:
        for _, level in scored.groupby(feature, dropna=False):
            assert level.fitted.sum() == pytest.approx(level.ClaimNb.sum(), abs=1e-7)
    found = {(r.feature, r.level): r for r in tariff.levels(spark).collect()}
    assert found["Area", "C"].relativity == 0 and found["Area", "A"].relativity == 1
    assert found["VehBrand", None].exposure == pytest.approx(scored.Exposure[scored.VehBrand.isna()].sum())


def test_a_saved_tariff_scores_as_before(spark, tariff, tmp_path):
    tariff.save(spark, str(tmp_path / "model"))
    loaded = load_model(spark, str(tmp_path / "model"))
    assert isinstance(loaded, TariffModel)
    new = policy_frame(spark, [policy(1, area="A", brand="B9"), policy(2, area="B", brand=None), policy(3, area="C")])
    assert loaded.transform(new).toPandas().equals(tariff.transform(new).toPandas())
    gas_and_region = 1.0  # the only level of each
    assert loaded.transform(new).where("IDpol = 1").collect()[0].prediction == pytest.approx(tariff.base_rate * gas_and_region)


def test_without_claims_every_rate_is_zero(spark):
    train = policy_frame(spark, [policy(1), policy(2, area="B")])
    model = fit_tariff(train, learn_vocabulary(train))
    assert {r.prediction for r in model.transform(train).collect()} == {0.0}


def test_new_policies_are_checked_with_reasons(spark):
    known = policy_frame(spark, [policy(1), policy(2)])
    records = [policy(1), policy(3), policy(3), policy(4), policy(4, area="B"), policy(None), policy(5, exposure=0.0), policy(None, claims=None)]
    added, set_aside = training.new_eligible_policies(policy_frame(spark, records), known)
    assert [r.IDpol for r in added.collect()] == [3]
    reasons = sorted((r.IDpol or 0, r.reason) for r in set_aside.collect())
    assert reasons == [
        (0, "bad_claimnb"), (0, "no_idpol"), (1, "known_idpol"), (3, "repeated_row"), (4, "conflicting_idpol"), (4, "conflicting_idpol"), (5, "bad_exposure"),
    ]


def test_retraining_adds_new_policies_and_leaves_the_saved_model(spark, small_dir, tmp_path):
    saved = training.trained_model(spark, small_dir)
    before = ForestModel.load(spark, saved.report["model_location"]).nodes
    old, new = training.retrain_with_new_deliveries(spark, small_dir, str(tmp_path), "again").collect()
    assert (old.model, new.model, old.n_test, old.observed_claims) == ("saved", "retrained", new.n_test, new.observed_claims)
    assert new.n_train > old.n_train
    assert ForestModel.load(spark, saved.report["model_location"]).nodes.equals(before)
    assert ForestModel.load(spark, str(tmp_path / "again")).num_trees == saved.model.num_trees


def test_donors_exchange_all_values_alike_in_any_layout(spark, rows):
    policies = policy_frame(spark, rows)
    given = modelling.with_donors(policies, ("Area", "VehPower"), 5).toPandas()
    assert sorted(given["_donor_Area"]) == sorted(given["Area"]) and (given["_donor_VehPower"] != given["VehPower"]).any()
    again = modelling.with_donors(policies.repartition(3), ("Area", "VehPower"), 5).toPandas()
    assert given.sort_values("IDpol", ignore_index=True).equals(again.sort_values("IDpol", ignore_index=True)[given.columns])


def test_an_input_that_the_model_never_uses_has_no_importance(spark, rows):
    from pyspark.sql import functions as F

    test = policy_frame(spark, rows).withColumn("Claim_Freq", F.col("ClaimNb") / F.col("Exposure"))

    def by_area(df):
        return df.withColumn("prediction", F.when(F.col("Area") == "B", 0.7).when(F.col("Area") == "A", 0.3).otherwise(0.01))

    found = {r.feature: r for r in modelling.input_importance(by_area, test, ("Area", "VehGas", "VehPower"), 1).collect()}
    assert found["Area"].importance > 0.01 and found["VehGas"].importance == 0 == found["VehPower"].importance


@pytest.fixture(scope="module")
def forest(spark, rows):
    train = policy_frame(spark, rows)
    return fit_forest(train, learn_vocabulary(train), num_trees=5, max_depth=3, seed=2)


def test_published_rates_are_the_models(spark, rows, forest):
    train = policy_frame(spark, rows)
    table = {(r.Area_position, r.VehBrand_position, r.VehGas_position, r.Region_position): r for r in scoring.rate_table(forest, train).collect()}
    sizes = forest.vocabulary.sizes
    assert len(table) == np.prod([size + 1 for size in sizes]) and sum(r.n_train for r in table.values()) == len(rows)
    new = policy_frame(spark, [policy(1, area="B", brand=None), policy(2, area="Z", brand="B1", region=None)])
    first, second = forest.transform(new).orderBy("IDpol").collect()
    at = forest.vocabulary.offsets
    assert table[at[0] + 1, at[1] + 2, at[2], at[3]].prediction == pytest.approx(first.prediction)
    assert table[None, at[1], at[2], None].prediction == pytest.approx(second.prediction)


def test_level_effects_equal_scoring_all_rows_again(spark, rows, forest):
    train = policy_frame(spark, rows)
    found = {(r.feature, r.level): r for r in scoring.level_effects(forest, train).collect()}
    assert len(found) == forest.vocabulary.size
    plain = forest.transform(train).toPandas()
    rates = {key: group.prediction.iloc[0] for key, group in plain.fillna("none").groupby(["Area", "VehBrand"])}
    for area in "ABC":
        changed = sum(rates[area, b] * w for b, w in zip(plain.VehBrand.fillna("none"), plain.Exposure)) / plain.Exposure.sum()
        assert found["Area", area].level_rate == pytest.approx(changed)
        own = plain[plain.Area == area]
        assert found["Area", area].predicted_rate == pytest.approx((own.prediction * own.Exposure).sum() / own.Exposure.sum())
        assert found["Area", area].observed_rate == pytest.approx(own.ClaimNb.sum() / own.Exposure.sum())
