from collections import Counter

from helpers import policy, policy_frame

from claimrate.config import POLICY_COLUMN_NAMES
from claimrate.operators.eligibility import classify_rows, duplicate_keys, eligible_policies, key_versions, row_checks


def _rows(spark):
    return [
        policy(1),
        policy(1),  # an exact repeat: set aside once
        policy(1),  # a second repeat
        policy(2, area="B"),
        policy(2, area="C"),  # a correction: both versions conflict
        policy(3, claims=None),
        policy(4, claims=-1),
        policy(5, exposure=0.0),
        policy(6, exposure=-0.5),
        policy(7, exposure=None),
        policy(8, area=None, brand=None),  # NULL inputs are still eligible
        policy(9, claims=2, exposure=0.25, density=None),
        policy(9, claims=2, exposure=0.25, density=None),  # repeat with NULLs equal
    ]


def test_reasons_in_order(spark):
    got = Counter(
        (r.IDpol, r.reason) for r in classify_rows(policy_frame(spark, _rows(spark))).collect()
    )
    assert got == Counter(
        {
            (1, None): 1,
            (1, "repeated_row"): 2,
            (2, "conflicting_idpol"): 2,
            (3, "bad_claimnb"): 1,
            (4, "bad_claimnb"): 1,
            (5, "bad_exposure"): 1,
            (6, "bad_exposure"): 1,
            (7, "bad_exposure"): 1,
            (8, None): 1,
            (9, None): 1,
            (9, "repeated_row"): 1,
        }
    )


def test_eligible_rows_agree_with_classification(spark):
    df = policy_frame(spark, _rows(spark))
    eligible = sorted(r.IDpol for r in eligible_policies(df).collect())
    assert eligible == [1, 8, 9]


def test_duplicate_keys(spark):
    got = {r.IDpol: (r.n_rows, r.n_versions, r.is_conflict) for r in duplicate_keys(policy_frame(spark, _rows(spark))).collect()}
    assert got == {1: (3, 1, False), 2: (2, 2, True), 9: (2, 1, False)}


def test_row_checks(spark):
    got = dict(row_checks(policy_frame(spark, _rows(spark))).collect())
    assert got == {
        "null_claimnb": 1,
        "negative_claimnb": 1,
        "null_exposure": 1,
        "zero_exposure": 1,
        "negative_exposure": 1,
        "repeated_row": 3,
        "conflicting_idpol": 2,
        "null_category": 1,
        "eligible": 3,
    }


def test_many_copies_are_rebuilt_in_chunks(spark, monkeypatch):
    import claimrate.operators.eligibility as eligibility

    monkeypatch.setattr(eligibility, "COPIES_PER_CHUNK", 3)
    rows = [policy(1)] * 11 + [policy(2)] * 4 + [policy(3)]
    got = Counter((r.IDpol, r.reason) for r in classify_rows(policy_frame(spark, rows)).collect())
    assert got == Counter({(1, None): 1, (1, "repeated_row"): 10, (2, None): 1, (2, "repeated_row"): 3, (3, None): 1})


def test_rows_move_once_to_find_the_versions_of_their_keys(spark):
    plan = key_versions(policy_frame(spark, _rows(spark)), "IDpol", POLICY_COLUMN_NAMES)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_crowded_keys_have_the_same_versions(spark, monkeypatch):
    import claimrate.operators.eligibility as eligibility

    df = policy_frame(spark, [*_rows(spark), policy(None), policy(None, area="B")])
    want = Counter(map(tuple, key_versions(df, "IDpol", POLICY_COLUMN_NAMES).collect()))
    monkeypatch.setattr(eligibility, "ROWS_PER_TASK", 1)
    monkeypatch.setattr(eligibility, "CROWDED", 0)
    assert Counter(map(tuple, key_versions(df, "IDpol", POLICY_COLUMN_NAMES).collect())) == want and sum(want.values()) == 12


def test_rows_stay_where_they_are_when_their_key_occurs_once(spark):
    df = policy_frame(spark, [policy(1), policy(2, claims=-1), policy(3)])
    eligible = eligible_policies(df)
    assert "Exchange" not in eligible._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.IDpol for r in eligible.collect()) == [1, 3]


def test_many_repeated_keys_give_the_same_reasons(spark, monkeypatch):
    import claimrate.operators.eligibility as eligibility

    df = policy_frame(spark, [*_rows(spark), policy(None), policy(None), policy(None, area="B")])
    reasons, trained = Counter(map(tuple, classify_rows(df).collect())), Counter(map(tuple, eligible_policies(df).collect()))
    monkeypatch.setattr(eligibility, "SENT_KEYS", 0)
    assert Counter(map(tuple, classify_rows(df).collect())) == reasons and sum(reasons.values()) == 16
    assert Counter(map(tuple, eligible_policies(df).collect())) == trained and sum(trained.values()) == 3
