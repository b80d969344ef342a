"""Delivery, lift and drift reports against plain recomputation."""

import datetime

import pytest
from helpers import policy, policy_frame

from claimrate.operators.forest import fit_forest
from claimrate.operators.tuning import fold_spread
from claimrate.operators.vocabulary import learn_vocabulary
from claimrate.plans.ingest import reconcile_deliveries
from claimrate.plans.scoring import lift_by_decile, requests_by_month

HEADER = "IDpol,ClaimNb,Exposure,Area,VehPower,VehAge,DrivAge,BonusMalus,VehBrand,VehGas,Density,Region"


def record(number, claims="0", exposure="0.5"):
    return f"{number},{claims},{exposure},A,5,1,40,50,B1,Regular,10,R11"


def test_deliveries_are_reconciled_over_all_files(spark):
    files = {
        "a.csv": [record(1), record(2), record(2), record(3), record("")],
        "b.csv": [record(1), record(3, "1"), record(4, exposure="0"), record(""), record("", "2")],
        "c.csv": [],
    }
    lines = [(name, i + 1, line) for name, rows in files.items() for i, line in enumerate([HEADER, *rows])]
    found = reconcile_deliveries(spark.createDataFrame(lines, "file_name string, line_no long, line string"))
    # set aside: a second 2 and both versions of 3; then 1 again, no exposure, and a repeat without a number
    assert {tuple(row) for row in found.collect()} == {("a.csv", 5, 0, 2), ("b.csv", 5, 2, 4), ("c.csv", 0, 0, 0)}


@pytest.mark.parametrize("n", [0, 7, 43])
def test_deciles_are_consecutive_runs_by_prediction(spark, n):
    rows = [(i, i % 3, 0.5 + i % 2, float(i * 7 % 5)) for i in range(n)]
    found = lift_by_decile(spark.createDataFrame(rows, "IDpol long, ClaimNb long, Exposure double, prediction double"))
    ranked, start, expected = sorted(rows, key=lambda r: (r[3], r[0])), 0, []
    for decile in range(1, 11):
        part = ranked[start : start + n // 10 + (decile <= n % 10)]
        start += len(part)
        if part:
            exposure, claims = sum(r[2] for r in part), sum(r[1] for r in part)
            overall = sum(r[1] for r in rows) / sum(r[2] for r in rows)
            predicted = sum(r[2] * r[3] for r in part)
            expected.append((decile, len(part), exposure, claims, predicted, claims / exposure, predicted / exposure, claims / exposure / overall))
    assert [tuple(row) for row in found.orderBy("decile").collect()] == [pytest.approx(row) for row in expected]


def test_requests_count_once_in_the_month_they_were_made(spark):
    train = policy_frame(spark, [policy(i, claims=i % 2, area="AB"[i % 2]) for i in range(20)])
    model = fit_forest(train, learn_vocabulary(train), 1, 1, bootstrap=False)
    january, march = (datetime.datetime(2026, m, 31, 12, tzinfo=datetime.UTC) for m in (1, 3))
    rest = (5, 1, 40, 50, 1.0)
    rows = [
        (1, january, january, *rest, "A", "B1", "Regular", "R11"),
        (1, january, march, *rest, "A", "B1", "Regular", "R11"),
        (2, january, march, *rest, "B", "B1", "Regular", "R11"),
        (3, march, march, *rest, "G", None, "Regular", "R11"),
    ]
    layout = (
        "request_id long, requested_at timestamp, received_at timestamp, VehPower long, VehAge long, DrivAge long,"
        " BonusMalus long, Exposure double, Area string, VehBrand string, VehGas string, Region string"
    )
    found = requests_by_month(model, spark.createDataFrame(rows, layout)).orderBy("month").collect()
    assert [tuple(row)[:4] for row in found] == [("2026-01", 2, 0, 0.0), ("2026-03", 1, 1, 1.0)]
    assert found[0]["mean_prediction"] == pytest.approx(0.5)


def test_candidates_share_ranks_on_equal_scores(spark):
    rows = [(1, 100, 3, [0.5, 0.1], 0.3, True), (2, 200, 3, [0.5, 0.0], 0.25, False), (3, 300, 3, [0.1, 0.3], 0.2, False)]
    layout = "candidate int, num_trees int, max_depth int, fold_r2 array<double>, mean_r2 double, is_best boolean"
    found = fold_spread(spark.createDataFrame(rows, layout)).orderBy("num_trees").collect()
    assert [row["fold_rank"] for row in found] == [[1, 2], [1, 3], [3, 1]]
    assert [row["std_r2"] for row in found] == pytest.approx([0.2, 0.25, 0.1])
