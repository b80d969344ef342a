import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from claimrate.functions.metrics import r2_frame

ROWS = [(0.0, 0.5, 0.25), (2.0, 1.0, 0.5), (1.0, 1.0, 1.0), (4.0, 3.0, 0.25)]


def _frame(spark, rows):
    return spark.createDataFrame(rows, "y double, p double, w double")


def test_weighted_r2_is_the_exposure_weighted_formula(spark):
    row = r2_frame(_frame(spark, ROWS), "y", "p", "w").collect()[0]
    assert abs(row.r2 - 0.675) < 1e-12
    assert row.n == 4 and abs(row.total_weight - 2.0) < 1e-12


def test_unweighted_r2(spark):
    row = r2_frame(_frame(spark, ROWS), "y", "p").collect()[0]
    assert abs(row.r2 - 0.742857142857) < 1e-9


def test_constant_label_rule(spark):
    perfect = r2_frame(_frame(spark, [(1.0, 1.0, 1.0), (1.0, 1.0, 2.0)]), "y", "p", "w").collect()[0]
    off = r2_frame(_frame(spark, [(1.0, 1.0, 1.0), (1.0, 0.5, 2.0)]), "y", "p", "w").collect()[0]
    assert perfect.r2 == 1.0 and off.r2 == 0.0


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.floats(0, 50, allow_nan=False),
            st.floats(0, 50, allow_nan=False),
            st.floats(0.01, 3, allow_nan=False),
        ),
        min_size=2,
        max_size=30,
    )
)
def test_weighted_r2_matches_numpy(spark, rows):
    y, p, w = (np.array(c) for c in zip(*rows))
    got = r2_frame(_frame(spark, rows), "y", "p", "w").collect()[0].r2
    if y.min() == y.max():
        assert got == (1.0 if np.all(p == y) else 0.0)
        return
    ybar = (w * y).sum() / w.sum()
    want = 1 - (w * (y - p) ** 2).sum() / (w * (y - ybar) ** 2).sum()
    assert np.isclose(got, want, rtol=1e-9, atol=1e-9)
