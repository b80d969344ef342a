"""Small frames built by the tests."""

from __future__ import annotations

from claimrate.config import POLICY_SCHEMA


def policy_frame(spark, rows):
    """Policy rows given as tuples in declared column order."""
    return spark.createDataFrame(rows, POLICY_SCHEMA)


def policy(idpol, claims=0, exposure=1.0, area="A", brand="B1", gas="Regular", region="R11",
           power=5, age=1, driver=40, bonus=50, density=100.0):
    return (idpol, claims, exposure, area, power, age, driver, bonus, brand, gas, density, region)
