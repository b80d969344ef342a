"""Column roles and the declared policy schema.

Every job takes a :class:`PolicyColumns`; the defaults are the motor-insurance
claim-frequency layout (one row per policy-period). Column names are plain
parameters so the same jobs run on any exposure-weighted rate table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class PolicyColumns:
    """Names of the key, the rate ingredients and the model inputs."""

    key: str = "IDpol"
    claims: str = "ClaimNb"
    exposure: str = "Exposure"
    categoricals: tuple[str, ...] = ("Area", "VehBrand", "VehGas", "Region")
    numerics: tuple[str, ...] = ("VehPower", "VehAge", "DrivAge", "BonusMalus", "Density")
    label: str = "Claim_Freq"
    weight: str = "weight"


DEFAULT_COLUMNS = PolicyColumns()

# The 12 declared policy columns, in declared order, with their types.
POLICY_SCHEMA = T.StructType(
    [
        T.StructField("IDpol", T.LongType()),
        T.StructField("ClaimNb", T.LongType()),
        T.StructField("Exposure", T.DoubleType()),
        T.StructField("Area", T.StringType()),
        T.StructField("VehPower", T.LongType()),
        T.StructField("VehAge", T.LongType()),
        T.StructField("DrivAge", T.LongType()),
        T.StructField("BonusMalus", T.LongType()),
        T.StructField("VehBrand", T.StringType()),
        T.StructField("VehGas", T.StringType()),
        T.StructField("Density", T.DoubleType()),
        T.StructField("Region", T.StringType()),
    ]
)

POLICY_COLUMN_NAMES = tuple(f.name for f in POLICY_SCHEMA.fields)

# The ten candidate model columns in the order the training job selects them.
CANDIDATE_FEATURES = (
    "VehPower",
    "VehAge",
    "DrivAge",
    "BonusMalus",
    "Density",
    "Exposure",
    "Area",
    "VehBrand",
    "VehGas",
    "Region",
)

# The nine attributes of a scoring request.
REQUEST_ATTRIBUTES = (
    "VehPower",
    "VehAge",
    "DrivAge",
    "BonusMalus",
    "Exposure",
    "Area",
    "VehBrand",
    "VehGas",
    "Region",
)

# The tuning grid: tree counts crossed with depths. Candidates are numbered
# with depth varying slowest, then tree count, both ascending.
DEFAULT_NUM_TREES = (100, 200, 300)
DEFAULT_MAX_DEPTHS = (3, 6, 9, 12)
DEFAULT_NUM_FOLDS = 5
DEFAULT_TEST_FRACTION = 0.2
DEFAULT_SPLIT_SALT = "split:"
# Seed of the forest's resampling; always explicit so that fits repeat.
DEFAULT_SEED = 42
