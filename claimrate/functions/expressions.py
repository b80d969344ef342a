"""Column expressions shared by the jobs. All of them run inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def claim_frequency(claims: str | Column, exposure: str | Column) -> Column:
    """Claims per year at risk: true division, no cap and no rounding.

    NULL when either side is NULL or the exposure is zero; negative when the
    exposure is negative.
    """
    claims = F.col(claims) if isinstance(claims, str) else claims
    exposure = F.col(exposure) if isinstance(exposure, str) else exposure
    return F.try_divide(claims.cast("double"), exposure.cast("double"))


def split_hash(key: str | Column, salt: str) -> Column:
    """Lower-case hex MD5 of ``salt`` followed by the decimal key."""
    key = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(F.lit(salt), key.cast("string")))
