"""Column expressions and aggregates: rates, split hashing, R^2."""

from claimrate.functions.expressions import claim_frequency, split_hash
from claimrate.functions.metrics import r2_frame

__all__ = ["claim_frequency", "r2_frame", "split_hash"]
