"""Exposure-weighted claim-frequency modelling on Spark DataFrames.

Ingest policy tables, derive the claims-per-year label, split exactly and
repeatably, encode categorical inputs, tune an exposure-weighted random forest
by cross-validation, evaluate it with weighted R^2, persist it, and score
whole tables or request streams.
"""

from claimrate.config import DEFAULT_COLUMNS, POLICY_SCHEMA, PolicyColumns

__all__ = ["DEFAULT_COLUMNS", "POLICY_SCHEMA", "PolicyColumns"]
