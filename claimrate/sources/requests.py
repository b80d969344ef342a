"""Logged scoring requests turned into scoring frames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimrate.config import REQUEST_ATTRIBUTES


def request_frame(
    requests: DataFrame,
    attributes: tuple[str, ...] = REQUEST_ATTRIBUTES,
    request_id: str = "request_id",
    received_at: str = "received_at",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """One row per distinct request id, from its earliest receipt.

    Columns are bound by name; fields a request lacks (no claim count, no
    density) are simply not asked for. The choice among re-sent copies is the
    least ``(received_at, attributes...)`` struct, so it is the same whatever
    the row order. The aggregate combines map-side, so a request received many
    times never gathers its copies in one place.
    """
    fields = (received_at, *keep, *attributes)
    first = requests.groupBy(request_id).agg(F.min(F.struct(*fields)).alias("r"))
    return first.select(F.col(request_id), *[F.col(f"r.{a}").alias(a) for a in (*keep, *attributes)])


def duplicate_deliveries(
    requests: DataFrame,
    request_id: str = "request_id",
    requested_at: str = "requested_at",
    received_at: str = "received_at",
) -> DataFrame:
    """Request ids received more than once, with the spread of their receipts."""
    return (
        requests.groupBy(request_id)
        .agg(
            F.min(requested_at).alias(requested_at),
            F.count(F.lit(1)).alias("n_deliveries"),
            F.countDistinct(received_at).alias("n_distinct_receipts"),
            F.min(received_at).alias("first_received_at"),
            F.max(received_at).alias("last_received_at"),
        )
        .where(F.col("n_deliveries") >= 2)
        .select(
            F.col(request_id),
            F.col(requested_at),
            F.col("n_deliveries").cast("bigint"),
            F.col("n_distinct_receipts").cast("bigint"),
            "first_received_at",
            "last_received_at",
        )
    )
