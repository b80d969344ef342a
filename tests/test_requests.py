import datetime as dt

from claimrate.sources.requests import duplicate_deliveries, request_frame

T0 = dt.datetime(2026, 1, 1, 10, 0, 0)
SCHEMA = (
    "request_id long, requested_at timestamp, received_at timestamp, IDpol long, VehPower long, VehAge long,"
    " DrivAge long, BonusMalus long, Exposure double, Area string, VehBrand string, VehGas string, Region string"
)


def _req(rid, received, area="A", idpol=None):
    """A scoring request made up for the tests."""
    return (rid, T0, received, idpol, 5, 1, 40, 50, 1.0, area, "B1", "Regular", "R11")


def test_one_row_per_request_from_its_first_receipt(spark):
    rows = [
        _req(1, T0 + dt.timedelta(hours=5)),
        _req(1, T0 + dt.timedelta(seconds=2)),
        _req(2, T0 + dt.timedelta(seconds=3), area=None),
        _req(2, T0 + dt.timedelta(seconds=3), area=None),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    out = request_frame(df).collect()
    assert sorted(r.request_id for r in out) == [1, 2]
    assert "IDpol" not in out[0].asDict() and "received_at" not in out[0].asDict()
    dup = {r.request_id: r for r in duplicate_deliveries(df).collect()}
    assert dup[1].n_deliveries == 2 and dup[1].n_distinct_receipts == 2
    assert dup[2].n_deliveries == 2 and dup[2].n_distinct_receipts == 1
    assert dup[1].first_received_at == T0 + dt.timedelta(seconds=2)
