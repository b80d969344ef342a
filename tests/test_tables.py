import pytest
from helpers import policy, policy_frame

from claimrate.plans.ingest import ingest_csv_lines
from claimrate.sources.policy_table import (
    MissingColumnError,
    TableExistsError,
    project_schema,
    write_new_table,
)
from test_csv import LINES


def test_projection_ignores_extra_and_refuses_missing(spark):
    df = policy_frame(spark, [policy(1)])
    df = df.withColumn("index", df["IDpol"])
    assert project_schema(df).columns[0] == "IDpol" and "index" not in project_schema(df).columns
    with pytest.raises(MissingColumnError, match="Region"):
        project_schema(df.drop("Region"))


def test_new_table_refuses_an_existing_one(spark, tmp_path):
    target = str(tmp_path / "t")
    write_new_table(policy_frame(spark, [policy(1), policy(1)]), target)
    with pytest.raises(TableExistsError):
        write_new_table(policy_frame(spark, [policy(2)]), target)
    assert sorted(r.IDpol for r in spark.read.parquet(target).collect()) == [1, 1]


def test_ingest_loads_once(spark, tmp_path):
    target = str(tmp_path / "store")
    lines = spark.createDataFrame(LINES, "file_name string, line_no long, line string")
    first = ingest_csv_lines(spark, lines, target).count()
    changed = spark.createDataFrame(LINES[:2], "file_name string, line_no long, line string")
    again = ingest_csv_lines(spark, changed, target).count()
    assert first == 4 and again == 4


def test_ingest_reloads_after_a_stopped_run(spark, tmp_path):
    target = tmp_path / "store"
    target.mkdir()
    (target / "part-00000-stale.parquet").write_bytes(b"not a finished file")
    lines = spark.createDataFrame(LINES, "file_name string, line_no long, line string")
    assert ingest_csv_lines(spark, lines, str(target)).count() == 4


def test_ingest_fails_before_writing_when_a_file_lacks_a_column(spark, tmp_path):
    from claimrate.sources.storage import is_committed

    target = str(tmp_path / "store")
    bad = LINES + [("c.csv", 1, "IDpol,ClaimNb,Exposure"), ("c.csv", 2, "9,0,1")]
    lines = spark.createDataFrame(bad, "file_name string, line_no long, line string")
    with pytest.raises(MissingColumnError, match="c.csv"):
        ingest_csv_lines(spark, lines, target)
    assert not is_committed(spark, target)
