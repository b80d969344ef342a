"""Loading and merging delivered CSV files: each file once, in full or not at all. All records are made up."""

import pytest

from claimrate.plans import ingest
from claimrate.sources import loads
from claimrate.sources.policy_csv import read_csv_files_as_lines
from claimrate.sources.policy_table import MissingColumnError
from claimrate.sources.tables import policy_csv_lines

HEADER = "Region,IDpol,ClaimNb,Exposure,Area,VehPower,VehAge,DrivAge,BonusMalus,VehBrand,VehGas,Density"


def record(number, claims="0", area="A"):
    return f"R11,{number},{claims},0.5,{area},5,3,40,50,B1,Regular,120"


def deliver(folder, name, *records, header=HEADER):
    folder.mkdir(exist_ok=True)
    (folder / name).write_text("\n".join([header, *records]) + "\n")


def rows(table):
    return sorted((r.file_name, r.load_no, r.IDpol) for r in table.collect())


def test_each_file_is_loaded_once(spark, tmp_path):
    folder, table = tmp_path / "in", str(tmp_path / "policies")
    deliver(folder, "a.csv", record(1), record(2))
    assert rows(ingest.load_new_csv_files(spark, str(folder), table)) == [("a.csv", 1, 1), ("a.csv", 1, 2)]
    deliver(folder, "b.csv", record(1), record("3.0"))
    deliver(folder, "c.csv", record(""))
    expected = [("a.csv", 1, 1), ("a.csv", 1, 2), ("b.csv", 2, 1), ("b.csv", 2, 3)]
    found = ingest.load_new_csv_files(spark, str(folder), table)
    assert rows(found.where("IDpol is not null")) == expected and found.where("IDpol is null").count() == 1
    assert rows(ingest.load_new_csv_files(spark, str(folder), table).where("IDpol is not null")) == expected


def test_a_stopped_run_is_repeated_without_loss_or_doubles(spark, tmp_path, monkeypatch):
    folder, table = tmp_path / "in", str(tmp_path / "policies")
    deliver(folder, "a.csv", record(1))
    with monkeypatch.context() as patch:
        patch.setattr(loads, "LEDGER", "not a schema")
        with pytest.raises(Exception):
            loads.add_load(spark, table, ["a.csv"], {"records": spark.range(3)})
    assert rows(ingest.load_new_csv_files(spark, str(folder), table)) == [("a.csv", 1, 1)]


@pytest.mark.parametrize("bad", ["words", "header", "empty"])
def test_a_bad_file_is_named_and_nothing_is_loaded(spark, tmp_path, bad):
    folder, table = tmp_path / "in", str(tmp_path / "policies")
    deliver(folder, "good.csv", record(1))
    if bad == "words":
        deliver(folder, "bad.csv", record(2, claims="many"))
    elif bad == "header":
        deliver(folder, "bad.csv", record(2), header=HEADER.replace("Area", "Zone"))
    else:
        (folder / "bad.csv").write_text("")
    with pytest.raises(Exception, match="bad.csv"):
        ingest.load_new_csv_files(spark, str(folder), table)
    assert loads.loads(spark, table) == []


def test_a_large_file_is_read_by_many_tasks_with_exact_line_numbers(spark, tmp_path):
    texts = [f"line {i}" + "x" * (i % 50) for i in range(3000)]
    (tmp_path / "large.csv").write_text("\n".join(texts) + "\n")
    (tmp_path / "small.csv").write_text("one\r\ntwo")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        lines = read_csv_files_as_lines(spark, str(tmp_path))
        assert lines.rdd.getNumPartitions() > 8
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    found = {(r.file_name, r.line_no): r.line for r in lines.collect()}
    assert found == {("large.csv", i): text for i, text in enumerate(texts, 1)} | {("small.csv", 1): "one", ("small.csv", 2): "two"}


def lines_of(spark, files):
    made = [(name, i, line) for name, records in files.items() for i, line in enumerate([HEADER, *records], 1)]
    return spark.createDataFrame(made, "file_name string, line_no long, line string")


def test_merging_keeps_the_latest_row_of_each_policy(spark, tmp_path):
    files = {
        "a.csv": [record(1), record(2), record(2, area="B"), record("")],
        "b.csv": [record(1), record(3)],
        "c.csv": [record(1, area=""), record(2, area="B")],
        "d.csv": [record(1, area="F")],
    }
    expected = {1: ("F", "a.csv", "d.csv", 2), 2: ("B", "a.csv", "c.csv", 0), 3: ("A", "b.csv", "b.csv", 0)}

    def state(table):
        return {r.IDpol: (r.Area, r.first_file, r.last_file, r.n_changes) for r in table.collect()}

    assert state(ingest.merge_deliveries(spark, lines_of(spark, files), str(tmp_path / "at_once"))) == expected
    step = str(tmp_path / "one_by_one")
    for n in range(1, 5):
        merged = ingest.merge_deliveries(spark, lines_of(spark, dict(list(files.items())[:n])), step)
    assert state(merged) == expected
    assert state(ingest.merge_deliveries(spark, lines_of(spark, files), step)) == expected
    assert len(loads.loads(spark, step)) == 4
    assert ingest.merge_deliveries(spark, lines_of(spark, {}), str(tmp_path / "none")).count() == 0


def test_a_file_without_a_declared_column_is_not_merged(spark, tmp_path):
    lines = lines_of(spark, {"a.csv": [record(1)]}).replace(HEADER, HEADER.replace("Area", "Zone"))
    with pytest.raises(MissingColumnError, match="a.csv.*Area"):
        ingest.merge_deliveries(spark, lines, str(tmp_path / "table"))


def test_all_delivered_policies_are_merged(spark, small_dir):
    merged = ingest.merge_policy_deliveries(spark, small_dir)
    delivered = ingest.policy_schema_project(spark, small_dir).where("IDpol is not null")
    assert merged.count() == delivered.select("IDpol").distinct().count() == merged.select("IDpol").distinct().count()
    names = policy_csv_lines(spark, small_dir).select("file_name").distinct().count()
    assert merged.selectExpr("count(distinct last_file)").collect()[0][0] <= names
