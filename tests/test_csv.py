import pytest

from claimrate.sources.policy_csv import header_report, parse_policy_lines, require_declared_columns
from claimrate.sources.policy_table import MissingColumnError, project_schema

HEADER_A = '"",IDpol,ClaimNb,Exposure,Area,VehPower,VehAge,DrivAge,BonusMalus,VehBrand,VehGas,Density,Region,Notes'
HEADER_B = "IDpol,ClaimNb,Exposure,Area,VehPower,VehAge,DrivAge,BonusMalus,VehBrand,VehGas,Region,Density,Notes"

# Made-up delivery files for the test: two layouts, quoting, null tokens and a blank line.
LINES = [
    ("a.csv", 1, HEADER_A),
    ("a.csv", 2, '1,600000000001,0,0.5,"D",5,3,40,50,"B12 ","Regular",120,"R82","a ""quoted"", note"'),
    ("a.csv", 3, ""),
    ("a.csv", 4, "2,1e+05,NA,,A,4.0,n/a,30,50,B1,Diesel,NULL,R11"),
    ("b.csv", 1, HEADER_B),
    ("b.csv", 2, "600000000002,1,1,d,6,2,25,60,B2,diesel ,R53,55.5,été"),
    ("b.csv", 3, "6.00000006008e+11,0,0.25,F,7,0,70,100,B3,Regular,R24,10"),
]


def _lines(spark, rows=LINES):
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_fields_bind_by_header_name_and_keep_text(spark):
    got = {(r.file_name, r.line_no): r for r in parse_policy_lines(_lines(spark)).collect()}
    assert len(got) == 4
    a2 = got[("a.csv", 2)]
    assert (a2.IDpol, a2.VehBrand, a2.Region, a2.Density, a2.Notes) == (
        "600000000001",
        "B12 ",
        "R82",
        "120",
        'a "quoted", note',
    )
    a4 = got[("a.csv", 4)]
    assert (a4.IDpol, a4.ClaimNb, a4.Exposure, a4.VehPower, a4.VehAge, a4.Density, a4.Notes) == (
        "1e+05",
        None,
        None,
        "4.0",
        None,
        None,
        None,
    )
    b2 = got[("b.csv", 2)]
    assert (b2.Area, b2.VehGas, b2.Region, b2.Density, b2.Notes) == ("d", "diesel ", "R53", "55.5", "été")


def test_projection_types_the_declared_columns(spark):
    rows = {r.IDpol: r for r in project_schema(parse_policy_lines(_lines(spark))).collect()}
    assert set(rows) == {600000000001, 100000, 600000000002, 600000006008}
    assert rows[100000].VehPower == 4 and rows[100000].ClaimNb is None
    assert rows[600000000002].Density == 55.5


def test_header_report(spark):
    got = {r.file_name: r for r in header_report(_lines(spark)).collect()}
    assert got["a.csv"].has_index_column and got["a.csv"].column_order_matches
    assert got["a.csv"].n_records == 2 and got["a.csv"].extra_columns == ["Notes"]
    assert not got["b.csv"].has_index_column and not got["b.csv"].column_order_matches
    assert got["b.csv"].missing_columns == []


def test_missing_declared_column_names_file_and_column(spark):
    bad = LINES + [("c.csv", 1, "IDpol,ClaimNb,Exposure"), ("c.csv", 2, "9,0,1")]
    with pytest.raises(MissingColumnError, match="c.csv.*Area"):
        require_declared_columns(_lines(spark, bad))


def test_delivered_files_read_as_lines(spark, tmp_path):
    from claimrate.sources.policy_csv import read_csv_files_as_lines

    folder = tmp_path / "deliveries"
    folder.mkdir()
    # Two made-up delivery files in the two layouts.
    (folder / "one.csv").write_text(HEADER_A + "\n" + LINES[1][2] + "\n\n" + LINES[3][2] + "\n")
    (folder / "two.csv").write_text(HEADER_B + "\r\n" + LINES[5][2] + "\r\n")
    lines = read_csv_files_as_lines(spark, str(folder))
    assert sorted((r.file_name, r.line_no) for r in lines.collect())[:2] == [("one.csv", 1), ("one.csv", 2)]
    parsed = {(r.file_name, r.line_no): r for r in parse_policy_lines(lines).collect()}
    assert set(parsed) == {("one.csv", 2), ("one.csv", 4), ("two.csv", 2)}
    assert parsed[("two.csv", 2)].Notes == "été" and parsed[("one.csv", 2)].VehBrand == "B12 "


def write_lines(spark, path, files):
    rows = [(n * 1000 + i, name, i, line) for n, (name, lines) in enumerate(files) for i, line in enumerate(lines, 1)]
    spark.createDataFrame(rows, "line_id long, file_name string, line_no long, line string").write.mode("append").parquet(path)


def test_files_that_arrive_later_in_a_session_are_read(spark, tmp_path):
    path = str(tmp_path / "lines")
    write_lines(spark, path, [("a.csv", ["IDpol,Area", "1,A"])])
    assert parse_policy_lines(spark.read.parquet(path)).count() == 1
    write_lines(spark, path, [("b.csv", ["Area,IDpol", "B,2", "C,3"])])
    found = parse_policy_lines(spark.read.parquet(path), ("IDpol", "Area")).collect()
    assert {(r.IDpol, r.Area) for r in found} == {("1", "A"), ("2", "B"), ("3", "C")}


def test_columns_far_to_the_right_are_bound(spark, tmp_path):
    path = str(tmp_path / "lines")
    more = ",".join(f"x{i}" for i in range(150))
    write_lines(spark, path, [("a.csv", [f"{more},Area", ",".join("9" * 150) + ",D"])])
    assert [r.Area for r in parse_policy_lines(spark.read.parquet(path), ("Area",)).collect()] == ["D"]
