"""Jobs over embeddings and web pages, against plain recomputation on small made-up rows."""

import base64
import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimrate.llm import embedding_links, host_reputation, vector_search, warc


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.RandomState(0)
    x = rng.normal(size=(300, 32))
    x[200:] = x[rng.randint(0, 40, 100)] + rng.normal(size=(100, 32)) * 0.25
    x[290:] = x[200:210]
    rows = [(i, [float(v) for v in row], i % 3, "x") for i, row in enumerate(x)]
    odd = [None, [], [0.0] * 32, [None] + [1.0] * 31, [float("nan")] * 32, [float("inf")] * 32]
    return rows + [(300 + i, v, None, None) for i, v in enumerate(odd)]


SCHEMA = "vec_id long, embedding array<double>, id int, component string"


def test_embedding_groups_equal_brute_force(spark, vectors):
    x = np.array([v for _, v, _, _ in vectors[:300]])
    x /= np.linalg.norm(x, axis=1)[:, None]
    linked = x @ x.T >= 0.95
    label = np.arange(300)
    for _ in range(300):
        label = np.array([label[row].min() for row in linked])
    expected = {i: (int(linked[i].sum()) - 1, int(label[i])) for i in range(300)} | {i: (0, i) for i in range(300, 306)}
    for block in (2000, 3):
        found = embedding_links.embedding_groups(spark.createDataFrame(vectors, SCHEMA), block=block).collect()
        assert {r.vec_id: (r.n_links, r.component_id) for r in found} == expected
        assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_lattice_points_are_nearest():
    """No lattice vector next to the one found is closer."""
    x = np.random.RandomState(1).normal(size=(200, 8)) * 2
    points = embedding_links.nearest_e8(x) / 2
    gaps = np.square(x - points).sum(axis=1)
    for step in embedding_links._neighbours():
        assert (np.square(x - points - step).sum(axis=1) >= gaps - 1e-9).all()


def test_top_k_equals_brute_force(spark, vectors):
    ids, x = np.arange(300), np.floor(np.array([v for _, v, _, _ in vectors[:300]]) * 1024).astype(int)
    expected = set()
    for q in range(0, 300, 20):
        score = x @ x[q]
        order = [i for i in np.lexsort((ids, -score)) if i != q][:10]
        expected |= {(q, rank, int(i), int(score[i])) for rank, i in enumerate(order, 1)}
    found = vector_search.top_k(spark.createDataFrame(vectors, SCHEMA), F.col("vec_id") % 20 == 0, query_rows=4, block_rows=50)
    assert {tuple(r) for r in found.collect()} == expected


def test_empty_vector_tables(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert embedding_links.embedding_groups(nothing).count() == 0
    assert vector_search.top_k(nothing, F.lit(True)).count() == 0


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def test_archives_read_back_what_was_written(spark, tmp_path):
    record = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    htmls = ["<p>a</p>", None, "", "<p>a</p>", record, f"x{record}y WARC/1.1\r\n", "ünï\r\n\r\n", "z" * 100_000, "WARC/1.1\r\n" * 50]
    htmls += [f"page {i} {record * (i % 3)}" for i in range(200)]
    warc.write_archives(pages(spark, [(i, f"http://a b/{i}\r\n", h) for i, h in enumerate(htmls)]), str(tmp_path / "warc"), records_per_file=20)
    first = {}
    for i, h in enumerate(htmls):
        first.setdefault(h or "", i)
    expected = set()
    for i, h in enumerate(htmls):
        raw, lead = (h or "").encode(), first[h or ""]
        digest = base64.b32encode(hashlib.sha1(raw).digest()).decode()
        expected.add((i, len(raw), digest, "response" if lead == i else "revisit", None if lead == i else lead))
    default = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in (default, "2000"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            found = warc.read_archives(spark, str(tmp_path / "warc")).collect()
            assert len(found) == len(htmls) and {tuple(r) for r in found} == expected
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", default)


def test_page_verdicts(spark):
    """Made-up hosts: one with a bad record, one with a single bad page, one unknown."""
    rules = [host_reputation.Rule("block", "net/"), host_reputation.Rule("allow", "example.net/en/")]
    rows = [(i, f"http://bad.example.com/{i}", "") for i in range(60)] + [(100 + i, f"http://www.good.org/{i}?q", "") for i in range(200)]
    rows += [
        (500, "http://few.example.org/1", ""), (501, "HTTP://WWW.Example.NET/en/x#y", ""), (502, "x://example.net?a=/en/", ""),
        (503, None, ""), (504, "nothing", ""), (505, "http://notexample.net/en/", ""),
    ]
    outcomes = spark.createDataFrame([(i, 1) for i in range(50)] + [(100 + i, 0) for i in range(200)] + [(500, 1)], "page_id long, bad int")
    found = {r.page_id: r for r in host_reputation.judge_pages(pages(spark, rows), outcomes, rules).collect()}
    assert len(found) == len(rows)
    assert found[59].verdict == "block" and found[59].rule is None
    assert found[100].verdict == found[500].verdict == found[503].verdict == "allow"
    assert (found[501].host, found[501].path, found[501].rule, found[501].verdict) == ("www.example.net", "/en/x", "example.net/en/", "allow")
    assert (found[502].host, found[502].path, found[502].rule) == ("example.net", "", None)
    assert (found[503].host, found[503].path, found[504].host) == ("", "", "")
    assert found[505].rule == "net/" and found[505].verdict == "block"


def test_copied_blocks_of_queries_are_never_broadcast(spark):
    asked = spark.createDataFrame([(2, b"q", b"v")], "width int, query_ids binary, queries binary")
    file = spark.createDataFrame([(block, 2, b"c") for block in range(3)], "block long, width int, cells binary")
    met = vector_search.every_meeting(asked, file, 3)
    assert met.count() == 3 and "Broadcast" not in met._jdf.queryExecution().executedPlan().toString()
