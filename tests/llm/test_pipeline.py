"""The whole corpus pipeline on a few made-up documents with odd rows, and on none."""

import random

import pytest

import corpus_pipeline
from claimrate.sources.tables import table_path

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.mark.parametrize("n", [0, 40])
def test_pipeline_packs_what_it_keeps(spark, tmp_path, n):
    rng = random.Random(n)
    rows = [(i, " ".join(f"w{rng.randrange(500)}x" for _ in range(30)), "en", "ab"[i % 2], None) for i in range(n)]
    if rows:
        rows += [(100, rows[0][1], "en", "a", 5), (101, None, None, None, None), (None, "no id at all here", "en", "b", 1), rows[3]]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(table_path(str(tmp_path), "documents"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(table_path(str(tmp_path), "labels"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    ids = set(packed.doc_id.dropna().astype(int))
    assert 100 not in ids and ids <= set(range(n)) and len(ids) >= 0.7 * n
    assert all(packed.groupby("sequence_id").length.sum() <= 2048)
