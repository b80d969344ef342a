"""Exact top-k search by inner product over a vector-approximation file.

The file holds one byte for each component instead of the component itself. A
scan of it bounds the score of every vector for every query from below and
above. Exact vectors are then read in the order of what they can reach at best,
and no further once the k-th score found exceeds that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimrate.sources.storage import stored
from claimrate.workers import ship_package_code

CELLS = 256


def whole_vectors(embeddings: DataFrame, scale: int, vec_id: str, embedding: str) -> DataFrame:
    """Usable vectors with components floor(scale * x): id, v. Of rows that repeat an id, the smallest vector counts."""
    v = F.col(embedding).cast("array<double>")
    fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size(v) > 0)
    rows = embeddings.where(F.col(vec_id).isNotNull() & v.isNotNull() & fine)
    scaled = F.transform(v, lambda x: F.floor(x * F.lit(float(scale))).cast("long"))
    return rows.select(F.col(vec_id).cast("long").alias("id"), scaled.alias("v")).groupBy("id").agg(F.min("v").alias("v"))


def _blocks(vectors: DataFrame, rows: int) -> tuple[DataFrame, int]:
    """Deal vectors of each length into blocks of about ``rows``, by a hash of their ids."""
    count = max(1, -(-vectors.count() // rows))
    return vectors.withColumns({"block": F.pmod(F.xxhash64("id"), F.lit(count)), "width": F.size("v")}), count


def approximate(part: pd.DataFrame) -> pd.DataFrame:
    """One block of the file: ids, a byte for each component, and what the bytes stand for."""
    x = np.stack(part["v"]).astype(float)
    low = x.min(axis=0)
    step = np.ceil((x.max(axis=0) - low + 1) / CELLS)
    cells = ((x - low) // step).astype(np.uint8)
    return pd.DataFrame({
        "block": part["block"].iloc[:1], "width": part["width"].iloc[:1], "ids": [part["id"].to_numpy(np.int64).tobytes()],
        "cells": [cells.tobytes()], "low": [low.tobytes()], "step": [step.tobytes()],
    })


def bounds(queries: np.ndarray, cells: np.ndarray, low: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product of each query with any whole vector in each row's cells."""
    middle = low + cells * step + (step - 1) / 2
    centre, reach = queries @ middle.T, np.abs(queries) @ ((step - 1) / 2)
    return centre - reach[:, None], centre + reach[:, None]


def _scan(k: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, asked = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["query_ids"], np.int64)
                queries = np.frombuffer(row["queries"], f"i{len(row['queries']) // (len(asked) * row['width'])}")
                queries = queries.reshape(len(asked), -1).astype(float)
                cells = np.frombuffer(row["cells"], np.uint8).reshape(len(ids), -1).astype(float)
                least, most = bounds(queries, cells, np.frombuffer(row["low"]), np.frombuffer(row["step"]))
                own = asked[:, None] == ids
                least[own] = most[own] = -np.inf
                enough = np.partition(least, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(asked), -np.inf)
                q, v = np.nonzero((most >= enough[:, None]) & ~own)
                yield pa.RecordBatch.from_pydict({"query_id": asked[q], "vec_id": ids[v], "least": least[q, v], "most": most[q, v]})

    return scan


def gather(part: pd.DataFrame) -> pd.DataFrame:
    """One block of queries, in the shortest whole numbers that hold them."""
    x = np.stack(part["v"]).astype(np.int64)
    short = next(kind for kind in (np.int16, np.int32, np.int64) if (x.astype(kind) == x).all())
    return pd.DataFrame({"width": part["width"].iloc[:1], "query_ids": [part["id"].to_numpy(np.int64).tobytes()], "queries": [x.astype(short).tobytes()]})


def every_meeting(asked: DataFrame, file: DataFrame, count: int) -> DataFrame:
    """Each block of queries beside each of the file's ``count`` blocks.

    The copies of the queries grow with the product of both, far beyond what
    the size of the queries suggests, so they are shuffled and never broadcast.
    """
    copied = asked.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long"))))
    return copied.hint("merge").join(file.hint("merge"), ["block", "width"])


def _scores(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Exact whole-number scores of pairs."""
    both = pairs.join(vectors.toDF("query_id", "_q"), "query_id").join(vectors.toDF("vec_id", "_v"), "vec_id")
    score = F.aggregate(F.zip_with("_q", "_v", lambda a, b: a * b), F.lit(0).cast("long"), lambda total, x: total + x)
    return both.select("query_id", "vec_id", score.alias("score"))


def top_k(
    embeddings: DataFrame, is_query: F.Column, k: int = 10, scale: int = 1024,
    query_rows: int = 512, block_rows: int = 4096, vec_id: str = "vec_id", embedding: str = "embedding",
) -> DataFrame:
    """The k vectors with the highest inner product for every query, exactly.

    Components count as floor(scale * x). ``is_query`` picks the queries among
    the rows; each is compared with every other row, in blocks. Returns
    query_id, rank (from 1), vec_id and score; ties go to the smaller vec_id,
    and a query with fewer than k others gets them all. Vectors that are null or
    empty or hold null or non-finite components take no part, nor do rows
    without a vec_id; vectors meet only others of their length. Other columns
    are ignored.
    """
    ship_package_code()
    vectors = stored(whole_vectors(embeddings, scale, vec_id, embedding))
    wanted = stored(vectors.join(embeddings.where(is_query).select(F.col(vec_id).cast("long").alias("id")).distinct(), "id", "left_semi"))
    dealt, count = _blocks(vectors, block_rows)
    layout = "block long, width int, ids binary, cells binary, low binary, step binary"
    file = stored(dealt.groupBy("block", "width").applyInPandas(approximate, layout))

    asked = _blocks(wanted, query_rows)[0].groupBy("block", "width").applyInPandas(gather, "width int, query_ids binary, queries binary")
    found = stored(every_meeting(asked, file, count).mapInArrow(_scan(k), "query_id long, vec_id long, least double, most double"))

    by_query = Window.partitionBy("query_id")
    sure = F.row_number().over(by_query.orderBy(F.desc("least"), "vec_id"))
    reach = found.withColumn("_sure", sure).withColumn("_enough", F.max(F.when(F.col("_sure") == k, F.col("least"))).over(by_query))
    reach = reach.where("_enough is null or most >= _enough")
    queue = stored(reach.select("query_id", "vec_id", "most", F.row_number().over(by_query.orderBy(F.desc("most"), "vec_id")).alias("turn")))
    best_first = by_query.orderBy(F.desc("score"), "vec_id")
    first = stored(_scores(queue.where(F.col("turn") <= 2 * k), vectors))
    certain = first.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") == k).select("query_id", F.col("score").alias("_kth"))
    rest = queue.where(F.col("turn") > 2 * k).join(certain, "query_id").where("most >= _kth")
    ranked = first.unionByName(_scores(rest.select("query_id", "vec_id"), vectors)).withColumn("rank", F.row_number().over(best_first))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
