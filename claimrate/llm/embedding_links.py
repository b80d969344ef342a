"""Near-duplicate embeddings by E8 lattice hashing, confirmed by cosine.

Each table projects unit vectors onto a few groups of eight random directions
and rounds every group to its nearest point of the E8 lattice, the densest
packing in eight dimensions. Vectors that round alike meet; so do vectors that
would have, had one of them been a little closer to a neighbouring lattice
point. The meeting pairs are checked exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimrate.llm.shared import deal_blocks, linked_groups, spanning_links, spread_join
from claimrate.llm.words import mix
from claimrate.sources.storage import cut_lineage, stored
from claimrate.workers import ship_package_code


@dataclass(frozen=True)
class Lattice:
    """How vectors meet: ``blocks`` lattice points make a key, and each table also probes some neighbouring keys.

    A larger scale makes cells finer. With these values, all of 2,000 random
    pairs at a cosine of exactly 0.95 in 64 dimensions met.
    """

    tables: int = 16
    blocks: int = 2
    scale: float = 4.5
    probes: int = 2
    seed: int = 8


def nearest_e8(x: np.ndarray) -> np.ndarray:
    """Nearest E8 point to each row of eight, doubled so that it is whole.

    E8 is D8 (whole numbers with an even sum) and D8 moved by one half; the
    nearest point of D8 is the rounded one, or with an odd sum the one that
    rounds the worst coordinate the other way.
    """
    best = None
    for shift in (0.0, 0.5):
        y = x - shift
        point = np.rint(y)
        gap = y - point
        worst = np.abs(gap).argmax(axis=1)
        rows = np.flatnonzero(point.sum(axis=1) % 2)
        point[rows, worst[rows]] += np.where(gap[rows, worst[rows]] < 0, -1, 1)
        point += shift
        distance = np.square(x - point).sum(axis=1)
        if best is None:
            best = point, distance
        else:
            best = np.where((distance < best[1])[:, None], point, best[0]), None
    return (2 * best[0]).astype(np.int64)


def lattice_keys(vectors: np.ndarray, how: Lattice) -> np.ndarray:
    """Keys of each unit vector, (vectors, tables, 1 + probes): its own cell's first, then those of the closest neighbours."""
    size, width = vectors.shape
    rng = np.random.RandomState(how.seed)
    steps = _neighbours()
    keys = np.zeros((size, how.tables, 1 + how.probes), np.uint64)
    for table in range(how.tables):
        directions = np.linalg.qr(rng.normal(size=(width + 8 * how.blocks, 8 * how.blocks)))[0][:width]
        seen = (vectors @ directions * how.scale * np.sqrt(1 + 8 * how.blocks / width)).reshape(size, how.blocks, 8)
        points = np.stack([nearest_e8(seen[:, b]) for b in range(how.blocks)], axis=1)
        weights = rng.randint(1, 2**62, (how.blocks, 8)).astype(np.uint64) * np.uint64(2) + np.uint64(1)
        own = (points.astype(np.uint64) * weights).sum(axis=(1, 2), dtype=np.uint64) + np.uint64(table)
        keys[:, table, 0] = mix(own)
        # the further a vector lies towards a neighbouring point, the closer it is to that point's cell
        toward = (seen - points / 2) @ steps.T
        step_keys = (2 * steps).astype(np.int64).astype(np.uint64) @ weights.T
        if how.probes:
            flat = toward.reshape(size, -1)
            best = np.argpartition(-flat, how.probes - 1, axis=1)[:, : how.probes]
            block, step = np.divmod(best, len(steps))
            keys[:, table, 1:] = mix(own[:, None] + step_keys[step, block])
    return keys


def _neighbours() -> np.ndarray:
    """The 240 shortest vectors of E8."""
    steps = []
    for i in range(8):
        for j in range(i):
            for a in (-1, 1):
                for b in (-1, 1):
                    step = np.zeros(8)
                    step[i], step[j] = a, b
                    steps.append(step)
    halves = np.array(np.meshgrid(*[[-0.5, 0.5]] * 8)).reshape(8, -1).T
    return np.vstack([steps, halves[(halves < 0).sum(axis=1) % 2 == 0]])


def unit_vectors(vectors: list[list]) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors of one length are usable, and their unit vectors; zero and non-finite ones are not."""
    x = np.array(vectors, float)
    peak = np.abs(x).max(axis=1)
    rows = np.flatnonzero(np.isfinite(peak) & (peak > 0))
    x = x[rows] / peak[rows][:, None]
    return rows, x / np.linalg.norm(x, axis=1)[:, None]


def _hashed(embeddings: DataFrame, how: Lattice, vec_id: str, embedding: str) -> DataFrame:
    """Unit vectors with a fingerprint and their lattice keys; null where a vector is of no use."""
    ship_package_code()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units: list = [None] * batch.num_rows
            keys: list = [None] * batch.num_rows
            vectors = batch.column(1).to_pylist()
            for width in {len(v) for v in vectors if v}:
                same = [i for i, v in enumerate(vectors) if v and len(v) == width]
                rows, x = unit_vectors([vectors[i] for i in same])
                if len(rows):
                    found = lattice_keys(x, how).reshape(len(rows), -1) + np.uint64(width)
                    for row, unit, own in zip(rows, x, found.view(np.int64)):
                        units[same[row]], keys[same[row]] = unit.tobytes(), np.unique(own)
            prints = [None if u is None else hashlib.blake2b(u, digest_size=16).digest() for u in units]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(units, pa.binary()), pa.array(prints, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                ["id", "unit", "print", "cells"],
            )

    rows = embeddings.select(F.col(vec_id).cast("long").alias("id"), F.col(embedding).cast("array<double>").alias("v"))
    return rows.mapInArrow(sign, "id long, unit binary, print binary, cells array<long>")


def _close(pairs: DataFrame, leaders: DataFrame, cosine: float) -> DataFrame:
    """Pairs whose cosine, in double precision, is at least ``cosine``."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                alike = np.array([
                    len(x) == len(y) and np.frombuffer(x) @ np.frombuffer(y) >= cosine
                    for x, y in zip(batch.column("unit_a").to_pylist(), batch.column("unit_b").to_pylist())
                ])
                yield batch.select(["a", "b"]).filter(pa.array(alike))

    unit = leaders.select("id", "unit")
    both = pairs.join(unit.toDF("a", "unit_a"), "a").join(unit.toDF("b", "unit_b"), "b")
    return both.select("a", "b", "unit_a", "unit_b").mapInArrow(check, "a long, b long")


def _close_in_families(families: DataFrame, leaders: DataFrame, cosine: float, block: int) -> DataFrame:
    """Links within families of vectors (id, family), found block by block."""

    def link(part: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"a": [], "b": []}, dtype="int64")]
        for _, group in part.groupby(["family", part["unit"].map(len)], sort=False):
            x = np.frombuffer(b"".join(group["unit"])).reshape(len(group), -1)
            a, b = spanning_links(group["id"].to_numpy(), x @ x.T >= cosine)
            found.append(pd.DataFrame({"a": a, "b": b}))
        return pd.concat(found)

    dealt = deal_blocks(families.join(leaders.select("id", "unit"), "id"), "family", block)
    return dealt.select("task", "id", "family", "unit").groupBy("task").applyInPandas(link, "a long, b long")


def _count_links(members: DataFrame, cosine: float, block: int) -> DataFrame:
    """Linked vectors of each member within its component: (id, n), each with itself among them.

    ``members`` has id, component, unit and copies.
    """

    def count(part: pd.DataFrame) -> pd.DataFrame:
        counted = []
        for _, group in part.groupby("component", sort=False):
            x = np.frombuffer(b"".join(group["unit"])).reshape(len(group), -1)
            side, copies = (group["part"] - group["other"]).to_numpy(), group["copies"].to_numpy()
            low, high = side <= 0, side >= 0
            linked = np.zeros(len(group), np.int64)
            rows, columns = np.flatnonzero(low), np.flatnonzero(high)
            for start in range(0, len(rows), 512):
                some = rows[start : start + 512]
                alike = x[some] @ x[columns].T >= cosine
                linked[some] += alike @ copies[columns]
                if not (low & high).any():
                    linked[columns] += copies[some] @ alike
            counted.append(pd.DataFrame({"id": group["id"], "n": linked}))
        return pd.concat(counted)

    dealt = deal_blocks(members, "component", block).select("task", "id", "component", "unit", "copies", "part", "other")
    return dealt.groupBy("task").applyInPandas(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def embedding_groups(
    embeddings: DataFrame, cosine: float = 0.95, how: Lattice = Lattice(), block: int = 2000,
    vec_id: str = "vec_id", embedding: str = "embedding",
) -> DataFrame:
    """Links and groups of near-duplicate vectors.

    Two vectors link when their cosine in double precision is at least
    ``cosine``. Returns one row per input row: vec_id, n_links (other rows
    linked to it directly), component_id (smallest vec_id reachable) and kept
    (it is that smallest one). Null, empty and zero vectors and those with null
    or non-finite components link with nothing, as do vectors of different
    lengths. Repeated rows link with each other. Rows without a vec_id stay
    alone unless a row with one has the same vector. Other columns are ignored.
    """
    signed = cut_lineage(_hashed(embeddings, how, vec_id, embedding))
    classes = signed.where("print is not null").groupBy("print").agg(F.min("id").alias("rep"), F.count("*").alias("copies"))
    copied = stored(classes.where("copies > 1"))
    named = spread_join(signed.select("id", "print"), copied, "print", "id")
    named = named.select("id", F.coalesce("rep", "id").alias("rep"), F.coalesce("copies", F.lit(1)).alias("copies"))
    leaders = signed.where("print is not null and id is not null").join(copied, "print", "left")
    leaders = leaders.where("rep is null or id = rep").dropDuplicates(["id"])
    leaders = cut_lineage(leaders.select("id", "unit", "cells", F.coalesce("copies", F.lit(1)).alias("copies")))

    cells = leaders.select("id", F.explode("cells").alias("cell"))
    groups = linked_groups(
        cells, "cell", lambda pairs: _close(pairs, leaders, cosine), lambda families: _close_in_families(families, leaders, cosine, block)
    )
    members = leaders.join(groups, leaders.id == groups.node).select("id", "component", "unit", "copies")
    links = _count_links(members, cosine, block).toDF("node", "n").join(groups, "node")
    component = F.coalesce("component", "rep", "id")
    # a vector's links include itself and its copies
    others = F.coalesce("n", "copies") - 1
    return named.join(links, named.rep == links.node, "left").select(
        F.col("id").alias("vec_id"), others.cast("long").alias("n_links"), component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"),
    )
