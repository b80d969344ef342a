"""Near-duplicate documents by HyperMinHash signatures, confirmed on their full shingle sets.

A document's set is its distinct runs of a few words. One pass over the texts
hashes the set into registers: each keeps the smallest hash of its share of the
set as a leading-zero count and some mantissa bits. Bands of registers bring
similar documents together; the registers' collision-corrected estimate drops
pairs that are far too different; the full sets decide the rest.

Copies with equal sets are one class from the start. Within a band's bucket, a
few pairs per document connect what is alike; only documents that these leave
in different components are compared pair by pair. So a group of thousands of
copies costs a few comparisons per document, and no link between different
texts is passed over.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimrate.llm.shared import deal_blocks, linked_groups, spanning_links, spread_join
from claimrate.llm.words import hash_words, mix, small_batches
from claimrate.sources.storage import cut_lineage, stored
from claimrate.workers import ship_package_code

MANTISSA_BITS = 10
EMPTY = 0xFFFF
# Bytes of text whose shingles a task works out at a time; they take some twenty times that in memory.
TEXT_AT_A_TIME = 1 << 19


@dataclass(frozen=True)
class Similarity:
    """Which documents are near-duplicates, and how signatures are laid out.

    Documents link when ``100 * common shingles >= percent * shingles of either``.
    At 80 % and 6 registers a band, a linked pair shares none of the 32 bands
    with a chance of about 6 in 100,000.
    """

    words: int = 5
    percent: int = 80
    bands: int = 32
    band_registers: int = 6

    @property
    def registers(self) -> int:
        return self.bands * self.band_registers


def shingle_sets(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, one after another, and where each text's set starts.

    A text of fewer words has its whole word sequence as its only shingle; one
    without words has none.
    """
    found = hash_words(column)
    first, last = found.first[:-1], found.first[1:]
    n = len(found.hashes)
    end = np.repeat(last, last - first)
    begin = np.repeat(first, last - first)
    at = np.arange(n)
    here = at[(at == begin) | (at + words <= end)]
    padded = np.concatenate([found.hashes, np.zeros(words, np.uint64)])
    total = np.zeros(len(here), np.uint64)
    # unrelated factors, so that no exchange of words leaves the sum as it was
    factors = mix(np.arange(1, words + 1, dtype=np.uint64)) | np.uint64(1)
    for k, factor in enumerate(factors):
        total += np.where(here + k < end[here], padded[here + k] * factor, np.uint64(0))
    total = mix(total)
    bounds = np.searchsorted(here, found.first)
    for a, b in zip(bounds[:-1], bounds[1:]):
        total[a:b].sort()
    new = np.ones(len(total), bool)
    new[1:] = total[1:] != total[:-1]
    new[bounds[:-1][bounds[:-1] < len(total)]] = True
    kept = np.concatenate([[0], np.cumsum(new)])
    return total[new], kept[bounds]


def registers_of(sets: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """One row of registers per set: leading zeros and mantissa of the smallest hash in each register's range."""
    texts = len(bounds) - 1
    out = np.full((texts, size), EMPTY, np.uint16)
    if not len(sets):
        return out
    owner = np.repeat(np.arange(texts), np.diff(bounds))
    slot = (((sets >> np.uint64(32)) * np.uint64(size)) >> np.uint64(32)).astype(np.int64)
    cell = owner * size + slot
    lead = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]]))
    rest = (sets[lead] * np.uint64(size)) | np.uint64(1)
    zeros = 64 - np.frexp(rest.astype(np.float64))[1]
    zeros = np.clip(zeros, 0, 62).astype(np.uint64)
    mantissa = (rest << zeros << np.uint64(1)) >> np.uint64(64 - MANTISSA_BITS)
    out.reshape(-1)[cell[lead]] = ((zeros << np.uint64(MANTISSA_BITS)) | mantissa).astype(np.uint16)
    return out


def filled(registers: np.ndarray) -> np.ndarray:
    """Registers without a hash take another's value, tried in the same order for every document."""
    out = registers.copy()
    size = registers.shape[1]
    order = np.random.RandomState(size)
    some = (registers != EMPTY).any(axis=1)
    for step in range(4 * size):
        holes = some[:, None] & (out == EMPTY)
        if not holes.any():
            break
        # after many tries, walk through the neighbours so that every hole is filled
        source = order.randint(0, size, size) if step < 3 * size else (np.arange(size) + step - 3 * size + 1) % size
        rows, slots = np.nonzero(holes)
        out[rows, slots] = registers[rows, source[slots]]
    return out


def band_keys(registers: np.ndarray, bands: int) -> np.ndarray:
    """A 64-bit key for each band of each document."""
    parts = filled(registers).astype(np.uint64).reshape(len(registers), bands, -1)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), parts.shape[:2]).copy()
    for k in range(parts.shape[2]):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, k])
    return keys.view(np.int64)


def estimated_similarity(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Jaccard estimate from registers, less the registers expected to agree by chance; and registers in use."""
    used = ((a != EMPTY) | (b != EMPTY)).sum(axis=1)
    equal = ((a == b) & (a != EMPTY)).sum(axis=1)
    chance = 0.7213 * 2.0**-MANTISSA_BITS * n_a * n_b / np.square(n_a + n_b)
    share = equal / np.maximum(used, 1)
    return (share - chance) / (1 - chance), used


def _binary(rows: list[bytes]) -> pa.Array:
    return pa.array(rows, pa.binary())


def signatures(documents: DataFrame, rule: Similarity, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: set size, a 128-bit fingerprint of the set, registers and band keys."""
    ship_package_code()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1, TEXT_AT_A_TIME):
            sets, bounds = shingle_sets(batch.column(1), rule.words)
            sizes = np.diff(bounds)
            regs = registers_of(sets, bounds, rule.registers)
            keys = band_keys(regs, rule.bands)
            sums = np.concatenate([np.zeros((1, 2), np.uint64), np.stack([np.cumsum(sets), np.cumsum(mix(sets))], 1)])
            prints = (sums[bounds[1:]] - sums[bounds[:-1]]).astype(np.uint64)
            some = sizes > 0
            bands = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum(some * rule.bands)]), pa.int32()), pa.array(keys[some].reshape(-1))
            )
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    _binary([p.tobytes() for p in prints]),
                    _binary([r.tobytes() for r in regs]),
                    bands,
                ],
                ["id", "n", "print", "registers", "bands"],
            )

    rows = documents.select(F.col(doc_id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(sign, "id long, n long, print binary, registers binary, bands array<long>")


def _likely(pairs: DataFrame, classes: DataFrame, rule: Similarity) -> DataFrame:
    """Pairs whose registers leave a link possible."""
    side = classes.select("id", "n", "registers")
    a = side.toDF("a", "n_a", "regs_a")
    b = side.toDF("b", "n_b", "regs_b")
    both = pairs.join(a, "a").join(b, "b")
    both = both.where(F.greatest("n_a", "n_b") * rule.percent <= F.least("n_a", "n_b") * 100)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            regs = [
                np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, rule.registers)
                for c in ("regs_a", "regs_b")
            ]
            sizes = [batch.column(c).to_numpy().astype(float) for c in ("n_a", "n_b")]
            guess, used = estimated_similarity(*regs, *sizes)
            # five standard deviations of the estimate at the threshold
            level = rule.percent / 100
            fine = guess >= level - 5 * np.sqrt(level * (1 - level) / np.maximum(used, 1))
            yield batch.select(["a", "b"]).filter(pa.array(fine))

    return both.select("a", "b", "n_a", "n_b", "regs_a", "regs_b").mapInArrow(judge, "a long, b long")


def _full_sets(documents: DataFrame, wanted: DataFrame, rule: Similarity, doc_id: str, text: str) -> DataFrame:
    """Shingle sets of the documents in ``wanted`` (id): id, shingles."""
    rows = documents.select(F.col(doc_id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1, TEXT_AT_A_TIME):
            sets, bounds = shingle_sets(batch.column(1), rule.words)
            values = [sets[i:j].tobytes() for i, j in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), _binary(values)], ["id", "shingles"])

    return rows.join(wanted, "id", "left_semi").mapInArrow(full, "id long, shingles binary")


def _confirmed(pairs: DataFrame, documents: DataFrame, rule: Similarity, doc_id: str, text: str) -> DataFrame:
    """Pairs whose full shingle sets are similar enough."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = _full_sets(documents, wanted, rule, doc_id, text)

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fine = np.zeros(batch.num_rows, bool)
            for i, (x, y) in enumerate(zip(batch.column("set_a"), batch.column("set_b"))):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                merged = np.concatenate([x, y])
                merged.sort()
                common = int((merged[1:] == merged[:-1]).sum())
                fine[i] = common > 0 and 100 * common >= rule.percent * (len(merged) - common)
            yield batch.select(["a", "b"]).filter(pa.array(fine))

    sides = pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    return sides.select("a", "b", "set_a", "set_b").mapInArrow(decide, "a long, b long")


def common_shingles(sets: list[np.ndarray], columns: int = 8192) -> np.ndarray:
    """Number of shingles that every two sets share, as products of their 0/1 tables, some columns at a time."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.where(times > 1, np.cumsum(times > 1) - 1, -1)[column]
    order = np.argsort(shared, kind="stable")
    common = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(shared.max(initial=-1)) + 1, columns):
        a, b = np.searchsorted(shared[order], [low, low + columns])
        table = np.zeros((len(sets), columns), np.float32)
        table[owner[order[a:b]], shared[order[a:b]] - low] = 1
        common += table @ table.T
    return common


def _family_links(families: DataFrame, documents: DataFrame, rule: Similarity, doc_id: str, text: str, block: int = 400) -> DataFrame:
    """Links within families of similar documents (id, family), found block by block on full sets."""
    sets = _full_sets(documents, families.select("id"), rule, doc_id, text).dropDuplicates(["id"])

    def link(part: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"a": [], "b": []}, dtype="int64")]
        for _, group in part.groupby("family", sort=False):
            shingles = [np.frombuffer(x, np.uint64) for x in group["shingles"]]
            size = np.array([len(x) for x in shingles])
            common = common_shingles(shingles).astype(np.int64)
            linked = (common > 0) & (100 * common >= rule.percent * (size[:, None] + size - common))
            a, b = spanning_links(group["id"].to_numpy(), linked)
            found.append(pd.DataFrame({"a": a, "b": b}))
        return pd.concat(found)

    dealt = deal_blocks(families, "family", block).join(sets, "id")
    return dealt.select("task", "id", "family", "shingles").groupBy("task").applyInPandas(link, "a long, b long")


def near_duplicates(
    documents: DataFrame, rule: Similarity = Similarity(), doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The group of near-duplicates that each document belongs to.

    Returns one row per input row: doc_id, n_shingles (size of its set),
    component_id (smallest doc_id reachable over links) and kept (it is that
    smallest one). Documents without words, null texts included, link with
    nothing. Rows that repeat a
    doc_id with other texts go by one of these in comparisons. Rows
    without a doc_id can't name a group: they take the group of an equal text,
    or none. An empty table gives an empty result; other columns are ignored.
    """
    signed = cut_lineage(signatures(documents, rule, doc_id, text))
    classes = signed.where("n > 0").groupBy("print").agg(F.min("id").alias("rep"), F.count("*").alias("copies"))
    copied = stored(classes.where("copies > 1").select("print", "rep"))
    named = spread_join(signed.select("id", "n", "print"), copied, "print", "id")
    named = named.select("id", "n", F.coalesce("rep", "id").alias("rep"))
    leaders = signed.where("n > 0 and id is not null").join(copied, "print", "left").where("rep is null or id = rep")
    leaders = cut_lineage(leaders.dropDuplicates(["id"]).select("id", "n", "registers", "bands"))

    def confirm(pairs: DataFrame) -> DataFrame:
        return _confirmed(cut_lineage(_likely(pairs, leaders, rule)), documents, rule, doc_id, text)

    def compare(families: DataFrame) -> DataFrame:
        return _family_links(families, documents, rule, doc_id, text)

    groups = linked_groups(leaders.select("id", F.explode("bands").alias("band")), "band", confirm, compare)
    found = named.join(groups, named.rep == groups.node, "left")
    component = F.coalesce("component", "rep")
    return found.select(
        F.col("id").alias("doc_id"),
        F.col("n").alias("n_shingles"),
        component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"),
    )


def without_near_duplicates(documents: DataFrame, rule: Similarity = Similarity()) -> DataFrame:
    """The documents with one of each group of near-duplicates left, and the columns they came with.

    Rows that repeat a doc_id count as one. Rows without a doc_id stay: nothing
    tells them from one another.
    """
    groups = near_duplicates(documents, rule)
    kept = stored(groups.where("kept and doc_id is not null").select("doc_id").distinct())
    named = documents.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    nameless = documents.where("doc_id is null")
    return named.unionByName(nameless).select(documents.columns)
