"""Log-likelihood of whole documents under a recurrent language model trained on the corpus.

Counts of every word cover all training documents and stay distributed. The
frequent words are the network's own tokens; any other word is a token for its
last byte, followed by the word's smoothed share of such words. The same counts
give the unigram baseline. Only the head of the vocabulary, whose size is fixed,
travels to the tasks; counts of rarer words reach the texts by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimrate.llm import recurrent
from claimrate.llm.words import Words, hash_words, small_batches
from claimrate.sources.storage import cut_lineage
from claimrate.workers import ship_package_code

KINDS = 32
END = np.uint64(0x454E44)


@dataclass(frozen=True)
class ModelSize:
    """Sizes of the model and of its training.

    The network learns in two rounds. About ``first_documents`` training
    documents give its start in a single task, in passes over about
    ``first_tokens`` tokens in all but no more than ``most_passes``;
    then every training document refines it in parallel. Word counts cover
    every document too.
    """

    own_words: int = 1024
    looked_up: int = 1 << 18
    hidden: int = 16
    classes: int = 32
    first_documents: int = 2000
    first_tokens: int = 3_000_000
    most_passes: int = 40
    averaging_tasks: int = 8


def sequences(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes and kinds of each text with its end as one more token, and where each text starts."""
    words: Words = hash_words(column)
    texts = len(words.first) - 1
    kinds = (words.data[words.ends - 1] & (KINDS - 1)).astype(np.int16) if len(words.ends) else np.zeros(0, np.int16)
    return (
        np.insert(words.hashes, words.first[1:], END),
        np.insert(kinds, words.first[1:], 0),
        words.first + np.arange(texts + 1),
    )


def word_counts(documents: DataFrame, text: str) -> DataFrame:
    """Occurrences of every word and of text ends: hash, kind, n."""
    ship_package_code()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 0, 16 << 20):
            hashes, kinds, _ = sequences(batch.column(0))
            found, at, n = np.unique(hashes, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.view(np.int64)), pa.array(kinds[at].astype(np.int32)), pa.array(n)], ["hash", "kind", "n"]
            )

    parts = documents.select(F.col(text).cast("string").alias("text")).mapInArrow(count, "hash long, kind int, n long")
    return parts.groupBy("hash").agg(F.first("kind").alias("kind"), F.sum("n").alias("n"))


def _least_count(counts: DataFrame, words: int) -> int:
    """A count that at most ``words`` words reach, from how many words have counts of each size."""
    step = F.floor(F.log("n") * 32)
    sizes = counts.groupBy(step.alias("step")).agg(F.count("*").alias("words"), F.min("n").alias("n")).orderBy(F.desc("step")).toPandas()
    within = sizes[sizes["words"].cumsum() <= words]
    return int(within["n"].min()) if len(within) else int(sizes["n"].max() or 0) + 1 if len(sizes) else 1


@dataclass
class Vocabulary:
    """The counts that fit every task: the most frequent words, and totals of the rest by kind."""

    hashes: np.ndarray
    counts: np.ndarray
    tokens: np.ndarray
    kind_tokens: np.ndarray
    rest: np.ndarray
    token_counts: np.ndarray
    total: int
    distinct: int
    texts: int

    @classmethod
    def of(cls, counts: DataFrame, size: ModelSize) -> Vocabulary:
        sums = counts.groupBy("kind").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toPandas()
        head = counts.where(F.col("n") >= _least_count(counts, size.looked_up)).toPandas()
        head = head.sort_values(["n", "hash"], ascending=[False, True])
        occurrences, words = np.zeros(KINDS), np.zeros(KINDS)
        occurrences[sums["kind"]], words[sums["kind"]] = sums["n"], sums["words"]
        own = head[: size.own_words]
        own_n = own["n"].to_numpy(float)
        rest_n = occurrences - np.bincount(own["kind"].astype(int), own_n, KINDS)
        rest_words = words - np.bincount(own["kind"].astype(int), minlength=KINDS)
        token_counts = np.concatenate([own_n, rest_n])
        order = np.argsort(-token_counts, kind="stable")
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        tokens = np.full(len(head), -1)
        tokens[: len(own)] = rank[: len(own)]
        hashes = head["hash"].to_numpy(np.int64).view(np.uint64)
        by_hash = np.argsort(hashes)
        return cls(
            hashes[by_hash], head["n"].to_numpy(float)[by_hash], tokens[by_hash], rank[len(own) :],
            rest_n + rest_words + 1, token_counts[order], int(occurrences.sum()), int(words.sum()),
            int(head.loc[head["hash"] == int(END), "n"].sum()),
        )

    def look_up(self, hashes: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Network token, count (0 if not here) and whether the word has a token of its own."""
        if not len(self.hashes):
            return self.kind_tokens[kinds], np.zeros(len(hashes)), np.zeros(len(hashes), bool)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        here = self.hashes[at] == hashes
        token = np.where(here, self.tokens[at], -1)
        own = token >= 0
        return np.where(own, token, self.kind_tokens[kinds]), np.where(here, self.counts[at], 0.0), own


def train_network(documents: DataFrame, text: str, doc_id: str, vocabulary: Vocabulary, size: ModelSize):
    """Weights after one round in a single task and one in parallel, whose tasks' weights are averaged by tokens."""
    shape = recurrent.Shape(
        len(vocabulary.token_counts), size.hidden, recurrent.frequency_classes(vocabulary.token_counts, size.classes)
    )
    weights = recurrent.new_weights(shape, vocabulary.token_counts)
    names = list(weights)

    def pack(w: dict) -> bytes:
        return np.concatenate([w[k].ravel() for k in names]).tobytes()

    def unpack(flat: np.ndarray) -> dict:
        cuts = np.cumsum([weights[k].size for k in names])[:-1]
        return {k: x.reshape(weights[k].shape).copy() for k, x in zip(names, np.split(flat, cuts))}

    def learn(start: bytes, rate: float, total: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            w, moments, seen = unpack(np.frombuffer(start, np.float32)), {}, 0
            for batch in batches:
                hashes, kinds, first = sequences(batch.column(0))
                if len(hashes):
                    tokens, _, _ = vocabulary.look_up(hashes, kinds)
                    for _ in range(max(1, min(size.most_passes, total // len(hashes)))):
                        recurrent.train(w, shape, tokens, first, moments, rate)
                    seen += len(hashes)
            if seen:
                yield pa.RecordBatch.from_pydict({"tokens": [seen], "weights": [pack(w)]})

        return run

    def average(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, seen = None, 0
        for frame in frames:
            for tokens, flat in zip(frame["tokens"], frame["weights"]):
                part = np.frombuffer(flat, np.float32).astype(float) * tokens
                total, seen = part if total is None else total + part, seen + int(tokens)
        if seen:
            yield pd.DataFrame({"tokens": [seen], "weights": [(total / seen).astype(np.float32).tobytes()]})

    schema = "tokens long, weights binary"
    place = F.pmod(F.xxhash64(F.col(doc_id).cast("string"), F.lit("network")), F.lit(1 << 30))
    texts = documents.select(F.col(text).cast("string").alias("text"), place.alias("place"))
    start = texts.where(F.col("place") < (1 << 30) * min(1.0, size.first_documents / max(1, vocabulary.texts)))
    for part, rate, total in ((start.coalesce(1), 0.01, size.first_tokens), (texts, 0.005, 1)):
        learned = part.select("text").mapInArrow(learn(pack(weights), rate, total), schema)
        parts = learned.repartition(size.averaging_tasks).mapInPandas(average, schema).toPandas()
        if len(parts):
            weights = unpack(np.frombuffer(next(average(iter([parts])))["weights"][0], np.float32))
    return shape, weights


def score_documents(
    documents: DataFrame, held_out: F.Column, size: ModelSize = ModelSize(), doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Log10 probability of every whole text under the recurrent model and under smoothed word frequencies.

    Texts for which ``held_out`` is true are scored but not learned from.
    Returns one row per input row: doc_id, held_out, n_tokens (words and the
    text's end), n_known (tokens seen in training), train_tokens, base_score and
    score. A null or empty text is its end alone. Without training texts every
    count is zero. Other columns are ignored.
    """
    ship_package_code()
    rows = documents.select(
        F.col(doc_id).cast("long").alias("doc_id"), held_out.alias("held_out"), F.col(text).cast("string").alias("text")
    )
    training = rows.where("not held_out")
    counts = cut_lineage(word_counts(training, "text"))
    vocabulary = Vocabulary.of(counts, size)
    shape, weights = train_network(training, "text", "doc_id", vocabulary, size)
    smoothing = float(np.log10(vocabulary.total + vocabulary.distinct + 1))
    rest = np.log10(vocabulary.rest)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            hashes, kinds, first = sequences(batch.column("text"))
            tokens, n, own = vocabulary.look_up(hashes, kinds)
            texts = np.repeat(np.arange(batch.num_rows), np.diff(first))
            seen = np.log10(n + 1)
            within = np.where(own, 0.0, seen - rest[kinds])
            missing = n == 0
            bounds = np.concatenate([[0], np.cumsum(np.bincount(texts[missing], minlength=batch.num_rows))])

            def sums(values: np.ndarray) -> np.ndarray:
                return np.bincount(texts, values, batch.num_rows)

            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row"), batch.column("doc_id"), batch.column("held_out"),
                    pa.array(np.diff(first)), pa.array(sums(n > 0).astype(np.int64)),
                    pa.array(sums(seen - smoothing)),
                    pa.array(recurrent.score(weights, shape, tokens, first) + sums(within)),
                    pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(hashes[missing].view(np.int64))),
                ],
                ["row", "doc_id", "held_out", "n_tokens", "known", "base", "own", "rare"],
            )

    schema = "row long, doc_id long, held_out boolean, n_tokens long, known long, base double, own double, rare array<long>"
    scored = cut_lineage(rows.withColumn("row", F.monotonically_increasing_id()).mapInArrow(score, schema))
    rare = scored.select("row", F.explode("rare").alias("hash")).join(counts, "hash")
    rare = rare.groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1.0)).alias("gain"))
    gain = F.coalesce("gain", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.total).cast("long").alias("train_tokens"),
        (F.col("base") + gain).alias("base_score"), (F.col("own") + gain).alias("score"),
    )
