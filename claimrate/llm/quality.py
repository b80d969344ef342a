"""Score documents for quality with boosted trees over statistics of their whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, DoubleType, FloatType

from claimrate.llm import boosting
from claimrate.llm.shared import labelled_sample
from claimrate.llm.words import hash_words, small_batches
from claimrate.workers import ship_package_code

STATISTICS = (
    "characters", "words", "distinct_words", "commonest_word", "repeated_pairs", "word_length", "long_words",
    "short_words", "capitals", "digits", "symbols", "commonest_symbol", "accents", "end_marks", "commas",
    "symbol_endings", "lines", "distinct_lines", "line_length", "repeats_next",
)
# punctuation that running prose has; any other ASCII mark counts as a symbol
PROSE_MARKS = b".,;:!?'\"()-"


def _runs(values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of each text, and how often its commonest one occurs."""
    values = values.copy()
    for a, b in zip(first[:-1], first[1:]):
        values[a:b].sort()
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    new[first[:-1][first[:-1] < len(values)]] = True
    starts = np.flatnonzero(new)
    owner = np.searchsorted(first, starts, "right") - 1
    most = np.zeros(len(first) - 1)
    np.maximum.at(most, owner, np.diff(np.append(starts, len(values))))
    return np.bincount(owner, minlength=len(first) - 1), most


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of STATISTICS per text: shares and logarithms, so that length alone doesn't rule."""
    texts = pa.RecordBatch.from_arrays([column], ["text"])
    parts = [_statistics(batch.column(0)) for batch in small_batches([texts], 0)]
    return np.concatenate(parts) if parts else np.zeros((0, len(STATISTICS)), np.float32)


def _statistics(column: pa.Array) -> np.ndarray:
    words = hash_words(column)
    owner, n = words.owner(), words.counts()
    count = len(n)
    raw = [(text or "").encode() for text in column.to_pylist()]
    table = np.stack([np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in raw])
    size, some = np.maximum(table.sum(axis=1), 1), np.maximum(n, 1)
    symbol = np.zeros(256, bool)
    symbol[[c for c in range(33, 127) if not chr(c).isalnum() and c not in PROSE_MARKS]] = True

    def share(values: np.ndarray) -> np.ndarray:
        return np.bincount(owner, values, count) / some

    lengths = words.ends - words.starts
    distinct, commonest = _runs(words.hashes, words.first)
    nearby = words.hashes.copy()
    nearby[1:] += words.hashes[:-1] * np.uint64(3)
    pairs, _ = _runs(nearby, words.first)
    again = np.zeros(len(owner))
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])
    lines = [text.split(b"\n") for text in raw]
    line_count = np.array([len(x) for x in lines])
    columns = [
        np.log1p(size), np.log1p(n), distinct / some, commonest / some, 1 - pairs / some, share(lengths),
        share(lengths > 12), share(lengths < 3), table[:, 65:91].sum(axis=1) / size, table[:, 48:58].sum(axis=1) / size,
        table[:, symbol].sum(axis=1) / size, table[:, symbol].max(axis=1) / size, table[:, 128:].sum(axis=1) / size,
        table[:, [33, 46, 63]].sum(axis=1) / some, table[:, 44] / some, share(symbol[words.data[words.ends - 1]]),
        np.log1p(line_count), np.array([len(set(x)) for x in lines]) / line_count, np.log1p(size / line_count), share(again),
    ]
    return np.stack(columns, axis=1).astype(np.float32)


def fit_quality(documents: DataFrame, labels: DataFrame, held_out: F.Column, sample_rows: int = 20_000) -> boosting.Forest:
    """Fit trees on at most ``sample_rows`` labelled documents, chosen by a hash of their ids."""
    ship_package_code()

    @pandas_udf(ArrayType(FloatType()))
    def statistics(texts: pd.Series) -> pd.Series:
        return pd.Series(list(text_statistics(pa.array(texts, pa.large_string(), from_pandas=True))))

    sample = labelled_sample(documents, labels, "quality", held_out, sample_rows)
    rows = sample.select("label", statistics("text").alias("x")).toPandas()
    x = np.stack(rows["x"]) if len(rows) else np.zeros((0, len(STATISTICS)))
    return boosting.fit(x.astype(float), rows["label"].to_numpy(float))


def quality_of(forest: boosting.Forest):
    """A column function: the chance that a text is of good quality. Null and empty texts get a score too."""

    @pandas_udf(DoubleType())
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            column = pa.array(texts, pa.large_string(), from_pandas=True)
            yield pd.Series(forest.probability(text_statistics(column).astype(float)))

    return score


def score_quality(documents: DataFrame, labels: DataFrame, held_out: F.Column, level: float = 0.7) -> DataFrame:
    """Quality of every whole text: doc_id, held_out, score and predicted (1 from ``level`` on), one row per input row.

    ``labels`` has doc_id and quality (1 good, 0 bad; null: unlabelled). Labels of
    documents for which ``held_out`` is true are never used, and scores depend
    on the text alone. Without labels every score is one half. Other columns
    are ignored.
    """
    score = quality_of(fit_quality(documents, labels, held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), score(F.col("text").cast("string")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= level).cast("int"))
