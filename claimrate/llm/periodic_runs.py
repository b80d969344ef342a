"""Periodic runs of words: stretches that repeat themselves at a fixed distance.

A run of period q is a longest stretch in which words q apart are equal. Texts
that a scraper or a model stuck in a loop wrote are full of them. A suffix
automaton of the words holds every passage of the text in a tree. Going through
the text, each position's path in that tree is marked with the position, and
the marks it replaces tell where the passages that end here ended before. A
passage at least as long as the distance between the two has just been written
twice in a row; extended both ways, the pair is a run.

Few words of ordinary text can lie in a run: nearly every three words of a run
occur twice. Only stretches of repeated word triples enter the automaton.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimrate.llm.words import small_batches
from claimrate.workers import ship_package_code

SHORTEST = 12


def suffix_tree(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """The suffix automaton of a word sequence: parent and longest passage of every state, and each prefix's state."""
    follow: list[dict[int, int]] = [{}]
    parent, longest, prefixes, last = [-1], [0], [], 0
    for n, word in enumerate(words, 1):
        new = len(parent)
        follow.append({})
        longest.append(n)
        parent.append(0)
        at = last
        while at >= 0 and word not in follow[at]:
            follow[at][word] = new
            at = parent[at]
        if at >= 0:
            known = follow[at][word]
            if longest[known] > longest[at] + 1:
                # part the shorter passages of this state from the longer ones
                copy = len(parent)
                follow.append(follow[known].copy())
                longest.append(longest[at] + 1)
                parent.append(parent[known])
                parent[known] = copy
                while at >= 0 and follow[at].get(word) == known:
                    follow[at][word] = copy
                    at = parent[at]
                known = copy
            parent[new] = known
        prefixes.append(new)
        last = new
    return parent, longest, prefixes


class MarkedPaths:
    """Marks on the paths from a tree's root, where each access marks a path anew and returns the marks it replaces.

    These are the preferred paths of a link-cut tree. As the tree doesn't change
    while it is marked, they are kept as stacks of intervals on its heavy paths,
    so an access takes a few steps on average, however deep the tree is.
    """

    def __init__(self, parent: list[int], longest: list[int]):
        n = len(parent)
        order = np.argsort(np.array(longest), kind="stable").tolist()
        size, heavy = [1] * n, [-1] * n
        for node in reversed(order[1:]):
            up = parent[node]
            size[up] += size[node]
            if heavy[up] < 0 or size[node] > size[heavy[up]]:
                heavy[up] = node
        self.parent, self.longest = parent, longest
        self.top = list(range(n))
        for node in order:
            if heavy[node] >= 0:
                self.top[heavy[node]] = self.top[node]
        # by the top of a heavy path: (length of the deepest passage marked, mark), the deepest first
        self.marks: dict[int, list[tuple[int, int]]] = {}

    def access(self, node: int, mark: int) -> Iterator[tuple[int, int]]:
        """Mark the path from the root to ``node``; yield (longest passage, mark) for each stretch marked before."""
        while node > 0:
            top, length = self.top[node], self.longest[node]
            stack, passed = self.marks.setdefault(top, []), 0
            while stack and stack[-1][0] <= length:
                passed = stack[-1][0]
                yield stack.pop()
            if stack and passed < length:
                yield length, stack[-1][1]
            stack.append((length, mark))
            node = self.parent[top]


def runs_of(words: np.ndarray, shortest: int = SHORTEST) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of at least ``shortest`` words and two periods, in a sequence of word numbers."""
    parent, longest, prefixes = suffix_tree(words.tolist())
    paths = MarkedPaths(parent, longest)
    found, ends = [], {}
    for i, state in enumerate(prefixes):
        for length, before in paths.access(state, i):
            period = i - before
            if period <= length and ends.get(period, 0) <= i:
                start, end = _extended(words, i, period)
                ends[period] = end
                if end - start >= shortest:
                    found.append((start, end - start, period))
    return sorted((start, length, period) for start, length, period in found)


def _extended(words: np.ndarray, i: int, period: int) -> tuple[int, int]:
    """The longest stretch around word ``i`` in which words ``period`` apart are equal."""
    start, end, step = i - 2 * period + 1, i + 1, 64
    while end < len(words):
        far = min(len(words), end + step)
        unequal = np.flatnonzero(words[end:far] != words[end - period : far - period])
        if len(unequal):
            end += int(unequal[0])
            break
        end, step = far, 2 * step
    step = 64
    while start > 0:
        far = max(0, start - step)
        unequal = np.flatnonzero(words[far:start] != words[far + period : start + period])
        if len(unequal):
            start = far + int(unequal[-1]) + 1
            break
        start, step = far, 2 * step
    return start, end


def repeated_stretches(words: np.ndarray, shortest: int = SHORTEST) -> list[tuple[int, int]]:
    """Ranges that hold every run whole: few and short in ordinary text.

    In a run of two periods or more, all word triples occur twice but for at
    most two in its middle. So runs lie where no three triples in a row are
    unique.
    """
    if len(words) < shortest:
        return []
    distinct = int(words.max()) + 1
    _, pair = np.unique(words[:-1] * distinct + words[1:], return_inverse=True)
    _, triple, times = np.unique(pair[:-1] * distinct + words[2:], return_inverse=True, return_counts=True)
    twice = np.flatnonzero(times[triple] > 1)
    if not len(twice):
        return []
    cuts = np.flatnonzero(np.diff(twice) > 3)
    first, last = twice[np.append(0, cuts + 1)], twice[np.append(cuts, len(twice) - 1)] + 3
    return [(int(a), int(b)) for a, b in zip(first, last) if b - a >= shortest]


def text_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs of a text's words, by start and period."""
    numbers: dict[bytes, int] = {}
    coded = np.array([numbers.setdefault(word, len(numbers)) for word in words], np.int64)
    found = []
    for a, b in repeated_stretches(coded):
        found += [(a + start, length, period) for start, length, period in runs_of(coded[a:b])]
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without the repeats: of every run its first period stays."""
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [word for word, covered in zip(words, np.cumsum(change).tolist()) if not covered]


def find_runs(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """All periodic runs of every whole text, and the text without their repeats; one row per input row.

    Words are parted by ASCII white space and compared exactly. Returns doc_id,
    n_words, runs (start in words, length and period, by start and period) and
    collapsed_text: the words that no run holds beyond its first period, joined
    by single spaces. A null or empty text has no runs and collapses to an empty
    one. Repeated rows are texts of their own; other columns are ignored.
    """
    ship_package_code()
    schema = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed_text string"
    names = ["doc_id", "n_words", "runs", "collapsed_text"]
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            texts = [(value or "").encode().split() for value in batch.column(1).to_pylist()]
            runs = [text_runs(words) for words in texts]
            kept = [b" ".join(collapsed(words, found) if found else words).decode() for words, found in zip(texts, runs)]
            as_rows = [[dict(zip(("start", "length", "period"), one)) for one in found] for found in runs]
            columns = [batch.column(0), pa.array([len(words) for words in texts], pa.int64()), pa.array(as_rows, pa.list_(run)), pa.array(kept, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names)

    return documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text")).mapInArrow(find, schema)


def run_summary(found: DataFrame) -> DataFrame:
    """Per text of :func:`find_runs`: the number of runs, the longest one, and checksums of all runs and of the collapsed text.

    Of equally long runs the one with the smallest start, then period, counts.
    Its exponent says how often it repeats, in thousandths.
    """
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("length"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    rows = found.withColumn("_longest", longest)
    length, period = -F.col("_longest.length"), F.col("_longest.period")
    return rows.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("_longest.start").alias("start"),
        length.alias("length"), period.alias("period"), F.floor(length * 1000 / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed_text", 256).alias("collapsed_sha256"),
    )
