"""Find toxic documents, also where their words are disguised.

Disguised words (digits and signs for letters, letters set apart, letters
repeated) are read as a noisy channel: every character may stand for a few
letters or for none, and the likeliest word under a character model of the whole
corpus is restored. Documents are then judged by markers: words and word
beginnings that labelled toxic documents have and others lack.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import lgamma

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from claimrate.llm.shared import labelled_sample
from claimrate.llm.words import text_bytes
from claimrate.sources.storage import cut_lineage
from claimrate.workers import ship_package_code

# letters that a digit or sign may stand for
DISGUISES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "*": "aeiou", "#": "aeiou", "%": "aeiou",
}
SIGN = re.escape("".join(DISGUISES))
SIGN_IN_WORD = re.compile(rf"[{SIGN}][a-z]")
TRIPLE = re.compile(r"([a-z])\1\1")
SET_APART = re.compile(rf"(?<=[ \n._\-])[a-z{SIGN}](?:[ ._\-]{{1,2}}[a-z{SIGN}](?![a-z{SIGN}])){{3,40}}")
WORD_CHARACTERS = frozenset(DISGUISES) | frozenset("abcdefghijklmnopqrstuvwxyz")
# punctuation beyond ASCII, as UTF-8
WIDE_MARKS = re.compile(rb"\xe2[\x80\x81][\x80-\xbf]|\xc2[\x80-\xbf]")
# letters as a, signs as 1, what may set letters apart as a space
OUTLINE = bytes(
    97 if 97 <= c < 123 else 49 if chr(c) in DISGUISES else 32 if c in b" \n._-" else 0 for c in range(256)
)
LETTERS_ONLY = bytes(c if 97 <= c < 123 or c >= 128 else 32 for c in range(256))
SYMBOLS = 28
OTHER = 27


def _letter_codes() -> np.ndarray:
    """Letters are 1 to 26, bytes of other scripts and accents 27, anything between words 0."""
    codes = np.zeros(256, np.uint8)
    codes[97:123] = np.arange(1, 27)
    codes[128:] = OTHER
    codes[255] = 0
    return codes


LETTER_CODES = _letter_codes()


def character_model(documents: DataFrame, text: str = "text") -> np.ndarray:
    """Log chance of every letter after the two before it, from all texts: (28, 28, 28)."""
    ship_package_code()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SYMBOLS**3, np.int64)
        for batch in batches:
            data, _ = text_bytes(batch.column(0))
            for low in range(0, len(data), 1 << 20):
                code = LETTER_CODES[data[low : low + (1 << 20) + 2]].astype(np.int32)
                total += np.bincount((code[:-2] * SYMBOLS + code[1:-1]) * SYMBOLS + code[2:], minlength=len(total))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["gram", "n"])

    parts = documents.select(F.col(text).cast("string")).mapInArrow(count, "gram long, n long")
    rows = parts.groupBy("gram").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(SYMBOLS**3)
    counts[rows["gram"]] = rows["n"]
    counts = counts.reshape((SYMBOLS,) * 3)
    pairs, single = counts.sum(axis=0), counts.sum(axis=(0, 1))
    single = (single + 1) / (single + 1).sum()
    pairs = (pairs + 20 * single) / (pairs.sum(axis=1, keepdims=True) + 20)
    return np.log((counts + 5 * pairs) / (counts.sum(axis=2, keepdims=True) + 5))


def restore(span: str, model: list, dropped: float = -4.0) -> str:
    """The likeliest plain word behind a disguised one: Viterbi over the letters each character may stand for."""
    best = {(0, 0): (0.0, "")}
    for run in re.finditer(r"(.)\1*", span):
        options = DISGUISES.get(run[1], run[1] if "a" <= run[1] <= "z" else "")
        if not options:
            continue
        # three or more of a letter stand for one or two; a sign may be mere decoration
        least = 0 if run[1] in DISGUISES and not run[1].isdigit() else 1
        lengths = (len(run[0]),) if least and len(run[0]) < 3 else range(least, 3)
        after: dict[tuple[int, int], tuple[float, str]] = {}
        for (a, b), (score, word) in best.items():
            for letter in options:
                code = ord(letter) - 96
                for n in lengths:
                    before, last, reached = a, b, score if n else score + dropped
                    for _ in range(n):
                        reached += model[before][last][code]
                        before, last = last, code
                    if (before, last) not in after or reached > after[before, last][0]:
                        after[before, last] = reached, word + letter * n
        best = after
    return max((score + model[a][b][0], word) for (a, b), (score, word) in best.items())[1]


def disguised(text: str, raw: bytes) -> Iterator[str]:
    """Parts of a lower-case text that may hide a word: signs within it, a letter three times, letters set apart.

    ``raw`` is the text in UTF-8; quick looks at it tell which of these to search for.
    """
    outline, codes = raw.translate(OUTLINE), np.frombuffer(raw, np.uint8)
    found = []
    if b"1a" in outline:
        found.append(SIGN_IN_WORD.finditer(text))
    if ((codes[2:] == codes[1:-1]) & (codes[1:-1] == codes[:-2]) & (codes[2:] >= 97) & (codes[2:] < 123)).any():
        found.append(TRIPLE.finditer(text))
    for matches in found:
        end = 0
        for match in matches:
            if match.start() >= end:
                start, end = match.span()
                while start and text[start - 1] in WORD_CHARACTERS:
                    start -= 1
                while end < len(text) and text[end] in WORD_CHARACTERS:
                    end += 1
                yield text[start:end]
    single = outline.replace(b"1", b"a")
    if b" a a a " in single or b" a  a  a " in single:
        yield from (match[0] for match in SET_APART.finditer(text))


@dataclass
class Restorer:
    """Adds the restored form of every disguised word to a text; keeps what it has restored."""

    model: list
    known: dict[str, str] = field(default_factory=dict)

    def plain(self, text: str) -> str:
        """The text's words between single spaces, restored words last; accented letters appear as their UTF-8 bytes."""
        text = f" {text.lower()} "
        raw = text.encode()
        found = {self.restored(span) for span in disguised(text, raw)}
        if b"\xe2" in raw or b"\xc2" in raw:
            raw = WIDE_MARKS.sub(b" ", raw)
        letters = raw.translate(LETTERS_ONLY).decode("latin-1")
        return f"{letters}{' '.join(sorted(found))} " if found else letters

    def restored(self, span: str) -> str:
        if span not in self.known:
            if len(self.known) > 200_000:
                self.known.clear()
            word = restore(span, self.model)
            # letters set apart may run over several words, each of which may begin anywhere
            joined = not re.search(r"[a-z]{2}", span) and re.search(r"[ ._\-]", span)
            self.known[span] = " ".join(word[i:] for i in range(max(1, len(word) - 3))) if joined else word
        return self.known[span]


# a marker's texts are toxic as often as if 19 of 20 had been so before counting
HIT, MISS = 19.0, 1.0
# log odds that a clue needs among the texts that no other marker explains
ALONE = 11.5
UNMARKED = 0.01


def clues(plain: str, shortest: int = 4, longest: int = 8) -> set[str]:
    """Whole words of two letters or more, and beginnings of words, that may mark a text: `` word `` and `` begin``."""
    words = {w for w in plain.split(" ") if len(w) > 1}
    return {f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in range(shortest, min(len(w), longest) + 1)}


def evidence(toxic: np.ndarray, clean: np.ndarray, base: float) -> np.ndarray:
    """Log odds that a clue marks toxic texts, and isn't found in them by chance as often as in any other."""

    def chance(counts: np.ndarray) -> np.ndarray:
        values, at = np.unique(counts, return_inverse=True)
        return np.array([lgamma(x) for x in values.tolist()])[at]

    marked = chance(HIT + toxic) + chance(MISS + clean) - chance(HIT + MISS + toxic + clean)
    marked -= lgamma(HIT) + lgamma(MISS) - lgamma(HIT + MISS)
    return marked - toxic * np.log(base) - clean * np.log1p(-base)


def choose_markers(
    labels: np.ndarray, found: list[np.ndarray], clues_found: int, plain: float = 16.0, alone: float = ALONE
) -> dict[int, float]:
    """Markers, each with the chance that a text with it is toxic.

    ``found`` has each text's clues by number. Clues with log odds of ``plain``
    or more that toxic texts have nine times in ten are markers, unless a clue
    ten times as strong shows them to be the words of a few copied texts. Then
    the strongest clue of the texts left joins them, and so on while its odds there
    reach ``alone``: rarer words count only where nothing else explains a label.
    """
    text = np.repeat(np.arange(len(found)), [len(x) for x in found])
    clue = np.concatenate([*found, np.zeros(0, np.int64)]).astype(np.int64)
    toxic = labels[text] > 0
    base = (labels.sum() + 0.5) / (len(labels) + 1)

    def counts(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.bincount(clue[rows & toxic], minlength=clues_found), np.bincount(clue[rows & ~toxic], minlength=clues_found)

    t, c = counts(np.ones(len(text), bool))
    chance = (t + HIT) / (t + c + HIT + MISS)
    odds = evidence(t, c, base)
    marker = (odds >= max(plain, odds.max(initial=0) / 10)) & (t >= 9 * c)
    left = np.ones(len(labels), bool)
    left[text[marker[clue]]] = False
    while clues_found:
        strength = evidence(*counts(left[text]), base)
        best = int(strength.argmax())
        if strength[best] < alone:
            break
        marker[best] = True
        left[text[clue == best]] = False
    return {int(i): float(chance[i]) for i in np.flatnonzero(marker)}


@dataclass(frozen=True)
class Detector:
    """The character model, and the markers with their strengths."""

    model: list
    markers: dict[str, float]


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, held_out: F.Column, sample_rows: int = 20_000
) -> Detector:
    """Learn markers from at most ``sample_rows`` labelled documents, chosen by a hash of their ids.

    The character model counts all documents. Texts that are equal once restored
    count once, so copies lend their words no weight. Every clue that toxic texts
    have more often than others, and often enough to be a marker, is weighed.
    """
    ship_package_code()
    model = character_model(documents).tolist()
    sample = labelled_sample(documents, labels, "toxic", held_out, sample_rows)

    def prepare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        restorer = Restorer(model)
        for frame in frames:
            yield frame.assign(text=[restorer.plain(text or "") for text in frame["text"]])

    sample = cut_lineage(sample.mapInPandas(prepare, "text string, label double").distinct())

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            counted = {False: Counter(), True: Counter()}
            for text, label in zip(frame["text"], frame["label"]):
                counted[label > 0].update(clues(text))
            for side, counts in counted.items():
                if counts:
                    yield pd.DataFrame({"clue": list(counts), "n": list(counts.values())}).assign(toxic=side)

    sides = sample.mapInPandas(count, "clue string, n long, toxic boolean").groupBy("clue").agg(
        *(F.sum(F.when(side, F.col("n")).otherwise(0)).alias(name) for side, name in ((F.col("toxic"), "t"), (~F.col("toxic"), "c")))
    )
    texts, toxic = sample.agg(F.count("*"), F.count_if(F.col("label") > 0)).first()
    # without clean texts a clue's odds are highest: too few toxic ones can't reach what a marker needs
    enough = np.flatnonzero(evidence(np.arange(toxic + 1), np.zeros(toxic + 1), (toxic + 0.5) / (texts + 1)) >= ALONE)
    least = max(3, int(enough[0])) if len(enough) else toxic + 1
    strong = sides.where((F.col("t") >= least) & (F.col("t") > F.col("c"))).select("clue")
    names = sorted(row["clue"] for row in strong.collect())

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finder = _finder({name: i for i, name in enumerate(names)})
        for frame in frames:
            yield pd.DataFrame({"label": frame["label"], "found": [sorted({i for _, i in finder.iter(x)}) for x in frame["text"]]})

    rows = sample.mapInPandas(find, "label double, found array<int>").toPandas() if names else pd.DataFrame({"label": [], "found": []})
    chosen = choose_markers(rows["label"].to_numpy(float), list(rows["found"]), len(names))
    return Detector(model, {names[i]: strength for i, strength in chosen.items()})


def _finder(words: dict):
    import ahocorasick

    finder = ahocorasick.Automaton()
    for word, value in words.items():
        finder.add_word(word, value)
    finder.make_automaton()
    return finder


def toxicity_of(detector: Detector):
    """A column function: the chance that a text is toxic, that of its strongest marker. Null texts are empty."""

    @pandas_udf(DoubleType())
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        restorer, finder = Restorer(detector.model), _finder({"\0": 0.0} | detector.markers)
        for texts in batches:
            plain = (restorer.plain(text or "") for text in texts)
            yield pd.Series([max((s for _, s in finder.iter(text)), default=UNMARKED) for text in plain], dtype=float)

    return score


def score_toxicity(documents: DataFrame, labels: DataFrame, held_out: F.Column, level: float = 0.7) -> DataFrame:
    """Toxicity of every whole text: doc_id, held_out, score and predicted (1 from ``level`` on), one row per input row.

    ``labels`` has doc_id and toxic (1 toxic, 0 clean; null: unlabelled). Labels
    of documents for which ``held_out`` is true are never used, and scores
    depend on the text alone. Without labels nothing is found toxic. Other
    columns are ignored.
    """
    score = toxicity_of(fit_toxicity(documents, labels, held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), score(F.col("text").cast("string")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= level).cast("int"))
