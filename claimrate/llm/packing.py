"""Pack tokenised documents into sequences of one length, by best-fit decreasing.

Texts are split into words first and each distinct word is tokenised once. A document longer than a sequence gives full sequences until a remainder
is left. Remainders go, longest first, into the open sequence that they fill
best; a tree over remaining capacities finds it in a few steps.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from itertools import islice
from string import punctuation

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimrate.sources.storage import cut_lineage
from claimrate.workers import ship_package_code

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


class CapacityTree:
    """Open sequences by remaining capacity; finds the smallest capacity that is enough."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, sequence: int, left: int) -> None:
        self.open[left].append(sequence)
        self._change(left, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the tightest sequence with room for ``length``, and its room."""
        node = length + self.leaves
        while not self.count[node]:
            while node & 1:
                node >>= 1
            if node == 0:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.count[2 * node])
        left = node - self.leaves
        self._change(left, -1)
        return self.open[left].pop(), left

    def _change(self, left: int, by: int) -> None:
        node = left + self.leaves
        while node:
            self.count[node] += by
            node >>= 1


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of every piece; no piece is longer than ``capacity``."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    tree, opened = CapacityTree(capacity), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = tree.take(length) if length < capacity else None
        if found is None:
            found, opened = (opened, capacity), opened + 1
        sequence[i], offset[i] = found[0], capacity - found[1]
        if found[1] > length:
            tree.add(found[0], found[1] - length)
    return sequence, offset


# letters that lower-casing leaves as they are
LETTERS = re.compile("[a-zß-öø-ÿ]+").fullmatch
WORD_END = "</w>"


# Words that a worker process remembers; a quarter of a kilobyte each, with and without punctuation.
WORDS_KEPT = 800_000


class WordTokenizer:
    """Token ids of whole texts, as bytes, with each distinct word tokenised once.

    This needs a tokenizer that drops white space, ignores case and parts
    letters from punctuation, which a trial tells. Texts go whole through any
    other tokenizer, and so do the few that hold its special tokens or
    characters that only Python takes for white space. Words with and without
    punctuation are remembered up to ``kept`` each.
    """

    def __init__(self, file: str, kept: int = WORDS_KEPT):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(file)
        self.letters = Tokenizer(self.tokenizer.model)
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.Split(" ", "removed"), byte_level])
        self.known: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}
        self.kept = kept
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(WORD_END)]] = True
        whole, *parts = self._ids(["One  two,\nThrée.", "one", "two", ",", "thrée", "."])
        self.by_words = whole == b"".join(parts) and self._ids_of_letters(["one", "thrée"]) == [parts[0], parts[3]]
        spaces = [chr(c) for c in range(0x3001) if chr(c).isspace()]
        special = [token.content.lower() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = special + [c for c, ids in zip(spaces, self._ids([f"a{c}b" for c in spaces])) if ids != self._ids(["a b"])[0]]

    def _ids(self, texts: list[str]) -> list[bytes]:
        coded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(one.ids, "<u4").tobytes() for one in coded]

    def _ids_of_letters(self, words: list[str], together: int = 500) -> list[bytes]:
        """Ids of lower-case words of letters only, many in one call: tokens that end a word part them again."""
        found = []
        groups = [words[i : i + together] for i in range(0, len(words), together)]
        for group, coded in zip(groups, self.letters.encode_batch_fast([" ".join(group) for group in groups], add_special_tokens=False)):
            ids = np.array(coded.ids, "<u4")
            ends = 4 * (np.flatnonzero(self.ends_word[ids]) + 1)
            if len(ends) == len(group):
                ids = ids.tobytes()
                found += [ids[i:j] for i, j in zip([0, *ends[:-1].tolist()], ends.tolist())]
            else:
                found += self._ids(group)
        return found

    def _learn(self, words: set[str]) -> None:
        """Take in words by their stems and punctuation, of which there are far fewer."""
        stems = {word: word.rstrip(punctuation) for word in words}
        stems = {word: stem if LETTERS(stem) else word for word, stem in stems.items()}
        marks = {word: word[len(stem) :] for word, stem in stems.items()}
        new = {part for part in [*stems.values(), *marks.values()] if part not in self.parts}
        if len(self.parts) + len(new) > self.kept:
            self.parts = {part: self.parts[part] for part in [*islice(self.parts, len(self.parts) // 2, None), *stems.values(), *marks.values()] if part in self.parts}
        letters = [part for part in new if LETTERS(part)]
        others = [part for part in new if not LETTERS(part)]
        self.parts.update(zip(letters, self._ids_of_letters(letters)))
        self.parts.update(zip(others, self._ids(others)))
        self.known.update((word, self.parts[stem] + self.parts[marks[word]]) for word, stem in stems.items())

    def _words(self, text: str, folded: str) -> list[str]:
        """Words of a text, in lower case where that can't change their ids."""
        try:
            text.encode("latin-1")
            return folded.split()
        except UnicodeEncodeError:
            return [word.lower() if word.isascii() else word for word in text.split()]

    def encode(self, texts: list[str]) -> list[bytes]:
        found = []
        for text in texts:
            folded = text.lower()
            if not self.by_words or any(mark in folded for mark in self.whole):
                found += self._ids([text])
                continue
            words = self._words(text, folded)
            ids = list(map(self.known.get, words))
            if None in ids:
                if len(self.known) + ids.count(None) > self.kept:
                    self.known.clear()
                self._learn({word for word in words if word not in self.known})
                ids = list(map(self.known.get, words))
            found.append(b"".join(ids))
        return found


def word_tokenizer(file: str, words_kept: int = WORDS_KEPT) -> WordTokenizer:
    """One tokenizer for each worker process, whose words later tasks know already.

    Every task brings its own copy of this code, so the tokenizer is kept with
    the library's module, which all tasks of a process share.
    """
    import tokenizers

    kept = vars(tokenizers).setdefault("_word_tokenizers", {})
    if file not in kept:
        kept[file] = WordTokenizer(file, words_kept)
    kept[file].kept = words_kept
    return kept[file]


def cut_pieces(documents: DataFrame, tokenizer_file: str, capacity: int, end_id: int, doc_id: str, text: str, words_kept: int = WORDS_KEPT) -> DataFrame:
    """Full sequences and the remainder of every document, with a checksum of each piece's ids."""
    ship_package_code()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = word_tokenizer(tokenizer_file, words_kept), np.array([end_id], "<u4").tobytes()
        step = 4 * capacity
        for large in batches:
            for low in range(0, large.num_rows, 1000):
                batch = large.slice(low, 1000)
                rows = []
                for doc, ids in zip(batch.column(0).to_pylist(), tokenizer.encode(batch.column(1).fill_null("").to_pylist())):
                    ids += end
                    for at in range(0, len(ids), step):
                        piece = ids[at : at + step]
                        rows.append((doc, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
                names = [c.split()[0] for c in PIECES.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * 5, names)

    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(cut, PIECES)


def pack_documents(
    documents: DataFrame, tokenizer_file: str | None = None, capacity: int = 2048, end_id: int = 1,
    pieces_per_group: int = 50_000, doc_id: str = "doc_id", text: str = "text", words_kept: int = WORDS_KEPT,
) -> DataFrame:
    """Place every token of every document in a sequence.

    ``tokenizer_file`` defaults to word_bpe_49k.json in the folder that
    TOKENIZER_DIR names. Every document ends with ``end_id``; a null or empty
    text is that id alone. Returns one row per piece: doc_id, start, length,
    ids_crc32 (of the ids as little-endian 32-bit numbers), doc_tokens,
    sequence_id and offset. Documents are packed in groups of about
    ``pieces_per_group`` pieces, dealt out by a hash, so memory stays bounded
    and each group leaves at most a few sequences partly empty. Repeated rows
    are documents of their own. Other columns are ignored. Worker processes
    remember the ids of ``words_kept`` words, also for later jobs: fewer take
    less memory and more time.
    """
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = cut_lineage(cut_pieces(documents, file, capacity, end_id, doc_id, text, words_kept))
    groups = max(1, round(pieces.count() / pieces_per_group))
    group = F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups))

    def pack(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["length", "doc_id", "start", "ids_crc32"], ascending=False, kind="stable")
        sequence, offset = best_fit_decreasing(part["length"].to_numpy(), capacity)
        return part.assign(sequence_id=(part["group"].to_numpy() << 32) + sequence, offset=offset).drop(columns="group")

    return pieces.withColumn("group", group).groupBy("group").applyInPandas(pack, f"{PIECES}, sequence_id long, offset long")
