"""Categorical vocabulary and one-hot positions.

The vocabulary lists, for each categorical input in order, its distinct exact
strings among the training rows sorted by code point, then a NULL level if a
training row is NULL there. Positions number all levels from 0 across the
blocks, so a row's one-hot vector has exactly one 1 per block, at the
position of its level.

A model carries its vocabulary, so this one is small enough for the driver, and
short ones are looked up in a map inside the plan (no join, no shuffle). Jobs
that only encode use the stored table of :mod:`claimrate.operators.levels`. A
level the vocabulary lacks is either an error (strict) or no position at all,
which is an all-zero block (lenient).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrate.config import DEFAULT_COLUMNS, PolicyColumns

# Longest vocabulary written into the plan as a map; longer ones are joined.
PLAN_LEVELS = 2_000

# Position given to a level the vocabulary lacks when encoding leniently.
UNSEEN = -1


def not_in_vocabulary(feature: str, value: Column) -> Column:
    """Raises, naming the level, when computed."""
    return F.raise_error(F.concat(F.lit(f"level not in the vocabulary of {feature}: "), F.coalesce(value, F.lit("NULL"))))


@dataclass(frozen=True)
class Vocabulary:
    """Sorted levels per feature; ``None`` stands for the NULL level."""

    features: tuple[str, ...]
    levels: tuple[tuple[str | None, ...], ...]

    @property
    def sizes(self) -> tuple[int, ...]:
        return tuple(len(lv) for lv in self.levels)

    @property
    def offsets(self) -> tuple[int, ...]:
        out, acc = [], 0
        for s in self.sizes:
            out.append(acc)
            acc += s
        return tuple(out)

    @property
    def size(self) -> int:
        return sum(self.sizes)

    def block_of(self, position: int) -> int:
        for b, (off, size) in enumerate(zip(self.offsets, self.sizes)):
            if off <= position < off + size:
                return b
        raise IndexError(position)

    def describe(self, position: int) -> tuple[str, str | None]:
        """``(feature, level)`` that a position stands for."""
        b = self.block_of(position)
        return self.features[b], self.levels[b][position - self.offsets[b]]

    def rows(self) -> list[tuple[str, str | None, int, int]]:
        out = []
        for b, feature in enumerate(self.features):
            for i, level in enumerate(self.levels[b]):
                out.append((feature, level, i, self.offsets[b] + i))
        return out

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """``(feature, level, level_index, position)``, one row per level."""
        schema = "feature string, level string, level_index int, position int"
        return spark.createDataFrame(self.rows(), schema)

    @classmethod
    def from_frame(cls, df: DataFrame) -> Vocabulary:
        rows = df.orderBy("position").collect()
        features: list[str] = []
        levels: dict[str, list] = {}
        for r in rows:
            if r.feature not in levels:
                features.append(r.feature)
                levels[r.feature] = []
            levels[r.feature].append(r.level)
        return cls(tuple(features), tuple(tuple(levels[f]) for f in features))

    def position(self, feature: str, value: Column | None = None, strict: bool = False) -> Column:
        """Global position of each row's level in ``feature``'s block.

        Lenient: ``UNSEEN`` when the level (or NULL) is not in the vocabulary.
        Strict: such a row raises when the column is computed.
        """
        b = self.features.index(feature)
        value = F.col(feature) if value is None else value
        off = self.offsets[b]
        known = [lv for lv in self.levels[b] if lv is not None]
        null_pos = None
        if None in self.levels[b]:
            null_pos = off + self.levels[b].index(None)
        pairs = []
        for i, lv in enumerate(self.levels[b]):
            if lv is not None:
                pairs += [F.lit(lv), F.lit(off + i)]
        lookup = F.try_element_at(F.create_map(*pairs), value) if known else F.lit(None).cast("int")
        missing = not_in_vocabulary(feature, value) if strict else F.lit(UNSEEN)
        null_branch = F.lit(null_pos) if null_pos is not None else missing
        return F.when(value.isNull(), null_branch).otherwise(F.coalesce(lookup, missing)).cast("int")

    def position_columns(self, strict: bool = False, prefix: str = "_p") -> list[Column]:
        return [self.position(f, strict=strict).alias(f"{prefix}{b}") for b, f in enumerate(self.features)]


def learn_vocabulary(train: DataFrame, cols: PolicyColumns = DEFAULT_COLUMNS) -> Vocabulary:
    """Learn the vocabulary from the training rows.

    One distinct over (feature, level) pairs, combined map-side; only the
    distinct levels reach the driver.
    """
    features = tuple(cols.categoricals)
    stack = ", ".join(f"'{f}', cast(`{f}` as string)" for f in features)
    pairs = train.selectExpr(f"stack({len(features)}, {stack}) as (feature, level)").distinct()
    found: dict[str, set] = {f: set() for f in features}
    for r in pairs.collect():
        found[r.feature].add(r.level)
    levels = []
    for f in features:
        known = sorted(lv for lv in found[f] if lv is not None)  # str order is code-point order
        if None in found[f]:
            known.append(None)
        levels.append(tuple(known))
    return Vocabulary(features, tuple(levels))
