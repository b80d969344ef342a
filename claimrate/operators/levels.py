"""One-hot positions looked up in a stored table of levels.

The table has the levels of every categorical input, in the order and with the
positions that :mod:`claimrate.operators.vocabulary` describes. It is learned,
ranked and joined by Spark and never comes to the driver, so an input may have
any number of levels, postcodes or vehicle models for instance. Every input has
a folder of its own: Spark knows each one's true size, sends the small ones to
all tasks, and moves rows only for inputs too large for that.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrate.config import DEFAULT_COLUMNS, PolicyColumns
from claimrate.operators.split import ranked
from claimrate.operators.vocabulary import UNSEEN, not_in_vocabulary
from claimrate.sources.storage import join_path, scratch_root


def join_positions(df: DataFrame, feature: str, levels: DataFrame, name: str, strict: bool) -> DataFrame:
    """``df`` with the position of each row's level of ``feature`` as column ``name``.

    ``levels`` has level and position. A level it lacks (or NULL, where NULL is
    no level) gets ``UNSEEN``, or raises when ``strict``.
    """
    value = F.col(f"`{feature}`").cast("string")
    found = levels.select(F.col("level").alias("_level"), F.col("position").cast("int").alias(name))
    missing: Column = not_in_vocabulary(feature, value).cast("int") if strict else F.lit(UNSEEN)
    joined = df.join(found, value.eqNullSafe(F.col("_level")), "left").drop("_level")
    return joined.withColumn(name, F.coalesce(name, missing))


@dataclass(frozen=True)
class LevelTable:
    """The stored levels of every input: one folder per input, with level and position."""

    path: str
    features: tuple[str, ...]
    sizes: tuple[int, ...]

    @property
    def size(self) -> int:
        return sum(self.sizes)

    def levels_of(self, spark: SparkSession, feature: str) -> DataFrame:
        at = self.features.index(feature)
        if not self.sizes[at]:
            return spark.createDataFrame([], "level string, position int")
        return spark.read.schema("level string, position int").parquet(join_path(self.path, f"input={at}"))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """``(feature, level, level_index, position)``, one row per level."""
        frames = [
            self.levels_of(spark, feature).select(
                F.lit(feature).alias("feature"), "level", (F.col("position") - before).alias("level_index"), "position"
            )
            for feature, before in zip(self.features, accumulate(self.sizes, initial=0))
        ]
        out = frames[0]
        for frame in frames[1:]:
            out = out.unionByName(frame)
        return out

    def encode(self, df: DataFrame, strict: bool, prefix: str = "_p") -> DataFrame:
        """``df`` with one position column per input: ``_p0``, ``_p1`` and so on."""
        for at, feature in enumerate(self.features):
            df = join_positions(df, feature, self.levels_of(df.sparkSession, feature), f"{prefix}{at}", strict)
        return df


def learn_levels(train: DataFrame, cols: PolicyColumns = DEFAULT_COLUMNS) -> LevelTable:
    """Store the levels of the training rows in the shared working folder.

    One distinct over the rows' levels, combined before it is shuffled, and one
    range sort of the levels found. Only the number of levels per input is
    collected.
    """
    spark, features = train.sparkSession, tuple(cols.categoricals)
    stack = ", ".join(f"{at}, cast(`{feature}` as string)" for at, feature in enumerate(features))
    levels = train.selectExpr(f"stack({len(features)}, {stack}) as (input, level)").distinct()
    placed, _ = ranked(levels.withColumn("_null", F.col("level").isNull()), ("input", "_null", "level"), "_rank")
    path = join_path(scratch_root(spark), "levels", uuid.uuid4().hex)
    placed.select("input", "level", (F.col("_rank") - 1).cast("int").alias("position")).write.partitionBy("input").parquet(path)
    stored = spark.read.schema("level string, position int, input int").parquet(path)
    counts = {row["input"]: row["count"] for row in stored.groupBy("input").count().collect()}
    return LevelTable(path, features, tuple(counts.get(at, 0) for at in range(len(features))))
