"""A multiplicative tariff: one base rate and one factor for each level of each input.

A policy's claims per year are ``base_rate`` times the relativities of its
levels. The factors that make the observed claims most likely as independent
Poisson counts are those for which every level's fitted claims equal its
observed ones. Setting one input's factors to meet that, then the next one's,
and so on in turns, leads there: every step is an exact maximum over one input.

Only the cells of equal levels matter, so the rows are summed up once. Each step
then adds up fitted claims by level over the cells, in parallel; what travels is
one number for each level.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrate.config import DEFAULT_COLUMNS, PolicyColumns
from claimrate.operators.forest import cell_columns, encode_cells, require_trainable, save_version, saved_model
from claimrate.operators.vocabulary import Vocabulary
from claimrate.sources.storage import cut_lineage, join_path
from claimrate.workers import ship_package_code

TARIFF_SCHEMA = "feature string, level string, position int, exposure double, claims long, relativity double, base_rate double"


@dataclass
class TariffModel:
    """A vocabulary with the exposure, claims and relativity of each of its levels."""

    vocabulary: Vocabulary
    exposure: np.ndarray
    claims: np.ndarray
    relativity: np.ndarray
    base_rate: float

    kind = "tariff"

    def levels(self, spark: SparkSession) -> DataFrame:
        """One row per level: feature, level, position, exposure, claims, relativity, base_rate."""
        rows = [
            (feature, level, at, float(self.exposure[at]), int(self.claims[at]), float(self.relativity[at]), self.base_rate)
            for feature, level, _, at in self.vocabulary.rows()
        ]
        return spark.createDataFrame(rows, TARIFF_SCHEMA)

    def transform(self, df: DataFrame, prediction_col: str = "prediction") -> DataFrame:
        """``df`` with ``prediction_col``, an annual rate; a level the vocabulary lacks counts as 1."""
        factors = F.lit([float(x) for x in self.relativity])
        rate = F.lit(self.base_rate)
        pcols = cell_columns(len(self.vocabulary.features))
        for position in pcols:
            rate = rate * F.coalesce(F.get(factors, F.col(position)), F.lit(1.0))
        return encode_cells(df, self.vocabulary, strict=False).withColumn(prediction_col, rate).drop(*pcols)

    def save(self, spark: SparkSession, path: str, tables: dict[str, DataFrame] | None = None) -> None:
        """Save the tariff under ``path``, where it takes the place of a model saved before."""
        save_version(spark, path, {**(tables or {}), "levels": self.levels(spark)}, {"kind": self.kind, "base_rate": self.base_rate})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TariffModel:
        home = saved_model(spark, path)
        meta = json.loads(spark.read.text(join_path(home, "metadata")).collect()[0][0])
        levels = spark.read.parquet(join_path(home, "levels"))
        table = levels.orderBy("position").toPandas()
        return cls(Vocabulary.from_frame(levels), table["exposure"].to_numpy(), table["claims"].to_numpy(), table["relativity"].to_numpy(), meta["base_rate"])


def fit_tariff(
    train: DataFrame, vocab: Vocabulary, cols: PolicyColumns = DEFAULT_COLUMNS, tolerance: float = 1e-10, most_rounds: int = 1000
) -> TariffModel:
    """Fit the tariff on ``train`` (claims, exposure and the categoricals) until every level's claims are met.

    ``tolerance`` is the largest share of a level's claims by which its fitted
    claims may differ. Levels without claims have relativity 0. In each input
    the level with claims and the most exposure has relativity 1.
    """
    require_trainable(train, cols)
    ship_package_code()
    pcols = cell_columns(len(vocab.features))
    sums = [F.sum(F.col(cols.exposure).cast("double")).alias("w"), F.sum(F.col(cols.claims).cast("double")).alias("s")]
    cells = cut_lineage(encode_cells(train, vocab, strict=True).groupBy(*pcols).agg(*sums))
    relativity, context = np.ones(vocab.size), cells.sparkSession.sparkContext

    def by_level(blocks: list[int], column: str, factors: np.ndarray | None = None) -> np.ndarray:
        """Sum of a column over the cells of each level, times the cells' factors if given."""
        shared = None if factors is None else context.broadcast(factors)

        def add_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros(vocab.size)
            for frame in frames:
                positions = frame[pcols].to_numpy(np.int64)
                values = frame[column].to_numpy() * (1.0 if shared is None else shared.value[positions].prod(axis=1))
                for b in blocks:
                    total += np.bincount(positions[:, b], values, vocab.size)
            some = np.flatnonzero(total)
            yield pd.DataFrame({"position": some, "total": total[some]})

        parts = cells.mapInPandas(add_up, "position long, total double").groupBy("position").agg(F.sum("total").alias("total")).toPandas()
        out = np.zeros(vocab.size)
        out[parts["position"]] = parts["total"]
        return out

    every = list(range(len(vocab.features)))
    exposure, claims = by_level(every, "w"), by_level(every, "s")
    relativity[claims == 0] = 0
    spans = [slice(offset, offset + size) for offset, size in zip(vocab.offsets, vocab.sizes)]
    for _ in range(most_rounds):
        gap = 0.0
        for b, span in enumerate(spans):
            fitted, seen = by_level([b], "w", relativity)[span], claims[span]
            some = seen > 0
            gap = max(gap, np.abs(fitted[some] / seen[some] - 1).max(initial=0))
            relativity[span][some] *= seen[some] / fitted[some]
        if gap <= tolerance:
            break
    else:
        raise ArithmeticError(f"the tariff still misses a level's claims by a share of {gap} after {most_rounds} rounds")
    base_rate = 1.0 if claims.any() else 0.0
    for span in spans:
        some = claims[span] > 0
        if some.any():
            unit = relativity[span][np.where(some, exposure[span], -1).argmax()]
            relativity[span] /= unit
            base_rate *= unit
    return TariffModel(vocab, exposure, np.rint(claims).astype(np.int64), relativity, float(base_rate))
