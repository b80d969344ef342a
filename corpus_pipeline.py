"""From raw documents to packed training sequences, one stage after another.

Each stage takes (spark, docs, data folder) and works on all documents that the
stage before it kept; labels come from the data folder. ``run`` writes every
stage's result as a Parquet table in the shared working folder and goes on from
there, so a lost executor costs part of one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrate.llm import curriculum, near_duplicates, packing, quality, toxicity
from claimrate.sources.storage import join_path, scratch_root
from claimrate.sources.tables import table_path

REJECTED_TOXICITY = 0.7
REJECTED_QUALITY = 0.3
# Worker processes go from stage to stage, so what packing remembers takes memory from the others.
WORDS_KEPT = 200_000


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "labels"))


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without toxic language, as far as labelled ones tell; null and empty texts stay."""
    toxic = toxicity.toxicity_of(toxicity.fit_toxicity(docs, _labels(spark, data_dir), F.lit(False)))
    return docs.where(toxic(F.col("text")) < REJECTED_TOXICITY)


def remove_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are not clearly of poor quality."""
    good = quality.quality_of(quality.fit_quality(docs, _labels(spark, data_dir), F.lit(False)))
    return docs.where(good(F.col("text")) >= REJECTED_QUALITY)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: five-word shingles, four fifths in common."""
    return near_duplicates.without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in training order, as often as their sources' weights ask for."""
    return curriculum.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where every token of every document lies in sequences of 2,048."""
    return packing.pack_documents(docs, words_kept=WORDS_KEPT)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_poor),
    ("near_duplicates", remove_near_duplicates),
    ("mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = join_path(scratch_root(spark), "pipeline", uuid.uuid4().hex)
    for name, stage in STAGES:
        path = join_path(folder, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
