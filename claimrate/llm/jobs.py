"""Jobs over a data folder: each applies one operator of this package to a whole table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrate.llm import curriculum, embedding_links, host_reputation, language_model, near_duplicates, packing, quality, toxicity, vector_search, warc
from claimrate.llm.shared import held_out
from claimrate.sources.storage import join_path, scratch_root
from claimrate.sources.tables import table_path

SITE_RULES = [
    host_reputation.Rule("block", "net/"),
    host_reputation.Rule("allow", "example.net/en/"),
    host_reputation.Rule("block", "example.com/de/"),
    host_reputation.Rule("allow", "org/fr/"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-likelihood of every document, learning from six sevenths of them."""
    return language_model.score_documents(_table(spark, data_dir, "documents"), held_out("doc_id", 7, 2))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page; a page's outcome is the quality label of the document its URL names."""
    pages, labels = _table(spark, data_dir, "pages"), _table(spark, data_dir, "labels")
    _, path = host_reputation.host_and_path(F.col("url"))
    named = pages.select("page_id", F.regexp_extract(path, r"/(\d{1,18})(?:\D|$)", 1).try_cast("long").alias("doc_id"))
    outcomes = named.join(labels, "doc_id").select("page_id", (F.col("quality") == 0).cast("int").alias("bad"))
    return host_reputation.judge_pages(pages, outcomes, SITE_RULES)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least four fifths of their four-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"), near_duplicates.Similarity(words=4))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page into web archives in the shared working folder, and read the archives back."""
    path = join_path(scratch_root(spark), "archives", uuid.uuid4().hex)
    warc.write_archives(_table(spark, data_dir, "pages"), path)
    return warc.read_archives(spark, path)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of one and a half times all words takes from every document, and where in the training stream."""
    return curriculum.place_mixture(curriculum.plan_mixture(_table(spark, data_dir, "documents")))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens in sequences of 2,048."""
    return packing.pack_documents(_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learning from the labels of three quarters of them."""
    documents, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    return quality.score_quality(documents, labels, held_out("doc_id", 4, 2))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learning from the labels of two thirds of them."""
    documents, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    return toxicity.score_toxicity(documents, labels, held_out("doc_id", 3, 1))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of at least 0.95."""
    return embedding_links.embedding_groups(_table(spark, data_dir, "embeddings"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten embeddings with the highest inner product for every hundredth one."""
    return vector_search.top_k(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
