"""The operators applied to a folder of tables, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cutwise.llm import (
    exact_dedup,
    line_dedup,
    manifest,
    mixing,
    neighbours,
    quality_model,
    quality_rules,
    segmentation,
    simhash,
    toxicity,
    url_filter,
    whitening,
)


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


#: Shares of the words in the mixture.
TARGETS = {"clean": 0.97, "toxic": 0.015, "poor": 0.015}


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, rule results and the verdict for every document."""
    documents = table(spark, sf_dir, "documents")
    return quality_rules.apply_rules(documents, quality_rules.train(documents, table(spark, sf_dir, "labels")))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rule and verdict for every page's URL; hosts fed by campaign links are listed."""
    pages = table(spark, sf_dir, "pages").select("page_id", "url")
    return url_filter.judge_pages(pages, url_filter.campaign_hosts(pages))


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every line that repeats an earlier one of the corpus, exactly or nearly."""
    return line_dedup.repeated_lines(table(spark, sf_dir, "documents"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return neighbours.nearest(table(spark, sf_dir, "embeddings"), every=20, k=20)


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, sf_dir, "documents"), shingle=4, max_bits=4)


def vocabulary_file() -> str:
    """The SentencePiece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def sampled_segmentations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Two distinct sampled segmentations of every document, as piece ids."""
    return segmentation.encode(table(spark, sf_dir, "documents"), vocabulary_file(), k=2)


def mixture_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often to take every document so that the corpus meets the target weights."""
    documents = table(spark, sf_dir, "documents")
    model = mixing.train(documents, table(spark, sf_dir, "labels"))
    return mixing.mix(documents, mixing.fit_rates(documents, model, TARGETS))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quality score for every document, learnt from the labelled ones that are not held out."""
    documents = table(spark, sf_dir, "documents")
    return quality_model.score_quality(documents, quality_model.train(documents, table(spark, sf_dir, "labels")))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score for every document, learnt from the labelled ones that are not held out."""
    documents = table(spark, sf_dir, "documents")
    return toxicity.score_toxicity(documents, toxicity.train(documents, table(spark, sf_dir, "labels")))


def exact_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the one that is kept of its equal texts."""
    return exact_dedup.exact_duplicates(table(spark, sf_dir, "documents"))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding along the 16 leading principal components."""
    return whitening.whiten(table(spark, sf_dir, "embeddings"), k=16)


def manifest_proofs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's proof, checked against a copy of the table in which a fifth of the texts lost their capitals."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    altered = F.translate("text", capitals, capitals.lower())
    shown = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, altered).otherwise(F.col("text"))
    return manifest.manifest(table(spark, sf_dir, "documents"), manifest.leaf(text=shown))
