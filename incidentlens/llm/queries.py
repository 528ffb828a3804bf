"""One function of (spark, folder) per operator, over whole tables with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlens.llm import (
    centroids, katz, licenses, line_quality, mixing, negatives, neighbours, personal_data, repeats, segmentation, similarity,
    toxicity, warc,
)
from incidentlens.sources.tables import read_table


def model_path() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _fold(folds: int) -> Column:
    """A document's fold, from the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def sample_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Two sampled segmentations per document, their pieces and scores, and a hash of the text that each decodes to."""
    return (segmentation.sampled_spellings(read_table(spark, folder, "documents"), model_path(), k=2)
            .select("doc_id", "sample", "n_pieces", "log_prob", "log_inclusion", F.sha2("text", 256).alias("text_sha256"), "pieces"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict per document, by line labels learnt from the labelled documents."""
    docs = read_table(spark, folder, "documents")
    return line_quality.judged(docs, line_quality.train_line_model(docs, read_table(spark, folder, "labels")))


def plan_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of each document."""
    return mixing.mix_plan(read_table(spark, folder, "documents"))


def report_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 100 bytes that stand earlier."""
    return repeats.repeat_report(read_table(spark, folder, "documents"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's record, read back from the archives it was written to."""
    return warc.archived(read_table(spark, folder, "pages"))


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of all documents; one seventh of them is held out of training."""
    docs = read_table(spark, folder, "documents")
    model, scores = katz.train_and_score(docs, _fold(7) != 2)
    return (scores
            .select("doc_id", (_fold(7) == 2).alias("held_out"), "n_tokens", "n_known",
                    F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"))


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document names."""
    return licenses.license_scan(read_table(spark, folder, "documents"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents; a third of the labels is held out of training."""
    docs = read_table(spark, folder, "documents")
    model = toxicity.train_toxicity(docs, read_table(spark, folder, "labels").where(_fold(3) != 1))
    return toxicity.toxicity_scores(docs, model).select("doc_id", (_fold(3) == 1).alias("held_out"), "score", "predicted")


def join_similar(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return similarity.similar_documents(read_table(spark, folder, "documents"))


def cluster_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every vector of 64 components, and its distance to the centroid."""
    return centroids.clustered(read_table(spark, folder, "embeddings"))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data or secrets."""
    return personal_data.span_report(read_table(spark, folder, "documents"))


def mine_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every fiftieth vector. Every seventh row moves to the next label first, so that labels and vectors disagree."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return negatives.hard_negatives(read_table(spark, folder, "embeddings").withColumn("label", moved))
