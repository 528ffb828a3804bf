"""Turns raw documents into sampled token sequences for language-model training.

Each stage takes (spark, docs, folder) and returns what the next one reads. The
last returns token sequences; the others return documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from incidentlens.llm import line_quality, mixing, repeats, segmentation, similarity
from incidentlens.llm.queries import model_path
from incidentlens.session import stored
from incidentlens.sources.tables import read_table


def keep_content(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules and their share of content lines let pass."""
    return line_quality.content_only(docs, line_quality.train_line_model(docs, read_table(spark, folder, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of similar ones."""
    return similarity.without_near_copies(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without passages that stand in earlier documents."""
    return repeats.without_repeats(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return mixing.mixed(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Two sampled token sequences per document, with their scores."""
    return segmentation.sampled_segmentations(docs, model_path(), k=2)


STAGES = [
    ("quality rules", keep_content),
    ("n-gram Jaccard join", drop_near_copies),
    ("suffix-array dedup", cut_repeats),
    ("mixing sources", mix_sources),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the ``documents`` table below ``folder``; each writes its result before the next starts."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
