"""Bounded samples of large tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F


def sampled_by_key(df: DataFrame, key: str, most: int, fit: Column) -> DataFrame:
    """At most ``most`` rows that are ``fit``, those whose ``key`` has the smallest hashes; reruns agree.

    A bound on the hash, from the number of rows, leaves about twice as many
    rows before they are sorted. Otherwise every task would send ``most`` rows
    to the driver. Where few rows are fit, the sample is smaller.
    """
    share = min(1.0, 2 * most / max(1, df.count()))
    low = F.xxhash64(key)
    near = df if share == 1 else df.where(low <= int(-(2**63) + share * 2**64))
    return near.where(fit).orderBy(low, key).limit(most)


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, most_docs: int, most_chars: int) -> list[Row]:
    """doc_id, ``label`` and text of at most ``most_docs`` documents with label 0 and as many with label 1.

    The ids are drawn from ``labels`` before any text is read, so one scan of
    the documents finds them and no text is shuffled. Drawn documents of more
    than ``most_chars`` characters are left out. Of texts that share an id the
    first in code point order counts.
    """
    drawn = [(r["doc_id"], value) for value in (0, 1)
             for r in sampled_by_key(labels.where(F.col(label) == value).select(F.col("doc_id").cast("long")), "doc_id", most_docs,
                                     F.lit(True)).collect()]
    picked = docs.sparkSession.createDataFrame(drawn, "__doc long, __label int")
    return (docs.select("doc_id", "text").where(F.length("text") <= most_chars)
            .join(F.broadcast(picked), F.col("doc_id") == F.col("__doc"))
            .groupBy(F.col("__doc").alias("doc_id"), F.col("__label").alias(label)).agg(F.min("text").alias("text"))
            .orderBy(label, "doc_id").collect())
