"""One spelling for each label, so that facets and charts show it once."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

LABEL_COLUMNS = ["neighborhood", "precinct", "crime_against_category", "offense_category", "offense_sub_category", "offense_code_description"]

# Every character that Unicode counts as white space.
WHITE_SPACE = r"[\x09-\x0D\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]+"


@F.pandas_udf(StringType())
def composed(text: pd.Series) -> pd.Series:
    """Text in Unicode's composed form, which no built-in function gives. Only distinct spellings pass through it."""
    return text.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")


def unified_labels(clean: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The label of each spelling: field, spelling, label, spelling_count, label_count.

    Spellings are the same label if they agree after composition, with white
    space trimmed and each run of it made one space, in lower case. The most
    frequent spelling is the label, of equally frequent ones the first in code
    point order. Incidents are counted by spelling before anything is compared,
    so the work on labels depends on the number of spellings alone. Nulls have
    no spelling.
    """
    columns = columns or LABEL_COLUMNS
    entries = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("spelling")) for c in columns])
    counts = (clean.select(F.explode(entries).alias("e")).where("e.spelling is not null")
              .groupBy("e.field", "e.spelling").agg(F.count("*").cast("bigint").alias("spelling_count")))
    spaced = F.regexp_replace(composed("spelling"), WHITE_SPACE, " ")
    same = Window.partitionBy("field", "same")
    most = F.min_by("spelling", F.struct(-F.col("spelling_count"), F.col("spelling")))
    return (counts.withColumn("same", F.lower(F.trim(spaced)))
            .withColumns({"label": most.over(same), "label_count": F.sum("spelling_count").over(same)})
            .select("field", "spelling", "label", "spelling_count", "label_count"))


def with_unified_labels(clean: DataFrame, labels: DataFrame) -> DataFrame:
    """``clean`` with every spelling replaced by its label.

    Only spellings that differ from their label are looked up, and there are few
    of them: other rows find no entry and keep their text.
    """
    changed = labels.where("spelling != label")
    for column in [r["field"] for r in changed.select("field").distinct().orderBy("field").collect()]:
        names = changed.where(F.col("field") == column).select(F.col("spelling").alias("__spelling"), F.col("label").alias("__label"))
        clean = (clean.join(names, F.col(column) == F.col("__spelling"), "left")
                 .withColumn(column, F.coalesce("__label", column)).drop("__spelling", "__label"))
    return clean
