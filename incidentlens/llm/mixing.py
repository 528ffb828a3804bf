"""Mixes sources to target weights by systematic sampling of whole documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from incidentlens.operators.ranking import ranked
from incidentlens.session import stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHT_CYCLE = (1, 2, 3)
MOST_COPIES = 3


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, most_copies: int = MOST_COPIES) -> DataFrame:
    """Per source its size in words and the words the mix should take from it.

    Sources in code-point order, null last, weigh 1, 2, 3 in turn and share the
    whole corpus size. No target exceeds ``most_copies`` times its source; what
    that cuts off goes to the other sources by weight. This is one water level:
    a source gets ``level * weight`` or its ceiling, whichever is less. With the
    sources ordered by ceiling per weight, the level is the highest that any
    split into "at the ceiling" and "below it" gives. The windows run over one
    row per source.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    nth = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    cycle = F.array(*[F.lit(w) for w in WEIGHT_CYCLE])
    weighed = sources.withColumn("weight", F.element_at(cycle, ((nth - 1) % len(WEIGHT_CYCLE) + 1).cast("int")))
    weighed = weighed.withColumn("ceiling", F.col("source_size") * most_copies)
    everything = Window.partitionBy()
    by_ceiling = Window.orderBy(F.col("ceiling") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = by_ceiling.rowsBetween(Window.unboundedPreceding, -1)
    rest = F.sum("source_size").over(everything) - F.coalesce(F.sum("ceiling").over(earlier), F.lit(0))
    rest_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    level = F.max("candidate").over(everything)
    return (weighed.withColumn("candidate", rest / rest_weight)
            .withColumn("target", F.least(F.col("ceiling").cast("double"), level * F.col("weight")))
            .withColumn("expected_copies",
                        F.when(F.col("source_size") == 0, 0.0)
                        .when(F.col("target") >= F.col("ceiling"), float(most_copies))
                        .otherwise(F.col("target") / F.col("source_size")))
            .select("source", "source_size", "target", "expected_copies"))


def mix_plan(docs: DataFrame, seed: int = 17) -> DataFrame:
    """How often the mix takes each document: doc_id, size, source_size, target, copies, taken.

    All documents of a source expect the same number of copies. Their running
    sum within the source plus one random offset per source crosses whole
    numbers; a document is taken once for each one it crosses. The documents
    are summed in order of size, which keeps the taken words within one
    document of the target. Ties go by a hash of the id, so reruns agree.

    Null texts have size 0. A source without words has target 0 and nothing
    of it is taken. Null sources are one source. Repeated rows are documents
    of their own. An empty table gives an empty plan.
    """
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    key = F.xxhash64(F.col("doc_id"), F.lit(seed))
    placed = ranked(sized, [F.col("size"), key, F.col("doc_id")], "source", "position")
    targets = source_targets(sized).withColumnRenamed("source", "of_source")
    steps = 1 << 20
    offset = F.pmod(F.xxhash64(F.col("source"), F.lit(seed)), F.lit(steps)) / steps
    reached = lambda position: F.floor(position * F.col("expected_copies") + offset)
    return (placed.join(targets, F.col("source").eqNullSafe(F.col("of_source")))
            .withColumn("copies", reached(F.col("position")) - reached(F.col("position") - 1))
            .select("doc_id", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))


def mixed(docs: DataFrame, seed: int = 17) -> DataFrame:
    """The mix itself: every document row repeated as often as the plan takes it.

    Rows that share a doc_id are each repeated as often as the most taken of them.
    """
    copies = (mix_plan(docs, seed).where("copies > 0")
              .groupBy(F.col("doc_id").alias("__doc")).agg(F.max("copies").alias("__copies")))
    return (docs.join(copies, F.col("doc_id").eqNullSafe(F.col("__doc")))
            .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies"))))
            .select(*[docs[c] for c in docs.columns]))
