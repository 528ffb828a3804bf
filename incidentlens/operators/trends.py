"""Estimates and alerts from incident counts: late reports, sudden rises, incidents without a place."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Longest delay, in days, that a report is waited for.
LONGEST_DELAY = 60

# Days before a day that say what is usual.
USUAL_DAYS = 28


def report_nowcast(clean: DataFrame, as_of: dt.date, longest: int = LONGEST_DELAY) -> DataFrame:
    """For each of the latest days, its reported incidents and how many it will have once all reports are in.

    Only what was reported by ``as_of`` counts, with a delay of up to
    ``longest`` days. Of the incidents reported within q days, a share g(q)
    took exactly q; it is taken over offense days that are at least q days old.
    A day of age a has then seen the product of 1 - g(q), over all q above a,
    of its reports. The rows are first reduced to counts per day and delay,
    which are at most ``longest`` + 1 for each day.
    """
    today = F.lit(as_of)
    day, reported = F.to_date("offense_date"), F.to_date("report_date_time")
    cells = (clean.select(F.datediff(today, day).alias("age"), F.datediff(reported, day).alias("delay"), reported.alias("reported"))
             .where((F.col("reported") <= today) & F.col("delay").between(0, longest))
             .groupBy("age", "delay").agg(F.count("*").alias("n")))
    by_delay = cells.select("delay", "n", F.explode(F.sequence(F.greatest("delay", F.lit(1)), F.least("age", F.lit(longest)))).alias("q")).where("q between 1 and age")
    late = by_delay.groupBy("q").agg(F.sum(F.when(F.col("delay") == F.col("q"), F.col("n")).otherwise(0)).alias("late"), F.sum("n").alias("all"))
    recent = cells.where(F.col("age") <= longest).groupBy("age").agg(F.sum("n").alias("reported_count"))
    ages = clean.sparkSession.range(longest + 1).select(F.col("id").cast("int").alias("age"))
    on_time = ages.join(late, F.col("age") == F.col("q"), "left").select("age", F.coalesce(1 - F.col("late") / F.col("all"), F.lit(1.0)).alias("on_time"))
    older = Window.orderBy(F.desc("age")).rowsBetween(Window.unboundedPreceding, -1)  # at most ``longest`` + 1 rows
    product = F.aggregate(F.collect_list("on_time").over(older), F.lit(1.0), lambda a, b: a * b)
    return (on_time.withColumn("completeness", product).join(recent, "age", "left")
            .select(F.date_sub(today, F.col("age")).alias("day"), F.coalesce("reported_count", F.lit(0)).cast("bigint").alias("reported_count"),
                    "completeness")
            .withColumn("expected_count", F.when(F.col("completeness") > 0, F.col("reported_count") / F.col("completeness"))))


def surge_days(recent: DataFrame, usual_days: int = USUAL_DAYS, least: int = 3, spread: float = 3.0) -> DataFrame:
    """Days on which a zone had far more incidents of a category than in the ``usual_days`` before.

    A day surges with at least ``least`` incidents and more than the mean daily
    count of those days plus ``spread`` times its square root. Days without
    incidents count as 0, so the first ``usual_days`` of all data can't surge.
    Counts are summed per day first; the window then holds a row for each day
    of a zone and category, however many incidents there are.
    """
    days = (recent.where(F.col("zone_id").isNotNull())
            .groupBy("zone_id", "crime_against_category", F.to_date("offense_date").alias("day"))
            .agg(F.first("zone_name").alias("zone_name"), F.count("*").cast("bigint").alias("incident_count")))
    number = F.datediff("day", F.lit(dt.date(1970, 1, 1)))
    before = Window.partitionBy("zone_id", "crime_against_category").orderBy(number).rangeBetween(-usual_days, -1)
    usual = F.coalesce(F.sum("incident_count").over(before), F.lit(0)) / F.lit(float(usual_days))
    first = recent.agg(F.min(F.to_date("offense_date"))).first()[0]
    return (days.withColumn("baseline", usual)
            .where((F.col("incident_count") >= least) & (F.col("incident_count") > F.col("baseline") + spread * F.sqrt("baseline"))
                   & (F.datediff("day", F.lit(first).cast("date")) >= usual_days))
            .select("zone_id", "crime_against_category", "day", "zone_name", "incident_count", "baseline"))


def zone_estimates(zones: DataFrame, joined: DataFrame, unplaced: DataFrame) -> DataFrame:
    """Each zone's incidents including its share of those whose place is unknown.

    ``joined`` are incidents with their zones, ``unplaced`` others that have no
    usable coordinates; joined rows without a zone count with the latter. They
    are spread over the zones like the placed rows of their beat, or like all
    placed rows where their beat has none.
    """
    placed = joined.where(F.col("zone_id").isNotNull()).groupBy("beat", "zone_id").agg(F.count("*").alias("n"))
    per_beat = placed.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("beat"))).where(F.col("beat").isNotNull())
    lost = joined.where(F.col("zone_id").isNull()).select("beat").unionByName(unplaced.select("beat")).groupBy("beat").agg(F.count("*").alias("lost"))
    known = placed.where(F.col("beat").isNotNull()).select(F.col("beat").alias("known_beat")).distinct()
    split = lost.join(known, F.col("beat") == F.col("known_beat"), "left")
    by_beat = per_beat.join(split.where(F.col("known_beat").isNotNull()).select("beat", "lost"), "beat").select("zone_id", (F.col("lost") * F.col("share")).alias("added"))
    elsewhere = split.where(F.col("known_beat").isNull()).agg(F.coalesce(F.sum("lost"), F.lit(0)).alias("n")).first()["n"]
    total = placed.groupBy("zone_id").agg(F.sum("n").alias("placed"))
    every = total.agg(F.coalesce(F.sum("placed"), F.lit(0)).alias("n")).first()["n"]
    added = by_beat.groupBy("zone_id").agg(F.sum("added").alias("added"))
    share = F.coalesce("placed", F.lit(0)) * F.lit(elsewhere / every if every else 0.0)
    return (zones.select("zone_id", F.col("name").alias("zone_name")).join(total, "zone_id", "left").join(added, "zone_id", "left")
            .select("zone_id", "zone_name", F.coalesce("placed", F.lit(0)).cast("bigint").alias("placed_count"),
                    (F.coalesce("added", F.lit(0.0)) + share).alias("added_count"))
            .withColumn("estimated_count", F.col("placed_count") + F.col("added_count")))
