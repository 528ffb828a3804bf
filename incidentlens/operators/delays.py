"""Reporting-delay distributions: frequency bars, histogram, mean, median and quantiles.

The delay is the elapsed time from offense to report in whole days, rounded
down. DELAYED keeps the rows whose delay lies in ``[DELAY_MIN, DELAY_MAX]``.

Because DELAYED delays are whole days in a fixed range, the bars and the
histogram are computed from the frequency table of distinct delays: one
partial-and-final aggregate over the incident rows, after which at most
``DELAY_MAX - DELAY_MIN + 1`` (value, count) pairs remain, and the histogram's
bounds and bins are evaluated on that bounded table. The exact median relies
on the same bound through Spark's value-count buffer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlens.functions.timestamps import report_delay_days

# The dashboard's delay window, in days, both ends included.
DELAY_MIN = 0
DELAY_MAX = 60

# Bins of the delay histogram.
HISTOGRAM_BINS = 40

# Quantiles reported for very large inputs, and the rank error allowed (1%).
APPROX_QUANTILES = [0.25, 0.5, 0.75, 0.9]
APPROX_RANK_ERROR = 0.01


def with_report_delay(rows: DataFrame) -> DataFrame:
    """Adds ``report_delay_days``: whole days from offense to report, rounded down."""
    return rows.withColumn("report_delay_days", report_delay_days(F.col("offense_date"), F.col("report_date_time")))


def delayed(rows: DataFrame, lo: int = DELAY_MIN, hi: int = DELAY_MAX) -> DataFrame:
    """DELAYED: rows with a delay from ``lo`` to ``hi`` days."""
    return with_report_delay(rows).where(F.col("report_delay_days").between(lo, hi))


def delay_report(rows: DataFrame) -> DataFrame:
    """Report number and delay for each row."""
    return with_report_delay(rows).select("report_number", "report_delay_days")


def delay_values(rows: DataFrame, lo: int = DELAY_MIN, hi: int = DELAY_MAX) -> DataFrame:
    """(delay, n): the frequency table of DELAYED delays, at most ``hi - lo + 1`` rows."""
    return (
        delayed(rows, lo, hi)
        .groupBy(F.col("report_delay_days").alias("delay"))
        .agg(F.count("*").alias("n"))
    )


def delay_frequency(rows: DataFrame, width: int = 1) -> DataFrame:
    """Bar counts of DELAYED rows in bins of ``width`` days starting at multiples of it."""
    if width <= 0:
        raise ValueError("width must be positive")
    start = (F.floor(F.col("delay") / F.lit(width)) * F.lit(width)).cast("bigint")
    return (
        delay_values(rows)
        .groupBy(start.alias("bin_start"))
        .agg(F.sum("n").cast("bigint").alias("incident_count"))
    )


def delay_histogram(rows: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width bins between the observed extremes, empty bins included.

    Bin k covers [lo + (k-1)w, lo + kw) with the last one closed; lo == hi is
    widened by half a day on each side. density = count / (n w).
    The bounded frequency table is gathered into one row so that the bounds,
    the bin of every value and the empty bins come from a single aggregate.
    """
    return histogram_of(delay_values(rows), bins)


def histogram_of(delays: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """The histogram of a frequency table (delay, n)."""
    values = delays.agg(F.collect_list(F.struct("delay", "n")).alias("v"))
    xs = F.transform("v", lambda p: p["delay"].cast("double"))
    lo0, hi0 = F.array_min(xs), F.array_max(xs)
    lo = F.when(lo0 == hi0, lo0 - 0.5).otherwise(lo0)
    hi = F.when(lo0 == hi0, hi0 + 0.5).otherwise(hi0)
    total = F.aggregate("v", F.lit(0).cast("bigint"), lambda acc, p: acc + p["n"])
    bounded = values.where(F.size("v") > 0).select(
        "v", lo.alias("lo"), hi.alias("hi"), total.alias("total"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(bins))

    def bin_of(x):
        # First estimate by division, then settle against the bin edges themselves.
        k = F.least(F.greatest(F.floor((x - F.col("lo")) / F.col("w")).cast("int") + 1, F.lit(1)), F.lit(bins))
        return (
            F.when((k > 1) & (x < F.col("lo") + (k - 1) * F.col("w")), k - 1)
            .when((k < bins) & (x >= F.col("lo") + k * F.col("w")), k + 1)
            .otherwise(k)
        )

    per_bin = bounded.select(
        "lo", "w", "total",
        F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"),
        "v",
    ).withColumn(
        "incident_count",
        F.aggregate(
            F.filter("v", lambda p: bin_of(p["delay"].cast("double")) == F.col("bin")),
            F.lit(0).cast("bigint"), lambda acc, p: acc + p["n"],
        ),
    )
    start = F.col("lo") + (F.col("bin") - 1) * F.col("w")
    end = F.col("lo") + F.col("bin") * F.col("w")
    return per_bin.select(
        F.col("bin").cast("int"),
        start.alias("bin_start"),
        end.alias("bin_end"),
        ((start + end) / 2).alias("bin_center"),
        F.col("incident_count").cast("bigint"),
        (F.col("incident_count") / (F.col("total") * F.col("w"))).cast("double").alias("density"),
    )


def delay_stats(rows: DataFrame) -> DataFrame:
    """One row: number of DELAYED delays, their mean and exact median (null when none).

    ``median`` is Spark's exact percentile: its buffer is a map from distinct
    value to count, which for whole-day delays in a fixed window holds at most
    ``DELAY_MAX - DELAY_MIN + 1`` entries per task and merges map-side.
    """
    d = F.col("report_delay_days")
    return delayed(rows).agg(
        F.count("*").cast("bigint").alias("delay_count"),
        F.avg(d).cast("double").alias("mean_delay"),
        F.median(d).cast("double").alias("median_delay"),
    )


def stats_of(delays: DataFrame) -> DataFrame:
    """What :func:`delay_stats` returns, from a frequency table (delay, n)."""
    return delays.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("delay_count"),
        F.try_divide(F.sum(F.col("delay") * F.col("n")), F.sum("n")).cast("double").alias("mean_delay"),
        F.percentile("delay", 0.5, F.col("n")).cast("double").alias("median_delay"),
    )


def zone_delay_stats(rows: DataFrame) -> DataFrame:
    """Per map zone: number of DELAYED delays, their mean and exact median.

    Rows in no zone are left out; an incident in two zones counts in both.
    Each zone's exact-median buffer holds at most one entry per whole-day
    delay in the window, so a zone with most of the rows costs no more.
    """
    d = F.col("report_delay_days")
    return (
        delayed(rows).where(F.col("zone_name").isNotNull())
        .groupBy("zone_name").agg(
            F.count("*").cast("bigint").alias("delay_count"),
            F.avg(d).cast("double").alias("mean_delay"),
            F.median(d).cast("double").alias("median_delay"),
        )
    )


def delay_quantiles_approx(rows: DataFrame, quantiles=APPROX_QUANTILES,
                           rank_error: float = APPROX_RANK_ERROR) -> DataFrame:
    """Approximate quantiles of the DELAYED delays, each an observed value within ``rank_error``.

    ``percentile_approx`` keeps a mergeable sketch per task, so this scales to
    inputs whose delays are not a small bounded set; its relative rank error
    is 1/accuracy.
    """
    accuracy = max(int(round(1.0 / rank_error)) * 10, 100)
    qs = [float(q) for q in quantiles]
    approx = delayed(rows).agg(
        F.percentile_approx("report_delay_days", qs, accuracy).alias("values"),
        F.count("*").alias("n"),
    )
    return approx.where(F.col("n") > 0).select(
        F.posexplode("values").alias("i", "delay_days")
    ).select(
        F.array(*[F.lit(q) for q in qs])[F.col("i")].cast("double").alias("q"),
        F.col("delay_days").cast("bigint"),
    )
