"""Data-quality profiles and descriptive statistics of review tables.

All statistics are exact. Every operator is one or two aggregates whose
results are tiny (one row per column, label, rating value or bin), so the
reshaping after them costs nothing at any scale.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens import config as C
from reviewlens.functions import parse as P
from reviewlens.functions import text as T
from reviewlens.operators.rates import _stack, with_rank


def null_profile(raw: DataFrame) -> DataFrame:
    """Row count and missing values per column, in table order.

    Missing means null, NaN for floating columns, or an exact null marker for
    string columns.
    """
    dtypes = raw.dtypes
    aggs = [F.count(F.lit(1)).alias("__n")]
    for i, (name, dtype) in enumerate(dtypes):
        col = F.col(f"`{name}`")
        if dtype == "string":
            miss = P.is_missing(col)
        elif dtype in ("double", "float"):
            miss = col.isNull() | F.isnan(col)
        else:
            miss = col.isNull()
        aggs.append(F.count_if(miss).alias(f"__m{i}"))
    agg = raw.agg(*aggs)
    rows = [[F.lit(i + 1), F.lit(name), F.col("__n"), F.col(f"__m{i}")] for i, (name, _) in enumerate(dtypes)]
    return _stack(agg, rows, ["position", "column_name", "n_rows", "n_missing"]).withColumn(
        "position", F.col("position").cast("int")
    )


def duplicate_count(raw: DataFrame, *, id_col: str = C.ID_COL) -> DataFrame:
    """Rows repeating an earlier row, with and without the id (nulls equal nulls)."""
    content = [c for c in raw.columns if c != id_col]
    per_row = raw.groupBy(*content, id_col).agg(F.count(F.lit(1)).alias("__c"))
    per_content = per_row.groupBy(*content).agg(
        F.sum("__c").alias("__n"),
        F.sum(F.col("__c") - 1).alias("__rep_rows"),
    )
    return per_content.agg(
        F.sum("__n").cast("long").alias("n_rows"),
        F.sum("__rep_rows").cast("long").alias("n_repeat_rows"),
        F.sum(F.col("__n") - 1).cast("long").alias("n_repeat_content"),
    ).select(
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        F.coalesce("n_repeat_rows", F.lit(0)).alias("n_repeat_rows"),
        F.coalesce("n_repeat_content", F.lit(0)).alias("n_repeat_content"),
    )


def sentiment_distribution(reviews: DataFrame, *, label_col: str = C.LABEL_COL) -> DataFrame:
    """Count, share and rank per label value."""
    counts = reviews.groupBy(label_col).agg(F.count(F.lit(1)).alias("n"))
    total = reviews.agg(F.count(F.lit(1))).scalar()
    out = counts.withColumn("share", F.col("n").cast("double") / total.cast("double"))
    return with_rank(out, [F.col("n").desc(), F.col(label_col).asc()])


def rating_distribution(reviews: DataFrame, *, rating_col: str = C.RATING_COL) -> DataFrame:
    """Row count per distinct non-null rating."""
    return reviews.filter(F.col(rating_col).isNotNull()).groupBy(rating_col).agg(F.count(F.lit(1)).alias("n"))


def length_features(reviews: DataFrame, *, id_col: str = C.ID_COL, text_col: str = C.TEXT_COL) -> DataFrame:
    """Character (code point) and white-space word counts of the raw text."""
    return reviews.select(
        F.col(id_col),
        T.char_len(text_col).alias("char_len"),
        T.word_count(text_col).alias("word_count"),
    )


MEASURES = ("char_len", "word_count")


def length_summary(lengths: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per measure.

    ``percentile`` is exact and keeps one counter per distinct value, which is
    small for integer lengths.
    """
    aggs = []
    for i, m in enumerate(measures):
        x = F.col(m).cast("double")
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"mean{i}"),
            F.stddev_samp(x).alias(f"std{i}"),
            F.min(x).alias(f"min{i}"),
            F.percentile(x, [0.25, 0.5, 0.75]).alias(f"q{i}"),
            F.max(x).alias(f"max{i}"),
        ]
    agg = lengths.agg(*aggs)
    rows = [
        [
            F.lit(m), F.col(f"n{i}"), F.col(f"mean{i}"),
            F.when(F.col(f"n{i}") >= 2, F.col(f"std{i}")), F.col(f"min{i}"),
            F.col(f"q{i}")[0], F.col(f"q{i}")[1], F.col(f"q{i}")[2], F.col(f"max{i}"),
        ]
        for i, m in enumerate(measures)
    ]
    return _stack(agg, rows, ["measure", "n", "mean", "std", "min", "q25", "median", "q75", "max"])


def length_histogram(lengths: DataFrame, measures: Sequence[str] = MEASURES, bins: int = 40) -> DataFrame:
    """Equal-width bins from min to max per measure; the last bin includes the max.

    A zero range is widened by 0.5 on each side. Bin numbers are computed in
    exact integer arithmetic on doubled values, so a value on a boundary always
    lands in the upper bin. Empty bins appear with ``n = 0``.
    """
    long_rows = lengths.select(
        F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("long").alias("x")) for m in measures])).alias("s")
    ).select("s.measure", "s.x")
    bounds = long_rows.groupBy("measure").agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    bounds = bounds.select(
        "measure",
        F.when(F.col("lo") == F.col("hi"), 2 * F.col("lo") - 1).otherwise(2 * F.col("lo")).alias("lo2"),
        F.when(F.col("lo") == F.col("hi"), 2 * F.col("hi") + 1).otherwise(2 * F.col("hi")).alias("hi2"),
    )
    # One row per measure: broadcasting it is free and its size is fixed.
    binned = long_rows.join(F.broadcast(bounds), "measure").select(
        "measure",
        F.least(
            F.lit(bins),
            (F.floor((2 * F.col("x") - F.col("lo2")) * bins / (F.col("hi2") - F.col("lo2"))) + 1).cast("int"),
        ).alias("bin"),
    )
    counts = binned.groupBy("measure", "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = bounds.select(
        "measure", "lo2", "hi2", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")
    ).select(
        "measure",
        "bin",
        (F.col("lo2") / 2.0 + (F.col("bin") - 1) * (F.col("hi2") / 2.0 - F.col("lo2") / 2.0) / bins).alias("lower"),
        (F.col("lo2") / 2.0 + F.col("bin") * (F.col("hi2") / 2.0 - F.col("lo2") / 2.0) / bins).alias("upper"),
    )
    return grid.join(counts, ["measure", "bin"], "left").select(
        "measure", "bin", "lower", "upper", F.coalesce(F.col("n"), F.lit(0)).alias("n")
    )


def feed_profile(feed: DataFrame, *, late_after: str = "1 hour", very_late_after: str = "1 day") -> DataFrame:
    """Delivery quality of a review feed per channel.

    Per channel: deliveries, distinct reviews (``feed_id``), repeat deliveries
    (deliveries beyond the first of a review), deliveries without a post time,
    deliveries with blank text, and deliveries received more than
    ``late_after`` and more than ``very_late_after`` after posting (both are
    SQL interval strings). The first aggregate is keyed by (channel,
    feed_id), which spreads a hot channel over all tasks; the second keeps one
    row per channel.
    """
    posted, received = F.col("posted_at"), F.col("received_at")
    per_review = feed.groupBy("channel", "feed_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(posted.isNull()).alias("no_post"),
        F.count_if(T.is_blank("review_text")).alias("blank"),
        F.count_if(received > posted + F.expr(f"INTERVAL {late_after}")).alias("late"),
        F.count_if(received > posted + F.expr(f"INTERVAL {very_late_after}")).alias("very_late"),
    )
    return per_review.groupBy("channel").agg(
        F.sum("n").cast("long").alias("deliveries"),
        F.count(F.lit(1)).alias("reviews"),
        (F.sum("n") - F.count(F.lit(1))).cast("long").alias("repeat_deliveries"),
        F.sum("no_post").cast("long").alias("missing_posted_at"),
        F.sum("blank").cast("long").alias("blank_text"),
        F.sum("late").cast("long").alias("late_deliveries"),
        F.sum("very_late").cast("long").alias("very_late_deliveries"),
    )


#: Size of a quantile sketch; ranks are then off by about 0.2% at most.
SKETCH_SIZE = 2000
SHARES = {"p10": 0.10, "p25": 0.25, "p50": 0.50, "p75": 0.75, "p90": 0.90, "p99": 0.99}


def length_summaries(reviews: DataFrame, *, hospital_col: str = C.HOSPITAL_COL, text_col: str = C.TEXT_COL) -> DataFrame:
    """Per hospital and measure: count, extremes and a quantile sketch of review lengths.

    Summaries of other reviews can be merged in, so a hot hospital is summed up in each task and old reviews aren't needed again.
    """
    measures = F.array(*[F.struct(F.lit(name).alias("measure"), size(text_col).cast("long").alias("length"))
                         for name, size in (("char_len", T.char_len), ("word_count", T.word_count))])
    rows = reviews.filter(F.col(hospital_col).isNotNull()).select(hospital_col, F.inline(measures))
    return rows.groupBy(hospital_col, "measure").agg(
        F.count("*").alias("n"), F.min("length").alias("shortest"), F.max("length").alias("longest"),
        F.kll_sketch_agg_bigint("length", SKETCH_SIZE).alias("sketch"))


def merged_summaries(summaries: DataFrame, *, hospital_col: str = C.HOSPITAL_COL) -> DataFrame:
    """One summary for each hospital and measure from several."""
    return summaries.groupBy(hospital_col, "measure").agg(
        F.sum("n").alias("n"), F.min("shortest").alias("shortest"), F.max("longest").alias("longest"),
        F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"))


def summary_quantiles(summaries: DataFrame, *, hospital_col: str = C.HOSPITAL_COL) -> DataFrame:
    """The lengths below which given shares of each hospital's reviews lie, each off by at most 1% of its reviews."""
    found = F.kll_sketch_get_quantile_bigint("sketch", F.array(*map(F.lit, SHARES.values())))
    rows = summaries.withColumn("_found", found)
    return rows.select(
        hospital_col, "measure", "n", F.col("shortest").cast("int").alias("shortest"),
        *[F.col("_found")[k].cast("int").alias(name) for k, name in enumerate(SHARES)], F.col("longest").cast("int").alias("longest"))
