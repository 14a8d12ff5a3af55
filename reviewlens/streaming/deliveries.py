"""Streams over the live feed that settle on each review's first delivery.

The feed delivers at least once and out of order. A review counts by its earliest delivery with text; among
equally early ones the smallest text, then hospital, then posting time counts, nulls last.

* :func:`start_scoring` keeps no state: each micro-batch is scored and written, and readers take each
  review's first delivery over all batches.
* :func:`start_rates` keeps each review's first delivery in a table. When an earlier one comes, it
  takes the old one off the hourly counts and adds the new one, so each batch only writes changes of counts.
  A batch meets the table in one join, whatever the number of its reviews.

The checkpoint and :mod:`reviewlens.streaming.batches` see to it that a restart neither loses nor repeats anything.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens import config as C
from reviewlens.functions import lexicon as L
from reviewlens.functions import text as T
from reviewlens.operators import signals
from reviewlens.operators.rates import LexiconLike, pct
from reviewlens.streaming import batches
from reviewlens.streaming.triage import FEED_SCHEMA

TIES = (C.TEXT_COL, C.HOSPITAL_COL, "posted_at")


def delivery_order(ties: tuple[str, ...] = TIES) -> Column:
    """What to sort deliveries of one review by; the least is the one that counts."""
    return F.struct("received_at", *[c for name in ties for c in (F.isnull(name).alias(f"no_{name}"), F.col(name))])


def first_deliveries(rows: DataFrame, ties: tuple[str, ...] = TIES) -> DataFrame:
    """One row per ``feed_id``: its first delivery."""
    columns = [c for c in rows.columns if c != "feed_id"]
    return rows.groupBy("feed_id").agg(F.min_by(F.struct(*columns), delivery_order(ties)).alias("row")).select("feed_id", "row.*")


def read_feed(spark: SparkSession, source_path: str, source_options: dict[str, str] | None = None) -> DataFrame:
    return spark.readStream.schema(FEED_SCHEMA).options(**(source_options or {})).parquet(source_path)


def start_scoring(feed: DataFrame, score: Callable[[DataFrame], DataFrame], output_path: str, checkpoint_path: str):
    """Score a feed stream and write the results as it advances, until all that is there is done; returns the query.

    ``score`` adds ``y_pred`` and ``y_prob_positive`` to rows with ``feed_id`` and ``review_text``.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = first_deliveries(batch.filter(~T.is_blank(C.TEXT_COL))).select("feed_id", "received_at", C.HOSPITAL_COL, C.TEXT_COL)
        batches.write_batch(signals.concern_flags(score(rows)), output_path, batch_id)

    return feed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start()


def read_scores(spark: SparkSession, output_path: str) -> DataFrame:
    """The scored feed so far, one row per review; ``mismatch_type`` says where model and keywords disagree."""
    rows = batches.read_batches(spark, output_path)
    rows = rows.select("feed_id", "received_at", C.HOSPITAL_COL, C.TEXT_COL, "y_pred", "y_prob_positive", C.ANY_FLAG)
    first = first_deliveries(rows, (C.TEXT_COL, C.HOSPITAL_COL))
    return first.drop(C.TEXT_COL).withColumn("mismatch_type", signals.mismatch_type("y_pred"))


def counted_deliveries(feed: DataFrame, *, max_delay: str = "3 days", lexicon: LexiconLike = None) -> DataFrame:
    """The first delivery of each review in ``feed``, with its hour, its flags and whether it was ``too_late``.

    The hour is that of posting, or of delivery where the posting time is unknown. A review that came more than
    ``max_delay`` after posting counts as too late and in nothing else.
    """
    lex = L.resolve(lexicon)
    late = F.coalesce(F.col("received_at") > F.col("posted_at") + F.expr(f"INTERVAL {max_delay}"), F.lit(False))
    first = first_deliveries(feed.filter(~T.is_blank(C.TEXT_COL)).select("feed_id", "received_at", *TIES))
    return signals.concern_flags(first, lexicon=lex).select(
        "feed_id", "received_at", *TIES,
        F.date_trunc("hour", F.coalesce("posted_at", "received_at")).cast("timestamp_ntz").cast("string").alias("hour"),
        late.cast("int").alias("too_late"), *map(C.flag_col, lex.names), C.ANY_FLAG)


def replacements(new: DataFrame, known: DataFrame | None) -> DataFrame:
    """``feed_id``, ``first`` and ``replaced`` for each delivery in ``new`` that comes before the one in ``known``.

    ``replaced`` is null for reviews that are not known yet. Both tables have the columns of ``counted_deliveries``.
    """
    columns = [c for c in new.columns if c != "feed_id"]
    rows = new.withColumn("is_new", F.lit(1))
    if known is not None:
        known = known.select(new.columns).join(new.select("feed_id"), "feed_id", "left_semi")
        rows = rows.unionByName(known.withColumn("is_new", F.lit(0)))
    row, order, old = F.struct(*columns), F.struct(delivery_order(), "is_new"), F.col("is_new") == 0
    return rows.groupBy("feed_id").agg(
        F.min_by(row, order).alias("first"), F.min_by("is_new", order).alias("is_new"),
        F.min_by(F.when(old, row), F.when(old, order)).alias("replaced"),
    ).filter("is_new = 1").drop("is_new")


def start_rates(feed: DataFrame, output_path: str, checkpoint_path: str, *, max_delay: str = "3 days", lexicon: LexiconLike = None):
    """Keep hourly concern counts per hospital up to date from a feed stream; returns the query.

    Reviews without a hospital count nowhere.
    """
    flags = [*map(C.flag_col, L.resolve(lexicon).names), C.ANY_FLAG]
    held = f"{output_path}/deliveries"

    def write(batch: DataFrame, batch_id: int) -> None:
        # A batch that is repeated after a failure must not see its own deliveries.
        known = batches.read_batches(batch.sparkSession, held).filter(F.col("batch_id") < batch_id) if batch_id else None
        found = replacements(counted_deliveries(batch, max_delay=max_delay, lexicon=lexicon), known).persist()
        try:
            batches.write_batch(found.select("feed_id", "first.*"), held, batch_id)
            rows = found.select("first.*", F.lit(1).alias("change")).unionByName(
                found.filter("replaced is not null").select("replaced.*", F.lit(-1).alias("change")))
            change, counts = F.col("change"), F.col("too_late") == 0
            sums = [F.sum(F.when(counts, F.col(f) * change).otherwise(0)).alias(f) for f in flags]
            hours = rows.filter(F.col(C.HOSPITAL_COL).isNotNull()).groupBy("hour", C.HOSPITAL_COL).agg(
                F.sum(F.when(counts, change).otherwise(0)).alias("n_reviews"), F.sum(F.when(counts, 0).otherwise(change)).alias("n_too_late"), *sums)
            batches.write_batch(hours, output_path, batch_id)
        finally:
            found.unpersist()

    return feed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start()


def read_rates(spark: SparkSession, output_path: str, *, lexicon: LexiconLike = None) -> DataFrame:
    """Concern rates per hour and hospital so far, added up from the batches' changes."""
    names = [*L.resolve(lexicon).names, "any_concern"]
    flags = [*map(C.flag_col, names[:-1]), C.ANY_FLAG]
    sums = batches.read_batches(spark, output_path).groupBy("hour", C.HOSPITAL_COL).agg(*[F.sum(c).alias(c) for c in ("n_reviews", "n_too_late", *flags)])
    rates = [pct(F.col(flag), F.col("n_reviews")).alias(f"{name}_rate") for name, flag in zip(names, flags)]
    return sums.filter("n_reviews > 0 or n_too_late > 0").select(
        F.col("hour").cast("timestamp_ntz").alias("hour_start"), C.HOSPITAL_COL, "n_reviews", "n_too_late", *rates)
