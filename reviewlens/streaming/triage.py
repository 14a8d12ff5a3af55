"""Triage of the live review feed with Structured Streaming.

Each new review gets its matched keywords per concern category and a
``needs_review`` verdict. The feed is delivered at least once, so a
``feed_id`` may arrive twice; the output keeps one row per ``feed_id``,
carrying its earliest ``received_at`` (deliveries tied on that time are
ordered by the text's MD5 digest, then hospital name).

How it stays exact and small:

* Triggers are computed per row before any state (a stateless projection), and
  ties are broken by a digest of the text, so the review text never enters the
  state store.
* A streaming aggregation keyed by ``feed_id`` keeps the earliest delivery and
  the time of the micro-batch that brought it. In update mode each batch emits
  the ids it touched; those whose earliest delivery came with this very batch
  are written. That is once for most ids, and again when an earlier
  delivery arrives late.
* Each micro-batch is written by :mod:`reviewlens.streaming.batches`, which with
  the checkpoint neither loses nor repeats a batch across a stop and restart.
  Readers take an id's last written row, which is its earliest delivery.

The same triage transform and the same earliest-delivery rule give the
batch result in :func:`triage_batch`.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.functions import lexicon as L
from reviewlens.operators import signals
from reviewlens.streaming import batches

FEED_SCHEMA = T.StructType(
    [
        T.StructField("feed_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("posted_at", T.TimestampNTZType()),
        T.StructField("channel", T.StringType()),
        T.StructField("hospital_name", T.StringType()),
        T.StructField("review_text", T.StringType()),
    ]
)


def _payload(lex: L.Lexicon):
    return F.struct(F.col("hospital_name"), *[F.col(c) for c in lex.names], F.col("needs_review"))


def _delivery_order():
    """Earliest delivery first; ties broken by text digest, then hospital, so the kept row is fixed."""
    return [F.col("received_at"), F.md5("review_text").alias("digest"), F.coalesce(F.col("hospital_name"), F.lit("")).alias("hospital")]


def _result_columns(lex: L.Lexicon) -> list:
    return [
        F.col("feed_id"),
        F.col("received_at"),
        F.col("p.hospital_name").alias("hospital_name"),
        *[F.col(f"p.{c}").alias(c) for c in lex.names],
        F.col("p.needs_review").alias("needs_review"),
    ]


def triage_batch(
    feed: DataFrame,
    *,
    lexicon: L.Lexicon | Mapping[str, Iterable[str]] | None = None,
) -> DataFrame:
    """Triage a feed read as a table: one row per ``feed_id``, earliest delivery."""
    lex = L.resolve(lexicon)
    rows = signals.triage(feed, lexicon=lex)
    firsts = rows.groupBy("feed_id").agg(
        F.min("received_at").alias("received_at"),
        F.min_by(_payload(lex), F.struct(*_delivery_order())).alias("p"),
    )
    return firsts.select(*_result_columns(lex))


def triage_updates(
    feed_stream: DataFrame,
    *,
    lexicon: L.Lexicon | Mapping[str, Iterable[str]] | None = None,
) -> DataFrame:
    """The streaming aggregation behind :func:`start_triage` (update mode)."""
    lex = L.resolve(lexicon)
    rows = signals.triage(feed_stream, lexicon=lex).withColumn("__batch_ts", F.current_timestamp())
    return rows.groupBy("feed_id").agg(
        F.min("received_at").alias("received_at"),
        F.min_by(_payload(lex), F.struct(*_delivery_order(), "__batch_ts")).alias("p"),
        F.min(F.struct(*_delivery_order(), "__batch_ts"))["__batch_ts"].alias("__kept_batch"),
        F.max("__batch_ts").alias("__last_batch"),
    )


def start_triage(
    spark: SparkSession,
    source_path: str,
    output_path: str,
    checkpoint_path: str,
    *,
    lexicon: L.Lexicon | Mapping[str, Iterable[str]] | None = None,
    source_options: dict[str, str] | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Start the triage stream from Parquet files under ``source_path``.

    Returns the ``StreamingQuery``. ``available_now`` processes what is there
    and stops; ``processing_time`` (e.g. ``'1 minute'``) keeps running.
    """
    lex = L.resolve(lexicon)
    reader = spark.readStream.schema(FEED_SCHEMA)
    for k, v in (source_options or {}).items():
        reader = reader.option(k, v)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    updates = triage_updates(reader.parquet(source_path), lexicon=lex)
    result_cols = _result_columns(lex)

    def write_new(batch: DataFrame, batch_id: int) -> None:
        new = batch.filter(F.col("__kept_batch") == F.col("__last_batch")).select(*result_cols)
        batches.write_batch(new, output_path, batch_id)

    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(write_new)
        .option("checkpointLocation", checkpoint_path)
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_triage_output(spark: SparkSession, output_path: str, *, lexicon=None) -> DataFrame:
    """The triaged feed so far: one row per ``feed_id``, the one written last."""
    lex = L.resolve(lexicon)
    cols = ["received_at", "hospital_name", *lex.names, "needs_review"]
    last = batches.read_batches(spark, output_path).groupBy("feed_id").agg(F.max_by(F.struct(*cols), "batch_id").alias("row"))
    return last.select("feed_id", "row.*")
