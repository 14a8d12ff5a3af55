"""Micro-batch output that counts every batch once, also after a crash.

Each write of a micro-batch goes to a folder of its own,
``<root>/rows/batch_id=<n>/attempt=<id>``, and is listed in the small table
``<root>/attempts`` when it is complete. A batch replayed after a failure reads
the same offsets against the same state version, so it writes the same rows
again under another attempt. Readers take one complete attempt per batch;
attempts that stopped half-way are not listed and so never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_batch(batch: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch to a fresh attempt, then list the attempt as complete."""
    attempt = f"a{uuid.uuid4().hex}"
    batch.write.parquet(f"{root}/rows/batch_id={batch_id}/attempt={attempt}")
    entry = batch.sparkSession.range(0, 1, 1, 1).select(F.lit(batch_id).cast("long").alias("batch_id"), F.lit(attempt).alias("attempt"))
    entry.write.mode("append").parquet(f"{root}/attempts")


def read_batches(spark: SparkSession, root: str) -> DataFrame:
    """The rows of every complete micro-batch under ``root`` once, with their ``batch_id``."""
    attempts = spark.read.schema("batch_id long, attempt string").parquet(f"{root}/attempts")
    chosen = attempts.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    return spark.read.parquet(f"{root}/rows").join(chosen, ["batch_id", "attempt"], "left_semi").drop("attempt")
