"""Daily triage backlog per hospital, from the triaged feed.

The backlog is the number of reviews per hospital and delivery day, and how
many of them need human attention. A review counts on the day of its earliest
delivery, the same row the triage output keeps for its ``feed_id``; reviews
with blank text are not triaged and so not counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def daily_backlog(triaged: DataFrame, *, time_col: str = "received_at") -> DataFrame:
    """Per hospital and day: reviews, those that need attention, and their share; one input row per ``feed_id``."""
    counts = triaged.groupBy("hospital_name", F.to_date(time_col).alias("day")).agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if("needs_review").alias("needs_review")
    )
    return counts.withColumn("needs_review_share", F.col("needs_review") / F.col("reviews"))
