"""Ranks and running sums across ranges against a plain Python count."""

from __future__ import annotations

from pyspark.sql import functions as F

from reviewlens.operators import evaluate, ordering


def test_ranks_and_sums_continue_across_ranges(spark):
    rows = spark.range(5000).select("id", (F.col("id") % 7).alias("n"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        order = [F.col("n").desc(), F.col("id").asc()]
        assert ordering.in_ranges(rows, order, "part").select("part").distinct().count() > 1
        got = ordering.ranked(rows, order, sums={"so_far": "n"}).orderBy("rank").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    total = 0
    for place, (row, k) in enumerate(zip(got, sorted(range(5000), key=lambda i: (-(i % 7), i))), 1):
        total += k % 7
        assert (row["id"], row["rank"], row["so_far"]) == (k, place, total)
    assert len(got) == 5000


def test_crowded_scores_fall_into_even_buckets(spark):
    # Made-up scores, nearly all of them just below 1.
    scores = spark.range(20000).select(F.lit("m").alias("model_name"), (F.col("id") % 2).cast("int").alias("label"), (1 - F.col("id") * 1e-9).alias("score"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = [r["count"] for r in evaluate.score_table(scores).groupBy("bucket").count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(sizes) > 1 and sum(sizes) == 20000 and max(sizes) < 3 * 20000 / len(sizes)
