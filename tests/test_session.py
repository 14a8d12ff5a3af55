"""Stored results: the newest complete version counts."""

from __future__ import annotations

import pytest

from reviewlens import session
from reviewlens.plans import concerns, reviews


def numbers(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "x int")


def test_newest_complete_version_is_current(spark, tmp_path):
    path = str(tmp_path / "stage")
    assert session.current_version(spark, path) is None
    first = session.store_version(spark, path, lambda p: numbers(spark, 1).write.parquet(p))
    second = session.store_version(spark, path, lambda p: numbers(spark, 2).write.parquet(p))
    assert session.current_version(spark, path) == second != first

    def stops(folder):
        numbers(spark, 3).write.parquet(folder)
        raise RuntimeError("stopped before the end")

    with pytest.raises(RuntimeError):
        session.store_version(spark, path, stops)
    assert session.current_version(spark, path) == second
    assert spark.read.parquet(first).first()["x"] == 1


def test_stage_follows_added_reviews_and_refresh(spark, small, tmp_path):
    tables = tmp_path / "tables"
    raw = spark.read.parquet(f"{small}/hospital_reviews.parquet")
    raw.write.parquet(str(tables / "hospital_reviews.parquet"))
    named = str(tmp_path / "flagged")
    before = reviews.build_flagged_stage(spark, str(tables)).count()
    assert reviews.load_staged_reviews(spark, str(tables), stage_dir=named).count() == before
    top = raw.agg({"review_id": "max"}).first()[0]
    raw.withColumn("review_id", raw.review_id + top + 1).write.mode("append").parquet(str(tables / "hospital_reviews.parquet"))
    assert reviews.build_flagged_stage(spark, str(tables)).count() == 2 * before
    kpis = concerns.overview_kpis(spark, str(tables)).first()
    assert concerns.concern_report(spark, str(tables)).first()["n_type_a"] == kpis["n_type_a"]
    assert reviews.load_staged_reviews(spark, str(tables), stage_dir=named).count() == before
    assert reviews.build_flagged_stage(spark, str(tables), stage_dir=named, refresh=True).count() == 2 * before
    assert reviews.load_staged_reviews(spark, str(tables), stage_dir=named).count() == 2 * before
