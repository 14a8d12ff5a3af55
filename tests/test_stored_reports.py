"""Reports that are brought up to date, corrected labels, and intervals. All reviews are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from reviewlens.operators import audit, evaluate, profile
from reviewlens.plans import concerns, reviews

RAW = "review_id long, review_text string, sentiment string, hospital_name string, rating double, review_date string"


def scraped(spark, ids, hospital="H"):
    text = lambda k: "Rude staff" if k % 3 == 0 else "Kind doctors"
    return spark.createDataFrame([(k, text(k), "positive", hospital, None, None) for k in ids], RAW)


def test_stored_rates_equal_a_recount(spark, tmp_path):
    path = str(tmp_path / "rates")
    first = concerns.update_hospital_rates(spark, scraped(spark, range(6)), path).first()
    assert (first.total_reviews, first.n_new, first.rank, first.previous_rank) == (6, 6, 1, None)
    both = scraped(spark, range(3, 9)).unionByName(scraped(spark, range(100, 105), "A"))
    for new in (3, 0):  # the second time nothing is new
        got = {r.hospital_name: r for r in concerns.update_hospital_rates(spark, both, path).collect()}
        assert (got["H"].total_reviews, got["H"].n_new) == (9, new)
        assert got["H"].mistreatment_rate == pytest.approx(100 * 3 / 9) and got["A"].mistreatment_rate == pytest.approx(20)
    assert got["A"].previous_rank == got["A"].rank == 2 and got["H"].previous_rank == 1


def test_correcting_labels_twice_changes_nothing(spark, tmp_path):
    path = str(tmp_path / "stage")
    reviews.add_scrape(spark, scraped(spark, range(4)), path)
    checked = spark.createDataFrame([(1, 0), (0, 0), (77, 1)], "review_id long, label int")
    want = [(0, 1, 0, "consistent"), (1, 1, 0, "B: negative_label+no_flags"), (2, 1, 1, "consistent"), (3, 1, 1, "A: positive_label+concern_flags")]
    for _ in range(2):
        got = reviews.apply_label_corrections(spark, checked, path)
        assert sorted((r.review_id, r.label_before, r.label, r.mismatch_type) for r in got.collect()) == want
    assert reviews.build_flagged_stage(spark, "unused", stage_dir=path).filter("label = 0").count() == 2
    with pytest.raises(FileNotFoundError):
        reviews.apply_label_corrections(spark, checked, str(tmp_path / "nothing"))


def test_quantiles_stay_within_one_percent_after_merging(spark):
    rng = np.random.default_rng(2)
    words = {h: rng.geometric(0.02, n) for h, n in (("H", 9000), ("K", 3), (None, 5))}
    rows = [(h, "w " * int(n)) for h, sizes in words.items() for n in sizes]
    table = spark.createDataFrame(rows, "hospital_name string, review_text string").repartition(6)
    halves = [profile.length_summaries(part) for part in table.randomSplit([0.5, 0.5], seed=1)]
    got = profile.summary_quantiles(profile.merged_summaries(halves[0].unionByName(halves[1]))).filter("measure = 'word_count'").collect()
    assert {r.hospital_name for r in got} == {"H", "K"}
    for r in got:
        sizes = words[r.hospital_name]
        assert (r.n, r.shortest, r.longest) == (len(sizes), sizes.min(), sizes.max())
        for name, share in profile.SHARES.items():
            assert r[name] in sizes and (sizes < r[name]).mean() <= share + 0.01 and (sizes <= r[name]).mean() >= share - 0.01


def test_intervals_equal_plain_resampling(spark):
    rng = np.random.default_rng(4)
    label = rng.integers(0, 2, 400)
    scores = {m: np.where(rng.random(400) < right, label, 1 - label).astype(float) for m, right in (("a", 0.8), ("b", 0.9))}
    rows = [(k, m, int(label[k]), float(s[k])) for m, s in scores.items() for k in range(400)] + [(900, "a", 1, None), (0, "a", int(label[0]), float(scores["a"][0]))]
    got = {(r.model_name, r.compared_with, r.metric): r for r in evaluate.with_intervals(spark.createDataFrame(rows, "review_id long, model_name string, label int, score double")).collect()}
    assert set(got) == {(m, c, x) for m, c in (("a", "none"), ("b", "none"), ("b", "a")) for x in ("accuracy", "f1")}
    right = {m: s == label for m, s in scores.items()}
    drawn = rng.integers(0, 400, (20_000, 400))
    difference = right["b"][drawn].mean(axis=1) - right["a"][drawn].mean(axis=1)
    r = got["b", "a", "accuracy"]
    assert (r.n, r.value) == (400, pytest.approx(right["b"].mean() - right["a"].mean()))
    low, high = np.quantile(difference, [0.025, 0.975])
    assert abs(r.low - low) < 0.1 * (high - low) and abs(r.high - high) < 0.1 * (high - low)


def test_spellings_share_the_most_frequent_name(spark):
    make = lambda names: spark.createDataFrame([(n,) for n in names], "hospital_name string")
    found = audit.common_names(make(["City  Care", "city care", " CITY\tcare ", "City-Care", None, " "]), make(["city care", "Lake", "LAKE"]))
    got = {r.spelling: (r.hospital_name, r.n_reviews, r.n_deliveries) for r in found.collect()}
    assert got == {
        "City  Care": ("city care", 1, 0), "city care": ("city care", 1, 1), " CITY\tcare ": ("city care", 1, 0),
        "City-Care": ("City-Care", 1, 0), "Lake": ("LAKE", 0, 1), "LAKE": ("LAKE", 0, 1)}


def test_terms_of_unflagged_reviews(spark):
    rows = [(0, 0, "No beds, no beds"), (0, 0, "no BEDS at all"), (1, 0, "beds"), (0, 1, "beds"), (1, 0, "once")]
    got = {r.term: tuple(r)[1:] for r in audit.unexplained_terms(spark.createDataFrame(rows, "label int, flag_any_concern int, review_text string")).collect()}
    assert got == {"no": (2, 0, 100.0, 0.0, 100.0), "beds": (2, 1, 100.0, 50.0, 50.0), "no beds": (2, 0, 100.0, 0.0, 100.0)}
