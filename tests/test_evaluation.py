"""Metrics, ROC and AUC on a hand-made scored table, checked against brute force."""

from __future__ import annotations

import random

import pytest

from reviewlens.operators import evaluate as E

SCORED = [(i + 1, "m", lab, s) for i, (lab, s) in enumerate(
    [(1, 0.9), (1, 0.8), (0, 0.8), (1, 0.6), (1, 0.5), (0, 0.4), (1, 0.3), (0, 0.1)])]
SCHEMA = "review_id long, model_name string, label int, score double"


def test_metrics_on_fixture(spark):
    df = spark.createDataFrame(SCORED, SCHEMA)
    m = E.binary_metrics(df).collect()[0]
    assert m["accuracy"] == pytest.approx(0.625) and m["precision"] == pytest.approx(0.75)
    assert m["recall"] == pytest.approx(0.6) and m["f1"] == pytest.approx(2 / 3)
    assert m["roc_auc"] == pytest.approx(0.7)
    w = E.weighted_f1(E.with_predictions(df)).collect()[0]["weighted_f1"]
    assert w == pytest.approx(0.630952, abs=1e-6)
    cm = {(r["actual"], r["predicted"]): r["n"] for r in E.confusion_matrix(E.with_predictions(df)).collect()}
    assert cm == {(1, 1): 3, (0, 1): 1, (1, 0): 2, (0, 0): 2}
    errs = E.misclassified(df).collect()
    assert sorted(r["review_id"] for r in errs) == [3, 5, 7]


def test_roc_points_drop_collinear_interior(spark):
    df = spark.createDataFrame(SCORED, SCHEMA)
    pts = [(r["fpr"], r["tpr"]) for r in E.roc_curve(df).orderBy("point").collect()]
    want = [(0, 0), (0, 0.2), (1 / 3, 0.4), (1 / 3, 0.8), (2 / 3, 0.8), (2 / 3, 1), (1, 1)]
    assert len(pts) == len(want)
    for (a, b), (c, d) in zip(pts, want):
        assert a == pytest.approx(c) and b == pytest.approx(d)


def _brute_auc(rows):
    pos = [s for _, _, y, s in rows if y == 1 and s is not None]
    neg = [s for _, _, y, s in rows if y == 0 and s is not None]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_auc_equals_pairwise_count_across_buckets(spark, seed):
    rnd = random.Random(seed)
    rows = [(i, "m", rnd.randint(0, 1), rnd.choice([None, round(rnd.random(), 2), round(rnd.random() * 3 - 1, 3)]))
            for i in range(400)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = E.roc_auc(df).collect()[0]["roc_auc"]
    assert got == pytest.approx(_brute_auc(rows))
    # Few score buckets force the running sums across bucket boundaries.
    st = E.score_table(df).orderBy("score", ascending=False).collect()
    fp = tp = 0
    for r in st:
        fp += r["neg"]
        tp += r["pos"]
        assert (r["fp"], r["tp"]) == (fp, tp)


def test_one_class_gives_null_auc(spark):
    df = spark.createDataFrame([(1, "m", 1, 0.4), (2, "m", 1, 0.9)], SCHEMA)
    assert E.roc_auc(df).collect()[0]["roc_auc"] is None
    row = E.compare_models(df).collect()[0]
    assert row["roc_auc"] is None and row["accuracy"] == 0.5


def test_score_drift_by_group(spark):
    from reviewlens.operators import evaluate as E

    scores = spark.createDataFrame(
        [
            (1, "v1", 1, 0.40), (1, "v2", 1, 0.70),   # flips to positive
            (2, "v1", 0, 0.20), (2, "v2", 0, 0.10),
            (3, "v1", 1, 0.90), (3, "v2", 1, None),   # candidate did not score it
            (4, "v1", 0, 0.60),                       # only the baseline scored it
            (5, "v1", 1, 0.55), (5, "v2", 1, 0.45),   # hospital unknown
            (6, "v1", 1, 0.30), (6, "v2", 1, 0.35),   # not a validated review
            (7, "v3", 1, 0.99), (7, "v1", 1, 0.50), (7, "v2", 1, 0.51),
        ],
        "review_id long, model_name string, label int, score double",
    )
    reviews = spark.createDataFrame(
        [(1, "A"), (2, "A"), (3, "A"), (4, "B"), (5, None), (7, "B")], "review_id long, hospital_name string"
    )
    got = {r["hospital_name"]: r.asDict() for r in E.score_drift(scores, reviews, baseline="v1", candidate="v2").collect()}
    assert set(got) == {"A", "B"}
    a, b = got["A"], got["B"]
    assert a["n_reviews"] == 2 and a["n_flipped"] == 1 and a["flip_rate"] == 50.0
    assert abs(a["mean_score_baseline"] - 0.30) < 1e-12 and abs(a["mean_score_candidate"] - 0.40) < 1e-12
    assert abs(a["mean_shift"] - 0.10) < 1e-12 and abs(a["mean_abs_shift"] - 0.20) < 1e-12
    assert b["n_reviews"] == 1 and b["n_flipped"] == 1 and abs(b["mean_shift"] - 0.01) < 1e-12
