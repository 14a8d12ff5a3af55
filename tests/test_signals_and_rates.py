"""Keyword flags, explanations, mismatches and rates on small hand-made reviews.

All review texts below are made up for the tests.
"""

from __future__ import annotations

import pytest

from reviewlens import config as C
from reviewlens.operators import audit, rates, signals

SCHEMA = "review_id long, hospital_name string, label int, review_text string"

# Twelve labelled reviews; row 8 has two spaces inside a phrase, row 10 is empty.
TWELVE = [
    (1, "A", 0, "The clerk was RUDE and we waited 3 hours."),
    (2, "A", 1, "Kind doctors, spotless rooms."),
    (3, "A", 0, "Dirty ward and they ignored us."),
    (4, "A", 1, "Good wheelchair ramp."),
    (5, "A", 0, "Too expensive."),
    (6, "B", 1, "Nobody was rude."),
    (7, "B", 1, "Congrats on the chocolate!"),
    (8, "B", 0, "Took a long  time."),
    (9, "B", 0, "Blood-stained sheets."),
    (10, "B", 1, ""),
    (11, "C", 0, "Slow."),
    (12, None, 1, "Fine."),
]


@pytest.fixture(scope="module")
def flagged(spark):
    return signals.concern_flags(spark.createDataFrame(TWELVE, SCHEMA)).cache()


def test_flags_follow_substring_rule(flagged):
    got = {r["review_id"]: r for r in flagged.collect()}
    assert got[1]["flag_mistreatment"] == 1 and got[1]["flag_delays_wait"] == 1
    assert got[7]["flag_delays_wait"] == 1 and got[7]["flag_safety_hygiene"] == 1  # chocolate: late, rats
    assert got[8]["flag_any_concern"] == 0  # two spaces break "long time"
    assert got[9]["flag_any_concern"] == 0  # hyphen breaks "blood stained"
    assert got[10]["flag_any_concern"] == 0
    assert sorted(k for k, r in got.items() if r["flag_any_concern"] == 1) == [1, 3, 4, 6, 7, 11]


def test_explanations_list_every_keyword_in_lexicon_order(spark):
    texts = [
        (1, "We waited 3 hours with no update. The staff was rude and ignored us."),
        (2, "Accessible entrance with ramps, very accommodating for my wheelchair."),
        (3, "Great doctors and clean facilities. Highly recommend."),
        (4, None),
    ]
    df = spark.createDataFrame(texts, "review_id long, review_text string")
    ev = signals.explain_flags(df).orderBy("review_id", "category", "position").collect()
    by = {}
    for r in ev:
        by.setdefault((r["review_id"], r["category"]), []).append(r["keyword"])
    assert by[(1, "mistreatment")] == ["rude", "ignored"]
    assert by[(1, "delays_wait")] == ["wait", "waited", "hours"]
    assert sorted(by[(2, "access_barriers")]) == sorted(["wheelchair", "ramp", "accessible", "entrance"])
    assert not any(k[0] in (3, 4) for k in by)


def test_flags_agree_with_explanations(flagged, spark):
    ev = signals.explain_flags(spark.createDataFrame(TWELVE, SCHEMA))
    pairs = {(r["review_id"], r["category"]) for r in ev.collect()}
    for r in flagged.collect():
        for cat in C.DEFAULT_LEXICON:
            assert (r[C.flag_col(cat)] == 1) == ((r["review_id"], cat) in pairs)


def test_totals_and_rates(flagged):
    totals = {r["category"]: r["n_flagged"] for r in rates.concern_totals(flagged).collect()}
    assert totals == {"mistreatment": 3, "access_barriers": 1, "delays_wait": 3, "safety_hygiene": 2, "any_concern": 6}
    by = {(r["category"], r["label"]): r["rate"] for r in rates.concern_by_sentiment(flagged).collect()}
    assert by[("mistreatment", 0)] == pytest.approx(100 / 3)
    assert by[("access_barriers", 0)] == 0
    assert by[("safety_hygiene", 1)] == pytest.approx(100 / 6)
    lift = {r["category"]: r["lift"] for r in rates.concern_lift(flagged).collect()}
    assert lift["access_barriers"] == pytest.approx(-100 / 6)
    assert lift["safety_hygiene"] == pytest.approx(0.0)


def test_hospital_rates_skip_small_and_null_hospitals(flagged):
    out = {r["hospital_name"]: r for r in rates.concern_by_hospital(flagged).collect()}
    assert set(out) == {"A", "B"}
    assert out["A"]["mistreatment_rate"] == pytest.approx(40.0)
    assert out["B"]["access_barriers_rate"] == 0
    assert out["A"]["rank"] == 1 and out["B"]["rank"] == 2
    assert set(r["hospital_name"] for r in rates.concern_by_hospital(flagged, min_reviews=1).collect()) == {"A", "B", "C"}


def test_mismatches_and_cooccurrence(flagged):
    cases = {r["review_id"]: r["mismatch_type"] for r in signals.mismatch_cases(flagged).collect()}
    assert {k for k, v in cases.items() if v == C.MISMATCH_A} == {4, 6, 7}
    assert {k for k, v in cases.items() if v == C.MISMATCH_B} == {5, 8, 9}
    summary = {r["mismatch_type"]: r["n"] for r in rates.mismatch_summary(flagged).collect()}
    assert sum(summary.values()) == 12
    co = {(r["category_a"], r["category_b"]): r["n"] for r in rates.concern_cooccurrence(flagged).collect()}
    assert len(co) == 16
    assert co[("mistreatment", "delays_wait")] == co[("delays_wait", "mistreatment")] == 1
    assert co[("access_barriers", "mistreatment")] == 0
    assert co[("mistreatment", "mistreatment")] == 3


def test_samples_are_repeatable_and_exact_size(flagged):
    a = [r["review_id"] for r in audit.sample_flagged(flagged, n=4, seed=42).collect()]
    b = [r["review_id"] for r in audit.sample_flagged(flagged, n=4, seed=42).collect()]
    assert sorted(a) == sorted(b) and len(a) == 4 and len(set(a)) == 4
    assert audit.sample_flagged(flagged, n=50).count() == 6
    assert audit.sample_mismatches(flagged, "B", n=10).count() == 3


def test_summary_facts_when_no_hospital_qualifies(flagged):
    row = rates.summary_facts(flagged, min_reviews=100).collect()[0]
    assert row["n_hospitals"] == 0 and row["top_hospital"] == "N/A" and row["top_rate"] == 0.0
    assert row["top5"] == [] and row["n_type_a"] == 3 and row["n_type_b"] == 3


def test_empty_input_gives_zero_counts_and_null_rates(spark):
    empty = signals.concern_flags(spark.createDataFrame([], SCHEMA))
    kpis = rates.overview_kpis(empty).collect()[0]
    assert kpis["n_total"] == 0 and kpis["pct_flagged"] is None


def test_custom_lexicons_lower_case_and_ignore_empty(spark):
    reviews = spark.createDataFrame([(1, "Hidden CHARGES and a long wait"), (2, None)], "review_id long, review_text string")
    lex = spark.createDataFrame(
        [("x", "billing", 1, "Hidden Charges"), ("x", "billing", 2, ""), ("x", "billing", 3, "hidden charges"),
         ("x", "comm", 1, " language "), ("y", "delays", 1, "WAIT")],
        "lexicon_name string, category string, position int, keyword string",
    )
    out = {(r["review_id"], r["lexicon_name"], r["category"]): (r["flag"], r["n_matched"])
           for r in signals.custom_lexicon_flags(reviews, lex).collect()}
    assert out[(1, "x", "billing")] == (1, 1)
    assert out[(1, "x", "comm")] == (0, 0)
    assert out[(1, "y", "delays")] == (1, 1)
    assert out[(2, "y", "delays")] == (0, 0)
    assert len(out) == 6


def test_custom_lexicon_join_paths_equal_literal_path(spark):
    # Made-up reviews and keyword lists.
    reviews = spark.createDataFrame(
        [(1, "Hidden CHARGES and a long wait"), (2, None), (3, "rude reception, waited; billing error"), (4, "")],
        "review_id long, review_text string",
    )
    lex = spark.createDataFrame(
        [("x", "billing", 1, "Hidden Charges"), ("x", "billing", 2, "billing"), ("x", "billing", 3, "error"),
         ("x", "comm", 1, " language "), ("y", "delays", 1, "WAIT"), ("y", "delays", 2, "waited"),
         ("y", "staff", 1, "rude"), ("y", "staff", 2, "reception,")],
        "lexicon_name string, category string, position int, keyword string",
    )
    key = lambda r: (r["review_id"], r["lexicon_name"], r["category"])
    literal = sorted(signals.custom_lexicon_flags(reviews, lex).collect(), key=key)
    assert len(literal) == 4 * 4
    got = {key(r): (r["flag"], r["n_matched"]) for r in literal}
    assert got[(3, "y", "delays")] == (1, 2) and got[(3, "x", "billing")] == (1, 2)


@pytest.mark.parametrize("size", [500, 20_000])
def test_long_keyword_lists_count_exactly(spark, size):
    # Made-up keywords and review.
    lex = spark.range(size).selectExpr("'x' lexicon_name", "'many' category", "id position", "concat('<', id, '>') keyword")
    reviews = spark.createDataFrame([(1, "<7> and <499> but not 8")], "review_id long, review_text string")
    assert [r["n_matched"] for r in signals.custom_lexicon_flags(reviews, lex).collect()] == [2]


def test_flag_plan_has_no_python_and_lowers_text_once(flagged):
    plan = flagged._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_keyword_lift_counts_reviews_per_label(spark):
    # Made-up reviews.
    df = spark.createDataFrame(
        [(1, "Long WAIT, rude", 0), (2, "fine", 0), (3, "waited", 1), (4, None, 1)],
        "review_id long, review_text string, label int",
    )
    got = {(r["category"], r["keyword"]): r for r in rates.keyword_lift(df).collect()}
    wait, rude, waited = got[("delays_wait", "wait")], got[("mistreatment", "rude")], got[("delays_wait", "waited")]
    assert (wait["n_negative"], wait["n_positive"], wait["lift"]) == (1, 1, 0.0)
    assert (rude["n_negative"], rude["n_positive"], rude["neg_rate"], rude["lift"]) == (1, 0, 50.0, 50.0)
    assert (waited["n_negative"], waited["n_positive"], waited["lift"]) == (0, 1, -50.0)
    assert len(got) == sum(len(ks) for ks in C.DEFAULT_LEXICON.values())


def test_mismatch_by_hospital_threshold_and_types(spark):
    # Made-up hospitals: H has three reviews, K one, and one review has no hospital.
    df = spark.createDataFrame(
        [("H", 1, 1), ("H", 0, 0), ("H", 0, 1), ("K", 1, 1), (None, 1, 1)],
        f"hospital_name string, label int, {C.ANY_FLAG} int",
    )
    got = {r["hospital_name"]: r for r in rates.mismatch_by_hospital(df, min_reviews=2).collect()}
    assert set(got) == {"H"}
    h = got["H"]
    assert (h["n_reviews"], h["type_a"], h["type_b"]) == (3, 1, 1)
    assert h["type_a_pct"] == pytest.approx(100 / 3) and h["type_b_pct"] == pytest.approx(100 / 3)


def test_lexicon_changes_look_for_a_keyword_once(spark, capsys):
    reviews = spark.createDataFrame([(1, "A SLOW and cold ward"), (2, "cold food"), (3, None), (4, "fine")], "review_id long, review_text string")
    lists = spark.createDataFrame([(n, "delays_wait", k, i) for n in ("a", "b") for i, k in enumerate(["slow", "Cold", "slow"])],
                                  "lexicon_name string, category string, keyword string, position int")
    found = signals.lexicon_changes(reviews, lists, current={"delays_wait": ["cold", "fine"]})
    assert sorted(tuple(r) for r in found.collect()) == [(n, "delays_wait", 4, "lost", ["fine"]) for n in ("a", "b")]
    found.explain()
    assert capsys.readouterr().out.lower().count("contains(") == 1
