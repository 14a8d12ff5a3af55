"""Text cleaning, tokens, lengths and lenient parsing on hand-made values.

All texts below are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reviewlens.functions import parse as P
from reviewlens.functions import text as T
from reviewlens.operators import prepare, profile

CLEANING = [
    ("<b>Didn't</b> wait 3.5 hours!", "didn t wait hours"),
    ("See https://example.org/a?b=1 NOW", "see now"),
    ("4th floor, room 12, B12", "4th floor room b12"),
    ("cost < 5 but wait > 2", "cost"),
    ('<a href="http://example.org">rude</a> staff', "a href staff"),
    ("café ₹500 it’s", "café ₹ it’s"),
    (None, ""),
    ("   ", ""),
    ("a b\u001fc", "a b c"),
]


def test_clean_text_steps(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CLEANING)], "i int, t string")
    got = {r["i"]: r["c"] for r in df.select("i", T.clean_text("t").alias("c")).collect()}
    for i, (_, want) in enumerate(CLEANING):
        assert got[i] == want, CLEANING[i]


def test_cleaning_is_idempotent(spark):
    df = spark.createDataFrame([(t,) for t, _ in CLEANING], "t string")
    once = df.select(T.clean_text("t").alias("c"))
    twice = once.select(T.clean_text("c").alias("c2"), "c")
    assert all(r["c"] == r["c2"] for r in twice.collect())


def test_tokens_and_lengths(spark):
    df = spark.createDataFrame([("  Hello\tWORLD x ",), ("",), (None,), ("😀 ok",)], "t string")
    out = df.select(T.whitespace_tokens("t").alias("k"), T.char_len("t").alias("c"), T.word_count("t").alias("w")).collect()
    assert out[0]["k"] == ["hello", "world", "x"] and out[0]["w"] == 3
    assert out[1]["k"] == [] and out[2]["k"] == [] and out[2]["c"] == 0
    assert out[3]["c"] == 4 and out[3]["w"] == 2


def test_stopwords_keep_order_and_repeats(spark):
    df = spark.createDataFrame([("the staff the staff a b rude",)], "t string")
    toks = T.drop_stopwords(T.split_clean(T.clean_text("t")), ["the"])
    assert df.select(toks.alias("k")).collect()[0]["k"] == ["staff", "staff", "rude"]


def test_bigrams(spark):
    df = spark.createDataFrame([(["a", "b", "c"],), ([],), (["x"],)], "k array<string>")
    got = [r["g"] for r in df.select(T.with_bigrams(F.col("k")).alias("g")).collect()]
    assert got == [["a", "b", "c", "a b", "b c"], [], ["x"]]


@pytest.mark.parametrize(
    "value,label",
    [("positive", 1), (" POS ", 1), ("1", 1), ("1.0", 1), ("negative", 0), ("neutral", 0), ("0", 0),
     ("true", 0), ("2", 0), ("", 0), ("N/A", 0)],
)
def test_binary_label(spark, value, label):
    df = spark.createDataFrame([(value,)], "s string")
    assert df.select(P.binary_label("s").alias("l")).collect()[0]["l"] == label


def test_numeric_labels_and_ratings(spark):
    vals = [("1.0",), (" 1",), ("2",), ("1.5",), ("yes",), ("",), (None,), ("1e400",), ("Infinity",), ("1d",)]
    df = spark.createDataFrame(vals, "s string").withColumn("n", P.parse_number("s"))
    got = [(r["s"], r["d"], r["z"]) for r in df.select("s", P.integral_of("n").alias("d"), P.truncated_of("n").alias("z")).collect()]
    assert got == [("1.0", 1, 1), (" 1", 1, 1), ("2", 2, 2), ("1.5", None, 1), ("yes", None, 0), ("", None, 0),
                   (None, None, 0), ("1e400", None, 0), ("Infinity", None, 0), ("1d", None, 0)]
    r = spark.createDataFrame([(4.7,), (None,), (0.0,)], "r double").select(P.filled_rating("r").alias("f")).collect()
    assert [x["f"] for x in r] == [4, 3, 0]


def test_messy_export(spark):
    # Made-up spreadsheet export with a repeated line, a null marker and bad labels.
    rows = [
        (1, "Kind staff", "1", "5", None), (2, "Kind staff", "1", "5", None), (3, "Kind staff", "1", "4", None),
        (4, 'They said "soon",\nthen left', "0", None, None), (5, None, "1", "3", None), (6, "NA", "0", "2", None),
        (7, "Unclear", "maybe", "five", None), (8, "Decent", "1.0", "4.7", None), (9, "Kind staff", "1.0", "5.0", "x"),
    ]
    raw = spark.createDataFrame(rows, "export_row long, feedback string, sentiment_label string, ratings string, unnamed_3 string")
    stage = {r["export_row"]: r for r in prepare.clean_export(raw).collect()}
    assert sorted(stage) == [1, 3, 4, 8]
    assert stage[8]["sentiment_label"] == 1 and stage[8]["rating"] == 4.7
    assert stage[4]["rating"] is None and stage[4]["sentiment"] == "negative"
    counts = prepare.export_cleaning_counts(raw).collect()[0]
    assert counts["n_repeats"] == 2 and counts["n_missing_text"] == 2 and counts["n_bad_label"] == 1 and counts["n_out"] == 4


def test_training_rows_are_told_apart_without_sorting_texts(spark, capsys):
    """A task that sorts holds all texts of its input, copies too."""
    lines = [(3, "kind nurse", "1.0", "4"), (1, "kind nurse", "1", "4.0"), (2, "kind nurse", "0", None), (4, None, "1", "4")]
    rows = prepare.clean_export(spark.createDataFrame(lines, "export_row long, feedback string, sentiment_label string, ratings string"))
    kept = rows.select("export_row", "review_text", "sentiment_label", "rating")
    kept.explain()
    assert {tuple(r) for r in kept.collect()} == {(1, "kind nurse", 1, 4.0), (2, "kind nurse", 0, None)}
    assert "HashAggregate" in (plan := capsys.readouterr().out) and "SortAggregate" not in plan


def test_standardise_headers(spark):
    df = spark.createDataFrame([(1, "t", "1", "5", "z", "q")], "export_row long, ` Feedback` string, `Sentiment Label ` string, Ratings string, `` string, `Unnamed: 5` string")
    assert prepare.standardise_export_columns(df).columns == ["export_row", "review_text", "sentiment_label", "rating"]


def test_validation_names_missing_columns(spark):
    df = spark.createDataFrame([("a", "positive")], "review_text string, sentiment string")
    with pytest.raises(KeyError, match="hospital_name"):
        prepare.validate_reviews(df)


def test_length_statistics(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,)], "char_len int").withColumn("word_count", F.col("char_len"))
    s = profile.length_summary(df).filter("measure = 'char_len'").collect()[0]
    assert (s["q25"], s["median"], s["q75"]) == (1.75, 2.5, 4.75)
    assert s["std"] == pytest.approx(4.082483, rel=1e-6)
    h = profile.length_histogram(df).filter("measure = 'char_len'").orderBy("bin").collect()
    assert len(h) == 40 and sum(r["n"] for r in h) == 4 and h[-1]["n"] == 1 and h[0]["n"] == 1
    one = spark.createDataFrame([(5, 5)], "char_len int, word_count int")
    h1 = profile.length_histogram(one).filter("measure = 'char_len'").orderBy("bin").collect()
    assert h1[0]["lower"] == 4.5 and h1[-1]["upper"] == 5.5 and h1[20]["n"] == 1


def test_stop_words_are_looked_up_in_a_set(spark, capsys):
    """A long stop list must not be compared with each token word by word."""
    df = spark.createDataFrame([(["the", "good", "w3", "a", "good"],), ([],)], "t array<string>")
    kept = df.select(T.drop_stopwords(df.t, [f"w{k}" for k in range(40)]).alias("t"), T.drop_stopwords(df.t, []).alias("all"))
    assert [tuple(r) for r in kept.collect()] == [(["the", "good", "good"], ["the", "good", "w3", "good"]), ([], [])]
    kept.explain()
    assert "INSET" in capsys.readouterr().out
