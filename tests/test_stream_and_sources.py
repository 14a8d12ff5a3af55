"""Feed triage as a stream and as a batch, and file sources that round-trip.

Feed rows and review texts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from reviewlens.operators import prepare, profile
from reviewlens.sources import files
from reviewlens.streaming import backlog, deliveries, triage

T0 = dt.datetime(2024, 7, 1, 9, 0)


def _feed(spark, rows):
    return spark.createDataFrame(rows, triage.FEED_SCHEMA)


def test_stream_equals_batch_and_restart_repeats_nothing(spark, tmp_path):
    first = [
        (1, T0, T0, "app", "H", "We waited hours"),
        (2, T0, None, "maps", "H", "   "),
        (1, T0 + dt.timedelta(minutes=5), T0, "app", "H", "We waited hours"),
        (3, T0, T0, "kiosk", None, "Rude staff"),
    ]
    second = [(3, T0 + dt.timedelta(minutes=9), T0, "kiosk", None, "Rude staff"), (4, T0, T0, "email", "K", "Fine")]
    src = tmp_path / "feed"
    _feed(spark, first).coalesce(1).write.parquet(str(src / "part1"))
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    triage.start_triage(spark, str(src / "*"), out, ck).awaitTermination()
    _feed(spark, second).coalesce(1).write.parquet(str(src / "part2"))
    triage.start_triage(spark, str(src / "*"), out, ck).awaitTermination()
    triage.start_triage(spark, str(src / "*"), out, ck).awaitTermination()
    streamed = triage.read_triage_output(spark, out)
    batch = triage.triage_batch(_feed(spark, first + second))
    key = lambda r: r["feed_id"]
    s_rows = sorted(streamed.collect(), key=key)
    b_rows = sorted(batch.select(*streamed.columns).collect(), key=key)
    assert [r["feed_id"] for r in s_rows] == [1, 3, 4]
    assert s_rows == b_rows
    assert s_rows[0]["delays_wait"] == ["wait", "waited", "hours"] and s_rows[0]["received_at"] == T0
    assert s_rows[2]["needs_review"] is False


def test_backlog_equals_batch_counts_across_restarts(spark, tmp_path):
    late = dt.datetime(2024, 7, 1, 23, 58)
    first = [
        (1, late, late, "app", "H", "We waited hours"),
        (2, late, None, "maps", "H", "Lovely nurses"),
        (3, T0, T0, "kiosk", None, "Rude staff"),
        (5, T0, T0, "kiosk", "K", "  "),
    ]
    # The repeat of id 1 is delivered after midnight; it must not count on the next day.
    second = [
        (1, late + dt.timedelta(minutes=6), late, "app", "H", "We waited hours"),
        (4, late + dt.timedelta(minutes=7), None, "email", "H", "Fine"),
    ]
    src = tmp_path / "feed"
    _feed(spark, first).coalesce(1).write.parquet(str(src / "part1"))
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    triage.start_triage(spark, str(src / "*"), out, ck).awaitTermination()
    _feed(spark, second).coalesce(1).write.parquet(str(src / "part2"))
    triage.start_triage(spark, str(src / "*"), out, ck).awaitTermination()
    triage.start_triage(spark, str(src / "*"), out, ck).awaitTermination()
    streamed = backlog.daily_backlog(triage.read_triage_output(spark, out))
    batch = backlog.daily_backlog(triage.triage_batch(_feed(spark, first + second)))
    key = lambda r: (r["hospital_name"] or "", r["day"])
    s_rows = sorted(streamed.collect(), key=key)
    assert s_rows == sorted(batch.collect(), key=key)
    got = {(r["hospital_name"], r["day"]): (r["reviews"], r["needs_review"]) for r in s_rows}
    assert got == {
        (None, dt.date(2024, 7, 1)): (1, 1),
        ("H", dt.date(2024, 7, 1)): (2, 1),
        ("H", dt.date(2024, 7, 2)): (1, 0),
    }


def test_feed_profile_counts_per_channel(spark):
    rows = [
        (1, T0, T0, "app", "H", "Slow"),
        (1, T0 + dt.timedelta(minutes=5), T0, "app", "H", "Slow"),
        (2, T0 + dt.timedelta(hours=2), T0, "app", None, "  "),
        (3, T0 + dt.timedelta(days=2), None, "kiosk", "K", "Fine"),
        (4, T0 + dt.timedelta(hours=25), T0, "kiosk", "K", None),
    ]
    got = {r["channel"]: r.asDict() for r in profile.feed_profile(_feed(spark, rows)).collect()}
    cols = ["deliveries", "reviews", "repeat_deliveries", "missing_posted_at", "blank_text", "late_deliveries",
            "very_late_deliveries"]
    assert [got["app"][c] for c in cols] == [3, 2, 1, 0, 1, 1, 0]
    assert [got["kiosk"][c] for c in cols] == [2, 2, 0, 1, 1, 1, 1]


REVIEWS = [
    (1, 'He said "soon",\nthen left', "positive", "  Padded Hospital ", 4.5, "2024-01-01"),
    (2, "tab\there, comma, and 'quote'", "NA", None, float("nan"), None),
    (3, "", "negative", "café ₹500", None, "a month ago"),
    (3, "", "negative", "café ₹500", None, "a month ago"),
]
SCHEMA = "review_id long, review_text string, sentiment string, hospital_name string, rating double, review_date string"


def test_csv_stage_round_trip(spark, tmp_path):
    df = spark.createDataFrame(REVIEWS, SCHEMA)
    path = str(tmp_path / "csv")
    files.write_csv_stage(df, path)
    back = files.read_csv_stage(spark, path, df.schema)
    norm = lambda rows: sorted((tuple("NaN" if isinstance(v, float) and v != v else v for v in r) for r in rows), key=repr)
    assert norm(back.collect()) == norm(df.collect())


def test_csv_reader_maps_markers(spark, tmp_path):
    df = spark.createDataFrame(REVIEWS, SCHEMA)
    path = str(tmp_path / "csv2")
    files.write_csv_stage(df, path)
    got = {(r["review_id"], r["sentiment"]) for r in files.read_reviews(spark, path, "csv").collect()}
    assert (2, None) in got and (1, "positive") in got


def test_json_layouts_read_alike(spark, tmp_path):
    records = [dict(zip(["review_id", "review_text", "sentiment", "hospital_name", "rating", "review_date"], r)) for r in REVIEWS[:1] + [REVIEWS[2]]]
    base = tmp_path / "json"
    base.mkdir()
    (base / "records.json").write_text(json.dumps(records))
    cols = {k: {str(i): rec[k] for i, rec in enumerate(records)} for k in records[0]}
    (base / "columns.json").write_text(json.dumps(cols, indent=2))
    (base / "lines.json").write_text("\n".join(json.dumps(r) for r in records))
    reads = [sorted(files.read_reviews(spark, str(base / f"{f}.json"), "json", json_layout=f).collect(), key=repr) for f in ("records", "columns", "lines")]
    assert reads[0] == reads[1] == reads[2]
    assert reads[0][0]["review_text"].startswith('He said "soon",\n')


def test_columns_of_several_json_files_stay_apart(spark, tmp_path):
    for k in (0, 1):
        columns = {"review_id": {"0": 2 * k, "1": 2 * k + 1}, "review_text": {"0": f"a{k}", "1": f"b{k}"}}
        (tmp_path / f"{k}.json").write_text(json.dumps(columns))
    rows = files.read_json(spark, str(tmp_path), layout="columns").collect()
    assert sorted((r.review_id, r.review_text) for r in rows) == [(0, "a0"), (1, "b0"), (2, "a1"), (3, "b1")]


def test_equal_reviews_without_ids_all_stay(spark):
    rows = spark.createDataFrame([(None, "a"), (None, "a"), (1, "a"), (1, "a")], "review_id long, review_text string")
    assert sorted(r.review_id or 0 for r in prepare.dedupe_by_id(rows).collect()) == [0, 0, 1]


def test_json_lines_keep_texts_that_begin_with_a_brace(spark, tmp_path):
    # Made-up reviews.
    rows = [{"review_id": k, "review_text": t} for k, t in enumerate(["{sic} slow", "[no] bed", "fine"])]
    path = tmp_path / "lines.json"
    path.write_text("\n".join(map(json.dumps, rows)))
    assert files.read_reviews(spark, str(path), "json", json_layout="lines").count() == 3


def test_csv_without_ids_keeps_every_review(spark, tmp_path):
    # Made-up reviews.
    path = tmp_path / "plain.csv"
    path.write_text("review_text,sentiment,hospital_name\nslow,negative,A\nkind,positive,A\nkind,positive,B\n")
    assert prepare.validate_reviews(files.read_reviews(spark, str(path), "csv")).count() == 3
    path.write_text("review_text,sentiment\nslow,negative\n")
    with pytest.raises(KeyError, match="hospital_name"):
        prepare.validate_reviews(files.read_reviews(spark, str(path), "csv"))


def test_missing_path_and_unknown_type(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        files.read_reviews(spark, str(tmp_path / "nope.csv"), "csv")
    with pytest.raises(ValueError):
        files.read_reviews(spark, str(tmp_path / "x.xml"), "xml")


def test_each_batch_is_read_once_and_only_when_complete(spark, tmp_path):
    from reviewlens.streaming import batches

    root = str(tmp_path / "out")
    rows = spark.createDataFrame([(1,), (2,)], "x int")
    # Batch 0 written twice, as after a replay; batch 1 once whole and once in part.
    batches.write_batch(rows, root, 0)
    batches.write_batch(rows, root, 0)
    batches.write_batch(spark.createDataFrame([(3,), (4,)], "x int"), root, 1)
    spark.createDataFrame([(3,)], "x int").write.parquet(f"{root}/rows/batch_id=1/attempt=a0")
    assert sorted(r["x"] for r in batches.read_batches(spark, root).collect()) == [1, 2, 3, 4]


def test_earlier_delivery_in_a_later_batch_wins(spark, tmp_path):
    noon = T0 + dt.timedelta(hours=15)
    deliveries = [[(1, noon, T0, "app", "H", "We waited"), (2, T0, T0, "app", "H", "Fine")],
                  [(1, T0, T0, "app", "H", "We waited"), (2, T0, T0, "app", "H", "Fine")],
                  [(1, noon + dt.timedelta(days=1), T0, "app", "H", "We waited")]]
    src, out, ck = tmp_path / "feed", str(tmp_path / "out"), str(tmp_path / "ck")
    for k, part in enumerate(deliveries):
        _feed(spark, part).coalesce(1).write.parquet(str(src / f"part{k}"))
        triage.start_triage(spark, str(src / "*"), out, ck).awaitTermination()
    streamed = triage.read_triage_output(spark, out)
    batch = triage.triage_batch(_feed(spark, sum(deliveries, [])))
    assert sorted(streamed.collect()) == sorted(batch.select(*streamed.columns).collect())
    assert {r["feed_id"]: r["received_at"] for r in streamed.collect()} == {1: T0, 2: T0}


DELIVERIES = [
    [(1, T0 + dt.timedelta(hours=2), T0, "app", "H", "We waited hours"), (2, T0, None, "maps", "H", " \t"), (3, T0, T0, "app", None, "Rude staff")],
    [(1, T0 + dt.timedelta(hours=1), T0, "app", "K", "Fine"), (4, T0 + dt.timedelta(days=4), T0, "app", "H", "Late words"), (5, T0, None, "app", "H", "b")],
    [(1, T0 + dt.timedelta(hours=1), T0, "app", "K", "Zebra"), (5, T0, None, "app", "H", "a long wait"), (5, T0, None, "app", "K", "a long wait")],
]


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0), (1, 2, 0)])
def test_hourly_rates_do_not_depend_on_batches(spark, tmp_path, order):
    src, out, ck = tmp_path / "feed", str(tmp_path / "out"), str(tmp_path / "ck")
    for k in order:
        _feed(spark, DELIVERIES[k]).coalesce(1).write.parquet(str(src / f"part{k}"))
        for _ in range(2):  # the second run starts again and finds nothing new
            deliveries.start_rates(deliveries.read_feed(spark, str(src / "*")), out, ck).awaitTermination()
    got = sorted((r.hour_start, r.hospital_name, r.n_reviews, r.n_too_late, r.delays_wait_rate) for r in deliveries.read_rates(spark, out).collect())
    assert got == [(T0, "H", 1, 1, 100.0), (T0, "K", 1, 0, 0.0)]


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1)])
def test_feed_scores_do_not_depend_on_batches(spark, tmp_path, order):
    from pyspark.sql import functions as F

    score = lambda rows: rows.withColumn("y_prob_positive", F.length("review_text") / 100.0).withColumn("y_pred", F.lit(1))
    src, out, ck = tmp_path / "feed", str(tmp_path / "out"), str(tmp_path / "ck")
    for k in order:
        _feed(spark, DELIVERIES[k]).coalesce(1).write.parquet(str(src / f"part{k}"))
        deliveries.start_scoring(deliveries.read_feed(spark, str(src / "*")), score, out, ck).awaitTermination()
    got = {r.feed_id: (r.hospital_name, r.y_prob_positive, r.flag_any_concern, r.mismatch_type) for r in deliveries.read_scores(spark, out).collect()}
    kind = "A: positive_label+concern_flags"
    assert got == {1: ("K", 0.04, 0, None), 3: (None, 0.1, 1, kind), 4: ("H", 0.1, 1, kind), 5: ("H", 0.11, 1, kind)}


def test_only_earlier_deliveries_replace_known_ones(spark):
    at = lambda minutes: T0 + dt.timedelta(minutes=minutes)
    known = [(1, at(5), T0, "app", "H", "Rude"), (2, at(5), T0, "app", "H", "Rude"), (3, at(5), None, "app", None, "Rude")]
    new = [(1, at(4), T0, "app", "K", "Slow"), (2, at(5), T0, "maps", "H", "Rude"), (3, at(5), T0, "app", None, "Rude"), (4, at(9), T0, "app", "H", "Fine")]
    tables = [deliveries.counted_deliveries(_feed(spark, rows)) for rows in (new, known)]
    found = {r.feed_id: (r.first.hospital_name, r.replaced and r.replaced.hospital_name) for r in deliveries.replacements(*tables).collect()}
    assert found == {1: ("K", "H"), 3: (None, None), 4: ("H", None)}
