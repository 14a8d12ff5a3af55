"""The live-feed jobs over the ``review_feed`` table: triage, the daily backlog, model scores and hourly concern rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens import session
from reviewlens.config import DEFAULT_LEXICON
from reviewlens.plans import tables as TB
from reviewlens.plans.tables import _WS, _sql_str, sql_flags
from reviewlens.plans import models
from reviewlens.streaming import backlog, deliveries, triage


def _feed_source(tables_dir: str) -> tuple[str, dict[str, str]]:
    """The ``review_feed`` table as a stream's file source: a pattern and its options.

    The folder holding the table is the base path, and the table's file or folder is matched by name.
    """
    source = TB.table_path(tables_dir, TB.REVIEW_FEED)
    base = tables_dir.rstrip("/")
    name = source[len(base) + 1:]
    return f"{base}/{name[:-1]}[{name[-1]}]", {"basePath": base}


def _run_triage(spark: SparkSession, tables_dir: str, run: str) -> None:
    """Stream ``review_feed`` through the triage until everything available is processed."""
    pattern, options = _feed_source(tables_dir)
    query = triage.start_triage(
        spark,
        pattern,
        f"{run}/output",
        f"{run}/checkpoint",
        source_options=options,
    )
    query.awaitTermination()


def triage_review_stream(spark: SparkSession, tables_dir: str, *, output: str | None = None) -> DataFrame:
    """Read ``review_feed`` as a stream, triage every new review and return the appended rows.

    The run processes everything available, then stops; output and checkpoint
    live in a fresh folder under the shared root unless ``output`` is given.
    """
    run = output or session.run_path(spark, "triage")
    _run_triage(spark, tables_dir, run)
    return triage.read_triage_output(spark, f"{run}/output")


def triage_backlog_by_hospital(spark: SparkSession, tables_dir: str, *, output: str | None = None) -> DataFrame:
    """Per hospital and delivery day: new reviews, how many need attention, and their share.

    Runs the triage stream and counts what it has written: each ``feed_id``
    once, on the day of its earliest delivery.
    """
    return backlog.daily_backlog(triage_review_stream(spark, tables_dir, output=output))


def score_feed_stream(spark: SparkSession, tables_dir: str, *, output: str | None = None) -> DataFrame:
    """Score every review of the live feed as it comes with the saved sentiment model, and mark where keywords disagree.

    A later call with the same ``output`` goes on where the last one stopped.
    """
    run = output or session.run_path(spark, "feed_scores")
    model = models.full_model(spark, tables_dir)
    score = lambda rows: rows.join(models.score_with(model, rows.select("feed_id", "review_text"), "feed_id"), "feed_id")
    feed = deliveries.read_feed(spark, *_feed_source(tables_dir))
    deliveries.start_scoring(feed, score, f"{run}/output", f"{run}/checkpoint").awaitTermination()
    return deliveries.read_scores(spark, f"{run}/output")


def live_concern_rates(spark: SparkSession, tables_dir: str, *, output: str | None = None, max_delay: str = "3 days") -> DataFrame:
    """Concern rates per hospital and hour of posting, kept up to date from the live feed.

    A later call with the same ``output`` goes on where the last one stopped.
    """
    run = output or session.run_path(spark, "live_rates")
    feed = deliveries.read_feed(spark, *_feed_source(tables_dir))
    deliveries.start_rates(feed, f"{run}/output", f"{run}/checkpoint", max_delay=max_delay).awaitTermination()
    return deliveries.read_rates(spark, f"{run}/output")


# ---------------------------------------------------------------- reference SQL

def _triggers(cat: str) -> str:
    t = "lower(review_text)"
    items = ", ".join(f"CASE WHEN contains({t}, {_sql_str(k)}) THEN {_sql_str(k)} END" for k in DEFAULT_LEXICON[cat])
    return f"list_filter([{items}], lambda x: x IS NOT NULL)"


TRIAGE_REVIEW_STREAM_SQL = f"""
SELECT feed_id, received_at, hospital_name, {', '.join(DEFAULT_LEXICON)},
       {' OR '.join(f'len({c}) > 0' for c in DEFAULT_LEXICON)} AS needs_review
FROM (SELECT feed_id, received_at, hospital_name,
             {', '.join(f'{_triggers(c)} AS {c}' for c in DEFAULT_LEXICON)}
      FROM review_feed
      WHERE review_text IS NOT NULL AND regexp_replace(review_text, '[{_WS}]+', '', 'g') <> ''
      QUALIFY row_number() OVER (PARTITION BY feed_id
                                 ORDER BY received_at, md5(review_text), coalesce(hospital_name, '')) = 1)
"""

TRIAGE_BACKLOG_BY_HOSPITAL_SQL = f"""
SELECT hospital_name, CAST(received_at AS DATE) AS day, count(*) AS reviews,
       count(*) FILTER (WHERE needs_review) AS needs_review,
       (count(*) FILTER (WHERE needs_review)) / count(*) AS needs_review_share
FROM ({TRIAGE_REVIEW_STREAM_SQL})
GROUP BY hospital_name, CAST(received_at AS DATE)
"""

_FIRST_DELIVERIES_SQL = f"""
SELECT *, {sql_flags()} FROM review_feed
WHERE review_text IS NOT NULL AND regexp_replace(review_text, '[{_WS}]+', '', 'g') <> ''
QUALIFY row_number() OVER (PARTITION BY feed_id ORDER BY received_at, review_text, hospital_name NULLS LAST, posted_at NULLS LAST) = 1
"""

_HOURLY_RATES = ", ".join(
    f"100.0 * count(*) FILTER (WHERE NOT late AND {flag} = 1) / nullif(count(*) FILTER (WHERE NOT late), 0) AS {name}_rate"
    for name, flag in [*((c, f"flag_{c}") for c in DEFAULT_LEXICON), ("any_concern", "flag_any_concern")])

LIVE_CONCERN_RATES_SQL = f"""
SELECT date_trunc('hour', coalesce(posted_at, received_at)) AS hour_start, hospital_name,
       count(*) FILTER (WHERE NOT late) AS n_reviews, count(*) FILTER (WHERE late) AS n_too_late, {_HOURLY_RATES}
FROM (SELECT *, coalesce(received_at > posted_at + INTERVAL 3 DAY, false) AS late FROM ({_FIRST_DELIVERIES_SQL}))
WHERE hospital_name IS NOT NULL GROUP BY ALL
"""
