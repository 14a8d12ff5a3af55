"""Profiles of the raw and validated review tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.functions import text as T
from reviewlens.operators import audit, profile
from reviewlens.plans import tables as TB
from reviewlens.plans.reviews import build_flagged_stage
from reviewlens import config as C
from pyspark.sql import functions as F
from reviewlens.config import FREQUENCY_STOPWORDS as _FREQ
from reviewlens.plans.tables import (
    EXPORT_STAGE_SQL as _EX,
    VALIDATED_REVIEWS_SQL as _V,
    _WS,
    _sql_str,
    sql_missing,
)


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and missing values per column of the raw review table."""
    return profile.null_profile(TB.read_table(spark, tables_dir, TB.HOSPITAL_REVIEWS))


def duplicate_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows repeating an earlier row, with and without the id."""
    return profile.duplicate_count(TB.read_table(spark, tables_dir, TB.HOSPITAL_REVIEWS))


def sentiment_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, share and rank of each label in the validated reviews."""
    return profile.sentiment_distribution(build_flagged_stage(spark, tables_dir))


def rating_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of validated reviews per distinct rating."""
    return profile.rating_distribution(build_flagged_stage(spark, tables_dir))


def length_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Character and word counts of every validated review."""
    return profile.length_features(TB.validated_reviews(spark, tables_dir))


def length_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Descriptive statistics of review length in characters and words."""
    return profile.length_summary(length_features(spark, tables_dir))


def length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forty equal-width bins of review length in characters and words."""
    return profile.length_histogram(length_features(spark, tables_dir))


def top_words(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The most frequent words in positive and in negative exported reviews."""
    return audit.top_words(TB.export_stage(spark, tables_dir), n)


def clean_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every validated review's text, normalised by the six cleaning steps."""
    v = TB.validated_reviews(spark, tables_dir)
    return v.select(C.ID_COL, T.clean_text(C.TEXT_COL).alias("clean_text"))


def clean_corpus_without_stopwords(spark: SparkSession, tables_dir: str, stopwords=None) -> DataFrame:
    """Cleaned text with stop words and one-character tokens removed."""
    from reviewlens.functions.stopwords import default_stopwords

    stop = default_stopwords() if stopwords is None else stopwords
    v = TB.validated_reviews(spark, tables_dir)
    tokens = T.drop_stopwords(T.split_clean(T.clean_text(C.TEXT_COL)), stop)
    return v.select(C.ID_COL, F.array_join(tokens, " ").alias("clean_text"))


def tokenise_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-case white-space tokens of every validated review."""
    v = TB.validated_reviews(spark, tables_dir)
    return v.select(C.ID_COL, T.whitespace_tokens(C.TEXT_COL).alias("tokens")).withColumn(
        "n_tokens", F.size("tokens").cast("int")
    )


def feed_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel of the live feed: deliveries, reviews, repeats, missing post times, blank and late rows."""
    return profile.feed_profile(TB.read_table(spark, tables_dir, TB.REVIEW_FEED))


# ---------------------------------------------------------------- reference SQL

_WORDS = f"CAST(len(regexp_extract_all(coalesce(review_text, ''), '[^{_WS}]+')) AS INTEGER)"

LENGTH_FEATURES_SQL = f"""
SELECT review_id, CAST(coalesce(length(review_text), 0) AS INTEGER) AS char_len, {_WORDS} AS word_count FROM ({_V})
"""

NULL_PROFILE_SQL = f"""
SELECT CAST(position AS INTEGER) AS position, column_name, n_rows, n_missing FROM (
  SELECT 1 AS position, 'review_id' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE review_id IS NULL) AS n_missing FROM hospital_reviews
  UNION ALL SELECT 2, 'review_text', count(*), count(*) FILTER (WHERE {sql_missing('review_text')}) FROM hospital_reviews
  UNION ALL SELECT 3, 'sentiment', count(*), count(*) FILTER (WHERE {sql_missing('sentiment')}) FROM hospital_reviews
  UNION ALL SELECT 4, 'hospital_name', count(*), count(*) FILTER (WHERE {sql_missing('hospital_name')}) FROM hospital_reviews
  UNION ALL SELECT 5, 'rating', count(*), count(*) FILTER (WHERE rating IS NULL OR isnan(rating)) FROM hospital_reviews
  UNION ALL SELECT 6, 'review_date', count(*), count(*) FILTER (WHERE {sql_missing('review_date')}) FROM hospital_reviews)
"""

DUPLICATE_COUNT_SQL = """
SELECT CAST(sum(n) AS BIGINT) AS n_rows, CAST(sum(rep_rows) AS BIGINT) AS n_repeat_rows,
       CAST(sum(n - 1) AS BIGINT) AS n_repeat_content
FROM (SELECT sum(c) AS n, sum(c - 1) AS rep_rows FROM (
        SELECT review_text, sentiment, hospital_name, rating, review_date, review_id, count(*) AS c
        FROM hospital_reviews GROUP BY ALL)
      GROUP BY review_text, sentiment, hospital_name, rating, review_date)
"""

SENTIMENT_DISTRIBUTION_SQL = f"""
SELECT label, n, CAST(n AS DOUBLE) / CAST(sum(n) OVER () AS DOUBLE) AS share,
       CAST(row_number() OVER (ORDER BY n DESC, label) AS INTEGER) AS rank
FROM (SELECT label, CAST(count(*) AS BIGINT) AS n FROM ({_V}) GROUP BY label)
"""

RATING_DISTRIBUTION_SQL = f"SELECT rating, CAST(count(*) AS BIGINT) AS n FROM ({_V}) WHERE rating IS NOT NULL GROUP BY rating"

LENGTH_SUMMARY_SQL = " UNION ALL ".join(
    f"""SELECT {_sql_str(m)} AS measure, CAST(count(x) AS BIGINT) AS n, avg(x) AS mean,
       CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM (SELECT CAST({m} AS DOUBLE) AS x FROM ({LENGTH_FEATURES_SQL}))"""
    for m in ("char_len", "word_count")
)

LENGTH_HISTOGRAM_SQL = " UNION ALL ".join(
    f"""SELECT {_sql_str(m)} AS measure, CAST(b AS INTEGER) AS bin,
       lo2 / 2.0 + (b - 1) * (hi2 / 2.0 - lo2 / 2.0) / 40 AS lower,
       lo2 / 2.0 + b * (hi2 / 2.0 - lo2 / 2.0) / 40 AS upper,
       CAST((SELECT count(*) FROM ({LENGTH_FEATURES_SQL}) f
             WHERE least(40, CAST(floor((2 * f.{m} - lo2) * 40 / (hi2 - lo2)) AS BIGINT) + 1) = b) AS BIGINT) AS n
FROM (SELECT CASE WHEN min({m}) = max({m}) THEN 2 * min({m}) - 1 ELSE 2 * min({m}) END AS lo2,
             CASE WHEN min({m}) = max({m}) THEN 2 * max({m}) + 1 ELSE 2 * max({m}) END AS hi2
      FROM ({LENGTH_FEATURES_SQL})), range(1, 41) t(b)"""
    for m in ("char_len", "word_count")
)

TOP_WORDS_SQL = f"""
SELECT sentiment, CAST(rank AS INTEGER) AS rank, word, n FROM (
  SELECT sentiment, word, CAST(count(*) AS BIGINT) AS n,
         row_number() OVER (PARTITION BY sentiment ORDER BY count(*) DESC, word) AS rank
  FROM (SELECT sentiment, unnest(regexp_extract_all(lower(review_text), '[a-z]{{3,}}')) AS word
        FROM ({_EX}) WHERE sentiment IN ('positive', 'negative'))
  WHERE word NOT IN ({', '.join(_sql_str(w) for w in _FREQ)})
  GROUP BY sentiment, word)
WHERE rank <= 20
"""

TOKENISE_CORPUS_SQL = f"""
SELECT review_id, regexp_extract_all(lower(coalesce(review_text, '')), '[^{_WS}]+') AS tokens,
       CAST(len(regexp_extract_all(lower(coalesce(review_text, '')), '[^{_WS}]+')) AS INTEGER) AS n_tokens
FROM ({_V})
"""

FEED_PROFILE_SQL = f"""
SELECT channel, CAST(sum(n) AS BIGINT) AS deliveries, CAST(count(*) AS BIGINT) AS reviews,
       CAST(sum(n) - count(*) AS BIGINT) AS repeat_deliveries, CAST(sum(no_post) AS BIGINT) AS missing_posted_at,
       CAST(sum(blank) AS BIGINT) AS blank_text, CAST(sum(late) AS BIGINT) AS late_deliveries,
       CAST(sum(very_late) AS BIGINT) AS very_late_deliveries
FROM (SELECT channel, feed_id, count(*) AS n,
             count(*) FILTER (WHERE posted_at IS NULL) AS no_post,
             count(*) FILTER (WHERE review_text IS NULL OR regexp_replace(review_text, '[{_WS}]+', '', 'g') = '') AS blank,
             count(*) FILTER (WHERE received_at > posted_at + INTERVAL 1 HOUR) AS late,
             count(*) FILTER (WHERE received_at > posted_at + INTERVAL 1 DAY) AS very_late
      FROM review_feed GROUP BY channel, feed_id)
GROUP BY channel
"""
