"""Concern reports over the flagged reviews: rates, lifts, mismatches and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens import config as C
from reviewlens import session
from reviewlens.operators import audit, profile, rates, signals
from reviewlens.plans import reviews as R
from reviewlens.plans import tables as TB
from reviewlens.config import DEFAULT_LEXICON as _LEX
from reviewlens.plans.tables import FLAGGED_REVIEWS_SQL as _F, VALIDATED_REVIEWS_SQL as _V, _sql_str


def concern_by_hospital(spark: SparkSession, tables_dir: str, min_reviews: int = 5) -> DataFrame:
    """Per-hospital concern rates for hospitals with at least ``min_reviews`` reviews, ranked."""
    return rates.concern_by_hospital(R.build_flagged_stage(spark, tables_dir), min_reviews=min_reviews)


def overview_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline counts and shares of the flagged reviews."""
    return rates.overview_kpis(R.build_flagged_stage(spark, tables_dir))


def concern_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged count and rate per concern category and for any concern."""
    return rates.concern_totals(R.build_flagged_stage(spark, tables_dir))


def concern_by_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Concern rate per category within positive and within negative reviews."""
    return rates.concern_by_sentiment(R.build_flagged_stage(spark, tables_dir))


def concern_by_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review count and concern rates per star rating of the flagged reviews."""
    return rates.concern_by_rating(R.build_flagged_stage(spark, tables_dir))


def keyword_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per default-lexicon keyword, negative minus positive rate of the reviews containing it."""
    return rates.keyword_lift(R.build_flagged_stage(spark, tables_dir))


def mismatch_by_hospital(spark: SparkSession, tables_dir: str, *, min_reviews: int = 5) -> DataFrame:
    """Type A and type B mismatch counts and shares per hospital with enough reviews."""
    return rates.mismatch_by_hospital(R.build_flagged_stage(spark, tables_dir), min_reviews=min_reviews)


def concern_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negative minus positive concern rate per category, ranked ascending."""
    return rates.concern_lift(R.build_flagged_stage(spark, tables_dir))


def concern_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews flagged in both categories of every ordered pair."""
    return rates.concern_cooccurrence(R.build_flagged_stage(spark, tables_dir))


def mismatch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and shares of type A, type B and consistent reviews."""
    return rates.mismatch_summary(R.build_flagged_stage(spark, tables_dir))


def top_hospitals(spark: SparkSession, tables_dir: str, metric: str = "mistreatment_rate", top_n: int = 15) -> DataFrame:
    """The ``top_n`` hospitals by one concern rate."""
    return rates.top_hospitals(concern_by_hospital(spark, tables_dir), metric, top_n)


def hospital_matrix(spark: SparkSession, tables_dir: str, top_n: int = 15) -> DataFrame:
    """Hospital-by-category rate grid of the ``top_n`` ranked hospitals."""
    return rates.hospital_matrix(concern_by_hospital(spark, tables_dir), top_n)


def top_keywords(spark: SparkSession, tables_dir: str, n: int = 12) -> DataFrame:
    """The default-lexicon keywords found in the most validated reviews."""
    return audit.top_keywords(TB.validated_reviews(spark, tables_dir), n)


def sample_flagged(
    spark: SparkSession, tables_dir: str, category: str = "any", n: int = 5, seed: int = 42, excerpt_len: int = 200
) -> DataFrame:
    """A repeatable audit sample of flagged reviews with triggers and excerpts."""
    return audit.sample_flagged(R.build_flagged_stage(spark, tables_dir), category, n, seed, excerpt_len)


def sample_mismatches(
    spark: SparkSession, tables_dir: str, kind: str = "A", n: int = 3, seed: int = 1, excerpt_len: int = 250
) -> DataFrame:
    """A repeatable sample of type A (or B) mismatches with triggers and excerpts."""
    return audit.sample_mismatches(R.build_flagged_stage(spark, tables_dir), kind, n, seed, excerpt_len)


def hospital_concern_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly review count and concern rates per hospital, from dated reviews."""
    return rates.concern_trend(R.build_flagged_stage(spark, tables_dir))


def concern_report(spark: SparkSession, tables_dir: str, *, output: str | None = None, min_reviews: int = 5) -> DataFrame:
    """From the raw table to hospital rates, mismatch rows and the summary figures.

    The flagged stage is built (or reused), then the per-hospital rate table,
    the mismatch rows and the one-row summary are written under ``output``
    (which must not hold them yet) and the summary is returned.
    """
    flagged = R.build_flagged_stage(spark, tables_dir)
    path = output or session.run_path(spark, "concern_report")
    hospital_rates = rates.concern_by_hospital(flagged, min_reviews=min_reviews)
    hospital_rates.write.parquet(f"{path}/hospital_rates")
    stored_rates = spark.read.parquet(f"{path}/hospital_rates")
    signals.mismatch_cases(flagged).select(
        C.ID_COL, C.LABEL_COL, C.ANY_FLAG, C.HOSPITAL_COL, "mismatch_type"
    ).write.parquet(f"{path}/mismatches")
    rates.summary_facts(flagged, rates=stored_rates, min_reviews=min_reviews).write.parquet(
        f"{path}/summary"
    )
    return spark.read.parquet(f"{path}/summary")


def update_hospital_rates(spark: SparkSession, scraped: DataFrame, rates_dir: str, *, min_reviews: int = 5) -> DataFrame:
    """Take newly scraped raw reviews into the hospital counts stored at ``rates_dir`` and report the new rates.

    Stored are counts per hospital and the ids counted so far, a part for each scrape, so no earlier review is read
    again. A review that was counted before counts once. Returns the rates per hospital with ``n_new``, its reviews first
    counted now, and ``previous_rank``, its rank in the report before.
    """
    folder = session.current_version(spark, rates_dir)
    stage = TB.with_flags(scraped).select(C.ID_COL, C.HOSPITAL_COL, *map(C.flag_col, _LEX))
    before = folder and spark.read.parquet(f"{folder}/counts")
    parts = [r.path for r in spark.read.parquet(f"{folder}/parts").collect()] if folder else []
    if parts:
        stage = stage.join(spark.read.parquet(*parts), C.ID_COL, "left_anti")

    def write(path: str) -> None:
        stage.write.parquet(f"{path}/new")
        new = rates.flag_counts(spark.read.parquet(f"{path}/new"))
        rates.merged_counts(before, new).write.parquet(f"{path}/merged")
        merged = spark.read.parquet(f"{path}/merged")
        report = rates.rates_from_counts(merged, min_reviews=min_reviews).select(C.HOSPITAL_COL, F.col("rank").alias("last_rank"))
        merged.drop("last_rank").join(report, C.HOSPITAL_COL, "left").write.parquet(f"{path}/counts")
        spark.read.parquet(f"{path}/new").select(C.ID_COL).write.parquet(f"{path}/ids")
        spark.createDataFrame([(p,) for p in [*parts, f"{path}/ids"]], "path string").coalesce(1).write.parquet(f"{path}/parts")

    stored = spark.read.parquet(f"{session.store_version(spark, rates_dir, write)}/merged")
    extra = stored.select(C.HOSPITAL_COL, "n_new", F.col("last_rank").alias("previous_rank"))
    return rates.rates_from_counts(stored, min_reviews=min_reviews).join(extra, C.HOSPITAL_COL)


def length_quantiles_by_hospital(spark: SparkSession, tables_dir: str, *, summary_dir: str | None = None) -> DataFrame:
    """How long the reviews of each hospital are, from summaries to which later reviews can be added."""
    path = summary_dir or session.run_path(spark, "length_summaries")
    reviews = TB.validated_reviews(spark, tables_dir).select(C.ID_COL, C.HOSPITAL_COL, C.TEXT_COL)
    return add_to_length_summaries(spark, reviews, path)


def add_to_length_summaries(spark: SparkSession, reviews: DataFrame, summary_dir: str) -> DataFrame:
    """Add new reviews to the summaries stored at ``summary_dir`` and return the quantiles; no earlier review is read.

    Reviews that the summaries hold already would count twice.
    """
    folder = session.current_version(spark, summary_dir)
    new = profile.length_summaries(reviews)
    merged = profile.merged_summaries(spark.read.parquet(folder).unionByName(new)) if folder else new
    return profile.summary_quantiles(spark.read.parquet(session.store_version(spark, summary_dir, lambda p: merged.write.parquet(p))))


# ---------------------------------------------------------------- reference SQL

_CATS = list(_LEX)


def _pct(part: str, total: str) -> str:
    return f"(CASE WHEN {total} > 0 THEN 100.0 * CAST({part} AS DOUBLE) / CAST({total} AS DOUBLE) END)"


_HOSPITAL_RATES_SQL = f"""
SELECT hospital_name,
       {', '.join(_pct(f'sum(flag_{c})', 'count(*)') + f' AS {c}_rate' for c in _CATS)},
       CAST(count(*) AS BIGINT) AS total_reviews
FROM ({_F}) WHERE hospital_name IS NOT NULL
GROUP BY hospital_name HAVING count(*) >= 5
"""

CONCERN_BY_HOSPITAL_SQL = f"""
SELECT *, CAST(row_number() OVER (ORDER BY mistreatment_rate DESC, hospital_name) AS INTEGER) AS rank
FROM ({_HOSPITAL_RATES_SQL})
"""

OVERVIEW_KPIS_SQL = f"""
SELECT n_total, n_positive, n_negative, n_flagged, n_type_a, n_type_b,
       {_pct('n_positive', 'n_total')} AS pct_positive, {_pct('n_flagged', 'n_total')} AS pct_flagged,
       {_pct('n_type_a', 'n_total')} AS pct_type_a, {_pct('n_type_b', 'n_total')} AS pct_type_b
FROM (SELECT CAST(count(*) AS BIGINT) AS n_total,
             CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS n_positive,
             CAST(count(*) FILTER (WHERE label = 0) AS BIGINT) AS n_negative,
             CAST(count(*) FILTER (WHERE flag_any_concern = 1) AS BIGINT) AS n_flagged,
             CAST(count(*) FILTER (WHERE label = 1 AND flag_any_concern = 1) AS BIGINT) AS n_type_a,
             CAST(count(*) FILTER (WHERE label = 0 AND flag_any_concern = 0) AS BIGINT) AS n_type_b
      FROM ({_F}))
"""

CONCERN_TOTALS_SQL = " UNION ALL ".join(
    f"SELECT {_sql_str(c)} AS category, CAST(sum(flag_{c}) AS BIGINT) AS n_flagged, "
    f"{_pct(f'sum(flag_{c})', 'count(*)')} AS rate FROM ({_F})"
    for c in _CATS + ["any_concern"]
)

CONCERN_BY_SENTIMENT_SQL = " UNION ALL ".join(
    f"SELECT {_sql_str(c)} AS category, {v} AS label, CAST(count(*) FILTER (WHERE label = {v}) AS BIGINT) AS n, "
    f"{_pct(f'count(*) FILTER (WHERE label = {v} AND flag_{c} = 1)', f'count(*) FILTER (WHERE label = {v})')} AS rate "
    f"FROM ({_F})"
    for c in _CATS for v in (0, 1)
)

CONCERN_BY_RATING_SQL = f"""
SELECT rating, CAST(count(*) AS BIGINT) AS n_reviews,
       {', '.join(_pct(f'count(*) FILTER (WHERE flag_{c} = 1)', 'count(*)') + f' AS {c}_rate' for c in _CATS + ['any_concern'])}
FROM ({_F}) WHERE rating IS NOT NULL
GROUP BY rating
"""

KEYWORD_LIFT_SQL = "SELECT *, neg_rate - pos_rate AS lift FROM (" + " UNION ALL ".join(
    f"SELECT {_sql_str(c)} AS category, {_sql_str(k)} AS keyword, "
    f"CAST(count(*) FILTER (WHERE label = 0 AND contains(lower(coalesce(review_text, '')), {_sql_str(k)})) AS BIGINT) AS n_negative, "
    f"CAST(count(*) FILTER (WHERE label = 1 AND contains(lower(coalesce(review_text, '')), {_sql_str(k)})) AS BIGINT) AS n_positive, "
    + _pct(f"count(*) FILTER (WHERE label = 0 AND contains(lower(coalesce(review_text, '')), {_sql_str(k)}))", "count(*) FILTER (WHERE label = 0)")
    + " AS neg_rate, "
    + _pct(f"count(*) FILTER (WHERE label = 1 AND contains(lower(coalesce(review_text, '')), {_sql_str(k)}))", "count(*) FILTER (WHERE label = 1)")
    + f" AS pos_rate FROM ({_F})"
    for c in _CATS for k in _LEX[c]
) + ")"

MISMATCH_BY_HOSPITAL_SQL = f"""
SELECT hospital_name, n_reviews, type_a, type_b, {_pct('type_a', 'n_reviews')} AS type_a_pct,
       {_pct('type_b', 'n_reviews')} AS type_b_pct
FROM (SELECT hospital_name, CAST(count(*) AS BIGINT) AS n_reviews,
             CAST(count(*) FILTER (WHERE label = 1 AND flag_any_concern = 1) AS BIGINT) AS type_a,
             CAST(count(*) FILTER (WHERE label = 0 AND flag_any_concern = 0) AS BIGINT) AS type_b
      FROM ({_F}) WHERE hospital_name IS NOT NULL GROUP BY hospital_name)
WHERE n_reviews >= 5
"""

CONCERN_LIFT_SQL = f"""
SELECT category, neg_rate, pos_rate, neg_rate - pos_rate AS lift,
       CAST(row_number() OVER (ORDER BY neg_rate - pos_rate NULLS LAST, category) AS INTEGER) AS rank
FROM (SELECT category, max(rate) FILTER (WHERE label = 0) AS neg_rate, max(rate) FILTER (WHERE label = 1) AS pos_rate
      FROM ({CONCERN_BY_SENTIMENT_SQL}) GROUP BY category)
"""

CONCERN_COOCCURRENCE_SQL = " UNION ALL ".join(
    f"SELECT {_sql_str(a)} AS category_a, {_sql_str(b)} AS category_b, "
    f"CAST(count(*) FILTER (WHERE flag_{a} = 1 AND flag_{b} = 1) AS BIGINT) AS n FROM ({_F})"
    for a in _CATS for b in _CATS
)

MISMATCH_SUMMARY_SQL = f"""
WITH c AS (SELECT count(*) AS n,
                  count(*) FILTER (WHERE label = 1 AND flag_any_concern = 1) AS a,
                  count(*) FILTER (WHERE label = 0 AND flag_any_concern = 0) AS b FROM ({_F}))
SELECT 'A: positive_label+concern_flags' AS mismatch_type, CAST(a AS BIGINT) AS n, {_pct('a', 'n')} AS pct FROM c
UNION ALL SELECT 'B: negative_label+no_flags', CAST(b AS BIGINT), {_pct('b', 'n')} FROM c
UNION ALL SELECT 'consistent', CAST(n - a - b AS BIGINT), {_pct('n - a - b', 'n')} FROM c
"""

TOP_HOSPITALS_SQL = f"""
SELECT CAST(rank AS INTEGER) AS rank, hospital_name, mistreatment_rate AS value
FROM ({CONCERN_BY_HOSPITAL_SQL}) WHERE rank <= 15
"""

HOSPITAL_MATRIX_SQL = " UNION ALL ".join(
    f"SELECT hospital_name, {_sql_str(c)} AS category, {c}_rate AS rate FROM ({CONCERN_BY_HOSPITAL_SQL}) WHERE rank <= 15"
    for c in _CATS
)

_ALL_KEYWORDS = [k for kws in _LEX.values() for k in kws]

TOP_KEYWORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, keyword) AS INTEGER) AS rank, keyword, n
FROM (SELECT keyword, CAST(count(*) FILTER (WHERE contains(lower(coalesce(review_text, '')), keyword)) AS BIGINT) AS n
      FROM ({_V}) CROSS JOIN (SELECT unnest([{', '.join(_sql_str(k) for k in dict.fromkeys(_ALL_KEYWORDS))}]) AS keyword)
      GROUP BY keyword)
WHERE n > 0
QUALIFY rank <= 12
"""

CONCERN_REPORT_SQL = f"""
WITH r AS ({CONCERN_BY_HOSPITAL_SQL}),
     f AS ({_F})
SELECT CAST((SELECT count(*) FROM r) AS BIGINT) AS n_hospitals,
       'flag_mistreatment' AS ranked_by,
       coalesce((SELECT hospital_name FROM r WHERE rank = 1), 'N/A') AS top_hospital,
       coalesce((SELECT mistreatment_rate FROM r WHERE rank = 1), 0.0) AS top_rate,
       coalesce((SELECT list(hospital_name ORDER BY rank) FROM r WHERE rank <= 5), []) AS top5,
       CAST((SELECT count(*) FROM f WHERE label = 1 AND flag_any_concern = 1) AS BIGINT) AS n_type_a,
       CAST((SELECT count(*) FROM f WHERE label = 0 AND flag_any_concern = 0) AS BIGINT) AS n_type_b
"""

def _month_sql(c: str) -> str:
    t = f"trim({c})"
    return (
        f"date_trunc('month', coalesce("
        f"CASE WHEN regexp_matches({t}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN TRY_CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) END, "
        f"CASE WHEN regexp_matches({t}, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}$') THEN TRY_CAST(try_strptime({t}, '%d/%m/%Y') AS DATE) END))"
    )


HOSPITAL_CONCERN_TREND_SQL = f"""
SELECT hospital_name, CAST(month AS DATE) AS month, CAST(count(*) AS BIGINT) AS n_reviews,
       {', '.join(_pct(f'sum(flag_{c})', 'count(*)') + f' AS {c}_rate' for c in _CATS + ['any_concern'])}
FROM (SELECT *, {_month_sql('review_date')} AS month FROM ({_F}))
WHERE hospital_name IS NOT NULL AND month IS NOT NULL
GROUP BY hospital_name, month
"""
