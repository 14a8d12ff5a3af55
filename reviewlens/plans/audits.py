"""Jobs for people who check the keyword lexicon and the hospitals it points to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.config import DEFAULT_LEXICON
from reviewlens.operators import audit, rates, signals
from reviewlens.plans import tables as TB
from reviewlens.plans.concerns import CONCERN_BY_HOSPITAL_SQL
from reviewlens.plans.reviews import build_flagged_stage
from reviewlens.plans.tables import _WS, FLAGGED_REVIEWS_SQL, VALIDATED_REVIEWS_SQL, _sql_str, sql_trim


def hospital_audit_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All reviews that report mistreatment at the quarter of hospitals with the highest rates."""
    flagged = build_flagged_stage(spark, tables_dir)
    return audit.hospital_audit_list(flagged, rates.concern_by_hospital(flagged))


def rank_hospitals_by_any_concern(spark: SparkSession, tables_dir: str, min_reviews: int = 5) -> DataFrame:
    """Hospitals by the share of reviews with any concern, with a 95% interval."""
    return rates.any_concern_ranking(build_flagged_stage(spark, tables_dir), min_reviews=min_reviews)


def concern_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How few hospitals hold most of the flagged reviews."""
    return rates.concern_concentration(build_flagged_stage(spark, tables_dir))


def lexicon_coverage_by_script(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the English keywords miss complaints written in Indian scripts."""
    return rates.coverage_by_script(build_flagged_stage(spark, tables_dir))


def audit_lexicon_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag decisions that each analyst keyword list would change, with the keywords responsible."""
    lexicons = TB.read_table(spark, tables_dir, TB.CONCERN_LEXICONS)
    return signals.lexicon_changes(TB.validated_reviews(spark, tables_dir), lexicons)


def unify_hospital_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One common name for every spelling of a hospital in the scraped reviews and the live feed."""
    return audit.common_names(TB.read_table(spark, tables_dir, TB.HOSPITAL_REVIEWS), TB.read_table(spark, tables_dir, TB.REVIEW_FEED))


def find_lexicon_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and word pairs that mark negative reviews no keyword explains."""
    return audit.unexplained_terms(build_flagged_stage(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL

_MISTREATMENT = ", ".join(_sql_str(k) for k in DEFAULT_LEXICON["mistreatment"])

HOSPITAL_AUDIT_LIST_SQL = f"""
WITH r AS ({CONCERN_BY_HOSPITAL_SQL})
SELECT f.review_id, r.rank AS hospital_rank, f.hospital_name, r.mistreatment_rate, f.label, f.review_text,
       list_filter([{_MISTREATMENT}], lambda k: contains(lower(f.review_text), k)) AS triggers
FROM ({FLAGGED_REVIEWS_SQL}) f JOIN r USING (hospital_name)
WHERE f.flag_mistreatment = 1 AND r.rank <= ceil((SELECT count(*) FROM r) / 4)
"""

RANK_HOSPITALS_BY_ANY_CONCERN_SQL = f"""
WITH h AS (SELECT hospital_name, count(*) AS n, count(*) FILTER (WHERE flag_any_concern = 1) AS k
           FROM ({FLAGGED_REVIEWS_SQL}) WHERE hospital_name IS NOT NULL GROUP BY hospital_name HAVING count(*) >= 5),
     w AS (SELECT *, k / n AS p, 1.96 * sqrt(k / n * (1 - k / n) / n + 1.96 * 1.96 / (4 * n * n)) AS half FROM h),
     b AS (SELECT *, 100 * (p + 1.96 * 1.96 / (2 * n) - half) / (1 + 1.96 * 1.96 / n) AS low,
                  100 * (p + 1.96 * 1.96 / (2 * n) + half) / (1 + 1.96 * 1.96 / n) AS high FROM w)
SELECT hospital_name, n, k, 100.0 * k / n, CASE WHEN low < 1e-9 THEN 0.0 ELSE low END, high,
       row_number() OVER (ORDER BY 100.0 * k / n DESC, hospital_name)
FROM b
"""

CONCERN_CONCENTRATION_SQL = f"""
WITH h AS (SELECT hospital_name, count(*) FILTER (WHERE flag_any_concern = 1) AS k
           FROM ({FLAGGED_REVIEWS_SQL}) WHERE hospital_name IS NOT NULL GROUP BY hospital_name)
SELECT hospital_name, k, row_number() OVER w, 100.0 * row_number() OVER w / count(*) OVER (),
       100.0 * sum(k) OVER w / nullif(sum(k) OVER (), 0)
FROM h WINDOW w AS (ORDER BY k DESC, hospital_name)
"""

LEXICON_COVERAGE_BY_SCRIPT_SQL = " UNION ALL ".join(f"""
SELECT '{script}', count(*), 100.0 * sum(flag_any_concern) / nullif(count(*), 0), count(*) FILTER (WHERE label = 0),
       count(*) FILTER (WHERE label = 0 AND flag_any_concern = 0),
       100.0 * count(*) FILTER (WHERE label = 0 AND flag_any_concern = 0) / nullif(count(*) FILTER (WHERE label = 0), 0)
FROM ({FLAGGED_REVIEWS_SQL}) WHERE {condition}""" for script, condition in {
    "devanagari": r"regexp_matches(review_text, '[\x{0900}-\x{097F}]')",
    "kannada": r"regexp_matches(review_text, '[\x{0C80}-\x{0CFF}]')",
    "other_indic": r"regexp_matches(review_text, '[\x{0980}-\x{0C7F}\x{0D00}-\x{0DFF}]')",
    "none": r"NOT regexp_matches(review_text, '[\x{0900}-\x{0DFF}]')",
}.items())

_DEFAULT_ROWS = ", ".join(f"({_sql_str(c)}, {i}, {_sql_str(k)})" for c, kws in DEFAULT_LEXICON.items() for i, k in enumerate(kws))

AUDIT_LEXICON_CHANGE_SQL = f"""
WITH names AS (SELECT DISTINCT lexicon_name FROM concern_lexicons),
     k AS (SELECT lexicon_name, category, lower(keyword) AS keyword, min(position) AS position, 'gained' AS side
           FROM concern_lexicons WHERE keyword <> '' GROUP BY ALL
           UNION ALL SELECT lexicon_name, d.*, 'lost' FROM names, (SELECT c, w, p FROM (VALUES {_DEFAULT_ROWS}) t(c, p, w)) d),
     hits AS (SELECT lexicon_name, category, review_id, side, list(keyword ORDER BY position, keyword) AS keywords
              FROM ({VALIDATED_REVIEWS_SQL}) v JOIN k ON contains(lower(v.review_text), k.keyword) GROUP BY ALL)
SELECT lexicon_name, category, review_id, side, keywords FROM hits
QUALIFY count(*) OVER (PARTITION BY lexicon_name, category, review_id) = 1
"""

UNIFY_HOSPITAL_NAMES_SQL = f"""
WITH s AS (SELECT hospital_name AS spelling, CAST(sum(r) AS BIGINT) AS n_reviews, CAST(sum(1 - r) AS BIGINT) AS n_deliveries,
                  {sql_trim(f"regexp_replace(hospital_name, '[{_WS}]+', ' ', 'g')")} AS tidy
           FROM (SELECT hospital_name, 1 AS r FROM hospital_reviews UNION ALL SELECT hospital_name, 0 FROM review_feed)
           WHERE hospital_name IS NOT NULL GROUP BY hospital_name)
SELECT spelling, first_value(tidy) OVER (PARTITION BY lower(tidy) ORDER BY n_reviews + n_deliveries DESC, spelling) AS hospital_name,
       n_reviews, n_deliveries
FROM s WHERE tidy <> ''
"""

FIND_LEXICON_GAPS_SQL = f"""
WITH r AS (SELECT review_id, label, regexp_extract_all(lower(review_text), '[\\p{{L}}\\p{{N}}_]{{2,}}') AS w
           FROM ({FLAGGED_REVIEWS_SQL}) WHERE flag_any_concern = 0),
     t AS (SELECT DISTINCT review_id, label, unnest(w || list_transform(range(1, greatest(len(w), 1)), lambda i: w[i] || ' ' || w[i + 1])) AS term FROM r),
     n AS (SELECT nullif(count(*) FILTER (WHERE label = 0), 0) AS neg, nullif(count(*) FILTER (WHERE label = 1), 0) AS pos FROM r),
     c AS (SELECT term, count(*) FILTER (WHERE label = 0) AS n_negative, count(*) FILTER (WHERE label = 1) AS n_positive
           FROM t GROUP BY term HAVING count(*) > 1)
SELECT term, n_negative, n_positive, 100.0 * n_negative / neg AS negative_rate, 100.0 * n_positive / pos AS positive_rate,
       100.0 * n_negative / neg - 100.0 * n_positive / pos AS lift
FROM c, n
"""
