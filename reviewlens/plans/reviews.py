"""Jobs that turn raw review tables into validated and flagged stages.

Each job takes the folder of input tables; jobs that keep a stage write it
under the session's shared folder (see :mod:`reviewlens.session`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens import config as C
from reviewlens import session
from reviewlens.functions import lexicon as L
from reviewlens.functions import parse as P
from reviewlens.operators import prepare, rates, signals
from reviewlens.plans import tables as TB
from reviewlens.config import DEFAULT_LEXICON as _LEX
from reviewlens.plans.tables import (
    EXPORT_STAGE_SQL as _EXPORT_STAGE_SQL,
    FLAGGED_REVIEWS_SQL as _F,
    VALIDATED_REVIEWS_SQL as _V,
    _sql_str,
    sql_label,
    sql_missing,
    sql_number,
)

FLAGGED_COLUMNS = (
    "review_id", "review_text", "label", "hospital_name", "rating", "review_date",
    "flag_mistreatment", "flag_access_barriers", "flag_delays_wait", "flag_safety_hygiene", "flag_any_concern",
)


def ingest_library_reviews(spark: SparkSession, tables_dir: str, *, output: str | None = None) -> DataFrame:
    """Validate scraped reviews into V, write V as a table and return it.

    Fails before reading rows when a required column is absent. The counts
    of rows in and rows dropped as incomplete are written beside V as
    ``counts``; that aggregate reads only the text and label columns.
    ``output`` must not hold ``reviews`` or ``counts`` yet.
    """
    raw = TB.read_table(spark, tables_dir, TB.HOSPITAL_REVIEWS)
    prepare.validate_schema(raw)
    path = output or session.run_path(spark, "validated_reviews")
    prepare.validate_reviews(raw).write.parquet(f"{path}/reviews")
    prepare.incomplete_counts(raw).write.parquet(f"{path}/counts")
    return spark.read.parquet(f"{path}/reviews")


def ingest_feedback_export(spark: SparkSession, tables_dir: str, *, output: str | None = None) -> DataFrame:
    """Clean the feedback export into the cleaned stage, write it and return it.

    Counts of repeats and dropped lines are gathered by
    :func:`reviewlens.operators.prepare.export_cleaning_counts` and written
    beside the stage as ``counts``. ``output`` must not hold either yet.
    """
    raw = TB.read_table(spark, tables_dir, TB.FEEDBACK_EXPORT)
    stage = prepare.clean_export(raw)
    path = output or session.run_path(spark, "feedback_stage")
    stage.write.parquet(f"{path}/stage")
    prepare.export_cleaning_counts(raw).write.parquet(f"{path}/counts")
    return spark.read.parquet(f"{path}/stage")


def load_plain_reviews(
    spark: SparkSession, path: str, *, text: str, label: str, hospital: str, rating: str, positive: tuple[str, ...], output: str | None = None
) -> DataFrame:
    """Load a CSV file of reviews that has no ids and its own column names, validate it and return the reviews.

    ``text``, ``label``, ``hospital`` and ``rating`` name the file's columns;
    labels in ``positive`` become 1 and all others 0. Fails before reading rows when
    a column is absent. Records without text or label are dropped; their number is
    written beside the reviews as ``counts``. Equal records all stay, as without
    ids nothing marks a copy.
    """
    from pyspark.sql.types import StructType

    from reviewlens.sources import files

    raw = files.read_csv(spark, path, schema=StructType([]))
    prepare.validate_schema(raw, (text, label, hospital, rating))
    folder = output or session.run_path(spark, "plain_reviews")
    prepare.incomplete_counts(raw, text, label).write.parquet(f"{folder}/counts")
    prepare.drop_incomplete(raw, (text, label)).select(
        F.col(text).alias(C.TEXT_COL),
        P.listed_label(label, positive).alias(C.LABEL_COL),
        P.null_markers_to_null(hospital).alias(C.HOSPITAL_COL),
        P.parse_number(rating).alias(C.RATING_COL),
    ).write.parquet(f"{folder}/reviews")
    return spark.read.parquet(f"{folder}/reviews")


def add_scrape(spark: SparkSession, scraped: DataFrame, stage_dir: str) -> DataFrame:
    """Take newly scraped raw reviews into the flagged stage stored at ``stage_dir`` and report on it.

    Reviews that the stage holds already count once. Returns one row: ``n_new``, the
    reviews it lacked before, and its headline counts ``n_total``, ``n_flagged``,
    ``n_type_a`` and ``n_type_b``.
    """
    before = TB.read_stage(spark, stage_dir)
    stage = TB.with_flags(scraped).select(*FLAGGED_COLUMNS)
    if before is not None:
        stage = before.unionByName(stage.join(before.select(C.ID_COL), C.ID_COL, "left_anti"))
    session.store_version(spark, stage_dir, lambda p: stage.write.parquet(p))
    known = before.count() if before is not None else 0
    counts = rates.overview_kpis(TB.read_stage(spark, stage_dir))
    return counts.select((F.col("n_total") - known).alias("n_new"), "n_total", "n_flagged", "n_type_a", "n_type_b")


def apply_label_corrections(spark: SparkSession, checked: DataFrame, stage_dir: str) -> DataFrame:
    """Put human-checked labels into the flagged stage stored at ``stage_dir``; later runs read the corrected stage.

    ``checked`` has a ``review_id`` and a ``label``, one row per review. Returns each review's label before and now,
    and the mismatch type that the label now gives.
    """
    stage = TB.read_stage(spark, stage_dir)
    if stage is None:
        raise FileNotFoundError(f"no flagged stage is stored at {stage_dir}")
    corrected = signals.correct_labels(stage, checked)
    session.store_version(spark, stage_dir, lambda p: corrected.write.parquet(p))
    kind = F.coalesce(signals.mismatch_type(), F.lit(C.CONSISTENT)).alias("mismatch_type")
    return TB.read_stage(spark, stage_dir).select(C.ID_COL, "label_before", C.LABEL_COL, C.ANY_FLAG, kind)


def derive_flagged(spark: SparkSession, tables_dir: str, lexicon: L.Lexicon | None = None) -> DataFrame:
    return TB.flagged_reviews(spark, tables_dir, lexicon).select(*FLAGGED_COLUMNS)


def build_flagged_stage(
    spark: SparkSession,
    tables_dir: str,
    *,
    stage_dir: str | None = None,
    lexicon: L.Lexicon | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Add concern flags to every validated review and keep the flagged stage.

    The stored stage is read when there is one with ``review_text``; else, or
    with ``refresh``, it is derived from the raw table and stored as the new
    current version, which all later calls read. By default stages are kept
    apart by the raw table's files, the lexicon and the code that derives
    them, so new reviews lead to a new stage; ``stage_dir`` names a folder for
    the versions instead, and then only ``refresh`` takes in new reviews.
    """
    path = stage_dir or TB.flagged_stage_path(spark, tables_dir, lexicon)
    stored = None if refresh else TB.read_stage(spark, path)
    if stored is not None:
        return stored
    stage = derive_flagged(spark, tables_dir, lexicon)
    return spark.read.parquet(session.store_version(spark, path, lambda p: stage.write.parquet(p)))


def load_staged_reviews(spark: SparkSession, tables_dir: str, *, stage_dir: str | None = None) -> DataFrame:
    """Return the flagged stage: read it when stored, else derive and store it for the next call."""
    return build_flagged_stage(spark, tables_dir, stage_dir=stage_dir)


def stage_csv_roundtrip(spark: SparkSession, tables_dir: str, *, output: str | None = None) -> DataFrame:
    """Write the flagged stage as a headed CSV folder and read it back unchanged.

    A later run with the same ``output`` replaces the earlier one as its current version.
    """
    from reviewlens.sources import files

    stage = derive_flagged(spark, tables_dir)
    path = output or session.run_path(spark, "flagged_csv")
    written = session.store_version(spark, path, lambda p: files.write_csv_stage(stage, p))
    return files.read_csv_stage(spark, written, stage.schema)


def drop_incomplete_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of rows in, rows missing text or label, rows dropped and rows out."""
    return prepare.incomplete_counts(TB.read_table(spark, tables_dir, TB.HOSPITAL_REVIEWS))


def binarise_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw sentiment value with its 0/1 label and row count."""
    return prepare.sentiment_values(TB.read_table(spark, tables_dir, TB.HOSPITAL_REVIEWS))


def coerce_label_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export labels parsed as whole numbers; lines with other labels dropped."""
    return prepare.coerce_export_labels(TB.read_table(spark, tables_dir, TB.FEEDBACK_EXPORT), on_invalid="drop")


def coerce_label_zero(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export labels truncated to integers; unparseable labels become 0."""
    return prepare.coerce_export_labels(TB.read_table(spark, tables_dir, TB.FEEDBACK_EXPORT), on_invalid="zero")


def coerce_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export ratings parsed to numbers, with the fill-with-3-and-truncate variant."""
    return prepare.coerce_export_ratings(TB.read_table(spark, tables_dir, TB.FEEDBACK_EXPORT))


def dedupe_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per group of raw reviews equal in every content column, with the copy count."""
    raw = TB.read_table(spark, tables_dir, TB.HOSPITAL_REVIEWS)
    content = [c for c in raw.columns if c != C.ID_COL]
    return prepare.dedupe_content(raw, content, id_col=C.ID_COL, count_col="n_copies")


def filter_flagged(spark: SparkSession, tables_dir: str, category: str = "any") -> DataFrame:
    """Reviews flagged in one category (or any), with id, label and hospital."""
    flagged = build_flagged_stage(spark, tables_dir)
    return signals.filter_flagged(flagged, category).select(C.ID_COL, C.LABEL_COL, C.HOSPITAL_COL)


def explain_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evidence rows of every default keyword found in each validated review."""
    return signals.explain_flags(TB.validated_reviews(spark, tables_dir))


def mismatch_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews whose label contradicts their flags, typed A or B."""
    return signals.mismatch_cases(build_flagged_stage(spark, tables_dir)).select(
        C.ID_COL, C.LABEL_COL, C.ANY_FLAG, C.HOSPITAL_COL, "mismatch_type"
    )


def lexicon_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyword-rule predictions for every flagged review."""
    return signals.lexicon_predict(build_flagged_stage(spark, tables_dir)).select(C.ID_COL, C.LABEL_COL, "y_pred")


def concern_flags_custom_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flags of every review against every analyst keyword list and category."""
    v = TB.validated_reviews(spark, tables_dir)
    lex = TB.read_table(spark, tables_dir, TB.CONCERN_LEXICONS)
    return signals.custom_lexicon_flags(v, lex)


# ---------------------------------------------------------------- reference SQL

INGEST_LIBRARY_REVIEWS_SQL = _V
BUILD_FLAGGED_STAGE_SQL = _F
LOAD_STAGED_REVIEWS_SQL = _F
STAGE_CSV_ROUNDTRIP_SQL = _F
INGEST_FEEDBACK_EXPORT_SQL = _EXPORT_STAGE_SQL

DROP_INCOMPLETE_REVIEWS_SQL = f"""
SELECT n_in, n_missing_text, n_missing_sentiment, n_dropped, n_in - n_dropped AS n_out
FROM (SELECT CAST(count(*) AS BIGINT) AS n_in,
             CAST(count(*) FILTER (WHERE {sql_missing('review_text')}) AS BIGINT) AS n_missing_text,
             CAST(count(*) FILTER (WHERE {sql_missing('sentiment')}) AS BIGINT) AS n_missing_sentiment,
             CAST(count(*) FILTER (WHERE {sql_missing('review_text')} OR {sql_missing('sentiment')}) AS BIGINT) AS n_dropped
      FROM hospital_reviews)
"""

BINARISE_SENTIMENT_SQL = f"""
SELECT sentiment, {sql_label('sentiment')} AS label, CAST(count(*) AS BIGINT) AS n
FROM hospital_reviews WHERE sentiment IS NOT NULL GROUP BY sentiment
"""

COERCE_LABEL_DROP_SQL = f"""
SELECT export_row, label FROM (
  SELECT export_row, CASE WHEN n = floor(n) THEN TRY_CAST(TRY_CAST(n AS BIGINT) AS INTEGER) END AS label
  FROM (SELECT export_row, {sql_number('sentiment_label')} AS n FROM feedback_export))
WHERE label IS NOT NULL
"""

COERCE_LABEL_ZERO_SQL = f"""
SELECT export_row, CAST(coalesce(TRY_CAST(trunc(n) AS INTEGER), 0) AS INTEGER) AS label
FROM (SELECT export_row, {sql_number('sentiment_label')} AS n FROM feedback_export)
"""

COERCE_RATING_SQL = f"""
SELECT export_row, rating, CAST(trunc(coalesce(rating, 3.0)) AS INTEGER) AS rating_filled
FROM (SELECT export_row, {sql_number('ratings')} AS rating FROM feedback_export)
"""

DEDUPE_REVIEWS_SQL = """
SELECT min(review_id) AS review_id, review_text, sentiment, hospital_name, rating, review_date,
       CAST(count(*) AS BIGINT) AS n_copies
FROM hospital_reviews GROUP BY review_text, sentiment, hospital_name, rating, review_date
"""

FILTER_FLAGGED_SQL = f"SELECT review_id, label, hospital_name FROM ({_F}) WHERE flag_any_concern = 1"

MISMATCH_CASES_SQL = f"""
SELECT review_id, label, flag_any_concern, hospital_name,
       CASE WHEN label = 1 THEN 'A: positive_label+concern_flags' ELSE 'B: negative_label+no_flags' END AS mismatch_type
FROM ({_F}) WHERE (label = 1 AND flag_any_concern = 1) OR (label = 0 AND flag_any_concern = 0)
"""

LEXICON_PREDICT_SQL = f"SELECT review_id, label, CAST(flag_any_concern = 0 AS INTEGER) AS y_pred FROM ({_F})"

EXPLAIN_FLAGS_SQL = f"""
SELECT v.review_id, k.category, k.position, k.keyword
FROM ({_V}) v JOIN (VALUES {', '.join(f"({_sql_str(c)}, {i + 1}, {_sql_str(k)})" for c, kws in _LEX.items() for i, k in enumerate(kws))})
     AS k(category, position, keyword)
  ON contains(lower(coalesce(v.review_text, '')), k.keyword)
"""

CONCERN_FLAGS_CUSTOM_LEXICON_SQL = f"""
WITH kw AS (SELECT DISTINCT lexicon_name, category, lower(keyword) AS keyword FROM concern_lexicons WHERE keyword <> ''),
     pairs AS (SELECT DISTINCT lexicon_name, category FROM concern_lexicons),
     v AS (SELECT review_id, lower(coalesce(review_text, '')) AS t FROM ({_V}))
SELECT v.review_id, p.lexicon_name, p.category,
       CAST(count(kw.keyword) > 0 AS INTEGER) AS flag, CAST(count(kw.keyword) AS INTEGER) AS n_matched
FROM v CROSS JOIN pairs p
LEFT JOIN kw ON kw.lexicon_name = p.lexicon_name AND kw.category = p.category AND contains(v.t, kw.keyword)
GROUP BY v.review_id, p.lexicon_name, p.category
"""
