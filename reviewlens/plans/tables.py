"""Reading the input tables and the stages derived from them.

Every plan takes the folder holding the input tables. Tables are Parquet
files or folders named ``<table>.parquet``; Spark prunes columns and pushes
filters into those scans.
"""

from __future__ import annotations

import hashlib
import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from reviewlens import session
from reviewlens.functions import lexicon as L
from reviewlens.operators import prepare, signals

HOSPITAL_REVIEWS = "hospital_reviews"
FEEDBACK_EXPORT = "feedback_export"
REVIEW_FEED = "review_feed"
MODEL_SCORES = "model_scores"
CONCERN_LEXICONS = "concern_lexicons"

_PACKAGE = Path(__file__).resolve().parent.parent


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def code_digest() -> str:
    """Digest of the modules a stored stage depends on, so stages made by
    other code are never mistaken for current ones."""
    h = hashlib.sha1()
    for rel in ("config.py", "functions/lexicon.py", "functions/parse.py", "functions/text.py",
                "operators/prepare.py", "operators/signals.py"):
        h.update((_PACKAGE / rel).read_bytes())
    return h.hexdigest()[:12]


def _absolute(path: str) -> str:
    return path if "://" in path else os.path.abspath(path)


def validated_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The canonical review table V: validated, labelled, one row per id."""
    return prepare.validate_reviews(read_table(spark, tables_dir, HOSPITAL_REVIEWS))


def flagged_reviews(spark: SparkSession, tables_dir: str, lexicon: L.Lexicon | None = None) -> DataFrame:
    """V with concern flags, worked out anew.

    Telling copies apart moves the review texts and a filter on flags would test the keywords again, so reports
    read the stored stage instead (``reviews.build_flagged_stage``), which does both once.
    """
    return with_flags(read_table(spark, tables_dir, HOSPITAL_REVIEWS), lexicon)


def with_flags(raw: DataFrame, lexicon: L.Lexicon | None = None) -> DataFrame:
    """Raw scraped reviews, validated and flagged, one row per id."""
    rows = prepare.validate_reviews(raw, dedupe=False)
    return prepare.dedupe_by_id(signals.concern_flags(rows, lexicon=lexicon))


def export_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned stage of the feedback export."""
    return prepare.clean_export(read_table(spark, tables_dir, FEEDBACK_EXPORT))


def labelled_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export rows with a 0/1 label: the documents of the sentiment model."""
    from pyspark.sql import functions as F

    return export_stage(spark, tables_dir).filter(F.col("sentiment_label").isin(0, 1))


def source_version(spark: SparkSession, tables_dir: str, table: str) -> str:
    """The table's path with a digest of its files' names, sizes and times, so that results stored
    for one version are not taken for those of another."""
    from pyspark.sql import functions as F

    path = table_path(tables_dir, table)
    files = spark.read.format("binaryFile").load(path).select("path", "length", "modificationTime")  # lists files, reads none
    digest = files.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()[0]
    return f"{_absolute(path)}@{digest}"


def flagged_stage_path(spark: SparkSession, tables_dir: str, lexicon: L.Lexicon | None = None) -> str:
    lex = L.resolve(lexicon)
    return session.stage_path(
        spark, "flagged", source_version(spark, tables_dir, HOSPITAL_REVIEWS), lex.categories, code_digest()
    )


def read_stage(spark: SparkSession, path: str, required: tuple[str, ...] = ("review_text",)) -> DataFrame | None:
    """The current version of a stored stage, or None when there is none or it lacks a required column."""
    folder = session.current_version(spark, path)
    stage = folder and spark.read.parquet(folder)
    return stage if stage and all(c in stage.columns for c in required) else None


# ---------------------------------------------------------------- reference SQL
#
# DuckDB SQL stating what the jobs compute, over views named as the tables.
# Tests run it next to the Spark jobs. Regex classes are spelled out because
# DuckDB's ``\s`` is ASCII white space while the jobs use Unicode white space.

_WS = r"\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"


def _sql_str(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def sql_missing(expr: str) -> str:
    """SQL: the value is null or an exact null marker."""
    from reviewlens.config import NULL_MARKERS

    return f"({expr} IS NULL OR {expr} IN ({', '.join(_sql_str(m) for m in NULL_MARKERS)}))"


def sql_trim(expr: str) -> str:
    return f"regexp_replace({expr}, '^[{_WS}]+|[{_WS}]+$', '', 'g')"


def sql_number(expr: str) -> str:
    """SQL: the trimmed value as a finite double, else null."""
    t = sql_trim(f"CAST({expr} AS VARCHAR)")
    num = (
        f"(CASE WHEN regexp_matches({t}, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
        f"THEN TRY_CAST({t} AS DOUBLE) END)"
    )
    return f"(CASE WHEN isfinite({num}) THEN {num} END)"


def sql_label(expr: str) -> str:
    """SQL: the 0/1 label of a free-form sentiment value."""
    t = sql_trim(f"CAST({expr} AS VARCHAR)")
    return f"(CASE WHEN lower({t}) IN ('positive', 'pos', '1') OR {sql_number(expr)} = 1 THEN 1 ELSE 0 END)::INTEGER"


def sql_flags(text_expr: str = "review_text") -> str:
    """SQL select-list of the five flag columns over ``text_expr``."""
    from reviewlens.config import DEFAULT_LEXICON

    t = f"lower(coalesce({text_expr}, ''))"
    conds = {cat: "(" + " OR ".join(f"contains({t}, {_sql_str(k)})" for k in kws) + ")" for cat, kws in DEFAULT_LEXICON.items()}
    cols = [f"CAST({c} AS INTEGER) AS flag_{cat}" for cat, c in conds.items()]
    cols.append("CAST(" + " OR ".join(conds.values()) + " AS INTEGER) AS flag_any_concern")
    return ",\n       ".join(cols)


VALIDATED_REVIEWS_SQL = f"""
SELECT DISTINCT review_id, review_text, {sql_label('sentiment')} AS label, hospital_name,
       CASE WHEN isfinite(rating) THEN rating END AS rating, review_date
FROM hospital_reviews
WHERE NOT {sql_missing('review_text')} AND NOT {sql_missing('sentiment')}
"""

FLAGGED_REVIEWS_SQL = f"""
SELECT review_id, review_text, label, hospital_name, rating, review_date,
       {sql_flags()}
FROM ({VALIDATED_REVIEWS_SQL})
"""

_EXPORT_PARSED_SQL = f"""
SELECT export_row, feedback, sentiment_label, ratings,
       {sql_number('sentiment_label')} AS ln, {sql_number('ratings')} AS rn
FROM (SELECT export_row,
             CASE WHEN NOT {sql_missing('feedback')} THEN feedback END AS feedback,
             CASE WHEN NOT {sql_missing('sentiment_label')} THEN sentiment_label END AS sentiment_label,
             CASE WHEN NOT {sql_missing('ratings')} THEN ratings END AS ratings
      FROM feedback_export)
"""

EXPORT_STAGE_SQL = f"""
SELECT export_row, review_text, sentiment_label, rating,
       CASE sentiment_label WHEN 1 THEN 'positive' WHEN 0 THEN 'negative' END AS sentiment,
       CAST(coalesce(length(review_text), 0) AS INTEGER) AS char_len,
       CAST(len(regexp_extract_all(coalesce(review_text, ''), '[^{_WS}]+')) AS INTEGER) AS word_count
FROM (
  SELECT min(export_row) AS export_row, feedback AS review_text,
         CASE WHEN ln = floor(ln) THEN TRY_CAST(TRY_CAST(ln AS BIGINT) AS INTEGER) END AS sentiment_label,
         rn AS rating
  FROM ({_EXPORT_PARSED_SQL})
  GROUP BY feedback, ln, CASE WHEN ln IS NULL THEN sentiment_label END, rn, CASE WHEN rn IS NULL THEN ratings END
)
WHERE review_text IS NOT NULL AND sentiment_label IS NOT NULL
"""
