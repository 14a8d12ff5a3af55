"""Validation, coercion and deduplication of raw review tables.

Two raw shapes arrive: scraped library reviews (``review_text``, ``sentiment``,
``hospital_name``, ``rating``, ``review_date``) and spreadsheet exports
(``Feedback``, ``Sentiment Label``, ``Ratings`` plus unnamed columns). Both are
brought to columns named as in :mod:`reviewlens.config`.

All functions are ``DataFrame -> DataFrame`` and compose with
``DataFrame.transform``. Schema checks happen while the plan is built, before
any row is read.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens import config as C
from reviewlens.functions import parse as P
from reviewlens.functions import text as T

REQUIRED_REVIEW_COLUMNS = (C.TEXT_COL, C.RAW_SENTIMENT_COL, C.HOSPITAL_COL)


def validate_schema(df: DataFrame, required: Sequence[str] = REQUIRED_REVIEW_COLUMNS) -> DataFrame:
    """Fail before reading any row when a required column is absent."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise KeyError(f"the review table lacks {missing}; it has {df.columns}")
    return df


def missing_value(c: str | Column) -> Column:
    """True when a text value is null or a null marker."""
    return P.is_missing(c)


def drop_incomplete(
    df: DataFrame,
    subset: Sequence[str] = (C.TEXT_COL, C.RAW_SENTIMENT_COL),
) -> DataFrame:
    """Drop rows whose text or label is missing (null or a null marker).

    Blank text that is not a marker, such as ``'   '``, stays.
    """
    cond = F.lit(False)
    for c in subset:
        cond = cond | missing_value(c)
    return df.filter(~cond)


def incomplete_counts(df: DataFrame, text_col: str = C.TEXT_COL, label_col: str = C.RAW_SENTIMENT_COL) -> DataFrame:
    """One row: rows in, rows missing text, missing label, dropped and out."""
    mt = missing_value(text_col)
    ms = missing_value(label_col)
    return df.agg(
        F.count(F.lit(1)).alias("n_in"),
        F.count_if(mt).alias("n_missing_text"),
        F.count_if(ms).alias("n_missing_sentiment"),
        F.count_if(mt | ms).alias("n_dropped"),
    ).withColumn("n_out", F.col("n_in") - F.col("n_dropped"))


def binarise_sentiment(df: DataFrame, source: str = C.RAW_SENTIMENT_COL, target: str = C.LABEL_COL) -> DataFrame:
    """Add a 0/1 label: 1 for positive words or a value numerically equal to 1."""
    return df.withColumn(target, P.binary_label(source))


def coerce_rating(df: DataFrame, col: str = C.RATING_COL, *, fill: float | None = None) -> DataFrame:
    """Parse a rating to a finite double (bad values and NaN become null).

    With ``fill``, also add ``<col>_filled``: nulls replaced by ``fill`` and
    truncated toward zero to an integer.
    """
    dtype = dict(df.dtypes).get(col)
    parsed = P.finite(F.col(col)) if dtype in ("double", "float") else P.parse_number(F.col(col))
    out = df.withColumn(col, parsed.cast("double"))
    if fill is not None:
        out = out.withColumn(f"{col}_filled", P.filled_rating(col, fill))
    return out


def coerce_label(df: DataFrame, source: str, target: str = C.LABEL_COL, *, on_invalid: str = "drop") -> DataFrame:
    """Parse a numeric label.

    ``on_invalid="drop"`` keeps rows whose label is a finite whole number and
    drops the rest; ``"zero"`` truncates parseable values toward zero and turns
    anything else into 0.
    """
    parsed = df.withColumn("__num", P.parse_number(source))
    if on_invalid == "drop":
        return parsed.withColumn(target, P.integral_of("__num")).filter(F.col(target).isNotNull()).drop("__num")
    if on_invalid == "zero":
        return parsed.withColumn(target, P.truncated_of("__num")).drop("__num")
    raise ValueError(f"on_invalid must be 'drop' or 'zero', not {on_invalid!r}")


def name_sentiment(df: DataFrame, label: str = "sentiment_label", target: str = "sentiment") -> DataFrame:
    """Add 'positive' for label 1, 'negative' for 0, null otherwise."""
    return df.withColumn(target, P.sentiment_name(label))


def dedupe_by_id(df: DataFrame, id_col: str = C.ID_COL) -> DataFrame:
    """One row per id, for tables whose rows sharing an id are exact copies.

    A table without the id column stays as it is, and so do rows without an id.
    """
    if id_col not in df.columns:
        return df
    own = F.when(F.col(id_col).isNull(), F.monotonically_increasing_id())
    return df.withColumn("__own", own).distinct().drop("__own")


def dedupe_content(
    df: DataFrame,
    content: Sequence[str],
    *,
    id_col: str,
    count_col: str | None = None,
    keys: dict[str, Column] | None = None,
) -> DataFrame:
    """Keep the row with the smallest id of each group equal in ``content``.

    Nulls equal nulls and NaN equals NaN (Spark's grouping does both). ``keys``
    may replace a content column by a derived comparison key, e.g. to compare
    labels numerically. Columns that are keys themselves are taken from the
    key, so a text is shuffled once. The aggregate is partial on the map side, so
    a group of many copies never travels as a whole. Each other column is
    aggregated by itself: one that the caller drops costs nothing, and if only
    numbers are left, rows are hashed instead of sorted by their texts.
    """
    keys = keys or {}
    group_cols = [keys.get(c, F.col(c)).alias(f"__k{i}") for i, c in enumerate(content)]
    from_key = {c: F.col(f"__k{i}").alias(c) for i, c in enumerate(content) if c not in keys}
    others = [c for c in df.columns if c != id_col and c not in from_key]
    agg = [F.min(id_col).alias(id_col), *[F.min_by(c, id_col).alias(c) for c in others]]
    if count_col:
        agg.append(F.count(F.lit(1)).alias(count_col))
    out = df.groupBy(*group_cols).agg(*agg)
    return out.select(*[from_key.get(c, F.col(c)) for c in df.columns], *([count_col] if count_col else []))


def standardise_export_columns(
    df: DataFrame,
    renames: dict[str, str] | None = None,
) -> DataFrame:
    """Trim headers, rename the export's columns and drop unnamed ones.

    Columns whose trimmed header is blank or ``Unnamed`` with at most a number
    behind it, as spreadsheet exports write blank headers, are dropped whatever
    they hold.
    """
    renames = renames or {"Feedback": C.TEXT_COL, "Sentiment Label": "sentiment_label", "Ratings": C.RATING_COL}
    cols = []
    for name in df.columns:
        trimmed = name.strip()
        if trimmed == "" or re.fullmatch(r"unnamed[ :_]*\d*", trimmed, re.IGNORECASE):
            continue
        cols.append(F.col(f"`{name}`").alias(renames.get(trimmed, trimmed)))
    return df.select(*cols)


def validate_reviews(
    raw: DataFrame,
    *,
    id_col: str = C.ID_COL,
    dedupe: bool = True,
) -> DataFrame:
    """Scraped reviews to the canonical table: required columns, complete rows,
    a binary label, a finite rating and one row per review id. Without an id
    column every complete row stays.
    """
    validate_schema(raw)
    df = drop_incomplete(raw)
    cols = [
        *([F.col(id_col)] if id_col in raw.columns else []),
        F.col(C.TEXT_COL),
        P.binary_label(C.RAW_SENTIMENT_COL).alias(C.LABEL_COL),
        F.col(C.HOSPITAL_COL),
    ]
    if C.RATING_COL in raw.columns:
        rtype = dict(raw.dtypes)[C.RATING_COL]
        rating = P.finite(C.RATING_COL) if rtype in ("double", "float") else P.parse_number(C.RATING_COL)
        cols.append(rating.cast("double").alias(C.RATING_COL))
    else:
        cols.append(F.lit(None).cast("double").alias(C.RATING_COL))
    if C.DATE_COL in raw.columns:
        cols.append(F.col(C.DATE_COL).cast("string").alias(C.DATE_COL))
    else:
        cols.append(F.lit(None).cast("string").alias(C.DATE_COL))
    out = df.select(*cols)
    return dedupe_by_id(out, id_col) if dedupe else out


EXPORT_CONTENT = ("feedback", "sentiment_label", "ratings")


def _export_parsed(raw: DataFrame, id_col: str) -> DataFrame:
    """Export lines with null markers removed and label and rating parsed once."""
    text, label, rating = EXPORT_CONTENT
    df = raw.select(
        F.col(id_col),
        P.null_markers_to_null(text).alias(text),
        P.null_markers_to_null(label).alias(label),
        P.null_markers_to_null(rating).alias(rating),
    )
    return df.select("*", P.parse_number(label).alias("__ln"), P.parse_number(rating).alias("__rn"))


def clean_export(raw: DataFrame, *, id_col: str = "export_row") -> DataFrame:
    """Spreadsheet export to the cleaned stage.

    Standard columns, null markers to null, repeated lines removed (labels and
    ratings compared as numbers when they parse; the smallest row number
    stays), missing feedback dropped, label parsed as a whole number (else the
    line is dropped), rating parsed, sentiment named and length features added.
    """
    text, label, rating = EXPORT_CONTENT
    df = _export_parsed(raw, id_col)
    df = dedupe_content(
        df,
        [text, label, rating],
        id_col=id_col,
        keys={label: P.number_or_text_key(label, "__ln"), rating: P.number_or_text_key(rating, "__rn")},
    )
    df = df.filter(F.col(text).isNotNull()).select(
        F.col(id_col),
        F.col(text).alias(C.TEXT_COL),
        P.integral_of("__ln").alias("sentiment_label"),
        F.col("__rn").alias(C.RATING_COL),
    ).filter(F.col("sentiment_label").isNotNull())
    return df.select(
        id_col,
        C.TEXT_COL,
        "sentiment_label",
        C.RATING_COL,
        P.sentiment_name("sentiment_label").alias("sentiment"),
        T.char_len(C.TEXT_COL).alias("char_len"),
        T.word_count(C.TEXT_COL).alias("word_count"),
    )


def export_cleaning_counts(raw: DataFrame, *, id_col: str = "export_row") -> DataFrame:
    """One row: lines in, repeated lines, lines dropped for missing feedback or a bad label, lines out."""
    text, label, rating = EXPORT_CONTENT
    df = _export_parsed(raw, id_col)
    groups = df.groupBy(
        F.col(text), P.number_or_text_key(label, "__ln").alias("lk"), P.number_or_text_key(rating, "__rn").alias("rk")
    ).agg(F.count(F.lit(1)).alias("n"))
    bad_label = P.integral_of(F.col("lk.num")).isNull()
    return groups.agg(
        F.sum("n").alias("n_in"),
        F.sum(F.col("n") - 1).alias("n_repeats"),
        F.count_if(F.col(text).isNull()).alias("n_missing_text"),
        F.count_if(F.col(text).isNotNull() & bad_label).alias("n_bad_label"),
    ).select(
        F.col("n_in").cast("long"),
        F.col("n_repeats").cast("long"),
        F.col("n_missing_text").cast("long"),
        F.col("n_bad_label").cast("long"),
        (F.col("n_in") - F.col("n_repeats") - F.col("n_missing_text") - F.col("n_bad_label")).cast("long").alias("n_out"),
    )


def coerce_export_labels(raw: DataFrame, *, on_invalid: str, id_col: str = "export_row") -> DataFrame:
    """Per export line, the label parsed as in :func:`coerce_label`."""
    return coerce_label(raw.select(id_col, "sentiment_label"), "sentiment_label", on_invalid=on_invalid).select(
        id_col, C.LABEL_COL
    )


def coerce_export_ratings(raw: DataFrame, *, id_col: str = "export_row", fill: float = 3.0) -> DataFrame:
    """Per export line, the parsed rating and the fill-and-truncate variant."""
    df = raw.select(F.col(id_col), P.parse_number("ratings").alias(C.RATING_COL))
    return df.withColumn("rating_filled", P.filled_rating(C.RATING_COL, fill))


def sentiment_values(raw: DataFrame, source: str = C.RAW_SENTIMENT_COL) -> DataFrame:
    """Each distinct non-null raw sentiment value with its label and row count."""
    return (
        raw.filter(F.col(source).isNotNull())
        .groupBy(source)
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.col(source).alias("sentiment"), P.binary_label(source).alias(C.LABEL_COL), "n")
    )


def columns_present(df: DataFrame, cols: Iterable[str]) -> bool:
    return all(c in df.columns for c in cols)
