"""Lenient parsing of label and rating fields as exported by spreadsheets.

Spark runs in ANSI mode, where a bad cast raises; every parse here goes
through ``try_cast`` behind a numeric pattern so bad values become null.
``try_cast`` alone would also accept forms such as ``1d`` or ``Infinity``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewlens.config import NULL_MARKERS, POSITIVE_LABELS
from reviewlens.functions.text import strip_space

# A plain decimal number with optional sign, fraction and exponent.
NUMBER_TEXT_PATTERN = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column, markers: Iterable[str] = NULL_MARKERS) -> Column:
    """True when a string value is null or exactly one of the null markers."""
    col = _c(c)
    return col.isNull() | col.isin(*list(markers))


def null_markers_to_null(c: str | Column, markers: Iterable[str] = NULL_MARKERS) -> Column:
    """The value, or null when it is a null marker."""
    col = _c(c)
    return F.when(~col.isin(*list(markers)), col)


def parse_number(c: str | Column) -> Column:
    """A string trimmed of white space and parsed as a finite double, else null.

    Callers that derive several values from one parse should project the
    result into a column once and build on that column.
    """
    text = strip_space(_c(c).cast("string"))
    num = F.when(text.rlike(NUMBER_TEXT_PATTERN), text).try_cast("double")
    return F.when(F.abs(num) < F.lit(float("inf")), num)


def finite(c: str | Column) -> Column:
    """A double column with NaN and infinities turned into null."""
    col = _c(c)
    return F.when(~F.isnan(col) & (F.abs(col) < F.lit(float("inf"))), col)


def binary_label(c: str | Column, positives: Iterable[str] = POSITIVE_LABELS) -> Column:
    """1 when the trimmed, lower-cased value is a positive word or equals 1 as a number.

    Every other value, including null, ``neutral`` and ``true``, gives 0.
    """
    text = F.lower(strip_space(_c(c).cast("string")))
    pos = text.isin(*[p.lower() for p in positives]) | (parse_number(c) == F.lit(1.0))
    return F.when(pos, 1).otherwise(0).cast("int")


def listed_label(c: str | Column, positives: Iterable[str]) -> Column:
    """1 when the trimmed, lower-cased value is one of ``positives``, else 0."""
    text = F.lower(strip_space(_c(c).cast("string")))
    return F.coalesce(text.isin(*[p.lower() for p in positives]), F.lit(False)).cast("int")


def integral_of(num: str | Column) -> Column:
    """An already parsed number as an integer when it is whole, else null."""
    n = _c(num)
    return F.when(n == F.floor(n), n).try_cast("long").try_cast("int")


def truncated_of(num: str | Column) -> Column:
    """An already parsed number truncated toward zero, or 0 when null."""
    n = _c(num)
    return F.coalesce(F.when(n >= 0, F.floor(n)).otherwise(F.ceil(n)).try_cast("int"), F.lit(0))


def integral_label(c: str | Column) -> Column:
    """The value as an integer when it parses as a finite whole number, else null."""
    return integral_of(parse_number(c))


def truncated_label(c: str | Column) -> Column:
    """The parsed number truncated toward zero, or 0 when it does not parse."""
    return truncated_of(parse_number(c))


def filled_rating(c: str | Column, fill: float = 3.0) -> Column:
    """A parsed rating with null replaced by ``fill``, truncated toward zero."""
    num = F.coalesce(_c(c), F.lit(fill))
    trunc = F.when(num >= 0, F.floor(num)).otherwise(F.ceil(num))
    return trunc.try_cast("int")


def sentiment_name(label: str | Column) -> Column:
    """'positive' for 1, 'negative' for 0, null otherwise."""
    col = _c(label)
    return F.when(col == 1, F.lit("positive")).when(col == 0, F.lit("negative"))


def number_or_text_key(raw: str | Column, num: str | Column) -> Column:
    """A grouping key that compares values as numbers when they parse.

    ``num`` is the already parsed number of ``raw``. ``'1'`` and ``'1.0'``
    share a key; unparseable values compare as text and nulls equal nulls.
    """
    n = _c(num)
    return F.struct(n.alias("num"), F.when(n.isNull(), _c(raw)).alias("text"))
