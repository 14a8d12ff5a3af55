"""Column expressions for review text: cleaning, tokens and lengths.

Everything here returns a ``Column`` built from Spark's own string and regex
functions, so it runs inside the JVM and fuses into whole-stage code generation.

Java regex character classes are ASCII unless ``(?U)`` is given, while review
text is Unicode. The patterns below are chosen so that "white space" means
Unicode white space including the information separators U+001C..U+001F and
the no-break space, and a "word character" means a letter, a digit or ``_``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A link: http://, https:// or www. up to the next white space.
URL_PATTERN = r"(?U)(?:https?://|www\.)[^\s\x1c-\x1f]+"
# A markup tag: '<', one or more characters other than '>', then '>'.
TAG_PATTERN = r"<[^>]+>"
# The 32 ASCII punctuation characters (Java's ASCII \p{Punct}).
PUNCT_PATTERN = r"\p{Punct}"
# A run of decimal digits with no letter, digit or underscore on either side.
NUMBER_PATTERN = r"(?<![\p{L}\p{N}_])\p{Nd}+(?![\p{L}\p{N}_])"
# Runs of white space, and runs of anything else.
SPACE_PATTERN = r"(?U)[\s\x1c-\x1f]+"
NON_SPACE_PATTERN = r"(?U)[^\s\x1c-\x1f]+"
# White space at either end of a value.
EDGE_SPACE_PATTERN = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"
# Classifier tokens: two or more letters, digits or underscores, any script.
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"
# Words for frequency and topic reports: three or more ASCII letters.
ASCII_WORD_PATTERN = r"[a-z]{3,}"


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: str | Column) -> Column:
    """Remove Unicode white space from both ends (``trim`` only removes spaces)."""
    return F.regexp_replace(_c(c), EDGE_SPACE_PATTERN, "")


def is_blank(c: str | Column) -> Column:
    """True when the value is null, empty or only white space."""
    col = _c(c)
    return col.isNull() | (F.regexp_replace(col, SPACE_PATTERN, "") == F.lit(""))


def clean_text(
    c: str | Column,
    *,
    lowercase: bool = True,
    urls: bool = True,
    tags: bool = True,
    punctuation: bool = True,
    numbers: bool = True,
    whitespace: bool = True,
) -> Column:
    """The six cleaning steps, in order; each can be switched off.

    1 lower-case, 2 links to a space, 3 tags to a space, 4 ASCII punctuation to
    a space, 5 standalone digit runs to a space, 6 collapse and trim white space.
    Null input gives ''.
    """
    col = F.coalesce(_c(c), F.lit(""))
    if lowercase:
        col = F.lower(col)
    if urls:
        col = F.regexp_replace(col, URL_PATTERN, " ")
    if tags:
        col = F.regexp_replace(col, TAG_PATTERN, " ")
    if punctuation:
        col = F.regexp_replace(col, PUNCT_PATTERN, " ")
    if numbers:
        col = F.regexp_replace(col, NUMBER_PATTERN, " ")
    if whitespace:
        col = strip_space(F.regexp_replace(col, SPACE_PATTERN, " "))
    return col


def drop_stopwords(tokens: Column, stopwords: Iterable[str]) -> Column:
    """Keep tokens that are not stop words and longer than one character.

    Order and repeats are kept (``array_except`` would drop repeats). ``isin`` looks
    words up in a hash set, where ``array_contains`` would compare one by one.
    """
    words = sorted(set(stopwords))
    return F.filter(tokens, lambda t: ~t.isin(words) & (F.length(t) > 1))


def split_clean(clean: Column) -> Column:
    """Tokens of an already cleaned text (single spaces); '' gives []."""
    return F.filter(F.split(clean, " "), lambda t: t != F.lit(""))


def whitespace_tokens(c: str | Column) -> Column:
    """Lower-cased maximal runs of non-white-space characters."""
    return F.regexp_extract_all(F.lower(F.coalesce(_c(c), F.lit(""))), F.lit(NON_SPACE_PATTERN), 0)


def char_len(c: str | Column) -> Column:
    """Number of Unicode code points; null gives 0."""
    return F.coalesce(F.length(_c(c)), F.lit(0)).cast("int")


def word_count(c: str | Column) -> Column:
    """Number of maximal runs of non-white-space characters; null gives 0."""
    return F.coalesce(F.regexp_count(_c(c), F.lit(NON_SPACE_PATTERN)), F.lit(0)).cast("int")


def ascii_words(c: str | Column, stopwords: Iterable[str] = ()) -> Column:
    """Runs of three or more ASCII letters of the lower-cased text, minus stop words."""
    words = F.regexp_extract_all(F.lower(F.coalesce(_c(c), F.lit(""))), F.lit(ASCII_WORD_PATTERN), 0)
    stop = sorted(set(stopwords))
    if not stop:
        return words
    return F.filter(words, lambda w: ~w.isin(stop))


def classifier_terms(c: str | Column) -> Column:
    """Classifier tokens of the lower-cased raw text."""
    return F.regexp_extract_all(F.lower(F.coalesce(_c(c), F.lit(""))), F.lit(TERM_PATTERN), 0)


def with_bigrams(tokens: Column) -> Column:
    """Tokens followed by each pair of adjacent tokens joined by one space.

    ``zip_with`` evaluates each array argument once; pass a column reference
    so the tokens are not recomputed.
    """
    pairs = F.zip_with(
        tokens,
        F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(1))),
        lambda a, b: F.when(b.isNotNull(), F.concat(a, F.lit(" "), b)),
    )
    return F.concat(tokens, F.filter(pairs, lambda p: p.isNotNull()))


def excerpt(c: str | Column, n: int) -> Column:
    """The first ``n`` code points of a text (null stays null)."""
    return F.substring(_c(c), 1, n)
