"""Concern lexicons and the column expressions that apply them.

A lexicon is an ordered mapping of category to ordered keywords. Keywords
match as substrings of the lower-cased text, with no word boundaries, so
``late`` matches ``chocolate``. Keywords are lower-cased when the lexicon is
built (an upper-case keyword could never match lower-cased text), empty ones
are rejected and repeats within a category are kept once.

Flags are a plain OR of ``contains`` tests, which stays inside generated code.
Explanations use ``array_compact`` over ``when`` expressions; they are built
independently of flags so that flag jobs never leave code generation.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.config import DEFAULT_LEXICON


@dataclass(frozen=True)
class Lexicon:
    """Immutable, ordered category -> keywords mapping."""

    categories: tuple[tuple[str, tuple[str, ...]], ...]

    @classmethod
    def of(cls, mapping: Mapping[str, Iterable[str]], *, allow_empty: bool = False) -> Lexicon:
        cats = []
        for category, keywords in mapping.items():
            seen: list[str] = []
            for kw in keywords:
                k = kw.lower()
                if k == "":
                    if allow_empty:
                        continue
                    raise ValueError(f"empty keyword in category {category!r}")
                if k not in seen:
                    seen.append(k)
            cats.append((category, tuple(seen)))
        return cls(tuple(cats))

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.categories]

    def keywords(self, category: str) -> tuple[str, ...]:
        return dict(self.categories)[category]

    def __len__(self) -> int:
        return sum(len(k) for _, k in self.categories)


DEFAULT = Lexicon.of(DEFAULT_LEXICON)


def resolve(lexicon: Lexicon | Mapping[str, Iterable[str]] | None) -> Lexicon:
    if lexicon is None:
        return DEFAULT
    if isinstance(lexicon, Lexicon):
        return lexicon
    return Lexicon.of(lexicon)


def lowered_text(c: str | Column) -> Column:
    """Lower-cased text with null as ''; project it once and reuse it."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.coalesce(col, F.lit("")))


def any_keyword(lowered: Column, keywords: Iterable[str]) -> Column:
    """True when any keyword is a substring of the (lower-cased) text."""
    tests = [lowered.contains(kw) for kw in keywords] or [F.lit(False)]
    while len(tests) > 1:  # joined in pairs, so that long lists don't nest deeply
        tests = [a | b for a, b in zip(tests[::2], tests[1::2])] + tests[len(tests) // 2 * 2 :]
    return tests[0]


def matched_keywords(lowered: Column, keywords: Iterable[str]) -> Column:
    """Array of the keywords found in the text, in lexicon order, each once."""
    kws = list(keywords)
    if not kws:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*[F.when(lowered.contains(k), F.lit(k)) for k in kws]))


def lexicon_table(spark, lexicon: Lexicon | None = None) -> DataFrame:
    """The lexicon as rows ``(category, category_order, position, keyword)``.

    Its size is the number of keywords, fixed by the caller, so it is safe to
    broadcast.
    """
    lex = resolve(lexicon)
    rows = [
        (cat, ci + 1, pi + 1, kw)
        for ci, (cat, kws) in enumerate(lex.categories)
        for pi, kw in enumerate(kws)
    ]
    return spark.createDataFrame(
        rows, "category string, category_order int, position int, keyword string"
    )
