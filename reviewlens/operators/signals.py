"""Keyword concern signals: flags, their evidence, mismatches and the keyword rule.

Flags are computed from the lower-cased text, projected once, so every
category's OR of ``contains`` tests reuses it. No Python runs per row.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens import config as C
from reviewlens.functions import lexicon as L
from reviewlens.functions import text as T

_LOWER = "__lowered"


def concern_flags(
    df: DataFrame,
    *,
    text_col: str = C.TEXT_COL,
    lexicon: L.Lexicon | Mapping[str, Iterable[str]] | None = None,
    include_any: bool = True,
) -> DataFrame:
    """Add ``flag_<category>`` (0/1) per category and ``flag_any_concern``.

    A flag is 1 when any keyword of the category is a substring of the
    lower-cased text; null text gives 0.
    """
    lex = L.resolve(lexicon)
    low = F.col(_LOWER)
    flags = {C.flag_col(cat): L.any_keyword(low, kws).cast("int") for cat, kws in lex.categories}
    out = df.withColumn(_LOWER, L.lowered_text(text_col)).withColumns(flags).drop(_LOWER)
    return out.withColumn(C.ANY_FLAG, F.greatest(F.lit(0), F.lit(0), *flags)) if include_any else out


def trigger_columns(
    df: DataFrame,
    *,
    text_col: str = C.TEXT_COL,
    lexicon: L.Lexicon | Mapping[str, Iterable[str]] | None = None,
) -> DataFrame:
    """Add one array column per category listing its matched keywords in lexicon order."""
    lex = L.resolve(lexicon)
    low = F.col(_LOWER)
    arrays = {cat: L.matched_keywords(low, kws) for cat, kws in lex.categories}
    return df.withColumn(_LOWER, L.lowered_text(text_col)).withColumns(arrays).drop(_LOWER)


def explain_flags(
    df: DataFrame,
    *,
    id_col: str = C.ID_COL,
    text_col: str = C.TEXT_COL,
    lexicon: L.Lexicon | Mapping[str, Iterable[str]] | None = None,
) -> DataFrame:
    """Evidence rows ``(id, category, position, keyword)`` for every keyword found.

    Each (review, category) pair has rows exactly when its flag is set. The
    lexicon is a small literal, so this is one projection and one generator
    per row; no join is needed.
    """
    lex = L.resolve(lexicon)
    low = F.col(_LOWER)
    entries = []
    for cat, kws in lex.categories:
        for pos, kw in enumerate(kws, start=1):
            entries.append(
                F.when(low.contains(kw), F.struct(F.lit(cat).alias("category"), F.lit(pos).alias("position"), F.lit(kw).alias("keyword")))
            )
    found = F.array_compact(F.array(*entries))
    return (
        df.select(F.col(id_col), L.lowered_text(text_col).alias(_LOWER))
        .select(F.col(id_col), F.explode(found).alias("e"))
        .select(id_col, "e.category", "e.position", "e.keyword")
    )


def all_triggers(
    df: DataFrame,
    *,
    text_col: str = C.TEXT_COL,
    lexicon: L.Lexicon | Mapping[str, Iterable[str]] | None = None,
    target: str = "triggers",
) -> DataFrame:
    """Add one array of every matched keyword, by category in lexicon order then position."""
    lex = L.resolve(lexicon)
    low = F.col(_LOWER)
    found = F.array_compact(F.array(*[F.when(low.contains(kw), F.lit(kw)) for _, kws in lex.categories for kw in kws]))
    return df.withColumn(_LOWER, L.lowered_text(text_col)).withColumn(target, found).drop(_LOWER)


def mismatch_type(label_col: str = C.LABEL_COL, any_col: str = C.ANY_FLAG):
    """'A: ...' for a positive label with concerns, 'B: ...' for a negative one without."""
    return (
        F.when((F.col(label_col) == 1) & (F.col(any_col) == 1), F.lit(C.MISMATCH_A))
        .when((F.col(label_col) == 0) & (F.col(any_col) == 0), F.lit(C.MISMATCH_B))
    )


def mismatch_cases(flagged: DataFrame, *, label_col: str = C.LABEL_COL) -> DataFrame:
    """Rows whose label contradicts their flags, with ``mismatch_type``."""
    return flagged.withColumn("mismatch_type", mismatch_type(label_col)).filter(F.col("mismatch_type").isNotNull())


def correct_labels(flagged: DataFrame, checked: DataFrame, *, id_col: str = C.ID_COL, label_col: str = C.LABEL_COL) -> DataFrame:
    """The flagged reviews with human-checked labels in place of their own.

    ``checked`` has one label per id; ids that the reviews lack are ignored. ``label_before`` keeps the label from
    before any correction, so correcting twice changes nothing.
    """
    first = F.col("label_before") if "label_before" in flagged.columns else F.col(label_col)
    rows = flagged.withColumn("label_before", first)
    new = checked.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_checked"))
    joined = rows.join(new, F.col(id_col) == F.col("_id"), "left")
    return joined.withColumn(label_col, F.coalesce("_checked", label_col)).drop("_id", "_checked")


def lexicon_predict(flagged: DataFrame, *, any_col: str = C.ANY_FLAG, target: str = "y_pred") -> DataFrame:
    """Keyword rule: predict positive (1) exactly when nothing is flagged."""
    return flagged.withColumn(target, (F.col(any_col) == 0).cast("int"))


def filter_flagged(flagged: DataFrame, category: str = "any", *, lexicon: L.Lexicon | None = None) -> DataFrame:
    """Rows flagged in one category, or in any when ``category == 'any'``."""
    lex = L.resolve(lexicon)
    if category == "any":
        col = C.ANY_FLAG
    elif category in lex.names:
        col = C.flag_col(category)
    else:
        raise ValueError(f"unknown category {category!r}; expected 'any' or one of {lex.names}")
    return flagged.filter(F.col(col) == 1)


def prepare_lexicons(lexicons: DataFrame) -> DataFrame:
    """Analyst keyword lists as distinct ``(lexicon_name, category, keyword)``.

    Keywords are lower-cased with their spaces kept; empty keywords are
    ignored; a keyword listed twice counts once.
    """
    return (
        lexicons.select("lexicon_name", "category", F.lower(F.col("keyword")).alias("keyword"))
        .filter(F.col("keyword") != F.lit(""))
        .dropDuplicates(["lexicon_name", "category", "keyword"])
    )


def custom_lexicon_flags(
    reviews: DataFrame,
    lexicons: DataFrame,
    *,
    id_col: str = C.ID_COL,
    text_col: str = C.TEXT_COL,
) -> DataFrame:
    """Flag every review against every (lexicon, category) pair of a keyword table.

    The keyword table is configuration written by people, so it is read to the
    driver and becomes one array of keywords per pair. Each review is tested
    against the arrays where it lies, with no join and no shuffle. Every review
    gets one row per pair, with 0 when nothing matches.
    """
    words: dict[tuple[str, str], list[str]] = {
        (r["lexicon_name"], r["category"]): []
        for r in lexicons.select("lexicon_name", "category").distinct().orderBy("lexicon_name", "category").collect()
    }
    for r in prepare_lexicons(lexicons).collect():
        words[(r["lexicon_name"], r["category"])].append(r["keyword"])
    pairs = [{"lexicon_name": name, "category": cat, "keywords": sorted(kws)} for (name, cat), kws in words.items()]
    table = F.from_json(F.lit(json.dumps(pairs)), "array<struct<lexicon_name:string,category:string,keywords:array<string>>>")
    rows = reviews.select(F.col(id_col), L.lowered_text(text_col).alias(_LOWER), F.explode(table).alias("p"))
    n = F.size(F.filter("p.keywords", lambda k: F.contains(F.col(_LOWER), k)))
    return rows.select(
        id_col, "p.lexicon_name", "p.category", (n > 0).cast("int").alias("flag"), n.alias("n_matched")
    )


def triage(
    df: DataFrame,
    *,
    text_col: str = C.TEXT_COL,
    lexicon: L.Lexicon | Mapping[str, Iterable[str]] | None = None,
) -> DataFrame:
    """Skip blank texts and add per-category triggers and a ``needs_review`` verdict.

    Stateless, so the same transform serves batch reads and streams.
    """
    lex = L.resolve(lexicon)
    out = trigger_columns(df.filter(~T.is_blank(text_col)), text_col=text_col, lexicon=lex)
    need = F.lit(False)
    for cat in lex.names:
        need = need | (F.size(F.col(cat)) > 0)
    return out.withColumn("needs_review", need)


def lexicon_changes(
    reviews: DataFrame,
    lexicons: DataFrame,
    *,
    id_col: str = C.ID_COL,
    text_col: str = C.TEXT_COL,
    current: L.Lexicon | Mapping[str, Iterable[str]] | None = None,
) -> DataFrame:
    """Flag decisions that change when an analyst's keyword list replaces the current lexicon.

    One row per (lexicon_name, category, review) that exactly one of the two
    flags: ``gained`` by the analyst's list or ``lost``, with the keywords of the
    flagging side in the order of its list. A category that one side lacks flags
    nothing there. Keyword tables are written by people, so they are read to the driver.
    A keyword is looked for once in each review, however many lists have it.
    """
    old = dict(L.resolve(current).categories)
    first = lexicons.groupBy("lexicon_name", "category", F.lower("keyword").alias("keyword")).agg(F.min("position").alias("position"))
    new: dict[str, dict[str, list[str]]] = {}
    for r in first.orderBy("lexicon_name", "category", "position", "keyword").collect():
        found = new.setdefault(r["lexicon_name"], {}).setdefault(r["category"], [])
        found += [r["keyword"]] if r["keyword"] else []
    pairs = [{"lexicon_name": name, "category": cat, "new": cats.get(cat, []), "old": old.get(cat, ())}
             for name, cats in new.items() for cat in dict.fromkeys([*old, *cats])]
    table = F.from_json(F.lit(json.dumps(pairs)), "array<struct<lexicon_name:string,category:string,new:array<string>,old:array<string>>>")
    keywords = F.from_json(F.lit(json.dumps(sorted({k for p in pairs for side in ("new", "old") for k in p[side]}))), "array<string>")
    # The outer array holds the lowered text, so that it isn't lowered again for each keyword.
    matches = F.transform(F.array(L.lowered_text(text_col)), lambda text: F.filter(keywords, lambda k: F.contains(text, k)))[0]
    rows = reviews.select(id_col, matches.alias("matches")).select(id_col, "matches", F.explode(F.when(F.size("matches") > 0, table)).alias("p"))
    found = lambda side: F.array_intersect(f"p.{side}", "matches").alias(side)
    rows = rows.select("p.lexicon_name", "p.category", id_col, found("new"), found("old"))
    gained = F.size("new") > 0
    return rows.filter(gained != (F.size("old") > 0)).select(
        "lexicon_name", "category", id_col, F.when(gained, "gained").otherwise("lost").alias("change"),
        F.when(gained, F.col("new")).otherwise(F.col("old")).alias("keywords"))
