"""Top-k reports and repeatable audit samples.

Top-k uses ``orderBy(...).limit(k)`` (each task keeps its own k before the
merge) or a ranking window with a ``row_number() <= k`` filter, which Spark
turns into a per-task group limit ahead of the shuffle. Samples order rows by
a seeded hash of the id, so the same seed and data always give the same rows
and exactly ``min(n, rows)`` of them.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens import config as C
from reviewlens.functions import lexicon as L
from reviewlens.functions import text as T
from reviewlens.operators import signals as S
from reviewlens.operators.rates import _stack, pct, with_rank

LexiconLike = L.Lexicon | Mapping[str, Iterable[str]] | None


def seeded_order(id_col: str, seed: int):
    """Sort keys giving a repeatable pseudo-random order of rows."""
    return [F.xxhash64(F.lit(seed), F.col(id_col)), F.col(id_col)]


def seeded_sample(df: DataFrame, n: int, seed: int, *, id_col: str = C.ID_COL) -> DataFrame:
    """Exactly ``min(n, rows)`` rows, the same ones for the same seed and data."""
    return df.orderBy(*seeded_order(id_col, seed)).limit(n)


def sample_flagged(
    flagged: DataFrame,
    category: str = "any",
    n: int = 5,
    seed: int = 42,
    excerpt_len: int = 200,
    *,
    id_col: str = C.ID_COL,
    lexicon: LexiconLike = None,
) -> DataFrame:
    """An audit sample of flagged reviews with all triggers and an excerpt."""
    lex = L.resolve(lexicon)
    rows = seeded_sample(S.filter_flagged(flagged, category, lexicon=lex), n, seed, id_col=id_col)
    with_trig = S.all_triggers(rows, lexicon=lex)
    return with_trig.select(
        id_col, C.LABEL_COL, C.ANY_FLAG, "triggers", T.excerpt(C.TEXT_COL, excerpt_len).alias("excerpt")
    )


def sample_mismatches(
    flagged: DataFrame,
    kind: str = "A",
    n: int = 3,
    seed: int = 1,
    excerpt_len: int = 250,
    *,
    id_col: str = C.ID_COL,
    lexicon: LexiconLike = None,
) -> DataFrame:
    """A repeatable sample of type A or type B mismatches with triggers and excerpts."""
    types = {"A": C.MISMATCH_A, "B": C.MISMATCH_B}
    if kind not in types:
        raise ValueError(f"mismatch type must be 'A' or 'B', not {kind!r}")
    cases = S.mismatch_cases(flagged).filter(F.col("mismatch_type") == types[kind])
    rows = seeded_sample(cases, n, seed, id_col=id_col)
    with_trig = S.all_triggers(rows, lexicon=lexicon)
    return with_trig.select(
        id_col, C.LABEL_COL, "mismatch_type", "triggers", T.excerpt(C.TEXT_COL, excerpt_len).alias("excerpt")
    )


def top_words(
    stage: DataFrame,
    n: int = 20,
    *,
    text_col: str = C.TEXT_COL,
    group_col: str = "sentiment",
    groups: Iterable[str] = ("positive", "negative"),
    stopwords: Iterable[str] = C.FREQUENCY_STOPWORDS,
) -> DataFrame:
    """The ``n`` most frequent words (occurrences) per group, ties by word."""
    words = (
        stage.filter(F.col(group_col).isin(*list(groups)))
        .select(group_col, F.explode(T.ascii_words(text_col, stopwords)).alias("word"))
        .groupBy(group_col, "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy(group_col).orderBy(F.col("n").desc(), F.col("word").asc())
    return (
        words.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= n)
        .select(group_col, "rank", "word", "n")
    )


def top_keywords(
    reviews: DataFrame,
    n: int = 12,
    *,
    text_col: str = C.TEXT_COL,
    lexicon: LexiconLike = None,
) -> DataFrame:
    """The ``n`` keywords found in the most reviews (each review once per keyword).

    One pass with one counter per keyword; no row is exploded or shuffled.
    """
    lex = L.resolve(lexicon)
    keywords = list(dict.fromkeys(kw for _, kws in lex.categories for kw in kws))
    low = F.col("__t")
    agg = reviews.select(L.lowered_text(text_col).alias("__t")).agg(
        *[F.count_if(low.contains(kw)).alias(f"__k{i}") for i, kw in enumerate(keywords)]
    )
    counts = _stack(agg, [[F.lit(kw), F.col(f"__k{i}")] for i, kw in enumerate(keywords)], ["keyword", "n"])
    top = counts.filter(F.col("n") > 0).orderBy(F.col("n").desc(), F.col("keyword").asc()).limit(n)
    return with_rank(top, [F.col("n").desc(), F.col("keyword").asc()]).select("rank", "keyword", "n")


def hospital_audit_list(flagged: DataFrame, hospital_rates: DataFrame, category: str = "mistreatment", share: float = 0.25) -> DataFrame:
    """Every review behind the rates of the worst hospitals, with its trigger words.

    ``hospital_rates`` comes from ``rates.concern_by_hospital``; the first ``share`` of its ranks, rounded up, is audited.
    """
    last = F.ceil(hospital_rates.agg(F.count(F.lit(1))).scalar() * F.lit(share))
    audited = hospital_rates.filter(F.col("rank") <= last).select(C.HOSPITAL_COL, F.col("rank").alias("hospital_rank"), f"{category}_rate")
    triggers = L.matched_keywords(L.lowered_text(C.TEXT_COL), L.DEFAULT.keywords(category))
    return flagged.filter(F.col(C.flag_col(category)) == 1).join(audited, C.HOSPITAL_COL).select(
        C.ID_COL, "hospital_rank", C.HOSPITAL_COL, f"{category}_rate", C.LABEL_COL, C.TEXT_COL, triggers.alias("triggers"))


def common_names(reviews: DataFrame, feed: DataFrame, *, hospital_col: str = C.HOSPITAL_COL) -> DataFrame:
    """Every stored spelling of a hospital's name in either table, with the common name to use instead.

    Spellings are one hospital if they differ only in case and white space. The common name is the spelling
    with the most rows in both tables, the smallest in code-point order among equals, without surplus white space. Null
    and blank names are left out. The tables are counted where they lie; only spellings are shuffled.
    """
    count = lambda table, mine, other: table.groupBy(F.col(hospital_col).alias("spelling")).agg(F.count("*").alias(mine)).withColumn(other, F.lit(0))
    rows = count(reviews, "n_reviews", "n_deliveries").unionByName(count(feed, "n_deliveries", "n_reviews"))
    spellings = rows.groupBy("spelling").agg(F.sum("n_reviews").alias("n_reviews"), F.sum("n_deliveries").alias("n_deliveries"))
    tidy = lambda c: T.strip_space(F.regexp_replace(c, T.SPACE_PATTERN, " "))
    spellings = spellings.filter(~T.is_blank("spelling")).withColumn("_hospital", F.lower(tidy("spelling")))
    most = F.min(F.struct(-(F.col("n_reviews") + F.col("n_deliveries")), "spelling"))["spelling"]
    names = spellings.groupBy("_hospital").agg(tidy(most).alias(hospital_col))
    return spellings.join(names, "_hospital").select("spelling", hospital_col, "n_reviews", "n_deliveries")


def unexplained_terms(flagged: DataFrame, *, text_col: str = C.TEXT_COL, label_col: str = C.LABEL_COL, min_reviews: int = 2) -> DataFrame:
    """Words and word pairs of reviews that no keyword flags, with how much more often negative ones hold them.

    Takes one row per review with ``flag_any_concern``. Every term in at least ``min_reviews`` of the unflagged
    reviews is listed. A review's terms are made distinct in place and counted before the shuffle, so a frequent word
    travels as one row per task.
    """
    rows = flagged.filter(F.col(C.ANY_FLAG) == 0)
    is_label = lambda k: F.col(label_col) == k
    n = rows.agg(F.count_if(is_label(0)).alias("negative"), F.count_if(is_label(1)).alias("positive")).first()
    tokens = rows.select(label_col, T.classifier_terms(text_col).alias("_tokens"))
    terms = tokens.select(label_col, F.explode(F.array_distinct(T.with_bigrams(F.col("_tokens")))).alias("term"))
    counts = terms.groupBy("term").agg(F.count_if(is_label(0)).alias("n_negative"), F.count_if(is_label(1)).alias("n_positive"))
    counts = counts.filter(F.col("n_negative") + F.col("n_positive") >= min_reviews)
    rates = counts.select("*", *[pct(F.col(f"n_{k}"), F.lit(n[k])).alias(f"{k}_rate") for k in ("negative", "positive")])
    return rates.withColumn("lift", F.col("negative_rate") - F.col("positive_rate"))
