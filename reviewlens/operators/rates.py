"""Concern rates and headline counts over a flagged review table.

Each operator is a single aggregate (partial on the map side, so a hot
hospital or label never travels as one group) followed by a reshaping of the
small result. Rates are percentages from 0 to 100 computed as
``100 * count / total`` in double precision.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens import config as C
from reviewlens.functions import lexicon as L
from reviewlens.operators.ordering import ranked

LexiconLike = L.Lexicon | Mapping[str, Iterable[str]] | None


def pct(part: Column, total: Column) -> Column:
    """``100 * part / total`` as a double, null when ``total`` is 0."""
    return F.try_divide(F.lit(100.0) * part.cast("double"), total.cast("double"))


def _stack(df: DataFrame, rows: list[list[Column]], names: list[str]) -> DataFrame:
    """Turn one wide row into several narrow ones (a fixed-size ``explode``)."""
    structs = [F.struct(*[c.alias(n) for c, n in zip(r, names)]) for r in rows]
    return df.select(F.explode(F.array(*structs)).alias("s")).select(*[F.col(f"s.{n}").alias(n) for n in names])


def overview_kpis(flagged: DataFrame, *, label_col: str = C.LABEL_COL) -> DataFrame:
    """One row of total, positive, negative, flagged, type A and type B counts with shares."""
    lab, anyf = F.col(label_col), F.col(C.ANY_FLAG)
    agg = flagged.agg(
        F.count(F.lit(1)).alias("n_total"),
        F.count_if(lab == 1).alias("n_positive"),
        F.count_if(lab == 0).alias("n_negative"),
        F.count_if(anyf == 1).alias("n_flagged"),
        F.count_if((lab == 1) & (anyf == 1)).alias("n_type_a"),
        F.count_if((lab == 0) & (anyf == 0)).alias("n_type_b"),
    )
    n = F.col("n_total")
    return agg.select(
        "*",
        pct(F.col("n_positive"), n).alias("pct_positive"),
        pct(F.col("n_flagged"), n).alias("pct_flagged"),
        pct(F.col("n_type_a"), n).alias("pct_type_a"),
        pct(F.col("n_type_b"), n).alias("pct_type_b"),
    )


def concern_totals(flagged: DataFrame, *, lexicon: LexiconLike = None) -> DataFrame:
    """Flagged count and rate per category and for any concern (one row each)."""
    lex = L.resolve(lexicon)
    names = lex.names + ["any_concern"]
    cols = [C.flag_col(c) for c in lex.names] + [C.ANY_FLAG]
    agg = flagged.agg(
        F.count(F.lit(1)).alias("__n"),
        *[F.count_if(F.col(c) == 1).alias(f"__f{i}") for i, c in enumerate(cols)],
    )
    rows = [[F.lit(name), F.col(f"__f{i}"), pct(F.col(f"__f{i}"), F.col("__n"))] for i, name in enumerate(names)]
    return _stack(agg, rows, ["category", "n_flagged", "rate"])


def concern_by_sentiment(flagged: DataFrame, *, label_col: str = C.LABEL_COL, lexicon: LexiconLike = None) -> DataFrame:
    """Rate per category within each label (0 and 1); null when a label has no rows."""
    lex = L.resolve(lexicon)
    lab = F.col(label_col)
    aggs = [F.count_if(lab == v).alias(f"__n{v}") for v in (0, 1)]
    for i, cat in enumerate(lex.names):
        for v in (0, 1):
            aggs.append(F.count_if((lab == v) & (F.col(C.flag_col(cat)) == 1)).alias(f"__c{i}_{v}"))
    agg = flagged.agg(*aggs)
    rows = [
        [F.lit(cat), F.lit(v), F.col(f"__n{v}"), pct(F.col(f"__c{i}_{v}"), F.col(f"__n{v}"))]
        for i, cat in enumerate(lex.names)
        for v in (0, 1)
    ]
    return _stack(agg, rows, ["category", "label", "n", "rate"]).withColumn("label", F.col("label").cast("int"))


def concern_lift(flagged: DataFrame, *, label_col: str = C.LABEL_COL, lexicon: LexiconLike = None) -> DataFrame:
    """Negative rate minus positive rate per category, in percentage points, ranked ascending."""
    by = concern_by_sentiment(flagged, label_col=label_col, lexicon=lexicon)
    wide = by.groupBy("category").agg(
        F.max(F.when(F.col("label") == 0, F.col("rate"))).alias("neg_rate"),
        F.max(F.when(F.col("label") == 1, F.col("rate"))).alias("pos_rate"),
    )
    out = wide.withColumn("lift", F.col("neg_rate") - F.col("pos_rate"))
    # A handful of rows, one per category: a global window is the right tool.
    w = Window.orderBy(F.col("lift").asc_nulls_last(), F.col("category"))
    return out.withColumn("rank", F.row_number().over(w).cast("int"))


def concern_cooccurrence(flagged: DataFrame, *, lexicon: LexiconLike = None) -> DataFrame:
    """Reviews flagged in both categories of every ordered pair, diagonal and zeros included."""
    lex = L.resolve(lexicon)
    names = lex.names
    aggs = []
    for i, a in enumerate(names):
        for j, b in enumerate(names):
            if j < i:
                continue
            aggs.append(F.count_if((F.col(C.flag_col(a)) == 1) & (F.col(C.flag_col(b)) == 1)).alias(f"__p{i}_{j}"))
    agg = flagged.agg(*aggs)
    rows = [
        [F.lit(a), F.lit(b), F.col(f"__p{min(i, j)}_{max(i, j)}")]
        for i, a in enumerate(names)
        for j, b in enumerate(names)
    ]
    return _stack(agg, rows, ["category_a", "category_b", "n"])


def mismatch_summary(flagged: DataFrame, *, label_col: str = C.LABEL_COL) -> DataFrame:
    """Counts and shares of type A, type B and consistent reviews."""
    lab, anyf = F.col(label_col), F.col(C.ANY_FLAG)
    a = (lab == 1) & (anyf == 1)
    b = (lab == 0) & (anyf == 0)
    agg = flagged.agg(
        F.count(F.lit(1)).alias("__n"),
        F.count_if(a).alias("__a"),
        F.count_if(b).alias("__b"),
    )
    n = F.col("__n")
    cons = n - F.col("__a") - F.col("__b")
    rows = [
        [F.lit(C.MISMATCH_A), F.col("__a"), pct(F.col("__a"), n)],
        [F.lit(C.MISMATCH_B), F.col("__b"), pct(F.col("__b"), n)],
        [F.lit(C.CONSISTENT), cons, pct(cons, n)],
    ]
    return _stack(agg, rows, ["mismatch_type", "n", "pct"])


def concern_by_hospital(
    flagged: DataFrame,
    *,
    hospital_col: str = C.HOSPITAL_COL,
    min_reviews: int = 5,
    lexicon: LexiconLike = None,
    include_any: bool = False,
    rank: bool = True,
) -> DataFrame:
    """Per-hospital concern rates for hospitals with at least ``min_reviews`` rows.

    Hospital names are compared exactly as stored; null names are dropped.
    Ranked by the first category's rate descending, then name; with
    ``include_any`` by the rate of any concern. The aggregate
    is partial per map task, so the hot hospital costs one row per task.
    """
    lex = L.resolve(lexicon)
    cats = list(lex.names) + (["any_concern"] if include_any else [])
    flag_cols = [C.flag_col(c) for c in lex.names] + ([C.ANY_FLAG] if include_any else [])
    agg = (
        flagged.filter(F.col(hospital_col).isNotNull())
        .groupBy(hospital_col)
        .agg(
            F.count(F.lit(1)).alias("total_reviews"),
            *[F.count_if(F.col(f) == 1).alias(f"__c{i}") for i, f in enumerate(flag_cols)],
        )
        .filter(F.col("total_reviews") >= min_reviews)
    )
    out = agg.select(
        F.col(hospital_col),
        *[pct(F.col(f"__c{i}"), F.col("total_reviews")).alias(f"{c}_rate") for i, c in enumerate(cats)],
        F.col("total_reviews"),
    )
    if rank:
        out = ranked(out, [F.col(f"{cats[-1 if include_any else 0]}_rate").desc(), F.col(hospital_col).asc()])
    return out


def with_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Number rows from 1 in the given order.

    For tables of a fixed small size, such as the rows that a top-n keeps;
    others take :func:`reviewlens.operators.ordering.ranked`.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_hospitals(
    rates: DataFrame,
    metric: str = "mistreatment_rate",
    top_n: int = 15,
    *,
    hospital_col: str = C.HOSPITAL_COL,
) -> DataFrame:
    """The ``top_n`` hospitals by one rate column (descending, then name)."""
    rate_cols = [c for c in rates.columns if c.endswith("_rate")]
    if metric not in rate_cols:
        raise ValueError(f"unknown metric {metric!r}; expected one of {rate_cols}")
    top = rates.orderBy(F.col(metric).desc(), F.col(hospital_col).asc()).limit(top_n)
    return with_rank(top.select(hospital_col, F.col(metric).alias("value")), [F.col("value").desc(), F.col(hospital_col).asc()]).select(
        "rank", hospital_col, "value"
    )


def hospital_matrix(
    rates: DataFrame,
    top_n: int = 15,
    *,
    hospital_col: str = C.HOSPITAL_COL,
    lexicon: LexiconLike = None,
) -> DataFrame:
    """Hospital-by-category rates of the first ``top_n`` ranked hospitals, one row per cell."""
    lex = L.resolve(lexicon)
    top = rates.filter(F.col("rank") <= top_n)
    cells = F.array(*[F.struct(F.lit(c).alias("category"), F.col(f"{c}_rate").alias("rate")) for c in lex.names])
    return top.select(hospital_col, F.explode(cells).alias("s")).select(hospital_col, "s.category", "s.rate")


def summary_facts(
    flagged: DataFrame,
    *,
    hospital_col: str = C.HOSPITAL_COL,
    min_reviews: int = 5,
    label_col: str = C.LABEL_COL,
    rates: DataFrame | None = None,
    lexicon: LexiconLike = None,
) -> DataFrame:
    """The figures behind the written summary, as one row.

    The hospital count, the top hospital and its rate (``'N/A'`` and 0 when
    none qualifies), the first five names, and the type A and B counts.
    """
    lex = L.resolve(lexicon)
    first = lex.names[0]
    rates = rates if rates is not None else concern_by_hospital(flagged, hospital_col=hospital_col, min_reviews=min_reviews, lexicon=lex)
    hosp = rates.agg(
        F.count(F.lit(1)).alias("n_hospitals"),
        F.min_by(F.col(hospital_col), F.col("rank")).alias("top_hospital"),
        F.min_by(F.col(f"{first}_rate"), F.col("rank")).alias("top_rate"),
        F.sort_array(F.collect_list(F.when(F.col("rank") <= 5, F.struct(F.col("rank"), F.col(hospital_col))))).alias("__top5"),
    )
    lab, anyf = F.col(label_col), F.col(C.ANY_FLAG)
    mismatches = flagged.agg(F.struct(F.count_if((lab == 1) & (anyf == 1)).alias("a"), F.count_if((lab == 0) & (anyf == 0)).alias("b"))).scalar()
    return hosp.select(
        F.col("n_hospitals").cast("long"),
        F.lit(C.flag_col(first)).alias("ranked_by"),
        F.coalesce(F.col("top_hospital"), F.lit("N/A")).alias("top_hospital"),
        F.coalesce(F.col("top_rate"), F.lit(0.0)).alias("top_rate"),
        F.transform(F.col("__top5"), lambda s: s[hospital_col]).alias("top5"),
        mismatches["a"].cast("long").alias("n_type_a"),
        mismatches["b"].cast("long").alias("n_type_b"),
    )


def review_month(c: str = C.DATE_COL) -> Column:
    """First day of the review's month for ``YYYY-MM-DD`` or ``DD/MM/YYYY`` dates, else null.

    Relative phrases such as ``a month ago`` have no fixed date and give null.
    """
    col = F.trim(F.col(c))
    iso = F.when(col.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(col, "yyyy-MM-dd"))
    dmy = F.when(col.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_date(col, "dd/MM/yyyy"))
    return F.trunc(F.coalesce(iso, dmy), "month")


def concern_trend(
    flagged: DataFrame,
    *,
    hospital_col: str = C.HOSPITAL_COL,
    date_col: str = C.DATE_COL,
    lexicon: LexiconLike = None,
) -> DataFrame:
    """Monthly review count and concern rates per hospital, for reviews with a datable month.

    One partial aggregate keyed by (hospital, month); the hot hospital costs
    one row per month and task before the shuffle.
    """
    lex = L.resolve(lexicon)
    cols = [C.flag_col(c) for c in lex.names] + [C.ANY_FLAG]
    names = list(lex.names) + ["any_concern"]
    agg = (
        flagged.select(hospital_col, review_month(date_col).alias("month"), *cols)
        .filter(F.col(hospital_col).isNotNull() & F.col("month").isNotNull())
        .groupBy(hospital_col, "month")
        .agg(F.count(F.lit(1)).alias("n_reviews"), *[F.count_if(F.col(f) == 1).alias(f"__c{i}") for i, f in enumerate(cols)])
    )
    return agg.select(
        hospital_col, "month", "n_reviews",
        *[pct(F.col(f"__c{i}"), F.col("n_reviews")).alias(f"{n}_rate") for i, n in enumerate(names)],
    )


def concern_by_rating(
    flagged: DataFrame,
    *,
    rating_col: str = C.RATING_COL,
    lexicon: LexiconLike = None,
) -> DataFrame:
    """Review count and concern rates per distinct star rating (reviews without a rating are left out).

    Shows whether low ratings carry the concerns the lexicon finds, and which
    concerns persist in high ratings. One partial aggregate keyed by the
    rating: a handful of rows per task before the shuffle.
    """
    lex = L.resolve(lexicon)
    cols = [C.flag_col(c) for c in lex.names] + [C.ANY_FLAG]
    names = list(lex.names) + ["any_concern"]
    agg = (
        flagged.select(rating_col, *cols)
        .filter(F.col(rating_col).isNotNull())
        .groupBy(rating_col)
        .agg(F.count(F.lit(1)).alias("n_reviews"), *[F.count_if(F.col(f) == 1).alias(f"__c{i}") for i, f in enumerate(cols)])
    )
    return agg.select(
        rating_col, "n_reviews",
        *[pct(F.col(f"__c{i}"), F.col("n_reviews")).alias(f"{n}_rate") for i, n in enumerate(names)],
    )


def keyword_lift(
    flagged: DataFrame,
    *,
    text_col: str = C.TEXT_COL,
    label_col: str = C.LABEL_COL,
    lexicon: LexiconLike = None,
) -> DataFrame:
    """Per lexicon keyword: its rate within negative and within positive reviews, and the difference.

    Rates are percentages of each label's reviews whose lower-cased text
    contains the keyword; ``lift`` is negative minus positive rate in
    percentage points, as for categories. One row per (category, keyword) in
    lexicon order. A single pass keeps two counters per distinct keyword, so
    the table is scanned once and only one row is shuffled per task.
    """
    lex = L.resolve(lexicon)
    pairs = [(cat, kw) for cat, kws in lex.categories for kw in kws]
    index = {kw: i for i, kw in enumerate(dict.fromkeys(kw for _, kw in pairs))}
    low, lab = F.col("__t"), F.col(label_col)
    aggs = [F.count_if(lab == v).alias(f"__n{v}") for v in (0, 1)]
    for kw, i in index.items():
        aggs += [F.count_if((lab == v) & low.contains(kw)).alias(f"__k{i}_{v}") for v in (0, 1)]
    agg = flagged.select(L.lowered_text(text_col).alias("__t"), lab).agg(*aggs)
    rows = [
        [
            F.lit(cat), F.lit(kw), F.col(f"__k{index[kw]}_0"), F.col(f"__k{index[kw]}_1"),
            pct(F.col(f"__k{index[kw]}_0"), F.col("__n0")), pct(F.col(f"__k{index[kw]}_1"), F.col("__n1")),
        ]
        for cat, kw in pairs
    ]
    out = _stack(agg, rows, ["category", "keyword", "n_negative", "n_positive", "neg_rate", "pos_rate"])
    return out.withColumn("lift", F.col("neg_rate") - F.col("pos_rate"))


def mismatch_by_hospital(
    flagged: DataFrame,
    *,
    min_reviews: int = 5,
    hospital_col: str = C.HOSPITAL_COL,
    label_col: str = C.LABEL_COL,
) -> DataFrame:
    """Type A and type B mismatch counts and shares per hospital with at least ``min_reviews`` reviews.

    Type A is a positive label with a concern flag, type B a negative label
    with none; shares are percentages of the hospital's reviews. Reviews with
    no hospital are left out. One partial aggregate keyed by hospital, so the
    hot hospital costs one row per task before the shuffle.
    """
    lab, anyf = F.col(label_col), F.col(C.ANY_FLAG)
    agg = (
        flagged.select(hospital_col, label_col, C.ANY_FLAG)
        .filter(F.col(hospital_col).isNotNull())
        .groupBy(hospital_col)
        .agg(
            F.count(F.lit(1)).alias("n_reviews"),
            F.count_if((lab == 1) & (anyf == 1)).alias("type_a"),
            F.count_if((lab == 0) & (anyf == 0)).alias("type_b"),
        )
        .filter(F.col("n_reviews") >= min_reviews)
    )
    return agg.select(
        hospital_col, "n_reviews", "type_a", "type_b",
        pct(F.col("type_a"), F.col("n_reviews")).alias("type_a_pct"),
        pct(F.col("type_b"), F.col("n_reviews")).alias("type_b_pct"),
    )


def any_concern_ranking(flagged: DataFrame, *, min_reviews: int = 5, hospital_col: str = C.HOSPITAL_COL, z: float = 1.96) -> DataFrame:
    """Hospitals ranked by the share of reviews with any concern, with its Wilson score interval in percent.

    The interval is wide where few reviews stand behind a rate. ``z`` is the
    normal quantile of the confidence wanted (1.96 for 95%).
    """
    n, p = F.col("total_reviews").cast("double"), F.col("n_flagged") / F.col("total_reviews")
    centre, half = p + z * z / (2 * n), z * F.sqrt(p * (1 - p) / n + z * z / (4 * n * n))
    low, high = (100 * side / (1 + z * z / n) for side in (centre - half, centre + half))
    rate = pct(F.col("n_flagged"), F.col("total_reviews"))
    out = (
        flagged.filter(F.col(hospital_col).isNotNull())
        .groupBy(hospital_col)
        .agg(F.count(F.lit(1)).alias("total_reviews"), F.count_if(F.col(C.ANY_FLAG) == 1).alias("n_flagged"))
        .filter(F.col("total_reviews") >= min_reviews)
        .select("*", rate.alias("any_concern_rate"), F.when(low < 1e-9, 0.0).otherwise(low).alias("rate_low"),
                F.least(F.greatest(high, rate), F.lit(100.0)).alias("rate_high"))
    )
    return ranked(out, [F.col("any_concern_rate").desc(), F.col(hospital_col).asc()])


def concern_concentration(flagged: DataFrame, *, hospital_col: str = C.HOSPITAL_COL) -> DataFrame:
    """Cumulative share of flagged reviews over hospitals, those with most flagged reviews first."""
    counts = flagged.filter(F.col(hospital_col).isNotNull()).groupBy(hospital_col).agg(F.count_if(F.col(C.ANY_FLAG) == 1).alias("n_flagged"))
    rows = ranked(counts, [F.col("n_flagged").desc(), F.col(hospital_col).asc()], sums={"so_far": "n_flagged"})
    total = rows.agg(F.struct(F.count(F.lit(1)).alias("hospitals"), F.sum("n_flagged").alias("flagged"))).scalar()
    return rows.select(hospital_col, "n_flagged", "rank", pct(F.col("rank"), total["hospitals"]).alias("hospital_share"),
                       pct(F.col("so_far"), total["flagged"]).alias("flag_share"))


#: Code points of the scripts that reviews are grouped by.
SCRIPTS = {
    "devanagari": "[\\u0900-\\u097F]",
    "kannada": "[\\u0C80-\\u0CFF]",
    "other_indic": "[\\u0980-\\u0C7F\\u0D00-\\u0DFF]",
}
ANY_INDIC = "[\\u0900-\\u0DFF]"


def coverage_by_script(flagged: DataFrame, *, text_col: str = C.TEXT_COL, label_col: str = C.LABEL_COL) -> DataFrame:
    """Per script: reviews, their flagged rate, negative ones, and negative ones that no keyword explains.

    A review that mixes scripts counts for each; ``none`` holds those without any Indic letter.
    """
    text, negative, found = F.coalesce(F.col(text_col), F.lit("")), F.col(label_col) == 0, F.col(C.ANY_FLAG) == 1
    groups = {s: text.rlike(letters) for s, letters in SCRIPTS.items()} | {"none": ~text.rlike(ANY_INDIC)}
    marked = flagged.select(negative.alias("negative"), found.alias("found"), *[c.alias(s) for s, c in groups.items()])
    aggs = []
    for s in groups:
        aggs += [F.count_if(F.col(s)).alias(f"{s}_n"), F.count_if(F.col(s) & F.col("found")).alias(f"{s}_found"),
                 F.count_if(F.col(s) & F.col("negative")).alias(f"{s}_negative"),
                 F.count_if(F.col(s) & F.col("negative") & ~F.col("found")).alias(f"{s}_unexplained")]
    c = lambda s, part: F.col(f"{s}_{part}")
    rows = [[F.lit(s), c(s, "n"), pct(c(s, "found"), c(s, "n")), c(s, "negative"), c(s, "unexplained"), pct(c(s, "unexplained"), c(s, "negative"))]
            for s in groups]
    return _stack(marked.agg(*aggs), rows, ["script", "n_reviews", "flagged_rate", "n_negative", "n_unexplained", "unexplained_rate"])


def flag_counts(flagged: DataFrame, *, hospital_col: str = C.HOSPITAL_COL, lexicon: LexiconLike = None) -> DataFrame:
    """Reviews and flagged reviews per hospital and category: sums that later ones can be added to."""
    flags = [C.flag_col(c) for c in L.resolve(lexicon).names]
    return flagged.filter(F.col(hospital_col).isNotNull()).groupBy(hospital_col).agg(
        F.count("*").alias("total_reviews"), *[F.sum(f).cast("long").alias(f) for f in flags])


def merged_counts(before: DataFrame | None, new: DataFrame, *, hospital_col: str = C.HOSPITAL_COL) -> DataFrame:
    """Stored counts with new ones added; ``n_new`` has the new reviews and ``last_rank`` stays as stored."""
    new = new.withColumn("n_new", F.col("total_reviews")).withColumn("last_rank", F.lit(None).cast("int"))
    rows = new if before is None else new.unionByName(before.withColumn("n_new", F.lit(0).cast("long")))
    sums = [F.sum(c).alias(c) for c in new.columns if c not in (hospital_col, "last_rank")]
    return rows.groupBy(hospital_col).agg(*sums, F.max("last_rank").alias("last_rank"))


def rates_from_counts(counts: DataFrame, *, hospital_col: str = C.HOSPITAL_COL, min_reviews: int = 5, lexicon: LexiconLike = None) -> DataFrame:
    """The report of :func:`concern_by_hospital` from the sums of :func:`flag_counts`."""
    names = L.resolve(lexicon).names
    rates = [pct(F.col(C.flag_col(c)), F.col("total_reviews")).alias(f"{c}_rate") for c in names]
    rows = counts.filter(F.col("total_reviews") >= min_reviews).select(hospital_col, *rates, "total_reviews")
    return ranked(rows, [F.col(f"{names[0]}_rate").desc(), F.col(hospital_col).asc()])
