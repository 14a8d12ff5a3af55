"""Evaluation of binary predictions: confusion counts, metrics, ROC and AUC.

Inputs are tables of ``(model, label, score)`` with optional predictions, so
any classifier's output (or the keyword rule's) can be evaluated. Rows with a
null score are left out. The prediction is 1 when the score exceeds the
threshold (0.5 gives 0).

All metrics come from one grouped aggregate per model. ROC points and the
exact AUC need running sums over scores in descending order; instead of one
window over all of a model's scores (a single task), scores are first counted
per distinct value, then dealt to buckets by ranges of score that hold similar
numbers of distinct scores, however crowded these are. Bucket totals give each
bucket's offset, and the running sums are taken within buckets. Every step is
exact and no task holds more than one bucket.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens import config as C
from reviewlens.operators.ordering import in_ranges

MODEL = "model_name"
LABEL = "label"
SCORE = "score"
PRED = "y_pred"


def _ratio(a: Column, b: Column) -> Column:
    """a / b as a double, 0 when b is 0."""
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def with_predictions(scored: DataFrame, threshold: float = 0.5, *, score_col: str = SCORE, pred_col: str = PRED) -> DataFrame:
    """Rows with a score, plus the 0/1 prediction ``score > threshold``."""
    return scored.filter(F.col(score_col).isNotNull()).withColumn(pred_col, (F.col(score_col) > threshold).cast("int"))


def confusion_counts(pred: DataFrame, *, model_col: str = MODEL, label_col: str = LABEL, pred_col: str = PRED) -> DataFrame:
    """One row per model with tp, fp, fn, tn and n."""
    y, p = F.col(label_col), F.col(pred_col)
    return pred.groupBy(model_col).agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count(F.lit(1)).alias("n"),
    )


def confusion_matrix(pred: DataFrame, *, model_col: str = MODEL, label_col: str = LABEL, pred_col: str = PRED) -> DataFrame:
    """Four rows per model (actual x predicted), empty cells with n = 0."""
    cm = confusion_counts(pred, model_col=model_col, label_col=label_col, pred_col=pred_col)
    cells = F.array(
        *[
            F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(c).alias("n"))
            for a, p, c in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))
        ]
    )
    return cm.select(model_col, F.explode(cells).alias("s")).select(model_col, "s.actual", "s.predicted", "s.n")


def _class_scores(cm: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support from confusion counts."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    return cm.select(
        "*",
        p1.alias("precision_1"), r1.alias("recall_1"),
        p0.alias("precision_0"), r0.alias("recall_0"),
        (tp + fn).alias("support_1"), (tn + fp).alias("support_0"),
        _ratio(tp + tn, F.col("n")).alias("accuracy"),
    ).select(
        "*",
        _ratio(2 * F.col("precision_1") * F.col("recall_1"), F.col("precision_1") + F.col("recall_1")).alias("f1_1"),
        _ratio(2 * F.col("precision_0") * F.col("recall_0"), F.col("precision_0") + F.col("recall_0")).alias("f1_0"),
    ).select(
        "*",
        F.try_divide(
            F.col("f1_0") * F.col("support_0") + F.col("f1_1") * F.col("support_1"),
            (F.col("support_0") + F.col("support_1")).cast("double"),
        ).alias("weighted_f1"),
    )


def class_scores(pred: DataFrame, *, model_col: str = MODEL, label_col: str = LABEL, pred_col: str = PRED) -> DataFrame:
    return _class_scores(confusion_counts(pred, model_col=model_col, label_col=label_col, pred_col=pred_col))


def weighted_f1(pred: DataFrame, *, model_col: str = MODEL, label_col: str = LABEL, pred_col: str = PRED) -> DataFrame:
    """Class-size-weighted mean of the per-class F1, per model."""
    return class_scores(pred, model_col=model_col, label_col=label_col, pred_col=pred_col).select(model_col, "weighted_f1")


def classification_report(pred: DataFrame, *, model_col: str = MODEL, label_col: str = LABEL, pred_col: str = PRED) -> DataFrame:
    """Per-class rows '0' and '1', then 'accuracy', 'macro avg' and 'weighted avg'."""
    cs = class_scores(pred, model_col=model_col, label_col=label_col, pred_col=pred_col)
    n = F.col("n")

    def wavg(a: str, b: str) -> Column:
        return F.try_divide(F.col(a) * F.col("support_0") + F.col(b) * F.col("support_1"), n.cast("double"))

    def row(label: str, p: Column, r: Column, f: Column, sup: Column) -> Column:
        return F.struct(
            F.lit(label).alias("row_label"), p.cast("double").alias("precision"), r.cast("double").alias("recall"),
            f.cast("double").alias("f1"), sup.cast("long").alias("support"),
        )

    none = F.lit(None).cast("double")
    rows = F.array(
        row("0", F.col("precision_0"), F.col("recall_0"), F.col("f1_0"), F.col("support_0")),
        row("1", F.col("precision_1"), F.col("recall_1"), F.col("f1_1"), F.col("support_1")),
        row("accuracy", none, none, F.col("accuracy"), n),
        row("macro avg", (F.col("precision_0") + F.col("precision_1")) / 2,
            (F.col("recall_0") + F.col("recall_1")) / 2, (F.col("f1_0") + F.col("f1_1")) / 2, n),
        row("weighted avg", wavg("precision_0", "precision_1"), wavg("recall_0", "recall_1"), wavg("f1_0", "f1_1"), n),
    )
    return cs.select(model_col, F.explode(rows).alias("s")).select(
        model_col, "s.row_label", "s.precision", "s.recall", "s.f1", F.col("s.support").cast("long").alias("support")
    )


def score_table(scored: DataFrame, *, model_col: str = MODEL, label_col: str = LABEL, score_col: str = SCORE) -> DataFrame:
    """One row per model and distinct score, in descending score order, with
    running counts ``fp``/``tp`` (negatives/positives scoring at least it),
    the next lower score's own counts, and whether it is the first or last.
    """
    y = F.col(label_col)
    per_score = (
        scored.filter(F.col(score_col).isNotNull())
        .groupBy(model_col, F.col(score_col).alias("score"))
        .agg(F.count_if(y == 0).alias("neg"), F.count_if(y == 1).alias("pos"))
    )
    per_score = in_ranges(per_score, [F.col(model_col), F.col("score")], "bucket")
    by_bucket = per_score.groupBy(model_col, "bucket").agg(
        F.sum("neg").alias("b_neg"),
        F.sum("pos").alias("b_pos"),
        F.max_by(F.struct(F.col("neg"), F.col("pos")), F.col("score")).alias("b_top"),
    )
    # The bucket table has at most one row per bucket and model.
    wb = Window.partitionBy(model_col).orderBy(F.col("bucket").desc())
    before = wb.rowsBetween(Window.unboundedPreceding, -1)
    offsets = by_bucket.select(
        model_col,
        "bucket",
        F.coalesce(F.sum("b_neg").over(before), F.lit(0)).alias("off_neg"),
        F.coalesce(F.sum("b_pos").over(before), F.lit(0)).alias("off_pos"),
        F.lead("b_top").over(wb).alias("next_bucket_top"),
        (F.row_number().over(wb) == 1).alias("first_bucket"),
        F.sum("b_neg").over(Window.partitionBy(model_col)).alias("N"),
        F.sum("b_pos").over(Window.partitionBy(model_col)).alias("P"),
    )
    w = Window.partitionBy(model_col, "bucket").orderBy(F.col("score").desc())
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = per_score.join(offsets, [model_col, "bucket"])
    out = joined.select(
        model_col,
        "score",
        "neg",
        "pos",
        "N",
        "P",
        (F.col("off_neg") + F.sum("neg").over(running)).alias("fp"),
        (F.col("off_pos") + F.sum("pos").over(running)).alias("tp"),
        F.coalesce(F.lead(F.struct(F.col("neg"), F.col("pos"))).over(w), F.col("next_bucket_top")).alias("next"),
        (F.col("first_bucket") & (F.row_number().over(w) == 1)).alias("is_first"),
        "bucket",
    )
    return out.withColumn("is_last", F.col("next").isNull())


def roc_auc(scored: DataFrame, *, model_col: str = MODEL, label_col: str = LABEL, score_col: str = SCORE) -> DataFrame:
    """Exact area under the ROC curve per model; ties count one half.

    ``sum over scores of pos * (2 * negatives_below + neg) / (2 * P * N)``,
    with the numerator summed exactly as a decimal. Null when a class is absent.
    """
    st = score_table(scored, model_col=model_col, label_col=label_col, score_col=score_col)
    term = (F.col("pos") * (2 * (F.col("N") - F.col("fp")) + F.col("neg"))).cast("decimal(38,0)")
    agg = st.groupBy(model_col).agg(F.sum(term).alias("__num"), F.first("N").alias("N"), F.first("P").alias("P"))
    return agg.select(
        model_col,
        F.when((F.col("N") > 0) & (F.col("P") > 0),
               F.col("__num").cast("double") / (F.lit(2.0) * F.col("P").cast("double") * F.col("N").cast("double"))).alias("roc_auc"),
    )


def roc_curve(scored: DataFrame, *, model_col: str = MODEL, label_col: str = LABEL, score_col: str = SCORE) -> DataFrame:
    """ROC points per model: one per distinct score, descending, after (0, 0).

    An interior point is dropped when the step into it equals the step out
    of it in both counts. Points are numbered from 0 across buckets using the
    kept count of each bucket.
    """
    st = score_table(scored, model_col=model_col, label_col=label_col, score_col=score_col)
    same_step = (F.col("neg") == F.col("next.neg")) & (F.col("pos") == F.col("next.pos"))
    kept = st.filter(F.col("is_first") | F.col("is_last") | ~same_step)
    per_bucket = kept.groupBy(model_col, "bucket").agg(F.count(F.lit(1)).alias("k"))
    wb = Window.partitionBy(model_col).orderBy(F.col("bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offs = per_bucket.select(model_col, "bucket", F.coalesce(F.sum("k").over(wb), F.lit(0)).alias("k_off"))
    w = Window.partitionBy(model_col, "bucket").orderBy(F.col("score").desc())
    pts = kept.join(offs, [model_col, "bucket"]).select(
        model_col,
        (F.col("k_off") + F.row_number().over(w)).cast("int").alias("point"),
        F.col("score").alias("threshold"),
        F.try_divide(F.col("fp").cast("double"), F.col("N").cast("double")).alias("fpr"),
        F.try_divide(F.col("tp").cast("double"), F.col("P").cast("double")).alias("tpr"),
    )
    origin = scored.select(model_col).distinct().select(
        model_col, F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"),
    )
    return origin.unionByName(pts)


def binary_metrics(scored: DataFrame, threshold: float = 0.5, *, model_col: str = MODEL, label_col: str = LABEL,
                   score_col: str = SCORE) -> DataFrame:
    """n, accuracy, precision, recall and F1 of class 1 and the exact AUC, per model."""
    pred = with_predictions(scored, threshold, score_col=score_col)
    cs = class_scores(pred, model_col=model_col, label_col=label_col)
    auc = roc_auc(pred, model_col=model_col, label_col=label_col, score_col=score_col)
    return cs.join(auc, model_col, "left").select(
        model_col, F.col("n").cast("long").alias("n"), "accuracy",
        F.col("precision_1").alias("precision"), F.col("recall_1").alias("recall"), F.col("f1_1").alias("f1"), "roc_auc",
    )


def compare_models(scored: DataFrame, threshold: float = 0.5, *, model_col: str = MODEL, label_col: str = LABEL,
                   score_col: str = SCORE, all_models: DataFrame | None = None) -> DataFrame:
    """One row of metrics per model; a metric a model cannot have is null.

    ``all_models`` lists every model to report (default: those in ``scored``),
    so a model without any score still gets a row of nulls.
    """
    pred = with_predictions(scored, threshold, score_col=score_col)
    cs = class_scores(pred, model_col=model_col, label_col=label_col)
    auc = roc_auc(pred, model_col=model_col, label_col=label_col, score_col=score_col)
    models = (all_models if all_models is not None else scored).select(model_col).distinct()
    return models.join(cs, model_col, "left").join(auc, model_col, "left").select(
        model_col, "accuracy", F.col("precision_1").alias("precision"), F.col("recall_1").alias("recall"),
        F.col("f1_1").alias("f1"), "weighted_f1", "roc_auc",
    )


def misclassified(scored: DataFrame, threshold: float = 0.5, *, label_col: str = LABEL, score_col: str = SCORE) -> DataFrame:
    """Rows with a score whose prediction differs from the label."""
    return with_predictions(scored, threshold, score_col=score_col).filter(F.col(PRED) != F.col(label_col))


def error_examples(
    scored: DataFrame,
    texts: DataFrame,
    n: int = 10,
    excerpt_len: int = 200,
    *,
    id_col: str = "review_id",
    model_col: str = MODEL,
    text_col: str = "review_text",
) -> DataFrame:
    """The first ``n`` false positives and false negatives of each model, by id.

    The ``row_number() <= n`` filter becomes a per-task group limit before the
    shuffle, so few ids are left to fetch excerpts for.
    """
    errs = misclassified(scored).withColumn(
        "error_type", F.when(F.col(LABEL) == 0, F.lit("false_positive")).otherwise(F.lit("false_negative"))
    )
    w = Window.partitionBy(model_col, "error_type").orderBy(F.col(id_col))
    top = errs.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= n)
    top = top.select(model_col, "error_type", "rank", id_col, LABEL, PRED, SCORE)
    ids = top.select(id_col).distinct()
    excerpts = texts.join(ids, id_col, "left_semi").select(
        id_col, F.substring(F.col(text_col), 1, excerpt_len).alias("excerpt")
    ).dropDuplicates([id_col])
    return top.join(excerpts, id_col, "left").select(
        model_col, "error_type", "rank", id_col, LABEL, PRED, SCORE, "excerpt"
    )


def attach_predictions(scored: DataFrame, reviews: DataFrame, threshold: float = 0.5, *, id_col: str = "review_id",
                       model_col: str = MODEL, score_col: str = SCORE) -> DataFrame:
    """Scored rows joined to the validated reviews they score (inner join on id)."""
    preds = scored.select(
        id_col, model_col, LABEL,
        F.col(score_col).alias("y_prob_positive"),
        F.when(F.col(score_col).isNotNull(), (F.col(score_col) > threshold).cast("int")).alias(PRED),
    )
    return preds.join(reviews.select(id_col, "hospital_name", "review_text", "rating"), id_col, "inner").select(
        id_col, model_col, "hospital_name", "review_text", "rating", LABEL, PRED, "y_prob_positive"
    )


def score_drift(
    scored: DataFrame, reviews: DataFrame, *, baseline: str, candidate: str, threshold: float = 0.5,
    id_col: str = "review_id", group_col: str = "hospital_name", model_col: str = MODEL, score_col: str = SCORE,
) -> DataFrame:
    """How a candidate model's scores move from a baseline's, per group of reviews.

    Only reviews scored (non-null) by both models and present in ``reviews``
    with a non-null group count. Per group: the number of such reviews, each
    model's mean score, the mean and mean absolute shift (candidate minus
    baseline), and how many reviews change predicted class at ``threshold``
    (count and percentage). The two models' rows meet in one aggregation by
    review id; the per-group aggregate is combined map-side, so a group
    holding a large share of the reviews costs no more than any other.
    """
    pairs = (
        scored.filter(F.col(model_col).isin(baseline, candidate) & F.col(score_col).isNotNull())
        .groupBy(id_col)
        .agg(
            F.max(F.when(F.col(model_col) == baseline, F.col(score_col))).alias("__b"),
            F.max(F.when(F.col(model_col) == candidate, F.col(score_col))).alias("__c"),
        )
        .filter(F.col("__b").isNotNull() & F.col("__c").isNotNull())
    )
    groups = reviews.select(id_col, group_col).filter(F.col(group_col).isNotNull())
    joined = pairs.join(groups, id_col)
    flipped = (F.col("__b") > threshold) != (F.col("__c") > threshold)
    out = joined.groupBy(group_col).agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.avg("__b").alias("mean_score_baseline"),
        F.avg("__c").alias("mean_score_candidate"),
        F.avg(F.col("__c") - F.col("__b")).alias("mean_shift"),
        F.avg(F.abs(F.col("__c") - F.col("__b"))).alias("mean_abs_shift"),
        F.count_if(flipped).alias("n_flipped"),
    )
    return out.withColumn("flip_rate", F.lit(100.0) * F.col("n_flipped") / F.col("n_reviews"))


def with_intervals(scored: DataFrame, threshold: float = 0.5, *, id_col: str = C.ID_COL, draws: int = 40_000, seed: int = 7) -> DataFrame:
    """Accuracy and F1 of each model, and their differences between models, with 95% bootstrap intervals.

    Accuracy and F1 depend only on how many reviews have which labels and predictions. So the reviews are counted
    once by these, and drawing the counts from a multinomial distribution is the same as drawing that many reviews
    with replacement. The driver sees at most 16 counts for each pair of models. Copies of a row count once.
    """
    rows = with_predictions(scored, threshold).groupBy(id_col, MODEL).agg(F.max(F.struct(LABEL, PRED)).alias("cell"))
    held = rows.groupBy(id_col).agg(F.array_sort(F.collect_list(F.struct(MODEL, "cell"))).alias("held"))
    none = F.struct(F.lit("none").alias(MODEL), F.lit(None).cast(rows.schema["cell"].dataType).alias("cell"))
    pairs = F.transform("held", lambda m, k: F.transform(
        F.concat(F.array(none), F.slice("held", F.lit(1), k)), lambda other: F.struct(m.alias("model"), other.alias("other"))))
    counts = held.select(F.explode(F.flatten(pairs)).alias("p")).groupBy(
        F.col(f"p.model.{MODEL}").alias("model"), F.col(f"p.other.{MODEL}").alias("other"), F.col("p.model.cell").alias("cell"), F.col("p.other.cell").alias("other_cell")).count()
    groups: dict[tuple[str, str], list] = {}
    for r in counts.orderBy("model", "other", "cell", "other_cell").collect():
        groups.setdefault((r["model"], r["other"]), []).append((r["cell"], r["other_cell"], r["count"]))
    out = []
    for (model, other), cells in groups.items():
        n = np.array([c for _, _, c in cells])
        drawn = np.vstack([n, np.random.default_rng(seed).multinomial(n.sum(), n / n.sum(), draws)])
        values = _metrics_of(drawn, [c for c, _, _ in cells])
        if other != "none":
            values = values - _metrics_of(drawn, [c for _, c, _ in cells])
        for metric, value in zip(("accuracy", "f1"), values):
            low, high = np.quantile(value[1:], [0.025, 0.975])
            out.append((model, other, metric, int(n.sum()), float(value[0]), float(low), float(high)))
    return scored.sparkSession.createDataFrame(out, f"{MODEL} string, compared_with string, metric string, n long, value double, low double, high double")


def _metrics_of(counts: np.ndarray, cells: list) -> np.ndarray:
    """Accuracy and F1 of class 1 for each row of counts by (label, prediction); 0 where a ratio has no denominator."""
    label, predicted = np.array([c[0] for c in cells]), np.array([c[1] for c in cells])
    right, hit = counts @ (label == predicted), counts @ (label * predicted)
    either = counts @ (label + predicted)
    return np.array([right / counts.sum(axis=1), 2 * hit / np.maximum(either, 1)])
