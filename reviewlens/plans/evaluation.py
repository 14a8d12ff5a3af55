"""Evaluation jobs over stored model predictions (``model_scores``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators import evaluate as E
from reviewlens.plans import tables as TB
from reviewlens.plans.tables import VALIDATED_REVIEWS_SQL as _V


def _scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TB.read_table(spark, tables_dir, TB.MODEL_SCORES)


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual-by-predicted counts per model, four rows each."""
    return E.confusion_matrix(E.with_predictions(_scores(spark, tables_dir)))


def binary_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy, precision, recall, F1 and exact AUC per model."""
    return E.binary_metrics(_scores(spark, tables_dir))


def compare_models_with_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and F1 of each model and their differences, with 95% intervals."""
    return E.with_intervals(_scores(spark, tables_dir))


def weighted_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Support-weighted F1 over both classes per model."""
    return E.weighted_f1(E.with_predictions(_scores(spark, tables_dir)))


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class and averaged precision, recall, F1 and support per model."""
    return E.classification_report(E.with_predictions(_scores(spark, tables_dir)))


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC points per model, collinear interior points dropped."""
    return E.roc_curve(_scores(spark, tables_dir))


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact area under the ROC curve per model."""
    return E.roc_auc(_scores(spark, tables_dir))


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One comparison row per model, missing metrics null."""
    scores = _scores(spark, tables_dir)
    return E.compare_models(scores, all_models=scores)


def misclassified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scored row whose predicted class differs from its label."""
    return E.misclassified(_scores(spark, tables_dir)).select("review_id", "model_name", "label", "y_pred", "score")


def error_examples(spark: SparkSession, tables_dir: str, n: int = 10, excerpt_len: int = 200) -> DataFrame:
    """The first false positives and false negatives of each model with excerpts."""
    texts = TB.read_table(spark, tables_dir, TB.HOSPITAL_REVIEWS)
    return E.error_examples(_scores(spark, tables_dir), texts, n, excerpt_len)


def attach_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each model's predictions joined to the validated reviews they score."""
    return E.attach_predictions(_scores(spark, tables_dir), TB.validated_reviews(spark, tables_dir))


BASELINE_MODEL, CANDIDATE_MODEL = "tfidf_logreg_v1", "tfidf_logreg_v2"


def sentiment_model_drift(
    spark: SparkSession, tables_dir: str, *, baseline: str = BASELINE_MODEL, candidate: str = CANDIDATE_MODEL
) -> DataFrame:
    """Per hospital, how the candidate model's scores shift from the baseline's on the same reviews."""
    return E.score_drift(
        _scores(spark, tables_dir), TB.validated_reviews(spark, tables_dir), baseline=baseline, candidate=candidate
    )


# ---------------------------------------------------------------- reference SQL

_SCORED = "SELECT review_id, model_name, label, score, CAST(score > 0.5 AS INTEGER) AS y_pred FROM model_scores WHERE score IS NOT NULL"

_COUNTS = f"""
SELECT model_name,
       count(*) FILTER (WHERE label = 1 AND y_pred = 1) AS tp, count(*) FILTER (WHERE label = 0 AND y_pred = 1) AS fp,
       count(*) FILTER (WHERE label = 1 AND y_pred = 0) AS fn, count(*) FILTER (WHERE label = 0 AND y_pred = 0) AS tn,
       count(*) AS n
FROM ({_SCORED}) GROUP BY model_name
"""


def _r(a: str, b: str) -> str:
    return f"coalesce(CAST({a} AS DOUBLE) / NULLIF(CAST({b} AS DOUBLE), 0), 0.0)"


_CLASS = f"""
SELECT *, {_r('2 * p1 * r1', 'p1 + r1')} AS f1_1, {_r('2 * p0 * r0', 'p0 + r0')} AS f1_0
FROM (SELECT *, {_r('tp', 'tp + fp')} AS p1, {_r('tp', 'tp + fn')} AS r1, {_r('tn', 'tn + fn')} AS p0,
             {_r('tn', 'tn + fp')} AS r0, tp + fn AS s1, tn + fp AS s0, {_r('tp + tn', 'n')} AS accuracy
      FROM ({_COUNTS}))
"""

_WF1 = "(f1_0 * s0 + f1_1 * s1) / CAST(s0 + s1 AS DOUBLE)"

_PER_SCORE = f"""
SELECT model_name, score, neg, pos,
       sum(neg) OVER (PARTITION BY model_name ORDER BY score DESC) AS fp,
       sum(pos) OVER (PARTITION BY model_name ORDER BY score DESC) AS tp,
       sum(neg) OVER (PARTITION BY model_name) AS N, sum(pos) OVER (PARTITION BY model_name) AS P,
       lead(neg) OVER (PARTITION BY model_name ORDER BY score DESC) AS next_neg,
       lead(pos) OVER (PARTITION BY model_name ORDER BY score DESC) AS next_pos,
       row_number() OVER (PARTITION BY model_name ORDER BY score DESC) AS i
FROM (SELECT model_name, score, count(*) FILTER (WHERE label = 0) AS neg, count(*) FILTER (WHERE label = 1) AS pos
      FROM model_scores WHERE score IS NOT NULL GROUP BY model_name, score)
"""

ROC_AUC_SQL = f"""
SELECT model_name,
       CASE WHEN max(N) > 0 AND max(P) > 0 THEN
         CAST(sum(CAST(pos AS HUGEINT) * (2 * (N - fp) + neg)) AS DOUBLE) / (2.0 * CAST(max(P) AS DOUBLE) * CAST(max(N) AS DOUBLE))
       END AS roc_auc
FROM ({_PER_SCORE}) GROUP BY model_name
"""

ROC_CURVE_SQL = f"""
SELECT model_name, 0 AS point, CAST(NULL AS DOUBLE) AS threshold,
       CASE WHEN max(N) > 0 THEN 0.0 END AS fpr, CASE WHEN max(P) > 0 THEN 0.0 END AS tpr
FROM ({_PER_SCORE}) GROUP BY model_name
UNION ALL
SELECT model_name, CAST(row_number() OVER (PARTITION BY model_name ORDER BY score DESC) AS INTEGER) AS point,
       score AS threshold, CAST(fp AS DOUBLE) / NULLIF(CAST(N AS DOUBLE), 0) AS fpr,
       CAST(tp AS DOUBLE) / NULLIF(CAST(P AS DOUBLE), 0) AS tpr
FROM ({_PER_SCORE})
WHERE i = 1 OR next_neg IS NULL OR NOT (neg = next_neg AND pos = next_pos)
"""

CONFUSION_MATRIX_SQL = f"""
SELECT model_name, actual, predicted, CAST(CASE
         WHEN actual = 0 AND predicted = 0 THEN tn WHEN actual = 0 THEN fp
         WHEN predicted = 0 THEN fn ELSE tp END AS BIGINT) AS n
FROM ({_COUNTS}) CROSS JOIN (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS c(actual, predicted)
"""

BINARY_METRICS_SQL = f"""
SELECT c.model_name, CAST(n AS BIGINT) AS n, accuracy, p1 AS precision, r1 AS recall, f1_1 AS f1, a.roc_auc
FROM ({_CLASS}) c LEFT JOIN ({ROC_AUC_SQL}) a USING (model_name)
"""

WEIGHTED_F1_SQL = f"SELECT model_name, {_WF1} AS weighted_f1 FROM ({_CLASS})"

CLASSIFICATION_REPORT_SQL = f"""
SELECT model_name, '0' AS row_label, p0 AS precision, r0 AS recall, f1_0 AS f1, CAST(s0 AS BIGINT) AS support FROM ({_CLASS})
UNION ALL SELECT model_name, '1', p1, r1, f1_1, CAST(s1 AS BIGINT) FROM ({_CLASS})
UNION ALL SELECT model_name, 'accuracy', NULL, NULL, accuracy, CAST(n AS BIGINT) FROM ({_CLASS})
UNION ALL SELECT model_name, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, CAST(n AS BIGINT) FROM ({_CLASS})
UNION ALL SELECT model_name, 'weighted avg', (p0 * s0 + p1 * s1) / CAST(n AS DOUBLE), (r0 * s0 + r1 * s1) / CAST(n AS DOUBLE),
                 (f1_0 * s0 + f1_1 * s1) / CAST(n AS DOUBLE), CAST(n AS BIGINT) FROM ({_CLASS})
"""

COMPARE_MODELS_SQL = f"""
SELECT m.model_name, c.accuracy, c.p1 AS precision, c.r1 AS recall, c.f1_1 AS f1,
       {_WF1.replace('f1_0', 'c.f1_0').replace('f1_1', 'c.f1_1').replace('s0', 'c.s0').replace('s1', 'c.s1')} AS weighted_f1,
       a.roc_auc
FROM (SELECT DISTINCT model_name FROM model_scores) m
LEFT JOIN ({_CLASS}) c USING (model_name) LEFT JOIN ({ROC_AUC_SQL}) a USING (model_name)
"""

MISCLASSIFIED_SQL = f"SELECT review_id, model_name, label, y_pred, score FROM ({_SCORED}) WHERE y_pred <> label"

ERROR_EXAMPLES_SQL = f"""
SELECT e.model_name, e.error_type, CAST(e.rank AS INTEGER) AS rank, e.review_id, e.label, e.y_pred, e.score,
       (SELECT substring(any_value(h.review_text), 1, 200) FROM hospital_reviews h WHERE h.review_id = e.review_id) AS excerpt
FROM (SELECT *, row_number() OVER (PARTITION BY model_name, error_type ORDER BY review_id) AS rank
      FROM (SELECT *, CASE WHEN label = 0 THEN 'false_positive' ELSE 'false_negative' END AS error_type
            FROM ({MISCLASSIFIED_SQL}))) e
WHERE e.rank <= 10
"""

ATTACH_PREDICTIONS_SQL = f"""
SELECT s.review_id, s.model_name, v.hospital_name, v.review_text, v.rating, s.label,
       CASE WHEN s.score IS NOT NULL THEN CAST(s.score > 0.5 AS INTEGER) END AS y_pred, s.score AS y_prob_positive
FROM model_scores s JOIN ({_V}) v USING (review_id)
"""

SENTIMENT_MODEL_DRIFT_SQL = f"""
WITH p AS (SELECT review_id,
                  max(CASE WHEN model_name = '{BASELINE_MODEL}' THEN score END) AS b,
                  max(CASE WHEN model_name = '{CANDIDATE_MODEL}' THEN score END) AS c
           FROM model_scores WHERE score IS NOT NULL GROUP BY review_id)
SELECT v.hospital_name, CAST(count(*) AS BIGINT) AS n_reviews, avg(b) AS mean_score_baseline,
       avg(c) AS mean_score_candidate, avg(c - b) AS mean_shift, avg(abs(c - b)) AS mean_abs_shift,
       CAST(count(*) FILTER (WHERE (b > 0.5) <> (c > 0.5)) AS BIGINT) AS n_flipped,
       100.0 * count(*) FILTER (WHERE (b > 0.5) <> (c > 0.5)) / count(*) AS flip_rate
FROM p JOIN ({_V}) v USING (review_id)
WHERE b IS NOT NULL AND c IS NOT NULL AND v.hospital_name IS NOT NULL
GROUP BY v.hospital_name
"""
