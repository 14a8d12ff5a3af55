"""The TF-IDF logistic-regression sentiment classifier.

The objective is ``0.5 * ||w||^2 / C + sum_i s_i * logloss_i`` with balanced
class weights ``s_i = n / (2 * n_label)`` and an unpenalised intercept. It is
solved to its exact minimum by the Newton-CG estimator of
``reviewlens.operators.logistic``; the vectoriser and the fitted coefficients
form one MLlib pipeline that saves and loads as a unit.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.operators.features import SublinearTfidf, SublinearTfidfModel
from reviewlens.operators.logistic import WeightedLogisticModel, WeightedLogisticRegression, chance
from reviewlens.operators.rates import with_rank

WEIGHT = "__class_weight"
PROBABILITY = "__prob_positive"


def with_balanced_weights(df: DataFrame, label_col: str = "label", weight_col: str = WEIGHT) -> DataFrame:
    """Add ``n / (2 * n_label)`` per row from a per-label count (one row per label)."""
    counts = df.groupBy(label_col).agg(F.count(F.lit(1)).alias("__nl"))
    # One window over a row per label.
    every = Window.partitionBy()
    n, k = F.sum("__nl").over(every), F.count(F.lit(1)).over(every)
    weights = counts.select(label_col, (n.cast("double") / (k.cast("double") * F.col("__nl"))).alias(weight_col))
    return df.join(F.broadcast(weights), label_col)


def sentiment_pipeline(
    *,
    id_col: str,
    text_col: str,
    label_col: str = "label",
    min_df: int = 2,
    max_features: int = 10_000,
    max_iter: int = 100,
    tol: float = 1e-7,
    c: float = 1.0,
) -> Pipeline:
    """Vectoriser and L2 logistic regression as one MLlib pipeline.

    ``tol`` bounds the gradient norm at the solution; with the unit penalty it
    also bounds each coefficient's distance from the exact minimiser.
    """
    tfidf = SublinearTfidf(inputCol=text_col, outputCol="features", idCol=id_col, minDF=min_df, maxFeatures=max_features)
    lr = WeightedLogisticRegression(
        featuresCol="features",
        labelCol=label_col,
        weightCol=WEIGHT,
        regParam=1.0 / c,
        fitIntercept=True,
        maxIter=max_iter,
        tol=tol,
        probabilityCol=PROBABILITY,
    )
    return Pipeline(stages=[tfidf, lr])


def train(
    docs: DataFrame,
    *,
    id_col: str,
    text_col: str,
    label_col: str = "label",
    design: Estimator | None = None,
    **params,
) -> PipelineModel:
    """Fit the pipeline on labelled documents (persisted while fitting).

    ``design`` is any unfitted estimator or pipeline to fit in place of the default one. It finds the id, text
    and label columns and balanced class weights in ``WEIGHT``.
    """
    docs = docs.select(id_col, text_col, F.col(label_col).cast("double").alias(label_col)).persist()
    try:
        default = lambda: sentiment_pipeline(id_col=id_col, text_col=text_col, label_col=label_col, **params)
        model = (Pipeline(stages=[design]) if design else default()).fit(with_balanced_weights(docs, label_col))
    finally:
        docs.unpersist()
    return model


def score(model: PipelineModel, rows: DataFrame, *, threshold: float = 0.5) -> DataFrame:
    """Add ``y_prob_positive`` and ``y_pred`` (1 when the probability exceeds the threshold).

    A model of another design gives the chance of label 1 as a number, or as the second entry of a vector.
    """
    keep = [c for c in rows.columns]
    if _is_sentiment_model(model):
        out, positive = _with_probability(model, rows), F.col(PROBABILITY)
    else:
        out, name = model.transform(rows), probability_column(model)
        positive = vector_to_array(F.col(name))[1] if dict(out.dtypes)[name] == "vector" else F.col(name)
    return out.select(*keep, positive.alias("y_prob_positive")).withColumn(
        "y_pred", (F.col("y_prob_positive") > threshold).cast("int")
    )


def probability_column(model: PipelineModel) -> str:
    """The column in which a fitted pipeline's last stage that has one gives its probabilities."""
    stages = list(model.stages)
    while stages:
        stage = stages.pop()
        if isinstance(stage, PipelineModel):
            stages += stage.stages
        elif stage.hasParam("probabilityCol"):
            return stage.getOrDefault("probabilityCol")
    raise ValueError("no stage of the model gives probabilities")


def _is_sentiment_model(model: PipelineModel) -> bool:
    stages = model.stages
    return len(stages) == 2 and isinstance(stages[0], SublinearTfidfModel) and isinstance(stages[1], WeightedLogisticModel)


def _with_probability(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """The vectoriser and classifier applied without building vectors.

    Each row's weights meet the coefficients where its text lies, with the same products in the same order
    as in the pipeline's own transform, so both give identical probabilities. Rows with no known term score the
    intercept alone.
    """
    tfidf, lr = model.stages
    margin = tfidf.weighted_sum(lr.getOrDefault(lr.coefficients), lr.getOrDefault(lr.intercept))
    return rows.withColumn(PROBABILITY, chance(margin))


def explain(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Per document and known term: its TF-IDF ``weight`` and ``contribution`` to the log-odds of label 1.

    A document's contributions and the intercept add up to the log-odds of its score.
    """
    tfidf, lr = model.stages
    coef = lr.getOrDefault(lr.coefficients)
    table = rows.sparkSession.createDataFrame([(i, float(c)) for i, c in enumerate(coef)], "term_index int, coefficient double")
    return tfidf.weights(rows).join(F.broadcast(table), "term_index").select(
        tfidf.getOrDefault(tfidf.idCol), "term", "weight", (F.col("weight") * F.col("coefficient")).alias("contribution"))


def coefficients(model: PipelineModel) -> DataFrame:
    """``(term, coefficient)`` per vocabulary term plus ``'(intercept)'``.

    The coefficient vector is model state of vocabulary size.
    """
    tfidf, lr = model.stages[0], model.stages[-1]
    spark = SparkSession.getActiveSession()
    terms = tfidf.getOrDefault(tfidf.vocabulary)
    coefs = lr.getOrDefault(lr.coefficients)
    rows = [(t, float(w)) for t, w in zip(terms, coefs)] + [("(intercept)", float(lr.getOrDefault(lr.intercept)))]
    return spark.createDataFrame(rows, "term string, coefficient double")


def top_features(coefs: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` largest coefficients (descending) and ``n`` smallest (ascending)."""
    terms = coefs.filter(F.col("term") != "(intercept)")
    pos = terms.orderBy(F.col("coefficient").desc(), F.col("term").asc()).limit(n)
    neg = terms.orderBy(F.col("coefficient").asc(), F.col("term").asc()).limit(n)
    pos = with_rank(pos, [F.col("coefficient").desc(), F.col("term").asc()]).withColumn("direction", F.lit("positive"))
    neg = with_rank(neg, [F.col("coefficient").asc(), F.col("term").asc()]).withColumn("direction", F.lit("negative"))
    return pos.unionByName(neg).select("direction", "rank", "term", "coefficient")


def save(model: PipelineModel, path: str, *, replace: bool = False) -> None:
    """Save a fitted pipeline; ``replace`` is for a folder this run saved to already."""
    writer = model.write()
    (writer.overwrite() if replace else writer).save(path)


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)
