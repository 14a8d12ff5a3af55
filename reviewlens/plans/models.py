"""Sentiment-model jobs: split, vocabulary, weights, training, scoring and comparison.

Two fitted models exist. The *held-out* model is trained on the training
split of the labelled export and judged on its test rows; the *full* model is
trained on every labelled export row and explains the vocabulary's weights.
Both are saved under the session's shared folder, keyed by the export's files
and the code that fits them, so later jobs load the model trained last
instead of training again.
"""

from __future__ import annotations

from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens import config as C
from reviewlens import session
from reviewlens.operators import classify, evaluate, features, naive_bayes, signals
from reviewlens.operators.rates import pct
from reviewlens.plans import tables as TB
from reviewlens.plans.tables import EXPORT_STAGE_SQL as _EX, VALIDATED_REVIEWS_SQL as _V, _WS

EXPORT_ID = "export_row"


def _model_path(spark: SparkSession, tables_dir: str, kind: str) -> str:
    return session.stage_path(
        spark, f"sentiment_model_{kind}", TB.source_version(spark, tables_dir, TB.FEEDBACK_EXPORT),
        TB.code_digest(), _fit_digest(),
    )


def _fit_digest() -> str:
    import hashlib

    h = hashlib.sha1()
    for rel in ("operators/features.py", "operators/classify.py", "operators/logistic.py"):
        h.update((TB._PACKAGE / rel).read_bytes())
    return h.hexdigest()[:12]


def labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled export rows ``(export_row, review_text, label)``."""
    return TB.labelled_export(spark, tables_dir).select(
        EXPORT_ID, C.TEXT_COL, F.col("sentiment_label").alias(C.LABEL_COL)
    )


def split_rows(spark: SparkSession, tables_dir: str, *, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Labelled export rows with their ``split``."""
    return features.stratified_split(labelled(spark, tables_dir), id_col=EXPORT_ID, test_size=test_size, seed=seed)


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded 80/20 split of the labelled export keeping label proportions."""
    return split_rows(spark, tables_dir).select(EXPORT_ID, C.LABEL_COL, "split")


def ngram_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unigram and bigram vocabulary of the labelled export, with df, total and idf."""
    return features.ngram_vocabulary(labelled(spark, tables_dir), id_col=EXPORT_ID, text_col=C.TEXT_COL)


def tfidf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sublinear, L2-normalised TF-IDF weights of each labelled export row."""
    docs = labelled(spark, tables_dir)
    vectoriser = features.SublinearTfidf(inputCol=C.TEXT_COL, idCol=EXPORT_ID).fit(docs)
    return vectoriser.weights(docs).select(EXPORT_ID, "term", "weight")


def fit_held_out(spark: SparkSession, tables_dir: str) -> tuple[PipelineModel, DataFrame]:
    """Train on the training split and store model and split together as the current version."""
    rows = split_rows(spark, tables_dir)

    def write(folder: str) -> None:
        rows.write.parquet(f"{folder}/split")
        train = spark.read.parquet(f"{folder}/split").filter(F.col("split") == features.TRAIN)
        classify.save(classify.train(train, id_col=EXPORT_ID, text_col=C.TEXT_COL), f"{folder}/model")

    return _stored_model(spark, session.store_version(spark, _model_path(spark, tables_dir, "held_out"), write))


def _stored_model(spark: SparkSession, folder: str) -> tuple[PipelineModel, DataFrame]:
    return classify.load(f"{folder}/model"), spark.read.parquet(f"{folder}/split")


def held_out_model(spark: SparkSession, tables_dir: str) -> tuple[PipelineModel, DataFrame]:
    """The model last trained on the training split, and that split; trained now if there is none."""
    folder = session.current_version(spark, _model_path(spark, tables_dir, "held_out"))
    return _stored_model(spark, folder) if folder else fit_held_out(spark, tables_dir)


def full_model(spark: SparkSession, tables_dir: str) -> PipelineModel:
    """The model fitted on every labelled export row, stored and reused while the export stays the same."""
    path = _model_path(spark, tables_dir, "full")
    folder = session.current_version(spark, path)
    if folder:
        return classify.load(folder)
    model = classify.train(labelled(spark, tables_dir), id_col=EXPORT_ID, text_col=C.TEXT_COL)
    session.store_version(spark, path, lambda p: classify.save(model, p))
    return model


def _test_metrics(scored: DataFrame, model_name: str) -> DataFrame:
    rows = scored.select(
        F.lit(model_name).alias("model_name"), F.col(C.LABEL_COL).cast("int").alias("label"),
        F.col("y_prob_positive").alias("score"),
    )
    return rows


def train_sentiment_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the held-out model, save it with its split, and report test quality."""
    model, split = fit_held_out(spark, tables_dir)
    test = split.filter(F.col("split") == features.TEST)
    scored = classify.score(model, test)
    m = evaluate.compare_models(_test_metrics(scored, "tfidf_logreg"))
    counts = split.agg(
        F.count_if(F.col("split") == features.TRAIN).alias("n_train"),
        F.count_if(F.col("split") == features.TEST).alias("n_test"),
    )
    n_train = counts.select("n_train").scalar()
    n_test = counts.select("n_test").scalar()
    return m.select(
        n_train.cast("long").alias("n_train"), n_test.cast("long").alias("n_test"),
        "accuracy", "precision", "recall", "f1", "weighted_f1", "roc_auc",
    )


def export_key_results(spark: SparkSession, tables_dir: str, *, output: str | None = None) -> DataFrame:
    """From the raw export to its headline figures: labels, concerns, mismatches and the model's held-out quality.

    The cleaned and the flagged stage are written under ``output``. Among
    categories with equal counts the first of the lexicon is the top one.
    """
    path = output or session.run_path(spark, "key_results")
    TB.export_stage(spark, tables_dir).write.parquet(f"{path}/stage")
    signals.concern_flags(spark.read.parquet(f"{path}/stage")).write.parquet(f"{path}/flagged")
    flagged = spark.read.parquet(f"{path}/flagged")
    positive, negative, found = F.col("sentiment_label") == 1, F.col("sentiment_label") == 0, F.col(C.ANY_FLAG) == 1
    top = F.array_max(F.array(*[
        F.struct(F.count_if(F.col(C.flag_col(c)) == 1).alias("n"), F.lit(-i).alias("place"), F.lit(c).alias("category"))
        for i, c in enumerate(C.DEFAULT_LEXICON)]))
    counts = flagged.agg(
        F.count(F.lit(1)).alias("n_reviews"), F.count_if(positive).alias("n_positive"), F.count_if(negative).alias("n_negative"),
        F.count_if(found).alias("n_flagged"), F.count_if(positive & found).alias("n_type_a"),
        F.count_if(negative & ~found).alias("n_type_b"), top.alias("top"))
    model, split = held_out_model(spark, tables_dir)
    scored = classify.score(model, split.filter(F.col("split") == features.TEST))
    quality = evaluate.compare_models(_test_metrics(scored, "tfidf_logreg")).select(F.struct("accuracy", "roc_auc")).scalar()
    return counts.select(
        "n_reviews", "n_positive", "n_negative", "n_flagged", "n_type_a", "n_type_b", F.col("top.category").alias("top_category"),
        pct(F.col("top.n"), F.col("n_reviews")).alias("top_category_rate"),
        quality["accuracy"].alias("accuracy"), quality["roc_auc"].alias("roc_auc"))


def compare_lexicon_and_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyword rule and the held-out model scored on the same test rows."""
    model, split = held_out_model(spark, tables_dir)
    test = split.filter(F.col("split") == features.TEST)
    scored = classify.score(model, test)
    model_rows = _test_metrics(scored, "tfidf_logreg")
    rule = signals.lexicon_predict(signals.concern_flags(test))
    rule_pred = rule.select(
        F.lit("lexicon_heuristic").alias("model_name"), F.col(C.LABEL_COL).cast("int").alias("label"),
        F.col("y_pred"),
    )
    rule_scores = evaluate.class_scores(rule_pred).select(
        "model_name", "accuracy", F.col("precision_1").alias("precision"), F.col("recall_1").alias("recall"),
        F.col("f1_1").alias("f1"), "weighted_f1", F.lit(None).cast("double").alias("roc_auc"),
    )
    model_scores = evaluate.compare_models(model_rows)
    return rule_scores.unionByName(model_scores).withColumnRenamed("model_name", "model")


def score_new_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every validated scraped review with the held-out model that was saved last."""
    model, _ = held_out_model(spark, tables_dir)
    v = TB.validated_reviews(spark, tables_dir).select(C.ID_COL, C.TEXT_COL)
    return score_with(model, v, C.ID_COL)


def score_with(model: PipelineModel, rows: DataFrame, id_col: str) -> DataFrame:
    """Score rows keyed by ``id_col`` with a model whose vectoriser expects the export id."""
    stage = model.stages[0]
    trained_id = stage.getOrDefault(stage.idCol)
    keyed = rows.withColumnRenamed(id_col, trained_id) if id_col != trained_id else rows
    out = classify.score(model, keyed)
    if id_col != trained_id:
        out = out.withColumnRenamed(trained_id, id_col)
    return out.select(id_col, "y_pred", "y_prob_positive")


def train_own_model(spark: SparkSession, tables_dir: str, *, design: Estimator | None = None, model_dir: str | None = None) -> DataFrame:
    """Train the caller's model design on the labelled export, make it the saved model, and score all reviews with it.

    ``design`` is any ``pyspark.ml`` estimator or pipeline (default: naive Bayes on word counts). A new
    ``model_dir`` first gets the default model, so that it never lacks one; the caller's then replaces it, and
    scoring loads what was saved last.
    """
    path = model_dir or session.run_path(spark, "own_model")
    if session.current_version(spark, path) is None:
        session.store_version(spark, path, lambda p: classify.save(full_model(spark, tables_dir), p))
    model = classify.train(labelled(spark, tables_dir), id_col=EXPORT_ID, text_col=C.TEXT_COL, design=design or naive_bayes.WordNaiveBayes())
    session.store_version(spark, path, lambda p: classify.save(model, p))
    return score_with_saved_model(spark, tables_dir, path)


def score_with_saved_model(spark: SparkSession, tables_dir: str, model_dir: str) -> DataFrame:
    """Every validated review scored by the model saved last in ``model_dir``, whatever its design."""
    model = classify.load(session.current_version(spark, model_dir))
    v = TB.validated_reviews(spark, tables_dir).select(F.col(C.ID_COL).alias(EXPORT_ID), C.TEXT_COL)
    return classify.score(model, v).select(F.col(EXPORT_ID).alias(C.ID_COL), "y_pred", "y_prob_positive")


def train_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients of the full model, one row per term plus the intercept."""
    return classify.coefficients(full_model(spark, tables_dir))


def score_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every validated review scored by the full model."""
    v = TB.validated_reviews(spark, tables_dir).select(C.ID_COL, C.TEXT_COL)
    return score_with(full_model(spark, tables_dir), v, C.ID_COL)


def explain_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each term of each validated review pushes the full model towards a positive label."""
    v = TB.validated_reviews(spark, tables_dir).select(F.col(C.ID_COL).alias(EXPORT_ID), C.TEXT_COL)
    return classify.explain(full_model(spark, tables_dir), v).withColumnRenamed(EXPORT_ID, C.ID_COL)


def top_features(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The terms with the largest and smallest coefficients of the full model."""
    return classify.top_features(classify.coefficients(full_model(spark, tables_dir)), n)


def model_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the held-out model (replacing a copy), reload it without refitting, and score both ways.

    The held-out model is the stored one when present, else it is fitted
    here; either way the copy is saved twice to the same fresh folder of this
    run, so the second save replaces the first, and scoring uses the reloaded
    copy.
    """
    model, split = held_out_model(spark, tables_dir)
    path = session.run_path(spark, "sentiment_model")
    classify.save(model, path)
    classify.save(model, path, replace=True)
    reloaded = classify.load(path)
    rows = split.select(EXPORT_ID, C.TEXT_COL)
    before = classify.score(model, rows).select(EXPORT_ID, "y_prob_positive")
    after = classify.score(reloaded, rows).select(EXPORT_ID, F.col("y_prob_positive").alias("y_prob_reloaded"))
    return before.join(after, EXPORT_ID)


# ---------------------------------------------------------------- reference SQL

_DOC_TERMS = f"""
WITH d AS (SELECT export_row, regexp_extract_all(lower(coalesce(review_text, '')), '[\\pL\\pN_]{{2,}}') AS tok
           FROM ({_EX}) WHERE sentiment_label IN (0, 1)),
     t AS (SELECT export_row, unnest(tok) AS term FROM d
           UNION ALL
           SELECT export_row, unnest(list_transform(range(1, len(tok)), lambda i: tok[i] || ' ' || tok[i + 1])) FROM d)
SELECT export_row, term, CAST(count(*) AS INTEGER) AS c FROM t GROUP BY export_row, term
"""

NGRAM_VOCABULARY_SQL = f"""
WITH dt AS ({_DOC_TERMS}),
     n AS (SELECT count(*) AS n FROM ({_EX}) WHERE sentiment_label IN (0, 1)),
     kept AS (SELECT term, count(*) AS df, sum(c) AS total FROM dt GROUP BY term HAVING count(*) >= 2
              ORDER BY total DESC, term LIMIT 10000)
SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_index, CAST(df AS BIGINT) AS df,
       CAST(total AS BIGINT) AS total, 1.0 + ln((1.0 + (SELECT n FROM n)) / (1.0 + df)) AS idf
FROM kept
"""

TFIDF_WEIGHTS_SQL = f"""
WITH raw AS (SELECT dt.export_row, dt.term, (1.0 + ln(dt.c)) * v.idf AS r
             FROM ({_DOC_TERMS}) dt JOIN ({NGRAM_VOCABULARY_SQL}) v USING (term))
SELECT export_row, term, r / sqrt(sum(r * r) OVER (PARTITION BY export_row)) AS weight FROM raw
"""

TRAIN_OWN_MODEL_SQL = f"""
WITH d AS (SELECT export_row, sentiment_label AS label, regexp_extract_all(lower(review_text), '[^{_WS}]+') AS words
           FROM ({_EX}) WHERE sentiment_label IN (0, 1)),
     w AS (SELECT word, count(*) FILTER (WHERE label = 0) AS c0, count(*) FILTER (WHERE label = 1) AS c1
           FROM (SELECT label, unnest(words) AS word FROM d) GROUP BY word),
     t AS (SELECT count(*) AS size, sum(c0) AS t0, sum(c1) AS t1 FROM w),
     n AS (SELECT ln((1 + count(*) FILTER (WHERE label = 1)) / (1 + count(*) FILTER (WHERE label = 0))) AS prior FROM d),
     s AS (SELECT review_id, sum(ln((1 + c1) / (size + t1)) - ln((1 + c0) / (size + t0))) AS odds
           FROM (SELECT review_id, unnest(regexp_extract_all(lower(review_text), '[^{_WS}]+')) AS word FROM ({_V})) JOIN w USING (word), t
           GROUP BY review_id)
SELECT review_id, CAST(1 / (1 + exp(-(prior + coalesce(odds, 0)))) > 0.5 AS INTEGER) AS y_pred,
       1 / (1 + exp(-(prior + coalesce(odds, 0)))) AS y_prob_positive
FROM ({_V}) LEFT JOIN s USING (review_id), n
"""
