"""Split, TF-IDF, logistic regression, model round trip and topics."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlens.operators import classify, features

# Made-up short reviews for the feature and model tests.
DOCS = [(1, "good care good", 1), (2, "good care", 1), (3, "bad care", 0)]
DOC_SCHEMA = "id long, text string, label int"


def test_split_quotas():
    assert features.split_quotas({1: 712, 0: 265}, 0.2) == {1: 143, 0: 53}
    with pytest.raises(ValueError):
        features.split_quotas({1: 10, 0: 1}, 0.2)


def test_split_is_exact_disjoint_and_stable(spark):
    rows = [(i, i % 3 == 0 and 1 or 0) for i in range(1, 1001)]
    df = spark.createDataFrame(rows, "id long, label int")
    a = features.stratified_split(df, id_col="id", bucket_bits=4)
    got = {(r["label"], r["split"]): 0 for r in a.collect()}
    counts = a.groupBy("label", "split").count().collect()
    c = {(r["label"], r["split"]): r["count"] for r in counts}
    n1, n0 = sum(1 for _, l in rows if l == 1), sum(1 for _, l in rows if l == 0)
    q = features.split_quotas({1: n1, 0: n0}, 0.2)
    assert c[(1, "test")] == q[1] and c[(0, "test")] == q[0]
    assert a.count() == 1000 and a.select("id").distinct().count() == 1000
    b = features.stratified_split(df.repartition(7), id_col="id", bucket_bits=4)
    assert {r["id"] for r in a.filter("split = 'test'").collect()} == {r["id"] for r in b.filter("split = 'test'").collect()}
    assert got


def test_tfidf_example(spark):
    df = spark.createDataFrame(DOCS, DOC_SCHEMA)
    vocab = features.ngram_vocabulary(df, id_col="id", text_col="text")
    idf = {r["term"]: r["idf"] for r in vocab.collect()}
    assert set(idf) == {"care", "good", "good care"}
    assert idf["care"] == pytest.approx(1.0) and idf["good"] == pytest.approx(1 + math.log(4 / 3))
    counts = features.document_terms(df, id_col="id", text_col="text")
    w = {(r["id"], r["term"]): r["weight"] for r in features.tfidf_weights(counts, vocab, id_col="id").collect()}
    assert w[(1, "care")] == pytest.approx(0.367321, abs=1e-6)
    assert w[(1, "good")] == pytest.approx(0.800846, abs=1e-6)
    assert w[(2, "good care")] == pytest.approx(0.619805, abs=1e-6)
    assert w[(3, "care")] == pytest.approx(1.0)
    model = features.SublinearTfidf(inputCol="text", idCol="id").fit(df)
    unseen = spark.createDataFrame([(9, "unseen")], "id long, text string")
    vec = model.transform(unseen).collect()[0]["features"]
    assert vec.numNonzeros() == 0 and vec.size == 3


def _newton(X, y, w_class):
    """Exact minimiser of 0.5*|w|^2 + sum s_i logloss_i (intercept unpenalised)."""
    n, d = X.shape
    Xa = np.hstack([X, np.ones((n, 1))])
    beta = np.zeros(d + 1)
    reg = np.eye(d + 1)
    reg[-1, -1] = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-Xa @ beta))
        g = Xa.T @ (w_class * (p - y)) + reg @ beta
        H = Xa.T @ (Xa * (w_class * p * (1 - p))[:, None]) + reg
        step = np.linalg.solve(H, g)
        beta -= step
        if np.abs(step).max() < 1e-13:
            break
    return beta


def test_logistic_regression_matches_exact_minimiser(spark):
    rng = np.random.default_rng(0)
    words = ["kind", "rude", "clean", "dirty", "slow", "fast", "nice", "bad"]
    rows = []
    for i in range(120):
        picked = rng.choice(words, size=rng.integers(2, 6))
        label = int(sum(w in ("kind", "clean", "fast", "nice") for w in picked) >= len(picked) / 2)
        rows.append((i, " ".join(picked), label))
    df = spark.createDataFrame(rows, DOC_SCHEMA)
    model = classify.train(df, id_col="id", text_col="text")
    tfidf = model.stages[0]
    vocab = tfidf.getOrDefault(tfidf.vocabulary)
    weights = tfidf.weights(df).collect()
    X = np.zeros((len(rows), len(vocab)))
    for r in weights:
        X[r["id"], r["term_index"]] = r["weight"]
    y = np.array([r[2] for r in rows], dtype=float)
    n1 = y.sum()
    s = np.where(y == 1, len(y) / (2 * n1), len(y) / (2 * (len(y) - n1)))
    exact = _newton(X, y, s)
    coefs = {r["term"]: r["coefficient"] for r in classify.coefficients(model).collect()}
    got = np.array([coefs[t] for t in vocab] + [coefs["(intercept)"]])
    assert np.allclose(got, exact, rtol=1e-3, atol=1e-6)


def test_model_roundtrip_scores_identically(spark, tmp_path):
    df = spark.createDataFrame(DOCS * 3 and [(i, t, l) for i, (_, t, l) in enumerate(DOCS * 4)], DOC_SCHEMA)
    model = classify.train(df, id_col="id", text_col="text")
    path = str(tmp_path / "model")
    classify.save(model, path)
    with pytest.raises(Exception, match="already exists"):
        classify.save(model, path)
    classify.save(model, path, replace=True)
    again = classify.load(path)
    a = {r["id"]: r["y_prob_positive"] for r in classify.score(model, df).collect()}
    b = {r["id"]: r["y_prob_positive"] for r in classify.score(again, df).collect()}
    assert a == b


def test_weighted_logistic_regression_exact_on_mixed_vectors(spark, tmp_path):
    from pyspark.ml.linalg import Vectors, VectorUDT
    from pyspark.sql.types import DoubleType, StructField, StructType

    from reviewlens.operators.logistic import WeightedLogisticModel, WeightedLogisticRegression

    rng = np.random.default_rng(3)
    X = rng.normal(size=(60, 4)) * (rng.random((60, 4)) < 0.6)
    y = (X @ np.array([1.5, -2.0, 0.5, 0.0]) + rng.normal(scale=0.8, size=60) > 0).astype(float)
    s = rng.uniform(0.5, 2.0, size=60)
    X[7] = 0.0  # a row with no features at all
    rows = []
    for i in range(60):
        nz = np.nonzero(X[i])[0]
        vec = Vectors.dense(X[i]) if i % 2 else Vectors.sparse(4, nz.tolist(), X[i, nz].tolist())
        rows.append((vec, float(y[i]), float(s[i])))
    schema = StructType([StructField("features", VectorUDT()), StructField("label", DoubleType()), StructField("w", DoubleType())])
    df = spark.createDataFrame(rows, schema)
    model = WeightedLogisticRegression(weightCol="w", regParam=0.5, tol=1e-10).fit(df)
    # Exact minimiser of 0.5 * 0.5 * |w|^2 + sum s_i logloss_i.
    exact = _newton(X / np.sqrt(0.5), y, s)
    exact[:4] /= np.sqrt(0.5)
    got = np.array(model.getOrDefault(model.coefficients) + [model.getOrDefault(model.intercept)])
    assert np.allclose(got, exact, rtol=1e-6, atol=1e-9)
    path = str(tmp_path / "lr")
    model.write().overwrite().save(path)
    again = WeightedLogisticModel.load(path)
    a = [r["probability_positive"] for r in model.transform(df).collect()]
    b = [r["probability_positive"] for r in again.transform(df).collect()]
    margin = X @ got[:4] + got[4]
    assert a == b and np.allclose(a, 1 / (1 + np.exp(-margin)), rtol=0, atol=1e-12)


def test_scoring_without_vectors_equals_pipeline_transform(spark):
    df = spark.createDataFrame([(i, t, l) for i, (_, t, l) in enumerate(DOCS * 4)], DOC_SCHEMA)
    model = classify.train(df, id_col="id", text_col="text")
    odd = spark.createDataFrame(
        [(100, "good good care bad", 1), (101, "nothing known here", 0), (102, None, 0), (103, "", 1)], DOC_SCHEMA
    )
    rows = df.unionByName(odd)
    fast = {r["id"]: r["y_prob_positive"] for r in classify.score(model, rows).collect()}
    full = {r["id"]: r[classify.PROBABILITY] for r in model.transform(rows).collect()}
    assert fast == full and len(fast) == rows.count()
    lr = model.stages[-1]
    assert fast[101] == fast[102] == 1 / (1 + math.exp(-lr.getOrDefault(lr.intercept)))


def test_term_contributions_add_up_to_the_log_odds(spark, small):
    from reviewlens.plans import models

    intercept = models.train_classifier(spark, small).filter("term = '(intercept)'").first()["coefficient"]
    sums = {r[0]: r[1] for r in models.explain_predictions(spark, small).groupBy("review_id").agg(F.sum("contribution")).collect()}
    for r in models.score_reviews(spark, small).collect():
        assert math.log(r["y_prob_positive"] / (1 - r["y_prob_positive"])) == pytest.approx(sums.get(r["review_id"], 0.0) + intercept, abs=1e-8)


def test_retraining_replaces_the_model_that_scores(spark, small):
    from reviewlens import session
    from reviewlens.plans import models

    path = models._model_path(spark, small, "held_out")
    models.held_out_model(spark, small)
    before = session.current_version(spark, path)
    models.train_sentiment_classifier(spark, small)
    assert session.current_version(spark, path) != before
    key = models.export_key_results(spark, small).first()
    assert key["n_reviews"] >= key["n_positive"] + key["n_negative"] and 0 <= key["roc_auc"] <= 1


def test_own_designs_are_trained_saved_and_used(spark, small, tmp_path):
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.feature import HashingTF, Tokenizer

    from reviewlens.plans import models

    design = Pipeline(stages=[Tokenizer(inputCol="review_text", outputCol="words"), HashingTF(inputCol="words", outputCol="features"), NaiveBayes()])
    path = str(tmp_path / "model")
    first = models.train_own_model(spark, small, design=design, model_dir=path)
    assert first.count() == models.score_reviews(spark, small).count()
    assert first.filter("y_prob_positive between 0 and 1 and y_pred = cast(y_prob_positive > 0.5 as int)").count() == first.count()
    second = models.train_own_model(spark, small, model_dir=path)
    later = models.score_with_saved_model(spark, small, path)
    assert second.exceptAll(later).isEmpty() and not first.exceptAll(later).isEmpty()


def test_naive_bayes_counts_words(spark, tmp_path):
    from reviewlens.operators.naive_bayes import WordNaiveBayes, WordNaiveBayesModel

    docs = spark.createDataFrame([("good good care", 1), ("bad care", 0), (None, 1)], "review_text string, label int")
    model = WordNaiveBayes().fit(docs)
    model.save(str(tmp_path / "words"))
    rows = spark.createDataFrame([(1, "GOOD good"), (2, "unknown"), (3, None), (4, "bad")], "id int, review_text string")
    got = {r.id: r.prob_positive for r in WordNaiveBayesModel.load(str(tmp_path / "words")).transform(rows).collect()}
    prior, good, bad = math.log(3 / 2), math.log((3 / 6) / (1 / 5)), math.log((1 / 6) / (2 / 5))
    chance = lambda odds: pytest.approx(1 / (1 + math.exp(-odds)), abs=1e-12)
    assert got == {1: chance(prior + 2 * good), 2: chance(prior), 3: chance(prior), 4: chance(prior + bad)}


def test_many_alike_rows_need_few_solver_passes(spark, monkeypatch):
    """Features that nearly always come together make a badly conditioned problem, the more so with heavy rows."""
    from pyspark.ml.linalg import Vectors

    from reviewlens.operators import logistic

    rng = np.random.default_rng(5)
    base = rng.normal(size=(1500, 30))
    X = np.hstack([base, base + 0.01 * rng.normal(size=base.shape)])
    y = (base @ rng.normal(size=30) + 3 * rng.normal(size=1500) > 0).astype(float)
    df = spark.createDataFrame([(Vectors.dense(x), float(t), 1000.0) for x, t in zip(X, y)], ["features", "label", "w"])
    passes, one_pass = [], logistic._NewtonSolver._pass
    monkeypatch.setattr(logistic._NewtonSolver, "_pass", lambda *args: passes.append(1) or one_pass(*args))
    monkeypatch.setattr(logistic, "BLOCK_ENTRIES", 5_000)
    model = logistic.WeightedLogisticRegression(weightCol="w").fit(df)
    got = np.array(model.getOrDefault(model.coefficients) + [model.getOrDefault(model.intercept)])
    assert np.allclose(got, _newton(X, y, np.full(1500, 1000.0)), rtol=1e-5, atol=1e-7)
    assert len(passes) < 60


def test_terms_are_counted_in_as_many_partitions_as_set(spark):
    """Short texts must not be merged into few partitions, as their terms take far more room."""
    df = spark.createDataFrame([(i, t, l) for i, (_, t, l) in enumerate(DOCS * 4)], DOC_SCHEMA)
    counts = features.document_terms(df, id_col="id", text_col="text")
    assert counts.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_terms_are_weighed_where_their_text_lies(spark):
    """No row per term is shuffled to weigh or score texts, so a task needs no more memory when there are more texts."""
    df = spark.createDataFrame([(i, t, l) for i, (_, t, l) in enumerate(DOCS * 4)], DOC_SCHEMA)
    model = classify.train(df, id_col="id", text_col="text")
    for result in (model.stages[0].weights(df), model.transform(df), classify.score(model, df)):
        plan = result._jdf.queryExecution().executedPlan().toString()
        assert "ArrowEvalPython" in plan and "hashpartitioning" not in plan and "Window" not in plan


def test_vocabulary_counts_agree_with_rows_of_terms(spark, monkeypatch):
    # Made-up texts with repeats, other scripts, pairs across a text's end and no tokens at all.
    texts = ["good care good care", "care good", "नमस्ते care", "", None, "a b", "Good_care 24 24 24", "good care"]
    df = spark.createDataFrame(list(enumerate(texts * 3)), "id long, text string").repartition(3)
    monkeypatch.setattr(features, "HELD_TOKENS", 5)
    counts = features.document_terms(df, id_col="id", text_col="text")
    expected = features.vocabulary_from_counts(counts, df.count()).collect()
    assert sorted(features.ngram_vocabulary(df, id_col="id", text_col="text").collect()) == sorted(expected)
    weights = features.tfidf_weights(counts, features.vocabulary_from_counts(counts, df.count()), id_col="id").collect()
    got = features.SublinearTfidf(inputCol="text", idCol="id").fit(df).weights(df).collect()
    assert {r[:3]: pytest.approx(r[3], abs=1e-12) for r in weights} == {r[:3]: r[3] for r in got} and len(got) == len(weights)


def test_sample_that_guides_the_solver_has_rare_terms(spark, monkeypatch):
    """Evenly drawn rows would lack them. The rows taken stand for all rows."""
    from pyspark.ml.linalg import Vectors

    from reviewlens.operators import logistic

    common, rare = 20, 10
    # One row in nine of the first 1,800 has a rare term alone, each term 20 times; the others have five common terms.
    terms = [[common + i // 9 % rare] if i % 9 == 4 and i < 1_800 else sorted({(i * 7 + k * k) % common for k in range(5)}) for i in range(4_000)]
    rows = [(Vectors.sparse(common + rare, t, [1.0] * len(t)), float(i % 2), 100.0) for i, t in enumerate(terms)]
    df = spark.createDataFrame(rows, ["features", "label", "w"]).coalesce(1)
    samples, move = [], logistic._SampleHessian.move
    monkeypatch.setattr(logistic._SampleHessian, "move", lambda self, *args: samples.append(self) or move(self, *args))
    monkeypatch.setattr(logistic, "SAMPLE_ENTRIES", 2_200)
    logistic.WeightedLogisticRegression(weightCol="w", maxIter=1).fit(df)
    sample = samples[0]
    assert set(sample.used) == set(range(common + rare + 1)) and len(sample.j) < 4_000
    weight = np.bincount(sample.j, np.repeat(sample.s, np.diff(sample.row_starts, append=len(sample.j))), common + rare)
    exact = np.bincount(np.concatenate(terms), minlength=common + rare) * 100.0
    assert np.allclose(weight[:-1], exact, rtol=0.3)
