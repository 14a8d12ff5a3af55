"""Text quality from random-indexing word vectors and a small neural network.

Every term has a fixed random index vector. A term's word vector is the sum of the index vectors found
near it in the training texts. A document is the mean of its terms' vectors; a network with one
hidden layer turns that into a probability, and a temperature fitted on texts the network did not
see keeps it calibrated. Frequent words are terms of their own, others go by their shape (``Aa``,
``AA!``, ``a%``), which is what markup, shouting and debris have in common. A word that repeats the one before
it is a term of its own as well.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from reviewlens.llm.batches import WordValues, sample_per_label, steps, sums_by_text, with_columns_from_text
from reviewlens.llm.storage import keep

SIZE, HIDDEN, NEAR = 32, 24, 2
SHAPES = [(re.compile(r"[^\W\d_a-zß-öø-ÿ]+"), "A"), (re.compile(r"[^\W\d_A]+"), "a"), (re.compile(r"\d+"), "0"), (re.compile(r"([^\w\s])\1*"), r"\1")]


def shape(word: str) -> str:
    """Runs of capitals, small letters, digits and equal signs, one character for each; at most eight."""
    if word.isalpha() and word.islower():
        return " a"
    for pattern, sign in SHAPES:
        word = pattern.sub(sign, word)
    return " " + word[:8]


def index_vectors(count: int, seed: int = 7) -> np.ndarray:
    """Sparse random vectors of -1, 0 and 1."""
    return np.random.default_rng(seed).choice([-1.0, 0.0, 0.0, 0.0, 1.0], (count, SIZE)).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """Terms with their vectors, the network's weights and its temperature."""

    terms: dict[str, int]
    vectors: np.ndarray
    weights: tuple[np.ndarray, ...] | None = None
    temperature: float = 1.0

    def numbers(self, words: list[str]) -> np.ndarray:
        """The number of each word's term, with a checksum of the word; unknown shapes share one term."""
        find, other = self.terms.get, len(self.terms)
        rows = [(k if (k := find(w)) is not None else find(shape(w), other), crc32(w.encode())) for w in words]
        return np.array(rows, np.int64).reshape(-1, 2)

    def words(self) -> WordValues:
        return WordValues(self.numbers, cased=True)

    def terms_of(self, texts: list[bytes | None], words: WordValues) -> tuple[np.ndarray, np.ndarray]:
        """The term of every word in order, and where each text starts and ends among them."""
        values, bounds = words.of(texts)
        numbers, checksums = values.T
        again = np.append(False, checksums[1:] == checksums[:-1])[: len(numbers)]
        again[bounds[:-1][bounds[:-1] < len(numbers)]] = False
        return np.where(again, len(self.terms) + 1, numbers), bounds

    def pooled(self, texts: list[bytes | None], words: WordValues) -> np.ndarray:
        """The mean vector of each text; zeros without words."""
        numbers, bounds = self.terms_of(texts, words)
        out = np.zeros((len(texts), SIZE))
        for start in range(0, len(texts), 500):
            part = bounds[start : start + 501]
            sums = sums_by_text(self.vectors[numbers[part[0] : part[-1]]].astype(np.float64), part - part[0])
            out[start : start + 500] = sums / np.maximum(np.diff(part), 1)[:, None]
        return out

    def scores(self, texts: list[bytes | None], words: WordValues) -> np.ndarray:
        return 1 / (1 + np.exp(-logits(self.weights, self.pooled(texts, words)) / self.temperature))


def logits(weights: tuple[np.ndarray, ...], x: np.ndarray) -> np.ndarray:
    mean, spread, first, first_bias, second, second_bias = weights
    return np.tanh((x - mean) / spread @ first + first_bias) @ second + second_bias


def train(x: np.ndarray, label: np.ndarray, rounds: int = 1500, seed: int = 3) -> tuple[np.ndarray, ...]:
    """Full-batch Adam on the cross-entropy of a network with one hidden layer."""
    rng = np.random.default_rng(seed)
    mean, spread = x.mean(axis=0), x.std(axis=0) + 1e-6
    data = (x - mean) / spread
    values = [rng.normal(0, 0.3, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, 0.3, HIDDEN), np.zeros(())]
    first_moment, second_moment = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, rounds + 1):
        hidden = np.tanh(data @ values[0] + values[1])
        error = (1 / (1 + np.exp(-(hidden @ values[2] + values[3]))) - label) / len(label)
        back = np.outer(error, values[2]) * (1 - hidden**2)
        slopes = [data.T @ back + 1e-4 * values[0], back.sum(axis=0), hidden.T @ error + 1e-4 * values[2], error.sum()]
        for k, slope in enumerate(slopes):
            first_moment[k] = 0.9 * first_moment[k] + 0.1 * slope
            second_moment[k] = 0.999 * second_moment[k] + 0.001 * slope**2
            scale = np.sqrt(second_moment[k] / (1 - 0.999**step)) + 1e-8
            values[k] = values[k] - 0.01 * first_moment[k] / (1 - 0.9**step) / scale
    return mean, spread, *values


def fit_temperature(logit: np.ndarray, label: np.ndarray) -> float:
    """The temperature with the least cross-entropy on texts kept from the network."""
    if len(label) == 0:
        return 1.0
    choices = np.geomspace(0.5, 10, 60)
    loss = [np.logaddexp(0, np.where(label == 1, -1, 1) * logit / t).mean() for t in choices]
    return float(choices[int(np.argmin(loss))])


def fit(labelled: DataFrame, label: str = "quality", per_label: int = 5000, most_terms: int = 20_000) -> QualityModel:
    """Fit on ``doc_id``, ``text`` and a 0/1 label, using about ``per_label`` texts of each label at most.

    The ``most_terms`` commonest words and shapes of these texts get vectors. Rows without text or label teach nothing;
    with a single label, or none, every score is that label's share.
    """
    sample = sample_per_label(labelled.where(F.col("text").isNotNull()), label, per_label)
    sample = keep(sample.select("doc_id", "text", F.col(label).cast("int").alias("label")).repartition(8, "doc_id"), "quality-sample")
    words = sample.select(F.explode(F.split("text", "\\s+")).alias("word")).groupBy("word").count().where("count >= 10 and word != ''")
    common = [r.word for r in words.orderBy(F.desc("count"), "word").limit(most_terms).collect()]
    terms = dict.fromkeys([*common, *map(shape, common)])
    model = QualityModel({t: k for k, t in enumerate(terms)}, np.zeros((len(terms) + 2, SIZE), np.float32))
    model = QualityModel(model.terms, _word_vectors(sample, model))

    make = lambda: _pool(model)
    pooled = with_columns_from_text(sample, make, {"vector": "array<double>"}, ["doc_id", "label"]).toPandas().sort_values("doc_id")
    x = np.array(pooled.vector.tolist()).reshape(-1, SIZE)
    y = pooled.label.to_numpy()
    if len(set(y)) < 2:
        share = np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99)
        return QualityModel(model.terms, model.vectors, (np.zeros(SIZE), np.ones(SIZE), np.zeros((SIZE, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.log(share / (1 - share))))
    rest = np.arange(len(y)) % 5 == 0
    weights = train(x[~rest], y[~rest])
    return QualityModel(model.terms, model.vectors, weights, fit_temperature(logits(weights, x[rest]), y[rest]))


def _pool(model: QualityModel):
    words = model.words()
    return lambda texts: [list(model.pooled(texts, words))]


def _word_vectors(sample: DataFrame, model: QualityModel) -> np.ndarray:
    """Sum, for every term, the index vectors of the terms up to ``NEAR`` places away; then normalise."""

    def count(frames):
        vectors, words = index_vectors(len(model.terms) + 2), model.words()
        sums = np.zeros(vectors.shape, np.float64)
        for frame in frames:
            for part in steps([text.encode() for text in frame.text]):
                numbers, _ = model.terms_of(part, words)  # the first words of a text also count as near the last of the one before
                for gap in range(1, NEAR + 1):
                    for here, there in ((numbers[gap:], numbers[:-gap]), (numbers[:-gap], numbers[gap:])):
                        for k in range(SIZE):
                            sums[:, k] += np.bincount(here, vectors[there, k], len(sums))
        used = np.flatnonzero(np.abs(sums).sum(axis=1))
        if len(used):
            yield pd.DataFrame({"term": used, "vector": list(sums[used])})

    found = sample.select("text").mapInPandas(count, "term int, vector array<double>")
    total = found.groupBy("term").agg(F.array(*[F.sum(F.col("vector")[k]) for k in range(SIZE)]).alias("vector")).toPandas()
    vectors = index_vectors(len(model.terms) + 2).astype(np.float64)
    if len(total):
        near = np.array(total.vector.tolist())
        vectors[total.term.to_numpy()] += 3 * near / np.maximum(np.linalg.norm(near, axis=1, keepdims=True), 1e-9)
    return vectors.astype(np.float32)


def with_quality(docs: DataFrame, model: QualityModel, keep_columns: list[str] | None = None, name: str = "score") -> DataFrame:
    """Add the chance, 0 to 1, that each text is good. Null, empty and blank texts get that of a text of no terms."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        words = shared.value.words()
        return lambda texts: [shared.value.scores(texts, words)]

    return with_columns_from_text(docs, make, {name: "double"}, keep_columns)
