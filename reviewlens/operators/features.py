"""Train/test split, n-gram vocabulary and sublinear TF-IDF features.

The vocabulary keeps terms found in at least ``min_df`` documents, then the
``max_features`` most frequent by total occurrences (ties by term), so its
size has a fixed bound and it is safe to broadcast. Weights are
``(1 + ln count) * idf`` with ``idf = 1 + ln((1 + n) / (1 + df))``, divided by
each document's L2 norm; MLlib's ``IDF`` lacks the leading ``1 +`` and has no
sublinear option, so the weights are DataFrame expressions.

Finding and weighing the terms of a text needs nothing but the text and the
vocabulary, so it is a column expression: Spark cuts the text into tokens, and
Python looks up the tokens of some thousand texts at once as numbers. No term
becomes a row of its own unless the caller asks for such rows. Only the counts
behind the vocabulary are shuffled, after each task has summed up its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens import session
from reviewlens.functions import text as TX

TEST, TRAIN = "test", "train"
#: Tokens that a task counts at once for the vocabulary, about.
HELD_TOKENS = 2_000_000


# ---------------------------------------------------------------- split

def split_quotas(label_counts: dict[int, int], test_size: float) -> dict[int, int]:
    """Test rows per label: ``floor(test_size * n_l)`` plus one for the labels
    with the largest fractional parts until ``ceil(test_size * n)`` is reached."""
    small = [lab for lab, n in label_counts.items() if n < 2]
    if small:
        raise ValueError(f"labels with fewer than two rows cannot be split: {sorted(small)}")
    n = sum(label_counts.values())
    total = math.ceil(test_size * n)
    exact = {lab: test_size * c for lab, c in label_counts.items()}
    quota = {lab: math.floor(v) for lab, v in exact.items()}
    order = sorted(label_counts, key=lambda lab: (-(exact[lab] - quota[lab]), lab))
    for lab in order[: max(0, total - sum(quota.values()))]:
        quota[lab] += 1
    return quota


def stratified_split(
    df: DataFrame,
    *,
    id_col: str,
    label_col: str = "label",
    test_size: float = 0.2,
    seed: int = 42,
    bucket_bits: int = 16,
) -> DataFrame:
    """Add ``split`` ('train' or 'test') keeping label proportions exactly.

    Rows are ordered by a seeded 64-bit hash of their id; the first ``quota``
    rows of each label are test rows. The hash's top bits cut that order
    into buckets: per-bucket counts (a table of at most labels x 2^bits rows)
    locate the bucket holding each label's cut, and only rows of that one
    bucket are ranked. No task ever ranks a whole label.
    """
    spark = df.sparkSession
    h = F.xxhash64(F.lit(seed), F.col(id_col))
    # Written once to the reliable checkpoint folder: read three times below.
    keyed = session.cut_lineage(
        df.withColumn("__h", h).withColumn("__b", F.shiftrightunsigned(F.col("__h"), 64 - bucket_bits))
    )
    per_bucket = keyed.groupBy(label_col, "__b").agg(F.count(F.lit(1)).alias("__nb"))
    # One row per label, from the small bucket table.
    counts = {r[0]: r[1] for r in per_bucket.groupBy(label_col).agg(F.sum("__nb")).collect()}
    quota = split_quotas(counts, test_size)
    quotas = spark.createDataFrame([(int(k), int(v)) for k, v in quota.items()], f"{label_col} int, __q long")
    wb = Window.partitionBy(label_col).orderBy("__b")
    cum = per_bucket.join(F.broadcast(quotas), label_col).select(
        label_col, "__b", "__q",
        (F.sum("__nb").over(wb.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("__nb")).alias("__before"),
        F.sum("__nb").over(wb.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("__upto"),
    )
    cut = cum.filter((F.col("__upto") >= F.col("__q")) & (F.col("__before") < F.col("__q"))).select(
        label_col, F.col("__b").alias("__cut"), (F.col("__q") - F.col("__before")).alias("__left")
    )
    # One row per label: the labels were counted above.
    cut = quotas.join(cut, label_col, "left").select(
        label_col, F.coalesce(F.col("__cut"), F.lit(-1)).alias("__cut"), F.coalesce(F.col("__left"), F.lit(0)).alias("__left")
    )
    marked = keyed.join(F.broadcast(cut), label_col)
    outside = marked.filter(F.col("__b") != F.col("__cut")).withColumn(
        "split", F.when(F.col("__b") < F.col("__cut"), F.lit(TEST)).otherwise(F.lit(TRAIN))
    )
    w = Window.partitionBy(label_col).orderBy("__h", id_col)
    inside = marked.filter(F.col("__b") == F.col("__cut")).withColumn(
        "split", F.when(F.row_number().over(w) <= F.col("__left"), F.lit(TEST)).otherwise(F.lit(TRAIN))
    )
    out = outside.unionByName(inside).drop("__h", "__b", "__cut", "__left")
    return out


# ---------------------------------------------------------------- vocabulary

def document_terms(docs: DataFrame, *, id_col: str, text_col: str, bigrams: bool = True) -> DataFrame:
    """``(id, term, c)``: count of each unigram (and bigram) per document.

    Documents are hash-partitioned by id first, so the per-document count is
    computed where the document lives. Terms take many times the room of
    their text, so the number of partitions is given: Spark would otherwise
    merge them by the size of the texts.
    """
    tokens = F.col("__tokens")
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    terms = TX.with_bigrams(tokens) if bigrams else tokens
    return (
        docs.select(id_col, text_col)
        .repartition(partitions, id_col)
        .select(id_col, TX.classifier_terms(text_col).alias("__tokens"))
        .select(id_col, F.explode(terms).alias("term"))
        .groupBy(id_col, "term")
        .agg(F.count(F.lit(1)).cast("int").alias("c"))
    )


def vocabulary_from_counts(doc_terms: DataFrame, n_docs, *, min_df: int = 2, max_features: int = 10_000) -> DataFrame:
    """``(term, term_index, df, total, idf)`` of the kept terms; indices in code-point order."""
    stats = doc_terms.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("c").alias("total"))
    return _kept_terms(stats, n_docs, min_df, max_features)


def _kept_terms(stats: DataFrame, n_docs, min_df: int, max_features: int) -> DataFrame:
    kept = stats.filter(F.col("df") >= min_df).orderBy(F.col("total").desc(), F.col("term").asc()).limit(max_features)
    n = n_docs if not isinstance(n_docs, int) else F.lit(n_docs)
    # At most max_features rows, so numbering them in one window is bounded.
    return kept.select(
        "term",
        (F.row_number().over(Window.orderBy("term")) - 1).cast("int").alias("term_index"),
        F.col("df").cast("long"),
        F.col("total").cast("long"),
        (F.lit(1.0) + F.log((F.lit(1.0) + n.cast("double")) / (F.lit(1.0) + F.col("df").cast("double")))).alias("idf"),
    )


def ngram_vocabulary(docs: DataFrame, *, id_col: str, text_col: str, min_df: int = 2, max_features: int = 10_000) -> DataFrame:
    """Unigram and bigram vocabulary of the documents, one per row, with df, total and idf."""
    n = docs.agg(F.count(F.lit(1))).scalar()
    tokens = docs.select(TX.classifier_terms(text_col).alias("tokens"))
    stats = tokens.mapInArrow(_count_terms, "term string, df long, total long").groupBy("term").agg(
        F.sum("df").alias("df"), F.sum("total").alias("total"))
    return _kept_terms(stats, n, min_df, max_features)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per unigram and bigram of many token lists: the lists that have it and how often it occurs."""
    held, size = [], 0
    for batch in batches:
        held.append(batch.column(0))
        size += len(held[-1].flatten())
        if size >= HELD_TOKENS:
            yield _term_counts(pa.concat_arrays(held))
            held, size = [], 0
    if size:
        yield _term_counts(pa.concat_arrays(held))


def _term_counts(tokens: pa.ListArray) -> pa.RecordBatch:
    coded = tokens.flatten().dictionary_encode()
    words, word, row = coded.dictionary, coded.indices.to_numpy().astype(np.int64), _rows_of(tokens)
    pair = np.flatnonzero(row[1:] == row[:-1])
    # A word's number stands for itself, and pairs come behind all words.
    term = np.concatenate([word, (word[pair] + 1) * len(words) + word[pair + 1]])
    found, times = np.unique(term * len(tokens) + np.concatenate([row, row[pair]]), return_counts=True)
    term = found // len(tokens)
    first = np.flatnonzero(np.diff(term, prepend=-1))
    term, df, total = term[first], np.diff(first, append=len(term)), np.add.reduceat(times, first)
    alone = int(np.searchsorted(term, len(words)))
    before, after = (words.take(pa.array(k)) for k in (term[alone:] // len(words) - 1, term[alone:] % len(words)))
    names = pa.concat_arrays([words.take(pa.array(term[:alone])), pc.binary_join_element_wise(before, after, " ")])
    return pa.RecordBatch.from_arrays([names, pa.array(df), pa.array(total)], names=["term", "df", "total"])


def _rows_of(lists: pa.ListArray) -> np.ndarray:
    """For each entry of some lists the number of its list."""
    return np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))


def tfidf_weights(doc_terms: DataFrame, vocab: DataFrame, *, id_col: str) -> DataFrame:
    """``(id, term, term_index, weight)``: sublinear TF-IDF, L2-normalised per document."""
    raw = doc_terms.join(F.broadcast(vocab.select("term", "term_index", "idf")), "term").select(
        id_col, "term", "term_index", ((F.lit(1.0) + F.log(F.col("c").cast("double"))) * F.col("idf")).alias("__raw")
    )
    norm = F.sqrt(F.sum(F.col("__raw") * F.col("__raw")).over(Window.partitionBy(id_col)))
    return raw.select(id_col, "term", "term_index", (F.col("__raw") / norm).alias("weight"))


class TermWeights:
    """Finds the terms of a vocabulary in token lists and gives their TF-IDF weights."""

    def __init__(self, vocabulary: list[str], idf: list[float]):
        parts = [t.split(" ") for t in vocabulary]
        words = sorted({w for p in parts for w in p})
        number = {w: i for i, w in enumerate(words)}
        self.words, self.idf = pa.array(words, pa.string()), np.array(idf, float)
        # Words that the vocabulary lacks get the number behind the last one.
        self.term_of_word = np.full(len(words) + 1, -1)
        for i, p in enumerate(parts):
            if len(p) == 1:
                self.term_of_word[number[p[0]]] = i
        pairs = [(number[p[0]] * len(words) + number[p[1]], i) for i, p in enumerate(parts) if len(p) == 2]
        self.pairs, self.term_of_pair = pa.array([k for k, _ in pairs], pa.int64()), np.array([i for _, i in pairs] + [-1])

    def __call__(self, tokens: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """List, term and weight of each distinct known term of each list, in that order."""
        size, row = max(1, len(self.idf)), _rows_of(tokens)
        word = pc.index_in(tokens.flatten(), value_set=self.words).fill_null(len(self.words)).to_numpy().astype(np.int64)
        alone, known = self.term_of_word[word], word < len(self.words)
        pair = np.flatnonzero(known[1:] & known[:-1] & (row[1:] == row[:-1]))
        keys = pa.array(word[pair] * len(self.words) + word[pair + 1])
        both = self.term_of_pair[pc.index_in(keys, value_set=self.pairs).fill_null(-1).to_numpy()]
        found = np.concatenate([row[alone >= 0] * size + alone[alone >= 0], row[pair[both >= 0]] * size + both[both >= 0]])
        found, times = np.unique(found, return_counts=True)
        row, term = found // size, found % size
        raw = (1.0 + np.log(times)) * self.idf[term]
        return row, term, raw / np.sqrt(np.bincount(row, raw * raw, len(tokens)))[row]


def _lists(row: np.ndarray, count: int, values: pa.Array) -> pa.ListArray:
    """``count`` lists from their entries behind each other; ``row`` tells each entry's list."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(count + 1)), pa.int32()), values)


# ---------------------------------------------------------------- ML stage

class _TfidfParams(HasInputCol, HasOutputCol):
    idCol = Param(Params._dummy(), "idCol", "column identifying each row", typeConverter=TypeConverters.toString)
    minDF = Param(Params._dummy(), "minDF", "minimum document frequency", typeConverter=TypeConverters.toInt)
    maxFeatures = Param(Params._dummy(), "maxFeatures", "vocabulary size cap", typeConverter=TypeConverters.toInt)

    def __init__(self, *args):
        super().__init__(*args)
        self._setDefault(minDF=2, maxFeatures=10_000, outputCol="features")


class SublinearTfidf(Estimator, _TfidfParams, DefaultParamsReadable, DefaultParamsWritable):
    """Estimator learning the n-gram vocabulary and IDF from training text."""

    @keyword_only
    def __init__(self, *, inputCol=None, outputCol="features", idCol=None, minDF=2, maxFeatures=10_000):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> SublinearTfidfModel:
        id_col, text_col = self.getOrDefault(self.idCol), self.getInputCol()
        vocab = ngram_vocabulary(
            dataset, id_col=id_col, text_col=text_col,
            min_df=self.getOrDefault(self.minDF), max_features=self.getOrDefault(self.maxFeatures),
        )
        # The vocabulary is bounded by maxFeatures; it becomes model state.
        rows = vocab.orderBy("term_index").select("term", "idf").collect()
        model = SublinearTfidfModel(
            inputCol=text_col, outputCol=self.getOutputCol(), idCol=id_col,
            vocabulary=[r["term"] for r in rows], idf=[float(r["idf"]) for r in rows],
        )
        return self._copyValues(model)


class SublinearTfidfModel(Model, _TfidfParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted vocabulary and IDF; adds a sparse TF-IDF vector per row."""

    vocabulary = Param(Params._dummy(), "vocabulary", "terms in index order", typeConverter=TypeConverters.toListString)
    idf = Param(Params._dummy(), "idf", "idf per term", typeConverter=TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, *, inputCol=None, outputCol="features", idCol=None, vocabulary=None, idf=None, minDF=2, maxFeatures=10_000):
        super().__init__()
        self._set(**self._input_kwargs)

    def vocabulary_frame(self, spark) -> DataFrame:
        terms = self.getOrDefault(self.vocabulary)
        idf = self.getOrDefault(self.idf)
        return spark.createDataFrame(
            [(t, i, float(w)) for i, (t, w) in enumerate(zip(terms, idf))], "term string, term_index int, idf double"
        )

    def _lookup(self) -> TermWeights:
        return TermWeights(self.getOrDefault(self.vocabulary), self.getOrDefault(self.idf))

    def weights(self, dataset: DataFrame) -> DataFrame:
        """``(id, term, term_index, weight)`` of each distinct known term of each row."""
        lookup = self._lookup()

        @F.arrow_udf("array<struct<term_index:int,weight:double>>")
        def entries(tokens: pa.Array) -> pa.Array:
            row, term, weight = lookup(tokens)
            return _lists(row, len(tokens), pa.StructArray.from_arrays([pa.array(term, pa.int32()), pa.array(weight)], ["term_index", "weight"]))

        id_col = self.getOrDefault(self.idCol)
        found = dataset.select(id_col, F.inline(entries(TX.classifier_terms(self.getInputCol()))))
        terms = self.vocabulary_frame(dataset.sparkSession).select("term_index", "term")
        return found.join(F.broadcast(terms), "term_index").select(id_col, "term", "term_index", "weight")

    def weighted_sum(self, coefficients: list[float], intercept: float = 0.0) -> Column:
        """Each row's weights times the terms' coefficients, added up in term order, and the intercept."""
        lookup, factors = self._lookup(), np.array(coefficients, float)

        @F.arrow_udf("double")
        def total(tokens: pa.Array) -> pa.Array:
            row, term, weight = lookup(tokens)
            return pa.array(np.bincount(row, weight * factors[term], len(tokens)) + intercept)

        return total(TX.classifier_terms(self.getInputCol()))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        lookup = self._lookup()

        @F.arrow_udf(VectorUDT())
        def vectors(tokens: pa.Array) -> pa.Array:
            row, term, weight = lookup(tokens)
            lists = [_lists(row, len(tokens), pa.array(v)) for v in (term.astype(np.int32), weight)]
            kind, size = (pa.array(np.full(len(tokens), v, t)) for v, t in ((0, np.int8), (len(lookup.idf), np.int32)))
            return pa.StructArray.from_arrays([kind, size, *lists], ["type", "size", "indices", "values"])

        return dataset.withColumn(self.getOutputCol(), vectors(TX.classifier_terms(self.getInputCol())))
