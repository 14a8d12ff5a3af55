"""Naive Bayes on word counts, as a pipeline stage whose whole vocabulary stays distributed.

Training is two aggregations and scoring one join, so no word table passes through the driver. The table
is part of the saved model.
"""

from __future__ import annotations

import math

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasLabelCol
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens import session
from reviewlens.functions import text as TX


class _Columns(HasLabelCol):
    textCol = Param(Params._dummy(), "textCol", "column with the text", typeConverter=TypeConverters.toString)
    probabilityCol = Param(Params._dummy(), "probabilityCol", "column for the chance of label 1", typeConverter=TypeConverters.toString)


class WordNaiveBayes(Estimator, _Columns):
    """Learns from rows with a text and a 0/1 label.

    Words are lower-cased runs of characters other than white space. Each word and each label counts once more
    than it occurs, so none has no chance.
    """

    @keyword_only
    def __init__(self, *, textCol: str = "review_text", labelCol: str = "label", probabilityCol: str = "prob_positive"):
        super().__init__()
        self._set(**self._input_kwargs)
        self._setDefault(textCol="review_text", labelCol="label", probabilityCol="prob_positive")

    def _fit(self, dataset: DataFrame) -> WordNaiveBayesModel:
        label, text = self.getLabelCol(), self.getOrDefault(self.textCol)
        docs = dataset.groupBy().agg(*[F.count_if(F.col(label) == k).alias(f"n{k}") for k in (0, 1)])
        words = dataset.select(F.col(label).alias("label"), F.explode(TX.whitespace_tokens(text)).alias("word"))
        counts = words.groupBy("word").agg(*[F.count_if(F.col("label") == k).alias(f"c{k}") for k in (0, 1)])
        counts = session.cut_lineage(counts)
        totals = counts.agg(F.count("*").alias("words"), *[F.coalesce(F.sum(f"c{k}"), F.lit(0)).alias(f"t{k}") for k in (0, 1)]).first()
        chance = lambda k: F.log((1.0 + F.col(f"c{k}")) / F.lit(float(totals["words"] + totals[f"t{k}"])))
        n = docs.first()
        prior = math.log((1 + n["n1"]) / (1 + n["n0"]))
        model = WordNaiveBayesModel(counts.select("word", (chance(1) - chance(0)).alias("evidence")), prior)
        return self._copyValues(model)


class WordNaiveBayesModel(Model, _Columns, MLWritable, MLReadable):
    """``evidence``: each word's log-odds for label 1; ``prior``: those of a text without known words."""

    def __init__(self, evidence: DataFrame | None = None, prior: float = 0.0):
        super().__init__()
        self._setDefault(textCol="review_text", labelCol="label", probabilityCol="prob_positive")
        self.evidence, self.prior = evidence, prior

    def _transform(self, dataset: DataFrame) -> DataFrame:
        """Add the chance of label 1 to every row, whatever its columns; rows need no id."""
        rows = session.cut_lineage(dataset.withColumn("_row", F.monotonically_increasing_id()))
        words = rows.select("_row", F.explode(TX.whitespace_tokens(self.getOrDefault(self.textCol))).alias("word"))
        found = words.groupBy("_row", "word").agg(F.count("*").alias("times")).join(self.evidence, "word")
        sums = found.groupBy("_row").agg(F.sum(F.col("times") * F.col("evidence")).alias("_odds"))
        odds = F.coalesce("_odds", F.lit(0.0)) + F.lit(self.prior)
        chance = F.lit(1.0) / (F.lit(1.0) + F.exp(-odds))
        return rows.join(sums, "_row", "left").withColumn(self.getOrDefault(self.probabilityCol), chance).drop("_row", "_odds")

    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader()


class _Writer(MLWriter):
    def __init__(self, model: WordNaiveBayesModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession, extraMetadata={"prior": self.model.prior})
        self.model.evidence.write.parquet(f"{path}/evidence")


class _Reader(MLReader):
    def load(self, path: str) -> WordNaiveBayesModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        model = WordNaiveBayesModel(self.sparkSession.read.parquet(f"{path}/evidence"), metadata["prior"])
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model
