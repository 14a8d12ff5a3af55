"""Weighted L2 logistic regression solved to its exact minimum by Newton-CG.

The objective is ``0.5 * regParam * ||w||^2 + sum_i s_i * logloss_i`` with
per-row weights ``s_i`` and an unpenalised intercept. It is strongly convex
with curvature at least ``regParam`` in the penalised coordinates, so a
gradient norm below ``tol`` puts the coefficients within about
``tol / regParam`` of the exact minimiser. MLlib's L-BFGS stops far earlier
on sparse TF-IDF data (its coefficients drift by 1e-5 after 1,000 passes),
so the solver here is a truncated Newton method with a preconditioned
conjugate-gradient inner loop and an Armijo line search.

The more rows there are, the worse the problem's condition gets, and with it
the number of passes. So the preconditioner is the Hessian of a bounded sample
of the rows, solved on the driver. Rows with rare terms are likelier to be in it
and count for less, as evenly drawn rows would lack most of these terms. The
sample only chooses the directions in which the solver looks: gradients,
products and the stopping rule take in every row.

Every gradient and every Hessian-vector product is one distributed pass over
the training rows, which are packed once into blocks: the entries of some
thousand sparse rows behind each other, as the bytes of numpy arrays. A pass
hands whole blocks to the tasks and has no shuffle; each task forms margins
and sums them up by term. Only vectors of the feature count (the vocabulary,
bounded by its ``maxFeatures``) reach the driver, one for each task of a pass,
of which there are as many as cores. The blocks are checkpointed to the
shared folder once, so a lost executor re-reads them instead of recomputing
the features.
"""

from __future__ import annotations

import json
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasFitIntercept,
    HasLabelCol,
    HasMaxIter,
    HasPredictionCol,
    HasRegParam,
    HasThreshold,
    HasTol,
    HasWeightCol,
)
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from reviewlens import session

_PASS_SCHEMA = "a binary, b binary"
_BLOCK_SCHEMA = "idx binary, val binary, sizes binary, y binary, s binary, features int"
#: Entries of sparse rows in one block, about.
BLOCK_ENTRIES = 1_000_000
#: Entries in the sample of rows that the preconditioner holds on the driver, about.
SAMPLE_ENTRIES = 3_000_000


def vector_entries(col: Column) -> tuple[Column, Column, Column]:
    """``(indices, values, size)`` arrays of an MLlib vector column, which Spark stores as a struct."""
    v = F.unwrap_udt(col)
    values = F.coalesce(v["values"], F.array().cast("array<double>"))
    dense_idx = F.when(F.size(values) > 0, F.sequence(F.lit(0), F.size(values) - 1)).otherwise(
        F.array().cast("array<int>")
    )
    indices = F.when(v["type"] == 0, v["indices"]).otherwise(dense_idx)
    size = F.when(v["type"] == 0, v["size"]).otherwise(F.size(values))
    return indices, values, size


def linear_margin(indices: Column, values: Column, coefficients: list[float], intercept: float) -> Column:
    """``x . w + b`` for sparse rows given as index and value arrays.

    The coefficients enter the plan as one constant array (folded once by the
    optimiser), so the dot product runs as a JVM higher-order function.
    """
    coef = F.from_json(F.lit(json.dumps([float(c) for c in coefficients])), "array<double>")
    terms = F.zip_with(indices, values, lambda i, x: x * F.element_at(coef, i + 1))
    return F.aggregate(terms, F.lit(0.0), lambda acc, t: acc + t) + F.lit(float(intercept))


@F.arrow_udf(DoubleType())
def chance(margin: pa.Array) -> pa.Array:
    """The probability of the positive class at a margin."""
    return pc.divide(1.0, pc.add(1.0, pc.exp(pc.negate(margin))))


class _LogisticParams(
    HasFeaturesCol, HasLabelCol, HasWeightCol, HasRegParam, HasFitIntercept, HasMaxIter, HasTol,
    HasPredictionCol, HasThreshold,
):
    probabilityCol = Param(
        Params._dummy(), "probabilityCol", "output column of the positive-class probability",
        typeConverter=TypeConverters.toString,
    )
    maxInnerIter = Param(
        Params._dummy(), "maxInnerIter", "conjugate-gradient steps per Newton step", typeConverter=TypeConverters.toInt
    )

    def __init__(self, *args):
        super().__init__(*args)
        self._setDefault(
            featuresCol="features", labelCol="label", regParam=1.0, fitIntercept=True, maxIter=100, tol=1e-7,
            predictionCol="prediction", probabilityCol="probability_positive", threshold=0.5, maxInnerIter=1_000,
        )


class WeightedLogisticRegression(Estimator, _LogisticParams, DefaultParamsReadable, DefaultParamsWritable):
    """Binary logistic regression with row weights and an L2 penalty, solved by Newton-CG."""

    @keyword_only
    def __init__(
        self, *, featuresCol="features", labelCol="label", weightCol=None, regParam=1.0, fitIntercept=True,
        maxIter=100, tol=1e-7, predictionCol="prediction", probabilityCol="probability_positive", threshold=0.5,
        maxInnerIter=1_000,
    ):
        super().__init__()
        self._set(**self._input_kwargs)

    def _training_blocks(self, dataset: DataFrame) -> DataFrame:
        indices, values, size = vector_entries(F.col(self.getFeaturesCol()))
        weight = F.col(self.getWeightCol()) if self.isSet(self.weightCol) and self.getWeightCol() else F.lit(1.0)
        rows = dataset.select(
            indices.alias("idx"), values.alias("val"), size.alias("size"),
            F.col(self.getLabelCol()).cast("double").alias("y"), weight.cast("double").alias("s"),
        ).filter(F.col("y").isNotNull() & F.col("s").isNotNull())
        blocks = session.cut_lineage(rows.mapInArrow(_pack_task(BLOCK_ENTRIES), _BLOCK_SCHEMA))
        return blocks.coalesce(dataset.sparkSession.sparkContext.defaultParallelism)

    def _fit(self, dataset: DataFrame) -> WeightedLogisticModel:
        blocks = self._training_blocks(dataset).persist()
        try:
            d = blocks.agg(F.max("features")).first()[0] or 0
            coef, intercept, gnorm, iters = _NewtonSolver(blocks.drop("features"), d, self).solve()
        finally:
            blocks.unpersist()
        model = WeightedLogisticModel(
            coefficients=coef.tolist(), intercept=float(intercept), gradientNorm=float(gnorm), iterations=iters
        )
        return self._copyValues(model)


class _NewtonSolver:
    """Driver-side Newton-CG iteration over vectors of the feature count."""

    def __init__(self, blocks: DataFrame, d: int, est: WeightedLogisticRegression):
        self.blocks, self.d = blocks, d
        self.reg = est.getRegParam()
        self.fit_intercept = est.getFitIntercept()
        self.max_iter, self.tol = est.getMaxIter(), est.getTol()
        self.max_inner = est.getOrDefault(est.maxInnerIter)
        self.pen = np.full(d + 1, self.reg)
        self.pen[d] = 0.0

    def _pass(self, w: np.ndarray, v: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, float]:
        """One pass: gradient sums and Hessian diagonal, or a Hessian-vector product."""
        d = self.d
        table = self.blocks.mapInArrow(_pass_task(w, v, d), _PASS_SCHEMA).toArrow()
        a, b = (sum((np.frombuffer(part.as_py()) for part in table.column(k)), np.zeros(d + 2)) for k in ("a", "b"))
        return a[: d + 1], b[: d + 1], float(a[d + 1])

    def _objective(self, w: np.ndarray):
        g, diag, loss = self._pass(w, None)
        if not self.fit_intercept:
            g[self.d] = 0.0
        f = loss + 0.5 * float(np.sum(self.pen * w * w))
        return f, g + self.pen * w, diag + self.pen

    def _hessian_times(self, w: np.ndarray, v: np.ndarray) -> np.ndarray:
        hv, _, _ = self._pass(w, v)
        if not self.fit_intercept:
            hv[self.d] = 0.0
        return hv + self.pen * v

    def solve(self):
        d = self.d
        w = np.zeros(d + 1)
        f, g, diag = self._objective(w)
        first = float(np.linalg.norm(g))
        near = _SampleHessian(self.blocks, diag)
        it = 0
        for it in range(1, self.max_iter + 1):
            gnorm = float(np.linalg.norm(g))
            if gnorm <= self.tol:
                it -= 1
                break
            # Inexact Newton: solve H x = -g to a residual that shrinks with |g|.
            target = max(min(0.1, math.sqrt(gnorm / first)) * gnorm, 0.1 * self.tol)
            near.move(w, diag, self.pen, self.fit_intercept)
            x = np.zeros(d + 1)
            r = -g
            z = near.solve(r)
            p = z.copy()
            rz = float(r @ z)
            for _ in range(self.max_inner):
                hp = self._hessian_times(w, p)
                curv = float(p @ hp)
                if curv <= 0:
                    break
                alpha = float(r @ p) / curv
                x += alpha * p
                r_next = r - alpha * hp
                if float(np.linalg.norm(r_next)) <= target:
                    break
                z = near.solve(r_next)
                # The preconditioner is solved roughly, so it differs a little from step to step.
                p = z + float(z @ (r_next - r)) / rz * p
                r, rz = r_next, float(r_next @ z)
            slope = float(g @ x)
            step, rounding = 1.0, 1e-12 * abs(f)
            while True:
                f_new, g_new, diag_new = self._objective(w + step * x)
                if f_new <= f + 1e-4 * step * slope + rounding or step < 1e-10:
                    break
                step *= 0.5
            if step < 1e-10 or (f_new > f - rounding and float(np.linalg.norm(g_new)) >= gnorm):
                break
            w = w + step * x
            f, g, diag = f_new, g_new, diag_new
        return w[:d], w[d], float(np.linalg.norm(g)), it


class _SampleHessian:
    """Roughly solves ``H z = r`` with the Hessian of a sample of the training rows, scaled to the exact diagonal.

    ``diag`` is the exact Hessian's diagonal where all coefficients are 0. A row's chance to be in the sample is
    in proportion to its share in that diagonal.
    """

    def __init__(self, blocks: DataFrame, diag: np.ndarray):
        d = len(diag) - 1
        totals = blocks.mapInArrow(_leverage_task(diag), "entries double, leverage double").agg(F.sum("entries"), F.sum("leverage")).first()
        rate = SAMPLE_ENTRIES / totals[1] if (totals[0] or 0) > SAMPLE_ENTRIES else math.inf
        parts = blocks.mapInArrow(_sample_task(diag, rate), "idx binary, val binary, sizes binary, s binary").toArrow()
        j, x, sizes, self.s = (
            np.frombuffer(b"".join(parts.column(k).to_pylist()), t) for k, t in (("idx", "i4"), ("val", "f8"), ("sizes", "i4"), ("s", "f8"))
        )
        # The intercept is one more entry of each row. Entries are kept by row and by feature, so that both sums run through them in order.
        self.n, self.d = len(sizes), d
        ends = np.cumsum(sizes)
        self.j, self.x = np.insert(j.astype(np.int64), ends, d), np.insert(x, ends, 1.0)
        row, order = np.repeat(np.arange(self.n), sizes + 1), np.argsort(self.j, kind="stable")
        self.row_starts = ends - sizes + np.arange(self.n)
        self.row_by_feature, self.x_by_feature = row[order], self.x[order]
        self.used, self.feature_starts = np.unique(self.j[order], return_index=True)

    def _margins(self, v: np.ndarray) -> np.ndarray:
        return np.add.reduceat(self.x * v[self.j], self.row_starts) if self.n else np.zeros(0)

    def _sums(self, u: np.ndarray, x: np.ndarray) -> np.ndarray:
        """Per feature the sum of ``u`` of the row times ``x``, which is in the order of features."""
        out = np.zeros(self.d + 1)
        if self.n:
            out[self.used] = np.add.reduceat(x * u[self.row_by_feature], self.feature_starts)
        return out

    def move(self, w: np.ndarray, diag: np.ndarray, pen: np.ndarray, fit_intercept: bool) -> None:
        """Take the Hessian at ``w``, where ``diag`` is the exact one's diagonal."""
        p = np.exp(-np.logaddexp(0.0, -self._margins(w)))
        self.curv = self.s * p * (1.0 - p)
        own = self._sums(self.curv, self.x_by_feature**2)
        self.scale = np.sqrt(np.where(own > 0, np.maximum(diag - pen, 0.0) / np.where(own > 0, own, 1.0), 0.0))
        if not fit_intercept:
            self.scale[self.d] = 0.0
        self.diag = np.where(diag > 0, diag, 1.0)
        self.rest = np.where(self.scale > 0, pen, self.diag)

    def _times(self, v: np.ndarray) -> np.ndarray:
        return self.scale * self._sums(self.curv * self._margins(self.scale * v), self.x_by_feature) + self.rest * v

    def solve(self, r: np.ndarray, share: float = 0.1, most: int = 200) -> np.ndarray:
        """Conjugate gradients until the residual is ``share`` of ``r``."""
        x, z = np.zeros(self.d + 1), r / self.diag
        p, rz = z, float(r @ z)
        goal = share * share * rz
        for _ in range(most):
            if rz <= goal:
                break
            hp = self._times(p)
            alpha = rz / float(p @ hp)
            x, r = x + alpha * p, r - alpha * hp
            z = r / self.diag
            last, rz = rz, float(r @ z)
            p = z + rz / last * p
        return x


def _leverages(diag: np.ndarray):
    """The function that gives each row's share in the Hessian's diagonal, added up over its entries."""

    def shares(j, x, sizes, s):
        row = np.repeat(np.arange(len(sizes)), sizes)
        return 0.25 * s * np.bincount(row, x * x / diag[j], minlength=len(sizes))

    return shares


def _leverage_task(diag: np.ndarray):
    """The per-partition function that counts entries, and adds them up weighted by their row's leverage."""
    leverages = _leverages(diag)

    def run(batches):
        for batch in batches:
            for block in zip(*(batch.column(k) for k in ("idx", "val", "sizes", "s"))):
                j, x, sizes, s = (np.frombuffer(c.as_buffer(), t) for c, t in zip(block, ("i4", "f8", "i4", "f8")))
                sums = float(len(j)), float(leverages(j, x, sizes, s) @ sizes)
                yield pa.RecordBatch.from_arrays([pa.array([v]) for v in sums], names=["entries", "leverage"])

    return run


def _sample_task(diag: np.ndarray, rate: float):
    """The per-partition function that takes rows with a chance of ``rate`` times their leverage, or all if it is infinite.

    Rows are taken whenever the sum of chances passes a whole number, so the same blocks give the same sample. A row
    taken stands for the others: its weight is divided by its chance.
    """
    leverages = _leverages(diag)

    def run(batches):
        for batch in batches:
            for block in zip(*(batch.column(k) for k in ("idx", "val", "sizes", "s"))):
                j, x, sizes, s = (np.frombuffer(c.as_buffer(), t) for c, t in zip(block, ("i4", "f8", "i4", "f8")))
                likely = np.ones(len(s)) if rate == math.inf else np.minimum(1.0, rate * leverages(j, x, sizes, s))
                taken = (np.diff(np.floor(np.cumsum(likely) + 0.5), prepend=0.0) > 0) & (likely > 0)
                inside = np.repeat(taken, sizes)
                columns = {"idx": j[inside], "val": x[inside], "sizes": sizes[taken], "s": s[taken] / likely[taken]}
                yield pa.RecordBatch.from_arrays([pa.array([c.tobytes()], pa.binary()) for c in columns.values()], names=list(columns))

    return run


def _pack_task(entries: int):
    """The per-partition function that packs sparse rows into blocks of about ``entries`` entries."""

    def run(batches):
        for batch in batches:
            ends = batch.column("idx").offsets.to_numpy()
            start = 0
            while start < len(batch):
                stop = max(start + 1, int(np.searchsorted(ends, ends[start] + entries, "right")) - 1)
                part = batch.slice(start, stop - start)
                idx, val = (part.column(k).flatten().to_numpy(zero_copy_only=False) for k in ("idx", "val"))
                y, s = (part.column(k).to_numpy(zero_copy_only=False) for k in ("y", "s"))
                columns = [idx.astype(np.int32), val, np.diff(ends[start: stop + 1]).astype(np.int32), y, s]
                size = pa.array([max(part.column("size").to_pylist())], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array([c.tobytes()], pa.binary()) for c in columns), size],
                    names=["idx", "val", "sizes", "y", "s", "features"],
                )
                start = stop

    return run


def _pass_task(w: np.ndarray, v: np.ndarray | None, d: int):
    """The per-partition function of one pass.

    Without ``v``: ``sum s (p - y) x``, the Hessian diagonal and the loss (at
    index d + 1). With ``v``: ``sum s p (1 - p) (x . v) x``. The intercept is
    feature ``d`` with value 1. Everything the function needs is defined
    inside it, so executors only need numpy and pyarrow.
    """

    def run(batches):
        a, b = np.zeros(d + 2), np.zeros(d + 2)
        for batch in batches:
            for block in zip(*(batch.column(k) for k in ("idx", "val", "sizes", "y", "s"))):
                j, x, sizes, y, s = (np.frombuffer(c.as_buffer(), t) for c, t in zip(block, ("i4", "f8", "i4", "f8", "f8")))
                j, filled = j.astype(np.int64), sizes > 0
                starts = (np.cumsum(sizes) - sizes)[filled]

                def margins(coef):
                    out = np.full(len(y), coef[d])
                    if len(starts):
                        out[filled] += np.add.reduceat(x * coef[j], starts)
                    return out

                m = margins(w)
                p = 1.0 / (1.0 + np.exp(-np.clip(m, -700.0, 700.0)))
                curv = s * p * (1.0 - p)
                if v is None:
                    r = s * (p - y)
                    a[:d] += np.bincount(j, x * np.repeat(r, sizes), minlength=d)
                    b[:d] += np.bincount(j, x * x * np.repeat(curv, sizes), minlength=d)
                    a[d] += r.sum()
                    b[d] += curv.sum()
                    a[d + 1] += float(np.sum(s * (np.logaddexp(0.0, m) - y * m)))
                else:
                    u = curv * margins(v)
                    a[:d] += np.bincount(j, x * np.repeat(u, sizes), minlength=d)
                    a[d] += u.sum()
        yield pa.RecordBatch.from_arrays([pa.array([c.tobytes()], pa.binary()) for c in (a, b)], names=["a", "b"])

    return run


class WeightedLogisticModel(Model, _LogisticParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted coefficients; adds the positive-class probability and the predicted class."""

    coefficients = Param(Params._dummy(), "coefficients", "coefficient per feature", typeConverter=TypeConverters.toListFloat)
    intercept = Param(Params._dummy(), "intercept", "intercept", typeConverter=TypeConverters.toFloat)
    gradientNorm = Param(Params._dummy(), "gradientNorm", "gradient norm at the solution", typeConverter=TypeConverters.toFloat)
    iterations = Param(Params._dummy(), "iterations", "Newton steps taken", typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, coefficients=None, intercept=0.0, gradientNorm=0.0, iterations=0, **kwargs):
        super().__init__()
        self._set(**self._input_kwargs)

    def margin(self) -> Column:
        indices, values, _ = vector_entries(F.col(self.getFeaturesCol()))
        return linear_margin(indices, values, self.getOrDefault(self.coefficients), self.getOrDefault(self.intercept))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        out = dataset.withColumn(self.getOrDefault(self.probabilityCol), chance(self.margin()))
        return out.withColumn(
            self.getPredictionCol(),
            (F.col(self.getOrDefault(self.probabilityCol)) > F.lit(self.getThreshold())).cast("double"),
        )
