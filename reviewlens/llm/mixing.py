"""Mixing a corpus to target weights by soft domain membership.

A classifier fitted on a labelled table gives each document a chance of belonging to each domain,
from how often certain letters and signs occur in it. A document's tokens count for each domain by
that chance. Its rate, how often training should read it, comes from a least-squares fit: projected
gradient steps move all rates at once until the expected tokens of every domain match their targets.

Everything is DataFrame expressions and aggregates; only one number per domain and step reaches the driver.
"""

from __future__ import annotations

import math
import warnings
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from reviewlens.llm.storage import keep

#: Letters and signs whose shares tell languages, prose and junk apart.
MARKERS = ["e", "n", "i", "s", "r", "a", "t", "h", "d", "u", "o", "w", "g", "q", "é", "è", "ç", "ñ", "ó", "ü", "ß", "E", "!", "*", "|"]
#: A text says as much as so many independent letters at most, so that chances stay soft.
EVIDENCE = 300.0
WORD = "[^ \\t\\n\\x0B\\f\\r]+"


def features(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_chars`` and ``shares``, the share of each marker and of all else."""
    text = F.coalesce(F.col("text"), F.lit(""))
    size = F.length("_text")
    found = [size - F.length(F.replace("_text", F.lit(m), F.lit(""))) for m in MARKERS]
    counts = docs.select("doc_id", text.alias("_text")).select(
        "doc_id", F.regexp_count("_text", F.lit(WORD)).cast("long").alias("n_tokens"), size.alias("n_chars"), F.array(*found).alias("_found"))
    shares = [F.col("_found")[k] / F.greatest("n_chars", F.lit(1)) for k in range(len(MARKERS))]
    return counts.select("doc_id", "n_tokens", "n_chars", F.array(*shares, 1 - reduce(Column.__add__, shares)).alias("shares"))


def fit_domains(table: DataFrame, labelled: DataFrame) -> dict[str, tuple[float, list[float]]]:
    """Per domain, the log of its share of the labelled documents and of its markers' mean shares.

    ``table`` comes from ``features``; ``labelled`` has ``doc_id`` and ``domain``. Null domains teach nothing.
    """
    known = table.join(labelled.where(F.col("domain").isNotNull()).select("doc_id", F.col("domain").cast("string").alias("domain")), "doc_id")
    means = [F.avg(F.col("shares")[k]).alias(f"m{k}") for k in range(len(MARKERS) + 1)]
    rows = known.where("n_chars > 0").groupBy("domain").agg(F.count("*").alias("n"), *means).collect()
    total = sum(r.n for r in rows)
    return {r.domain: (math.log(r.n / total), [math.log(max(r[f"m{k}"], 0.0) + 1e-4) for k in range(len(MARKERS) + 1)])
            for r in sorted(rows, key=lambda r: r.domain)}


def with_chances(table: DataFrame, model: dict[str, tuple[float, list[float]]]) -> DataFrame:
    """Add ``chances``: the chance of each domain, in the model's order."""
    evidence = F.least(F.col("n_chars").cast("double"), F.lit(EVIDENCE))
    scores = [F.lit(prior) + evidence * reduce(Column.__add__, [F.col("shares")[k] * w for k, w in enumerate(logs)]) for prior, logs in model.values()]
    table = table.withColumn("_scores", F.array(*scores))
    table = table.withColumn("_scores", F.transform("_scores", lambda s: F.exp(s - F.array_max("_scores"))))
    total = reduce(Column.__add__, [F.col("_scores")[k] for k in range(len(model))])
    return table.withColumn("chances", F.transform("_scores", lambda s: s / total)).drop("_scores", "shares")


def flattened(tokens: list[float], evenness: float = 0.5) -> list[float]:
    """Target weights between the present shares (0) and equal ones (1)."""
    total = sum(tokens) or 1.0
    return [(1 - evenness) * t / total + evenness / len(tokens) for t in tokens]


def fit_rates(table: DataFrame, domains: int, weights: list[float] | None, least: float, steps: int, tolerance: float) -> DataFrame:
    """Add ``rate``, at least ``least``, so that expected tokens per domain are in proportion to ``weights``.

    The total is the smallest for which no domain has to shrink. Errors count relative to a domain's
    present tokens; as the chances of a document sum to one, a full gradient step then never overshoots.
    Steps go on until all targets are met, or until the largest miss has stopped falling, which is then warned of.
    """
    chance = [F.col("chances")[k] for k in range(domains)]
    expected = lambda frame, rate: [v or 0.0 for v in frame.agg(*[F.sum(F.col("n_tokens") * rate * c) for c in chance]).first()]
    present = expected(table, F.lit(1.0))
    weights = weights or flattened(present)
    budget = max((t / w for t, w in zip(present, weights) if w > 0), default=0.0)
    target = [w * budget for w in weights]
    rate, now = F.lit(1.0), present
    misses = []
    for step in range(1, steps + 1):
        misses.append(max(abs(a - b) / max(b, 1.0) for a, b in zip(now, target)))
        if misses[-1] <= tolerance or len(misses) > 12 and misses[-1] > 0.98 * misses[-13]:
            break
        slope = [(a - b) / max(p, 1.0) for a, b, p in zip(now, target, present)]
        rate = F.greatest(F.lit(least), rate - reduce(Column.__add__, [c * g for c, g in zip(chance, slope)]))
        if step % 6 == 0:  # keeps the expression short
            table, rate = keep(table.withColumn("rate", rate), "rates"), F.col("rate")
        now = expected(table, rate)
    if misses and misses[-1] > tolerance:
        warnings.warn(f"targets of domains are missed by up to {misses[-1]:.0%}: expected tokens {now}, targets {target}", stacklevel=2)
    return table.withColumn("rate", rate)


def mix(docs: DataFrame, labelled: DataFrame, weights: dict[str, float] | None = None, least: float = 0.0, steps: int = 400, tolerance: float = 0.002) -> DataFrame:
    """Rates at which to read documents so that domains get their target share of tokens.

    Returns per document ``doc_id``, ``domain`` (the likeliest), ``chances`` (by domain), ``n_tokens``, ``rate`` and
    ``copies``, the rate as a whole number, rounded up or down by a hash of the id so that totals stay as
    expected. ``weights`` names a share for each domain; left out, shares move halfway towards equal ones. With a
    ``least`` of 1 every document is read at least once. Null and empty texts have no tokens and
    the labelled table's shares as chances. Targets that can't be met are warned of. Without labelled documents there is one domain, ``all``, and every rate is 1.
    """
    table = keep(features(docs), "features")
    model = fit_domains(table, labelled) or {"all": (0.0, [0.0] * (len(MARKERS) + 1))}
    table = keep(with_chances(table, model), "chances")
    rated = fit_rates(table, len(model), weights and [weights.get(d, 0.0) for d in model], least, steps, tolerance)
    names = F.array(*[F.lit(d) for d in model])
    likeliest = F.element_at(names, F.array_position("chances", F.array_max("chances")).cast("int"))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1 << 20)) / float(1 << 20)
    copies = (F.floor("rate") + (draw < F.col("rate") - F.floor("rate")).cast("long")).alias("copies")
    return rated.select("doc_id", likeliest.alias("domain"), F.map_from_arrays(names, "chances").alias("chances"), "n_tokens", "rate", copies)
