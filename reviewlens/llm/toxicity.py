"""Toxicity by two class-conditional Kneser-Ney letter models.

Each class, toxic and ordinary, has a model of how words are spelled: the chance of
a letter after the letters before it in the word. A letter is judged after the longest
run of preceding letters that training knows, down to none, so an insult also shows
in a compound or behind a new beginning. Both models hold back some chance for letters
they have not seen there and deal it by the same continuation counts (how many
different letters precede a run), which back off from run to shorter run down to the
single letter. So a spelling that neither class knows well says little, while one that a
single class uses often says much. Letters rather than whole words let inflected forms
of an insult count as one expression.

The difference of a word's log-likelihoods, toxic minus ordinary, is its evidence. A text is judged by
three figures that don't grow with its length: the mean evidence of its strongest words, the mean of what
goes beyond a little evidence over all words, and the share of telling words. A logistic curve, fitted on texts
that the counts did not use, turns them into the text's score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from reviewlens.llm.batches import WordValues, sample_per_label, with_columns_from_text
from reviewlens.llm.ngram_lm import map_level, write_level
from reviewlens.llm.shingles import BASE, scramble
from reviewlens.llm.storage import keep
from reviewlens.session import run_path

ORDER = 12
DISCOUNT = 0.75
#: Observations that the shared backoff counts for, next to a run's own.
PRIOR = 100
#: Words whose evidence a text is judged by first, evidence that counts as little, and as telling.
STRONGEST, LITTLE, TELLING = 3, 0.5, 1.0
#: Words that are added to a short text's number of words.
FEW_WORDS = 20


@dataclass(frozen=True)
class ToxicityModel:
    """A file of letter runs for each of their lengths, in a shared folder, and the logistic curve.

    Files are opened when a task first needs them, so only their names travel.
    """

    folder: str
    names: list[str]
    curve: np.ndarray
    open: dict[str, dict[str, np.ndarray]] = field(default_factory=dict)

    def __getstate__(self):
        return self.__dict__ | {"open": {}}

    def word_ratios(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Per word: the difference of its log-likelihoods, toxic minus ordinary, and its letters."""
        if not words:
            return np.zeros(0), np.zeros(0)
        letters, place, owner = marked_letters(words)
        difference, open_ = np.zeros(len(place)), np.flatnonzero(place > 0)
        runs = letter_runs(letters)
        shorter = next(runs)
        for size, (name, run) in enumerate(zip(self.names, runs), 1):
            if name not in self.open:
                self.open[name] = map_level(self.folder, name)
            table = self.open[name]
            open_ = open_[place[open_] >= size - 1]
            fallback, known = found(table["context"], table["spare"], shorter[open_ - 1])
            open_, fallback = open_[known], fallback[known]  # what never follows a run never follows a longer one
            value, known = found(table["run"], table["ratio"], run[open_])
            difference[open_] = np.where(known, value, fallback)
            shorter = run
        real = place > 0
        return np.bincount(owner[real], difference[real], len(words)), np.bincount(owner[real], minlength=len(words))

    def words(self) -> WordValues:
        return WordValues(lambda words: self.word_ratios(words)[0])

    def evidence(self, texts: list[bytes | None], words: WordValues) -> list[np.ndarray]:
        """The three figures of each text; 0 without words."""
        values, bounds = words.of(texts)
        out = np.zeros((3, len(texts)))
        for k, (start, end) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
            ratios = values[start:end]
            strongest = np.partition(ratios, end - start - STRONGEST)[-STRONGEST:] if end - start > STRONGEST else ratios
            beyond, telling = np.maximum(ratios - LITTLE, 0).sum(), (ratios > TELLING).sum()
            out[:, k] = strongest.sum() / STRONGEST, beyond / (end - start + FEW_WORDS), telling / (end - start + FEW_WORDS)
        return list(out)

    def scores(self, texts: list[bytes | None], words: WordValues) -> list[np.ndarray]:
        return [1 / (1 + np.exp(-np.clip(self.curve[:-1] @ np.array(self.evidence(texts, words)) + self.curve[-1], -30, 30)))]


def found(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The value of each wanted key (0 if there is none), and whether there is one."""
    if not len(keys):
        return np.zeros(len(wanted)), np.zeros(len(wanted), bool)
    wanted, back = np.unique(wanted, return_inverse=True)  # in order, neighbours are found near each other
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    known = keys[at] == wanted
    return np.where(known, values[at], 0.0)[back], known[back]


def marked_letters(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The letters and digits of all words, each word between a start mark, at place 0, and an end mark.

    Also each letter's place in its word and the number of that word.
    """
    joined = np.frombuffer("".join(f"\x02{w}\x03" for w in words).encode("utf-32-le"), np.uint32)
    marks = joined == 2
    owner = np.cumsum(marks, dtype=np.int32) - 1
    distinct = np.unique(joined)
    letter = np.array([c.isalnum() or c in "\x02\x03" for c in map(chr, distinct)])
    use = letter[np.searchsorted(distinct, joined)]
    joined, owner, marks = joined[use].astype(np.uint64), owner[use], marks[use]
    return joined, (np.arange(len(joined)) - np.flatnonzero(marks)[owner]).astype(np.int32), owner


def letter_runs(letters: np.ndarray) -> Iterator[np.ndarray]:
    """For each length from 0 to ``ORDER``, hashes of the runs of so many letters that end at each letter.

    Runs longer than a letter's place allows reach into the word before and mean nothing.
    """
    run = np.zeros(len(letters), np.uint64)
    yield scramble(run + np.uint64(1))
    for back in range(ORDER):
        run = run + (np.roll(letters, back) + np.uint64(1)) * np.uint64(pow(BASE, back + 1, 1 << 64))
        yield scramble(run)


def fit(labelled: DataFrame, label: str = "toxic", per_label: int = 6000) -> ToxicityModel:
    """Fit on rows with ``doc_id``, ``text`` and a 0/1 label.

    At most about ``per_label`` texts of each class are used; four fifths give the
    counts, the others the logistic curve. Rows without text or label teach nothing.
    With only one class there is nothing to compare: every score is that class's share.
    """
    sample = sample_per_label(labelled.where(F.col("text").isNotNull()), label, per_label)
    sample = sample.select("doc_id", "text", F.col(label).cast("int").alias("toxic"), (F.pmod(F.xxhash64("doc_id"), F.lit(5)) > 0).alias("counts"))
    folder = run_path(labelled.sparkSession, "letter-runs")

    def write(counts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"name": [write_level(folder, level) for level in letter_levels(counts)]}).reset_index(names="size")

    levels = keep(_word_counts(sample.where("counts")).groupBy().applyInPandas(write, "size long, name string"), "letter-levels")
    plain = ToxicityModel(folder, [r.name for r in levels.orderBy("size").collect()], np.zeros(4))
    figures = with_columns_from_text(sample.where("not counts"), lambda: partial(plain.evidence, words=plain.words()), {name: "double" for name in "abc"}, ["toxic"])
    rest = figures.toPandas()
    return replace(plain, curve=fit_logistic(rest[["a", "b", "c"]].to_numpy(), rest.toxic.to_numpy()))


def _word_counts(sample: DataFrame) -> DataFrame:
    """Texts of each class that hold each word, without its signs."""
    letters = lambda text: {"".join(filter(str.isalnum, word)) for word in set(text.lower().split())}

    def count(frames):
        for frame in frames:
            for toxic, part in frame.groupby("toxic"):
                found = Counter(word for text in part.text for word in letters(text))
                yield pd.DataFrame({"word": list(found), "n": list(found.values())}).assign(toxic=int(toxic))

    found = sample.select("text", "toxic").mapInPandas(count, "word string, n long, toxic int")
    return found.groupBy("word").agg(F.sum(F.col("n") * F.col("toxic")).alias("toxic"), F.sum(F.col("n") * (1 - F.col("toxic"))).alias("ordinary"))


def letter_levels(counts: pd.DataFrame) -> Iterator[dict[str, np.ndarray]]:
    """For each length, sorted hashes of seen runs and of contexts, with their log-likelihood differences.

    For class c: P(x|h) = (max(n_c(hx) - D, 0) + (D * kinds_c(h) + A) * S(x|h')) / (n_c(h) + A), with h' the context h
    without its first letter and A the weight of the shared backoff. S(x|h) is worked out in the same way from N(hx), the
    number of different letters before hx in both classes together. A context's own difference is that of letters not seen after it.
    """
    letters, place, owner = marked_letters(counts.word.tolist())
    weights = [counts[kind].to_numpy(np.float32)[owner] for kind in ("toxic", "ordinary")]
    del owner
    runs = letter_runs(letters)
    shorter, here = next(runs), next(runs)
    shared = np.full(len(place), 1 / (len(np.unique(here)) + 1), np.float32)  # S of the run one letter shorter, at each letter
    for size in range(1, ORDER + 1):
        at = np.flatnonzero((place > 0) & (place >= size - 1))
        if not len(at):
            break
        run, first, number = np.unique(here[at], return_index=True, return_inverse=True)
        context, group = np.unique(shorter[at[first] - 1], return_inverse=True)
        fallback = shared[at[first]]

        def smoothed(n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            total, kinds = np.bincount(group, n), np.bincount(group, n > 0)
            spare = (DISCOUNT * kinds + PRIOR) / (total + PRIOR)
            return np.maximum(n - DISCOUNT, 0) / (total + PRIOR)[group] + spare[group] * fallback, spare

        (toxic, toxic_spare), (ordinary, ordinary_spare) = (smoothed(np.bincount(number, w[at])) for w in weights)
        yield {"run": run, "ratio": np.log(toxic / ordinary).astype(np.float32),
               "context": context, "spare": np.log(toxic_spare / ordinary_spare).astype(np.float32)}
        if size < ORDER:
            shorter, here = here, next(runs)
            longer = place[at] >= size
            _, one = np.unique(here[at[longer]], return_index=True)
            shared[at] = smoothed(np.bincount(number[longer][one], minlength=len(run)).astype(float))[0][number]


def fit_logistic(figures: np.ndarray, label: np.ndarray, steps: int = 50) -> np.ndarray:
    """Weights of the figures and a constant for a lightly penalised logistic curve, by Newton's method."""
    if not len(figures):
        return np.zeros(figures.shape[1] + 1)
    middle, scale = figures.mean(axis=0), figures.std(axis=0)
    scale[scale == 0] = 1.0
    design = np.column_stack([(figures - middle) / scale, np.ones(len(figures))])
    weight = np.zeros(design.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ weight, -30, 30)))
        slope = design.T @ (p - label) + 0.1 * weight
        curve = (design * (p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(len(weight))
        change = np.linalg.solve(curve, slope)
        weight -= change
        if np.abs(change).max() < 1e-9:
            break
    return np.append(weight[:-1] / scale, weight[-1] - (weight[:-1] * middle / scale).sum())


def with_toxicity(docs: DataFrame, model: ToxicityModel, keep_columns: list[str] | None = None, name: str = "score") -> DataFrame:
    """Add the chance, 0 to 1, that each text is toxic. Null, empty and blank texts get that of a text without evidence."""
    return with_columns_from_text(docs, lambda: partial(model.scores, words=model.words()), {name: "double"}, keep_columns)
