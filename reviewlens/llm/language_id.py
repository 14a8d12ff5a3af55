"""Language identification by unigrams with all segmentations summed.

A fixed public vocabulary of word pieces is given; each language has a probability for each piece. The
likelihood of a word in a language is the sum over all ways to cut it into pieces of the product of
their probabilities, which a forward pass over its letters gives, however long the word. The probabilities are
fitted by expectation maximisation on labelled texts, with the backward pass giving expected piece counts.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from reviewlens.llm.batches import WordValues, sample_per_label, sums_by_text, with_columns_from_text
from reviewlens.llm.shingles import BASE, scramble
from reviewlens.llm.storage import keep

#: Letters that one forward pass goes through; the passes of a longer word are chained.
PASS_LETTERS = 24
START = "▁"


def vocabulary(path: str | None = None) -> list[str]:
    """Lower-case letter pieces of a sentencepiece model; ``path`` defaults to the one in ``TOKENIZER_DIR``."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    pieces = {model.id_to_piece(k).lower() for k in range(model.get_piece_size())}
    return sorted(p for p in pieces if p == START or p.replace(START, "", 1).isalpha())


def letter_codes(words: Sequence[str]) -> np.ndarray:
    """Code points of each word in a row, with zeros behind."""
    width = max(map(len, words), default=1)
    return np.array(words, f"U{width}").view(np.uint32).reshape(len(words), width).astype(np.uint64)


class Segmenter:
    """Finds the vocabulary's pieces in words. Single letters outside it share one more piece."""

    def __init__(self, pieces: list[str]):
        codes = letter_codes(pieces)
        key = np.zeros(len(pieces), np.uint64)
        for k in range(codes.shape[1]):
            key = np.where(codes[:, k] > 0, key * np.uint64(BASE) + codes[:, k], key)
        self.order = np.argsort(scramble(key))
        self.keys = scramble(key)[self.order]
        self.unknown, self.none, self.longest = len(pieces), len(pieces) + 1, codes.shape[1]

    def spans(self, codes: np.ndarray) -> list[np.ndarray]:
        """For each length from 1 the number of the piece that starts at each letter, or ``none``."""
        out, key = [], np.zeros_like(codes)
        for size in range(1, min(self.longest, codes.shape[1]) + 1):
            last = codes[:, size - 1 :]
            key = key[:, : last.shape[1]] * np.uint64(BASE) + last
            wanted = scramble(key)
            at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            found = np.where((self.keys[at] == wanted) & (last > 0), self.order[at], self.none)
            if size == 1:
                found = np.where((found == self.none) & (last > 0), self.unknown, found)
            out.append(found)
        return out


def forward(spans: list[np.ndarray], chances: np.ndarray, width: int) -> np.ndarray:
    """Sums over segmentations of every beginning of each word: words x (letters + 1) x languages."""
    total = np.zeros((len(spans[0]), width + 1, 1, chances.shape[1]))
    total[:, 0] = 1
    return go_on(spans, chances, total, 1)[:, :, 0]


def go_on(spans: list[np.ndarray], chances: np.ndarray, total: np.ndarray, start: int) -> np.ndarray:
    """Fill in the sums from place ``start`` on: words x places x beginnings x languages."""
    none = len(chances) - 1
    for end in range(start, total.shape[1]):
        for size in range(1, min(len(spans), end) + 1):
            piece = spans[size - 1][:, end - size]
            if size <= 3:
                total[:, end] += total[:, end - size] * chances[piece][:, None]
            elif len(rows := np.flatnonzero(piece != none)):  # long pieces are rare
                total[rows, end] += total[rows, end - size] * chances[piece[rows]][:, None]
    return total


def long_word(segmenter: Segmenter, chances: np.ndarray, letters: str) -> np.ndarray:
    """The log-likelihood of a word of many letters in each language.

    A pass turns the sums at the last places before it into those at its own last places. That is a linear map, so the
    maps of many passes are found side by side and then applied in turn, with the sums scaled to stay above zero.
    """
    back = segmenter.longest
    step = max(PASS_LETTERS, back)
    codes = letter_codes([letters])
    at = back + (codes.shape[1] - back) % step
    sums = forward(segmenter.spans(codes[:, :at]), chances, at)[0, at - back + 1 :]
    log = np.zeros(chances.shape[1])
    for group in range(at, codes.shape[1], 500 * step):
        ends = np.arange(group, min(group + 500 * step, codes.shape[1]), step)
        passes = codes[0, ends[:, None] + np.arange(1 - back, step)]
        total = np.zeros((len(ends), back + step, back, chances.shape[1]))
        total[:, np.arange(back), np.arange(back)] = 1
        for change in go_on(segmenter.spans(passes), chances, total, back)[:, step:]:
            sums = (change * sums).sum(axis=1)
            scale = sums.max(axis=0)
            log, sums = log + np.log(scale), sums / scale
    return log + np.log(np.maximum(sums[-1], 1e-300))


def letters_of(word: str) -> str:
    """The letters of a word behind a start mark; nothing if it has none."""
    letters = word if word.isalpha() else "".join(filter(str.isalpha, word))
    return letters and START + letters


class LanguageModel:
    """Piece probabilities per language: ``chances`` has a row per piece and a column per language."""

    def __init__(self, languages: list[str], pieces: list[str], chances: np.ndarray):
        self.languages, self.pieces, self.chances = languages, pieces, chances

    def word_values(self) -> WordValues:
        segmenter = Segmenter(self.pieces)
        room = max(20_000, 2_500_000 // (len(self.languages) + 1))
        return WordValues(lambda words: self._values(segmenter, words), room)

    def _values(self, segmenter: Segmenter, words: list[str]) -> np.ndarray:
        """Per word its letters, counted, and its log-likelihood in each language."""
        words = list(map(letters_of, words))
        lengths = np.array([len(w) for w in words], int)
        out = np.zeros((len(words), len(self.languages) + 1))
        out[:, 0] = lengths
        order = np.argsort(lengths, kind="stable")
        order, long = np.split(order, [np.searchsorted(lengths[order], 4 * PASS_LETTERS, "right")])
        order = order[np.searchsorted(lengths[order], 1) :]
        room = max(100, 1_000_000 // (len(self.languages) * (PASS_LETTERS + 1)))
        for start in range(0, len(order), room):
            pick = order[start : start + room]
            codes = letter_codes([words[k] for k in pick])
            total = forward(segmenter.spans(codes), self.chances, codes.shape[1])
            out[pick, 1:] = np.log(np.maximum(total[np.arange(len(pick)), lengths[pick]], 1e-300))
        for k in long:
            out[k, 1:] = long_word(segmenter, self.chances, words[k])
        return out


def fit(labelled: DataFrame, pieces: list[str], per_language: int = 1500, rounds: int = 3) -> LanguageModel:
    """Fit on ``doc_id``, ``text`` and ``lang``; rows without text or language teach nothing.

    About ``per_language`` texts of each language are used at most. Each round is one pass over their
    distinct words; only expected counts, one per language and piece, reach the driver. Words of over ``4 * PASS_LETTERS``
    letters, which are hardly words, teach nothing.
    """
    sample = sample_per_label(labelled.where(F.col("text").isNotNull()), "lang", per_language)
    words = sample.select("lang", F.explode(F.split(F.lower("text"), "\\s+")).alias("word")).groupBy("lang", "word").count()
    words = keep(words, "language-words")
    languages = sorted(r.lang for r in words.select("lang").distinct().collect())
    model = LanguageModel(languages, pieces, np.full((len(pieces) + 2, len(languages)), 1 / len(pieces)))
    model.chances[-1] = 0
    for _ in range(rounds if languages else 0):
        counts = _expected_counts(words, model).toPandas()
        table = np.full(model.chances.shape, 0.05)
        np.add.at(table, (counts.piece.to_numpy(), counts.language.to_numpy()), counts.n.to_numpy())
        table[-1] = 0
        model = LanguageModel(languages, pieces, table / table.sum(axis=0))
    return model


def _expected_counts(words: DataFrame, model: LanguageModel) -> DataFrame:
    shared = words.sparkSession.sparkContext.broadcast(model)

    def count(frames):
        model = shared.value
        segmenter = Segmenter(model.pieces)
        sums = np.zeros(model.chances.shape)
        for frame in frames:
            for language, part in frame.groupby("lang"):
                column = model.languages.index(language)
                words = part.word.map(letters_of)
                lengths = words.str.len().sort_values(kind="stable")
                order = lengths.index[(lengths > 0) & (lengths <= 4 * PASS_LETTERS)]
                for start in range(0, len(order), 10_000):
                    pick = order[start : start + 10_000]
                    codes, weight = letter_codes(words[pick].tolist()), part["count"][pick].to_numpy()
                    _count_pieces(segmenter.spans(codes), model.chances[:, column], codes, weight, sums[:, column])
        piece, language = np.nonzero(sums)
        yield pd.DataFrame({"piece": piece, "language": language, "n": sums[piece, language]})

    found = words.mapInPandas(count, "piece int, language int, n double")
    return found.groupBy("piece", "language").agg(F.sum("n").alias("n"))


def _count_pieces(spans: list[np.ndarray], chance: np.ndarray, codes: np.ndarray, weight: np.ndarray, sums: np.ndarray) -> None:
    """Add the expected number of times that each piece is used, over all segmentations of the words."""
    count, width = codes.shape
    length = (codes > 0).sum(axis=1)
    ahead = forward(spans, chance[:, None], width)[:, :, 0]
    behind = np.zeros((count, width + 1))
    behind[np.arange(count), length] = 1
    for start in range(width - 1, -1, -1):
        for size in range(1, min(len(spans), width - start) + 1):
            piece = spans[size - 1][:, start]
            rows = np.flatnonzero(piece < len(chance) - 1)
            behind[rows, start] += chance[piece[rows]] * behind[rows, start + size]
    whole = np.maximum(behind[:, 0], 1e-300)
    for size, found in enumerate(spans, 1):
        use = ahead[:, : found.shape[1]] * chance[found] * behind[:, size:] * (weight / whole)[:, None]
        sums += np.bincount(found.ravel(), use.ravel(), len(sums))


def with_language(docs: DataFrame, model: LanguageModel, keep_columns: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the language's chance among all those known.

    Every language is as likely beforehand; of equally likely ones the first by name is taken. Repeated rows get equal
    results. A text that is null or has no letter is ``und`` with score 0,
    as are all texts if no language was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        model = shared.value
        words = model.word_values() if model.languages else None

        def work(texts):
            if words is None:
                return ["und"] * len(texts), np.zeros(len(texts))
            sums = sums_by_text(*words.of(texts))
            scores = np.exp(sums[:, 1:] - sums[:, 1:].max(axis=1, keepdims=True))
            best, known = scores.argmax(axis=1), sums[:, 0] > 0
            names = [model.languages[k] if ok else "und" for k, ok in zip(best, known)]
            return names, np.where(known, 1 / scores.sum(axis=1), 0.0)
        return work

    return with_columns_from_text(docs, make, {"lang_pred": "string", "score": "double"}, keep_columns)
