"""Main text of web pages by a recurrent block labeller.

A page becomes the sequence of its text blocks, each with a vector of its tag path (tags, classes and ids), its
hashed words and a few measures. A bidirectional LSTM reads the whole sequence, so that each block is
labelled as main text or not in the light of all others. It is trained on page layouts put together
from invented site furniture and passages of the pages themselves.
"""

from __future__ import annotations

import math
import re
from functools import lru_cache
from html.parser import HTMLParser
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame, functions as F

from reviewlens.llm.batches import with_columns_from_text

#: Elements whose contents are never shown as text.
HIDDEN_TAGS = {"script", "style", "head", "title", "template", "noscript", "svg", "iframe", "object", "select", "textarea", "button", "canvas"}
#: Elements that may stand in a page's head; any other element, or text, ends it.
HEAD_TAGS = {"head", "title", "meta", "link", "style", "script", "base", "noscript", "template"}
#: Elements without an end tag.
VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that stand in a line of text; all others begin and end a block.
INLINE_TAGS = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q",
               "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
PATH_SIZE, WORD_SIZE, STATE = 256, 16, 20
SIZE = PATH_SIZE + WORD_SIZE + 5

#: Names under which sites keep their article, and all else.
MAIN_PLACES = ["article", "main", "main article", "div.content", "div#content", "div.post", "div.entry-content", "section.story", "div.article-body", "div#main", "div.text"]
OTHER_PLACES = ["nav", "header", "footer", "aside", "aside.sidebar", "aside.related", "aside.author", "div.ad", "div.ads", "div.advert", "div.banner", "div.promo", "div.sponsored", "div.menu", "div#menu", "ul.breadcrumbs", "div.sidebar", "div#sidebar",
                "div.widget", "div.cookie-notice", "div.cookie", "div.notice", "div.alert", "div.popup", "form", "form.search", "form.newsletter", "div.subscribe", "div.comments", "section#comments",
                "div.comment", "ol.comment-list", "div.related", "div.share", "div.social", "div.footer", "div.header", "div.navigation", "div.copyright", "div.disclaimer", "div.tags"]
#: A private character that tells main passages of practice pages.
MARK = "\ue000"


class BlockParser(HTMLParser):
    """Collects ``blocks`` of (path tokens, text, characters in links) in page order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.blocks: list[tuple[tuple[str, ...], str, int]] = []
        self.text: list[str] = []
        self.linked = self.hidden = 0

    def handle_starttag(self, tag, attrs):
        if self.open and self.open[-1][0] == "head" and tag not in HEAD_TAGS:
            self._close("head")
        if tag not in INLINE_TAGS:
            self.end_block()
            if tag in ("p", "li", "td", "tr", "dd", "dt", "option") and any(t == tag for t, _ in self.open[-3:]):
                self._close(tag)  # these end where the next of their kind begins
        elif tag == "br":
            self.text.append(" ")
        if tag not in VOID_TAGS:
            names = [v.lower() for k, v in attrs if k in ("class", "id", "role") and v]
            self.open.append((tag, (tag, *re.findall(r"[^\W_\d]+", " ".join(names)))))
            self.hidden += tag in HIDDEN_TAGS

    def handle_endtag(self, tag):
        if tag not in INLINE_TAGS:
            self.end_block()
        if any(t == tag for t, _ in self.open):
            self._close(tag)

    def _close(self, tag):
        while self.open:
            last, _ = self.open.pop()
            self.hidden -= last in HIDDEN_TAGS
            if last == tag:
                return

    def handle_data(self, data):
        if self.open and self.open[-1][0] == "head" and data.strip():
            self._close("head")
        if not self.hidden:
            self.text.append(data)
            if any(t == "a" for t, _ in self.open[-3:]):
                self.linked += len(data)

    def end_block(self):
        if self.text:
            text = " ".join("".join(self.text).split())
            if text:
                path = tuple(token for tag, tokens in self.open if tag not in INLINE_TAGS for token in tokens)
                self.blocks.append((path, text, self.linked))
            self.text.clear()
        self.linked = 0


def blocks_of(html: str) -> list[tuple[tuple[str, ...], str, int]]:
    parser = BlockParser()
    parser.feed(re.sub(r"<[!/a-zA-Z][^<>]*\Z", "", html))  # a tag that the end of the page cuts off
    parser.close()
    parser.end_block()
    return parser.blocks


@lru_cache(10_000)
def path_places(path: tuple[str, ...]) -> list[int]:
    return sorted({crc32(token.encode()) % PATH_SIZE for token in path})


@lru_cache(100_000)
def word_place(word: str) -> int:
    return crc32(word.encode()) % WORD_SIZE


def block_vectors(blocks: list[tuple[tuple[str, ...], str, int]]) -> np.ndarray:
    out = np.zeros((len(blocks), SIZE), np.float32)
    for row, (path, text, linked) in zip(out, blocks):
        row[path_places(path)] = 1
        words = text.lower().split()
        hashed = [0] * WORD_SIZE
        for word in words:
            hashed[word_place(word)] += 1 / len(words)
        row[PATH_SIZE:] = *hashed, math.log1p(len(text)) / 5, linked / len(text), text[-1] in ".!?", len(words) > 20, 1
    return out


class Labeller:
    """A bidirectional LSTM over block vectors with one output per block.

    Input weights start at zero, so that tags and words which training never showed say nothing.
    """

    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)
        make = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape)
        direction = lambda: [np.zeros((SIZE, 4 * STATE)), make(STATE, 4 * STATE), np.zeros(4 * STATE)]
        self.values = [*direction(), *direction(), make(2 * STATE), np.zeros(())]

    def _read(self, x: np.ndarray, real: np.ndarray, values: list[np.ndarray], order: range, learning: bool) -> tuple[np.ndarray, list]:
        """The state after each block, reading in ``order``; padding leaves it as it is. Gate values are kept for ``learning`` alone."""
        inputs, state, cell, out, kept = x @ values[0] + values[2], np.zeros((len(x), STATE)), np.zeros((len(x), STATE)), np.zeros((*x.shape[:2], STATE)), []
        for t in order:
            gates = inputs[:, t] + state @ values[1]
            take, forget, give = (1 / (1 + np.exp(-np.clip(gates[:, k * STATE : (k + 1) * STATE], -30, 30))) for k in range(3))
            new = np.tanh(gates[:, 3 * STATE :])
            before, before_cell, there = state, cell, real[:, t, None]
            cell = np.where(there, forget * cell + take * new, cell)
            state = np.where(there, give * np.tanh(cell), state)
            out[:, t] = state
            if learning:
                kept.append((take, forget, give, new, before, before_cell, cell, there))
        return out, kept

    def logits(self, x: np.ndarray, real: np.ndarray, learning: bool = False) -> tuple[np.ndarray, tuple]:
        ahead, kept_ahead = self._read(x, real, self.values[:3], range(x.shape[1]), learning)
        back, kept_back = self._read(x, real, self.values[3:6], range(x.shape[1] - 1, -1, -1), learning)
        both = np.concatenate([ahead, back], axis=2)
        return both @ self.values[6] + self.values[7], (both, kept_ahead, kept_back)

    def _slopes(self, x: np.ndarray, kept: list, order: range, error: np.ndarray, values: list[np.ndarray]) -> list[np.ndarray]:
        """Backpropagation through time for one direction; ``error`` is that of each state."""
        gates_error = np.zeros((*x.shape[:2], 4 * STATE))
        recurrent, state_error, cell_error = np.zeros_like(values[1]), np.zeros((len(x), STATE)), np.zeros((len(x), STATE))
        for t, (take, forget, give, new, before, before_cell, cell, there) in zip(reversed(order), reversed(kept)):
            total = error[:, t] + state_error
            squashed = np.tanh(cell)
            inner = cell_error + total * give * (1 - squashed**2)
            gates = np.concatenate([inner * new * take * (1 - take), inner * before_cell * forget * (1 - forget), total * squashed * give * (1 - give), inner * take * (1 - new**2)], axis=1)
            gates = np.where(there, gates, 0)
            gates_error[:, t] = gates
            recurrent += before.T @ gates
            state_error = np.where(there, gates @ values[1].T, total)
            cell_error = np.where(there, inner * forget, cell_error)
        flat = gates_error.reshape(-1, 4 * STATE)
        return [x.reshape(-1, SIZE).T @ flat, recurrent, flat.sum(axis=0)]

    def train(self, pages: list[tuple[np.ndarray, np.ndarray]], epochs: int = 8, batch: int = 32) -> None:
        rng, moments, step = np.random.default_rng(1), [[np.zeros_like(v), np.zeros_like(v)] for v in self.values], 0
        last = epochs * -(-len(pages) // batch)
        for _ in range(epochs):
            order = np.argsort([len(y) * rng.uniform(0.8, 1.2) for _, y in pages])  # pages of similar length go together
            for start in rng.permutation(np.arange(0, len(pages), batch)):
                part = [pages[k] for k in order[start : start + batch]]
                x, real = padded([v for v, _ in part])
                label, _ = padded([y[:, None] for _, y in part])
                logits, (both, ahead, back) = self.logits(x, real, learning=True)
                error = np.where(real, 1 / (1 + np.exp(-np.clip(logits, -30, 30))) - label[:, :, 0], 0) / real.sum()
                spread = error[:, :, None] * self.values[6]
                slopes = [*self._slopes(x, ahead, range(x.shape[1]), spread[:, :, :STATE], self.values[:3]),
                          *self._slopes(x, back, range(x.shape[1] - 1, -1, -1), spread[:, :, STATE:], self.values[3:6]),
                          np.einsum("bt,bts->s", error, both), error.sum()]
                step += 1
                rate = 0.02 * (1 - (step - 1) / last)
                for k, slope in enumerate(slopes):
                    first, second = moments[k] = [0.9 * moments[k][0] + 0.1 * slope, 0.999 * moments[k][1] + 0.001 * slope**2]
                    self.values[k] = self.values[k] - rate * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)

    def main_blocks(self, vectors: list[np.ndarray]) -> list[np.ndarray]:
        """For each page, which of its blocks are main text. Pages of similar length are read together."""
        out: list[np.ndarray] = [np.zeros(0, bool)] * len(vectors)
        order = sorted((k for k, v in enumerate(vectors) if len(v)), key=lambda k: len(vectors[k]))
        while order:
            room = max(1, min(256, 20_000 // len(vectors[order[-1]])))
            part, order = order[-room:], order[:-room]
            x, real = padded([vectors[k] for k in part])
            logits, _ = self.logits(x, real)
            for k, row in zip(part, logits):
                out[k] = row[: len(vectors[k])] > 0
        return out


def padded(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    out = np.zeros((len(rows), max(map(len, rows)), rows[0].shape[1]))
    real = np.zeros(out.shape[:2], bool)
    for k, row in enumerate(rows):
        out[k, : len(row)], real[k, : len(row)] = row, True
    return out, real


def practice_page(rng: np.random.Generator, passages: list[str]) -> str:
    """An invented page: main passages begin with ``MARK``, site furniture around and inside the article does not."""

    def passage(most: int) -> str:
        """The first words of a passage, few as often as many; half of the texts end as a sentence does."""
        text = " ".join(passages[rng.integers(len(passages))].split()[: int(most ** rng.random())])
        return text.rstrip(".,;:") + "." if rng.random() < 0.5 else text

    def inside(place: str, content: str) -> str:
        for name in reversed(place.split()):
            tag, kind, value = re.fullmatch(r"(\w+)([.#]?)(.*)", name).groups()
            content = f"<{tag}{' class' if kind == '.' else ' id'}='{value}'>{content}</{tag}>" if kind else f"<{tag}>{content}</{tag}>"
        return content

    def furniture() -> str:
        place = OTHER_PLACES[rng.integers(len(OTHER_PLACES))]
        count, most = rng.integers(1, 7), 60 if rng.random() < 0.4 else 6
        link = "<a href='#'>{}</a>" if rng.random() < 0.5 and most == 6 else "{}"
        tag = rng.choice(["li", "p", "div", ""])
        return inside(place, "".join(f"<{tag}>{link.format(passage(most))}</{tag}>" if tag else link.format(passage(most)) + " " for _ in range(count)))

    parts = [f"<h1>{MARK}{passage(12)}</h1>"] if rng.random() < 0.8 else []
    for _ in range(int(80 ** rng.random())):
        tag = rng.choice(["p", "p", "p", "p", "h2", "li", "blockquote"])
        parts.append(f"<{tag}>{MARK}{passage(120 if tag == 'p' else 15)}</{tag}>")
        if rng.random() < 0.15:
            parts.append(furniture())
    main = inside(MAIN_PLACES[rng.integers(len(MAIN_PLACES))], "".join(parts))
    before, after = ("".join(furniture() for _ in range(rng.integers(0, 4))) for _ in range(2))
    page = before + main + after
    return f"<html><body>{inside(rng.choice(['div.page', 'div#wrapper', 'div.container']), page) if rng.random() < 0.4 else page}</body></html>"


def fit(pages: DataFrame, layouts: int = 1500, passages: int = 400, blocks: int = 10, words: int = 120) -> Labeller:
    """Train on ``layouts`` invented pages, worded with blocks of about ``passages`` pages drawn by a hash of their html.

    From each page come up to ``blocks`` blocks, spread over the whole page, and ``words`` words from the middle of each.
    """
    def work(htmls):
        found = []
        for html in htmls:
            texts = [text for _, text, _ in blocks_of((html or b"").decode("utf-8", "replace")) if len(text) > 40]
            spread = [texts[k * len(texts) // blocks].split() for k in range(blocks)] if len(texts) > blocks else [t.split() for t in texts]
            found.append("\n".join(" ".join(t[(start := max(0, len(t) - words) // 2) : start + words]) for t in spread))
        return [found]

    pages = pages.where(F.col("html").isNotNull())
    share = passages / max(1, pages.count())
    drawn = pages.where(F.pmod(F.xxhash64("html"), F.lit(1 << 20)) < share * (1 << 20)).select("html").limit(2 * passages)
    rows = with_columns_from_text(drawn, lambda: work, {"passages": "string"}, [], text="html").collect()
    texts = [text for row in rows for text in row.passages.split("\n") if text] or ["word " * 30]
    rng, examples = np.random.default_rng(11), []
    for _ in range(layouts):
        blocks = blocks_of(practice_page(rng, texts).replace("&", "&amp;"))
        label = np.array([MARK in text for _, text, _ in blocks], float)
        examples.append((block_vectors([(p, t.replace(MARK, "") or "-", n) for p, t, n in blocks]), label))
    model = Labeller()
    model.train(examples)
    return model


def with_main_text(pages: DataFrame, model: Labeller, keep_columns: list[str] | None = None) -> DataFrame:
    """Add ``text``, the main blocks of each page joined by line breaks, and ``n_chars``, its length.

    White space inside a block is one space, and character references are decoded. Null and empty pages, and pages
    without main text, have an empty text. ``pages`` has the column ``html``.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def work(htmls):
        found = [blocks_of((html or b"").decode("utf-8", "replace")) for html in htmls]
        chosen = shared.value.main_blocks([block_vectors(blocks) for blocks in found])
        texts = ["\n".join(text for (_, text, _), main in zip(blocks, use) if main) for blocks, use in zip(found, chosen)]
        return texts, [len(t) for t in texts]

    return with_columns_from_text(pages, lambda: work, {"text": "string", "n_chars": "bigint"}, keep_columns, text="html")
