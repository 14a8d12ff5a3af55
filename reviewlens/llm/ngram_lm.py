"""Language-model scores from an Elias-Fano n-gram trie.

The trie has levels of words, word pairs and runs of three. Each level is a growing sequence of whole numbers, stored
as Elias-Fano codes: low bits packed as they are, high bits as a string of marks in which the place of a number is also
the pointer to its neighbours. A run is stored relative to its context, the run without its last word, so that looking
it up is a search among that context's few codes with equal high bits. Beside each run lies its discounted probability,
quantised to at most 65,536 levels a file.

P(w) = (c + 1) / (N + V + 1), with N tokens and V distinct words in training, and for each longer context h
P(w | h) = max(c(hw) - D, 0) / c(h) + D * kinds(h) / c(h) * P(w | h without its first word), with kinds(h) the number
of distinct words after h. A context that training never saw leaves the chance to the shorter one. Every run counts, however rare.

Levels are split into files that tasks map into memory, so a model may be larger than any task. A file of runs holds
about ``RUN_TOKENS`` tokens' worth of them; a word with more than that is split by the word that follows, so no
task merges all runs after a frequent word. Runs are numbered within their file, which keeps the numbers small.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, functions as F

from reviewlens.llm.batches import steps, sums_by_text, with_columns_from_text
from reviewlens.llm.shingles import word_hashes
from reviewlens.llm.storage import keep
from reviewlens.session import run_path

END = np.uint64(0x5851F42D4C957F2D)
DISCOUNT = 0.75
#: Tokens that a counting task adds up before it passes the counts on. Three numbers below this fit into 64 bits.
HELD_TOKENS = 2_000_000
#: Bytes of text for one file of words, and tokens for one file of runs.
FILE_BYTES, RUN_TOKENS = 64_000_000, 2_000_000
#: Distinct probabilities in a file.
LEVELS = 1 << 16


def packed(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest ``width`` bits of each number, one behind the other, and room to read 8 bytes at the last."""
    parts = [np.zeros(0, np.uint8)]
    for at in range(0, len(values), 1 << 16):
        bits = np.unpackbits(values[at : at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        parts.append(np.packbits(bits[:, :width].ravel(), bitorder="little"))
    return np.concatenate([*parts, np.zeros(8, np.uint8)])


def elias_fano(values: np.ndarray) -> dict[str, np.ndarray]:
    """Codes of sorted distinct numbers."""
    values = values.astype(np.uint64)
    top = int(values[-1]) if len(values) else 0
    width = min(56, max(0, (top // max(1, len(values))).bit_length() - 1))
    high = (values >> np.uint64(width)).astype(np.int64)
    marks = np.zeros(((int(high[-1]) if len(high) else 0) + len(values)) // 64 * 64 + 64, np.uint8)
    marks[high + np.arange(len(values))] = 1
    zeros = np.concatenate([[0], np.cumsum(64 - marks.reshape(-1, 64).sum(axis=1, dtype=np.int64))])
    return {"low": packed(values, width), "marks": np.packbits(marks), "zeros": zeros, "size": np.array([width, len(values)])}


class EliasFano:
    """Searches codes written by ``elias_fano``."""

    def __init__(self, parts: dict[str, np.ndarray]):
        self.width, self.count = map(int, parts["size"])
        self.low = np.ndarray(len(parts["low"]) - 7, "<u8", parts["low"], strides=(1,))  # the 8 bytes from each byte on
        self.marks, self.zeros = parts["marks"].reshape(-1, 8), parts["zeros"]

    def _start(self, high: np.ndarray) -> np.ndarray:
        """How many numbers have a smaller high part: the place of zero number ``high`` among the marks, less the zeros before.

        ``high`` ascends, so that each block of marks is unpacked once.
        """
        block = np.maximum(np.searchsorted(self.zeros, high, "left") - 1, 0)
        new = np.diff(block, prepend=-1) != 0
        used, row = block[new], np.cumsum(new) - 1
        clear = np.flatnonzero(np.unpackbits(self.marks[used], axis=1).ravel() == 0)
        before = np.cumsum(self.zeros[used + 1] - self.zeros[used]) - self.zeros[used + 1]
        place = clear[np.maximum(before[row] + high - 1, 0)] - 64 * row
        return np.where(high > 0, block * 64 + place + 1 - high, 0)

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The place of each of some ascending numbers, or -1."""
        out = np.full(len(wanted), -1, np.int64)
        wanted = wanted.astype(np.uint64)
        high = (wanted >> np.uint64(self.width)).astype(np.int64)
        inside = int(np.searchsorted(high, self.zeros[-1])) if self.count else 0
        mask = np.uint64((1 << self.width) - 1)
        for at in range(0, inside, 200_000):
            part = slice(at, min(at + 200_000, inside))
            start, stop = self._start(high[part]), np.minimum(self._start(high[part] + 1), self.count)
            target, rows = wanted[part] & mask, np.arange(part.start, part.stop)
            while True:  # bisection among equal high parts
                more = start < stop
                if not more.all():
                    start, stop, target, rows = start[more], stop[more], target[more], rows[more]
                if not len(rows):
                    break
                middle = (start + stop) // 2
                bit = middle * self.width
                value = (self.low[bit >> 3] >> (bit & 7).astype(np.uint64)) & mask
                out[rows[value == target]] = middle[value == target]
                start, stop = np.where(value < target, middle + 1, np.where(value == target, stop, start)), np.where(value > target, middle, stop)
        return out


def quantised(name: str, values: np.ndarray) -> dict[str, np.ndarray]:
    """A code for each positive number and the book that gives the codes' values.

    With more than ``LEVELS`` distinct numbers, those that are closest by ratio share a code.
    """
    book, codes = np.unique(values, return_inverse=True)
    if len(book) > LEVELS:
        ratio = np.log(book / book[0])
        step = np.minimum(ratio / ratio[-1] * LEVELS, LEVELS - 1).astype(np.int64)
        _, first, level = np.unique(step, return_index=True, return_inverse=True)
        book, codes = np.exp(np.add.reduceat(np.log(book), first) / np.diff(first, append=len(book))), level[codes]
    return {f"{name}_code": codes.astype(np.uint16), f"{name}_book": book}


def write_level(folder: str, arrays: dict[str, np.ndarray]) -> str:
    system, root = fs.FileSystem.from_uri(folder)
    system.create_dir(root, recursive=True)
    name = f"{root}/{uuid.uuid4().hex}.arrow"
    batch = pa.record_batch({k: pa.array([v]) for k, v in arrays.items()})
    with system.open_output_stream(name) as out, pa.ipc.new_file(out, batch.schema) as writer:
        writer.write_batch(batch)
    return name


def map_level(folder: str, name: str) -> dict[str, np.ndarray]:
    """The arrays of a level file: mapped into memory on a local or mounted folder, else read."""
    system, _ = fs.FileSystem.from_uri(folder)
    source = pa.memory_map(name) if isinstance(system, fs.LocalFileSystem) else system.open_input_file(name)
    batch = pa.ipc.open_file(source).get_batch(0)
    return {k: batch.column(i).values.to_numpy() for i, k in enumerate(batch.schema.names)}


class Trie:
    """Words and longer runs; files are opened when a task first needs them.

    File k of the runs has those whose first two words lie from ``starts[k]`` up to ``starts[k + 1]``. ``split`` holds
    the words whose runs lie in several files, with their counts and the weight of the shorter context after them.
    """

    def __init__(self, folder: str, bits: int, words: list[str], sizes: list[int], tokens: int):
        self.folder, self.bits, self.words, self.tokens = folder, bits, words, tokens
        self.offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        self.starts, self.split = np.zeros((0, 2), np.int64), pd.DataFrame({"word": [], "total": [], "rest": []})
        self.runs, self.pairs = [], np.zeros(1, np.int64)
        self.open: dict[str, dict] = {}

    def __getstate__(self):
        return self.__dict__ | {"open": {}}

    def level(self, name: str) -> dict:
        """The arrays of a file, with a search in place of each set of codes."""
        if name not in self.open:
            arrays = map_level(self.folder, name)
            codes = {k[:-4]: EliasFano({p: arrays[f"{k[:-4]}_{p}"] for p in ("low", "marks", "zeros", "size")}) for k in arrays if k.endswith("_low")}
            self.open[name] = arrays | codes
        return self.open[name]

    @property
    def vocabulary(self) -> int:
        return int(self.offsets[-1])

    def find_words(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and training count of each of some sorted word hashes; -1 and 0 for unknown words. Numbers ascend too."""
        number, count = np.full(len(hashes), -1, np.int64), np.zeros(len(hashes), np.int64)
        cuts = np.searchsorted(hashes >> np.uint64(64 - self.bits), np.arange(len(self.words) + 1))
        for file in np.flatnonzero(np.diff(cuts)).tolist():
            if self.words[file]:
                arrays, part = self.level(self.words[file]), slice(cuts[file], cuts[file + 1])
                at = arrays["word"].find(hashes[part] & np.uint64((1 << (64 - self.bits)) - 1))
                number[part] = np.where(at >= 0, at + self.offsets[file], -1)
                count[part] = np.where(at >= 0, arrays["count"][at], 0)
        return number, count

    def file_of(self, first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
        """The file of the runs that begin with two words. Starts are ranked by first word, so that no product gets large."""
        own = np.searchsorted(self.starts[:, 0], self.starts[:, 0])
        rank = np.searchsorted(self.starts[:, 0], first)
        same = self.starts[np.minimum(rank, len(own) - 1), 0] == first
        return np.searchsorted((2 * own + 1) * self.vocabulary + self.starts[:, 1], (2 * rank + same) * self.vocabulary + second, "right") - 1

    def rest_after_words(self, words: np.ndarray) -> np.ndarray:
        """The weight of the shorter context after each of some ascending words."""
        out, file = np.ones(len(words)), self.file_of(words, 0)
        for k, part in slices(file):
            if self.runs[k]:
                rest = self.level(self.runs[k])["word_rest"]
                out[part] = rest[np.minimum(words[part] - self.starts[k, 0], len(rest) - 1)]
        at = np.searchsorted(words, self.split.word)
        for k, word, rest in zip(at, self.split.word, self.split.rest):
            if k < len(words) and words[k] == word:
                out[k] = rest
        return out

    def find_pairs(self, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number (or -1), discounted probability and weight of the shorter context after each of some ascending pairs."""
        number, share, rest = np.full(len(first), -1, np.int64), np.zeros(len(first)), np.ones(len(first))
        for k, part in slices(self.file_of(first, second)):
            if self.runs[k]:
                arrays = self.level(self.runs[k])
                at = arrays["pair"].find((first[part] - self.starts[k, 0]) * self.vocabulary + second[part])
                number[part] = np.where(at >= 0, at + self.pairs[k], -1)
                share[part] = np.where(at >= 0, arrays["pair_book"][arrays["pair_code"][at]], 0)
                rest[part] = np.where(at >= 0, arrays["rest_book"][arrays["rest_code"][at]], 1)
        return number, share, rest

    def find_triples(self, pair: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Discounted probability of a word after a pair, 0 if never seen there; pairs and words ascend."""
        share = np.zeros(len(pair))
        for k, part in slices(np.searchsorted(self.pairs, pair, "right") - 1):
            arrays = self.level(self.runs[k])
            at = arrays["triple"].find((pair[part] - self.pairs[k]) * self.vocabulary + word[part])
            if len(arrays["triple_book"]):
                share[part] = np.where(at >= 0, arrays["triple_book"][arrays["triple_code"][at]], 0)
        return share


def slices(file: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each number of an ascending array and where it stands."""
    edges = np.flatnonzero(np.diff(file, prepend=-1, append=-1)).tolist() if len(file) else []
    return ((int(file[a]), slice(a, b)) for a, b in zip(edges, edges[1:]))


def tokens_of(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, each with an end token behind, and where each text starts and ends."""
    parts = [np.append(word_hashes(t), END) for t in texts]
    return np.concatenate(parts), np.cumsum([0, *map(len, parts)])


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of each one's counts."""
    order = np.argsort(keys, kind="stable")  # quick on lists that are sorted already
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
    return keys[first], np.add.reduceat(counts, first, dtype=np.int64) if len(keys) else np.zeros(0, np.int64)


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Tokens of many texts, ``HELD_TOKENS`` at a time and the two that follow."""
    held, size = [], 0

    def cut():
        stream = np.concatenate(held)
        return (stream[at : at + HELD_TOKENS + 2] for at in range(0, len(stream), HELD_TOKENS))

    for batch in batches:
        for part in steps(batch.column(0).cast(pa.binary()).to_pylist()):
            held.append(tokens_of(part)[0])
            size += len(held[-1])
            if size >= HELD_TOKENS:
                yield from cut()
                held, size = [], 0
    if held:
        yield from cut()


def _packed_rows(file: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row for each file, with its part of every column as bytes."""
    edges = np.flatnonzero(np.diff(file, prepend=-1, append=-1))
    values = [pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer((edges * c.itemsize).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(c))]) for c in columns.values()]
    return pa.RecordBatch.from_arrays([pa.array(file[edges[:-1]], pa.int32()), *values], names=["file", *columns])


def _joined(frame: pd.DataFrame, column: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(frame[column]), kind)


def fit(docs: DataFrame, run_tokens: int = RUN_TOKENS) -> Trie:
    """Count the runs of up to three words of every text in ``docs`` (null: empty) and build the trie.

    ``run_tokens`` sets how many tokens' runs share a file; it doesn't change the model.
    """
    folder = run_path(docs.sparkSession, "ngrams")
    volume = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(3, math.ceil(math.log2(max(1, volume / FILE_BYTES))))
    files = 1 << bits

    def count_words(batches):
        for window in _windows(batches):
            keys, counts = np.unique(window[:HELD_TOKENS], return_counts=True)
            yield _packed_rows((keys >> np.uint64(64 - bits)).astype(np.int64), {"keys": keys, "counts": counts.astype(np.uint32)})

    def write_words(frame: pd.DataFrame) -> pd.DataFrame:
        keys, counts = summed(_joined(frame, "keys", np.uint64), _joined(frame, "counts", np.uint32))
        codes = {f"word_{k}": v for k, v in elias_fano(keys & np.uint64((1 << (64 - bits)) - 1)).items()}
        name = write_level(folder, codes | {"count": counts.astype(np.uint32 if counts.max() < 2**32 else np.int64)})
        ends, goals = np.cumsum(counts), np.arange(0, counts.sum(), run_tokens)
        at = np.searchsorted(ends, goals, "right")  # words at which files of runs start, and how far into their runs
        inside = np.where(counts[at] > run_tokens // 2, (goals - ends[at]) / counts[at] + 1, 0)
        return pd.DataFrame({"file": [frame["file"].iloc[0]], "name": [name], "size": [len(keys)], "tokens": [counts.sum()],
                             "at": [at], "inside": [inside], "total": [counts[at]]})

    found = docs.select("text").mapInArrow(count_words, "file int, keys binary, counts binary").repartition(files, "file")
    schema = "file int, name string, size long, tokens long, at array<long>, inside array<double>, total array<long>"
    rows = {r.file: r for r in keep(found.groupBy("file").applyInPandas(write_words, schema), "word-level").collect()}
    pick = lambda name, none: [rows[f][name] if f in rows else none for f in range(files)]
    trie = Trie(folder, bits, pick("name", ""), pick("size", 0), sum(pick("tokens", 0)))
    starts = [(a + int(trie.offsets[f]), int(i * trie.vocabulary), t) for f in sorted(rows) for a, i, t in zip(rows[f]["at"], rows[f]["inside"], rows[f]["total"])]
    if starts:
        _add_runs(docs, trie, np.array(starts, np.int64))
    return trie


def _add_runs(docs: DataFrame, trie: Trie, starts: np.ndarray) -> None:
    """Count all runs of three words, which also gives the pairs, and write both levels."""
    trie.starts, size = starts[:, :2], trie.vocabulary
    split = dict(starts[starts[:, 1] > 0][:, [0, 2]].tolist())
    shared = docs.sparkSession.sparkContext.broadcast(trie)
    number = np.uint32 if size < 2**32 - 1 else np.uint64

    def count_runs(batches):
        trie = shared.value
        for window in _windows(batches):
            distinct, place = np.unique(window, return_inverse=True)
            known, end, base = trie.find_words(distinct)[0], np.searchsorted(distinct, END), np.uint64(len(distinct) + 1)
            count = min(HELD_TOKENS, len(window) - 1)
            first, second, third = place[:count], place[1 : count + 1], np.append(place[2 : count + 2], 0)[:count]
            third = np.where(second == end, 0, third + 1)  # 0: the text ends with the pair
            keys = (first.astype(np.uint64) * base + second.astype(np.uint64)) * base + third.astype(np.uint64)
            keys, counts = np.unique(keys[first != end], return_counts=True)
            if len(keys):
                pair = keys // base
                a, b, c = known[pair // base], known[pair % base], np.append(-1, known)[keys - pair * base] + 1
                yield _packed_rows(trie.file_of(a, b), {"a": a.astype(number), "b": b.astype(number), "c": c.astype(number), "counts": counts.astype(np.uint32)})

    def write_runs(frame: pd.DataFrame) -> pd.DataFrame:
        file = int(frame["file"].iloc[0])
        a, b, c = (_joined(frame, k, number).astype(np.int64) for k in "abc")
        pairs, place = np.unique((a - starts[file, 0]) * size + b, return_inverse=True)
        runs, counts = summed(place * (size + 1) + c, _joined(frame, "counts", np.uint32))
        pair, word = runs // (size + 1), pairs // size
        often = np.bincount(pair, counts)
        total, kinds = np.bincount(word, often), np.bincount(word)
        here = [w for w in split if 0 <= w - starts[file, 0] < len(total)]
        for w in here:
            total[w - starts[file, 0]] = split[w]
        goes_on = runs % (size + 1) > 0
        pair, third, counts = pair[goes_on], runs[goes_on] % (size + 1) - 1, counts[goes_on]
        after, kinds_after = np.bincount(pair, counts, len(pairs)), np.bincount(pair, minlength=len(pairs))
        arrays = {"word_rest": np.where(kinds > 0, DISCOUNT * kinds / np.maximum(total, 1), 1)}
        arrays |= {f"pair_{k}": v for k, v in elias_fano(pairs).items()} | {f"triple_{k}": v for k, v in elias_fano(pair * size + third).items()}
        arrays |= quantised("pair", (often - DISCOUNT) / total[word]) | quantised("triple", (counts - DISCOUNT) / after[pair])
        arrays |= quantised("rest", np.where(kinds_after > 0, DISCOUNT * kinds_after / np.maximum(after, 1), 1))
        return pd.DataFrame({"file": [file], "name": [write_level(trie.folder, arrays)], "size": [len(pairs)], "word": [here], "kinds": [[int(kinds[w - starts[file, 0]]) for w in here]]})

    found = docs.select("text").mapInArrow(count_runs, "file int, a binary, b binary, c binary, counts binary").repartition(len(starts), "file")
    written = found.groupBy("file").applyInPandas(write_runs, "file int, name string, size long, word array<long>, kinds array<long>")
    rows = {r.file: r for r in keep(written, "run-levels").collect()}
    trie.runs = [rows[f].name if f in rows else "" for f in range(len(starts))]
    trie.pairs = np.concatenate([[0], np.cumsum([rows[f]["size"] if f in rows else 0 for f in range(len(starts))])]).astype(np.int64)
    kinds = dict.fromkeys(sorted(split), 0)
    for row in rows.values():
        for word, count in zip(row.word, row.kinds):
            kinds[word] += count
    trie.split = pd.DataFrame({"word": list(kinds), "total": [split[w] for w in kinds], "rest": [DISCOUNT * n / split[w] for w, n in kinds.items()]})


def with_scores(docs: DataFrame, trie: Trie, keep_columns: list[str] | None = None) -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` (words alone) and ``score`` (the model), both log10 sums.

    A null or empty text is its end token alone. A model of no texts gives every word the same chance. Repeated rows
    get equal scores.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trie)

    def work(part):
        trie = shared.value
        hashes, bounds = tokens_of(part)
        distinct, place = np.unique(hashes, return_inverse=True)
        number, count = trie.find_words(distinct)
        alone, known = (count + 1) / (trie.tokens + trie.vocabulary + 1), number >= 0
        chance = alone[place]
        if known.any():
            _add_contexts(trie, number, known, alone, place, bounds, chance)
        sums = sums_by_text(np.column_stack([np.log10(alone)[place], np.log10(chance), known[place]]), bounds)
        sizes = np.diff(bounds)
        return sizes, sums[:, 2].astype(np.int64), np.full(len(sizes), trie.tokens), sums[:, 0], sums[:, 1]

    added = {"n_tokens": "bigint", "n_known": "bigint", "train_tokens": "bigint", "base_score": "double", "score": "double"}
    return with_columns_from_text(docs, lambda: work, added, keep_columns)


def _add_contexts(trie: Trie, number: np.ndarray, known: np.ndarray, alone: np.ndarray, place: np.ndarray, bounds: np.ndarray, chance: np.ndarray) -> None:
    """Replace each token's own ``chance`` by the one after the two words before it."""
    size = len(number)
    rest = np.ones(size)
    rest[known] = trie.rest_after_words(number[known])
    inside = np.ones(len(place) + 1, bool)
    inside[bounds] = False
    at = np.flatnonzero(inside[:-1])  # tokens with one before them in their text
    pairs, pair = np.unique(place[at - 1] * size + place[at], return_inverse=True)
    first, second = pairs // size, pairs % size
    run, share, after = np.full(len(pairs), -1, np.int64), np.zeros(len(pairs)), np.ones(len(pairs))
    seen = known[first] & known[second]
    run[seen], share[seen], after[seen] = trie.find_pairs(number[first[seen]], number[second[seen]])
    chance[at] = (share + rest[first] * alone[second])[pair]

    pair_at = np.full(len(place), -1, np.int64)
    pair_at[at] = pair
    at = at[pair_at[at - 1] >= 0]  # tokens with two before them
    before, word = pair_at[at - 1], place[at]
    chance[at] *= after[before]
    seen = np.flatnonzero((run[before] >= 0) & known[word])
    seen = seen[np.argsort(before[seen] * size + word[seen])]
    chance[at[seen]] += trie.find_triples(run[before[seen]], number[word[seen]])
