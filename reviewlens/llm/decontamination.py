"""Finding benchmark items inside longer documents by size-partitioned MinHash.

An item of 40 shingles inside a text of thousands has a tiny Jaccard similarity to it, which
plain MinHash misses. So texts are partitioned by size, and each partition has its own
signature length: twice as many bins as a text of that size has shingles. Every shingle falls
into one bin, the least hash of a bin is its MinHash value, and about four fifths of the shingles
that an item shares with the text show up as equal bins, however long the text. Items that share
a bin are candidates; exact shingle containment decides.

With few shingles, an item might share no bin by chance. Such items are candidates as soon as the
text has any of their shingles, and an item too short for a shingle is looked for as one run of words.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, functions as F, types as T
import pyarrow as pa

from reviewlens.llm.batches import steps
from reviewlens.llm.shingles import shingles, word_hashes

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
#: Items of up to so many shingles are looked up directly; longer ones miss every bin less than once in a hundred million texts.
FEW_SHINGLES = 16
#: Benchmark texts that are searched for in one pass; more are searched in further passes.
ITEMS_PER_PASS = 50_000


def signature(values: np.ndarray, bits: int) -> np.ndarray:
    """The least hash of each of ``2**bits`` bins that holds any; sorted hashes go in and out."""
    bins = values >> np.uint64(64 - bits)
    return values[np.flatnonzero(np.diff(bins, prepend=bins[:1] + np.uint64(1)))]


class Items:
    """Shingle sets of benchmark items: an index of those with few, and signature indexes of the others for each size of text."""

    def __init__(self, texts: list[np.ndarray], size: int):
        self.size, self.sets = size, [shingles(words, size) for words in texts]
        self.indexes: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        few: dict[int, list[int]] = {}
        self.others = []
        for item, words in enumerate(texts):
            (few.setdefault(min(len(words), size), []) if len(self.sets[item]) <= FEW_SHINGLES else self.others).append(item)
        self.few = {length: self._sorted(items, [self.sets[i] for i in items]) for length, items in few.items()}

    @staticmethod
    def _sorted(items: list[int], parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        keys, owners = np.concatenate(parts), np.repeat(items, [len(p) for p in parts])
        order = np.argsort(keys, kind="stable")
        return keys[order], owners[order]

    def index(self, bits: int) -> tuple[np.ndarray, np.ndarray]:
        if bits not in self.indexes:
            self.indexes[bits] = self._sorted(self.others, [signature(self.sets[i], bits) for i in self.others])
        return self.indexes[bits]

    def found_in(self, words: np.ndarray, least: float) -> list[tuple[int, float]]:
        """Items of which at least the share ``least`` of shingles is in a text, given as its word hashes."""
        text, out = shingles(words, self.size), []
        for length, (keys, items) in self.few.items():
            if len(words) >= length:
                runs = text if length == self.size else shingles(words, length)
                shared = runs[keys[np.minimum(np.searchsorted(keys, runs), len(keys) - 1)] == runs]
                bounds = zip(np.searchsorted(keys, shared, "left").tolist(), np.searchsorted(keys, shared, "right").tolist())
                out += self._confirmed({i for start, end in bounds for i in items[start:end].tolist()}, runs, least)
        if self.others and len(words) >= self.size:
            bits = int(2 * len(text) - 1).bit_length()
            keys, items = self.index(bits)
            mine = signature(text, bits)
            at = np.minimum(np.searchsorted(mine, keys), len(mine) - 1)
            out += self._confirmed(np.unique(items[mine[at] == keys]).tolist(), text, least)
        return out

    def _confirmed(self, candidates: Iterable[int], text: np.ndarray, least: float) -> list[tuple[int, float]]:
        out = []
        for item in candidates:
            wanted = self.sets[item]
            at = np.minimum(np.searchsorted(text, wanted), len(text) - 1)
            share = float(np.count_nonzero(text[at] == wanted)) / len(wanted)
            if share >= least:
                out.append((item, share))
        return out


def contained_items(docs: DataFrame, benchmark: DataFrame, least: float = CONTAINMENT, size: int = SHINGLE_WORDS) -> DataFrame:
    """Pairs of a document and a benchmark item it contains: ``doc_id``, ``item_id``, ``containment``.

    Containment is the share of the item's distinct ``size``-word shingles that the document has.
    An item with fewer than ``size`` words is contained if all its words stand in the text in a row.
    Null texts and blank items match nothing. Repeated documents or items give repeated pairs. The benchmark is read to the driver in
    passes of ``ITEMS_PER_PASS`` items, so its part in memory is bounded whatever its size.
    """
    spark = docs.sparkSession
    schema = T.StructType([docs.schema["doc_id"], benchmark.schema["item_id"], T.StructField("containment", T.DoubleType())])
    items = benchmark.select("item_id", F.col("text").cast("binary").alias("text")).where(F.col("text").isNotNull())
    passes = -(-items.count() // ITEMS_PER_PASS)
    found = spark.createDataFrame([], schema)
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).collect()
        words = [(r.item_id, word_hashes(bytes(r.text))) for r in part]
        words = [(i, w) for i, w in words if len(w)]
        if words:
            shared = spark.sparkContext.broadcast(([i for i, _ in words], Items([w for _, w in words], size)))
            found = found.unionByName(_search(docs, shared, least, schema))
    return found


def _search(docs: DataFrame, shared, least: float, schema: T.StructType) -> DataFrame:
    def run(batches):
        names, items = shared.value
        for batch in batches:
            ids, at = batch.column(0), 0
            for part in steps(batch.column(1).cast(pa.binary()).to_pylist()):
                hits = []
                for k, text in enumerate(part, at):
                    hits += [(k, names[i], share) for i, share in items.found_in(word_hashes(text), least)]
                at += len(part)
                if hits:
                    rows, found, shares = zip(*hits)
                    yield pa.RecordBatch.from_arrays([ids.take(pa.array(rows)), pa.array(found), pa.array(shares, pa.float64())], names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)
