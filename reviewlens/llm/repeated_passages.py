"""Removing passages that occur more than once in a corpus, byte for byte, by suffix arrays.

Every window of ``WINDOW`` bytes is dealt by its own content: its name is the least hash of the short
runs in it, so equal windows have equal names wherever they stand. Neighbouring windows of a text with
one name are a segment; equal segments are counted before anything is shuffled as text, and one of each
goes on. Where no other segment has its name, a window is not repeated. All segments with one name come to one shard.

A shard sorts its suffixes by Larsson-Sadakane refinement, and common prefixes of
neighbours in Kasai's manner show which windows occur again. A name with more segments than a shard can
sort at once is sorted in several shards, which are merged by binary search. A name with very many segments is
split first: its windows are then named by all of their bytes.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from reviewlens.llm.shingles import BASE, CASED_VALUES, INVERSE, powers, scramble
from reviewlens.llm.storage import keep

WINDOW = 400
#: Bytes in the runs whose least hash names a window.
GRAM = 32
#: Bytes of text that are named, and bytes of segments that are sorted, at a time.
NAMING_BYTES, SHARD_BYTES = 1 << 18, 1 << 22
#: A name is split if it has more different segments than this, or than one in a million of all.
MOST_SEGMENTS = 20_000
_UP, _DOWN = powers(BASE, NAMING_BYTES + 1), powers(INVERSE, NAMING_BYTES + 1)
#: Characters in the first sort key: nine bits each, to leave room for the end of a segment.
FIRST = 7


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    count = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    left = np.minimum.accumulate(blocks, axis=1).ravel()
    right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(right[:count], left[width - 1 : width - 1 + count])


def window_names(data: np.ndarray, split: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The name of each window of ``data``, and the hashes of the short runs.

    Windows with a name in ``split`` (sorted) are named by all their bytes.
    """
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(CASED_VALUES[data] * _UP[: len(data)], out=sums[1:])
    gram = min(GRAM, window)
    runs = scramble((sums[gram:] - sums[:-gram]) * _DOWN[: len(data) - gram + 1])
    names = sliding_least(runs, window - gram + 1)
    if len(split):
        hit = split[np.minimum(np.searchsorted(split, names), len(split) - 1)] == names
        names[hit] = scramble((sums[window:] - sums[:-window]) * _DOWN[: len(names)] + np.uint64(1))[hit]
    return names, runs


def segments(texts: list[bytes], split: np.ndarray, window: int = WINDOW) -> Iterator[tuple[int, int, int, int, int, bool]]:
    """Each run of windows with one name: its text's number, name, digest, first window, number of windows, and ``inner``.

    That says whether a window may occur twice within the run, as the bytes that name it do.
    """
    whole = b"".join(texts)
    data, ends = np.frombuffer(whole, np.uint8), np.cumsum([len(t) for t in texts])
    starts = ends - [len(t) for t in texts]
    for at in range(0, len(data) - window + 1, NAMING_BYTES - window + 1):
        part = data[at : at + NAMING_BYTES]
        names, runs = window_names(part, split, window)
        place = np.arange(at, at + len(names))
        owner = np.searchsorted(ends, place, "right")
        fits = place + window <= ends[owner]
        new = np.ones(len(names), bool)
        new[1:] = (names[1:] != names[:-1]) | (owner[1:] != owner[:-1])
        first = np.flatnonzero(new)
        counts = np.add.reduceat(fits, first)
        first, counts = first[counts > 0], counts[counts > 0]
        reach = len(runs) - len(names) + 1
        for k, name, number, count in zip(first.tolist(), names.view(np.int64)[first].tolist(), owner[first].tolist(), counts.tolist()):
            inner = count > 1 and int(np.count_nonzero(runs[k : k + count + reach - 1] == names[k])) != 1
            digest = blake2b(whole[at + k : at + k + count + window - 1], digest_size=8).digest()
            yield number, name, int.from_bytes(digest, "big", signed=True), at + k - int(starts[number]), count, inner


def suffix_order(data: np.ndarray, left: np.ndarray) -> np.ndarray:
    """The places where suffixes start, in the order of these suffixes.

    ``left`` counts the bytes up to the end of each suffix's segment, where it ends in a sign that no other has.
    Each pass sorts only suffixes whose place is still open, by the ranks of what follows them, and so doubles
    the bytes that are told apart.
    """
    n = len(data)
    padded = np.concatenate([data.astype(np.uint64) + np.uint64(1), np.zeros(FIRST, np.uint64)])
    keys = np.zeros(n, np.uint64)
    for k in range(FIRST):
        keys = (keys << np.uint64(9)) | np.where(left > k, padded[k : n + k], np.uint64(0))
    order = np.argsort(keys)
    keys = keys[order]
    short = left[order] < FIRST
    ended = order[short]
    order[short] = ended[np.lexsort((ended, keys[short]))]  # ends of segments go by their place
    new = np.ones(n, bool)
    new[1:] = (keys[1:] != keys[:-1]) | short[1:] | short[:-1]
    ranks = np.empty(n, np.int64)
    ranks[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    open_ = np.flatnonzero(~(new & np.append(new[1:], True)))
    reach = FIRST
    while len(open_):
        suffix = order[open_]
        follows = np.where(left[suffix] > reach, ranks[np.minimum(suffix + reach, n - 1)] + n, suffix)
        keys = ranks[suffix].astype(np.uint64) * np.uint64(2 * n) + follows.astype(np.uint64)
        by = np.argsort(keys)
        suffix, keys = suffix[by], keys[by]
        order[open_] = suffix
        new = np.ones(len(open_), bool)
        new[1:] = keys[1:] != keys[:-1]
        ranks[suffix] = open_[np.maximum.accumulate(np.where(new, np.arange(len(open_)), 0))]
        open_ = open_[~(new & np.append(new[1:], True))]
        reach *= 2
    return order


def common_prefixes(data: np.ndarray, left: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """How many bytes each suffix shares with the one before it in ``order``, up to ``most``.

    A suffix shares at least one byte less than the suffix that starts a byte earlier, so it is compared from
    there on. Stretches of the text are worked on side by side.
    """
    n, width = len(data), 512
    before = np.full(-(-n // width) * width, -1)
    before[order[1:]] = order[:-1]
    words = np.ndarray(n, np.uint64, np.append(data, np.zeros(8, np.uint8)).tobytes(), strides=(1,))
    shared = np.zeros(len(before), np.int64)
    known = np.zeros(len(before) // width, np.int64)
    for k in range(width):
        here = np.arange(k, len(before), width)
        other = before[here]
        lanes = np.flatnonzero(other >= 0)
        known = np.maximum(known - 1, 0)
        known[other < 0] = 0
        limit = np.minimum(np.minimum(left[here[lanes]], left[other[lanes]]), most)
        while len(lanes):
            more = known[lanes] < limit
            lanes, limit = lanes[more], limit[more]
            apart = words[here[lanes] + known[lanes]] ^ words[other[lanes] + known[lanes]]
            low = apart & (~apart + np.uint64(1))  # the lowest bit that differs
            equal = np.where(apart == 0, 8, np.log2(np.maximum(low, 1).astype(float)).astype(np.int64) // 8)
            known[lanes] = np.minimum(known[lanes] + equal, limit)
            lanes, limit = lanes[equal == 8], limit[equal == 8]
        shared[here] = known
    return shared[:n]


class Shard:
    """The sorted suffixes of some segments, and which of their windows occur again."""

    def __init__(self, bodies: list[bytes], window: int):
        self.text, self.window = b"".join(bodies), window
        self.sizes = [len(b) for b in bodies]
        data = np.frombuffer(self.text, np.uint8)
        left = np.repeat(np.cumsum(self.sizes), self.sizes) - np.arange(len(data))
        order = suffix_order(data, left)
        again = common_prefixes(data, left, order, window)[order] >= window
        self.hit = np.zeros(len(data), bool)
        self.hit[order] = again | np.append(again[1:], False)
        self.group = np.empty(len(data), np.int64)  # equal windows share a number
        self.group[order] = np.cumsum(~again)
        self.distinct = order[~again & (left[order] >= window)]  # one of each group, in order

    def at(self, place: int) -> bytes:
        return self.text[place : place + self.window]

    def merge(self, other: Shard) -> None:
        """Mark windows that both shards have, looking each up by binary search."""
        mine, theirs, low = [], [], 0
        for place in other.distinct.tolist():
            wanted = other.at(place)
            low = bisect_left(self.distinct, wanted, low, key=self.at)
            if low == len(self.distinct):
                break
            if self.at(self.distinct[low]) == wanted:
                mine.append(self.distinct[low])
                theirs.append(place)
        for shard, found in ((self, mine), (other, theirs)):
            shard.hit |= np.isin(shard.group, shard.group[np.array(found, np.int64)])

    def windows(self) -> Iterator[np.ndarray]:
        """For each segment, which of its windows occur again."""
        at = 0
        for size in self.sizes:
            yield self.hit[at : at + size - self.window + 1]
            at += size


def repeated_windows(bodies: list[bytes], window: int = WINDOW) -> Iterator[np.ndarray]:
    """For each segment, which of its windows also start elsewhere in these segments."""
    parts, size = [[]], 0
    for body in bodies:
        if parts[-1] and size + len(body) > SHARD_BYTES:
            parts.append([])
            size = 0
        parts[-1].append(body)
        size += len(body)
    shards = [Shard(part, window) for part in parts if part]
    for k, shard in enumerate(shards):
        for other in shards[:k]:
            shard.merge(other)
    for shard in shards:
        yield from shard.windows()


def spans(hit: np.ndarray) -> list[tuple[int, int]]:
    """First and last-plus-one place of each run of true values."""
    edge = np.flatnonzero(np.diff(hit, prepend=False, append=False))
    return list(zip(edge[::2].tolist(), edge[1::2].tolist()))


def same_text(a: str, b: str) -> Column:
    """Whether rows of tables ``a`` and ``b`` have one id and text."""
    return F.col(f"{a}.doc_id").eqNullSafe(F.col(f"{b}.doc_id")) & (F.col(f"{a}.text_hash") == F.col(f"{b}.text_hash"))


def named_segments(docs: DataFrame, split: np.ndarray, window: int) -> DataFrame:
    """The segments of every text of ``docs`` (``doc_id``, ``text_hash``, ``body``)."""
    table = docs.sparkSession.sparkContext.broadcast(split)

    def run(batches):
        for batch in batches:
            bodies, at = batch.column("body").to_pylist(), 0
            while at < len(bodies):
                stop, size = at + 1, len(bodies[at])
                while stop < len(bodies) and size + len(bodies[stop]) <= NAMING_BYTES:
                    size += len(bodies[stop])
                    stop += 1
                found = list(segments(bodies[at:stop], table.value, window))
                for k in range(0, len(found), 100_000):
                    number, name, digest, first, count, inner = zip(*found[k : k + 100_000])
                    whose = pa.array([at + i for i in number])
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(whose), batch.column("text_hash").take(whose), pa.array(name, pa.int64()),
                         pa.array(digest, pa.int64()), pa.array(first, pa.int32()), pa.array(count, pa.int32()), pa.array(inner)],
                        ["doc_id", "text_hash", "name", "digest", "first", "windows", "inner"])
                at = stop

    return docs.mapInArrow(run, "doc_id long, text_hash long, name long, digest long, first int, windows int, inner boolean")


def live_segments(found: DataFrame) -> DataFrame:
    """One of each segment that may have repeated windows, with ``copies`` and where to read it."""
    kinds = found.groupBy("name", "digest").agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "text_hash", "first", "windows")).alias("source"))
    names = found.groupBy("name").agg(F.count("*").alias("count"), F.max("inner").alias("inner")).where("count > 1 or inner").select("name")
    return kinds.join(names, "name")


def repeats_in_shards(live: DataFrame, docs: DataFrame, window: int) -> DataFrame:
    """For each live segment with repeated windows: ``name``, ``digest`` and ``repeats``, runs of such windows."""
    wanted = live.groupBy("source.doc_id", "source.text_hash").agg(F.collect_list(F.struct("name", "digest", "copies", "source.first", "source.windows")).alias("parts"))
    texts = docs.alias("d").join(wanted.alias("w"), same_text("d", "w")).select("body", F.explode("parts").alias("part"))
    body = F.substring("body", F.col("part.first") + 1, F.col("part.windows") + window - 1)
    rows = texts.select("part.name", "part.digest", "part.copies", body.alias("body"))

    def run(batches):
        def unit(rows):
            hits = repeated_windows([r[3] for r in rows], window)
            found = [(r[0], r[1], spans(np.ones(len(hit), bool) if r[2] > 1 else hit)) for r, hit in zip(rows, hits)]
            name, digest, repeats = zip(*found)
            pairs = pa.array([[{"start": a, "stop": b} for a, b in r] for r in repeats], pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())])))
            return pa.RecordBatch.from_arrays([pa.array(name, pa.int64()), pa.array(digest, pa.int64()), pairs], ["name", "digest", "repeats"])

        held, size = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size > SHARD_BYTES // 2 and row[0] != held[-1][0]:  # segments with one name stay together
                    yield unit(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[3])
        if held:
            yield unit(held)

    sorted_rows = rows.repartition("name").sortWithinPartitions("name")
    return sorted_rows.mapInArrow(run, "name long, digest long, repeats array<struct<start: int, stop: int>>").where("size(repeats) > 0")


def without_spans(body: bytes, starts: list[int], stops: list[int]) -> tuple[bytes, int, int]:
    """What is left of a text, how many bytes went, and in how many runs."""
    kept, at, removed, runs = [], 0, 0, 0
    last = -1
    for start, stop in sorted(zip(starts, stops)):
        if start > last:
            runs += 1
        begin = max(start, at)
        if stop > begin:
            kept.append(body[at:begin])
            removed += stop - begin
            at = stop
        last = max(last, stop)
    kept.append(body[at:])
    return b"".join(kept), removed, runs


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove every byte that lies in a run of ``window`` bytes that also starts anywhere else.

    Takes ``doc_id`` (integer) and ``text``, whose UTF-8 bytes are compared; runs lie within one text, may
    overlap and are judged on the texts as they come. So all copies of a repeated passage go, the first one too.
    Returns a row for every row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed stretches) and
    ``kept`` (binary, as a cut can fall within a letter). Null texts count as empty; texts shorter than a
    window stay whole. Repeated rows are copies of each other. Other columns play no part.
    """
    body = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(body).alias("text_hash"), body.alias("body"))
    long_enough = docs.where(F.octet_length("body") >= window)
    found = keep(named_segments(long_enough, np.zeros(0, np.uint64), window), "segments")
    live = keep(live_segments(found), "live-segments")
    most = max(MOST_SEGMENTS, live.count() // 1_000_000)
    hot = [r.name for r in live.groupBy("name").count().where(F.col("count") > most).select("name").collect()]
    if hot:  # at most a million names
        found = keep(named_segments(long_enough, np.sort(np.array(hot, np.int64).view(np.uint64)), window), "segments")
        live = keep(live_segments(found), "live-segments")
    repeats = keep(repeats_in_shards(live, long_enough, window), "repeated-windows")

    runs = found.join(repeats, ["name", "digest"]).select("doc_id", "text_hash", "first", F.explode("repeats").alias("run"))
    gone = runs.groupBy("doc_id", "text_hash").agg(
        F.collect_list(F.struct((F.col("first") + F.col("run.start")).alias("start"), (F.col("first") + F.col("run.stop") + window - 1).alias("stop"))).alias("gone"))
    rows = docs.alias("d").join(gone.alias("g"), same_text("d", "g"), "left").select("d.doc_id", "body", F.col("gone.start").alias("starts"), F.col("gone.stop").alias("stops"))

    def cut(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                bodies = part.column("body").to_pylist()
                cuts = [without_spans(b, s or [], e or []) for b, s, e in zip(bodies, part.column("starts").to_pylist(), part.column("stops").to_pylist())]
                kept, removed, count = zip(*cuts)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([len(b) for b in bodies], pa.int64()), pa.array(removed, pa.int64()), pa.array(count, pa.int64()), pa.array(kept, pa.binary())],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return rows.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
