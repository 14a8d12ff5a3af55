"""Near-duplicate documents by MinHash with tensored banding.

A table key of ordinary banding needs its own MinHash values. Here a document has two small
collections of half keys, and each pair of one half from either collection is a table key:
``HALVES`` squared tables for the hashing of ``2 * HALVES`` half keys.

Documents with equal shingle sets are one class from the start. The classes in a bucket are
first compared with the bucket's smallest id. Classes that this leaves alone are compared with all
others that meet the same smallest id, in blocks of bounded size, so that a bucket with very many
near copies costs few comparisons and still no link is lost. Every link is confirmed on full sets.

Tables here grow with the documents but are small on disk, where Spark would take them for tables to
broadcast. Joins are therefore marked to run as merges, so that the driver never holds one.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from reviewlens.llm.batches import with_columns_from_text
from reviewlens.llm.shingles import BASE, minhashes, scramble, shingles, word_hashes
from reviewlens.llm.storage import keep

#: Half keys in each of the two collections, and MinHash values in a half key.
HALVES, HALF_SIZE = 8, 2
#: Shingles that are compared at once in one block.
BLOCK_SHINGLES = 400_000
#: Rows of the bit table that finds documents in candidate pairs, 64 bits each: at most about 8 MB in memory.
BIT_ROWS = 1 << 18


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, a digest of the shingle set, and its half keys (null for an empty set)."""

    def make():
        def work(texts):
            counts, digests, halves = [], [], []
            for text in texts:
                found = shingles(word_hashes(text), size)
                counts.append(len(found))
                digests.append(blake2b(found.tobytes(), digest_size=16).digest())
                if len(found):
                    parts = minhashes(found, 2 * HALVES * HALF_SIZE).reshape(-1, HALF_SIZE)
                    key = parts[:, 0]
                    for k in range(1, HALF_SIZE):
                        key = key * np.uint64(BASE) + parts[:, k]
                    halves.append(scramble(key).view(np.int64))
                else:
                    halves.append(None)
            return counts, digests, halves
        return work

    return with_columns_from_text(docs, make, {"n_shingles": "bigint", "digest": "binary", "halves": "array<bigint>"}, ["doc_id"])


def shingle_sets(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id`` and the sorted hashes of its distinct shingles."""
    make = lambda: lambda texts: [[shingles(word_hashes(t), size).view(np.int64) for t in texts]]
    return with_columns_from_text(docs, make, {"shingles": "array<bigint>"}, ["doc_id"])


def likely_members(docs: DataFrame, members: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is in ``members``, and few or more others, without a shuffle of texts.

    Each id has a bit in a table of fixed size. With far more members than bits, more other rows come along.
    """
    draw = F.xxhash64("doc_id")
    row, bit = F.pmod(draw, F.lit(BIT_ROWS)), F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(draw, 58).cast("int"))
    table = members.groupBy(row.alias("_row")).agg(F.bit_or(bit).alias("_bits"))
    return docs.join(F.broadcast(table), row == F.col("_row")).where(F.col("_bits").bitwiseAND(bit) != 0).drop("_row", "_bits")


def bucket_pairs(classes: DataFrame) -> DataFrame:
    """Distinct pairs of a bucket's smallest id (``pivot``) and another member."""
    first = classes.select("doc_id", "halves", F.posexplode(F.slice("halves", 1, HALVES)).alias("i", "u"))
    both = first.select("doc_id", "i", "u", F.posexplode(F.slice("halves", HALVES + 1, HALVES)).alias("j", "v"))
    keys = both.select("doc_id", F.xxhash64("i", "u", "j", "v").alias("bucket"))
    shared = keys.groupBy("bucket").agg(F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last")).where("pivot < last")
    return keys.join(shared.hint("merge"), "bucket").where("doc_id > pivot").select("pivot", "doc_id").distinct()


def compared_in_blocks(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a``-``b`` between members that meet the same pivot, at least one of them not linked to it.

    ``pairs`` has ``pivot``, ``doc_id``, ``n`` and ``linked``. The members of a pivot are dealt to blocks of
    about ``BLOCK_SHINGLES`` shingles, and each two blocks are compared apart; blocks of members that are
    linked to the pivot already are not compared with each other.
    """
    size = lambda condition: F.ceil(F.sum(F.when(condition, F.col("n")).otherwise(0)) / BLOCK_SHINGLES)
    groups = pairs.groupBy("pivot").agg(F.count("*").alias("members"), F.sum("n").alias("volume"), size(~F.col("linked")).alias("alone"), size(F.col("linked")).alias("joined"))
    groups = groups.where("members > 1 and alone > 0")
    small = F.col("volume") <= BLOCK_SHINGLES
    groups = groups.select(F.col("pivot").alias("_pivot"), F.when(small, 1).otherwise(F.col("alone")).alias("alone"), F.when(small, 0).otherwise(F.col("joined")).alias("joined"))
    draw = F.xxhash64("doc_id", F.lit("block"))
    is_joined = F.col("linked") & (F.col("joined") > 0)
    rows = pairs.join(groups.hint("merge"), F.col("pivot") == F.col("_pivot"))
    rows = rows.withColumn("block", F.when(is_joined, F.col("alone") + F.pmod(draw, F.greatest("joined", F.lit(1)))).otherwise(F.pmod(draw, "alone")))
    partners = F.when(is_joined, F.col("alone")).otherwise(F.col("alone") + F.col("joined"))
    rows = rows.select("pivot", "doc_id", "block", F.explode(F.sequence(F.lit(0).cast("long"), partners - 1)).alias("other"))
    rows = rows.select("pivot", "doc_id", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        ids, parts = frame.doc_id.to_numpy(), frame.shingles.to_numpy()
        within = frame.low.iloc[0] == frame.high.iloc[0]
        return pd.DataFrame(spanning_links(ids, parts, frame.block.to_numpy(), within, percent), columns=["a", "b"])

    return rows.join(sets.hint("merge"), "doc_id").groupBy("pivot", "low", "high").applyInPandas(compare, "a long, b long")


def spanning_links(ids: np.ndarray, sets: np.ndarray, blocks: np.ndarray, within: bool, percent: int) -> list[tuple[int, int]]:
    """Enough of the true links to connect all that is connected; across two blocks unless ``within``."""
    lengths = np.array([len(s) for s in sets])
    values, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), lengths)
    common = count[column] > 1
    shared = np.zeros((len(sets), len(sets)), np.float32)
    owner, column = owner[common], (np.cumsum(count > 1) - 1)[column[common]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    width = max(1, 8_000_000 // len(sets))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        part = slice(*np.searchsorted(column, [start, start + width]))
        held = np.zeros((len(sets), width), np.float32)
        held[owner[part], column[part] - start] = 1
        shared += held @ held.T
    link = 100 * shared >= percent * (lengths[:, None] + lengths[None, :] - shared)
    if not within:
        link &= blocks[:, None] != blocks[None, :]
    np.fill_diagonal(link, False)
    out, seen = [], np.zeros(len(sets), bool)
    for root in range(len(sets)):
        todo = [] if seen[root] else [root]
        seen[root] = True
        while todo:
            at = todo.pop()
            new = np.flatnonzero(link[at] & ~seen)
            seen[new] = True
            todo += new.tolist()
            out += [(int(ids[at]), int(ids[k])) for k in new]
    return out


def components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest id that it can reach, for every node of ``links`` (``a``, ``b``).

    Labels pass along links and then along themselves until none changes.
    """
    links = keep(links.union(links.select("b", "a")).distinct(), "links")
    labels = keep(links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select("node", F.least("node", "b").alias("label")), "labels")
    while True:
        near = links.join(labels.hint("merge"), links.b == labels.node).groupBy("a").agg(F.min("label").alias("near"))
        better = labels.join(near.hint("merge"), labels.node == near.a).select("node", "label", F.least("label", "near").alias("better"))
        target = labels.select(F.col("node").alias("better"), F.col("label").alias("further"))
        moved = keep(better.join(target.hint("merge"), "better").select("node", F.least("better", "further").alias("new"), "label"), "labels")
        labels = moved.select("node", F.col("new").alias("label"))
        if not moved.where("new < label").count():
            return labels


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles are similar.

    Two documents are linked if ``100 * intersection >= percent * union``, and a group is all that links
    reach. Takes ``doc_id`` (integer) and ``text``; returns a row for every row with ``doc_id``,
    ``n_shingles``, ``component_id`` (the group's smallest id) and ``kept`` (whether that is its own). Texts
    with fewer words have one shingle of them all; null, empty and blank texts have none and stand alone.
    Rows that repeat an id belong to that id's group. A null id is only ever part of the group of an equal set.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = keep(signatures(docs, size), "signatures")
    classes = rows.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("least_id"))
    classes = keep(classes, "classes")
    pairs = keep(bucket_pairs(rows.join(classes.select(F.col("least_id").alias("doc_id")).hint("merge"), "doc_id", "left_semi")), "pairs")
    members = pairs.select("doc_id").union(pairs.select("pivot")).distinct()
    sets = keep(shingle_sets(likely_members(docs, members), size), "shingle-sets")

    pivots = sets.select(F.col("doc_id").alias("pivot"), F.col("shingles").alias("pivot_shingles"))
    common = F.size(F.array_intersect("shingles", "pivot_shingles"))
    checked = pairs.join(sets.hint("merge"), "doc_id").join(pivots.hint("merge"), "pivot").select(
        "pivot", "doc_id", F.size("shingles").alias("n"),
        (100 * common >= percent * (F.size("shingles") + F.size("pivot_shingles") - common)).alias("linked"))
    checked = keep(checked, "checked-pairs")
    links = checked.where("linked").select(F.col("pivot").alias("a"), F.col("doc_id").alias("b"))
    groups = components(links.union(compared_in_blocks(checked, sets, percent)))

    named = classes.join(groups.hint("merge"), classes.least_id == groups.node, "left").select("digest", F.coalesce("label", "least_id").alias("component_id"))
    out = rows.drop("halves").join(named.hint("merge"), "digest", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))
