"""Running a function over every text of a table, batch by batch, and drawing labelled samples."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from reviewlens.llm.shingles import BYTE_VALUES, CASED_VALUES, word_hashes, word_spans

ARROW = {"double": pa.float64(), "int": pa.int32(), "bigint": pa.int64(), "boolean": pa.bool_(), "string": pa.string(),
         "binary": pa.binary(), "array<bigint>": pa.list_(pa.int64()), "array<double>": pa.list_(pa.float64())}
#: Bytes of text that a task works on at a time; one longer text makes a step of its own.
STEP_BYTES = 4_000_000


def steps(texts: list[bytes | None], limit: int = STEP_BYTES) -> Iterator[list[bytes | None]]:
    part, size = [], 0
    for text in texts:
        if part and size + len(text or b"") > limit:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text or b"")
    if part:
        yield part


def with_columns_from_text(
    table: DataFrame,
    make: Callable[[], Callable[[list[bytes | None]], Sequence]],
    added: dict[str, str],
    keep: Sequence[str] | None = None,
    text: str = "text",
) -> DataFrame:
    """The columns ``keep`` (default: all) and new ones worked out from whole texts.

    ``make`` runs once per task and returns a function from a list of UTF-8 texts
    (or nulls) to one array per new column, in the order of ``added`` (name to SQL
    type). A new column takes the place of one with the same name.
    """
    kept = [c for c in (table.columns if keep is None else keep) if c not in added]
    source = table.select(*dict.fromkeys([*kept, text]))
    new_fields = T.StructType.fromDDL(", ".join(f"`{name}` {kind}" for name, kind in added.items()))
    schema = T.StructType([*(source.schema[c] for c in kept), *new_fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            at = 0
            for part in steps(batch.column(batch.schema.get_field_index(text)).cast(pa.binary()).to_pylist()):
                here = batch.slice(at, len(part))
                at += len(part)
                new = [pa.array(values, ARROW[kind]) for values, kind in zip(work(part), added.values(), strict=True)]
                yield pa.RecordBatch.from_arrays([here.column(here.schema.get_field_index(c)) for c in kept] + new, names=[*kept, *added])

    return source.mapInArrow(run, schema)


class WordValues:
    """Numbers for words, worked out once for each distinct word while there is room.

    ``work`` turns a list of words into an array with a row for each. Words are lower-cased unless ``cased``.
    """

    def __init__(self, work: Callable[[list[str]], np.ndarray], limit: int = 500_000, cased: bool = False):
        self.work, self.limit, self.cased = work, limit, cased
        self.keys, self.rows = np.zeros(0, np.uint64), None

    def of(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """The row of every word of the texts in order, and where each text starts and ends among them."""
        if self.cased:
            parts = [t or b"" for t in texts]
        else:
            parts = [(t or b"").decode("utf-8", "replace").lower().encode() for t in texts]
        whole = b" ".join(parts)
        starts, ends = word_spans(np.frombuffer(whole, np.uint8))
        hashes = word_hashes(whole, CASED_VALUES if self.cased else BYTE_VALUES)
        keys, first, number = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.keys) > self.limit:
            self.keys, self.rows = np.zeros(0, np.uint64), None
        at = np.minimum(np.searchsorted(self.keys, keys), max(len(self.keys) - 1, 0))
        new = self.keys[at] != keys if len(self.keys) else np.ones(len(keys), bool)
        if new.any() or self.rows is None:
            pick = first[new]
            words = [whole[s:e].decode("utf-8", "replace") for s, e in zip(starts[pick].tolist(), ends[pick].tolist())]
            rows = self.work(words)
            merged = np.concatenate([self.keys, keys[new]])
            order = np.argsort(merged, kind="stable")
            self.keys, self.rows = merged[order], (rows if self.rows is None else np.concatenate([self.rows, rows]))[order]
        begins = np.cumsum([0, *(len(p) + 1 for p in parts)])
        return self.rows[np.searchsorted(self.keys, keys)[number]], np.searchsorted(starts, begins)


def sums_by_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of rows between neighbouring bounds; zero where a text has none."""
    total = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0)])
    return total[bounds[1:]] - total[bounds[:-1]]


def sample_per_label(labelled: DataFrame, label: str, most: int, key: str = "doc_id") -> DataFrame:
    """About ``most`` rows of each label, or all if there are fewer; the same rows every time.

    Rows are taken by a hash of ``key``, so no sort is needed. The result has at most
    about ``most`` times the number of labels as rows.
    """
    counts = labelled.where(F.col(label).isNotNull()).groupBy(label).agg(F.count("*").alias("_count"))
    draw = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 20)) / float(1 << 20)
    return labelled.join(F.broadcast(counts), label).where(draw < most / F.col("_count")).drop("_count")
