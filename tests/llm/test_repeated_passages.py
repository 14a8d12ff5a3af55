"""Removing repeated passages, against a plain search for every window."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st

from reviewlens.llm import repeated_passages as rp


def brute_force(texts: list[bytes], window: int) -> list[tuple[int, int, bytes]]:
    """Bytes removed, stretches and what is left, for each text."""
    seen: dict[bytes, int] = {}
    for text in texts:
        for k in range(len(text) - window + 1):
            seen[text[k : k + window]] = seen.get(text[k : k + window], 0) + 1
    out = []
    for text in texts:
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - window + 1):
            if seen[text[k : k + window]] > 1:
                gone[k : k + window] = True
        out.append((int(gone.sum()), len(rp.spans(gone)), np.frombuffer(text, np.uint8)[~gone].tobytes()))
    return out


@given(st.lists(st.text("ab", max_size=60).map(str.encode), min_size=1, max_size=6), st.sampled_from([8, 20]))
@settings(max_examples=150, deadline=None)
def test_windows_of_a_shard_equal_a_plain_search(bodies, window):
    bodies = [b for b in bodies if len(b) >= window] or [b"a" * window]
    counts: dict[bytes, int] = {}
    for b in bodies:
        for k in range(len(b) - window + 1):
            counts[b[k : k + window]] = counts.get(b[k : k + window], 0) + 1
    want = [[counts[b[k : k + window]] > 1 for k in range(len(b) - window + 1)] for b in bodies]
    assert [hit.tolist() for hit in rp.repeated_windows(bodies, window)] == want


def test_shards_of_one_name_are_merged(monkeypatch):
    draw = random.Random(4)
    bodies = [bytes(draw.choices(b"ab", k=draw.randint(12, 90))) for _ in range(60)]
    whole = [hit.tolist() for hit in rp.repeated_windows(bodies, 12)]
    monkeypatch.setattr(rp, "SHARD_BYTES", 300)
    assert [hit.tolist() for hit in rp.repeated_windows(bodies, 12)] == whole


def test_common_prefixes_equal_a_plain_comparison():
    draw = random.Random(5)
    data = np.frombuffer(bytes(draw.choices(b"ab", k=700)), np.uint8)
    left = 700 - np.arange(700)
    order = rp.suffix_order(data, left)
    text = data.tobytes()
    assert order.tolist() == sorted(range(700), key=lambda k: text[k:])
    shared = rp.common_prefixes(data, left, order, 700)
    for a, b in zip(order.tolist(), order[1:].tolist()):
        length = 0
        while b + length < 700 and a + length < 700 and text[a + length] == text[b + length]:
            length += 1
        assert shared[b] == length


def planted(seed: int) -> list[str | None]:
    """Made-up texts with shared passages, copies, a periodic text, accents and blanks."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices("abcdeé\x00", k=draw.randint(1, 8)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passage, line = prose(120), prose(12)
    texts = [prose(150) for _ in range(20)]
    texts += [prose(draw.randint(0, 90)) + passage[draw.randint(0, 200) :] + prose(draw.randint(0, 90)) for _ in range(8)]
    texts += [prose(60) + line + prose(60) for _ in range(10)]
    return texts + [texts[0], texts[0][:-1] + "x", "ab" * 600, "z" * 399, "z" * 400, passage * 2, "", None, " ", prose(60_000) + passage]


@pytest.mark.parametrize("split", [False, True])
def test_passages_equal_a_plain_search(spark, monkeypatch, split):
    texts = planted(1)
    if split:  # names with several segments are split by whole windows
        monkeypatch.setattr(rp, "MOST_SEGMENTS", 3)
    rows = [(k, "clash", "clash", text) for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, name string, body string, text string")
    got = {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept)) for r in rp.remove_repeated_passages(docs).collect()}
    assert [got[k] for k in range(len(texts))] == brute_force([(t or "").encode() for t in texts], 400)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    rows = [(None, "q" * 100 + "r" * 350), (7, "s" * 399 + "t"), (7, "s" * 399 + "t"), (7, "another text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in rp.remove_repeated_passages(docs).collect())
    assert got == [(0, 450, 0), (7, 12, 0), (7, 400, 400), (7, 400, 400)]
    assert rp.remove_repeated_passages(docs.limit(0)).collect() == []
