"""Words, shingle sets and MinHash values of texts, as numpy arrays inside tasks.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased; other
letters stay as they are. A shingle is a run of consecutive words and is kept as a
64-bit hash of them.
"""

from __future__ import annotations

import numpy as np

_RNG = np.random.default_rng(20240229)
#: A random odd number for each byte, with A-Z equal to a-z.
BYTE_VALUES = _RNG.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
CASED_VALUES = BYTE_VALUES.copy()
BYTE_VALUES[65:91] = BYTE_VALUES[97:123]
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
STEP = 1 << 16


def powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = powers(BASE, STEP), powers(INVERSE, STEP)


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last-plus-one byte of each word."""
    edge = np.flatnonzero(np.diff(SPACE[data], prepend=True, append=True))
    return edge[::2], edge[1::2]


def word_hashes(text: bytes | None, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """The 64-bit hash of each word in order; none for a null or blank text.

    Each word is a polynomial of its bytes modulo 2**64, taken from running sums
    over the text. Long texts go in steps that end between words. ``CASED_VALUES`` tell A from a.
    """
    data = np.frombuffer(text or b"", np.uint8)
    if len(data) <= STEP:
        return _hash_step(data, values)
    starts, ends = word_spans(data)
    parts, at = [], 0
    while at < len(starts):
        stop = max(at + 1, int(np.searchsorted(ends, starts[at] + STEP, "right")))
        parts.append(_hash_step(data[starts[at] : ends[stop - 1]], values))
        at = stop
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def _hash_step(data: np.ndarray, values: np.ndarray) -> np.ndarray:
    up, down = (_UP, _DOWN) if len(data) <= STEP else (powers(BASE, len(data)), powers(INVERSE, len(data)))
    starts, ends = word_spans(data)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up[: len(data)], out=sums[1:])
    return scramble((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of runs of ``size`` words; fewer words make one run, none an empty set."""
    n = len(words)
    if not n:
        return words
    size = min(size, n)
    runs = words[: n - size + 1]
    for k in range(1, size):
        runs = runs * np.uint64(BASE) + words[k : n - size + 1 + k]
    return np.unique(scramble(runs + np.uint64(size)))


def minhashes(values: np.ndarray, count: int, seed: int = 1) -> np.ndarray:
    """``count`` independent minima over a non-empty set of hashes."""
    rng = np.random.default_rng(seed)
    masks = rng.integers(0, 2**64, (count, 1), dtype=np.uint64)
    factors = rng.integers(0, 2**63, (count, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    out = np.full(count, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(values), 4096):  # long texts in steps, so that memory stays small
        np.minimum(out, ((values[start : start + 4096] ^ masks) * factors).min(axis=1), out=out)
    return out
