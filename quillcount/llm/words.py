"""Hashes of words and of word windows, for whole blocks of text at once."""

from __future__ import annotations

import numpy as np

U = np.uint64
MASK = (1 << 64) - 1
_random = np.random.default_rng(20240229)
BYTE_VALUE = _random.integers(1, MASK, 256, dtype=U, endpoint=True)
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93)

#: Class 0 separates words; a word is a longest run of bytes of one other class.
BY_SPACE = np.ones(256, np.uint8)
BY_SPACE[[9, 10, 11, 12, 13, 32]] = 0
#: Letters (all bytes above ASCII too), digits and other signs form words of their own.
BY_KIND = np.where(np.arange(256) > 127, 1, 3).astype(np.uint8)
for _c in range(128):
    BY_KIND[_c] = 1 if chr(_c).isalpha() else 2 if chr(_c).isdigit() else 0 if BY_SPACE[_c] == 0 or _c < 32 else 3

_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd base and of its inverse, modulo 2**64."""
    found = _powers.get(base)
    if found is None or len(found[0]) < n:
        size = 1 << max(16, (n - 1).bit_length())
        tables = []
        for b in (base, pow(base, -1, 1 << 64)):
            steps = np.full(size, b, U)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        found = (tables[0], tables[1])
        if size <= 1 << 23:
            _powers[base] = found
    return found


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Scatter 64-bit values, one to one."""
    x = x + U(salt)
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


def hash_words(texts: list[bytes], kinds: np.ndarray = BY_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of all texts in order, and where each text's words begin.

    The second array has one more entry than there are texts.
    """
    whole = b"\n".join([*texts, b""])
    joined = np.frombuffer(whole, np.uint8)
    lengths = np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
    kind = np.frombuffer(whole.translate(kinds.tobytes()), np.uint8)
    change = np.flatnonzero(kind[1:] != kind[:-1]) + 1
    if len(kind) and kind[0]:
        change = np.concatenate(([0], change))
    starts = change[kind[change] != 0]
    ends = change[(change > 0) & (kind[change - 1] != 0)]
    power, inverse = _power_tables(BASES[0], len(joined))
    sums = np.zeros(len(joined) + 1, U)
    np.cumsum(BYTE_VALUE.take(joined, mode="clip") * power[: len(joined)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    bounds = np.concatenate(([0], np.cumsum(lengths)))
    return hashes, np.searchsorted(starts, bounds)


def hash_windows(words: np.ndarray, size: int, which: int = 1) -> np.ndarray:
    """The hash of every ``size`` neighbouring words, whichever text they are in."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, U)
    power, inverse = _power_tables(BASES[which], len(words))
    sums = np.zeros(len(words) + 1, U)
    np.cumsum(mix(words, which) * power[: len(words)], out=sums[1:])
    return mix((sums[size:] - sums[:n]) * inverse[:n])
