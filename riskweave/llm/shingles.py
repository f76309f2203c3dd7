"""Fast 64-bit hashes of the words and word shingles of a text.

Words are runs of anything but the six ASCII white-space characters, with A-Z lower-cased.
"""

from __future__ import annotations

import numpy as np

PIECE = 1 << 20  # bytes hashed at a time, so that a very long text needs little memory
STEP = np.uint64(0x9E3779B97F4A7C15 | 1)
SPACES = b" \t\n\v\f\r"


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (splitmix64 finaliser)."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)])
BYTE = mix((LOWER + 1).astype(np.uint64) * STEP)
SPACE = np.isin(np.arange(256), list(SPACES))
POWERS = {True: np.ones(1, np.uint64), False: np.ones(1, np.uint64)}


def powers(count: int, up: bool) -> np.ndarray:
    """The first powers of an odd number modulo 2^64, or of its inverse."""
    if len(POWERS[up]) < count:
        base = 0xD1342543DE82EF95 if up else pow(0xD1342543DE82EF95, -1, 1 << 64)
        steps = np.full(max(count, 1 << 16), base, np.uint64)
        steps[0] = 1
        POWERS[up] = np.multiply.accumulate(steps)
    return POWERS[up][:count]


def hash_piece(raw: bytes) -> np.ndarray:
    codes = np.frombuffer(raw, np.uint8)
    word = np.concatenate(([False], ~SPACE[codes], [False]))
    turns = np.flatnonzero(word[1:] != word[:-1])
    start, end = turns[::2], turns[1::2]
    if not len(start):
        return np.zeros(0, np.uint64)
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(BYTE[codes] * powers(len(codes), True))))
    return mix((total[end] - total[start]) * powers(len(codes), False)[start] + (end - start).astype(np.uint64))


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word, in order; none for a null or blank text."""
    raw = (text or "").encode("utf-8", "replace")
    if len(raw) <= PIECE:
        return hash_piece(raw)
    found, at = [], 0
    while at < len(raw):
        end = at + PIECE
        while end < len(raw) and raw[end] not in SPACES:
            end += 1
        found.append(hash_piece(raw[at:end]))
        at = end
    return np.concatenate(found)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words. A text with fewer words gives
    one hash of its whole sequence, a text without words none."""
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(width, len(words))
    count = len(words) - width + 1
    total = np.full(count, width, np.uint64)
    for i in range(width):
        total = total * STEP + words[i:i + count]
        total ^= total >> np.uint64(29)
    return np.unique(mix(total))
