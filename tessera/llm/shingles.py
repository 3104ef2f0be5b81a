"""Word-shingle sets and their similarity sketches, computed with numpy.

Words are runs of non-space ASCII-wise (``[^\\x20\\x09-\\x0D]+``) after A-Z are
lower-cased; a shingle is five words in a row.  Shingles are kept as 64-bit
hashes.  A text with fewer than five words has one shingle, its whole
sequence; a text without words has none.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

SHINGLE_WORDS = 5
#: 64-bit words of a parity digest.
DIGEST_WORDS = 32
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """The sorted distinct shingle hashes of a text."""
    # bytes.lower and bytes.split know ASCII letters and white space only.
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    width = min(size, len(words))
    hashed = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    count = len(words) - width + 1
    out = np.full(count, width, np.uint64)
    for j in range(width):
        out = mix(out + _GOLDEN) + hashed[j : j + count]
    return np.unique(mix(out))


def sketch(shingles: np.ndarray, coordinates: int) -> np.ndarray:
    """Fast similarity sketch of a non-empty set.

    In round i every shingle draws a fresh hash.  In the first ``coordinates``
    rounds the hash also picks the coordinate it competes for, and later rounds
    serve one coordinate each, so after twice as many rounds all are filled.
    A coordinate keeps the lowest hash of the first round that reached it.  Two
    sets agree on each coordinate with probability equal to their similarity,
    and the number of agreements is as concentrated as with independent ones.
    Work stops at the first round that leaves nothing empty: a set much larger
    than the sketch is hashed once or twice, not once per coordinate.
    """
    k = coordinates
    out = np.zeros(k, np.uint64)
    empty = np.ones(k, bool)
    for i in range(2 * k):
        drawn = mix(shingles + np.uint64((i + 1) * int(_GOLDEN) % 2**64))
        if i < k:
            order = np.sort(drawn)[::-1]
            place = (mix(order) % np.uint64(k)).astype(np.int64)
            lowest = np.zeros(k, np.uint64)
            lowest[place] = order  # the last write, the lowest hash, stays
            reached = np.zeros(k, bool)
            reached[place] = True
        else:
            lowest = np.full(k, drawn.min())
            reached = np.arange(k) == i - k
        fill = empty & reached
        out[fill] = mix(lowest[fill] + np.uint64(i))
        empty &= ~reached
        if not empty.any():
            break
    return out


def band_keys(coordinates: np.ndarray, bands: int) -> np.ndarray:
    """One hash for each band of consecutive coordinates."""
    rows = coordinates.reshape(bands, -1)
    out = np.arange(bands, dtype=np.uint64)
    for j in range(rows.shape[1]):
        out = mix(out + _GOLDEN) + rows[:, j]
    return mix(out)


def parity_digest(shingles: np.ndarray) -> np.ndarray:
    """A fixed number of bits, each the parity of the shingles dealt to it.

    A shingle that only one of two sets holds flips one bit, so two digests never
    differ in more bits than their sets do in shingles.
    """
    place = (mix(shingles ^ _GOLDEN) % np.uint64(64 * DIGEST_WORDS)).astype(np.int64)
    odd = np.bincount(place, minlength=64 * DIGEST_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether 100 * intersection >= percent * union, for sorted distinct hashes."""
    if min(len(a), len(b)) * 100 < percent * max(len(a), len(b)):
        return False
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both > 0 and 100 * both >= percent * (len(a) + len(b) - both)
