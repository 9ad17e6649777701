"""Word shingles as 64-bit hashes, and fast similarity sketches of them."""

from __future__ import annotations

import numpy as np
import xxhash

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
UNFILLED = np.uint64(2**64 - 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that all output bits depend on all input bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(32))


def shingle_hashes(text: str | None, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the ``width``-word shingles of a whole text.

    Words are runs of non-space characters with A-Z in lower case.  A text
    with fewer words than ``width`` is one shingle; no words give no shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    if len(words) < width:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), seed=len(words))], np.uint64)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(words) - width + 1
    combined = np.zeros(n, np.uint64)
    for k in range(width):
        combined = (combined + hashed[k:k + n]) * MULTIPLIER
    return np.unique(mix(combined))


def similarity_sketch(elements: np.ndarray, size: int) -> np.ndarray:
    """One minimum per coordinate, every coordinate filled.

    Round ``i`` places each element in a hashed bin with a value in
    ``[i, i + 1)``.  From round ``size`` on, all elements go to bin
    ``i - size``, so at most ``2 * size`` rounds fill every coordinate.
    Two sets agree in a coordinate with a probability equal to their
    Jaccard similarity, concentrated as with independent hash functions.
    """
    sketch = np.full(size, UNFILLED)
    for i in range(2 * size):
        hashed = mix(elements + np.uint64(i + 1) * MULTIPLIER)
        value = (hashed & np.uint64(0xFFFFFFFF)) | np.uint64(i << 32)
        if i < size:
            np.minimum.at(sketch, ((hashed >> np.uint64(32)) % np.uint64(size)).astype(np.intp), value)
        else:
            sketch[i - size] = min(sketch[i - size], value.min())
        if sketch.max() < UNFILLED:
            break
    return sketch


def band_keys(sketch: np.ndarray, bands: int) -> np.ndarray:
    """One signed 64-bit key per band of consecutive coordinates."""
    rows = sketch.reshape(bands, -1)
    key = np.arange(1, bands + 1, dtype=np.uint64)
    for column in rows.T:
        key = mix(key * MULTIPLIER + column)
    return key.view(np.int64)
