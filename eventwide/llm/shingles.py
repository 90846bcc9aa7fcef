"""Word shingles of whole texts as sorted 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

_STEP = np.uint64(0x9E3779B97F4A7C15)


def words(text: str | None) -> list[bytes]:
    """The text's words in UTF-8, split at ASCII white space, with A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").lower().split()


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """The text's distinct runs of ``width`` words, as sorted hashes.

    A text with fewer words is one run of all of them; one without words has none.
    """
    tokens = words(text)
    if len(tokens) < width:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(tokens), 1)] if tokens else [], np.uint64)
    hashes = np.array(list(map(xxhash.xxh3_64_intdigest, tokens)), np.uint64)
    n = len(hashes) - width + 1
    out = hashes[:n]
    for i in range(1, width):
        out = _mixed(out * _STEP + hashes[i : i + n])
    out = np.sort(out)
    return out[np.concatenate(([True], out[1:] != out[:-1]))]
