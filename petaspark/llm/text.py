"""Word and text helpers shared by the training-data operators.

Texts are handled as UTF-8 bytes inside tasks.  ``bytes.split()`` cuts exactly at the ASCII white
space ``[\\x20\\x09-\\x0D]``, so its parts are the words ``[^\\x20\\x09-\\x0D]+``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

MIX_A, MIX_B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
SHIFT = np.uint64(31)


def utf8_texts(column: pa.Array) -> list:
    """The column's texts as bytes; null stays ``None``."""
    return column.cast(pa.binary()).to_pylist()


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range, so that close inputs give unrelated outputs."""
    values = (values ^ (values >> SHIFT)) * MIX_B
    return values ^ (values >> SHIFT)


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word shingles, A-Z taken as a-z.

    A text of fewer than ``width`` words has its whole word sequence as the only shingle; one
    without words, or null, has none.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    n = len(words) - width + 1
    shingles = np.full(n, width, np.uint64)
    for k in range(width):
        shingles = mixed(shingles * MIX_A + hashes[k:k + n])
    return np.unique(shingles)
