"""Word shingles of a text as hashes, and the tiles in which near-equal sets meet."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import xxhash

# Odd 64-bit multipliers: the next word of a shingle counts WORD_FACTOR times the one before.
WORD_FACTOR = np.uint64(0x9E3779B97F4A7C15)
BAND_FACTOR = np.uint64(0xC2B2AE3D27D4EB4F)
MIX_FACTOR = np.uint64(0xFF51AFD7ED558CCD)
HALF = np.uint64(32)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can be used as a hash."""
    values = (values ^ (values >> HALF)) * MIX_FACTOR
    return (values ^ (values >> HALF)) * MIX_FACTOR


def shingle_set(text: str | None, words_each: int = 3) -> np.ndarray:
    """Sorted hashes of the distinct shingles of ``words_each`` words of a text, A-Z in lower case.

    A text with fewer words has one shingle; one without words has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    hashes = np.concatenate([hashes, np.zeros(max(0, words_each - len(words)), np.uint64)])
    n = len(hashes) - words_each + 1
    shingles = hashes[:n]
    for i in range(1, words_each):
        shingles = shingles * WORD_FACTOR + hashes[i : i + n]
    return np.unique(mix(shingles))


@lru_cache(maxsize=None)
def band_edges(up_to: int, percent: int) -> tuple[int, ...]:
    """Smallest sizes of the bands that cover sizes from 1 to at least ``up_to``.

    Similar sets lie in the same band or in neighbouring ones.
    """
    edges = [1]
    while edges[-1] <= up_to:
        edges.append(max(edges[-1] + 1, edges[-1] * 100 * 100 // (percent * percent)))
    return tuple(edges)


def tile_keys(shingles: np.ndarray, percent: int = 90) -> np.ndarray:
    """Keys of which two sets with a Jaccard similarity of at least ``percent`` share one.

    The size of the smaller set bounds in how many shingles such sets differ. In
    each size band, shingles are dealt into more parts than that by their hash,
    so that some parts are equal. A key is a band, a part and the part's
    content. Parts with few shingles say little, so each set leaves out its
    smallest parts, one fewer than there must be equal ones: the largest equal
    part is then left in both sets. A set also joins the band below if a similar
    set there can be smaller than it.
    """
    size = len(shingles)
    if not size:
        return np.empty(0, np.int64)
    edges = band_edges(1 << size.bit_length(), percent)
    own = int(np.searchsorted(edges, size, side="right")) - 1
    keys = []
    for band in range(max(0, own - 1), own + 1):
        largest = edges[band + 1] - 1  # of the smaller set
        if band < own and percent * size > 100 * largest:
            continue
        most_changes = largest * (100 - percent) // percent
        parts = most_changes * 6 // 5 + 2 if most_changes else 1
        part = ((shingles >> HALF) % np.uint64(parts)).astype(np.int64)
        content = np.arange(parts, dtype=np.uint64) * WORD_FACTOR + np.array([band + 1], np.uint64) * BAND_FACTOR
        np.add.at(content, part, mix(shingles))
        found = mix(content)
        order = np.lexsort((found, np.bincount(part, minlength=parts)))
        keys.append(found[order[-(most_changes + 1):]])
    return np.concatenate(keys).view(np.int64)
