"""Shingle sets, fast similarity sketches and LSH banding.

See Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (2017). As with MinHash, two sketches
match in a coordinate with probability equal to their sets' Jaccard similarity, and the fraction of
matching coordinates obeys Chernoff bounds. A sketch of ``t`` coordinates over ``n`` elements takes
about ``n + t log t`` hashes instead of ``n * t``.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from forecourt.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    differs_from_previous,
    parent_indices,
    concat_ranges,
    mix64,
)
from forecourt.llm.words import WHITESPACE_SPLITTER, fingerprints

_EMPTY = np.iinfo(np.uint64).max
# The round number is stored in a coordinate's high bits, so earlier rounds take precedence.
_ROUND_BITS = 16


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted 64-bit fingerprints of each text's distinct word shingles, and their offsets.

    A text with fewer than ``width`` words yields one shingle, or none if it has no words.
    """
    words = WHITESPACE_SPLITTER.split(texts)
    counts = words.counts()
    padded_offsets = sizes_to_offsets(counts + width - 1)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], counts)] = fingerprints(words.values)
    hashes = padded.copy()
    for shift in range(1, width):
        hashes *= GOLDEN_GAMMA
        hashes[:-shift] += padded[shift:]

    sizes = np.maximum(counts - width + 1, np.minimum(counts, 1))
    shingles = hashes[concat_ranges(padded_offsets[:-1], sizes)]
    offsets = sizes_to_offsets(sizes)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_new = differs_from_previous(shingles)
    is_new[offsets[:-1][sizes > 0]] = True
    return shingles[is_new], sizes_to_offsets(is_new)[offsets]


def similarity_sketches(
    elements: np.ndarray, offsets: np.ndarray, size: int
) -> np.ndarray:
    """Compute a sketch of ``size`` coordinates for each set, one per row.

    In each of the first ``size`` rounds, elements are assigned to bins by hash. In each of the next
    ``size``, all are assigned to a single bin, so no bin stays empty. A bin keeps the minimum hash
    from the first round that fills it, and a set is finished once all its bins are filled.
    """
    sketches = np.full((len(offsets) - 1, size), _EMPTY)
    set_ids, n_rounds = parent_indices(offsets), 0
    while len(elements):
        # Extra rounds do not change the result, so run them in batches of increasing size.
        rounds = np.arange(
            n_rounds, min(2 * size, max(1, 2 * n_rounds)), dtype=np.uint64
        )[:, None]
        hashes = mix64(elements + rounds * GOLDEN_GAMMA)
        bins = np.where(
            rounds < size, (hashes & 0xFFFFFFFF) * size >> 32, rounds - size
        )
        values = rounds << (64 - _ROUND_BITS) | hashes >> _ROUND_BITS
        flat_indices = set_ids * size + bins.view(np.int64)
        np.minimum.at(sketches.ravel(), flat_indices.ravel(), values.ravel())
        active = (sketches == _EMPTY).any(axis=1)[set_ids]
        elements = elements[active]
        set_ids = set_ids[active]
        n_rounds = n_rounds + len(rounds)
    return sketches


def band_buckets(sketches: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each band's index and coordinates into an LSH bucket."""
    buckets = np.arange(n_bands, dtype=np.uint64) * GOLDEN_GAMMA
    for coordinates in np.split(sketches, sketches.shape[1] // n_bands, axis=1):
        buckets = mix64(buckets + coordinates)
    return buckets.view(np.int64)
