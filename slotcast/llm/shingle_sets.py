"""Task-local operations on word shingle sets: hashing, MinHash sketches and intersection sizes."""

from collections.abc import Sequence

import numpy as np
import xxhash

# Number of MinHash functions. Each contributes one byte to a set's sketch.
SKETCH_BYTES = 128
# Number of MinHash values also stored as four-byte tokens for splitting buckets.
NUM_TOKENS = 64
TOKEN_BYTES = 4

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PERMUTATIONS = np.array(
    [[xxhash.xxh32_intdigest(b"", seed) | 1] for seed in range(SKETCH_BYTES)], np.uint32
)
_SHINGLES_PER_CHUNK = 2048
_ROWS_PER_CHUNK = 16


def hash_shingles(text: str, shingle_words: int) -> np.ndarray:
    """Return the distinct 64-bit hashes of all lowercased ``shingle_words``-word shingles.

    A text with fewer words yields a single shingle containing all of them.
    """
    words = text.lower().encode().split()
    words += [b""] * (shingle_words - len(words))
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    hashes = np.zeros(len(words) - shingle_words + 1, np.uint64)
    for offset in range(shingle_words):
        hashes += word_hashes[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    hashes ^= hashes >> 32
    hashes.sort()
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def compute_minhash(shingles: np.ndarray) -> tuple[bytes, bytes]:
    """Return the split tokens and sketch, built from each MinHash function's minimum shingle."""
    while True:
        offsets = range(0, len(shingles), _SHINGLES_PER_CHUNK)
        chunks = [shingles[start : start + _SHINGLES_PER_CHUNK] for start in offsets]
        minima = [
            chunk[(_PERMUTATIONS * chunk.astype(np.uint32)).argmin(axis=1)]
            for chunk in chunks
        ]
        shingles = np.concatenate(minima)
        if len(chunks) == 1:
            signature = (shingles >> 32).astype("<u4")
            return (
                signature[:NUM_TOKENS].tobytes(),
                signature.astype(np.uint8).tobytes(),
            )


def count_sketch_matches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the matching bytes for every pair of a ``left`` and a ``right`` sketch."""
    counts = np.empty((len(left), len(right)), np.uint8)
    for start in range(0, len(left), _ROWS_PER_CHUNK):
        rows = slice(start, start + _ROWS_PER_CHUNK)
        is_match = left[rows, None, :] == right
        counts[rows] = np.bitwise_count(is_match.view(np.uint64)).sum(
            axis=2, dtype=np.uint8
        )
    return counts


def compute_intersection_sizes(
    sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the intersection size of ``sets[left[i]]`` and ``sets[right[i]]`` for each ``i``.

    Each set is encoded as a bitset over the elements that occur in at least two sets.
    """
    set_ids = np.repeat(np.arange(len(sets)), [len(elements) for elements in sets])
    _, element_ids, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    shared_mask = is_shared[element_ids]
    word_idx, bit_idx = np.divmod(
        (np.cumsum(is_shared) - 1)[element_ids[shared_mask]], 64
    )
    bitsets = np.zeros((len(sets), is_shared.sum() // 64 + 1), np.uint64)
    np.add.at(
        bitsets.ravel(),
        set_ids[shared_mask] * bitsets.shape[1] + word_idx,
        1 << bit_idx.astype(np.uint64),
    )

    sizes = np.empty(len(left), np.int64)
    chunk_size = max(1, 2**17 // bitsets.shape[1])
    for start in range(0, len(left), chunk_size):
        pairs = slice(start, start + chunk_size)
        sizes[pairs] = np.bitwise_count(
            bitsets[left[pairs]] & bitsets[right[pairs]]
        ).sum(axis=1)
    return sizes
