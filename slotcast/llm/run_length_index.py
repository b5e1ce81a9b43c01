"""A run-length encoded Burrows-Wheeler transform (BWT) of a text block, sampled at run boundaries.

Based on Gagie, Navarro and Prezza, "Optimal-Time Text Indexing in BWT-runs Bounded Space" (SODA 2018),
and Boucher et al., "PHONI: Streamed Matching Statistics with Multi-Genome References" (DCC 2021).
"""

from dataclasses import dataclass

import numpy as np

_BEFORE_TEXT = -1


@dataclass(frozen=True)
class RunLengthIndex:
    """An index of the symbol, length, and first and last suffix array samples of each BWT run.

    More repetitive texts have fewer runs. The full suffix array is not stored.
    """

    text: bytes
    symbols: np.ndarray
    lengths: np.ndarray
    first_samples: np.ndarray
    last_samples: np.ndarray

    @classmethod
    def build(cls, text: bytes) -> "RunLengthIndex":
        """Build an index over arbitrary bytes. The empty suffix is the first row of the BWT."""
        suffix_array = _build_suffix_array(text)
        preceding_bytes = np.r_[np.int16(_BEFORE_TEXT), np.frombuffer(text, np.uint8)]
        bwt = preceding_bytes[suffix_array]
        starts = np.flatnonzero(np.r_[True, bwt[1:] != bwt[:-1]])
        stops = np.r_[starts[1:], len(bwt)]
        return cls(
            text,
            bwt[starts],
            stops - starts,
            suffix_array[starts],
            suffix_array[stops - 1],
        )

    def matching_statistics(self, limit: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's lexicographic predecessor and their longest common prefix length.

        The text is processed right to left. Within a run, the match moves back with the suffix and
        grows by one byte. It breaks only at the first row of a run, where it restarts from the
        last sample of the previous run of that symbol. Bytes are compared only at these restarts.
        Lengths are capped at ``limit``.
        """
        size = len(self.text)
        run_order = np.argsort(self.symbols, kind="stable")
        restarts = self.first_samples[run_order[1:]] - 1
        restart_sources = (self.last_samples[run_order[:-1]] - 1) % (size + 1)

        shifts, match_ends = np.zeros((2, size), np.int64)
        shifts[restarts] = restart_sources - restarts
        match_ends[restarts] = restarts + self._common_lengths(
            restarts, restart_sources, limit
        )

        sorted_restarts = np.flatnonzero(shifts)
        last_restart = np.repeat(sorted_restarts, np.diff(sorted_restarts, prepend=-1))
        positions = np.arange(size)
        return positions + shifts[last_restart], np.minimum(
            match_ends[last_restart] - positions, limit
        )

    def _common_lengths(
        self, left: np.ndarray, right: np.ndarray, limit: int
    ) -> np.ndarray:
        """Return common prefix lengths of suffix pairs, comparing 8-byte words up to ``limit``."""
        words = read_uint64_words(self.text, "<")
        lengths = np.full(len(left), limit)
        active_pairs = np.arange(len(left))
        for offset in range(0, limit, 8):
            diff_bits = words.take(left[active_pairs] + offset, mode="clip")
            diff_bits ^= words.take(right[active_pairs] + offset, mode="clip")
            is_mismatch = diff_bits != 0
            diff_bits = diff_bits[is_mismatch]
            trailing_zeros = np.bitwise_count((diff_bits - 1) & ~diff_bits).astype(
                np.int64
            )
            lengths[active_pairs[is_mismatch]] = offset + trailing_zeros // 8
            active_pairs = active_pairs[~is_mismatch]
        return np.minimum(lengths, len(self.text) - np.maximum(left, right))


def read_uint64_words(text: bytes, byte_order: str) -> np.ndarray:
    """Read a uint64 at every byte offset from 0 through ``len(text)``, zero-padding the end."""
    strided_view = np.ndarray(
        len(text) + 1, f"{byte_order}u8", text + bytes(8), strides=1
    )
    return strided_view.astype(np.uint64)


def _build_suffix_array(text: bytes) -> np.ndarray:
    """Sort suffixes by their first seven bytes, then break ties by the ranks of later suffixes."""
    size = len(text) + 1
    rank_bits = size.bit_length()
    ranks_per_key = 63 // rank_bits
    suffix_array, ranks = np.empty((2, size), np.int64)
    rows = suffixes = np.arange(size)
    # Replace the eighth byte with the prefix length to distinguish padding from real zero bytes.
    keys = read_uint64_words(text, ">") >> 8 << 8 | np.minimum(rows[::-1], 7).astype(
        np.uint64
    )
    prefix_length = 7
    while len(rows):
        sort_order = np.argsort(keys)
        suffixes = suffixes[sort_order]
        keys = keys[sort_order]
        is_group_start = np.r_[True, keys[1:] != keys[:-1], True]
        suffix_array[rows] = suffixes
        ranks[suffixes] = np.maximum.accumulate(rows * is_group_start[:-1])
        tied = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        rows, suffixes = rows[tied], suffixes[tied]
        keys = ranks[suffixes]
        for step in range(1, ranks_per_key):
            keys = keys << rank_bits | ranks.take(
                suffixes + step * prefix_length, mode="clip"
            )
        prefix_length *= ranks_per_key
    return suffix_array
