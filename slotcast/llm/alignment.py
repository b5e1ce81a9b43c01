"""Longest common subsequence (LCS) in linear space, using Hirschberg's algorithm."""

from collections.abc import Iterator, Sequence

import numpy as np


def find_lcs_indices(left: Sequence[int], right: Sequence[int]) -> set[int]:
    """Return the indices in ``left`` of a longest common subsequence with ``right``."""
    common = set(left).intersection(right)
    indices = [index for index, value in enumerate(left) if value in common]
    aligned = _align(
        [left[index] for index in indices], [x for x in right if x in common], 0
    )
    return {indices[index] for index in aligned}


def _align(left: list[int], right: list[int], offset: int) -> Iterator[int]:
    prefix_len = _common_prefix_length(left, right)
    left = left[prefix_len:]
    right = right[prefix_len:]
    suffix_len = _common_prefix_length(left[::-1], right[::-1])
    left = left[: len(left) - suffix_len]
    right = right[: len(right) - suffix_len]
    start = offset + prefix_len
    stop = offset + prefix_len + len(left)
    yield from range(offset, start)
    yield from range(stop, stop + suffix_len)

    if len(left) == 1 and left[0] in right:
        yield start
    elif len(left) > 1 and right:
        mid = len(left) // 2
        forward_lengths = _lcs_prefix_lengths(left[:mid], right)
        backward_lengths = _lcs_prefix_lengths(left[mid:][::-1], right[::-1])
        split_index = int(np.argmax(forward_lengths + backward_lengths[::-1]))
        yield from _align(left[:mid], right[:split_index], start)
        yield from _align(left[mid:], right[split_index:], start + mid)


def _common_prefix_length(left: list[int], right: list[int]) -> int:
    mismatch_indices = (
        index for index, (a, b) in enumerate(zip(left, right)) if a != b
    )
    return next(mismatch_indices, min(len(left), len(right)))


def _lcs_prefix_lengths(left: list[int], right: list[int]) -> np.ndarray:
    """Return the LCS length between ``left`` and each prefix of ``right``."""
    right_values = np.array(right)
    lengths = np.zeros(len(right) + 1, np.int32)
    for value in left:
        candidate_lengths = np.where(
            right_values == value, lengths[:-1] + 1, lengths[1:]
        )
        lengths[1:] = np.maximum.accumulate(candidate_lengths)
    return lengths
