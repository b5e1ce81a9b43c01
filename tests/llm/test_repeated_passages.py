"""Test the run-length index and repeated passage removal against brute-force references."""

import os
from itertools import groupby
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from slotcast.llm.repeated_passages import RepeatParams, remove_repeated_passages
from slotcast.llm.run_length_index import RunLengthIndex
from tests.compare import records
from tests.llm.samples import documents, make_edge_case_rows, sort_rows, generate_text

BYTE_FRAGMENTS = st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 9, b"\0" * 9])


def reference_remove_repeats(input_rows, min_length):
    """Return the document ID, removed spans and remaining bytes for each row."""
    seen, results = set(), {}
    for row in sorted(set(input_rows), key=lambda row: (row[0] is None, row[0])):
        data = (row[1] or "").encode()
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                removed_mask[start : start + min_length] = True
            seen.add(data[start : start + min_length])
        boundaries = np.flatnonzero(np.diff(removed_mask, prepend=False, append=False))
        results[row] = (
            boundaries.reshape(-1, 2).tolist(),
            np.frombuffer(data, "u1")[~removed_mask].tobytes(),
        )
    return sort_rows((row[0], *results[row]) for row in input_rows)


def run_remove_repeats(docs_df, params):
    return sort_rows(
        (row["doc_id"], [list(span.values()) for span in row["removed"]], row["kept"])
        for row in records(remove_repeated_passages(docs_df, params))
    )


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(BYTE_FRAGMENTS, min_size=1, max_size=30))
def test_index_matches_naive_suffix_array(fragments):
    text = b"".join(fragments)
    suffix_array = sorted(range(len(text) + 1), key=lambda start: text[start:])
    bwt_runs = groupby(text[start - 1] if start else -1 for start in suffix_array)
    index = RunLengthIndex.build(text)
    assert list(zip(index.symbols, index.lengths)) == [
        (byte, len([*run])) for byte, run in bwt_runs
    ]
    sources, lengths = index.matching_statistics(limit=20)
    for prev_start, start in zip(suffix_array, suffix_array[1:]):
        common_prefix = os.path.commonprefix([text[prev_start:], text[start:]])
        assert (sources[start], lengths[start]) == (
            prev_start,
            min(len(common_prefix), 20),
        )


def test_removes_repeats_and_keeps_first_occurrence(spark):
    rng = Random(1)
    passage = generate_text(rng, 60)
    long_text = generate_text(rng, 3000)
    input_rows = [
        *(
            (size, f"{generate_text(rng, 20)}<{passage[5 : 5 + size]}>é")
            for size in range(96, 106)
        ),
        *((200 + i, passage) for i in range(80)),
        (2, passage),
        (3, long_text),
        (4, long_text[7:9000] + "字" + long_text[9000:]),
        (5, "ab" * 51),
        (6, "é" * 6000),
        (7, "z" * 100),
        (8, "y" * 60),
        (9, "y" * 60),
        *make_edge_case_rows(),
    ]
    assert run_remove_repeats(
        documents(spark, input_rows), RepeatParams()
    ) == reference_remove_repeats(input_rows, 100)


@pytest.mark.parametrize("max_tile_sharers", [2, 1000])
def test_small_tile_and_group_sizes_do_not_affect_results(spark, max_tile_sharers):
    rng = Random(2)
    input_rows = [
        (doc_id, "".join(rng.choices("abé", [8, 2, 1], k=rng.randint(0, 400))))
        for doc_id in range(60)
    ]
    params = RepeatParams(
        min_length=24,
        tile_windows=37,
        max_tile_sharers=max_tile_sharers,
        max_group_bytes=150,
    )
    assert run_remove_repeats(
        documents(spark, input_rows), params
    ) == reference_remove_repeats(input_rows, 24)
