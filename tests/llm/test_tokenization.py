"""Test that tree concatenation matches the ``tokenizers`` library for any chunk boundaries."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from slotcast.llm.byte_bpe import DEFAULT_FILE, Codec, Vocabulary
from slotcast.llm.tokenization import decode, encode
from tests.compare import rows
from tests.llm.samples import documents, make_edge_case_rows, sort_rows

TEXT_FRAGMENTS = [
    "a",
    "ab",
    " ",
    "\n",
    "'",
    "'ll",
    "s",
    "7",
    "é",
    "🙂",
    "字",
    "=",
    " the",
    "<|endoftext|>",
]
REPEATED_FRAGMENTS = st.builds(
    str.__mul__, st.sampled_from(TEXT_FRAGMENTS), st.sampled_from([1, 1, 2, 3, 50, 700])
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def codec(vocabulary):
    return Codec(vocabulary)


@pytest.fixture(scope="module")
def expected_ids():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    )
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    runs=st.lists(REPEATED_FRAGMENTS, min_size=1, max_size=12), step=st.integers(5, 400)
)
def test_concatenated_chunks_match_full_text_encoding(codec, expected_ids, runs, step):
    text = "".join(runs)
    chunks = [
        codec.encode(text[start : start + step]) for start in range(0, len(text), step)
    ]
    assert codec.concatenate(chunks).tolist() == expected_ids(text)


def test_pre_tokenizer_handles_very_long_whitespace_run(codec, expected_ids):
    text = "\n" * 1_200_000 + "x"
    assert codec.encode(text).tolist() == expected_ids(text)


def test_encoding_matches_reference_tokenizer_and_round_trips(
    spark, vocabulary, expected_ids
):
    input_rows = [*make_edge_case_rows(), (1, "a" * 5001), (2, "x<|endoftext|>" * 40)]
    texts = [(doc_id, text or "") for doc_id, text in input_rows]
    encoded_df = encode(
        documents(spark, input_rows), vocabulary, leaf_chars=150, round_trip=True
    )
    actual = [
        (doc_id, num_tokens, np.frombuffer(ids, "<u4").tolist(), decoded)
        for doc_id, num_tokens, ids, decoded in rows(encoded_df)
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, len(expected_ids(text)), expected_ids(text), text)
        for doc_id, text in texts
    )
    assert sort_rows(rows(decode(encoded_df, vocabulary))) == sort_rows(texts)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
