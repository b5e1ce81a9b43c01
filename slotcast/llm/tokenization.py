"""Distributed BPE encoding by tree concatenation, and BPE decoding.

Long texts are recursively halved into short leaves, ignoring word boundaries. The leaves are
repartitioned across all tasks and encoded in parallel. Their token IDs are then merged up the tree,
re-encoding only a window around each boundary. A short text is a single leaf and is not shuffled.

Token ``ids`` are packed as little-endian uint32, the layout that training data loaders memory-map.
"""

from collections.abc import Iterator
from itertools import groupby, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, length

from slotcast.llm.batches import map_rows
from slotcast.llm.byte_bpe import TOKEN_ID, Codec, Vocabulary
from slotcast.llm.corpus import DOC_KEY_COLUMNS, text_key, sanitize_text
from slotcast.session import get_shuffle_partitions

LEAF_CHARS = 16_384

_LEAF_SCHEMA = "doc_id bigint, text_key bigint, leaf int"


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    leaf_chars: int = LEAF_CHARS,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each row of ``docs`` and return its ``doc_id``, ``n_tokens`` and ``ids``.

    ``round_trip`` adds a ``decoded`` column, computed in the same pass. Null text is treated as
    empty and has no tokens. Document IDs may be duplicated or null. Other columns are ignored.
    """
    if leaf_chars < 1:
        raise ValueError("A leaf must hold at least one character.")
    schema = (
        "doc_id bigint, n_tokens bigint, ids binary" + ", decoded string" * round_trip
    )

    def build_row(codec: Codec, doc_id: int | None, ids: np.ndarray) -> tuple:
        row = (doc_id, len(ids), ids.tobytes())
        return (*row, codec.decode(ids)) if round_trip else row

    def encode_texts(rows: Iterator[tuple]) -> Iterator[tuple]:
        codec = Codec(vocabulary)
        for doc_id, _, text in rows:
            yield build_row(codec, doc_id, codec.encode(text))

    def split_into_leaves(rows: Iterator[tuple]) -> Iterator[tuple]:
        for *doc_key, text in rows:
            for idx, leaf in enumerate(_split_recursively(text, leaf_chars)):
                yield *doc_key, idx, leaf

    def encode_leaves(rows: Iterator[tuple]) -> Iterator[tuple]:
        codec = Codec(vocabulary)
        for *metadata, text in rows:
            yield *metadata, codec.encode(text).tobytes()

    def merge_leaves(rows: Iterator[tuple]) -> Iterator[tuple]:
        codec = Codec(vocabulary)
        for (doc_id, _), leaves in groupby(rows, key=lambda row: row[:2]):
            row_counts, buffers = zip(*(leaf[3:] for leaf in leaves))
            ids = codec.concatenate(
                [np.frombuffer(buffer, TOKEN_ID) for buffer in buffers]
            )
            yield from repeat(build_row(codec, doc_id, ids), row_counts[0])

    texts = docs.select("doc_id", text_key(), sanitize_text().alias("text"))
    is_long = length("text") > leaf_chars
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    leaves = (
        map_rows(
            texts.filter(is_long), split_into_leaves, f"{_LEAF_SCHEMA}, text string"
        )
        .repartition(num_partitions, *DOC_KEY_COLUMNS, "leaf")
        .groupBy(*DOC_KEY_COLUMNS, "leaf", "text")
        .agg(count("*").alias("copies"))
        .select(*DOC_KEY_COLUMNS, "leaf", "copies", "text")
    )
    encoded_leaves = (
        map_rows(leaves, encode_leaves, f"{_LEAF_SCHEMA}, copies bigint, ids binary")
        .repartition(num_partitions, *DOC_KEY_COLUMNS)
        .sortWithinPartitions(*DOC_KEY_COLUMNS, "leaf")
    )
    encoded_short_docs = map_rows(texts.filter(~is_long), encode_texts, schema)
    return encoded_short_docs.unionByName(
        map_rows(encoded_leaves, merge_leaves, schema)
    )


def decode(encoded_docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row and return its ``doc_id`` and ``text``. Null ``ids`` decode to empty text."""

    def decode_ids(rows: Iterator[tuple]) -> Iterator[tuple]:
        codec = Codec(vocabulary)
        for doc_id, ids in rows:
            yield doc_id, codec.decode(np.frombuffer(ids or b"", TOKEN_ID))

    return map_rows(
        encoded_docs.select("doc_id", "ids"), decode_ids, "doc_id bigint, text string"
    )


def _split_recursively(text: str, leaf_chars: int) -> Iterator[str]:
    if len(text) <= leaf_chars:
        yield text
    else:
        middle = len(text) // 2
        yield from _split_recursively(text[:middle], leaf_chars)
        yield from _split_recursively(text[middle:], leaf_chars)
