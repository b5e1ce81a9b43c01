"""Byte-level BPE tokenization with exact concatenation of separately encoded texts."""

import json
import os
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import tiktoken

DEFAULT_FILE = "byte_bpe_50k.json"
TOKEN_ID = np.dtype("<u4")

# Pre-tokenization regex for byte-level BPE. Consuming whitespace 256 characters at a time gives
# the same matches and prevents very long runs from overflowing the regex engine's stack.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:\s{256})*\s+(?!\S)|\s+"
# A pre-tokenization split depends on at most four characters on either side.
SPLIT_CONTEXT_BYTES = 16
FIRST_WINDOW_TOKENS = 32


@dataclass(frozen=True)
class Vocabulary:
    """ID mappings for regular ``tokens`` and ``special`` tokens. Regular IDs are merge ranks."""

    tokens: dict[bytes, int]
    special: dict[str, int]

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a ``tokenizers`` JSON file, defaulting to the one in ``TOKENIZER_DIR``."""
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        spec = json.loads(file.read_text(encoding="utf-8"))
        pretokenizer = spec["pre_tokenizer"] or {}
        model = spec["model"]
        is_plain = (
            pretokenizer.get("type") == "ByteLevel"
            and not pretokenizer["add_prefix_space"]
        )
        if spec["normalizer"] or not is_plain:
            raise ValueError(f"{file} is not a plain byte-level BPE tokenizer.")
        merged_ids = [
            model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
        ]
        if merged_ids != sorted(merged_ids):
            raise ValueError(
                f"The ids in {file} do not follow the order of its merges."
            )

        special_tokens = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        # The file format represents non-printable bytes as code points starting at 256.
        non_printable = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
        byte_decoder = dict(enumerate(non_printable, start=256))
        tokens = {
            token_text.translate(byte_decoder).encode("latin-1"): token_id
            for token_text, token_id in model["vocab"].items()
            if token_text not in special_tokens
        }
        return cls(tokens, special_tokens)


class Codec:
    """Task-local tokenizer for encoding, decoding and concatenating token sequences."""

    def __init__(self, vocabulary: Vocabulary):
        self._encoding = tiktoken.Encoding(
            "byte_bpe",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=vocabulary.tokens,
            special_tokens=vocabulary.special,
        )
        max_special_bytes = max(
            (len(token.encode()) for token in vocabulary.special), default=0
        )
        self._margin = max_special_bytes + SPLIT_CONTEXT_BYTES

    def encode(self, text: str) -> np.ndarray:
        """Encode text as token IDs, treating special token strings as special tokens."""
        return self._encoding.encode_to_numpy(text, allowed_special="all").astype(
            TOKEN_ID
        )

    def decode(self, ids: np.ndarray) -> str:
        """Decode token IDs, substituting U+FFFD for incomplete UTF-8 sequences."""
        return self._encoding.decode(ids.tolist())

    def concatenate(self, parts: Sequence[np.ndarray]) -> np.ndarray:
        """Recursively merge encoded parts pairwise into the token IDs of the full text."""
        if len(parts) == 1:
            return parts[0]
        mid = len(parts) // 2
        return self._join(self.concatenate(parts[:mid]), self.concatenate(parts[mid:]))

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Re-encode a window around the boundary, doubling it until it aligns with both sides.

        A sequence is a valid BPE encoding if and only if every adjacent token pair is. Two
        encodings can therefore be spliced at any shared token, provided it is far enough from the
        boundary and the window edge that neither affects pre-tokenization there.
        """
        ids = np.concatenate([left, right])
        boundary = len(left)
        radius = FIRST_WINDOW_TOKENS
        while True:
            start = self._character_start(ids, max(boundary - radius, 0))
            stop = self._character_start(ids, min(boundary + radius, len(ids)))
            old_ids = ids[start:stop]
            new_ids = self.encode(self.decode(old_ids))

            old_offsets = self._byte_edges(old_ids)
            new_offsets = self._byte_edges(new_ids)
            _, old_idx, new_idx = np.intersect1d(
                old_offsets[:-1], new_offsets[:-1], return_indices=True
            )
            equal = old_ids[old_idx] == new_ids[new_idx]
            ctx_start = old_offsets[old_idx] - self._margin
            ctx_end = old_offsets[old_idx + 1] + self._margin
            boundary_byte = old_offsets[boundary - start]
            aligned = np.column_stack([old_idx, new_idx])
            before = aligned[
                equal & (ctx_start >= 0) & (ctx_end <= boundary_byte)
            ].tolist()
            after = aligned[
                equal & (ctx_start >= boundary_byte) & (ctx_end <= old_offsets[-1])
            ].tolist()
            if start == 0:
                before = [(0, 0)]
            if stop == len(ids):
                after = [(len(old_ids), len(new_ids))]

            if before and after:
                (old_from, new_from), (old_to, new_to) = before[0], after[0]
                spliced = [
                    ids[: start + old_from],
                    new_ids[new_from:new_to],
                    ids[start + old_to :],
                ]
                return np.concatenate(spliced)
            radius *= 2

    def _character_start(self, ids: np.ndarray, index: int) -> int:
        """Return the last token index at or before ``index`` on a UTF-8 character boundary."""
        token_bytes = self._encoding.decode_single_token_bytes
        while index < len(ids) and token_bytes(int(ids[index]))[0] & 0xC0 == 0x80:
            index -= 1
        return index

    def _byte_edges(self, ids: np.ndarray) -> np.ndarray:
        return np.cumsum(
            [0, *map(len, self._encoding.decode_tokens_bytes(ids.tolist()))]
        )
