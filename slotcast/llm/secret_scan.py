"""Detect and redact credentials using one deterministic finite automaton (DFA) for all rules.

A single pass over the bytes finds where matches of any rule end. Only those matches are rescanned,
left to right, to resolve overlaps and locate the secret within each match.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, length

from slotcast.llm.automata import SEPARATOR, Automaton, compile_patterns
from slotcast.llm.batches import concat_with_offsets, slice_by_size
from slotcast.llm.corpus import sanitize_text

SCAN_BYTES = 2 * 1024 * 1024
REDACTION_MARKER = "[REDACTED]"

_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)

Span = tuple[str, int, int]


@dataclass(frozen=True)
class Rule:
    """A detection rule. The secret is the first capture group, or the whole match if there is none.

    Matches are leftmost-longest and non-overlapping. A match whose secret is shorter than
    ``min_length`` bytes consumes its input but is not reported. With ``whole_match``, the span
    covers the entire match, including context such as the variable name in an assignment.
    """

    kind: str
    pattern: str
    min_length: int = 0
    whole_match: bool = False


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=16),
    Rule("hex", r"[0-9a-f]{32,}"),
)

RULES = (
    *BASE_RULES,
    # Documented API key prefixes of well-known services.
    Rule(
        "service_key",
        r"(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[\w-]+",
        min_length=24,
    ),
    Rule("bearer", r"Bearer +([\w.~+/=-]+)", min_length=20),
    Rule("web_token", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+", min_length=30),
    Rule("url_password", r"://[\w.%+-]+:([^\s/@\[\]]+)@"),
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s\\]+-----END [A-Z ]*PRIVATE KEY-----",
    ),
)


@dataclass(frozen=True)
class Scanner:
    """A secret scanner with a ``combined`` DFA for all rules and an ``anchored`` DFA per rule."""

    rules: Sequence[Rule]
    combined: Automaton
    anchored: Sequence[Automaton]

    def scan(self, texts: pa.Array) -> Iterator[list[Span]]:
        """Yield each text's secret spans in code points, sorted by start and then rule order."""
        for row_slice in slice_by_size(texts, SCAN_BYTES):
            data, offsets = concat_with_offsets(
                texts[row_slice].cast(pa.binary()).to_pylist(), SEPARATOR
            )
            continuation_offsets = np.flatnonzero(
                np.frombuffer(data, np.uint8) & 0xC0 == 0x80
            )
            spans: list[list[Span]] = [[] for _ in offsets[1:]]
            for start, rule_index, end in sorted(self._secrets(data)):
                row = offsets.searchsorted(start, "right") - 1
                positions = np.array([offsets[row], start, end])
                row_start, start, end = (
                    positions - continuation_offsets.searchsorted(positions)
                ).tolist()
                spans[row].append(
                    (self.rules[rule_index].kind, start - row_start, end - row_start)
                )
            yield from spans

    def _secrets(self, data: bytes) -> Iterator[tuple[int, int, int]]:
        """Yield ``(start, rule_index, end)`` for each secret, using byte offsets."""
        states = self.combined.states_after(data)
        accept_positions = np.flatnonzero((self.combined.accepted != 0).take(states))
        accept_masks = self.combined.accepted[states[accept_positions]]
        alive = memoryview(self.combined.alive)
        state_after = memoryview(states)
        for rule_index, rule in enumerate(self.rules):
            rule_mask, resume_pos = 1 << rule_index, 0
            for accept_pos in accept_positions[accept_masks & rule_mask != 0].tolist():
                if accept_pos < resume_pos:
                    continue
                pos = accept_pos
                while pos > resume_pos and alive[state_after[pos - 1]] & rule_mask:
                    pos -= 1
                while pos <= accept_pos:
                    match_start = pos
                    pos, start, end = _find_longest_match(
                        self.anchored[rule_index], data, match_start
                    )
                    if end - start >= max(rule.min_length, 1):
                        yield (
                            (match_start, rule_index, pos)
                            if rule.whole_match
                            else (start, rule_index, end)
                        )
                resume_pos = pos


@cache
def compile_rules(rules: tuple[Rule, ...] = RULES) -> Scanner:
    """Compile rules into a cached scanner that can be reused across tasks."""
    patterns = [rule.pattern for rule in rules]
    anchored = [compile_patterns([pattern], anchored=True) for pattern in patterns]
    return Scanner(rules, compile_patterns(patterns), anchored)


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return the ``doc_id`` and the ``spans`` of detected secrets for each row of ``docs``.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points. Spans of different
    kinds may overlap. A null text has no spans. Ids may be duplicated or null; other columns are
    ignored.
    """
    scanner = compile_rules(tuple(rules))

    @arrow_udf("array<struct<kind: string, start: bigint, end: bigint>>")
    def find_spans(texts: pa.Array) -> pa.Array:
        return pa.array(list(scanner.scan(texts)), pa.list_(_SPAN_TYPE))

    return docs.select("doc_id", find_spans(sanitize_text()).alias("spans"))


def redact_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, marker: str = REDACTION_MARKER
) -> DataFrame:
    """Replace secrets in ``text`` with ``marker``, merging overlapping spans.

    All rows are preserved, and texts without secrets, including nulls, are unchanged. If an
    ``n_chars`` column exists, it is recomputed for redacted rows.
    """
    scanner = compile_rules(tuple(rules))

    @arrow_udf("string")
    def redact_texts(texts: pa.Array) -> pa.Array:
        redacted = [
            _redact_spans(texts[row].as_py(), spans, marker) if spans else None
            for row, spans in enumerate(scanner.scan(texts))
        ]
        return pa.array(redacted, pa.string())

    redacted = redact_texts(sanitize_text())
    updates = {"text": redacted, "n_chars": length(redacted)}
    return docs.withColumns(
        {
            name: coalesce(value, name)
            for name, value in updates.items()
            if name in docs.columns
        }
    )


def _find_longest_match(
    automaton: Automaton, data: bytes, start: int
) -> tuple[int, int, int]:
    """Match at ``start`` and return the resume position and secret range (empty if no match)."""
    transitions = memoryview(automaton.transitions)
    alive = memoryview(automaton.alive)
    accepted = memoryview(automaton.accepted)
    captured = memoryview(automaton.captured)
    state = 0
    capture_span = None
    longest_match = (start + 1, start, start)
    for pos in range(start, len(data)):
        state = transitions[state, automaton.byte_classes[data[pos]]]
        if not alive[state]:
            break
        if captured[state]:
            capture_span = (capture_span[0] if capture_span else pos, pos + 1)
        if accepted[state]:
            longest_match = (pos + 1, *(capture_span or (start, pos + 1)))
    return longest_match


def _redact_spans(text: str, spans: list[Span], marker: str) -> str:
    parts, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], marker]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
