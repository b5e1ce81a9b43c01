"""Compile regular expressions into a single minimal byte-level DFA.

Uses Glushkov's construction: each character class in a pattern is a *position*, and sets of
positions are stored as integer bitmasks. The NFA is determinized by subset construction and
minimized with Moore's algorithm. Supports character classes, alternation, groups, quantifiers and
``(?i:...)``.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax
from typing import NamedTuple

import numpy as np

# This byte never occurs in UTF-8 and no pattern matches it, so it is a safe text delimiter.
SEPARATOR = b"\xff"
MAX_PATTERNS = 63
MAX_STATES = 200_000
LANE_BYTES = 512

_ANY_BYTE = frozenset(range(SEPARATOR[0]))
_CATEGORIES = {
    members[0][1]: frozenset(
        byte for byte in _ANY_BYTE if re.match(escape.encode(), bytes([byte]))
    )
    for escape, (opcode, members) in syntax.CATEGORIES.items()
    if opcode is syntax.IN
}


@dataclass(frozen=True)
class Automaton:
    """A DFA transition table with per-state output bitmasks, one bit per pattern.

    State 0 is the start state. A pattern's bit is set in ``accepted`` when a match ends, in
    ``alive`` while a match may be in progress, and in ``captured`` while that match is inside the
    pattern's first capture group.
    """

    byte_classes: bytes
    transitions: np.ndarray
    accepted: np.ndarray
    alive: np.ndarray
    captured: np.ndarray

    def states_after(self, data: bytes) -> np.ndarray:
        """Return the DFA state after each input byte.

        The input is split into lanes, all scanned from the start state in one vectorized pass.
        Each lane is then rescanned from the previous lane's final state until the states converge.
        """
        padded = data + SEPARATOR * (-len(data) % LANE_BYTES)
        classes = padded.translate(self.byte_classes)
        steps = np.frombuffer(classes, np.uint8).reshape(-1, LANE_BYTES).T.copy()
        table = self.transitions.ravel()
        num_classes = self.transitions.shape[1]
        states_by_step = np.empty(steps.shape, table.dtype)
        lane_states = np.zeros(steps.shape[1], table.dtype)
        for step, symbols in enumerate(steps):
            lane_states = states_by_step[step] = table.take(
                lane_states * num_classes + symbols
            )

        states = states_by_step.T.ravel()
        states_view = memoryview(states)
        table_view = memoryview(table)
        for offset in range(LANE_BYTES, len(data), LANE_BYTES):
            while offset < len(data):
                state = table_view[
                    states_view[offset - 1] * num_classes + classes[offset]
                ]
                if state == states_view[offset]:
                    break
                states_view[offset] = state
                offset += 1
        return states[: len(data)]


def compile_patterns(patterns: Sequence[str], anchored: bool = False) -> Automaton:
    """Compile patterns into a DFA that matches anywhere, or only at the start if ``anchored``."""
    if len(patterns) > MAX_PATTERNS:
        raise ValueError(f"An automaton holds {MAX_PATTERNS} patterns at most.")
    positions = _PatternPositions(anchored)
    masks = [positions.add_pattern(pattern) for pattern in patterns]

    byte_masks = [positions.reading(byte) for byte in range(256)]
    class_masks = list(dict.fromkeys(byte_masks))
    subsets, transitions = _determinize(positions.follows, class_masks)
    outputs = np.array(
        [
            [
                sum(
                    1 << index
                    for index, mask in enumerate(masks)
                    if subset & mask[output]
                )
                for output in range(3)
            ]
            for subset in subsets
        ],
        np.int64,
    )
    transitions, outputs = _minimize_dfa(transitions, outputs)
    return Automaton(
        bytes(map(class_masks.index, byte_masks)), transitions, *outputs.T.copy()
    )


class _Fragment(NamedTuple):
    """A subexpression's first and last position sets, and whether it matches the empty string."""

    optional: bool = True
    first: int = 0
    last: int = 0


class _PatternPositions:
    """Glushkov positions and follow sets for all patterns. Position 0 is the initial state."""

    def __init__(self, anchored: bool):
        self.bytes = [frozenset() if anchored else frozenset(range(256))]
        self.follows = [0 if anchored else 1]
        self._captured = 0

    def add_pattern(self, pattern: str) -> tuple[int, int, int]:
        """Add a pattern and return masks of its last positions, all its positions and group 1."""
        existing = self._all()
        tree = syntax.parse(pattern.encode())
        fragment = self._sequence(tree, tree.state.flags)
        if fragment.optional:
            raise ValueError(f"The pattern {pattern!r} matches the empty text.")
        self.follows[0] |= fragment.first
        return fragment.last, self._all() - existing, self._captured & ~existing

    def reading(self, byte: int) -> int:
        """Return the bitmask of positions that match ``byte``."""
        return sum(
            1 << position
            for position, members in enumerate(self.bytes)
            if byte in members
        )

    def _all(self) -> int:
        return (1 << len(self.bytes)) - 1

    def _sequence(self, nodes: Sequence[tuple], flags: int) -> _Fragment:
        return reduce(
            self._then, (self._node(*node, flags) for node in nodes), _Fragment()
        )

    def _node(self, opcode, operand, flags: int) -> _Fragment:
        if opcode is syntax.BRANCH:
            optional, first, last = zip(
                *(self._sequence(branch, flags) for branch in operand[1])
            )
            return _Fragment(any(optional), sum(first), sum(last))
        if opcode is syntax.SUBPATTERN:
            group, add_flags, del_flags, nodes = operand
            existing = self._all()
            inner = self._sequence(nodes, (flags | add_flags) & ~del_flags)
            self._captured |= self._all() - existing if group == 1 else 0
            return inner
        if opcode is syntax.MAX_REPEAT:
            min_count, max_count, nodes = operand
            unbounded = max_count == syntax.MAXREPEAT
            count = max(min_count, 1) if unbounded else max_count
            copies = [self._sequence(nodes, flags) for _ in range(count)]
            if unbounded:
                self._then(copies[-1], copies[-1])
            copies[min_count:] = [
                copy._replace(optional=True) for copy in copies[min_count:]
            ]
            return reduce(self._then, copies, _Fragment())
        position_mask = 1 << len(self.bytes)
        self.bytes.append(_get_matching_bytes(opcode, operand, flags))
        self.follows.append(0)
        return _Fragment(False, position_mask, position_mask)

    def _then(self, left: _Fragment, right: _Fragment) -> _Fragment:
        for position in _iter_set_bits(left.last):
            self.follows[position] |= right.first
        return _Fragment(
            left.optional and right.optional,
            left.first | (right.first if left.optional else 0),
            right.last | (left.last if right.optional else 0),
        )


def _get_matching_bytes(opcode, operand, flags: int) -> frozenset[int]:
    """Return the bytes matched by a literal or character class."""
    if opcode is syntax.LITERAL or opcode is syntax.RANGE:
        chars = bytes(
            [operand] if opcode is syntax.LITERAL else range(operand[0], operand[1] + 1)
        )
        return _ANY_BYTE & set(
            chars + chars.swapcase() if flags & re.IGNORECASE else chars
        )
    if opcode is syntax.NOT_LITERAL:
        return _ANY_BYTE - _get_matching_bytes(syntax.LITERAL, operand, flags)
    if opcode is syntax.ANY:
        return _ANY_BYTE if flags & re.DOTALL else _ANY_BYTE - set(b"\n")
    if opcode is syntax.CATEGORY:
        return _CATEGORIES[operand]
    if opcode is syntax.IN:
        negated = operand[0][0] is syntax.NEGATE
        chars = frozenset().union(
            *(_get_matching_bytes(*item, flags) for item in operand[negated:])
        )
        return _ANY_BYTE - chars if negated else chars
    raise ValueError(f"A finite automaton cannot run {opcode} in a pattern.")


def _determinize(
    follows: list[int], class_masks: list[int]
) -> tuple[list[int], np.ndarray]:
    """Run subset construction and return the reachable position sets and transition table."""
    subsets, state_ids, transitions = [1], {1: 0}, []
    for subset in subsets:
        successors = reduce(
            int.__or__, (follows[position] for position in _iter_set_bits(subset)), 0
        )
        targets = [successors & class_mask for class_mask in class_masks]
        for target in targets:
            if target not in state_ids:
                state_ids[target] = len(subsets)
                subsets.append(target)
        transitions.append([state_ids[target] for target in targets])
        if len(subsets) > MAX_STATES:
            raise ValueError(
                "The patterns need too many states. Replace counted repeats by +."
            )
    return subsets, np.array(transitions)


def _minimize_dfa(
    transitions: np.ndarray, outputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge equivalent states using Moore's partition refinement."""
    blocks = _factorize_rows(outputs)
    while True:
        refined = _factorize_rows(np.column_stack([blocks, blocks[transitions]]))
        if refined.max() == blocks.max():
            _, representatives = np.unique(blocks, return_index=True)
            return blocks[transitions[representatives]], outputs[representatives]
        blocks = refined


def _factorize_rows(rows: np.ndarray) -> np.ndarray:
    """Assign an integer ID to each distinct row, in order of first appearance."""
    row_ids: dict[bytes, int] = {}
    return np.array(
        [row_ids.setdefault(row.tobytes(), len(row_ids)) for row in rows], np.int32
    )


def _iter_set_bits(mask: int) -> Iterator[int]:
    while mask:
        yield (mask & -mask).bit_length() - 1
        mask &= mask - 1
