"""Compile byte-level regular expressions into minimal DFAs stored as transition tables.

Patterns may use literals, character classes, groups, alternation, greedy quantifiers and
`(?i:...)`. Classes and case folding apply to ASCII only; a negated class or a dot matches any other
character byte by byte.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from re import _compiler as regex_compiler
from re import _parser as regex_parser

import numpy as np

from floorwise.errors import UsageError
from floorwise.llm.texts import END_BYTE

MAX_STATES = 50_000
LANE_BYTES = 256
SINGLE_BYTE_OPCODES = ("LITERAL", "NOT_LITERAL", "IN", "ANY")


@dataclass(frozen=True)
class Automaton:
    """A DFA. `transitions[state, byte]` is the next state; `accepts[state, n]` if pattern n matched."""

    transitions: np.ndarray
    accepts: np.ndarray
    start: int

    def states(self, data: np.ndarray) -> np.ndarray:
        """Return the state after each byte.

        The data is split into lanes that run in lockstep, each speculatively from the start state.
        If the previous lane ends in a different state, the lane is rescanned from that state until
        it converges with the speculative result, which takes a few bytes on typical text.
        """
        table = self.transitions.ravel()
        lanes = np.r_[
            data, np.full(-len(data) % LANE_BYTES, END_BYTE, np.uint8)
        ].reshape(-1, LANE_BYTES)
        states = np.empty(lanes.shape[::-1], table.dtype)
        state = np.full(len(lanes), self.start, table.dtype)
        for row, byte_values in zip(states, np.ascontiguousarray(lanes.T)):
            state = table.take(state << 8 | byte_values, out=row, mode="clip")
        states = states.T.ravel()[: len(data)]

        positions = np.arange(LANE_BYTES, len(data), LANE_BYTES)
        for _ in range(LANE_BYTES):
            state = table[states[positions - 1] << 8 | data[positions]]
            is_mismatch = state != states[positions]
            states[positions] = state
            positions = positions[is_mismatch & (positions + 1 < len(data))] + 1
        for pos in positions.tolist():
            while pos < len(data) and states[pos] != (
                state := table[states[pos - 1] << 8 | data[pos]]
            ):
                states[pos] = state
                pos += 1
        return states

    def longest_match(self, data: bytes, start: int) -> int:
        """Return the end offset of the longest match at `start`. The automaton must be anchored."""
        state = self.start
        dead_state = self.transitions.item(self.start, END_BYTE)
        end = start
        for pos in range(start, len(data)):
            state = self.transitions.item(state, data[pos])
            if state == dead_state:
                break
            if self.accepts.item(state, 0):
                end = pos + 1
        return end


def compile_anchored(pattern: str) -> Automaton:
    """Compile a DFA that accepts whenever the bytes consumed so far match `pattern`."""
    nfa = _Nfa(backwards=False)
    return _minimize(_determinize(nfa, [nfa.add_pattern(pattern)], searching=False))


def compile_start_finder(patterns: Sequence[str]) -> Automaton:
    """Compile a reverse DFA that, scanning backwards, accepts pattern n where its matches start."""
    nfa = _Nfa(backwards=True)
    accept_nodes = [nfa.add_pattern(pattern) for pattern in patterns]
    return _minimize(_determinize(nfa, accept_nodes, searching=True))


class _Nfa:
    """An NFA built by Thompson's construction. Node 0 is the start state."""

    def __init__(self, backwards: bool):
        self.backwards = backwards
        self.free_moves: list[list[int]] = [[]]
        self.byte_moves: list[list[tuple[frozenset[int], int]]] = [[]]

    def add_pattern(self, pattern: str) -> int:
        """Add `pattern` as a branch from the start node and return its accepting node."""
        tree = regex_parser.parse(pattern.encode())
        return self._sequence(tree, tree.state.flags, self._node(0))

    def closure(self, nodes: Iterable[int]) -> frozenset[int]:
        visited, stack = set(), list(nodes)
        while stack:
            if (node := stack.pop()) not in visited:
                visited.add(node)
                stack += self.free_moves[node]
        return frozenset(visited)

    def _node(self, *sources: int) -> int:
        node = len(self.free_moves)
        self.free_moves.append([])
        self.byte_moves.append([])
        for source in sources:
            self.free_moves[source].append(node)
        return node

    def _sequence(self, tree, flags: int, node: int) -> int:
        for opcode, args in reversed(tree.data) if self.backwards else tree.data:
            if opcode.name in SINGLE_BYTE_OPCODES:
                atom = regex_parser.SubPattern(regex_parser.State(), [(opcode, args)])
                matching_bytes = regex_compiler.compile(atom, flags).findall(
                    bytes(range(END_BYTE))
                )
                source, node = node, self._node()
                self.byte_moves[source].append(
                    (frozenset(b"".join(matching_bytes)), node)
                )
            elif opcode.name == "SUBPATTERN":
                _, add_flags, del_flags, subpattern = args
                node = self._sequence(
                    subpattern, (flags | add_flags) & ~del_flags, node
                )
            elif opcode.name == "BRANCH":
                branch_ends = [
                    self._sequence(branch, flags, self._node(node))
                    for branch in args[1]
                ]
                node = self._node(*branch_ends)
            elif opcode.name == "MAX_REPEAT":
                node = self._repeat(*args, flags, node)
            else:
                raise UsageError(
                    f"a finite automaton cannot express {opcode.name} in a pattern"
                )
        return node

    def _repeat(
        self, min_count: int, max_count: int, tree, flags: int, node: int
    ) -> int:
        for _ in range(min_count):
            node = self._sequence(tree, flags, node)
        if max_count == regex_parser.MAXREPEAT:
            loop = self._node(node)
            self.free_moves[self._sequence(tree, flags, loop)].append(loop)
            return self._node(loop)
        for _ in range(max_count - min_count):
            node = self._node(node, self._sequence(tree, flags, node))
        return node


def _determinize(nfa: _Nfa, accept_nodes: list[int], searching: bool) -> Automaton:
    """Convert an NFA to a DFA by subset construction over byte equivalence classes."""
    byte_sets = list({byte_set for moves in nfa.byte_moves for byte_set, _ in moves})
    membership = [
        [False, *(byte in byte_set for byte_set in byte_sets)] for byte in range(256)
    ]
    _, representatives, byte_class = np.unique(
        membership, axis=0, return_index=True, return_inverse=True
    )
    subsets = [nfa.closure([0])]
    state_ids, transitions = {subsets[0]: 0}, []
    for subset in subsets:
        moves = [move for node in subset for move in nfa.byte_moves[node]]
        transitions.append([])
        for representative in representatives.tolist():
            target = nfa.closure(
                node for byte_set, node in moves if representative in byte_set
            )
            target = target | subsets[0] if searching else target
            if target not in state_ids:
                state_ids[target] = len(subsets)
                subsets.append(target)
            transitions[-1].append(state_ids[target])
        if len(subsets) > MAX_STATES:
            raise UsageError(
                "the patterns need too many states; use fewer counted repeats"
            )
    accepts = np.array(
        [[accept_node in subset for accept_node in accept_nodes] for subset in subsets],
        bool,
    )
    return Automaton(np.array(transitions, np.int32)[:, byte_class], accepts, 0)


def _minimize(automaton: Automaton) -> Automaton:
    """Minimize a DFA with Moore's algorithm, splitting blocks until their states are equivalent."""
    class_transitions = np.unique(automaton.transitions, axis=1)
    block_ids = np.zeros(len(class_transitions), np.int64)
    num_blocks = 0
    while True:
        signatures = np.c_[automaton.accepts, block_ids, block_ids[class_transitions]]
        _, representatives, block_ids = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
        if len(representatives) == num_blocks:
            transitions = np.ascontiguousarray(
                block_ids[automaton.transitions[representatives]], np.int32
            )
            return Automaton(
                transitions,
                automaton.accepts[representatives],
                int(block_ids[automaton.start]),
            )
        num_blocks = len(representatives)
