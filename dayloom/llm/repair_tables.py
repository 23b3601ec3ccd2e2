"""Minimum-cost edits that turn a role sequence into a valid dialogue, using Four-Russians tables.

A dialogue is valid if its role initials match ``(s?(ua)+)?``, which a four-state automaton accepts.
In a backward pass over the turns, a *cost vector* holds the remaining cost from each state. After
normalising by its minimum, the vector can take only a few dozen values, so the transition for every
vector and every short block of turns is precomputed (Arlazarov, Dinic, Kronrod and Faradzev, 1970).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

START, INSTRUCTED, ASKED, ANSWERED = STATES = range(4)

# A turn's symbol is the 1-based index of its initial in ROLE_INITIALS (0 if absent), plus TRUNCATED
# if the turn is truncated. UNUSABLE marks a turn that must be deleted; _PADDING pads a short block.
ROLE_INITIALS = "sua"
TRUNCATED = 4
UNUSABLE = 8
_PADDING = 9
_SYMBOLS = 10

# Indexed by state: the expected role, the next state, and the turns needed to finish the dialogue.
_EXPECTED_ROLE = ("user", "user", "assistant", "user")
_STATE_AFTER_EXPECTED = (ASKED, ASKED, ANSWERED, ASKED)
_MISSING_TURNS = (0, 2, 1, 0)

Vector = tuple[int, ...]


@dataclass(frozen=True)
class EditCosts:
    """Small positive edit costs. Keeping a turn is free, or costs ``truncated`` if truncated."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


class Edit(NamedTuple):
    """An edit operation, with its source turn and the role it assigns, if any.

    ``letter`` is ``D`` (delete), ``I`` (insert), ``K`` (keep) or ``R`` (reassign role).
    """

    letter: str
    source: int | None
    role: str | None
    cost: int


class _Transition(NamedTuple):
    """A transition that consumes one turn. Ordered by total cost, then by edit letters."""

    total: int
    letters: str
    edits: tuple[Edit, ...]
    state: int


class BlockTables:
    """Lookup tables from a cost vector and a symbol block to the preceding vector and exit states.

    Vectors are identified by index, and index 0 is the vector at the end of a conversation.
    """

    def __init__(self, costs: EditCosts = EditCosts(), block_size: int = 3):
        self._costs, self._block = costs, block_size
        vectors = [tuple(costs.insert * turns for turns in _MISSING_TURNS)]
        self._moves, steps = [], []
        for suffix_costs in vectors:
            transitions = [
                [min(self._ways(symbol, state, suffix_costs)) for state in STATES]
                for symbol in range(_SYMBOLS)
            ]
            normalised = [
                tuple(t.total - min(row).total for t in row) for row in transitions
            ]
            vectors += sorted(set(normalised) - set(vectors))
            self._moves.append(transitions)
            steps.append([vectors.index(vector) for vector in normalised])
        self._steps = steps

        step_table = np.array(steps, np.uint16)
        next_states = np.array(
            [[[t.state for t in row] for row in rows] for rows in self._moves], np.uint8
        )
        self._before = step_table
        self._exits = next_states
        for _ in range(block_size - 1):
            # Axes: cost vector, prepended symbol, shorter block, state.
            entry_states = next_states[self._before].transpose(0, 2, 1, 3)
            exit_states = np.take_along_axis(self._exits[:, None], entry_states, axis=3)
            self._exits = exit_states.reshape(len(step_table), -1, len(STATES))
            self._before = (
                step_table[self._before].transpose(0, 2, 1).reshape(len(step_table), -1)
            )

    def trace(
        self, symbols: Sequence[int], vector_id: int | None, state: int
    ) -> list[Edit]:
        """Return the minimum-cost edits starting from ``state``, breaking ties alphabetically.

        ``vector_id`` identifies the cost vector of the following turns, or is None at the end of
        the conversation. Blocks are looked up in a backward pass, then expanded in a forward pass.
        """
        blocks = self._blocks(symbols)
        suffix_ids = [vector_id or 0]
        for code, _ in blocks[:0:-1]:
            suffix_ids.append(self._before.item(suffix_ids[-1], code))
        edits, turn_index = [], 0
        for _, block in blocks:
            turn_suffix_ids = [suffix_ids.pop()]
            for symbol in block[:0:-1]:
                turn_suffix_ids.append(self._steps[turn_suffix_ids[-1]][symbol])
            for symbol in block:
                *_, (*inserts, edit), state = self._moves[turn_suffix_ids.pop()][
                    symbol
                ][state]
                edits += [*inserts, Edit(edit.letter, turn_index, edit.role, edit.cost)]
                turn_index += 1
        if vector_id is None:
            edits += self._inserts(state, _MISSING_TURNS[state])[0]
        return edits

    def summarise(self, symbols: Sequence[int]) -> bytes:
        """Compose any number of turns into one serialized, fixed-size transition table."""
        vector_ids = np.arange(len(self._steps))
        states = np.tile(STATES, (len(vector_ids), 1))
        for code, _ in reversed(self._blocks(symbols)):
            states = np.take_along_axis(states, self._exits[vector_ids, code], axis=1)
            vector_ids = self._before[vector_ids, code]
        return np.column_stack([states, vector_ids]).astype("<u2").tobytes()

    def chain(self, summaries: Sequence[bytes]) -> list[tuple[int | None, int]]:
        """Return the ``vector_id`` and ``state`` to :meth:`trace` each summarised segment with."""
        tables = np.frombuffer(b"".join(summaries), "<u2").reshape(
            -1, len(self._steps), 5
        )
        suffix_ids, state, contexts = [None], START, []
        for table in tables[:0:-1]:
            suffix_ids.append(table.item(suffix_ids[-1] or 0, -1))
        for table, suffix_id in zip(tables, reversed(suffix_ids)):
            contexts.append((suffix_id, state))
            state = table.item(suffix_id or 0, state)
        return contexts

    def _blocks(self, symbols: Sequence[int]) -> list[tuple[int, Sequence[int]]]:
        """Split the symbols into blocks, returning each block's table index and symbols."""
        blocks = []
        for start in range(0, len(symbols), self._block):
            block = symbols[start : start + self._block]
            code = 0
            for symbol in [*block, *[_PADDING] * (self._block - len(block))]:
                code = code * _SYMBOLS + symbol
            blocks.append((code, block))
        return blocks

    def _inserts(self, state: int, count: int) -> tuple[list[Edit], int]:
        inserts = []
        for _ in range(count):
            inserts.append(Edit("I", None, _EXPECTED_ROLE[state], self._costs.insert))
            state = _STATE_AFTER_EXPECTED[state]
        return inserts, state

    def _ways(
        self, symbol: int, state: int, suffix_costs: Vector
    ) -> Iterator[_Transition]:
        """Yield every candidate transition that consumes one turn.

        At most two inserts are tried, because a third would reach the same state as the first.
        """
        if symbol == _PADDING:
            yield _Transition(suffix_costs[state], "", (), state)
            return
        costs = self._costs
        initial = f" {ROLE_INITIALS}"[symbol % TRUNCATED]
        penalty = costs.truncated * (symbol >= TRUNCATED)
        for n_inserts in range(3):
            inserts, current = self._inserts(state, n_inserts)
            candidates = {Edit("D", None, None, costs.delete): current}
            if symbol != UNUSABLE:
                candidates[
                    Edit("R", None, _EXPECTED_ROLE[current], costs.rerole + penalty)
                ] = _STATE_AFTER_EXPECTED[current]
                if initial == _EXPECTED_ROLE[current][0]:
                    candidates[Edit("K", None, None, penalty)] = _STATE_AFTER_EXPECTED[
                        current
                    ]
                elif initial == "s" and current == START:
                    candidates[Edit("K", None, None, penalty)] = INSTRUCTED
            for last_edit, next_state in candidates.items():
                edits = (*inserts, last_edit)
                total = sum(edit.cost for edit in edits) + suffix_costs[next_state]
                yield _Transition(
                    total, "".join(edit.letter for edit in edits), edits, next_state
                )
