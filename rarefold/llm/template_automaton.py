"""Compile template markup into one word-level NFA that runs from all start positions at once."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rarefold.llm.arrays import HashLookup, lengths_to_offsets, ragged_range
from rarefold.llm.words import PUNCTUATION_TRANSLATION, Words, split_words

_TAG = re.compile(r"(<<.*?>>)", re.DOTALL)
_VARIABLE_TAG = re.compile(r"<<var;name=\w+;words=(\d+)-(\d+)>>")


class Matches(NamedTuple):
    """The template index, start and end word offsets, and literal word count of each match."""

    template: np.ndarray
    start: np.ndarray
    end: np.ndarray
    wording: np.ndarray


class TemplateAutomaton:
    """A position automaton in which each state represents one literal or wildcard template word.

    It has no epsilon transitions. Optional regions are skipped by direct transitions instead.
    """

    def __init__(self, templates: Sequence[str]) -> None:
        builder = _AutomatonBuilder()
        for template_id, markup in enumerate(templates):
            builder.add_template(template_id, markup)
        self._word = np.array([word or 0 for word in builder.word], np.uint64)
        self._is_free = np.array([word is None for word in builder.word])
        self._accepts = np.array(
            [builder.accepts.get(s, -1) for s in range(len(builder.word))]
        )
        self._moves = np.array(
            [state for targets in builder.moves for state in targets], np.int64
        )
        self._move_offsets = lengths_to_offsets(
            [len(targets) for targets in builder.moves]
        )
        self._first_states = np.array(builder.moves[_AutomatonBuilder.START], np.int64)
        if self._is_free[self._first_states].any():
            raise ValueError("A template must not start with a replaceable region")
        self._first_words = HashLookup(self._word[self._first_states])

    def find(self, words: Words) -> Matches:
        """Find all template matches over consecutive words within a single text."""
        start, first_index = self._first_words.find(words.hashes)
        state = self._first_states[first_index]
        literal_count = np.ones_like(start)
        text_end = words.offsets[words.text_of(start) + 1]
        matches, length = [np.empty((4, 0), np.int64)], 1
        while len(state):
            template = self._accepts[state]
            matches.append(
                np.stack([template, start, start + length, literal_count])[
                    :, template >= 0
                ]
            )

            fan_out = np.diff(self._move_offsets)[state] * (start + length < text_end)
            run = np.repeat(np.arange(len(state)), fan_out)
            state = self._moves[ragged_range(self._move_offsets[state], fan_out)]
            is_literal = self._word[state] == words.hashes[start[run] + length]
            is_match = is_literal | self._is_free[state]
            run, state, literal_count = (
                run[is_match],
                state[is_match],
                (literal_count[run] + is_literal)[is_match],
            )

            # Runs sharing a start and state continue identically; keep the highest literal count.
            sort_order = np.argsort(-literal_count, kind="stable")
            dedup_keys = (start[run] * len(self._word) + state)[sort_order]
            best = sort_order[np.unique(dedup_keys, return_index=True)[1]]
            start = start[run[best]]
            text_end = text_end[run[best]]
            state = state[best]
            literal_count = literal_count[best]
            length = length + 1
        return Matches(*np.concatenate(matches, axis=1))


class _AutomatonBuilder:
    """Builder for the automaton. `word` holds each state's word hash, or None for a wildcard."""

    START = 0

    def __init__(self) -> None:
        self.word: list[int | None] = [None]
        self.moves: list[list[int]] = [[]]
        self.accepts: dict[int, int] = {}

    def add_template(self, template_id: int, markup: str) -> None:
        final_states = self._add_region(
            iter(_TAG.split(markup)), {self.START}, closing=None
        )
        if self.START in final_states:
            raise ValueError(f"A template needs mandatory wording: {markup!r}")
        self.accepts |= dict.fromkeys(final_states, template_id)

    def _add_region(
        self, parts: Iterator[str], frontier: set[int], closing: str | None
    ) -> set[int]:
        """Extend the `frontier` states with `parts` up to the `closing` tag; return the new frontier."""
        for part in parts:
            if part == closing:
                return frontier
            if part == "<<beginOptional>>":
                frontier = frontier | self._add_region(
                    parts, frontier, "<<endOptional>>"
                )
            elif variable_match := _VARIABLE_TAG.fullmatch(part):
                frontier = self._add_replaceable(
                    frontier, *map(int, variable_match.groups())
                )
            elif _TAG.fullmatch(part):
                raise ValueError(f"Unexpected tag {part}")
            else:
                for word_hash in split_words(
                    pa.array([part]), PUNCTUATION_TRANSLATION
                ).hashes.tolist():
                    frontier = self._add_state(word_hash, frontier)
        if closing:
            raise ValueError(f"Missing {closing}")
        return frontier

    def _add_replaceable(
        self, frontier: set[int], min_words: int, max_words: int
    ) -> set[int]:
        frontiers = [frontier]
        for _ in range(max_words):
            frontiers.append(self._add_state(None, frontiers[-1]))
        return set().union(*frontiers[min_words:])

    def _add_state(self, word_hash: int | None, frontier: set[int]) -> set[int]:
        state = len(self.word)
        self.word.append(word_hash)
        self.moves.append([])
        for predecessor in frontier:
            self.moves[predecessor].append(state)
        return {state}
