"""Detect licence text in documents using templates compiled into word-level automata."""

import re
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hushgate.llm.arrays import (
    build_list_array,
    expand_ranges,
    is_run_start,
    build_struct_array,
)
from hushgate.llm.frames import map_texts, flatten_struct
from hushgate.llm.words import ALPHANUMERIC, WordBatch

_MARKUP_PATTERN = re.compile(r"<<(.*?)>>", re.DOTALL)
_DEFAULT_VAR_BOUNDS = {"min": 1, "max": 12}
_MATCH_TYPE = "struct<template: bigint, label: string, first_word: bigint, end_word: bigint, mandatory_words: bigint>"


class Transition(NamedTuple):
    """A forward transition that consumes `least` to `most` words. If `word` is set, the word's hash must equal it."""

    target: int
    least: int
    most: int
    word: np.uint64 | None = None


class TokenAutomaton:
    """An automaton compiled from a template. It accepts only word spans that contain all of the mandatory text.

    `<<beginOptional>>` and `<<endOptional>>` enclose a section that may be omitted as a whole. Sections can be nested.
    `<<var;min=1;max=12>>` is a wildcard that matches `min` to `max` words. The bounds shown are the defaults.
    """

    def __init__(self, template: str):
        self.states: list[list[Transition]] = []
        self.mandatory: list[np.uint64] = []
        optional_stack = []
        for index, part in enumerate(_MARKUP_PATTERN.split(template)):
            tag, *attributes = part.split(";")
            if index % 2 == 0:
                hashes = WordBatch([part.encode()], ALPHANUMERIC).hashes
                self.mandatory += [] if optional_stack else list(hashes)
                for word_hash in hashes:
                    self._append(1, 1, word_hash)
            elif tag == "var":
                bounds = _DEFAULT_VAR_BOUNDS | dict(
                    attribute.split("=", 1) for attribute in attributes
                )
                self._append(int(bounds["min"]), int(bounds["max"]))
            elif tag == "beginOptional":
                optional_stack.append(len(self.states))
                self._append(0, 0)
            elif tag == "endOptional" and optional_stack:
                self.states[optional_stack.pop()].append(
                    Transition(len(self.states), 0, 0)
                )
            else:
                raise ValueError(f"Unexpected <<{part}>> in the template {template!r}.")
        if optional_stack or not self.mandatory:
            raise ValueError(
                f"The template {template!r} must close its optional regions and have mandatory words."
            )

    def _append(
        self, min_words: int, max_words: int, word_hash: np.uint64 | None = None
    ) -> None:
        self.states.append(
            [Transition(len(self.states) + 1, min_words, max_words, word_hash)]
        )

    def matches(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and exclusive end word index of each matching span that is not contained in another.

        All spans advance together. Transitions only lead forward, so a single pass over the states finds every match.
        """
        candidate_starts = self._possible_starts(words)
        spans_by_state = defaultdict(
            list, {0: [np.column_stack((candidate_starts, candidate_starts))]}
        )
        for state, transitions in enumerate(self.states):
            if state in spans_by_state:
                spans = np.unique(np.concatenate(spans_by_state.pop(state)), axis=0)
                for transition in transitions:
                    if len(next_spans := _apply_transition(spans, transition, words)):
                        spans_by_state[transition.target].append(next_spans)
        starts, ends = np.concatenate(
            [np.empty((0, 2), np.int64), *spans_by_state[len(self.states)]]
        ).T
        order = np.lexsort((-ends, starts))
        outermost = order[is_run_start(np.maximum.accumulate(ends[order]))]
        return starts[outermost], ends[outermost]

    def _possible_starts(self, words: WordBatch) -> np.ndarray:
        """Return the indices of the words that the automaton can consume as the first word of a match."""
        is_candidate = np.zeros(len(words), bool)
        reachable = {0}
        for state, transitions in enumerate(self.states):
            for transition in transitions if state in reachable else ():
                if transition.most:
                    is_candidate |= (
                        transition.word is None or words.hashes == transition.word
                    )
                if not transition.least:
                    reachable.add(transition.target)
        return np.flatnonzero(is_candidate)


def _apply_transition(
    spans: np.ndarray, transition: Transition, words: WordBatch
) -> np.ndarray:
    """Extend the (start, end) spans in every way the transition allows, without crossing a text boundary."""
    starts, ends = spans.T
    remaining = words.offsets[words.owners[starts] + 1] - ends
    span_indices, ends = expand_ranges(
        ends + transition.least,
        np.maximum(np.minimum(remaining, transition.most) - transition.least + 1, 0),
    )
    next_spans = np.column_stack((starts[span_indices], ends))
    return (
        next_spans
        if transition.word is None
        else next_spans[words.hashes[ends - 1] == transition.word]
    )


def scan_licenses(
    documents: DataFrame, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Scan each `text` in full for `templates`, given as (label, template) pairs in `TokenAutomaton` markup.

    Words are runs of ASCII letters, ASCII digits and characters from other scripts, with ASCII letters lowercased, so
    punctuation, line breaks and comment markers are ignored. These columns are added, or overwritten if they exist:

    - `n_words`: the number of words;
    - `matches`, ordered by position: the `template` index, its `label`, its number of `mandatory_words`, and the
      zero-based word range from `first_word` to `end_word` (exclusive).

    Rows are scanned independently, without a shuffle. A null or empty text has no words and no matches.
    """
    automata = [TokenAutomaton(template) for _, template in templates]
    labels = pa.array([label for label, _ in templates], pa.string())
    mandatory_words = np.array(
        [len(automaton.mandatory) for automaton in automata], np.int64
    )

    def scan_batch(texts: list[bytes]) -> pa.Array:
        words = WordBatch(texts, ALPHANUMERIC)
        match_rows = [np.empty((0, 3), np.int64)]
        for template_index, automaton in enumerate(automata):
            starts, ends = automaton.matches(words)
            match_rows.append(
                np.column_stack((starts, np.full(len(starts), template_index), ends))
            )
        starts, template_indices, ends = np.unique(np.concatenate(match_rows), axis=0).T
        text_indices = words.owners[starts]
        matches = build_struct_array(
            template=template_indices,
            label=labels.take(template_indices),
            first_word=starts - words.offsets[text_indices],
            end_word=ends - words.offsets[text_indices],
            mandatory_words=mandatory_words[template_indices],
        )
        return build_struct_array(
            n_words=words.counts,
            matches=build_list_array(text_indices, matches, len(texts)),
        )

    return flatten_struct(
        documents,
        map_texts("text", scan_batch, f"n_words bigint, matches array<{_MATCH_TYPE}>"),
    )
