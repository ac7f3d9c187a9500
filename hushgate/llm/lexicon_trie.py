"""Vectorised fuzzy lookup of words in a lexicon.

Each word's Levenshtein automaton is intersected with the lexicon trie, which prunes branches that can no longer
match. See Mihov and Schulz, "Fast Approximate Search in Large Dictionaries" (2004).
"""

from collections.abc import Sequence

import numpy as np

from hushgate.llm.arrays import lengths_to_offsets, expand_ranges, is_run_start

# The dead node (the target of failed transitions), the root node, and the end-of-word symbol.
_DEAD, _ROOT = 0, 1
_END = 0


class LexiconTrie:
    """An index of a lexicon's distinct terms, stored in a forward trie and a reversed trie.

    An edit near the root expands every branch. However, one half of a word always contains at most half of the edits,
    so each traversal allows only half of the edit budget in the half that it reads first.
    """

    def __init__(self, terms: Sequence[str]):
        self._forward = _Trie(terms)
        self._backward = _Trie([term[::-1] for term in terms])

    def matches(
        self, words: Sequence[str], max_edits: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word index, term index and edit distance of each pair within `max_edits`, sorted by word and term.

        An edit is an insertion, a deletion, a substitution or a transposition of adjacent characters.
        """
        code_points = np.frombuffer(" ".join(words).encode("utf-32-le"), "<u4")
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        backward_matches = self._backward.walk(
            code_points[::-1], lengths[::-1], max_edits
        )
        backward_matches[:, 0] = len(words) - 1 - backward_matches[:, 0]
        pairs = np.unique(
            np.concatenate(
                (self._forward.walk(code_points, lengths, max_edits), backward_matches)
            ),
            axis=0,
        )
        return tuple(pairs[is_run_start(pairs[:, 0]) | is_run_start(pairs[:, 1])].T)


class _Trie:
    """A trie stored as a transition table indexed by node and symbol."""

    def __init__(self, terms: Sequence[str]):
        self._alphabet = np.array(
            sorted({ord(character) for term in terms for character in term}), np.uint32
        )
        char_to_symbol = {
            chr(code_point): symbol
            for symbol, code_point in enumerate(self._alphabet, _END + 1)
        }
        edges, term_nodes = {}, []
        for term in terms:
            node = _ROOT
            for character in term:
                node = edges.setdefault(
                    (node, char_to_symbol[character]), _ROOT + 1 + len(edges)
                )
            term_nodes.append(node)
        self._next = np.full(
            (_ROOT + 1 + len(edges), len(char_to_symbol) + 2), _DEAD, np.int32
        )
        for (node, symbol), child in edges.items():
            self._next[node, symbol] = child
        self._children = self._next[self._next != _DEAD]
        self._child_offsets = lengths_to_offsets(np.count_nonzero(self._next, axis=1))
        self._term_at = np.full(len(self._next), -1)
        self._term_at[term_nodes] = np.arange(len(terms))

    def walk(
        self, code_points: np.ndarray, lengths: np.ndarray, max_edits: int
    ) -> np.ndarray:
        """Return (word index, term index, edit count) rows for words given as code points joined by single separators.

        A search state consists of a position in a word, a trie node and the number of edits used so far. All states
        with the same edit count advance together.
        """
        starts = lengths_to_offsets(lengths + 1)
        symbols = self._letters(code_points, starts)
        midpoints = np.repeat(starts[:-1] + (lengths - 1) // 2, lengths + 1)
        positions = starts[:-1]
        nodes = np.full(len(lengths), _ROOT, np.int32)
        matches = []
        for edits in range(max_edits + 1):
            positions, nodes = self._follow(symbols, positions, nodes)
            accepted = np.flatnonzero(
                (symbols[positions] == _END) & (self._term_at[nodes] >= 0)
            )
            word_indices = (
                np.searchsorted(starts, positions[accepted], side="right") - 1
            )
            matches.append(
                np.column_stack(
                    (
                        word_indices,
                        self._term_at[nodes[accepted]],
                        np.full(len(accepted), edits),
                    )
                )
            )
            if edits < max_edits:
                editable = np.flatnonzero(
                    (positions >= midpoints[positions]) | (edits < max_edits // 2)
                )
                positions, nodes = self._edit(
                    symbols, positions[editable], nodes[editable]
                )
        return np.concatenate(matches)

    def _letters(self, code_points: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Encode the words in the trie's alphabet, terminating each with `_END`."""
        lookup = np.full(
            max(code_points.max(initial=0), self._alphabet.max(initial=0)) + 1,
            len(self._alphabet) + 1,
            np.int32,
        )
        lookup[self._alphabet] = np.arange(len(self._alphabet)) + _END + 1
        symbols = np.append(lookup[code_points], np.int32(_END))
        symbols[starts[1:] - 1] = _END
        return symbols

    def _step(self, nodes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        return self._next.take(nodes.astype(np.int64) * self._next.shape[1] + symbols)

    def _follow(
        self, symbols: np.ndarray, positions: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the given states and all states reachable from them without an edit."""
        reachable = [(positions, nodes)]
        while len(positions):
            nodes = self._step(nodes, symbols.take(positions))
            active = np.flatnonzero(nodes != _DEAD)
            positions = positions[active] + 1
            nodes = nodes[active]
            reachable.append((positions, nodes))
        return tuple(map(np.concatenate, zip(*reachable)))

    def _edit(
        self, symbols: np.ndarray, positions: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the states that are one edit away from the given states."""
        states, edges = expand_ranges(
            self._child_offsets[nodes], np.diff(self._child_offsets)[nodes]
        )
        edge_positions = positions[states]
        children = self._children[edges]
        in_word = symbols[positions] != _END
        can_substitute = in_word[states]
        positions = positions[in_word]
        nodes = nodes[in_word]
        swapped_nodes = self._step(
            self._step(nodes, symbols[positions + 1]), symbols[positions]
        )
        valid_swaps = np.flatnonzero(swapped_nodes != _DEAD)
        insertions = (edge_positions, children)
        substitutions = (edge_positions[can_substitute] + 1, children[can_substitute])
        deletions = (positions + 1, nodes)
        transpositions = (positions[valid_swaps] + 2, swapped_nodes[valid_swaps])
        return tuple(
            map(
                np.concatenate,
                zip(insertions, substitutions, deletions, transpositions),
            )
        )
