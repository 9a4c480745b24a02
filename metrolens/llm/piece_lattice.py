"""Segment words into subword pieces with a single-pass Viterbi search driven by an Aho-Corasick automaton.

The automaton scans each word once. At each position its output links list the pieces that end there, longest
first, and each match relaxes the best score for that position.

A unigram vocabulary scores a piece by its log-probability. A byte-pair encoding (BPE) vocabulary has merge ranks
instead, which cannot be meaningfully summed. However, a segmentation is the BPE segmentation if and only if every
adjacent pair, encoded in isolation, yields the same two pieces (Berglund and van der Merwe, "Formalizing BPE
Tokenization", 2023). For BPE the search therefore allows only such transitions, and matches standard merging.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pandas as pd

from metrolens.llm.support.arrays import lengths_to_offsets

UNKNOWN = -1
INSIDE = -2
_CHARACTER_BITS = 21
_UNKNOWN_PENALTY = 10.0
_MAX_VECTORIZED_LENGTH = 128
_PAIR_CACHE_SIZE = 2_097_143


class PieceAutomaton:
    """A piece trie with failure links. ``longest`` maps a state to its longest match, ``shorter`` a match to the next."""

    def __init__(self, ids: Mapping[str, int]) -> None:
        prefixes = sorted(
            {piece[:end] for piece in ids for end in range(len(piece) + 1)},
            key=lambda p: (len(p), p),
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        self._edges = {
            states[text[:-1]] << _CHARACTER_BITS | ord(text[-1]): states[text]
            for text in prefixes[1:]
        }
        self._edge_index = pd.Index(list(self._edges))
        self._failures = np.zeros(len(states), np.int64)
        self.longest = np.full(len(states), UNKNOWN)
        self.shorter = np.full(max(ids.values()) + 1, UNKNOWN)
        for state, text in enumerate(prefixes[1:], 1):
            if len(text) > 1:
                self._failures[state] = self.step(
                    int(self._failures[states[text[:-1]]]), ord(text[-1])
                )
            self.longest[state] = self.longest[self._failures[state]]
            if text in ids:
                self.shorter[ids[text]], self.longest[state] = (
                    self.longest[state],
                    ids[text],
                )

    def step(self, state: int, character: int) -> int:
        """Return the next state after consuming one character."""
        while (
            not (target := self._edges.get(state << _CHARACTER_BITS | character, 0))
            and state
        ):
            state = int(self._failures[state])
        return target

    def step_all(self, states: np.ndarray, characters: np.ndarray) -> np.ndarray:
        """Vectorized version of ``step``."""
        targets = (
            self._edge_index.get_indexer(states << _CHARACTER_BITS | characters) + 1
        )
        if len(unmatched := np.flatnonzero((targets == 0) & (states != 0))):
            targets[unmatched] = self.step_all(
                self._failures[states[unmatched]], characters[unmatched]
            )
        return targets


class PieceLattice:
    """Viterbi segmenter over ``ids`` and ``scores`` keyed by piece. Scores are merge ranks if ``is_bpe``."""

    def __init__(
        self, ids: Mapping[str, int], scores: Mapping[str, float], is_bpe: bool
    ) -> None:
        self._automaton = PieceAutomaton(ids)
        self._merges = _MergePairChecker(ids, scores) if is_bpe else None
        # The last entry is reserved for unknown characters.
        self._lengths = np.ones(max(ids.values()) + 2, np.int64)
        self._scores = np.zeros(max(ids.values()) + 2)
        self._lengths[list(ids.values())] = [len(piece) for piece in ids]
        self._scores[list(ids.values())] = [
            0.0 if is_bpe else scores[piece] for piece in ids
        ]
        self._scores[UNKNOWN] = self._scores.min() - _UNKNOWN_PENALTY
        self._alphabet = np.array(
            [ord(piece) for piece in ids if len(piece) == 1], np.int64
        )

    def cut(self, characters: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Segment words, labelling each character with the id of the piece ending there, ``UNKNOWN`` or ``INSIDE``.

        ``characters`` holds the concatenated words and ``lengths`` their lengths. The search is vectorized across
        words, except for very long ones, which would soon be the only active words and are searched individually.
        """
        starts = lengths_to_offsets(lengths + 1)[:-1]
        characters = np.insert(
            characters.astype(np.int64), lengths_to_offsets(lengths)[:-1], 0
        )
        paths = _ViterbiPaths(characters, ~np.isin(characters, self._alphabet), starts)
        is_long = lengths > _MAX_VECTORIZED_LENGTH
        for start, length in zip(
            starts[is_long].tolist(), lengths[is_long].tolist(), strict=True
        ):
            self._search_one(paths, start, length)
        self._search_in_step(paths, starts[~is_long], lengths[~is_long])
        return np.delete(np.where(paths.chosen, paths.last, INSIDE), starts)

    def _search_one(self, paths: _ViterbiPaths, start: int, length: int) -> None:
        automaton = self._automaton
        best_scores = paths.best
        last_pieces = paths.last
        state = 0
        for pos, character in enumerate(
            paths.characters[start + 1 : start + length + 1].tolist(), start + 1
        ):
            state = automaton.step(state, character)
            piece = automaton.longest[state]
            while piece != UNKNOWN:
                piece_start = pos - self._lengths[piece]
                score = best_scores[piece_start] + self._scores[piece]
                if score > best_scores[pos] and (
                    not self._merges
                    or self._merges.allows(last_pieces[piece_start], piece)
                ):
                    best_scores[pos], last_pieces[pos] = score, piece
                piece = automaton.shorter[piece]
            if (
                paths.strange[pos]
                and (score := best_scores[pos - 1] + self._scores[UNKNOWN])
                > best_scores[pos]
            ):
                best_scores[pos], last_pieces[pos] = score, UNKNOWN
        pos = start + length
        while pos > start:
            paths.chosen[pos] = True
            pos -= self._lengths[last_pieces[pos]]

    def _search_in_step(
        self, paths: _ViterbiPaths, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        order = np.argsort(-lengths, kind="stable")
        starts, lengths, states = (
            starts[order],
            lengths[order],
            np.zeros(len(starts), np.int64),
        )
        for step in range(1, lengths.max(initial=0) + 1):
            active_positions = starts[: np.count_nonzero(lengths >= step)] + step
            states = self._automaton.step_all(
                states[: len(active_positions)], paths.characters[active_positions]
            )
            positions = active_positions
            pieces = self._automaton.longest[states]
            while len(matched := np.flatnonzero(pieces != UNKNOWN)):
                positions = positions[matched]
                pieces = pieces[matched]
                self._relax(paths, positions, pieces)
                pieces = self._automaton.shorter[pieces]
            unknown_positions = active_positions[paths.strange[active_positions]]
            self._relax(
                paths, unknown_positions, np.full(len(unknown_positions), UNKNOWN)
            )
        positions = starts + lengths
        while len(unfinished := np.flatnonzero(positions > starts)):
            positions = positions[unfinished]
            starts = starts[unfinished]
            paths.chosen[positions] = True
            positions = positions - self._lengths[paths.last[positions]]

    def _relax(
        self, paths: _ViterbiPaths, positions: np.ndarray, pieces: np.ndarray
    ) -> None:
        piece_starts = positions - self._lengths[pieces]
        scores = paths.best[piece_starts] + self._scores[pieces]
        improved = np.flatnonzero(scores > paths.best[positions])
        if self._merges:
            improved = improved[
                self._merges.allows_all(
                    paths.last[piece_starts[improved]], pieces[improved]
                )
            ]
        paths.best[positions[improved]], paths.last[positions[improved]] = (
            scores[improved],
            pieces[improved],
        )


class _ViterbiPaths:
    """The best score and last piece at each character position. Each word is preceded by a sentinel position."""

    def __init__(
        self, characters: np.ndarray, is_unknown: np.ndarray, starts: np.ndarray
    ) -> None:
        self.characters = characters
        self.strange = is_unknown
        self.best = np.full(len(characters), -np.inf)
        self.last = np.full(len(characters), UNKNOWN)
        self.chosen = np.zeros(len(characters), bool)
        self.best[starts] = 0


class _MergePairChecker:
    """Checks whether two pieces can be adjacent in BPE output. Results are stored in a fixed-size cache."""

    def __init__(self, ids: Mapping[str, int], scores: Mapping[str, float]) -> None:
        self._scores = scores
        self._span = max(ids.values()) + 2
        self._texts = {UNKNOWN: ""} | {
            piece_id: piece for piece, piece_id in ids.items()
        }
        self._pairs = np.full(_PAIR_CACHE_SIZE, -1)
        self._answers = np.zeros(_PAIR_CACHE_SIZE, bool)

    def allows(self, left: int, right: int) -> bool:
        pair_key = (left + 1) * self._span + right + 1
        if self._pairs[slot := pair_key % _PAIR_CACHE_SIZE] != pair_key:
            parts = [self._texts[piece] for piece in (left, right) if piece != UNKNOWN]
            self._pairs[slot], self._answers[slot] = (
                pair_key,
                self._merged("".join(parts)) == parts,
            )
        return self._answers[slot]

    def allows_all(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        pair_keys = (left_ids + 1) * self._span + right_ids + 1
        slots = pair_keys % _PAIR_CACHE_SIZE
        is_allowed = self._answers[slots]
        if len(misses := np.flatnonzero(self._pairs[slots] != pair_keys)):
            _, first_indices, inverse = np.unique(
                pair_keys[misses], return_index=True, return_inverse=True
            )
            results = map(
                self.allows,
                left_ids[misses[first_indices]].tolist(),
                right_ids[misses[first_indices]].tolist(),
            )
            is_allowed[misses] = np.fromiter(results, bool)[inverse]
        return is_allowed

    def _merged(self, text: str) -> list[str]:
        parts, no_merge = list(text), -np.inf
        while (
            best := max(
                scores := [
                    self._scores.get(a + b, no_merge) for a, b in pairwise(parts)
                ]
                or [no_merge]
            )
        ) > no_merge:
            pos = scores.index(best)
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        return parts
