"""A single island of the genetic packing algorithm: a population of packings of the same few thousand pieces.

A packing maps each piece to a bin id. Genes are whole bins, as in Falkenauer, "A Hybrid Grouping Genetic
Algorithm for Bin Packing" (1996). Pieces are indexed in descending order of length.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np

_UNASSIGNED = -1
_INJECTED_BINS, _DISSOLVED_BINS = 12, 24
_WELL_FILLED_RATIO = 0.98


class Island:
    """A population of packings ranked by fitness, best first. ``lengths`` must be sorted in descending order."""

    def __init__(
        self, lengths: np.ndarray, capacity: int, size: int, rng: np.random.Generator
    ) -> None:
        self._lengths = lengths
        self._capacity = capacity
        self._size = size
        self._dice = rng
        self._ranked: dict[tuple[int, int], np.ndarray] = {}

    @property
    def packings(self) -> list[np.ndarray]:
        """The population in fitness order, starting with the elite."""
        return list(self._ranked.values())

    @property
    def is_solved(self) -> bool:
        """Whether the elite has at most one partially filled bin and is therefore optimal."""
        return np.count_nonzero(self._fills(self.packings[0]) < self._capacity) <= 1

    def admit(self, packing: np.ndarray) -> None:
        """Add a packing, replacing one of equal fitness or evicting the least fit if the population is full.

        Fitness favors fewer bins, then a higher sum of squared bin loads.
        """
        loads = self._fills(packing)
        ranked = self._ranked | {(len(loads), -int(loads @ loads)): packing}
        self._ranked = {
            fitness: ranked[fitness] for fitness in sorted(ranked)[: self._size]
        }

    def populate(self) -> None:
        """Initialize with best-fit decreasing and random packings, so the result is never worse than the former."""
        empty_packing = np.full(len(self._lengths), _UNASSIGNED, np.int32)
        self.admit(self._best_fit(empty_packing.copy()))
        for _ in range(self._size - 1):
            self.admit(self._regroup(empty_packing.copy()))

    def welcome(self, migrant: np.ndarray) -> None:
        """Add another island's elite, matching pieces by index and repacking overfull bins and unassigned pieces."""
        packing = np.full(len(self._lengths), _UNASSIGNED, np.int32)
        packing[: len(migrant)] = migrant[: len(packing)]
        self.admit(
            self._best_fit(
                _remove_bins(
                    packing, np.flatnonzero(self._fills(packing) > self._capacity)
                )
            )
        )

    def evolve(self, generations: int) -> None:
        """In each generation, add a mutated child of two tournament-selected parents and a mutation of the elite."""
        for _ in range(generations):
            if self.is_solved:
                return
            receiver_idx, donor_idx = self._dice.integers(
                len(self._ranked), size=(2, 2)
            ).min(axis=0)
            self.admit(
                self.mutate(
                    self.crossover(
                        self.packings[receiver_idx], self.packings[donor_idx]
                    )
                )
            )
            self.admit(self.mutate(self.packings[0]))

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled donor bins, remove overlapping receiver bins, and repack displaced pieces by best fit."""
        donor_loads = self._fills(donor)
        min_receiver_loads = np.full(donor.max() + 1, self._capacity)
        np.minimum.at(min_receiver_loads, donor, self._fills(receiver)[receiver])
        candidate_bins = np.flatnonzero(
            (donor_loads > min_receiver_loads)
            & (donor_loads >= _WELL_FILLED_RATIO * donor_loads.max())
        )
        is_injected = np.isin(
            donor,
            self._dice.permutation(candidate_bins)[
                : self._dice.integers(_INJECTED_BINS) + 1
            ],
        )
        child = _remove_bins(receiver, receiver[is_injected])
        child[is_injected] = (
            child.max() + 1 + np.unique(donor[is_injected], return_inverse=True)[1]
        )
        return self._best_fit(child)

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Remove random bins and repack their pieces. Half are sampled weighted by free space, and half uniformly."""
        free_space = self._capacity - self._fills(packing)
        sampled_bins = np.argsort(
            self._dice.exponential(size=len(free_space)) / (free_space + 0.01)
        )[: _DISSOLVED_BINS // 2]
        return self._regroup(
            _remove_bins(
                packing,
                np.append(
                    sampled_bins,
                    self._dice.integers(len(free_space), size=len(sampled_bins)),
                ),
            )
        )

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self._lengths)[1:].astype(np.int64)

    def _best_fit(self, packing: np.ndarray) -> np.ndarray:
        """Pack unassigned pieces by best-fit decreasing: longest first, each into the fullest bin that fits it."""
        free_space = self._capacity - self._fills(packing)
        unassigned = np.flatnonzero(packing == _UNASSIGNED)
        num_bins = len(free_space)
        open_bins = sorted(
            zip(
                free_space[free_space > 0].tolist(),
                np.flatnonzero(free_space).tolist(),
                strict=True,
            )
        )
        for piece, length in zip(
            unassigned.tolist(), self._lengths[unassigned].tolist(), strict=True
        ):
            idx = bisect_left(open_bins, (length, 0))
            remaining, bin_id = (
                open_bins.pop(idx)
                if idx < len(open_bins)
                else (self._capacity, num_bins)
            )
            packing[piece], num_bins = bin_id, max(num_bins, bin_id + 1)
            if remaining > length:
                insort(open_bins, (remaining - length, bin_id))
        return packing

    def _regroup(self, packing: np.ndarray) -> np.ndarray:
        """Repeatedly open a bin with the longest unassigned piece and fill it greedily to minimize free space."""
        unassigned = np.flatnonzero(packing == _UNASSIGNED)[::-1].tolist()
        lengths = self._lengths[unassigned].tolist()
        bin_id = int(packing.max())
        random_values = iter(self._dice.random(len(unassigned)).tolist())
        while unassigned:
            bin_id = bin_id + 1
            free_space = self._capacity
            idx = len(unassigned) - 1
            while idx >= 0:
                packing[unassigned.pop(idx)], free_space = (
                    bin_id,
                    free_space - lengths.pop(idx),
                )
                idx = _find_best_fit_piece(lengths, free_space, next(random_values))
        return packing


def _find_best_fit_piece(
    lengths: list[int], free_space: int, random_value: float
) -> int:
    """Return the index of a piece that best fills ``free_space``, alone or with one other piece, or -1 if none fits.

    The search is a randomized heuristic. ``lengths`` must be sorted in ascending order.
    """
    num_fitting = bisect_left(lengths, free_space + 1)
    if not num_fitting or lengths[num_fitting - 1] == free_space:
        return num_fitting - 1
    if free_space > 2 * lengths[num_fitting - 1]:
        return int(num_fitting * random_value**0.5)
    best_idx = num_fitting - 1
    min_slack = free_space - lengths[num_fitting - 1]
    half_idx = bisect_left(lengths, free_space / 2)
    for step in range(min(num_fitting - half_idx, 32)):
        idx = half_idx + int((num_fitting - half_idx) * random_value + step) % (
            num_fitting - half_idx
        )
        complement_idx = bisect_left(lengths, free_space - lengths[idx] + 1, hi=idx) - 1
        if (
            complement_idx >= 0
            and (slack := free_space - lengths[idx] - lengths[complement_idx])
            < min_slack
        ):
            best_idx, min_slack = idx, slack
            if not slack:
                break
    return best_idx


def _remove_bins(packing: np.ndarray, bin_ids: np.ndarray) -> np.ndarray:
    """Return a packing with the pieces in ``bin_ids`` unassigned and the remaining non-empty bins renumbered from 0."""
    keep_mask = np.bincount(packing + 1) > 0
    keep_mask[0] = keep_mask[bin_ids + 1] = False
    return np.where(keep_mask, np.cumsum(keep_mask) - 1, _UNASSIGNED).astype(np.int32)[
        packing + 1
    ]
