"""Pivot-based Jaccard similarity join: one Voronoi partitioning step, and its recursion within a task.

A region has resident sets and a window, and represents the candidate pairs between the two. Its pivots are
compared with all members, which finds all their links (matching pairs), and are then removed. Every other
resident is assigned to the cell of its nearest pivot. If a resident of pivot p is within distance r of y, the
triangle inequality puts y at most 2r farther from p than from its own nearest pivot, so y is replicated into
the window of each such cell. Each cell is itself a region.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from fare_engine.llm.batches import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
)
from fare_engine.llm.jaccard.shingles import ShingleSets

NUM_PIVOTS = 16
# A split only justifies its replication cost if at most this fraction of the candidate pairs remains.
USEFUL_SPLIT_RATIO = 0.75
# Residents farther than this from every pivot go to one outlier cell, rather than lie on the boundary of all cells.
_CELL_RADIUS = 0.5
_FLOAT_TOLERANCE = 1e-9


class Region(NamedTuple):
    """Indices of sets in a ``JaccardSpace``, with masks for the residents and the window."""

    members: np.ndarray
    is_resident: np.ndarray
    is_in_window: np.ndarray

    def narrowed(self, resident_mask: np.ndarray, window_mask: np.ndarray) -> "Region":
        """Return the subregion with the residents and the window filtered by the given masks."""
        is_resident = self.is_resident & resident_mask
        is_in_window = self.is_in_window & window_mask
        keep_mask = is_resident | is_in_window
        return Region(
            self.members[keep_mask], is_resident[keep_mask], is_in_window[keep_mask]
        )

    @property
    def pairs(self) -> int:
        """The number of candidate pairs in the region."""
        return np.count_nonzero(self.is_resident) * np.count_nonzero(self.is_in_window)


class JaccardSpace:
    """A collection of shingle sets and the links found among them so far.

    Unless ``every_link`` is set, pairs already in the same connected component are not reported and, where
    possible, not compared. The links then form a spanning forest, and a near-duplicate cluster takes linear work.
    """

    def __init__(self, sets: ShingleSets, similarity: Fraction, every_link: bool):
        self._similarity = similarity
        self._radius = float(1 - similarity) + _FLOAT_TOLERANCE
        self._every_link = every_link
        self._sizes = sets.sizes
        self._deviations, self._deviation_counts = _deviations(sets)
        self._is_in_pivot = np.zeros(self._deviations.values.max(initial=0) + 1, bool)
        self._groups = np.arange(len(self._sizes))
        self._links = [(np.empty(0, int), np.empty(0, int), np.empty(0))]

    def links(self) -> tuple[np.ndarray, ...]:
        """Return the two endpoint indices and the similarity of each link, as parallel arrays."""
        return tuple(map(np.concatenate, zip(*self._links)))

    def join(self, region: Region) -> None:
        """Find the region's links by partitioning it until no candidate pairs remain."""
        pending = [region] if region.pairs else []
        while pending:
            region = pending.pop()
            smaller_side = min(
                region.is_resident, region.is_in_window, key=np.count_nonzero
            )
            pivots = np.flatnonzero(smaller_side)[:NUM_PIVOTS]
            remaining, distances = self._measure(region, pivots)
            if not remaining.pairs:
                continue
            cells = [
                cell
                for cell in self._cells(remaining, distances, pivots).values()
                if cell.pairs
            ]
            if sum(cell.pairs for cell in cells) > USEFUL_SPLIT_RATIO * remaining.pairs:
                cells = [remaining]
            for cell in cells:
                largest_component = np.bincount(self._groups[cell.members]).argmax()
                pending += [
                    subregion
                    for subregion in self._open_parts(cell, largest_component)
                    if subregion.pairs
                ]

    def split(self, region: Region, pivots: np.ndarray) -> Iterator[Region]:
        """Partition one shard of a region. Shards with the same pivots yield their subregions in the same order.

        Unless ``every_link`` is set, the shard is also self-joined. That connects most near-duplicates to a pivot
        transitively, so they need not be compared with those in other shards.
        """
        remaining, distances = self._measure(region, pivots)
        if not self._every_link:
            self.join(remaining)
        for centre, cell in self._cells(remaining, distances, pivots).items():
            yield from self._open_parts(
                cell,
                self._groups[region.members[pivots[0] if centre is None else centre]],
            )

    def _measure(self, region: Region, pivots: np.ndarray) -> tuple[Region, np.ndarray]:
        """Record the pivots' links. Return the region with pivots masked out, and the pivot-to-member distances."""
        members, (values, offsets) = region.members, self._deviations
        lengths = offsets[members + 1] - offsets[members]
        member_values = values[concat_ranges(offsets[members], lengths)]
        member_offsets = lengths_to_offsets(lengths)
        distances = np.empty((len(pivots), len(members)))
        for row, pivot in enumerate(members[pivots]):
            pivot_values = values[offsets[pivot] : offsets[pivot + 1]]
            self._is_in_pivot[pivot_values] = True
            shared_deviations = segment_sums(
                self._is_in_pivot[member_values], member_offsets
            )
            self._is_in_pivot[pivot_values] = False
            symmetric_diff = (
                self._deviation_counts[members]
                + self._deviation_counts[pivot]
                - 2 * shared_deviations
            )
            symmetric_diff[pivots[row]] = 0
            union = (self._sizes[members] + self._sizes[pivot] + symmetric_diff) // 2
            intersection = union - symmetric_diff
            is_linked = (
                intersection * self._similarity.denominator
                >= union * self._similarity.numerator
            )
            self._note_links(
                pivot, members[is_linked], intersection[is_linked] / union[is_linked]
            )
            distances[row] = symmetric_diff / union
        keep_mask = np.ones(len(members), bool)
        keep_mask[pivots] = False
        return (
            Region(
                members, region.is_resident & keep_mask, region.is_in_window & keep_mask
            ),
            distances,
        )

    def _note_links(
        self, pivot: int, matches: np.ndarray, similarities: np.ndarray
    ) -> None:
        new_indices = np.flatnonzero(self._groups[matches] != self._groups[pivot])
        if not len(new_indices):
            return
        if not self._every_link:
            components, first_indices = np.unique(
                self._groups[matches[new_indices]], return_index=True
            )
            self._groups[np.isin(self._groups, components)] = self._groups[pivot]
            new_indices = new_indices[first_indices]
        self._links.append(
            (
                np.full(len(new_indices), pivot),
                matches[new_indices],
                similarities[new_indices],
            )
        )

    def _cells(
        self, region: Region, distances: np.ndarray, pivots: np.ndarray
    ) -> dict[int | None, Region]:
        """Return the Voronoi cells keyed by pivot, with the outlier cell under ``None``.

        A pivot within 2r of an already selected one gets no cell, because their windows would be equal.
        """
        centres = []
        most_central_first = np.argsort(distances[:, pivots].sum(axis=1), kind="stable")
        for row in most_central_first:
            if np.all(distances[centres, pivots[row]] > 2 * self._radius):
                centres.append(row)
        distances = distances[centres]
        assignments = distances.argmin(axis=0)
        min_distances = distances.min(axis=0)
        is_inlier = min_distances <= _CELL_RADIUS
        window_bounds = np.minimum(
            min_distances + 2 * self._radius, _CELL_RADIUS + self._radius
        )
        cells = {
            pivot: region.narrowed(
                is_inlier & (assignments == row), distances[row] <= window_bounds
            )
            for row, pivot in enumerate(pivots[centres])
        }
        return cells | {
            None: region.narrowed(
                ~is_inlier, min_distances >= _CELL_RADIUS - self._radius
            )
        }

    def _open_parts(self, cell: Region, component: int) -> tuple[Region, Region]:
        """Split a cell to skip the pairs within one connected component.

        Returns the subregion for the residents outside the component, then the one for those inside it.
        """
        is_outside = self._groups[cell.members] != component
        # If the component's residents are all in the window, the first subregion covers their pairs with other residents.
        is_covered = cell.is_resident & np.all(
            cell.is_in_window[cell.is_resident & ~is_outside]
        )
        return cell.narrowed(is_outside, cell.is_in_window), cell.narrowed(
            ~is_outside, is_outside & ~is_covered
        )


def _deviations(sets: ShingleSets) -> tuple[ShingleSets, np.ndarray]:
    """Return each set's symmetric difference from the majority set, as dense shingle ids, and its size.

    Two sets differ exactly where their deviations do, and near-duplicates have few deviations. A shingle
    unique to one set is counted but not stored.
    """
    num_sets = len(sets.sizes)
    set_ids = offsets_to_segment_ids(sets.offsets)
    _, shingle_ids, frequencies = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    is_majority = 2 * frequencies > num_sets
    is_majority_value = is_majority[shingle_ids]
    is_missing = np.ones((num_sets, np.count_nonzero(is_majority)), bool)
    is_missing[
        set_ids[is_majority_value],
        (np.cumsum(is_majority) - 1)[shingle_ids[is_majority_value]],
    ] = False
    missing_set_ids, missing_columns = np.nonzero(is_missing)
    is_shared_minority = ~is_majority_value & (frequencies[shingle_ids] > 1)
    deviation_set_ids = np.concatenate([missing_set_ids, set_ids[is_shared_minority]])
    deviations = np.concatenate(
        [np.flatnonzero(is_majority)[missing_columns], shingle_ids[is_shared_minority]]
    )
    offsets = lengths_to_offsets(np.bincount(deviation_set_ids, minlength=num_sets))
    counts = is_missing.sum(axis=1) + np.bincount(
        set_ids[~is_majority_value], minlength=num_sets
    )
    return (
        ShingleSets(deviations[np.argsort(deviation_set_ids, kind="stable")], offsets),
        counts,
    )
