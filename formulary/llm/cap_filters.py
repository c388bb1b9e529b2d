"""Locality-sensitive filters for unit vectors, built from random product codes.

Each filter is a direction, and a vector matches it if it lies in the spherical cap around it. A product
code has a small codebook of directions per block of coordinates, and each combination of one direction per
block defines a filter. There can therefore be far more filters than vectors, while a vector's matches are
still enumerated in time nearly linear in their number (Becker, Ducas, Gama and Laarhoven, "New
Directions in Nearest Neighbor Searching with Applications to Lattice Sieving", SODA 2016).
"""

import math
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

import numpy as np

from formulary.llm.arrays import concat_ranges

# Expected fraction of a vector's filters that also contain an unrelated vector.
RANDOM_COLLISION_RATE = 1 / 32
MAX_BLOCK_DIRECTIONS = 512
MIN_BLOCK_WIDTH = 16
_TRIAL_CODES = 4
_TRIAL_PAIRS = 2000


@dataclass(frozen=True)
class CapFilters:
    """``n_codes`` product codes, each in its own random basis. Workers rebuild them from the seed to avoid transfer."""

    n_blocks: int
    block_width: int
    block_directions: int
    cap_height: float
    n_codes: int
    seed: int

    @classmethod
    def designed(
        cls, n_vectors: int, dimension: int, min_cosine: float, recall: float, seed: int
    ) -> Self:
        """Build filters in which two vectors with similarity ``min_cosine`` collide with probability ``recall``.

        A vector matches about one filter per code, and the caps shrink as ``n_vectors`` grows. The number of
        codes is calibrated on random pairs; the random bases make the estimate valid for any data.
        """
        n_filters = max(n_vectors, 2) / RANDOM_COLLISION_RATE
        n_blocks = max(math.ceil(math.log(n_filters, MAX_BLOCK_DIRECTIONS)), 2)
        block_width = max(math.ceil(dimension / n_blocks), MIN_BLOCK_WIDTH)
        block_directions = math.ceil(n_filters ** (1 / n_blocks))
        height = _cap_height(
            n_blocks * block_width, float(block_directions) ** -n_blocks
        )
        trial = cls(n_blocks, block_width, block_directions, height, _TRIAL_CODES, seed)
        miss_rate = 1 - trial._meeting_rate(min_cosine)
        return replace(
            trial, n_codes=math.ceil(math.log(1 - recall) / math.log(miss_rate))
        )

    def passed(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """List-decode unit vectors and return the row index and filter id of every match."""
        rotation, codes = self.frames
        rotated = unit_vectors.astype(np.float32) @ rotation[: unit_vectors.shape[1]]
        matches = []
        for code_index, (coordinates, directions) in enumerate(codes):
            scores = [
                rotated[:, columns] @ codebook.T
                for columns, codebook in zip(coordinates, directions)
            ]
            rows, filter_ids = self._decoded(scores)
            matches.append((rows, filter_ids * self.n_codes + code_index))
        rows, filter_ids = zip(*matches)
        return np.concatenate(rows), np.concatenate(filter_ids)

    @cached_property
    def frames(self) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        """The shared rotation matrix, and each code's per-block rotated coordinate indices and directions."""
        rng = np.random.default_rng(self.seed)
        width = self.n_blocks * self.block_width
        rotation = np.linalg.qr(rng.standard_normal((width, width)))[0].astype(
            np.float32
        )
        codes = []
        for _ in range(self.n_codes):
            directions = normalize_rows(
                rng.standard_normal(
                    (self.n_blocks, self.block_directions, self.block_width)
                )
            )
            coordinates = rng.permutation(width).reshape(self.n_blocks, -1)
            codes.append(
                (
                    coordinates,
                    (directions / math.sqrt(self.n_blocks)).astype(np.float32),
                )
            )
        return rotation, codes

    def _decoded(self, scores: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Enumerate matching filters block by block, pruning prefixes that can no longer reach ``cap_height``."""
        max_scores = [block_scores.max(axis=1) for block_scores in scores]
        max_loss = sum(max_scores) - self.cap_height
        rows = np.flatnonzero(max_loss >= 0)
        max_loss = max_loss[rows]
        prefix_rows, filter_ids, slack = (
            np.arange(len(rows)),
            np.zeros(len(rows), np.int64),
            max_loss,
        )
        for block_scores, block_max in zip(scores, max_scores):
            losses = block_max[rows, None] - block_scores[rows]
            candidate_rows, candidates = np.nonzero(losses <= max_loss[:, None])
            offsets = np.searchsorted(candidate_rows, np.arange(len(rows) + 1))
            n_candidates = np.diff(offsets)[prefix_rows]
            selected = candidates[concat_ranges(offsets[prefix_rows], n_candidates)]
            prefix_rows, filter_ids, slack = (
                np.repeat(arr, n_candidates) for arr in (prefix_rows, filter_ids, slack)
            )
            filter_ids, slack = (
                filter_ids * self.block_directions + selected,
                slack - losses[prefix_rows, selected],
            )
            prefix_rows, filter_ids, slack = (
                arr[slack >= 0] for arr in (prefix_rows, filter_ids, slack)
            )
        return rows[prefix_rows], filter_ids

    def _meeting_rate(self, cosine: float) -> float:
        """Estimate the per-code collision probability of two vectors with the given cosine similarity."""
        shape = 2, _TRIAL_PAIRS, self.n_blocks * self.block_width
        first, noise = normalize_rows(
            np.random.default_rng([self.seed, 1]).standard_normal(shape)
        )
        orthogonal = normalize_rows(
            noise - first * np.sum(first * noise, axis=1, keepdims=True)
        )
        second = cosine * first + math.sqrt(1 - cosine**2) * orthogonal
        shared_filters = set(zip(*self.passed(first))) & set(zip(*self.passed(second)))
        n_collisions = len(
            {(row, filter_id % self.n_codes) for row, filter_id in shared_filters}
        )
        return max(n_collisions, 1) / (_TRIAL_PAIRS * self.n_codes + 1)


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise finite, non-zero vectors, avoiding intermediate overflow and underflow."""
    scaled = vectors / np.abs(vectors).max(axis=-1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=-1, keepdims=True)


def _cap_height(dimension: int, area_fraction: float) -> float:
    """Return the cosine threshold at which a spherical cap covers ``area_fraction`` of the sphere."""
    heights = np.linspace(1, -1, 20_001)
    cumulative_area = np.cumsum((1 - heights**2) ** ((dimension - 3) / 2))
    return float(
        heights[np.searchsorted(cumulative_area, area_fraction * cumulative_area[-1])]
    )
