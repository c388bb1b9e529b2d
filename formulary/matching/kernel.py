"""Per-tile scoring kernel: multiply two size-bounded blocks of vectors and select the matching pairs.

Spark determines which vectors are compared (see `formulary.matching.tiles`). Scoring them here as a
single matrix product avoids materializing rejected pairs as rows.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa

from formulary.functions.vectors import SCORE_SCALE
from formulary.scaling.components import local_connected_components

# Cost of one scatter-add relative to one element of a dense matrix product.
DENSE_SPEEDUP = 200
# Prune a tile only if that eliminates at least this many pairs and at least this fraction of its pairs.
MIN_PRUNED_PAIRS = 50_000
MIN_PRUNED_FRACTION = 0.3
TILE_KEY = ("branch", "cell", "left_block", "right_block")


@dataclass(frozen=True)
class Block:
    """Sparse vectors in coordinate (COO) format, with per-vector attributes in ``columns``."""

    size: int
    rows: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    columns: dict[str, np.ndarray]

    def has(self, term: int) -> np.ndarray:
        """Return a boolean mask of the vectors that contain ``term``."""
        return np.bincount(self.rows[self.terms == term], minlength=self.size) > 0

    def only(self, mask: np.ndarray) -> "Block":
        """Return the vectors selected by a boolean mask."""
        keep = mask[self.rows]
        new_rows = np.cumsum(mask) - 1
        columns = {name: values[mask] for name, values in self.columns.items()}
        return Block(
            int(mask.sum()),
            new_rows[self.rows[keep]],
            self.terms[keep],
            self.weights[keep],
            columns,
        )

    def unweighted(self) -> "Block":
        """Return a copy with every weight set to 1."""
        return replace(self, weights=np.ones(len(self.terms)))


@dataclass(frozen=True)
class Tile:
    """Two blocks of vectors to compare within one cell.

    A pair appears in the cell of every term it shares. To avoid duplicates, only the cell of the first
    shared term *owns* the pair and may emit it. A negative cell sorts before every term and owns all its pairs.
    """

    cell: int
    left: Block
    right: Block


PairSelector = Callable[[Tile], tuple[np.ndarray, ...]]


def dot_products(left: Block, right: Block) -> np.ndarray:
    """Compute pairwise dot products, using a dense matrix product for common terms and scatter-add for rare ones."""
    terms, left_column, left_counts = np.unique(
        left.terms, return_inverse=True, return_counts=True
    )
    right_column = terms.searchsorted(right.terms) % len(terms)
    is_shared = terms[right_column] == right.terms
    right_rows = right.rows[is_shared]
    right_column = right_column[is_shared]
    right_weights = right.weights[is_shared]
    n_pairs = left_counts * np.bincount(right_column, minlength=len(terms))
    is_dense = n_pairs * DENSE_SPEEDUP >= left.size * right.size
    dense_positions = np.cumsum(is_dense)

    def to_dense(
        size: int, rows: np.ndarray, columns: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        matrix = np.zeros((size, dense_positions[-1]))
        mask = is_dense[columns]
        matrix[rows[mask], dense_positions[columns[mask]] - 1] = weights[mask]
        return matrix

    scores = (
        to_dense(left.size, left.rows, left_column, left.weights)
        @ to_dense(right.size, right_rows, right_column, right_weights).T
    )
    sparse_entries = np.flatnonzero(~is_dense[right_column])
    if len(sparse_entries):
        match_counts = left_counts[right_column[sparse_entries]]
        offsets = np.cumsum(left_counts)[right_column[sparse_entries]] - np.cumsum(
            match_counts
        )
        left_entries = np.argsort(left_column)[
            np.repeat(offsets, match_counts) + np.arange(match_counts.sum())
        ]
        right_entries = np.repeat(sparse_entries, match_counts)
        flat_indices = left.rows[left_entries] * right.size + right_rows[right_entries]
        np.add.at(
            scores.reshape(-1),
            flat_indices,
            left.weights[left_entries] * right_weights[right_entries],
        )
    return scores


def owned_subtiles(tile: Tile) -> Iterator[Tile]:
    """Yield subtiles that together cover every pair the tile owns.

    Variants of the same formula co-occur in many cells. When a large fraction of a tile's pairs share an
    earlier term, another cell owns them, so they are pruned before scoring.
    """
    left, right = tile.left, tile.right
    earlier_terms = left.terms[left.terms < tile.cell]
    if left.size * right.size >= MIN_PRUNED_PAIRS and len(earlier_terms):
        terms, counts = np.unique(earlier_terms, return_counts=True)
        left_mask, right_mask = (
            block.has(terms[counts.argmax()]) for block in (left, right)
        )
        if left_mask.sum() * right_mask.sum() >= max(
            MIN_PRUNED_PAIRS, MIN_PRUNED_FRACTION * left.size * right.size
        ):
            yield from owned_subtiles(Tile(tile.cell, left.only(~left_mask), right))
            yield from owned_subtiles(
                Tile(tile.cell, left.only(left_mask), right.only(~right_mask))
            )
            return
    if left.size and right.size:
        yield tile


def owned_scores(tile: Tile) -> np.ndarray:
    """Return the tile's score matrix, with negative scores for pairs it does not own."""
    left = replace(
        tile.left,
        weights=np.where(tile.left.terms < tile.cell, -2.0, tile.left.weights),
    )
    right = replace(
        tile.right,
        weights=np.where(tile.right.terms < tile.cell, 1.0, tile.right.weights),
    )
    return dot_products(left, right)


def pairs_above(tile: Tile, floor: float) -> tuple[np.ndarray, ...]:
    """Return every pair scoring at least ``floor``, with its score and number of shared terms."""
    scores = owned_scores(tile)
    is_match = scores >= floor
    left, right = np.nonzero(is_match)
    n_shared = np.zeros(0)
    if len(left):
        left_mask = is_match.any(axis=1)
        right_mask = is_match.any(axis=0)
        overlaps = dot_products(
            tile.left.only(left_mask).unweighted(),
            tile.right.only(right_mask).unweighted(),
        )
        n_shared = overlaps[is_match[left_mask][:, right_mask]]
    return left, right, scores[is_match], n_shared.astype(np.int32)


def spanning_links(tile: Tile, floor: float) -> tuple[np.ndarray, ...]:
    """Return at most one edge per row, preserving the connected components of the pairs scoring at least ``floor``."""
    left, right = np.nonzero(owned_scores(tile) >= floor)
    if len(left) <= tile.left.size + tile.right.size:
        return left, right
    components = local_connected_components(
        tile.left.size + tile.right.size, left, right + tile.left.size
    )
    left = np.flatnonzero(np.bincount(left))
    right = np.flatnonzero(np.bincount(right))
    left_roots = components[right + tile.left.size]
    right_representatives = np.zeros(tile.left.size, dtype=np.int64)
    right_representatives[left_roots] = right
    return np.concatenate([left_roots, left]), np.concatenate(
        [right, right_representatives[components[left]]]
    )


def best_eligible(tile: Tile, n: int, max_score: float) -> tuple[np.ndarray, ...]:
    """Return the top ``n`` eligible matches in the tile for each left row, breaking ties by row order."""
    scores = owned_scores(tile)
    left_columns = tile.left.columns
    right_columns = tile.right.columns
    above_threshold = scores > left_columns["floor"][:, None]
    left = np.flatnonzero(above_threshold.any(axis=1))
    right = np.flatnonzero(above_threshold.any(axis=0))
    if not len(left):
        return left, right, np.zeros(0)
    scores = scores[np.ix_(left, right)]
    above_threshold = above_threshold[np.ix_(left, right)]
    is_eligible = (
        above_threshold
        & (scores < max_score)
        & (left_columns["brand"][left, None] != right_columns["brand"][right])
        & (left_columns["price"][left, None] > right_columns["price"][right])
    )
    quantized_scores = np.where(is_eligible, np.floor(scores * SCORE_SCALE + 0.5), -1.0)
    rows, matches = np.arange(len(left)), []
    for _ in range(n):
        best = quantized_scores.argmax(axis=1)
        has_match = quantized_scores[rows, best] >= 0
        matches.append((rows[has_match], best[has_match]))
        quantized_scores[rows, best] = -1.0
    rows, best = map(np.concatenate, zip(*matches))
    return left[rows], right[best], scores[rows, best]


def select_from_tiles(
    batches: Iterator[pa.RecordBatch],
    select: PairSelector,
    names: list[str],
    one_sided: bool,
) -> Iterator[pa.RecordBatch]:
    """Apply ``select`` to every tile in a partition. The partition must be sorted by tile, side and id."""
    for batch, boundaries in _iter_complete_tiles(batches):
        matches = []
        for tile in _tiles(batch, boundaries, one_sided):
            left, right, *metrics = select(tile)
            matches.append(
                (
                    tile.left.columns["place"][left],
                    tile.right.columns["place"][right],
                    *metrics,
                )
            )
        if matches:
            left, right, *metrics = map(np.concatenate, zip(*matches))
            for chunk in np.array_split(np.arange(len(left)), len(left) // 50_000 + 1):
                ids = [batch["id"].take(left[chunk]), batch["id"].take(right[chunk])]
                yield pa.record_batch(
                    [*ids, *(metric[chunk] for metric in metrics)], names=names
                )


def _iter_complete_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield each batch with the boundaries of its complete tiles, carrying the last tile over to the next batch."""
    remainder = None
    for batch in batches:
        batch = batch if remainder is None else pa.concat_batches([remainder, batch])
        key_changed = np.any(
            [np.diff(batch[name].to_numpy()) != 0 for name in TILE_KEY], axis=0
        )
        boundaries = np.concatenate([[0], np.flatnonzero(key_changed) + 1])
        yield batch, boundaries
        remainder = batch.slice(boundaries[-1])
    if remainder is not None:
        yield remainder, np.array([0, len(remainder)])


def _tiles(
    batch: pa.RecordBatch, boundaries: np.ndarray, one_sided: bool
) -> Iterator[Tile]:
    lengths = batch["terms"].value_lengths().to_numpy()
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    rows = np.repeat(np.arange(len(batch)), lengths)
    terms = batch["terms"].flatten().to_numpy()
    weights = batch["weights"].flatten().to_numpy()
    _, cell, left_block, right_block, is_right = (
        _encode_for_comparison(batch[name]) for name in (*TILE_KEY, "is_right")
    )
    attributes = batch.drop_columns([*TILE_KEY, "is_right", "id", "terms", "weights"])
    columns = {"place": np.arange(len(batch))} | {
        name: _encode_for_comparison(attributes[name])
        for name in attributes.schema.names
    }

    def slice_block(start: int, stop: int) -> Block:
        entries = slice(offsets[start], offsets[stop])
        block_columns = {name: values[start:stop] for name, values in columns.items()}
        return Block(
            stop - start,
            rows[entries] - start,
            terms[entries],
            weights[entries],
            block_columns,
        )

    for start, stop in pairwise(boundaries.tolist()):
        right_start = stop - int(is_right[start:stop].sum())
        is_diagonal = one_sided and left_block[start] == right_block[start]
        yield from owned_subtiles(
            Tile(
                cell[start],
                slice_block(start, right_start),
                slice_block(start if is_diagonal else right_start, stop),
            )
        )


def _encode_for_comparison(values: pa.Array) -> np.ndarray:
    """Convert to NumPy, dictionary-encoding strings for null-safe equality and leaving numbers unchanged."""
    if pa.types.is_string(values.type) or pa.types.is_large_string(values.type):
        values = values.dictionary_encode(null_encoding="encode").indices
    return values.to_numpy(zero_copy_only=False)
