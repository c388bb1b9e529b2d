"""Per-task kernel for one panel: keep its queries in memory and score its candidates block by block.

A query's score threshold (``floor``) rises as matches are found. Partial scores are first accumulated
over the terms where the product of the two suffix norms (see `formulary.matching.cells`) is close to that
threshold. Full scores are computed only for the few pairs that the remaining terms could push above it.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from formulary.functions.vectors import SCORE_SCALE
from formulary.matching.cells import SCORE_TOLERANCE

BLOCK_WEIGHTS = 2_000_000
# Queries are processed in chunks that fill at most this many cells of the accumulator matrix.
MAX_CELLS = 2_000_000
# A query's threshold is seeded from about this many candidates with the highest weights for its terms.
N_SEEDS = 48
PAIRS_PER_BATCH = 50_000


def best_of_panel(
    batches: Iterator[pa.RecordBatch], n: int, max_score: float, leeway: float
) -> Iterator[pa.RecordBatch]:
    """Yield a panel's top pairs. Queries must come first. Ties go to the smaller id, regardless of candidate order."""
    for _, pairs in _iter_top_pairs(batches, n, max_score, leeway, both_ways=False):
        yield from pairs.to_batches(PAIRS_PER_BATCH)


def best_both_ways(
    batches: Iterator[pa.RecordBatch], n: int, max_score: float, leeway: float
) -> Iterator[pa.RecordBatch]:
    """Like `best_of_panel`, but also yield each candidate's top queries, flagged with ``is_reversed``.

    In reversed pairs, the candidate is the ``left_id``. Any finite price is eligible, so a vector with an
    infinite price is never returned as a match.
    """
    for is_reversed, pairs in _iter_top_pairs(
        batches, n, max_score, leeway, both_ways=True
    ):
        yield from pairs.append_column(
            "is_reversed", pa.repeat(is_reversed, len(pairs))
        ).to_batches(PAIRS_PER_BATCH)


def _iter_top_pairs(
    batches: Iterator[pa.RecordBatch],
    n: int,
    max_score: float,
    leeway: float,
    both_ways: bool,
) -> Iterator[tuple[bool, pa.Table]]:
    """Yield ``(is_reversed, pairs)`` for each candidate block if ``both_ways`` is set, and finally for the queries."""
    ranking = queries = None
    side_batches = (
        batch.filter(pc.equal(batch["is_right"], side))
        for batch in batches
        for side in (False, True)
    )
    for group_index, (is_right, group) in enumerate(
        groupby(filter(len, side_batches), lambda batch: batch["is_right"][0].as_py())
    ):
        if not is_right:
            if group_index:
                raise ValueError(
                    "the queries of a panel must come before its candidates"
                )
            queries = pa.concat_batches([*group])
            ranking = _TopNRanking(
                _without_price_limit(queries) if both_ways else queries, n, max_score
            )
        elif ranking:
            for block in _coalesce_batches(group):
                for candidates in _eligible_candidates(block):
                    ranking.meet(candidates, leeway)
                if both_ways:
                    yield True, _rank_candidates(
                        _without_price_limit(block), queries, n, max_score, leeway
                    )
    if ranking:
        yield False, ranking.pairs()


def _rank_candidates(
    queries: pa.RecordBatch,
    held: pa.RecordBatch,
    n: int,
    max_score: float,
    leeway: float,
) -> pa.Table:
    ranking = _TopNRanking(queries, n, max_score)
    for start, stop in _split_by_cost(held["terms"].value_lengths().to_numpy()):
        for candidates in _eligible_candidates(held[start:stop]):
            ranking.meet(candidates, leeway)
    return ranking.pairs()


def _without_price_limit(vectors: pa.RecordBatch) -> pa.RecordBatch:
    return vectors.drop_columns("price").append_column(
        "price", pa.repeat(np.inf, len(vectors))
    )


def _eligible_candidates(vectors: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield one batch of the vectors with a finite price, or nothing if there are none."""
    is_eligible = pc.less(vectors["price"], np.inf)
    if is_eligible.true_count:
        yield (
            vectors
            if is_eligible.true_count == len(vectors)
            else vectors.filter(is_eligible)
        )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if (
            sum(len(buffered["terms"].flatten()) for buffered in buffer)
            >= BLOCK_WEIGHTS
        ):
            block, buffer = pa.concat_batches(buffer), []
            yield block
    if buffer:
        yield pa.concat_batches(buffer)


def _split_by_cost(costs: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return the bounds of consecutive chunks, each costing less than `MAX_CELLS` excluding its last item."""
    boundaries = np.flatnonzero(np.diff((np.cumsum(costs) - costs) // MAX_CELLS)) + 1
    return pairwise([0, *boundaries.tolist(), len(costs)])


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def _suffix_norm_bounds(
    weights: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return upper bounds on the suffix norm at each weight, including and excluding that weight."""
    cum_squares = np.concatenate([[0], np.cumsum(weights**2)])
    end_totals = np.repeat(
        cum_squares[np.cumsum(lengths)] + SCORE_TOLERANCE * lengths, lengths
    )
    return np.sqrt(end_totals - cum_squares[:-1]), np.sqrt(end_totals - cum_squares[1:])


class _QueryWeights(NamedTuple):
    """Query weights in coordinate format, sorted by row. ``rests`` holds the residual norm after each weight."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    rests: np.ndarray


class _SparseVectors:
    """Sparse vectors whose weights are stored contiguously in a CSR-like layout."""

    def __init__(self, batch: pa.RecordBatch, known_brands: pa.Array):
        self.terms = batch["terms"].flatten()
        self.weights = batch["weights"].flatten().to_numpy()
        self.size = len(batch)
        self.lengths = batch["terms"].value_lengths().to_numpy().astype(np.int64)
        self.starts = np.concatenate([[0], np.cumsum(self.lengths)])
        self.brands = (
            pc.index_in(batch["brand"], known_brands, skip_nulls=False)
            .fill_null(-1)
            .to_numpy()
        )
        self.prices = batch["price"].to_numpy(zero_copy_only=False)


class _PostingLists:
    """A block's inverted index: one posting list per column, sorted by descending impact (at most about 1)."""

    def __init__(
        self, block: "_Block", impacts: np.ndarray, residual_norms: np.ndarray
    ):
        keys = block.columns - impacts / 4
        order = np.argsort(keys)
        self.keys = keys[order]
        self.weights = block.weights[order]
        self.rests = residual_norms[order]
        self.rows = np.repeat(np.arange(block.size, dtype=np.int32), block.lengths)[
            order
        ]
        self.lengths = np.bincount(block.columns)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def depths(self, columns: np.ndarray, min_impacts: np.ndarray) -> np.ndarray:
        """Count the postings in each column's list that have at least the given impact."""
        return (
            self.keys.searchsorted(
                columns - np.minimum(min_impacts, 2) / 4, side="right"
            )
            - self.starts[columns]
        )


class _Block(_SparseVectors):
    """A block of candidates, with dictionary-encoded terms in ``columns`` and id sort ranks in ``places``."""

    def __init__(
        self, batch: pa.RecordBatch, known_brands: pa.Array, id_ranks: np.ndarray
    ):
        super().__init__(batch, known_brands)
        encoded = self.terms.dictionary_encode()
        self.places = id_ranks
        self.known_terms = encoded.dictionary
        self.columns = encoded.indices.to_numpy()
        self.width = max(self.size, len(self.known_terms))
        # Scratch buffer, reset to zero after every use.
        self._matrix = np.zeros(MAX_CELLS + self.width)

    def sums(
        self,
        query: _QueryWeights,
        postings: _PostingLists,
        depths: np.ndarray,
        thresholds: np.ndarray,
        leeway: float,
    ):
        """Sum partial scores over posting list prefixes. Return pairs that may reach their threshold, with duplicates."""
        posting_idx = _concat_ranges(postings.starts[query.columns], depths)
        cells = np.repeat(query.rows * self.width, depths) + postings.rows[posting_idx]
        np.add.at(
            self._matrix,
            cells,
            np.repeat(query.values, depths) * postings.weights[posting_idx],
        )
        partial_scores = self._matrix[cells]
        self._matrix[cells] = 0
        hits = np.flatnonzero(
            partial_scores
            >= np.repeat((1 - leeway) * thresholds - SCORE_TOLERANCE, depths)
        )
        weight_idx = np.repeat(
            np.arange(len(depths)),
            np.diff(hits.searchsorted(np.cumsum(depths)), prepend=0),
        )
        hits = hits[
            partial_scores[hits]
            + query.rests[weight_idx] * postings.rests[posting_idx[hits]]
            >= thresholds[weight_idx]
        ]
        return *np.divmod(cells[hits], self.width), partial_scores[hits]

    def scores(
        self, query: _QueryWeights, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Compute the full scores of the given pairs."""
        cells = query.rows * self.width + query.columns
        self._matrix[cells] = query.values
        scores = np.zeros(len(left))
        all_lengths = self.lengths[right]
        for start, stop in _split_by_cost(4 * all_lengths):
            lengths = all_lengths[start:stop]
            weight_idx = _concat_ranges(self.starts[right[start:stop]], lengths)
            query_weights = self._matrix[
                np.repeat(left[start:stop] * self.width, lengths)
                + self.columns[weight_idx]
            ]
            scores[start:stop] = np.add.reduceat(
                query_weights * self.weights[weight_idx], np.cumsum(lengths) - lengths
            )
        self._matrix[cells] = 0
        return scores


class _TopNRanking(_SparseVectors):
    """Running top-n candidates per query: their ``scores`` and their indices (``places``) into ``right_ids``."""

    def __init__(self, batch: pa.RecordBatch, n: int, max_score: float):
        self.n = n
        self.max_score = max_score
        self.ids = batch["id"]
        self.known_brands = batch["brand"].unique()
        super().__init__(batch, self.known_brands)
        self.floors = batch["floor"].to_numpy().copy()
        self.scores, self.places = np.full((self.size, n), -1.0), np.zeros(
            (self.size, n), dtype=np.int64
        )
        self.right_ids = self.ids[:0]

    def meet(self, candidates: pa.RecordBatch, leeway: float) -> None:
        """Score a block of candidates and update each query's top n."""
        is_first_block = not len(self.right_ids)
        block = _Block(candidates, self.known_brands, self._admit(candidates["id"]))
        columns = pc.index_in(self.terms, block.known_terms).fill_null(-1).to_numpy()
        suffix_norms, residual_norms = _suffix_norm_bounds(block.weights, block.lengths)
        if is_first_block:
            postings = _PostingLists(block, block.weights, residual_norms)
            for row_offset, query, _ in self._slabs(columns):
                seed_counts = np.diff(
                    (np.cumsum(query.values**2) * N_SEEDS).astype(np.int64), prepend=0
                )
                self._try(
                    block,
                    postings,
                    row_offset,
                    query,
                    np.minimum(seed_counts, postings.lengths[query.columns]),
                    leeway=1,
                )
            # The seeds are scored again below, so keep only the thresholds they produced.
            self.scores[:] = -1.0
        postings = _PostingLists(block, suffix_norms, residual_norms)
        for row_offset, query, query_suffix_norms in self._slabs(columns):
            depths = postings.depths(
                query.columns,
                leeway * self.floors[row_offset + query.rows] / query_suffix_norms,
            )
            self._try(block, postings, row_offset, query, depths, leeway)

    def pairs(self) -> pa.Table:
        """Return the current top pairs as ``(left_id, right_id, score)``."""
        is_match = self.scores > 0
        left = self.ids.take(np.nonzero(is_match)[0])
        right = self.right_ids.take(self.places[is_match])
        return pa.table(
            {"left_id": left, "right_id": right, "score": self.scores[is_match]}
        )

    def _admit(self, ids: pa.Array) -> np.ndarray:
        """Merge ``ids`` into the sorted ``right_ids``, evict ids no longer in a top n, and return the new ids' indices."""
        is_match = self.scores > 0
        retained, inverse = np.unique(self.places[is_match], return_inverse=True)
        merged_ids = pa.concat_arrays([self.right_ids.take(retained), ids])
        order = pc.array_sort_indices(merged_ids, null_placement="at_start").to_numpy()
        id_ranks = np.argsort(order)
        self.right_ids, self.places[is_match] = (
            merged_ids.take(order),
            id_ranks[inverse],
        )
        return id_ranks[len(retained) :]

    def _slabs(
        self, columns: np.ndarray
    ) -> Iterator[tuple[int, _QueryWeights, np.ndarray]]:
        """Yield each query chunk's row offset, its weights for terms shared with the block, and their suffix norms."""
        for start, stop in _split_by_cost(16 * self.lengths):
            span, lengths = (
                slice(self.starts[start], self.starts[stop]),
                self.lengths[start:stop],
            )
            rows, weights = (
                np.repeat(np.arange(stop - start), lengths),
                self.weights[span],
            )
            (suffix_norms, residual_norms), is_shared = _suffix_norm_bounds(
                weights, lengths
            ), (columns[span] >= 0) & (weights != 0)
            if is_shared.any():
                yield start, _QueryWeights(
                    *(
                        array[is_shared]
                        for array in (rows, columns[span], weights, residual_norms)
                    )
                ), suffix_norms[is_shared]

    def _try(
        self,
        block: _Block,
        postings: _PostingLists,
        row_offset: int,
        query: _QueryWeights,
        depths: np.ndarray,
        leeway: float,
    ):
        """Scan postings to ``depths`` and update the top n. Skipped ones add less than ``leeway`` times the threshold."""
        thresholds = self.floors[row_offset + query.rows]
        for start, stop in _split_by_cost(
            block.width + 4 * np.bincount(query.rows, depths)
        ):
            span = slice(*query.rows.searchsorted([start, stop]))
            chunk = _QueryWeights(
                query.rows[span] - start, *(array[span] for array in query[1:])
            )
            left, right, partial_scores = block.sums(
                chunk, postings, depths[span], thresholds[span], leeway
            )
            query_rows = left + row_offset + start
            is_eligible = (self.brands[query_rows] != block.brands[right]) & (
                self.prices[query_rows] > block.prices[right]
            )
            pair_idx = np.flatnonzero(is_eligible)
            pair_idx = pair_idx[
                np.unique(
                    left[pair_idx] * block.width + right[pair_idx], return_index=True
                )[1]
            ]
            scores = (
                block.scores(chunk, left[pair_idx], right[pair_idx])
                if leeway
                else partial_scores[pair_idx]
            )
            in_range = (scores > self.floors[query_rows[pair_idx]]) & (
                scores < self.max_score
            )
            if in_range.any():
                self._keep(
                    query_rows[pair_idx[in_range]],
                    block.places[right[pair_idx[in_range]]],
                    scores[in_range],
                )

    def _keep(self, rows: np.ndarray, id_ranks: np.ndarray, scores: np.ndarray) -> None:
        updated_rows = np.unique(rows)
        rows = np.concatenate([rows, np.repeat(updated_rows, self.n)])
        id_ranks = np.concatenate([id_ranks, self.places[updated_rows].ravel()])
        scores = np.concatenate([scores, self.scores[updated_rows].ravel()])
        order = np.lexsort([id_ranks, -np.floor(scores * SCORE_SCALE + 0.5), rows])
        top_idx = order[
            rows[order].searchsorted(updated_rows)[:, None] + np.arange(self.n)
        ]
        self.places[updated_rows], self.scores[updated_rows] = (
            id_ranks[top_idx],
            scores[top_idx],
        )
        self.floors[updated_rows] = np.maximum(
            self.floors[updated_rows], scores[top_idx[:, -1]] - SCORE_TOLERANCE
        )


def _prunable_weight_mask(
    rows: np.ndarray, squares: np.ndarray, lengths: np.ndarray, budgets: np.ndarray
) -> np.ndarray:
    """Mark the weights with the longest posting lists for their magnitude, while their squares fit each row's budget."""
    order = np.argsort(rows + (squares / lengths) ** 0.25 / 2)
    cum_squares = np.concatenate([[0], np.cumsum(squares[order])])
    start_totals = cum_squares[rows.searchsorted(np.arange(len(budgets)))]
    is_prunable = np.zeros(len(rows), dtype=bool)
    is_prunable[order] = (
        cum_squares[1:] + SCORE_TOLERANCE < (start_totals + budgets)[rows]
    )
    return is_prunable
