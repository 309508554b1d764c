"""Pivot permutation signatures for vectors (Amato and Savino, 2008), and search parameter tuning."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

_SCORES_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class SearchParams:
    """The number of inverted lists a query probes, and the fraction of each list that is reranked exactly."""

    probes: int
    rerank_share: float


@dataclass(frozen=True)
class Pivots:
    """Unit vectors used as reference points for the index.

    A vector's *signature* lists its ``prefix`` nearest pivots, and it is indexed under the first ``postings`` of them.
    """

    directions: np.ndarray
    prefix: int
    postings: int

    def nearest(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """Return the indices of each vector's ``count`` nearest pivots, nearest first."""
        batches = np.array_split(
            vectors, 1 + len(vectors) * len(self.directions) // _SCORES_PER_BATCH
        )
        pivot_orders = (
            np.argsort(-l2_normalize(batch) @ self.directions.T, axis=1)
            for batch in batches
        )
        return np.vstack([order[:, :count].astype(np.int16) for order in pivot_orders])

    def footrule(self, queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Compute Spearman's footrule between two sets of signatures. Missing pivots rank just after the prefix."""
        rank_weights = np.arange(self.prefix, 0, -1, dtype=np.uint8)
        query_weights = np.zeros((len(self.directions), len(queries)), np.uint8)
        query_weights[queries, np.arange(len(queries))[:, None]] = rank_weights
        overlap = np.zeros((len(candidates), len(queries)), np.uint16)
        for pivots, weight in zip(candidates.T, rank_weights):
            # np.minimum is twice as fast against a row as against a scalar.
            overlap += np.minimum(
                query_weights.take(pivots, axis=0), np.full(len(queries), weight)
            )
        return self.prefix * (self.prefix + 1) - 2 * overlap.T.astype(np.int32)

    def promise(
        self, queries: np.ndarray, candidates: np.ndarray, norms: np.ndarray
    ) -> np.ndarray:
        """Score candidates by how far their footrule distance is below that of unrelated vectors, times their norm.

        Candidates of equal norm are ordered by footrule distance; a larger norm means a larger inner product.
        Identical signatures always score above zero, so the norm still decides when all vectors share a direction.
        """
        expected_distance = (
            self.prefix
            * (self.prefix + 1)
            * (1 - (2 * self.prefix + 1) / (3 * len(self.directions)))
        )
        return (max(expected_distance, 1) - self.footrule(queries, candidates)) * norms

    def shortlist(
        self, queries: np.ndarray, candidates: np.ndarray, norms: np.ndarray, count: int
    ) -> np.ndarray:
        """Return a mask of each query's top ``count`` candidates by approximate score, including ties at the cutoff."""
        cutoff_idx = max(len(candidates) - count, 0)
        masks = []
        for batch in np.array_split(
            queries, 1 + len(queries) * len(candidates) // _SCORES_PER_BATCH
        ):
            scores = np.ascontiguousarray(self.promise(batch, candidates, norms))
            masks.append(
                scores >= np.partition(scores, cutoff_idx, axis=1)[:, [cutoff_idx]]
            )
        return np.vstack(masks)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale non-zero vectors to unit norm, avoiding intermediate overflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def l2_norms(vectors: np.ndarray) -> np.ndarray:
    return (vectors * l2_normalize(vectors)).sum(axis=1)


def choose_pivots(sample: np.ndarray, count: int, prefix: int, postings: int) -> Pivots:
    """Select the first ``count`` distinct directions in a random sample as pivots."""
    directions = l2_normalize(sample)
    directions = directions[
        np.sort(np.unique(directions, axis=0, return_index=True)[1])[:count]
    ]
    prefix = min(prefix, len(directions))
    return Pivots(directions, prefix, min(postings, prefix))


def tune_search_params(
    pivots: Pivots,
    sample: np.ndarray,
    trial_queries: np.ndarray,
    true_neighbours: list[np.ndarray],
    recall: float,
) -> SearchParams:
    """Find the cheapest search parameters that reach the target ``recall`` on the trial queries.

    ``true_neighbours`` holds the exact neighbours of each trial query. A neighbour's rank within an inverted list is
    estimated from the sample. The miss budget is split evenly between unprobed lists and footrule shortlisting.
    """
    signatures = pivots.nearest(sample, pivots.prefix)
    norms = l2_norms(sample)
    rows_by_pivot = (
        np.argsort(signatures[:, : pivots.postings], axis=None) // pivots.postings
    )
    sizes = np.bincount(
        signatures[:, : pivots.postings].ravel(), minlength=len(pivots.directions)
    )
    inverted_lists = np.split(rows_by_pivot, np.cumsum(sizes))
    pivot_orders = pivots.nearest(trial_queries, len(pivots.directions))
    probe_ranks, rerank_fractions = [], []
    for order, sample_scores, neighbours in zip(
        pivot_orders,
        pivots.promise(pivot_orders[:, : pivots.prefix], signatures, norms),
        true_neighbours,
    ):
        neighbour_signatures = pivots.nearest(neighbours, pivots.prefix)
        (neighbour_scores,) = pivots.promise(
            order[None, : pivots.prefix], neighbour_signatures, l2_norms(neighbours)
        )
        probe_ranks.extend(
            np.argsort(order)[neighbour_signatures[:, : pivots.postings]]
        )
        for assigned_pivots, score in zip(
            neighbour_signatures[:, : pivots.postings], neighbour_scores
        ):
            rerank_fractions.append(
                [
                    (
                        np.mean(sample_scores[inverted_lists[pivot]] > score)
                        if sizes[pivot]
                        else 1
                    )
                    for pivot in assigned_pivots
                ]
            )
    stage_recall = (1 + recall) / 2
    probes = math.ceil(np.quantile(np.min(probe_ranks, axis=1), stage_recall)) + 1
    min_fractions = np.where(
        np.less(probe_ranks, probes), rerank_fractions, np.inf
    ).min(axis=1)
    return SearchParams(
        probes,
        float(np.quantile(min_fractions[np.isfinite(min_fractions)], stage_recall)),
    )


def rerank(
    queries: np.ndarray, vectors: np.ndarray, candidate_mask: np.ndarray, count: int
) -> list[np.ndarray]:
    """Select each query's top ``count`` vectors by exact inner product, among those in ``candidate_mask``.

    Returns the query row index, vector row index and inner product of each pair. Ties are broken by the earlier row.
    Every product is summed in the same order, so identical vectors get exactly the same score.
    """
    results = []
    for query_idx, (query, mask) in enumerate(zip(queries, candidate_mask)):
        rows = np.flatnonzero(mask)
        scores = np.einsum("ij,j->i", vectors.take(rows, axis=0), query)
        top_indices = np.argsort(-scores, kind="stable")[:count]
        results.append(
            (
                np.full(len(top_indices), query_idx),
                rows[top_indices],
                scores[top_indices],
            )
        )
    return [np.concatenate(column) for column in zip(*results)]
