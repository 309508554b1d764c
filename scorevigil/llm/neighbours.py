"""Approximate nearest neighbour search by inner product, using a permutation index.

Each vector is indexed, with its signature, in the inverted lists of its nearest pivots. A query probes the lists
of its own nearest pivots. Their postings are ranked by footrule distance from the query's signature, and the top
candidates are reranked using the original vectors.

Both inputs have ``vec_id`` and ``embedding`` columns. Rows are dropped if the id is null, or if the vector is null,
zero, or has a null or non-finite component. Vectors of different dimensions have no inner product, so each dimension
is searched separately. Rows are deduplicated by id, keeping the greatest vector. Other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lit

from scorevigil.functions.sql import named_columns
from scorevigil.llm.corpus import bounded_sample
from scorevigil.llm.permutations import (
    SearchParams,
    Pivots,
    choose_pivots,
    l2_norms,
    tune_search_params,
    rerank,
)
from scorevigil.storage import snapshot, store

_NEIGHBOURS_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class IndexConfig:
    """Configuration for building and searching the index.

    Pivots are drawn from a sample of ``sample_size`` vectors. Their number is twice the square root of the total
    vector count, capped at ``max_pivots``. Exact neighbours are first computed by brute force for ``trial_queries``
    queries, and the search parameters are tuned so that they reach ``recall``. Only the sample, those queries and
    their neighbours are collected to the driver. Inverted lists are searched in cells of about ``cell_postings`` by
    ``cell_queries``: a hot pivot is split across many tasks, and small lists share a shard (the ``shelf`` column), to
    which each query or vector is shuffled only once.
    """

    recall: float = 0.96
    sample_size: int = 16_384
    trial_queries: int = 200
    max_pivots: int = 8192
    prefix: int = 96
    postings: int = 4
    cell_postings: int = 16_384
    cell_queries: int = 4096

    def __post_init__(self):
        if not 0 < self.recall <= 1:
            raise ValueError("recall must be above 0 and at most 1")
        if not (
            1 <= self.postings <= self.prefix < 2**8 and 1 <= self.max_pivots < 2**15
        ):
            raise ValueError(
                "postings must not exceed prefix, prefix must be below 256, and max_pivots below 32768"
            )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    count: int,
    config: IndexConfig = IndexConfig(),
) -> DataFrame:
    """Find up to ``count`` approximate nearest neighbours for each query, excluding the query's own id.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the inner product in double precision.
    Ties are broken by the smaller id. The result is empty if there are no valid vectors or queries.
    """
    return reduce(
        DataFrame.union,
        (
            _indexed_search(*pair, count, config)
            for pair in _split_by_dimension(vectors, queries)
        ),
    )


def _indexed_search(
    vectors: DataFrame, queries: DataFrame, count: int, config: IndexConfig
) -> DataFrame:
    trial_queries = bounded_sample(queries, "~vec_id", config.trial_queries).toArrow()
    exact_df = _brute_force_search(vectors, trial_queries, count)
    if exact_df.isEmpty():
        return exact_df
    sample = _to_matrix(bounded_sample(vectors, "vec_id", config.sample_size).toArrow())
    pivot_count = min(math.ceil(2 * math.sqrt(vectors.count())), config.max_pivots)
    pivots = choose_pivots(sample, pivot_count, config.prefix, config.postings)
    ground_truth = vectors.join(broadcast(exact_df), "vec_id").toArrow()
    trial_queries = trial_queries.filter(
        pc.is_in(trial_queries["vec_id"], ground_truth["query_id"])
    )
    true_neighbours = [
        _to_matrix(ground_truth.filter(pc.equal(ground_truth["query_id"], query_id)))
        for query_id in trial_queries["vec_id"]
    ]
    search_params = tune_search_params(
        pivots, sample, _to_matrix(trial_queries), true_neighbours, config.recall
    )

    postings_df = _assign_inverted_lists(vectors, partial(_route_vectors, pivots))
    sizes = np.zeros(len(pivots.directions), np.int64)
    for pivot, size in (
        postings_df.selectExpr("explode(files) AS pivot")
        .groupBy("pivot")
        .count()
        .collect()
    ):
        sizes[pivot] = size
    probes_df = _assign_inverted_lists(
        queries, partial(_route_queries, pivots, search_params.probes, sizes, count)
    )
    cells = _build_search_cells(postings_df, probes_df, sizes, config).groupBy(
        "shelf", "posting_slice", "query_slice"
    )

    def search(cell: pa.Table) -> pa.Table:
        return _search_cell(pivots, search_params, count, cell)

    return _rank_neighbours(cells.applyInArrow(search, _NEIGHBOURS_SCHEMA), count)


def measure_recall(
    neighbours_df: DataFrame,
    vectors: DataFrame,
    queries: DataFrame,
    count: int,
    max_queries: int = 500,
) -> float:
    """Estimate the recall of ``neighbours_df`` on random queries. Return 1 if they have no true neighbours.

    Up to ``max_queries`` queries per dimension are compared with every vector by brute force, in a single scan.
    """
    sampled_pairs = (
        (vectors_df, bounded_sample(queries_df, "vec_id", max_queries).toArrow())
        for vectors_df, queries_df in _split_by_dimension(vectors, queries)
    )
    exact_df = reduce(
        DataFrame.union, (_brute_force_search(*pair, count) for pair in sampled_pairs)
    )
    joined_df = exact_df.join(
        neighbours_df.selectExpr("query_id", "vec_id", "1 AS hit"),
        ["query_id", "vec_id"],
        "left",
    )
    return joined_df.selectExpr("coalesce(avg(coalesce(hit, 0)), 1)").first()[0]


def _brute_force_search(vectors: DataFrame, queries: pa.Table, count: int) -> DataFrame:
    """Compute the exact nearest neighbours for a small set of queries."""

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(queries):
                candidate_mask = np.broadcast_to(True, (len(queries), len(batch)))
                yield from _select_top_k(
                    queries, batch.sort_by("vec_id"), candidate_mask, count
                ).to_batches()

    return store(
        _rank_neighbours(vectors.mapInArrow(search_batches, _NEIGHBOURS_SCHEMA), count),
        "true-neighbours",
    )


def _split_by_dimension(
    vectors: DataFrame, queries: DataFrame
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the valid vectors and queries for each query dimension, or one empty pair if there are no queries."""
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < DOUBLE('inf'))"
    is_valid = f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x <> 0)"
    vectors, queries = (
        snapshot(
            df.filter(is_valid)
            .groupBy(*named_columns(vec_id="BIGINT(vec_id)"))
            .agg(*named_columns(embedding="max(embedding)"))
        )
        for df in (
            vectors.select("vec_id", "embedding"),
            queries.select("vec_id", "embedding"),
        )
    )
    for dimension in sorted(
        queries.selectExpr("collect_set(size(embedding))").first()[0]
    ) or [0]:
        yield vectors.filter(F.size("embedding") == dimension), queries.filter(
            F.size("embedding") == dimension
        )


def _to_matrix(
    table: pa.Table | pa.RecordBatch,
    column: str = "embedding",
    dtype: type = np.float64,
) -> np.ndarray:
    return (
        np.asarray(pc.list_flatten(table[column])).astype(dtype).reshape(len(table), -1)
    )


def _assign_inverted_lists(df: DataFrame, route_fn: partial) -> DataFrame:
    """Add each vector's ``signature`` and ``files``, the pivots whose inverted lists it is assigned to."""

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            routing_columns = [
                pa.array(list(values), pa.list_(pa.int16()))
                for values in route_fn(_to_matrix(batch))
            ]
            yield pa.record_batch(
                [*batch.columns, *routing_columns],
                [*batch.column_names, "signature", "files"],
            )

    routed_df = df.mapInArrow(
        route_batches,
        f"{df.schema.toDDL()}, signature array<smallint>, files array<smallint>",
    )
    return snapshot(routed_df)


def _route_vectors(
    pivots: Pivots, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    signatures = pivots.nearest(vectors, pivots.prefix)
    return signatures, signatures[:, : pivots.postings]


def _route_queries(
    pivots: Pivots, probes: int, sizes: np.ndarray, count: int, queries: np.ndarray
) -> tuple[np.ndarray, list]:
    """Return signatures and lists to probe, exceeding ``probes`` if needed to guarantee ``count`` other vectors."""
    pivot_orders = pivots.nearest(queries, len(pivots.directions))
    min_postings = pivots.postings * (count + 1)
    probed_lists = [
        order[: max(probes, np.searchsorted(np.cumsum(sizes[order]), min_postings) + 1)]
        for order in pivot_orders
    ]
    return pivot_orders[:, : pivots.prefix], probed_lists


def _assign_list_shards(sizes: np.ndarray, capacity: int) -> Iterator[int]:
    """Yield each inverted list's shard id. A shard exceeds ``capacity`` postings only if it holds a single list."""
    shard_id = shard_size = 0
    for size in sizes:
        shard_id, shard_size = (
            (shard_id, shard_size + size)
            if shard_size + size <= capacity
            else (shard_id + 1, size)
        )
        yield shard_id


def _build_search_cells(
    postings_df: DataFrame, probes_df: DataFrame, sizes: np.ndarray, config: IndexConfig
) -> DataFrame:
    """Hash-partition each shard's postings and queries into slices, with one cell per posting/query slice pair."""
    shard_expr = f"array({', '.join(map(str, _assign_list_shards(sizes, config.cell_postings)))})[pivot]"
    sharded_df = (
        postings_df.withColumn("is_query", lit(False))
        .union(probes_df.withColumn("is_query", lit(True)))
        .selectExpr(
            "*",
            f"explode(array_distinct(transform(files, pivot -> {shard_expr}))) AS shelf",
        )
        .withColumn("files", expr(f"filter(files, pivot -> {shard_expr} = shelf)"))
    )
    slice_counts_df = sharded_df.groupBy("shelf").agg(
        *named_columns(
            posting_slices=f"ceil(count_if(NOT is_query) / {config.cell_postings})",
            query_slices=f"ceil(count_if(is_query) / {config.cell_queries})",
        )
    )
    replicated_df = sharded_df.join(
        broadcast(slice_counts_df.filter("posting_slices > 0 AND query_slices > 0")),
        "shelf",
    ).selectExpr(
        "*",
        "pmod(xxhash64(vec_id), IF(is_query, query_slices, posting_slices)) AS own",
        "explode(sequence(0, IF(is_query, posting_slices, query_slices) - 1)) AS other",
    )
    return replicated_df.selectExpr(
        *sharded_df.columns,
        "IF(is_query, other, own) AS posting_slice",
        "IF(is_query, own, other) AS query_slice",
    )


def _search_cell(
    pivots: Pivots, search_params: SearchParams, count: int, cell: pa.Table
) -> pa.Table:
    queries = cell.filter(cell["is_query"])
    postings = cell.filter(pc.invert(cell["is_query"])).sort_by("vec_id")
    if not (len(queries) and len(postings)):
        return pa.table(
            {"query_id": np.int64([]), "vec_id": np.int64([]), "score": np.float64([])}
        )
    query_signatures, posting_signatures = (
        _to_matrix(table, "signature", np.intp) for table in (queries, postings)
    )
    norms = l2_norms(_to_matrix(postings))
    inverted_index = _build_inverted_index(postings)
    candidate_mask = np.zeros((len(queries), len(postings)), bool)
    for pivot, query_rows in _build_inverted_index(queries).items():
        if (posting_rows := inverted_index.get(pivot)) is not None:
            shortlist_size = (
                math.ceil(search_params.rerank_share * len(posting_rows)) + count + 1
            )
            query_idx, posting_idx = np.nonzero(
                pivots.shortlist(
                    query_signatures[query_rows],
                    posting_signatures[posting_rows],
                    norms[posting_rows],
                    shortlist_size,
                )
            )
            candidate_mask[query_rows[query_idx], posting_rows[posting_idx]] = True
    return _select_top_k(queries, postings, candidate_mask, count)


def _build_inverted_index(table: pa.Table) -> dict[int, np.ndarray]:
    """Map each pivot to the indices of the rows whose ``files`` contain it."""
    pivot_lists = table["files"].combine_chunks()
    pivots = np.asarray(pivot_lists.flatten())
    row_indices = np.asarray(pc.list_parent_indices(pivot_lists))
    unique_pivots, counts = np.unique(pivots, return_counts=True)
    return dict(
        zip(
            unique_pivots.tolist(),
            np.split(row_indices[np.argsort(pivots, kind="stable")], np.cumsum(counts)),
        )
    )


def _select_top_k(
    queries: pa.Table,
    postings: pa.Table | pa.RecordBatch,
    candidate_mask: np.ndarray,
    count: int,
) -> pa.Table:
    """Select each query's top ``count + 1`` candidates and drop self-matches, which the extra one allows for."""
    query_rows, posting_rows, scores = rerank(
        _to_matrix(queries), _to_matrix(postings), candidate_mask, count + 1
    )
    query_ids = np.asarray(queries["vec_id"])[query_rows]
    vec_ids = np.asarray(postings["vec_id"])[posting_rows]
    return pa.table({"query_id": query_ids, "vec_id": vec_ids, "score": scores}).filter(
        query_ids != vec_ids
    )


def _rank_neighbours(candidates_df: DataFrame, count: int) -> DataFrame:
    """Rank candidates across all cells. Duplicate pairs share a rank, and each task shuffles only its top rows."""
    rank_expr = (
        "dense_rank() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return (
        candidates_df.selectExpr("query_id", rank_expr, "vec_id", "score")
        .filter(f"rank <= {count}")
        .distinct()
    )
