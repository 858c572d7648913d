"""Approximate nearest neighbour search by cosine, using balanced posting lists (Chen et al., 2021).

Vectors are assigned to posting lists of roughly equal size, and boundary vectors are replicated
across adjacent lists. Only the centroids are held in memory, in a graph. A query searches the graph
and probes the lists whose centroid distance is within a pruning ratio of the nearest centroid's.
The ratio is calibrated to the data by measuring recall against brute-force search.
"""

import bisect
import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationqc.functions.literals import create_literal_df
from stationqc.llm import arrays
from stationqc.llm.batches import Batches, map_batches, map_groups, stored
from stationqc.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    paired_dot_products,
)
from stationqc.llm.sampling import bounded_sample

NEIGHBOURS_SCHEMA = "query_id long, rank int, vec_id long, score double"

_CANDIDATES_SCHEMA = "query_id long, vec_id long, score double"
_PRUNING_RATIOS = (*(1 + 0.01 * 1.08**step for step in range(120)), math.inf)
_ROW_BATCH_SIZE = 1024
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class PostingIndex:
    """Materialized posting lists with their sizes, centroid graph, pruning ratio and recall."""

    postings: DataFrame
    sizes: np.ndarray
    graph: CentroidGraph | None
    ratio: float = math.inf
    recall: float = 1.0


def build_index(
    df: DataFrame,
    *,
    k: int = 5,
    recall: float = 0.97,
    replicas: int = 4,
    closure: float = 1.25,
    max_lists: int = 8192,
    sample_size: int = 65_536,
    test_queries: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> PostingIndex:
    """Index all valid vectors, calibrated to reach the target `recall` for top-`k` searches.

    Centroids are fitted on `sample_size` vectors, and recall is measured for `test_queries` sampled
    vectors against all rows. Each vector is assigned to at most `replicas` lists, whose centroids
    are at most `closure` times as far away as its nearest centroid.

    A vector is excluded if it has no id, is null or zero, has a null or non-finite component, or
    does not have the most common dimension. Duplicate rows appear once in search results. Other
    columns are ignored, and empty input produces an empty index.
    """
    vectors = _select_valid_vectors(df, id_col, vector_col)
    dim_counts = vectors.groupBy(F.size("vector").alias("length")).count()
    modal_dim = dim_counts.orderBy(F.desc("count"), "length").first()
    if modal_dim is None:
        empty_df = create_literal_df(df.sparkSession, [], _postings_schema(vectors))
        return PostingIndex(empty_df, np.zeros(0), None)
    vectors = vectors.filter(F.size("vector") == modal_dim["length"])
    _, sample = _sample_vectors(vectors, sample_size, seed=0)
    n_lists = min(math.isqrt(modal_dim["count"]), max_lists, len(sample))
    graph = CentroidGraph(fit_balanced_centroids(_l2_normalize(sample), n_lists))

    def build_postings(batches: Batches):
        for batch in _split_by_row_count(batches):
            rows, list_ids = _assign_posting_lists(
                graph, _l2_normalize(_to_scaled_matrix(batch)), replicas, closure
            )
            yield list_ids, batch["vec_id"].take(rows), batch["vector"].take(rows)

    postings = stored(map_batches(vectors, build_postings, _postings_schema(vectors)))
    index = PostingIndex(postings, _count_rows_per_list(postings, n_lists), graph)
    query_sample = _sample_vectors(vectors, test_queries, seed=1)
    return _calibrate_index(index, vectors, *query_sample, k, recall)


def search_index(
    index: PostingIndex,
    queries: DataFrame,
    k: int = 5,
    *,
    tile_rows: int = 4096,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each valid query's approximate top `k`: `query_id`, `rank`, `vec_id` and `score`.

    The score is the cosine similarity of the original vectors in double precision, with ties broken
    by the smaller id. A row with the query's own id is never returned; if fewer than `k` others
    exist, all are returned. Each list is compared with its queries in tiles of about `tile_rows`
    rows per side, so a list skewed by duplicate vectors is split across tasks and fully searched.
    """
    spark = queries.sparkSession
    graph = index.graph
    sizes = index.sizes
    ratio = index.ratio
    if graph is None:
        return create_literal_df(spark, [], NEIGHBOURS_SCHEMA)

    def build_probes(batches: Batches):
        for batch in _split_by_row_count(batches):
            rows, list_ids = np.nonzero(
                _select_probe_lists(
                    graph, sizes, _l2_normalize(_to_scaled_matrix(batch)), ratio, k
                )
            )
            for chunk in np.array_split(np.arange(len(rows)), len(rows) // 2**14 + 1):
                yield list_ids[chunk], batch["vec_id"].take(rows[chunk]), batch[
                    "vector"
                ].take(rows[chunk])

    valid_queries = _select_valid_vectors(queries, id_col, vector_col)
    valid_queries = valid_queries.filter(F.size("vector") == graph.centroids.shape[1])
    probes = stored(
        map_batches(valid_queries, build_probes, _postings_schema(valid_queries))
    )
    tile_counts = {
        "list": np.arange(len(sizes)),
        "pages": -(-sizes // tile_rows),
        "blocks": -(-_count_rows_per_list(probes, len(sizes)) // tile_rows),
    }
    tiles = F.broadcast(
        spark.createDataFrame(pa.table(tile_counts)).filter("pages > 0 and blocks > 0")
    )

    def assign_tiles(df: DataFrame, salt_col: str, explode_col: str) -> DataFrame:
        salted = df.join(tiles, "list").withColumn(
            salt_col, F.pmod(F.xxhash64("vec_id"), salt_col)
        )
        replicated = salted.withColumn(
            explode_col, F.explode(F.sequence(F.lit(0), F.col(explode_col) - 1))
        )
        return replicated.withColumn("asks", F.lit(salt_col == "blocks"))

    def search_tile(tile: pa.RecordBatch):
        is_query = tile["asks"].to_numpy(zero_copy_only=False)
        ids = tile["vec_id"].to_numpy()
        matrix = _to_scaled_matrix(tile)
        return _exact_top_k(
            ids[is_query], matrix[is_query], ids[~is_query], matrix[~is_query], k
        )

    tiled_df = assign_tiles(index.postings, "pages", "blocks").unionByName(
        assign_tiles(probes, "blocks", "pages")
    )
    return _rank_candidates(
        map_groups(
            tiled_df, ["list", "pages", "blocks"], search_tile, _CANDIDATES_SCHEMA
        ),
        k,
    )


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Select valid ids and vectors. Float vectors are upcast to double only inside tasks."""
    ((_, dtype),) = df.select(df[vector_col]).dtypes
    vector = df[vector_col].cast(dtype if dtype == "array<float>" else "array<double>")
    is_valid = F.forall(vector, lambda x: F.abs(x) < math.inf) & F.exists(
        vector, lambda x: x != 0
    )
    valid_df = df.filter(df[id_col].isNotNull() & is_valid)
    return valid_df.select(
        df[id_col].cast("long").alias("vec_id"), vector.alias("vector")
    )


def _postings_schema(vectors: DataFrame) -> str:
    return f"list long, vec_id long, vector {dict(vectors.dtypes)['vector']}"


def _sample_vectors(
    vectors: DataFrame, size: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    sample = bounded_sample(vectors, "vec_id", size, seed).toArrow()
    if not sample.num_rows:
        sample = vectors.orderBy("vec_id").limit(size).toArrow()
    (batch,) = sample.combine_chunks().to_batches()
    return batch["vec_id"].to_numpy(), _to_scaled_matrix(batch)


def _calibrate_index(
    index: PostingIndex,
    vectors: DataFrame,
    ids: np.ndarray,
    queries: np.ndarray,
    k: int,
    target_recall: float,
) -> PostingIndex:
    """Return the index with the smallest pruning ratio that reaches the target recall."""

    def brute_force_search(batches: Batches):
        for batch in batches:
            yield _exact_top_k(
                ids, queries, batch["vec_id"].to_numpy(), _to_scaled_matrix(batch), k
            )

    ground_truth = _rank_candidates(
        map_batches(vectors, brute_force_search, _CANDIDATES_SCHEMA), k
    )
    neighbour_lists = index.postings.join(F.broadcast(ground_truth), "vec_id").select(
        "query_id", "rank", "list"
    )
    query_ids, ranks, list_ids = (
        column.to_numpy() for column in neighbour_lists.toArrow().columns
    )
    order = np.argsort(ids)
    rows = order[np.searchsorted(ids[order], query_ids)]
    neighbour_keys = rows * (k + 1) + ranks

    @functools.cache
    def compute_recall(ratio: float) -> float:
        is_probed = _select_probe_lists(
            index.graph, index.sizes, _l2_normalize(queries), ratio, k
        )[rows, list_ids]
        return (
            len(set(neighbour_keys[is_probed])) / len(set(neighbour_keys))
            if len(neighbour_keys)
            else 1.0
        )

    ratio = _PRUNING_RATIOS[
        bisect.bisect_left(
            _PRUNING_RATIOS,
            target_recall,
            hi=len(_PRUNING_RATIOS) - 1,
            key=compute_recall,
        )
    ]
    return replace(index, ratio=ratio, recall=compute_recall(ratio))


def _assign_posting_lists(
    graph: CentroidGraph, unit_vectors: np.ndarray, replicas: int, closure: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and posting list id of every replica.

    A replica is skipped if its centroid is closer to an already selected centroid than to the
    vector, because queries tend to probe those two lists together.
    """
    nodes, distances = graph.nearest(unit_vectors)
    selected = distances <= closure * distances[:, :1]
    selected[:, 0] = True
    for rank in range(1, nodes.shape[1]):
        selected[:, rank] &= selected[:, :rank].sum(axis=1) < replicas
        rows, prev_ranks = np.nonzero(selected[:, :rank] & selected[:, rank, None])
        centroids = graph.centroids
        centroid_distances = 1 - paired_dot_products(
            centroids, nodes[rows, prev_ranks], centroids, nodes[rows, rank]
        )
        selected[
            rows[centroid_distances <= distances[rows, rank] + _ROUNDING_TOLERANCE],
            rank,
        ] = False
    return np.nonzero(selected)[0], nodes[selected]


def _select_probe_lists(
    graph: CentroidGraph,
    sizes: np.ndarray,
    unit_vectors: np.ndarray,
    ratio: float,
    k: int,
) -> np.ndarray:
    """Return a mask of the lists that each query probes.

    The search radius covers all lists within the pruning ratio, and one with more than `k` rows.
    """
    nodes, distances = graph.nearest(unit_vectors)
    radii = ratio * np.maximum(distances[:, 0], _ROUNDING_TOLERANCE)
    min_radii = np.where(sizes[nodes] > k, distances, np.inf).min(axis=1)
    probe_mask = np.zeros((len(unit_vectors), len(sizes)), bool)
    probe_mask[
        graph.within(
            unit_vectors, nodes, np.maximum(radii, min_radii) + _ROUNDING_TOLERANCE
        )
    ] = True
    return probe_mask & (sizes > 0)


def _exact_top_k(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> list[np.ndarray]:
    """Return the query id, vector id and cosine similarity of each query's `k` nearest vectors."""
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    ids, vectors = _deduplicate_vectors(ids, vectors, k + 1)
    norms = np.linalg.norm(vectors, axis=1)
    query_norms = np.linalg.norm(queries, axis=1)
    for start in range(0, len(queries) if len(ids) else 0, 256):
        approx_scores = _l2_normalize(queries[start : start + 256]) @ vectors.T / norms
        approx_scores[query_ids[start : start + 256, None] == ids] = -np.inf
        kth_score = np.partition(approx_scores, -min(k, len(ids)), axis=1)[
            :, -min(k, len(ids)), None
        ]
        # Matmul rounding depends on position, so resolve near-ties with pairwise dot products.
        rows, columns = np.nonzero(
            (approx_scores >= kth_score - _ROUNDING_TOLERANCE)
            & (approx_scores > -np.inf)
        )
        rows += start
        scores = paired_dot_products(queries, rows, vectors, columns)
        scores /= query_norms[rows] * norms[columns]
        order = np.lexsort((ids[columns], -scores, rows))
        top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
        results.append((query_ids[rows[top_k]], ids[columns[top_k]], scores[top_k]))
    return [np.concatenate(column) for column in zip(*results)]


def _deduplicate_vectors(
    ids: np.ndarray, vectors: np.ndarray, max_copies: int
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate by id, then keep the `max_copies` smallest ids among identical vectors.

    Ties are broken by the smaller id, so the dropped vectors cannot affect the results.
    """
    ids, first_indices = np.unique(ids, return_index=True)
    offsets = np.arange(len(ids) + 1) * vectors.shape[1]
    codes = (
        arrays.binary_array(vectors[first_indices].ravel(), offsets)
        .dictionary_encode()
        .indices
    )
    order = np.argsort(codes.to_numpy(), kind="stable")
    codes = codes.to_numpy()[order]
    keep_indices = order[
        np.arange(len(ids)) - np.searchsorted(codes, codes) < max_copies
    ]
    return ids[keep_indices], vectors[first_indices[keep_indices]]


def _rank_candidates(candidates: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = candidates.withColumn("rank", F.dense_rank().over(rank_window))
    return (
        ranked.filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
        .distinct()
    )


def _count_rows_per_list(postings: DataFrame, n_lists: int) -> np.ndarray:
    counts = dict(postings.groupBy("list").agg(F.count_distinct("vec_id")).collect())
    return np.array([counts.get(list_id, 0) for list_id in range(n_lists)])


def _split_by_row_count(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch.slice(start, _ROW_BATCH_SIZE)
            for start in range(0, len(batch), _ROW_BATCH_SIZE)
        )


def _to_scaled_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Return the vectors as matrix rows, each scaled by a power of two.

    Scaling prevents overflow and leaves cosine similarities unchanged.
    """
    matrix = (
        batch["vector"].flatten().to_numpy().astype(np.float64).reshape(len(batch), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
