"""Exact maximum inner product search.

Queries are hash-partitioned into blocks and the corpus into shards, both of bounded size. Each task
multiplies one block by one shard (a tile) and keeps only the top candidates per query. Candidate
lists are then merged by tree aggregation with bounded fan-in. Neither side is broadcast.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from courselake.llm.arrays import enumerate_groups, counts_to_offsets, run_start_mask
from courselake.operators.skew import get_shuffle_partitions

_SCORES_PER_BATCH = 2**21
_INT64_INFO = np.iinfo(np.int64)


def top_k_inner_products(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    exclude_same_id: bool = True,
    block_bytes: int = 2**24,
    fan_in: int = 16,
) -> DataFrame:
    """Return the top ``k`` matches per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. Ranks start at 1 and ties go to the
    smaller id. A query with fewer than ``k`` candidates returns all of them, or no rows if it has
    none. If both inputs hold integers, the score is an exact long that saturates on overflow;
    otherwise it is a double.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter
    vectors, including empty ones, are zero-padded. Rows are deduplicated by id, keeping the
    lexicographically smallest vector. Other columns are ignored.
    """
    input_types = (
        df.schema["embedding"].dataType.elementType for df in (queries, corpus)
    )
    score_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in input_types)
        else "double"
    )
    queries, corpus = _filter_valid_vectors(queries, score_type), _filter_valid_vectors(
        corpus, score_type
    )
    num_blocks = _estimate_num_partitions(queries, block_bytes)
    num_shards = max(
        _estimate_num_partitions(corpus, block_bytes),
        math.ceil(get_shuffle_partitions(corpus) / num_blocks),
    )

    def search(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_tile(query_block, shard, k, exclude_same_id)

    candidates = (
        _group_by_tile(
            queries,
            block=_hash_partition_id(num_blocks),
            shard=_explode_partition_ids(num_shards),
        )
        .cogroup(
            _group_by_tile(
                corpus,
                block=_explode_partition_ids(num_blocks),
                shard=_hash_partition_id(num_shards),
            )
        )
        .applyInArrow(
            search,
            f"query_id long, shard long, best array<struct<score {score_type}, order long>>",
        )
    )
    while num_shards > 1:
        merged_top_k = F.slice(
            F.sort_array(F.flatten(F.collect_list("best")), asc=False), 1, k
        )
        parent_shard = F.expr(f"shard div {fan_in}").alias("shard")
        candidates = candidates.groupBy("query_id", parent_shard).agg(
            merged_top_k.alias("best")
        )
        num_shards = math.ceil(num_shards / fan_in)
    return candidates.select("query_id", F.posexplode("best")).selectExpr(
        "query_id", "pos + 1 AS rank", "~col.order AS vec_id", "col.score AS score"
    )


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-null and all its components are finite numbers."""
    all_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return F.coalesce(all_finite, F.lit(False))


def _filter_valid_vectors(df: DataFrame, element_type: str) -> DataFrame:
    return df.filter(
        F.col("vec_id").isNotNull() & is_finite(F.col("embedding"))
    ).select(
        F.col("vec_id").cast("long"), F.col("embedding").cast(f"array<{element_type}>")
    )


def _estimate_num_partitions(df: DataFrame, block_bytes: int) -> int:
    row_count, max_dim = df.agg(F.count("*"), F.max(F.size("embedding"))).first()
    return max(1, math.ceil(8 * row_count * (1 + (max_dim or 0)) / block_bytes))


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions))


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_partitions - 1)))


def _group_by_tile(df: DataFrame, block: Column, shard: Column):
    tiled = df.select("vec_id", "embedding", block.alias("block"), shard.alias("shard"))
    return tiled.groupBy("block", "shard")


def _search_tile(
    query_block: pa.Table, shard: pa.Table, k: int, exclude_same_id: bool
) -> pa.Table:
    """Return each query's top (score, order) pairs in the shard; smaller ids get a higher order."""
    (query_ids, queries), (corpus_ids, vectors) = _to_matrix(query_block), _to_matrix(
        shard
    )
    dim = min(queries.shape[1], vectors.shape[1])
    score_dtype = queries.dtype
    queries, vectors = _cast_for_matmul(queries[:, :dim], vectors[:, :dim])

    counts = [np.zeros(0, np.int64)]
    scores = [np.zeros(0, score_dtype)]
    match_ids = [corpus_ids[:0]]
    batch_size = max(1, _SCORES_PER_BATCH // max(len(corpus_ids), 1))
    for start in range(0, len(query_ids) if len(corpus_ids) else 0, batch_size):
        products = queries[start : start + batch_size] @ vectors.T
        if products.dtype == object:
            products = products.clip(_INT64_INFO.min, _INT64_INFO.max)
        products = products.astype(score_dtype)
        top_indices = _top_k_indices(
            products, min(k + exclude_same_id, len(corpus_ids))
        )
        is_eligible = ~(
            exclude_same_id
            & (corpus_ids[top_indices] == query_ids[start : start + batch_size, None])
        )
        is_top_k = is_eligible & (np.cumsum(is_eligible, axis=1) <= k)
        counts.append(is_top_k.sum(axis=1))
        scores.append(np.take_along_axis(products, top_indices, axis=1)[is_top_k])
        match_ids.append(corpus_ids[top_indices][is_top_k])

    counts, scores, match_ids = map(np.concatenate, (counts, scores, match_ids))
    top_matches = pa.StructArray.from_arrays([scores, ~match_ids], ["score", "order"])
    return pa.table(
        {
            "query_id": query_ids[: len(counts)],
            "shard": query_block["shard"][: len(counts)],
            "best": pa.ListArray.from_arrays(counts_to_offsets(counts), top_matches),
        }
    )


def _to_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ids in ascending order and a matrix with their vectors as rows."""
    ids = table["vec_id"].to_numpy()
    dims = pc.list_value_length(table["embedding"]).to_numpy()
    components = pc.list_flatten(table["embedding"]).to_numpy()
    matrix = np.zeros((len(ids), dims.max(initial=0)), components.dtype)
    matrix[enumerate_groups(dims)] = components
    has_duplicates = len(np.unique(ids)) < len(ids)
    order = np.lexsort([*matrix.T[::-1], ids]) if has_duplicates else np.argsort(ids)
    order = order[run_start_mask(ids[order])]
    return ids[order], matrix[order]


def _cast_for_matmul(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Cast to float64 for speed, or to Python ints if integer sums could lose precision."""
    doubles = left.astype(np.float64), right.astype(np.float64)
    max_abs_sum = left.shape[1] * math.prod(
        np.abs(matrix).max(initial=0) for matrix in doubles
    )
    if left.dtype == np.float64 or max_abs_sum < 2**53:
        return doubles
    return left.astype(object), right.astype(object)


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return each row's top ``k`` column indices by descending score, without a full sort."""
    threshold = np.partition(scores, -k, axis=1)[:, -k, None]
    rows, columns = np.nonzero(scores >= threshold)
    ranked_columns = columns[np.lexsort([-columns, scores[rows, columns], -rows])[::-1]]
    row_starts = np.flatnonzero(run_start_mask(rows))
    return ranked_columns[row_starts[:, None] + np.arange(k)]
