"""Cluster near-duplicate documents using BagMinHash LSH banding and exact multiset overlap.

1. Compute each text's fingerprint and band keys in one scan, and collapse exact duplicates.
2. Merge buckets with the same minimum id into a *neighbourhood*, so a text that collides with the
   same candidates in twenty bands is fetched only once.
3. Verify each neighbourhood in *cells* of bounded size. A cell emits a spanning forest of its
   similarity graph rather than every matching pair.
4. Hash-partition a neighbourhood that exceeds one cell into cells twice, which connects a group of
   close duplicates of any size in linear time. Its *centre*, the text with the most collisions, is
   replicated to the cells, which does the same for duplicates that match only their original.
5. Use an exact bound to prune clusters that share only boilerplate and pairs that share only a
   template. Verify the remaining pairs tile by tile, so no candidate edge is missed.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courselake.llm.arrays import iter_byte_batches, counts_to_offsets
from courselake.llm.bag_minhash import (
    compute_band_keys,
    expand_occurrences,
    build_shingle_bags,
    compute_signatures,
)
from courselake.llm.overlap_bounds import find_candidate_clusters
from courselake.llm.scratch import eager_shuffle_cleanup
from courselake.operators.components import connected_components
from courselake.operators.dedup import keep_first
from courselake.operators.frames import union_by_name
from courselake.operators.skew import (
    skew_aware_join,
    get_shuffle_partitions,
    with_group_totals,
)
from courselake.storage.scratch import materialize, materialize_with_metrics, release

# Minimum task load per text, in shingles. This bounds the number of texts in a tile.
_MIN_LOAD = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Two texts match if the weighted Jaccard similarity of their shingles (``shingle_words``
    normalized words each) is at least ``threshold``. With the default bands, a pair at 0.8 becomes
    a candidate with probability 0.99995. ``cell_shingles`` bounds task memory, and ``cell_texts``
    bounds the runtime of a cell whose texts are all dissimilar. Neither affects the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    rows_per_band: int = 5
    cell_shingles: int = 400_000
    cell_texts: int = 128


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per ``doc_id`` with ``class_id``, the minimum id in its connected component.

    A text shorter than a shingle counts as one shingle. Texts without words match only if they are
    identical, with null treated as empty. Rows that share an id are one document, which can match
    on any of its texts. Rows with a null id are omitted. Other columns are ignored.
    """
    ids = docs.select(F.col("doc_id").cast("long")).dropna().distinct()
    clusters = ids.join(_cluster_linked_docs(docs, similarity), "doc_id", "left")
    return clusters.select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the minimum id in each cluster from :func:`cluster_near_duplicates`.

    Ties on id are broken by the text that sorts first. All rows with a null id are kept. All
    columns pass through.
    """
    duplicates = _cluster_linked_docs(docs, similarity).filter("doc_id <> class_id")
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    representatives = rows.filter("doc_id IS NOT NULL").join(
        duplicates, "doc_id", "left_anti"
    )
    deduplicated = keep_first(representatives, ["doc_id"], ["row.text"])
    return deduplicated.union(rows.filter("doc_id IS NULL")).select("row.*")


def _cluster_linked_docs(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the ``class_id`` of each document that matches another document."""
    texts = docs.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    )
    with eager_shuffle_cleanup(docs.sparkSession):
        sketches = materialize(_compute_sketches(texts, similarity))
        canonical_id_agg = {"original": F.min("doc_id")}
        with_canonical_id = materialize(
            with_group_totals(
                sketches, ["fingerprint"], canonical_id_agg, spread_by=["doc_id"]
            )
        )
        members, metrics = materialize_with_metrics(
            _build_neighbourhoods(
                with_canonical_id.filter("doc_id = original"), similarity
            ),
            crowded=F.expr("sum(if(cells > 1, load, 0))"),
        )
        candidates = materialize(texts.join(members, "doc_id", "left_semi").distinct())

        exact_edges = with_canonical_id.selectExpr("original AS a", "doc_id AS b")
        near_edges = _links(_assign_cells(members), candidates, similarity)
        components = connected_components(union_by_name([exact_edges, near_edges]))
        if metrics["crowded"]:
            oversized = _add_component_ids(members.filter("cells > 1"), components)
            member_texts = (
                oversized.select("doc_id", "node").distinct().join(candidates, "doc_id")
            )
            candidate_clusters = find_candidate_clusters(
                member_texts,
                metrics["crowded"],
                similarity.shingle_words,
                similarity.threshold,
            )
            unresolved = skew_aware_join(
                oversized, candidate_clusters, ["node"], spread_by=["doc_id"]
            )
            tiles = _build_remaining_tiles(materialize(unresolved), similarity)
            components = _merge_components(
                _links(tiles, candidates, similarity), components
            )

        cluster_id_agg = {"class_id": F.min("node")}
        clusters = with_group_totals(
            components, ["component"], cluster_id_agg, spread_by=["node"]
        )
        clusters = materialize(clusters.selectExpr("node AS doc_id", "class_id"))
        release(sketches, with_canonical_id, members, candidates)
    return clusters


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    bands = similarity.bands
    num_hashes = similarity.bands * similarity.rows_per_band

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_byte_batches(
                batch["text"], limit=2**20, row_bytes=8 * num_hashes
            ):
                batch_texts = batch["text"][rows].to_pylist()
                bags = build_shingle_bags(batch_texts, similarity.shingle_words)
                has_words = bags.sizes > 0
                keys = compute_band_keys(compute_signatures(bags, num_hashes), bands)[
                    has_words
                ].ravel()
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows],
                        "fingerprint": [
                            xxhash.xxh3_128_digest(text) for text in batch_texts
                        ],
                        "load": np.maximum(bags.sizes, _MIN_LOAD),
                        "buckets": pa.ListArray.from_arrays(
                            counts_to_offsets(has_words * bands), keys
                        ),
                    }
                )

    schema = "doc_id long, fingerprint binary, load long, buckets array<long>"
    return texts.mapInArrow(sketch_batches, schema)


def _build_neighbourhoods(
    sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each ``pivot``'s neighbourhood members, with its ``centre`` and ``cells`` count."""
    banded = sketches.select("doc_id", "load", F.explode("buckets").alias("bucket"))
    shared_buckets = materialize(
        banded.groupBy("bucket")
        .agg(
            *map(
                F.expr,
                ["min(doc_id) AS pivot", "max(doc_id) AS last", "count(*) AS size"],
            )
        )
        .filter("pivot < last")
        .drop("last")
    )
    collisions = skew_aware_join(
        banded, shared_buckets, ["bucket"], spread_by=["doc_id"]
    )
    per_pivot = collisions.groupBy("pivot", "doc_id", "load").agg(
        F.sum("size").alias("partners")
    )
    collision_count = F.sum("partners").over(Window.partitionBy("doc_id"))
    members = materialize(per_pivot.withColumn("partners", collision_count))
    release(shared_buckets)
    cells_needed = (
        F.sum("load") / similarity.cell_shingles,
        F.count("*") / similarity.cell_texts,
    )
    aggregations = {
        "cells": F.ceil(F.greatest(*cells_needed)),
        "centre": F.max_by("doc_id", F.struct("partners", "doc_id")),
    }
    return with_group_totals(members, ["pivot"], aggregations, spread_by=["doc_id"])


def _assign_hash_bucket(num_buckets: Column, salt: Column) -> Column:
    return F.pmod(F.xxhash64("pivot", "doc_id", salt), num_buckets)


def _assign_cells(members: DataFrame) -> DataFrame:
    salted = members.withColumn(
        "deal", F.explode(F.expr("sequence(1, least(cells, 2))"))
    )
    cell_id = F.xxhash64(
        "pivot", "deal", _assign_hash_bucket(F.col("cells"), F.col("deal"))
    )
    assigned = salted.withColumn("cell", cell_id)
    centres = assigned.filter("cells > 1 AND deal = 1").selectExpr(
        "centre AS doc_id", "cell"
    )
    with_centres = union_by_name(
        [assigned.select("doc_id", "cell"), centres.distinct()]
    )
    return with_centres.withColumn("node", F.col("doc_id"))


def _add_component_ids(members: DataFrame, components: DataFrame) -> DataFrame:
    """Add each member's current component id as ``node``, defaulting to its ``doc_id``."""
    component_ids = components.toDF("doc_id", "node")
    labelled = members.join(component_ids, "doc_id", "left")
    return materialize(labelled.withColumn("node", F.coalesce("node", "doc_id")))


def _build_remaining_tiles(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build cells that cover every pair in a neighbourhood that could still match.

    Members are hashed into three kinds of strips, in this order: ``fringe``, ``outer``, and
    ``inner`` (the largest non-fringe cluster). A tile pairs any two strips that are not both fringe
    or both inner. Strip width targets one tile per partition, within the cell size limits.
    """
    clusters = members.groupBy("pivot", "node", "is_fringe").agg(
        F.sum("load").alias("load")
    )
    loads = clusters.groupBy("pivot").agg(
        F.expr("max_by(node, (load, node)) FILTER (WHERE NOT is_fringe) AS largest"),
        F.expr("sum(if(is_fringe, load, 0)) AS fringe"),
        F.expr("sum(if(is_fringe, 0, load)) - max(if(is_fringe, 0, load)) AS outer"),
        F.expr("max(if(is_fringe, 0, load)) AS inner"),
    )
    kinds = "fringe", "outer", "inner"
    fringe, outer, inner, strip, other = map(F.col, (*kinds, "strip", "other"))
    non_inner = fringe + outer
    total = fringe + outer + inner
    num_partitions = get_shuffle_partitions(members)
    target_width = F.sqrt(
        outer / num_partitions * total + fringe / num_partitions * inner
    )
    min_width = F.lit(similarity.cell_texts * _MIN_LOAD)
    max_width = F.lit(similarity.cell_shingles)
    width = F.least(F.greatest(target_width, min_width), max_width)
    strip_counts = loads.filter((inner > 0) & (non_inner > 0)).withColumns(
        {kind: F.ceil(F.col(kind) / width) for kind in kinds}
    )

    rows = skew_aware_join(members, strip_counts, ["pivot"], spread_by=["doc_id"])
    is_fringe = F.col("is_fringe")
    is_inner = F.col("node") == F.col("largest")
    strip_id = (
        F.when(is_fringe, _assign_hash_bucket(fringe, F.lit(0)))
        .when(is_inner, non_inner + _assign_hash_bucket(inner, F.lit(0)))
        .otherwise(fringe + _assign_hash_bucket(outer, F.lit(0)))
    )
    start = F.when(is_fringe, fringe).otherwise(0)
    end = F.when(is_inner, non_inner).otherwise(total)
    other_strip_ids = F.explode(F.sequence(start, end - 1))
    paired = rows.withColumn("strip", strip_id).withColumn("other", other_strip_ids)
    tile_id = F.xxhash64("pivot", F.least(strip, other), F.greatest(strip, other))
    return paired.filter(strip != other).select("doc_id", "node", tile_id.alias("cell"))


def _merge_components(edges: DataFrame, components: DataFrame) -> DataFrame:
    """Merge the components that are connected by ``edges``."""
    merged = connected_components(edges)
    id_mapping = merged.toDF("component", "merged")
    relabelled = skew_aware_join(
        components, id_mapping, ["component"], "left", spread_by=["node"]
    )
    relabelled = relabelled.selectExpr(
        "node", "coalesce(merged, component) AS component"
    )
    return materialize(relabelled.union(merged).distinct())


def _links(
    cells: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the edges (a, b) of a spanning forest of each cell's similarity graph."""

    def find_cell_edges(cell: pa.Table) -> pa.Table:
        bags = build_shingle_bags(cell["text"].to_pylist(), similarity.shingle_words)
        nodes = cell["node"].to_numpy()
        edges = find_spanning_edges(
            expand_occurrences(bags), bags.sizes, nodes, similarity.threshold
        )
        a, b = np.array(list(edges), np.int64).reshape(-1, 2).T.copy()
        return pa.table({"a": a, "b": b})

    with_texts = skew_aware_join(cells, texts, ["doc_id"], spread_by=["cell"]).select(
        "cell", "node", "text"
    )
    return with_texts.groupBy("cell").applyInArrow(find_cell_edges, "a long, b long")


def find_spanning_edges(
    elements: np.ndarray, sizes: np.ndarray, nodes: np.ndarray, threshold: float
) -> Iterator[tuple[int, int]]:
    """Yield spanning forest edges between nodes whose sets have Jaccard similarity >= ``threshold``.

    The sets are concatenated in ``elements``; several may belong to one node. The search builds
    one tree at a time and compares each set only with unvisited sets.
    """
    _, codes, counts = np.unique(elements, return_inverse=True, return_counts=True)
    sets = [
        chunk[counts[chunk] > 1]
        for chunk in np.split(codes, counts_to_offsets(sizes)[1:-1])
    ]
    num_shared = np.array([len(chunk) for chunk in sets])
    # Prune sets whose overlap with all other sets combined is too small for any match.
    unvisited = np.flatnonzero(
        (num_shared > 0) & (num_shared / np.maximum(sizes, 1) >= threshold)
    )
    unvisited_codes = np.concatenate([codes[:0], *(sets[index] for index in unvisited)])
    in_current = np.zeros(len(counts), np.int32)
    frontier, new_nodes = [], nodes[:0]
    while len(unvisited):
        if not frontier and not len(new_nodes):
            new_nodes = nodes[unvisited[:1]]
        if len(new_nodes):
            keep_mask = ~np.isin(nodes[unvisited], new_nodes)
            frontier.extend(unvisited[~keep_mask])
            unvisited_codes = unvisited_codes[
                np.repeat(keep_mask, num_shared[unvisited])
            ]
            unvisited, new_nodes = unvisited[keep_mask], nodes[:0]
            continue
        current = frontier.pop()
        in_current[sets[current]] = 1
        overlap = np.add.reduceat(
            in_current[unvisited_codes], counts_to_offsets(num_shared[unvisited])[:-1]
        )
        in_current[sets[current]] = 0
        is_similar = (
            overlap / (sizes[unvisited] + sizes[current] - overlap) >= threshold
        )
        new_nodes = np.unique(nodes[unvisited[is_similar]])
        yield from ((nodes[current], node) for node in new_nodes)
