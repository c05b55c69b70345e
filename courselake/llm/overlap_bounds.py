"""Prune, in linear time, the text clusters that cannot match any other cluster.

Texts that share boilerplate collide in MinHash buckets without being duplicates. A text can reach
similarity t with another cluster only if at least a fraction t of its shingles occurs outside its
own cluster, which can be counted without pairwise comparisons. The shorter text of a pair needs a
fraction of 2t / (1 + t), so two *fringe* clusters, which fall between these bounds, never match.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselake.llm.arrays import (
    iter_byte_batches,
    pack_by_bucket,
    run_start_mask,
    unpack_entries,
)
from courselake.llm.bag_minhash import expand_occurrences, build_shingle_bags
from courselake.operators.frames import union_by_name
from courselake.storage.scratch import materialize, temporary

# A shingle with the minimum and maximum ids of the clusters that contain it in one batch.
_SHINGLE_RANGE_DTYPE = np.dtype(
    [("shingle", "<u8"), ("least", "<i8"), ("greatest", "<i8")]
)
_SHINGLE_RANGES_PER_BUCKET = 2**20
_ROUNDING_TOLERANCE = 1e-9


def find_candidate_clusters(
    texts: DataFrame, max_shingles: int, shingle_words: int, threshold: float
) -> DataFrame:
    """Return each cluster, as ``node``, that may contain a text similar to one in another cluster.

    ``max_shingles`` is an upper bound on the total shingles in ``texts`` (node, text). There are no
    false negatives. Two clusters flagged ``is_fringe`` never match each other.

    Shingles shared by clusters within a batch are counted map-side, and each batch emits a shingle
    only once, so boilerplate does not skew the buckets.
    """
    num_buckets = max_shingles // _SHINGLE_RANGES_PER_BUCKET + 1

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_byte_batches(batch["text"]):
                counts, ranges = _count_overlap_within_batch(batch[rows], shingle_words)
                packed = pa.table(
                    pack_by_bucket(ranges, ranges["shingle"], num_buckets)
                )
                yield from pa.concat_tables(
                    [counts, packed], promote_options="default"
                ).to_batches()

    schema = "node long, size long, nearby long, bucket long, entries binary"
    with temporary(texts.mapInArrow(scan_batches, schema)) as scanned:
        ranges = scanned.select("bucket", "entries").dropna().groupBy("bucket")
        cross_batch = ranges.applyInArrow(
            _count_overlap_across_batches, "node long, elsewhere long"
        )
        counts = union_by_name(
            [scanned.select("node", "size", "nearby").dropna(), cross_batch]
        )
        upper_bound = F.expr(
            "(max(nearby) + zeroifnull(sum(elsewhere))) / greatest(min(size), 1) AS most"
        )
        candidates = (
            counts.groupBy("node").agg(upper_bound).filter(F.col("most") >= threshold)
        )
        is_fringe = (
            F.col("most") < 2 * threshold / (1 + threshold) - _ROUNDING_TOLERANCE
        )
        return materialize(candidates.select("node", is_fringe.alias("is_fringe")))


def _count_overlap_within_batch(
    batch: pa.RecordBatch, shingle_words: int
) -> tuple[pa.Table, np.ndarray]:
    """Return each text's cross-cluster overlap in the batch (``nearby``) and the shingle ranges."""
    bags = build_shingle_bags(batch["text"].to_pylist(), shingle_words)
    nodes = batch["node"].to_numpy()
    text_indices = np.repeat(np.arange(len(nodes)), bags.sizes)
    ranges, inverse = _merge_shingle_ranges(
        expand_occurrences(bags), nodes[text_indices], nodes[text_indices]
    )
    is_shared = (ranges["least"] < ranges["greatest"])[inverse]
    shared_counts = np.bincount(text_indices[is_shared], minlength=len(nodes))
    return (
        pa.table({"node": nodes, "size": bags.sizes, "nearby": shared_counts}),
        ranges,
    )


def _count_overlap_across_batches(bucket: pa.Table) -> pa.Table:
    """Count each cluster's shingles that are exclusive to it in a batch but shared ``elsewhere``."""
    ranges = unpack_entries(bucket["entries"], _SHINGLE_RANGE_DTYPE)
    merged, inverse = _merge_shingle_ranges(
        ranges["shingle"], ranges["least"], ranges["greatest"]
    )
    is_shared = (merged["least"] < merged["greatest"])[inverse]
    cross_batch = ranges[is_shared & (ranges["least"] == ranges["greatest"])]
    pairs = pa.table(
        {"node": cross_batch["least"].copy(), "shingle": cross_batch["shingle"].copy()}
    )
    counts = pairs.group_by("node", use_threads=False).aggregate(
        [("shingle", "count_distinct")]
    )
    return counts.rename_columns({"shingle_count_distinct": "elsewhere"})


def _merge_shingle_ranges(
    shingles: np.ndarray, min_ids: np.ndarray, max_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one cluster id range per distinct shingle, and each input's index into those ranges."""
    order = np.argsort(shingles)
    is_run_start = run_start_mask(shingles[order])
    run_starts = np.flatnonzero(is_run_start)
    merged = np.empty(len(run_starts), _SHINGLE_RANGE_DTYPE)
    merged["shingle"] = shingles[order[run_starts]]
    merged["least"] = np.minimum.reduceat(min_ids[order], run_starts)
    merged["greatest"] = np.maximum.reduceat(max_ids[order], run_starts)
    inverse = np.empty_like(order)
    inverse[order] = np.cumsum(is_run_start) - 1
    return merged, inverse
