"""Deduplicate passages across documents using relative Lempel-Ziv parsing.

Each document is split into reference blocks, which are indexed by the hashes of their word windows
(n-grams). The index yields routes, which link a document to the blocks of earlier documents that
may contain a long match, so the work is linear in corpus size rather than quadratic. The document
is then greedily factorized against these blocks, word by word, and factors of at least
``min_words`` words become its duplicate spans. Hashes only select candidate blocks; words are
removed only on an exact match.

The index is bucketed by each window's anchor: its phrase with the smallest hash, also known as a
minimizer. Adjacent windows usually share an anchor, so a repeated passage is detected in only a few
buckets, even as the number of buckets grows with the corpus.

The texts are shuffled once, by id. That shuffle is reused for both block extraction and parsing.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from courselake.llm.arrays import (
    BATCH_BYTES,
    iter_byte_batches,
    enumerate_groups,
    mix64,
    counts_to_offsets,
    pack_by_bucket,
    run_start_mask,
    unpack_entries,
    hash_windows,
    hash_words,
)
from courselake.llm.scratch import eager_shuffle_cleanup
from courselake.llm.words import PLAIN_BYTES, PLAIN_WORD
from courselake.operators.frames import union_by_name
from courselake.operators.skew import skew_aware_join, get_shuffle_partitions
from courselake.storage.scratch import materialize, release

_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, "
    "spans array<struct<first_word long, end_word long>>, text binary"
)
_ROUTES_SCHEMA = "doc_id long, block int, source_id long, source_block int"
# Index entry: a window's hash, and the document and block in which it starts.
_INDEX_ENTRY_DTYPE = np.dtype([("window", "<u8"), ("doc_id", "<i8"), ("block", "<i4")])
_TEXT_BYTES_PER_BUCKET = 2**23
_ENTRIES_PER_MERGE = 2**21
_ANCHOR_WORDS = 3
# At this sample size, an anchor at the hot threshold fills about a fifth of a bucket.
_SAMPLE_BYTES_PER_BUCKET = 2**12
_HOT_ANCHOR_WINDOWS = 2**7


def remove_repeated_passages(
    docs_df: DataFrame,
    min_words: int = 13,
    block_words: int = 256,
    index_passes: int = 1,
) -> DataFrame:
    """Remove passages of at least ``min_words`` plain words also found under a smaller ``doc_id``.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, ``spans`` (the removed
    ranges ``first_word`` to ``end_word``, zero-based, end-exclusive) and the remaining ``text``
    with its whitespace preserved. Passages are matched against the original input; repeats within
    a single document are kept.

    Two settings affect cost but not the result. ``block_words`` trades the number of routes against
    the amount of text sent for parsing. The index uses at least 10 bytes of shuffle disk per word;
    ``index_passes`` divides that footprint at the cost of one extra scan per pass.

    Null text stays null and has zero words. Rows with the same id are not deduplicated against each
    other. Rows with a null id are neither modified nor used as sources. Other columns are ignored.
    """
    texts_df = docs_df.select(
        F.col("doc_id").cast("long"), F.col("text").cast("binary")
    )
    keyed_df = texts_df.where("doc_id IS NOT NULL")
    with eager_shuffle_cleanup(docs_df.sparkSession):
        routes_df = _build_routes(keyed_df, min_words, block_words, index_passes)

    hinted_df = keyed_df.hint("merge")
    blocks_df = _build_reference_blocks(hinted_df, routes_df, min_words, block_words)
    routed_blocks_df = skew_aware_join(
        routes_df, blocks_df, ["source_id", "source_block"], spread_by=["doc_id"]
    )
    references_df = routed_blocks_df.groupBy("doc_id").agg(
        F.collect_list(F.struct("blocks", "text")).alias("references")
    )
    schema = to_arrow_schema(StructType.fromDDL(_RESULT_SCHEMA))

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_byte_batches(batch["text"]):
                parsed = [
                    _factorize_document(row, min_words, block_words)
                    for row in batch[rows].to_pylist()
                ]
                yield pa.RecordBatch.from_pylist(parsed, schema)

    input_dfs = hinted_df.join(references_df, "doc_id", "left"), texts_df.where(
        "doc_id IS NULL"
    )
    result_df = union_by_name(
        df.mapInArrow(parse_batches, _RESULT_SCHEMA) for df in input_dfs
    )
    return result_df.withColumn("text", F.col("text").cast("string"))


def factorize(
    words: Sequence[bytes],
    reference: Sequence[bytes],
    min_words: int,
    start_ranges: Iterable[range],
) -> Iterator[tuple[int, int]]:
    """Greedily parse ``words`` against a reference, yielding long factors as (start, end) offsets.

    The search begins at the positions in ``start_ranges``. A plain greedy parse resumes where a
    factor ends and so misses matches that span that boundary. This one also checks the windows
    spanning the boundary, in reverse order, so the factors cover every window in the reference.
    """
    index = defaultdict(list)
    for ref_start, window in enumerate(
        zip(*(reference[shift:] for shift in range(min_words)))
    ):
        index[window].append(ref_start)

    def find_matches(start: int) -> list[int] | None:
        return index.get(tuple(words[start : start + min_words]))

    def find_match_end(start: int, ref_start: int) -> int:
        end, shift = start + min_words, ref_start - start
        limit = min(len(words), len(reference) - shift)
        while end < limit and words[end] == reference[end + shift]:
            end += 1
        return end

    end = -1
    for start_range in start_ranges:
        for start in start_range:
            if start <= end or not find_matches(start):
                continue
            while start is not None:
                end = max(
                    find_match_end(start, ref_start)
                    for ref_start in find_matches(start)
                )
                yield start, end
                start = next(
                    filter(find_matches, range(end, end - min_words, -1)), None
                )


def _build_routes(
    texts_df: DataFrame, min_words: int, block_words: int, num_passes: int
) -> DataFrame:
    """For each document and reference block, list the document's ``blocks`` sharing a window with it.

    Each window is routed to only one earlier block, regardless of how many documents contain it.
    """
    text_bytes = texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(
        4 * get_shuffle_partitions(texts_df),
        math.ceil(text_bytes / _TEXT_BYTES_PER_BUCKET),
    )
    hot_anchors = _find_hot_anchors(texts_df, min_words, text_bytes / buckets)

    def build_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_byte_batches(batch["text"]):
                yield _index_batch(
                    batch[rows], min_words, block_words, buckets, hot_anchors
                )

    def find_routes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Merge incrementally to keep only one document per window in memory, even for hot windows.
        buffer, num_unmerged = [], 0
        for batch in batches:
            buffer.append(unpack_entries(batch["entries"], _INDEX_ENTRY_DTYPE))
            num_unmerged += len(buffer[-1])
            if num_unmerged >= _ENTRIES_PER_MERGE:
                earliest, routes = _route_to_earliest(buffer)
                buffer, num_unmerged = [earliest], 0
                yield routes
        yield _route_to_earliest(buffer)[1]

    entries_df = texts_df.mapInArrow(build_index, "bucket long, entries binary")
    pass_dfs = (
        entries_df.where(F.col("bucket") % num_passes == i) for i in range(num_passes)
    )
    route_dfs = [
        materialize(
            pass_df.groupBy("bucket")
            .applyInArrow(find_routes, _ROUTES_SCHEMA)
            .distinct()
        )
        for pass_df in pass_dfs
    ]
    grouped_routes = union_by_name(route_dfs).groupBy(
        "doc_id", "source_id", "source_block"
    )
    routes_df = materialize(
        grouped_routes.agg(F.sort_array(F.collect_set("block")).alias("blocks"))
    )
    release(*route_dfs)
    return routes_df


def _find_hot_anchors(
    texts_df: DataFrame, min_words: int, bucket_bytes: float
) -> np.ndarray:
    """Find anchors shared by enough distinct windows to cause bucket skew.

    Detection uses a sample, which affects only how work is distributed and never the result.
    """

    def count_anchor_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_byte_batches(batch["text"]):
                _, _, windows, anchors = _extract_windows(batch[rows], min_words)
                unique_indices = np.unique(windows, return_index=True)[1]
                anchors, counts = np.unique(anchors[unique_indices], return_counts=True)
                yield pa.record_batch(
                    {"anchor": anchors.view(np.int64), "windows": counts}
                )

    fraction = _SAMPLE_BYTES_PER_BUCKET / max(bucket_bytes, _SAMPLE_BYTES_PER_BUCKET)
    counts_df = texts_df.sample(fraction, seed=0).mapInArrow(
        count_anchor_windows, "anchor long, windows long"
    )
    totals_df = counts_df.groupBy("anchor").agg(F.sum("windows").alias("windows"))
    hot_anchors = totals_df.where(F.col("windows") >= _HOT_ANCHOR_WINDOWS).collect()
    return np.array([row.anchor for row in hot_anchors], np.int64).view(np.uint64)


def _extract_windows(batch: pa.RecordBatch, min_words: int) -> tuple[np.ndarray, ...]:
    """Return the row index, word position, hash and anchor of every window in a batch."""
    hashes, word_counts = hash_words(batch["text"].to_pylist(), PLAIN_BYTES)
    rows, positions = enumerate_groups(np.maximum(word_counts - min_words + 1, 0))
    starts = counts_to_offsets(word_counts)[rows] + positions
    windows = hash_windows(hashes, min_words)
    width = min(_ANCHOR_WORDS, min_words)
    phrases = hash_windows(mix64(hashes), width)
    anchor_candidates = (
        phrases[shift : shift + len(windows)] for shift in range(min_words - width + 1)
    )
    return (
        rows,
        positions,
        windows[starts],
        reduce(np.minimum, anchor_candidates)[starts],
    )


def _index_batch(
    batch: pa.RecordBatch,
    min_words: int,
    block_words: int,
    buckets: int,
    hot_anchors: np.ndarray,
) -> pa.RecordBatch:
    """Build the index entries for a batch of documents, packed into one row per bucket.

    Only the batch's earliest document emits a window to that window's bucket, so even a passage
    shared by a third of the corpus causes no skew. Later duplicates in the batch go, together with
    their source entry, to a bucket keyed by the source document. Windows whose anchor is in
    ``hot_anchors`` are salted across all buckets.
    """
    rows, positions, windows, anchors = _extract_windows(batch, min_words)
    entries = np.empty(len(windows), _INDEX_ENTRY_DTYPE)
    entries["window"] = windows
    entries["doc_id"] = batch["doc_id"].to_numpy()[rows]
    entries["block"] = positions // block_words
    keys = np.where(np.isin(anchors, hot_anchors), anchors + windows, anchors)

    duplicates, sources = _find_duplicate_windows(entries)
    is_first = np.ones(len(entries), bool)
    is_first[duplicates] = False
    duplicates, sources = _deduplicate_routes(entries, duplicates, sources)
    source_keys = mix64(entries["doc_id"][sources].astype(np.uint64))
    output_indices = np.concatenate([np.flatnonzero(is_first), duplicates, sources])
    keys = np.concatenate([keys[is_first], source_keys, source_keys])
    return pack_by_bucket(entries.take(output_indices), keys, buckets)


def _find_duplicate_windows(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of duplicate entries and of their source entries.

    An entry is a duplicate if its window also occurs under a smaller ``doc_id``. Its source is an
    entry for that window with the smallest ``doc_id``.
    """
    order = np.argsort(entries["window"])
    is_first = run_start_mask(entries["window"][order])
    shared = order[~(is_first & np.append(is_first[1:], True)[: len(order)])]
    shared = shared[
        np.lexsort([entries[name][shared] for name in ("block", "doc_id", "window")])
    ]
    is_first = run_start_mask(entries["window"][shared])
    sources = shared[is_first][np.cumsum(is_first) - 1]
    is_duplicate = entries["doc_id"][shared] > entries["doc_id"][sources]
    return shared[is_duplicate], sources[is_duplicate]


def _deduplicate_routes(
    entries: np.ndarray, duplicates: np.ndarray, sources: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Keep one window for each pair of duplicate block and source block."""
    route_keys = [
        entries[name][indices]
        for indices in (duplicates, sources)
        for name in ("doc_id", "block")
    ]
    order = np.lexsort(route_keys)
    unique_indices = order[
        np.logical_or.reduce([run_start_mask(key[order]) for key in route_keys])
    ]
    return duplicates[unique_indices], sources[unique_indices]


def _route_to_earliest(
    entry_chunks: list[np.ndarray],
) -> tuple[np.ndarray, pa.RecordBatch]:
    """Return the entries of each window's earliest document and the routes to them from the rest."""
    entries = np.concatenate(entry_chunks)
    duplicate_indices, sources = _find_duplicate_windows(entries)
    duplicates, sources = (
        entries[indices]
        for indices in _deduplicate_routes(entries, duplicate_indices, sources)
    )
    routes = {
        "doc_id": duplicates["doc_id"].copy(),
        "block": duplicates["block"].copy(),
        "source_id": sources["doc_id"].copy(),
        "source_block": sources["block"].copy(),
    }
    return entries.take(
        np.delete(np.arange(len(entries)), duplicate_indices)
    ), pa.record_batch(routes)


def _build_reference_blocks(
    texts_df: DataFrame, routes_df: DataFrame, min_words: int, block_words: int
) -> DataFrame:
    """Extract the text of each route's source block. Blocks overlap so that no window is split."""

    def extract_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [
                ("source_id", pa.int64()),
                ("source_block", pa.int32()),
                ("text", pa.binary()),
            ]
        )
        for batch in batches:
            for rows in iter_byte_batches(batch["text"]):
                blocks = []
                for row in batch[rows].to_pylist():
                    words = (row["text"] or b"").split()
                    for block in row["blocks"]:
                        start = block * block_words
                        text = b" ".join(
                            words[start : start + block_words + min_words - 1]
                        )
                        blocks.append(
                            dict(zip(schema.names, (row["doc_id"], block, text)))
                        )
                yield pa.RecordBatch.from_pylist(blocks, schema)

    required_blocks_df = routes_df.groupBy(F.col("source_id").alias("doc_id")).agg(
        F.collect_set("source_block").alias("blocks")
    )
    sources_df = texts_df.join(required_blocks_df, "doc_id")
    return sources_df.mapInArrow(
        extract_blocks, "source_id long, source_block int, text binary"
    ).distinct()


def _factorize_document(document: dict, min_words: int, block_words: int) -> dict:
    """Factorize a document against its ``references``, if any, and return the deduplicated row."""
    words = (document["text"] or b"").split()
    factors = []
    for reference in document.get("references") or ():
        start_ranges = [
            range(block * block_words, (block + 1) * block_words)
            for block in reference["blocks"]
        ]
        factors.extend(
            factorize(words, reference["text"].split(), min_words, start_ranges)
        )
    spans = _merge_spans(factors)
    return {
        "doc_id": document["doc_id"],
        "n_words": len(words),
        "n_removed": sum(end - start for start, end in spans),
        "spans": spans,
        "text": _remove_spans(document["text"], spans) if spans else document["text"],
    }


def _merge_spans(factors: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    spans = []
    for start, end in sorted(factors):
        if spans and start <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(spans[-1][1], end)
        else:
            spans.append((start, end))
    return spans


def _remove_spans(text: bytes, spans: Sequence[tuple[int, int]]) -> bytes:
    """Remove the words in ``spans`` from the text, along with their trailing whitespace."""
    words = re.findall(PLAIN_WORD.encode() + rb"\s*", text)
    for start, end in reversed(spans):
        del words[start:end]
    return text[: len(text) - len(text.lstrip())] + b"".join(words)
