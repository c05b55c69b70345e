"""Vectorized helpers for processing text within a task: batching, tokenization and hashing."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BATCH_BYTES = 2**21
_SPACE = ord(" ")
_LONG_WORD_BYTES = 32
# Constants of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_FACTORS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def iter_byte_batches(
    texts: pa.Array, limit: int = BATCH_BYTES, row_bytes: int = 64
) -> Iterator[slice]:
    """Split an array into slices of about ``limit`` bytes, adding ``row_bytes`` of overhead per row.

    A slice can exceed the limit, but by less than the size of its last row.
    """
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + row_bytes
    batch_starts = np.flatnonzero(run_start_mask((np.cumsum(sizes) - sizes) // limit))
    return (slice(*bounds) for bounds in pairwise([*batch_starts.tolist(), len(texts)]))


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def enumerate_groups(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given group sizes, return each element's group index and position within its group."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return group_ids, np.arange(len(group_ids)) - counts_to_offsets(counts)[group_ids]


def pack_by_bucket(
    entries: np.ndarray, keys: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    """Bucket ``entries`` by key and pack one row per ``bucket``; see :func:`unpack_entries`.

    Spark shuffles these far faster than one row per entry. Each row stores the first byte of every
    entry, then the second, and so on, so the nearly constant bytes of ids compress very well.
    """
    bucket_ids = (keys % np.uint64(num_buckets)).astype(np.min_scalar_type(num_buckets))
    order = np.argsort(bucket_ids, kind="stable")
    bucket_starts = np.flatnonzero(run_start_mask(bucket_ids[order]))
    counts = np.diff(bucket_starts, append=len(entries))
    offsets = counts_to_offsets(counts) * entries.itemsize

    row_ids, positions = enumerate_groups(counts)
    write_offsets = offsets[row_ids] + positions
    strides = counts[row_ids]
    data = np.empty(entries.nbytes, np.uint8)
    for byte_plane in (
        entries.take(order).view(np.uint8).reshape(-1, entries.itemsize).T
    ):
        data[write_offsets] = byte_plane
        write_offsets += strides

    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    packed = pa.Array.from_buffers(pa.binary(), len(bucket_starts), buffers)
    return pa.record_batch(
        {"bucket": bucket_ids[order[bucket_starts]].astype(np.int64), "entries": packed}
    )


def unpack_entries(rows: pa.Array | pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Decode the entries from one or more rows produced by :func:`pack_by_bucket`."""
    byte_planes = [
        np.frombuffer(row, np.uint8).reshape(dtype.itemsize, -1)
        for row in rows.to_pylist()
    ]
    return np.concatenate(byte_planes, axis=1).T.ravel().view(dtype)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit integers."""
    values = (values ^ values >> 30) * _MIX_FACTORS[0]
    values ^= values >> 27
    values *= _MIX_FACTORS[1]
    values ^= values >> 31
    return values


def hash_words(
    texts: list[bytes | None], translation_table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word in the texts, and the word count of each text.

    ``translation_table`` is a ``bytes.translate`` table that maps word separators to spaces.
    """
    texts = [text or b"" for text in texts]
    joined = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
    in_word = np.frombuffer(joined, np.uint8) != _SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    uint64_view = np.ndarray(len(joined) - 7, "<u8", joined, strides=1)
    masks = np.array([256**size - 1 for size in range(9)], np.uint64)
    first_chunk = uint64_view[starts] & masks[np.minimum(lengths, 8)]
    hashes = mix64(first_chunk + lengths.astype(np.uint64) * GOLDEN_GAMMA)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining_bytes = lengths[pending] - offset
        chunk = (
            uint64_view[starts[pending] + offset]
            & masks[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending] = mix64(hashes[pending] + chunk)
        pending = pending[remaining_bytes > 8]
    for i in pending.tolist():
        hashes[i] = xxhash.xxh3_64_intdigest(joined[starts[i] : starts[i] + lengths[i]])

    text_offsets = counts_to_offsets(
        np.array([len(text) + 1 for text in texts], np.int64)
    )
    return hashes, np.diff(np.searchsorted(starts, text_offsets))


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every full sliding window of ``width`` consecutive words."""
    num_windows = max(len(hashes) - width + 1, 0)
    window_hashes = np.zeros(num_windows, np.uint64)
    for offset in range(width):
        window_hashes *= GOLDEN_GAMMA
        window_hashes += hashes[offset : offset + num_windows]
    return mix64(window_hashes)
