"""BagMinHash signatures of multisets of word shingles (Ertl, KDD 2018), for a batch of texts.

A shingle's weight (its count in the text) is discretized into unit levels. Each (shingle, level)
pair has a rate-1 Poisson process whose points are assigned to random signature components. Each
component stores the minimum arrival time over the levels covered by the text's weights. Two texts
match in a component with probability equal to their weighted Jaccard similarity.

There are two optimizations. First, levels are grouped into dyadic ranges (1, 2, 3 to 4, 5 to 8,
...), each simulated by a single process whose points are assigned to a level by random bisection,
so a weight w needs about log2(w) processes. Second, a process stops early once it exceeds the
largest signature component, which for a long text usually happens at its first point.
"""

from dataclasses import dataclass

import numpy as np

from courselake.llm.arrays import (
    GOLDEN_GAMMA,
    enumerate_groups,
    mix64,
    counts_to_offsets,
    run_start_mask,
    hash_windows,
    hash_words,
)
from courselake.llm.words import NORMALIZED_BYTES


@dataclass(frozen=True)
class ShingleBags:
    """Distinct shingles grouped by text, each with its text index and its count in that text."""

    shingles: np.ndarray
    texts: np.ndarray
    weights: np.ndarray
    sizes: np.ndarray


def build_shingle_bags(texts: list[bytes | None], width: int) -> ShingleBags:
    """Count shingles of ``width`` normalized words; a shorter text with any words is one shingle."""
    hashes, word_counts = hash_words(texts, NORMALIZED_BYTES)
    padding = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
    hashes = np.insert(
        hashes, np.repeat(counts_to_offsets(word_counts)[1:], padding), 0
    )
    word_counts = word_counts + padding

    sizes = np.maximum(word_counts - width + 1, 0)
    text_idx, positions = enumerate_groups(sizes)
    shingles = hash_windows(hashes, width)[
        counts_to_offsets(word_counts)[text_idx] + positions
    ]
    for text_shingles in np.split(shingles, counts_to_offsets(sizes)[1:-1]):
        text_shingles.sort()
    run_starts = np.flatnonzero(run_start_mask(shingles) | run_start_mask(text_idx))
    return ShingleBags(
        shingles[run_starts],
        text_idx[run_starts],
        np.diff(run_starts, append=len(shingles)),
        sizes,
    )


def compute_signatures(bags: ShingleBags, num_components: int) -> np.ndarray:
    """Return ``num_components`` minimum arrival times per text; all infinite if it has no words."""
    # Range 0 covers level 1; range r > 0 covers the levels in (2 ** (r - 1), 2 ** r].
    shingle_idx, range_idx = enumerate_groups(np.frexp(bags.weights - 1)[1] + 1)
    levels_below = (1 << range_idx) >> 1
    rate = np.maximum(levels_below, 1)
    residual_weight = bags.weights[shingle_idx] - levels_below
    seed = mix64(bags.shingles[shingle_idx] + range_idx.astype(np.uint64))
    text_idx, last_time = bags.texts[shingle_idx], np.zeros(len(shingle_idx))

    signatures = np.full((len(bags.sizes), num_components), np.inf)
    num_drawn = 0
    while len(seed):
        # Draw more points each iteration, since a short text has few processes to fill all components.
        steps = np.arange(num_drawn, num_drawn + 1 + num_drawn // 2, dtype=np.uint64)[
            :, None
        ]
        interarrival_bits = mix64(seed + (steps + np.uint64(1)) * GOLDEN_GAMMA)
        times = (
            last_time
            - np.cumsum(np.log(((interarrival_bits >> 11) + 0.5) / 2**53), axis=0)
            / rate
        )
        marks = mix64(interarrival_bits)
        component = ((marks >> 32) * np.uint64(num_components) >> 32).astype(np.int64)
        # The mark's low bits select the point's level within its range, one bisection per bit.
        is_accepted = (marks.astype(np.int64) & (rate - 1)) < residual_weight
        flat_idx = text_idx * num_components + component
        np.minimum.at(
            signatures.reshape(-1),
            flat_idx.ravel(),
            np.where(is_accepted, times, np.inf).ravel(),
        )

        num_drawn += len(steps)
        active = np.flatnonzero(times[-1] < signatures.max(axis=1)[text_idx])
        seed, text_idx, rate, residual_weight, last_time = (
            x[active] for x in (seed, text_idx, rate, residual_weight, times[-1])
        )
    # Round to float32 to drop the low bits of the logarithms, which can differ between CPUs.
    return signatures.astype(np.float32)


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return a 64-bit LSH key per text and band, seeded per band to keep the bands distinct."""
    bands = signatures.view(np.uint32).reshape(len(signatures), num_bands, -1)
    keys = np.arange(1, num_bands + 1, dtype=np.uint64) * GOLDEN_GAMMA
    for row in range(bands.shape[2]):
        keys = mix64(keys + bands[:, :, row])
    return keys.view(np.int64)


def expand_occurrences(bags: ShingleBags) -> np.ndarray:
    """The bags as sets, text by text, with an element for each first, second, ... occurrence.

    Two of these sets share as many elements as the two multisets overlap.
    """
    shingle_idx, occurrence_idx = enumerate_groups(bags.weights)
    return bags.shingles[shingle_idx] + occurrence_idx.astype(np.uint64) * GOLDEN_GAMMA
