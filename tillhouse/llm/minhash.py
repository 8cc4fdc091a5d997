"""Word shingles and their one-permutation MinHash signatures.

Each shingle is hashed once. The hash range is split into bins, and a signature holds the minimum hash in each
bin (Li, Owen and Zhang, NIPS 2012). An empty bin copies the first non-empty bin in its own random probe order, which
is the optimal densification of Shrivastava (ICML 2017).
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillhouse.llm.batches import split_words

BINS_PER_BAND = 8


def required_band_count(similarity: float, false_negative_rate: float) -> int:
    """Return the number of LSH bands needed to stay within ``false_negative_rate``.

    A false negative is a pair of sets with the given ``similarity`` that match in no band.
    """
    band_match_prob = similarity**BINS_PER_BAND
    return (
        math.ceil(math.log(false_negative_rate) / math.log1p(-band_match_prob))
        if band_match_prob < 1
        else 1
    )


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles of ``shingle_words`` consecutive words.

    ASCII letters are lowercased first. A text with fewer words yields one shingle containing all of them, and a text
    with no words yields none.
    """
    vocab, word_ids, offsets = split_words(pc.ascii_lower(texts))
    vocab_bytes = vocab.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab)
    )[word_ids]
    # Zero-pad each text so that its shingles do not extend into the next one.
    padded = np.insert(word_hashes, np.repeat(offsets[1:], shingle_words), 0)
    shingles = np.zeros(len(padded) - shingle_words + 1, np.uint64)
    for shift in range(shingle_words):
        shingles = _splitmix64(shingles + padded[shift : shift + len(shingles)])

    n_words = np.diff(offsets)
    starts = offsets[:-1] + shingle_words * np.arange(len(texts))
    ends = starts + np.maximum(n_words - shingle_words + 1, n_words > 0)
    return [
        _sorted_distinct(shingles[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]


def minhash_signature(shingles: np.ndarray, n_bins: int) -> np.ndarray:
    """Return the densified signature of a non-empty, sorted shingle set.

    The probability that two signatures match in a bin equals the Jaccard similarity of their sets.
    """
    bins = ((shingles >> np.uint64(32)) * np.uint64(n_bins) >> np.uint64(32)).astype(
        np.intp
    )
    is_bin_min = _run_start_mask(bins)
    filled_bins = bins[is_bin_min]
    min_hashes = np.zeros(n_bins, np.uint64)
    min_hashes[filled_bins] = shingles[is_bin_min]
    probe_order, probe_rank = _probe_orders(n_bins)
    return min_hashes[
        probe_order[np.arange(n_bins), probe_rank[filled_bins].min(axis=0)]
    ]


def band_keys(shingles: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one LSH bucket key per signature band, or an empty array for an empty set."""
    if not len(shingles):
        return np.empty(0, np.int64)
    n_bins = n_bands * BINS_PER_BAND
    bin_hashes = _splitmix64(
        minhash_signature(shingles, n_bins) + np.arange(n_bins, dtype=np.uint64)
    )
    return bin_hashes.reshape(n_bands, BINS_PER_BAND).sum(axis=1).view(np.int64)


@lru_cache(maxsize=2)
def _probe_orders(n_bins: int) -> tuple[np.ndarray, np.ndarray]:
    """Return ``probe_order[bin, rank]`` and its inverse ``probe_rank[probed_bin, bin]``. A bin probes itself first."""
    sort_keys = _splitmix64(np.arange(1, n_bins * n_bins + 1, dtype=np.uint64)).reshape(
        n_bins, n_bins
    )
    np.fill_diagonal(sort_keys, 0)
    probe_order = sort_keys.argsort(axis=1)
    return probe_order, np.ascontiguousarray(
        probe_order.argsort(axis=1).T, np.min_scalar_type(n_bins)
    )


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the output function of the SplitMix64 generator, using its published constants."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[_run_start_mask(sorted_values)]


def _run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_run_start
