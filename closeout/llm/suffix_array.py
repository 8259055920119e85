"""Build the suffix array of one corpus partition using bucket-pointer refinement (Schürmann and Stoye, 2007).

Suffixes are first bucketed by their leading q-gram. Each suffix has a *bucket pointer*, the index of
its bucket's last element, so suffixes can be compared by their pointers. A bucket whose suffixes
share a prefix of `offset` symbols is sorted by the pointers of the suffixes `offset` positions later,
then split into smaller buckets that are refined in turn. Pointers are updated immediately, so each
step benefits from all earlier refinements.
"""

from __future__ import annotations

import numpy as np

from closeout.llm.arrays import find_runs

# Adjacent buckets totalling about this many suffixes are refined in one vectorized operation.
BATCH_SIZE = 1 << 14


def build_suffix_array(
    symbols: np.ndarray, depth: int, batch_size: int = BATCH_SIZE
) -> np.ndarray:
    """Return the start offsets of all suffixes of unsigned `symbols`, sorted by at least the first `depth` symbols."""
    size = len(symbols)
    qgrams, q = _pack_leading_qgrams(symbols)
    order = np.argsort(qgrams)
    # Pad with decreasing negative sentinels so a suffix sorts before any suffix it is a prefix of.
    pointers = np.concatenate([np.empty(size, np.int64), -1 - np.arange(q)])
    tied_indices = _split_buckets(order, pointers, np.arange(size), qgrams[order])

    bucket_starts, _ = find_runs(pointers[order[tied_indices]])
    batch_starts = bucket_starts[find_runs(bucket_starts // batch_size)[0]]
    for indices in np.split(tied_indices, batch_starts[1:]):
        offset = q
        while len(indices) and offset < depth:
            indices = _refine_buckets(order, pointers, indices, offset)
            offset += q
    return order


def _pack_leading_qgrams(symbols: np.ndarray) -> tuple[np.ndarray, int]:
    """Return each suffix's leading q-gram packed into an integer, and q, the largest length that fits in 64 bits."""
    bits_per_symbol = max(8, int(symbols.max(initial=0)).bit_length())
    q = 64 // bits_per_symbol
    padded = np.concatenate([symbols, np.zeros(q, symbols.dtype)])
    qgrams = np.zeros(len(symbols), np.uint64)
    for offset in range(q):
        qgrams <<= bits_per_symbol
        qgrams |= padded[offset : offset + len(symbols)]
    return qgrams, q


def _refine_buckets(
    order: np.ndarray, pointers: np.ndarray, indices: np.ndarray, offset: int
) -> np.ndarray:
    """Sort the buckets at `indices` by the pointers at `offset`, and return the indices that are still tied."""
    suffixes = order[indices]
    keys = (pointers[suffixes] << 32) + pointers[suffixes + offset]
    key_order = np.argsort(keys, kind="stable")
    order[indices] = suffixes = suffixes[key_order]
    return _split_buckets(suffixes, pointers, indices, keys[key_order])


def _split_buckets(
    suffixes: np.ndarray, pointers: np.ndarray, indices: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Create a bucket for each run of equal `keys`, and return the indices in buckets with multiple suffixes."""
    run_starts, run_lengths = find_runs(keys)
    pointers[suffixes] = np.repeat(indices[run_starts + run_lengths - 1], run_lengths)
    is_tied = np.ones(len(indices), bool)
    is_tied[run_starts[run_lengths == 1]] = False
    return indices[is_tied]
