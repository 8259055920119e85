"""Order MinHash: locality-sensitive hashing for edit distance (Marçais, DeBlasio, Pandey and Kingsford, 2019).

Each k-mer of a text is tagged with its occurrence number, so repeats count. Each signature slot
ranks the tagged k-mers by its own random permutation, takes the top few, sorts them by position in
the text and hashes that tuple. Two texts match in a slot only if they share those k-mers *and*
their order, so reordering passages also lowers the similarity.

The permutations are generated jointly. Each round assigns a k-mer to one slot, cycling through all slots;
a slot ranks its k-mers by round, then by hash. A long text fills every slot in the first round,
so the cost is O(length) rather than O(length * slots).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closeout.llm.arrays import run_start_mask, mix64, sliding_uint64
from closeout.llm.texts import blockwise_udf, to_list_array, utf8

KMER_BYTES = 8
TUPLE_LENGTH = 2
NUM_SLOTS = 64

# Number of k-mers hashed and ranked per batch. Beyond the batch, memory use is eight bytes per byte of text.
BATCH_SIZE = 1 << 16

# A slot assignment is packed into one integer that sorts by slot, round, rank and k-mer index (the low 32 bits).
_SLOT_SHIFT, _ROUND_SHIFT = 58, 52
_LOW_32_MASK = np.uint64((1 << 32) - 1)
_RANK_MASK = np.uint64((1 << _ROUND_SHIFT) - (1 << 32))

# Target average assignments per slot, high enough that a slot is rarely underfilled and needs more rounds.
_VISITS_PER_SLOT = 10


def fingerprint_documents(
    docs: DataFrame, kmer_bytes: int = KMER_BYTES, tuple_length: int = TUPLE_LENGTH
) -> DataFrame:
    """Return `doc_id` and `signature` for every row, regardless of its id or other columns."""
    return docs.select(
        "doc_id", signature("text", kmer_bytes, tuple_length).alias("signature")
    )


def signature(
    text: Column | str, kmer_bytes: int = KMER_BYTES, tuple_length: int = TUPLE_LENGTH
) -> Column:
    """Compute a deterministic signature of `NUM_SLOTS` integers from the full text, which can be of any length.

    A text shorter than a k-mer, including an empty one, counts as a single k-mer. Null is treated as empty.
    """
    if not 1 <= kmer_bytes <= 8 or tuple_length < 1:
        raise ValueError("A k-mer has 1 to 8 bytes, and a tuple at least one k-mer")

    def compute_block_signatures(texts: pa.Array) -> pa.Array:
        signatures = [
            _compute_signature(_sorted_kmers(doc_text, kmer_bytes), tuple_length)
            for doc_text in texts.to_pylist()
        ]
        return to_list_array(np.concatenate(signatures), np.full(len(texts), NUM_SLOTS))

    return blockwise_udf(compute_block_signatures, "array<int>")(utf8(text))


def signature_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching slots: 1 for identical texts, about 0 for unrelated ones."""
    return (
        F.size(F.array_remove(F.zip_with(left, right, lambda x, y: x == y), False))
        / NUM_SLOTS
    )


def signature_to_hex(signature_col: Column | str) -> Column:
    """Format a signature as a string of eight lowercase hex digits per slot."""
    digits = F.transform(
        signature_col, lambda slot: F.right(F.lpad(F.hex(slot), 16, "0"), F.lit(8))
    )
    return F.lower(F.array_join(digits, ""))


def _sorted_kmers(
    text: bytes, kmer_bytes: int, batch_size: int = BATCH_SIZE
) -> np.ndarray:
    """Return the k-mers as ascending integers, with the hash in the high 32 bits and the position in the low 32."""
    # The byte 0xFF never occurs in UTF-8, so padding with it avoids collisions between short texts.
    padded = text.ljust(kmer_bytes, b"\xff")
    kmers = np.arange(len(padded) - kmer_bytes + 1, dtype=np.uint64)
    for start in range(0, len(kmers), batch_size):
        kmer_batch = kmers[start : start + batch_size]
        raw_kmers = sliding_uint64(padded[start : start + batch_size + kmer_bytes])[
            : len(kmer_batch)
        ] << (64 - 8 * kmer_bytes)
        kmer_batch |= mix64(raw_kmers) & ~_LOW_32_MASK
    kmers.sort()
    return kmers


def _compute_signature(
    kmers: np.ndarray, tuple_length: int, batch_size: int = BATCH_SIZE
) -> np.ndarray:
    """Compute a signature from `_sorted_kmers` output, retaining only each slot's top k-mers between batches."""
    candidates = kmers[:batch_size]
    kmer_hashes = _hash_occurrences(kmers, 0, batch_size)
    for start in range(batch_size, len(kmers), batch_size):
        top_indices = np.unique(
            _top_kmers_per_slot(kmer_hashes, min(tuple_length, len(kmer_hashes)))
        )
        candidates = np.concatenate(
            [candidates[top_indices], kmers[start : start + batch_size]]
        )
        kmer_hashes = np.concatenate(
            [kmer_hashes[top_indices], _hash_occurrences(kmers, start, batch_size)]
        )
    top_kmers = candidates[
        _top_kmers_per_slot(kmer_hashes, min(tuple_length, len(kmer_hashes)))
    ]

    slot_hashes = np.arange(NUM_SLOTS, dtype=np.uint64)
    # Swap the high and low 32 bits so the k-mers sort by position in the text.
    for swapped in np.sort(top_kmers << 32 | top_kmers >> 32, axis=1).T:
        slot_hashes = mix64(slot_hashes ^ (swapped << 32))
    return slot_hashes.astype(np.int32)


def _hash_occurrences(kmers: np.ndarray, start: int, count: int) -> np.ndarray:
    """Hash the (k-mer hash, occurrence number) pairs of `count` sorted k-mers, beginning at `start`."""
    hashes = kmers[start : start + count] & ~_LOW_32_MASK
    indices = np.arange(start, start + len(hashes), dtype=np.uint64)
    first_occurrences = indices * run_start_mask(hashes)
    first_occurrences[0] = kmers.searchsorted(hashes[0])
    return mix64(hashes | (indices - np.maximum.accumulate(first_occurrences)))


def _top_kmers_per_slot(hashes: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of each slot's top `count` k-mers, given one hash per k-mer occurrence."""
    initial_assignments = (
        (hashes >> _SLOT_SHIFT << _SLOT_SHIFT)
        | (hashes & _RANK_MASK)
        | np.arange(len(hashes), dtype=np.uint64)
    )
    # Each round advances a k-mer by its own stride. The stride is odd, so it reaches every slot exactly once.
    strides = ((hashes | 1) << _SLOT_SHIFT) | (1 << _ROUND_SHIFT)
    slot_starts = np.arange(NUM_SLOTS, dtype=np.uint64) << _SLOT_SHIFT
    n_rounds = _VISITS_PER_SLOT * NUM_SLOTS // len(hashes) + 1
    while True:
        assignments = np.sort(
            initial_assignments
            + np.arange(min(n_rounds, NUM_SLOTS), dtype=np.uint64)[:, None] * strides,
            axis=None,
        )
        offsets = np.searchsorted(assignments, slot_starts)
        if (
            min((offsets[1:] - offsets[:-1]).min(), len(assignments) - offsets[-1])
            >= count
        ):
            return assignments[offsets[:, None] + np.arange(count)] & _LOW_32_MASK
        n_rounds *= 2
