"""Test Order MinHash signatures against a brute-force reference and expected similarity ranges."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from closeout.llm.arrays import mix64
from closeout.llm.order_minhash import (
    NUM_SLOTS,
    _compute_signature,
    _sorted_kmers,
    signature_to_hex,
    fingerprint_documents,
    signature_similarity,
    signature,
)
from tests.llm.samples import (
    to_multiset,
    with_conflicting_columns,
    create_documents_df,
    make_edge_case_rows,
    measure_peak_memory,
    generate_text,
)
from tests.support.tables import create_df, to_tuples


def mix_scalar(value):
    return int(mix64(np.array([value], np.uint64))[0])


def brute_force(text, kmer_bytes, tuple_length):
    """Yield the reference signature by ranking every (k-mer, occurrence number) pair in each slot."""
    data = text.encode().ljust(kmer_bytes, b"\xff")
    occurrence_counts = Counter()
    numbered_kmers = []
    for position in range(len(data) - kmer_bytes + 1):
        kmer = (
            mix_scalar(
                int.from_bytes(
                    data[position : position + kmer_bytes].rjust(8, b"\0"), "little"
                )
            )
            >> 32
            << 32
        )
        numbered_kmers.append(
            (mix_scalar(kmer | occurrence_counts[kmer]), kmer, position)
        )
        occurrence_counts[kmer] += 1
    for slot in range(NUM_SLOTS):
        ranked = sorted(
            (
                (slot - (hash_value >> 58))
                * pow(hash_value | 1, -1, NUM_SLOTS)
                % NUM_SLOTS,
                (hash_value >> 32) % (1 << 20),
                kmer,
                position,
            )
            for hash_value, kmer, position in numbered_kmers
        )
        digest = slot
        for _, kmer in sorted(
            (position, kmer) for *_, kmer, position in ranked[:tuple_length]
        ):
            digest = mix_scalar(digest ^ kmer)
        yield (digest + 2**31) % 2**32 - 2**31


def compute_mean_similarity(spark, pairs, **options):
    signature_cols = [signature(name, **options) for name in ("one", "other")]
    return (
        create_df(spark, "one string, other string", pairs)
        .select(signature_similarity(*signature_cols).alias("x"))
        .agg(F.avg("x"))
        .first()[0]
    )


@pytest.mark.parametrize(("kmer_bytes", "tuple_length"), [(8, 2), (3, 5)])
def test_signatures_match_brute_force(spark, kmer_bytes, tuple_length):
    rng = Random(0)
    texts = [
        "",
        "\0",
        "short",
        "nine byte",
        "ab" * 200,
        *(generate_text(rng, num_words, "de") for num_words in (3, 20, 90, 300)),
    ]
    signatures_df = fingerprint_documents(
        create_documents_df(spark, list(enumerate(texts))), kmer_bytes, tuple_length
    )
    assert to_multiset(signatures_df) == to_multiset(
        [
            (doc_id, list(brute_force(text, kmer_bytes, tuple_length)))
            for doc_id, text in enumerate(texts)
        ]
    )


@pytest.mark.parametrize("batch", [1, 7, 300])
@pytest.mark.parametrize(("kmer_bytes", "tuple_length"), [(8, 2), (3, 5)])
def test_repeated_kmers_are_numbered_across_batches(kmer_bytes, tuple_length, batch):
    text = generate_text(Random(1), 40, "de") * 2 + "a" * 400
    actual = _compute_signature(
        _sorted_kmers(text.encode(), kmer_bytes, batch), tuple_length, batch
    )
    assert actual.tolist() == list(brute_force(text, kmer_bytes, tuple_length))


def test_peak_memory_stays_under_ten_times_input_size():
    text = Random(2).randbytes(3 << 20) + b"a" * (3 << 20)
    assert measure_peak_memory(
        lambda: _compute_signature(_sorted_kmers(text, 8), 2)
    ) < 10 * len(text)


def test_similarity_decreases_with_edits(spark):
    rng = Random(0)
    texts = [(generate_text(rng, 300), generate_text(rng, 300)) for _ in range(30)]
    edited_pairs = (
        [
            (original, original[:offset] + replacement[offset:])
            for original, replacement in texts
        ]
        for offset in (9999, 1700, 1000, 0)
    )
    means = [compute_mean_similarity(spark, pairs) for pairs in edited_pairs]
    assert (
        means[0] == 1
        and 0.4 < means[1] < 0.8
        and 0.05 < means[2] < 0.25
        and means[3] < 0.01
    )


def test_similarity_is_sensitive_to_order_and_repetition(spark):
    rng = Random(0)
    halves = [(generate_text(rng, 200), generate_text(rng, 200)) for _ in range(30)]
    swapped_pairs = [(left + right, right + left) for left, right in halves]
    assert compute_mean_similarity(spark, swapped_pairs, tuple_length=1) > 0.95
    assert 0.4 < compute_mean_similarity(spark, swapped_pairs) < 0.6
    assert (
        compute_mean_similarity(spark, [(text, text * 2) for text, _ in halves]) < 0.35
    )


def test_handles_empty_and_edge_case_inputs(spark):
    assert fingerprint_documents(create_documents_df(spark, [])).count() == 0
    assert fingerprint_documents(
        with_conflicting_columns(create_documents_df(spark, make_edge_case_rows()))
    ).columns == ["doc_id", "signature"]
    actual = to_tuples(
        create_documents_df(spark, make_edge_case_rows()).select(
            "text", signature_to_hex(signature("text"))
        )
    )
    distinct_texts = {text or "" for _, text, *_ in make_edge_case_rows()}
    assert len(actual) == len(make_edge_case_rows())
    assert (
        len({(text or "", hex_signature) for text, hex_signature in actual})
        == len({hex_signature for _, hex_signature in actual})
        == len(distinct_texts)
    )
    assert {len(bytes.fromhex(hex_signature)) for _, hex_signature in actual} == {
        4 * NUM_SLOTS
    }
