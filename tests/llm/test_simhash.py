"""Test SimHash fingerprints and near-duplicate groups against brute-force pairwise comparison."""

import re
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from closeout.llm.corpus import read_table
from closeout.llm.gray_index import GrayIndex, gray_rank
from closeout.llm.queries import near_duplicate_report
from closeout.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from closeout.sources.scratch import materialize
from tests.llm.samples import (
    to_multiset,
    with_conflicting_columns,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support.tables import create_df, to_tuples

SHORT_DOCUMENTS = [(20, "ONE\x0btwo"), (21, "one two"), (22, "É\xa0b")]


def simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def near_pairs(fingerprints, max_distance=3):
    fingerprints = np.array(fingerprints, np.uint64)
    return set(
        map(
            tuple,
            np.argwhere(
                np.tril(
                    np.bitwise_count(fingerprints[:, None] ^ fingerprints)
                    <= max_distance,
                    -1,
                )
            ).tolist(),
        )
    )


def find_components(num_nodes, edges):
    """Return each node's connected component as a set of node indices."""
    components = [{node} for node in range(num_nodes)]
    for src, dst in edges:
        if dst not in components[src]:
            components[src] |= components[dst]
            for node in components[src]:
                components[node] = components[src]
    return components


def brute_force(rows):
    fingerprints = [simhash(text) for _, text, *_ in rows]
    for row, fingerprint, component in zip(
        rows, fingerprints, find_components(len(rows), near_pairs(fingerprints))
    ):
        yield row[0], fingerprint, min(
            (rows[i][0] for i in component if rows[i][0] is not None), default=None
        )


def generate_clustered_fingerprints(count):
    """Generate distinct fingerprints forming a dense cluster, chains of near neighbours and random outliers."""
    rng = Random(count)
    fingerprints = [rng.getrandbits(64)]
    while len(set(fingerprints)) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        fingerprints.append(
            rng.choice([fingerprints[0], fingerprints[-1], rng.getrandbits(64)])
            ^ flip_mask
        )
    return np.unique(np.array(fingerprints, np.uint64))


def test_gray_rank_inverts_gray_encoding():
    ranks = np.array([0, 1, 2, 3, 1000, 2**63, 2**64 - 1], np.uint64)
    assert gray_rank(ranks ^ (ranks >> 1)).tolist() == ranks.tolist()


@pytest.mark.parametrize(
    ("count", "distance"), [(1, 3), (2, 3), (17, 1), (257, 0), (3000, 3), (1000, 6)]
)
def test_index_pairs_and_components_match_brute_force(count, distance):
    index = GrayIndex(generate_clustered_fingerprints(count))
    expected = near_pairs(index.leaves, distance)
    assert sorted(
        pair for batch in index.near_pairs(distance) for pair in zip(*batch)
    ) == sorted(expected)
    assert index.components(distance).tolist() == [
        index.leaves[min(component)] for component in find_components(count, expected)
    ]


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    fingerprints = generate_clustered_fingerprints(900)
    index_by_fingerprint = {
        fingerprint: i
        for i, fingerprint in enumerate(fingerprints.view(np.int64).tolist())
    }
    distinct_fingerprints = materialize(
        create_df(
            spark,
            "fingerprint long",
            [(fingerprint,) for fingerprint in index_by_fingerprint],
        )
    )
    edges = [
        (index_by_fingerprint[src], index_by_fingerprint[dst])
        for src, dst in to_tuples(
            link_fingerprints(distinct_fingerprints, bucket_limit=70)
        )
    ]
    assert find_components(900, edges) == find_components(900, near_pairs(fingerprints))


@pytest.mark.parametrize(
    "rows", [[*make_edge_case_rows(), *SHORT_DOCUMENTS], []], ids=["odd", "empty"]
)
def test_handles_empty_and_edge_case_inputs(spark, rows):
    actual = to_tuples(
        near_duplicate_groups(
            with_conflicting_columns(create_documents_df(spark, rows))
        )
    )
    assert to_multiset(
        [
            (doc_id, fingerprint % 2**64, canonical_id)
            for doc_id, fingerprint, canonical_id in actual
        ]
    ) == to_multiset(list(brute_force(rows)))


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    long_text = generate_text(Random(2), 3000)
    null_id_text = generate_text(Random(3), 30)
    rows = [
        *make_edge_case_rows(),
        (31, long_text),
        (30, long_text + " more"),
        (None, null_id_text),
        (None, null_id_text),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    assert to_multiset(deduplicated_df) == to_multiset(
        with_conflicting_columns(
            create_documents_df(spark, [rows[i] for i in (0, 2, 5, 6, 9, 10, 12, 13)])
        )
    )


def test_report_matches_brute_force(spark, generated_dir):
    rows = to_tuples(read_table(spark, generated_dir, "documents"))
    expected = [
        (doc_id, f"{fingerprint:016x}", canonical_id)
        for doc_id, fingerprint, canonical_id in brute_force(rows)
    ]
    assert to_multiset(near_duplicate_report(spark, generated_dir)) == to_multiset(
        expected
    )
