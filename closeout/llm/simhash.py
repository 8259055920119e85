"""Detect near-duplicate documents with SimHash (Charikar, 2002), grouping fingerprints by Hamming distance.

Fingerprints are deduplicated before the search, so exact duplicates add no search cost. The distinct
fingerprints are partitioned into cells of bounded size such that every near-duplicate pair shares at
least one cell. A `GrayIndex` searches each cell and returns one edge per matched fingerprint rather
than all pairs, and Spark computes connected components over the edges from all cells.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from closeout.llm.corpus import (
    nested_literal,
    id_sort_key,
    get_shuffle_partitions,
    unique_column_name,
)
from closeout.llm.gray_index import GrayIndex
from closeout.llm.texts import blockwise_udf, utf8
from closeout.operators.frames import union_by_name
from closeout.operators.graph import find_connected_components
from closeout.operators.joins import lookup, matching, require, unmatched
from closeout.sources.scratch import WriteResult, materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42

# Buckets with more fingerprints than this are split. Cells hold about an eighth as many on average.
BUCKET_LIMIT = 1 << 15

# Number of shingle hashes per batch when counting bits for a text.
_SHINGLE_BATCH_SIZE = 1 << 15


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash of the full text as a long: the bitwise strict majority of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and A to Z are lowercased. Repeated shingles count each time.
    A text with too few words forms a single shingle; a null text or one with no words returns zero.
    """

    def simhash(text_bytes: bytes) -> bytes:
        words = text_bytes.lower().split()
        shingle_size = min(shingle_words, len(words))
        shingles = map(
            b" ".join,
            zip(*(islice(words, offset, None) for offset in range(shingle_size))),
        )
        hashes = map(xxh64_intdigest, shingles, repeat(SEED))
        bit_counts = np.zeros(64, np.int64)
        while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
            bit_counts += (
                np.unpackbits(batch.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.uint16)
            )
        return np.packbits(2 * bit_counts > len(words) - shingle_size + 1).tobytes()

    def simhash_block(texts: pa.Array) -> pa.Array:
        return pa.array(np.frombuffer(b"".join(map(simhash, texts.to_pylist())), "<i8"))

    return blockwise_udf(simhash_block, "long")(utf8(text))


def near_duplicate_groups(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the minimum id in its group).

    Fingerprints match if they differ in at most `max_distance` bits, and groups are the connected
    components of those matches. Null and empty texts have fingerprint zero, which matches like any
    other. Grouping depends only on the text, even if ids are null or duplicated; a group with only
    null ids has a null `component_id`. Other columns are ignored.
    """
    fingerprints_df = materialize(
        docs_df.select(
            "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
        )
    ).rows
    representatives_df = _find_group_representatives(
        fingerprints_df.toDF("member", "fingerprint"), max_distance, bucket_limit
    )
    return require(fingerprints_df, representatives_df, "fingerprint").selectExpr(
        "doc_id", "fingerprint", "leader AS component_id"
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by `near_duplicate_groups`.

    The row with the minimum id is kept, with null ids ranked last. Ties on id are broken by a hash of
    the text, and any remaining ties are broken arbitrarily.
    """
    key_exprs = {
        unique_column_name(docs_df, "id"): id_sort_key(),
        unique_column_name(docs_df, "digest"): F.xxhash64("doc_id", "text"),
    }
    keyed_df = docs_df.withColumns(key_exprs)
    key_cols = list(key_exprs)
    row_number_col = unique_column_name(docs_df, "copy")
    fingerprints_df = keyed_df.select(
        F.struct(*key_cols).alias("member"),
        fingerprint("text", shingle_words).alias("fingerprint"),
    )
    representatives_df = (
        _find_group_representatives(fingerprints_df, max_distance, bucket_limit)
        .filter("member = leader")
        .select("leader.*")
    )

    # Duplicate rows are reduced to one before the shuffle, and the join reuses that partitioning.
    ranked_df = keyed_df.withColumn(
        row_number_col,
        F.row_number().over(Window.partitionBy(*key_cols).orderBy(*key_cols)),
    )
    return (
        ranked_df.filter(F.col(row_number_col) == 1)
        .join(representatives_df, key_cols, "left_semi")
        .drop(*key_cols, row_number_col)
    )


def _find_group_representatives(
    fingerprints_df: DataFrame, max_distance: int, bucket_limit: int
) -> DataFrame:
    """Return each distinct `fingerprint` with its minimum `member` and its group's minimum member as `leader`."""
    distinct_fingerprints = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("member").alias("member"))
    )
    edges_df = materialize(
        link_fingerprints(distinct_fingerprints, max_distance, bucket_limit)
    ).rows
    components_df = find_connected_components(edges_df).withColumnRenamed(
        "node", "fingerprint"
    )
    members_df = materialize(
        distinct_fingerprints.rows.join(components_df, "fingerprint")
    ).rows
    representatives_df = require(
        members_df,
        members_df.groupBy("label").agg(F.min("member").alias("leader")),
        "label",
    )
    joined_df = lookup(
        distinct_fingerprints.rows,
        representatives_df.select("fingerprint", "leader"),
        "fingerprint",
    )
    return materialize(
        joined_df.withColumn("leader", F.coalesce("leader", "member"))
    ).rows


def link_fingerprints(
    distinct_fingerprints: WriteResult,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Return fingerprint edges (`src`, `dst`) that give the same connected components as all near-duplicate pairs."""
    if not 0 <= max_distance < 64:
        raise ValueError("Fingerprints can be linked at 0 to 63 differing bits")

    def find_cell_edges(cell: pa.Table) -> pa.Table:
        index = GrayIndex(cell["fingerprint"].unique().to_numpy().view(np.uint64))
        leaves = index.leaves.view(np.int64)
        roots = index.components(max_distance).view(np.int64)
        return pa.table({"src": leaves, "dst": roots}).filter(leaves != roots)

    bucketed_df, row_count = _assign_buckets(
        distinct_fingerprints, max_distance + 1, bucket_limit
    )
    num_cells = max(get_shuffle_partitions(bucketed_df), 8 * row_count // bucket_limit)
    cells_df = bucketed_df.select(
        "fingerprint", F.pmod("bucket", F.lit(num_cells)).alias("cell")
    )
    return cells_df.groupBy("cell").applyInArrow(find_cell_edges, "src long, dst long")


def _assign_buckets(
    distinct_fingerprints: WriteResult, num_bands: int, bucket_limit: int
) -> tuple[DataFrame, int]:
    """Bucket fingerprints by band and return the (`fingerprint`, `bucket`) rows and their count.

    A pair differing in fewer than `num_bands` bits agrees on at least one of `num_bands` disjoint
    bands, so bucketing once per band guarantees it a shared bucket. The same holds for a bucket's
    unmasked bits, so buckets over `bucket_limit` are split recursively on those without losing any pair.
    """
    pending_df = distinct_fingerprints.rows.select(
        "fingerprint", F.lit(0).cast("long").alias("fixed")
    )
    pending_count = distinct_fingerprints.count
    masks, completed_dfs, completed_count = [0], [], 0
    while True:
        extended_masks = nested_literal(
            {mask: _extend_band_masks(mask, num_bands) for mask in masks},
            "map<string, array<long>>",
        )
        banded_df = pending_df.select(
            "fingerprint",
            F.explode(extended_masks[F.col("fixed").cast("string")]).alias("fixed"),
        )
        banded_df = banded_df.withColumn(
            "bucket",
            F.xxhash64("fixed", F.col("fingerprint").bitwiseAND(F.col("fixed"))),
        )
        bucket_sizes_df = banded_df.groupBy("bucket", "fixed").agg(
            F.count("*").alias("size")
        )
        oversized_df = bucket_sizes_df.filter(
            (F.col("size") > bucket_limit) & (F.bit_count("fixed") <= 64 - num_bands)
        )
        oversized = materialize(oversized_df, masks=F.collect_set("fixed"))
        if not oversized.count:
            return (
                union_by_name([*completed_dfs, banded_df]),
                completed_count + num_bands * pending_count,
            )
        completed_dfs.append(unmatched(banded_df, oversized.rows, "bucket"))
        remaining = materialize(matching(banded_df, oversized.rows, "bucket"))
        completed_count += num_bands * pending_count - remaining.count
        pending_df, pending_count, masks = (
            remaining.rows,
            remaining.count,
            oversized.measures["masks"],
        )


def _extend_band_masks(fixed_mask: int, num_bands: int) -> list[int]:
    """Split the bits outside the signed `fixed_mask` into disjoint bands and return the mask extended by each."""
    free_bits = [
        bit
        for bit in (*(1 << position for position in range(63)), -(1 << 63))
        if not fixed_mask & bit
    ]
    return [fixed_mask | sum(free_bits[band::num_bands]) for band in range(num_bands)]
