"""Exact substring deduplication with suffix arrays: remove passages that appear in an earlier document.

A *window* is a fixed-length byte string. Its *anchor* (minimizer) is the substring of about half that length
with the smallest hash, so equal windows have equal anchors and adjacent windows usually share one.
Documents are compressed and partitioned into bounded-size blocks, usually co-locating exact and near duplicates:

1. Count the anchors in each block. A window whose anchor is unique in the corpus cannot be a duplicate.
2. Suffix-sort each block's remaining text and emit only the first occurrence of each window, so even
   a passage found in a third of all documents is shuffled only once per block.
3. Shuffle the windows into shards by anchor, as overlapping runs called *pieces*. Windows with a hot
   (`crowded`) anchor are partitioned by their own hash to avoid skew. Suffix-sort each shard to group
   equal windows, and mark all but those of the earliest document as duplicates.
4. Remove the duplicate windows and their copies from each block.

Hashes are used only for routing. Window equality is always checked on the actual bytes.
Very long texts are processed as overlapping *segments* and reassembled at the end.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from zstandard import ZstdCompressor, ZstdDecompressor

from closeout.llm.arrays import (
    GOLDEN_GAMMA,
    run_start_mask,
    coverage_mask,
    expand_ranges,
    mix64,
    sliding_uint64,
    lengths_to_offsets,
    find_runs,
)
from closeout.llm.corpus import MAX_ID, get_shuffle_partitions
from closeout.llm.suffix_array import build_suffix_array
from closeout.llm.texts import (
    blockwise_udf,
    extract_byte_ranges,
    to_list_array,
    pack_binary,
    to_struct_array,
    unpack_binary,
    utf8,
)
from closeout.operators.joins import lookup
from closeout.sources.scratch import materialize

WINDOW_BYTES = 50

# Peak task memory is about 80 times this size in the worst case, when all of a block's text is duplicated.
BLOCK_BYTES = 2 << 20

# Per-row overhead in a block, excluding the text.
_ROW_BYTES = 16

# Shingle length for a text's *family* key, the minimum hash over its shingles (a single MinHash value).
_FAMILY_BYTES = 16

# Oversized blocks are salted and redistributed. This many salt buckets (`shares`) fill one block.
_SHARES_PER_BLOCK = 16

# Long texts are split so that this many segments fill one block. Larger segments would skew block sizes.
_SEGMENTS_PER_BLOCK = 8

_HALF = 1 << 32

_ANCHOR_COUNTS_SCHEMA = "shard long, sender long, anchors array<int>, counts array<int>"
_SHARED_ANCHORS_SCHEMA = "receiver long, anchors array<long>, crowded array<boolean>"
# `place` packs the block ID (high 32 bits) and the offset in the block (low 32 bits). A row is either a piece, with
# `bytes` and its document's rank in `detail`, or a back-reference, with its source offset and count in `detail`.
_PIECES_SCHEMA = "shard long, place long, detail long, bytes binary"
# A run of `count` windows at `start` in a block: copies of those at `source`, or confirmed duplicates if it is null.
_VERDICTS_SCHEMA = "receiver long, start long, count long, source long"
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
# The digest of the full text and the segment's start offset in it. Null for texts that were not split.
_SEGMENT_TYPE = "struct<digest: string, start: long>"


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_BYTES, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every byte covered by a `window`-byte substring that also appears in a document with a smaller ID.

    Returns `doc_id`, `n_bytes`, the maximal `removed` spans as half-open byte offsets, and the `kept`
    bytes, which may start or end mid-character. Substrings are matched on the original input and never span
    documents. Duplicates within a document or among rows with the same ID are kept; a null ID is treated as
    the largest. Nothing is removed from null texts or texts shorter than a window. Blocks average `block_bytes`
    regardless of text length; only rows with identical ID and text make one much larger. Other columns are ignored.
    """
    if window < 8:
        raise ValueError("A window has at least 8 bytes")
    full_texts = docs.select(F.col("doc_id").cast("long"), utf8("text").alias("text"))
    texts = _split_into_segments(
        full_texts, window, max(window, block_bytes // _SEGMENTS_PER_BLOCK)
    )
    family_key = blockwise_udf(_compute_family_keys, "long")("text")
    row_bytes = F.length("text") + _ROW_BYTES
    sizes_df = texts.select(
        family_key.alias("family"), row_bytes.alias("size"), "segment"
    )
    family_sizes = materialize(
        sizes_df, total=F.sum("size"), segments=F.count("segment")
    )
    total_bytes = family_sizes.measures["total"] or 0
    min_blocks = total_bytes // block_bytes + 1
    num_partitions = get_shuffle_partitions(docs)
    num_blocks = max(num_partitions, min_blocks)
    # A block has roughly one anchor per 14 bytes, and its pieces total at most about 5 times its size.
    steps = _DedupSteps(
        window,
        max(num_partitions, min_blocks // 8),
        num_blocks * 5,
        crowded_count=block_bytes // 512,
    )

    blocks = (
        _assign_blocks(
            texts, family_sizes.rows, num_blocks, total_bytes // num_blocks + 1
        )
        .repartition("block")
        .groupBy("block")
    )
    anchor_counts_df = blocks.applyInArrow(
        lambda key, block: steps.count_anchors(key[0].as_py(), block),
        _ANCHOR_COUNTS_SCHEMA,
    )
    shared_anchors_df = anchor_counts_df.groupBy("shard").applyInArrow(
        lambda key, shard: steps.find_shared_anchors(key[0].as_py(), shard),
        _SHARED_ANCHORS_SCHEMA,
    )
    pieces_df = blocks.cogroup(shared_anchors_df.groupBy("receiver")).applyInArrow(
        lambda key, block, anchor_table: steps.cut_pieces(
            key[0].as_py(), block, anchor_table
        ),
        _PIECES_SCHEMA,
    )
    verdicts_df = pieces_df.groupBy("shard").applyInArrow(
        lambda shard: steps.judge_pieces(shard), _VERDICTS_SCHEMA
    )
    deduped_df = blocks.cogroup(verdicts_df.groupBy("receiver")).applyInArrow(
        lambda block, verdicts: steps.remove_losers(block, verdicts),
        f"{_RESULT_SCHEMA}, segment {_SEGMENT_TYPE}",
    )
    # Reassembling segments recomputes the last step, which is cheaper than shuffling all the retained text.
    return (
        _reassemble_texts(deduped_df)
        if family_sizes.measures["segments"]
        else deduped_df.drop("segment")
    )


def _split_into_segments(texts: DataFrame, window: int, max_windows: int) -> DataFrame:
    """Split texts with more than `max_windows` windows so that exactly one `segment` fully contains each window."""
    last_window_start = F.greatest(F.length("text").cast("long") - window, F.lit(0))
    hashed_df = texts.withColumn(
        "digest", F.when(last_window_start >= max_windows, F.sha2("text", 256))
    )
    exploded_df = hashed_df.withColumn(
        "start", F.explode(F.sequence(F.lit(0), last_window_start, F.lit(max_windows)))
    )
    return exploded_df.select(
        "doc_id",
        F.substring(
            "text", (F.col("start") + 1).cast("int"), max_windows + window - 1
        ).alias("text"),
        F.when(F.isnotnull("digest"), F.struct("digest", "start"))
        .cast(_SEGMENT_TYPE)
        .alias("segment"),
    )


def _reassemble_texts(deduped_df: DataFrame) -> DataFrame:
    """Merge segments back into one row per text, passing unsplit texts through."""
    unsplit_df = deduped_df.filter(F.isnull("segment"))
    segments_df = deduped_df.filter(F.isnotnull("segment"))
    by_text = (
        segments_df.select("*", "segment.*").drop("segment").groupBy("doc_id", "digest")
    )
    return unsplit_df.drop("segment").union(
        by_text.applyInArrow(lambda rows: _merge_segments(rows), _RESULT_SCHEMA)
    )


def _merge_segments(segments: pa.Table) -> pa.Table:
    """Merge the segment results of one text, emitting the result once per original input row."""
    starts = segments["start"].to_numpy()
    lengths = segments["n_bytes"].to_numpy()
    size = int((starts + lengths).max())
    data = np.zeros(size, np.uint8)
    is_removed = np.zeros(size, bool)
    for start, length, spans, kept_bytes in zip(
        starts, lengths, segments["removed"], segments["kept"]
    ):
        removal_mask = coverage_mask(
            *(bounds.to_numpy() for bounds in spans.values.flatten()), length
        )
        data[start : start + length][~removal_mask] = np.frombuffer(
            kept_bytes.as_buffer(), np.uint8
        )
        is_removed[start : start + length] |= removal_mask

    boundaries = np.flatnonzero(np.diff(is_removed, prepend=False, append=False))
    remaining = data[~is_removed]
    merged = {
        "doc_id": segments["doc_id"][:1],
        "n_bytes": [size],
        "removed": to_list_array(
            to_struct_array(start=boundaries[::2], end=boundaries[1::2]),
            np.array([len(boundaries) // 2]),
        ),
        "kept": pack_binary(remaining, np.array([len(remaining)])),
    }
    return pa.concat_tables([pa.table(merged)] * np.count_nonzero(starts == 0))


def _assign_blocks(
    texts: DataFrame, sizes_df: DataFrame, num_blocks: int, mean_bytes: int
) -> DataFrame:
    """Compress each row's `text` and assign its `block`, given the `family` and `size` of every row.

    A family is co-located in its `home` block, so content shared by its members is shuffled only once.
    Blocks that would exceed 1.5 times the mean size are salted, with a bucket count proportional to their size.
    """
    home_block = F.pmod(F.xxhash64("family"), F.lit(num_blocks)).alias("home")
    oversized_df = (
        sizes_df.groupBy(home_block)
        .agg(F.sum("size").alias("size"))
        .filter(F.col("size") > 1.5 * mean_bytes)
    )
    salt_counts_df = oversized_df.select(
        "home", F.ceil(F.col("size") * _SHARES_PER_BLOCK / mean_bytes).alias("shares")
    )

    compressed_df = texts.withColumn(
        "packed",
        blockwise_udf(_compress_with_family_keys, "family long, text binary")("text"),
    ).drop("text")
    keyed_df = compressed_df.select("*", "packed.*").select(*texts.columns, home_block)
    salt = F.pmod(F.xxhash64(*texts.columns), "shares")
    block = F.when(F.isnull("shares"), F.col("home")).otherwise(
        F.pmod(F.xxhash64("home", salt), F.lit(num_blocks))
    )
    return lookup(keyed_df, materialize(salt_counts_df).rows, "home").select(
        *texts.columns, block.alias("block")
    )


class _Block:
    """A block's documents, concatenated in ID order so that offsets are consistent across steps."""

    def __init__(self, docs: pa.Table):
        docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.ids = docs["doc_id"]
        self.segments = docs["segment"]
        self.ranks = self.ids.fill_null(MAX_ID).to_numpy()
        texts = map(ZstdDecompressor().decompress, docs["text"].to_pylist())
        self.data, self.offsets = unpack_binary(pa.array(texts, pa.large_binary()))

    def owners(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def ranks_at(self, positions: np.ndarray) -> np.ndarray:
        return self.ranks[self.owners(positions)]


@dataclass(frozen=True)
class _DedupSteps:
    """The per-block and per-shard steps of the deduplication pipeline."""

    window: int
    anchor_shards: int
    piece_shards: int
    crowded_count: int

    def count_anchors(self, block_id: int, docs: pa.Table) -> pa.Table:
        """Count each anchor in the block. Its high 32 bits are the shard key, so only the low 32 bits are sent."""
        anchors, counts = np.unique(
            self._anchor_runs(_Block(docs))[2], return_counts=True
        )
        run_starts, run_lengths = find_runs(anchors >> 32)
        return pa.table(
            {
                "shard": anchors[run_starts] >> 32,
                "sender": np.full(len(run_starts), block_id),
                "anchors": to_list_array(anchors.astype(np.int32), run_lengths),
                "counts": to_list_array(counts.astype(np.int32), run_lengths),
            }
        )

    def find_shared_anchors(self, shard_id: int, counts: pa.Table) -> pa.Table:
        """Return each block's anchors that occur more than once in the corpus, flagging hot ones as `crowded`."""
        anchors = (
            pc.list_flatten(counts["anchors"])
            .to_numpy()
            .view(np.uint32)
            .astype(np.int64)
        )
        _, inverse = np.unique(anchors, return_inverse=True)
        totals = np.bincount(inverse, pc.list_flatten(counts["counts"]).to_numpy())[
            inverse
        ]
        is_shared = totals > 1
        sizes = np.bincount(
            pc.list_parent_indices(counts["anchors"]).to_numpy()[is_shared],
            minlength=len(counts),
        )
        columns = {
            "receiver": counts["sender"],
            "anchors": to_list_array(anchors[is_shared] | (shard_id << 32), sizes),
            "crowded": to_list_array(totals[is_shared] > self.crowded_count, sizes),
        }
        return pa.table(columns).filter(sizes > 0)

    def cut_pieces(
        self, block_id: int, docs: pa.Table, anchor_table: pa.Table
    ) -> pa.Table:
        """Emit the block's candidate duplicate windows: first occurrences as pieces, the rest as back-references."""
        block = _Block(docs)
        shared_anchors = pc.list_flatten(anchor_table["anchors"]).to_numpy()
        hot_anchors = shared_anchors[
            pc.list_flatten(anchor_table["crowded"]).to_numpy()
        ]
        starts, counts, anchors = self._anchor_runs(block)
        is_candidate = _is_in(anchors, shared_anchors)
        starts = starts[is_candidate]
        counts = counts[is_candidate]
        anchors = anchors[is_candidate]

        windows = expand_ranges(starts, counts)
        previous = _previous_occurrence_indices(
            self._run_classes(block.data, starts, counts)
        )
        is_copy = previous >= 0
        anchors = np.repeat(anchors, counts)[~is_copy]
        pieces = self._pieces(block, block_id, windows[~is_copy], anchors, hot_anchors)
        backrefs = self._notes(block_id, windows[is_copy], windows[previous[is_copy]])
        return pa.concat_tables([pieces, backrefs], promote_options="default")

    def judge_pieces(self, rows: pa.Table) -> pa.Table:
        """Find the runs of windows that also appear in an earlier document. Back-references pass through."""
        is_backref = rows["bytes"].is_null()
        pieces = rows.filter(pc.invert(is_backref))
        backrefs = rows.filter(is_backref)
        data, offsets = unpack_binary(pieces["bytes"])
        counts = np.diff(offsets) - self.window + 1
        windows = expand_ranges(offsets[:-1], counts)
        class_ids = self._run_classes(data, offsets[:-1], counts)
        ranks = np.repeat(pieces["detail"].to_numpy(), counts)
        min_ranks = np.full(len(windows), MAX_ID)
        np.minimum.at(min_ranks, class_ids, ranks)

        duplicates = windows[ranks > min_ranks[class_ids]]
        run_starts, run_lengths = find_runs(duplicates - np.arange(len(duplicates)))
        piece_indices = np.searchsorted(offsets, duplicates[run_starts], "right") - 1
        duplicate_runs = _build_verdict_table(
            pieces["place"].to_numpy()[piece_indices]
            + duplicates[run_starts]
            - offsets[piece_indices],
            run_lengths,
            None,
        )
        sources, copy_counts = np.divmod(backrefs["detail"].to_numpy(), _HALF)
        return pa.concat_tables(
            [
                duplicate_runs,
                _build_verdict_table(
                    backrefs["place"].to_numpy(), copy_counts, sources
                ),
            ]
        )

    def remove_losers(self, docs: pa.Table, verdicts: pa.Table) -> pa.Table:
        """Merge the block's duplicate windows into spans and remove them."""
        block = _Block(docs)
        duplicates = _find_duplicate_windows(block, verdicts)
        doc_indices = block.owners(duplicates)
        run_starts, run_lengths = find_runs(
            doc_indices, np.cumsum(np.diff(duplicates, prepend=0) > self.window)
        )
        starts = duplicates[run_starts]
        ends = duplicates[run_starts + run_lengths - 1] + self.window
        doc_indices = doc_indices[run_starts]

        lengths = np.diff(block.offsets)
        removed_bytes = np.bincount(doc_indices, ends - starts, len(docs)).astype(
            np.int64
        )
        spans = to_struct_array(
            start=starts - block.offsets[doc_indices],
            end=ends - block.offsets[doc_indices],
        )
        return pa.table(
            {
                "doc_id": block.ids,
                "n_bytes": lengths,
                "removed": to_list_array(
                    spans, np.bincount(doc_indices, minlength=len(docs))
                ),
                "kept": pack_binary(
                    block.data[~coverage_mask(starts, ends, len(block.data))],
                    lengths - removed_bytes,
                ),
                "segment": block.segments,
            }
        )

    def _anchor_runs(self, block: _Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start offset, window count and anchor of each run of windows that share an anchor."""
        anchor_length = max(8, self.window // 16 * 8)
        min_hashes = _hash_windows(sliding_uint64(block.data), anchor_length)
        min_hashes |= 1
        num_covered = 1
        num_candidates = self.window - anchor_length + 1
        while num_covered < num_candidates:
            step = min(num_covered, num_candidates - num_covered)
            min_hashes[:-step] = np.minimum(min_hashes[:-step], min_hashes[step:])
            num_covered += step

        # Hashes are odd, so zero is a safe sentinel for positions where no full window starts.
        tail_lengths = np.minimum(np.diff(block.offsets), self.window - 1)
        min_hashes[expand_ranges(block.offsets[1:] - tail_lengths, tail_lengths)] = 0
        starts, counts = find_runs(min_hashes)
        is_valid = min_hashes[starts] != 0
        anchors = mix64(min_hashes[starts[is_valid]]) % np.uint64(
            self.anchor_shards << 32
        )
        return starts[is_valid], counts[is_valid], anchors.astype(np.int64)

    def _run_classes(
        self, data: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Compute `_window_classes` for runs of windows, deduplicating identical runs before suffix sorting."""
        lengths = counts + self.window - 1
        run_codes = (
            extract_byte_ranges(data, starts, lengths)
            .dictionary_encode()
            .indices.to_numpy()
        )
        _, first_indices = np.unique(run_codes, return_index=True)
        positions = np.flatnonzero(
            coverage_mask(
                starts[first_indices],
                starts[first_indices] + lengths[first_indices],
                len(data),
            )
        )
        windows = expand_ranges(
            np.searchsorted(positions, starts[first_indices]), counts[first_indices]
        )
        return self._window_classes(data[positions], windows)[
            expand_ranges(lengths_to_offsets(counts[first_indices])[run_codes], counts)
        ]

    def _window_classes(self, data: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Assign an equivalence class ID to each window in `data`. IDs match if and only if the bytes do."""
        window_indices = np.full(len(data), -1, np.int32)
        window_indices[windows] = np.arange(len(windows))
        sort_order = window_indices[build_suffix_array(data, self.window)]
        sort_order = sort_order[sort_order >= 0]
        words = sliding_uint64(data)
        starts = windows[sort_order]
        is_new = np.zeros(len(windows), bool)
        for offset in _uint64_offsets(self.window):
            is_new |= run_start_mask(words[offset:][starts])
        class_ids = np.empty(len(windows), np.int64)
        class_ids[sort_order] = np.cumsum(is_new) - 1
        return class_ids

    def _pieces(
        self,
        block: _Block,
        block_id: int,
        windows: np.ndarray,
        anchors: np.ndarray,
        hot_anchors: np.ndarray,
    ) -> pa.Table:
        shard_keys = anchors.astype(np.uint64)
        is_hot = _is_in(anchors, hot_anchors)
        if is_hot.any():
            words = sliding_uint64(block.data)
            hashes = np.uint64(0)
            for offset in _uint64_offsets(self.window):
                hashes = mix64(hashes ^ words[windows[is_hot] + offset])
            shard_keys[is_hot] = hashes
        run_starts, run_lengths = find_runs(
            windows - np.arange(len(windows)), shard_keys
        )
        starts = windows[run_starts]
        lengths = run_lengths + self.window - 1
        return pa.table(
            {
                "shard": self._shards(shard_keys[run_starts]),
                "place": block_id * _HALF + starts,
                "detail": block.ranks_at(starts),
                "bytes": extract_byte_ranges(block.data, starts, lengths),
            }
        )

    def _notes(
        self, block_id: int, copies: np.ndarray, sources: np.ndarray
    ) -> pa.Table:
        """Build back-references, routed via an arbitrary shard to this block's last step to avoid a second sort."""
        run_starts, run_lengths = find_runs(
            copies - np.arange(len(copies)), copies - sources
        )
        locations = block_id * _HALF + copies[run_starts]
        details = sources[run_starts] * _HALF + run_lengths
        return pa.table(
            {
                "shard": self._shards(locations.astype(np.uint64)),
                "place": locations,
                "detail": details,
            }
        )

    def _shards(self, shard_keys: np.ndarray) -> np.ndarray:
        return (mix64(shard_keys) % np.uint64(self.piece_shards)).astype(np.int64)


def _compute_family_keys(texts: pa.Array) -> pa.Array:
    """Compute each text's MinHash family key, independent of adjacent rows. Texts with no shingle get the max hash."""
    data, offsets = unpack_binary(texts)
    lengths = np.diff(offsets)
    max_hash = ~np.uint64(0)
    hashes = np.append(_hash_windows(sliding_uint64(data), _FAMILY_BYTES), max_hash)
    tail_lengths = np.minimum(lengths, _FAMILY_BYTES - 1)
    hashes[expand_ranges(offsets[1:] - tail_lengths, tail_lengths)] = max_hash
    return pa.array(
        np.where(lengths > 0, np.minimum.reduceat(hashes, offsets[:-1]), max_hash).view(
            np.int64
        )
    )


def _compress_with_family_keys(texts: pa.Array) -> pa.Array:
    compressed = pa.array(
        map(ZstdCompressor(level=1).compress, texts.to_pylist()), pa.binary()
    )
    return to_struct_array(family=_compute_family_keys(texts), text=compressed)


def _build_verdict_table(
    locations: np.ndarray, counts: np.ndarray, sources: np.ndarray | None
) -> pa.Table:
    block_ids, starts = np.divmod(locations, _HALF)
    source = pa.nulls(len(locations), pa.int64()) if sources is None else sources
    return pa.table(
        {"receiver": block_ids, "start": starts, "count": counts, "source": source}
    )


def _find_duplicate_windows(block: _Block, verdicts: pa.Table) -> np.ndarray:
    """Return the offsets of windows flagged by a shard, their copies, and copies from earlier documents in the block."""
    is_confirmed = verdicts["source"].is_null()
    duplicate_runs = verdicts.filter(is_confirmed)
    backrefs = verdicts.filter(pc.invert(is_confirmed))
    is_duplicate = np.zeros(len(block.data), bool)
    is_duplicate[
        expand_ranges(
            duplicate_runs["start"].to_numpy(), duplicate_runs["count"].to_numpy()
        )
    ] = True

    # Each copy points to the previous equal window. Pointer doubling resolves the chain to the first occurrence.
    copies = expand_ranges(backrefs["start"].to_numpy(), backrefs["count"].to_numpy())
    origins = np.arange(len(block.data))
    origins[copies] = expand_ranges(
        backrefs["source"].to_numpy(), backrefs["count"].to_numpy()
    )
    unresolved = copies
    while len(unresolved):
        parents = origins[unresolved]
        origins[unresolved] = grandparents = origins[parents]
        unresolved = unresolved[grandparents != parents]
    is_duplicate[copies] = is_duplicate[origins[copies]] | (
        block.ranks_at(origins[copies]) < block.ranks_at(copies)
    )
    return np.flatnonzero(is_duplicate)


def _previous_occurrence_indices(values: np.ndarray) -> np.ndarray:
    """Return the index of each value's previous occurrence, or -1. Values must be small non-negative integers."""
    keys = np.sort((values << 32) | np.arange(len(values)))
    indices = keys & 0xFFFFFFFF
    previous = np.empty(len(values), np.int64)
    previous[indices] = np.where(run_start_mask(keys >> 32), -1, np.roll(indices, 1))
    return previous


def _hash_windows(words: np.ndarray, length: int) -> np.ndarray:
    """Hash the `length` bytes starting at each position, given the text's sliding 64-bit words."""
    hashes = np.zeros(len(words), np.uint64)
    for offset in _uint64_offsets(length):
        shifted = words[offset:]
        hashes[: len(shifted)] ^= shifted
        hashes *= GOLDEN_GAMMA
        hashes ^= hashes >> 32
    return hashes


def _uint64_offsets(length: int) -> list[int]:
    return [*range(0, length - 8, 8), length - 8]


def _is_in(values: np.ndarray, members: np.ndarray) -> np.ndarray:
    return pc.is_in(values, pa.array(members)).to_numpy(zero_copy_only=False)
