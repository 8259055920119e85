"""Benchmark decontamination using suffix arrays over the training text.

Each task splits its documents into shards and builds a word-level suffix array per shard. Every
suffix of every benchmark item is then binary-searched in it, extending one word at a time until it no
longer matches. This gives the longest exact matches and their positions. The corpus is not shuffled,
so duplicates and common passages cannot cause data skew.

Tasks also tokenize the benchmark items and write them to the shared folder in blocks of bounded size.
Each shard is searched against every block in turn, so the corpus is read once regardless of benchmark size.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator, Sequence
from functools import partial
from urllib.parse import unquote, urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closeout.llm.arrays import (
    run_start_mask,
    coverage_mask,
    expand_ranges,
    lengths_to_offsets,
)
from closeout.llm.corpus import unique_column_name
from closeout.llm.suffix_array import build_suffix_array
from closeout.llm.texts import (
    blockwise_udf,
    to_list_array,
    pack_binary,
    to_struct_array,
    unpack_binary,
    utf8,
)
from closeout.sources.files import HadoopFileSystem
from closeout.sources.scratch import shared_folder

MIN_WORDS = 10
SHARD_BYTES = 4 << 20

# Maximum benchmark text a task holds in memory. A larger benchmark takes several passes over each shard.
PASS_BYTES = 8 << 20

_OVERLAP_SCHEMA = "n_words long, hit_words array<long>, matches array<struct<item_id: string, start: long, length: long>>"
_BLOCK_SCHEMA = "ids array<string>, vocabulary array<binary>, symbols array<int>, offsets array<long>"

# Sentinel for the end of a text and for words outside the benchmark vocabulary.
_GAP_SYMBOL = 0


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = MIN_WORDS,
    shard_bytes: int = SHARD_BYTES,
    pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """Compute each document's overlap with the items (`item_id`, `text`) in `benchmark`.

    Words are runs of digits, case-insensitive ASCII letters and non-ASCII characters. A match is at least
    `min_words` consecutive words of an item, or the whole of a shorter item. Returns `doc_id`, `n_words`,
    `hit_words` (zero-based positions of all matched words) and `matches`: for each matched item, its id
    as a string and the `start` and `length` of its longest match. Ties go to the earliest match.

    Null and empty texts have no words and match nothing. Items are deduplicated; those with a null or
    non-unique id are still searched. Each row's result depends only on its own full text.
    """
    overlap_df = _with_overlap(
        docs.select("doc_id", "text"),
        "overlap",
        benchmark,
        min_words,
        shard_bytes,
        pass_bytes,
    )
    return overlap_df.select("doc_id", "overlap.*")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = MIN_WORDS,
    shard_bytes: int = SHARD_BYTES,
    pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """Drop the rows of `docs` for which `benchmark_overlap` finds a match, preserving all columns."""
    overlap_col = unique_column_name(docs, "overlap")
    overlap_df = _with_overlap(
        docs, overlap_col, benchmark, min_words, shard_bytes, pass_bytes
    )
    return overlap_df.filter(F.size(F.col(overlap_col)["matches"]) == 0).drop(
        overlap_col
    )


def _with_overlap(
    docs: DataFrame,
    name: str,
    benchmark: DataFrame,
    min_words: int,
    shard_bytes: int,
    pass_bytes: int,
) -> DataFrame:
    search = partial(
        _find_overlaps, files=_write_blocks(benchmark, pass_bytes), min_words=min_words
    )
    return docs.withColumn(
        name, blockwise_udf(search, _OVERLAP_SCHEMA, shard_bytes)(utf8("text"))
    )


def _write_blocks(benchmark: DataFrame, pass_bytes: int) -> list[str]:
    """Write the distinct items as one Parquet file per block and return the names tasks use to locate them."""
    items = benchmark.select(
        F.col("item_id").cast("string"), utf8("text").alias("text")
    ).distinct()
    blocks = items.coalesce(_estimate_batch_count(benchmark, pass_bytes)).mapInArrow(
        partial(_item_blocks, pass_bytes), _BLOCK_SCHEMA
    )
    spark = benchmark.sparkSession
    shared_dir = shared_folder(spark)
    path = (
        HadoopFileSystem(spark, shared_dir).temporary_folder(
            f"{shared_dir}/closeout/working"
        )
        + "/blocks"
    )
    blocks.write.option("maxRecordsPerFile", 1).parquet(path)
    return [
        _distribute_file(spark, uri)
        for uri in sorted(spark.read.schema(_BLOCK_SCHEMA).parquet(path).inputFiles())
    ]


def _distribute_file(spark: SparkSession, uri: str) -> str:
    """Return a name for `SparkFiles.get`. Mounted files are read in place; executors download all others."""
    parsed_uri = urlsplit(uri)
    if parsed_uri.scheme == "file":
        return unquote(parsed_uri.path)
    spark.sparkContext.addFile(uri)
    return posixpath.basename(parsed_uri.path)


def _read_blocks(files: Sequence[str]) -> Iterator[pa.RecordBatch]:
    for name in files:
        with pq.ParquetFile(SparkFiles.get(name)) as file:
            yield from file.read(use_threads=False).to_batches(1)


def _item_blocks(
    pass_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per batch of items, with their ids, vocabulary and texts encoded by `_encode_words`."""
    for ids, texts in _item_batches(batches, pass_bytes):
        words, word_offsets = _tokenize(pa.array(texts, pa.binary()))
        vocabulary = words.unique()
        symbols, offsets = _encode_words(words, word_offsets, vocabulary)
        columns = [
            pa.array(ids, pa.string()),
            vocabulary,
            symbols.view(np.int32),
            offsets,
        ]
        row = [to_list_array(column, np.array([len(column)])) for column in columns]
        yield pa.record_batch(row, ["ids", "vocabulary", "symbols", "offsets"])


def _item_batches(
    batches: Iterator[pa.RecordBatch], pass_bytes: int
) -> Iterator[tuple[list[str | None], list[bytes]]]:
    """Yield item ids and texts in batches of at most `pass_bytes`. An oversized item gets its own batch."""
    ids, texts, batch_bytes = [], [], 0
    for batch in batches:
        for item_id, text in zip(
            batch["item_id"].to_pylist(), batch["text"].to_pylist()
        ):
            item_bytes = len(item_id or "") + len(text)
            if ids and batch_bytes + item_bytes > pass_bytes:
                yield ids, texts
                ids, texts, batch_bytes = [], [], 0
            ids.append(item_id)
            texts.append(text)
            batch_bytes += item_bytes
    if ids:
        yield ids, texts


def _estimate_batch_count(benchmark: DataFrame, pass_bytes: int) -> int:
    return (
        benchmark.agg(F.sum(F.length(utf8("text")) + 1)).first()[0] or 0
    ) // pass_bytes + 1


def _find_overlaps(texts: pa.Array, files: Sequence[str], min_words: int) -> pa.Array:
    """Compute each text's overlap with the benchmark items in `files`, reading one file at a time."""
    words, word_offsets = _tokenize(texts)
    offsets = word_offsets + np.arange(len(word_offsets))
    match_lengths = np.zeros(offsets[-1], np.int64)
    matches: list[list[tuple[str | None, int, int]]] = [[] for _ in range(len(texts))]
    for block in _read_blocks(files):
        items = _BenchmarkBlock(block, min_words)
        shard = _ShardIndex(
            words, word_offsets, items.vocabulary, depth=items.lengths.max(initial=0)
        )
        for (doc, item), span in items.search(shard, match_lengths).items():
            matches[doc].append((items.ids[item].as_py(), *span))

    starts = np.flatnonzero(match_lengths)
    hits = np.flatnonzero(
        coverage_mask(starts, starts + match_lengths[starts], len(match_lengths))
    )
    hit_docs = np.searchsorted(offsets, hits, "right") - 1
    match_type = pa.struct(
        {"item_id": pa.string(), "start": pa.int64(), "length": pa.int64()}
    )
    return to_struct_array(
        n_words=np.diff(word_offsets),
        hit_words=to_list_array(
            hits - offsets[hit_docs], np.bincount(hit_docs, minlength=len(texts))
        ),
        matches=pa.array(matches, pa.list_(match_type)),
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split `texts` into a flat array of lowercased words and return it with the per-text offsets."""
    data, offsets = unpack_binary(texts)
    lower = data | (((data - np.uint8(ord("A"))) < 26).view(np.uint8) << 5)
    in_word = (
        ((lower - np.uint8(ord("a"))) < 26)
        | ((lower - np.uint8(ord("0"))) < 10)
        | (lower > 0x7F)
    )
    is_boundary = run_start_mask(in_word)
    is_boundary[offsets[offsets < len(data)]] = True
    boundaries = np.flatnonzero(is_boundary)
    is_word = in_word[boundaries]
    words = pack_binary(lower[in_word], np.diff(boundaries, append=len(data))[is_word])
    return words, np.searchsorted(boundaries[is_word], offsets)


def _encode_words(
    words: pa.Array, offsets: np.ndarray, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the words as one-based `vocabulary` ids, with a gap symbol after each text, and the new offsets."""
    word_ids = (pc.index_in(words, vocabulary).fill_null(-1).to_numpy() + 1).astype(
        np.uint32
    )
    return np.insert(word_ids, offsets[1:], _GAP_SYMBOL), offsets + np.arange(
        len(offsets)
    )


class _ShardIndex:
    """Suffix array over a shard of documents. Consecutive out-of-vocabulary words collapse into one gap symbol."""

    def __init__(
        self,
        words: pa.Array,
        word_offsets: np.ndarray,
        vocabulary: pa.Array,
        depth: int,
    ):
        symbols, self.offsets = _encode_words(words, word_offsets, vocabulary)
        self.positions = np.flatnonzero(
            (symbols != _GAP_SYMBOL) | run_start_mask(symbols)
        )
        self.symbols = symbols[self.positions]
        self.order = build_suffix_array(self.symbols, depth)

    def lower_bounds(
        self, low: np.ndarray, high: np.ndarray, depth: int, wanted: np.ndarray
    ) -> np.ndarray:
        """Binary-search each range of suffixes sharing `depth` words for the first whose next symbol is >= `wanted`."""
        low, high = low.copy(), high.copy()
        while len(active_ranges := np.flatnonzero(low < high)):
            middle = (low[active_ranges] + high[active_ranges]) // 2
            is_below = self.symbols[self.order[middle] + depth] < wanted[active_ranges]
            low[active_ranges[is_below]] = middle[is_below] + 1
            high[active_ranges[~is_below]] = middle[~is_below]
        return low

    def owners(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1


class _BenchmarkBlock:
    """A block of encoded benchmark items to match against a shard."""

    def __init__(self, block: pa.RecordBatch, min_words: int):
        self.ids, self.vocabulary, symbols, offsets = (
            column[0].values for column in block.columns
        )
        self.symbols = symbols.to_numpy().view(np.uint32)
        self.offsets = offsets.to_numpy()
        self.lengths = np.diff(self.offsets) - 1
        self.shortest_quotes = np.clip(self.lengths, 1, min_words)

    def search(
        self, shard: _ShardIndex, match_lengths: np.ndarray
    ) -> dict[tuple[int, int], tuple[int, int]]:
        """Return the start and length of the longest match for each (document, item) pair.

        Updates `match_lengths` in place with the maximum length of a match starting at each shard position.
        """
        longest_matches = {}
        for length, items, low, high in self._quotes(shard):
            # Many suffixes can match the same range, so deduplicate the ranges before expanding them.
            range_starts, first_indices, range_ids = np.unique(
                low, return_index=True, return_inverse=True
            )
            range_sizes = high[first_indices] - range_starts
            starts = shard.positions[
                shard.order[expand_ranges(range_starts, range_sizes)]
            ]
            match_lengths[starts] = np.maximum(match_lengths[starts], length)
            for doc, item, start in _find_first_matches(
                shard, starts, range_sizes, range_ids, items
            ):
                longest_matches[doc, item] = (start, length)
        return longest_matches

    def _quotes(
        self, shard: _ShardIndex
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each match length, ascending, with the item and suffix array range of every suffix matching that far."""
        counts = self.lengths - self.shortest_quotes + 1
        suffixes = expand_ranges(self.offsets[:-1], counts)
        items = np.repeat(np.arange(len(counts)), counts)
        low = np.zeros_like(suffixes)
        high = np.full_like(suffixes, len(shard.order))
        depth = 0
        while len(suffixes):
            next_symbols = self.symbols[suffixes + depth]
            low = shard.lower_bounds(low, high, depth, next_symbols)
            high = shard.lower_bounds(low, high, depth, next_symbols + 1)
            is_match = (low < high) & (next_symbols != _GAP_SYMBOL)
            suffixes = suffixes[is_match]
            items = items[is_match]
            low = low[is_match]
            high = high[is_match]
            depth += 1
            if (meets_min_length := self.shortest_quotes[items] <= depth).any():
                yield depth, items[meets_min_length], low[meets_min_length], high[
                    meets_min_length
                ]


def _find_first_matches(
    shard: _ShardIndex,
    starts: np.ndarray,
    range_sizes: np.ndarray,
    range_ids: np.ndarray,
    items: np.ndarray,
) -> Iterator[tuple[int, int, int]]:
    """Return (document, item, word position) for the earliest match of each document and item sharing a range.

    `starts` holds the ranges' positions in groups of `range_sizes`; `range_ids` maps each of `items` to a range.
    """
    packed_keys = np.sort(
        (np.repeat(np.arange(len(range_sizes)), range_sizes) << 32) | starts
    )
    ranges = packed_keys >> 32
    starts = packed_keys & 0xFFFFFFFF
    is_first = run_start_mask(ranges, shard.owners(starts))
    doc_counts = np.bincount(ranges[is_first])

    range_ids, items = np.divmod(np.unique((range_ids << 32) | items), 1 << 32)
    starts = starts[is_first][
        expand_ranges(lengths_to_offsets(doc_counts)[range_ids], doc_counts[range_ids])
    ]
    items, starts = np.divmod(
        np.sort((np.repeat(items, doc_counts[range_ids]) << 32) | starts), 1 << 32
    )
    docs = shard.owners(starts)
    is_first = run_start_mask(items, docs)
    return zip(
        docs[is_first].tolist(),
        items[is_first].tolist(),
        (starts - shard.offsets[docs])[is_first].tolist(),
    )
