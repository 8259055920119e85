"""Language identification using bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams (its profile). The filters share hash
functions and are stored together, one bit per language in each slot. ANDing an n-gram's slots
therefore gives a bitmask of all languages containing it in a single lookup. A text's hits are
counted per language, and each count is corrected for that filter's false positive rate.

A profile covers nearly all text in a small alphabet, but only a fraction of it in a large one such
as Chinese. Scores are therefore normalized by the profile's coverage of its own training text.
A short text may contain no profile n-grams by chance, so the filters also store each language's letters.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closeout.errors import CloseoutError
from closeout.llm.arrays import GOLDEN_GAMMA, find_runs
from closeout.llm.corpus import nested_literal, unique_column_name
from closeout.llm.texts import (
    BLOCK_SIZE,
    iter_block_slices,
    blockwise_udf,
    to_struct_array,
    utf8,
)
from closeout.sources.scratch import materialize

UNDETERMINED = "und"
NGRAM_LENGTHS = (2, 3, 5)
_UNIGRAM_LENGTHS = (1,)

# A profile keeps n-grams with a relative frequency of at least 1 / PROFILE_SIZE, so it has at most this many.
PROFILE_SIZE = 200_000

# Exclude n-grams that are this many times as frequent in another language, as they likely come from quotations.
FOREIGN_RATIO = 8

# Minimum score (the estimated fraction of a text in its predicted language) required to pass the filter.
MIN_SCORE = 0.3

# Weight of a text's letters, as an equivalent number of n-grams. Scaled by (1 - coverage) for each language.
LETTER_WEIGHT = 20

# The filters take 128 KiB per language regardless of corpus size, which bounds the data sent to tasks.
SLOT_BITS, MAX_LANGUAGES = 20, 512

# Bit offsets of the slot indices within an n-gram's hash.
_SLOT_SHIFTS = (64 - SLOT_BITS, 64 - 2 * SLOT_BITS)

# Number of characters hashed per chunk. Only a block that ends in a long text exceeds this.
_CHUNK_SIZE = 2 * BLOCK_SIZE
_WORD_CHUNK_PATTERN = re.compile(rf"(?s).{{1,{_CHUNK_SIZE}}}\S*")

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom filters for `languages`, by descending training size. Language `i` uses bit `i % 8` of `planes[i // 8]`.

    `coverage` is the fraction of n-gram occurrences in each language's training text that its filter contains.
    """

    languages: Sequence[str]
    planes: np.ndarray
    coverage: np.ndarray | float = 1.0

    def false_positive_rates(self) -> np.ndarray:
        """Return the false positive rate of each language's Bloom filter."""
        set_bits = [
            np.bincount(plane, minlength=256) @ _BITS_OF_BYTE for plane in self.planes
        ]
        return (np.ravel(set_bits)[: len(self.languages)] / (1 << SLOT_BITS)) ** len(
            _SLOT_SHIFTS
        )

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the predicted `lang` and its `score`, the estimated fraction of the full text in it.

        The score is the text's n-gram hit rate divided by the language's `coverage`, clipped to [0, 1]. The fewer
        n-gram hits are expected, the more weight the letter hit rate gets. The top-scoring language is chosen.
        If several score above 0.5, their profiles overlap and the one with the highest hit rate is chosen.

        Returns `und` with score 0 if the text is null or has no letters, or if no languages were
        trained. Ties go to the language with the most training text, and then by name.
        """
        labels = pa.array([*self.languages, UNDETERMINED])
        fp_rates = self.false_positive_rates()

        def compute_hit_rates(
            texts: pa.Array, lengths: Sequence[int]
        ) -> tuple[np.ndarray, np.ndarray]:
            hits, totals = self._popcounts(texts, lengths)
            return (hits / np.maximum(totals, 1)[:, None] - fp_rates) / np.maximum(
                1 - fp_rates, 1e-9
            ), totals

        def predict_block(texts: pa.Array) -> pa.Array:
            (ngram_rates, totals), (letter_rates, _) = compute_hit_rates(
                texts, NGRAM_LENGTHS
            ), compute_hit_rates(texts, _UNIGRAM_LENGTHS)
            ngram_counts = np.maximum(totals, 1)[:, None]
            letter_weights = LETTER_WEIGHT * (1 - self.coverage)
            scores = (ngram_counts * ngram_rates + letter_weights * letter_rates) / (
                ngram_counts * self.coverage + letter_weights
            )
            undetermined = np.where(totals == 0, np.inf, -np.inf)
            best_indices = np.column_stack(
                [np.where(scores > 0.5, 1 + ngram_rates, scores), undetermined]
            ).argmax(axis=1)
            best_scores = np.column_stack([scores, np.zeros(len(texts))])[
                np.arange(len(texts)), best_indices
            ]
            return to_struct_array(
                lang=labels.take(best_indices), score=best_scores.clip(0, 1)
            )

        return blockwise_udf(predict_block, "lang string, score double")(utf8(text))

    def _popcounts(
        self, texts: pa.Array, lengths: Sequence[int] = NGRAM_LENGTHS
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's Bloom filter hit count per language and its total n-gram count."""
        hits = np.zeros((len(texts), len(self.planes), 8))
        totals = np.zeros(len(texts), np.int64)
        for hashes, counts in _hash_ngrams(texts, lengths=lengths):
            slots = [
                ((hashes >> shift) & ((1 << SLOT_BITS) - 1)).view(np.int64)
                for shift in _SLOT_SHIFTS
            ]
            row_offsets = np.repeat(np.arange(len(texts)) * 256, counts)
            for plane_index, plane in enumerate(self.planes):
                masks = np.bitwise_and.reduce([plane.take(slot) for slot in slots])
                mask_counts = np.bincount(
                    row_offsets + masks, minlength=256 * len(texts)
                ).reshape(-1, 256)
                hits[:, plane_index] += mask_counts @ _BITS_OF_BYTE
            totals += counts
        return hits.reshape(len(texts), -1)[:, : len(self.languages)], totals


def train_language_filters(
    docs: DataFrame, profile_size: int = PROFILE_SIZE
) -> LanguageFilters:
    """Train a filter per `lang` from the n-grams of each full `text`. Rows with a null or `und` label are ignored."""
    labelled = docs.filter(F.col("lang") != UNDETERMINED).select(
        "lang", utf8("text").alias("text")
    )
    partial_counts = labelled.mapInArrow(
        _count_ngrams, "lang string, is_letter boolean, ngram long, count long"
    )
    counts = materialize(
        partial_counts.groupBy("lang", "is_letter", "ngram").agg(
            F.sum("count").alias("count")
        )
    ).rows
    totals_df = (
        counts.filter(~F.col("is_letter"))
        .groupBy("lang")
        .agg(F.sum("count").alias("size"))
    )
    totals = dict(totals_df.orderBy(F.desc("size"), "lang").take(MAX_LANGUAGES + 1))
    if len(totals) > MAX_LANGUAGES:
        raise CloseoutError(
            f"The column lang has over {MAX_LANGUAGES} values; are they language codes?"
        )

    planes = np.zeros((-(-len(totals) // 8), 1 << SLOT_BITS), np.uint8)
    profiles = materialize(_build_profiles(counts, totals, profile_size)).rows
    profile_totals = dict(
        profiles.filter(~F.col("is_letter"))
        .groupBy("language")
        .agg(F.sum("count"))
        .collect()
    )
    coverage = np.array(
        [
            profile_totals.get(index, 0) / total
            for index, total in enumerate(totals.values())
        ]
    )
    slots = _compute_filter_slots(profiles)
    for index, plane in enumerate(planes):
        bit = F.expr("shiftleft(1, language % 8)")
        masks = (
            slots.filter(F.floor(F.col("language") / 8) == index)
            .groupBy("slot")
            .agg(F.bit_or(bit))
            .toArrow()
        )
        plane[masks[0].to_numpy()] = masks[1].to_numpy()
    return LanguageFilters(list(totals), planes, coverage)


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` for each row, using only its text. See `LanguageFilters.predict`."""
    predictions = docs.select("doc_id", filters.predict("text").alias("found"))
    return predictions.select(
        "doc_id", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def filter_by_language(
    docs: DataFrame,
    filters: LanguageFilters,
    wanted: Sequence[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep rows whose text is in a `wanted` language (default: any trained language), preserving all columns.

    Rows with null text, no letters or a score below `min_score` are dropped. If the filters have no
    trained languages and `wanted` is not set, every text containing a letter is kept.
    """
    if not filters.languages and wanted is None:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    col_name = unique_column_name(docs, "language")
    prediction = F.col(col_name)
    is_accepted = prediction["lang"].isin(
        list(filters.languages if wanted is None else wanted)
    ) & (prediction["score"] >= min_score)
    return (
        docs.withColumn(col_name, filters.predict("text"))
        .filter(is_accepted)
        .drop(col_name)
    )


def _hash_ngrams(
    texts: pa.Array,
    chunk_size: int = _CHUNK_SIZE,
    lengths: Sequence[int] = NGRAM_LENGTHS,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of n-gram hashes, flattened across `texts`, with each batch's count per text.

    N-grams are taken from lowercased runs of letters, padded with a space on each side.
    """
    padded = [f" {_lower_case(text)} " for text in texts.to_pylist()]
    ends = np.cumsum([len(text) for text in padded])
    joined = "".join([*padded, " " * max(lengths)])
    for offset in range(0, ends[-1], chunk_size):
        for starts, hashes in _hash_ngrams_with_positions(
            joined[offset : offset + chunk_size + max(lengths)], lengths
        ):
            yield hashes, np.diff(np.searchsorted(starts, ends - offset), prepend=0)


def _lower_case(text: bytes) -> str:
    """Lowercase text in word-aligned chunks, since lowercasing needs 12 bytes of temporary memory per character."""
    return "".join(
        map(str.lower, _WORD_CHUNK_PATTERN.findall(text.decode(errors="replace")))
    )


def _hash_ngrams_with_positions(
    text: str, lengths: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield n-gram start positions and hashes per length. The last `max(lengths)` characters are lookahead only."""
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
    is_letter = np.strings.isalpha(codes.view("<U1"))
    codes = codes * is_letter + np.uint64(1)
    size = len(text) - max(lengths)

    hashes = np.zeros(size, np.uint64)
    is_interior_alpha = np.ones(size, bool)
    for length in range(1, max(lengths) + 1):
        hashes ^= codes[length - 1 :][:size]
        hashes *= GOLDEN_GAMMA
        if length > 2:
            is_interior_alpha &= is_letter[length - 2 :][:size]
        if length in lengths:
            in_word = (
                is_interior_alpha
                if length > 2
                else is_letter[:size] | is_letter[length - 1 :][:size]
            )
            starts = np.flatnonzero(in_word)
            yield starts, hashes.take(starts)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate n-gram and letter counts by language within each batch to reduce shuffle volume."""
    for batch in batches:
        for language, lengths in product(
            batch["lang"].unique(), (NGRAM_LENGTHS, _UNIGRAM_LENGTHS)
        ):
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            ngrams = np.zeros(0, np.uint64)
            counts = np.zeros(0, np.int64)
            for block_slice in iter_block_slices(texts):
                block_counts = [
                    np.unique(hashes, return_counts=True)
                    for hashes, _ in _hash_ngrams(texts[block_slice], lengths=lengths)
                ]
                ngrams, counts = _sum_by_ngram(
                    *map(np.concatenate, zip((ngrams, counts), *block_counts))
                )
            key_columns = {
                "lang": pa.repeat(language, len(ngrams)),
                "is_letter": pa.repeat(lengths == _UNIGRAM_LENGTHS, len(ngrams)),
            }
            yield pa.record_batch(
                {**key_columns, "ngram": ngrams.view(np.int64), "count": counts}
            )


def _sum_by_ngram(
    ngrams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(ngrams, kind="stable")
    run_starts, _ = find_runs(ngrams[order])
    return ngrams[order[run_starts]], np.add.reduceat(counts[order], run_starts)


def _build_profiles(
    counts: DataFrame, totals: dict[str, int], profile_size: int
) -> DataFrame:
    """Return the counts of each language's characteristic n-grams and letters. `language` is its index in `totals`."""
    language_stats = {
        name: {"number": index, "total": total}
        for index, (name, total) in enumerate(totals.items())
    }
    language = nested_literal(
        language_stats, "map<string, struct<number: int, total: long>>"
    )[F.col("lang")]
    frequencies = counts.withColumns(
        {"language": language["number"], "share": F.col("count") / language["total"]}
    )
    candidates = frequencies.filter(
        F.col("is_letter") | (F.col("share") >= 1 / profile_size)
    )
    with_max_frequency = candidates.withColumn(
        "highest", F.max("share").over(Window.partitionBy("ngram"))
    )
    profiles = with_max_frequency.filter(
        F.col("share") * FOREIGN_RATIO > F.col("highest")
    )
    return profiles.select("language", "is_letter", "ngram", "count")


def _compute_filter_slots(profiles: DataFrame) -> DataFrame:
    """Return the `language` index and `slot` of each Bloom filter bit to set."""
    slots = [
        F.shiftrightunsigned("ngram", shift).bitwiseAND((1 << SLOT_BITS) - 1)
        for shift in _SLOT_SHIFTS
    ]
    return profiles.select("language", F.explode(F.array(*slots)).alias("slot"))
