"""Count duplicate rows in a mostly unique table without shuffling the unique rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closeout.operators.frames import quoted
from closeout.sources.scratch import materialize

# Maximum number of 64-bit words in the Bloom filter of duplicate ids, which also caps the rows broadcast.
BLOOM_FILTER_WORDS = 2**18


def deduplicate_with_counts(
    df: DataFrame, id_column: str, filter_words: int = BLOOM_FILTER_WORDS
) -> DataFrame:
    """Return each distinct row with its occurrence count in `copies`.

    Duplicate rows share an id, so ids are counted first and the duplicated ones go into a Bloom filter.
    Only rows that match it are compared in full. A saturated filter gives more false positives, but counts stay exact.
    """
    columns = list(map(quoted, df.columns))
    row_id = quoted(id_column)
    id_hash = f"xxhash64({row_id})"
    word_index = F.expr(f"pmod({id_hash}, {filter_words})")
    bit_mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({id_hash}, {shift}) & 63))"
            for shift in (46, 52, 58)
        )
    )

    duplicate_ids = (
        df.groupBy(row_id).agg(F.count("*").alias("copies")).filter("copies > 1")
    )
    bloom_filter = materialize(
        duplicate_ids.groupBy(word_index.alias("_slot")).agg(
            F.bit_or(bit_mask).alias("_word")
        )
    )
    default_count = F.lit(1).cast("bigint").alias("copies")
    if not bloom_filter.count:
        return df.select(*columns, default_count)

    joined = df.join(
        F.broadcast(bloom_filter.rows), word_index == F.col("_slot"), "left"
    )
    is_possible_duplicate = F.col("_word").bitwiseAND(bit_mask).eqNullSafe(bit_mask)
    candidate_counts = (
        joined.filter(is_possible_duplicate)
        .groupBy(*columns)
        .agg(F.count("*").alias("copies"))
    )
    return (
        joined.filter(~is_possible_duplicate)
        .select(*columns, default_count)
        .unionByName(candidate_counts)
    )
