"""Queries that run each operator with its default settings over a full corpus directory.

For operators that return text or token IDs, the queries report sizes and digests instead, which is
enough to compare two runs.
"""

from __future__ import annotations

import hashlib
import os
from pathlib import Path
from typing import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closeout.errors import CloseoutError
from closeout.llm import bpe
from closeout.llm.bpe_vocabulary import Vocabulary, load_vocabulary
from closeout.llm.corpus import read_table
from closeout.llm.decontamination import benchmark_overlap
from closeout.llm.language_id import identify_languages, train_language_filters
from closeout.llm.quality import score_quality
from closeout.llm.repeated_passages import remove_repeated_passages
from closeout.llm.secret_scan import scan_secrets, train_scanner
from closeout.llm.sharding import assign_shards, content_sort_key, text_size
from closeout.llm.simhash import near_duplicate_groups
from closeout.llm.starter_labels import (
    generate_labelled_findings,
    generate_labelled_urls,
)
from closeout.llm.texts import to_struct_array, utf8
from closeout.llm.url_filter import Rule, classify_urls, train_url_model

NUM_SHARDS = 16
VOCABULARY_FILE = "byte_bpe_50k.json"

URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load `VOCABULARY_FILE` from `tokenizer_dir`, which defaults to the `TOKENIZER_DIR` environment variable."""
    vocabulary_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not vocabulary_dir:
        raise CloseoutError(
            f"Set TOKENIZER_DIR to the folder that holds {VOCABULARY_FILE}"
        )
    return load_vocabulary(Path(vocabulary_dir) / VOCABULARY_FILE)


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and spans duplicated from earlier documents, and hash the remaining text."""
    deduped_df = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token IDs and decoded text."""
    digest_udf = F.arrow_udf(
        _digest_round_trips, "n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
    # Spark runs directly nested UDFs in one Python worker, so the tokens never pass through the JVM.
    digests = digest_udf(
        bpe.round_trip("text", default_vocabulary(tokenizer_dir))
    ).alias("digests")
    return (
        read_table(spark, data_dir, "documents")
        .select("doc_id", digests)
        .select("doc_id", "digests.*")
    )


def shard_assignment(
    spark: SparkSession, data_dir: str, num_shards: int = NUM_SHARDS
) -> DataFrame:
    """Assign each document a shard and slot. Shards are balanced by bytes, so adding one forces a full reshard."""
    metadata_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        text_size().alias("size"),
        F.crc32(utf8("text")).alias("text_crc32"),
        content_sort_key().alias("key"),
    )
    sharded_df = assign_shards(metadata_df, num_shards, F.col("key"), F.col("size"))
    sharded_df = sharded_df.withColumns(
        {"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")}
    )
    return sharded_df.select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the candidates and secrets in each document, using a scanner trained on the starter findings."""
    return scan_secrets(
        read_table(spark, data_dir, "documents"),
        train_scanner(generate_labelled_findings(spark)),
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum ID among the document and its near duplicates."""
    groups_df = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's benchmark overlap: matched words, matched items and longest match length."""
    overlap_df = benchmark_overlap(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids = F.sort_array(F.array_distinct("matches.item_id"))
    return overlap_df.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
        F.coalesce(F.array_max("matches.length"), F.lit(0)).alias("longest_quote"),
    )


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, training on two thirds and holding out the rest to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions_df = identify_languages(
        docs, train_language_filters(docs.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. Documents have no URL, so `source` is used as the host and `lang` as the path."""
    docs = read_table(spark, data_dir, "documents")
    labels_df = read_table(spark, data_dir, "labels")
    return score_quality(docs, labels_df, host="source", path="lang")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to a model trained on the starter URLs."""
    return classify_urls(
        read_table(spark, data_dir, "pages"),
        train_url_model(generate_labelled_urls(spark)),
        URL_RULES,
    )


def _digest_round_trips(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Compute each row's token count and the SHA-256 of its IDs (as little-endian uint32) and of its text."""
    for batch in batches:
        ids, texts = batch.field("ids"), batch.field("text").cast(pa.binary())
        yield to_struct_array(
            n_tokens=ids.value_lengths().cast(pa.int64()),
            ids_sha256=pa.array(
                [
                    hashlib.sha256(row.values.to_numpy().astype("<u4")).hexdigest()
                    for row in ids
                ]
            ),
            decoded_sha256=pa.array(
                [hashlib.sha256(text).hexdigest() for text in texts.to_pylist()]
            ),
        )
