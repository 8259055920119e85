"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. All stages
except the last preserve their input schema, including any extra columns, and all accept empty
input. Run with `spark-submit corpus_pipeline.py CORPUS_FOLDER NEW_FOLDER`.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closeout.llm import bpe
from closeout.llm.corpus import read_table
from closeout.llm.decontamination import drop_contaminated
from closeout.llm.language_id import filter_by_language, train_language_filters
from closeout.llm.queries import default_vocabulary
from closeout.llm.secret_scan import redact_secrets, train_scanner
from closeout.llm.simhash import drop_near_duplicates
from closeout.llm.starter_labels import generate_labelled_findings
from closeout.session import start_session
from closeout.sources.scratch import materialize


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train language filters on rows with a non-null `lang`, and keep documents in any of those languages.

    Texts that are null or contain no letters are dropped. Filtering uses the text, not the `lang` label.
    """
    return filter_by_language(docs, train_language_filters(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest ID in each group (nulls last)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap an item in the corpus's `benchmark` table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def blank_out_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials without dropping rows. Rows with no credentials, including null texts, are unchanged."""
    return redact_secrets(docs, train_scanner(generate_labelled_findings(spark)))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `token_ids`, `n_tokens` and a round-trip check for each row. Null text is treated as empty."""
    encoded = docs.select(
        "doc_id", "text", bpe.round_trip("text", default_vocabulary()).alias("trip")
    )
    return encoded.select(
        "doc_id",
        F.col("trip.ids").alias("token_ids"),
        F.size("trip.ids").cast("long").alias("n_tokens"),
        (F.col("trip.text") == F.coalesce("text", F.lit(""))).alias("decodes_to_text"),
    )


STAGES = [
    ("language_id", filter_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", blank_out_secrets),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus's `documents` table, materializing each output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir)).rows
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate and tokenize a corpus."
    )
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the tokens")
    args = parser.parse_args()
    run(start_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
