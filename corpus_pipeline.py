"""From raw documents to a deduplicated, mixed and tokenized training corpus.

Each stage takes ``(spark, docs, sf_dir)``. All but the last filter rows and preserve the schema
of ``docs``. Every stage accepts null values, duplicate rows and empty input; see the underlying
operator for how each case is handled.
"""

from __future__ import annotations

import argparse
import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from trainyard.llm import queries
from trainyard.llm.exact_dedup import drop_exact_duplicates
from trainyard.llm.language_id import filter_known_languages, learn_profiles
from trainyard.llm.mixing import mix_sources
from trainyard.llm.simhash import drop_near_duplicates
from trainyard.scratch import materialize, cleanup_scratch
from trainyard.session import build_session
from trainyard.tasks import repartition_if_small

# Sample each document at most once so that doc_id remains a unique key.
MIXTURE = dataclasses.replace(queries.MIXTURE, share=0.8, max_epochs=1)


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match none of the language profiles learned from the corpus."""
    docs = repartition_if_small(docs, "doc_id")
    return filter_known_languages(docs, learn_profiles(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the largest ``doc_id``."""
    return drop_exact_duplicates(docs, bytes.lower, "largest")


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates by SimHash, keeping the smallest ``doc_id`` in each cluster."""
    return drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 80% of the corpus by word count, weighted by domain, language and source."""
    row_struct = struct("*").alias("row")
    input_df = docs.select(
        "doc_id", "text", queries.source_domain(), "lang", "source", row_struct
    )
    return mix_sources(input_df, MIXTURE).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and add a digest of the decoded text for round-trip verification."""
    passthrough_cols = ("doc_id", "lang", "source")
    return queries.encode_and_decode(
        repartition_if_small(docs, "doc_id"), queries.load_tokenizer(), passthrough_cols
    )


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mix", mix),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    docs = queries.load_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline in its own Spark session, then clean up scratch storage."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="the new Parquet table of token ids")
    args = parser.parse_args()
    spark = build_session("trainyard corpus")
    try:
        run(spark, args.tables).write.parquet(args.output)
    finally:
        cleanup_scratch(spark)


if __name__ == "__main__":
    main()
