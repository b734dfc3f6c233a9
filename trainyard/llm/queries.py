"""Predefined queries over a directory of corpus tables. Each takes ``(spark, tables_dir)``."""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    shiftright,
    size,
    when,
)

from trainyard.llm import bpe
from trainyard.llm.exact_dedup import find_exact_duplicates
from trainyard.llm.language_id import identify_languages, learn_profiles
from trainyard.llm.mixing import Level, Mixture, mix_sources, word_count
from trainyard.llm.quality import score_quality
from trainyard.llm.simhash import find_near_duplicates
from trainyard.llm.substring_dedup import remove_repeated_passages
from trainyard.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls
from trainyard.scratch import materialize
from trainyard.sources.tables import read_table
from trainyard.storage import Location, PathLike
from trainyard.tasks import repartition_if_small

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    # Binary (0 or 1) labels for a subset of the documents.
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}

PASSAGE_BYTES = 100
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
QUALITY_THRESHOLD = 0.3
TOKENIZER_FILE = "byte_bpe_50k.json"

URL_RULES = (
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)

# Hosts whose names contain one of these words form the seed set for distrust scores.
BLOCKED_HOST_WORDS = "ads adult bets betting casino escort pills poker porn spam viagra warez xxx".split()

# Sources for each curated domain. All other sources map to "web".
DOMAIN_SOURCES = {
    "books": ("src1", "src2", "src3"),
    "news": ("src4", "src5", "src6", "src7"),
    "science": ("src8", "src9"),
}

MIXTURE = Mixture(
    levels=(
        Level("domain", {"web": 0.45, "books": 0.2, "news": 0.2, "science": 0.15}),
        Level("lang", {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}, default=0.02),
        Level("source"),
    ),
    max_epochs=2,
    seed=42,
)

_CASE_FOLD_ARGS = f"'{string.ascii_uppercase}', '{string.ascii_lowercase}'"


def load_table(spark: SparkSession, tables_dir: PathLike, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``, one of the tables in ``SCHEMAS``."""
    return read_table(
        spark, Location.of(tables_dir) / f"{name}.parquet", schema=SCHEMAS[name]
    )


def load_tokenizer(folder: PathLike | None = None) -> bpe.Tokenizer:
    """Load the corpus tokenizer from ``folder``, defaulting to ``$TOKENIZER_DIR``."""
    return bpe.Tokenizer.load(
        Location.of(folder or os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE
    )


def held_out() -> Column:
    """Flag the 20% of documents held out from all model training."""
    return (crc32(col("doc_id").cast("string")) % 5 == 0).alias("held_out")


def source_domain() -> Column:
    """Map a document's source to its domain."""
    cases = (
        when(col("source").isin(*sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    )
    return coalesce(*cases, lit("web")).alias("domain")


def repeated_passages(spark: SparkSession, tables_dir: PathLike) -> DataFrame:
    """Return per-document substring deduplication counts and a hash of the remaining text."""
    deduped_df = remove_repeated_passages(
        _load_documents(spark, tables_dir), PASSAGE_BYTES
    )
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, tables_dir: PathLike) -> DataFrame:
    """Allow or block each page by URL rule, falling back to its host's trust and distrust scores."""
    return filter_urls(
        load_table(spark, tables_dir, "pages"), URL_RULES, BLOCKED_HOST_WORDS
    )


URL_RULE_MATCHES_SQL = f"""
WITH rules(suffix, prefix) AS (
    VALUES ('com', '/'), ('example.com', '/en/'), ('www.example.com', '/en/'),
           ('net', '/es/'), ('net', '/fr/')
), located AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_CASE_FOLD_ARGS}) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, arg_max(suffix || prefix, length(suffix || prefix)) AS rule
FROM located LEFT JOIN rules
    ON (host = suffix OR ends_with(host, '.' || suffix)) AND starts_with(path, prefix)
GROUP BY ALL
"""


def quality_scores(spark: SparkSession, tables_dir: PathLike) -> DataFrame:
    """Score every document, using only the positive labels outside the holdout set to train."""
    positives = load_table(spark, tables_dir, "labels").filter(
        (col("quality") == 1) & ~held_out()
    )
    scores = score_quality(
        _load_documents(spark, tables_dir), positives, learn_from=~held_out()
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", held_out(), "score", predicted)


def exact_copies(spark: SparkSession, tables_dir: PathLike) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark each group's largest id as kept."""
    return find_exact_duplicates(
        load_table(spark, tables_dir, "documents"), bytes.lower, "largest"
    )


EXACT_COPIES_SQL = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(folded) AS text_sha256
FROM (SELECT doc_id, translate(coalesce(text, ''), {_CASE_FOLD_ARGS}) AS folded FROM documents)
WINDOW copies AS (PARTITION BY folded)
"""


def token_round_trip(spark: SparkSession, tables_dir: PathLike) -> DataFrame:
    """Encode and decode every document, returning its token count and hashes of both results."""
    return encode_and_decode(_load_documents(spark, tables_dir), load_tokenizer()).drop(
        "token_ids"
    )


def languages(spark: SparkSession, tables_dir: PathLike) -> DataFrame:
    """Predict each document's language using profiles trained without the holdout set."""
    docs = _load_documents(spark, tables_dir)
    predictions = identify_languages(docs, learn_profiles(docs.filter(~held_out())))
    return predictions.select("doc_id", held_out(), "lang_pred", "score")


def near_copies(spark: SparkSession, tables_dir: PathLike) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    components = find_near_duplicates(
        _load_documents(spark, tables_dir), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def source_mixture(spark: SparkSession, tables_dir: PathLike) -> DataFrame:
    """Sample a training mix the size of the corpus, weighted according to ``MIXTURE``."""
    docs = load_table(spark, tables_dir, "documents")
    doc_stats = docs.select(
        "doc_id",
        source_domain(),
        "lang",
        "source",
        word_count("text").alias("n_tokens"),
    )
    return mix_sources(materialize(doc_stats), MIXTURE, col("n_tokens"))


def encode_and_decode(
    docs: DataFrame, tokenizer: bpe.Tokenizer, keep: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """Return each document's packed ``token_ids``, with hashes of the ids and the decoded text."""
    return bpe.round_trip(docs, tokenizer, keep=keep).select(
        *keep,
        shiftright(length("token_ids"), 2).cast("long").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def _load_documents(spark: SparkSession, tables_dir: PathLike) -> DataFrame:
    return repartition_if_small(load_table(spark, tables_dir, "documents"), "doc_id")
