"""Corpus jobs. Each applies one operator, with its production settings, to a full table in the input directory.

The directory holds ``documents`` (doc_id, text, plus lang and source for the audit), ``pages`` (page_id, url, html),
``labels`` (doc_id, toxic), ``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding, label) as
``{table}.parquet``. The jobs report digests; call the operators directly for the texts, spans, ids and codebooks.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lit, lower, lpad, sha2, size

from staycast.llm.corpus import read_corpus
from staycast.llm.decontamination import score_contamination
from staycast.llm.divergence import audit_sources
from staycast.llm.exact_dedup import find_exact_duplicates
from staycast.llm.extraction import extract_main_text, train_extractor
from staycast.llm.jaccard import JaccardJoinConfig, find_similar_documents
from staycast.llm.packing import pack_documents
from staycast.llm.repeats import RepeatSearchConfig, remove_repeats
from staycast.llm.simhash import SimHash, find_near_duplicates
from staycast.llm.token_counts import count_tokens
from staycast.llm.token_files import read_token_files, write_token_files
from staycast.llm.tokenizing import resolve_tokenizer_path
from staycast.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from staycast.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from staycast.llm.vector_codes import compress_vectors, with_label_errors
from staycast.sources.outputs import Output
from staycast.sources.tables import create_small_df

BYTE_TOKENIZER = "byte_bpe_50k.json"
BYTE_END_ID = 0
WORD_TOKENIZER = "word_bpe_49k.json"
WORD_END_ID = 1
SEQUENCE_LENGTH = 2_048
NEAR_DEDUP_CONFIG = SimHash(shingle_words=4, radius=4)
JACCARD_JOIN_CONFIG = JaccardJoinConfig(shingle_words=4, min_percent=85)
TOXICITY_THRESHOLD = 0.3
# Default URL rules, as (verdict, host, path).
URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)


def exact_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group documents with identical text and mark the one with the largest id as kept."""
    groups = find_exact_duplicates(read_corpus(spark, input_dir))
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its connected component of near-duplicates."""
    groups = find_near_duplicates(read_corpus(spark, input_dir), NEAR_DEDUP_CONFIG)
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select(
        "doc_id",
        fingerprint_hex.alias("fingerprint"),
        "component_id",
        "component_size",
        "kept",
    )


def jaccard_join(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's shingle count and the smallest id in its connected component by Jaccard similarity."""
    return find_similar_documents(read_corpus(spark, input_dir), JACCARD_JOIN_CONFIG)


def repeated_passages(
    spark: SparkSession, input_dir: str, min_length: int = 400
) -> DataFrame:
    """Remove repeated passages of at least ``min_length`` bytes and return per-document statistics."""
    return remove_repeats(
        read_corpus(spark, input_dir), RepeatSearchConfig(min_length)
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        (size("spans") > 0).alias("has_repeats"),
    )


def html_extraction(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract each page's main text, dropping menus, adverts, comments and other boilerplate."""
    pages = read_corpus(spark, input_dir, "pages")
    return extract_main_text(pages, train_extractor(pages)).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def url_filter(
    spark: SparkSession, input_dir: str, rules_path: str | None = None
) -> DataFrame:
    """Mark each page as allowed or blocked, using the default rules or a Parquet table of (verdict, host, path)."""
    schema = "verdict string, host string, path string"
    rules = (
        spark.read.parquet(rules_path)
        if rules_path
        else create_small_df(spark, URL_RULES, schema)
    )
    return apply_url_rules(read_corpus(spark, input_dir, "pages"), rules).drop("url")


def decontamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check whether each document contains benchmark items."""
    return score_contamination(
        read_corpus(spark, input_dir), read_corpus(spark, input_dir, "benchmark")
    )


def toxicity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained with a quarter of the labels held out."""
    scores = score_toxicity(
        read_corpus(spark, input_dir), fit_toxicity_model(spark, input_dir)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def token_counts(
    spark: SparkSession,
    input_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 512,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents with more than ``limit`` tokens."""
    counts = count_tokens(
        read_corpus(spark, input_dir),
        resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir),
    )
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def token_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents as binary shards of token ids, then read them back and return a per-document summary."""
    with Output.under(spark, output_dir, "tokens").publish() as shard_dir:
        tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
        write_token_files(
            read_corpus(spark, input_dir), shard_dir, tokenizer_path, BYTE_END_ID
        )
    return read_token_files(spark, shard_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def packing(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack similar documents into training sequences and return the position of each document segment."""
    return build_training_segments(read_corpus(spark, input_dir), tokenizer_dir).drop(
        "ids"
    )


def source_divergence(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the frequent-term divergence between each language's sources, and each source's overrepresented terms."""
    return audit_sources(read_corpus(spark, input_dir))


def vector_codes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Quantize each embedding to a 16-byte code, and report its error, its label's total error and a codebook digest."""
    codebooks, quantized = compress_vectors(read_corpus(spark, input_dir, "embeddings"))
    digest = sha256(",".join(map(str, codebooks.flat)).encode()).hexdigest()
    code = lower(F.hex("code")).alias("code")
    report = with_label_errors(quantized).select("vec_id", code, "error", "label_error")
    return report.withColumn("codebooks_sha256", lit(digest))


def build_training_segments(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents with the production settings and return each segment with its token ids and their checksum."""
    segments = pack_documents(
        docs,
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
        WORD_END_ID,
        SEQUENCE_LENGTH,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def fit_toxicity_model(spark: SparkSession, input_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents in ``input_dir``, excluding the held-out set."""
    labels = read_corpus(spark, input_dir, "labels").where(~_is_held_out())
    return train_toxicity_model(read_corpus(spark, input_dir), labels)


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
