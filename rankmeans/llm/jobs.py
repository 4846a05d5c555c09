"""Predefined jobs that run each operator on a full table in a corpus directory and return per-row results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmeans.frames import checkpoint
from rankmeans.llm.bpe import WordBpeTokenizer, encode_and_decode
from rankmeans.llm.embedding_dedup import PStableLsh, find_near_duplicate_vectors
from rankmeans.llm.jaccard_join import SimilarityConfig, similar_groups
from rankmeans.llm.language_id import PieceTrie, fit_language_models, identify_languages
from rankmeans.llm.mixing import MixConfig, plan_mix
from rankmeans.llm.quality_ranking import (
    estimate_bad_fraction,
    fit_ranking_model,
    build_preference_pairs,
    score_quality,
)
from rankmeans.llm.quality_rules import apply_rules, learn_rules
from rankmeans.llm.substring_dedup import remove_repeated_passages
from rankmeans.llm.suffix_dedup import remove_repeated_bytes
from rankmeans.llm.text_statistics import with_text_statistics
from rankmeans.llm.url_filter import UrlRule, filter_urls, extract_url_path
from rankmeans.llm.vocabularies import resolve_vocabulary_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<double>, label bigint",
}

SOURCE_MIX_CONFIG = MixConfig(weights=(1, 2, 3), scale=1.0, max_copies=3)
URL_RULES = (
    UrlRule(True, "com"),
    UrlRule(False, "example.com", "/en/"),
    UrlRule(True, "www.example.com", "/en/"),
    UrlRule(False, "net", "/es/"),
    UrlRule(False, "net", "/fr/"),
)
TOKENIZER_FILE = "word_bpe_49k.json"
LANGUAGE_PIECES_FILE = "byte_bpe_multi_50k.tiktoken"


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str, *columns: str
) -> DataFrame:
    """Read the given columns (all by default) from ``<data_dir>/<table_name>.parquet``."""
    return (
        spark.read.schema(SCHEMAS[table_name])
        .parquet(f"{data_dir}/{table_name}.parquet")
        .select(*columns or "*")
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn interpretable rules from the quality labels and return each document's counts and filter decision."""
    docs = read_corpus(spark, data_dir, "documents", "doc_id", "text")
    evaluated = apply_rules(
        docs, learn_rules(docs, read_corpus(spark, data_dir, "labels"))
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "rule")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 35-word spans and return each document's removal counts and a hash of the remaining text."""
    deduplicated = remove_repeated_passages(
        read_corpus(spark, data_dir, "documents", "doc_id", "text"), min_words=35
    )
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("kept_text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 100-byte spans and return each document's removal counts and a hash of the remaining bytes."""
    deduplicated = remove_repeated_bytes(
        read_corpus(spark, data_dir, "documents", "doc_id", "text"), min_bytes=100
    )
    n_spans = F.size("removed_spans").cast("bigint").alias("n_spans")
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources with round-robin weights 1, 2 and 3 and return the number of words sampled from each document."""
    mix_plan = plan_mix(read_corpus(spark, data_dir, "documents"), SOURCE_MIX_CONFIG)
    return mix_plan.select("doc_id", "size", "source_size", "target", "taken", "copies")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to host reputation.

    A page whose path ends in the id of a labelled document is labelled bad if that document is toxic or low quality.
    """
    pages = read_corpus(spark, data_dir, "pages", "page_id", "url")
    doc_id = F.regexp_extract(
        extract_url_path(F.col("url")), r"/(\d+)(?:/|\.html)?$", 1
    ).try_cast("bigint")
    labelled = pages.withColumn("doc_id", doc_id).join(
        read_corpus(spark, data_dir, "labels"), "doc_id"
    )
    verdicts = filter_urls(
        pages, labelled.selectExpr("url", "quality = 0 OR toxic = 1 AS bad"), URL_RULES
    )
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "bad_share", "bad_share_low"
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with the same label and cosine similarity >= 0.98, keeping the first in each component."""
    return find_near_duplicate_vectors(
        read_corpus(spark, data_dir, "embeddings"), PStableLsh(0.98), within="label"
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components by Jaccard similarity >= 0.85 on 4-word shingles."""
    return similar_groups(
        read_corpus(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=4, threshold=0.85),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality ranking model on 80% of the labels and score all documents with a pass threshold of 0.3."""
    features = checkpoint(
        with_text_statistics(
            read_corpus(spark, data_dir, "documents", "doc_id", "text")
        ).drop("text")
    )
    is_held_out = _assign_fold(5) == 0
    train_labels = read_corpus(spark, data_dir, "labels").filter(~is_held_out)
    model = fit_ranking_model(features, build_preference_pairs(features, train_labels))
    scored = score_quality(
        features,
        model,
        estimate_bad_fraction(features, train_labels, model),
        pass_mark=0.3,
    )
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def language_id(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Train on two thirds of the documents and predict the language of every document."""
    docs = read_corpus(spark, data_dir, "documents")
    is_held_out = _assign_fold(3) == 1
    trie = PieceTrie.from_ranks(
        resolve_vocabulary_path(LANGUAGE_PIECES_FILE, tokenizer_dir)
    )
    predictions = identify_languages(
        docs, fit_language_models(docs.filter(~is_held_out), trie)
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and hashes of the token ids and decoded text."""
    tokenizer = WordBpeTokenizer(resolve_vocabulary_path(TOKENIZER_FILE, tokenizer_dir))
    return encode_and_decode(
        read_corpus(spark, data_dir, "documents"), tokenizer
    ).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
