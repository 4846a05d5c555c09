"""Pipeline stages that transform a DataFrame of documents, and a runner that materialises each stage's output.

Every stage processes texts of any length without truncation, returns empty output for empty input, and preserves extra
columns regardless of name. Only the last stage adds columns. Nulls outside ``text`` never cause a row to be dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmeans.frames import quoted, with_column_no_pushdown
from rankmeans.llm.bpe import WordBpeTokenizer, encode
from rankmeans.llm.jaccard_join import SimilarityConfig, drop_near_duplicates
from rankmeans.llm.jobs import SOURCE_MIX_CONFIG, TOKENIZER_FILE, read_corpus
from rankmeans.llm.mixing import mix_sources
from rankmeans.llm.quality_rules import apply_rules, learn_rules
from rankmeans.llm.substring_dedup import remove_repeated_passages
from rankmeans.llm.vocabularies import resolve_vocabulary_path
from rankmeans.sources.storage import exists, publishing

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that fail the base checks or match a rejection rule learned from the labels in ``data_dir``.

    Null and empty texts fail the base checks. Duplicate rows are either all kept or all dropped.
    """
    rules = learn_rules(docs, read_corpus(spark, data_dir, "labels"))
    return (
        apply_rules(docs.select("text", F.struct("*").alias("row")), rules)
        .filter("kept")
        .select("row.*")
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop near-duplicates with Jaccard similarity of at least 0.8 on 5-word shingles. Documents without words are kept.

    The document with the lowest id is kept, with null ids ordered last. Among rows that share an id, one is kept.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove every repeated 35-word sequence and update ``n_chars``. Documents that lose all their words are dropped.

    Null and empty texts are unchanged. Rows with the same id and text do not count as repeats of each other.
    """
    passthrough_cols = [
        name for name in docs.columns if name not in ("doc_id", "text", "n_chars")
    ]
    deduped_df = remove_repeated_passages(
        docs.select(
            "doc_id", "text", F.struct(*map(quoted, passthrough_cols)).alias("others")
        ),
        35,
    )
    flagged_df = with_column_no_pushdown(
        deduped_df,
        "left",
        F.struct("kept_text", F.expr("n_removed < greatest(n_words, 1) AS stays")),
    )
    text_cols = F.col("left.kept_text").alias("text"), F.length("left.kept_text").cast(
        "bigint"
    ).alias("n_chars")
    return (
        flagged_df.filter("left.stays")
        .select("doc_id", *text_cols, "others.*")
        .select(*map(quoted, docs.columns))
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Upsample or downsample sources to weights that cycle through 1, 2 and 3. Documents without words are dropped.

    A null source is ordered last. Duplicate rows are sampled the same number of times.
    """
    return mix_sources(docs, SOURCE_MIX_CONFIG)


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize each row, replacing ``text`` with ``token_ids`` and ``n_tokens``. Null and empty texts have no tokens.

    Every row is encoded, including duplicates. Existing columns with either output name are overwritten.
    """
    encoded_df = docs.withColumn(
        "token_ids",
        encode(
            F.col("text"), WordBpeTokenizer(resolve_vocabulary_path(TOKENIZER_FILE))
        ),
    )
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("bigint")).drop(
        "text"
    )


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    out_dir: str,
) -> DataFrame:
    """Run the named stages in order, writing each output under ``out_dir`` and reading it back for the next stage.

    Rerunning with the same ``out_dir`` resumes the pipeline by skipping completed stages.
    """
    docs = read_corpus(spark, data_dir, "documents")
    for stage_number, (name, stage) in enumerate(stages, 1):
        stage_dir = f"{out_dir}/{stage_number}-{name}"
        if not exists(spark, stage_dir):
            with publishing(spark, stage_dir) as staging_dir:
                stage(spark, docs, data_dir).write.mode("append").parquet(staging_dir)
        docs = spark.read.parquet(stage_dir)
    return docs
