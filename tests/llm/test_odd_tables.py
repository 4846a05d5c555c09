"""Test every operator and stage on an empty table and on edge-case rows with conflicting column names."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES
from rankmeans.frames import create_local_df
from rankmeans.llm.bpe import WordBpeTokenizer, encode_and_decode
from rankmeans.llm.embedding_dedup import find_near_duplicate_vectors
from rankmeans.llm.jaccard_join import similar_groups
from rankmeans.llm.jobs import SCHEMAS, TOKENIZER_FILE
from rankmeans.llm.language_id import PieceTrie, fit_language_models, identify_languages
from rankmeans.llm.mixing import plan_mix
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
from rankmeans.llm.url_filter import filter_urls
from rankmeans.llm.vocabularies import resolve_vocabulary_path
from tests.llm.made_up import generate_text
from tests.support import collect_rows

INTERNAL_COLUMN_NAMES = "row doc version node group load left others good n no a.b _key _KEY_ _fields _spans _plan _node _salt"
OUTPUT_COLUMN_NAMES = "n_words kept rule score size target copies host verdict token_ids component_id n_removed kept_text"
FIRST, SECOND, THIRD = (generate_text(random.Random(seed), 80) for seed in range(3))
EDGE_CASE_ROWS = [
    (1, FIRST, "aa", "web", 5),
    (1, FIRST, "aa", "web", 5),
    (2, SECOND, None, None, None),
    (None, THIRD, "bb", "web", 0),
    (3, "", "aa", "", 0),
    (4, None, None, "web", None),
    (None, None, None, None, None),
]


def make_labels_df(docs):
    return docs.selectExpr("doc_id", "int(doc_id < 3) AS quality", "0 AS toxic")


def rank(docs):
    stats_df = with_text_statistics(docs)
    labels = make_labels_df(docs)
    model = fit_ranking_model(stats_df, build_preference_pairs(stats_df, labels))
    return score_quality(
        stats_df, model, estimate_bad_fraction(stats_df, labels, model)
    )


def judge_urls(docs):
    return filter_urls(
        docs.withColumn("url", F.col("text")),
        docs.selectExpr("text AS url", "doc_id > 1 AS bad"),
    )


OPERATORS = {
    "rules": lambda docs: apply_rules(docs, learn_rules(docs, make_labels_df(docs))),
    "passages": remove_repeated_passages,
    "bytes": remove_repeated_bytes,
    "mix": plan_mix,
    "urls": judge_urls,
    "vectors": lambda docs: find_near_duplicate_vectors(
        docs.selectExpr("*", "doc_id vec_id", "array(n_chars) embedding")
    ),
    "jaccard": similar_groups,
    "ranking": rank,
    "languages": lambda docs: identify_languages(
        docs, fit_language_models(docs, PieceTrie([]), passes=1)
    ),
    "bpe": lambda docs: encode_and_decode(
        docs, WordBpeTokenizer(resolve_vocabulary_path(TOKENIZER_FILE))
    ),
}


def make_docs_with_conflicting_columns(spark, rows):
    column_names = f"{INTERNAL_COLUMN_NAMES} {OUTPUT_COLUMN_NAMES}".split()
    return create_local_df(spark, rows, SCHEMAS["documents"]).select(
        "*", *(F.lit("mine").alias(name) for name in column_names)
    )


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS], ids=["empty", "odd"])
@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_row_count_and_passthrough_columns(spark, name, rows):
    result = OPERATORS[name](make_docs_with_conflicting_columns(spark, rows)).toArrow()
    assert (
        len(result) == len(rows) and len(set(result.column_names)) == result.num_columns
    )
    if name not in ("vectors", "jaccard"):
        assert sorted(collect_rows(result.select(range(5))), key=repr) == sorted(
            rows, key=repr
        )
        assert all(
            result[column].to_pylist() == ["mine"] * len(rows)
            for column in INTERNAL_COLUMN_NAMES.split()
        )


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS], ids=["empty", "odd"])
@pytest.mark.parametrize("name, stage", STAGES)
def test_stage_returns_expected_columns_and_rows(spark, tmp_path, name, stage, rows):
    docs = make_docs_with_conflicting_columns(spark, rows)
    make_labels_df(docs).write.parquet(f"{tmp_path}/labels.parquet")
    result = stage(spark, docs, str(tmp_path)).toArrow()
    if name == "bpe_encoding":
        assert sorted(n > 0 for n in result["n_tokens"].to_pylist()) == sorted(
            bool(row[1]) for row in rows
        )
        return
    assert result.column_names == docs.columns and all(
        set(row[5:]) == {"mine"} for row in collect_rows(result)
    )
    actual = sorted((row[:2] for row in collect_rows(result)), key=repr)
    if name == "source_mix":
        assert set(actual) <= {row[:2] for row in rows[:4]} and all(
            actual.count(row[:2]) == 2 for row in rows[2:3]
        )
    else:
        expected = {
            "quality_rules": rows[:4],
            "jaccard_join": rows[1:],
            "substring_dedup": rows,
        }[name]
        assert actual == sorted((row[:2] for row in expected), key=repr)
