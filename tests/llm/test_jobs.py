"""End-to-end tests for the built-in corpus jobs and the pipeline on a stored corpus."""

from __future__ import annotations

from hashlib import sha256
from zlib import crc32

import duckdb
import pandas as pd
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from rankmeans.llm import jobs, jobs_sql
from rankmeans.llm.stages import run_stages
from rankmeans.llm.vocabularies import resolve_vocabulary_path
from tests.llm import brute_force as brute
from tests.support import assert_rows_equal, collect_rows

DEFAULT_TABLES = ["sf0.01"]


def read_pandas_table(data_dir, name):
    pdf = pd.read_parquet(f"{data_dir}/{name}.parquet")
    return pdf.set_index(pdf.columns[0]).sort_index()


def to_indexed_pandas(df):
    return df.toPandas().set_index(df.columns[0]).sort_index()


def sha256_hex(content):
    return sha256(
        content if isinstance(content, bytes) else content.encode()
    ).hexdigest()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(resolve_vocabulary_path(jobs.TOKENIZER_FILE)))


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.substring_dedup, jobs_sql.SUBSTRING_DEDUP_SQL),
        (jobs.jaccard_groups, jobs_sql.JACCARD_COMPONENTS_SQL),
    ],
    ids=["substring_dedup", "jaccard_groups"],
)
def test_job_matches_reference_sql(spark, data_dir, job, sql):
    with duckdb.connect() as conn:
        conn.register(
            "documents", read_pandas_table(data_dir, "documents").reset_index()
        )
        assert_rows_equal(job(spark, data_dir), conn.sql(sql).fetchall())


def test_quality_rules(spark, data_dir):
    result = to_indexed_pandas(jobs.quality_rules(spark, data_dir))
    texts = read_pandas_table(data_dir, "documents").text
    assert list(result.iloc[:, :5].itertuples(index=False)) == [
        brute.base_counts(text) for text in texts
    ]
    labelled = result[~result.base_failed].join(
        read_pandas_table(data_dir, "labels").dropna(), how="inner"
    )
    assert (
        not result[result.base_failed].kept.any()
        and (labelled.kept == labelled.quality).mean() >= 0.98
    )


def test_suffix_array_dedup(spark, data_dir):
    texts = read_pandas_table(data_dir, "documents").text
    expected = []
    for (doc_id, text), removed in zip(texts.items(), brute.repeated_bytes(texts, 100)):
        data = (text or "").encode()
        kept_bytes = bytes(byte for pos, byte in enumerate(data) if pos not in removed)
        expected.append(
            (
                doc_id,
                len(data),
                len(removed),
                len(brute.positions_to_spans(removed)),
                sha256_hex(kept_bytes),
            )
        )
    assert_rows_equal(jobs.suffix_array_dedup(spark, data_dir), expected)


def test_source_mix(spark, data_dir):
    result = to_indexed_pandas(jobs.source_mix(spark, data_dir))
    docs = read_pandas_table(data_dir, "documents")
    assert result["size"].tolist() == [len(brute.words(text)) for text in docs.text]
    source_totals = result.groupby(docs.source, dropna=False).agg(
        {"target": "first", "taken": "sum"}
    )
    assert (
        source_totals.target.sum() == pytest.approx(result["size"].sum())
        and (result.taken <= 3 * result["size"]).all()
    )
    assert source_totals.taken.tolist() == pytest.approx(
        source_totals.target.tolist(), rel=0.01
    )


def test_url_verdicts(spark, data_dir):
    result = to_indexed_pandas(jobs.url_verdicts(spark, data_dir))
    urls = read_pandas_table(data_dir, "pages").url.fillna("://")
    assert all(
        f"://{host}{path}" in url
        for host, path, url in zip(result.host, result.path, urls, strict=True)
    )
    matched = result.dropna(subset="rule")
    assert (matched.verdict == "allow").equals(
        matched.rule.isin(["com/", "www.example.com/en/"])
    )
    assert (
        result.bad_share.between(0.05, 0.5).all()
        and (result.bad_share_low < result.bad_share).all()
    )


def test_embedding_dedup(spark, data_dir):
    expected = brute.vector_components(
        collect_rows(jobs.read_corpus(spark, data_dir, "embeddings"))
    )
    assert_rows_equal(jobs.embedding_dedup(spark, data_dir), expected)


def test_quality_scores(spark, data_dir):
    result = to_indexed_pandas(jobs.quality_scores(spark, data_dir))
    assert result.held_out.tolist() == [
        crc32(b"%d" % doc_id) % 5 == 0
        for doc_id in read_pandas_table(data_dir, "documents").index
    ]
    held_out = result[result.held_out].join(
        read_pandas_table(data_dir, "labels").dropna(), how="inner"
    )
    assert (held_out.predicted == held_out.quality).mean() >= 0.95


def test_language_id(spark, data_dir):
    result = to_indexed_pandas(jobs.language_id(spark, data_dir))
    docs = read_pandas_table(data_dir, "documents")
    assert result.held_out.tolist() == [
        crc32(b"%d" % doc_id) % 3 == 1 for doc_id in docs.index
    ]
    assert (result.lang_pred == docs.lang)[
        result.held_out & docs.lang.notna() & docs.text.notna()
    ].mean() >= 0.97


def test_bpe_round_trip(spark, data_dir, library):
    expected = []
    for doc_id, text in read_pandas_table(data_dir, "documents").text.items():
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        expected.append(
            (doc_id, len(ids), sha256_hex(" ".join(map(str, ids))), sha256_hex(decoded))
        )
    assert_rows_equal(jobs.bpe_round_trip(spark, data_dir), expected)


def test_each_pipeline_stage_consumes_previous_stage_output(
    spark, data_dir, tmp_path, library
):
    encoded = to_indexed_pandas(corpus_pipeline.run(spark, data_dir, str(tmp_path)))
    filtered, deduped, trimmed, mixed, _ = (
        to_indexed_pandas(spark.read.parquet(str(stage_dir)))
        for stage_dir in sorted(tmp_path.iterdir())
    )
    assert (
        filtered.index.tolist()
        == to_indexed_pandas(
            jobs.quality_rules(spark, data_dir).where("kept")
        ).index.tolist()
    )

    shingle_sets = {
        doc_id: brute.shingles(text, 5) for doc_id, text in filtered.text.items()
    }
    assert deduped.index.tolist() == sorted(
        set(
            brute.components(
                shingle_sets, brute.jaccard_pairs(shingle_sets, 0.8)
            ).values()
        )
    )

    removals = zip(
        deduped.index,
        map(brute.words, deduped.text),
        brute.repeated_words(deduped.text, 35),
    )
    remaining_words = {
        doc_id: [word for pos, word in enumerate(words) if pos not in removed]
        for doc_id, words, removed in removals
    }
    assert trimmed.text.map(brute.words).to_dict() == {
        doc_id: words for doc_id, words in remaining_words.items() if words
    }
    assert (trimmed.n_chars == trimmed.text.str.len()).all()

    assert (
        mixed.text.equals(trimmed.text[mixed.index])
        and 1 < mixed.index.value_counts().max() <= 3
    )
    expected_ids = [
        library.encode(text, add_special_tokens=False).ids for text in mixed.text
    ]
    assert encoded.token_ids.map(list).tolist() == expected_ids


def test_interrupted_run_resumes_after_completed_stages(spark, data_dir, tmp_path):
    def interrupt(*args):
        raise KeyboardInterrupt

    stages = [("few", lambda _, docs, __: docs.where("doc_id < 3")), ("ids", interrupt)]
    with pytest.raises(KeyboardInterrupt):
        run_stages(spark, stages, data_dir, str(tmp_path))
    stages = [("few", interrupt), ("ids", lambda _, docs, __: docs.select("doc_id"))]
    assert_rows_equal(
        run_stages(spark, stages, data_dir, str(tmp_path)), [(0,), (1,), (2,)]
    )
