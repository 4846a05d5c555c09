"""Check that each job expressible in SQL returns the same schema and rows as its DuckDB reference query."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pytest

from rankmeans.plans import (
    files,
    files_sql,
    groups,
    groups_sql,
    ingest,
    ingest_sql,
    insight,
    insight_sql,
    labels,
    labels_sql,
    prediction,
    prediction_sql,
    quality,
    quality_sql,
    ranks,
    ranks_sql,
    streams,
    streams_sql,
    upkeep,
    upkeep_sql,
)
from rankmeans.sources.tables import SCHEMAS
from tests.support import assert_rows_equal, collect_rows

DEFAULT_TABLES = ["made-up", "sf0.001"]

JOBS_AND_SQL = {
    files.delimited_scan: files_sql.LINES_BY_FIELD_COUNT,
    files.export_scalar_clusters: files_sql.SCALAR_MEMBER_LINES,
    files.export_vector_clusters: files_sql.VECTOR_MEMBER_LINES,
    files.member_lists: files_sql.MEMBER_PAGES,
    ingest.check_input_files: ingest_sql.FILE_CHECKS,
    ingest.field_profile: ingest_sql.FIELD_PROFILE,
    ingest.load_points: ingest_sql.LOADED_LINES,
    ranks.sort_into_sections: ranks_sql.PAY_SECTIONS,
    ranks.rank_each_dimension: ranks_sql.SKILL_RANKS,
    ranks.values_at_ranks: ranks_sql.LINEITEM_PERCENTILES,
    ranks.scalar_seeds: ranks_sql.PAY_SEEDS,
    ranks.vector_seeds: ranks_sql.SKILL_SEEDS,
    labels.assign_scalar: labels_sql.NEAREST_BANDS,
    labels.assign_vector: labels_sql.NEAREST_PERSONAS,
    labels.assign_codebook: labels_sql.NEAREST_CODES,
    labels.borderline_points: labels_sql.BORDERLINE_STAFF,
    labels.impute_from_centroid: labels_sql.IMPUTED_STAFF,
    groups.group_centroids: groups_sql.DEPARTMENT_CENTROIDS,
    quality.cluster_cost: quality_sql.PERSONA_COSTS,
    quality.cluster_separation: quality_sql.PERSONA_OVERLAPS,
    insight.cluster_outliers: insight_sql.STAFF_OUTLIERS,
    insight.cluster_exemplars: insight_sql.CODE_EXEMPLARS,
    insight.attrition_by_cluster: insight_sql.ATTRITION_RATES,
    prediction.nearest_centroid_classifier: prediction_sql.PREDICTED_OUTCOMES,
    upkeep.upsert_cluster_labels: upkeep_sql.CURRENT_LABELS,
    upkeep.relabel_for_new_centroids: upkeep_sql.LABEL_FLOWS,
    upkeep.cluster_transitions: upkeep_sql.PERSONA_TRANSITIONS,
    upkeep.monthly_cluster_drift: upkeep_sql.MONTHLY_DRIFT,
    streams.stream_exports_to_clusters: streams_sql.EMPLOYER_BAND_TOTALS,
    streams.stream_assign_reviews: streams_sql.LABELLED_REVIEWS,
    streams.stream_weekly_clusters: streams_sql.WEEKLY_TOTALS,
    streams.stream_current_centroids: streams_sql.CURRENT_MEANS,
    streams.stream_cluster_moves: streams_sql.PERSONA_MOVES,
}


@pytest.fixture(scope="module")
def database(data_dir):
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
        yield connection


@pytest.mark.parametrize("job", JOBS_AND_SQL, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, data_dir, database, job):
    expected = database.sql(JOBS_AND_SQL[job]).to_arrow_table()
    result_df = job(spark, data_dir)
    assert result_df.dtypes == spark.createDataFrame(expected.slice(0, 0)).dtypes
    assert_rows_equal(result_df, collect_rows(expected))
