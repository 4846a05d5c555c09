"""Jobs that cluster high-dimensional vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmeans.centroids import Centroids
from rankmeans.frames import explode_by_dimension, cached, create_local_df
from rankmeans.operators.assign import assign_or_empty
from rankmeans.operators.consolidation import (
    MERGE_SCHEMA,
    compute_ward_merges,
    with_merged_ids,
)
from rankmeans.operators.kmeans import cluster_table, fit_points, refine_points
from rankmeans.operators.lloyd import Rules
from rankmeans.operators.points import points_from_array
from rankmeans.operators.resumable import fit_resumably
from rankmeans.operators.scaling import Projection
from rankmeans.operators.seeding import farthest_first_seeds
from rankmeans.operators.variants import (
    fit_best_of_restarts,
    fit_bisecting_kmeans,
    assign_final_labels,
)
from rankmeans.sources.storage import new_scratch_path, publishing, write_json
from rankmeans.sources.tables import (
    EMBEDDING_WIDTH,
    N_SKILLS,
    load_centroid_set,
    read_table,
    read_skill_points,
)


def resumable_wide_kmeans(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 8
) -> DataFrame:
    """Cluster skill vectors in two runs: the first stops after one iteration, the second resumes from its checkpoint."""
    points_df = read_skill_points(spark, data_dir)
    out_dir = out_dir or new_scratch_path(spark, "resumable-fit")
    fit_resumably(points_df, N_SKILLS, k, out_dir, stop_after=1)
    fit = fit_resumably(points_df, N_SKILLS, k, out_dir)
    clusters_df = explode_by_dimension(
        cluster_table(spark, fit), "centroid"
    ).withColumn("rounds", F.lit(fit.passes))
    return clusters_df.selectExpr(
        "int(centroid_id) AS cluster_id", "dim", "centroid", "n_members", "rounds"
    )


def kmeans_farthest_first(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Cluster embeddings with farthest-first initialization, since rank seeds collapse into one cluster on such data."""
    points_df = points_from_array(
        read_table(spark, data_dir, "embeddings"), "embedding", EMBEDDING_WIDTH
    )
    with cached(points_df):
        seeds = farthest_first_seeds(
            points_df, "vec_id", k, Centroids.none(EMBEDDING_WIDTH)
        )
        fit = refine_points(points_df, seeds, Rules(keep_ids=True, max_passes=20))
    return assign_final_labels(points_df, fit).selectExpr(
        "vec_id", "int(centroid_id) AS cluster_id", "distance"
    )


def bisecting_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three levels of bisecting k-means on skill vectors and return each employee's cluster at each level."""
    return fit_bisecting_kmeans(
        read_skill_points(spark, data_dir), N_SKILLS, ["level_1", "level_2", "level_3"]
    ).drop("features")


def reduced_kmeans(
    spark: SparkSession, data_dir: str, n_axes: int = 4, k: int = 8
) -> DataFrame:
    """Cluster skill vectors on their top principal components to reduce noise and the cost per iteration."""
    points_df = read_skill_points(spark, data_dir)
    projected_df = Projection.fit(points_df, N_SKILLS, n_axes).apply(points_df)
    labelled_df = assign_or_empty(
        projected_df, fit_points(projected_df, n_axes, k).centroids
    )
    return labelled_df.selectExpr(
        "employee_id", "int(centroid_id) AS cluster_id", "distance"
    )


def kmeans_best_of_restarts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 12
) -> DataFrame:
    """Fit exactly ``k`` skill clusters, keeping the best of several restarts and writing their costs to ``out_dir``."""
    points_df = read_skill_points(spark, data_dir)
    with publishing(
        spark, out_dir or new_scratch_path(spark, "restarts")
    ) as staging_dir:
        best_fit, costs = fit_best_of_restarts(points_df, "employee_id", N_SKILLS, k)
        write_json(spark, f"{staging_dir}/costs.json", costs)
    cluster_id = best_fit.centroids.slot_of("centroid_id").alias("cluster_id")
    return assign_final_labels(points_df, best_fit).select(
        "employee_id", cluster_id, "distance"
    )


def train_codebook(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refine the predefined codebook until another iteration would reduce the cost by under 1%, dropping empty clusters.

    The result is written to ``out_dir`` with the ``centroid_sets`` schema so that the labelling jobs can read it.
    """
    initial_codebook = load_centroid_set(spark, data_dir, "skill_codebook")
    fit = refine_points(
        read_skill_points(spark, data_dir),
        initial_codebook,
        Rules(keep_ids=True, min_gain=0.01),
    )
    # Use the centroids from the last assignment step, since cluster sizes and SSE were computed against them.
    codebook = Centroids.numbered(fit.joined.coords)
    codebook_df = codebook.to_table(spark).select(
        "centroid_id", F.lit("skill_codebook").alias("set_name"), "coords"
    )
    codebook_df.write.parquet(out_dir or new_scratch_path(spark, "codebook"))

    rows = zip(codebook.ids, codebook.coords, fit.tally.sizes, fit.tally.sse)
    code_stats_df = create_local_df(
        spark, rows, "code_no int, centroid array<double>, n_members bigint, sse double"
    )
    return explode_by_dimension(code_stats_df, "centroid").select(
        "code_no", "dim", "centroid", "n_members", "sse"
    )


def consolidate_clusters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_clusters: int = 12,
) -> DataFrame:
    """Merge the codebook's clusters pairwise by Ward linkage, without refitting, and return the cost of each merge.

    Each employee's original cluster ID and their ID after merging down to ``max_clusters`` are written to ``out_dir``.
    """
    labelled_df = assign_or_empty(
        read_skill_points(spark, data_dir),
        load_centroid_set(spark, data_dir, "skill_codebook"),
    )
    with cached(labelled_df):
        merges = compute_ward_merges(labelled_df, N_SKILLS)
        relabelled_df = with_merged_ids(
            labelled_df.select("employee_id", "centroid_id"), merges, max_clusters
        )
        relabelled_df.write.parquet(
            out_dir or new_scratch_path(spark, "consolidated-clusters")
        )
    return create_local_df(spark, merges, MERGE_SCHEMA)
