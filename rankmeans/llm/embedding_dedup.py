"""Near-duplicate embedding detection using Euclidean p-stable LSH, with an exact cosine check of every candidate pair.

Unit vectors are projected onto Gaussian directions, randomly offset and quantised into bins (Datar, Immorlica, Indyk
and Mirrokni, 2004). Several bins together form a bucket key, and vectors that share a bucket in any hash table are
compared. The number of projections grows logarithmically with the number of vectors to keep random collisions rare,
and the number of tables is derived from the target recall.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from math import ceil, erf, exp, log, pi, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankmeans.frames import checkpoint
from rankmeans.llm.arrays import GOLDEN_GAMMA, splitmix64
from rankmeans.llm.components import connected_components, find_local_roots
from rankmeans.llm.groups import (
    TILE_KEYS,
    assign_tiles,
    join_tile_payloads,
    map_blocks,
    iter_tile_chunks,
)
from rankmeans.llm.rows import id_or_surrogate
from rankmeans.llm.texts import by_slices
from rankmeans.operators.skew import lookup_join

VECTORS_PER_CHUNK = 160
_VECTORS_PER_BLOCK = 2_048
# Bin width, as a multiple of the distance between two unit vectors at the similarity threshold.
_BUCKET_WIDTH = 8.0


@dataclass(frozen=True)
class PStableLsh:
    """An LSH scheme that finds a pair at ``min_cosine`` with probability at least ``recall``, higher for closer pairs.

    ``projections`` is the minimum number of projections per table. Each additional one reduces collisions between
    unrelated vectors (by more than half at the default threshold) and requires about 10% more tables.
    """

    min_cosine: float = 0.98
    recall: float = 0.995
    projections: int = 16
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.min_cosine < 1 and 0 < self.recall < 1 and self.projections > 0
        ):
            raise ValueError(
                f"cosine and recall lie between 0 and 1, and a table needs a projection, got {self}"
            )

    @property
    def n_tables(self) -> int:
        return ceil(log(1 - self.recall) / log(1 - self.same_bucket(self.min_cosine)))

    def same_bucket(self, cosine: float) -> float:
        """Return the per-table collision probability of two distinct unit vectors with this cosine similarity."""
        width = _BUCKET_WIDTH * sqrt((1 - self.min_cosine) / (1 - cosine))
        return (
            erf(width / sqrt(2)) - sqrt(2 / pi) * (1 - exp(-(width**2) / 2)) / width
        ) ** self.projections

    def suited_to(self, n_chunks: float) -> PStableLsh:
        """Add projections while doing so lowers the expected tile count for ``n_chunks`` chunks of unrelated vectors."""
        candidate = replace(self, projections=self.projections + 1)
        n_tiles, n_candidate_tiles = (
            lsh.n_tables * (1 + n_chunks * lsh.same_bucket(0))
            for lsh in (self, candidate)
        )
        return candidate.suited_to(n_chunks) if n_candidate_tiles < n_tiles else self

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the bucket key of each unit vector in each hash table."""
        rng = np.random.default_rng([self.seed, unit_vectors.shape[1]])
        n_hashes = self.n_tables * self.projections
        directions = rng.standard_normal((unit_vectors.shape[1], n_hashes)) / (
            _BUCKET_WIDTH * sqrt(2 - 2 * self.min_cosine)
        )
        bins = np.floor(unit_vectors @ directions + rng.random(n_hashes)).astype(
            np.int64
        )
        hashes = splitmix64(
            bins.view(np.uint64) * GOLDEN_GAMMA + np.arange(n_hashes, dtype=np.uint64)
        )
        return (
            hashes.reshape(len(unit_vectors), self.n_tables, -1)
            .sum(axis=2)
            .view(np.int64)
        )


def find_near_duplicate_vectors(
    vectors: DataFrame,
    hashing: PStableLsh = PStableLsh(),
    within: str | None = None,
    vectors_per_chunk: int = VECTORS_PER_CHUNK,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for each ``(vec_id, embedding)`` row.

    Two vectors are linked if their double-precision cosine similarity is at least ``hashing.min_cosine`` and they match
    on the ``within`` column, if given. Each component is identified by its minimum id, and that vector is kept.

    A vector is never linked if it is null, empty or zero, has a null or non-finite element, or has a null ``within``
    value. Vectors of different dimensions are not linked either. Exact duplicates, including duplicate rows, are
    compared only once, but each counts towards ``n_links``. Rows that share an id belong to the same component, and
    null ids are replaced using :func:`id_or_surrogate`. Empty input yields no rows, and other columns are ignored.
    """
    hashing = hashing.suited_to(vectors.count() / vectors_per_chunk)
    vector = F.col("embedding").cast("array<double>")
    label = F.col(within) if within else F.lit(0)
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    is_valid = label.isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    digest = F.struct(
        *(F.xxhash64(F.lit(i), vector, label).alias(f"half_{i}") for i in range(2))
    )
    rows = vectors.select(
        "vec_id",
        id_or_surrogate("vec_id", "embedding", *[within] * bool(within)).alias("node"),
        F.when(is_valid, digest).alias("digest"),
        F.xxhash64(label).alias("label"),
        vector.alias("vector"),
    )

    agg_exprs = (
        F.min("node").alias("least"),
        F.first("label").alias("label"),
        F.first("vector").alias("vector"),
    )
    distinct = (
        rows.dropna(subset="digest")
        .groupBy("digest")
        .agg(*agg_exprs, F.count("*").alias("copies"))
    )
    buckets = by_slices(
        partial(_hash_vectors, hashing),
        "buckets array<bigint>",
        F.col("vector"),
        size=1 << 16,
    )
    distinct = checkpoint(distinct.withColumn("buckets", buckets["buckets"]))

    members = distinct.select(
        "digest", "label", F.posexplode("buckets").alias("table_no", "bucket")
    ).select(
        "digest",
        "table_no",
        F.xxhash64("label", "bucket").alias("group"),
        F.lit(1 / vectors_per_chunk).alias("load"),
        F.lit(False).alias("settled"),
    )
    tiles = join_tile_payloads(assign_tiles(members, "digest"), distinct, "digest")
    ddl = "digest struct<half_0: bigint, half_1: bigint>, n_links bigint, node bigint, other bigint"
    edges = checkpoint(
        map_blocks(
            tiles,
            TILE_KEYS,
            F.lit(1 / _VECTORS_PER_BLOCK),
            partial(_find_block_edges, hashing),
            ddl,
        )
    )

    counts = distinct.select("digest", "least", (F.col("copies") - 1).alias("n_links"))
    counts = counts.unionByName(
        edges.select("digest", "n_links"), allowMissingColumns=True
    )
    counts = counts.groupBy("digest").agg(
        F.min("least").alias("other"), F.sum("n_links").alias("n_links")
    )
    with_counts = lookup_join(
        rows.select("vec_id", "node", "digest"),
        counts.filter("n_links > 0"),
        ["digest"],
        "left",
    )
    components = connected_components(
        with_counts.select("node", "other").union(edges.select("node", "other"))
    )
    component_id = F.coalesce("component_id", "node")
    return lookup_join(with_counts, components, ["node"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("node")).alias("kept"),
    )


def _group_by_width(vectors: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and a matrix for each vector length, scaled by powers of two so that squaring cannot overflow."""
    dims = pc.list_value_length(vectors).to_numpy()
    for dim in np.unique(dims):
        rows = np.flatnonzero(dims == dim)
        matrix = vectors.take(rows).flatten().to_numpy().reshape(-1, dim)
        yield rows, np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )


def _hash_vectors(hashing: PStableLsh, vectors: pa.ListArray) -> dict:
    buckets = np.empty((len(vectors), hashing.n_tables), np.int64)
    for rows, matrix in _group_by_width(vectors):
        buckets[rows] = hashing.buckets(
            matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
        )
    return {
        "buckets": pa.FixedSizeListArray.from_arrays(buckets.ravel(), hashing.n_tables)
    }


def _find_block_edges(hashing: PStableLsh, block: pa.RecordBatch) -> Iterator[dict]:
    """Yield each linked vector's link count within a tile and one edge to its local root, instead of every pair."""
    for rows, matrix in _group_by_width(block["vector"]):
        metadata = block.drop_columns("vector").take(rows)
        copy_counts = metadata["copies"].to_numpy()
        nodes = metadata["least"].to_numpy()
        left, right = _find_similar_pairs(hashing, metadata, matrix)
        n_links = np.bincount(left, copy_counts[right], len(rows)) + np.bincount(
            right, copy_counts[left], len(rows)
        )
        linked_rows = np.flatnonzero(n_links)
        roots = nodes[find_local_roots(len(rows), left, right)[linked_rows]]
        edges = {"node": nodes[linked_rows], "other": roots}
        yield edges | {
            "digest": metadata["digest"].take(linked_rows),
            "n_links": n_links[linked_rows],
        }


def _find_similar_pairs(
    hashing: PStableLsh, block: pa.RecordBatch, matrix: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of similar pairs in each tile. A pair counts only in the first table where it collides."""
    norms = np.linalg.norm(matrix, axis=1)
    pairs = [np.empty((2, 0), np.int64)]
    for low, high in iter_tile_chunks(block):
        i, j = np.nonzero(
            matrix[low] @ matrix[high].T / (norms[low, None] * norms[high])
            >= hashing.min_cosine
        )
        unique_pairs = i < j if low is high else slice(None)
        pairs.append((low[i[unique_pairs]], high[j[unique_pairs]]))
    left, right = np.concatenate(pairs, axis=1)

    table_ids = block["table_no"].to_numpy()
    labels = block["label"].to_numpy()
    keep_mask = labels[left] == labels[right]
    for table_id, buckets in enumerate(
        block["buckets"].flatten().to_numpy().reshape(len(block), -1).T
    ):
        left, right = left[keep_mask], right[keep_mask]
        keep_mask = (buckets[left] != buckets[right]) | (table_ids[left] <= table_id)
    return left[keep_mask], right[keep_mask]
