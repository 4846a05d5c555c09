"""Exact Jaccard similarity self-join on word shingles, using signature trees.

Each signature tree node stores the bitwise OR of the shingle bitmaps in its subtree and the range of their set sizes.
Two trees are traversed together, and a node pair is pruned as soon as the upper bound on its overlap is too low.

A bitmap over a whole corpus would be saturated, so Spark first builds candidate groups by prefix filtering, which has
no false negatives. With shingles in a global order, rarest first, two similar sets must share a shingle in their
prefixes (Xiao, Wang, Lin and Yu, 2008). For each prefix shingle, a set joins the groups of the lowest-id documents of
similar size that contain it. Prefixes are extended slightly so that similar sets share several shingles (Wang, Li and
Feng, 2012), which lets each set skip groups it matches on only one or two. Trees are built over tiles of the groups.

A document's set contains the 64-bit hashes of its distinct word n-grams of length ``shingle_words``, after ASCII
lowercasing. A shorter text yields a single shingle of all its words. Null texts and texts without words match nothing.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankmeans.frames import checkpoint, get_unique_column_name, with_column_no_pushdown
from rankmeans.llm.arrays import (
    lengths_to_offsets,
    mark_run_starts,
    splitmix64,
    compute_rolling_hashes,
)
from rankmeans.llm.components import connected_components
from rankmeans.llm.frequent import (
    SAMPLING_MODULUS,
    FrequentKeys,
    estimate_frequent_keys,
)
from rankmeans.llm.groups import (
    TILE_KEYS,
    assign_tiles,
    compute_chunk_count,
    join_tile_payloads,
    map_blocks,
    iter_tile_chunks,
)
from rankmeans.llm.rows import id_or_surrogate, join_lookup
from rankmeans.llm.signature_tree import TileJoin
from rankmeans.llm.texts import SLICE_BYTES, WordSequences, by_slices
from rankmeans.operators.skew import lookup_join

SETS_PER_CHUNK = 96
# When sizing chunks, every this many shingles count as one additional set.
_SHINGLES_PER_SET = 1_024
# A prefix is extended by one shingle for every this many shingles in its set.
_SHINGLES_PER_EXTRA = 50
_SIZE_CLASS_FACTOR = 1.25
_PROFILE_SCHEMA = (
    "n_shingles bigint, digest binary, rare array<bigint>, common array<bigint>"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria: the exact Jaccard similarity of two documents' shingle sets must be at least ``threshold``."""

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.ratio <= 1:
            raise ValueError(
                f"shingles need a word or more, and a threshold above 0 and at most 1, got {self}"
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)


class SimilarPairs(NamedTuple):
    """Join result: ``pairs`` has ``(left_id, right_id, n_shared, n_union)``, ``members`` has ``(doc_id, representative_id)``."""

    pairs: DataFrame
    members: DataFrame


def similar_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    chunk_sets: int = SETS_PER_CHUNK,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the minimum id in the connected component) for each row.

    Documents already known to be connected are not compared, so cost is linear in the size of a near-duplicate cluster,
    except for documents that narrowly miss the threshold against every member. Texts are never truncated. Rows with the
    same id belong to the same component, and null ids are replaced by :func:`id_or_surrogate`. Empty input returns no
    rows, and other columns are ignored.
    """
    jaccard_join = _JaccardJoin(docs, similarity, chunk_sets)
    labelled = lookup_join(
        jaccard_join.profiles.select("doc_id", "node", "n_shingles"),
        jaccard_join.components(),
        ["node"],
        "left",
    )
    return labelled.select(
        "doc_id", "n_shingles", F.coalesce("component_id", "node").alias("component_id")
    )


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    chunk_sets: int = SETS_PER_CHUNK,
) -> SimilarPairs:
    """Return all similar pairs of distinct shingle sets. Documents with identical sets are represented by their minimum id.

    Edge cases such as null or duplicate ids are handled as in :func:`similar_groups`.
    """
    jaccard_join = _JaccardJoin(docs, similarity, chunk_sets)
    tiles = assign_tiles(
        jaccard_join.members.withColumn("settled", F.lit(False)), "node"
    )
    pairs = (
        jaccard_join.compare(tiles, every_link=True)
        .toDF("right_id", "left_id", "n_shared", "n_union")
        .distinct()
    )
    members = jaccard_join.with_representatives().select(
        "doc_id", F.coalesce("other", "node").alias("representative_id")
    )
    return SimilarPairs(
        pairs.select("left_id", "right_id", "n_shared", "n_union"), members
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the minimum id in each :func:`similar_groups` component, preserving all columns.

    If several rows share that id, keep the one whose text sorts first.
    """
    jaccard_join = _JaccardJoin(docs, similarity, SETS_PER_CHUNK)
    key_col = get_unique_column_name(docs, "_node")
    duplicate_flag_col = get_unique_column_name(docs, "_repeated")
    ids_to_drop = jaccard_join.components().select(F.col("node").alias(key_col))
    retained = lookup_join(
        docs.withColumn(key_col, id_or_surrogate()), ids_to_drop, [key_col], "left_anti"
    )

    duplicate_ids = (
        jaccard_join.profiles.groupBy("node")
        .agg((F.count("*") > 1).alias(duplicate_flag_col))
        .filter(duplicate_flag_col)
    )
    if duplicate_ids.isEmpty():
        return retained.drop(key_col)
    retained = join_lookup(retained, F.col(key_col), duplicate_ids, "node")
    deduplicated = (
        retained.filter(duplicate_flag_col)
        .groupBy(key_col)
        .agg(F.min_by(F.struct("*"), F.struct("text")).alias("row"))
    )
    return (
        retained.filter(F.isnull(duplicate_flag_col))
        .union(deduplicated.select("row.*"))
        .drop(key_col, duplicate_flag_col)
    )


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text.

    The high bits encode length so that long shingles sort first. They are less likely to be shared by chance than
    sequences of short, common words.
    """
    words = WordSequences(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    byte_offsets = lengths_to_offsets(words.ends - words.starts)
    length_rank = np.maximum(
        0, 63 - (byte_offsets[shingle_words:] - byte_offsets[:-shingle_words])
    ).view(np.uint64)
    shingles = splitmix64(
        compute_rolling_hashes(word_hashes, shingle_words)
    ) >> np.uint64(6) | length_rank << np.uint64(58)
    shingle_sets = []
    for start, end in pairwise(words.offsets.tolist()):
        if end - start >= shingle_words:
            doc_shingles = np.sort(shingles[start : end - shingle_words + 1])
        else:
            doc_shingles = splitmix64(
                compute_rolling_hashes(word_hashes[start:end], max(1, end - start))
            )
        shingle_sets.append(doc_shingles[mark_run_starts(doc_shingles)])
    return shingle_sets


class _JaccardJoin:
    """State shared by all join variants: per-row shingle profiles and the candidate groups to compare within."""

    def __init__(
        self, docs: DataFrame, similarity: SimilarityConfig, chunk_sets: int
    ) -> None:
        self.similarity = similarity
        self.texts = docs.select(id_or_surrogate().alias("node"), "text")
        frequent = estimate_frequent_keys(
            docs,
            lambda texts: np.concatenate(
                compute_shingle_sets(texts, similarity.shingle_words)
            ),
            3 * SAMPLING_MODULUS,
        )
        profile = by_slices(
            partial(_compute_set_profiles, similarity, frequent),
            _PROFILE_SCHEMA,
            F.col("text"),
        )
        profiles = docs.select(
            "doc_id", id_or_surrogate().alias("node"), profile.alias("profile")
        )
        self.profiles = checkpoint(profiles.select("doc_id", "node", "profile.*"))

        # Precompute n_rare so that the rare shingles don't have to be shuffled along with the common ones.
        non_empty = self.profiles.filter("n_shingles > 0").withColumn(
            "n_rare", F.size("rare")
        )
        first_aggs = (
            F.first(name).alias(name)
            for name in ("n_shingles", "n_rare", "rare", "common")
        )
        distinct_sets = non_empty.groupBy("digest").agg(
            F.min("node").alias("node"), *first_aggs
        )
        candidates = self._guests(
            self._matches(distinct_sets, common=False).union(
                self._matches(distinct_sets, common=True)
            )
        )
        # The document whose id is the group key is also a member, and is similar in size to the group's candidates.
        members = candidates.select(
            "group", F.explode(F.array("node", "group")).alias("node"), "n_shingles"
        )
        load = (1 + F.min("n_shingles") / _SHINGLES_PER_SET) / chunk_sets
        self.members = checkpoint(
            members.groupBy("group", "node").agg(
                F.least(load, F.lit(0.5)).alias("load")
            )
        )

    def with_representatives(self) -> DataFrame:
        """Return each row's ``doc_id`` and ``node``, with the minimum node as ``other`` if its set has exact duplicates."""
        digests = self.profiles.select("doc_id", "node", "digest")
        representatives = digests.groupBy("digest").agg(
            F.min("node").alias("other"), F.count("digest").alias("n")
        )
        return lookup_join(
            digests, representatives.filter("n > 1").drop("n"), ["digest"], "left"
        )

    def components(self) -> DataFrame:
        """Compute connected components, comparing within chunks first.

        Across chunks, only pairs involving a set outside the group's largest component are compared.
        """
        chunk_counts = (
            self.members.groupBy("group")
            .agg(compute_chunk_count(F.col("load")).alias("n_chunks"))
            .filter("n_chunks > 1")
        )
        members = lookup_join(self.members, chunk_counts, ["group"], "left")
        # Hash each member into two chunks so that the chunks of a large group overlap and their components can merge.
        chunk_ids = (
            F.pmod(
                F.xxhash64("node", "group", F.lit(salt)),
                F.coalesce("n_chunks", F.lit(1)),
            )
            for salt in range(2)
        )
        chunks = members.select(
            "group",
            "node",
            F.explode(F.array_distinct(F.array(*chunk_ids))).alias("chunk"),
        )
        edges = self.compare(
            chunks.withColumns(
                {"low_chunk": F.col("chunk"), "high_chunk": F.col("chunk")}
            )
        )
        duplicate_edges = self.with_representatives()
        components = connected_components(
            edges.select("node", "other").union(duplicate_edges.select("node", "other"))
        )

        large_groups = members.dropna(subset="n_chunks").drop("n_chunks")
        if large_groups.isEmpty():
            return components
        large_groups = lookup_join(large_groups, components, ["node"], "left")
        large_groups = large_groups.withColumn(
            "component_id", F.coalesce("component_id", "node")
        )
        component_sizes = large_groups.groupBy("group", "component_id").count()
        largest_components = component_sizes.groupBy("group").agg(
            F.max(F.struct("count", "component_id"))["component_id"].alias("main")
        )
        large_groups = lookup_join(
            large_groups, largest_components, ["group"]
        ).withColumn("settled", F.expr("component_id = main"))
        edges = checkpoint(
            self.compare(
                assign_tiles(large_groups.drop("component_id", "main"), "node")
            ).select("node", "other")
        )
        return (
            components
            if edges.isEmpty()
            else connected_components(edges.union(components))
        )

    def compare(self, tiles: DataFrame, every_link: bool = False) -> DataFrame:
        """Return the edges within each tile: all of them if ``every_link``, otherwise enough to preserve connectivity."""
        load = F.coalesce(F.octet_length("text"), F.lit(0)) / SLICE_BYTES
        kernel = partial(_find_block_edges, self.similarity, every_link)
        schema = "node bigint, other bigint, n_shared bigint, n_union bigint"
        return map_blocks(
            join_tile_payloads(tiles, self.texts, "node"),
            TILE_KEYS,
            load,
            kernel,
            schema,
            order=["node", "text"],
        )

    def _matches(self, shingle_sets: DataFrame, common: bool) -> DataFrame:
        """Return a row for each rare (or, if ``common``, each common) prefix shingle matching another document's group."""
        prefix, offset = (
            (F.col("common"), F.col("n_rare")) if common else (F.col("rare"), F.lit(0))
        )
        size = F.col("n_shingles")
        ratio = self.similarity.ratio
        shingles = shingle_sets.select(
            "node", size, offset.alias("skipped"), F.posexplode(prefix)
        ).select(
            "node",
            size,
            F.expr("skipped + pos AS place"),
            F.col("col").alias("shingle"),
        )
        if not common:
            # Shuffle rare shingles once for both the aggregation and the join. Common shingles would skew this shuffle.
            # Spark reuses the exchange only if neither side pushes a filter below it, not even a null check.
            shingles = shingles.fillna(0).repartition("shingle")
        shingle_index = (
            with_column_no_pushdown(shingles, "leads", self._leaves_room(size))
            .filter("leads")
            .groupBy(
                "shingle", F.floor(F.log(_SIZE_CLASS_FACTOR, size)).alias("size_class")
            )
            .agg(
                F.min("node").alias("group"),
                F.min(size).alias("smallest"),
                F.max(size).alias("largest"),
            )
        )
        joined = (
            lookup_join(shingles, shingle_index, ["shingle"])
            if common
            else shingles.join(shingle_index, "shingle")
        )
        passes_size_filter = (size >= F.col("smallest")) & (
            size * ratio.numerator <= F.col("largest") * ratio.denominator
        )
        is_candidate = (
            passes_size_filter
            & self._leaves_room(F.col("smallest"))
            & (F.col("node") != F.col("group"))
        )
        return joined.filter(is_candidate).select("group", "node", size)

    def _guests(self, matches: DataFrame) -> DataFrame:
        """Return each set's candidate groups, pruning those with the fewest matches.

        Two similar sets together discard no more matches than the prefix extension of the smaller set.
        """
        ratio = self.similarity.ratio
        set_keys = ["node", "n_shingles"]
        cumulative_matches = F.sum("count").over(
            Window.partitionBy(*set_keys).orderBy("count", "group")
        )
        is_required = (
            cumulative_matches * 2 * _SHINGLES_PER_EXTRA * ratio.denominator
            > F.col("n_shingles") * ratio.numerator
        )
        return (
            matches.groupBy("group", *set_keys)
            .count()
            .withColumn("needed", is_required)
            .filter("needed")
        )

    def _leaves_room(self, other_size: Column) -> Column:
        """Positional filter: check whether a set can still reach the threshold with a set of ``other_size``.

        Assumes that the overlap before position ``place`` is at most the set's prefix extension.
        """
        ratio = self.similarity.ratio
        max_overlap = F.expr(
            f"n_shingles - place + n_shingles div {_SHINGLES_PER_EXTRA}"
        )
        combined_size = F.col("n_shingles") + other_size
        return (
            max_overlap * (ratio.numerator + ratio.denominator)
            >= combined_size * ratio.numerator
        )


def _compute_set_profiles(
    similarity: SimilarityConfig, frequent: FrequentKeys, texts: pa.Array
) -> dict:
    """Compute each set's size, digest and prefix. The prefix is long enough that every similar set must overlap it."""
    shingle_sets = compute_shingle_sets(texts, similarity.shingle_words)
    ratio = similarity.ratio
    sizes = [len(shingles) for shingles in shingle_sets]
    rare, common = [], []
    for shingles, counts in zip(
        shingle_sets,
        np.split(frequent.count(np.concatenate(shingle_sets)), np.cumsum(sizes)),
    ):
        min_prefix_length = (
            len(shingles) * (ratio.denominator - ratio.numerator) // ratio.denominator
            + 1
        )
        prefix_indices = np.argsort(counts, kind="stable")[
            : min_prefix_length + len(shingles) // _SHINGLES_PER_EXTRA
        ]
        prefix = shingles[prefix_indices].view(np.int64)
        n_rare = counts[prefix_indices].searchsorted(1)
        rare.append(prefix[:n_rare])
        common.append(prefix[n_rare:])
    digests = [
        xxhash.xxh3_128_digest(shingles) if len(shingles) else None
        for shingles in shingle_sets
    ]
    return {"n_shingles": sizes, "digest": digests, "rare": rare, "common": common}


def _find_block_edges(
    similarity: SimilarityConfig, every_link: bool, block: pa.RecordBatch
) -> Iterator[dict]:
    shingle_sets = compute_shingle_sets(block["text"], similarity.shingle_words)
    ratio = similarity.ratio
    edges: list[Sequence[int]] = []
    for left, right in iter_tile_chunks(block):
        rows = left if left is right else np.concatenate((left, right))
        tile_join = TileJoin([shingle_sets[row] for row in rows], ratio, every_link)
        tile_edges = (
            tile_join.within() if left is right else tile_join.across(len(left))
        )
        edges.extend(
            (rows[src], rows[dst], n_shared, n_union)
            for src, dst, n_shared, n_union in tile_edges
        )
    src, dst, n_shared, n_union = np.array(edges, np.int64).reshape(-1, 4).T
    nodes = block["node"].to_numpy()
    not_self_loop = nodes[src] != nodes[dst]
    min_ids, max_ids = np.sort(
        (nodes[src[not_self_loop]], nodes[dst[not_self_loop]]), axis=0
    )
    yield {
        "node": max_ids,
        "other": min_ids,
        "n_shared": n_shared[not_self_loop],
        "n_union": n_union[not_self_loop],
    }
