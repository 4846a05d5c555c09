"""Read and write clusters as text, one line per cluster: the centroid followed by all members.

A cluster, and therefore its line, may far exceed a single machine's memory. The format is the same at any size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankmeans.centroids import Centroids
from rankmeans.frames import (
    cached,
    checkpoint,
    create_local_df,
    get_shuffle_partitions,
    with_column_no_pushdown,
)
from rankmeans.functions.cluster_text import (
    SEPARATOR,
    TUPLE_CLOSE,
    TUPLE_OPEN,
    ClusterLineFormat,
    is_tuple_list,
    parse_tuples,
)
from rankmeans.functions.numbers import all_finite, parse_numbers
from rankmeans.operators.skew import lookup_join
from rankmeans.sources import storage
from rankmeans.sources.long_lines import write_long_lines

# Lines with up to this many members are built by a single task. Longer lines are written in parallel.
MAX_MEMBERS_IN_TASK = 50_000
_OWNER_DELIMITER = "\t"


def parse_scalar_clusters(lines_df: DataFrame) -> DataFrame:
    """Parse each line into ``centroid`` and ``members`` as 32-bit floats. ``problem`` is null for valid lines."""
    parsed_df = with_column_no_pushdown(
        lines_df, "_items", parse_numbers(F.col("line"), "float")
    )
    problem = F.when(F.size("_items") == 0, "empty").when(
        ~all_finite(F.col("_items")), "not_number"
    )
    return _split_centroid_and_members(parsed_df.withColumn("problem", problem))


def parse_vector_clusters(lines_df: DataFrame, width: int) -> DataFrame:
    """Parse each line into ``centroid`` and ``members`` arrays. ``problem`` is null for valid lines."""
    problem = (
        F.when(F.trim("line") == "", "empty")
        .when(~is_tuple_list(F.col("line")), "not_tuples")
        .when(F.exists("_items", lambda vector: F.size(vector) != width), "wrong_width")
        .when(~all_finite(F.flatten("_items")), "not_number")
    )
    return _split_centroid_and_members(
        with_column_no_pushdown(
            lines_df, "_items", parse_tuples(F.col("line"))
        ).withColumn("problem", problem)
    )


def write_clusters(
    labelled_df: DataFrame, centroids: Centroids, layout: ClusterLineFormat, folder: str
) -> None:
    """Write one single-line file per centroid to a new folder, without shuffling the members.

    ``labelled_df`` must contain each point's zero-based ``centroid_id`` and the ``member`` vector to write.
    """
    with storage.publishing(labelled_df.sparkSession, folder) as staging_dir:
        write_cluster_files(labelled_df, centroids, layout, staging_dir)


def write_cluster_files(
    labelled_df: DataFrame, centroids: Centroids, layout: ClusterLineFormat, folder: str
) -> None:
    """Write the same files as :func:`write_clusters` to a staging folder that the caller publishes."""
    spark = labelled_df.sparkSession
    line_no = F.col("centroid_id").alias("line_no")
    if centroids:
        line_cols = layout.item(F.col("coords")).alias("head"), F.format_string(
            "part-%05d", "centroid_id"
        ).alias("file")
        members = labelled_df.select(
            line_no, layout.item(F.col("member")).alias("item")
        )
        write_long_lines(
            members, centroids.to_table(spark).select(line_no, *line_cols), folder
        )
    storage.write_text(spark, f"{folder}/_SUCCESS", "")


def read_clusters(
    spark: SparkSession, folder: str, layout: ClusterLineFormat
) -> DataFrame:
    """Read :func:`write_clusters` output as rows of ``cluster_id`` and the arrays ``centroid`` and ``member``.

    No task loads a whole line into memory, so clusters can be arbitrarily large.
    """
    vector = parse_numbers(F.btrim("item", F.lit(TUPLE_OPEN + TUPLE_CLOSE + "\n")))
    items_df = _read_items(spark, folder, layout).withColumn(
        "serial", F.monotonically_increasing_id()
    )
    items_df = checkpoint(
        items_df.select(
            _cluster_id_from_filename(), "split", "serial", vector.alias("member")
        )
    )
    first_item = F.min(F.struct("serial", "member")).alias("head")
    centroids_df = items_df.filter("split = 0").groupBy("cluster_id").agg(first_item)
    members = lookup_join(items_df, centroids_df, ["cluster_id"]).filter(
        "serial != head.serial"
    )
    return members.select(
        "cluster_id", F.col("head.member").alias("centroid"), "member"
    )


def count_members(
    spark: SparkSession, folder: str, layout: ClusterLineFormat
) -> dict[int, int]:
    """Count the members of each cluster in :func:`write_clusters` output, in one scan and without parsing."""
    file_counts_df = _read_items(spark, folder, layout).groupBy("file").count()
    return dict(
        file_counts_df.select(_cluster_id_from_filename(), F.col("count") - 1).collect()
    )


def write_member_lists(
    members: DataFrame,
    owner: list[str],
    order: list[str],
    folder: str,
    shared_files: bool = False,
    size: str = "1",
) -> None:
    """Write one line per ``centroid`` to a new folder, partitioned by the integer ``owner`` columns.

    ``members`` must contain ``centroid`` and ``member`` as strings. Members are sorted by the ``order`` columns; the
    last one should be unique so that many identical members can be spread across tasks. An owner with few members
    gets a single file. Lines of larger owners are numbered and distributed to tasks individually.

    A partition directory costs far more than a short line, so ``shared_files`` disables partitioning by owner. Each
    row is then tab-separated: the owner columns followed by the line. See :func:`read_shared_member_lists`.
    A ``member`` may hold several comma-joined members, in which case the column or SQL expression ``size`` counts them.
    """
    spark = members.sparkSession
    line_key = [*owner, "centroid"]
    partition_cols, head = (
        ([], _owner_centroid_key(owner)) if shared_files else (owner, F.col("centroid"))
    )
    with storage.publishing(spark, folder) as staging_dir, cached(members):
        large_owner_lines_df = checkpoint(_find_large_owner_lines(members, owner, size))
        if large_owner_lines_df.isEmpty():
            _write_short_lines(members, owner, order, head, partition_cols, staging_dir)
            return
        tagged_df = lookup_join(members, large_owner_lines_df, line_key, "left")
        long_lines_df = large_owner_lines_df.filter("is_long")
        _write_short_lines(
            tagged_df.filter("is_long IS NOT TRUE"),
            owner,
            order,
            head,
            partition_cols,
            staging_dir,
            "line_no",
        )
        if long_lines_df.isEmpty():
            return
        items_df = (
            tagged_df.filter("is_long")
            .orderBy("line_no", *order)
            .withColumnRenamed("member", "item")
        )
        file_path = F.format_string(
            "".join(f"{name}=%d/" for name in partition_cols) + "part-%05d",
            *partition_cols,
            "line_no",
        )
        write_long_lines(
            items_df,
            long_lines_df.withColumns({"head": head, "file": file_path}),
            staging_dir,
        )


def read_member_lists(spark: SparkSession, folder: str, owner: str) -> DataFrame:
    """Read :func:`write_member_lists` output as ``owner`` and ``line`` columns. Each line must fit in a single row."""
    schema = f"line string, {owner} bigint"
    return (
        spark.read.schema(schema).text(folder)
        if storage.children(spark, folder)
        else create_local_df(spark, [], schema)
    )


def read_shared_member_lists(
    spark: SparkSession, folder: str, owner: list[str]
) -> DataFrame:
    """Read member lists written with ``shared_files``. See :func:`read_member_lists`."""
    fields_df = spark.read.text(folder).select(
        F.split("value", _OWNER_DELIMITER).alias("fields")
    )
    owner_cols = (
        F.col("fields")[i].try_cast("bigint").alias(name)
        for i, name in enumerate(owner)
    )
    return fields_df.select(*owner_cols, F.col("fields")[len(owner)].alias("line"))


def _read_items(
    spark: SparkSession, folder: str, layout: ClusterLineFormat
) -> DataFrame:
    """Read one row per item. Using the item boundary as the record delimiter makes even a single line splittable."""
    text_df = spark.read.text(folder, lineSep=layout.boundary)
    return text_df.selectExpr(
        "_metadata.file_name AS file",
        "_metadata.file_block_start AS split",
        "value AS item",
    )


def _cluster_id_from_filename() -> Column:
    return F.regexp_extract("file", r"part-(\d+)", 1).cast("int").alias("cluster_id")


def _split_centroid_and_members(parsed_df: DataFrame) -> DataFrame:
    columns = {
        "centroid": F.get("_items", 0),
        "members": F.slice("_items", 2, F.size("_items")),
    }
    return parsed_df.withColumns(columns).drop("_items")


def _find_large_owner_lines(
    members: DataFrame, owner: list[str], size_expr: str
) -> DataFrame:
    """Return the lines of owners too large for a single task, each with a ``line_no`` and an ``is_long`` flag."""
    member_count = F.col("count")
    counts_df = members.groupBy(*owner, "centroid").agg(
        F.sum(F.expr(size_expr)).alias("count")
    )
    lines_df = counts_df.withColumn(
        "total", F.sum(member_count).over(Window.partitionBy(owner))
    )
    line_cols = F.monotonically_increasing_id().alias("line_no"), (
        member_count > MAX_MEMBERS_IN_TASK
    ).alias("is_long")
    return lines_df.filter(F.col("total") > MAX_MEMBERS_IN_TASK).select(
        *owner, "centroid", *line_cols
    )


def _owner_centroid_key(owner: list[str]) -> Column:
    return F.concat_ws(
        _OWNER_DELIMITER,
        *(F.coalesce(F.col(name).cast("string"), F.lit("")) for name in owner),
        "centroid",
    )


def _write_short_lines(
    members: DataFrame,
    owner: list[str],
    order: list[str],
    head: Column,
    partition_cols: list[str],
    folder: str,
    *extra_shuffle_keys: str,
) -> None:
    sorted_members = F.sort_array(F.collect_list(F.struct(*order, "member")))["member"]
    lines_df = (
        members.repartition(
            get_shuffle_partitions(members.sparkSession), *owner, *extra_shuffle_keys
        )
        .groupBy(*owner, *extra_shuffle_keys, "centroid")
        .agg(F.concat_ws(SEPARATOR, head, sorted_members).alias("line"))
        .sortWithinPartitions(*owner, "centroid")
    )
    lines_df.select(*partition_cols, "line").write.mode("append").partitionBy(
        partition_cols
    ).text(folder)
