"""Helpers for identifying input rows and adding result columns while preserving the other columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankmeans.frames import get_unique_column_name
from rankmeans.operators.skew import lookup_join

_MIN_SURROGATE_ID = 1 << 62


def id_or_surrogate(id_column: str = "doc_id", *content_columns: str) -> Column:
    """Return the row id or, if it is null, a surrogate key >= 2^62 hashed from ``content_columns`` (default: text)."""
    surrogate_id = (
        F.shiftrightunsigned(F.xxhash64(*content_columns or ["text"]), 2)
        + _MIN_SURROGATE_ID
    )
    return F.coalesce(F.col(id_column).cast("bigint"), surrogate_id)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add every field of a struct as a top-level column."""
    temp_col = get_unique_column_name(df, "_fields")
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def join_lookup(
    df: DataFrame, join_key: Column, lookup_df: DataFrame, lookup_key: str
) -> DataFrame:
    """Left join the non-key columns of a lookup table with one row per key. Tolerates heavily skewed join keys."""
    key_col = get_unique_column_name(df, "_key")
    lookup_df = lookup_df.withColumnRenamed(lookup_key, key_col)
    keyed_df = df.withColumn(key_col, join_key).drop(
        *(column for column in lookup_df.columns if column != key_col)
    )
    return lookup_join(keyed_df, lookup_df, [key_col], "left").drop(key_col)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Return a hash-based sample of at most ``max_documents`` ``(doc_id, good)`` rows for labelled documents.

    A ``quality`` of 0 is bad and anything higher is good. Null labels are ignored, and conflicts resolve to the lowest.
    """
    binary_labels_df = (
        labels.groupBy("doc_id").agg((F.min("quality") > 0).alias("good")).dropna()
    )
    matched_df = binary_labels_df.join(docs.select("doc_id"), "doc_id", "left_semi")
    return matched_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
