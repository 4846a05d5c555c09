"""Joins that handle data skew, where one key accounts for a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmeans.frames import (
    checkpoint,
    get_unique_column_name,
    quoted,
    get_shuffle_partitions,
)

MAX_BROADCAST_SETTING = "spark.rankmeans.maxBroadcastBytes"
MAX_BROADCAST_BYTES = 32 * 1024 * 1024

# Keys with fewer rows than this are not worth salting, regardless of their share of the data.
MIN_HOT_ROWS = 2_000
# Salted keys are hash-partitioned. Using several salts per partition's worth of rows evens out hash collisions.
_SALTS_PER_SHARE = 8
# Per 64-bit Bloom filter word: its broadcast size, and the key count above which most rows pass the filter.
_BYTES_PER_WORD = 32
_MAX_KEYS_PER_WORD = 32


def has_hot_key(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any key has more rows than an evenly balanced shuffle partition would."""
    counts = df.groupBy(*keys).count()
    return bool(
        counts.agg(F.max("count") > _hot_key_threshold(df, F.sum("count"))).first()[0]
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys with more than one partition's share of the rows, with the number of shares in ``n_shares``.

    There are always fewer hot keys than shuffle partitions.
    """
    counts = df.groupBy(*keys).count()
    threshold = _hot_key_threshold(df, counts.agg(F.sum("count")).scalar())
    return counts.select(
        *keys, F.ceil(F.col("count") / threshold).alias("n_shares")
    ).filter("n_shares > 1")


def salt_hot_keys(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], salt_col: str = "_salt"
) -> tuple[DataFrame, DataFrame]:
    """Add ``salt_col`` to both sides of a join, splitting hot keys in ``df`` and replicating them in ``lookup_df``.

    The salt is a hash of the row's content, so it is deterministic across retries. Rows should include a unique value.
    """
    hot_keys = F.broadcast(
        checkpoint(find_hot_keys(df, keys)).withColumnRenamed("n_shares", salt_col)
    )
    n_salts = F.coalesce(F.col(salt_col) * _SALTS_PER_SHARE, F.lit(1))
    salt = F.when(n_salts > 1, F.pmod(_row_hash(df), n_salts)).otherwise(0)
    replicated_df = lookup_df.join(hot_keys, keys, "left").withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return df.join(hot_keys, keys, "left").withColumn(salt_col, salt), replicated_df


def apply_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], n_words: int
) -> DataFrame:
    """Drop most rows whose key is not in ``lookup_df``, without shuffling ``df``. Matching rows are always kept.

    Only a Bloom filter of ``n_words`` words is broadcast, regardless of the lookup table's size. If the key types
    differ between the two sides, ``df`` is returned unfiltered because the keys would hash differently.
    """
    if df.select(keys).dtypes != lookup_df.select(keys).dtypes:
        return df
    key_hash = F.xxhash64(*keys)
    word_index_col = get_unique_column_name(df, "_word_no")
    word_col = get_unique_column_name(df, "_word")
    word_index = F.shiftrightunsigned(key_hash, 12) % n_words
    first_bit, second_bit = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6)
    )
    first_mask, second_mask = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
        for bit in (first_bit, second_bit)
    )
    mask = first_mask.bitwiseOR(second_mask)
    bloom_filter = lookup_df.groupBy(word_index.alias(word_index_col)).agg(
        F.bit_or(mask).alias(word_col)
    )
    return df.join(
        F.broadcast(bloom_filter),
        (word_index == F.col(word_index_col))
        & (mask.bitwiseAND(F.col(word_col)) == mask),
        "semi",
    )


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return this session's broadcast threshold for lookup tables, in bytes."""
    return int(spark.conf.get(MAX_BROADCAST_SETTING, str(MAX_BROADCAST_BYTES)))


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key. ``how`` is ``inner``, ``left`` or ``left_anti``.

    The lookup table is broadcast if its measured size is within :func:`max_broadcast_bytes`. Otherwise both sides are
    shuffled with hot keys salted, and inner joins are prefiltered with :func:`apply_bloom_filter`. Non-key columns are
    preserved regardless of their names and types.
    """
    keys = list(keys)
    lookup_df = checkpoint(lookup_df)
    n_keys, size_bytes = lookup_df.agg(
        F.count("*"), F.sum(F.octet_length(F.to_json(F.struct("*"))))
    ).first()
    broadcast_threshold = max_broadcast_bytes(df.sparkSession)
    if (size_bytes or 0) <= broadcast_threshold:
        return df.join(F.broadcast(lookup_df), keys, how)
    n_words = min(n_keys, broadcast_threshold // _BYTES_PER_WORD)
    if how == "inner" and 0 < n_keys <= n_words * _MAX_KEYS_PER_WORD:
        df = apply_bloom_filter(df, lookup_df, keys, n_words)
    salt_col = get_unique_column_name(df, "_salt", lookup_df)
    df, lookup_df = salt_hot_keys(df, lookup_df, keys, salt_col)
    return df.join(lookup_df, [*keys, salt_col], how).drop(salt_col)


def _row_hash(df: DataFrame) -> Column:
    """Hash all columns of a row. Spark cannot hash maps or variants, so columns containing them are cast to string."""
    columns = (
        (F.col(quoted(name)), "map<" in dtype or "variant" in dtype)
        for name, dtype in df.dtypes
    )
    return F.xxhash64(
        *(
            column.cast("string") if needs_cast else column
            for column, needs_cast in columns
        )
    )


def _hot_key_threshold(df: DataFrame, total_rows: Column) -> Column:
    return F.greatest(
        total_rows / get_shuffle_partitions(df.sparkSession), F.lit(MIN_HOT_ROWS)
    )
