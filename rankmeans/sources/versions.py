"""Versioned tables, stored as a sequence of atomically published folders."""

from __future__ import annotations

import re
from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rankmeans.frames import create_local_df
from rankmeans.sources import storage


@dataclass(frozen=True)
class VersionedStore:
    """Numbered version folders under one root. Each version is immutable and may contain several tables and files.

    Assumes a single writer at a time. Old versions are retained for readers that still use them.
    """

    spark: SparkSession
    root: str

    def numbers(self) -> list[int]:
        """Return the published version numbers, oldest first."""
        names = storage.children(self.spark, self.root)
        return sorted(int(name[1:]) for name in names if re.fullmatch(r"v\d+", name))

    def has(self, version: int) -> bool:
        return storage.exists(self.spark, self.folder(version))

    def latest(self) -> int | None:
        return max(self.numbers(), default=None)

    def folder(self, version: int) -> str:
        return f"{self.root}/v{version:08d}"

    def publish(self, version: int | None = None) -> AbstractContextManager[str]:
        """Yield a staging folder that is published as ``version`` (default: the next one) if the block succeeds."""
        if version is None:
            version = max(self.numbers(), default=-1) + 1
        return storage.publishing(self.spark, self.folder(version))

    def read_latest(self, table: str, schema: StructType | None = None) -> DataFrame:
        """Read the latest version of a table that each version fully replaces."""
        return self.read(
            [f"{self.folder(version)}/{table}" for version in self.numbers()[-1:]],
            schema,
        )

    def read_appended(self, table: str, schema: StructType | None = None) -> DataFrame:
        """Read an append-only table across all versions."""
        return self.read(
            [f"{self.folder(version)}/{table}" for version in self.numbers()], schema
        )

    def read(self, paths: Sequence[str], schema: StructType | None = None) -> DataFrame:
        """Read the given Parquet paths. With no paths, return an empty DataFrame if ``schema`` is given, else raise."""
        if paths:
            return (
                self.spark.read.schema(schema) if schema else self.spark.read
            ).parquet(*paths)
        if schema is None:
            raise FileNotFoundError(f"{self.root} holds no complete version")
        return create_local_df(self.spark, [], schema)


@dataclass(frozen=True)
class MergeOnReadTable:
    """A versioned table that keeps the latest row per key, as determined by the ``order`` columns.

    A merge writes only its own changes, and reads deduplicate by key. Every ``compact_every``-th merge writes a full
    snapshot instead, which bounds read amplification. Merges are idempotent, and the result does not depend on the
    order in which they are applied.
    """

    versions: VersionedStore
    key: str
    order: Sequence[str]
    compact_every: int = 8

    def read(
        self, schema: StructType | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Return the current rows, optionally filtered to the keys present in ``keys``."""
        df = self.versions.read(self._live_paths(), schema)
        if keys is not None:
            df = df.join(keys.select(self.key).distinct(), self.key, "left_semi")
        return self.winners(df)

    def merge(self, changes_df: DataFrame) -> None:
        """Upsert ``changes_df`` and publish the result as the next version."""
        paths = self._live_paths()
        with self.versions.publish() as staging_dir:
            if len(paths) < self.compact_every:
                self.winners(changes_df).write.parquet(f"{staging_dir}/changes")
            else:
                existing_df = self.versions.read(paths, changes_df.schema)
                self.winners(existing_df.unionByName(changes_df)).write.parquet(
                    f"{staging_dir}/snapshot"
                )

    def winners(self, df: DataFrame) -> DataFrame:
        """Return the latest row per key. Partial aggregation reduces hot keys before the shuffle."""
        payload_cols = [
            name for name in df.columns if name != self.key and name not in self.order
        ]
        latest_df = df.groupBy(self.key).agg(
            F.max(F.struct(*self.order, *payload_cols)).alias("last")
        )
        return latest_df.select(self.key, "last.*")

    def _live_paths(self) -> list[str]:
        paths = []
        for folder in map(self.versions.folder, reversed(self.versions.numbers())):
            if storage.exists(self.versions.spark, f"{folder}/snapshot"):
                return [*paths, f"{folder}/snapshot"]
            paths.append(f"{folder}/changes")
        return paths
