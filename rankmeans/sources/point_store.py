"""Load raw lines into a typed points table and quarantine the invalid ones."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankmeans.frames import stored
from rankmeans.functions.numbers import is_finite
from rankmeans.sources.delimited import truncate_to_width, with_numeric_fields
from rankmeans.sources.versions import VersionedStore


@dataclass(frozen=True)
class PointStore:
    """Points and quarantine tables that together hold each loaded line exactly once. Loads are atomic across both."""

    versions: VersionedStore
    fields: Sequence[str]

    def load(self, lines_df: DataFrame) -> None:
        """Append the lines with a new ``line_id``. Other columns are preserved, and extra fields are ignored."""
        if self.versions.numbers():
            loaded_ids_df = (
                self.points()
                .select("line_id")
                .union(self.quarantine().select("line_id"))
            )
            lines_df = lines_df.join(loaded_ids_df, "line_id", "left_anti")

        validated_df = truncate_to_width(
            with_numeric_fields(lines_df), F.lit(len(self.fields))
        ).drop("features")
        is_valid = F.col("problem").isNull()
        passthrough_cols = [name for name in lines_df.columns if name != "line"]
        field_cols = [
            F.col("numbers")[position].alias(name)
            for position, name in enumerate(self.fields)
        ]
        is_number = F.transform(
            "numbers", lambda number: F.coalesce(is_finite(number), F.lit(False))
        )
        bad_position = (
            (F.nullifzero(F.array_position(is_number, False)) - 1)
            .cast("int")
            .alias("bad_position")
        )
        status = F.col("problem").alias("status")
        # Parse each line once, and materialize only the columns its target table needs.
        point_struct = F.when(
            is_valid, F.struct(*passthrough_cols, "n_fields", *field_cols)
        ).alias("point")
        error_struct = F.when(
            ~is_valid,
            F.struct(*passthrough_cols, "n_fields", "problem", "numbers", "line"),
        ).alias("fault")
        tagged_df = validated_df.select(
            is_valid.alias("good"), point_struct, error_struct
        )
        with self.versions.publish() as staging_dir, stored(
            tagged_df, staging_dir
        ) as parsed_df:
            parsed_df.filter("good").select("point.*").write.parquet(
                f"{staging_dir}/points"
            )
            invalid_df = (
                parsed_df.filter("NOT good")
                .select("fault.*")
                .select(*passthrough_cols, "n_fields", status, bad_position, "line")
            )
            invalid_df.write.parquet(f"{staging_dir}/quarantine")

    def points(self) -> DataFrame:
        """Return the valid lines, with ``n_fields`` and one double column per field."""
        return self.versions.read_appended("points")

    def quarantine(self) -> DataFrame:
        """Return the invalid lines with ``n_fields``, ``status``, ``bad_position`` (first non-number) and raw text."""
        return self.versions.read_appended("quarantine")
