"""Jobs that validate, profile and load the raw exports before clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmeans.sources.delimited import validate_files, profile_fields
from rankmeans.sources.point_store import PointStore
from rankmeans.sources.storage import new_scratch_path
from rankmeans.sources.tables import EXPORT_FIELDS, RATING_FIELD, read_text_table
from rankmeans.sources.versions import VersionedStore


def check_input_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each export's field count and whether it is valid for a strict k=3 fit, without running the fit."""
    return validate_files(
        read_text_table(spark, data_dir), "file_name", RATING_FIELD, k=3
    )


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every export column to show which are worth clustering and which would dominate distances."""
    return profile_fields(read_text_table(spark, data_dir))


def load_points(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Idempotently load the exports into a typed table, quarantine invalid lines, and return each line's status."""
    store = PointStore(
        VersionedStore(spark, out_dir or new_scratch_path(spark, "points")),
        EXPORT_FIELDS,
    )
    store.load(read_text_table(spark, data_dir))
    valid_df = store.points().withColumn("status", F.lit("ok"))
    all_lines_df = valid_df.unionByName(store.quarantine(), allowMissingColumns=True)
    return all_lines_df.select(
        "line_id", "n_fields", "status", "bad_position", *EXPORT_FIELDS
    )
