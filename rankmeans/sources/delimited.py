"""Read, parse and validate headerless numeric CSV.

These functions take a DataFrame with the raw text in ``line`` and a ``line_id`` that preserves the input order.
Functions that validate lines add a ``problem`` column, which is null for valid lines.
"""

from __future__ import annotations

from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmeans.frames import checkpoint, with_column_no_pushdown
from rankmeans.functions.numbers import (
    all_finite,
    validate_field_position,
    split_decimal_fields,
    is_finite,
    parse_number_at,
    parse_numbers,
    split_fields,
)
from rankmeans.operators.skew import lookup_join

_BYTE_ORDER_MARK = "\ufeff"
# Number of leading lines to search for a fully numeric line before falling back to a full scan.
_WIDTH_INFERENCE_LINES = 1_000


class MalformedLineError(ValueError):
    """Raised when a job in strict mode encounters an invalid line."""


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a text file, or of a folder's files in file name order.

    ``line_id`` is a struct of the file path, the split's byte offset, and an ID that increases within the split.
    """
    return _with_line_ids(spark.read.text(path))


def write_lines(lines_df: DataFrame, folder: str) -> None:
    """Write one headerless text file per partition. The lines round-trip through :func:`read_lines`."""
    # Readers strip a byte order mark at the start of a file, so a first line that begins with one needs an extra one.
    is_first_line = F.monotonically_increasing_id() == F.shiftleft(
        F.spark_partition_id().cast("bigint"), 33
    )
    bom_prefix = F.when(
        is_first_line & F.col("line").startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK
    ).otherwise("")
    lines_df.select(F.concat(bom_prefix, "line")).write.option(
        "maxRecordsPerFile", 0
    ).text(folder)


def with_field_value(
    lines_df: DataFrame, position: int, dtype: str = "double"
) -> DataFrame:
    """Add the field at zero-based ``position`` as ``value``, which is null if it is ``missing`` or ``not_number``."""
    parsed_df = with_column_no_pushdown(
        lines_df, "value", parse_number_at(F.col("line"), position, dtype)
    )
    return _validate_value(
        parsed_df, F.size(split_fields(F.col("line"))) <= position, "problem"
    )


def extract_field_values(
    lines_df: DataFrame, position: int, dtype: str = "double"
) -> DataFrame:
    """Return the lines with a finite number in the given field, parsed into ``value``."""
    parsed_df = with_column_no_pushdown(
        lines_df, "value", parse_number_at(F.col("line"), position, dtype)
    )
    return parsed_df.filter(is_finite(F.col("value")))


def explode_fields(lines_df: DataFrame, dtype: str = "double") -> DataFrame:
    """Explode lines into one ``(field_no, value)`` row per field. ``value`` is null unless it is a finite number."""
    fields_df = lines_df.select(
        F.posexplode(parse_numbers(F.col("line"), dtype)).alias("field_no", "value")
    )
    return fields_df.withColumn(
        "value", F.when(is_finite(F.col("value")), F.col("value"))
    )


def parse_leading_points(lines_df: DataFrame, width: int) -> DataFrame:
    """Return the lines that start with ``width`` numbers, parsed into ``features``. Trailing fields are ignored."""
    parsed_df = with_column_no_pushdown(
        lines_df, "features", parse_numbers(F.substring_index("line", ",", width))
    )
    return parsed_df.filter(
        (F.size("features") == width) & all_finite(F.col("features"))
    )


def with_numeric_fields(lines_df: DataFrame) -> DataFrame:
    """Parse all fields into ``numbers`` and add ``n_fields``. Flag invalid lines as ``empty`` or ``not_number``."""
    return _validate_numeric_fields(
        with_column_no_pushdown(lines_df, "numbers", parse_numbers(F.col("line")))
    )


def with_value_and_numeric_fields(
    lines_df: DataFrame, position: int, dtype: str
) -> DataFrame:
    """Combine :func:`with_numeric_fields` and :func:`with_field_value`, splitting each line only once.

    Validation errors for ``value`` are reported in ``value_problem``.
    """
    validate_field_position(position)
    fields = F.col("_fields")
    parsed_df = with_column_no_pushdown(
        lines_df, "_fields", split_decimal_fields(F.col("line"))
    ).withColumns(
        {
            "value": F.get(fields, position).cast(dtype),
            "numbers": fields.cast("array<double>"),
        }
    )
    return _validate_value(
        _validate_numeric_fields(parsed_df), F.size(fields) <= position, "value_problem"
    ).drop("_fields")


def get_first_numeric_width(lines_df: DataFrame) -> int | None:
    """Return the field count of the fully numeric line with the lowest ``line_id``, or None if there is none."""
    return _infer_width_from_lines(
        lines_df.select("line_id", "line")
        .orderBy("line_id")
        .limit(_WIDTH_INFERENCE_LINES),
        lines_df,
    )


def infer_width(spark: SparkSession, path: str) -> int | None:
    """Return the field count of the first fully numeric line in the files, or None if there is none.

    That line is almost always in the first split of the first file, so the rest is only parsed as a fallback.
    """
    text_df = spark.read.text(path)
    first_file = urlsplit(min(text_df.inputFiles(), default="")).path
    is_first_split = F.col("_metadata.file_path").endswith(first_file) & (
        F.col("_metadata.file_block_start") == 0
    )
    return _infer_width_from_lines(
        _with_line_ids(text_df.filter(is_first_split)), _with_line_ids(text_df)
    )


def truncate_to_width(parsed_df: DataFrame, width: Column) -> DataFrame:
    """Add the first ``width`` numbers as ``features``. Flag lines with too few fields as ``short``."""
    problem = F.coalesce("problem", F.when(F.col("n_fields") < width, "short"))
    return parsed_df.withColumns(
        {"problem": problem, "features": F.slice("numbers", 1, width)}
    )


def parse_points_per_file(
    lines_df: DataFrame, file_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return ``line_id`` and ``features`` for valid lines, truncated to the width of each file's first valid line.

    Also return ``width`` and ``n_points`` for each file with valid lines. Both come from a single aggregation.
    """
    parsed_df = with_numeric_fields(lines_df).select(
        file_col, "line_id", "numbers", "n_fields", "problem"
    )
    valid_df = checkpoint(filter_valid_lines(parsed_df))
    width_counts_df = valid_df.groupBy(file_col, "n_fields").agg(
        F.count("*").alias("n"), F.min("line_id").alias("first_id")
    )
    width_counts_df = width_counts_df.withColumn(
        "width", F.expr(f"min_by(n_fields, first_id) OVER (PARTITION BY {file_col})")
    )
    file_stats_df = checkpoint(
        width_counts_df.filter("n_fields >= width")
        .groupBy(file_col, "width")
        .agg(F.sum("n").alias("n_points"))
    )
    truncated_df = truncate_to_width(
        lookup_join(valid_df, file_stats_df.drop("n_points"), [file_col]),
        F.col("width"),
    )
    return (
        filter_valid_lines(truncated_df).select(file_col, "line_id", "features"),
        file_stats_df,
    )


def filter_valid_lines(validated_df: DataFrame) -> DataFrame:
    """Return the lines whose ``problem`` is null."""
    return validated_df.filter(F.col("problem").isNull())


def quarantine_invalid_lines(
    validated_df: DataFrame, folder: str, strict: bool = False
) -> None:
    """Write the ``line_id``, ``line`` and ``problem`` of invalid lines, or raise on the first one if ``strict``."""
    invalid_df = validated_df.filter(F.col("problem").isNotNull()).select(
        "line_id", "line", "problem"
    )
    if not strict:
        invalid_df.write.parquet(folder)
    elif first_invalid := invalid_df.orderBy("line_id").first():
        raise MalformedLineError(
            f"{first_invalid.problem}: {first_invalid.line!r} at {first_invalid.line_id}"
        )


def validate_files(
    lines_df: DataFrame, file_col: str, position: int, k: int
) -> DataFrame:
    """Report whether each file is valid input for a strict fit of ``k`` clusters, on one field and on all fields.

    A file's ``width`` is the field count of its first line, valid or not. Lines are pre-aggregated by field count,
    so they can be compared with that width without a join.
    """
    parsed_df = with_numeric_fields(lines_df).withColumns(
        {
            "bad_scalar": ~F.coalesce(
                is_finite(F.get("numbers", position)), F.lit(False)
            ),
            "bad_vector": F.col("problem").isNotNull(),
        }
    )
    width_aggs = (
        "count(*) AS n",
        "count_if(bad_scalar) AS n_bad_scalar",
        "count_if(bad_vector) AS n_bad_vector",
        "min(line_id) AS first_id",
        "min(IF(bad_scalar OR bad_vector, line_id, NULL)) AS first_bad_id",
    )
    width_counts_df = parsed_df.groupBy(file_col, "n_fields").agg(
        *map(F.expr, width_aggs)
    )
    file_aggs = (
        "sum(n) AS n_lines",
        "max(width) AS width",
        "sum(n_bad_scalar) AS n_bad_scalar",
        "sum(IF(n_fields < width, n, n_bad_vector)) AS n_bad_vector",
        "sum(IF(n_fields > width, n, 0)) AS n_longer",
        "min(IF(n_fields < width, first_id, first_bad_id)) AS first_bad_line_id",
    )
    return (
        width_counts_df.withColumn(
            "width",
            F.expr(f"min_by(n_fields, first_id) OVER (PARTITION BY {file_col})"),
        )
        .groupBy(file_col)
        .agg(*map(F.expr, file_aggs))
        .withColumns(
            {
                f"{job}_ok": F.expr(f"n_bad_{job} = 0 AND n_lines >= {k}")
                for job in ("scalar", "vector")
            }
        )
    )


def profile_fields(lines_df: DataFrame) -> DataFrame:
    """Compute the line count, numeric value count and summary statistics for each ``field_no``."""
    field_aggs = (
        "count(*) AS n_fields",
        "count(value) AS n_numbers",
        "count(DISTINCT value) AS n_distinct",
        "min(value) AS min_value",
        "max(value) AS max_value",
        "avg(value) AS mean_value",
        "stddev_pop(value) AS std_dev",
    )
    return explode_fields(lines_df).groupBy("field_no").agg(*map(F.expr, field_aggs))


def _validate_value(
    parsed_df: DataFrame, is_missing: Column, problem_col: str
) -> DataFrame:
    is_valid = is_finite(F.col("value"))
    problem = F.when(is_valid, None).when(is_missing, "missing").otherwise("not_number")
    return parsed_df.withColumns(
        {"value": F.when(is_valid, F.col("value")), problem_col: problem}
    )


def _validate_numeric_fields(parsed_df: DataFrame) -> DataFrame:
    problem = F.when(F.size("numbers") == 0, "empty").when(
        ~all_finite(F.col("numbers")), "not_number"
    )
    return parsed_df.withColumns({"n_fields": F.size("numbers"), "problem": problem})


def _infer_width_from_lines(
    first_lines_df: DataFrame, all_lines_df: DataFrame
) -> int | None:
    for lines_df in (first_lines_df, all_lines_df):
        if (
            first_valid := filter_valid_lines(with_numeric_fields(lines_df))
            .select("line_id", "n_fields")
            .orderBy("line_id")
            .first()
        ):
            return first_valid.n_fields
    return None


def _with_line_ids(text_df: DataFrame) -> DataFrame:
    id_fields = "_metadata.file_path AS file, _metadata.file_block_start AS split, monotonically_increasing_id() AS serial"
    return text_df.selectExpr(f"struct({id_fields}) AS line_id", "value AS line")
