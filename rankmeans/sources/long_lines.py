"""Write text lines that may far exceed a single machine's memory.

Tasks write a line's items in parallel, as fragments without newlines. If the file system supports native concat, as
HDFS does by relinking blocks, it merges the fragments into one file. Otherwise, one task per line streams the
fragments into the file. The output is identical either way, and no item passes through the driver.
"""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, LocalFileSystem
from pyspark.sql import DataFrame

from rankmeans.frames import get_shuffle_partitions
from rankmeans.functions.cluster_text import SEPARATOR
from rankmeans.sources import storage

ITEMS_PER_FRAGMENT = 200_000
_BUFFER_SIZE_BYTES = 1 << 22


def write_long_lines(items_df: DataFrame, lines_df: DataFrame, folder: str) -> None:
    """Write a single-line file for each ``(line_no, head, file)`` row, where ``file`` is relative to ``folder``.

    Each line is its ``head`` followed by every ``item`` with the same ``line_no``, comma-separated and in row order.
    """
    spark = items_df.sparkSession
    with storage.work_folder(spark, folder) as work_dir:
        writer = items_df.select("line_no", "item").write.option(
            "maxRecordsPerFile", ITEMS_PER_FRAGMENT
        )
        writer.partitionBy("line_no").text(f"{work_dir}/fragments", lineSep=SEPARATOR)
        lines_df = lines_df.select("line_no", "head", "file")
        if storage.supports_native_concat(spark, work_dir):
            _concat_fragments_in_place(lines_df, work_dir, folder)
        else:
            stream_partition = partial(
                _stream_lines,
                storage.to_absolute_uri(spark, folder),
                posixpath.basename(work_dir),
            )
            lines_df.repartition(get_shuffle_partitions(spark), "line_no").mapInArrow(
                stream_partition, lines_df.schema
            ).count()


def _concat_fragments_in_place(lines_df: DataFrame, work_dir: str, folder: str) -> None:
    """Merge fragments with the file system's native concat, without reading them on the driver.

    Tasks rewrite each line's last fragment so that it ends in a newline.
    """
    spark = lines_df.sparkSession

    def list_fragments(line_no: int) -> list[str]:
        fragment_dir = f"{work_dir}/fragments/line_no={line_no}"
        return [
            f"{fragment_dir}/{name}"
            for name in _in_order(storage.children(spark, fragment_dir))
        ]

    if last_fragments := [
        path
        for line in lines_df.toLocalIterator()
        for path in list_fragments(line.line_no)[-1:]
    ]:
        text_df = spark.read.option("basePath", f"{work_dir}/fragments").text(
            last_fragments, wholetext=True
        )
        trimmed_df = text_df.selectExpr(
            "line_no", f"left(value, length(value) - {len(SEPARATOR)})"
        )
        trimmed_df.write.partitionBy("line_no").text(f"{work_dir}/ends")

    for line_no, head, relative_path in lines_df.toLocalIterator():
        fragment_dir, fragment_paths = (
            f"{work_dir}/fragments/line_no={line_no}",
            list_fragments(line_no),
        )
        for name in storage.children(spark, f"{work_dir}/ends/line_no={line_no}"):
            fragment_paths[-1] = f"{fragment_dir}/end"
            storage.rename(
                spark, f"{work_dir}/ends/line_no={line_no}/{name}", fragment_paths[-1]
            )
        storage.write_text(
            spark,
            f"{fragment_dir}/head",
            head + (SEPARATOR if fragment_paths else "\n"),
        )
        storage.concat_files(
            spark, [f"{fragment_dir}/head", *fragment_paths], f"{fragment_dir}/line"
        )
        storage.make_folder(spark, posixpath.dirname(f"{folder}/{relative_path}"))
        storage.rename(spark, f"{fragment_dir}/line", f"{folder}/{relative_path}")


def _stream_lines(
    address: str, work_name: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Arrow uses the s3 scheme where Hadoop uses s3a.
    fs, folder = FileSystem.from_uri(re.sub("^s3a:", "s3:", address))
    for batch in batches:
        for line in batch.to_pylist():
            fragment_dir, target = (
                f"{folder}/{work_name}/fragments/line_no={line['line_no']}",
                f"{folder}/{line['file']}",
            )
            names = _in_order(
                entry.base_name
                for entry in fs.get_file_info(
                    FileSelector(fragment_dir, allow_not_found=True)
                )
            )
            fragment_paths = [f"{fragment_dir}/{name}" for name in names]
            if isinstance(fs, LocalFileSystem):
                # Two task attempts must not write to the same file. Object stores only expose completed writes anyway.
                attempt_path = f"{folder}/{work_name}/{uuid.uuid4().hex}"
                _stream_fragments_to_file(
                    fs, line["head"], fragment_paths, attempt_path
                )
                fs.create_dir(posixpath.dirname(target))
                fs.move(attempt_path, target)
            else:
                _stream_fragments_to_file(fs, line["head"], fragment_paths, target)
        yield batch


def _stream_fragments_to_file(
    fs: FileSystem, head: str, fragment_paths: list[str], target: str
) -> None:
    """Write ``head`` and the fragments, staying one buffer behind to replace the trailing separator with a newline."""
    with fs.open_output_stream(target, compression=None) as out:
        pending = (head + SEPARATOR).encode()
        for path in fragment_paths:
            with fs.open_input_stream(path, compression=None) as source:
                while buffer := source.read(_BUFFER_SIZE_BYTES):
                    out.write(pending)
                    pending = buffer
        out.write(pending.removesuffix(SEPARATOR.encode()) + b"\n")


def _in_order(names: Iterable[str]) -> list[str]:
    """Return Spark part file names sorted by partition ID, then by the trailing file counter."""
    part_files = (name for name in names if name.startswith("part-"))
    return sorted(
        part_files, key=lambda name: (int(name.split("-")[1]), len(name), name)
    )
