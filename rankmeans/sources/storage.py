"""File and folder utilities for any Hadoop file system that Spark is configured to use.

Output is written to a hidden staging path and renamed once complete. Like Spark's own streaming checkpoints, this
relies on atomic directory renames.
"""

from __future__ import annotations

import atexit
import json
import posixpath
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

_SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, which must be accessible from every node in the cluster.

    It may only be unset in local mode, which falls back to a temporary directory that is deleted on exit.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(_SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {_SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(temp_dir := tempfile.mkdtemp(prefix="rankmeans-"))
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return posixpath.join(get_shared_folder(spark), f"{purpose}-{uuid.uuid4().hex}")


def exists(spark: SparkSession, path: str) -> bool:
    return _file_system(spark, path).exists(_path(spark, path))


def require_absent(spark: SparkSession, path: str) -> None:
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists, and output is never overwritten")


def children(spark: SparkSession, folder: str) -> list[str]:
    """List a folder's entry names in sorted order, skipping hidden entries as Spark's readers do."""
    if not exists(spark, folder):
        return []
    names = (
        status.getPath().getName()
        for status in _file_system(spark, folder).listStatus(_path(spark, folder))
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def make_folder(spark: SparkSession, folder: str) -> None:
    _file_system(spark, folder).mkdirs(_path(spark, folder))


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to ``target``, which must not exist."""
    require_absent(spark, target)
    if not _file_system(spark, source).rename(
        _path(spark, source), _path(spark, target)
    ):
        raise OSError(f"could not rename {source} to {target}")


@contextmanager
def work_folder(spark: SparkSession, parent: str | None = None) -> Iterator[str]:
    """Yield a hidden temporary folder under ``parent`` (default: the shared folder). Delete it recursively on exit."""
    folder = posixpath.join(
        get_shared_folder(spark) if parent is None else parent,
        f"_work-{uuid.uuid4().hex}",
    )
    make_folder(spark, folder)
    try:
        yield folder
    finally:
        _file_system(spark, folder).delete(_path(spark, folder), True)


@contextmanager
def publishing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging folder that is renamed to ``folder`` if the block succeeds. ``folder`` must not exist."""
    require_absent(spark, folder)
    with work_folder(spark, posixpath.dirname(folder.rstrip("/"))) as work_dir:
        staging_dir = f"{work_dir}/draft"
        make_folder(spark, staging_dir)
        yield staging_dir
        rename(spark, staging_dir, folder)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, which must not already exist."""
    with closing(_file_system(spark, path).create(_path(spark, path), False)) as out:
        out.write(text.encode())


def write_json(spark: SparkSession, path: str, content: dict) -> None:
    """Write a small JSON file, which must not already exist. Doubles keep their full precision."""
    write_text(spark, path, json.dumps(content) + "\n")


def read_json(spark: SparkSession, path: str) -> dict:
    with closing(_file_system(spark, path).open(_path(spark, path))) as stream:
        return json.loads(bytes(stream.readAllBytes()))


def to_absolute_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to a fully qualified URI that resolves identically on every node."""
    return (
        _file_system(spark, path)
        .makeQualified(_path(spark, path))
        .toUri()
        .toASCIIString()
    )


def supports_native_concat(spark: SparkSession, path: str) -> bool:
    """Return whether the file system concatenates files natively. HDFS relinks their blocks without copying data."""
    return _file_system(spark, path).hasPathCapability(
        _path(spark, path), "fs.capability.paths.concat"
    )


def concat_files(spark: SparkSession, sources: Sequence[str], target: str) -> None:
    """Natively concatenate files, in order, into a new file in the same folder. This may delete the sources."""
    fs = _file_system(spark, target)
    target_path = _path(spark, target)
    source_paths = spark.sparkContext._gateway.new_array(
        _hadoop_class(spark, "fs.Path"), len(sources)
    )
    for i, source in enumerate(sources):
        source_paths[i] = _path(spark, source)
    fs.create(target_path, False).close()
    fs.concat(target_path, source_paths)


def _hadoop_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, f"org.apache.hadoop.{name}")


def _path(spark: SparkSession, path: str) -> JavaObject:
    return _hadoop_class(spark, "fs.Path")(path)


def _file_system(spark: SparkSession, path: str) -> JavaObject:
    return _path(spark, path).getFileSystem(spark._jsc.hadoopConfiguration())
