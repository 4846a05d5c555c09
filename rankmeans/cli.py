"""Command-line interface for clustering a headerless numeric CSV or running a built-in job."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from inspect import getdoc, signature

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from rankmeans.csv_jobs import cluster_csv, cluster_csv_column, cluster_csv_rows
from rankmeans.frames import releasing_checkpoints
from rankmeans.plans.catalog import JOBS

# Tuned for fitting, which runs many short queries that differ only in their literals and checkpoints a few DataFrames.
SPARK_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.ui.explainMode": "simple",
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        prog="rankmeans",
        description="Deterministic, rank-seeded k-means clustering on Spark.",
    )
    subparsers = parser.add_subparsers(required=True)

    csv_parser = subparsers.add_parser(
        "csv", help="cluster a headerless numeric CSV and save the clusters as text"
    )
    csv_parser.add_argument("input", help="a CSV file, or a folder of them")
    csv_parser.add_argument("output", help="the folder to make; it must not exist")
    csv_parser.add_argument(
        "--only",
        choices=["scalar", "vector"],
        help="cluster only the one column, or only whole lines",
    )
    csv_parser.add_argument(
        "--column",
        type=int,
        default=1,
        help="the one column, counted from 0 (default: %(default)s)",
    )
    csv_parser.add_argument(
        "-k",
        type=int,
        default=3,
        help="the number of clusters to aim for (default: %(default)s)",
    )
    csv_parser.add_argument(
        "--strict",
        action="store_true",
        help="fail on a bad line instead of setting it aside",
    )
    csv_parser.set_defaults(command=_cluster_csv)

    subparsers.add_parser("jobs", help="list the ready-made jobs").set_defaults(
        command=_list_jobs
    )

    run_parser = subparsers.add_parser("run", help="run a ready-made job")
    run_parser.add_argument(
        "job", choices=JOBS, metavar="job", help="a name from the list of jobs"
    )
    run_parser.add_argument("data_dir", help="the folder of Parquet tables")
    run_parser.add_argument(
        "--out-dir", help="for a job that writes files, where to keep them"
    )
    run_parser.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of showing its first rows",
    )
    run_parser.set_defaults(command=_run_job)

    options = parser.parse_args(argv)
    try:
        options.command(options)
    except (ValueError, FileExistsError, AnalysisException) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _cluster_csv(options: Namespace) -> None:
    common_kwargs = {
        "path": options.input,
        "out_dir": options.output,
        "k": options.k,
        "strict": options.strict,
    }
    with releasing_checkpoints(spark := _get_spark_session()):
        if options.only == "scalar":
            results = [
                cluster_csv_column(spark, column=options.column, **common_kwargs)
            ]
        elif options.only == "vector":
            results = [cluster_csv_rows(spark, **common_kwargs)]
        else:
            results = cluster_csv(spark, column=options.column, **common_kwargs)
        for clusters_df in results:
            clusters_df.orderBy("cluster_id").show(clusters_df.count(), truncate=False)


def _list_jobs(options: Namespace) -> None:
    entries = (
        f"{name}\n    {getdoc(job).splitlines()[0]}" for name, job in JOBS.items()
    )
    print("\n".join(entries).replace("``", ""))


def _run_job(options: Namespace) -> None:
    job = JOBS[options.job]
    writes_files = "out_dir" in signature(job).parameters
    if options.out_dir and not writes_files:
        raise ValueError(
            f"{options.job} writes no files; use --save to keep its result"
        )
    with releasing_checkpoints(spark := _get_spark_session()) as work_dir:
        job_kwargs = (
            {"out_dir": options.out_dir or f"{work_dir}/out"} if writes_files else {}
        )
        result_df = job(spark, options.data_dir, **job_kwargs)
        if options.save:
            result_df.write.parquet(options.save)
        else:
            result_df.show()


def _get_spark_session() -> SparkSession:
    builder = SparkSession.builder.appName("rankmeans").config(map=SPARK_CONF)
    return SparkSession.getActiveSession() or builder.getOrCreate()
