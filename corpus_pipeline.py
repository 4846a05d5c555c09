"""From raw documents to token ids for training: filter, deduplicate twice, mix and encode."""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from rankmeans.frames import releasing_checkpoints
from rankmeans.llm import stages
from rankmeans.sources.storage import new_scratch_path

STAGES = [
    ("quality_rules", stages.keep_good_documents),
    ("jaccard_join", stages.keep_one_of_near_copies),
    ("substring_dedup", stages.cut_repeated_passages),
    ("source_mix", stages.mix_to_weights),
    ("bpe_encoding", stages.encode_documents),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the encoded corpus.

    Each stage's output is saved under ``out_dir``, which defaults to a new scratch directory in shared storage.
    Pass the same ``out_dir`` again to resume an interrupted run.
    """
    return stages.run_stages(
        spark, STAGES, sf_dir, out_dir or new_scratch_path(spark, "corpus")
    )


def main() -> None:
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("out_dir", help="the folder for the tables of the stages")
    options = parser.parse_args()
    spark = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    with releasing_checkpoints(spark):
        encoded_df = run(spark, options.data_dir, options.out_dir)
    encoded_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
