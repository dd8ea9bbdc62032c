"""Five-stage pipeline that converts a raw corpus into training tokens.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

Each stage's output is materialized as Parquet, so losing an executor only requires recomputing part of one stage.
With ``--work FOLDER`` the outputs persist across runs, and the same command resumes after the last completed stage.
See ``staranise.llm.stages`` for how each stage handles null, empty and duplicate documents.
"""

import argparse
import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from staranise.llm import stages
from staranise.llm.jobs import read_documents
from staranise.llm.resuming import run_with_checkpoints
from staranise.llm.settings import corpus_tokenizer
from staranise.session import get_session
from staranise.storage.scratch import materialize


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are not in a supported language."""
    return stages.keep_known_languages(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by ten or more documents, keeping them only in the first document."""
    return stages.remove_boilerplate(docs)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each group of near-duplicates."""
    return stages.remove_near_duplicates(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the target source weights."""
    return stages.mix_to_weights(docs)


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token IDs and verify that they decode to the original text."""
    return stages.tokenize(docs, corpus_tokenizer(spark))


STAGES = [
    ("language_id", language_id),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("source_mixing", source_mixing),
    ("bpe_encoding", bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` dataset in ``sf_dir`` and return the tokenized corpus.

    Stage outputs are deleted when the application exits, unless ``work_dir`` is set to checkpoint them for later runs.
    """
    docs = read_documents(spark, sf_dir)
    if work_dir:
        return run_with_checkpoints(
            docs,
            [(name, partial(stage, spark, sf_dir=sf_dir)) for name, stage in STAGES],
            work_dir,
        )
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Turn a corpus into training tokens.")
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the tokens")
    parser.add_argument(
        "--work",
        metavar="FOLDER",
        help="keep every stage's result here, and reuse the finished ones",
    )
    arguments = parser.parse_args()
    logging.basicConfig(format="%(message)s")
    logging.getLogger("staranise").setLevel(logging.INFO)
    run(get_session(), arguments.data, arguments.work).write.parquet(arguments.output)
