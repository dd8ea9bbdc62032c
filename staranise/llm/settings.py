"""Production settings shared by the corpus jobs and the pipeline."""

import os

from pyspark.sql import SparkSession

from staranise.llm.bpe import Tokenizer

# A line is boilerplate if it appears in at least this many documents.
BOILERPLATE_DOCUMENTS = 10

# Shingle size, and the maximum Hamming distance between the fingerprints of near-duplicate documents.
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2

# Weights are assigned cyclically to sources sorted by name. Each document is sampled at most MAX_COPIES times.
SOURCE_WEIGHTS = (1, 2, 3)
MAX_COPIES = 3

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def corpus_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Tokenizer:
    """Load the multilingual tokenizer from ``tokenizer_dir`` or the ``TOKENIZER_DIR`` environment variable."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"name the folder that holds {RANK_FILE}, or set TOKENIZER_DIR"
        )
    return Tokenizer.load(spark, f"{directory}/{RANK_FILE}")
