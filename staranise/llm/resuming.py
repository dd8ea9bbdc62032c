"""Checkpointing of pipeline stages so that an interrupted application can resume."""

import json
import logging
from collections.abc import Callable, Sequence
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from staranise.llm import settings
from staranise.storage import files
from staranise.storage.scratch import make_unique_name

logger = logging.getLogger(__name__)

Step = tuple[str, Callable[[DataFrame], DataFrame]]


def run_with_checkpoints(
    docs: DataFrame, steps: Sequence[Step], checkpoint_dir: str
) -> DataFrame:
    """Run the named steps in order, skipping those already checkpointed by an earlier run.

    A checkpoint is reused only if the input files, settings and upstream steps match. Code changes are not detected
    and require a new directory. Each attempt writes to its own subdirectory and is committed by writing a manifest,
    so nothing is overwritten or deleted. Only one application may use the directory at a time.

    Args:
        docs: The documents, read directly from their source files.
        steps: Pairs of name and transform. Each transform receives the previous step's checkpointed output.
        checkpoint_dir: Where checkpoints are stored. Must be accessible to all executors.
    """
    spark = docs.sparkSession
    lineage = [_files_signature(docs), _get_settings()]
    for name, step in steps:
        lineage.append(name)
        manifest_path = f"{checkpoint_dir}/{name}_{sha256(json.dumps(lineage).encode()).hexdigest()[:16]}.json"
        has_checkpoint = files.exists(spark, manifest_path)
        if not has_checkpoint:
            attempt_dir = make_unique_name(name)
            step(docs).write.parquet(f"{checkpoint_dir}/{attempt_dir}")
            row_count = spark.read.parquet(f"{checkpoint_dir}/{attempt_dir}").count()
            files.create_text_file(
                spark,
                manifest_path,
                json.dumps({"folder": attempt_dir, "rows": row_count}),
            )
        manifest = json.loads(files.read_text(spark, manifest_path))
        logger.info(
            "%s: %s %d rows",
            name,
            "reusing" if has_checkpoint else "wrote",
            manifest["rows"],
        )
        docs = spark.read.parquet(f"{checkpoint_dir}/{manifest['folder']}")
    return docs


def _files_signature(docs: DataFrame) -> str:
    """Hash the path, size and modification time of every input file that has rows, without reading data columns."""
    file_hash = xxhash64(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    )
    return str(docs.agg(F.sum(file_hash.cast("decimal(38, 0)"))).first()[0])


def _get_settings() -> dict[str, object]:
    return {name: value for name, value in vars(settings).items() if name.isupper()}
