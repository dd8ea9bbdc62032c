import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import assert_true, col, concat, lit

from staranise.llm import settings
from staranise.llm.resuming import Step, run_with_checkpoints
from tests.llm.corpus import TEXT_SCHEMA, table
from tests.support import collect_sorted


def make_append_step(suffix: str, calls: list[str]) -> Step:
    def append_suffix(docs: DataFrame) -> DataFrame:
        calls.append(suffix)
        return docs.withColumn("text", concat("text", lit(suffix)))

    return suffix, append_suffix


def test_resumes_from_failed_step(spark, tmp_path):
    table(spark, TEXT_SCHEMA, [(1, "x"), (2, None)]).write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    calls = []
    failing_step = "b", lambda df: df.filter(
        assert_true(col("doc_id") != 2, "planted failure").isNull()
    )
    with pytest.raises(Exception, match="planted failure"):
        run_with_checkpoints(
            docs, [make_append_step("a", calls), failing_step], f"{tmp_path}/work"
        )

    for _ in range(2):
        result_df = run_with_checkpoints(
            docs,
            [make_append_step("a", calls), make_append_step("b", calls)],
            f"{tmp_path}/work",
        )
        assert collect_sorted(result_df) == [(1, "xab"), (2, None)] and calls == [
            "a",
            "b",
        ]


def test_checkpoints_are_invalidated_when_files_steps_or_settings_change(
    spark, tmp_path, monkeypatch
):
    calls = []

    def run_steps(suffixes: str) -> list[tuple]:
        steps = [make_append_step(suffix, calls) for suffix in suffixes]
        return collect_sorted(
            run_with_checkpoints(
                spark.read.parquet(f"{tmp_path}/docs"), steps, f"{tmp_path}/work"
            )
        )

    table(spark, TEXT_SCHEMA, []).write.parquet(f"{tmp_path}/docs")
    assert run_steps("ab") == []
    table(spark, TEXT_SCHEMA, [(1, "x")]).write.parquet(
        f"{tmp_path}/docs", mode="append"
    )
    assert run_steps("ab") == [(1, "xab")]
    assert run_steps("b") == [(1, "xb")]
    monkeypatch.setattr(settings, "MAX_COPIES", 4)
    run_steps("b")
    assert "".join(calls) == "ababbb"
