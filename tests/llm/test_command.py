from datetime import date

from staranise.llm.__main__ import main
from tests.llm.corpus import TEXT_SCHEMA, table
from tests.support import collect_sorted


def test_runs_job_by_name_and_writes_output(spark, tmp_path):
    # The email address is synthetic test data.
    table(spark, TEXT_SCHEMA, [(1, "write to a@b.example")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(["personal_data", str(tmp_path), "--output", f"{tmp_path}/result"])
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/result")["doc_id", "spans"]
    ) == [(1, "email:9:20")]


def test_job_parameters_are_exposed_as_cli_options(spark, tmp_path):
    vectors_df = table(
        spark,
        "vec_id bigint, embedding array<float>",
        [(1, [1, 1]), (2, [1, 1]), (3, [-1, 1])],
    )
    vectors_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    main(
        [
            "nearest_embeddings",
            str(tmp_path),
            "--k",
            "1",
            "--query-every",
            "2",
            "--output",
            f"{tmp_path}/result",
        ]
    )
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/result")) == [(2, 1, 1, 0)]


def test_capture_verdicts_uses_url_lists_from_input_directory(spark, tmp_path):
    # The domain and blocklist are synthetic test data.
    captures = [(month, "https://a.example/", date(2024, month, 1)) for month in (1, 3)]
    table(spark, "n int, url string, fetched_at date", captures).write.parquet(
        f"{tmp_path}/captures.parquet"
    )
    entry = ("spam", "a.example", "block", date(2024, 2, 1))
    url_lists_df = table(
        spark,
        "list_name string, pattern string, action string, listed_on date",
        [entry],
    )
    url_lists_df.write.parquet(f"{tmp_path}/url_lists.parquet")
    main(["capture_verdicts", str(tmp_path), "--output", f"{tmp_path}/result"])
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/result")["n", "verdict"]) == [
        (1, "unlisted"),
        (3, "block"),
    ]
