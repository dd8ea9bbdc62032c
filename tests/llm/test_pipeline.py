import random
from collections import Counter

import corpus_pipeline
from staranise.llm.stages import keep_known_languages
from staranise.storage.scratch import materialize
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    assert_clashing_columns_preserved,
    generate_text,
    table,
    with_clashing_columns,
)


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "aa",
    source: str | None = "web",
) -> tuple:
    return doc_id, text, lang, source, text and len(text) or None


def test_each_stage_processes_previous_stage_output(spark):
    rng = random.Random(1)
    footer = generate_text(rng, 6)
    original = generate_text(rng, 3000)
    clean = [
        make_document(n, generate_text(rng, 80, "bb"), "bb", "books") for n in range(20)
    ]
    with_footer = [
        make_document(n, f"{generate_text(rng, 80)}\n{footer}") for n in range(20, 40)
    ]
    duplicates = [
        make_document(40, original),
        make_document(41, original.upper()),
        make_document(42, f"{original} ka"),
        clean[0],
    ]
    edge_cases = [
        make_document(50, None),
        make_document(51, ""),
        make_document(52, "12 34"),
        make_document(53, "漢字" * 20, None),
    ]
    edge_cases += [
        make_document(54, footer),
        make_document(None, generate_text(rng, 80, "bb"), None, None),
    ]
    docs = table(spark, DOCUMENT_SCHEMA, clean + with_footer + duplicates + edge_cases)
    docs = with_clashing_columns(
        docs, "score", "lang_pred", "n_dropped", "kept", "copies", "token_ids"
    )

    input_dtypes, stage_outputs = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, "unused"), name)
        stage_outputs.append(docs.collect())
    lang_filtered, line_deduped, near_deduped, mixed, tokenized = stage_outputs

    assert Counter(row.doc_id for row in lang_filtered) == Counter(
        [0, *range(43), 54, None]
    )
    assert [row.lang for row in lang_filtered if row.doc_id is None] == ["bb"]
    assert [row.doc_id for row in line_deduped if footer in row.text] == [20]
    assert len(line_deduped) == len(lang_filtered) - 1 and all(
        row.n_chars == len(row.text) for row in line_deduped
    )
    assert Counter(row.doc_id for row in near_deduped) == Counter([*range(41), None])
    assert (
        set(mixed) < set(near_deduped)
        and Counter(row.doc_id for row in mixed)[None] == 3
    )
    assert Counter(row.doc_id for row in tokenized) == Counter(
        row.doc_id for row in mixed
    )
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) > 0 for row in tokenized
    )
    assert_clashing_columns_preserved(mixed[0].asDict())
    assert (mixed[0].score, mixed[0].copies) == ("score", "copies")


def test_each_stage_handles_all_null_rows(spark):
    docs = table(spark, DOCUMENT_SCHEMA, [(None,) * 5] * 2)
    counts = {
        name: stage(spark, docs, "unused").count()
        for name, stage in corpus_pipeline.STAGES
    }
    assert counts == {
        "language_id": 2,
        "line_dedup": 2,
        "simhash_near_dedup": 1,
        "source_mixing": 0,
        "bpe_encoding": 2,
    }


def test_language_filter_keeps_unlabelled_corpus(spark):
    assert (
        keep_known_languages(
            table(spark, DOCUMENT_SCHEMA, [make_document(1, "some words", None)])
        ).count()
        == 1
    )


def test_empty_input(spark, tmp_path):
    table(spark, DOCUMENT_SCHEMA, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
