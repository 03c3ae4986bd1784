"""Tests for the corpus pipeline stages and for running every query on empty tables."""

import pytest

import corpus_pipeline
from forgemart.llm import queries
from forgemart.sources.scratch import materialize
from forgemart.sources.tables import inline_table
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    apply_random_edits,
    generate_words,
    generate_text,
    with_conflicting_columns,
)

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


@pytest.fixture(scope="module")
def no_rows(spark, tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("no_rows")
    for name, schema in TABLES.items():
        inline_table(spark, [], schema).write.parquet(
            str(tables_dir / f"{name}.parquet")
        )
    return str(tables_dir)


def test_each_stage_removes_only_targeted_rows(spark, tmp_path):
    item = generate_text("item", 30)
    benchmark_df = inline_table(spark, [(1, item), (None, None)], TABLES["benchmark"])
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    clean = [
        (n, generate_text(n, 100), "de" if n < 4 else "en", "src0") for n in range(40)
    ]
    clean += [(None, generate_text("no id", 20_000), None, None)]
    near_duplicate = " ".join(apply_random_edits(generate_words(2, 100), 1, 1))
    duplicates = [
        clean[0],
        (101, generate_text(1, 100), "en", "src0"),
        (102, near_duplicate, "en", "src0"),
    ]
    contaminated = [
        (201, f"{generate_text(201, 50)} {item} {generate_text(202, 50)}", "en", "src0")
    ]
    low_quality = [(*row, "en", "src0") for row in EDGE_CASE_ROWS]
    docs_df = inline_table(
        spark, clean + duplicates + contaminated + low_quality, TABLES["documents"]
    )
    docs_df = with_conflicting_columns(docs_df, "kept", "doc", "domain", "epoch", "ids")

    ids_by_stage, columns = [], docs_df.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        ids_by_stage.append(sorted((row.doc_id for row in docs_df.collect()), key=str))

    def get_ids(rows):
        return sorted((row[0] for row in rows), key=str)

    assert ids_by_stage[:3] == [
        get_ids(clean + duplicates + contaminated),
        get_ids(clean + contaminated),
        get_ids(clean),
    ]
    assert ids_by_stage[3].count(0) == queries.MAX_EPOCHS and set(
        ids_by_stage[3]
    ) <= set(ids_by_stage[2])
    assert ids_by_stage[4] == ids_by_stage[3]


@pytest.mark.parametrize(
    "query",
    [
        queries.quality_verdicts,
        queries.duplicate_classes,
        queries.texts_without_repeated_lines,
        queries.benchmark_contamination,
        queries.token_file_contents,
        queries.chat_transcripts,
        queries.license_labels,
        queries.repeated_passage_removal,
        queries.predicted_languages,
        queries.source_mixture,
        corpus_pipeline.run,
    ],
)
def test_query_returns_no_rows_for_empty_tables(spark, no_rows, query):
    assert query(spark, no_rows).collect() == []
