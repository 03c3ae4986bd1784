"""Tests for the quality filter cascade: metrics, rule ordering and filtering results."""

import re

import pyarrow.parquet as pq
from pyspark.sql.functions import col, raise_error, repeat, sha2

from forgemart.llm import quality, queries
from forgemart.llm.quality import QualityRule
from tests.llm import brute_force
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def expected_metrics(text):
    words = brute_force.words(text)
    lines = [line for line in (text or "").split("\n") if brute_force.words(line)]
    symbols = re.findall(r"[#*$%&|<>]", text or "")
    (repeated_positions,) = brute_force.repeated_word_positions([text], 5)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        len(symbols),
        n_dup_lines,
        len(repeated_positions),
    )


def test_metrics_for_edge_case_texts(spark):
    texts = [
        "a a a a a",
        "a a a a a a",
        "a b c d e x a b c d e y z",
        "same\nsame\n\n\n \n \nsame\r\nsame",
        "no\xa0break here\x0bbut\x0chere <#>",
        generate_text(1, 30_000) + " " + generate_text(1, 40),
    ]
    rows = EDGE_CASE_ROWS + list(enumerate(texts))
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "n_words", "kept", "rule", "trial"
    )
    evaluated_df = quality.evaluate_quality(docs_df, report=METRIC_COLUMNS)
    assert sort_rows(
        evaluated_df.select("doc_id", *METRIC_COLUMNS).collect()
    ) == sort_rows((doc_id, *expected_metrics(text)) for doc_id, text in rows)
    assert [row.doc_id for row in evaluated_df.filter("kept").collect()] == [5]


def test_query_matches_python_reference_and_labels(spark, data_dir, corpus):
    rows_by_id = {
        row.doc_id: row for row in queries.quality_verdicts(spark, data_dir).collect()
    }
    assert len(rows_by_id) == len(corpus)
    for doc in corpus:
        expected, row = expected_metrics(doc["text"]), rows_by_id[doc["doc_id"]]
        assert row[1:6] == expected
        assert row.base_failed == (
            expected[0] < 10 or 100 * expected[4] > 20 * expected[0]
        )
        assert not (row.base_failed and row.kept)
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    base_passed_labels = [
        label for label in labels if not rows_by_id[label["doc_id"]].base_failed
    ]
    n_correct = sum(
        rows_by_id[label["doc_id"]].kept == label["quality"]
        for label in base_passed_labels
    )
    assert n_correct >= 0.98 * len(base_passed_labels)


def test_each_rule_rejects_matching_low_quality_text(spark):
    # One synthetic low-quality text per rule, plus a valid text keyed by None.
    words = generate_text(2, 60).split()
    text_by_rule = {
        "too_few_words": "far too short",
        "repeated_words": " ".join(words + words[:20]),
        "repeated_lines": "\nmenu\nhome\n".join(sorted(set(words))),
        "symbols": " ".join(f"{word}##" for word in words),
        "letterless_words": " ".join(map(str, range(100, 160))),
        "shouting": " ".join(words).upper(),
        "odd_word_length": " ".join(word * 9 for word in words),
        None: " ".join(words),
    }
    docs_df = make_documents_df(spark, enumerate(text_by_rule.values()))
    for rules in (quality.DEFAULT_RULES, quality.DEFAULT_RULES[::-1]):
        evaluated_df = quality.apply_cascade(docs_df, rules).orderBy("doc_id")
        assert [row.rejected_by for row in evaluated_df.collect()] == list(text_by_rule)
    assert quality.drop_low_quality(docs_df).collect() == [(7, text_by_rule[None])]


def test_rules_are_ordered_by_rejections_per_cost(spark):
    rules = [
        QualityRule("costly", lambda doc: sha2(repeat(doc.text, 3_000), 512) != ""),
        QualityRule("idle", lambda doc: sha2(repeat(doc.text, 3_000), 256) == ""),
        QualityRule("cheap", lambda doc: doc["n_words"] % 2 == 0),
    ]
    docs_df = make_documents_df(
        spark, [(n, generate_text(n, 40 + n)) for n in range(60)]
    )
    estimates = quality.estimate_rules(docs_df, rules)
    assert [estimate.rule.name for estimate in estimates] == ["cheap", "costly", "idle"]
    assert estimates[0].selectivity == 0.5


def test_cascade_short_circuits_without_python_udfs_or_shuffles(spark):
    raising_rule = QualityRule("trap", lambda doc: raise_error(doc.text).isNull())
    docs_df = spark.range(3).select(col("id").cast("string").alias("text"))
    evaluated_df = quality.apply_cascade(docs_df, [quality.TOO_FEW_WORDS, raising_rule])
    assert {row.rejected_by for row in evaluated_df.collect()} == {"too_few_words"}
    assert not re.search(
        "Python|Arrow|Exchange", evaluated_df._jdf.queryExecution().toString()
    )
