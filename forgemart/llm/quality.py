"""Document quality rules, applied as a cascade that short-circuits on the first rejection.

Rule order affects only the cost, not which documents are kept. For independent rules, the cost is
lowest in descending order of rejection rate per unit cost, so both are first estimated on a sample.
All logic uses native column expressions, so there are no Python UDFs and text is never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    posexplode,
    reflect,
    struct,
    when,
)

from forgemart.functions.binding import let
from forgemart.llm.columns import sanitized_text, words
from forgemart.llm.measures import MEASURES

SAMPLE_ROWS = 1_000


class DocumentMeasures:
    """Rule input exposing a document's ``text``, ``words`` and any of ``MEASURES`` by name."""

    def __init__(self, text: Column, words: Column, precomputed: dict[str, Column]):
        self.text = text
        self.words = words
        self._known = precomputed

    def __getitem__(self, name: str) -> Column:
        if name in self._known:
            return self._known[name]
        return MEASURES[name](self.text, self.words).cast("long")


@dataclass(frozen=True)
class QualityRule:
    """A named rejection predicate. A null result does not reject the document."""

    name: str
    rejects: Callable[[DocumentMeasures], Column]


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's rejection rate on the sample and its cost in nanoseconds per document."""

    rule: QualityRule
    selectivity: float
    cost: float


def max_ratio_rule(
    name: str, part: str, max_percent: int, whole: str = "n_words"
) -> QualityRule:
    """Build a rule that rejects when measure ``part`` exceeds ``max_percent`` of ``whole``."""
    return QualityRule(name, lambda doc: 100 * doc[part] > max_percent * doc[whole])


def _has_abnormal_word_length(doc: DocumentMeasures) -> Column:
    n_words = doc["n_words"]
    return let(
        doc["word_chars"], lambda n_chars: ~n_chars.between(2 * n_words, 20 * n_words)
    )


TOO_FEW_WORDS = QualityRule("too_few_words", lambda doc: doc["n_words"] < 10)
REPEATED_WORDS = max_ratio_rule("repeated_words", "n_repeat_words", 20)
DEFAULT_RULES = (
    TOO_FEW_WORDS,
    REPEATED_WORDS,
    max_ratio_rule("repeated_lines", "n_dup_lines", 50, whole="n_lines"),
    max_ratio_rule("symbols", "n_symbols", 10),
    max_ratio_rule("letterless_words", "n_letterless_words", 50),
    max_ratio_rule("shouting", "n_capital_words", 50),
    QualityRule("odd_word_length", _has_abnormal_word_length),
)


def estimate_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> list[RuleEstimate]:
    """Profile the rules on about ``sample_rows`` documents and rank by rejection rate per cost.

    Each rule is timed on the executor to exclude job overhead. Measures in ``report`` are always
    computed, so they don't count toward a rule's cost. Selectivity is smoothed so that rules with
    no rejections are ordered cheapest first. Empty input preserves the given order.
    """

    def nano_time() -> Column:
        return reflect(lit("java.lang.System"), lit("nanoTime")).cast("long")

    def time_rule(rule: QualityRule, doc: DocumentMeasures) -> Column:
        rejects = rule.rejects(doc).alias("rejects")
        return struct(nano_time().alias("began"), rejects, nano_time().alias("ended"))

    sample = docs.select("text").sample(
        min(1.0, sample_rows / max(docs.count(), 1)), seed=0
    )
    trials = _bind_measures(
        report, lambda doc: array(*(time_rule(rule, doc) for rule in rules))
    )
    rule_stats = (
        sample.select(posexplode(trials).alias("rule", "trial"))
        .groupBy("rule")
        .agg(
            (count_if("trial.rejects") + 0.5) / (count("*") + 1),
            greatest(avg(col("trial.ended") - col("trial.began")), lit(1.0)),
        )
    )
    stats_by_rule = {index: stats for index, *stats in rule_stats.collect()}
    estimates = [
        RuleEstimate(rule, *stats_by_rule.get(i, (0.5, 1.0)))
        for i, rule in enumerate(rules)
    ]
    return sorted(estimates, key=lambda estimate: -estimate.selectivity / estimate.cost)


def apply_cascade(
    docs: DataFrame, cascade: Sequence[QualityRule], report: Sequence[str] = ()
) -> DataFrame:
    """Apply the rules in order, adding the ``report`` measures, ``rejected_by`` and ``kept``.

    ``rejected_by`` is the first rule to reject the row; later rules are skipped. Null text is
    treated as empty. Each row's full text is evaluated independently, so duplicate rows get
    identical results.
    """

    def build_result(doc: DocumentMeasures) -> Column:
        measure_cols = (doc[name].alias(name) for name in report)
        return array(
            struct(*measure_cols, _first_rejection(cascade, doc).alias("rejected_by"))
        )

    evaluated = docs.drop(*report, "rejected_by").select(
        "*", inline(_bind_measures(report, build_result))
    )
    return evaluated.withColumn("kept", col("rejected_by").isNull())


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    report: Sequence[str] = (),
) -> DataFrame:
    """Run ``apply_cascade`` with the rule order from ``estimate_rules``.

    The order depends on timings, so ``rejected_by`` may vary between runs if multiple rules match.
    """
    return apply_cascade(
        docs,
        [estimate.rule for estimate in estimate_rules(docs, rules, report)],
        report,
    )


def drop_low_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = DEFAULT_RULES
) -> DataFrame:
    """Return the rows that pass all rules, unchanged. Null or empty text fails ``TOO_FEW_WORDS``."""
    cascade = [estimate.rule for estimate in estimate_rules(docs, rules)]
    return docs.filter(
        _bind_measures((), lambda doc: _first_rejection(cascade, doc)).isNull()
    )


def _first_rejection(cascade: Sequence[QualityRule], doc: DocumentMeasures) -> Column:
    rejections = (when(rule.rejects(doc), rule.name) for rule in cascade)
    return coalesce(*rejections, lit(None).cast("string"))


def _bind_measures(
    report: Sequence[str], build_expr: Callable[[DocumentMeasures], Column]
) -> Column:
    """Apply ``build_expr`` to a document, computing its words and ``report`` measures only once."""

    def precompute_measures(doc: DocumentMeasures) -> Column:
        def with_precomputed(values: Column) -> Column:
            precomputed = {name: values[index] for index, name in enumerate(report)}
            return build_expr(DocumentMeasures(doc.text, doc.words, precomputed))

        return let(array(*(doc[name] for name in report)), with_precomputed)

    return let(
        sanitized_text(),
        lambda text: let(
            words(text),
            lambda doc_words: precompute_measures(
                DocumentMeasures(text, doc_words, {})
            ),
        ),
    )
