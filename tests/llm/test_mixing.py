"""Tests for hierarchical token budget allocation and per-leaf sampling across epochs."""

from dataclasses import replace
from itertools import accumulate

from hypothesis import given, settings
from hypothesis import strategies as st

from forgemart.llm import mixing
from forgemart.llm.budgets import allocate_budget
from forgemart.sources.tables import inline_table
from tests.llm.texts import sort_rows, generate_text, with_conflicting_columns

COLUMNS = "doc_id bigint, text string, domain string, lang string, source string"
LEVELS = {name: name for name in ("domain", "lang", "source")}


def test_reallocates_shortfall_to_siblings_before_ancestors():
    def compute_budgets(*capacities):
        leaves = [
            ("web", "en", "a"),
            ("web", "en", "b"),
            ("web", "de", "a"),
            ("books", "en", "c"),
        ]
        return list(
            allocate_budget(800, dict(zip(leaves, capacities)), lambda path: 1).values()
        )

    assert compute_budgets(999, 999, 999, 999) == [100, 100, 200, 400]
    assert compute_budgets(30, 999, 999, 999) == [30, 170, 200, 400]
    assert compute_budgets(30, 50, 999, 999) == [30, 50, 320, 400]
    assert compute_budgets(30, 50, 100, 999) == [30, 50, 100, 620]
    assert compute_budgets(30, 50, 100, 10) == [30, 50, 100, 10]


@given(
    st.integers(0, 3_000),
    st.dictionaries(
        st.tuples(*[st.sampled_from(["a", "b", "zero", None])] * 3), st.integers(0, 500)
    ),
)
@settings(deadline=None)
def test_budgets_sum_to_total_within_capacity(total, capacities):
    weights = {"a": 0.7, "b": 3, "zero": 0, None: 1}
    budgets = allocate_budget(total, capacities, lambda path: weights[path[-1]])
    usable_capacities = {
        leaf: 0 if "zero" in leaf else capacity for leaf, capacity in capacities.items()
    }
    assert sum(budgets.values()) == min(total, sum(usable_capacities.values()))
    assert all(0 <= budgets[leaf] <= usable_capacities[leaf] for leaf in capacities)


def test_samples_shortest_prefix_that_meets_each_leaf_budget(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SLICE_BITS", 3)
    leaves = [("web", "en", "hot")] * 5
    leaves += [("web", "en", "b"), ("web", None, "b"), ("books", "de", None)]
    docs_df = inline_table(
        spark,
        [(n, generate_text(n, n % 23), *leaves[n % 8]) for n in range(600)],
        COLUMNS,
    )
    config = mixing.MixtureConfig(
        LEVELS,
        {"domain": {"web": 3}},
        {("web", "en"): 4},
        total_tokens=6_000,
        max_epochs=2,
    )
    budgets = {
        tuple(row.leaf): row.budget
        for row in mixing.compute_leaf_budgets(docs_df, config).collect()
    }
    assert sum(budgets.values()) == 6_000
    assert (budgets["books", "de", None], budgets["web", None, "b"]) == (1_500, 900)

    all_rows = mixing.mix_sources(
        docs_df, replace(config, total_tokens=10**9)
    ).collect()
    assert len(all_rows) == 1_200
    expected = []
    for leaf, budget in budgets.items():
        leaf_rows = sorted(
            (r for r in all_rows if r[2:5] == leaf), key=lambda r: (r.epoch, r.draw)
        )
        offsets = accumulate((row.n_tokens for row in leaf_rows), initial=0)
        expected += [row for row, offset in zip(leaf_rows, offsets) if offset < budget]
    assert sort_rows(
        mixing.mix_sources(docs_df.repartition(5), config).collect()
    ) == sort_rows(expected)
    reseeded = mixing.resample(docs_df, replace(config, seed=1)).collect()
    assert sort_rows(reseeded) != sort_rows(row[:5] for row in expected)


def test_mixes_edge_case_rows_with_precomputed_token_counts(spark):
    rows = [(None,) * 5] * 2 + [(1, "", "web", "en", "a"), (1, "x", "web", "en", "a")]
    docs_df = inline_table(spark, rows, COLUMNS).selectExpr(
        "*", "IF(text = '', NULL, 50) AS counted"
    )
    docs_df = with_conflicting_columns(docs_df, "epoch", "stop", "leaf", "n_tokens")
    config = mixing.MixtureConfig(LEVELS, total_tokens=300, token_column="counted")
    actual = (
        mixing.mix_sources(docs_df, config)
        .select("text", "epoch", "n_tokens")
        .collect()
    )
    assert sort_rows(actual) == sort_rows(
        [
            (text, epoch, count)
            for text, count in (("", 0), ("x", 50))
            for epoch in range(3)
        ]
        + [(None, epoch, 50) for epoch in (0, 0, 1, 1)]
    )
    assert mixing.resample(docs_df, config).schema == docs_df.schema
