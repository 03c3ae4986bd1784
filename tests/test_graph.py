"""Compare graph algorithms with brute-force references on sample data and edge-case graphs."""

import itertools
import random
from collections import Counter
from fractions import Fraction

import pytest

from forgemart.graph import communities, components, forks, influence, similarity
from forgemart.graph.contraction import apply_label_mappings
from forgemart.plans import networks
from forgemart.schemas import RAW_EVENTS
from forgemart.sources.tables import inline_table, read_table
from tests import brute_force
from tests.helpers import event, raw_events, read_records, rows_of, settings


def make_push_events_df(spark, contributors_by_repo):
    return raw_events(
        spark,
        [
            event(repo=repo, login=login)
            for repo in contributors_by_repo
            for login in contributors_by_repo[repo]
        ],
    )


def assert_ranks_match(ranks_df, expected):
    actual = {name: (users, score) for name, users, score in ranks_df.collect()}
    assert actual == {
        name: pytest.approx(rank, rel=1e-12) for name, rank in expected.items()
    }


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_connected_components_match_brute_force(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    expected = brute_force.connected_components(
        brute_force.contributors(read_records(input_dir, "raw_events"))
    )
    assert rows_of(networks.collaboration_components(spark, input_dir)) == expected


def test_long_chains_are_connected_across_many_blocks(spark):
    edges = [(f"{chain}{n}", f"{chain}{n + 1}") for chain in "xy" for n in range(1000)]
    edges += [("z", f"z{n}") for n in range(1000)]
    random.Random(1).shuffle(edges)
    edges_df = inline_table(spark, edges, "a string, b string")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        label_mappings = components.find_connected_components(
            edges_df, edges_per_block=50
        )
    nodes_df = edges_df.unpivot([], None, "end", "label").selectExpr(
        "left(label, 1) AS shape", "label"
    )
    labels = rows_of(
        apply_label_mappings(nodes_df, label_mappings, "label").distinct(),
        "shape",
        "label",
    )
    assert [(subgraph, label[0]) for subgraph, label in labels] == [
        ("x", "x"),
        ("y", "y"),
        ("z", "z"),
    ]
    assert 1 < len(label_mappings) < 20


def test_page_rank_matches_brute_force(spark, data_dir):
    expected = brute_force.page_rank(read_records(data_dir, "raw_events"))
    assert_ranks_match(networks.repo_influence_rank(spark, data_dir), expected)


def test_sharding_high_degree_nodes_preserves_scores(spark, odd_dir):
    ranks_df = influence.repo_influence(
        read_table(spark, odd_dir, RAW_EVENTS), 3, edges_per_shard=2
    )
    assert_ranks_match(
        ranks_df, brute_force.page_rank(read_records(odd_dir, "raw_events"), 3)
    )


def test_fork_roots_resolve_for_long_chains_and_are_null_for_cycles(spark):
    chain_parents = {f"c{n + 1}": f"c{n}" for n in range(70)}
    cyclic_parents = {"x": "y", "y": "z", "z": "x", "tail": "x"}
    rows = [
        event(type="ForkEvent", repo=parent, payload={"forkee": {"full_name": fork}})
        for fork, parent in (chain_parents | cyclic_parents | {"self": "self"}).items()
    ]
    expected = [
        (fork, parent, "c0", int(fork[1:])) for fork, parent in chain_parents.items()
    ]
    expected += [(fork, parent, None, None) for fork, parent in cyclic_parents.items()]
    assert rows_of(forks.fork_families(raw_events(spark, rows))) == sorted(expected)


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(3, 10), Fraction(1)])
def test_similar_repos_match_brute_force_jaccard(spark, threshold):
    rng = random.Random(5)
    contributors_by_repo = {
        f"r{n}": {"everywhere", *rng.sample("abcdefghijkl", rng.randint(1, 9))}
        for n in range(150)
    }
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in itertools.combinations(
            sorted(contributors_by_repo.items()), 2
        )
        if min(len(x), len(y)) >= 3 and Fraction(len(x & y), len(x | y)) >= threshold
    ]
    assert (
        rows_of(
            similarity.similar_repos(
                make_push_events_df(spark, contributors_by_repo), threshold
            )
        )
        == expected
        != []
    )


def test_detects_planted_communities_in_connected_graph(spark):
    rng = random.Random(2)
    contributors_by_repo = {
        f"{team}-{n}": {"everywhere", *(f"{team}{m}" for m in rng.sample(range(8), 4))}
        for team in "abcdef"
        for n in range(10)
    }
    contributors_by_repo["a-0"].add("b0")
    actual = communities.repo_communities(
        make_push_events_df(spark, contributors_by_repo)
    ).collect()
    assert sorted(row.repo_name for row in actual) == sorted(contributors_by_repo)
    assert all(
        row.community[0] == row.repo_name[0] and row.cohesion > 0.75 for row in actual
    )
    assert Counter(row.repo_count for row in actual) == {10: 60}


def test_communities_subdivide_connected_components(spark, data_dir):
    contributors_by_repo = brute_force.contributors(
        read_records(data_dir, "raw_events")
    )
    component_by_repo = {
        repo: label
        for repo, label, _, _ in brute_force.connected_components(contributors_by_repo)
    }
    actual = networks.repo_communities(spark, data_dir).collect()
    assert sorted(row.repo_name for row in actual) == sorted(contributors_by_repo)
    assert all(
        component_by_repo[row.repo_name] == component_by_repo[row.community]
        for row in actual
    )
    assert (
        max(row.repo_count for row in actual)
        < max(Counter(component_by_repo.values()).values()) / 4
    )
    assert min(row.cohesion for row in actual) >= 0.5


@pytest.mark.parametrize(
    "query",
    [
        networks.collaboration_components,
        networks.repo_communities,
        networks.repo_influence_rank,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
