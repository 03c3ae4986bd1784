"""Tests for building, validating and incrementally refreshing the star schema."""

import pytest
from pyspark.sql.functions import col, lit, when, xxhash64

from forgemart.jobs import refresh
from forgemart.jobs.raw import append_events
from forgemart.operators import quality, star
from forgemart.operators.constraints import count_table_violations
from forgemart.operators.facts import RawFacts, StarFacts
from forgemart.plans import star as plans
from forgemart.plans.quality import warehouse_rule_check
from forgemart.schemas import (
    DIM_REPOS,
    DIM_TIME,
    DIM_USERS,
    FACT_EVENTS,
    RAW_EVENTS,
    STAR_TABLES,
)
from tests.helpers import (
    event,
    pull_request,
    raw_events,
    read_records,
    rows_of,
    staged_events,
    values_of,
)

# Two synthetic names with the same 64-bit xxHash.
HASH_COLLISION_PAIR = ("hash-twin-number", "a0010608uxKSJLhN")


def append_raw_events(warehouse, *rows):
    append_events(warehouse, staged_events(warehouse.spark, rows))


def read_star_tables(warehouse):
    return {table.name: rows_of(warehouse.read(table)) for table in STAR_TABLES}


def assert_facts_resolve_to_the_raw_events(warehouse):
    published_df = StarFacts.published(warehouse.snapshot()).labelled()
    assert rows_of(published_df) == rows_of(
        RawFacts(warehouse.read(RAW_EVENTS)).labelled()
    )


@pytest.mark.parametrize(
    ("query", "dimension"),
    [
        (plans.dim_users, star.USERS),
        (plans.dim_repos, star.REPOS),
        (plans.dim_event_types, star.EVENT_TYPES),
    ],
)
def test_dimension_has_one_surrogate_key_per_name(spark, odd_dir, query, dimension):
    members = dict(rows_of(query(spark, odd_dir), dimension.key, dimension.name))
    names = {
        row["id"]: row[dimension.source] for row in read_records(odd_dir, "raw_events")
    }
    assert sorted(members.values()) == sorted(set(names.values()) - {None})
    for event_id, key in rows_of(
        plans.fact_events(spark, odd_dir), "event_id", dimension.key
    ):
        assert members[key] == names[event_id]


def test_org_name_is_prefix_before_first_slash(spark):
    events = raw_events(spark, [event(repo=name) for name in ("/x", "a/b/c", "solo")])
    assert values_of(star.build_dimension(DIM_REPOS, events), "org_name") == [
        "",
        "a",
        "solo",
    ]


def test_payload_fields_are_parsed_strictly(spark):
    payloads = {
        '{"action":"a","action":"b","pull_request":{"merged":false,"merged":"true"}}': (
            "b",
            True,
        ),
        '{"action":7,"pull_request":"{\\"merged\\":true}"}': ("7", None),
        '{"\\u0061ction":"a","pull_request":{"merge\\u0064":true}}': ("a", True),
        '{"pull_request":{"merged":true},"pull_request":5}': (None, None),
        '{"pull_request":5,"pull_request":{"merged":true},"action":[1]}': ("[1]", True),
        '{"pull_request":{"merged":" YeS\\n"}}': (None, True),
        '{"pull_request":{"merged":1}}': (None, True),
        '{"pull_request":{"merged":"of"}}': (None, False),
        '{"pull_request":{"merged":"o"}}': (None, None),
        '{"pull_request":{"merged":1.0}}': (None, None),
        '{"action":"a"} trailing': (None, None),
        '{"action":"a","pull_request":{"merged":tru}}': (None, None),
        "{'action':'a'}": (None, None),
        '[{"action":"a"}]': (None, None),
    }
    events = star.with_pull_request_fields(
        raw_events(spark, [event(payload=p) for p in payloads])
    )
    assert {
        r[0]: r[1:] for r in rows_of(events, "payload", "pr_action", "pr_merged")
    } == payloads


def test_hash_collisions_get_distinct_surrogate_keys(spark, warehouse):
    hashes = (
        spark.range(1)
        .select(*(xxhash64(lit(name)) for name in HASH_COLLISION_PAIR))
        .first()
    )
    assert hashes[0] == hashes[1]
    append_raw_events(
        warehouse,
        *(event(login=name, repo=name, type=name) for name in HASH_COLLISION_PAIR)
    )
    refresh.rebuild_star(warehouse)
    assert_facts_resolve_to_the_raw_events(warehouse)
    for name in HASH_COLLISION_PAIR:
        filtered_facts = StarFacts.published(warehouse.snapshot()).of_type(name)
        assert values_of(filtered_facts.labelled(), "login") == [name]


def test_refresh_preserves_existing_key_on_hash_collision(warehouse):
    append_raw_events(warehouse, event(login=HASH_COLLISION_PAIR[0]))
    refresh.refresh_star(warehouse)
    (original,) = rows_of(warehouse.read(DIM_USERS))
    for _ in range(2):
        append_raw_events(warehouse, event(login=HASH_COLLISION_PAIR[1]))
        refresh.refresh_star(warehouse)
    members = rows_of(warehouse.read(DIM_USERS))
    assert len(members) == 2 and original in members
    assert_facts_resolve_to_the_raw_events(warehouse)


def test_incremental_refresh_matches_rebuild_without_rewriting_files(warehouse):
    append_raw_events(
        warehouse, event(), event(login=None, repo="only/in-the-dimension")
    )
    refresh.rebuild_star(warehouse)
    old_files = set(warehouse.read(FACT_EVENTS).inputFiles())
    append_raw_events(
        warehouse,
        pull_request("closed", merged=True, login="new", at="2019-05-01"),
        event(),
    )
    refresh.refresh_star(warehouse)
    refreshed = read_star_tables(warehouse)
    version = warehouse.snapshot().version
    assert old_files < set(warehouse.read(FACT_EVENTS).inputFiles())

    refresh.refresh_star(warehouse)
    assert warehouse.snapshot().version == version
    refresh.rebuild_star(warehouse)
    assert read_star_tables(warehouse) == refreshed


def test_invalid_merged_value_leaves_published_tables_unchanged(warehouse):
    append_raw_events(
        warehouse, event(), pull_request("closed", merged="not a fact", login=None)
    )
    refresh.rebuild_star(warehouse)
    published = read_star_tables(warehouse)
    append_raw_events(
        warehouse, pull_request("closed", merged="maybe", id="bad", login="new")
    )
    for job in (refresh.rebuild_star, refresh.refresh_star):
        with pytest.raises(refresh.InvalidMergedValuesError, match="^1 events .* bad$"):
            job(warehouse)
    assert read_star_tables(warehouse) == published

    refresh.refresh_star(warehouse, strict=False)
    assert_facts_resolve_to_the_raw_events(warehouse)


def test_constraint_violation_blocks_publishing(spark, warehouse):
    duplicates_df = raw_events(spark, [event("1"), event("1")])
    warehouse.update(lambda txn: txn.append(RAW_EVENTS, duplicates_df))
    with pytest.raises(refresh.StarSchemaError, match="fact_events.event_id_unique"):
        refresh.rebuild_star(warehouse)
    assert not warehouse.snapshot().has(DIM_USERS)


def test_edge_case_rows_satisfy_all_table_constraints(spark, odd_dir):
    results = warehouse_rule_check(spark, odd_dir).collect()
    assert len({row.table_name for row in results}) == 7
    assert {row.violations for row in results} == {0}


def test_quality_checks_detect_injected_violations(spark):
    rows = [event(login="gone"), event(login="gone", repo="b/c")]
    rows += [event(at="2024-01-09"), event("x")]
    events = raw_events(spark, rows)
    tables = star.derive_star(events)
    tables[DIM_USERS] = tables[DIM_USERS].filter("login <> 'gone'")
    tables[DIM_REPOS] = tables[DIM_REPOS].withColumn("repo_name", lit("same"))
    tables[DIM_TIME] = tables[DIM_TIME].withColumn("time_id", -col("time_id"))
    time_id = when(col("event_id") != "x", -col("time_id"))
    tables[FACT_EVENTS] = tables[FACT_EVENTS].withColumn("time_id", time_id)

    assert rows_of(count_table_violations(tables).filter("violations > 0")) == [
        ("dim_repos", "repo_name_unique", 1),
        ("fact_events", "time_id_not_null", 1),
        ("fact_events", "user_id_known", 2),
    ]
    report = quality.star_quality(
        events, StarFacts(tables.pop(FACT_EVENTS), tables)
    ).first()
    assert (report.fact_count, report.broken_keys, report.time_id_inversions) == (
        4,
        3,
        1,
    )


def test_dimension_upsert_preserves_existing_keys(spark, data_dir):
    members = plans.dimension_upsert(spark, data_dir).collect()
    records = read_records(data_dir, "raw_events")
    existing = {
        (d.label, record[d.source]) for d in star.NAMED_DIMENSIONS for record in records
    }
    assert len({(m.dimension_name, m.new_key) for m in members}) == len(members)
    assert any(member.is_new for member in members)
    for member in members:
        assert member.is_new == (member[:2] not in existing)
        assert member.old_key == (None if member.is_new else member.new_key)


def test_failed_rebuild_preserves_previous_star_schema(spark, data_dir):
    rows = plans.rebuild_all_or_nothing(spark, data_dir).collect()
    tables = {row.table_name: row for row in rows}
    assert all(row.bad_values > 0 and not row.replaced for row in tables.values())
    assert tables["dim_users"].row_count == plans.dim_users(spark, data_dir).count()
    assert tables["fact_events"].row_count == plans.fact_events(spark, data_dir).count()
