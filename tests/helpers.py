"""Test data builders and result comparison helpers. All names in the test data are fictional."""

import gzip
import itertools
import json
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from forgemart.schemas import RAW_EVENTS, STAGED_EVENTS
from forgemart.sources.tables import inline_table

ABSENT = object()

LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_ids = itertools.count(1)


def event(
    id=ABSENT,
    type="PushEvent",
    login="ada",
    repo="acme/app",
    at="2024-01-08 00:15",
    payload=ABSENT,
    file="2024-01-08-0.json.gz",
):
    """Build a raw table row, JSON-encoding the payload unless it is a string or ``None``."""
    payload = {} if payload is ABSENT else payload
    return (
        f"e{next(_ids)}" if id is ABSENT else id,
        type,
        login,
        repo,
        datetime.fromisoformat(at) if isinstance(at, str) else at,
        payload if payload is None or isinstance(payload, str) else json.dumps(payload),
        file,
    )


def pull_request(action, number=1, merged=None, **fields):
    payload = {"action": action, "number": number, "pull_request": {"merged": merged}}
    return event(type="PullRequestEvent", payload=payload, **fields)


def raw_events(spark, rows):
    return inline_table(spark, rows, RAW_EVENTS.columns)


def staged_events(spark, rows, first_seq=1):
    numbered_rows = [(seq, *row) for seq, row in enumerate(rows, first_seq)]
    return inline_table(spark, numbered_rows, STAGED_EVENTS.columns)


def event_line(**overrides):
    """Build a JSON event line from valid defaults and overrides, omitting ``ABSENT`` fields."""
    fields = {
        "id": "1",
        "type": "WatchEvent",
        "actor": {"id": 7, "login": "ada"},
        "repo": {"name": "acme/app"},
        "payload": {"action": "started"},
        "created_at": "2024-01-08T00:15:00Z",
    } | overrides
    return json.dumps(
        {name: value for name, value in fields.items() if value is not ABSENT}
    )


def gzipped(*lines):
    return gzip.compress("".join(f"{line}\n" for line in lines).encode())


def rows_of(df, *columns):
    """Collect rows as plain tuples in a deterministic order."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def values_of(df, column):
    return [value for (value,) in rows_of(df, column)]


def stored_records(events_df):
    """Index raw events by unique id, parsing payloads so comparisons ignore JSON formatting."""
    rows = events_df.collect()
    records = {
        row.id: row.asDict() | {"payload": json.loads(row.payload)} for row in rows
    }
    assert len(records) == len(rows)
    return records


def read_records(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def assert_matches_sql(df, sql, data_dir):
    """Assert that ``df`` has the same columns, types and rows as DuckDB's result for ``sql``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        expected = connection.sql(sql).to_arrow_table()
    actual = df.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert _row_multiset(actual) == _row_multiset(expected)


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, values):
    previous = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _row_multiset(table):
    return Counter(
        tuple(
            f"{value:.12g}" if isinstance(value, float) else value
            for value in row.values()
        )
        for row in table.to_pylist()
    )
