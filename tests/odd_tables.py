"""Generate synthetic input tables with a high density of edge cases.

Low-cardinality names and coarse timestamps make ties and exact boundary values common. Timestamps
span a year boundary and a DST gap, one login and one repo are hot keys, and any field may be null.
"""

import json
import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from forgemart import schemas
from forgemart.sources.tables import inline_table
from tests.helpers import ABSENT, event_line

LOGINS = ["hot"] * 6 + [
    "ada",
    "Ada",
    "ada ",
    "",
    "é",
    "é",
    "～",
    "😀",
    "ci[bot]",
    None,
]
REPOS = ["acme/app"] * 5 + [
    "acme/App",
    "acme/a/b",
    "solo",
    "/",
    "/x",
    "",
    "😀/x",
    "～/x",
    None,
]
TYPES = ["PullRequestEvent"] * 4 + [
    "PushEvent",
    "IssuesEvent",
    "WatchEvent",
    "ForkEvent",
] * 2
TYPES += ["PullRequestReviewEvent", "pullrequestevent", "CreateEvent", ""]
DAYS = [
    "2023-12-18",
    "2023-12-28",
    "2023-12-31",
    "2024-01-01",
    "2024-01-08",
    "2024-03-10",
]
FILES = ["2024-01-08-2.json.gz", "2024-01-08-10.json.gz", "2024-03-10-2.json.gz"]
FILES += ["2024-01-08-02.json.gz", "2024-02-30-1.json.gz", "notes.txt"]
MERGED = [True, False, "true", "false", None]
COMMITS = [*"abcdefghijkl", "0" * 40, "", 7, None]
STATUSES = ["completed", "completed", "failed", "in_progress", "Completed"]


def write_edge_case_tables(spark, output_dir, size=1500, seed=3):
    """Write all input tables with about ``size`` raw events; 0 gives empty tables."""
    choice = random.Random(seed).choice

    def random_timestamp():
        offset = timedelta(
            minutes=30 * choice(range(9)), microseconds=choice([0, 0, 0, 1, 999_999])
        )
        return datetime.fromisoformat(choice(DAYS)) + offset

    def maybe_null(value):
        return choice([value] * 9 + [None])

    def make_payload():
        number = choice([*range(1, 9), "1", None, 1.5])
        commit = {
            "sha": "f00",
            "author": choice([{"name": "é"}, None]),
            "message": 'a\n"b"',
        }
        fields = {
            "action": choice(
                ["opened", "opened", "closed", "closed", "reopened", "Closed", None]
            ),
            "number": number,
            "issue": choice([{"number": number}, {"number": number}, 3]),
            "pull_request": choice(
                [{"merged": choice(MERGED), "number": number}] * 5 + [[]]
            ),
            "review": {"state": choice(["approved", "commented", None])},
            "head": choice(COMMITS),
            "before": choice(COMMITS),
            "forkee": {"full_name": choice(REPOS + ["new/one", "new/two"])},
            "commits": choice(
                [[commit | {"distinct": True}, {}, None], [commit], [], None, 7]
            ),
        }
        return choice(
            [json.dumps(fields)] * 20 + [None, "[1]", '{"action":"closed"', "{}", ""]
        )

    def make_event(event_id):
        event_type = choice(TYPES)
        source_file = maybe_null(choice(FILES))
        return (
            event_id,
            event_type,
            choice(LOGINS),
            choice(REPOS),
            maybe_null(random_timestamp()),
            make_payload(),
            source_file,
        )

    def make_line_text():
        actor = {
            "id": choice([1, 1, 1, 2, "3", None]),
            "login": choice(["ada", "ada", "Ada", None]),
        }
        json_line = event_line(
            id=choice([str, int])(choice(range(size))),
            actor=choice([actor] * 9 + [None, ABSENT]),
            created_at=choice(
                [f"{random_timestamp().isoformat()}Z"] * 9 + [None, "soon"]
            ),
        )
        return choice(
            [json_line] * 12 + ["", " \t", json_line[:-1], f"{json_line} x", "null"]
        )

    def make_tool_call(call_id):
        tool = choice(
            [
                "top_repos_by_event_count",
                "pr_merge_rate_by_org",
                "user_contribution_tiers",
            ]
        )
        limits = choice([None, -1, 0, 2, 900]), choice(
            [None, -5, 0, 3, 7, 8, 16, 2**31 - 1]
        )
        return (
            call_id,
            tool,
            maybe_null(random_timestamp()),
            maybe_null(random_timestamp()),
            *limits,
            maybe_null(random_timestamp().date()),
            None,
        )

    def make_manifest_update(seq):
        return (
            seq,
            choice(FILES[2:] + ["new"]),
            choice(STATUSES),
            maybe_null(5),
            maybe_null("oops"),
            random_timestamp(),
        )

    small_table_ids = range(size // 25)
    staged = [
        (n, *make_event(maybe_null(str(size + choice(range(-50, 200))))))
        for n in range(size // 3)
    ]
    staged = [
        (seq, event_id, maybe_null(event_type), *rest)
        for seq, event_id, event_type, *rest in staged
    ]
    manifest_updates = [make_manifest_update(i) for i in small_table_ids]
    files = FILES[1:] if size else []
    tables = {
        schemas.RAW_EVENTS: [make_event(str(i)) for i in range(size)],
        schemas.STAGED_EVENTS: staged[::-1] + staged[:20],
        schemas.EVENT_LINES: [
            (i, choice(FILES), make_line_text()) for i in range(size)
        ],
        schemas.MANIFEST: [
            (
                name,
                choice(STATUSES),
                maybe_null(9),
                maybe_null(random_timestamp()),
                None,
            )
            for name in files
        ],
        schemas.MANIFEST_UPDATES: manifest_updates[::-1] + manifest_updates[-5:],
        schemas.TOOL_CALLS: [make_tool_call(i) for i in small_table_ids],
    }
    for table, rows in tables.items():
        arrow_table = inline_table(spark, rows, table.columns).toArrow()
        pq.write_table(arrow_table, f"{output_dir}/{table.name}.parquet")
    return str(output_dir)
