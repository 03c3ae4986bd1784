"""Test the CLI end to end: warehouse bootstrap, incremental loads, verification and queries."""

import json

import pytest

from forgemart import cli
from tests.helpers import event, gzipped, event_line, rows_of, staged_events


@pytest.fixture
def run(spark, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run_cli(*args, exit_code=0):
        assert (
            cli.main(["--warehouse", str(tmp_path / "w"), *map(str, args)]) == exit_code
        )
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_cli


def test_bootstrap_load_and_report_end_to_end(run, landing):
    merge_payload = {"action": "closed", "pull_request": {"merged": True}}
    (landing / "2024-01-08-0.json.gz").write_bytes(
        gzipped(event_line(id="1"), event_line(id="2", repo={}))
    )
    incremental_gzip = gzipped(
        event_line(id="3", type="PullRequestEvent", payload=merge_payload)
    )
    # Simulate a truncated download.
    (landing / "2024-01-09-7.json.gz").write_bytes(incremental_gzip[:-1])

    row_counts = {
        row["table_name"]: row["row_count"] for row in run("bootstrap", landing)
    }
    assert (len(row_counts), row_counts["raw_events"], row_counts["fact_events"]) == (
        7,
        2,
        1,
    )
    assert sorted(row["readable"] for row in run("inspect", landing)) == [False, True]
    assert len(run("load", landing, exit_code=1)) == 72
    assert len(run("pending")) == 71

    (landing / "2024-01-09-7.json.gz").write_bytes(incremental_gzip)
    run("watch", landing)
    run("refresh")
    load_report, star_report = run("verify")
    assert (
        load_report["event_count"],
        load_report["matching_files"],
        star_report["fact_count"],
    ) == (3, 2, 2)

    assert run("top-repos") == [{"place": 1, "repo_name": "acme/app", "event_count": 2}]
    assert run("top-repos", "--start", "2024-01-08 00:01") == []
    assert run("running-total")[0]["hour_bucket"] == "2024-01-08 00:00:00"
    assert run("tiers", "--day", "2024-01-08") == [
        {"tier": "multi-type", "user_count": 1}
    ]
    assert run("merge-rates", "--min-closed", 0)[0]["merge_rate_pct"] == 100
    assert run("sql", "SELECT login FROM dim_users;", "--timeout", 60) == [
        {"login": "ada"}
    ]
    assert run("sql", "DROP TABLE dim_users", exit_code=1) == []


def test_stream_analyse_and_predict_end_to_end(spark, run, tmp_path):
    rows = [event(login="ada", repo="a/x"), event(login="bo", repo="a/y")]
    staged_events(spark, rows).write.parquet(str(tmp_path / "feed"))
    run("stream", "merge-rates", tmp_path / "feed")

    assert run("--output", tmp_path / "report", "analyse", "daily-totals") == []
    assert rows_of(spark.read.parquet(str(tmp_path / "report")), "event_count") == [
        (2,)
    ]
    recommendations = run("predict", "recommendations", "2024-02-01")
    assert {row["login"]: row["repo_name"] for row in recommendations} == {
        "ada": "a/y",
        "bo": "a/x",
    }


def test_run_fails_until_all_files_are_loaded_and_facts_are_refreshed(run, landing):
    date_args = ("--start", "2024-01-08", "--end", "2024-01-08")
    for hour in range(23):
        (landing / f"2024-01-08-{hour}.json.gz").write_bytes(
            gzipped(event_line(id=str(hour)))
        )
    (report,) = run("run", landing, *date_args, exit_code=1)
    assert (report["missing_files"], report["fact_total"]) == (
        ["2024-01-08-23.json.gz"],
        23,
    )
    run("load", landing, *date_args, exit_code=1)

    invalid_merged_line = event_line(
        id="23", payload={"pull_request": {"merged": "maybe"}}
    )
    (landing / "2024-01-08-23.json.gz").write_bytes(gzipped(invalid_merged_line))
    (report,) = run("run", landing, *date_args, exit_code=1)
    assert (report["failed_count"], report["raw_total"], report["fact_total"]) == (
        0,
        24,
        23,
    )

    run("compact")
    run("refresh", "--lenient")
    (report,) = run("run", landing, *date_args)
    assert (report["pending_count"], report["fact_total"], report["succeeded"]) == (
        0,
        24,
        True,
    )
    assert run("unused") == [] != run("unused", "--retain-hours", 0)
