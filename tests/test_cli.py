"""The command line runs the three jobs and resumes from the newest published run."""

import tempfile

from fixtures import backfill_case, cleanup_case, write_location
from rollcall.__main__ import main
from rollcall.sources.changes import read_change_set


def test_count_cleanup_and_join(spark):
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    members = write_location(cleanup_case(spark), f"{scratch}/members")
    assert main(["count", "--tables", members])["count"] == 3
    store = f"{scratch}/member-runs"
    first = main(["cleanup", "--tables", members, "--store", store, "--limit", "0", "--run-ts", "2024-06-01 12:00:00"])
    assert first["count"] == 7
    assert main(["count", "--tables", first["location"]])["count"] == 2
    assert main(["cleanup", "--tables", members, "--store", store])["count"] == 0

    subscribers = write_location(backfill_case(spark), f"{scratch}/subscribers")
    runs = f"{scratch}/join-runs"
    args = ["join", "--tables", subscribers, "--store", runs, "--activity-type-id", "57", "--limit", "5"]
    assert [main(args)["count"] for _ in range(3)] == [5, 3, 0]
    credited = main(["credit", *args[1:7]])
    assert credited["count"] == 0
    taken_over = main(["changes", "--tables", subscribers, "--after", credited["location"], "--out", f"{scratch}/changes"])
    assert read_change_set(spark, taken_over["location"])["activity"].count() == 8


def test_compact_command(spark):
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    members = write_location(cleanup_case(spark), f"{scratch}/members")
    run = main(["cleanup", "--tables", members, "--store", f"{scratch}/runs", "--limit", "3"])
    out = main(["compact", "--tables", run["location"], "--out", f"{scratch}/compact"])
    assert out["location"] == f"{scratch}/compact"
    assert main(["count", "--tables", out["location"]])["count"] == main(["count", "--tables", run["location"]])["count"]
