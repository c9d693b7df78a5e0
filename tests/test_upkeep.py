"""Runs that overlap, runs in turn, and what they write."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fixtures import at, backfill_case, cleanup_case, frame, write_location
from rollcall.operators import periods
from rollcall.plans import community, quality, upkeep
from rollcall.plans.cleanup import resume_cleanup
from rollcall.sources import publish
from rollcall.sources.tables import load_tables

RUN_TS = "2024-06-01 12:00:00"


def both_cases(spark, folder):
    """Members to remove and subscribers to backfill in one set of tables."""
    one, two = cleanup_case(spark), backfill_case(spark)
    return write_location(
        one.with_changes(**{n: getattr(one, n).unionByName(getattr(two, n)) for n in ("contact", "subscription_history", "activity", "activity_contact", "campaign")}),
        folder,
    )


def test_overlapping_runs_equal_runs_in_turn(spark, tmp_path):
    base, store = both_cases(spark, f"{tmp_path}/base"), f"{tmp_path}/store"
    made = upkeep.overlapping_runs(spark, base, run_ts=RUN_TS, store=store).collect()
    turns = upkeep.scheduled_upkeep(spark, base, run_ts=RUN_TS, store=f"{tmp_path}/turns").orderBy("step").collect()
    assert [r.action for r in turns] == ["getcount", "join", "cleanup", "getcount"]
    assert turns[1].time > 0 < turns[2].time and turns[0].time is None and turns[3]["count"] <= turns[0]["count"]
    final, other = (load_tables(spark, publish.latest_published(spark, s)["location"]) for s in (store, f"{tmp_path}/turns"))
    for name, columns in {
        "group_contact": "*", "option_value": "*", "subscription_history": "contact_id, group_id, date, status",
        "activity": "activity_type_id, subject, activity_date_time, campaign_id", "activity_contact": "contact_id, record_type_id",
    }.items():
        rows = [Counter(map(tuple, getattr(t, name).selectExpr(*columns.split(", ")).collect())) for t in (final, other)]
        assert rows[0] == rows[1], name
    kinds = Counter(r.kind for r in made)
    assert kinds == {"Join": turns[1]["count"], "Leave": turns[2]["count"]} and min(kinds.values()) > 0
    assert len({r.activity_id for r in made}) == len(made)
    again = upkeep.scheduled_upkeep(spark, base, run_ts=RUN_TS, store=store).orderBy("step").collect()
    assert [r["count"] for r in again] == [turns[0]["count"], 0, 0, turns[3]["count"]]


def test_only_one_run_takes_a_number(spark, tmp_path):
    base, store = write_location(cleanup_case(spark), f"{tmp_path}/base"), f"{tmp_path}/store"
    no_change = load_tables(spark, base)
    publish.publish_changes(spark, no_change, [], base, f"{store}/run-a", 1, store=store)
    with pytest.raises(publish.Overtaken):
        publish.publish_changes(spark, no_change, [], base, f"{store}/run-b", 1, store=store)
    with pytest.raises(publish.Overtaken):  # one that finds the number free when it begins to write
        publish._commit(spark, store, 1, f"{store}/run-a")
    publish.publish_changes(spark, no_change, [], base, f"{store}/run-c", 2)  # complete, but never committed
    assert publish.latest_published(spark, store)["location"] == f"{store}/run-a"


def test_cleanup_writes_the_memberships_of_its_group_only(spark, tmp_path):
    tables = cleanup_case(spark)
    others = spark.range(20_000).select(F.col("id") + 1000, F.lit(43).cast("long"), "id", F.lit("Added")).toDF(*tables.group_contact.columns)
    base = write_location(tables.with_changes(group_contact=tables.group_contact.unionByName(others)), f"{tmp_path}/base")
    for _ in range(2):
        _, out = resume_cleanup(spark, base, f"{tmp_path}/store", 42, 3, run_ts=RUN_TS)
        size = sum(os.path.getsize(f"{out}/group_contact/{f}") for f in os.listdir(f"{out}/group_contact"))
        assert spark.read.parquet(f"{out}/group_contact").where("group_id != 42").count() == 0 and size < 20_000
    left = load_tables(spark, out).group_contact
    assert left.count() == tables.group_contact.count() + 20_000 == left.select("id").distinct().count()
    assert left.where("group_id = 42 AND status = 'Removed'").select("contact_id").distinct().count() == 7  # one of them before


def test_periods_of_a_contact_with_much_history(spark):
    days = 86_400
    rows = [(7, 42, at(i * days * 7), "Added" if i % 3 else "Removed") for i in range(400)]  # many ranges of time
    rows += [(8, 42, at(0), "Added"), (8, 42, at(2000 * days), "Removed"), (9, 42, at(5), "Removed"), (9, 42, at(5), "Added"), (9, 42, at(9), None), (9, 1, None, "Added")]
    history = frame(spark, "subscription_history", [{"id": i, "contact_id": c, "group_id": g, "date": d, "status": s} for i, (c, g, d, s) in enumerate(rows)])
    found = {(r.contact_id, r.started_at): r.ended_at for r in periods.membership_periods(history.unionByName(history)).collect()}
    expected = {(7, at(i * days * 7)): at((i + 2) * days * 7) if i + 2 < 400 else None for i in range(1, 400, 3)}
    assert found == expected | {(8, at(0)): at(2000 * days), (9, at(5)): at(9)}


def test_leave_reasons(spark, tmp_path):
    base = write_location(cleanup_case(spark), f"{tmp_path}/base")
    subjects = ["no_email", "b, a, b", "", None, ", ", "A,a"]  # made up, as edited by hand
    rows = [(i, i, s, at(0)) for i, s in enumerate(subjects)] + [(9, 9, "lost", None)]
    spark.createDataFrame(rows, "id long, contact_id long, subject string, activity_date_time timestamp_ntz").write.parquet(f"{base}/leave_activity.parquet")
    found = {(str(r.month), r.reason): r.removals for r in community.leave_reasons_by_month(spark, base, run_ts=RUN_TS).collect()}
    earlier = {r: n for (month, r), n in found.items() if month == "2024-01-01"}
    assert earlier == {"no_email": 1, "a": 1, "b": 1, None: 3, "A,a": 1}
    assert found["2024-06-01", "is_opt_out"] == 2 and found["2024-06-01", "no_email"] >= 1


def test_quality_report_reads_each_table_twice_at_most(spark, tmp_path):
    base = write_location(cleanup_case(spark), f"{tmp_path}/base")
    leaves = quality.table_quality_report(spark, base)._jdf.queryExecution().optimizedPlan().collectLeaves()
    read = [leaves.apply(i).simpleString(1000) for i in range(leaves.length()) if "parquet" in leaves.apply(i).simpleString(1000)]
    assert len(read) == 11  # contact, subscription_history, activity and activity_contact twice, the others once
