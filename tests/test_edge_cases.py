"""Hand-built cases for every rule of the count, cleanup and the Join backfill."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fixtures import at, backfill_case, cleanup_case, make_tables, OPTION_VALUES
from rollcall.operators import reach
from rollcall.plans.backfill import join_backfill
from rollcall.plans.cleanup import cleanup
from rollcall.plans.reasons import subjects
from rollcall.plans.subscriptions import preview_of

RUN_TS = "2024-06-01 12:00:00"


def count(tables, group_id=42):
    return reach.reachable_count(tables, group_id).first()["member_count"]


def test_reachable_count_follows_every_rule(spark):
    t = cleanup_case(spark)
    assert count(t) == 3
    assert sorted(r.contact_id for r in reach.reachable_members(t, 42).collect()) == [1, 4, 8]


def test_unknown_group_counts_zero(spark):
    assert count(cleanup_case(spark), group_id=999) == 0


def test_subjects_sorted_as_text(spark):
    got = {r.contact_id: r.subject for r in subjects(cleanup_case(spark), 42).collect()}
    assert got == {
        2: "is_opt_out",
        3: "do_not_email, is_deceased, is_deleted, is_opt_out, no_email",
        4: "on_hold:1",
        6: "on_hold:10, on_hold:2",
        9: "is_deleted",
        12: "no_email",
        15: "do_not_email",
    }


def test_cleanup_changes_every_table_once(spark):
    t = cleanup_case(spark)
    result = cleanup(t, 42, None, run_ts=RUN_TS)
    assert result.count == 7
    new = result.tables
    removed = sorted(r.contact_id for r in result.batch.collect())
    assert removed == [2, 3, 4, 6, 9, 12, 15]
    before = {r.id: r.status for r in t.group_contact.collect()}
    after = {r.id: r.status for r in new.group_contact.collect()}
    assert len(after) == len(before)
    changed = [i for i in after if after[i] != before[i]]
    assert len(changed) == 8
    assert new.group_contact.where("group_id = 43 AND contact_id = 9").first().status == "Added"
    history = new.subscription_history.where(F.col("id") > 1).collect()
    assert sorted(r.contact_id for r in history) == removed
    assert {(r.method, r.status, r.group_id, r.date) for r in history} == {
        ("Admin", "Removed", 42, dt.datetime(2024, 6, 1, 12))
    }
    leave = new.option_value.where("option_group_id = 'activity_type' AND name = 'Leave'").collect()
    assert len(leave) == 1 and leave[0].is_active == 1 and leave[0].value == 58
    acts = new.activity.where(F.col("id") > 5).collect()
    assert len(acts) == 7 and {a.activity_type_id for a in acts} == {58}
    assert {a.activity_date_time for a in acts} == {dt.datetime(2024, 6, 1, 12)}
    links = new.activity_contact.where(F.col("activity_id") > 5).collect()
    assert sorted(link.contact_id for link in links) == removed
    assert {link.activity_id for link in links} == {a.id for a in acts}
    assert count(new) == 2


def test_limited_cleanup_runs_report_3_3_1_0(spark):
    t = cleanup_case(spark)
    counts = []
    for _ in range(4):
        result = cleanup(t, 42, 3, run_ts=RUN_TS)
        counts.append(result.count)
        t = result.tables
    assert counts == [3, 3, 1, 0]


def test_empty_batch_still_creates_leave_type(spark):
    t = make_tables(spark, option_value=OPTION_VALUES)
    result = cleanup(t, 42, None, run_ts=RUN_TS)
    assert result.count == 0
    assert result.tables.option_value.where("name = 'Leave' AND option_group_id = 'activity_type'").count() == 1


def test_existing_inactive_leave_type_is_reused(spark):
    rows = OPTION_VALUES + [{"id": 9, "option_group_id": "activity_type", "name": "Leave",
                             "label": "Leave", "value": 77, "is_active": 0, "weight": 9}]
    t = make_tables(spark, option_value=rows)
    result = cleanup(t, 42, None, run_ts=RUN_TS)
    assert result.tables.option_value.count() == len(rows)


@pytest.mark.parametrize("limit", [-1, -100])
def test_negative_limits_fail_before_work(spark, limit):
    t = cleanup_case(spark)
    with pytest.raises(ValueError):
        cleanup(t, 42, limit, run_ts=RUN_TS)
    with pytest.raises(ValueError):
        join_backfill(backfill_case(spark), 57, 42, limit)


def test_long_subject_is_cut(spark):
    contact = [{"id": 1, "contact_type": "Individual", "is_deleted": 0, "is_opt_out": 0,
                "do_not_email": 0, "is_deceased": 0}]
    email = [{"id": i, "contact_id": 1, "is_primary": 0, "on_hold": 100 + i} for i in range(30)]
    gc = [{"id": 1, "group_id": 42, "contact_id": 1, "status": "Added"}]
    t = make_tables(spark, contact=contact, email=email, group_contact=gc, option_value=OPTION_VALUES)
    subject = subjects(t, 42).first().subject
    assert len(subject) == 255 and subject.startswith("on_hold:100, on_hold:101")


def test_backfill_preview_follows_every_rule(spark):
    got = {r.contact_id: (r.joined_at, r.campaign_id) for r in preview_of(backfill_case(spark), 42, 57).collect()}
    assert got == {
        21: (at(0), 70),
        24: (at(0), None),
        26: (at(1000), None),
        27: (at(0), None),
        28: (at(0), None),
        31: (at(0), None),
        32: (at(0), None),
        33: (at(0), 70),
    }


def test_backfill_appends_and_converges(spark):
    t = backfill_case(spark)
    result = join_backfill(t, 57, 42, None)
    assert result.count == 8
    acts = result.tables.activity.where(F.col("subject") == "updateBySQL").collect()
    links = result.tables.activity_contact.where(F.col("activity_id") >= result.first_new_ids["activity"]).collect()
    assert len(acts) == 8 and len(links) == 8
    assert {link.record_type_id for link in links} == {2}
    assert {a.id for a in acts} == {link.activity_id for link in links}
    again = join_backfill(result.tables, 57, 42, None)
    assert again.count == 0


def test_backfill_limit_takes_lowest_ids(spark):
    result = join_backfill(backfill_case(spark), 57, 42, 2)
    assert sorted(r.contact_id for r in result.batch.collect()) == [21, 24]
    assert join_backfill(backfill_case(spark), 57, 42, 0).count == 0


def test_ambiguous_campaign_fails_only_when_named(spark):
    t = backfill_case(spark)
    harmless = t.campaign.unionByName(
        spark.createDataFrame([(90, "c90", "c90", "9", 1, None, 1), (91, "c91", "c91", "9", 1, None, 1)],
                              t.campaign.schema)
    )
    assert preview_of(t.with_changes(campaign=harmless), 42, 57).count() == 8
    clash = t.campaign.unionByName(
        spark.createDataFrame([(71, "c71", "c71", "7", 1, None, 1)], t.campaign.schema)
    )
    with pytest.raises(Exception, match="ambiguous campaign"):
        preview_of(t.with_changes(campaign=clash), 42, 57).collect()


def test_large_contact_ids_pass_through(spark):
    big = 4_294_967_295
    history = [{"id": 1, "contact_id": big, "group_id": 42, "status": "Added", "date": at(0)}]
    t = make_tables(spark, subscription_history=history, option_value=OPTION_VALUES)
    assert preview_of(t, 42, 57).first().contact_id == big


def test_time_matching_ignores_daylight_saving(spark):
    """Times around a daylight-saving change match by wall clock, whatever the session zone."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        fall = dt.datetime(2024, 11, 3, 1, 59, 50)
        spring = dt.datetime(2024, 3, 10, 1, 59, 50)
        history = [{"id": 1, "contact_id": 1, "group_id": 42, "status": "Added", "date": fall},
                   {"id": 2, "contact_id": 2, "group_id": 42, "status": "Added", "date": spring}]
        activity = [{"id": 10, "activity_type_id": 57, "activity_date_time": fall + dt.timedelta(seconds=20)},
                    {"id": 11, "activity_type_id": 57, "activity_date_time": spring + dt.timedelta(seconds=20)}]
        links = [{"activity_id": 10, "contact_id": 1, "record_type_id": 2},
                 {"activity_id": 11, "contact_id": 2, "record_type_id": 2}]
        t = make_tables(spark, subscription_history=history, activity=activity,
                        activity_contact=links, option_value=OPTION_VALUES)
        assert preview_of(t, 42, 57).count() == 0
        from rollcall.operators import history as hops
        near = hops.nearest_activity_seconds(
            hops.added_history(t.subscription_history, 42),
            hops.source_activities(t.activity, t.activity_contact, 57),
        )
        assert sorted(r.nearest_seconds for r in near.collect()) == [20, 20]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
