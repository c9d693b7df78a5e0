"""Who counts as reachable, who leaves and why, and what the write steps store, on written-out rows.

All contacts, addresses and memberships here are made up for the tests.
"""

import pytest

from fixtures import OPTION_VALUES, at, make_tables, write_location
from rollcall.plans import backfill, cleanup, reach, reasons
from rollcall.sources.tables import load_tables


def person(cid, **flags):
    clear = {"is_deleted": 0, "is_opt_out": 0, "do_not_email": 0, "is_deceased": 0}
    return {"id": cid, "contact_type": "Individual"} | clear | flags


def address(eid, contact, primary=1, hold=0):
    return {"id": eid, "contact_id": contact, "email": f"a{eid}@example.org", "is_primary": primary, "on_hold": hold}


def member(mid, contact, group=42, status="Added"):
    return {"id": mid, "group_id": group, "contact_id": contact, "status": status}


CONTACTS = [
    person(1, source="speakout petition abc"),
    person(2, is_opt_out=1, do_not_email=1),
    person(3),  # only a held address
    person(4),  # no address
    person(5, is_deceased=None),  # a flag that is neither 0 nor 1
    person(6),  # removed before
    person(7),  # two held addresses, one usable but not primary
    person(8, is_deleted=1),  # member of another group alone
]
EMAILS = [
    address(1, 1), address(2, 1), address(3, 2), address(4, 3, hold=2), address(5, 5), address(6, 6),
    address(7, 7, hold=10), address(8, 7, hold=3), address(9, 7, primary=0), address(10, 8),
]
MEMBERS = [
    member(1, 1), member(2, 1), member(3, 2), member(4, 3), member(5, 4), member(6, 5), member(7, 6, status="Removed"),
    member(8, 7), member(9, 1, group=9), member(10, 8, group=9), member(11, 99), member(12, 2, status="Pending"),
]
SUBJECTS = {
    2: "do_not_email, is_opt_out",
    3: "on_hold:2",
    4: "no_email",
    7: "on_hold:10, on_hold:3",
}


@pytest.fixture(scope="module", params=[1, 2], ids=["rows once", "contact rows twice"])
def location(request, spark, tmp_path_factory):
    history = [{"id": 5, "contact_id": 1, "group_id": 42, "date": at(0), "method": "Web", "status": "Added"}]
    activity = [{"id": 70, "activity_type_id": 3, "activity_date_time": at(-900), "status_id": 2}]
    campaign = [{"id": 12, "name": "abc", "title": "Abc", "external_identifier": "ABC", "campaign_type_id": 1, "is_active": 1}]
    tables = make_tables(
        spark, contact=CONTACTS * request.param, email=EMAILS, group_contact=MEMBERS, subscription_history=history,
        activity=activity, option_value=OPTION_VALUES, campaign=campaign,
    )
    return write_location(tables, str(tmp_path_factory.mktemp("members") / "base"))


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_reachable(spark, location):
    assert rows(reach.reachable_members(spark, location), "contact_id") == [(1,)]
    assert rows(reach.reachable_count(spark, location), "member_count") == [(1,)]
    assert rows(reach.reachable_count_by_group(spark, location), "group_id", "member_count") == [(9, 1), (42, 1)]
    assert rows(reach.approx_reachable_count_by_group(spark, location), "group_id", "approx_members") == [(9, 1.0), (42, 1.0)]
    assert rows(reach.reachable_by_campaign(spark, location), "campaign_id", "reachable")[0][0] == 12


def test_reasons(spark, location):
    assert set(rows(reasons.reason_subjects(spark, location), "contact_id", "subject")) == set(SUBJECTS.items())
    assert set(rows(reasons.flag_reasons(spark, location), "contact_id", "reason")) == {(2, "do_not_email"), (2, "is_opt_out")}
    assert set(rows(reasons.on_hold_reasons(spark, location), "contact_id", "reason")) == {(3, "on_hold:2"), (7, "on_hold:10"), (7, "on_hold:3")}
    assert set(rows(reasons.no_email_reasons(spark, location), "contact_id", "reason")) == {(4, "no_email")}
    everywhere = set(rows(reasons.reason_subjects_all_groups(spark, location), "group_id", "contact_id", "subject"))
    assert everywhere == {(42, c, s) for c, s in SUBJECTS.items()} | {(9, 8, "is_deleted")}
    assert set(rows(reasons.unreachable_unflagged_members(spark, location), "contact_id")) == {(5,)}
    assert rows(reasons.counted_and_removable(spark, location), "contact_id") == []


def test_steps_store_what_they_report(spark, location):
    if spark.read.parquet(f"{location}/contact.parquet").count() > len(CONTACTS):
        pytest.skip("write steps take one row per contact")
    before = load_tables(spark, location)
    marked = rows(cleanup.mark_removed(spark, location), "id", "status")
    gone = {m["id"] for m in MEMBERS if m["group_id"] == 42 and m["contact_id"] in SUBJECTS} | {7}
    assert marked == sorted((m["id"], "Removed" if m["id"] in gone else m["status"]) for m in MEMBERS)
    history = rows(cleanup.append_removal_history(spark, location), "id", "contact_id", "method", "status")
    assert history == [(6 + i, c, "Admin", "Removed") for i, c in enumerate(sorted(SUBJECTS))]
    types = rows(cleanup.ensure_activity_types(spark, location), "name", "value", "created")
    assert types == [("Leave", 58, True)]
    leaves = rows(cleanup.append_leave_activities(spark, location), "contact_id", "activity_id", "activity_type_id", "subject")
    assert leaves == [(c, 71 + i, 58, SUBJECTS[c]) for i, c in enumerate(sorted(SUBJECTS))]
    joins = rows(backfill.append_join_activities(spark, location), "contact_id", "activity_id", "campaign_id")
    assert joins == [(1, 71, 12)]
    assert rows(backfill.link_activity_contacts(spark, location), "activity_id", "contact_id", "record_type_id") == [(71, 1, 2)]
    assert load_tables(spark, location).activity.count() == before.activity.count() == 1


def test_cleanup_appends_one_row_per_removal(spark, location, tmp_path):
    if spark.read.parquet(f"{location}/contact.parquet").count() > len(CONTACTS):
        pytest.skip("write steps take one row per contact")
    out = str(tmp_path / "run")
    report = cleanup.cleanup_job(spark, location, out_dir=out)
    assert rows(report, "contact_id", "subject", "removed_rows") == sorted((c, s, 2 if c == 2 else 1) for c, s in SUBJECTS.items())
    for table in ("subscription_history", "activity", "activity_contact"):
        assert spark.read.parquet(f"{out}/{table}").count() == len(SUBJECTS)


def test_one_contact_in_thousands_of_groups(spark):
    groups = range(1, 5001)
    history = [{"id": g, "contact_id": 1, "group_id": g, "date": at(g % 60), "method": "API", "status": "Added"} for g in groups]
    tables = make_tables(spark, contact=[person(1)], subscription_history=history, option_value=OPTION_VALUES)
    result = backfill.join_backfill_every_group(tables, 57)
    assert [(r.group_id, r.contact_id) for r in result.batch.collect()] == [(1, 1)]


def test_runs_over_tables_with_narrow_ids(spark, location, tmp_path):
    if spark.read.parquet(f"{location}/contact.parquet").count() > len(CONTACTS):
        pytest.skip("write steps take one row per contact")
    base = str(tmp_path / "base")
    for name, df in load_tables(spark, location).as_dict().items():
        df.select(*(df[c].cast("int") if kind == "bigint" else df[c] for c, kind in df.dtypes)).write.parquet(f"{base}/{name}.parquet")
    runs = cleanup.cleanup_until_done(spark, base, limit=2, store=str(tmp_path / "store"))
    assert rows(runs, "removed") == [(0,), (2,), (2,)]
