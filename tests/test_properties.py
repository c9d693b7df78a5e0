"""Properties of the jobs on random small CRM tables.

* Limited runs repeated until one does nothing equal one unlimited run, ids
  included, for a fixed run time.
* After an unlimited run a second run reports 0 and changes nothing.
* The reported count equals the new activities, links and (for cleanup) history rows.
* Cleanup keeps the membership row count, leaves other groups alone and never
  raises the reachable count.
* No result depends on input order or partitioning.

All rows are made up by the generator.
"""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fixtures import OPTION_VALUES, T0, make_tables
from rollcall.operators.reach import reachable_count
from rollcall.plans.backfill import join_backfill
from rollcall.plans.cleanup import cleanup
from rollcall.plans.subscriptions import preview_of

RUN_TS = "2024-06-01 12:00:00"
FLAG = st.sampled_from([0, 0, 0, 1, None, 2])
CONTACTS = range(1, 13)


@st.composite
def crm(draw):
    contacts = [
        {"id": c, "contact_type": "Individual", "is_deleted": draw(FLAG), "is_opt_out": draw(FLAG),
         "do_not_email": draw(FLAG), "is_deceased": draw(FLAG), "created_date": T0,
         "source": draw(st.sampled_from([None, "speakout petition 7", "Speakout Petition 8", "web"]))}
        for c in CONTACTS if draw(st.booleans()) or c < 4
    ]
    memberships = draw(st.lists(st.tuples(st.sampled_from(list(CONTACTS)), st.sampled_from([42, 43]),
                                          st.sampled_from(["Added", "Added", "Removed", "Pending", None])),
                                max_size=25))
    addresses = draw(st.lists(st.tuples(st.sampled_from(list(CONTACTS)), st.sampled_from([0, 1]),
                                        st.sampled_from([0, 0, 1, 2, 10, None])), max_size=20))
    events = draw(st.lists(st.tuples(st.sampled_from(list(CONTACTS)), st.sampled_from([42, 43]),
                                     st.sampled_from(["Added", "Added", "Removed", "added"]),
                                     st.integers(0, 600)), max_size=25))
    joins = draw(st.lists(st.tuples(st.sampled_from(list(CONTACTS)), st.integers(0, 600),
                                    st.sampled_from([1, 2, 3])), max_size=8))
    return dict(
        contact=contacts,
        group_contact=[{"id": i + 1, "contact_id": c, "group_id": g, "status": s}
                       for i, (c, g, s) in enumerate(memberships)],
        email=[{"id": i + 1, "contact_id": c, "is_primary": p, "on_hold": h}
               for i, (c, p, h) in enumerate(addresses)],
        subscription_history=[{"id": i + 1, "contact_id": c, "group_id": g, "status": s,
                               "date": T0 + dt.timedelta(seconds=t), "method": "Web"}
                              for i, (c, g, s, t) in enumerate(events)],
        activity=[{"id": 500 + i, "activity_type_id": 57, "activity_date_time": T0 + dt.timedelta(seconds=t)}
                  for i, (_, t, _) in enumerate(joins)],
        activity_contact=[{"activity_id": 500 + i, "contact_id": c, "record_type_id": r}
                          for i, (c, _, r) in enumerate(joins)],
        campaign=[{"id": 70, "name": "c", "title": "c", "external_identifier": "7",
                   "campaign_type_id": 1, "is_active": 1},
                  {"id": 80, "name": "d", "title": "d", "external_identifier": "8",
                   "campaign_type_id": 1, "is_active": 1}],
        option_value=OPTION_VALUES,
    )


def rows(df):
    return sorted(tuple(r) for r in df.collect())


SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(data=crm(), limit=st.integers(1, 4))
def test_cleanup_properties(spark, data, limit):
    tables = make_tables(spark, **data)
    full = cleanup(tables, 42, None, run_ts=RUN_TS)
    assert full.tables.group_contact.count() == tables.group_contact.count()
    assert rows(full.tables.group_contact.where("group_id <> 42")) == rows(tables.group_contact.where("group_id <> 42"))
    before = reachable_count(tables, 42).first()[0]
    assert reachable_count(full.tables, 42).first()[0] <= before
    n = full.count
    assert full.tables.subscription_history.count() == tables.subscription_history.count() + n
    assert full.tables.activity.count() == tables.activity.count() + n
    assert full.tables.activity_contact.count() == tables.activity_contact.count() + n
    again = cleanup(full.tables, 42, None, run_ts=RUN_TS)
    assert again.count == 0
    assert rows(again.tables.group_contact) == rows(full.tables.group_contact)

    stepped = tables
    while True:
        step = cleanup(stepped, 42, limit, run_ts=RUN_TS)
        stepped = step.tables
        if step.count == 0:
            break
    for name in ("group_contact", "subscription_history", "activity", "activity_contact", "option_value"):
        assert rows(getattr(stepped, name)) == rows(getattr(full.tables, name)), name


@SETTINGS
@given(data=crm(), limit=st.integers(1, 4))
def test_backfill_properties(spark, data, limit):
    tables = make_tables(spark, **data)
    full = join_backfill(tables, 57, 42, None)
    n = full.count
    assert full.tables.activity.count() == tables.activity.count() + n
    assert full.tables.activity_contact.count() == tables.activity_contact.count() + n
    assert join_backfill(full.tables, 57, 42, None).count == 0

    stepped = tables
    while True:
        step = join_backfill(stepped, 57, 42, limit)
        stepped = step.tables
        if step.count == 0:
            break
    for name in ("activity", "activity_contact"):
        assert rows(getattr(stepped, name)) == rows(getattr(full.tables, name)), name

    shuffled = tables.with_changes(
        subscription_history=tables.subscription_history.repartition(3).orderBy("date"),
        activity_contact=tables.activity_contact.repartition(2),
    )
    assert rows(preview_of(shuffled, 42, 57)) == rows(preview_of(tables, 42, 57))
