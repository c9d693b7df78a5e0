"""The one-pass backfill of every group equals backfilling group after group."""

import random

from fixtures import OPTION_VALUES, at, make_tables
from rollcall.plans.backfill import join_backfill, join_backfill_every_group


def _random_tables(spark, seed):
    """Made-up subscribers with Added events close in time across several groups."""
    rng = random.Random(seed)
    history, activity, links = [], [], []
    for contact in range(1, 41):
        for group in rng.sample([10, 20, 30, 40, 50], rng.randint(1, 4)):
            for _ in range(rng.randint(1, 3)):
                history.append({"id": len(history) + 1, "contact_id": contact, "group_id": group,
                                "status": rng.choice(["Added", "Added", "Removed"]),
                                "date": at(rng.randint(0, 400)), "method": "Web"})
        if rng.random() < 0.3:
            activity.append({"id": 1000 + contact, "activity_type_id": 57,
                             "activity_date_time": at(rng.randint(0, 400)), "status_id": 2})
            links.append({"activity_id": 1000 + contact, "contact_id": contact, "record_type_id": 2})
    contact = [{"id": c, "contact_type": "Individual", "is_deleted": 0,
                "source": "speakout petition 7" if c % 5 == 0 else None} for c in range(1, 41)]
    campaign = [{"id": 70, "name": "c", "title": "c", "external_identifier": "7",
                 "campaign_type_id": 1, "is_active": 1}]
    return make_tables(spark, contact=contact, subscription_history=history, activity=activity,
                       activity_contact=links, campaign=campaign, option_value=OPTION_VALUES)


def _group_by_group(tables):
    groups = sorted(r.group_id for r in tables.subscription_history.select("group_id").distinct().collect())
    created = set()
    for group in groups:
        result = join_backfill(tables, 57, group, None)
        created |= {(group, r.contact_id, r.joined_at, r.campaign_id) for r in result.batch.collect()}
        tables = result.tables
    return created


def test_chain_of_groups(spark):
    history = [(1, 10, 0), (1, 20, 30), (1, 30, 70), (1, 40, 100), (2, 10, 0), (2, 20, 1000)]
    rows = [{"id": i + 1, "contact_id": c, "group_id": g, "status": "Added", "date": at(t)}
            for i, (c, g, t) in enumerate(history)]
    tables = make_tables(spark, subscription_history=rows, option_value=OPTION_VALUES,
                         activity=[{"id": 1, "activity_type_id": 57, "activity_date_time": at(0)}],
                         activity_contact=[{"activity_id": 1, "contact_id": 2, "record_type_id": 2}])
    got = {(r.group_id, r.contact_id) for r in join_backfill_every_group(tables, 57).batch.collect()}
    assert got == {(10, 1), (30, 1), (20, 2)}
    assert got == {(g, c) for g, c, _, _ in _group_by_group(tables)}


def test_random_groups_match_sequential_runs(spark):
    for seed in (1, 2):
        tables = _random_tables(spark, seed)
        result = join_backfill_every_group(tables, 57)
        got = {(r.group_id, r.contact_id, r.joined_at, r.campaign_id) for r in result.batch.collect()}
        assert got == _group_by_group(tables)
        ids = [r.id for r in result.appended["activity"].collect()]
        assert len(ids) == len(set(ids)) == len(got)
