"""Small hand-built CRM tables for edge-case tests.

Every contact, address, membership and activity below is made up for the
tests; rows list only the columns a case needs and the rest are NULL.
"""

from __future__ import annotations

import datetime as dt
import os

from rollcall.model import SCHEMAS, TABLE_NAMES, Tables

T0 = dt.datetime(2024, 1, 1, 10, 0, 0)


def at(seconds: int) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def frame(spark, table: str, rows: list[dict]):
    names = [f.name for f in SCHEMAS[table].fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMAS[table])


def make_tables(spark, **rows: list[dict]) -> Tables:
    return Tables(**{name: frame(spark, name, rows.get(name, [])) for name in TABLE_NAMES})


def write_location(tables: Tables, folder: str) -> str:
    for name, df in tables.as_dict().items():
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


OPTION_VALUES = [
    {"id": 1, "option_group_id": "activity_type", "name": "Join", "label": "Join", "value": 57,
     "is_active": 1, "weight": 1},
    {"id": 2, "option_group_id": "activity_type", "name": "Email", "label": "Email", "value": 3,
     "is_active": 1, "weight": 2},
    {"id": 3, "option_group_id": "group_type", "name": "Leave", "label": "Leave", "value": 900,
     "is_active": 1, "weight": 1},
]


def _contact(cid, **flags):
    row = {"id": cid, "contact_type": "Individual", "is_deleted": 0, "is_opt_out": 0,
           "do_not_email": 0, "is_deceased": 0, "created_date": T0}
    row.update(flags)
    return row


def cleanup_case(spark) -> Tables:
    """Members of group 42 covering each rule of the count and of cleanup."""
    contacts = [
        _contact(1), _contact(2, is_opt_out=1),
        _contact(3, is_opt_out=1, do_not_email=1, is_deleted=1, is_deceased=1),
        _contact(4), _contact(5), _contact(6), _contact(7, is_opt_out=None), _contact(8),
        _contact(9, is_deleted=1), _contact(10, is_opt_out=1), _contact(11), _contact(12),
        _contact(13, is_deceased=2), _contact(14), _contact(15, do_not_email=1),
    ]
    memberships = [(1, 42, "Added"), (2, 42, "Added"), (3, 42, "Added"), (4, 42, "Added"),
                   (5, 42, "Added"), (6, 42, "Added"), (7, 42, "Added"), (8, 42, "Added"),
                   (8, 42, "Added"), (9, 42, "Added"), (9, 42, "Pending"), (9, 43, "Added"),
                   (10, 42, "Removed"), (11, 43, "Added"), (12, 42, "Added"), (13, 42, "Added"),
                   (14, 42, "Added"), (15, 42, "Added"), (16, 42, "Added")]
    group_contact = [{"id": i + 1, "contact_id": c, "group_id": g, "status": s}
                     for i, (c, g, s) in enumerate(memberships)]
    addresses = [(1, 1, 0), (2, 1, 0), (4, 1, 0), (4, 0, 1), (5, 0, 0), (6, 1, 2), (6, 0, 2),
                 (6, 0, 10), (7, 1, 0), (8, 1, 0), (8, 1, 0), (9, 1, 0), (10, 1, 0), (11, 1, 0),
                 (13, 1, 0), (14, 1, None), (15, 1, 0)]
    email = [{"id": i + 1, "contact_id": c, "is_primary": p, "on_hold": h,
              "email": f"person{c}@example.org"} for i, (c, p, h) in enumerate(addresses)]
    return make_tables(spark, contact=contacts, group_contact=group_contact, email=email,
                       subscription_history=[{"id": 1, "contact_id": 1, "group_id": 42,
                                              "date": T0, "method": "Web", "status": "Added"}],
                       activity=[{"id": 5, "activity_type_id": 57, "activity_date_time": T0}],
                       activity_contact=[{"activity_id": 5, "contact_id": 1, "record_type_id": 2}],
                       option_value=OPTION_VALUES)


def backfill_case(spark) -> Tables:
    """Subscribers of group 42 covering each rule of the Join backfill."""
    sources = {21: "speakout petition 7", 26: "speakout petition 404", 27: "web form",
               31: "speakout petition 0", 33: "Speakout Petition 7"}
    contacts = [dict(_contact(c), source=sources.get(c)) for c in range(21, 32)] + [
        dict(_contact(33), source=sources[33])]
    events = [(21, 42, "Added", 0), (22, 42, "Added", 0), (23, 42, "Added", 0),
              (24, 42, "Added", 0), (25, 42, "Added", 0), (25, 42, "Removed", 1000),
              (25, 42, "Added", 2000), (26, 42, "Removed", 0), (26, 42, "Added", 2000),
              (26, 42, "Added", 1000), (27, 42, "Added", 0), (28, 42, "Added", 0),
              (29, 42, "Removed", 0), (30, 43, "Added", 0), (31, 42, "Added", 0),
              (32, 42, "Added", 0), (32, 42, "Removed", 1000), (33, 42, "Added", 0)]
    history = [{"id": i + 1, "contact_id": c, "group_id": g, "status": s, "date": at(t),
                "method": "Web"} for i, (c, g, s, t) in enumerate(events)]
    existing = [(22, 57, 2, 60), (23, 57, 2, -60), (24, 57, 2, 61), (25, 57, 2, 2000),
                (27, 3, 2, 0), (28, 57, 3, 0)]
    activity = [{"id": 100 + i, "activity_type_id": t, "activity_date_time": at(s), "status_id": 2,
                 "subject": "seed"} for i, (_, t, _, s) in enumerate(existing)]
    links = [{"activity_id": 100 + i, "contact_id": c, "record_type_id": r}
             for i, (c, _, r, _) in enumerate(existing)]
    campaigns = [{"id": 70, "name": "c70", "title": "c70", "external_identifier": "7",
                  "campaign_type_id": 1, "is_active": 1},
                 {"id": 0, "name": "c0", "title": "c0", "external_identifier": "0",
                  "campaign_type_id": 1, "is_active": 1},
                 {"id": 80, "name": "c80", "title": "c80", "external_identifier": None,
                  "campaign_type_id": 1, "is_active": 1}]
    return make_tables(spark, contact=contacts, subscription_history=history, activity=activity,
                       activity_contact=links, campaign=campaigns, option_value=OPTION_VALUES)
