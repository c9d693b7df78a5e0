"""Change sets, campaigns credited later, and contacts that are one person."""

from collections import Counter

import pytest

from fixtures import frame, make_tables, write_location
from rollcall.model import TABLE_NAMES
from rollcall.operators import people
from rollcall.plans import backfill, export
from rollcall.sources import changes
from rollcall.sources.publish import compact, published_marker
from rollcall.sources.tables import load_tables
from test_upkeep import both_cases


def rows(df, *columns):
    return Counter(map(tuple, df.select(*columns or df.columns).collect()))


def test_changes_turn_the_given_tables_into_the_final_ones(spark, tmp_path):
    base, out = both_cases(spark, f"{tmp_path}/base"), f"{tmp_path}/changes"
    report = export.export_changes(spark, base, out_dir=out)
    written = changes.read_change_set(spark, out)
    after = spark.read.json(f"{out}/{changes.MARKER}").first()["after"]
    before, final = load_tables(spark, base).as_dict(), load_tables(spark, after).as_dict()
    for name in TABLE_NAMES:
        expected = rows(before[name])
        if name in written:
            expected -= rows(written[name].where("change = 'update'").select("before.*"))
            expected += rows(written[name], *before[name].columns)
        assert expected == rows(final[name]), name
    kinds = Counter((r.table_name, r.change) for r in report.collect())
    assert kinds["activity", "insert"] == kinds["activity_contact", "insert"] > kinds["subscription_history", "insert"] > 0
    assert {r.new_status for r in report.where("change = 'update'").collect()} == {"Removed"}
    assert report.where("table_name != 'option_value' AND contact_id IS NULL").count() == 0

    # Stored in other folders throughout, the same tables give the same changes.
    whole = changes.write_change_set(spark, base, compact(spark, after, f"{tmp_path}/whole"), f"{tmp_path}/again")
    assert rows(export.change_report(spark, whole)) == rows(report)
    same = changes.write_change_set(spark, after, f"{tmp_path}/whole", f"{tmp_path}/none")
    assert export.change_report(spark, same).count() == 0


def test_incomplete_change_set_cannot_be_read(spark, tmp_path):
    frame(spark, "campaign", []).write.parquet(f"{tmp_path}/part/campaign")
    with pytest.raises(FileNotFoundError):
        changes.read_change_set(spark, f"{tmp_path}/part")


def test_row_changes_with_repeats_and_deletes(spark):
    membership = lambda i, status: {"id": i, "group_id": 1, "contact_id": i, "status": status}
    old = frame(spark, "group_contact", [membership(1, "Added")] * 2 + [membership(2, None), membership(3, "Added"), membership(4, "Added")])
    new = frame(spark, "group_contact", [membership(1, "Added"), membership(1, "Removed"), membership(2, "Added"), membership(3, "Added"), membership(5, None)])
    found = changes.row_changes(old, new)
    assert rows(found, "id", "change", "before.status", "status") == Counter(
        [(1, "update", "Added", "Removed"), (2, "update", None, "Added"), (4, "delete", None, "Added"), (5, "insert", None, None)]
    )
    link = lambda a, c: {"activity_id": a, "contact_id": c, "record_type_id": 2}
    found = changes.row_changes(frame(spark, "activity_contact", [link(1, 1)]), frame(spark, "activity_contact", [link(1, 2)] * 2))
    assert rows(found, "contact_id", "change") == Counter({(2, "insert"): 2, (1, "delete"): 1})


def credit_case(spark, **more):
    """Activities 1 to 8 without a campaign; contacts 1 and 2 name campaign 70, 3 names 71, 4 names 0."""
    sources = {1: "speakout petition 7", 2: "SpeakOut Petition 7", 3: "speakout petition 8", 4: "speakout petition 0", 5: None, 6: "speakout petition  7"}
    links = [(1, 1, 2), (1, 1, 2), (2, 1, 2), (2, 2, 2), (3, 1, 2), (3, 3, 2), (4, 4, 2), (5, 5, 2), (5, 1, 3), (6, 6, 2), (7, 1, 2), (8, 1, 2), (9, 1, 2), (10, 4, 2), (10, 1, 2)]
    activity = [{"id": i, "activity_type_id": 57, "subject": "updateBySQL", "details": f"text {i}"} for i in range(1, 11)]
    activity[6]["subject"], activity[7]["activity_type_id"], activity[8]["campaign_id"] = None, 3, 71
    campaigns = [{"id": 70, "external_identifier": "7"}, {"id": 71, "external_identifier": "8"}, {"id": 0, "external_identifier": "0"}, {"id": 5}]
    return make_tables(
        spark,
        contact=[{"id": i, "source": s} for i, s in sources.items()],
        activity=activity,
        activity_contact=[dict(zip(("activity_id", "contact_id", "record_type_id"), link)) for link in links],
        campaign=campaigns + more.get("campaign", []),
    )


def test_credit_joins_later(spark, tmp_path):
    base, out = write_location(credit_case(spark), f"{tmp_path}/base"), f"{tmp_path}/out"
    assert rows(backfill.credit_joins_later(spark, base, out_dir=out)) == Counter([(1, 70), (2, 70)])
    before, after = load_tables(spark, base).activity, load_tables(spark, out).activity
    assert rows(after.drop("campaign_id")) == rows(before.drop("campaign_id"))
    assert rows(after.where("id > 2")) == rows(before.where("id > 2"))
    assert backfill.credit_joins_later(spark, out).count() == 0


def test_ambiguous_source_credits_nothing(spark, tmp_path):
    twice = credit_case(spark, campaign=[{"id": 90, "external_identifier": "7"}])
    base = write_location(twice, f"{tmp_path}/base")
    with pytest.raises(Exception, match="ambiguous campaign"):
        backfill.credit_joins_later(spark, base, out_dir=f"{tmp_path}/out")
    assert published_marker(spark, f"{tmp_path}/out") is None


def test_contacts_linked_through_a_chain_are_one_person(spark):
    # Made-up addresses: 1-2-3 form a chain, 200 contacts share a mailbox, 9 has no contact row.
    addresses = [(1, "A@x.org "), (2, " a@X.org"), (2, "b@x.org"), (3, "B@x.org"), (3, "B@x.org"), (4, "ä@x.org"), (5, "Ä@x.org"),
                 (6, None), (7, None), (6, "  "), (7, ""), (8, "c@x.org"), (9, "c@x.org")] + [(i, "office@x.org") for i in range(100, 300)]
    contact = frame(spark, "contact", [{"id": i} for i in [*range(1, 9), *range(100, 300)]])
    email = frame(spark, "email", [{"id": i, "contact_id": c, "email": e} for i, (c, e) in enumerate(addresses)])
    counted = spark.createDataFrame([(2,), (3,), (8,)], "contact_id long")
    found = people.same_person_contacts(contact, email, counted)
    assert rows(found) == Counter([(i, 1, 3, 2) for i in (1, 2, 3)] + [(i, 100, 200, 0) for i in range(100, 300)])
    assert people.same_person_contacts(contact, email.where("false"), counted).count() == 0


def test_linked_contacts_are_not_broadcast(spark):
    # Made-up addresses: two contacts share one.
    contact = frame(spark, "contact", [{"id": 1}, {"id": 2}])
    email = frame(spark, "email", [{"id": i, "contact_id": i, "email": "a@x.org"} for i in (1, 2)])
    found = people.same_person_contacts(contact, email, spark.createDataFrame([(2,)], "contact_id long"))
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert rows(found) == Counter([(1, 1, 2, 1), (2, 1, 2, 1)])
