"""Every query with a reference SQL statement matches it, in DuckDB, on two datasets.

``sf0.01`` is the regular data; ``odd`` repeats rows and keys and carries NULLs.
"""

import pytest

from datasets import sf_dir
from oracle import assert_same
from rollcall.plans import backfill, cleanup, community, quality, reach, reasons, subscriptions

CASES = [
    (reach, "active_members"),
    (reach, "contactable_contacts"),
    (reach, "deliverable_emails"),
    (reach, "member_contacts"),
    (reach, "distinct_member_count"),
    (reach, "membership_status_counts"),
    (subscriptions, "added_history"),
    (subscriptions, "petition_contacts"),
    (subscriptions, "distinct_subscribers"),
    (subscriptions, "source_activities"),
    (subscriptions, "covered_contacts"),
    (subscriptions, "pending_contacts"),
    (subscriptions, "history_exact_matches"),
    (subscriptions, "first_added"),
    (subscriptions, "attribute_campaign"),
    (subscriptions, "backfill_batch"),
    (subscriptions, "nearest_join_offset"),
    (subscriptions, "members_without_added_history"),
    (subscriptions, "subscribers_not_members"),
    (subscriptions, "monthly_new_subscribers"),
    (subscriptions, "pending_with_existing_join"),
    (subscriptions, "history_exact_match_counts"),
    (subscriptions, "pending_count_by_group"),
    (subscriptions, "backfill_preview"),
    (subscriptions, "campaign_attribution_counts"),
    (subscriptions, "ambiguous_campaigns"),
    (subscriptions, "community_size_by_month"),
    (subscriptions, "join_activity_duplicates"),
    (subscriptions, "membership_changes_by_month"),
    (subscriptions, "membership_drift"),
    (community, "membership_periods"),
    (community, "retention_by_cohort"),
    (community, "campaign_recruitment"),
    (community, "mailing_recipients"),
    (community, "members_to_win_back"),
    (community, "same_person_contacts"),
    (cleanup, "ensure_activity_types"),
    (backfill, "append_join_activities"),
    (backfill, "link_activity_contacts"),
    (backfill, "join_backfill_job"),
    (backfill, "backfill_until_done"),
    (backfill, "credit_joins_later"),
    (quality, "load_tables"),
    (quality, "quarantine_history_rows"),
    (quality, "table_quality_report"),
    (quality, "duplicate_memberships"),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("case", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_sql(spark, case, dataset):
    module, name = case[0], case[1]
    sql_name = case[2] if len(case) > 2 else name.upper() + "_SQL"
    location = sf_dir(dataset)
    df = getattr(module, name)(spark, location)
    sql = getattr(module, sql_name)
    assert_same(df, sql, location)
