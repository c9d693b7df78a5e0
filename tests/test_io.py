"""Loading with schema checks, all-or-nothing publishing, resumable runs and id assignment."""

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from datasets import sf_dir
from fixtures import backfill_case, cleanup_case, write_location
from rollcall.operators.ids import assign_ids
from rollcall.plans import backfill as backfill_plans
from rollcall.plans.cleanup import cleanup, resume_cleanup
from rollcall.sources import publish
from rollcall.sources.changes import changes_between
from rollcall.sources.tables import SchemaMismatch, conform, load_tables, table_sizes

RUN_TS = "2024-06-01 12:00:00"


def test_load_checks_schema(spark):
    good = spark.createDataFrame([(1, 2, 3, "Added", "extra")], "id INT, group_id BIGINT, contact_id BIGINT, status STRING, x STRING")
    conformed = conform(good, "group_contact")
    assert conformed.columns == ["id", "group_id", "contact_id", "status"]
    assert dict(conformed.dtypes)["id"] == "bigint"
    with pytest.raises(SchemaMismatch, match="missing column status"):
        conform(good.drop("status"), "group_contact")
    with pytest.raises(SchemaMismatch, match="contact_id is string"):
        conform(good.withColumn("contact_id", F.lit("7")), "group_contact")


def test_load_keeps_every_row(spark):
    sizes = {r.table_name: r.row_count for r in table_sizes(load_tables(spark, sf_dir("odd"))).collect()}
    raw = spark.read.parquet(os.path.join(sf_dir("odd"), "subscription_history.parquet")).count()
    assert sizes["subscription_history"] == raw and len(sizes) == 8


def test_publish_is_all_or_nothing(spark):
    base = write_location(cleanup_case(spark), tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/base")
    tables = load_tables(spark, base)
    result = cleanup(tables, 42, None, run_ts=RUN_TS)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/published"
    publish.publish_changes(spark, result.tables, result.changed, base, out)
    again = load_tables(spark, out)
    assert sorted(map(tuple, again.group_contact.collect())) == sorted(map(tuple, result.tables.group_contact.collect()))
    assert again.contact.count() == tables.contact.count()
    with pytest.raises(publish.AlreadyExists):
        publish.publish_changes(spark, result.tables, result.changed, base, out)

    broken = result.tables.with_changes(
        activity=result.tables.activity.withColumn("subject", F.raise_error(F.lit("disk full")))
    )
    failed = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/failed"
    with pytest.raises(Exception, match="disk full"):
        publish.publish_changes(spark, broken, result.changed, base, failed)
    assert publish.published_marker(spark, failed) is None
    with pytest.raises(Exception):
        load_tables(spark, failed)
    assert load_tables(spark, base).group_contact.where("status = 'Added'").count() == tables.group_contact.where("status = 'Added'").count()


def test_resume_ignores_stopped_runs(spark):
    base = write_location(cleanup_case(spark), tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/base")
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store"
    stopped = cleanup(load_tables(spark, base), 42, None, run_ts=RUN_TS)
    stopped.tables.group_contact.write.parquet(f"{store}/run-000001-stopped/group_contact")
    first, out = resume_cleanup(spark, base, store, 42, None, run_ts=RUN_TS)
    assert first.count == 7
    second, out2 = resume_cleanup(spark, base, store, 42, None, run_ts=RUN_TS)
    assert second.count == 0
    final = load_tables(spark, out2)
    assert final.subscription_history.groupBy("contact_id").count().where("count > 1").count() == 0
    assert final.activity.count() == 1 + 7


def test_assign_ids_equals_global_rank(spark):
    rows = spark.range(0, 5000).select((F.col("id") * 7919 % 100003).alias("contact_id")).distinct()
    numbered = assign_ids(rows, ["contact_id"], 101)
    expected = rows.select(
        (F.row_number().over(Window.orderBy("contact_id")) + 100).alias("id"), "contact_id"
    )
    assert sorted(map(tuple, numbered.collect())) == sorted(map(tuple, expected.collect()))


def test_jobs_take_group_and_type_name_from_settings(spark):
    from rollcall.plans import cleanup as cleanup_plans
    from rollcall.plans import reach as reach_plans
    from rollcall.settings import ACTIVITY_TYPE_NAME_KEY, MEMBER_GROUP_KEY

    base = write_location(cleanup_case(spark), tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/base")
    assert reach_plans.reachable_count(spark, base).first()[0] == 3
    spark.conf.set(MEMBER_GROUP_KEY, "43")
    spark.conf.set(ACTIVITY_TYPE_NAME_KEY, "Farewell")
    try:
        assert reach_plans.reachable_count(spark, base).first()[0] == 1
        found = cleanup_plans.ensure_activity_types(spark, base).collect()
        assert [(r.name, r.created) for r in found] == [("Farewell", True)]
        removed = cleanup_plans.cleanup_job(spark, base).collect()
        assert [(r.contact_id, r.subject) for r in removed] == [(9, "is_deleted")]
    finally:
        spark.conf.unset(MEMBER_GROUP_KEY)
        spark.conf.unset(ACTIVITY_TYPE_NAME_KEY)


def test_run_chain_appends_folders_and_compacts(spark):
    from rollcall.sources.publish import compact, source_paths

    base = write_location(cleanup_case(spark), tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/base")
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store"
    full = cleanup(load_tables(spark, base), 42, None, run_ts=RUN_TS)
    out = None
    while True:
        result, out = resume_cleanup(spark, base, store, 42, 2, run_ts=RUN_TS)
        if result.count == 0:
            break
    paths = source_paths(spark, out)
    assert len(paths["subscription_history"]) == 6 and len(paths["group_contact"]) == 2
    chained = load_tables(spark, out)
    for name in ("group_contact", "subscription_history", "activity", "activity_contact"):
        assert sorted(map(tuple, getattr(chained, name).collect())) == sorted(
            map(tuple, getattr(full.tables, name).collect())
        ), name
    compacted = compact(spark, out, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/compact")
    assert all(len(v) == 1 for v in source_paths(spark, compacted).values())
    assert load_tables(spark, compacted).activity.count() == chained.activity.count()


def _same_tables(found, expected):
    for name, df in expected.as_dict().items():
        assert sorted(map(repr, found.as_dict()[name].collect())) == sorted(map(repr, df.collect())), name


def _searches(monkeypatch, module, name) -> list:
    """Gets an entry whenever the plan looks through the tables for contacts to handle."""
    found, search = [], getattr(module, name)
    monkeypatch.setattr(module, name, lambda *args: found.append(name) or search(*args))
    return found


def test_backfill_until_done_finds_pending_contacts_once(spark, tmp_path, monkeypatch):
    base, store = write_location(backfill_case(spark), f"{tmp_path}/base"), f"{tmp_path}/store"
    full = backfill_plans.join_backfill(load_tables(spark, base), 57, 42, None)
    searches = _searches(monkeypatch, backfill_plans, "pending_of")
    counts = [r.created for r in backfill_plans.backfill_until_done(spark, base, limit=2, store=store).orderBy("run_no").collect()]
    assert sum(counts) == full.count > 4 and set(counts[:-2]) == {2} and counts[-1] == 0
    assert len(searches) == 2  # before the first run, and in the one that finds nobody
    assert publish.latest_published(spark, store)["seq"] == len(counts)
    _same_tables(load_tables(spark, publish.latest_published(spark, store)["location"]), full.tables)


def test_cleanup_until_done_finds_candidates_once(spark, tmp_path, monkeypatch):
    from rollcall.plans import cleanup as cleanup_plans
    from rollcall.streaming.history import history_source, history_stream

    base, store = write_location(cleanup_case(spark), f"{tmp_path}/base"), f"{tmp_path}/store"
    full = cleanup(load_tables(spark, base), 42, None, run_ts=RUN_TS)
    searches = _searches(monkeypatch, cleanup_plans, "subjects")
    counts = [r.removed for r in cleanup_plans.cleanup_until_done(spark, base, limit=2, store=store).orderBy("run_no").collect()]
    assert sum(counts) == full.count > 4 and set(counts[:-2]) == {2} and counts[-1] == 0
    assert len(searches) == 2  # before the first run, and in the one that finds nobody
    runs = [spark.read.text(f"{store}/commits/{n:09d}").first()[0] for n in range(1, len(counts) + 1)]
    _same_tables(load_tables(spark, runs[-1]), full.tables)

    # Each run was published with the removals up to it.
    for n, run in enumerate(runs, 1):
        removed = load_tables(spark, run).subscription_history.where(F.col("date") == F.lit(RUN_TS).cast("timestamp_ntz"))
        assert removed.count() == sum(counts[:n])
    _same_tables(load_tables(spark, runs[1]), cleanup(load_tables(spark, base), 42, 4, run_ts=RUN_TS).tables)
    changes = changes_between(spark, runs[0], runs[1])
    assert changes["subscription_history"].count() == 2
    assert {r.change for r in changes["group_contact"].collect()} == {"update"}

    stream = history_stream(spark, history_source(spark, runs[1])).writeStream.format("memory").queryName("series_history")
    stream.trigger(availableNow=True).option("checkpointLocation", f"{tmp_path}/progress").start().awaitTermination()
    assert sorted(map(repr, spark.table("series_history").collect())) == sorted(map(repr, load_tables(spark, runs[1]).subscription_history.collect()))


def test_series_ends_when_another_run_is_committed(spark, tmp_path):
    from rollcall.plans.cleanup import cleanup_series

    base, store = write_location(cleanup_case(spark), f"{tmp_path}/base"), f"{tmp_path}/store"
    full = cleanup(load_tables(spark, base), 42, None, run_ts=RUN_TS)
    series = publish.publish_series(spark, base, store, lambda tables, folder: cleanup_series(tables, folder, 42, 2, "Leave", RUN_TS))
    assert next(series) == 2
    between, _ = resume_cleanup(spark, base, store, 42, 2, run_ts=RUN_TS)
    assert list(series) == [] and between.count == 2
    rest, out = resume_cleanup(spark, base, store, 42, None, run_ts=RUN_TS)
    assert rest.count == full.count - 4
    _same_tables(load_tables(spark, out), full.tables)


def test_load_rejects_a_table_missing_a_column(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/broken"
    tables = cleanup_case(spark)
    write_location(tables.with_changes(group_contact=tables.group_contact.drop("status")), folder)
    with pytest.raises(SchemaMismatch, match="group_contact: missing column status"):
        load_tables(spark, folder)


def test_jobs_load_only_their_tables(spark, tmp_path):
    from rollcall.plans.reach import active_members

    cleanup_case(spark).group_contact.write.parquet(f"{tmp_path}/group_contact.parquet")
    assert active_members(spark, str(tmp_path)).count() > 0


def test_overtaken_run_is_not_published(spark, tmp_path):
    base, store = write_location(cleanup_case(spark), f"{tmp_path}/base"), f"{tmp_path}/store"
    start, out, seq = publish.next_run(spark, store, base)
    slow = cleanup(load_tables(spark, start), 42, 2, run_ts=RUN_TS)
    _, winner = resume_cleanup(spark, base, store, 42, 2, run_ts=RUN_TS)
    with pytest.raises(publish.Overtaken):
        publish.publish_run(spark, slow, start, out, seq, store)
    assert publish.latest_published(spark, store)["location"] == winner
