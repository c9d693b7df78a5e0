"""Streaming jobs equal the same result over the table read at once, across restarts.

The history is split into files in storage order, so late and repeated rows are
spread over several files; the stream reads one file per micro-batch, stops
after the first files and is restarted on the same checkpoint when the rest
arrive.
"""

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from datasets import sf_dir
from rollcall.plans.subscriptions import preview_of
from rollcall.sources.tables import load_tables
from rollcall.streaming import history as st
from rollcall.streaming.results import LEAST_UPDATES, Results


def _stage_history(spark, folder, parts=6):
    """Write the odd dataset's history as ``parts`` single-file folders in storage order."""
    history = load_tables(spark, sf_dir("odd")).subscription_history
    ordered = history.withColumn("_part", F.ntile(parts).over(Window.orderBy("id", "contact_id")))
    staged = []
    for p in range(1, parts + 1):
        path = os.path.join(folder, f"stage-{p}")
        ordered.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        staged.append(path)
    return history, staged


def _arrive(staged, source, first):
    """Make the staged files appear in the stream folder, in order, from index ``first``."""
    os.makedirs(source, exist_ok=True)
    for i, path in enumerate(staged, start=first):
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                os.link(os.path.join(path, name), os.path.join(source, f"part-{i:03d}.parquet"))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


STARTERS = (st.start_history_ingest, st.start_added_events_per_day, st.start_latest_membership_status)


def test_streams_survive_restart_and_match_batch(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    history, staged = _stage_history(spark, work)
    source = os.path.join(work, "source")
    _arrive(staged[:3], source, 0)
    for start in STARTERS:
        name = start.__name__
        st._run(start(spark, source, os.path.join(work, name), os.path.join(work, "ck", name), 1))
    _arrive(staged[3:], source, 3)
    for start in STARTERS:
        name = start.__name__
        st._run(start(spark, source, os.path.join(work, name), os.path.join(work, "ck", name), 1))

    ingested = spark.read.parquet(os.path.join(work, "start_history_ingest"))
    assert _rows(ingested) == _rows(history.distinct())

    per_day = st.added_events_per_day_view(spark, os.path.join(work, "start_added_events_per_day"))
    expected = (
        history.where("status = 'Added' AND date IS NOT NULL")
        .groupBy("group_id", F.to_date("date").alias("day"))
        .agg(F.count_distinct("id").alias("added_events"))
    )
    assert _rows(per_day) == _rows(expected)

    latest = st.latest_membership_status_view(spark, os.path.join(work, "start_latest_membership_status"))
    expected_latest = (
        history.where("date IS NOT NULL")
        .groupBy("contact_id", "group_id")
        .agg(F.max(F.struct("date", "id", "status")).alias("m"))
        .select("contact_id", "group_id", "m.status", F.col("m.date").alias("changed_at"))
    )
    assert _rows(latest) == _rows(expected_latest)


def test_backfill_stream_matches_preview_across_restart(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _, staged = _stage_history(spark, work)
    tables = load_tables(spark, sf_dir("odd"))
    source = os.path.join(work, "source")
    state = os.path.join(work, "backfill")
    _arrive(staged[:2], source, 0)
    st._run(st.start_backfill_stream(spark, tables, source, state, max_files_per_trigger=1))
    _arrive(staged[2:], source, 2)
    st._run(st.start_backfill_stream(spark, tables, source, state, max_files_per_trigger=1))

    view = st.backfill_stream_view(spark, tables, state)
    assert _rows(view.drop("activity_id")) == _rows(preview_of(tables, 42, 57))
    assert view.select("activity_id").distinct().count() == view.count()
    taken = tables.activity.select(F.col("id").alias("activity_id")).unionByName(
        tables.activity_contact.select("activity_id")
    )
    assert view.join(taken, "activity_id", "inner").count() == 0


def test_stream_reads_every_folder_of_a_published_history(spark):
    from fixtures import cleanup_case, write_location
    from rollcall.plans.cleanup import resume_cleanup

    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    base = write_location(cleanup_case(spark), f"{scratch}/base")
    _, out = resume_cleanup(spark, base, f"{scratch}/runs", 42, 3, run_ts="2024-06-01 12:00:00")
    assert len(st.history_source(spark, out)) == 2
    ingested = st.history_ingest_stream(spark, out)
    assert _rows(ingested) == _rows(load_tables(spark, out).subscription_history.distinct())


def _save(results, spark, target, batches, first=0):
    for n, rows in enumerate(batches, start=first):
        results.writer(target)(spark.createDataFrame(rows, results.schema).coalesce(1), n)


def test_results_read_no_more_than_their_keys_need(spark, tmp_path, monkeypatch):
    seen = Results("k BIGINT, n BIGINT", ("k",), {"n": F.max})
    target = f"{tmp_path}/seen"
    assert seen.read(spark, target).count() == 0
    _save(seen, spark, target, [[(k, n) for k in range(5)] for n in range(LEAST_UPDATES - 1)])
    assert len(seen.current(spark, target)[1]) == LEAST_UPDATES - 1

    # The first snapshot is stopped after some of its files were written.
    def stopped(self, spark, paths):
        os.makedirs(f"{target}/snapshots/{LEAST_UPDATES - 1:012d}-0")
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(Results, "_merged", stopped)
        with pytest.raises(InterruptedError):
            _save(seen, spark, target, [[(0, 100)]], LEAST_UPDATES - 1)
    assert _rows(seen.read(spark, target)) == [(0, 100)] + [(k, LEAST_UPDATES - 2) for k in range(1, 5)]

    # The stream repeats that micro-batch and goes on for long.
    _save(seen, spark, target, [[(0, 100)]] + [[(1, n)] for n in range(200, 230)], LEAST_UPDATES - 1)
    snapshot, updates = seen.current(spark, target)
    assert len(snapshot) == 1 and len(updates) < LEAST_UPDATES
    assert _rows(seen.read(spark, target)) == [(0, 100), (1, 229)] + [(k, LEAST_UPDATES - 2) for k in range(2, 5)]


def test_backfill_ids_stay_when_a_batch_is_repeated(spark, tmp_path):
    _, staged = _stage_history(spark, str(tmp_path))
    tables = load_tables(spark, sf_dir("odd"))
    source, work = f"{tmp_path}/source", f"{tmp_path}/backfill"
    _arrive(staged[:3], source, 0)
    st._run(st.start_backfill_stream(spark, tables, source, work, max_files_per_trigger=1))
    before = dict(st.backfill_stream_view(spark, tables, work).select("contact_id", "activity_id").collect())
    for name in ("2", ".2.crc"):  # as if stopped just before the last micro-batch was committed
        os.rename(f"{work}/checkpoint/commits/{name}", f"{tmp_path}/lost{name}")
    _arrive(staged[3:], source, 3)
    st._run(st.start_backfill_stream(spark, tables, source, work, max_files_per_trigger=1))
    view = st.backfill_stream_view(spark, tables, work)
    assert _rows(view.drop("activity_id")) == _rows(preview_of(tables, 42, 57))
    after = dict(view.select("contact_id", "activity_id").collect())
    assert len(set(after.values())) == len(after)
    assert all(after[contact] == number for contact, number in before.items() if contact in after)
