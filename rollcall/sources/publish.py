"""Publishing the tables of one run together, all or nothing.

Parquet files cannot be updated in place, so a run writes every table it
changed, whole, into a fresh folder and then writes a completion marker.  The
marker maps each of the eight tables to the folder holding it: the run's own
folder for changed tables, the input's for the others.  A folder without a
marker is not published and is never read, so a run that fails part-way
publishes nothing and leaves its input untouched.

An append-only table may also be published as its parent's folders plus one
folder holding only the rows this run appended, and a table of memberships as its
parent's folders without one group plus one folder of that group's rows.  So a run
writes in proportion to what it changed rather than to the table; the marker then
lists every folder of the table and readers take their union.  :func:`compact`
writes a location's tables whole again when such a chain grows long.

A job that needs very many small runs publishes them as a *series* (:func:`publish_series`):
the rows of all its runs lie in one folder per table with a part for each run, and a marker
says up to which run to read, so that neither markers nor reads grow with the runs before.

A *run store* is a folder of runs, ``run-<seq>-<id>``, and of commits.  A job starts
from the run committed last (or from the base location when none is) and commits the
next one: it links a note of its folder to the next number, which only one run can do.
A run that comes too late works again on the winner's tables (:func:`run_in_store`), so
runs may overlap and none loses, repeats or overwrites another's changes.  The file
system of a store must refuse to rename onto an existing file in one step, as HDFS does.
"""

from __future__ import annotations

import json
import logging
import time
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from datetime import datetime, timezone

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from rollcall.model import TABLE_NAMES, RunResult, Tables, schema_of
from rollcall.sources.tables import Folder, load_tables, read_tables, table_path

log = logging.getLogger(__name__)

MARKER = "_PUBLISHED"
MARKER_SCHEMA = schema_of(
    "seq BIGINT, location STRING, parent STRING, tables STRING, changed STRING, "
    "published_at STRING"
)


class AlreadyExists(FileExistsError):
    """The target of a publish exists; published data is never overwritten."""


class Overtaken(RuntimeError):
    """Another run was committed to the store since this one started; run it again."""


@dataclass(frozen=True)
class Series:
    """All the work of a job over fixed tables, dealt to runs of ``limit`` contacts each.

    ``count`` is the number of contacts in all and ``rows`` gives the rows that a run,
    numbered from 1, writes by table.  They are appended, but for a table in ``waiting``:
    that names a group and the folder of its rows as they were, in parts ``run=<n>`` by the
    run that rewrites them; rows that no run rewrites are in a part after the last run.
    ``whole`` holds tables that the first run writes anew.
    """

    count: int
    limit: int
    rows: Callable[[int], dict[str, DataFrame]]
    waiting: dict[str, tuple[int, str]] = field(default_factory=dict)
    whole: dict[str, DataFrame] = field(default_factory=dict)

    @property
    def runs(self) -> int:
        return -(-self.count // self.limit)


def fs_path(spark: SparkSession, path: str):
    """``path`` and its file system, as Hadoop objects."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = fs_path(spark, path)
    return bool(fs.exists(p))


def _read_markers(spark: SparkSession, pattern: str) -> list:
    p, fs = fs_path(spark, pattern)
    matches = fs.globStatus(p)
    if matches is None or len(matches) == 0:
        return []
    return spark.read.schema(MARKER_SCHEMA).json(pattern).collect()


def published_marker(spark: SparkSession, location: str):
    """The marker row of a published run, or None when ``location`` is not one."""
    rows = _read_markers(spark, f"{location.rstrip('/')}/{MARKER}")
    return rows[0] if rows else None


def published_paths(spark: SparkSession, location: str) -> dict[str, list[Folder]] | None:
    """The folders of each table of a published run, or None for a plain location."""
    marker = published_marker(spark, location)
    if marker is None:
        return None
    return {
        name: [where] if isinstance(where, str) else list(where)
        for name, where in json.loads(marker["tables"]).items()
    }


def source_paths(spark: SparkSession, location: str) -> dict[str, list[Folder]]:
    """Table folders of ``location``, published run or plain table folder."""
    paths = published_paths(spark, location)
    if paths is None:
        paths = {name: [table_path(location, name)] for name in TABLE_NAMES}
    return paths


def _without_group(folders: list[Folder], group_id: int) -> list[Folder]:
    """``folders`` of a table of memberships, without the rows of one group."""
    left = []
    for folder in folders:
        folder = {"path": folder} if isinstance(folder, str) else folder
        if "only" not in folder:
            left.append(folder | {"without": sorted({*folder.get("without", []), group_id})})
        elif folder["only"] != group_id:
            left.append(folder)
    return left


def _commits(spark: SparkSession, store: str) -> list[int]:
    """Numbers of the runs committed to ``store``."""
    path, fs = fs_path(spark, f"{store.rstrip('/')}/commits")
    return [int(f.getPath().getName()) for f in fs.listStatus(path) if f.getPath().getName().isdigit()] if fs.exists(path) else []


def _commit_path(store: str, seq: int) -> str:
    return f"{store.rstrip('/')}/commits/{seq:09d}"


def _commit(spark: SparkSession, store: str, seq: int, location: str) -> None:
    """Make the run at ``location`` number ``seq`` of the store, unless another run is."""
    jvm = spark.sparkContext._jvm
    draft, fs = fs_path(spark, f"{location}/commit")
    target, _ = fs_path(spark, _commit_path(store, seq))
    stream = fs.create(draft, True)
    stream.write(location.encode())
    stream.close()
    fs.mkdirs(target.getParent())
    try:
        if fs.getUri().getScheme() == "file":
            files, local = jvm.java.nio.file.Files, lambda p: jvm.java.io.File(p.toUri().getPath()).toPath()
            files.createLink(local(target), local(draft))
        else:
            never_overwrite = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
            context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
            context.rename(draft, target, never_overwrite)
    except Py4JJavaError as error:
        if "FileAlreadyExists" not in error.java_exception.getClass().getName():
            raise
        raise Overtaken(f"run {seq} of {store} was committed while this run worked") from None


def _write_marker(spark: SparkSession, out_dir: str, seq: int, parent: str, paths: dict[str, list[Folder]], changed: list[str]) -> None:
    """Mark the run at ``out_dir`` as complete; the marker appears in one step."""
    marker = {
        "seq": int(seq),
        "location": out_dir,
        "parent": parent,
        "tables": json.dumps(paths, sort_keys=True),
        "changed": json.dumps(changed),
        "published_at": datetime.now(timezone.utc).isoformat(timespec="seconds"),
    }
    draft, fs = fs_path(spark, f"{out_dir}/marker")
    target, _ = fs_path(spark, f"{out_dir}/{MARKER}/marker.json")
    stream = fs.create(draft, True)
    stream.write(json.dumps(marker).encode())
    stream.close()
    fs.mkdirs(target.getParent())
    if not fs.rename(draft, target):
        raise OSError(f"could not write the marker of {out_dir}")


def _write_tables(frames: dict[str, DataFrame], targets: dict[str, str]) -> None:
    """Write each frame to its target.

    The tables are independent jobs; submitting them together lets the scheduler
    overlap them.  Any failure is raised.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(targets))) as pool:
        for done in [pool.submit(frames[name].write.mode("errorifexists").parquet, target) for name, target in targets.items()]:
            done.result()


def publish_changes(
    spark: SparkSession,
    tables: Tables,
    changed: tuple[str, ...] | list[str],
    parent: str,
    out_dir: str,
    seq: int = 1,
    appended: dict[str, DataFrame] | None = None,
    store: str | None = None,
    regrouped: dict[str, tuple[int, DataFrame]] | None = None,
) -> str:
    """Write the ``changed`` tables into the fresh folder ``out_dir``.

    ``parent`` is the location the run read; unchanged tables are taken from
    it.  A changed table found in ``appended`` (its new rows only) is published
    as the parent's folders plus one folder of those rows.  One found in
    ``regrouped`` (a group and all its rows now) replaces that group alone.  Every
    other changed table is written whole.  The completion marker is written after
    every table is complete.  An existing ``out_dir`` is an error.  With a
    ``store`` the run is also committed as its number ``seq``; if another run
    already is, this one did not see its changes and :class:`Overtaken` is raised.
    Returns ``out_dir``.
    """
    out_dir = out_dir.rstrip("/")
    if path_exists(spark, out_dir):
        raise AlreadyExists(f"{out_dir} exists; a publish never overwrites")
    if store and max(_commits(spark, store), default=0) >= seq:
        raise Overtaken(f"run {seq} of {store} was committed while this run worked")
    paths = dict(source_paths(spark, parent))
    appended, regrouped = appended or {}, regrouped or {}
    frames = tables.as_dict() | appended | {name: rows for name, (_, rows) in regrouped.items()}
    targets = {name: f"{out_dir}/{name}" for name in changed}
    _write_tables(frames, targets)
    for name, target in targets.items():
        if name in regrouped:
            group_id = int(regrouped[name][0])
            paths[name] = _without_group(paths[name], group_id) + [{"path": target, "only": group_id}]
        else:
            paths[name] = paths[name] + [target] if name in appended else [target]
    _write_marker(spark, out_dir, seq, parent, paths, list(changed))
    if store:
        _commit(spark, store, seq, out_dir)
    return out_dir


def publish_run(spark: SparkSession, result: RunResult, parent: str, out_dir: str, seq: int = 1, store: str | None = None) -> RunResult:
    """Publish a run, writing only what it changed; its ``seconds`` then cover that too."""
    started = time.monotonic()
    publish_changes(spark, result.tables, result.changed, parent, out_dir, seq, result.additions, store, result.regrouped)
    result = replace(result, seconds=result.seconds + time.monotonic() - started)
    log.info("%s: %d contacts in %.1f s", out_dir, result.count, result.seconds)
    return result


def run_in_store(spark: SparkSession, base: str, store: str, job: Callable[[Tables], RunResult]) -> tuple[RunResult, str]:
    """Run ``job`` on the run committed last to ``store`` (or ``base``) and commit the result as the next.

    If another run is committed meanwhile, the job works again on its tables.  Whenever
    that happens some run has succeeded, so overlapping runs all finish.  Returns the
    result, whose ``seconds`` cover everything up to the commit, and the run's folder.
    """
    started = time.monotonic()
    while True:
        start, out, seq = next_run(spark, store, base)
        try:
            result = publish_run(spark, job(load_tables(spark, start)), start, out, seq, store)
        except Overtaken as late:
            log.info("%s; working again on its tables", late)
            continue
        return replace(result, seconds=time.monotonic() - started), out


def _series_paths(shared: dict[str, list[Folder]], series: Series, folder: str, run: int, names: list[str]) -> dict[str, list[Folder]]:
    """Folders of each table after a run of ``series``; ``shared`` are those before the first one."""
    paths = shared | {name: [f"{folder}/{name}"] for name in series.whole}
    for name in names:
        written = {"path": f"{folder}/{name}", "runs": [1, run]}
        if name in series.waiting:
            group_id, waiting = series.waiting[name]
            left = {"path": waiting, "runs": [run + 1, series.runs + 1], "only": group_id}
            paths[name] = _without_group(shared[name], group_id) + [left, written | {"only": group_id}]
        else:
            paths[name] = shared[name] + [written]
    return paths


def publish_series(spark: SparkSession, base: str, store: str, plan: Callable[[Tables, str], Series]) -> Iterator[int]:
    """Publish and commit the runs of a series one after another; yields each run's contacts.

    ``plan`` gets the tables of the run committed last to ``store`` (or ``base``) and a fresh
    folder of the store.  It must deal out the work so that a run would find the same contacts
    on the tables of the run before it.  That holds as long as no other run is committed
    between; the series ends when one is, and what is left must be planned again.
    """
    start, out, seq = next_run(spark, store, base)
    folder = f"{store.rstrip('/')}/series-{uuid.uuid4().hex[:12]}"
    series = plan(load_tables(spark, start), folder)
    shared = source_paths(spark, start)
    if series.runs:
        _write_tables(series.whole, {name: f"{folder}/{name}" for name in series.whole})
    for run in range(1, series.runs + 1):
        rows = series.rows(run)
        _write_tables(rows, {name: f"{folder}/{name}/run={run}" for name in rows})
        changed = [*rows, *(series.whole if run == 1 else ())]
        _write_marker(spark, out, seq, start, _series_paths(shared, series, folder, run, list(rows)), changed)
        try:
            _commit(spark, store, seq, out)
        except Overtaken as late:
            log.info("%s; the rest of the series is planned again", late)
            return
        yield min(series.limit, series.count - (run - 1) * series.limit)
        start, seq = out, seq + 1
        out = run_folder(store, seq)


def run_until_done(series: Callable[[], Iterator[int]], single: Callable[[], RunResult]) -> list[int]:
    """Contacts of each run until one finds none.

    ``single`` is one run over the tables published last.  It follows each series, finds what
    others may have left to do meanwhile, and ends the job when that is nothing.
    """
    counts = []
    while not counts or counts[-1]:
        counts += [*series(), single().count]
    return counts


def publish_step(spark: SparkSession, location: str, whole: dict[str, DataFrame], appended: dict[str, DataFrame], out_dir: str) -> Tables:
    """Publish one step of a job over ``location`` and read all tables back.

    ``whole`` holds rewritten tables, ``appended`` the new rows of tables that only grow.
    """
    tables = read_tables(spark, source_paths(spark, location)).with_changes(**whole)
    publish_changes(spark, tables, [*whole, *appended], location, out_dir, appended=appended)
    return read_published(spark, out_dir)


def read_published(spark: SparkSession, location: str) -> Tables:
    """Load a published run; raises if ``location`` carries no completion marker."""
    paths = published_paths(spark, location)
    if paths is None:
        raise FileNotFoundError(f"{location} is not a published run")
    return read_tables(spark, paths)


def latest_published(spark: SparkSession, store: str):
    """Marker row of the run committed last to a run store, or None."""
    last = max(_commits(spark, store), default=None)
    if last is None:
        return None
    return published_marker(spark, spark.read.text(_commit_path(store, last)).first()[0])


def run_folder(store: str, seq: int) -> str:
    """A fresh folder for run ``seq`` of a store."""
    return f"{store.rstrip('/')}/run-{seq:06d}-{uuid.uuid4().hex[:12]}"


def next_run(spark: SparkSession, store: str, base: str) -> tuple[str, str, int]:
    """Where the next run of a store starts and publishes.

    Returns ``(input_location, output_folder, seq)``: the run committed last
    (or ``base`` when none is), a fresh run folder and its sequence number.
    Folders left by stopped runs are not committed and are skipped.
    """
    latest = latest_published(spark, store)
    start, seq = (base, 1) if latest is None else (latest["location"], latest["seq"] + 1)
    return start, run_folder(store, seq), seq


def compact(spark: SparkSession, location: str, out_dir: str, seq: int = 1) -> str:
    """Publish every table of ``location`` whole, one folder each, into ``out_dir``.

    Use it when appended tables of a run chain have gathered many folders.
    """
    tables = read_tables(spark, source_paths(spark, location))
    return publish_changes(spark, tables, TABLE_NAMES, location, out_dir, seq)
