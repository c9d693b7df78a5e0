"""Command line: the membership jobs, as a deployment runs them.

    python -m rollcall count   --tables /data/crm [--group 42]
    python -m rollcall cleanup --tables /data/crm --store /data/crm-runs [--group 42] [--limit 100]
    python -m rollcall join    --tables /data/crm --store /data/crm-runs --activity-type-id 57 [--limit 1000]
    python -m rollcall credit  --tables /data/crm --store /data/crm-runs --activity-type-id 57
    python -m rollcall compact --tables /data/crm-runs/run-000042-... --out /data/crm-compact
    python -m rollcall changes --tables /data/crm --after /data/crm-runs/run-000042-... --out /data/crm-changes

``cleanup``, ``join`` and ``credit`` start from the newest published run in ``--store`` (the
base tables when there is none) and publish the next run there; a run that
stops part-way publishes nothing and the next call starts over from the same
place.  ``compact`` rewrites a location's tables whole, one folder each, and
``changes`` writes the rows that a live CRM must add or change to take over the
runs up to ``--after``.  Each command prints one JSON line: the count (or location) and the elapsed seconds.
"""

from __future__ import annotations

import argparse
import json
import time

from pyspark.sql import SparkSession

from rollcall.model import BACKFILL_DEFAULT_LIMIT, CLEANUP_DEFAULT_LIMIT
from rollcall.plans.backfill import resume_backfill, resume_credits
from rollcall.plans.cleanup import resume_cleanup
from rollcall.plans.reach import reachable_count
from rollcall.settings import member_group
from rollcall.sources.changes import write_change_set
from rollcall.sources.publish import compact


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rollcall", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    count = sub.add_parser("count", help="members of a group reachable by email")
    count.add_argument("--tables", required=True)
    count.add_argument("--group", type=int)
    cleanup = sub.add_parser("cleanup", help="remove members with a reason to leave")
    cleanup.add_argument("--tables", required=True)
    cleanup.add_argument("--store", required=True)
    cleanup.add_argument("--group", type=int)
    cleanup.add_argument("--limit", type=int, default=CLEANUP_DEFAULT_LIMIT)
    cleanup.add_argument("--run-ts")
    join = sub.add_parser("join", help="backfill missing Join activities")
    join.add_argument("--tables", required=True)
    join.add_argument("--store", required=True)
    join.add_argument("--group", type=int)
    join.add_argument("--activity-type-id", type=int, required=True)
    join.add_argument("--limit", type=int, default=BACKFILL_DEFAULT_LIMIT)
    credit = sub.add_parser("credit", help="credit backfilled activities to campaigns named since")
    credit.add_argument("--tables", required=True)
    credit.add_argument("--store", required=True)
    credit.add_argument("--activity-type-id", type=int, required=True)
    changes = sub.add_parser("changes", help="write the rows in which two versions of the tables differ")
    changes.add_argument("--tables", required=True)
    changes.add_argument("--after", required=True)
    changes.add_argument("--out", required=True)
    squash = sub.add_parser("compact", help="rewrite a location's tables one folder each")
    squash.add_argument("--tables", required=True)
    squash.add_argument("--out", required=True)
    return parser


def main(argv: list[str] | None = None) -> dict:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"rollcall-{args.command}").getOrCreate()
    started = time.monotonic()
    if args.command == "count":
        count = int(reachable_count(spark, args.tables, args.group).first()[0])
        out = {"count": count}
    elif args.command == "cleanup":
        result, location = resume_cleanup(
            spark, args.tables, args.store, member_group(spark, args.group), args.limit, run_ts=args.run_ts
        )
        out = {"count": result.count, "location": location}
    elif args.command == "compact":
        out = {"location": compact(spark, args.tables, args.out)}
    elif args.command == "changes":
        out = {"location": write_change_set(spark, args.tables, args.after, args.out)}
    elif args.command == "credit":
        result, location = resume_credits(spark, args.tables, args.store, args.activity_type_id)
        out = {"count": result.count, "location": location}
    else:
        result, location = resume_backfill(
            spark, args.tables, args.store, member_group(spark, args.group), args.activity_type_id, args.limit
        )
        out = {"count": result.count, "location": location}
    out["time"] = round(time.monotonic() - started, 3)
    print(json.dumps(out))
    return out


if __name__ == "__main__":
    main()
