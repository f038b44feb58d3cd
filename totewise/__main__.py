"""Command line: run one job over a folder of tables and write its result.

    python -m totewise job split_totes --data /data/warehouse --out /data/out/split_totes
    python -m totewise split-totes --data /data/warehouse --out /data/out/run-2025-10-05
    python -m totewise sync-receipts --data /data/warehouse --out /data/out/sync-2025-10-05
"""

from __future__ import annotations

import argparse
import inspect

from totewise.plans import fulfilment, jobs
from totewise.plans import receipts as sync
from totewise.session import build_session


def _job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_")
                  and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"])


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="totewise", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("--master", default=None, help="Spark master; leave unset on a cluster")
    parser.add_argument("--shuffle-partitions", type=int, default=None)
    parser.add_argument("--checkpoint-dir", default=None,
                        help="shared folder for checkpoints, used only when the cluster names none")
    sub = parser.add_subparsers(dest="command", required=True)
    one = sub.add_parser("job", help="run one job and write its result as Parquet")
    one.add_argument("name", choices=_job_names())
    for p in (one, sub.add_parser("split-totes", help="tote splitting with all of its outputs"),
              sub.add_parser("sync-receipts", help="receipt sync with all of its outputs")):
        p.add_argument("--data", required=True, help="folder holding the tables")
        p.add_argument("--out", required=True, help="output folder")
    args = parser.parse_args(argv)

    spark = build_session(args.master, shuffle_partitions=args.shuffle_partitions,
                          checkpoint_dir=args.checkpoint_dir)
    out = args.out.rstrip("/")
    if args.command == "job":
        getattr(jobs, args.name)(spark, args.data).write.mode("overwrite").parquet(out)
    elif args.command == "split-totes":
        inputs = fulfilment.load_inputs(spark, args.data)
        folders = fulfilment.SplitOutputs(
            pick_list=f"{out}/pick_list", rejected=f"{out}/rejected_lines", products=f"{out}/new_products",
            slots=f"{out}/slots", control_totals=f"{out}/control_totals", oversize=f"{out}/oversize_units")
        fulfilment.run_split_totes(spark, inputs, folders)
    else:
        folders = sync.SyncOutputs(receipts=f"{out}/receipts", quarantine=f"{out}/quarantined_payloads",
                                   unparsable=f"{out}/unparsable_receipts", planned=f"{out}/planned_picks")
        sync.run_sync_receipts(spark, args.data, folders)
    spark.stop()


if __name__ == "__main__":
    main()
