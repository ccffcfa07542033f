"""Command line: run one job over a data folder, or continue a sync job on its target.

    python -m tidemark list
    python -m tidemark run sync_apply_deletes --data /data/cdc --output /data/out/target
    python -m tidemark run hot_keys --data /data/cdc --show 20
    python -m tidemark sync slip_status_sync --data /data/cdc --database cdc_targets

``--output`` writes the job's result as Parquet; ``--show`` prints its first rows;
``--explain`` prints the physical plan of the result (jobs that publish tables still
publish them, and the plan shown is that of reading the published table back).
``sync`` applies the batches after the job's stored checkpoint to the target kept in
``--database``; this needs a catalog that outlives the run, such as a Hive metastore
(``spark.sql.catalogImplementation=hive``).
Spark settings come from the usual places (``spark-submit --conf``, defaults files);
jobs that publish tables need ``spark.checkpoint.dir`` on a cluster.
"""

from __future__ import annotations

import argparse
import sys


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidemark")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder with one Parquet dataset per input table")
    run.add_argument("--output", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    run.add_argument(
        "--explain", action="store_true", help="print the result's physical plan instead of running it"
    )
    sync = sub.add_parser("sync", help="continue a sync job on its lasting target")
    sync.add_argument("job")
    sync.add_argument("--data", required=True, help="folder with one Parquet dataset per input table")
    sync.add_argument("--database", required=True, help="database of the target and the job's state")
    sync.add_argument("--until", help="last batch to apply")
    sync.add_argument(
        "--batches-per-commit", type=int, default=1, help="store target and checkpoint after this many batches; 0: once"
    )
    args = parser.parse_args(argv)
    if args.command == "sync":
        return _sync(parser, args)

    from tidemark.jobs import JOBS

    if args.command == "list":
        for name in sorted(JOBS):
            print(name)
        return 0
    if args.job not in JOBS:
        parser.error(f"unknown job {args.job!r}; see 'list'")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tidemark-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.data)
    if args.explain:
        result.explain("formatted")
        return 0
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.output and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


def _sync(parser: argparse.ArgumentParser, args: argparse.Namespace) -> int:
    from pyspark.sql import SparkSession

    from tidemark.plans.nightly import CONFIGURED, continue_sync

    if args.job not in CONFIGURED:
        parser.error(f"unknown sync job {args.job!r}; there are {', '.join(sorted(CONFIGURED))}")
    spark = SparkSession.builder.appName(f"tidemark-{args.job}").getOrCreate()
    if spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
        parser.error("the session's catalog ends with the run; set spark.sql.catalogImplementation=hive")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{args.database}`")
    _, old, new, batches, rows = continue_sync(
        spark, args.data, args.database, args.job, args.until, args.batches_per_commit or None
    )
    print(f"{args.job}: {batches} batches, checkpoint {old} -> {new}, {rows} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
