"""Command line: run the export, the nested report or one result over a data folder.

    python -m promolens export --data /data/promo [--root /shared/exports] [--force]
    python -m promolens report --data /data/promo [--root /shared/exports]
    python -m promolens result campaign_scorecard --data /data/promo --out /shared/out/scorecard

With ``spark-submit`` the session's master, resources and ``spark.checkpoint.dir`` come from the submit options.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from promolens import jobs
from promolens.config import DEFAULT_CONFIG
from promolens.plans import export


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="promolens", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("export", "report"):
        p = sub.add_parser(name)
        p.add_argument("--data", required=True, help="folder with one Parquet table per input")
        p.add_argument("--root", help="folder for snapshots and reports (default: under spark.checkpoint.dir)")
        p.add_argument("--as-of", type=dt.date.fromisoformat, default=DEFAULT_CONFIG.as_of)
    sub.choices["export"].add_argument("--force", action="store_true", help="recompute frozen campaigns too")
    one = sub.add_parser("result")
    one.add_argument("name", help="result name, e.g. campaign_scorecard")
    one.add_argument("--data", required=True)
    one.add_argument("--out", required=True, help="new Parquet folder for the result")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"promolens-{args.command}").getOrCreate()
    if args.command == "result":
        getattr(jobs, args.name)(spark, args.data).write.mode("errorifexists").parquet(args.out)
        return
    run = jobs.analysis(spark, args.data, DEFAULT_CONFIG.with_(as_of=args.as_of))
    if args.command == "export":
        manifest = export.batch_export(run, args.root, force=args.force)
        manifest.groupBy("action").count().show()
    else:
        print(export.campaign_report(run, args.root).count(), "campaign records written")


if __name__ == "__main__":
    main()
