"""Command-line entry: run the layers, one query, or the incremental gold stream.

    python -m strata layers --data DIR [--lake DIR]
    python -m strata files --logs GLOB --users PATH --reputation PATH [--landing DIR] [--lake DIR]
    python -m strata query NAME --data DIR [--lake DIR] [--show N]
    python -m strata stream-gold --landing DIR --pattern GLOB --data DIR [--lake DIR] [--once]

`--data` is a folder with the raw tables logs_web, users and ip_reputation (Parquet);
`files` takes log lines as CSV files with a header and documents as JSON files instead;
`--lake` overrides where tables are written (default: under spark.checkpoint.dir).
"""

from __future__ import annotations

import argparse
import inspect

from strata.plans import queries, raw_files
from strata.plans.lake import Lake
from strata.session import build_session, lake_dir


def _session(args):
    spark = build_session(app_name=f"strata-{args.command}")
    if args.lake:
        spark.conf.set("strata.lake.dir", args.lake)
    return spark


def _query_names() -> list[str]:
    return sorted(n for n, f in vars(queries).items()
                  if inspect.isfunction(f) and not n.startswith("_")
                  and list(inspect.signature(f).parameters)[:2] == ["spark", "data_dir"]
                  and all(p.default is not inspect.Parameter.empty
                          for p in list(inspect.signature(f).parameters.values())[2:]))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="strata", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    layers = sub.add_parser("layers", help="raw inputs -> bronze, silver (+ rejects), gold; print row counts")
    files = sub.add_parser("files", help="raw CSV and JSON files -> bronze, silver (+ rejects), gold; print row counts")
    for name in ("--logs", "--users", "--reputation"):
        files.add_argument(name, required=True, help="path or glob")
    files.add_argument("--landing", help="folder that landing file names are relative to")
    files.add_argument("--lake", default=None)
    query = sub.add_parser("query", help="run one query and show its first rows")
    query.add_argument("name", choices=_query_names())
    query.add_argument("--show", type=int, default=20)
    stream = sub.add_parser("stream-gold", help="keep all gold tables current from landed log files")
    stream.add_argument("--landing", required=True, help="root folder of landed CSV log files")
    stream.add_argument("--pattern", required=True, help="glob of the files under the landing root")
    stream.add_argument("--max-files", type=int, default=100)
    stream.add_argument("--once", action="store_true", help="process what has landed, then stop")
    for p in (layers, query, stream):
        p.add_argument("--data", required=True)
        p.add_argument("--lake", default=None)
    args = parser.parse_args(argv)
    spark = _session(args)
    if args.command == "layers":
        queries.end_to_end_run(spark, args.data).orderBy("layer", "table_name").show(truncate=False)
    elif args.command == "files":
        version = raw_files.build_layers(spark, Lake(f"{lake_dir(spark)}/raw-files"), args.logs, args.users, args.reputation, args.landing)
        raw_files.count_layers(spark, version).show(truncate=False)
    elif args.command == "query":
        getattr(queries, args.name)(spark, args.data).show(args.show, truncate=False)
    else:
        from strata.sources.landed import stream_landed_logs
        from strata.sources.tables import raw_reputation, raw_users
        from strata.streaming import jobs
        root = f"{lake_dir(spark)}/streaming"
        enricher = jobs.Enricher.for_snapshots(raw_users(spark, args.data), raw_reputation(spark, args.data))
        logs = stream_landed_logs(spark, args.pattern, args.landing, args.max_files)
        trigger = {"availableNow": True} if args.once else {"processingTime": "1 minute"}
        jobs.run_gold_stream(logs, enricher, jobs.GoldMaintainer(f"{root}/maintained"),
                             f"{root}/checkpoint", trigger)


if __name__ == "__main__":
    main()
