"""Command line.

    python -m tripworks clean --zones ZONES.csv --out ROOT [--exact] FILE.csv [FILE.csv ...]
        Cleans yearly trip CSV files and replaces their years under ROOT.
    python -m tripworks run JOB TABLES_DIR [--out PATH] [--show N]
        Runs a named job over a folder of staged tables; writes Parquet to PATH or shows N rows.
    python -m tripworks jobs
        Lists the job names.

Runs with plain ``python -m`` where pyspark is installed, or through ``spark-submit``
with this file as the application and the package on ``--py-files``; cluster settings
come from the usual Spark configuration.
"""

from __future__ import annotations

import argparse
import sys

from tripworks.config import DEFAULT_CONFIG


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tripworks")
    sub = parser.add_subparsers(dest="command", required=True)
    clean = sub.add_parser("clean", help="clean trip CSV files and publish their years")
    clean.add_argument("files", nargs="+")
    clean.add_argument("--zones", required=True)
    clean.add_argument("--out", required=True)
    clean.add_argument("--exact", action="store_true", help="exact percentiles instead of sketches")
    run = sub.add_parser("run", help="run a named job over a folder of staged tables")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--out")
    run.add_argument("--show", type=int, default=20)
    sub.add_parser("jobs", help="list job names")
    args = parser.parse_args(argv)

    if args.command == "jobs":
        from tripworks.runs.catalog import available_jobs

        print("\n".join(sorted(available_jobs())))
        return 0

    from tripworks.session import build_session

    spark = build_session()
    if args.command == "clean":
        from tripworks.plans.cleaning import clean_trips
        from tripworks.sources.published import publish_trips
        from tripworks.sources.trips import input_file_years, read_trip_csv
        from tripworks.sources.zones import read_zone_csv, zone_lookup

        raw = read_trip_csv(spark, args.files)
        zones = zone_lookup(read_zone_csv(spark, args.zones))
        publish_trips(clean_trips(raw, zones, exact=args.exact, config=DEFAULT_CONFIG), args.out,
                      input_file_years(raw))
        return 0

    from tripworks.runs.catalog import available_jobs

    jobs = available_jobs()
    if args.job not in jobs:
        print(f"unknown job {args.job}; see 'python -m tripworks jobs'", file=sys.stderr)
        return 2
    result = jobs[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
