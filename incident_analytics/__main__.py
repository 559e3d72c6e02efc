"""Command line: export the feeds, run a report, or run SQL on the published table.

    python -m incident_analytics export --input /data/downloads [--out PATH] [--format parquet|json]
    python -m incident_analytics kpi --input /data/published --kind count [--by districtName] [--order desc] [--limit 20]
    python -m incident_analytics query --input /data/published "SELECT * FROM data LIMIT 10;"

``export`` reads the monthly CSV files under ``--input`` (``<input>/<folder>/*-street.csv``
and ``*-outcomes.csv``) and writes the published table (default ``<input>-published``).
``kpi`` and ``query`` read a published table. Results are printed in full.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from incident_analytics.operators import metrics
from incident_analytics.plans import export, reports, sql
from incident_analytics.sources import tables


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="python -m incident_analytics")
    sub = p.add_subparsers(dest="command", required=True)

    e = sub.add_parser("export", help="build the published table from monthly CSV files")
    e.add_argument("--input", required=True, help="download root holding <folder>/<YYYY-MM>-<district>-street.csv files")
    e.add_argument("--out", help="output folder (default: <input>-published)")
    e.add_argument("--format", choices=tables.FORMATS, default="parquet")
    e.add_argument("--latest", action="store_true", help="keep only each crime's latest outcome")

    k = sub.add_parser("kpi", help="count or percent over grouping columns of the published table")
    k.add_argument("--input", required=True, help="published table folder")
    k.add_argument("--format", choices=tables.FORMATS, default="parquet")
    k.add_argument("--kind", choices=metrics.KINDS, required=True)
    k.add_argument("--by", default="", help="comma-separated grouping columns (none: the whole table)")
    k.add_argument("--order", choices=metrics.ORDERS, default="desc")
    k.add_argument("--limit", type=int, default=metrics.DEFAULT_LIMIT)

    q = sub.add_parser("query", help="run SQL against the published table registered as `data`")
    q.add_argument("--input", required=True, help="published table folder")
    q.add_argument("--format", choices=tables.FORMATS, default="parquet")
    q.add_argument("statements", nargs="+", help="one or more SQL statements; the last result is printed")
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"incident-analytics-{args.command}").getOrCreate()
    if args.command == "export":
        published = export.export_csv_feeds(
            spark, args.input, out=args.out, format=args.format, keep="latest" if args.latest else "all"
        )
        print(f"published {published.count()} rows at {args.out or args.input.rstrip('/') + '-published'}")
        return 0
    if args.command == "kpi":
        by = [c for c in args.by.split(",") if c]
        df = reports.run_report(spark, args.input, args.kind, by, args.order, args.limit, args.format)
        df.show(args.limit, truncate=False)
        return 0
    sql.register(tables.read_table(spark, args.input, format=args.format))
    result = sql.run(spark, args.statements)
    print("\t".join(result.columns))
    for row in result.toLocalIterator():  # a partition at a time, however many rows there are
        print("\t".join("NULL" if v is None else str(v) for v in row))
    return 0


if __name__ == "__main__":
    sys.exit(main())
