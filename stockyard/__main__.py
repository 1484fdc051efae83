"""Command line: run the daily refresh for one logical date, or publish a whole folder.

    spark-submit -m stockyard refresh --tables DELIVERIES --warehouse ROOT --date 2026-01-01
    spark-submit -m stockyard publish --tables DELIVERIES --warehouse ROOT

``refresh`` (also used for backfills) loads the date's deliveries of every
feed and its market run, rebuilds the cleaned and published tables, runs the
quality gate and exits non-zero when the gate fails. ``publish`` loads every
delivery in the folder and rebuilds, without the gate. With ``--files`` the
folder holds the CSV and JSON files as received (see ``FileInputs``) instead
of Parquet tables.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from stockyard.operators.quality import QualityGateFailed
from stockyard.plans.inputs import FileInputs, Inputs
from stockyard.plans.published import build_warehouse
from stockyard.plans.refresh import medallion_refresh
from stockyard.plans.warehouse import Warehouse
from stockyard.session import configure


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="stockyard")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="land one logical date, rebuild, gate, audit")
    refresh.add_argument("--tables", required=True, help="folder of delivered tables")
    refresh.add_argument("--warehouse", required=True, help="warehouse root (a shared path)")
    refresh.add_argument("--date", required=True, help="logical date, yyyy-MM-dd")
    refresh.add_argument("--without-market", action="store_true", help="skip the market side feed")
    publish = sub.add_parser("publish", help="land every delivery in the folder and rebuild")
    publish.add_argument("--tables", required=True)
    publish.add_argument("--warehouse", required=True)
    for command in (refresh, publish):
        command.add_argument("--files", action="store_true", help="the folder holds CSV and JSON files")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"stockyard-{args.command}").getOrCreate()
    source = FileInputs if args.files else Inputs
    if args.command == "publish":
        build_warehouse(source(configure(spark), args.tables), args.warehouse)
        return 0
    inputs = source(configure(spark), args.tables, with_market=not args.without_market)
    try:
        result = medallion_refresh(inputs, Warehouse(spark, args.warehouse), args.date)
    except QualityGateFailed as failed:
        print(failed, file=sys.stderr)
        return 2
    print(f"run {result.run_id} for {result.logical_date}: all checks passed")
    return 0


if __name__ == "__main__":
    sys.exit(main())
