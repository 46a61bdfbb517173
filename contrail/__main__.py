"""Command line: rebuild chosen layers of a profile from an input folder or a raw CSV file.

    python -m contrail refresh --input /data/flights [--profile curated|direct] [bronze] [silver] [gold]
    python -m contrail refresh --csv /data/flights.csv ...

Layers default to all three and always run in bronze, silver, gold order; an unknown
layer name is rejected before anything runs. Prints each finished layer with its rows.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from contrail.plans import jobs, layers
from contrail.schema import PROFILES
from contrail.sources import tables


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="contrail")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="rebuild layers in bronze, silver, gold order")
    source = refresh.add_mutually_exclusive_group(required=True)
    source.add_argument("--input", help="folder holding flights.parquet")
    source.add_argument("--csv", help="raw CSV file whose header names the columns")
    refresh.add_argument("--profile", choices=sorted(PROFILES), default="curated")
    refresh.add_argument("--min-rows", type=int, default=10, help="minimum flights per route in gold")
    refresh.add_argument("layers", nargs="*", help="bronze, silver and/or gold (default: all)")
    args = parser.parse_args(argv)

    chosen = layers.validate_layers(args.layers or None)
    spark = SparkSession.builder.appName("contrail-refresh").getOrCreate()
    profile = PROFILES[args.profile]
    if args.csv:
        report = jobs.refresh_from_csv(spark, args.csv, profile, chosen, args.min_rows)
    else:
        report = layers.refresh(spark, tables.flights(spark, args.input), profile, chosen, min_rows=args.min_rows)
    for layer, rows in report.finished:
        print(f"{profile.name} {layer}: {rows} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
