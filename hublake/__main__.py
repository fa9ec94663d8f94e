"""Command line: ``python -m hublake <command> ...`` (also usable with spark-submit).

Commands:

* ``load --landing DIR --warehouse DIR --dims DIR``: load every new landing
  CSV file once into the warehouse; ``--dims`` holds carrier_dim and
  warehouse_dim as Parquet.
* ``stream --landing DIR --warehouse DIR --dims DIR --checkpoint DIR``: the
  same as a stream over the landing folder (drains what is there, then stops
  unless ``--continuous``).
* ``report NAME --warehouse DIR --dims DIR``: print a report over the
  committed warehouse.
* ``generate-feed --dims DIR --out DIR [--days N --lines N]``: write a
  synthetic daily feed as one CSV per day.
"""

from __future__ import annotations

import argparse
import datetime as dt
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hublake.operators import synthetic
from hublake.operators.files import is_shipment_file
from hublake.plans.feed import write_feed_csv
from hublake.plans.load import load_shipments
from hublake.plans.reports import run_reports
from hublake.plans.warehouse import Warehouse
from hublake.session import build_session
from hublake.sources.landing_csv import landing_from_csv_folder
from hublake.streaming import ingest


def _warehouse(spark, args) -> Warehouse:
    dims = args.dims.rstrip("/")
    return Warehouse(spark, args.warehouse, base=None,
                     carrier_dim_path=f"{dims}/carrier_dim",
                     warehouse_dim_path=f"{dims}/warehouse_dim")


def print_rows(df: DataFrame) -> None:
    """Print every row, fetched a partition at a time."""
    for row in chain([df.columns], df.toLocalIterator()):
        print("|" + "|".join(f"{value} " for value in row) + "|")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="hublake")
    parser.add_argument("--master", default=None, help="Spark master (default: spark-submit's)")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("load")
    p.add_argument("--landing", required=True)
    p.add_argument("--warehouse", required=True)
    p.add_argument("--dims", required=True)
    p = sub.add_parser("stream")
    p.add_argument("--landing", required=True)
    p.add_argument("--warehouse", required=True)
    p.add_argument("--dims", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--continuous", action="store_true")
    p = sub.add_parser("report")
    p.add_argument("name")
    p.add_argument("--warehouse", required=True)
    p.add_argument("--dims", required=True)
    p = sub.add_parser("generate-feed")
    p.add_argument("--dims", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--days", type=int, default=15)
    p.add_argument("--lines", type=int, default=1000)
    args = parser.parse_args(argv)

    spark = build_session(args.master) if args.master else build_session()
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    if args.command == "load":
        warehouse = _warehouse(spark, args)
        landing = landing_from_csv_folder(spark, args.landing, is_shipment_file(F.col("file_name")),
                                          loaded=warehouse.ledger())
        result = load_shipments(landing, warehouse, now)
        print_rows(result.summary)
        print_rows(result.rejected_files)
    elif args.command == "stream":
        query = ingest.start_folder_ingest_stream(
            spark, args.landing, _warehouse(spark, args), args.checkpoint,
            available_now=not args.continuous)
        query.awaitTermination()
    elif args.command == "report":
        print_rows(run_reports(_warehouse(spark, args))[args.name])
    elif args.command == "generate-feed":
        dims = args.dims.rstrip("/")
        feed = synthetic.generate_shipment_feed(
            spark, spark.read.parquet(f"{dims}/warehouse_dim"),
            spark.read.parquet(f"{dims}/carrier_dim"), days=args.days,
            lines_per_day=args.lines)
        print_rows(write_feed_csv(feed, args.out))


if __name__ == "__main__":
    main()
