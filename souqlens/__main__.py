"""Command line: `python -m souqlens <command> ...`.

  generate   --out DIR [--products N --orders N --campaigns N --days N --seed S --format parquet|csv]
  clean      --raw DIR --out DIR      validate and clean a raw folder, write clean tables,
                                      quarantine and the issue log, print counts per table
  dashboard  --raw DIR --out DIR      write the dashboard's sales, inventory and products CSVs

The session comes from `spark-submit` settings; `--master` overrides it for local runs.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession


def _session(master: str | None) -> SparkSession:
    from souqlens.session import RECOMMENDED_CONF

    builder = SparkSession.builder.appName("souqlens")
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="souqlens")
    parser.add_argument("--master", default=None)
    sub = parser.add_subparsers(dest="command", required=True)
    gen = sub.add_parser("generate")
    gen.add_argument("--out", required=True)
    gen.add_argument("--products", type=int, default=300)
    gen.add_argument("--orders", type=int, default=30000)
    gen.add_argument("--campaigns", type=int, default=10)
    gen.add_argument("--days", type=int, default=30)
    gen.add_argument("--seed", type=int, default=42)
    gen.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    for name in ("clean", "dashboard"):
        cmd = sub.add_parser(name)
        cmd.add_argument("--raw", required=True)
        cmd.add_argument("--out", required=True)
    report = sub.add_parser("report")
    report.add_argument("--data", required=True)
    for choice in ("start-date", "end-date", "store-name", "category", "channel"):
        report.add_argument(f"--{choice}", default=None)
    args = parser.parse_args(argv)
    spark = _session(args.master)

    if args.command == "generate":
        from souqlens.plans.generation_jobs import build_raw_dataset, write_raw_dataset

        tables = build_raw_dataset(spark, args.products, args.orders, args.campaigns, args.days, args.seed)
        for name, path in write_raw_dataset(tables, args.out, args.format).items():
            print(f"{name}\t{path}")
    elif args.command == "clean":
        from souqlens.plans.pipeline_jobs import clean_raw_dataset

        clean_raw_dataset(spark, args.raw, args.out).show(truncate=False)
    elif args.command == "dashboard":
        from souqlens.plans.pipeline_jobs import write_dashboard_tables

        for name, path in write_dashboard_tables(spark, args.raw, args.out).items():
            print(f"{name}\t{path}")
    elif args.command == "report":
        from souqlens.operators.dashboard import SalesFilter
        from souqlens.plans.pipeline_jobs import report_from_files

        flt = SalesFilter(args.start_date, args.end_date, args.store_name, args.category, args.channel)
        found = report_from_files(spark, args.data, flt)
        found.figures.orderBy("result", "label").show(1000, truncate=False)
        found.inventory_preview.show(30)
        found.catalog_preview.show(50)
        for result, columns in found.left_out.items():
            print(f"{result} is left out: no column {', '.join(columns)}")


if __name__ == "__main__":
    main()
