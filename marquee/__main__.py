"""Command line: run the ETL, rebuild or refresh the warehouse, or run one query.

    python -m marquee etl --tables DIR --warehouse DIR
    python -m marquee rebuild --tables DIR --warehouse DIR
    python -m marquee refresh --tables DIR --warehouse DIR
    python -m marquee query NAME --tables DIR [--out PATH] [--param key=value ...]

Spark settings come from ``spark-submit`` or the environment as usual; the checkpoint folder
(``spark.checkpoint.dir``) should name shared storage.
"""

from __future__ import annotations

import argparse
import ast

from marquee import catalog
from marquee.session import build_session


def _value(text: str):
    try:
        return ast.literal_eval(text)
    except (ValueError, SyntaxError):
        return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="marquee")
    sub = parser.add_subparsers(dest="command", required=True)
    for command in ("etl", "rebuild", "refresh"):
        p = sub.add_parser(command)
        p.add_argument("--tables", required=True, help="folder of input tables")
        p.add_argument("--warehouse", required=True, help="warehouse root folder")
    q = sub.add_parser("query")
    q.add_argument("name", choices=sorted(catalog.jobs()))
    q.add_argument("--tables", required=True)
    q.add_argument("--out", help="write the result as Parquet here instead of printing it")
    q.add_argument("--param", action="append", default=[], help="key=value, value as a Python literal")
    args = parser.parse_args(argv)

    spark = build_session(app_name=f"marquee-{args.command}")
    if args.command == "query":
        params = dict(p.split("=", 1) for p in args.param)
        df = catalog.run(spark, args.name, args.tables, **{k: _value(v) for k, v in params.items()})
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(50, truncate=False)
        return
    name = {"etl": "run_etl", "rebuild": "rebuild_warehouse", "refresh": "incremental_refresh"}[args.command]
    fact = catalog.run(spark, name, args.tables, warehouse_dir=args.warehouse)
    print(f"fact_movie rows: {fact.count()}")


if __name__ == "__main__":
    main()
