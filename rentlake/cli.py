"""Command line for scheduled runs.

    python -m rentlake day 20220301 --raw <extracts> --lake <root>
    python -m rentlake backfill --raw <extracts> --lake <root> [--until DAY]
    python -m rentlake gold --lake <root>
    python -m rentlake sql "SELECT count(*) FROM locacao" --lake <root>
    python -m rentlake register --lake <root> [--database rental_lake]
    python -m rentlake stream --lake <root> --checkpoint <dir> \
        --kafka-servers host:9092 --topic contratos

The session comes from ``spark-submit``; ``spark.checkpoint.dir`` should name
a shared folder. The day is always an argument, so any day can be rerun. With
``--landed``, <extracts> is the raw area that the landing jobs write.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="rentlake")
    sub = p.add_subparsers(dest="command", required=True)
    day = sub.add_parser("day", help="bronze, silver and gold for one ingest day")
    day.add_argument("day")
    back = sub.add_parser("backfill", help="bronze and silver for every day, then gold")
    back.add_argument("--until", default=None)
    back.add_argument("--chunk-days", type=int, default=31)
    sub.add_parser("gold", help="recompute the gold reports from silver")
    query = sub.add_parser("sql", help="run SQL over the silver tables")
    query.add_argument("text")
    reg = sub.add_parser("register", help="register silver and gold as external tables")
    reg.add_argument("--database", default="rental_lake")
    st = sub.add_parser("stream", help="run the contract stream fan-out")
    st.add_argument("--checkpoint", required=True)
    st.add_argument("--kafka-servers", required=True)
    st.add_argument("--topic", required=True)
    st.add_argument("--trigger", default="10 minutes")
    st.add_argument("--max-offsets", default=None)
    for s in (day, back):
        s.add_argument("--raw", required=True, help="folder of raw extract tables")
        s.add_argument("--raw-template", default="{root}/{name}.parquet")
        s.add_argument("--landed", action="store_true", help="the folder is what the landing jobs wrote")
    for s in (day, back, sub.choices["gold"], query, reg, st):
        s.add_argument("--lake", required=True, help="lake root folder")
    return p


def main(argv: list[str] | None = None) -> None:
    from rentlake.plans import catalog
    from rentlake.plans.lake import Lake, backfill, run_day, run_gold
    from rentlake.plans.runs import lake_tables, silver_views
    from rentlake.sources.messages import read_messages
    from rentlake.sources.tables import LandedTables, RawTables
    from rentlake.streaming.ingest import start_ingest

    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"rentlake-{args.command}").getOrCreate()
    lake = Lake(args.lake)
    if args.command in ("day", "backfill"):
        raw = LandedTables(spark, args.raw) if args.landed else RawTables(spark, args.raw, args.raw_template)
    if args.command == "day":
        run_day(spark, raw, lake, args.day).show()
    elif args.command == "backfill":
        backfill(spark, raw, lake, until=args.until, chunk_days=args.chunk_days)
        run_gold(spark, lake)
    elif args.command == "gold":
        run_gold(spark, lake)
    elif args.command == "sql":
        silver_views(spark, lake)
        catalog.run_sql(spark, args.text).show(truncate=False)
    elif args.command == "register":
        catalog.register_tables(spark, args.database, lake_tables(lake))
    elif args.command == "stream":
        options = {"kafka.bootstrap.servers": args.kafka_servers, "subscribe": args.topic}
        if args.max_offsets:
            options["maxOffsetsPerTrigger"] = args.max_offsets
        messages = read_messages(spark, format="kafka", options=options)
        start_ingest(messages, lake.root, args.checkpoint,
                     processing_time=args.trigger).awaitTermination()
