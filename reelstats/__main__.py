"""Command line: run one job over a data folder.

    python -m reelstats monthly --data /path/to/tables --out /path/to/serving/monthly
    python -m reelstats popular --data DIR --out DIR --window-days 30 --min-votes 100 --min-average 4.0
    python -m reelstats stream-feeds --votes DIR --titles DIR --out DIR [--every "10 seconds"]

``--master`` defaults to the session's own (``spark-submit`` sets it); pass
``local[8]`` to run on one machine.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from reelstats import schemas
from reelstats.plans import jobs, published


def _session(master: str | None, ui: bool) -> SparkSession:
    builder = (
        SparkSession.builder.appName("reelstats")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.ui.enabled", "true" if ui else "false")
        .config("spark.sql.streaming.stateStore.providerClass",  # stream state on disk, not in executor memory
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="reelstats")
    parser.add_argument("job", choices=[
        "monthly", "popular", "touched", "touched-popular", "dedup", "lines", "ingest", "export", "bulk-load",
        "serving-upsert", "serving-merge", "serving-daily", "rating-model", "stream-feeds",
    ])
    parser.add_argument("--data", help="folder holding <table>.parquet files (for bulk-load: the CSV folder)")
    parser.add_argument("--out", required=True)
    parser.add_argument("--master")
    parser.add_argument("--ui", action="store_true", help="start Spark's web UI (off by default)")
    parser.add_argument("--window-days", type=int, default=30)
    parser.add_argument("--min-votes", type=int, default=100)
    parser.add_argument("--min-average", type=float, default=4.0)
    parser.add_argument("--votes", help="folder where raw vote-line files arrive (stream-feeds)")
    parser.add_argument("--titles", help="folder where raw catalogue-line files arrive (stream-feeds)")
    parser.add_argument("--every", help="processing-time trigger for stream-feeds; drains and stops when unset")
    parser.add_argument("--landing", help="de-duplicated vote table written by the dedup job (monthly, popular)")
    args = parser.parse_args(argv)
    spark = _session(args.master, args.ui)
    d, out = args.data, args.out
    if args.job == "monthly":
        jobs.monthly_ratings_job(spark, d, out, landing=args.landing)
    elif args.job == "popular":
        jobs.popular_movies_job(spark, d, out, args.window_days, args.min_votes, args.min_average, landing=args.landing)
    elif args.job == "touched":
        jobs.touched_months_job(spark, d, out)
    elif args.job == "touched-popular":
        jobs.touched_popular_job(spark, d, out, args.window_days, args.min_votes, args.min_average)
    elif args.job == "bulk-load":
        jobs.bulk_load_job(spark, d, out)
    elif args.job == "rating-model":
        jobs.rating_model_job(spark, d, out)
    elif args.job == "dedup":
        jobs.dedup_votes_job(spark, d, out)
    elif args.job == "lines":
        jobs.lines_job(spark, d, out, args.window_days, args.min_votes, args.min_average)
    elif args.job == "ingest":
        jobs.ingest_job(spark, d, out)
    elif args.job == "export":
        jobs.export_job(spark, d, out)
    elif args.job == "serving-upsert":
        jobs.serving_upsert_job(spark, d, out)
    elif args.job == "serving-merge":
        jobs.serving_merge_job(spark, d, out)
    elif args.job == "serving-daily":
        published.serving_daily_upsert(spark, d, out)
    elif args.job == "stream-feeds":
        from reelstats.streaming import end_to_end
        from reelstats.streaming.common import file_stream

        votes = file_stream(spark, args.votes, schemas.VOTE_LINES)
        titles = file_stream(spark, args.titles, schemas.TITLE_LINES)
        layout = end_to_end.FeedLayout(out)
        if args.every:
            queries = end_to_end.start(votes, titles, layout, trigger={"processingTime": args.every},
                                       window_days=args.window_days, min_votes=args.min_votes,
                                       min_average=args.min_average)
            spark.streams.awaitAnyTermination()
            for q in queries:
                q.stop()
        else:
            end_to_end.run_once(votes, titles, layout, window_days=args.window_days, min_votes=args.min_votes,
                                min_average=args.min_average)


if __name__ == "__main__":
    main()
