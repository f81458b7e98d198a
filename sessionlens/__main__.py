"""Command-line entry points: ``python -m sessionlens <job> --output <root> [inputs]``.

Jobs:
  flatten-collections  --lines <path>                 step one for the collections feed
  flatten-predictions  --lines <path>                 step one for the predictions feed
  export-by-profile    --events <path> --predictions <path> [--full-refresh]
  session-metrics      --events <path> --predictions <path>
  quality-checks       --events <path> --predictions <path>
  run                  --collection-lines <path> --prediction-lines <path> [--resume]

A lines path ending in ``.parquet`` is a lines table; any other path is a folder of JSON
Lines files.  A flat feed path ending in ``.parquet`` is read as Parquet, else as JSON Lines.
The Spark session comes from spark-submit; ``spark.checkpoint.dir`` should name a folder all
executors share.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from sessionlens.columns import COLLECTIONS_FEED, PREDICTIONS_FEED
from sessionlens.plans import steps
from sessionlens.sources.flat import read_events, read_predictions
from sessionlens.sources.raw import read_jsonl_folder


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """A raw feed as a lines table, from Parquet or from a folder of ``.jsonl`` files."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    return read_jsonl_folder(spark, path)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="sessionlens")
    parser.add_argument("job", choices=[
        "flatten-collections", "flatten-predictions", "export-by-profile",
        "session-metrics", "quality-checks", "run",
    ])
    parser.add_argument("--output", required=True)
    parser.add_argument("--lines")
    parser.add_argument("--events")
    parser.add_argument("--predictions")
    parser.add_argument("--collection-lines")
    parser.add_argument("--prediction-lines")
    parser.add_argument("--full-refresh", action="store_true")
    parser.add_argument("--resume", action="store_true")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"sessionlens-{args.job}").getOrCreate()
    if args.job == "flatten-collections":
        steps.flatten_job(spark, read_lines(spark, args.lines), COLLECTIONS_FEED, args.output)
    elif args.job == "flatten-predictions":
        steps.flatten_job(spark, read_lines(spark, args.lines), PREDICTIONS_FEED, args.output)
    elif args.job == "run":
        steps.end_to_end_run(
            spark,
            read_lines(spark, args.collection_lines),
            read_lines(spark, args.prediction_lines),
            args.output,
            resume=args.resume,
        )
    else:
        events, predictions = read_events(spark, args.events), read_predictions(spark, args.predictions)
        if args.job == "export-by-profile":
            steps.profile_partition_export(spark, events, predictions, args.output, full_refresh=args.full_refresh)
        elif args.job == "session-metrics":
            steps.session_metrics_job(spark, events, predictions, args.output)
        else:
            steps.quality_checks_job(spark, events, predictions, args.output)


if __name__ == "__main__":
    main()
