"""Command-line job: write the weekly, hourly and gender-age comparison reports.

    python -m visitlens.plans.report_job --tables <folder> --output <folder> \
        [--start 2024-01-01] [--end 2025-12-31] \
        [--baseline fc_base_2024w40] [--evaluated fc_transfer_2025w17]

The three reports share one plan per call: the comparison cells are
checkpointed once and reduced three ways.
"""

from __future__ import annotations

import argparse
import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import reports
from ..sources.tables import Tables
from . import traffic as T


def parse_args(argv: Sequence[str]) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="evaluation-report", description=__doc__.split("\n")[0])
    p.add_argument("--tables", required=True, help="folder with the Parquet tables")
    p.add_argument("--output", required=True, help="folder for weekly/, hourly/ and shares/")
    p.add_argument("--start", default=T.START)
    p.add_argument("--end", default=T.END)
    p.add_argument("--baseline", default=T.BASELINE_MODEL)
    p.add_argument("--evaluated", default=T.EVALUATED_MODEL)
    args = p.parse_args(list(argv))
    start, end = dt.date.fromisoformat(args.start), dt.date.fromisoformat(args.end)
    if start > end:
        p.error(f"start {args.start} is after end {args.end}")
    return args


def check_models(t: Tables, models: Sequence[str]) -> None:
    """Reject model names without any predictions row (one small filtered scan)."""
    present = {r[0] for r in t.predictions.where(F.col("model_name").isin(list(models)))
               .select("model_name").distinct().collect()}
    missing = [m for m in models if m not in present]
    if missing:
        raise ValueError(f"no predictions for model(s): {', '.join(missing)}")


def run(spark: SparkSession, argv: Sequence[str]) -> DataFrame:
    """Validate, then write the three report folders; returns the weekly rows as written."""
    args = parse_args(argv)
    t = Tables(spark, args.tables)
    check_models(t, [args.baseline, args.evaluated])
    cells = T.comparison_cells(spark, t, args.start, args.end, args.baseline, args.evaluated).checkpoint(eager=True)
    out = args.output.rstrip("/")
    reports.weekly_model_comparison(cells).write.mode("overwrite").parquet(f"{out}/weekly")
    cells.select(*reports.COMPARISON_COLUMNS).write.mode("overwrite").parquet(f"{out}/hourly")
    reports.forecast_distribution(cells).write.mode("overwrite").parquet(f"{out}/shares")
    return spark.read.parquet(f"{out}/weekly").orderBy("year_week")


def evaluation_report_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The job with its default arguments over the tables in ``root``."""
    from ..session import work_path

    return run(spark, ["--tables", root, "--output", out or work_path(spark, "evaluation_report")])


def main(argv: Sequence[str] | None = None) -> None:
    import sys

    from ..session import build_session

    spark = build_session(app_name="evaluation-report")
    run(spark, sys.argv[1:] if argv is None else argv).show(truncate=False)


if __name__ == "__main__":
    main()
