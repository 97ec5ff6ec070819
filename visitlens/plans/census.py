"""Census preparation jobs: validate, fit on train, transform, write, sample and export.

Each public function takes ``(spark, root)`` (the folder holding
``census_records.parquet``) plus keyword parameters and returns a DataFrame.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import census as C
from ..session import work_path
from ..sources.tables import Tables


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).census_records


def census_clean_records(spark: SparkSession, root: str) -> DataFrame:
    return C.clean_records(_raw(spark, root))


def census_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return C.quarantine(_raw(spark, root))


def _valid_train(spark: SparkSession, root: str) -> DataFrame:
    return C.valid_records(_raw(spark, root)).where(F.col("split") == "train")


def census_ranges(spark: SparkSession, root: str) -> DataFrame:
    return C.fit_ranges(_valid_train(spark, root))


def census_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    return C.fit_vocabulary(_valid_train(spark, root))


def census_scaled(spark: SparkSession, root: str) -> DataFrame:
    raw = _raw(spark, root)
    fitted = C.FittedTransform.fit(raw)
    valid = C.valid_records(raw)
    return valid.select("record_id", "split", *fitted.scaled(valid))


def census_scale_optional(spark: SparkSession, root: str) -> DataFrame:
    raw = _raw(spark, root)
    fitted = C.FittedTransform.fit(raw)
    lo, hi = fitted.ranges["capital_loss"]
    return C.valid_records(raw).select(
        "record_id", "split",
        F.col("capital_loss").alias("capital_loss_filled"),
        C.scale(F.col("capital_loss"), lo, hi).alias("capital_loss_scaled"),
    )


def census_scaled_own_range(spark: SparkSession, root: str) -> DataFrame:
    return C.scaled_own_range(C.valid_records(_raw(spark, root)))


def census_encoded(spark: SparkSession, root: str) -> DataFrame:
    raw = _raw(spark, root)
    fitted = C.FittedTransform.fit(raw)
    return fitted.encode(C.valid_records(raw)).select("record_id", "split", *C.CATEGORIES)


def census_label_one_hot(spark: SparkSession, root: str) -> DataFrame:
    valid = C.valid_records(_raw(spark, root))
    idx = C.label_index(F.col("label"))
    return valid.select("record_id", "split", idx.alias("label_index"), C.one_hot(idx).alias("label"))


def census_feature_schema(spark: SparkSession, root: str) -> DataFrame:
    return C.FittedTransform.fit(_raw(spark, root)).describe()


# --- the preparation job ------------------------------------------------------

def prepare(spark: SparkSession, raw: DataFrame, out: str) -> DataFrame:
    """Quarantine, fit on train, transform both splits, write them by split and save the state.

    Layout below ``out``: ``quarantine/``, ``prepared/split=<name>/`` and
    ``transform/`` (ranges, vocabularies and the prepared-row schema).
    """
    C.quarantine(raw).write.mode("overwrite").parquet(f"{out}/quarantine")
    fitted = C.FittedTransform.fit(raw)
    fitted.save(f"{out}/transform")
    fitted.transform(raw).write.mode("overwrite").partitionBy("split").parquet(f"{out}/prepared")
    return read_prepared(spark, out)


def read_prepared(spark: SparkSession, out: str, split: str | None = None) -> DataFrame:
    """Prepared rows under the saved schema, optionally of one split."""
    schema = C.FittedTransform.load_schema(spark, f"{out}/transform")
    df = spark.read.schema(schema).parquet(f"{out}/prepared").select(*schema.fieldNames())
    if split is not None:
        df = df.where(F.col("split") == C.resolve_split(split))
    return df


def prepare_census_features(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or work_path(spark, "prepare_census_features")
    return prepare(spark, _raw(spark, root), out)


def census_transform_reload(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Fit and save in one step, then load the saved state (no refit) and transform the test split."""
    out = out or work_path(spark, "census_transform_reload")
    C.FittedTransform.fit(_raw(spark, root)).save(f"{out}/transform")
    reloaded = C.FittedTransform.load(spark, f"{out}/transform")
    return reloaded.transform(_raw(spark, root).where(F.col("split") == "test"))


def _prepared_split(spark: SparkSession, root: str, split: str) -> DataFrame:
    split = C.resolve_split(split)
    fitted = C.FittedTransform.fit(_raw(spark, root))
    return fitted.transform(_raw(spark, root).where(F.col("split") == split))


def census_sample_n(spark: SparkSession, root: str, split: str = "train", n: int = 3, seed: int = 42) -> DataFrame:
    return C.sample_n(_prepared_split(spark, root, split), n, seed=seed)


def census_sample_fraction(spark: SparkSession, root: str, split: str = "train", p: float = 0.1,
                           seed: int = 42) -> DataFrame:
    return C.sample_fraction(_prepared_split(spark, root, split), p, seed=seed)


def census_split_fraction(spark: SparkSession, root: str, split: str = "train", p: float = 0.1,
                          seed: int = 42) -> DataFrame:
    return C.split_fraction(_prepared_split(spark, root, split), p, seed=seed)


# --- CSV export ---------------------------------------------------------------

def export_csv(prepared: DataFrame, path: str) -> None:
    """Write prepared rows as headed CSV: numerics, categories, then label element 0."""
    C.flatten_for_export(prepared).write.mode("overwrite").option("header", "true").csv(path)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(C.EXPORT_SCHEMA).option("header", "true").option("mode", "FAILFAST").csv(path)


def census_features_export(spark: SparkSession, root: str, split: str = "train", out: str | None = None) -> DataFrame:
    out = out or work_path(spark, "census_features_export")
    export_csv(_prepared_split(spark, root, split), out)
    return read_export(spark, out)


def sample_export_args(argv: Sequence[str]) -> argparse.Namespace:
    """Arguments of the sample-export job."""
    parser = argparse.ArgumentParser(prog="census-sample-export",
                                     description="Sample prepared census rows of one split and write CSV.")
    parser.add_argument("--input", required=True, help="folder written by the preparation job")
    parser.add_argument("--output", required=True, help="folder for the CSV files")
    parser.add_argument("--mode", default="train", help="split: train, test or eval")
    parser.add_argument("--size", type=float, default=3,
                        help="<= 0: all rows; between 0 and 1: a fraction; otherwise a number of rows")
    parser.add_argument("--seed", type=int, default=42)
    args = parser.parse_args(list(argv))
    args.mode = C.resolve_split(args.mode)
    return args


def run_sample_export(spark: SparkSession, argv: Sequence[str]) -> DataFrame:
    """Read one prepared split under its saved schema, sample it, write CSV and read it back."""
    args = sample_export_args(argv)
    rows = read_prepared(spark, args.input, args.mode)
    export_csv(C.sample(rows, args.size, seed=args.seed), args.output)
    return read_export(spark, args.output)


def census_sample_export(spark: SparkSession, root: str, mode: str = "train", size: float = 3,
                         out: str | None = None) -> DataFrame:
    out = out or work_path(spark, "census_sample_export")
    prepare(spark, _raw(spark, root), f"{out}/prepared_job")
    return run_sample_export(
        spark, ["--input", f"{out}/prepared_job", "--output", f"{out}/csv", "--mode", mode, "--size", str(size)]
    )


def main(argv: Sequence[str] | None = None) -> None:
    """``prepare --tables DIR --output DIR`` prepares the records; ``sample ...`` takes a sample of them as CSV."""
    import sys

    from ..session import build_session

    command, *rest = (sys.argv[1:] if argv is None else argv) or [""]
    if command == "sample":
        sample_export_args(rest)  # reject wrong arguments before a session starts
        run_sample_export(build_session(app_name="census-sample-export"), rest)
        return
    parser = argparse.ArgumentParser(prog="census", description="Prepare census records, or sample prepared ones.")
    parser.add_argument("command", choices=["prepare", "sample"])
    parser.add_argument("--tables", required=True, help="folder holding census_records.parquet")
    parser.add_argument("--output", required=True, help="folder for the prepared rows and the fitted state")
    args = parser.parse_args([command, *rest])
    spark = build_session(app_name="census-prepare")
    prepare(spark, _raw(spark, args.tables), args.output)


if __name__ == "__main__":
    main()
