"""Jobs that write files: chunked extracts, CSV snapshots, the report job, and forecast adaptation."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, data_root, duck
from visitlens.operators import grid
from visitlens.plans import report_job, traffic, traffic_sql
from visitlens.plans import seasonal as P
from visitlens.sources.snapshot import read_snapshot, write_snapshot


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_chunked_extract_writes_one_folder_per_chunk(spark, sf, tmp_path):
    root = data_root(sf)
    out = str(tmp_path / "chunks")
    df = traffic.hourly_extract_chunks(spark, root, out=out)
    assert_same_rows(df, duck(root), traffic_sql.HOURLY_EXTRACT_CHUNKS_SQL)
    folders = sorted(p for p in os.listdir(out) if p.startswith("chunk="))
    assert folders == [f"chunk={i}" for i in range(8)]


def test_chunked_extract_rejects_reversed_dates(spark):
    with pytest.raises(ValueError):
        traffic.hourly_extract_chunks(spark, data_root("sf0.01"), start="2025-04-16", end="2025-04-01")


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_chunk_cap(spark, sf):
    root = data_root(sf)
    assert_same_rows(traffic.chunk_capped_extract(spark, root), duck(root), traffic_sql.CHUNK_CAPPED_EXTRACT_SQL)
    small = traffic.chunk_capped_extract(spark, root, n=7).groupBy("chunk").count().collect()
    assert all(r["count"] <= 7 for r in small)


def test_snapshot_keeps_nulls_empty_text_and_quotes(spark, tmp_path):
    # made-up rows with awkward text for the round trip
    rows = [
        (1, "plain", dt.date(2025, 1, 2)),
        (2, None, dt.date(2025, 1, 3)),
        (3, "", None),
        (4, 'comma, "quote"\tand tab', dt.date(2025, 1, 4)),
        (5, "  Zentralhalle – Übergang  ", dt.date(2025, 1, 5)),
        (6, "two\nlines", dt.date(2025, 1, 6)),
        (7, "\\N", dt.date(2025, 1, 7)),
        (8, "\\\\N \\", None),
    ]
    df = spark.createDataFrame(rows, "id long, text string, d date")
    path = str(tmp_path / "snap")
    write_snapshot(df, path)
    back = read_snapshot(spark, path, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_snapshot_of_repeated_text_is_small(spark, tmp_path):
    df = spark.range(20_000).selectExpr("id", "'young_adults' AS bucket", "'female_15' AS gender_age").repartition(2)
    path = str(tmp_path / "snap")
    write_snapshot(df, path)
    text = df.selectExpr("sum(length(concat_ws(',', id, bucket, gender_age)) + 1)").first()[0]
    assert sum(os.path.getsize(os.path.join(path, f)) for f in os.listdir(path)) < text / 4
    assert sorted(read_snapshot(spark, path, df.schema).collect()) == sorted(df.collect())


def test_snapshot_roundtrip_of_hourly_actuals(spark):
    root = data_root("odd")
    assert_same_rows(traffic.snapshot_roundtrip(spark, root), duck(root), traffic_sql.HOURLY_ACTUALS_SQL)


def test_report_job_writes_three_folders(spark, tmp_path):
    root = data_root("sf0.01")
    out = str(tmp_path / "reports")
    weekly = report_job.run(spark, ["--tables", root, "--output", out])
    assert_same_rows(weekly, duck(root), traffic_sql.WEEKLY_MODEL_COMPARISON_SQL, ordered=True)
    for sub in ("weekly", "hourly", "shares"):
        assert os.path.isdir(os.path.join(out, sub))
    shares = spark.read.parquet(os.path.join(out, "shares"))
    assert shares.agg(F.sum("pct_tracking")).first()[0] == pytest.approx(100.0)


def test_report_job_rejects_bad_arguments(spark, tmp_path):
    root = data_root("sf0.01")
    out = str(tmp_path / "bad")
    with pytest.raises(ValueError):
        report_job.run(spark, ["--tables", root, "--output", out, "--evaluated", "no_such_model"])
    with pytest.raises(SystemExit):
        report_job.run(spark, ["--tables", root, "--output", out, "--start", "2025-02-01", "--end", "2025-01-01"])
    assert not os.path.exists(out)


def test_adapted_forecast_follows_group_shares(spark):
    root = data_root("sf0.01")
    adapted = P.adapt_forecast(spark, root)
    t = spark.read.parquet(root + "/trackings.parquet")
    from visitlens.operators.traffic import current_counts

    counts = current_counts(t).where(F.col("num_tracking").isNotNull())
    labels = grid.target_group_labels(spark.read.parquet(root + "/target_groups.parquet"))
    rows = (adapted.join(counts, ["calendar_dt", "hour_local", "poi_id", "provider_id", "target_group_id"])
            .join(labels, ["target_group_id"]).where(F.col("gender_age") != "unknown_00"))
    pdf = rows.groupBy("gender_age").agg(
        F.sum("num_tracking").alias("a"), F.sum("base_prediction").alias("b"), F.sum("adapted_prediction").alias("c")
    ).toPandas()
    def share(s):
        return 100 * s / s.sum()

    assert (share(pdf.c) - share(pdf.a)).abs().sum() < (share(pdf.b) - share(pdf.a)).abs().sum()
    weekly = adapted.groupBy(F.date_trunc("week", "calendar_dt").alias("w")).agg(
        F.sum("base_prediction").alias("b"), F.sum("adapted_prediction").alias("c")).toPandas()
    assert weekly["b"].corr(weekly["c"]) >= 0.9
    assert (adapted.where("adapted_prediction < 0").count()) == 0


def test_append_extracts_fills_missing_columns(spark):
    from visitlens.sources.extracts import append_extracts

    a = spark.createDataFrame([(1, "x")], "id long, s string")
    b = spark.createDataFrame([(2, 2.5)], "id long, v double")
    rows = sorted(append_extracts([a, b]).collect(), key=lambda r: r["id"])
    assert [tuple(r) for r in rows] == [(1, "x", None), (2, None, 2.5)]
    with pytest.raises(ValueError):
        append_extracts([])


def test_only_valid_deliveries_reach_the_current_table(spark, tmp_path):
    from visitlens.operators.traffic import current_trackings
    from visitlens.sources.current_table import read_current
    from visitlens.sources.tables import CELL_KEY

    root = data_root("odd")
    failed = traffic.trackings_validation(spark, root, out=str(tmp_path)).select(*CELL_KEY, "num_tracking", "loaded_at")
    t = spark.read.parquet(root + "/trackings.parquet").select(*failed.columns)
    bad = set(failed.collect())
    valid = [row for row in t.collect() if row not in bad]
    assert bad and valid
    want = current_trackings(spark.createDataFrame(valid, t.schema))
    assert sorted(read_current(spark, f"{tmp_path}/current").collect()) == sorted(want.collect())


def test_grid_of_more_target_groups_than_one_list(spark):
    # made-up groups
    groups = spark.range(2500).selectExpr("id as target_group_id", "'female' as desc_gender", "30 as min_age")
    days = spark.sql("select 1L as poi_id, 6L as provider_id, date'2025-01-01' as calendar_dt, "
                     "array(9, 10) as open_hours, 0 as is_special_dt")
    cells = grid.open_cells(grid.with_target_groups(days, groups, 2500))
    assert cells.count() == cells.select("hour_local", "target_group_id").distinct().count() == 5000


@pytest.mark.parametrize("sf", ["odd", "sf0.001"])
def test_grid_free_reports_equal_the_generated_grid(spark, sf):
    from visitlens.operators import reports

    root = data_root(sf)
    hourly = traffic.hourly_actuals(spark, root)  # every open cell, generated
    assert sorted(traffic.weekly_actuals(spark, root).collect()) == sorted(reports.weekly_actuals(hourly).collect())
    brute = reports.distribution(hourly, "gender_age", exclude=("unknown_00",))
    fast = traffic.gender_age_distribution(spark, root)
    assert sorted((r[0], r[1], round(r[2], 9)) for r in fast.collect()) == sorted(
        (r[0], r[1], round(r[2], 9)) for r in brute.collect())


def test_large_chunk_cap_uses_sorted_ranking(spark):
    from visitlens.operators import reports

    root = data_root("sf0.01")
    extract = reports.chunked_extract(traffic.hourly_actuals(spark, root), "2025-04-01", "2025-04-16", 2)
    big = reports.cap_per_chunk(extract, 2500)  # above the window-limit path
    rank = reports.Window.partitionBy("chunk").orderBy(
        "calendar_dt", "hour_local", "poi_id", "provider_id", "target_group_id")
    brute = extract.withColumn("_r", F.row_number().over(rank)).where("_r <= 2500").drop("_r")
    assert sorted(big.collect()) == sorted(brute.collect())
    assert big.count() < extract.count()


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_approximate_reporting_pois_within_error(spark, sf):
    root = data_root(sf)
    est = {r["calendar_dt"]: (r["est_pois"], r["exact_rows"])
           for r in traffic.daily_reporting_pois_approx(spark, root).collect()}
    exact = duck(root).sql(
        "SELECT calendar_dt, count(DISTINCT (poi_id, provider_id)) AS n, count(*) AS rows "
        "FROM trackings GROUP BY 1").fetchall()
    assert len(exact) == len(est)
    for day, n, rows in exact:
        got, got_rows = est[day]
        assert abs(got - n) <= 0.05 * n and got_rows == rows
