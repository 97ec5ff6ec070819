"""Streaming upsert and streaming transform, checked against the batch jobs after a stop and restart."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tests.oracle import data_root
from visitlens.operators import census as C
from visitlens.operators import traffic
from visitlens.sources.current_table import apply_batch, read_current
from visitlens.streaming import calendar
from visitlens.streaming.census import start_transform_stream
from visitlens.streaming.trackings import TRACKINGS_SCHEMA, daily_totals, start_current_table_stream

UTC = dt.timezone.utc


def _deliveries():
    # made-up deliveries: repeats, a later re-delivery, a tie on load time, a NULL count, a very late row
    d1, d2 = dt.date(2025, 3, 1), dt.date(2025, 3, 2)

    def t(day, h):
        return dt.datetime(2025, 3, day, h, tzinfo=UTC)

    return [
        [(d1, 9, 1001, 6, 1, 5, t(1, 10)), (d1, 9, 1001, 6, 1, 5, t(1, 10)), (d1, 10, 7, 6, 2, None, t(1, 11))],
        [(d1, 9, 1001, 6, 1, 8, t(2, 1)), (d2, 12, 7, 6, 2, 3, t(2, 13)), (d2, 12, 7, 6, 2, 4, t(2, 13))],
        [(d1, 10, 7, 6, 2, 6, t(20, 9)), (d2, 12, 7, 11, 2, 1, t(2, 14))],
    ]


def _write(spark, rows, path):
    spark.createDataFrame(rows, TRACKINGS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)


def test_stream_upsert_survives_restart(spark, tmp_path):
    src, table, ckpt = (str(tmp_path / n) for n in ("src", "table", "ckpt"))
    batches = _deliveries()
    _write(spark, batches[0], f"{src}/b0")
    _write(spark, batches[1], f"{src}/b1")
    q = start_current_table_stream(spark, f"{src}/*", table, ckpt, max_files_per_trigger=1)
    q.awaitTermination()
    _write(spark, batches[2], f"{src}/b2")
    q = start_current_table_stream(spark, f"{src}/*", table, ckpt, max_files_per_trigger=1)
    q.awaitTermination()
    q = start_current_table_stream(spark, f"{src}/*", table, ckpt)  # nothing new: no change
    q.awaitTermination()

    everything = spark.createDataFrame([r for b in batches for r in b], TRACKINGS_SCHEMA)
    want = traffic.current_trackings(everything, with_deliveries=False)
    got = read_current(spark, table).select(*want.columns)
    assert sorted(got.collect()) == sorted(want.collect())
    cur = {(r["calendar_dt"], r["hour_local"], r["provider_id"]): r["num_tracking"] for r in got.collect()}
    assert cur[(dt.date(2025, 3, 1), 9, 6)] == 8  # re-delivery replaced the count
    assert cur[(dt.date(2025, 3, 1), 10, 6)] == 6  # a row loaded weeks later still wins
    assert cur[(dt.date(2025, 3, 2), 12, 6)] == 4  # tie on load time: the larger count
    assert sorted(daily_totals(got).collect()) == sorted(daily_totals(want).collect())


def test_stream_repeats_a_batch_that_it_has_not_noted(spark, tmp_path):
    src, table, ckpt = (str(tmp_path / n) for n in ("src", "table", "ckpt"))
    batches = _deliveries()
    for i, rows in enumerate(batches):
        _write(spark, rows, f"{src}/b{i}")
    start_current_table_stream(spark, f"{src}/*", table, ckpt).awaitTermination()
    # as after a stop between the write of the last batch and the note of it
    for name in ("2", ".2.crc"):
        (tmp_path / "ckpt" / "commits" / name).unlink()
    start_current_table_stream(spark, f"{src}/*", table, ckpt).awaitTermination()
    everything = spark.createDataFrame([r for b in batches for r in b], TRACKINGS_SCHEMA)
    assert sorted(read_current(spark, table).collect()) == sorted(traffic.current_trackings(everything).collect())


def test_batches_can_be_repeated_and_come_in_any_order(spark, tmp_path):
    batches = [spark.createDataFrame(rows, TRACKINGS_SCHEMA) for rows in _deliveries()]
    for name, order in (("a", (0, 1, 2)), ("b", (2, 0, 1, 0, 2))):
        for k in order:
            apply_batch(batches[k], str(tmp_path / name), f"batch {k}")
        everything = batches[0].union(batches[1]).union(batches[2])
        assert sorted(read_current(spark, str(tmp_path / name)).collect()) == sorted(traffic.current_trackings(everything).collect())


def test_census_stream_equals_batch(spark, tmp_path):
    raw = spark.read.parquet(os.path.join(data_root("odd"), "census_records.parquet"))
    fitted = C.FittedTransform.fit(raw)
    fitted.save(str(tmp_path / "state"))
    test = raw.where("split = 'test'")
    src = str(tmp_path / "src")
    parts = test.withColumn("_p", F.pmod(F.col("record_id"), F.lit(3)))
    for i in range(3):
        parts.where(F.col("_p") == i).drop("_p").coalesce(1).write.parquet(f"{src}/p{i}")
        q = start_transform_stream(spark, str(tmp_path / "state"), f"{src}/*", raw.schema,
                                   str(tmp_path / "sink"), str(tmp_path / "ckpt"))
        q.awaitTermination()
    got = spark.read.parquet(str(tmp_path / "sink"))
    want = fitted.transform(test)
    assert got.count() == want.count()
    assert sorted(got.select(*want.columns).collect()) == sorted(want.collect())


def test_date_encodings_are_stored_once_and_joined_to_a_stream(spark, tmp_path):
    src, table, sink, ckpt = (str(tmp_path / n) for n in ("src", "encodings", "sink", "ckpt"))
    calendar.store_encodings(spark, table, "2025-03-01", "2025-03-01")
    first = {f for f in os.listdir(table) if f.startswith("part-")}
    calendar.store_encodings(spark, table, "2025-03-01", "2025-03-01")
    assert {f for f in os.listdir(table) if f.startswith("part-")} == first
    batches = _deliveries()  # they also hold March 2, which the table lacks
    for i, rows in enumerate(batches):
        _write(spark, rows, f"{src}/b{i}")
        calendar.start_encoded_counts_stream(spark, f"{src}/*", table, sink, ckpt).awaitTermination()
    # as after a stop between the write of the last batch and the note of it
    for name in ("2", ".2.crc"):
        (tmp_path / "ckpt" / "commits" / name).unlink()
    calendar.start_encoded_counts_stream(spark, f"{src}/*", table, sink, ckpt).awaitTermination()
    everything = spark.createDataFrame([r for b in batches for r in b], TRACKINGS_SCHEMA)
    want = everything.join(calendar.encode_dates(everything), "calendar_dt")
    got = spark.read.parquet(sink).select(*want.columns)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    stored = spark.read.parquet(table)
    assert stored.count() == stored.select("calendar_dt").distinct().count() == 2
