"""Census preparation jobs against reference SQL, plus the properties of the frozen transform."""

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, data_root, duck
from visitlens.operators import census as C
from visitlens.plans import census as P
from visitlens.plans import census_sql as S

CASES = [
    ("census_clean_records", P.census_clean_records, S.CENSUS_CLEAN_RECORDS_SQL),
    ("census_quarantine", P.census_quarantine, S.CENSUS_QUARANTINE_SQL),
    ("census_ranges", P.census_ranges, S.CENSUS_RANGES_SQL),
    ("census_vocabulary", P.census_vocabulary, S.CENSUS_VOCABULARY_SQL),
    ("census_scaled", P.census_scaled, S.CENSUS_SCALED_SQL),
    ("census_scale_optional", P.census_scale_optional, S.CENSUS_SCALE_OPTIONAL_SQL),
    ("census_scaled_own_range", P.census_scaled_own_range, S.CENSUS_SCALED_OWN_RANGE_SQL),
    ("census_encoded", P.census_encoded, S.CENSUS_ENCODED_SQL),
    ("census_label_one_hot", P.census_label_one_hot, S.CENSUS_LABEL_ONE_HOT_SQL),
    ("census_feature_schema", P.census_feature_schema, S.CENSUS_FEATURE_SCHEMA_SQL),
    ("prepare_census_features", P.prepare_census_features, S.PREPARE_CENSUS_FEATURES_SQL),
    ("census_transform_reload", P.census_transform_reload, S.CENSUS_TRANSFORM_RELOAD_SQL),
    ("census_features_export", P.census_features_export, S.CENSUS_FEATURES_EXPORT_SQL),
    ("census_sample_n", P.census_sample_n, S.CENSUS_SAMPLE_N_SQL),
    ("census_sample_fraction", P.census_sample_fraction, S.CENSUS_SAMPLE_FRACTION_SQL),
    ("census_split_fraction", P.census_split_fraction, S.CENSUS_SPLIT_FRACTION_SQL),
    ("census_sample_export", P.census_sample_export, S.CENSUS_SAMPLE_EXPORT_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf, name, job, sql):
    root = data_root(sf)
    assert_same_rows(job(spark, root), duck(root), sql)


RAW = ("record_id long, split string, age double, workclass string, fnlwgt long, education string, "
       "education_num long, marital_status string, occupation string, relationship string, race string, "
       "sex string, capital_gain double, capital_loss double, hours_per_week double, native_country string, "
       "label string")


def _rec(i, split, age, wc, label, cl=0.0, hours=40.0, gain=0.0):
    return (i, split, age, wc, 1, " Bachelors", 13, " Never-married", " Sales", " Husband", " White", " Male",
            gain, cl, hours, " Home", label)


def test_transform_edges(spark):
    rows = [
        _rec(1, "train", 20.0, " Private", " >50K"),
        _rec(2, "train", 30.0, " Private", " <=50K", cl=None),
        _rec(3, "train", 40.0, "\tState-gov ", " <=50K"),
        _rec(4, "train", 50.0, " ?", " n/a"),
        _rec(5, "train", 60.0, " ?", " >50K"),
        _rec(6, "test", 99.0, " Unseen-token", " >50K."),
        _rec(7, "test", None, " Private", " <=50K."),
        _rec(8, "test", 10.0, "", " >50k."),
    ]
    raw = spark.createDataFrame(rows, RAW)
    fitted = C.FittedTransform.fit(raw)
    vocab = {r["token"]: r["token_id"] for r in fitted.vocab.where("feature = 'workclass'").collect()}
    # frequency ties broken by descending byte order: 'Private' > '?'
    assert vocab == {"Private": 0, "?": 1, "State-gov": 2}
    out = {r["record_id"]: r for r in fitted.transform(raw).collect()}
    assert 7 not in out  # missing required numeric: quarantined
    assert out[6]["workclass"] == 3 and out[8]["workclass"] == 3  # unseen and empty get the vocabulary size
    assert out[6]["age"] == pytest.approx((99 - 20) / 40)  # not clipped outside the train range
    assert out[2]["capital_loss"] == pytest.approx(1 / (1 + 2.718281828459045 ** 0))  # constant column: sigmoid
    assert list(out[6]["label"]) == [1.0, 0.0] and list(out[8]["label"]) == [0.0, 0.0]
    assert list(out[4]["label"]) == [0.0, 0.0]
    reasons = [r["reason"] for r in C.quarantine(raw).collect()]
    assert reasons == ["missing_age"]


def test_saved_state_survives_changed_train(spark, tmp_path):
    raw = spark.read.parquet(data_root("sf0.01") + "/census_records.parquet")
    fitted = C.FittedTransform.fit(raw)
    fitted.save(str(tmp_path / "state"))
    again = C.FittedTransform.load(spark, str(tmp_path / "state"))
    changed = raw.where("split = 'test'")  # train records gone: a refit would differ
    a = fitted.transform(changed).orderBy("record_id").collect()
    b = again.transform(changed).orderBy("record_id").collect()
    assert a == b


def test_sample_is_stable_under_repartitioning(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "record_id")
    a = {r[0] for r in C.sample_n(df.repartition(3), 50).collect()}
    b = {r[0] for r in C.sample_n(df.repartition(11), 50).collect()}
    assert a == b and len(a) == 50
    n = C.sample_fraction(df.repartition(7), 0.1).count()
    assert abs(n - 500) <= 4 * (5000 * 0.1 * 0.9) ** 0.5 + 1


def test_unknown_split_is_rejected():
    with pytest.raises(ValueError):
        C.resolve_split("validation")
    assert C.resolve_split("eval") == "test"


def test_sample_export_job_arguments(spark, tmp_path):
    root = data_root("odd")
    out = str(tmp_path / "prepared")
    P.prepare(spark, spark.read.parquet(root + "/census_records.parquet"), out)
    with pytest.raises(ValueError):
        P.run_sample_export(spark, ["--input", out, "--output", str(tmp_path / "x"), "--mode", "validation"])
    everything = P.run_sample_export(spark, ["--input", out, "--output", str(tmp_path / "all"), "--mode", "eval",
                                             "--size", "0"])
    assert everything.count() == P.read_prepared(spark, out, "test").count()
    frac = P.run_sample_export(spark, ["--input", out, "--output", str(tmp_path / "f"), "--size", "0.5"])
    n = P.read_prepared(spark, out, "train").count()
    assert abs(frac.count() - n * 0.5) <= 4 * (n * 0.25) ** 0.5 + 1


def test_sorted_rank_equals_window_rank(spark):
    # made-up token counts with a long tail of ties, spread over many partitions
    rows = [("f1", f"t{i:05d}", 1 + (i % 7 == 0) * 5 + (i % 101 == 0) * 50) for i in range(3000)]
    rows += [("f2", f"u{i:04d}", 1 + i % 3) for i in range(800)]
    counts = spark.createDataFrame(rows, "feature string, token string, frequency long").repartition(9)
    by_sort = C.rank_tokens_sorted(counts)
    rank = C.Window.partitionBy("feature").orderBy(F.desc("frequency"), F.desc("token"))
    by_window = counts.select(
        "feature", "token", (F.row_number().over(rank) - 1).cast("bigint").alias("token_id"),
        "frequency", F.count(F.lit(1)).over(C.Window.partitionBy("feature")).cast("bigint").alias("vocab_size"),
    )
    assert sorted(by_sort.collect()) == sorted(by_window.collect())
    assert by_sort.where("feature = 'f2'").agg(F.max("token_id")).first()[0] == 799


def test_large_vocabulary_path_matches(spark):
    raw = spark.read.parquet(data_root("sf0.01") + "/census_records.parquet")
    train = C.valid_records(raw).where("split = 'train'")
    small = C.fit_vocabulary(train)
    large = C.fit_vocabulary(train, window_rank_max_tokens=5)
    assert sorted(small.collect()) == sorted(large.collect())


def test_prepare_and_sample_from_the_command_line(spark, tmp_path):
    from visitlens.plans import census

    census.main(["prepare", "--tables", data_root("odd"), "--output", str(tmp_path / "prepared")])
    census.main(["sample", "--input", str(tmp_path / "prepared"), "--output", str(tmp_path / "csv"), "--size", "3"])
    assert census.read_export(spark, str(tmp_path / "csv")).count() == 3
