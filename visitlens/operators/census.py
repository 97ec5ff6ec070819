"""Census feature preparation: cleaning, quarantine, fitting and a frozen transform.

Fitting is two aggregate jobs over the valid train records: one ``agg`` for
all min/max ranges (partial aggregation, one row out) and one grouped count
of (feature, token) pairs for the vocabularies.  Only the fitted constants
(eight numbers and the vocabularies) are kept; applying them is a pure
projection, so the same transform runs on batches and on streams.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.stats import sigmoid
from ..functions.text import clean_token, has_line_break, remove_periods
from .ranking import rank_within

# Numeric features in source order; capital_loss is optional (NULL counts as 0).
NUMERIC = ["age", "capital_gain", "capital_loss", "hours_per_week"]
REQUIRED = ["age", "capital_gain", "hours_per_week"]
OPTIONAL = ["capital_loss"]
# Categorical features in source order.
CATEGORIES = [
    "workclass", "education", "marital_status", "occupation", "relationship", "race", "sex", "native_country",
]
# Label classes; the index is the position in this list, anything else is -1.
LABEL_CLASSES = [">50K", "<=50K"]

# Raw layout of one census line, in source order (record_id first).
RAW_FIELDS = [
    ("age", "double"), ("workclass", "string"), ("fnlwgt", "long"), ("education", "string"),
    ("education_num", "long"), ("marital_status", "string"), ("occupation", "string"),
    ("relationship", "string"), ("race", "string"), ("sex", "string"), ("capital_gain", "double"),
    ("capital_loss", "double"), ("hours_per_week", "double"), ("native_country", "string"), ("label", "string"),
]

PREPARED_SCHEMA = T.StructType(
    [T.StructField("record_id", T.LongType()), T.StructField("split", T.StringType())]
    + [T.StructField(c, T.FloatType()) for c in NUMERIC]
    + [T.StructField(c, T.LongType()) for c in CATEGORIES]
    + [T.StructField("label", T.ArrayType(T.FloatType()))]
)

SPLITS = {"train": "train", "test": "test", "eval": "test"}
# Vocabularies with at most this many entries in total are applied as map literals.
MAP_LOOKUP_MAX_ENTRIES = 200_000


def resolve_split(name: str) -> str:
    """'train', 'test', or 'eval' as another name for 'test'; anything else is rejected."""
    if name not in SPLITS:
        raise ValueError(f"unknown split {name!r}; use one of {sorted(SPLITS)}")
    return SPLITS[name]


def label_index(label: Column) -> Column:
    """Class index of a label after removing periods and surrounding white space; -1 otherwise."""
    cleaned = clean_token(remove_periods(label))
    classes = F.array(*[F.lit(c) for c in LABEL_CLASSES])
    return (F.coalesce(F.array_position(classes, cleaned), F.lit(0)) - 1).cast("int")


def one_hot(index: Column, depth: int = len(LABEL_CLASSES)) -> Column:
    """Float vector with 1 at ``index``; an index of -1 gives all zeros."""
    return F.array(*[(index == i).cast("float") for i in range(depth)])


def clean_records(raw: DataFrame) -> DataFrame:
    """Cleaned tokens, numerics passed through, label cleaned and indexed."""
    return raw.select(
        "record_id", "split", *NUMERIC,
        *[clean_token(c).alias(c) for c in CATEGORIES],
        clean_token(remove_periods(F.col("label"))).alias("label_clean"),
        label_index(F.col("label")).alias("label_index"),
    )


def quarantine(raw: DataFrame) -> DataFrame:
    """One row per record and missing required numeric, with reason 'missing_<column>'."""
    reasons = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(f"missing_{c}")) for c in REQUIRED]),
        lambda r: r.isNotNull(),
    )
    return raw.select("record_id", "split", F.explode(reasons).alias("reason"))


def valid_records(raw: DataFrame) -> DataFrame:
    """Records with every required numeric, optional numerics filled with 0, tokens cleaned."""
    ok = F.lit(True)
    for c in REQUIRED:
        ok = ok & F.col(c).isNotNull()
    return raw.where(ok).select(
        "record_id", "split",
        *[(F.coalesce(F.col(c), F.lit(0.0)) if c in OPTIONAL else F.col(c)).alias(c) for c in NUMERIC],
        *[clean_token(c).alias(c) for c in CATEGORIES],
        F.col("label"),
    )


def fit_ranges(valid_train: DataFrame) -> DataFrame:
    """One row per numeric feature with its min and max (a single global aggregate)."""
    aggs = []
    for c in NUMERIC:
        aggs += [F.min(c).cast("double").alias(f"{c}__min"), F.max(c).cast("double").alias(f"{c}__max")]
    wide = valid_train.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"{c}__min").alias("min_value"),
                 F.col(f"{c}__max").alias("max_value"))
        for c in NUMERIC
    ])).alias("r")
    return wide.select(stacked).select("r.*")


def token_counts(valid_train: DataFrame) -> DataFrame:
    """Number of records per (feature, cleaned token), missing tokens and line breaks left out."""
    pairs = valid_train.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("token")) for c in CATEGORIES
    ])).alias("p")).select("p.*")
    return (
        pairs.where(F.col("token").isNotNull() & ~has_line_break("token"))
        .groupBy("feature", "token")
        .agg(F.count(F.lit(1)).alias("frequency"))
    )


# Above this many distinct (feature, token) pairs, vocabularies are ranked by a
# distributed sort instead of one window per feature.
WINDOW_RANK_MAX_TOKENS = 1_000_000


def fit_vocabulary(valid_train: DataFrame, window_rank_max_tokens: int = WINDOW_RANK_MAX_TOKENS) -> DataFrame:
    """Ranked vocabularies: id 0 is the most frequent token, ties by descending byte order.

    Small vocabularies are ranked by a window per feature over the
    aggregated token counts (a task holds one feature's distinct tokens, not
    its records).  When the distinct tokens exceed ``window_rank_max_tokens``
    the rank comes from a distributed sort (``rank_tokens_sorted``).
    """
    # The counts (one row per distinct token) are materialised once, so the
    # size check and the ranking do not scan the records twice.
    counts = token_counts(valid_train).checkpoint(eager=True)
    if counts.limit(window_rank_max_tokens + 1).count() > window_rank_max_tokens:
        return rank_tokens_sorted(counts)
    rank = Window.partitionBy("feature").orderBy(F.desc("frequency"), F.desc("token"))
    return counts.select(
        "feature", "token",
        (F.row_number().over(rank) - 1).cast("bigint").alias("token_id"),
        F.col("frequency").cast("bigint").alias("frequency"),
        F.count(F.lit(1)).over(Window.partitionBy("feature")).cast("bigint").alias("vocab_size"),
    )


def rank_tokens_sorted(counts: DataFrame) -> DataFrame:
    """Token ids from a global sort (``ranking.rank_within``), for vocabularies too large
    for one task per feature: no feature or frequency tie is ever held by one task."""
    ranked = rank_within(counts, "feature", [F.desc("frequency"), F.desc("token")], name="token_id")
    return ranked.select(
        "feature", "token", "token_id",
        F.col("frequency").cast("bigint").alias("frequency"),
        F.col("group_size").cast("bigint").alias("vocab_size"),
    )


def scale(x: Column, lo: float | None, hi: float | None) -> Column:
    """(x - min) / (max - min) with fitted constants; sigmoid(x) on a constant column."""
    if lo is None or hi is None:
        return F.lit(None).cast("double")
    if lo == hi:
        return sigmoid(x.cast("double"))
    return (x.cast("double") - F.lit(lo)) / F.lit(hi - lo)


@dataclass
class FittedTransform:
    """Frozen statistics of the census transform, fitted on train records only."""

    ranges: dict[str, tuple[float | None, float | None]]
    vocab: DataFrame
    vocab_sizes: dict[str, int]
    _maps: dict[str, Column] | None = field(default=None, repr=False)

    @classmethod
    def fit(cls, raw: DataFrame) -> FittedTransform:
        """Fit ranges and vocabularies on the valid train records and materialise them."""
        train = valid_records(raw).where(F.col("split") == "train")
        ranges = {r["feature"]: (r["min_value"], r["max_value"]) for r in fit_ranges(train).collect()}
        vocab = fit_vocabulary(train).checkpoint(eager=True)
        return cls._with_vocab(ranges, vocab)

    @classmethod
    def _with_vocab(cls, ranges, vocab: DataFrame) -> FittedTransform:
        sizes = {c: 0 for c in CATEGORIES}
        for r in vocab.groupBy("feature").agg(F.count(F.lit(1)).alias("n")).collect():
            sizes[r["feature"]] = int(r["n"])
        return cls(ranges=ranges, vocab=vocab, vocab_sizes=sizes)

    # --- persistence -------------------------------------------------------
    def save(self, path: str) -> None:
        """Write ranges, vocabularies and the prepared-row schema below ``path``."""
        spark = self.vocab.sparkSession
        rows = [(f, lo, hi) for f, (lo, hi) in self.ranges.items()]
        spark.createDataFrame(rows, "feature string, min_value double, max_value double") \
            .coalesce(1).write.mode("overwrite").parquet(f"{path}/ranges")
        self.vocab.write.mode("overwrite").parquet(f"{path}/vocab")
        spark.createDataFrame([(PREPARED_SCHEMA.json(),)], "schema string") \
            .coalesce(1).write.mode("overwrite").text(f"{path}/schema")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FittedTransform:
        """Load a saved transform; nothing is refitted."""
        ranges = {r["feature"]: (r["min_value"], r["max_value"])
                  for r in spark.read.parquet(f"{path}/ranges").collect()}
        return cls._with_vocab(ranges, spark.read.parquet(f"{path}/vocab"))

    @staticmethod
    def load_schema(spark: SparkSession, path: str) -> T.StructType:
        text = spark.read.text(f"{path}/schema").collect()[0][0]
        return T.StructType.fromJson(json.loads(text))

    # --- applying ----------------------------------------------------------
    def _lookup_maps(self) -> dict[str, Column] | None:
        """Vocabularies as map literals when their total size is bounded, else None."""
        if self._maps is None:
            total = sum(self.vocab_sizes.values())
            if total > MAP_LOOKUP_MAX_ENTRIES:
                return None
            maps: dict[str, list] = {c: [] for c in CATEGORIES}
            for r in self.vocab.select("feature", "token", "token_id").collect():
                maps[r["feature"]] += [F.lit(r["token"]), F.lit(r["token_id"]).cast("bigint")]
            self._maps = {
                c: (F.create_map(*kv) if kv else F.create_map().cast("map<string,bigint>"))
                for c, kv in maps.items()
            }
        return self._maps

    def scaled(self, valid: DataFrame) -> list[Column]:
        return [scale(F.col(c), *self.ranges.get(c, (None, None))).alias(c) for c in NUMERIC]

    def encode(self, valid: DataFrame) -> DataFrame:
        """Replace each cleaned token by its id; missing or unseen tokens get the vocabulary size."""
        maps = self._lookup_maps()
        if maps is not None:
            return valid.select(
                *[c for c in valid.columns if c not in CATEGORIES],
                *[F.coalesce(F.element_at(maps[c], F.col(c)), F.lit(self.vocab_sizes[c]).cast("bigint")).alias(c)
                  for c in CATEGORIES],
            )
        out = valid
        for c in CATEGORIES:
            ids = self.vocab.where(F.col("feature") == c).select(F.col("token").alias(c), F.col("token_id").alias(f"_{c}"))
            out = out.join(ids, [c], "left").withColumn(
                c, F.coalesce(F.col(f"_{c}"), F.lit(self.vocab_sizes[c]).cast("bigint"))
            ).drop(f"_{c}")
        return out

    def transform(self, raw: DataFrame) -> DataFrame:
        """Prepared rows of every valid record in ``raw`` (any split, batch or stream)."""
        valid = valid_records(raw)
        with_label = valid.select(
            "record_id", "split", *self.scaled(valid), *CATEGORIES,
            one_hot(label_index(F.col("label"))).alias("label"),
        )
        encoded = self.encode(with_label)
        return encoded.select(
            "record_id", "split",
            *[F.col(c).cast("float").alias(c) for c in NUMERIC],
            *[F.col(c).cast("bigint").alias(c) for c in CATEGORIES],
            "label",
        )

    def describe(self) -> DataFrame:
        """Type, length and id domain of each prepared feature."""
        spark = self.vocab.sparkSession
        rows = [(c, "scaled", "float", 1, None, None) for c in NUMERIC]
        rows += [(c, "category", "bigint", 1, 0, self.vocab_sizes[c]) for c in CATEGORIES]
        rows += [("label", "label", "array<float>", len(LABEL_CLASSES), None, None)]
        return spark.createDataFrame(
            rows, "feature string, kind string, spark_type string, length int, domain_min bigint, domain_max bigint"
        )


def scaled_own_range(valid: DataFrame) -> DataFrame:
    """Scale each numeric by the min and max of the record's own split (NULL if they are equal).

    The per-split ranges are one aggregate row per split, joined back by
    broadcast; no split ever has to fit in one task.
    """
    aggs = []
    for c in NUMERIC:
        aggs += [F.min(c).alias(f"_{c}_lo"), F.max(c).alias(f"_{c}_hi")]
    ranges = valid.groupBy("split").agg(*aggs)
    joined = valid.join(F.broadcast(ranges), ["split"], "inner")
    return joined.select(
        "record_id", "split",
        *[F.try_divide(F.col(c) - F.col(f"_{c}_lo"), F.nullif(F.col(f"_{c}_hi") - F.col(f"_{c}_lo"), F.lit(0.0)))
          .alias(c) for c in NUMERIC],
    )


def sample_u(key: Column, seed: int) -> Column:
    """A uniform number in [0, 1) from md5('<seed>:<key>'), stable under any partitioning."""
    h = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(h, 1, 8), 16, 10).cast("double") / F.lit(float(2 ** 32))


def sample_fraction(df: DataFrame, p: float, key: str = "record_id", seed: int = 42) -> DataFrame:
    """Keep each row independently with probability ``p``."""
    return df.where(sample_u(F.col(key), seed) < F.lit(p))


def split_fraction(df: DataFrame, p: float, key: str = "record_id", seed: int = 42) -> DataFrame:
    """Every row once, with side 'kept' (probability ``p``) or 'rest'."""
    return df.withColumn("side", F.when(sample_u(F.col(key), seed) < F.lit(p), "kept").otherwise("rest"))


def sample_n(df: DataFrame, n: int, key: str = "record_id", seed: int = 42) -> DataFrame:
    """A uniform sample of min(n, rows) rows without replacement.

    The ``n`` smallest hashes win, compared in full, so ties don't favour low keys; Spark runs this as a per-partition
    top-n followed by a merge of at most n rows per partition.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    return df.withColumn("_u", digest).orderBy("_u", key).limit(n).drop("_u")


def sample(df: DataFrame, size: float, key: str = "record_id", seed: int = 42) -> DataFrame:
    """``size <= 0``: all rows; below 1: a fraction; otherwise ``int(size)`` rows."""
    if size <= 0:
        return df
    if size < 1:
        return sample_fraction(df, size, key, seed)
    return sample_n(df, int(size), key, seed)


EXPORT_COLUMNS = [*NUMERIC, *CATEGORIES, "label"]


def flatten_for_export(prepared: DataFrame) -> DataFrame:
    """Columns for a CSV export: numerics, categories, then the first label element.

    Floats are widened to double first, so the text holds the exact stored
    value and reads back as the same number.
    """
    return prepared.select(
        *[F.col(c).cast("double").alias(c) for c in NUMERIC], *[F.col(c) for c in CATEGORIES],
        F.get(F.col("label"), 0).cast("double").alias("label"),
    )


EXPORT_SCHEMA = T.StructType(
    [T.StructField(c, T.DoubleType()) for c in NUMERIC]
    + [T.StructField(c, T.LongType()) for c in CATEGORIES]
    + [T.StructField("label", T.DoubleType())]
)
