"""Daily series, time splits and forecast models on seasonal features.

Model fitting uses MLlib (distributed least squares) for a single series and
grouped ``applyInPandas`` with NumPy least squares for one small model per
POI: a POI's daily series is bounded by the number of days, so each group is
small however large the fact table grows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import weekday0
from .joins import bounded_broadcast

SEASONS = ["season_mar", "season_jun", "season_sep", "season_dec"]


def daily_series(counts: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Visitors (sum of non-NULL current counts, 0 if none) and distinct cells per date."""
    return counts.groupBy(*keys, "calendar_dt").agg(
        F.coalesce(F.sum("num_tracking"), F.lit(0)).cast("bigint").alias("visitors"),
        F.count(F.lit(1)).alias("cells"),
    )


def time_split(dates: DataFrame, n_train: int = 720) -> DataFrame:
    """The first ``n_train`` distinct dates are 'train', the rest 'test'.

    The ranking window runs over one row per date (a daily series), never
    over raw facts.
    """
    distinct = dates.select("calendar_dt").distinct()
    rank = F.row_number().over(Window.orderBy("calendar_dt"))
    return distinct.select("calendar_dt", F.when(rank <= n_train, "train").otherwise("test").alias("split"))


def weekday_dummies(d: str = "calendar_dt") -> list:
    """Monday-to-Saturday indicators (Sunday is the baseline)."""
    wd = weekday0(d)
    return [(wd == i).cast("double").alias(f"_wd{i}") for i in range(6)]


def fit_seasonal_regression(train: DataFrame, label: str = "visitors",
                            features: list[str] = SEASONS, with_weekday: bool = True):
    """Least-squares fit of the label on the season features (and weekday indicators)."""
    cols = list(features) + ([f"_wd{i}" for i in range(6)] if with_weekday else [])
    prepared = train.select("*", *weekday_dummies()) if with_weekday else train
    assembler = VectorAssembler(inputCols=cols, outputCol="_features", handleInvalid="skip")
    model = LinearRegression(featuresCol="_features", labelCol=label, predictionCol="_pred",
                             regParam=0.0, solver="normal").fit(assembler.transform(prepared))
    return assembler, model, with_weekday


def predict(fitted, df: DataFrame) -> DataFrame:
    """Non-negative forecasts of ``df`` with a fitted regression."""
    assembler, model, with_weekday = fitted
    prepared = df.select("*", *weekday_dummies()) if with_weekday else df
    scored = model.transform(assembler.transform(prepared))
    return scored.withColumn("prediction", F.greatest(F.col("_pred"), F.lit(0.0))).drop(
        "_features", "_pred", *[f"_wd{i}" for i in range(6)]
    )


PER_POI_SCHEMA = T.StructType([
    T.StructField("poi_id", T.LongType()), T.StructField("provider_id", T.LongType()),
    T.StructField("train_days", T.LongType()), T.StructField("test_days", T.LongType()),
    T.StructField("mae_model", T.DoubleType()), T.StructField("mae_mean", T.DoubleType()),
])


def _design(pdf: pd.DataFrame) -> np.ndarray:
    wd = pdf["weekday"].to_numpy()
    cols = [pdf[s].to_numpy(dtype=float) for s in SEASONS]
    cols += [(wd == i).astype(float) for i in range(6)]
    return np.column_stack(cols)


def fit_poi_models(series: DataFrame, cutoff: str, min_train_days: int = 60) -> DataFrame:
    """One least-squares model per POI on its training days; held-out errors vs. its training mean.

    ``series`` has poi_id, provider_id, calendar_dt, visitors, the season
    features and weekday.  Each group is one POI's daily series.
    """
    cut = pd.Timestamp(cutoff).date()

    def fit_one(pdf: pd.DataFrame) -> pd.DataFrame:
        train = pdf[pdf["calendar_dt"] < cut]
        test = pdf[pdf["calendar_dt"] >= cut]
        key = {"poi_id": int(pdf["poi_id"].iloc[0]), "provider_id": int(pdf["provider_id"].iloc[0])}
        if len(train) < min_train_days:
            return pd.DataFrame(columns=[f.name for f in PER_POI_SCHEMA.fields])
        y = train["visitors"].to_numpy(dtype=float)
        coef, *_ = np.linalg.lstsq(_design(train), y, rcond=None)
        mean = float(y.mean())
        mae_model = mae_mean = None
        if len(test):
            yt = test["visitors"].to_numpy(dtype=float)
            pred = np.maximum(_design(test) @ coef, 0.0)
            mae_model = float(np.abs(pred - yt).mean())
            mae_mean = float(np.abs(mean - yt).mean())
        return pd.DataFrame([{**key, "train_days": len(train), "test_days": len(test),
                              "mae_model": mae_model, "mae_mean": mae_mean}])

    cols = ["poi_id", "provider_id", "calendar_dt", "visitors", *SEASONS, "weekday"]
    return _spread(series.select(*cols)).groupBy("poi_id", "provider_id").applyInPandas(fit_one, PER_POI_SCHEMA)


SEASON_SEARCH_SCHEMA = ("poi_id bigint, provider_id bigint, n_seasons int, test_days bigint, mae_model double, "
                        "mae_mean double, is_best boolean")


def search_season_counts(series: DataFrame, season_counts: tuple[int, ...], quarters: tuple[str, ...],
                         min_train_days: int = 60) -> DataFrame:
    """Backtest one least-squares model per POI and number of seasons; the smallest error ``is_best``.

    ``series`` has a POI's ``visitors`` per ``calendar_dt`` and an array
    ``seasons_<n>`` for each of ``season_counts``.  ``quarters`` are the first
    days of the periods to forecast, then the day after the last.  Each period
    is forecast by a model (and a mean) of all days before it.  POIs with
    fewer than ``min_train_days`` days before the first period, or none in any
    period, are left out.  On a tie the fewest seasons are best.
    """
    starts = np.array(quarters, "datetime64[D]")

    def search(pdf: pd.DataFrame) -> pd.DataFrame:
        days = pdf["calendar_dt"].to_numpy().astype("datetime64[D]")
        visitors = pdf["visitors"].to_numpy(float)
        tested = (days >= starts[0]) & (days < starts[-1])
        if (days < starts[0]).sum() < min_train_days or not tested.any():
            return pd.DataFrame(columns=[part.split()[0] for part in SEASON_SEARCH_SCHEMA.split(", ")])
        periods = [(days < a, (days >= a) & (days < b)) for a, b in zip(starts, starts[1:])]
        mean = np.zeros(len(days))
        for before, inside in periods:
            mean[inside] = visitors[before].mean()
        errors = []
        for n in season_counts:
            features = np.stack(pdf[f"seasons_{n}"].to_numpy())
            forecast = np.zeros(len(days))
            for before, inside in periods:
                weights, *_ = np.linalg.lstsq(features[before], visitors[before], rcond=None)
                forecast[inside] = np.maximum(features[inside] @ weights, 0.0)
            errors.append(np.abs(forecast - visitors)[tested].mean())
        return pd.DataFrame({
            "poi_id": pdf["poi_id"].iloc[0], "provider_id": pdf["provider_id"].iloc[0], "n_seasons": season_counts,
            "test_days": tested.sum(), "mae_model": errors, "mae_mean": np.abs(mean - visitors)[tested].mean(),
            "is_best": np.arange(len(errors)) == np.argmin(errors),
        })

    return _spread(series).groupBy("poi_id", "provider_id").applyInPandas(search, SEASON_SEARCH_SCHEMA)


def _spread(series: DataFrame) -> DataFrame:
    """Hash POI series over a fixed number of tasks.

    A POI's series is small in bytes but costly to fit, so adaptive
    execution must not merge all of them into one task; an explicit
    partition count is kept as is, and the grouped fit reuses it.
    """
    n = int(series.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return series.repartition(n, "poi_id", "provider_id")


def group_ratios(training_cells: DataFrame) -> DataFrame:
    """Per target group: actual / base forecast over the training cells (1 when undefined)."""
    return training_cells.groupBy("target_group_id").agg(
        F.coalesce(
            F.try_divide(F.sum("num_tracking").cast("double"), F.sum("base_prediction")), F.lit(1.0)
        ).alias("ratio")
    )


def adapt(base: DataFrame, ratios: DataFrame) -> DataFrame:
    """Scale each cell's frozen base forecast by its group's learned ratio (1 if none was learned)."""
    return base.join(bounded_broadcast(ratios), ["target_group_id"], "left").withColumn(
        "adapted_prediction", F.greatest(F.col("base_prediction") * F.coalesce("ratio", F.lit(1.0)), F.lit(0.0))
    ).drop("ratio")


NEURAL_SCHEMA = T.StructType([
    T.StructField("poi_id", T.LongType()), T.StructField("provider_id", T.LongType()),
    T.StructField("calendar_dt", T.DateType()), T.StructField("visitors", T.LongType()),
    T.StructField("prediction", T.DoubleType()),
])


def train_small_mlp(x: np.ndarray, y: np.ndarray, hidden: int = 5, epochs: int = 100, batch: int = 10,
                    lr: float = 0.01, seed: int = 0):
    """A one-hidden-layer ReLU regressor fitted with Adam on squared error; returns a predict function."""
    rng = np.random.default_rng(seed)
    n, d = x.shape
    params = [rng.normal(0, np.sqrt(2.0 / d), (d, hidden)), np.zeros(hidden),
              rng.normal(0, np.sqrt(2.0 / hidden), (hidden, 1)), np.zeros(1)]
    m = [np.zeros_like(p) for p in params]
    v = [np.zeros_like(p) for p in params]
    b1, b2, eps, step = 0.9, 0.999, 1e-8, 0
    for _ in range(epochs):
        order = rng.permutation(n)
        for s in range(0, n, batch):
            idx = order[s:s + batch]
            xb, yb = x[idx], y[idx].reshape(-1, 1)
            h_pre = xb @ params[0] + params[1]
            h = np.maximum(h_pre, 0.0)
            out = h @ params[2] + params[3]
            g_out = 2.0 * (out - yb) / len(idx)
            g_w2 = h.T @ g_out
            g_b2 = g_out.sum(axis=0)
            g_h = (g_out @ params[2].T) * (h_pre > 0)
            grads = [xb.T @ g_h, g_h.sum(axis=0), g_w2, g_b2]
            step += 1
            for i, g in enumerate(grads):
                m[i] = b1 * m[i] + (1 - b1) * g
                v[i] = b2 * v[i] + (1 - b2) * g * g
                mh = m[i] / (1 - b1 ** step)
                vh = v[i] / (1 - b2 ** step)
                params[i] = params[i] - lr * mh / (np.sqrt(vh) + eps)

    def predict_fn(xn: np.ndarray) -> np.ndarray:
        return (np.maximum(xn @ params[0] + params[1], 0.0) @ params[2] + params[3]).ravel()

    return predict_fn


def fit_poi_neural(series: DataFrame, cutoff: str, min_train_days: int = 60, seed: int = 7) -> DataFrame:
    """One small neural regressor per POI on the season features; forecasts of its held-out days.

    Labels are scaled by the POI's training maximum so one learning rate
    suits every POI; forecasts are clipped at zero.
    """
    cut = pd.Timestamp(cutoff).date()

    def fit_one(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("calendar_dt")
        train = pdf[pdf["calendar_dt"] < cut]
        test = pdf[pdf["calendar_dt"] >= cut]
        if len(train) < min_train_days or test.empty:
            return pd.DataFrame(columns=[f.name for f in NEURAL_SCHEMA.fields])
        scale = max(float(train["visitors"].max()), 1.0)
        poi = int(pdf["poi_id"].iloc[0])
        predict_fn = train_small_mlp(train[SEASONS].to_numpy(float), train["visitors"].to_numpy(float) / scale,
                                     seed=seed + poi % 1000)
        pred = np.maximum(predict_fn(test[SEASONS].to_numpy(float)) * scale, 0.0)
        return pd.DataFrame({
            "poi_id": test["poi_id"].astype("int64"), "provider_id": test["provider_id"].astype("int64"),
            "calendar_dt": test["calendar_dt"], "visitors": test["visitors"].astype("int64"), "prediction": pred,
        })

    cols = ["poi_id", "provider_id", "calendar_dt", "visitors", *SEASONS]
    return _spread(series.select(*cols)).groupBy("poi_id", "provider_id").applyInPandas(fit_one, NEURAL_SCHEMA)
