"""Reading the fact and dimension tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CELL_KEY = ["calendar_dt", "hour_local", "poi_id", "provider_id", "target_group_id"]
POI_KEY = ["poi_id", "provider_id"]


# Declared schemas of the visitor, census and calendar tables (DDL strings).
SCHEMAS = {
    "trackings": "calendar_dt date, hour_local int, poi_id bigint, provider_id bigint, target_group_id bigint, "
                 "num_tracking bigint, loaded_at timestamp",
    "predictions": "model_name string, calendar_dt date, hour_local int, poi_id bigint, provider_id bigint, "
                   "target_group_id bigint, prediction double",
    "pois": "poi_id bigint, provider_id bigint, site_id bigint, inactive int",
    "sites": "site_id bigint, provider_id bigint, batch_import_dt date",
    "poi_mapping": "poi_id bigint, provider_id bigint, inactive int, batch_import_dt date, poi_name string, "
                   "provider_name string, site_name string, state_code string, country_code string, "
                   "poi_id_name string",
    "target_groups": "target_group_id bigint, desc_gender string, desc_age string, min_age int",
    "opening_hours": "poi_id bigint, provider_id bigint, dayofweek int, open_hours array<int>",
    "special_opening_hours": "poi_id bigint, provider_id bigint, calendar_dt date",
    "census_records": "record_id bigint, split string, age double, workclass string, fnlwgt bigint, "
                      "education string, education_num bigint, marital_status string, occupation string, "
                      "relationship string, race string, sex string, capital_gain double, capital_loss double, "
                      "hours_per_week double, native_country string, label string",
    "stores": "store_id bigint, district_id bigint, store_name string, opened_dt date",
    "closed_days": "entity_kind string, entity_id bigint, calendar_dt date, is_closed boolean",
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Load ``<root>/<name>.parquet``; column pruning and filters reach the scan.

    Tables with a declared schema are read under it, which skips schema
    inference from file footers; other tables infer theirs.
    """
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, root).trackings``.

    Each table is opened once per ``Tables`` object (file listing and schema
    are resolved once); the DataFrames stay lazy.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._opened: dict[str, DataFrame] = {}
        self._sizes: dict[str, int] | None = None

    def dimension_sizes(self) -> dict[str, int]:
        """Row counts behind the size bounds of the visitor dimensions, in one action.

        ``pois`` and ``target_groups`` rows, all listed open hours and the
        providers with opening hours; computed once per ``Tables`` object
        (scalar subqueries, run together).
        """
        if self._sizes is None:
            from pyspark.sql import functions as F

            oh = self.opening_hours
            row = self.spark.range(1).select(
                self.pois.select(F.count(F.lit(1))).scalar().alias("pois"),
                self.target_groups.select(F.count(F.lit(1))).scalar().alias("target_groups"),
                oh.select(F.sum(F.coalesce(F.size("open_hours"), F.lit(0)).cast("bigint"))).scalar()
                .alias("open_hours"),
                oh.select(F.count_distinct("provider_id")).scalar().alias("providers"),
            ).first()
            self._sizes = {k: int(row[k] or 0) for k in ("pois", "target_groups", "open_hours", "providers")}
        return self._sizes

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._opened:
            self._opened[name] = read_table(self.spark, self.root, name)
        return self._opened[name]
