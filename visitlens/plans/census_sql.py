"""Reference SQL (DuckDB dialect) for the census preparation jobs."""

_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)"
_CATS = ["workclass", "education", "marital_status", "occupation", "relationship", "race", "sex", "native_country"]


def _clean(expr: str) -> str:
    return f"nullif(trim({expr}, {_WS}), '')"


_LABEL_CLEAN = _clean("replace(label, '.', '')")
_LABEL_INDEX = f"CAST(CASE {_LABEL_CLEAN} WHEN '>50K' THEN 0 WHEN '<=50K' THEN 1 ELSE -1 END AS INTEGER)"

_VALID = f"""
valid AS (
  SELECT record_id, split, age, capital_gain, coalesce(capital_loss, 0.0) AS capital_loss, hours_per_week,
         {", ".join(f"{_clean(c)} AS {c}" for c in _CATS)}, label
  FROM census_records
  WHERE age IS NOT NULL AND capital_gain IS NOT NULL AND hours_per_week IS NOT NULL
),
ranges AS (
  SELECT min(age) AS age_lo, max(age) AS age_hi, min(capital_gain) AS capital_gain_lo,
         max(capital_gain) AS capital_gain_hi, min(capital_loss) AS capital_loss_lo,
         max(capital_loss) AS capital_loss_hi, min(hours_per_week) AS hours_per_week_lo,
         max(hours_per_week) AS hours_per_week_hi
  FROM valid WHERE split = 'train'
),
tokens AS (
  {" UNION ALL ".join(f"SELECT '{c}' AS feature, {c} AS token FROM valid WHERE split = 'train'" for c in _CATS)}
),
vocab AS (
  SELECT feature, token,
         CAST(row_number() OVER (PARTITION BY feature ORDER BY frequency DESC, token DESC) - 1 AS BIGINT) AS token_id,
         CAST(frequency AS BIGINT) AS frequency,
         CAST(count(*) OVER (PARTITION BY feature) AS BIGINT) AS vocab_size
  FROM (SELECT feature, token, count(*) AS frequency FROM tokens
        WHERE token IS NOT NULL AND NOT regexp_matches(token, '[\\n\\r]') GROUP BY 1, 2)
),
sizes AS (
  SELECT f.feature, coalesce(max(v.vocab_size), 0) AS n
  FROM (SELECT unnest({_CATS!r}) AS feature) f LEFT JOIN vocab v ON v.feature = f.feature GROUP BY 1
)"""


def _scaled(c: str) -> str:
    return (f"CASE WHEN r.{c}_lo = r.{c}_hi THEN 1.0 / (1.0 + exp(-v.{c})) "
            f"ELSE (v.{c} - r.{c}_lo) / (r.{c}_hi - r.{c}_lo) END")


def _encoded(c: str) -> str:
    return (f"coalesce((SELECT token_id FROM vocab x WHERE x.feature = '{c}' AND x.token = v.{c}), "
            f"(SELECT n FROM sizes WHERE feature = '{c}'))")


_NUMS = ["age", "capital_gain", "capital_loss", "hours_per_week"]

CENSUS_CLEAN_RECORDS_SQL = f"""
SELECT record_id, split, age, capital_gain, capital_loss, hours_per_week,
       {", ".join(f"{_clean(c)} AS {c}" for c in _CATS)},
       {_clean("replace(label, '.', '')")} AS label_clean, {_LABEL_INDEX} AS label_index
FROM census_records"""

CENSUS_QUARANTINE_SQL = """
SELECT record_id, split, 'missing_age' AS reason FROM census_records WHERE age IS NULL
UNION ALL SELECT record_id, split, 'missing_capital_gain' FROM census_records WHERE capital_gain IS NULL
UNION ALL SELECT record_id, split, 'missing_hours_per_week' FROM census_records WHERE hours_per_week IS NULL"""

CENSUS_RANGES_SQL = f"""WITH {_VALID}
SELECT 'age' AS feature, age_lo AS min_value, age_hi AS max_value FROM ranges
UNION ALL SELECT 'capital_gain', capital_gain_lo, capital_gain_hi FROM ranges
UNION ALL SELECT 'capital_loss', capital_loss_lo, capital_loss_hi FROM ranges
UNION ALL SELECT 'hours_per_week', hours_per_week_lo, hours_per_week_hi FROM ranges"""

CENSUS_VOCABULARY_SQL = f"WITH {_VALID} SELECT * FROM vocab"

CENSUS_SCALED_SQL = f"""WITH {_VALID}
SELECT v.record_id, v.split, {", ".join(f"{_scaled(c)} AS {c}" for c in _NUMS)}
FROM valid v, ranges r"""

CENSUS_SCALE_OPTIONAL_SQL = f"""WITH {_VALID}
SELECT v.record_id, v.split, v.capital_loss AS capital_loss_filled, {_scaled("capital_loss")} AS capital_loss_scaled
FROM valid v, ranges r"""

CENSUS_SCALED_OWN_RANGE_SQL = f"""WITH {_VALID},
own AS (
  SELECT split, {", ".join(f"min({c}) AS {c}_lo, max({c}) AS {c}_hi" for c in _NUMS)} FROM valid GROUP BY split
)
SELECT v.record_id, v.split,
       {", ".join(f"CASE WHEN o.{c}_hi = o.{c}_lo THEN NULL ELSE (v.{c} - o.{c}_lo) / (o.{c}_hi - o.{c}_lo) END AS {c}"
                  for c in _NUMS)}
FROM valid v JOIN own o ON o.split = v.split"""

CENSUS_ENCODED_SQL = f"""WITH {_VALID}
SELECT v.record_id, v.split, {", ".join(f"{_encoded(c)} AS {c}" for c in _CATS)}
FROM valid v"""

_ONE_HOT = (f"[CAST(({_LABEL_INDEX}) = 0 AS FLOAT), CAST(({_LABEL_INDEX}) = 1 AS FLOAT)]")

CENSUS_LABEL_ONE_HOT_SQL = f"""WITH {_VALID}
SELECT record_id, split, {_LABEL_INDEX} AS label_index, {_ONE_HOT} AS label FROM valid"""

_PREPARED = f"""WITH {_VALID},
prepared AS (
  SELECT v.record_id, v.split, {", ".join(f"CAST({_scaled(c)} AS FLOAT) AS {c}" for c in _NUMS)},
         {", ".join(f"{_encoded(c)} AS {c}" for c in _CATS)},
         {_ONE_HOT.replace("label", "v.label")} AS label
  FROM valid v, ranges r
)"""

PREPARE_CENSUS_FEATURES_SQL = _PREPARED + "\nSELECT * FROM prepared"

CENSUS_TRANSFORM_RELOAD_SQL = _PREPARED + "\nSELECT * FROM prepared WHERE split = 'test'"

CENSUS_FEATURES_EXPORT_SQL = _PREPARED + f"""
SELECT {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in _NUMS)}, {", ".join(_CATS)},
       CAST(label[1] AS DOUBLE) AS label
FROM prepared WHERE split = 'train'"""

CENSUS_SPLIT_FRACTION_SQL = _PREPARED + """
SELECT *, CASE WHEN CAST(('0x' || substr(md5('42:' || CAST(record_id AS VARCHAR)), 1, 8)) AS BIGINT)
                    / 4294967296.0 < 0.1 THEN 'kept' ELSE 'rest' END AS side
FROM prepared WHERE split = 'train'"""

CENSUS_SAMPLE_FRACTION_SQL = _PREPARED + """
SELECT * FROM prepared WHERE split = 'train'
  AND CAST(('0x' || substr(md5('42:' || CAST(record_id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0 < 0.1"""

CENSUS_SAMPLE_N_SQL = _PREPARED + """
SELECT * FROM prepared WHERE split = 'train'
ORDER BY CAST(('0x' || substr(md5('42:' || CAST(record_id AS VARCHAR)), 1, 8)) AS BIGINT), record_id LIMIT 3"""

CENSUS_FEATURE_SCHEMA_SQL = f"""WITH {_VALID}
SELECT feature, 'scaled' AS kind, 'float' AS spark_type, 1 AS length,
       CAST(NULL AS BIGINT) AS domain_min, CAST(NULL AS BIGINT) AS domain_max
FROM (SELECT unnest({_NUMS!r}) AS feature)
UNION ALL SELECT feature, 'category', 'bigint', 1, 0, n FROM sizes
UNION ALL SELECT 'label', 'label', 'array<float>', 2, NULL, NULL"""

CENSUS_SAMPLE_EXPORT_SQL = _PREPARED + f"""
SELECT {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in _NUMS)}, {", ".join(_CATS)},
       CAST(label[1] AS DOUBLE) AS label
FROM prepared WHERE split = 'train'
ORDER BY CAST(('0x' || substr(md5('42:' || CAST(record_id AS VARCHAR)), 1, 8)) AS BIGINT), record_id LIMIT 3"""
