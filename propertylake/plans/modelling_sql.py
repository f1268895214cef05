"""SQL statements (DuckDB dialect) of the model jobs whose output is exact."""

from propertylake.plans.batch_sql import CLEAN_TRANSACTIONS_WITH_ID_SQL

_PRICED = f"WITH priced AS (SELECT * FROM ({CLEAN_TRANSACTIONS_WITH_ID_SQL}) WHERE price IS NOT NULL)"

_CATEGORY_COUNTS = f"""{_PRICED}, pairs AS (
  SELECT 'postcode' AS "column", CAST(postcode AS VARCHAR) AS value FROM priced
  UNION ALL SELECT 'property_type', CAST(property_type AS VARCHAR) FROM priced
  UNION ALL SELECT 'new_build', CAST(new_build AS VARCHAR) FROM priced
  UNION ALL SELECT 'tenure', CAST(tenure AS VARCHAR) FROM priced
  UNION ALL SELECT 'sale_category', CAST(sale_category AS VARCHAR) FROM priced
), ranked AS (
  SELECT "column", value, COUNT(*) AS rows,
         CAST(ROW_NUMBER() OVER (PARTITION BY "column" ORDER BY COUNT(*) DESC, value ASC) - 1 AS INTEGER) AS "index"
  FROM pairs WHERE value IS NOT NULL GROUP BY "column", value
)
"""

# Frequency rank of every price-model category value over priced sales.
CATEGORY_FREQUENCY_INDEX_SQL = f'{_CATEGORY_COUNTS} SELECT "column", value, rows, "index" FROM ranked'


def _index_of(column: str) -> str:
    return (
        f"CAST(COALESCE((SELECT r.\"index\" FROM ranked r WHERE r.\"column\" = '{column}' AND r.value = CAST(p.{column} AS VARCHAR)), "
        f"(SELECT COUNT(*) FROM ranked r WHERE r.\"column\" = '{column}')) AS DOUBLE)"
    )


# The five indices as a feature list, price as the label.
PRICE_FEATURE_VECTORS_SQL = (
    f"{_CATEGORY_COUNTS} SELECT p.transaction_id, ["
    + ", ".join(_index_of(c) for c in ["postcode", "property_type", "new_build", "tenure", "sale_category"])
    + "] AS features, CAST(p.price AS DOUBLE) AS label FROM priced p"
)

# Hash bucket of the id and the side it puts the sale on.
KEYED_TRAIN_TEST_SPLIT_SQL = f"""{_PRICED}, bucketed AS (
  SELECT transaction_id, CAST(('0x' || substr(md5('42:' || transaction_id), 1, 8))::BIGINT % 100 AS INTEGER) AS bucket FROM priced
)
SELECT transaction_id, bucket, CASE WHEN bucket < 80 THEN 'train' ELSE 'test' END AS split FROM bucketed
"""

_TRAINING_FLIGHTS = """WITH training AS (
  SELECT Month, DayofMonth, FlightNum, CRSDepTime, DepDelay, Distance, CRSArrTime, Diverted, Cancelled,
         UniqueCarrier, Origin, Dest, Label
  FROM flights
  WHERE Month IS NOT NULL AND DayofMonth IS NOT NULL AND FlightNum IS NOT NULL AND CRSDepTime IS NOT NULL
    AND DepDelay IS NOT NULL AND Distance IS NOT NULL AND CRSArrTime IS NOT NULL AND Diverted IS NOT NULL
    AND Cancelled IS NOT NULL AND Label IS NOT NULL
)"""

# Flights usable for training: all nine numbers and the label present.
FLIGHT_TRAINING_ROWS_SQL = f"{_TRAINING_FLIGHTS} SELECT * FROM training"

_CODE_INDEX = f"""{_TRAINING_FLIGHTS}, pairs AS (
  SELECT 'UniqueCarrier' AS "column", UniqueCarrier AS value FROM training
  UNION ALL SELECT 'Origin', Origin FROM training
  UNION ALL SELECT 'Dest', Dest FROM training
), ranked AS (
  SELECT "column", value, COUNT(*) AS rows,
         CAST(ROW_NUMBER() OVER (PARTITION BY "column" ORDER BY COUNT(*) DESC, value ASC) - 1 AS INTEGER) AS "index"
  FROM pairs WHERE value IS NOT NULL GROUP BY "column", value
), indexed AS (
  SELECT *, CAST(COUNT(*) OVER (PARTITION BY "column") + 1 AS INTEGER) AS width FROM ranked
)
"""

# Frequency index of the flight codes with one-hot widths.
FLIGHT_CATEGORY_INDEX_SQL = f'{_CODE_INDEX} SELECT "column", value, rows, "index", width FROM indexed'

_NUMERIC = ["Month", "DayofMonth", "FlightNum", "CRSDepTime", "DepDelay", "Distance", "CRSArrTime", "Diverted", "Cancelled"]

# Sample standard deviation of every feature: numbers, then one-hot slots.
FLIGHT_FEATURE_SCALES_SQL = (
    _CODE_INDEX
    + ", n AS (SELECT COUNT(*) AS n FROM training), slots AS ("
    + " SELECT \"column\", value, rows, \"index\", width FROM indexed"
    + " UNION ALL SELECT 'UniqueCarrier', NULL, (SELECT COUNT(*) FROM training WHERE UniqueCarrier IS NULL),"
    + " (SELECT COUNT(*) FROM indexed WHERE \"column\" = 'UniqueCarrier'), NULL"
    + " UNION ALL SELECT 'Origin', NULL, (SELECT COUNT(*) FROM training WHERE Origin IS NULL),"
    + " (SELECT COUNT(*) FROM indexed WHERE \"column\" = 'Origin'), NULL"
    + " UNION ALL SELECT 'Dest', NULL, (SELECT COUNT(*) FROM training WHERE Dest IS NULL),"
    + " (SELECT COUNT(*) FROM indexed WHERE \"column\" = 'Dest'), NULL"
    + "), offsets AS ("
    + " SELECT 'UniqueCarrier' AS \"column\", 9 AS \"offset\""
    + " UNION ALL SELECT 'Origin', 9 + (SELECT COUNT(*) + 1 FROM indexed WHERE \"column\" = 'UniqueCarrier')"
    + " UNION ALL SELECT 'Dest', 9 + (SELECT COUNT(*) + 2 FROM indexed WHERE \"column\" IN ('UniqueCarrier', 'Origin'))"
    + ") "
    + " UNION ALL ".join(
        f"SELECT {i} AS position, '{c}' AS feature, stddev_samp(CAST({c} AS DOUBLE)) AS std FROM training"
        for i, c in enumerate(_NUMERIC)
    )
    + " UNION ALL SELECT CAST(o.\"offset\" + s.\"index\" AS INTEGER), s.\"column\" || '=' || COALESCE(s.value, '?'),"
    + " sqrt(CAST(s.rows AS DOUBLE) * (n.n - s.rows) / (CAST(n.n AS DOUBLE) * (n.n - 1)))"
    + " FROM slots s JOIN offsets o USING (\"column\"), n"
)

# Exact AUC of departure delay as a score: the Mann-Whitney statistic.
FLIGHT_DELAY_AUC_SQL = """
WITH rows AS (SELECT CAST(DepDelay AS DOUBLE) AS score, Label FROM flights WHERE DepDelay IS NOT NULL AND Label IS NOT NULL),
per_score AS (
  SELECT score, COUNT(*) FILTER (WHERE Label = 1) AS pos, COUNT(*) FILTER (WHERE Label = 0) AS neg FROM rows GROUP BY score
), cumulative AS (
  SELECT *, COALESCE(SUM(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below FROM per_score
), totals AS (
  SELECT SUM(pos) AS positives, SUM(neg) AS negatives, SUM(pos * (neg_below + 0.5 * neg)) AS wins FROM cumulative
)
SELECT CASE WHEN positives > 0 AND negatives > 0 THEN CAST(wins AS DOUBLE) / (CAST(positives AS DOUBLE) * negatives) END AS auc,
       CAST(positives AS BIGINT) AS positives, CAST(negatives AS BIGINT) AS negatives
FROM totals
"""
