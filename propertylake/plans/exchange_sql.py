"""SQL statements (DuckDB dialect) of the format-exchange jobs."""

from propertylake.plans.batch_sql import CLEAN_TRANSACTIONS_WITH_ID_SQL

_RAW = [
    "transaction_id", "price", "transfer_date", "postcode", "property_type", "new_build", "tenure", "paon",
    "saon", "street", "locality", "town", "district", "county", "sale_category", "record_status",
]

# Raw rows as CSV gives them back: empty text becomes NULL, all else unchanged.
CSV_ROUND_TRIP_SQL = "SELECT " + ", ".join(f"NULLIF({c}, '') AS {c}" for c in _RAW) + " FROM transfers_raw"

_FLIGHT_COLUMNS = [
    "ActualElapsedTime", "AirTime", "ArrDelay", "ArrTime", "CRSArrTime", "CRSDepTime", "CRSElapsedTime",
    "CancellationCode", "Cancelled", "CarrierDelay", "DayOfWeek", "DayofMonth", "DepDelay", "DepTime", "Dest",
    "Distance", "Diverted", "FlightNum", "LateAircraftDelay", "Month", "NASDelay", "Origin", "SecurityDelay",
    "TailNum", "TaxiIn", "TaxiOut", "UniqueCarrier", "WeatherDelay", "Year", "Label",
]
_FLIGHT_TEXT = {"CancellationCode", "Dest", "Origin", "TailNum", "UniqueCarrier"}

# Flights as the NA-for-missing CSV gives them back: only the text NA turns NULL.
READ_FLIGHT_CSV_SQL = "SELECT " + ", ".join(
    f"NULLIF({c}, 'NA') AS {c}" if c in _FLIGHT_TEXT else c for c in _FLIGHT_COLUMNS
) + " FROM flights"

# External field name of each engine column, in feed order.
_EXTERNAL = [
    ("transaction_id", "Transaction_unique_identifier"), ("price", "price"), ("transfer_date", "Date_of_Transfer"),
    ("postcode", "postcode"), ("property_type", "Property_Type"), ("new_build", "Old/New"), ("tenure", "Duration"),
    ("paon", "PAON"), ("saon", "SAON"), ("street", "Street"), ("locality", "Locality"), ("town", "Town/City"),
    ("district", "District"), ("county", "County"), ("sale_category", "PPDCategory_Type"),
    ("record_status", "Record_Status - monthly_file_only"),
]


def _field(external: str) -> str:
    path = f"'$.\"{external}\"'"
    return (
        f"CASE json_type(obj, {path}) WHEN 'VARCHAR' THEN json_extract_string(obj, {path}) "
        f"WHEN 'NULL' THEN NULL ELSE CAST(json_extract(obj, {path}) AS VARCHAR) END"
    )


_CLASSIFIED = r"""
WITH texts AS (
  SELECT "partition", "offset", value, TRY(decode(value)) AS text FROM sale_messages
), typed AS (
  SELECT *, CASE WHEN text IS NOT NULL AND json_valid(text) THEN json_type(text) END AS kind FROM texts
), classified AS (
  SELECT *,
    CASE
      WHEN kind = 'OBJECT' THEN FALSE
      WHEN kind = 'ARRAY' THEN NOT COALESCE(list_bool_and(list_transform(CAST(json_extract(text, '$[*]') AS JSON[]), lambda e: json_type(e) = 'OBJECT')), TRUE)
      ELSE TRUE
    END AS rejected
  FROM typed
)
"""

# One row per sale object of every message that is not rejected.
DECODE_SALE_MESSAGES_SQL = _CLASSIFIED + r""", objects AS (
  SELECT "partition", "offset", 0 AS element, CAST(text AS JSON) AS obj FROM classified WHERE NOT rejected AND kind = 'OBJECT'
  UNION ALL
  SELECT "partition", "offset", CAST(u.i - 1 AS INTEGER) AS element, u.e AS obj
  FROM classified, UNNEST(CAST(json_extract(text, '$[*]') AS JSON[])) WITH ORDINALITY AS u(e, i)
  WHERE NOT rejected AND kind = 'ARRAY'
)
SELECT "partition", "offset", element, """ + ", ".join(f"{_field(ext)} AS {name}" for name, ext in _EXTERNAL) + """
FROM objects
"""

# Messages that are not UTF-8 JSON objects or arrays of objects.
REJECT_SALE_MESSAGES_SQL = _CLASSIFIED + """
SELECT "partition", "offset", value FROM classified WHERE rejected
"""

# Typed search documents of the clean rows with their id.
EXPORT_SEARCH_DOCUMENTS_SQL = f"""
WITH clean AS ({CLEAN_TRANSACTIONS_WITH_ID_SQL})
SELECT transaction_id,
       TRY_CAST(price AS INTEGER) AS price,
       strftime(transfer_date, '%m/%d/%Y') AS transfer_date,
       postcode, property_type, new_build, tenure,
       CASE WHEN regexp_full_match(trim(paon), '[+-]?[0-9]+') THEN TRY_CAST(trim(paon) AS INTEGER) END AS paon,
       CASE WHEN regexp_full_match(trim(saon), '[+-]?[0-9]+') THEN TRY_CAST(trim(saon) AS INTEGER) END AS saon,
       locality, district, county, sale_category
FROM clean
"""

# Per topic partition: messages earlier than a message at a lower offset, and the largest gap.
LATE_MESSAGE_REPORT_SQL = """
WITH ordered AS (
  SELECT topic, "partition", "timestamp",
         MAX("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_max
  FROM sale_messages
)
SELECT topic, "partition", COUNT(*) AS messages,
       COUNT(*) FILTER (WHERE "timestamp" < earlier_max) AS late_messages,
       MAX(CASE WHEN "timestamp" < earlier_max THEN (epoch_us(earlier_max) - epoch_us("timestamp")) / 1000000.0 END) AS max_lag_seconds
FROM ordered GROUP BY topic, "partition"
"""
