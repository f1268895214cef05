"""SQL statements (DuckDB dialect) of the streaming jobs' final results.

A stream's final output over the whole stored topic equals a batch query
over the decoded records, so each statement decodes ``sale_messages``,
turns empty text into NULL and then states the result.
"""

from propertylake.plans.batch_sql import CLEAN_TRANSACTIONS_WITH_ID_SQL, clean_sql
from propertylake.plans.exchange_sql import DECODE_SALE_MESSAGES_SQL, REJECT_SALE_MESSAGES_SQL

_RAW = [
    "transaction_id", "price", "transfer_date", "postcode", "property_type", "new_build", "tenure", "paon",
    "saon", "street", "locality", "town", "district", "county", "sale_category", "record_status",
]

_RECORDS = (
    f"WITH decoded AS ({DECODE_SALE_MESSAGES_SQL}), records AS (SELECT "
    + ", ".join(f"NULLIF({c}, '') AS {c}" for c in _RAW)
    + " FROM decoded)"
)
_CLEAN = f"{_RECORDS}, clean AS ({clean_sql('records')}), dated AS (SELECT *, CAST(year(transfer_date) AS INTEGER) AS year FROM clean)"

# Every decoded record as landed CSV gives it back: empty text as NULL.
LAND_SALE_STREAM_SQL = f"{_RECORDS} SELECT * FROM records"

# Each message's value as text; values that are not UTF-8 show as NULL.
PREVIEW_SALE_STREAM_SQL = 'SELECT "partition", "offset", TRY(decode(value)) AS text FROM sale_messages'

# Decoded records cleaned with their id.
STREAM_CLEAN_TRANSACTIONS_SQL = f"{_CLEAN} SELECT * FROM clean"

# Each distinct record cleaned with its id.
STREAM_UNIQUE_SALES_SQL = f"{_RECORDS}, once AS (SELECT DISTINCT {', '.join(_RAW)} FROM records) {clean_sql('once')}"

# Yearly priced counts, totals and averages over the decoded records.
STREAM_YEARLY_TOTALS_SQL = f"""{_CLEAN}
SELECT year, COUNT(price) AS transactions, CAST(SUM(price) AS BIGINT) AS total_value,
       CAST(SUM(price) AS DOUBLE) / NULLIF(COUNT(price), 0) AS avg_value
FROM dated GROUP BY year
"""

# Mean priced record per county.
STREAM_COUNTY_AVERAGES_SQL = f"{_CLEAN} SELECT county, AVG(price) AS avg_value FROM clean GROUP BY county"

# Tenure and age report over the decoded records.
STREAM_CATEGORY_REPORT_SQL = f"""{_CLEAN}, labelled AS (
  SELECT 'tenure' AS dimension, CASE tenure WHEN 1 THEN 'Freehold' WHEN 2 THEN 'Leasehold' END AS type, price FROM clean
  UNION ALL
  SELECT 'age' AS dimension, CASE new_build WHEN 1 THEN 'New' WHEN 0 THEN 'Old' END AS type, price FROM clean
)
SELECT dimension, type, COUNT(*) AS transactions, CAST(SUM(price) AS BIGINT) AS total_value,
       CAST(SUM(price) AS DOUBLE) / COUNT(*) AS avg_value
FROM labelled WHERE type IS NOT NULL GROUP BY dimension, type
"""

_DOCUMENTS = """
SELECT transaction_id,
       TRY_CAST(price AS INTEGER) AS price,
       strftime(transfer_date, '%m/%d/%Y') AS transfer_date,
       postcode, property_type, new_build, tenure,
       CASE WHEN regexp_full_match(trim(paon), '[+-]?[0-9]+') THEN TRY_CAST(trim(paon) AS INTEGER) END AS paon,
       CASE WHEN regexp_full_match(trim(saon), '[+-]?[0-9]+') THEN TRY_CAST(trim(saon) AS INTEGER) END AS saon,
       locality, district, county, sale_category
FROM clean
"""

# Search documents of the decoded records.
STREAM_SEARCH_DOCUMENTS_SQL = _CLEAN + _DOCUMENTS

# The search document of each id's last record, by message time and place.
STREAM_SEARCH_INDEX_SQL = f"""WITH decoded AS ({DECODE_SALE_MESSAGES_SQL}), records AS (
  SELECT {", ".join(f"NULLIF({c}, '') AS {c}" for c in _RAW)}
  FROM (SELECT d.*, m."timestamp" FROM decoded d JOIN sale_messages m USING ("partition", "offset")) placed
  WHERE placed.transaction_id <> ''
  QUALIFY row_number() OVER (PARTITION BY placed.transaction_id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC, element DESC) = 1
), clean AS ({clean_sql("records")})
{_DOCUMENTS}"""

# Arriving sales beside the last sale of the home before, stored or arrived.
STREAM_RESALE_NOTICES_SQL = f"""{_CLEAN}, daily AS (
  SELECT postcode, paon, saon, transfer_date, MAX(price) AS price, bool_or(arrived) AS arrived
  FROM (SELECT *, TRUE AS arrived FROM clean UNION ALL SELECT *, FALSE FROM ({CLEAN_TRANSACTIONS_WITH_ID_SQL})) sales
  WHERE price > 0 AND transfer_date IS NOT NULL AND postcode <> 'UNKNOWN' AND paon <> '0' GROUP BY ALL
)
SELECT now.* EXCLUDE (arrived), before.transfer_date AS previous_date, before.price AS previous_price, now.price / before.price AS growth
FROM daily now ASOF JOIN daily before
  ON now.postcode = before.postcode AND now.paon = before.paon AND now.saon = before.saon AND now.transfer_date > before.transfer_date
WHERE now.arrived
"""

# The dashboard's lines over all decoded records.
SALE_FEED_SQL = f"""{_CLEAN}
SELECT * FROM (
  SELECT 'yearly' AS report, CAST(year AS VARCHAR) AS label, COUNT(price) AS transactions, CAST(SUM(price) AS BIGINT) AS total_value,
         CAST(SUM(price) AS DOUBLE) / NULLIF(COUNT(price), 0) AS avg_value
  FROM dated WHERE year IS NOT NULL GROUP BY year ORDER BY year DESC LIMIT 10
)
UNION ALL
SELECT 'category', type, transactions, total_value, avg_value FROM ({STREAM_CATEGORY_REPORT_SQL})
UNION ALL
SELECT 'county', county, COUNT(price), CAST(SUM(price) AS BIGINT), CAST(SUM(price) AS DOUBLE) / NULLIF(COUNT(price), 0) FROM clean GROUP BY county
"""

# Messages by hour, those over a day behind their partition counted apart.
HOURLY_FEED_REPORT_SQL = f"""
WITH ordered AS (
  SELECT *, MAX("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
  FROM sale_messages
), decoded AS (SELECT "partition", "offset", COUNT(*) AS records FROM ({DECODE_SALE_MESSAGES_SQL}) GROUP BY ALL
), rejected AS (SELECT "partition", "offset", 1 AS rejected FROM ({REJECT_SALE_MESSAGES_SQL}))
SELECT date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AS hour,
       COUNT(*) FILTER (WHERE newest IS NULL OR "timestamp" >= newest - INTERVAL 24 HOUR) AS messages,
       COUNT(*) FILTER (WHERE "timestamp" < newest - INTERVAL 24 HOUR) AS late,
       CAST(COALESCE(SUM(records), 0) AS BIGINT) AS records, CAST(COALESCE(SUM(rejected), 0) AS BIGINT) AS rejected
FROM ordered LEFT JOIN decoded USING ("partition", "offset") LEFT JOIN rejected USING ("partition", "offset") GROUP BY 1
"""
