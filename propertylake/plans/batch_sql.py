"""SQL statements (DuckDB dialect) stating what each batch job returns.

Written independently of the DataFrame code, over the input tables
registered as views under their own names. Tests run each statement in
DuckDB and compare its rows with the job's.
"""



def clean_sql(source: str) -> str:
    """Clean rows with their id over the raw-shaped relation ``source``."""
    return CLEAN_TEMPLATE.format(source=source)


# The clean table with the sale id: typed price and date, coded categories,
# filled text.
CLEAN_TEMPLATE = r"""
SELECT
  transaction_id,
  CASE WHEN regexp_full_match(trim(price), '[+-]?[0-9]+') THEN TRY_CAST(trim(price) AS BIGINT) END AS price,
  CASE WHEN regexp_full_match(transfer_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T][0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}([.][0-9]+)?)?(Z|[+-][0-9]{{2}}(:?[0-9]{{2}})?)?)?')
       THEN TRY_CAST(substr(transfer_date, 1, 10) AS DATE) END AS transfer_date,
  COALESCE(postcode, 'UNKNOWN') AS postcode,
  CAST(CASE property_type WHEN 'D' THEN 1 WHEN 'Detached' THEN 1 WHEN 'S' THEN 2 WHEN 'Semi-Detached' THEN 2
       WHEN 'T' THEN 3 WHEN 'Terraced' THEN 3 WHEN 'F' THEN 4 WHEN 'Flat/Maisonette' THEN 4
       WHEN 'O' THEN 5 WHEN 'Other' THEN 5 END AS INTEGER) AS property_type,
  CAST(CASE WHEN new_build = 'Y' THEN 1 ELSE 0 END AS INTEGER) AS new_build,
  CAST(CASE tenure WHEN 'F' THEN 1 WHEN 'Freehold' THEN 1 WHEN 'L' THEN 2 WHEN 'Leasehold' THEN 2
       WHEN 'U' THEN 3 END AS INTEGER) AS tenure,
  COALESCE(paon, '0') AS paon,
  COALESCE(saon, '0') AS saon,
  COALESCE(locality, 'UNKNOWN') AS locality,
  COALESCE(district, 'UNKNOWN') AS district,
  COALESCE(county, 'UNKNOWN') AS county,
  CAST(CASE WHEN sale_category = 'A' THEN 1 ELSE 0 END AS INTEGER) AS sale_category
FROM {source}
"""
CLEAN_TRANSACTIONS_WITH_ID_SQL = clean_sql("transfers_raw")

# The clean table as the cleaning job writes it: the id dropped.
CLEAN_TRANSACTIONS_SQL = f"""
SELECT * EXCLUDE (transaction_id) FROM ({CLEAN_TRANSACTIONS_WITH_ID_SQL})
"""

_WITH_CLEAN = f"WITH clean AS ({CLEAN_TRANSACTIONS_WITH_ID_SQL}), dated AS (SELECT *, CAST(year(transfer_date) AS INTEGER) AS year FROM clean)"

# Clean rows plus their transfer year.
CLEAN_BY_YEAR_SQL = f"""
{_WITH_CLEAN}
SELECT * EXCLUDE (transaction_id) FROM dated
"""

# Priced sales and their total per transfer year.
YEARLY_TOTALS_SQL = f"""
{_WITH_CLEAN}
SELECT year, COUNT(price) AS transactions, CAST(SUM(price) AS BIGINT) AS total_value
FROM dated GROUP BY year
"""

_YEARLY_WITH_AVERAGE = f"""
{_WITH_CLEAN}, totals AS (
  SELECT year, COUNT(price) AS transactions, CAST(SUM(price) AS BIGINT) AS total_value
  FROM dated GROUP BY year
), averaged AS (
  SELECT *, CAST(total_value AS DOUBLE) / NULLIF(transactions, 0) AS avg_value FROM totals
)
"""

# Earliest ten year groups, the NULL year first and taking a slot.
YEARLY_REPORT_SQL = f"""
{_YEARLY_WITH_AVERAGE}
SELECT * FROM averaged ORDER BY year ASC NULLS FIRST LIMIT 10
"""

# Newest ten non-NULL years, in ascending order.
YEARLY_REPORT_LATEST_SQL = f"""
{_YEARLY_WITH_AVERAGE}
SELECT * FROM (SELECT * FROM averaged WHERE year IS NOT NULL ORDER BY year DESC LIMIT 10) ORDER BY year
"""

_LABELLED = f"""
{_WITH_CLEAN}, labelled AS (
  SELECT year, 'tenure' AS dimension, CASE tenure WHEN 1 THEN 'Freehold' WHEN 2 THEN 'Leasehold' END AS type, price FROM dated
  UNION ALL
  SELECT year, 'age' AS dimension, CASE new_build WHEN 1 THEN 'New' WHEN 0 THEN 'Old' END AS type, price FROM dated
)
"""

# Tenure and age labels: all sales counted, priced total, total over count.
CATEGORY_REPORT_SQL = f"""
{_LABELLED}
SELECT dimension, type, COUNT(*) AS transactions, CAST(SUM(price) AS BIGINT) AS total_value,
       CAST(SUM(price) AS DOUBLE) / COUNT(*) AS avg_value
FROM labelled WHERE type IS NOT NULL GROUP BY dimension, type
"""

# The category report within each transfer year.
YEARLY_CATEGORY_REPORT_SQL = f"""
{_LABELLED}
SELECT year, dimension, type, COUNT(*) AS transactions, CAST(SUM(price) AS BIGINT) AS total_value,
       CAST(SUM(price) AS DOUBLE) / COUNT(*) AS avg_value
FROM labelled WHERE type IS NOT NULL GROUP BY year, dimension, type
"""

# Each label's share of its dimension's sales.
CATEGORY_SHARES_SQL = f"""
{_LABELLED}, report AS (
  SELECT dimension, type, COUNT(*) AS transactions FROM labelled WHERE type IS NOT NULL GROUP BY dimension, type
)
SELECT dimension, type, transactions,
       CAST(transactions AS DOUBLE) / SUM(transactions) OVER (PARTITION BY dimension) AS share
FROM report
"""

# Property type labels: all sales counted, priced total over count.
PROPERTY_TYPE_REPORT_SQL = f"""
{_WITH_CLEAN}
SELECT CASE property_type WHEN 1 THEN 'Detached' WHEN 2 THEN 'Semi-Detached' WHEN 3 THEN 'Terraced'
            WHEN 4 THEN 'Flat/Maisonette' WHEN 5 THEN 'Other' END AS type,
       COUNT(*) AS transactions, CAST(SUM(price) AS BIGINT) AS total_value,
       CAST(SUM(price) AS DOUBLE) / COUNT(*) AS avg_value
FROM dated WHERE property_type IS NOT NULL GROUP BY 1
"""

_COUNTY_AVERAGES = f"""
{_WITH_CLEAN}, averages AS (SELECT county, AVG(price) AS avg_value FROM clean GROUP BY county),
ranked AS (
  SELECT county, avg_value,
         CAST(ROW_NUMBER() OVER (ORDER BY avg_value DESC NULLS LAST, county ASC) AS INTEGER) AS position
  FROM averages
)
"""

# Mean priced sale per county, ranked dearest first.
COUNTY_REPORT_SQL = f"""
{_COUNTY_AVERAGES}
SELECT county, avg_value, position FROM ranked
"""

# County averages with their coordinates, NULL where no row matches.
COUNTY_MAP_POINTS_SQL = f"""
{_COUNTY_AVERAGES}
SELECT a.county, a.avg_value, c.latitude, c.longitude
FROM averages a LEFT JOIN county_coords c ON a.county = c.county
"""

# Unweighted mean of county averages.
NATIONAL_AVERAGE_SQL = f"""
{_COUNTY_AVERAGES}
SELECT AVG(avg_value) AS avg_value FROM averages
"""

# County ranking with the average as whole pounds, halves to even.
COUNTY_REPORT_DISPLAY_SQL = f"""
{_COUNTY_AVERAGES}
SELECT county, position,
       CASE WHEN avg_value IS NOT NULL
            THEN '£' || format('{{:,}}', CAST(round_even(avg_value, 0) AS BIGINT)) END AS avg_text
FROM ranked
"""

# Priced counts, totals and averages per county and year.
COUNTY_YEARLY_TOTALS_SQL = f"""
{_WITH_CLEAN}
SELECT county, year, COUNT(price) AS transactions, CAST(SUM(price) AS BIGINT) AS total_value,
       CAST(SUM(price) AS DOUBLE) / NULLIF(COUNT(price), 0) AS avg_value
FROM dated GROUP BY county, year
"""

# Priced counts, totals and averages per transfer year and month.
MONTHLY_TOTALS_SQL = f"""
{_WITH_CLEAN}
SELECT year, CAST(month(transfer_date) AS INTEGER) AS month, COUNT(price) AS transactions,
       CAST(SUM(price) AS BIGINT) AS total_value, CAST(SUM(price) AS DOUBLE) / NULLIF(COUNT(price), 0) AS avg_value
FROM dated GROUP BY 1, 2
"""

# County yearly averages beside the county's previous occurring year.
COUNTY_PRICE_TREND_SQL = f"""
{_WITH_CLEAN}, yearly AS (
  SELECT county, year, AVG(price) AS avg_value FROM dated WHERE year IS NOT NULL GROUP BY county, year
)
SELECT county, year, avg_value,
       LAG(year) OVER (PARTITION BY county ORDER BY year) AS previous_year,
       LAG(avg_value) OVER (PARTITION BY county ORDER BY year) AS previous_avg_value,
       avg_value - LAG(avg_value) OVER (PARTITION BY county ORDER BY year) AS change
FROM yearly
"""

# Clean counties with no coordinates row of the same text.
COUNTIES_WITHOUT_COORDS_SQL = f"""
{_WITH_CLEAN}
SELECT county, COUNT(*) AS rows FROM clean
WHERE county NOT IN (SELECT county FROM county_coords WHERE county IS NOT NULL)
GROUP BY county
"""

# Rows whose building number or unit is not a 32-bit integer.
SEARCH_FIELD_LOSSES_SQL = f"""
{_WITH_CLEAN}
SELECT 'paon' AS field,
       COUNT(*) FILTER (WHERE NOT (regexp_full_match(trim(paon), '[+-]?[0-9]+') AND TRY_CAST(trim(paon) AS INTEGER) IS NOT NULL)) AS rows
FROM clean
UNION ALL
SELECT 'saon' AS field,
       COUNT(*) FILTER (WHERE NOT (regexp_full_match(trim(saon), '[+-]?[0-9]+') AND TRY_CAST(trim(saon) AS INTEGER) IS NOT NULL)) AS rows
FROM clean
"""

# Raw code values that no code table accepts, NULL included.
UNMAPPED_CODE_VALUES_SQL = r"""
WITH pairs AS (
  SELECT 'property_type' AS field, property_type AS raw_value FROM transfers_raw
  UNION ALL SELECT 'tenure', tenure FROM transfers_raw
  UNION ALL SELECT 'new_build', new_build FROM transfers_raw
  UNION ALL SELECT 'sale_category', sale_category FROM transfers_raw
)
SELECT field, raw_value, COUNT(*) AS rows FROM pairs
WHERE raw_value IS NULL OR NOT (
     (field = 'property_type' AND raw_value IN ('D', 'S', 'T', 'F', 'O', 'Detached', 'Semi-Detached', 'Terraced', 'Flat/Maisonette', 'Other'))
  OR (field = 'tenure' AND raw_value IN ('F', 'L', 'U', 'Freehold', 'Leasehold'))
  OR (field = 'new_build' AND raw_value IN ('Y', 'N'))
  OR (field = 'sale_category' AND raw_value IN ('A', 'B')))
GROUP BY field, raw_value
"""

# Present date texts that do not parse.
INVALID_TRANSFER_DATES_SQL = r"""
SELECT transfer_date AS raw_value, COUNT(*) AS rows FROM transfers_raw
WHERE transfer_date IS NOT NULL AND (
  NOT regexp_full_match(transfer_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?')
  OR TRY_CAST(substr(transfer_date, 1, 10) AS DATE) IS NULL)
GROUP BY transfer_date
"""

# Present price texts that are not whole numbers.
UNPARSED_PRICES_SQL = r"""
SELECT price AS raw_value, COUNT(*) AS rows FROM transfers_raw
WHERE price IS NOT NULL AND NOT regexp_full_match(trim(price), '[+-]?[0-9]+')
GROUP BY price
"""

# Ids in two or more rows, with distinct and changed-status counts.
REPEATED_TRANSACTION_IDS_SQL = r"""
WITH per_id AS (
  SELECT transaction_id, COUNT(*) AS rows,
         COUNT(*) FILTER (WHERE record_status = 'C') AS changed_rows
  FROM transfers_raw GROUP BY transaction_id HAVING COUNT(*) >= 2
), distinct_rows AS (
  SELECT transaction_id, COUNT(*) AS distinct_rows FROM (SELECT DISTINCT * FROM transfers_raw) GROUP BY transaction_id
)
SELECT p.transaction_id, p.rows, d.distinct_rows, p.changed_rows
FROM per_id p JOIN distinct_rows d USING (transaction_id)
"""

LATEST_SALE_VERSIONS_SQL = """
SELECT * FROM sale_updates
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY record_status IS NOT DISTINCT FROM 'C' DESC, file_month DESC, row_no DESC) = 1
"""
