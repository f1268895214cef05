"""SQL statements (DuckDB dialect) stating what the jobs over the stored clean table return."""

from propertylake.plans.batch_sql import (
    CATEGORY_REPORT_SQL,
    CLEAN_TRANSACTIONS_WITH_ID_SQL,
    COUNTIES_WITHOUT_COORDS_SQL,
    COUNTY_MAP_POINTS_SQL,
    LATEST_SALE_VERSIONS_SQL,
    YEARLY_REPORT_LATEST_SQL,
    clean_sql,
)

_CLEAN = f"clean AS ({CLEAN_TRANSACTIONS_WITH_ID_SQL})"
_SOLD = f"WITH {_CLEAN}, sold AS (SELECT *, CAST(year(transfer_date) AS INTEGER) AS year FROM clean WHERE price IS NOT NULL AND transfer_date IS NOT NULL AND property_type IS NOT NULL)"

# All lines of the yearly, category and county reports.
REFRESH_DASHBOARD_SQL = f"""
SELECT 'yearly' AS report, CAST(year AS VARCHAR) AS label, transactions, total_value, avg_value FROM ({YEARLY_REPORT_LATEST_SQL})
UNION ALL
SELECT 'category', type, transactions, total_value, avg_value FROM ({CATEGORY_REPORT_SQL})
UNION ALL
SELECT 'county', county, COUNT(price), CAST(SUM(price) AS BIGINT), CAST(SUM(price) AS DOUBLE) / NULLIF(COUNT(price), 0)
FROM ({CLEAN_TRANSACTIONS_WITH_ID_SQL}) GROUP BY county
"""

# Old rows of sales without a new version, and every new version once.
APPLY_MONTHLY_UPDATES_SQL = f"""
WITH {_CLEAN}, versions AS ({LATEST_SALE_VERSIONS_SQL})
SELECT * FROM clean WHERE transaction_id NOT IN (SELECT transaction_id FROM versions)
UNION ALL
{clean_sql("versions")}
"""

# Per year, the weighted mean of each cell's distance from its usual price.
HOUSE_PRICE_INDEX_SQL = f"""
{_SOLD}, usual AS (
  SELECT county, property_type, COUNT(*) AS n, AVG(ln(price)) AS g FROM sold WHERE price > 0 GROUP BY ALL
), yearly AS (
  SELECT county, property_type, year, COUNT(*) AS sales, AVG(ln(price)) AS g_year FROM sold WHERE price > 0 GROUP BY ALL
)
SELECT year, CAST(SUM(sales) AS BIGINT) AS sales, 100 * exp(SUM(n * (g_year - g)) / SUM(n)) AS price_index
FROM yearly JOIN usual USING (county, property_type) GROUP BY year
"""

# Consecutive sales of a home.
PROPERTY_RESALES_SQL = f"""
WITH daily AS (
  SELECT postcode, paon, saon, transfer_date, MAX(price) AS price FROM ({APPLY_MONTHLY_UPDATES_SQL})
  WHERE price > 0 AND transfer_date IS NOT NULL AND postcode <> 'UNKNOWN' AND paon <> '0' GROUP BY ALL
)
SELECT now.*, before.transfer_date AS previous_date, before.price AS previous_price, now.price / before.price AS growth
FROM daily now ASOF JOIN daily before
  ON now.postcode = before.postcode AND now.paon = before.paon AND now.saon = before.saon AND now.transfer_date > before.transfer_date
"""

# Each sale joined to its comparables.
COMPARABLE_SALES_SQL = f"""
{_SOLD}, placed AS (SELECT *, row_number() OVER () AS row FROM sold WHERE postcode <> 'UNKNOWN')
SELECT any_value(s.transaction_id) AS transaction_id, any_value(s.transfer_date) AS transfer_date, any_value(s.price) AS price,
       COUNT(c.price) AS comparables, CAST(median(c.price) AS DOUBLE) AS estimate
FROM placed s LEFT JOIN placed c
  ON s.postcode = c.postcode AND s.property_type = c.property_type AND s.transaction_id <> c.transaction_id
  AND s.transfer_date - c.transfer_date BETWEEN 1 AND 365
GROUP BY s.row
"""

# Sales ten times above or below the median of their county, type and year.
SUSPECT_PRICES_SQL = f"""
{_SOLD}, judged AS (SELECT *, CAST(median(price) OVER (PARTITION BY county, property_type, year) AS DOUBLE) AS median_price FROM sold)
SELECT transaction_id, county, property_type, year, price, median_price FROM judged
WHERE price > 10 * median_price OR price < median_price / 10
"""

# Every two sales of a home, compared directly.
DOUBLE_REGISTRATIONS_SQL = f"""
WITH sales AS (
  SELECT DISTINCT transaction_id, postcode, paon, saon, transfer_date, price FROM ({APPLY_MONTHLY_UPDATES_SQL})
  WHERE price > 0 AND transfer_date IS NOT NULL AND postcode <> 'UNKNOWN' AND paon <> '0'
)
SELECT a.transaction_id, b.transaction_id AS other_id, a.postcode, a.paon, a.saon, a.transfer_date, b.transfer_date AS other_date, a.price, b.price AS other_price
FROM sales a JOIN sales b ON a.postcode = b.postcode AND a.paon = b.paon AND a.saon = b.saon AND a.transaction_id < b.transaction_id
WHERE abs(a.transfer_date - b.transfer_date) <= 90 AND 10 * abs(a.price::HUGEINT - b.price) <= greatest(a.price, b.price)
"""

# Every point against every pixel around it.
PRICE_DENSITY_MAP_SQL = f"""
WITH placed AS (
  SELECT avg_value, 512 * pow(2, 5.5) * (longitude + 180) / 360 AS x,
         512 * pow(2, 5.5) * (1 - ln(tan(pi() / 4 + radians(latitude) / 2)) / pi()) / 2 AS y
  FROM ({COUNTY_MAP_POINTS_SQL}) WHERE abs(latitude) <= 85 AND abs(longitude) <= 180 AND avg_value IS NOT NULL
), near AS (
  SELECT CAST(floor(x) + i.d AS INTEGER) AS pixel_x, CAST(floor(y) + j.d AS INTEGER) AS pixel_y, avg_value,
         pow(floor(x) + i.d + 0.5 - x, 2) + pow(floor(y) + j.d + 0.5 - y, 2) AS apart
  FROM placed, (SELECT unnest(range(-52, 53)) AS d) i, (SELECT unnest(range(-52, 53)) AS d) j
)
SELECT pixel_x, pixel_y, SUM(avg_value * exp(-4.5 * apart / 2500)) AS density
FROM near WHERE apart <= 2500 AND pixel_x BETWEEN 0 AND 23169 AND pixel_y BETWEEN 0 AND 23169 GROUP BY pixel_x, pixel_y
"""

# Every unplaced name against every known one.
SUGGEST_COUNTIES_SQL = f"""
SELECT u.county, c.county AS suggestion, CAST(levenshtein(lower(trim(u.county, ' ')), lower(trim(c.county, ' '))) AS INTEGER) AS distance, u.rows
FROM ({COUNTIES_WITHOUT_COORDS_SQL}) u, county_coords c
WHERE u.county <> 'UNKNOWN' AND levenshtein(lower(trim(u.county, ' ')), lower(trim(c.county, ' '))) <= 1
QUALIFY distance = min(distance) OVER (PARTITION BY u.county)
"""

# A full recount after every month. The month leads each version's id, so that the cleaned rows still tell it.
UPDATE_REPORTS_BY_MONTH_SQL = f"""
WITH {_CLEAN}, months AS (SELECT DISTINCT file_month AS month FROM sale_updates), versions AS (
  SELECT u.* REPLACE (strftime(month, '%Y-%m-%d') || u.transaction_id AS transaction_id) FROM months JOIN sale_updates u ON u.file_month <= month
  QUALIFY row_number() OVER (PARTITION BY month, u.transaction_id ORDER BY u.record_status IS NOT DISTINCT FROM 'C' DESC, u.file_month DESC, u.row_no DESC) = 1
), sales AS (
  SELECT month, clean.* FROM months, clean
  WHERE NOT EXISTS (SELECT 1 FROM sale_updates u WHERE u.transaction_id = clean.transaction_id AND u.file_month <= month)
  UNION ALL
  SELECT CAST(left(transaction_id, 10) AS DATE), cleaned.* FROM ({clean_sql("versions")}) cleaned
), lines AS (
  SELECT month, 'yearly' AS report, CAST(year(transfer_date) AS VARCHAR) AS label, price FROM sales
  UNION ALL
  SELECT month, 'category', CASE tenure WHEN 1 THEN 'Freehold' WHEN 2 THEN 'Leasehold' END, price FROM sales
  UNION ALL
  SELECT month, 'category', CASE new_build WHEN 1 THEN 'New' ELSE 'Old' END, price FROM sales
  UNION ALL
  SELECT month, 'county', county, price FROM sales
)
SELECT month AS file_month, report, label, CASE report WHEN 'category' THEN COUNT(*) ELSE COUNT(price) END AS transactions,
       CAST(SUM(price) AS BIGINT) AS total_value, CAST(SUM(price) AS DOUBLE) / NULLIF(transactions, 0) AS avg_value
FROM lines WHERE label IS NOT NULL GROUP BY month, report, label
QUALIFY report <> 'yearly' OR row_number() OVER (PARTITION BY month, report ORDER BY TRY_CAST(label AS INTEGER) DESC) <= 10
"""
