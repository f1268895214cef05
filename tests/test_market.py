"""Jobs over the stored clean table: agreement with their SQL, and what holds when they run again."""

from __future__ import annotations

import math
import re
import shutil
from datetime import date, timedelta
from itertools import product

import numpy as np
import pytest

from propertylake.operators import market as operators
from propertylake.operators import percentiles, places, repeat_sales
from propertylake.operators.updates import latest_versions
from propertylake.plans import market, market_sql, monthly_reports
from propertylake.operators.clean import clean_transactions
from propertylake.schema import RAW_COLUMNS, RAW_SCHEMA
from propertylake.sources.tables import read_table
from tests.conftest import assert_same_rows, data_root, duck_rows, rows_of
from tests.test_plans import plan_of

UPDATES = ", ".join([*(f"{name} string" for name in RAW_COLUMNS), "file_month date", "row_no bigint"])
CASES = [
    ("refresh_dashboard", market.run_refresh_dashboard, market_sql.REFRESH_DASHBOARD_SQL),
    ("apply_monthly_updates", market.run_apply_monthly_updates, market_sql.APPLY_MONTHLY_UPDATES_SQL),
    ("house_price_index", market.run_house_price_index, market_sql.HOUSE_PRICE_INDEX_SQL),
    ("property_resales", market.run_property_resales, market_sql.PROPERTY_RESALES_SQL),
    ("comparable_sales", market.run_comparable_sales, market_sql.COMPARABLE_SALES_SQL),
    ("suspect_prices", market.run_suspect_prices, market_sql.SUSPECT_PRICES_SQL),
    ("double_registrations", market.run_double_registrations, market_sql.DOUBLE_REGISTRATIONS_SQL),
    ("price_density_map", market.run_price_density_map, market_sql.PRICE_DENSITY_MAP_SQL),
    ("suggest_counties", market.run_suggest_counties, market_sql.SUGGEST_COUNTIES_SQL),
    ("update_reports_by_month", monthly_reports.run_update_reports_by_month, market_sql.UPDATE_REPORTS_BY_MONTH_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, scale, name, job, sql):
    folder = f"{data_root()}/{scale}"
    assert_same_rows(rows_of(job(spark, folder)), duck_rows(sql, folder, ["transfers_raw", "sale_updates", "county_coords"]))


def test_second_refresh_needs_leave_to_replace_reports(spark, scratch):
    folder = f"{data_root()}/sf0.001"
    first = rows_of(market.run_refresh_dashboard(spark, folder, scratch))
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        market.run_refresh_dashboard(spark, folder, scratch)
    assert rows_of(market.run_refresh_dashboard(spark, folder, scratch, mode="overwrite")) == first


def test_same_updates_again_change_nothing(spark, scratch):
    folder = f"{data_root()}/odd"
    once = rows_of(market.run_apply_monthly_updates(spark, folder, f"{scratch}/clean"))
    assert rows_of(market.update_table(spark, f"{scratch}/clean", read_table(spark, folder, "sale_updates"))) == once


def test_missing_status_is_no_change(spark):
    rows = [("a", date(2026, 1, 1), 1, "A"), ("a", date(2026, 2, 1), 1, None), ("b", date(2026, 1, 1), 1, "C"), ("b", date(2026, 2, 1), 1, None)]
    versions = latest_versions(spark.createDataFrame(rows, "transaction_id string, file_month date, row_no long, record_status string"))
    assert {row.transaction_id: row.file_month.month for row in versions.collect()} == {"a": 2, "b": 1}


def test_index_of_one_cell(spark):
    rows = [("Eastmarch", 1, date(2020, 5, 1), 100_000), ("Eastmarch", 1, date(2021, 5, 1), 400_000)]
    clean = spark.createDataFrame(rows, "county string, property_type int, transfer_date date, price bigint")
    index = {row.year: row.price_index for row in operators.house_price_index(clean).collect()}
    assert math.isclose(index[2020], 50) and math.isclose(index[2021], 200)


def test_double_registrations_equal_a_comparison_of_all_sales(spark):
    """Also around the ends of periods, with repeated rows and ids, and with rows that lack something."""
    rng = np.random.default_rng(8)
    rows = [(f"t{rng.integers(300)}", "01234", str(home), "0", date(1969, 6, 1) + timedelta(int(day)), int(price)) for home, day, price in zip(rng.integers(1, 9, 400), rng.integers(0, 2000, 400), rng.integers(90, 111, 400), strict=True)]
    rows += [("a", "01234", "90", "0", date(2020, 1, 1), 100), ("b", "01234", "90", "0", date(2020, 3, 31), 100), ("c", "01234", "90", "0", date(2020, 6, 30), 100)]
    odd = [("d", "UNKNOWN", "1", "0", date(2020, 1, 1), 100), ("e", "01234", "90", "0", None, 100), ("f", "01234", "90", "0", date(2020, 1, 1), None), (None, "01234", "90", "0", date(2020, 1, 1), 100)]
    clean = spark.createDataFrame([*rows, *rows[:50], *odd, *odd], "transaction_id string, postcode string, paon string, saon string, transfer_date date, price bigint")
    expected = {
        (one[0], other[0], *one[1:4], one[4], other[4], one[5], other[5])
        for one, other in product(rows, rows)
        if one[0] < other[0] and one[1:4] == other[1:4] and abs((one[4] - other[4]).days) <= 90 and 10 * abs(one[5] - other[5]) <= max(one[5], other[5])
    }
    assert ("a", "b") in {pair[:2] for pair in expected} and ("b", "c") not in {pair[:2] for pair in expected}
    assert rows_of(operators.double_registrations(clean)) == sorted(expected)


def test_double_registrations_read_the_sales_once(spark):
    plan = plan_of(market.run_double_registrations(spark, f"{data_root()}/sf0.001"))
    assert len(re.findall(r"FileScan.*transfers_raw", plan)) == 1 and plan.count("Window [") == 1


def test_own_earlier_rows_are_no_comparables(spark):
    days = [("a", date(2020, 1, 1), 10), ("b", date(2020, 1, 1), 30), ("a", date(2020, 12, 31), 20), ("c", date(2021, 1, 1), 50), ("c", date(2021, 1, 1), 50)]
    clean = spark.createDataFrame([(*row, "01234", 1) for row in days], "transaction_id string, transfer_date date, price bigint, postcode string, property_type int")
    valued = rows_of(operators.comparable_sales(clean).select("transaction_id", "price", "comparables", "estimate"))
    assert valued == [("a", 10, 0, None), ("a", 20, 1, 30.0), ("b", 30, 0, None), ("c", 50, 1, 20.0), ("c", 50, 1, 20.0)]


def test_a_month_applied_again_changes_nothing(spark, scratch):
    """Also the first month, after the second one is in."""
    sale = dict.fromkeys(RAW_COLUMNS) | {"transaction_id": "a", "price": "100", "transfer_date": "2020-05-01", "tenure": "F", "new_build": "N", "county": "Alpha"}
    raw = spark.createDataFrame([sale, sale, sale | {"transaction_id": "b", "county": "Beta"}], RAW_SCHEMA)
    monthly_reports.create_store(clean_transactions(raw, keep_id=True), f"{scratch}/store")
    first = [("C", sale | {"price": "300", "county": "Gamma"}), ("A", sale | {"transaction_id": "c", "price": None})]
    # An added row does not undo the change.
    second = [("A", sale), ("C", sale | {"transaction_id": "b", "transfer_date": "2021-01-01", "county": "Gamma"})]
    files = {date(2026, 1, 1): first, date(2026, 2, 1): second}
    frames = {
        month: spark.createDataFrame([{**row, "record_status": status, "file_month": month, "row_no": i} for i, (status, row) in enumerate(rows)], UPDATES)
        for month, rows in files.items()
    }

    def shown():
        return rows_of(monthly_reports.dashboard_lines(spark, f"{scratch}/store").where("report != 'category'"))

    for month, rows in frames.items():
        monthly_reports.apply_month(spark, f"{scratch}/store", month, rows)
    once = shown()
    assert [row[:5] for row in once if row[0] == date(2026, 2, 1)] == [
        (date(2026, 2, 1), "county", "Alpha", 0, None), (date(2026, 2, 1), "county", "Gamma", 2, 400),
        (date(2026, 2, 1), "yearly", "2020", 1, 300), (date(2026, 2, 1), "yearly", "2021", 1, 100),
    ]
    for month in (date(2026, 2, 1), date(2026, 1, 1), date(2026, 2, 1)):
        monthly_reports.apply_month(spark, f"{scratch}/store", month, frames[month])
        assert shown() == once


def test_several_months_search_the_stored_sales_once(spark, scratch):
    sale = dict.fromkeys(RAW_COLUMNS) | {"transaction_id": "a", "price": "100", "transfer_date": "2020-05-01", "county": "Alpha"}
    raw = spark.createDataFrame([sale, sale | {"transaction_id": "b"}, sale | {"transaction_id": "c"}], RAW_SCHEMA)
    monthly_reports.create_store(clean_transactions(raw, keep_id=True), f"{scratch}/whole")
    changed = [sale | {"transaction_id": name, "county": "Beta", "record_status": "C", "file_month": date(2026, i, 1), "row_no": i} for i, name in enumerate("ab", 1)]
    updates = spark.createDataFrame(changed, UPDATES)
    replaced = monthly_reports.sales_to_replace(spark, f"{scratch}/whole", updates)
    assert sorted(row.transaction_id for row in replaced.collect()) == ["a", "b"]
    # A store without its sales shows that no month reads them again.
    shutil.copytree(f"{scratch}/whole", f"{scratch}/store", ignore=shutil.ignore_patterns("sales"))
    for month in (date(2026, 1, 1), date(2026, 2, 1)):
        monthly_reports.apply_month(spark, f"{scratch}/store", month, updates.where(updates.file_month == month), replaced)
    lines = rows_of(monthly_reports.dashboard_lines(spark, f"{scratch}/store").where("report = 'county'"))
    assert [row[2:4] for row in lines] == [("Alpha", 2), ("Beta", 1), ("Alpha", 1), ("Beta", 2)]


def test_a_month_reads_its_own_rows_only(spark):
    """Repeated rows, empty texts and missing fields stay as they are."""
    sale = dict.fromkeys(RAW_COLUMNS) | {"transaction_id": "a", "county": "", "record_status": "A", "row_no": 1}
    months = [date(2026, i, 1) for i in (1, 2, 3)]
    updates = spark.createDataFrame([{**sale, "file_month": month} for month in months for _ in range(2)], UPDATES)
    files = monthly_reports.files_by_month(spark, updates)
    assert rows_of(files.select(*updates.columns)) == rows_of(updates)
    read = [files.where(files.file_month == month).select("row_no") for month in months]
    assert all(rows.count() == 2 and "PartitionFilters: [isnotnull(file_month" in plan_of(rows) for rows in read)
    assert monthly_reports.files_by_month(spark, updates.limit(0)).count() == 0


def test_percentiles_keep_within_a_hundredth(spark, scratch):
    rng = np.random.default_rng(4)
    sizes = {("Alpha", 2019): 30_000, ("Alpha", 2020): 3, ("Alpha", 2022): 50_000, ("Beta", 2020): 7}
    prices = {key: np.round(rng.lognormal(12, 1 + key[1] % 3, n)).astype(int) for key, n in sizes.items()}
    rows = [(county, date(year, 3, 1), int(price)) for (county, year), found in prices.items() for price in found]
    clean = spark.createDataFrame([*rows, ("Beta", None, 5), ("Beta", date(2001, 1, 1), None)], "county string, transfer_date date, price bigint")
    percentiles.price_summaries(clean.repartition(7)).write.parquet(f"{scratch}/summaries")
    spans = percentiles.span_percentiles(spark.read.parquet(f"{scratch}/summaries")).collect()
    assert len(spans) == 6 + 1
    for span in spans:
        every = np.concatenate([found for (county, year), found in prices.items() if county == span.county and span.first_year <= year <= span.last_year])
        assert span.sales == len(every)
        for name, share in percentiles.SHARES.items():
            assert span[name] in every
            assert (every < span[name]).sum() <= (share + 0.01) * len(every) and (every <= span[name]).sum() >= (share - 0.01) * len(every)


RESALES = "previous_date date, transfer_date date, growth double"


def test_index_of_one_home(spark):
    days = [date(2019, 6, 1), date(2020, 6, 1), date(2021, 6, 1)]
    # Sales in one year say nothing; those of the second home are linked to no other.
    rows = [(days[0], days[1], 2.0), (days[1], days[2], 1.5), (date(2020, 1, 1), days[1], 9.0), (date(2001, 1, 1), date(2002, 1, 1), 3.0)]
    index = rows_of(repeat_sales.repeat_sales_index(spark.createDataFrame(rows, RESALES)))
    assert index == [(2001, 1, None), (2002, 1, None), (2019, 1, 50.0), (2020, 2, 100.0), (2021, 1, 150.0)]
    assert repeat_sales.repeat_sales_index(spark.createDataFrame([], RESALES)).count() == 0


def test_index_equals_weighted_least_squares_over_all_pairs(spark):
    rng = np.random.default_rng(6)
    level, rows = dict(zip(range(2000, 2010), rng.normal(0, 0.3, 10), strict=True)), []
    for _ in range(300):
        first, second = sorted(rng.choice(10, 2, replace=False) + 2000)
        rows.append((date(first, 3, 1), date(second, int(rng.integers(1, 13)), 1), float(np.exp(level[second] - level[first] + rng.normal(0, 0.1)))))
    got = {row.year: row.price_index for row in repeat_sales.repeat_sales_index(spark.createDataFrame(rows, RESALES)).collect()}
    base = next(year for year, index in got.items() if index == 100)
    years = [year for year in level if year != base]
    design = np.array([[(year == later.year) - (year == earlier.year) for year in years] for earlier, later, _ in rows], float)
    weight = np.sqrt([1 / (1 + (later - earlier).days / 365) for earlier, later, _ in rows])
    fitted = np.linalg.lstsq(design * weight[:, None], np.log([growth for *_, growth in rows]) * weight, rcond=None)[0]
    assert np.allclose([got[year] for year in years], 100 * np.exp(fitted))
    assert np.allclose([np.log(got[year] / 100) for year in years], [level[year] - level[base] for year in years], atol=0.1)


def test_nearest_names_only(spark):
    unplaced = spark.createDataFrame([("EASTMARCH ", 4), ("Eastmarc", 2), ("Estmarchh", 1), ("UNKNOWN", 9), ("", 1), ("Éast", 1)], "county string, rows bigint")
    coords = spark.createDataFrame([("Eastmarch",), ("Eastmarsh",), ("Eastmark",), ("X",), ("éas",)], "county string")
    assert rows_of(places.suggest_counties(unplaced, coords)) == [
        ("", "X", 1, 1), ("EASTMARCH ", "Eastmarch", 0, 4), ("Eastmarc", "Eastmarch", 1, 2), ("Eastmarc", "Eastmark", 1, 2), ("Éast", "éas", 1, 1),
    ]


def test_doubled_prices_double_the_density(spark):
    points = [(100.0, 53.0, -1.5), (250.0, 53.1, -1.4), (70.0, 89.0, 0.0), (70.0, None, 0.0), (None, 53.0, 0.0), (9.0, 10.0, 180.0)]
    once, twice = (
        places.price_density(spark.createDataFrame([(price and price * factor, *place) for price, *place in points], "avg_value double, latitude double, longitude double"))
        for factor in (1, 2)
    )
    once, twice = ({(row.pixel_x, row.pixel_y): row.density for row in frame.collect()} for frame in (once, twice))
    assert once.keys() == twice.keys() and all(math.isclose(2 * density, twice[pixel]) for pixel, density in once.items())
    assert max(x for x, _ in once) == 23169
