"""Batch jobs over the raw sale table agree with their SQL statements."""

from __future__ import annotations

import pytest

from propertylake.plans import batch, batch_sql
from tests.conftest import assert_same_rows, data_root, duck_rows, rows_of

CASES = [
    ("clean_transactions", batch.run_clean_transactions, batch_sql.CLEAN_TRANSACTIONS_SQL, ["transfers_raw"]),
    ("clean_transactions_with_id", batch.run_clean_transactions_with_id, batch_sql.CLEAN_TRANSACTIONS_WITH_ID_SQL, ["transfers_raw"]),
    ("write_clean_by_year", batch.run_write_clean_by_year, batch_sql.CLEAN_BY_YEAR_SQL, ["transfers_raw"]),
    ("yearly_totals", batch.run_yearly_totals, batch_sql.YEARLY_TOTALS_SQL, ["transfers_raw"]),
    ("yearly_report", batch.run_yearly_report, batch_sql.YEARLY_REPORT_SQL, ["transfers_raw"]),
    ("yearly_report_latest", batch.run_yearly_report_latest, batch_sql.YEARLY_REPORT_LATEST_SQL, ["transfers_raw"]),
    ("category_report", batch.run_category_report, batch_sql.CATEGORY_REPORT_SQL, ["transfers_raw"]),
    ("category_shares", batch.run_category_shares, batch_sql.CATEGORY_SHARES_SQL, ["transfers_raw"]),
    ("county_report", batch.run_county_report, batch_sql.COUNTY_REPORT_SQL, ["transfers_raw"]),
    ("county_map_points", batch.run_county_map_points, batch_sql.COUNTY_MAP_POINTS_SQL, ["transfers_raw", "county_coords"]),
    ("national_average", batch.run_national_average, batch_sql.NATIONAL_AVERAGE_SQL, ["transfers_raw"]),
    ("county_report_display", batch.run_county_report_display, batch_sql.COUNTY_REPORT_DISPLAY_SQL, ["transfers_raw"]),
    ("county_price_trend", batch.run_county_price_trend, batch_sql.COUNTY_PRICE_TREND_SQL, ["transfers_raw"]),
    ("monthly_totals", batch.run_monthly_totals, batch_sql.MONTHLY_TOTALS_SQL, ["transfers_raw"]),
    ("latest_sale_versions", batch.run_latest_sale_versions, batch_sql.LATEST_SALE_VERSIONS_SQL, ["sale_updates"]),
    ("county_yearly_totals", batch.run_county_yearly_totals, batch_sql.COUNTY_YEARLY_TOTALS_SQL, ["transfers_raw"]),
    ("property_type_report", batch.run_property_type_report, batch_sql.PROPERTY_TYPE_REPORT_SQL, ["transfers_raw"]),
    ("yearly_category_report", batch.run_yearly_category_report, batch_sql.YEARLY_CATEGORY_REPORT_SQL, ["transfers_raw"]),
    ("unmapped_code_values", batch.run_unmapped_code_values, batch_sql.UNMAPPED_CODE_VALUES_SQL, ["transfers_raw"]),
    ("invalid_transfer_dates", batch.run_invalid_transfer_dates, batch_sql.INVALID_TRANSFER_DATES_SQL, ["transfers_raw"]),
    ("unparsed_prices", batch.run_unparsed_prices, batch_sql.UNPARSED_PRICES_SQL, ["transfers_raw"]),
    ("repeated_transaction_ids", batch.run_repeated_transaction_ids, batch_sql.REPEATED_TRANSACTION_IDS_SQL, ["transfers_raw"]),
    ("counties_without_coords", batch.run_counties_without_coords, batch_sql.COUNTIES_WITHOUT_COORDS_SQL, ["transfers_raw", "county_coords"]),
    ("search_field_losses", batch.run_search_field_losses, batch_sql.SEARCH_FIELD_LOSSES_SQL, ["transfers_raw"]),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql,tables", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, scale, name, job, sql, tables):
    folder = f"{data_root()}/{scale}"
    assert_same_rows(rows_of(job(spark, folder)), duck_rows(sql, folder, tables))


def test_year_partitioned_write_replaces_and_prunes(spark, scratch):
    import os

    from pyspark.sql import functions as F

    from propertylake.operators.reports import with_year

    folder = f"{data_root()}/sf0.001"
    clean = with_year(batch.clean_sales(spark, folder))
    path = os.path.join(scratch, "clean_by_year")
    batch.write_table(clean, path, partition_by=["year"])
    with pytest.raises(Exception):
        batch.write_table(clean, path, partition_by=["year"])
    batch.write_table(clean, path, mode="overwrite", partition_by=["year"])
    table = spark.read.parquet(path)
    assert table.count() == clean.count()
    one_year = table.where(F.col("year") == 2020)
    plan = one_year._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan
    assert one_year.count() == clean.where(F.col("year") == 2020).count() > 0


@pytest.mark.parametrize("latest", [False, True])
def test_written_yearly_report_is_in_year_order(spark, latest):
    years = [r["year"] for r in batch.run_yearly_report(spark, f"{data_root()}/sf0.001", latest=latest).collect()]
    assert len(years) == 10
    if latest:
        assert None not in years and years == sorted(years)
    else:
        assert years[0] is None and years[1:] == sorted(years[1:])
