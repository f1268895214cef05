"""Run one job by name: ``python -m propertylake JOB INPUT_FOLDER [--show N] [--output PATH]``.

INPUT_FOLDER holds the input Parquet tables. With ``--output`` the job's
result is written there as Parquet (the path must not exist); otherwise the
first ``--show`` rows are printed. The session gets the recommended adaptive
settings; ``spark.checkpoint.dir`` must name a shared folder (pass it with
``--conf`` to ``spark-submit`` or set it in the cluster defaults).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from propertylake.plans import batch, exchange, market, modelling, monthly_reports
from propertylake.session import with_recommended_conf
from propertylake.streaming import jobs as stream_jobs

JOBS = {
    "clean_transactions": batch.run_clean_transactions,
    "clean_transactions_with_id": batch.run_clean_transactions_with_id,
    "write_clean_by_year": batch.run_write_clean_by_year,
    "preview_transactions": batch.run_preview_transactions,
    "yearly_totals": batch.run_yearly_totals,
    "yearly_report": batch.run_yearly_report,
    "yearly_report_latest": batch.run_yearly_report_latest,
    "category_report": batch.run_category_report,
    "category_shares": batch.run_category_shares,
    "yearly_category_report": batch.run_yearly_category_report,
    "property_type_report": batch.run_property_type_report,
    "county_report": batch.run_county_report,
    "county_report_display": batch.run_county_report_display,
    "county_map_points": batch.run_county_map_points,
    "national_average": batch.run_national_average,
    "county_yearly_totals": batch.run_county_yearly_totals,
    "latest_sale_versions": batch.run_latest_sale_versions,
    "monthly_totals": batch.run_monthly_totals,
    "county_price_trend": batch.run_county_price_trend,
    "refresh_dashboard": market.run_refresh_dashboard,
    "apply_monthly_updates": market.run_apply_monthly_updates,
    "house_price_index": market.run_house_price_index,
    "property_resales": market.run_property_resales,
    "comparable_sales": market.run_comparable_sales,
    "suspect_prices": market.run_suspect_prices,
    "double_registrations": market.run_double_registrations,
    "repeat_sales_index": market.run_repeat_sales_index,
    "county_price_percentiles": market.run_county_price_percentiles,
    "price_density_map": market.run_price_density_map,
    "suggest_counties": market.run_suggest_counties,
    "update_reports_by_month": monthly_reports.run_update_reports_by_month,
    "sale_feed": stream_jobs.run_sale_feed,
    "hourly_feed_report": stream_jobs.run_hourly_feed_report,
    "price_model_on_means": modelling.run_price_model_on_means,
    "stream_resale_notices": stream_jobs.run_stream_resale_notices,
    "unmapped_code_values": batch.run_unmapped_code_values,
    "invalid_transfer_dates": batch.run_invalid_transfer_dates,
    "unparsed_prices": batch.run_unparsed_prices,
    "repeated_transaction_ids": batch.run_repeated_transaction_ids,
    "counties_without_coords": batch.run_counties_without_coords,
    "search_field_losses": batch.run_search_field_losses,
    "csv_round_trip": exchange.run_csv_round_trip,
    "read_flight_csv": exchange.run_read_flight_csv,
    "decode_sale_messages": exchange.run_decode_sale_messages,
    "reject_sale_messages": exchange.run_reject_sale_messages,
    "rejected_message_reasons": exchange.run_rejected_message_reasons,
    "late_message_report": exchange.run_late_message_report,
    "publish_sale_messages": exchange.run_publish_sale_messages,
    "export_search_documents": exchange.run_export_search_documents,
    "search_bulk_lines": exchange.run_search_bulk_lines,
    "load_search_index": exchange.run_load_search_index,
    "land_sale_stream": stream_jobs.run_land_sale_stream,
    "preview_sale_stream": stream_jobs.run_preview_sale_stream,
    "stream_clean_transactions": stream_jobs.run_stream_clean_transactions,
    "stream_unique_sales": stream_jobs.run_stream_unique_sales,
    "stream_yearly_totals": stream_jobs.run_stream_yearly_totals,
    "stream_county_averages": stream_jobs.run_stream_county_averages,
    "stream_category_report": stream_jobs.run_stream_category_report,
    "stream_search_documents": stream_jobs.run_stream_search_documents,
    "stream_search_index": stream_jobs.run_stream_search_index,
    "stream_score_transactions": stream_jobs.run_stream_score_transactions,
    "category_frequency_index": modelling.run_category_frequency_index,
    "price_feature_vectors": modelling.run_price_feature_vectors,
    "keyed_train_test_split": modelling.run_keyed_train_test_split,
    "random_train_test_split": modelling.run_random_train_test_split,
    "train_price_model": modelling.run_train_price_model,
    "evaluate_price_model": modelling.run_evaluate_price_model,
    "score_transactions": modelling.run_score_transactions,
    "price_model_random_split": modelling.run_price_model_random_split,
    "price_band_classifier": modelling.run_price_band_classifier,
    "flight_training_rows": modelling.run_flight_training_rows,
    "flight_category_index": modelling.run_flight_category_index,
    "flight_feature_scales": modelling.run_flight_feature_scales,
    "train_flight_classifier": modelling.run_train_flight_classifier,
    "evaluate_flight_classifier": modelling.run_evaluate_flight_classifier,
    "score_flights": modelling.run_score_flights,
    "flight_delay_auc": modelling.run_flight_delay_auc,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="propertylake", description="Run one property-sale job.")
    parser.add_argument("job", choices=sorted(JOBS), metavar="JOB", help="job name: " + ", ".join(sorted(JOBS)))
    parser.add_argument("input", help="folder holding the input Parquet tables")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--output", help="write the result here as Parquet instead of printing")
    parser.add_argument("--server", help="address of the search server, for jobs that load its index")
    parser.add_argument("--model", help="path of a stored model, for jobs that evaluate or score")
    args = parser.parse_args(argv)

    spark = with_recommended_conf(SparkSession.builder.appName(f"propertylake-{args.job}")).getOrCreate()
    options = {name: value for name, value in (("server", args.server), ("model_path", args.model)) if value}
    result = JOBS[args.job](spark, args.input, **options)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
