"""Each read-only job equals its DuckDB SQL restatement over the same tables.

Run on a regular scale and on the small copy with nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import pytest

from hublake import jobs
from hublake.operators import audit_sql, dimensions_sql, quality_sql, reports_sql, restate_sql

from conftest import assert_same_rows, duck

CASES = [
    ("discover_landing_files", quality_sql.DISCOVER_LANDING_FILES_SQL, None),
    ("pending_files", quality_sql.PENDING_FILES_SQL, None),
    ("reject_incomplete_files", quality_sql.REJECT_INCOMPLETE_FILES_SQL, None),
    ("add_lineage", quality_sql.ADD_LINEAGE_SQL, None),
    ("scan_landing_csv", quality_sql.SCAN_LANDING_CSV_SQL, None),
    ("dedup_shipments", quality_sql.DEDUP_SHIPMENTS_SQL, None),
    ("reject_missing_customer", quality_sql.REJECT_MISSING_CUSTOMER_SQL, None),
    ("reject_negative_weight", quality_sql.REJECT_NEGATIVE_WEIGHT_SQL, None),
    ("validate_master_data", quality_sql.VALIDATE_MASTER_DATA_SQL, None),
    ("check_primary_key", quality_sql.CHECK_PRIMARY_KEY_SQL, None),
    ("classify_rows", quality_sql.CLASSIFY_ROWS_SQL, None),
    ("lookup_dimension_as_of", quality_sql.LOOKUP_DIMENSION_AS_OF_SQL, None),
    ("dq_summary", quality_sql.DQ_SUMMARY_SQL, None),
    ("record_processed_files", quality_sql.RECORD_PROCESSED_FILES_SQL, None),
    ("quarantine_rows", quality_sql.QUARANTINE_ROWS_SQL,
     ["shipment_id", "source_file", "quarantined_at"]),
    ("derive_ship_dates", quality_sql.DERIVE_SHIP_DATES_SQL, None),
    ("normalize_currency", quality_sql.NORMALIZE_CURRENCY_SQL, None),
    ("apply_fuel_surcharge", quality_sql.APPLY_FUEL_SURCHARGE_SQL, None),
    ("convert_to_usd", quality_sql.CONVERT_TO_USD_SQL, None),
    ("derive_exception_flag", quality_sql.DERIVE_EXCEPTION_FLAG_SQL, None),
    ("lookup_surrogate_keys", quality_sql.LOOKUP_SURROGATE_KEYS_SQL, None),
    ("warehouse_monthly_volume", reports_sql.WAREHOUSE_MONTHLY_VOLUME_SQL, None),
    ("top_carriers", reports_sql.TOP_CARRIERS_SQL, None),
    ("exception_rate_by_warehouse", reports_sql.EXCEPTION_RATE_BY_WAREHOUSE_SQL, None),
    ("exception_rate_by_carrier", reports_sql.EXCEPTION_RATE_BY_CARRIER_SQL, None),
    ("exception_rate_by_warehouse_month", reports_sql.EXCEPTION_RATE_BY_WAREHOUSE_MONTH_SQL, None),
    ("monthly_summary", reports_sql.MONTHLY_SUMMARY_SQL, None),
    ("month_over_month_growth", reports_sql.MONTH_OVER_MONTH_GROWTH_SQL, None),
    ("dq_history", reports_sql.DQ_HISTORY_SQL, None),
    ("dq_monthly_trend", reports_sql.DQ_MONTHLY_TREND_SQL, None),
    ("warehouse_monthly_volume_current_names",
     reports_sql.WAREHOUSE_MONTHLY_VOLUME_CURRENT_NAMES_SQL, None),
    ("carrier_tier_monthly_volume", reports_sql.CARRIER_TIER_MONTHLY_VOLUME_SQL, None),
    ("region_monthly_volume", reports_sql.REGION_MONTHLY_VOLUME_SQL, None),
    ("committed_shipments", audit_sql.COMMITTED_SHIPMENTS_SQL, None),
    ("unfinished_batches", audit_sql.UNFINISHED_BATCHES_SQL, None),
    ("reconcile_loads", audit_sql.RECONCILE_LOADS_SQL, None),
    ("conform_to_schema", audit_sql.CONFORM_TO_SCHEMA_SQL, None),
    ("check_foreign_keys", audit_sql.CHECK_FOREIGN_KEYS_SQL, None),
    ("validate_dimension_history", dimensions_sql.VALIDATE_DIMENSION_HISTORY_SQL, None),
    ("rule_breakdown", quality_sql.RULE_BREAKDOWN_SQL, None),
    ("landing_delays", quality_sql.LANDING_DELAYS_SQL, None),
    ("top_customers", reports_sql.TOP_CUSTOMERS_SQL, None),
    ("apply_carrier_changes", dimensions_sql.APPLY_CARRIER_CHANGES_SQL, None),
    ("restate_fact_keys", restate_sql.RESTATE_FACT_KEYS_SQL, None),
    ("restate_usd_costs", restate_sql.RESTATE_USD_COSTS_SQL, None),
    ("verify_loaded_files", restate_sql.VERIFY_LOADED_FILES_SQL, None),
    ("release_quarantine", restate_sql.RELEASE_QUARANTINE_SQL, None),
    ("reload_files", restate_sql.RELOAD_FILES_SQL, None),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,columns", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, name, sql, columns, scale):
    from conftest import scale_folder
    folder = scale_folder(scale)
    df = getattr(jobs, name)(spark, folder)
    assert_same_rows(df, duck(folder), sql, columns)
