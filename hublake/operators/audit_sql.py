"""SQL restatements (DuckDB) of the warehouse checks, compared in the tests."""

COMMITTED_SHIPMENTS_SQL = """
SELECT * FROM shipment_fact
WHERE source_file IN (SELECT file_name FROM load_ledger WHERE file_name IS NOT NULL)
"""

UNFINISHED_BATCHES_SQL = """
SELECT source_file, min(load_batch_id) AS load_batch_id, count(*) AS fact_rows
FROM shipment_fact
WHERE source_file IS NULL
   OR source_file NOT IN (SELECT file_name FROM load_ledger WHERE file_name IS NOT NULL)
GROUP BY source_file
"""

RECONCILE_LOADS_SQL = """
WITH runs AS (
  SELECT source_file, count(*) AS summary_runs, sum(rows_loaded) AS summary_loaded,
         bool_and(coalesce(rows_read = rows_loaded + rows_quarantined + rows_rejected
                           + rows_autocorrected, false)) AS adds_up
  FROM dq_runs GROUP BY 1
),
facts AS (SELECT source_file, count(*) AS fact_rows FROM shipment_fact GROUP BY 1)
SELECT l.file_name, l.row_count AS ledger_rows,
       CAST(coalesce(r.summary_runs, 0) AS BIGINT) AS summary_runs,
       CAST(r.summary_loaded AS BIGINT) AS summary_loaded,
       CAST(coalesce(f.fact_rows, 0) AS BIGINT) AS fact_rows,
       coalesce(r.adds_up, true) AS counters_add_up,
       coalesce(coalesce(r.summary_runs, 0) = 1 AND l.row_count = r.summary_loaded
                AND r.summary_loaded = coalesce(f.fact_rows, 0)
                AND coalesce(r.adds_up, true), false) AS consistent
FROM load_ledger l
LEFT JOIN runs r ON r.source_file = l.file_name
LEFT JOIN facts f ON f.source_file = l.file_name
"""

CONFORM_TO_SCHEMA_SQL = """
WITH rep AS (
  SELECT shipment_id FROM shipment_fact WHERE shipment_id IS NOT NULL
  GROUP BY 1 HAVING count(*) > 1
),
f AS (
  SELECT s.*, r.shipment_id IS NOT NULL AS repeated
  FROM shipment_fact s LEFT JOIN rep r ON r.shipment_id = s.shipment_id
)
SELECT shipment_id, source_file, 'id_null' AS rule FROM f WHERE shipment_id IS NULL
UNION ALL SELECT shipment_id, source_file, 'id_repeated' FROM f WHERE repeated
UNION ALL SELECT shipment_id, source_file, 'flag_null' FROM f WHERE exception_flag IS NULL
UNION ALL SELECT shipment_id, source_file, 'too_long:shipment_id' FROM f WHERE length(shipment_id) > 30
UNION ALL SELECT shipment_id, source_file, 'too_long:customer_id' FROM f WHERE length(customer_id) > 20
UNION ALL SELECT shipment_id, source_file, 'too_long:destination_code' FROM f WHERE length(destination_code) > 20
UNION ALL SELECT shipment_id, source_file, 'too_long:service_level' FROM f WHERE length(service_level) > 20
UNION ALL SELECT shipment_id, source_file, 'too_long:currency_code' FROM f WHERE length(currency_code) > 3
UNION ALL SELECT shipment_id, source_file, 'too_long:source_file' FROM f WHERE length(source_file) > 200
UNION ALL SELECT shipment_id, source_file, 'too_long:load_batch_id' FROM f WHERE length(load_batch_id) > 50
"""

CHECK_FOREIGN_KEYS_SQL = """
WITH b AS (
  SELECT least(DATE '2026-07-01', coalesce(min(date_key), DATE '2026-07-01')) AS lo,
         greatest(DATE '2026-07-31', coalesce(max(date_key), DATE '2026-07-31')) AS hi
  FROM shipment_fact
)
SELECT shipment_id, 'warehouse_key' AS key_column, CAST(warehouse_key AS VARCHAR) AS key_value
FROM shipment_fact f
WHERE warehouse_key IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM warehouse_dim w WHERE w.warehouse_key = f.warehouse_key)
UNION ALL
SELECT shipment_id, 'carrier_key', CAST(carrier_key AS VARCHAR)
FROM shipment_fact f
WHERE carrier_key IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM carrier_dim c WHERE c.carrier_key = f.carrier_key)
UNION ALL
SELECT shipment_id, 'date_key', strftime(date_key, '%Y-%m-%d')
FROM shipment_fact f, b
WHERE date_key IS NOT NULL AND (date_key < b.lo OR date_key > b.hi)
"""

DAILY_CSV_SQL = f"""
SELECT 'shipments_' || coalesce(strftime(date_key, '%Y_%m_%d'), 'undated') || '.csv' AS file_name, *
FROM ({COMMITTED_SHIPMENTS_SQL})
"""
