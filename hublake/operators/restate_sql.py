"""SQL restatements (DuckDB) of the jobs that correct or verify stored data.

Some reuse the load's rules over other rows: inner statements then find tables of
this statement (``WITH landing_files AS ...``) in place of the stored ones, which are
named with their schema, ``main``.
"""

from hublake.operators.dimensions_sql import APPLY_CARRIER_CHANGES_SQL, APPLY_WAREHOUSE_CHANGES_SQL
from hublake.operators.quality_sql import CLASSIFIED_LINES_CTE, LOAD_SHIPMENTS_SQL
from hublake.schemas import FACT_COLUMNS, LANDING_COLUMNS, REQUIRED_COLUMNS

_MERGED_DIMENSIONS = f"""
warehouse_dim AS ({APPLY_WAREHOUSE_CHANGES_SQL.replace("warehouse_dim", "main.warehouse_dim")}),
carrier_dim AS ({APPLY_CARRIER_CHANGES_SQL.replace("carrier_dim", "main.carrier_dim")})
"""

RESTATE_FACT_KEYS_SQL = f"""
WITH {_MERGED_DIMENSIONS},
restated AS (
  SELECT f.shipment_id, f.warehouse_key AS old_warehouse_key, f.carrier_key AS old_carrier_key,
    coalesce((SELECT v.warehouse_key FROM warehouse_dim o JOIN warehouse_dim v USING (warehouse_id)
              WHERE o.warehouse_key = f.warehouse_key
                AND f.date_key BETWEEN v.valid_from AND coalesce(v.valid_to, DATE '9999-12-31')),
             f.warehouse_key) AS new_warehouse_key,
    coalesce((SELECT v.carrier_key FROM carrier_dim o JOIN carrier_dim v USING (carrier_id)
              WHERE o.carrier_key = f.carrier_key
                AND f.date_key BETWEEN v.valid_from AND coalesce(v.valid_to, DATE '9999-12-31')),
             f.carrier_key) AS new_carrier_key
  FROM shipment_fact f
)
SELECT shipment_id, old_warehouse_key, new_warehouse_key, old_carrier_key, new_carrier_key FROM restated
WHERE old_warehouse_key IS DISTINCT FROM new_warehouse_key OR old_carrier_key IS DISTINCT FROM new_carrier_key
"""

# In whole cents, rounding half away from zero, as in the load.
RESTATE_USD_COSTS_SQL = """
WITH cents AS (
  SELECT *, CAST(freight_cost_local * 100 AS HUGEINT) AS c,
    CASE upper(coalesce(currency_code, 'INR')) WHEN 'USD' THEN 1 WHEN 'EUR' THEN 98 ELSE 85 END AS r
  FROM shipment_fact
),
surcharged AS (SELECT *, sign(c) * ((108 * abs(c) + 50) // 100) AS s FROM cents),
converted AS (SELECT *, sign(s) * ((2 * abs(s) + r) // (2 * r)) AS usd FROM surcharged)
SELECT shipment_id, currency_code, freight_cost_usd AS old_cost_usd,
       CAST(usd AS DECIMAL(14, 0)) / 100 AS new_cost_usd
FROM converted
WHERE freight_cost_local IS NOT NULL AND abs(s) < 1000000000000
  AND freight_cost_usd * 100 IS DISTINCT FROM usd
"""

_NUMBER = r"'[+-]?[0-9]+(\.[0-9]+)?'"

VERIFY_LOADED_FILES_SQL = f"""
WITH load_ledger AS (SELECT * FROM main.load_ledger WHERE false),
shipment_fact AS (SELECT * FROM main.shipment_fact WHERE false),
landing_files AS (
  SELECT * FROM main.landing_files WHERE file_name IN (SELECT file_name FROM main.load_ledger)
    AND starts_with(file_name, 'shipments_') AND ends_with(file_name, '.csv')
    AND list_has_all(header, {REQUIRED_COLUMNS})
),
lines AS (
  SELECT source_file, shipment_id, is_candidate, norm_currency AS currency_code, customer_id,
    CAST(ship_ts AS DATE) AS date_key, destination_city AS destination_code,
    status IS DISTINCT FROM 'Delivered' AS exception_flag,
    CASE WHEN regexp_full_match(shipping_cost, {_NUMBER})
         THEN TRY_CAST(shipping_cost AS DECIMAL(12, 2)) END AS freight_cost_local,
    vehicle_type AS service_level,
    CASE WHEN regexp_full_match(weight_kg, {_NUMBER}) THEN TRY_CAST(weight_kg AS DECIMAL(10, 2)) END AS weight_kg
  FROM ({CLASSIFIED_LINES_CTE} SELECT * FROM classified) WHERE NOT is_dup AND shipment_id IS NOT NULL
),
stored AS (SELECT * FROM main.shipment_fact WHERE source_file IN (SELECT file_name FROM landing_files)),
compared AS (
  SELECT coalesce(l.source_file, f.source_file) AS source_file, coalesce(l.shipment_id, f.shipment_id) AS shipment_id,
    CASE WHEN l.shipment_id IS NULL THEN 'gone'
         WHEN f.shipment_id IS NOT NULL THEN 'changed'
         WHEN l.is_candidate AND l.shipment_id NOT IN (SELECT shipment_id FROM main.shipment_fact) THEN 'missing'
    END AS difference,
    CASE WHEN l.shipment_id IS NULL OR f.shipment_id IS NULL THEN [] ELSE list_filter([{", ".join(
        f"CASE WHEN l.{c} IS DISTINCT FROM f.{c} THEN '{c}' END" for c in [
            "currency_code", "customer_id", "date_key", "destination_code", "exception_flag",
            "freight_cost_local", "service_level", "weight_kg"])}], lambda x: x IS NOT NULL) END AS changed_columns
  FROM lines l FULL JOIN stored f ON l.source_file = f.source_file AND l.shipment_id = f.shipment_id
)
SELECT source_file, shipment_id, difference, changed_columns FROM compared
WHERE difference IN ('gone', 'missing') OR len(changed_columns) > 0
"""

# Every quarantined line becomes a file of its own, named in the order in which lines may load.
RELEASE_QUARANTINE_SQL = f"""
WITH {_MERGED_DIMENSIONS},
held AS (
  SELECT *, 'shipments_' || lpad(CAST(row_number() OVER (
      ORDER BY quarantined_at NULLS LAST, source_file, raw_row) AS VARCHAR), 12, '0') || '.csv' AS file_name
  FROM main.shipment_quarantine
  WHERE source_file IN (SELECT file_name FROM main.load_ledger) AND json_valid(raw_row)
),
landing_files AS (SELECT file_name, {REQUIRED_COLUMNS} AS header, TIMESTAMP '2000-01-01' AS landed_at FROM held),
shipment_landing AS (
  SELECT {", ".join(f"json_extract_string(raw_row, '$.{c}') AS {c}" for c in LANDING_COLUMNS)},
         file_name AS source_file, 1 AS line_no
  FROM held
)
SELECT {", ".join(f"r.{c}" for c in FACT_COLUMNS if c not in ("source_file", "load_batch_id"))},
       h.source_file, replace(h.source_file, '.csv', '') AS load_batch_id
FROM ({LOAD_SHIPMENTS_SQL}) r JOIN held h ON h.file_name = r.source_file
"""

RELOAD_FILES_SQL = f"""
WITH again AS (
  SELECT file_name FROM main.landing_files WHERE file_name IN (SELECT file_name FROM main.load_ledger)
    AND starts_with(file_name, 'shipments_') AND ends_with(file_name, '.csv')
    AND list_has_all(header, {REQUIRED_COLUMNS})
),
landing_files AS (SELECT * FROM main.landing_files WHERE file_name IN (SELECT file_name FROM again)),
load_ledger AS (SELECT * FROM main.load_ledger WHERE file_name NOT IN (SELECT file_name FROM again)),
shipment_fact AS (SELECT * FROM main.shipment_fact WHERE source_file NOT IN (SELECT file_name FROM again))
SELECT * FROM ({LOAD_SHIPMENTS_SQL})
"""
