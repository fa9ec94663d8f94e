"""SQL restatements (DuckDB) of the file gating, line rules and enrichment.

They restate, table by table, what the DataFrame jobs compute, and the
tests compare the two over the same Parquet tables registered as views under
their table names. Money is computed in whole cents with integer arithmetic
so no binary floating point is involved.
"""

_TOKENS = ("'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', "
           "'1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', "
           "'nan', 'null'")

_LANDING = ["shipment_id", "order_id", "customer_id", "shipment_date", "warehouse",
            "origin_city", "destination_city", "carrier", "vehicle_type", "weight_kg",
            "distance_km", "shipping_cost", "status", "currency_code", "exception_flag"]

_NULLED = ",\n    ".join(
    f"CASE WHEN s.{c} IN ({_TOKENS}) THEN NULL ELSE s.{c} END AS {c}" for c in _LANDING)

_PLAIN = r"'[+-]?[0-9]+(\.[0-9]+)?'"
_DATE = r"'[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?'"

# Pending files, accepted files and the scanned lines of accepted files.
PENDING_FILES_CTE = """
WITH discovered AS (
  SELECT file_name, header, landed_at FROM landing_files
  WHERE starts_with(file_name, 'shipments_') AND ends_with(file_name, '.csv')
),
pending AS (
  SELECT d.*, list_filter(
      ['shipment_id', 'shipment_date', 'warehouse', 'carrier', 'customer_id',
       'destination_city', 'vehicle_type', 'weight_kg', 'shipping_cost', 'status'],
      lambda x: NOT list_contains(d.header, x)) AS missing
  FROM discovered d
  WHERE NOT EXISTS (SELECT 1 FROM load_ledger l WHERE l.file_name = d.file_name)
),
accepted AS (SELECT * FROM pending WHERE len(missing) = 0)
"""

SCANNED_LINES_CTE = PENDING_FILES_CTE + f""",
scanned AS (
  SELECT
    {_NULLED},
    s.source_file, s.line_no, a.header AS file_header, a.landed_at
  FROM shipment_landing s JOIN accepted a ON s.source_file = a.file_name
),
parsed AS (
  SELECT *,
    CASE WHEN NOT regexp_full_match(shipment_date, {_DATE}) THEN NULL
         WHEN length(shipment_date) = 10 THEN try_strptime(shipment_date, '%Y-%m-%d')
         ELSE try_strptime(shipment_date, '%Y-%m-%d %H:%M:%S')
    END AS ship_ts,
    upper(coalesce(currency_code, 'INR')) AS norm_currency
  FROM scanned
)
"""

def classified_lines_cte(arrival_order: bool = False) -> str:
    """Every rule in order; ``arrival_order`` ranks new files by (landed_at, file_name)."""
    first = ("arg_min(source_file, (landed_at, source_file))" if arrival_order
             else "min(source_file)")
    return SCANNED_LINES_CTE + f""",
r1 AS (
  SELECT *, line_no > min(line_no) OVER (PARTITION BY source_file, shipment_id) AS is_dup,
         min(line_no) OVER (PARTITION BY source_file, shipment_id) AS kept_line_no
  FROM parsed
),
r2 AS (SELECT *, (NOT is_dup AND customer_id IS NULL) AS missing_customer FROM r1),
r3 AS (
  SELECT *, (NOT is_dup AND NOT missing_customer AND (
      weight_kg IS NULL OR NOT regexp_full_match(weight_kg, {_PLAIN})
      OR (starts_with(weight_kg, '-') AND regexp_matches(weight_kg, '[1-9]')))) AS bad_weight
  FROM r2
),
r4 AS (
  SELECT *,
    (NOT is_dup AND NOT missing_customer AND NOT bad_weight AND NOT EXISTS (
       SELECT 1 FROM warehouse_dim w WHERE w.warehouse_name = r3.warehouse)) AS bad_warehouse,
    (NOT is_dup AND NOT missing_customer AND NOT bad_weight AND NOT EXISTS (
       SELECT 1 FROM carrier_dim c WHERE c.carrier_name = r3.carrier)) AS bad_carrier
  FROM r3
),
r5 AS (
  SELECT *,
    CASE WHEN NOT (is_dup OR missing_customer OR bad_weight OR bad_warehouse OR bad_carrier) THEN
      CASE WHEN shipment_id IS NULL THEN 'missing_shipment_id'
           WHEN length(shipment_id) > 30 THEN 'shipment_id_too_long'
           WHEN length(customer_id) > 20 THEN 'customer_id_too_long'
           WHEN length(destination_city) > 20 THEN 'destination_too_long'
           WHEN length(vehicle_type) > 20 THEN 'vehicle_type_too_long'
           WHEN length(norm_currency) > 3 THEN 'currency_code_too_long'
           WHEN shipment_date IS NOT NULL AND ship_ts IS NULL THEN 'bad_shipment_date'
           WHEN shipping_cost IS NOT NULL
                AND NOT regexp_full_match(shipping_cost, {_PLAIN}) THEN 'bad_shipping_cost'
           WHEN shipping_cost IS NOT NULL
                AND coalesce(abs(TRY_CAST(shipping_cost AS DECIMAL(12, 2))) * 1.08
                             >= 9999999999.995, true) THEN 'shipping_cost_too_large'
           WHEN TRY_CAST(weight_kg AS DECIMAL(10, 2)) IS NULL THEN 'weight_too_large'
      END
    END AS value_problem
  FROM r4
),
r6 AS (
  SELECT *, NOT (is_dup OR missing_customer OR bad_weight OR bad_warehouse OR bad_carrier)
            AND value_problem IS NULL AS is_candidate
  FROM r5
),
stored AS (
  SELECT shipment_id, min(source_file) AS stored_file FROM shipment_fact
  WHERE source_file IN (SELECT file_name FROM load_ledger WHERE file_name IS NOT NULL)
  GROUP BY shipment_id
),
firsts AS (
  SELECT shipment_id, {first} AS first_file FROM r6
  WHERE is_candidate GROUP BY shipment_id
),
classified AS (
  SELECT r6.*,
    CASE WHEN is_candidate THEN coalesce(st.stored_file,
         CASE WHEN fi.first_file <> r6.source_file THEN fi.first_file END) END AS conflict_file,
    CASE WHEN is_dup THEN 'autocorrected'
         WHEN missing_customer OR bad_weight THEN 'rejected'
         WHEN bad_warehouse OR bad_carrier OR value_problem IS NOT NULL THEN 'quarantined'
         WHEN is_candidate AND coalesce(st.stored_file,
              CASE WHEN fi.first_file <> r6.source_file THEN fi.first_file END) IS NOT NULL
              THEN 'quarantined'
         ELSE 'loaded' END AS outcome,
    CASE WHEN is_dup THEN 'duplicate_shipment_id_in_file'
         WHEN missing_customer THEN 'missing_customer_id'
         WHEN bad_weight THEN 'missing_or_negative_weight'
         WHEN bad_warehouse AND bad_carrier THEN 'unknown_warehouse_and_carrier'
         WHEN bad_warehouse THEN 'unknown_warehouse'
         WHEN bad_carrier THEN 'unknown_carrier'
         WHEN value_problem IS NOT NULL THEN value_problem
         WHEN is_candidate AND st.stored_file IS NOT NULL THEN 'shipment_id_already_loaded'
         WHEN is_candidate AND fi.first_file <> r6.source_file THEN 'shipment_id_in_earlier_file'
    END AS reason
  FROM r6
  LEFT JOIN stored st ON st.shipment_id = r6.shipment_id
  LEFT JOIN firsts fi ON fi.shipment_id = r6.shipment_id
)
"""


CLASSIFIED_LINES_CTE = classified_lines_cte()

_COUNTS = """
counts AS (
  SELECT a.file_name AS source_file,
    count(c.line_no) AS rows_read,
    count(c.line_no) FILTER (WHERE c.outcome = 'loaded') AS rows_loaded,
    count(c.line_no) FILTER (WHERE c.outcome = 'quarantined') AS rows_quarantined,
    count(c.line_no) FILTER (WHERE c.outcome = 'rejected') AS rows_rejected,
    count(c.line_no) FILTER (WHERE c.outcome = 'autocorrected') AS rows_autocorrected
  FROM accepted a LEFT JOIN classified c ON c.source_file = a.file_name
  GROUP BY a.file_name
)
"""

DISCOVER_LANDING_FILES_SQL = """
SELECT file_name, landed_at,
       CAST(row_number() OVER (ORDER BY file_name) AS INTEGER) AS seq
FROM landing_files
WHERE starts_with(file_name, 'shipments_') AND ends_with(file_name, '.csv')
"""

PENDING_FILES_SQL = PENDING_FILES_CTE + """
SELECT p.file_name, p.missing, len(p.missing) = 0 AS accepted,
       CAST((SELECT count(*) FROM shipment_landing s WHERE s.source_file = p.file_name)
            AS BIGINT) AS rows
FROM pending p
"""

REJECT_INCOMPLETE_FILES_SQL = PENDING_FILES_CTE + """
SELECT file_name, missing FROM pending WHERE len(missing) > 0
"""

ADD_LINEAGE_SQL = PENDING_FILES_CTE + """
SELECT file_name AS source_file, replace(file_name, '.csv', '') AS load_batch_id FROM accepted
"""

SCAN_LANDING_CSV_SQL = SCANNED_LINES_CTE + f"""
SELECT {", ".join(_LANDING)}, source_file, line_no FROM scanned
"""

DEDUP_SHIPMENTS_SQL = CLASSIFIED_LINES_CTE + """
SELECT source_file, line_no, shipment_id, kept_line_no FROM classified WHERE is_dup
"""

REJECT_MISSING_CUSTOMER_SQL = CLASSIFIED_LINES_CTE + """
SELECT source_file, line_no, shipment_id FROM classified WHERE missing_customer
"""

REJECT_NEGATIVE_WEIGHT_SQL = CLASSIFIED_LINES_CTE + """
SELECT source_file, line_no, shipment_id, weight_kg FROM classified WHERE bad_weight
"""

VALIDATE_MASTER_DATA_SQL = CLASSIFIED_LINES_CTE + """
SELECT source_file, line_no, shipment_id, warehouse, carrier, bad_warehouse, bad_carrier
FROM classified WHERE bad_warehouse OR bad_carrier
"""

CHECK_PRIMARY_KEY_SQL = CLASSIFIED_LINES_CTE + """
SELECT source_file, line_no, shipment_id, conflict_file FROM classified
WHERE conflict_file IS NOT NULL
"""

CLASSIFY_ROWS_SQL = CLASSIFIED_LINES_CTE + """
SELECT source_file, line_no, shipment_id, outcome, reason FROM classified
"""

DQ_SUMMARY_SQL = CLASSIFIED_LINES_CTE + "," + _COUNTS + """
SELECT source_file, TIMESTAMP '2027-01-01 06:00:00' AS run_timestamp,
       rows_read, rows_loaded, rows_quarantined, rows_rejected, rows_autocorrected
FROM counts
"""

RECORD_PROCESSED_FILES_SQL = CLASSIFIED_LINES_CTE + "," + _COUNTS + """
SELECT source_file AS file_name, TIMESTAMP '2027-01-01 06:00:00' AS processed_at,
       rows_loaded AS row_count
FROM counts
"""

QUARANTINE_ROWS_SQL = CLASSIFIED_LINES_CTE + """
SELECT shipment_id, source_file, TIMESTAMP '2027-01-01 06:00:00' AS quarantined_at
FROM classified WHERE outcome = 'quarantined'
"""

DERIVE_SHIP_DATES_SQL = SCANNED_LINES_CTE + """
SELECT source_file, line_no, ship_ts AS ship_timestamp, CAST(ship_ts AS DATE) AS date_key,
       (shipment_date IS NULL OR ship_ts IS NOT NULL) AS parsed
FROM parsed
"""

NORMALIZE_CURRENCY_SQL = SCANNED_LINES_CTE + """
SELECT source_file, line_no, norm_currency AS currency_code FROM parsed
"""

# Whole cents: c = cost cents, s = (108c + 50) div 100, usd = (2s + r) div (2r),
# mirrored for negative amounts (round half away from zero).
_MONEY = SCANNED_LINES_CTE + f""",
money AS (
  SELECT source_file, line_no, norm_currency,
    CAST(round(CAST(shipping_cost AS DECIMAL(38, 10)) * 100) AS HUGEINT) AS c,
    CASE norm_currency WHEN 'INR' THEN 85 WHEN 'USD' THEN 1 WHEN 'EUR' THEN 98 ELSE 85 END AS r
  FROM parsed WHERE regexp_full_match(shipping_cost, {_PLAIN})
),
money2 AS (
  SELECT *, sign(c) * ((108 * abs(c) + 50) // 100) AS s FROM money
)
"""

APPLY_FUEL_SURCHARGE_SQL = _MONEY + """
SELECT source_file, line_no, CAST(c AS DECIMAL(14, 0)) / 100 AS shipping_cost,
       CAST(s AS DECIMAL(14, 0)) / 100 AS surcharged_cost
FROM money2
"""

CONVERT_TO_USD_SQL = _MONEY + """
SELECT source_file, line_no, norm_currency AS currency_code, CAST(r AS INTEGER) AS rate,
       CAST(sign(s) * ((2 * abs(s) + r) // (2 * r)) AS DECIMAL(14, 0)) / 100 AS freight_cost_usd
FROM money2
"""

DERIVE_EXCEPTION_FLAG_SQL = SCANNED_LINES_CTE + """
SELECT source_file, line_no, status, (status IS DISTINCT FROM 'Delivered') AS exception_flag
FROM parsed
"""

_KEY_MAPS = """
wh_key AS (
  SELECT n.name, arg_min(d.warehouse_key, (d.valid_from, d.warehouse_key)) AS warehouse_key
  FROM (SELECT warehouse_name AS name, min(warehouse_id) AS wid FROM warehouse_dim GROUP BY 1) n
  JOIN warehouse_dim d ON d.warehouse_id = n.wid GROUP BY n.name
),
car_key AS (
  SELECT n.name, arg_min(d.carrier_key, (d.valid_from, d.carrier_key)) AS carrier_key
  FROM (SELECT carrier_name AS name, min(carrier_id) AS cid FROM carrier_dim GROUP BY 1) n
  JOIN carrier_dim d ON d.carrier_id = n.cid GROUP BY n.name
)
"""

LOOKUP_SURROGATE_KEYS_SQL = SCANNED_LINES_CTE + "," + _KEY_MAPS + """
SELECT p.source_file, p.line_no, w.warehouse_key, c.carrier_key
FROM parsed p JOIN wh_key w ON w.name = p.warehouse JOIN car_key c ON c.name = p.carrier
"""

def load_shipments_sql(arrival_order: bool = False) -> str:
    """Fact rows a load appends (arrival-ordered id conflicts for the stream)."""
    return classified_lines_cte(arrival_order) + "," + _KEY_MAPS + """,
loaded AS (
  SELECT *, CAST(round(CAST(shipping_cost AS DECIMAL(38, 10)) * 100) AS HUGEINT) AS c,
    CASE norm_currency WHEN 'INR' THEN 85 WHEN 'USD' THEN 1 WHEN 'EUR' THEN 98 ELSE 85 END AS r
  FROM classified WHERE outcome = 'loaded'
),
loaded2 AS (SELECT *, sign(c) * ((108 * abs(c) + 50) // 100) AS s FROM loaded)
SELECT l.shipment_id, w.warehouse_key, k.carrier_key, CAST(l.ship_ts AS DATE) AS date_key,
  l.customer_id, l.destination_city AS destination_code, l.vehicle_type AS service_level,
  CAST(l.weight_kg AS DECIMAL(10, 2)) AS weight_kg,
  CAST(CAST(l.c AS DECIMAL(14, 0)) / 100 AS DECIMAL(12, 2)) AS freight_cost_local,
  l.norm_currency AS currency_code,
  CAST(CAST(sign(l.s) * ((2 * abs(l.s) + l.r) // (2 * l.r)) AS DECIMAL(14, 0)) / 100
       AS DECIMAL(12, 2)) AS freight_cost_usd,
  (l.status IS DISTINCT FROM 'Delivered') AS exception_flag,
  l.ship_ts AS ship_timestamp, l.source_file,
  replace(l.source_file, '.csv', '') AS load_batch_id
FROM loaded2 l
LEFT JOIN wh_key w ON w.name = l.warehouse
LEFT JOIN car_key k ON k.name = l.carrier
"""


LOAD_SHIPMENTS_SQL = load_shipments_sql()

_FACT_COLS = ("shipment_id, warehouse_key, carrier_key, date_key, customer_id, destination_code, "
              "service_level, weight_kg, freight_cost_local, currency_code, freight_cost_usd, "
              "exception_flag, ship_timestamp, source_file, load_batch_id")

RESUME_INTERRUPTED_LOAD_SQL = f"""
SELECT {_FACT_COLS} FROM shipment_fact
WHERE source_file IN (SELECT file_name FROM load_ledger WHERE file_name IS NOT NULL)
UNION ALL
SELECT {_FACT_COLS} FROM ({LOAD_SHIPMENTS_SQL})
"""

INCREMENTAL_INGEST_STREAM_SQL = load_shipments_sql(arrival_order=True)

STREAMING_DQ_SUMMARY_SQL = classified_lines_cte(arrival_order=True) + "," + _COUNTS + """
SELECT source_file, rows_read, rows_loaded, rows_quarantined, rows_rejected, rows_autocorrected
FROM counts
"""

STREAMING_MONTHLY_VOLUME_SQL = f"""
WITH f AS (
  SELECT date_key, freight_cost_usd FROM shipment_fact
  WHERE source_file IN (SELECT file_name FROM load_ledger WHERE file_name IS NOT NULL)
  UNION ALL
  SELECT date_key, freight_cost_usd FROM ({INCREMENTAL_INGEST_STREAM_SQL})
)
SELECT CAST(date_trunc('month', date_key) AS DATE) AS shipment_month,
       count(*) AS current_month_volume,
       CAST(sum(freight_cost_usd) AS DECIMAL(22, 2)) AS current_month_cost
FROM f GROUP BY 1
"""

LOOKUP_DIMENSION_AS_OF_SQL = SCANNED_LINES_CTE + """,
wh_ranges AS (
  SELECT warehouse_id AS id, warehouse_key AS k, valid_from AS f,
    CASE WHEN lead(valid_from) OVER w IS NULL THEN valid_to
         ELSE least(coalesce(valid_to, CAST(lead(valid_from) OVER w - INTERVAL 1 DAY AS DATE)),
                    CAST(lead(valid_from) OVER w - INTERVAL 1 DAY AS DATE)) END AS t
  FROM warehouse_dim WINDOW w AS (PARTITION BY warehouse_id ORDER BY valid_from, warehouse_key)
),
car_ranges AS (
  SELECT carrier_id AS id, carrier_key AS k, valid_from AS f,
    CASE WHEN lead(valid_from) OVER w IS NULL THEN valid_to
         ELSE least(coalesce(valid_to, CAST(lead(valid_from) OVER w - INTERVAL 1 DAY AS DATE)),
                    CAST(lead(valid_from) OVER w - INTERVAL 1 DAY AS DATE)) END AS t
  FROM carrier_dim WINDOW w AS (PARTITION BY carrier_id ORDER BY valid_from, carrier_key)
),
wh_id AS (SELECT warehouse_name AS name, min(warehouse_id) AS id FROM warehouse_dim GROUP BY 1),
car_id AS (SELECT carrier_name AS name, min(carrier_id) AS id FROM carrier_dim GROUP BY 1),
known AS (
  SELECT p.source_file, p.line_no, CAST(p.ship_ts AS DATE) AS date_key,
         wi.id AS wid, ci.id AS cid
  FROM parsed p JOIN wh_id wi ON wi.name = p.warehouse JOIN car_id ci ON ci.name = p.carrier
)
SELECT kn.source_file, kn.line_no, kn.date_key, wr.k AS warehouse_key, cr.k AS carrier_key
FROM known kn
LEFT JOIN wh_ranges wr ON wr.id = kn.wid AND kn.date_key >= wr.f
     AND (wr.t IS NULL OR kn.date_key <= wr.t)
LEFT JOIN car_ranges cr ON cr.id = kn.cid AND kn.date_key >= cr.f
     AND (cr.t IS NULL OR kn.date_key <= cr.t)
"""

RULE_BREAKDOWN_SQL = CLASSIFIED_LINES_CTE + """
SELECT outcome, reason, count(*) AS lines, count(DISTINCT source_file) AS files
FROM classified GROUP BY 1, 2
"""

LANDING_DELAYS_SQL = """
WITH d AS (
  SELECT file_name, try_strptime(regexp_extract(file_name,
           '^shipments_([0-9]{4}_[0-9]{2}_[0-9]{2})', 1), '%Y_%m_%d')::DATE AS file_day,
         landed_at
  FROM landing_files
  WHERE starts_with(file_name, 'shipments_') AND ends_with(file_name, '.csv')
)
SELECT file_name, file_day, landed_at,
       CAST(date_diff('day', file_day, CAST(landed_at AS DATE)) AS INTEGER) AS delay_days
FROM d WHERE file_day IS NOT NULL
"""
