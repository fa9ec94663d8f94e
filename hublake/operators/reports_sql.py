"""SQL restatements (DuckDB) of the reports, compared with them in the tests.

Percentages are computed in decimals and rounded half-up before the final
cast to double, as the DataFrame reports do.
"""

WAREHOUSE_MONTHLY_VOLUME_SQL = """
SELECT w.warehouse_name, CAST(date_trunc('month', f.date_key) AS DATE) AS month,
       count(*) AS total_shipments,
       CAST(sum(f.freight_cost_usd) AS DECIMAL(22, 2)) AS total_freight_cost_usd
FROM shipment_fact f JOIN warehouse_dim w ON f.warehouse_key = w.warehouse_key
GROUP BY 1, 2
ORDER BY month ASC NULLS LAST, total_shipments DESC, warehouse_name
"""

TOP_CARRIERS_SQL = """
SELECT c.carrier_name, count(*) AS total_shipments,
       CAST(sum(f.freight_cost_usd) AS DECIMAL(22, 2)) AS total_freight_cost_usd
FROM shipment_fact f JOIN carrier_dim c ON f.carrier_key = c.carrier_key
GROUP BY 1
ORDER BY total_shipments DESC, carrier_name
"""

EXCEPTION_RATE_BY_WAREHOUSE_SQL = """
SELECT w.warehouse_name, count(*) AS total_shipments,
       count(*) FILTER (WHERE f.exception_flag) AS exception_count,
       CAST(round(CAST(count(*) FILTER (WHERE f.exception_flag) AS DECIMAL(20, 0)) * 100
                  / CAST(count(*) AS DECIMAL(20, 0)), 2) AS DOUBLE) AS exception_rate_percentage
FROM shipment_fact f JOIN warehouse_dim w ON f.warehouse_key = w.warehouse_key
GROUP BY 1
"""

EXCEPTION_RATE_BY_CARRIER_SQL = """
SELECT c.carrier_name, count(*) AS total_shipments,
       count(*) FILTER (WHERE f.exception_flag) AS exception_count,
       CAST(round(CAST(count(*) FILTER (WHERE f.exception_flag) AS DECIMAL(20, 0)) * 100
                  / CAST(count(*) AS DECIMAL(20, 0)), 2) AS DOUBLE) AS exception_rate_percentage
FROM shipment_fact f JOIN carrier_dim c ON f.carrier_key = c.carrier_key
GROUP BY 1
"""

EXCEPTION_RATE_BY_WAREHOUSE_MONTH_SQL = """
SELECT w.warehouse_name, CAST(date_trunc('month', f.date_key) AS DATE) AS month,
       count(*) AS total_shipments,
       count(*) FILTER (WHERE f.exception_flag) AS exception_count,
       CAST(round(CAST(count(*) FILTER (WHERE f.exception_flag) AS DECIMAL(20, 0)) * 100
                  / CAST(count(*) AS DECIMAL(20, 0)), 2) AS DOUBLE) AS exception_rate_percentage
FROM shipment_fact f JOIN warehouse_dim w ON f.warehouse_key = w.warehouse_key
GROUP BY 1, 2
"""

MONTHLY_SUMMARY_SQL = """
SELECT CAST(date_trunc('month', date_key) AS DATE) AS shipment_month,
       count(*) AS current_month_volume,
       CAST(sum(freight_cost_usd) AS DECIMAL(22, 2)) AS current_month_cost
FROM shipment_fact GROUP BY 1
"""

MONTH_OVER_MONTH_GROWTH_SQL = """
WITH m AS (
  SELECT CAST(date_trunc('month', date_key) AS DATE) AS shipment_month,
         count(*) AS current_month_volume
  FROM shipment_fact GROUP BY 1
),
l AS (
  SELECT *, lag(current_month_volume) OVER (ORDER BY shipment_month ASC NULLS LAST)
         AS previous_month_volume
  FROM m
)
SELECT shipment_month, current_month_volume, previous_month_volume,
       CAST(round(CAST(current_month_volume - previous_month_volume AS DECIMAL(20, 0)) * 100
                  / CAST(nullif(previous_month_volume, 0) AS DECIMAL(20, 0)), 2) AS DOUBLE)
         AS volume_growth_percentage
FROM l
"""

DQ_HISTORY_SQL = """
SELECT source_file, rows_read, rows_loaded, rows_quarantined, rows_rejected,
       rows_autocorrected, run_timestamp
FROM dq_runs ORDER BY run_timestamp DESC NULLS FIRST
"""

DQ_MONTHLY_TREND_SQL = """
WITH s AS (
  SELECT CAST(date_trunc('month', run_timestamp) AS DATE) AS run_month, count(*) AS files,
         CAST(sum(rows_read) AS BIGINT) AS rows_read,
         CAST(sum(rows_loaded) AS BIGINT) AS rows_loaded,
         CAST(sum(rows_quarantined) AS BIGINT) AS rows_quarantined,
         CAST(sum(rows_rejected) AS BIGINT) AS rows_rejected,
         CAST(sum(rows_autocorrected) AS BIGINT) AS rows_autocorrected
  FROM dq_runs GROUP BY 1
)
SELECT *, CAST(round(CAST(coalesce(rows_rejected, 0) + coalesce(rows_quarantined, 0)
                          AS DECIMAL(20, 0)) * 100
                     / CAST(nullif(rows_read, 0) AS DECIMAL(20, 0)), 2) AS DOUBLE)
            AS loss_percentage
FROM s
"""

WAREHOUSE_MONTHLY_VOLUME_CURRENT_NAMES_SQL = """
WITH label AS (
  SELECT warehouse_id,
         arg_max(warehouse_name, (coalesce(is_current, false), valid_from, warehouse_key))
           AS warehouse_name
  FROM warehouse_dim GROUP BY 1
)
SELECT w.warehouse_id, l.warehouse_name,
       CAST(date_trunc('month', f.date_key) AS DATE) AS month,
       count(*) AS total_shipments,
       CAST(sum(f.freight_cost_usd) AS DECIMAL(22, 2)) AS total_freight_cost_usd
FROM shipment_fact f JOIN warehouse_dim w ON f.warehouse_key = w.warehouse_key
LEFT JOIN label l ON l.warehouse_id = w.warehouse_id
GROUP BY 1, 2, 3
"""

CARRIER_TIER_MONTHLY_VOLUME_SQL = """
SELECT c.service_tier, CAST(date_trunc('month', f.date_key) AS DATE) AS month,
       count(*) AS total_shipments,
       CAST(sum(f.freight_cost_usd) AS DECIMAL(22, 2)) AS total_freight_cost_usd
FROM shipment_fact f JOIN carrier_dim c ON f.carrier_key = c.carrier_key
GROUP BY 1, 2
"""

REGION_MONTHLY_VOLUME_SQL = """
SELECT w.region, CAST(date_trunc('month', f.date_key) AS DATE) AS month,
       count(*) AS total_shipments,
       CAST(sum(f.freight_cost_usd) AS DECIMAL(22, 2)) AS total_freight_cost_usd
FROM shipment_fact f JOIN warehouse_dim w ON f.warehouse_key = w.warehouse_key
GROUP BY 1, 2
"""

TOP_CUSTOMERS_SQL = """
WITH c AS (
  SELECT customer_id, count(*) AS total_shipments,
         CAST(sum(freight_cost_usd) AS DECIMAL(22, 2)) AS total_freight_cost_usd
  FROM shipment_fact GROUP BY 1
)
SELECT *, CAST(round(CAST(total_shipments AS DECIMAL(20, 0)) * 100
                     / (SELECT greatest(count(*), 1) FROM shipment_fact), 2) AS DOUBLE)
          AS share_percentage
FROM c ORDER BY total_shipments DESC, customer_id ASC NULLS LAST LIMIT 20
"""
