"""SQL restatements (DuckDB) of the dimension jobs, compared in the tests."""

BUILD_DATE_DIMENSION_SQL = """
WITH b AS (
  SELECT least(DATE '2026-07-01', coalesce(min(date_key), DATE '2026-07-01')) AS lo,
         greatest(DATE '2026-07-31', coalesce(max(date_key), DATE '2026-07-31')) AS hi
  FROM shipment_fact
),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date_key FROM b)
SELECT date_key, CAST(year(date_key) AS INTEGER) AS year, CAST(month(date_key) AS INTEGER) AS month,
       CAST(day(date_key) AS INTEGER) AS day, monthname(date_key) AS month_name,
       dayname(date_key) AS day_of_week, isodow(date_key) IN (6, 7) AS is_weekend
FROM d
"""


def _history_sql(dimension: str, id_col: str, key_col: str, table: str) -> str:
    return f"""
    SELECT '{dimension}' AS dimension, {id_col} AS natural_id, {key_col} AS version_key,
           unnest(list_filter([
             CASE WHEN nxt IS NOT NULL AND (valid_to IS NULL OR nxt <= valid_to) THEN 'overlap' END,
             CASE WHEN nxt IS NOT NULL AND valid_to IS NOT NULL
                       AND nxt > valid_to + INTERVAL 1 DAY THEN 'gap' END,
             CASE WHEN is_current IS DISTINCT FROM (valid_to IS NULL) THEN 'flag' END,
             CASE WHEN valid_to < valid_from THEN 'range' END], lambda x: x IS NOT NULL)) AS problem
    FROM (SELECT *, lead(valid_from) OVER (PARTITION BY {id_col} ORDER BY valid_from, {key_col})
                 AS nxt FROM {table})
    """


VALIDATE_DIMENSION_HISTORY_SQL = (
    _history_sql("carrier", "carrier_id", "carrier_key", "carrier_dim")
    + " UNION ALL "
    + _history_sql("warehouse", "warehouse_id", "warehouse_key", "warehouse_dim"))


def _merge_sql(dim: str, changes: str, id_col: str, key_col: str, attrs: list[str],
                         required: list[str]) -> str:
    a = ", ".join(attrs)
    complete = " AND ".join(f"c.{c} IS NOT NULL" for c in required)
    picks = ", ".join(f"arg_max({c}, (source_file, line_no)) AS {c}" for c in attrs)
    return f"""
    WITH fresh AS (
      SELECT * FROM {changes} c
      WHERE {complete} AND NOT EXISTS (SELECT 1 FROM {dim} d
                        WHERE d.{id_col} = c.{id_col} AND d.valid_from = c.valid_from)
    ),
    winners AS (
      SELECT {id_col}, valid_from, {picks}
      FROM fresh GROUP BY 1, 2
    ),
    numbered AS (
      SELECT CAST((SELECT coalesce(max({key_col}), 0) FROM {dim})
                  + row_number() OVER (ORDER BY valid_from, {id_col}) AS INTEGER) AS {key_col},
             {id_col}, {a}, valid_from
      FROM winners
    ),
    versions AS (
      SELECT {key_col}, {id_col}, {a}, valid_from FROM {dim}
      UNION ALL SELECT {key_col}, {id_col}, {a}, valid_from FROM numbered
    )
    SELECT {key_col}, {id_col}, {a}, valid_from,
           CAST(lead(valid_from) OVER (PARTITION BY {id_col} ORDER BY valid_from, {key_col})
                - INTERVAL 1 DAY AS DATE) AS valid_to,
           lead(valid_from) OVER (PARTITION BY {id_col} ORDER BY valid_from, {key_col}) IS NULL
             AS is_current
    FROM versions
    """


APPLY_CARRIER_CHANGES_SQL = _merge_sql("carrier_dim", "carrier_changes", "carrier_id",
                                       "carrier_key", ["carrier_name", "service_tier"],
                                                 ["carrier_id", "carrier_name", "service_tier", "valid_from"])
APPLY_WAREHOUSE_CHANGES_SQL = _merge_sql("warehouse_dim", "warehouse_changes", "warehouse_id",
                                         "warehouse_key", ["warehouse_name", "region"],
                                                   ["warehouse_id", "valid_from"])
