-- date_dim_load: DuckDB statement of the expected result, over the landed tables as views.
WITH date_dim AS (
  SELECT d AS date_sk, CAST(day(d) AS INTEGER) AS day, CAST(month(d) AS INTEGER) AS month, CAST(year(d) AS INTEGER) AS year,
         CAST(quarter(d) AS INTEGER) AS quarter, TIMESTAMP '2025-01-01 00:00:00' AS loaded_at
  FROM (SELECT DISTINCT CAST(order_date AS DATE) AS d FROM po_headers WHERE order_date IS NOT NULL)
  UNION ALL SELECT DATE '9999-12-01', -1, -1, -1, -1, TIMESTAMP '2025-01-01 00:00:00'
  UNION ALL SELECT DATE '9999-12-02', -2, -2, -2, -2, TIMESTAMP '2025-01-01 00:00:00'
)
SELECT * FROM date_dim
