-- order_calendar_labels: DuckDB statement of the expected result, over the landed tables as views.
SELECT purchase_order_id, strftime(order_date, '%d/%m/%Y') AS order_day, strftime(order_date, '%d/%m/%Y %H:%M:%S') AS order_time,
       strftime(order_date, '%A') AS weekday, strftime(order_date, '%B') AS month_name, CAST(quarter(order_date) AS INTEGER) AS quarter,
       CASE WHEN total_due IS NOT NULL THEN CAST(round(CAST(CAST(total_due AS VARCHAR) AS DECIMAL(38,12)), 2) AS DECIMAL(18,2)) END AS total
FROM po_headers
