-- vendor_scorecard: DuckDB statement of the expected result, over the landed tables as views.
WITH l AS (SELECT DISTINCT * FROM po_lines),
per AS (
  SELECT h.vendor_id, count(*) AS lines, sum(line_total) AS spend, sum(received_qty) AS received, sum(rejected_qty) AS rejected,
         count(*) FILTER (h.ship_date > l.due_date) AS late, count(h.ship_date) AS shipped
  FROM l JOIN po_headers h USING (purchase_order_id) GROUP BY h.vendor_id
),
o AS (SELECT vendor_id, count(*) AS orders FROM po_headers GROUP BY vendor_id)
SELECT o.vendor_id, orders, coalesce(lines, 0) AS lines, coalesce(spend, 0) AS spend,
       CAST(coalesce(received, 0) AS DECIMAL(18,2)) AS received, CAST(coalesce(rejected, 0) AS DECIMAL(18,2)) AS rejected,
       100.0 * CAST(rejected AS DOUBLE) / nullif(CAST(received AS DOUBLE), 0) AS rejected_pct, 100.0 * late / nullif(shipped, 0) AS late_pct
FROM o LEFT JOIN per ON o.vendor_id IS NOT DISTINCT FROM per.vendor_id
