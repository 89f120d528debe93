-- fact_orphan_audit: DuckDB statement of the expected result, over the landed tables as views.
WITH staff_distinct AS (SELECT DISTINCT * FROM staff_snapshots),
staff_ok AS (SELECT snapshot_at, employee_id FROM staff_distinct GROUP BY snapshot_at, employee_id HAVING count(*) = 1),
staff_staged AS (
  SELECT d.snapshot_at, d.employee_id, d.title, CASE WHEN regexp_matches(birth_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(birth_date, '%Y-%m-%d') AS DATE) END AS birth_date, d.marital_status, d.gender
  FROM staff_distinct d JOIN staff_ok USING (snapshot_at, employee_id)
),
staff_hist AS (
  SELECT *, row_number() OVER w AS rn,
         lag(title) OVER w AS p_title, lag(birth_date) OVER w AS p_birth, lag(marital_status) OVER w AS p_marital, lag(gender) OVER w AS p_gender
  FROM staff_staged WINDOW w AS (PARTITION BY employee_id ORDER BY snapshot_at)
),
staff_chg AS (
  SELECT *, rn > 1 AND (title IS DISTINCT FROM p_title OR birth_date IS DISTINCT FROM p_birth
                        OR marital_status IS DISTINCT FROM p_marital OR gender IS DISTINCT FROM p_gender) AS changed
  FROM staff_hist
),
staff_per AS (
  SELECT employee_id, min(snapshot_at) AS first_seen, max(snapshot_at) FILTER (WHERE changed) AS updated_at
  FROM staff_chg GROUP BY employee_id
),
staff_last AS (SELECT * FROM staff_chg QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY snapshot_at DESC) = 1),
emp_dim AS (
  SELECT CAST(row_number() OVER (ORDER BY p.first_seen, p.employee_id) AS BIGINT) AS employee_sk, p.employee_id,
         l.title, l.birth_date, l.marital_status, l.gender, p.first_seen AS loaded_at, p.updated_at
  FROM staff_per p JOIN staff_last l USING (employee_id)
  UNION ALL SELECT -1, -1, 'Not applicable', NULL, NULL, NULL, (SELECT min(snapshot_at) FROM staff_snapshots), NULL
  UNION ALL SELECT -2, -2, 'Not registered', NULL, NULL, NULL, (SELECT min(snapshot_at) FROM staff_snapshots), NULL
),
prod_distinct AS (SELECT DISTINCT * FROM product_snapshots),
prod_ok AS (SELECT snapshot_at, product_id FROM prod_distinct GROUP BY snapshot_at, product_id HAVING count(*) = 1),
prod_staged AS (
  SELECT d.snapshot_at, d.product_id, d.name, d.subcategory_id, d.model_id
  FROM prod_distinct d JOIN prod_ok USING (snapshot_at, product_id)
),
prod_flat AS (
  SELECT s.snapshot_at, s.product_id, s.name, m.name AS model, sc.name AS subcategory, c.name AS category
  FROM prod_staged s
  LEFT JOIN product_models m ON m.model_id = s.model_id
  LEFT JOIN product_subcategories sc ON sc.subcategory_id = s.subcategory_id
  LEFT JOIN product_categories c ON c.category_id = sc.category_id
),
prod_hist AS (
  SELECT *, row_number() OVER w AS rn,
         lag(name) OVER w AS p_name, lag(model) OVER w AS p_model, lag(category) OVER w AS p_category, lag(subcategory) OVER w AS p_subcategory
  FROM prod_flat WINDOW w AS (PARTITION BY product_id ORDER BY snapshot_at)
),
prod_versions AS (
  SELECT * FROM prod_hist
  WHERE rn = 1 OR name IS DISTINCT FROM p_name OR model IS DISTINCT FROM p_model
        OR category IS DISTINCT FROM p_category OR subcategory IS DISTINCT FROM p_subcategory
),
prod_dim AS (
  SELECT CAST(row_number() OVER (ORDER BY snapshot_at, product_id) AS BIGINT) AS product_sk, product_id, name, model, category, subcategory,
         snapshot_at AS valid_from, lead(snapshot_at) OVER (PARTITION BY product_id ORDER BY snapshot_at) AS valid_to,
         CAST(CASE WHEN lead(snapshot_at) OVER (PARTITION BY product_id ORDER BY snapshot_at) IS NULL THEN 1 ELSE 0 END AS INTEGER) AS is_current,
         snapshot_at AS loaded_at, lead(snapshot_at) OVER (PARTITION BY product_id ORDER BY snapshot_at) AS updated_at
  FROM prod_versions
  UNION ALL SELECT -1, -1, 'Not applicable', 'Not applicable', 'Not applicable', 'Not applicable', NULL, NULL, NULL, (SELECT min(snapshot_at) FROM product_snapshots), NULL
  UNION ALL SELECT -2, -2, 'Not registered', 'Not registered', 'Not registered', 'Not registered', NULL, NULL, NULL, (SELECT min(snapshot_at) FROM product_snapshots), NULL
),
date_dim AS (
  SELECT d AS date_sk, CAST(day(d) AS INTEGER) AS day, CAST(month(d) AS INTEGER) AS month, CAST(year(d) AS INTEGER) AS year,
         CAST(quarter(d) AS INTEGER) AS quarter, TIMESTAMP '2025-01-01 00:00:00' AS loaded_at
  FROM (SELECT DISTINCT CAST(order_date AS DATE) AS d FROM po_headers WHERE order_date IS NOT NULL)
  UNION ALL SELECT DATE '9999-12-01', -1, -1, -1, -1, TIMESTAMP '2025-01-01 00:00:00'
  UNION ALL SELECT DATE '9999-12-02', -2, -2, -2, -2, TIMESTAMP '2025-01-01 00:00:00'
),
lines AS (SELECT DISTINCT * FROM po_lines),
joined AS (
  SELECT l.purchase_order_detail_id, l.purchase_order_id, l.product_id, l.order_qty, l.unit_price,
         h.employee_id, h.order_date, h.subtotal, h.tax_amt, h.freight, h.total_due
  FROM lines l JOIN po_headers h USING (purchase_order_id)
),
versions AS (
  SELECT product_id, product_sk, valid_from, valid_to, is_current,
         valid_from = min(valid_from) OVER (PARTITION BY product_id) AS is_first
  FROM prod_dim WHERE product_sk > 0
),
resolved AS (
  SELECT j.purchase_order_detail_id AS line_id, j.purchase_order_id AS order_id,
         coalesce(e.employee_sk, -2) AS employee_sk, coalesce(v.product_sk, -2) AS product_sk,
         coalesce(CAST(j.order_date AS DATE), DATE '9999-12-02') AS date_sk,
         coalesce(CAST(j.order_qty AS INTEGER), 0) AS quantity, coalesce(j.unit_price, 0.0) AS unit_price,
         CAST(round(CAST(CAST(coalesce(j.subtotal, 0.0) AS VARCHAR) AS DECIMAL(38,12)), 2) AS DECIMAL(18,2)) AS subtotal, CAST(round(CAST(CAST(coalesce(j.tax_amt, 0.0) AS VARCHAR) AS DECIMAL(38,12)), 2) AS DECIMAL(18,2)) AS tax, CAST(round(CAST(CAST(coalesce(j.freight, 0.0) AS VARCHAR) AS DECIMAL(38,12)), 2) AS DECIMAL(18,2)) AS freight, CAST(round(CAST(CAST(coalesce(j.total_due, 0.0) AS VARCHAR) AS DECIMAL(38,12)), 2) AS DECIMAL(18,2)) AS total,
         TIMESTAMP '2025-01-01 00:00:00' AS loaded_at, j.employee_id, j.product_id
  FROM joined j
  LEFT JOIN (SELECT * FROM emp_dim WHERE employee_sk > 0) e ON e.employee_id = j.employee_id
  LEFT JOIN versions v ON v.product_id = j.product_id AND CASE WHEN j.order_date IS NULL THEN v.is_current = 1 ELSE (v.is_first OR v.valid_from <= j.order_date) AND (v.valid_to IS NULL OR j.order_date < v.valid_to) END
)
SELECT line_id, order_id, employee_id, product_id, employee_sk = -2 AS missing_employee, product_sk = -2 AS missing_product,
       date_sk = DATE '9999-12-02' AS missing_date
FROM resolved WHERE employee_sk = -2 OR product_sk = -2 OR date_sk = DATE '9999-12-02'
