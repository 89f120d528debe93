-- product_dim_load: DuckDB statement of the expected result, over the landed tables as views.
WITH prod_distinct AS (SELECT DISTINCT * FROM product_snapshots),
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
)
SELECT * FROM prod_dim
