-- product_hierarchy_complete: DuckDB statement of the expected result, over the landed tables as views.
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
)
SELECT * FROM prod_flat WHERE model IS NOT NULL AND subcategory IS NOT NULL AND category IS NOT NULL
