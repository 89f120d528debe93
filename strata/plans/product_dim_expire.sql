-- product_dim_expire: DuckDB statement of the expected result, over the landed tables as views.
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
first AS (SELECT CAST(row_number() OVER (ORDER BY product_id) AS BIGINT) AS product_sk, * FROM prod_flat WHERE snapshot_at = (SELECT min(snapshot_at) FROM product_snapshots)),
second AS (SELECT * FROM prod_flat WHERE snapshot_at = (SELECT min(snapshot_at) FROM product_snapshots WHERE snapshot_at > (SELECT min(snapshot_at) FROM product_snapshots))),
expired AS (
  SELECT f.product_sk, f.product_id, f.name, f.model, f.category, f.subcategory, f.snapshot_at AS valid_from,
         CASE WHEN chg THEN (SELECT min(snapshot_at) FROM product_snapshots WHERE snapshot_at > (SELECT min(snapshot_at) FROM product_snapshots)) END AS valid_to, CAST(CASE WHEN chg THEN 0 ELSE 1 END AS INTEGER) AS is_current,
         f.snapshot_at AS loaded_at, CASE WHEN chg THEN (SELECT min(snapshot_at) FROM product_snapshots WHERE snapshot_at > (SELECT min(snapshot_at) FROM product_snapshots)) END AS updated_at
  FROM (SELECT f.*, s.product_id IS NOT NULL AND (f.name IS DISTINCT FROM s.name OR f.model IS DISTINCT FROM s.model
               OR f.category IS DISTINCT FROM s.category OR f.subcategory IS DISTINCT FROM s.subcategory) AS chg
        FROM first f LEFT JOIN second s USING (product_id)) f
)
SELECT * FROM expired
