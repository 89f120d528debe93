-- employee_dim_scd1_update: DuckDB statement of the expected result, over the landed tables as views.
WITH staff_distinct AS (SELECT DISTINCT * FROM staff_snapshots),
staff_ok AS (SELECT snapshot_at, employee_id FROM staff_distinct GROUP BY snapshot_at, employee_id HAVING count(*) = 1),
staff_staged AS (
  SELECT d.snapshot_at, d.employee_id, d.title, CASE WHEN regexp_matches(birth_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(birth_date, '%Y-%m-%d') AS DATE) END AS birth_date, d.marital_status, d.gender
  FROM staff_distinct d JOIN staff_ok USING (snapshot_at, employee_id)
),
first AS (SELECT CAST(row_number() OVER (ORDER BY employee_id) AS BIGINT) AS employee_sk, * FROM staff_staged WHERE snapshot_at = (SELECT min(snapshot_at) FROM staff_snapshots)),
second AS (SELECT * FROM staff_staged WHERE snapshot_at = (SELECT min(snapshot_at) FROM staff_snapshots WHERE snapshot_at > (SELECT min(snapshot_at) FROM staff_snapshots)))
SELECT f.employee_sk, f.employee_id,
       CASE WHEN chg THEN s.title ELSE f.title END AS title, CASE WHEN chg THEN s.birth_date ELSE f.birth_date END AS birth_date,
       CASE WHEN chg THEN s.marital_status ELSE f.marital_status END AS marital_status, CASE WHEN chg THEN s.gender ELSE f.gender END AS gender,
       f.snapshot_at AS loaded_at, CASE WHEN chg THEN s.snapshot_at END AS updated_at
FROM (SELECT f.*, s.employee_id IS NOT NULL AND (f.title IS DISTINCT FROM s.title OR f.birth_date IS DISTINCT FROM s.birth_date
             OR f.marital_status IS DISTINCT FROM s.marital_status OR f.gender IS DISTINCT FROM s.gender) AS chg,
             s.employee_id AS s_id
      FROM first f LEFT JOIN second s USING (employee_id)) f
LEFT JOIN second s ON s.employee_id = f.s_id
