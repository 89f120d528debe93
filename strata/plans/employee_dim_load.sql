-- employee_dim_load: DuckDB statement of the expected result, over the landed tables as views.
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
)
SELECT * FROM emp_dim
