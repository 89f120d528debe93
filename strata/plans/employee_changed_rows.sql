-- employee_changed_rows: DuckDB statement of the expected result, over the landed tables as views.
WITH staff_distinct AS (SELECT DISTINCT * FROM staff_snapshots),
staff_ok AS (SELECT snapshot_at, employee_id FROM staff_distinct GROUP BY snapshot_at, employee_id HAVING count(*) = 1),
staff_staged AS (
  SELECT d.snapshot_at, d.employee_id, d.title, CASE WHEN regexp_matches(birth_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(birth_date, '%Y-%m-%d') AS DATE) END AS birth_date, d.marital_status, d.gender
  FROM staff_distinct d JOIN staff_ok USING (snapshot_at, employee_id)
),
h AS (
  SELECT *, lag(snapshot_at) OVER w AS p_at, lag(title) OVER w AS p_title, lag(birth_date) OVER w AS p_birth,
         lag(marital_status) OVER w AS p_marital, lag(gender) OVER w AS p_gender
  FROM staff_staged WINDOW w AS (PARTITION BY employee_id ORDER BY snapshot_at)
),
c AS (
  SELECT snapshot_at, employee_id,
         list_filter([CASE WHEN title IS DISTINCT FROM p_title THEN 'title' END,
                      CASE WHEN birth_date IS DISTINCT FROM p_birth THEN 'birth_date' END,
                      CASE WHEN marital_status IS DISTINCT FROM p_marital THEN 'marital_status' END,
                      CASE WHEN gender IS DISTINCT FROM p_gender THEN 'gender' END], lambda x: x IS NOT NULL) AS changed
  FROM h WHERE p_at IS NOT NULL
)
SELECT * FROM c WHERE len(changed) > 0
