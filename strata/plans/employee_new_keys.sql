-- employee_new_keys: DuckDB statement of the expected result, over the landed tables as views.
WITH staff_distinct AS (SELECT DISTINCT * FROM staff_snapshots),
staff_ok AS (SELECT snapshot_at, employee_id FROM staff_distinct GROUP BY snapshot_at, employee_id HAVING count(*) = 1),
staff_staged AS (
  SELECT d.snapshot_at, d.employee_id, d.title, CASE WHEN regexp_matches(birth_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(birth_date, '%Y-%m-%d') AS DATE) END AS birth_date, d.marital_status, d.gender
  FROM staff_distinct d JOIN staff_ok USING (snapshot_at, employee_id)
)
SELECT first_seen AS snapshot_at, employee_id FROM (SELECT employee_id, min(snapshot_at) AS first_seen FROM staff_staged GROUP BY employee_id)
WHERE first_seen > (SELECT min(snapshot_at) FROM staff_snapshots)
