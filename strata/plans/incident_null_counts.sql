-- incident_null_counts: DuckDB statement of the expected result, over the landed tables as views.
WITH nullified AS (
  SELECT year,
         incident_date,
         CASE WHEN regexp_replace(route, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') IN ('Unknown', '(blank)', 'Not specified', 'Insufficient Data', 'Other') THEN NULL ELSE regexp_replace(route, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') END AS route,
         regexp_replace(operator, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS operator,
         regexp_replace(group_name, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS group_name,
         regexp_replace(garage, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS garage,
         CASE WHEN regexp_replace(borough, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') IN ('Unknown', '(blank)', 'Not specified', 'Insufficient Data', 'Other') THEN NULL ELSE regexp_replace(borough, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') END AS borough,
         regexp_replace(injury_result, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS injury_result,
         regexp_replace(event_type, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS event_type,
         CASE WHEN regexp_replace(victim_category, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') IN ('Unknown', '(blank)', 'Not specified', 'Insufficient Data', 'Other') THEN NULL ELSE regexp_replace(victim_category, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') END AS victim_category,
         CASE WHEN regexp_replace(victim_sex, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') IN ('Unknown', '(blank)', 'Not specified', 'Insufficient Data', 'Other') THEN NULL ELSE regexp_replace(victim_sex, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') END AS victim_sex,
         CASE WHEN regexp_replace(victim_age, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') IN ('Unknown', '(blank)', 'Not specified', 'Insufficient Data', 'Other') THEN NULL ELSE regexp_replace(victim_age, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') END AS victim_age
  FROM bus_incidents
)
SELECT 'raw' AS stage, 'year' AS column_name, count(*) FILTER (WHERE year IS NULL) AS null_count FROM bus_incidents UNION ALL SELECT 'raw' AS stage, 'incident_date' AS column_name, count(*) FILTER (WHERE incident_date IS NULL) AS null_count FROM bus_incidents UNION ALL SELECT 'raw' AS stage, 'route' AS column_name, count(*) FILTER (WHERE route IS NULL) AS null_count FROM bus_incidents UNION ALL SELECT 'raw' AS stage, 'operator' AS column_name, count(*) FILTER (WHERE operator IS NULL) AS null_count FROM bus_incidents UNION ALL SELECT 'raw' AS stage, 'group_name' AS column_name, count(*) FILTER (WHERE group_name IS NULL) AS null_count FROM bus_incidents UNION ALL SELECT 'raw' AS stage, 'garage' AS column_name, count(*) FILTER (WHERE garage IS NULL) AS null_count FROM bus_incidents UNION ALL SELECT 'raw' AS stage, 'borough' AS column_name, count(*) FILTER (WHERE borough IS NULL) AS null_count FROM bus_incidents UNION ALL SELECT 'raw' AS stage, 'injury_result' AS column_name, count(*) FILTER (WHERE injury_result IS NULL) AS null_count FROM bus_incidents UNION ALL SELECT 'raw' AS stage, 'event_type' AS column_name, count(*) FILTER (WHERE event_type IS NULL) AS null_count FROM bus_incidents UNION ALL SELECT 'raw' AS stage, 'victim_category' AS column_name, count(*) FILTER (WHERE victim_category IS NULL) AS null_count FROM bus_incidents UNION ALL SELECT 'raw' AS stage, 'victim_sex' AS column_name, count(*) FILTER (WHERE victim_sex IS NULL) AS null_count FROM bus_incidents UNION ALL SELECT 'raw' AS stage, 'victim_age' AS column_name, count(*) FILTER (WHERE victim_age IS NULL) AS null_count FROM bus_incidents
UNION ALL
SELECT 'nullified', 'year', count(*) FILTER (WHERE year IS NULL) FROM nullified UNION ALL SELECT 'nullified', 'incident_date', count(*) FILTER (WHERE incident_date IS NULL) FROM nullified UNION ALL SELECT 'nullified', 'route', count(*) FILTER (WHERE route IS NULL) FROM nullified UNION ALL SELECT 'nullified', 'operator', count(*) FILTER (WHERE operator IS NULL) FROM nullified UNION ALL SELECT 'nullified', 'group_name', count(*) FILTER (WHERE group_name IS NULL) FROM nullified UNION ALL SELECT 'nullified', 'garage', count(*) FILTER (WHERE garage IS NULL) FROM nullified UNION ALL SELECT 'nullified', 'borough', count(*) FILTER (WHERE borough IS NULL) FROM nullified UNION ALL SELECT 'nullified', 'injury_result', count(*) FILTER (WHERE injury_result IS NULL) FROM nullified UNION ALL SELECT 'nullified', 'event_type', count(*) FILTER (WHERE event_type IS NULL) FROM nullified UNION ALL SELECT 'nullified', 'victim_category', count(*) FILTER (WHERE victim_category IS NULL) FROM nullified UNION ALL SELECT 'nullified', 'victim_sex', count(*) FILTER (WHERE victim_sex IS NULL) FROM nullified UNION ALL SELECT 'nullified', 'victim_age', count(*) FILTER (WHERE victim_age IS NULL) FROM nullified
