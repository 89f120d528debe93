-- incident_column_profile: DuckDB statement of the expected result, over the landed tables as views.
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
),
clean AS (
  SELECT DISTINCT * FROM nullified
  WHERE year IS NOT NULL AND incident_date IS NOT NULL AND route IS NOT NULL AND operator IS NOT NULL AND group_name IS NOT NULL AND garage IS NOT NULL AND borough IS NOT NULL AND injury_result IS NOT NULL AND event_type IS NOT NULL AND victim_category IS NOT NULL AND victim_sex IS NOT NULL AND victim_age IS NOT NULL
)
SELECT 'year' AS column_name, 1 AS position, 'bigint' AS data_type, 'numeric' AS role, count(year) AS non_null FROM clean UNION ALL SELECT 'incident_date' AS column_name, 2 AS position, 'string' AS data_type, 'categorical' AS role, count(incident_date) AS non_null FROM clean UNION ALL SELECT 'route' AS column_name, 3 AS position, 'string' AS data_type, 'categorical' AS role, count(route) AS non_null FROM clean UNION ALL SELECT 'operator' AS column_name, 4 AS position, 'string' AS data_type, 'categorical' AS role, count(operator) AS non_null FROM clean UNION ALL SELECT 'group_name' AS column_name, 5 AS position, 'string' AS data_type, 'categorical' AS role, count(group_name) AS non_null FROM clean UNION ALL SELECT 'garage' AS column_name, 6 AS position, 'string' AS data_type, 'categorical' AS role, count(garage) AS non_null FROM clean UNION ALL SELECT 'borough' AS column_name, 7 AS position, 'string' AS data_type, 'categorical' AS role, count(borough) AS non_null FROM clean UNION ALL SELECT 'injury_result' AS column_name, 8 AS position, 'string' AS data_type, 'categorical' AS role, count(injury_result) AS non_null FROM clean UNION ALL SELECT 'event_type' AS column_name, 9 AS position, 'string' AS data_type, 'categorical' AS role, count(event_type) AS non_null FROM clean UNION ALL SELECT 'victim_category' AS column_name, 10 AS position, 'string' AS data_type, 'categorical' AS role, count(victim_category) AS non_null FROM clean UNION ALL SELECT 'victim_sex' AS column_name, 11 AS position, 'string' AS data_type, 'categorical' AS role, count(victim_sex) AS non_null FROM clean UNION ALL SELECT 'victim_age' AS column_name, 12 AS position, 'string' AS data_type, 'categorical' AS role, count(victim_age) AS non_null FROM clean
