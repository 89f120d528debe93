-- incident_recode: DuckDB statement of the expected result, over the landed tables as views.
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
),
recoded AS (SELECT *, CASE injury_result WHEN 'Injuries treated on scene' THEN 'A1' WHEN 'Taken to Hospital – Reported Serious Injury or Severity Unknown' THEN 'A2' WHEN 'Reported Minor Injury - Treated at Hospital' THEN 'A3' WHEN 'Fatal' THEN 'A4' END AS injury_code, CASE event_type WHEN 'Slip Trip Fall' THEN 'B01' WHEN 'Onboard Injuries' THEN 'B02' WHEN 'Personal Injury' THEN 'B03' WHEN 'Collision Incident' THEN 'B04' WHEN 'Assault' THEN 'B05' WHEN 'Activity Incident Event' THEN 'B06' WHEN 'Vandalism Hooliganism' THEN 'B07' WHEN 'Safety Critical Failure' THEN 'B08' WHEN 'Fire' THEN 'B09' WHEN 'Robbery' THEN 'B10' END AS event_code, CASE victim_category WHEN 'Passenger' THEN 'C01' WHEN 'Bus Driver' THEN 'C02' WHEN 'Pedestrian' THEN 'C03' WHEN '3rd Party driver / Occupant' THEN 'C04' WHEN 'Cyclist' THEN 'C05' WHEN 'Member Of Public' THEN 'C06' WHEN 'Motorcyclist' THEN 'C07' WHEN 'Operational Staff' THEN 'C08' WHEN 'Conductor' THEN 'C09' WHEN 'Contractor Staff' THEN 'C10' WHEN 'TfL Staff' THEN 'C11' END AS victim_code FROM clean)
SELECT * FROM recoded
