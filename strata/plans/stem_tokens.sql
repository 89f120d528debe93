-- stem_tokens: DuckDB statement of the expected result, over the landed tables as views.
WITH ingested AS (
  SELECT post_id AS id, created_at, source, CAST(length(full_text) AS BIGINT) AS len, full_text AS text, favorite_count AS "like", lang, annotated_sentiment
  FROM (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) = 1)
),
en AS (SELECT id, text FROM ingested WHERE lang = 'en' AND text IS NOT NULL),
tk AS (SELECT DISTINCT token FROM (SELECT regexp_replace(lower(unnest(regexp_extract_all(text, '[^\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'))), '^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$', '', 'g') AS token FROM en) WHERE token <> '')
SELECT token, CASE
  WHEN suffix(token, 'sses') THEN CASE WHEN length(token) - 4 >= 3 THEN left(token, length(token) - 4) || 'ss' ELSE token END
  WHEN suffix(token, 'ies') THEN CASE WHEN length(token) - 3 >= 3 THEN left(token, length(token) - 3) || 'y' ELSE token END
  WHEN suffix(token, 'ing') THEN CASE WHEN length(token) - 3 >= 3 THEN left(token, length(token) - 3) ELSE token END
  WHEN suffix(token, 'ss') THEN CASE WHEN length(token) - 2 >= 3 THEN left(token, length(token) - 2) || 'ss' ELSE token END
  WHEN suffix(token, 'ed') THEN CASE WHEN length(token) - 2 >= 3 THEN left(token, length(token) - 2) ELSE token END
  WHEN suffix(token, 'ly') THEN CASE WHEN length(token) - 2 >= 3 THEN left(token, length(token) - 2) ELSE token END
  WHEN suffix(token, 's') THEN CASE WHEN length(token) - 1 >= 3 THEN left(token, length(token) - 1) ELSE token END
  ELSE token END AS stem FROM tk
