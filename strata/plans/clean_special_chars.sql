-- clean_special_chars: DuckDB statement of the expected result, over the landed tables as views.
WITH ingested AS (
  SELECT post_id AS id, created_at, source, CAST(length(full_text) AS BIGINT) AS len, full_text AS text, favorite_count AS "like", lang, annotated_sentiment
  FROM (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) = 1)
)
SELECT id, regexp_replace(text, '[^\p{L}\p{M}\p{Nd}\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]', '', 'g') AS text_clean FROM ingested
