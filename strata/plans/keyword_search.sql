-- keyword_search: DuckDB statement of the expected result, over the landed tables as views.
WITH ingested AS (
  SELECT post_id AS id, created_at, source, CAST(length(full_text) AS BIGINT) AS len, full_text AS text, favorite_count AS "like", lang, annotated_sentiment
  FROM (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) = 1)
)
SELECT id, created_at, source, len, text, "like", CAST(row_number() OVER (ORDER BY created_at DESC, id) AS INTEGER) AS rank
FROM ingested
WHERE lang = 'en' AND regexp_matches(text, '(?i)(^|[^\p{L}\p{N}_])ChatGPT([^\p{L}\p{N}_]|$)')
ORDER BY created_at DESC, id LIMIT 1000
