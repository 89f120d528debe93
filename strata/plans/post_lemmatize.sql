-- post_lemmatize: DuckDB statement of the expected result, over the landed tables as views.
WITH ingested AS (
  SELECT post_id AS id, created_at, source, CAST(length(full_text) AS BIGINT) AS len, full_text AS text, favorite_count AS "like", lang, annotated_sentiment
  FROM (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) = 1)
),
toks AS (
  SELECT id, CAST(generate_subscripts(regexp_extract_all(text, '[^\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'), 1) - 1 AS INTEGER) AS position,
         unnest(regexp_extract_all(text, '[^\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS token
  FROM ingested WHERE text IS NOT NULL
),
lemmas AS (SELECT form, min(lemma) AS lemma FROM lemma_forms GROUP BY form),
lem AS (SELECT t.id, t.position, coalesce(l.lemma, t.token) AS token FROM toks t LEFT JOIN lemmas l ON l.form = t.token)
SELECT i.id, CASE WHEN i.text IS NULL THEN NULL ELSE coalesce(r.txt, '') END AS text_lemmatized
FROM ingested i LEFT JOIN (SELECT id, string_agg(token, ' ' ORDER BY position) AS txt FROM lem GROUP BY id) r USING (id)
