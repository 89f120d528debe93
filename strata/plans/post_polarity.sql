-- post_polarity: DuckDB statement of the expected result, over the landed tables as views.
WITH ingested AS (
  SELECT post_id AS id, created_at, source, CAST(length(full_text) AS BIGINT) AS len, full_text AS text, favorite_count AS "like", lang, annotated_sentiment
  FROM (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) = 1)
),
toks AS (
  SELECT id, CAST(generate_subscripts(regexp_extract_all(text, '[^\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'), 1) - 1 AS INTEGER) AS position,
         unnest(regexp_extract_all(text, '[^\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS token
  FROM ingested WHERE text IS NOT NULL
),
eff_stops AS (SELECT DISTINCT word FROM stop_words WHERE word IS NOT NULL AND word NOT IN (SELECT word FROM polarity_words WHERE factor IS NOT NULL)),
lemmas AS (SELECT form, min(lemma) AS lemma FROM lemma_forms GROUP BY form),
prepared AS (
  SELECT t.id, row_number() OVER (PARTITION BY t.id ORDER BY t.position) - 1 AS position, coalesce(l.lemma, t.token) AS token
  FROM toks t LEFT JOIN lemmas l ON l.form = t.token
  WHERE t.token NOT IN (SELECT word FROM eff_stops)
),
lex AS (SELECT word, CAST(CAST(polarity AS VARCHAR) AS DECIMAL(38,18)) AS p, CAST(CAST(factor AS VARCHAR) AS DECIMAL(38,18)) AS f FROM polarity_words),
keyed AS (
  SELECT p.id, p.position, lx.p, lx.f, lag(lx.f) OVER (PARTITION BY p.id ORDER BY p.position) AS prev_f
  FROM prepared p LEFT JOIN lex lx ON lx.word = regexp_replace(lower(p.token), '^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$', '', 'g')
),
scores AS (
  SELECT id, CASE WHEN prev_f IS NOT NULL THEN greatest(-1, least(1, p * prev_f)) ELSE p END AS s FROM keyed WHERE p IS NOT NULL
),
agg AS (SELECT id, sum(s) AS total, count(*) AS n FROM scores GROUP BY id),
polar AS (
  SELECT i.id,
         CASE WHEN i.text IS NULL THEN NULL WHEN a.n IS NULL THEN 0.0 ELSE CAST(a.total / a.n AS DOUBLE) END AS polarity,
         CASE WHEN i.text IS NULL THEN NULL WHEN coalesce(a.total, 0) > 0 THEN 'positive' WHEN coalesce(a.total, 0) < 0 THEN 'negative' ELSE 'neutral' END AS sentiment
  FROM ingested i LEFT JOIN agg a USING (id)
)
SELECT * FROM polar
