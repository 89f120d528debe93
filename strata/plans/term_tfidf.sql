-- term_tfidf: DuckDB statement of the expected result, over the landed tables as views.
WITH ingested AS (
  SELECT post_id AS id, created_at, source, CAST(length(full_text) AS BIGINT) AS len, full_text AS text, favorite_count AS "like", lang, annotated_sentiment
  FROM (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) = 1)
),
en_docs AS (SELECT id, text FROM ingested WHERE lang = 'en' AND text IS NOT NULL),
terms AS (
  SELECT id, term FROM (SELECT id, regexp_replace(lower(unnest(regexp_extract_all(text, '[^\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'))), '^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$', '', 'g') AS term FROM en_docs) WHERE term <> ''
),
tf AS (SELECT id, term, count(*) AS tf FROM terms GROUP BY ALL),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
n AS (SELECT count(*) AS n FROM en_docs)
SELECT tf.id, tf.term, tf.tf, df.df, tf.tf * ln((n.n + 1.0) / (df.df + 1.0)) AS tfidf FROM tf JOIN df USING (term), n
