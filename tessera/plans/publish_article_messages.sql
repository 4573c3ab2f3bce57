-- One message per parsed article: key 'foo', value 'section||headline. body' as UTF-8.
WITH a AS (
  SELECT unnest(response.results) AS r FROM article_pages WHERE response.status = 'ok'
), ok AS (
  SELECT r.id AS article_id, r.sectionName AS category, r.fields.headline AS headline,
         coalesce(r.fields.bodyText, '') AS body, timezone('UTC', r.webPublicationDate) AS published_at
  FROM a WHERE r.sectionName IS NOT NULL AND r.fields IS NOT NULL AND r.fields.headline IS NOT NULL
)
, articles AS (SELECT DISTINCT article_id, category, headline || '. ' || body AS text FROM ok)
SELECT article_id, encode('foo') AS key, encode(category || '||' || text) AS value FROM articles
