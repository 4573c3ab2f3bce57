-- One row per article of the pages with status 'ok' that has section, fields and headline.
WITH a AS (
  SELECT unnest(response.results) AS r FROM article_pages WHERE response.status = 'ok'
), ok AS (
  SELECT r.id AS article_id, r.sectionName AS category, r.fields.headline AS headline,
         coalesce(r.fields.bodyText, '') AS body, timezone('UTC', r.webPublicationDate) AS published_at
  FROM a WHERE r.sectionName IS NOT NULL AND r.fields IS NOT NULL AND r.fields.headline IS NOT NULL
)
SELECT DISTINCT article_id, category, headline, body, headline || '. ' || body AS text, published_at FROM ok
