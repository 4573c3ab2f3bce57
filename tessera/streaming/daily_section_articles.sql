-- Distinct accepted messages per section and UTC day of their earliest copy.
WITH accepted AS (
  SELECT value, try(decode(value)) AS v, min("timestamp") AS first_at FROM messages GROUP BY value
)
SELECT CAST(first_at AS DATE) AS day, substr(v, 1, strpos(v, '||') - 1) AS category, count(*) AS n
FROM accepted WHERE v IS NOT NULL AND strpos(v, '||') > 0 GROUP BY ALL
