-- Section labels numbered by falling message count, ties by label.
WITH decoded AS (SELECT try(decode(value)) AS v FROM messages),
counts AS (
  SELECT substr(v, 1, strpos(v, '||') - 1) AS category, count(*) AS n
  FROM decoded WHERE v IS NOT NULL AND strpos(v, '||') > 0 GROUP BY 1
)
SELECT category, n, CAST(row_number() OVER (ORDER BY n DESC, category) - 1 AS DOUBLE) AS label FROM counts
