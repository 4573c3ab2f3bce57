-- The twenty terms of each section with the largest lead over all other sections.
WITH decoded AS (SELECT "partition" AS p, "offset" AS o, topic, try(decode(value)) AS v FROM messages),
docs AS (
  SELECT topic, p, o, substr(v, 1, strpos(v, '||') - 1) AS category,
         regexp_split_to_array(lower(replace(substr(v, strpos(v, '||') + 2), 'İ', 'i')), '[^a-z0-9_]') AS words
  FROM decoded WHERE v IS NOT NULL AND strpos(v, '||') > 0
), sizes AS (SELECT category, count(*) AS size, sum(count(*)) OVER () AS total FROM docs GROUP BY category),
held AS (
  SELECT category, term, count(*) AS n_in
  FROM (SELECT DISTINCT topic, p, o, category, unnest(words) AS term FROM docs) WHERE term <> '' GROUP BY ALL
), counted AS (SELECT *, CAST(sum(n_in) OVER (PARTITION BY term) AS BIGINT) AS df FROM held),
led AS (
  SELECT category, term, n_in, df - n_in AS n_out,
         n_in / size - CASE WHEN total > size THEN (df - n_in) / (total - size) ELSE 0 END AS lead
  FROM counted JOIN sizes USING (category) WHERE df >= 5
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY lead DESC, term) AS rank FROM led WHERE lead > 0
)
SELECT category, CAST(rank AS INTEGER) AS rank, term, n_in, n_out, lead FROM ranked WHERE rank <= 20
