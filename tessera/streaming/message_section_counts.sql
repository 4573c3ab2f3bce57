-- Final running count of messages per section label over the whole topic.
WITH decoded AS (SELECT try(decode(value)) AS v FROM messages)
SELECT substr(v, 1, strpos(v, '||') - 1) AS category, count(*) AS n
FROM decoded WHERE v IS NOT NULL AND strpos(v, '||') > 0
GROUP BY 1
