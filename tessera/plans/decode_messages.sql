-- Messages split at the first '||' into section and text; undecodable ones left out.
WITH decoded AS (SELECT topic, "partition", "offset", try(decode(value)) AS v FROM messages)
SELECT topic, "partition", "offset", substr(v, 1, strpos(v, '||') - 1) AS category,
       substr(v, strpos(v, '||') + 2) AS text
FROM decoded WHERE v IS NOT NULL AND strpos(v, '||') > 0
