-- Decoded messages split 80/20 by the first 52 bits of md5('100|topic|partition|offset').
WITH decoded AS (SELECT topic, "partition", "offset", try(decode(value)) AS v FROM messages),
accepted AS (SELECT topic, "partition", "offset" FROM decoded WHERE v IS NOT NULL AND strpos(v, '||') > 0),
split AS (
  SELECT CASE WHEN CAST('0x' || substr(md5(concat_ws('|', '100', topic, "partition", "offset")), 1, 13) AS BIGINT)
                   / 4503599627370496.0 < 0.8
              THEN 'train' ELSE 'test' END AS split
  FROM accepted
)
SELECT split, count(*) AS n FROM split GROUP BY split
