-- For every user, the ten non-friends sharing the most friends, by pairing all listers of
-- each shared id (a brute-force statement of the same result).
WITH tokens AS (
  SELECT user_id, trim(unnest(string_split(coalesce(friends, ''), ','))) AS t FROM friend_lists
), ids AS (
  SELECT DISTINCT user_id, CAST(t AS BIGINT) AS friend_id FROM tokens
  WHERE regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL
    AND CAST(t AS BIGINT) <> user_id
), users AS (
  SELECT DISTINCT user_id FROM friend_lists
), adj AS (
  SELECT u.user_id,
         coalesce(list_sort(list(i.friend_id) FILTER (WHERE i.friend_id IS NOT NULL)), []::BIGINT[]) AS friends
  FROM users u LEFT JOIN ids i USING (user_id) GROUP BY u.user_id
), pairs AS (
  SELECT least(user_id, friend_id) AS user_a, greatest(user_id, friend_id) AS user_b,
         count(*) AS sides
  FROM ids GROUP BY 1, 2
)
, candidates AS (
  SELECT x.user_id AS u, y.user_id AS v, count(*) AS n
  FROM ids x JOIN ids y ON x.friend_id = y.friend_id AND x.user_id <> y.user_id
  GROUP BY 1, 2
), allowed AS (
  SELECT c.* FROM candidates c
  WHERE NOT EXISTS (SELECT 1 FROM ids e WHERE e.user_id = c.u AND e.friend_id = c.v)
    AND NOT EXISTS (SELECT 1 FROM ids e WHERE e.user_id = c.v AND e.friend_id = c.u)
), ranked AS (
  SELECT u, v, n, row_number() OVER (PARTITION BY u ORDER BY n DESC, v) AS r FROM allowed
)
SELECT u AS user_id, CAST(r AS INTEGER) AS rank, v AS suggested_id, CAST(n AS INTEGER) AS n_mutual
FROM ranked WHERE r <= 10
