-- Mutual-friend count of every friend pair, by an edge self-join; zeros kept.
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
, common AS (
  SELECT p.user_a, p.user_b, list_sort(list(x.friend_id)) AS mutual, count(*) AS n
  FROM pairs p
  JOIN ids x ON x.user_id = p.user_a
  JOIN ids y ON y.user_id = p.user_b AND y.friend_id = x.friend_id
  GROUP BY 1, 2
)
SELECT p.user_a, p.user_b, CAST(coalesce(c.n, 0) AS INTEGER) AS n_mutual
FROM pairs p LEFT JOIN common c USING (user_a, user_b)
