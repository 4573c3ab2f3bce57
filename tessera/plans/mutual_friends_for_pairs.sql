-- Shared friends of the default pairs; a pair where neither user has a list has no row.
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
, wanted(user_a, user_b) AS (
  VALUES (0::BIGINT, 1::BIGINT), (1, 29826), (20, 28193), (6222, 19272), (28041, 28056)
)
SELECT w.user_a, w.user_b,
       list_sort(list_intersect(coalesce(a.friends, []::BIGINT[]), coalesce(b.friends, []::BIGINT[]))) AS mutual,
       CAST(len(list_intersect(coalesce(a.friends, []::BIGINT[]), coalesce(b.friends, []::BIGINT[]))) AS INTEGER) AS n_mutual
FROM wanted w LEFT JOIN adj a ON a.user_id = w.user_a LEFT JOIN adj b ON b.user_id = w.user_b
WHERE a.user_id IS NOT NULL OR b.user_id IS NOT NULL
