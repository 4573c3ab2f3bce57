-- Ids named as friends that have no list row, with how many users name them.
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
SELECT friend_id, count(DISTINCT user_id) AS n_listed FROM ids
WHERE friend_id NOT IN (SELECT user_id FROM users) GROUP BY 1
