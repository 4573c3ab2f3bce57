-- Degree and triangle count per user of the undirected friend graph, by wedge closing.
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
, und AS (
  SELECT user_a AS u, user_b AS v FROM pairs UNION ALL SELECT user_b AS u, user_a AS v FROM pairs
), tri AS (
  SELECT a.u, count(*) AS c FROM und a
  JOIN und b ON a.u = b.u AND a.v < b.v
  JOIN pairs p ON p.user_a = a.v AND p.user_b = b.v
  GROUP BY 1
), deg AS (SELECT u, count(*) AS degree FROM und GROUP BY 1)
SELECT deg.u AS user_id, deg.degree, coalesce(tri.c, 0) AS triangles FROM deg LEFT JOIN tri USING (u)
