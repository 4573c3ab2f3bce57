-- First name and city of each friend shared by users 422 and 415, with a report string.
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
, trimmed AS (
  SELECT user_id, nullif(trim(first_name), '') AS first_name, nullif(trim(last_name), '') AS last_name,
         nullif(trim(address), '') AS address, nullif(trim(city), '') AS city,
         nullif(trim(state), '') AS state, nullif(trim(zip), '') AS zip,
         nullif(trim(country), '') AS country, nullif(trim(login), '') AS login,
         nullif(trim(dob), '') AS dob
  FROM profiles
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY
    first_name ASC NULLS LAST, last_name ASC NULLS LAST, address ASC NULLS LAST,
    city ASC NULLS LAST, state ASC NULLS LAST, zip ASC NULLS LAST, country ASC NULLS LAST,
    login ASC NULLS LAST, dob ASC NULLS LAST) AS rn
  FROM trimmed
), canon AS (
  SELECT user_id, first_name, last_name, address, city, state, zip, country, login, dob
  FROM ranked WHERE rn = 1
)
, pair AS (
  SELECT w.user_a, w.user_b,
         list_sort(list_intersect(coalesce(a.friends, []::BIGINT[]), coalesce(b.friends, []::BIGINT[]))) AS mutual
  FROM (SELECT 422::BIGINT AS user_a, 415::BIGINT AS user_b) w
  LEFT JOIN adj a ON a.user_id = w.user_a LEFT JOIN adj b ON b.user_id = w.user_b
  WHERE a.user_id IS NOT NULL OR b.user_id IS NOT NULL
), named AS (
  SELECT p.user_a, p.user_b, f.friend_id, c.first_name, c.city
  FROM pair p, unnest(p.mutual) AS f(friend_id)
  LEFT JOIN canon c ON c.user_id = f.friend_id
)
SELECT p.user_a, p.user_b,
       coalesce(list({'friend_id': n.friend_id, 'first_name': n.first_name, 'city': n.city}
                     ORDER BY n.friend_id) FILTER (WHERE n.friend_id IS NOT NULL), []) AS friends,
       '[' || coalesce(string_agg(coalesce(n.first_name, 'null') || ':' || coalesce(n.city, 'null'), ','
                                  ORDER BY n.friend_id), '') || ']' AS report,
       CAST(count(n.friend_id) AS INTEGER) AS n_mutual
FROM pair p LEFT JOIN named n ON n.user_a = p.user_a AND n.user_b = p.user_b
GROUP BY p.user_a, p.user_b
