-- The ten friend pairs with most mutual friends (zeros may qualify) with both profiles.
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
, common AS (
  SELECT p.user_a, p.user_b, count(y.friend_id) AS n
  FROM pairs p
  LEFT JOIN ids x ON x.user_id = p.user_a
  LEFT JOIN ids y ON y.user_id = p.user_b AND y.friend_id = x.friend_id
  GROUP BY 1, 2
), best AS (
  SELECT row_number() OVER (ORDER BY n DESC, user_a, user_b) AS rank, user_a, user_b, n
  FROM common
)
SELECT CAST(b.rank AS INTEGER) AS rank, CAST(b.n AS INTEGER) AS n_mutual,
       b.user_a, pa.first_name AS a_first_name, pa.last_name AS a_last_name, pa.address AS a_address,
       b.user_b, pb.first_name AS b_first_name, pb.last_name AS b_last_name, pb.address AS b_address
FROM best b LEFT JOIN canon pa ON pa.user_id = b.user_a LEFT JOIN canon pb ON pb.user_id = b.user_b
WHERE b.rank <= 10
