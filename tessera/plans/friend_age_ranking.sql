-- Every user with two or more friends ranked by the truncated mean age of the friends.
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
, born AS (
  SELECT user_id, dob,
         CASE WHEN regexp_full_match(dob, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(dob, '%m/%d/%Y') AS DATE) END AS birth_date
  FROM canon
), ages AS (
  SELECT user_id, dob, birth_date,
         CAST(floor((DATE '2020-07-01' - birth_date) / 365.25) AS INTEGER) AS age
  FROM born
)
, avg_ages AS (
  SELECT a.user_id, CAST(trunc(sum(coalesce(g.age, 0)) / len(a.friends)) AS INTEGER) AS avg_age
  FROM adj a, unnest(a.friends) AS f(friend_id)
  LEFT JOIN ages g ON g.user_id = f.friend_id
  WHERE len(a.friends) >= 2
  GROUP BY a.user_id, a.friends
), ranking AS (
  SELECT row_number() OVER (ORDER BY avg_age, user_id) AS position, user_id, avg_age
  FROM avg_ages WHERE avg_age > 0
)
SELECT position, user_id, avg_age FROM ranking
