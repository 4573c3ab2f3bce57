-- Canonical profile per user: trimmed fields, smallest copy with nulls last.
WITH trimmed AS (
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
SELECT * FROM canon
