-- Mean stars and review count per reviewed business.
WITH valid AS (
  SELECT review_id, user_id, business_id, CAST(trim(stars) AS DOUBLE) AS stars FROM reviews
  WHERE regexp_full_match(trim(stars), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
), ok AS (
  SELECT business_id, coalesce(full_address, '') AS full_address, categories
  FROM businesses WHERE categories IS NOT NULL AND categories <> ''
)
SELECT business_id, count(*) AS n_reviews, avg(stars) AS average FROM valid GROUP BY 1
