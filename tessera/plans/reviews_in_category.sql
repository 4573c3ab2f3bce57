-- Review id and stars of every valid review of a business in the category.
WITH valid AS (
  SELECT review_id, user_id, business_id, CAST(trim(stars) AS DOUBLE) AS stars FROM reviews
  WHERE regexp_full_match(trim(stars), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
), ok AS (
  SELECT business_id, coalesce(full_address, '') AS full_address, categories
  FROM businesses WHERE categories IS NOT NULL AND categories <> ''
)
SELECT review_id, stars FROM valid
WHERE business_id IN (SELECT business_id FROM ok WHERE contains(categories, 'Colleges & Universities'))
