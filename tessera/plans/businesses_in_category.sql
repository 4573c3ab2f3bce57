-- Businesses with a well-formed copy whose categories contain 'Colleges & Universities'.
WITH ok AS (
  SELECT business_id, coalesce(full_address, '') AS full_address, categories
  FROM businesses WHERE categories IS NOT NULL AND categories <> ''
)
SELECT business_id, min(struct_pack(full_address := full_address, categories := categories)).full_address AS full_address,
       min(struct_pack(full_address := full_address, categories := categories)).categories AS categories
FROM ok GROUP BY business_id
HAVING bool_or(contains(categories, 'Colleges & Universities'))
