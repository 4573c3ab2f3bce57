-- For each business the ten others whose reviewers overlap most with its own.
WITH cells AS (
  SELECT DISTINCT business_id, user_id FROM reviews
  WHERE regexp_full_match(trim(stars, E' \t\n\r'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
), sizes AS (SELECT business_id, count(*) AS size FROM cells GROUP BY business_id),
shared AS (
  SELECT a.business_id, b.business_id AS other_id, count(*) AS n_shared
  FROM cells a JOIN cells b ON a.user_id = b.user_id AND a.business_id <> b.business_id GROUP BY ALL
), scored AS (
  SELECT s.*, n_shared / (a.size + b.size - n_shared) AS similarity
  FROM shared s JOIN sizes a ON a.business_id = s.business_id JOIN sizes b ON b.business_id = s.other_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY business_id
                               ORDER BY similarity DESC, n_shared DESC, other_id) AS rank FROM scored
)
SELECT business_id, CAST(rank AS INTEGER) AS rank, other_id, n_shared, similarity FROM ranked WHERE rank <= 10
