-- Each rating with what earlier ratings of its item and of its user showed.
WITH valid AS (
  SELECT user_id, item_id, rated_at, rating, epoch_us(rated_at) AS moment
  FROM ratings WHERE rating IS NOT NULL AND rated_at IS NOT NULL
)
SELECT user_id, item_id, rated_at, rating,
       count(*) OVER item AS item_n_before, avg(rating) OVER item AS item_mean_before,
       count(*) OVER rater AS user_n_before, avg(rating) OVER rater AS user_mean_before
FROM valid
WINDOW item AS (PARTITION BY item_id ORDER BY moment RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       rater AS (PARTITION BY user_id ORDER BY moment RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
