-- The lowest tenth of the valid training image ids form the validation set.
WITH imgs AS (
  SELECT image_id, TRUE AS labeled, label, pixels FROM digit_train
  UNION ALL SELECT image_id, FALSE AS labeled, CAST(NULL AS INTEGER) AS label, pixels FROM digit_test
), ok AS (
  SELECT * FROM imgs WHERE len(pixels) = 784
    AND len(list_filter(pixels, lambda x: x IS NULL OR isnan(x) OR x < 0 OR x > 255)) = 0
)
, n AS (SELECT count(*) AS n FROM ok WHERE labeled)
SELECT image_id, CASE WHEN row_number() OVER (ORDER BY image_id) <= floor((SELECT n FROM n) * 0.1)
                      THEN 'validation' ELSE 'train' END AS split
FROM ok WHERE labeled
