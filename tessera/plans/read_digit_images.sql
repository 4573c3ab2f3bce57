-- Images with exactly 784 grey values in [0, 255].
WITH imgs AS (
  SELECT image_id, TRUE AS labeled, label, pixels FROM digit_train
  UNION ALL SELECT image_id, FALSE AS labeled, CAST(NULL AS INTEGER) AS label, pixels FROM digit_test
), ok AS (
  SELECT * FROM imgs WHERE len(pixels) = 784
    AND len(list_filter(pixels, lambda x: x IS NULL OR isnan(x) OR x < 0 OR x > 255)) = 0
)
SELECT image_id, labeled, label, pixels FROM ok
