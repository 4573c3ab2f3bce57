-- Valid ratings split 60/40 by the first 52 bits of md5('12345|user|item|rating|copy'), where copy
-- numbers equal rows.
WITH numbered AS (
    SELECT user_id, item_id, rating,
           row_number() OVER (PARTITION BY user_id, item_id, rating) AS copy
    FROM ratings WHERE rating IS NOT NULL AND rated_at IS NOT NULL)
SELECT user_id, item_id, rating,
       CASE WHEN CAST('0x' || substr(md5(concat_ws('|', '12345', user_id, item_id, rating, copy)), 1, 13)
                      AS BIGINT) / 4503599627370496.0 < 0.6
            THEN 'train' ELSE 'test' END AS split
FROM numbered
