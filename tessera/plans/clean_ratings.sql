-- Complete rating rows.
SELECT user_id, item_id, rating FROM ratings WHERE rating IS NOT NULL AND rated_at IS NOT NULL
