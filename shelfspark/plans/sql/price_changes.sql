SELECT
    seq,
    title,
    seen_at,
    lag(seen_at) OVER in_time AS previous_seen_at,
    lag(price) OVER in_time AS old_price,
    price AS new_price,
    price / lag(price) OVER in_time AS ratio
FROM @normalized_shop_records
WHERE title IS NOT NULL AND price > 0
WINDOW in_time AS (PARTITION BY title ORDER BY seen_at, seq)
QUALIFY old_price <> new_price
