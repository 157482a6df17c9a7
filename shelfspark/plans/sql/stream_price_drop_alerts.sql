SELECT seq, title, seen_at, lag(price) OVER (PARTITION BY title ORDER BY seq) AS old_price, price AS new_price
FROM @normalized_shop_records
WHERE title IS NOT NULL AND price > 0
QUALIFY new_price < 0.8::DOUBLE * old_price
