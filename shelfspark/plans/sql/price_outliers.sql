WITH priced AS (SELECT * FROM @measured_books WHERE real_price IS NOT NULL),
medians AS (
    SELECT category, list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price FROM priced GROUP BY category
)
SELECT
    doc_id, title, category, price, median_price,
    price / median_price AS ratio,
    if(ratio > 10, 'high', 'low') AS direction
FROM priced JOIN medians USING (category)
WHERE ratio > 10 OR ratio < 0.1
