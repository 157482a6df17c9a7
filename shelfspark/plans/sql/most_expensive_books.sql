SELECT
    title, price, availability, rating, category,
    min(seq) OVER book AS first_seq,
    count(*) OVER book AS records
FROM @normalized_shop_records
WINDOW book AS (PARTITION BY title, CASE WHEN title IS NULL THEN seq END)
QUALIFY seq = max(seq) OVER book
ORDER BY price DESC, first_seq
LIMIT 10
