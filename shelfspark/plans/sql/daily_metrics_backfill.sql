WITH collections AS (
    SELECT seen_date, price, rating
    FROM (SELECT DISTINCT seen_at::DATE AS seen_date FROM scraped_feed)
    JOIN @normalized_shop_records ON seen_at::DATE <= seen_date
    QUALIFY title IS NULL OR seq = max(seq) OVER (PARTITION BY seen_date, title)
)
SELECT
    seen_date,
    count(*) AS books,
    count(*) - lag(count(*), 1, 0) OVER (ORDER BY seen_date) AS new_books,
    avg(price) AS avg_price,
    min(price) AS min_price,
    max(price) AS max_price,
    count(*) FILTER (rating = 1) AS rating_1,
    count(*) FILTER (rating = 2) AS rating_2,
    count(*) FILTER (rating = 3) AS rating_3,
    count(*) FILTER (rating = 4) AS rating_4,
    count(*) FILTER (rating = 5) AS rating_5
FROM collections
GROUP BY seen_date
