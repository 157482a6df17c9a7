WITH figures AS (
    SELECT 'totals' AS section, 'books_api' AS entry, count(*)::DOUBLE AS amount FROM stored_api
    UNION ALL
    SELECT 'totals', 'books_scraped', count(*) FROM stored_scraped
    UNION ALL
    SELECT 'price_stats', entry, amount
    FROM @shop_price_stats UNPIVOT (amount FOR entry IN (avg_price, max_price, min_price, "count"))
    UNION ALL
    SELECT 'ratings_distribution', stars::VARCHAR, count(rating)
    FROM range(1, 6) AS scale (stars) LEFT JOIN stored_scraped ON rating = stars
    GROUP BY stars
    UNION ALL
    SELECT 'category_counts', category, count(*) FROM @measured_books GROUP BY category
)
SELECT * FROM figures
UNION ALL BY NAME
SELECT
    if(measure = 'price', 'top_10_most_expensive', 'top_10_best_rated') AS section,
    (row_number() OVER best_first)::VARCHAR AS entry,
    title,
    price,
    rating,
    category
FROM @book_measures
WINDOW best_first AS (PARTITION BY measure ORDER BY amount DESC, doc_id)
QUALIFY row_number() OVER best_first <= 10
